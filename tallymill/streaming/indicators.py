"""Streaming jobs that extract, validate and load market indicators as pages, rows and files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.expressions import named_columns, share_pct
from tallymill.functions.percentages import (
    IS_OUTLIER,
    IS_UNEXPLAINED_NULL,
    out_of_range,
)
from tallymill.operators import extraction, verification
from tallymill.operators.loading import NewSourcePolicy
from tallymill.operators.plausibility import CELL_KEY
from tallymill.operators.skew import prefilter_by_keys
from tallymill.plans.loading.jobs import create_market_loader
from tallymill.sources.outputs import Outputs
from tallymill.sources.schemas import MARKET_FIELDS, to_ddl
from tallymill.sources.store import StoreTable, Transaction
from tallymill.sources.tables import TableReader
from tallymill.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    make_exactly_once_handler,
    run_batches,
)
from tallymill.streaming.summaries import merge_aggregates
from tallymill.task_sizes import repartition_by_delivery
from tallymill.workspace import materialize

__all__ = [
    "stream_market_extract",
    "stream_delivery_checks",
    "stream_market_load",
    "stream_outlier_windows",
]

OUTLIER_WINDOW = "7 days"

_COUNTER_PREDICATES = {
    "n_rows": "true",
    "n_real_nulls": IS_UNEXPLAINED_NULL,
    "n_out_of_range": out_of_range(),
    "n_outliers": IS_OUTLIER,
}
_COUNTERS = (*_COUNTER_PREDICATES, "n_repeats")
_COUNTER_FIELDS = to_ddl(dict.fromkeys(_COUNTERS, "bigint"))

# IDs are assigned in arrival order, so a batch contains adjacent IDs and affects few stored files.
EXTRACTED_ROWS = StoreTable(
    "extracted_rows",
    f"page_id bigint, delivery_id bigint, landed_at timestamp, {to_ddl(MARKET_FIELDS)}",
    key=("page_id",),
)
LATEST_FIGURES = StoreTable(
    "latest_figures",
    """country_code string, indicator_code string, n_pages bigint, n_filled bigint,
    latest struct<landed_at timestamp, page_id bigint, value_pct double>""",
    key=("country_code", "indicator_code"),
)
CELL_ARRIVALS = StoreTable(
    "cell_arrivals",
    f"delivery_id bigint, country_code string, indicator_code string, {_COUNTER_FIELDS}",
    key=CELL_KEY,
    sorted_by=("delivery_id",),
)
DELIVERY_COUNTERS = StoreTable(
    "delivery_counters",
    f"delivery_id bigint, {_COUNTER_FIELDS}",
    key=("delivery_id",),
)
OUTLIER_WINDOWS = StoreTable(
    "outlier_windows",
    "window_start timestamp, indicator_code string, n_compared bigint, n_outliers bigint",
    key=("window_start", "indicator_code"),
    sorted_by=("window_start",),
)


def stream_market_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Extract indicators from incoming pages and maintain the latest value per market and indicator.

    Each page's rows are appended to `extracted_rows` exactly once, in the transaction that updates the latest values.
    """
    tables = TableReader(spark, data_dir)
    store = Outputs(spark, output_dir).store("stream_market_extract")

    def extract_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        pages_df = materialize(batch_df, "pages")
        words_df = prefilter_by_keys(tables.read("page_words"), pages_df, "page_id")
        passthrough_columns = ("page_id", "delivery_id", "landed_at")
        extracted_df = extraction.extract_indicators(
            pages_df, words_df, tables.markets, tables.rules, passthrough_columns
        )
        extracted_df = materialize(extracted_df, "extracted")
        transaction.append(EXTRACTED_ROWS, extracted_df)
        updates_df = extracted_df.select(
            *LATEST_FIGURES.key,
            *named_columns(
                n_pages="1",
                n_filled="int(value_pct IS NOT NULL)",
                latest="if(value_pct IS NULL, NULL, struct(landed_at, page_id, value_pct))",
            ),
        )
        merge_aggregates(
            transaction,
            LATEST_FIGURES,
            updates_df,
            n_pages="sum",
            n_filled="sum",
            latest="max",
        )

    run_batches(
        tables.stream("report_pages", pace.source_options),
        store,
        make_exactly_once_handler(store, extract_batch),
        pace,
    )
    latest_columns = named_columns(
        latest_page_id="latest.page_id", latest_pct="latest.value_pct"
    )
    return store.read(LATEST_FIGURES).select(
        *LATEST_FIGURES.key, "n_pages", "n_filled", *latest_columns
    )


def stream_delivery_checks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain running data quality counters for market files whose rows are still arriving.

    Counting duplicates requires tracking every cell key, nearly one per row. The keys are stored in a table
    rather than in executor state, and each batch is pre-aggregated by cell before it is joined to them.
    """
    store = Outputs(spark, output_dir).store("stream_delivery_checks")

    def update_counters(transaction: Transaction, batch_df: DataFrame) -> None:
        count_exprs = named_columns(
            **{name: f"count_if({name})" for name in _COUNTER_PREDICATES}
        )
        batch_counts_df = (
            repartition_by_delivery(batch_df).groupBy(*CELL_KEY).agg(*count_exprs)
        )
        # Only the first batch containing a cell has a non-duplicate row, so this returns each cell once.
        seen_df = (
            transaction.read(CELL_ARRIVALS, around=batch_df)
            .filter("n_repeats < n_rows")
            .select(*CELL_KEY)
        )
        if store.has(CELL_ARRIVALS):
            seen_df = prefilter_by_keys(
                seen_df, batch_df.select("delivery_id").distinct(), "delivery_id"
            )
        join_condition = F.expr(
            " AND ".join(f"arrived.{column} <=> seen.{column}" for column in CELL_KEY)
        )
        joined_df = batch_counts_df.alias("arrived").join(
            seen_df.alias("seen"), join_condition, "left"
        )
        duplicate_count = named_columns(
            n_repeats="n_rows - int(seen.delivery_id IS NULL)"
        )
        cell_counts_df = materialize(
            joined_df.select("arrived.*", *duplicate_count), "cells"
        )
        transaction.append(CELL_ARRIVALS, cell_counts_df)
        merge_aggregates(
            transaction,
            DELIVERY_COUNTERS,
            cell_counts_df,
            **dict.fromkeys(_COUNTERS, "sum"),
        )

    market_rows_df = TableReader(spark, data_dir).stream(
        "market_rows", pace.source_options
    )
    run_batches(
        market_rows_df.select(
            *CELL_KEY, "line_no", *named_columns(**_COUNTER_PREDICATES)
        ),
        store,
        make_exactly_once_handler(store, update_counters),
        pace,
    )
    return store.read(DELIVERY_COUNTERS).select(
        "*", *named_columns(blocked="n_real_nulls + n_out_of_range + n_repeats > 0")
    )


def stream_market_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Load market files as their delivery records arrive. A late, older file never overwrites a newer one.

    Each batch runs as a regular load, whose ledger records rejected files and makes replays idempotent.
    """
    tables = TableReader(spark, data_dir)
    loader = create_market_loader(tables, Outputs(spark, output_dir))

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        loader.load_market_files(
            materialize(batch_df, "deliveries"),
            tables.read("market_rows"),
            NewSourcePolicy.CREATE,
        )

    run_batches(
        tables.stream("deliveries", pace.source_options).filter("kind = 'market'"),
        loader.store,
        load_batch,
        pace,
    )
    return verification.summarize_market_loads(loader.store)


def stream_outlier_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Track each indicator's outlier rate over seven-day sliding windows that start at every UTC midnight.

    Rows are pre-aggregated per delivery and indicator before the delivery timestamp is joined in, so the
    join and the expansion into seven windows process counts instead of raw rows.
    """
    tables = TableReader(spark, data_dir)
    store = Outputs(spark, output_dir).store("stream_outlier_windows")

    def update_window_counts(transaction: Transaction, batch_df: DataFrame) -> None:
        window_counts_df = (
            batch_df.groupBy("delivery_id", "indicator_code")
            .agg(
                *named_columns(n_compared="count(*)", n_outliers="count_if(is_outlier)")
            )
            .join(tables.read("deliveries"), "delivery_id")
            .withColumn(
                "window_start", F.window("delivered_at", OUTLIER_WINDOW, "1 day").start
            )
        )
        merge_aggregates(
            transaction,
            OUTLIER_WINDOWS,
            window_counts_df,
            n_compared="sum",
            n_outliers="sum",
        )

    outlier_flags_df = (
        tables.stream("market_rows", pace.source_options)
        .filter(
            "indicator_code IS NOT NULL AND value_pct IS NOT NULL AND global_avg_pct IS NOT NULL"
        )
        .select("delivery_id", "indicator_code", *named_columns(is_outlier=IS_OUTLIER))
    )
    run_batches(
        outlier_flags_df,
        store,
        make_exactly_once_handler(store, update_window_counts),
        pace,
    )
    return store.read(OUTLIER_WINDOWS).select(
        "*", *named_columns(outlier_pct=share_pct("n_outliers", "n_compared"))
    )
