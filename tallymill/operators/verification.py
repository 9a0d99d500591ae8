"""Post-load verification counts, read back from the store."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from tallymill.functions.expressions import named_columns
from tallymill.operators.loading import get_active_files
from tallymill.operators.skew import join_summary
from tallymill.operators.source_table import get_source_ids
from tallymill.sources.store import Store, StoreTable
from tallymill.sources.store_tables import (
    GLOBALS,
    INDICATORS,
    LEDGER,
    REPORT_COUNTS,
    SOURCE_COUNTS,
    SOURCES,
)

_NOT_PASSED = "outcome IN ('refused', 'held')"

_GLOBAL_COUNTS = {
    "n_rows": "count(*)",
    "n_with_previous": "count(year_prev_pct)",
    "n_with_change": "count(value_pct, year_prev_pct)",
}


def count_market_rows(store: Store) -> DataFrame:
    """Return each source's active file, the number of exported rows it replaced, and its current row counts."""
    counts = store.read(SOURCE_COUNTS)
    return (
        _join_by_source(
            get_source_ids(store.read(SOURCES)),
            _get_active_deliveries(store, INDICATORS),
            counts,
        )
        .select(
            "source_code",
            "delivery_id",
            *named_columns(n_deleted="n_original"),
            *counts.columns[1:],
        )
        .fillna(0, ["n_deleted", *counts.columns[1:]])
    )


def count_global_rows(store: Store) -> DataFrame:
    """Count rows by theme for each source with a loaded global file, adding a total even if the file is empty."""
    active_deliveries = _get_active_deliveries(store, GLOBALS).join(
        get_source_ids(store.read(SOURCES)), "source_code"
    )
    counts = (
        store.read(GLOBALS)
        .groupingSets([["source_id", "theme"], ["source_id"]], "source_id", "theme")
        .agg(*named_columns(is_total="grouping(theme) = 1", **_GLOBAL_COUNTS))
    )
    return (
        active_deliveries.join(counts, "source_id", "left")
        .select("source_id", "is_total", "theme", "delivery_id", *_GLOBAL_COUNTS)
        .fillna({"is_total": True, **dict.fromkeys(_GLOBAL_COUNTS, 0)})
    )


def summarize_refresh(store: Store, exported_sources: DataFrame) -> DataFrame:
    """Return the state and row counts of each source that was exported or has a market or global file."""
    delivery_counts = (
        store.read(LEDGER)
        .filter("kind IN ('market', 'global')")
        .groupBy("source_code")
        .agg(*named_columns(n_refused=f"count_if({_NOT_PASSED})"))
    )
    exported_ids = get_source_ids(exported_sources).withColumnRenamed(
        "source_id", "exported_id"
    )
    global_counts = (
        store.read(GLOBALS)
        .groupBy("source_id")
        .agg(*named_columns(n_global_rows="count(*)"))
    )
    state_sql = "CASE WHEN exported_id IS NOT NULL THEN 'stored' WHEN source_id IS NOT NULL THEN 'new' ELSE 'unknown' END"
    count_columns = ["n_market_rows", "n_global_rows", "n_refused"]
    return (
        _join_by_source(
            exported_ids.join(delivery_counts, "source_code", "full"),
            get_source_ids(store.read(SOURCES)).join(
                global_counts, "source_id", "left"
            ),
            _get_active_deliveries(store, INDICATORS).selectExpr(
                "source_code", "delivery_id AS market_delivery_id"
            ),
            _get_active_deliveries(store, GLOBALS).selectExpr(
                "source_code", "delivery_id AS global_delivery_id"
            ),
            store.read(SOURCE_COUNTS).selectExpr(
                "source_code", "n_rows AS n_market_rows"
            ),
        )
        .select(
            "source_code",
            *named_columns(source_state=state_sql),
            "market_delivery_id",
            "global_delivery_id",
            *count_columns,
        )
        .fillna(0, count_columns)
    )


def summarize_report_outcomes(store: Store) -> DataFrame:
    """Return each processed report's validation counts, its load outcome, and its source's current row count."""
    stored_counts = store.read(SOURCE_COUNTS).selectExpr(
        "source_code", "n_rows AS n_stored"
    )
    source_summary = stored_counts.join(
        _get_active_deliveries(store, INDICATORS).selectExpr(
            "source_code", "delivery_id AS in_force"
        ),
        "source_code",
        "full",
    )
    counts = store.read(REPORT_COUNTS)
    outcome_sql = f"CASE WHEN {_NOT_PASSED} THEN 'refused' WHEN delivery_id = in_force THEN 'loaded' ELSE 'superseded' END"
    return join_summary(
        store.read(LEDGER).join(counts, "delivery_id"), source_summary, ["source_code"]
    ).select(
        "delivery_id",
        "source_code",
        *counts.columns[1:],
        *named_columns(outcome=outcome_sql, n_stored="coalesce(n_stored, 0)"),
    )


def summarize_market_loads(store: Store) -> DataFrame:
    """Summarize load outcomes and current row counts for each source with market deliveries."""
    delivery_counts = (
        store.read(LEDGER)
        .filter("kind = 'market'")
        .groupBy("source_code")
        .agg(
            *named_columns(
                n_passed=f"count_if(NOT {_NOT_PASSED})",
                n_refused=f"count_if({_NOT_PASSED})",
            )
        )
    )
    counts = store.read(SOURCE_COUNTS).select("source_code", "n_rows", "n_filled")
    return _join_by_source(
        delivery_counts,
        _get_active_deliveries(store, INDICATORS).drop("n_original"),
        counts,
    ).fillna(0, counts.columns[1:])


def _get_active_deliveries(store: Store, table: StoreTable) -> DataFrame:
    files = get_active_files(store.read(LEDGER).filter(f"target = '{table.name}'"))
    return files.select("source_code", "in_force.delivery_id", "n_original")


def _join_by_source(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda left, right: left.join(right, "source_code", "left"), dfs)
