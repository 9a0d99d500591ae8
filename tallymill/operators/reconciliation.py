"""Reconcile delivered files with each other and with the store, whether or not they are loadable."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallymill.functions.expressions import named_columns
from tallymill.operators.deliveries import (
    DELIVERY_ORDER,
    DELIVERY_ORDER_COLUMNS,
    get_latest_deliveries,
)
from tallymill.operators.ordered_groups import (
    ROW_NUMBER,
    OrderedGroups,
    lead,
    has_skewed_group,
    lag,
)
from tallymill.operators.plausibility import CELL_KEY, HAS_CODES
from tallymill.operators.skew import join_summary
from tallymill.task_sizes import repartition_by_keys, repartition_by_delivery

GLOBAL_PREFIX = "global_"

_SOURCE_CELL_KEY = ("source_code", "country_code", "indicator_code")


def reconcile_benchmarks(
    files: DataFrame, market_rows: DataFrame, global_rows: DataFrame
) -> DataFrame:
    """Compare the benchmarks in each source's latest market file with its latest global file, per indicator."""
    latest_id_exprs = {
        f"{kind}_id": f"(max({DELIVERY_ORDER}) FILTER (WHERE kind = '{kind}')).delivery_id"
        for kind in ("market", "global")
    }
    delivery_pairs = (
        files.groupBy("source_code")
        .agg(*named_columns(**latest_id_exprs))
        .filter("global_id IS NOT NULL")
    )
    benchmarks = _get_first_values(market_rows, "global_avg_pct").toDF(
        "market_id", "indicator_code", "market_pct"
    )
    return (
        delivery_pairs.join(benchmarks, "market_id")
        .join(_get_global_figures(global_rows), ["global_id", "indicator_code"], "left")
        .select(
            "source_code",
            "indicator_code",
            "market_pct",
            "global_pct",
            *named_columns(
                difference_pp="market_pct - global_pct",
                finding=_comparison_outcome_sql(
                    "market_pct", "global_pct", "incomparable"
                ),
            ),
        )
    )


def reconcile_breakdowns(
    segment_ranges: DataFrame, global_files: DataFrame, global_rows: DataFrame
) -> DataFrame:
    """Check that the global value lies within the range of its segments, per source, kind and indicator.

    The global value is a mean over all respondents, so it is in range unless a value is mistyped or a segment is missing.
    """
    latest_globals = get_latest_deliveries(
        global_files, "source_code"
    ).withColumnRenamed("delivery_id", "global_id")
    finding_expr = """CASE WHEN global_pct IS NULL OR n_segments = 1 THEN 'incomparable'
        WHEN round(global_pct, 2) BETWEEN low_pct AND high_pct THEN 'within' ELSE 'outside' END"""
    output_columns = [
        "source_code",
        "kind",
        "indicator_code",
        "n_segments",
        "low_pct",
        "high_pct",
        "global_pct",
    ]
    return (
        segment_ranges.join(latest_globals, "source_code")
        .join(_get_global_figures(global_rows), ["global_id", "indicator_code"], "left")
        .select(*output_columns, *named_columns(finding=finding_expr))
    )


def reconcile_previous_year(global_files: DataFrame, rows: DataFrame) -> DataFrame:
    """Compare each reported previous-year value with what the same series published exactly one year earlier."""
    editions = get_latest_deliveries(
        global_files.filter("source_name IS NOT NULL AND survey_year IS NOT NULL"),
        "source_name",
        "survey_year",
    )
    window = "OVER (PARTITION BY source_name ORDER BY survey_year)"
    previous_id_expr = f"if(lag(survey_year) {window} = survey_year - 1L, lag(delivery_id) {window}, NULL)"
    previous_ids = editions.select(
        "delivery_id", *named_columns(previous_delivery_id=previous_id_expr)
    )
    reported = rows.filter(
        "indicator_code IS NOT NULL AND year_prev_pct IS NOT NULL"
    ).join(previous_ids, "delivery_id")
    published = _get_first_values(rows, "value_pct").toDF(
        "previous_delivery_id", "indicator_code", "published_pct"
    )
    return join_summary(
        reported, published, ["previous_delivery_id", "indicator_code"]
    ).select(
        "delivery_id",
        "line_no",
        "indicator_code",
        "year_prev_pct",
        "previous_delivery_id",
        "published_pct",
        *named_columns(
            finding=_comparison_outcome_sql(
                "year_prev_pct", "published_pct", "unverified"
            )
        ),
    )


def detect_reload_changes(
    market_files: DataFrame, rows: DataFrame, stored_rows: DataFrame
) -> DataFrame:
    """Return the cells that loading each source's latest market file would add, remove or change in the store.

    Unioning the old and new rows lets a single aggregation replace two aggregations and a full outer join.
    """
    latest_deliveries = get_latest_deliveries(market_files, "source_code")
    key_columns = [*_SOURCE_CELL_KEY, "delivery_id"]
    new_rows = rows.filter(HAS_CODES).join(latest_deliveries, "delivery_id")
    old_rows = join_summary(
        stored_rows.filter(HAS_CODES), latest_deliveries, ["source_code"], "inner"
    )
    versions = new_rows.selectExpr(
        *key_columns, "value_pct", "line_no", "CAST(NULL AS bigint) AS id"
    ).union(
        old_rows.selectExpr(*key_columns, "CAST(value_pct AS double)", "NULL", "id")
    )
    change_kind_expr = """CASE WHEN NOT has_old THEN 'added' WHEN NOT has_new THEN 'removed'
        WHEN NOT old_pct <=> new_pct THEN 'changed' END"""
    return (
        versions.groupBy(*key_columns)
        .agg(
            *named_columns(
                has_old="count(id) > 0",
                has_new="count(line_no) > 0",
                old_pct="min_by(value_pct, id)",
                new_pct="round(min_by(value_pct, line_no), 2)",
            )
        )
        .select(
            *key_columns,
            *named_columns(change_kind=change_kind_expr),
            "old_pct",
            "new_pct",
        )
        .filter("change_kind IS NOT NULL")
    )


def build_value_history(market_files: DataFrame, rows: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each source's cells, each version valid from its delivery until the next change.

    A cell has one row per file of its source, so slicing is only needed when a source has very many files.
    """
    cell_values = (
        repartition_by_delivery(rows)
        .filter(HAS_CODES)
        .groupBy(*CELL_KEY)
        .agg(*named_columns(value_pct="min_by(value_pct, line_no)"))
        .join(
            market_files.select("delivery_id", "source_code", "delivered_at"),
            "delivery_id",
        )
    )
    cell_groups = OrderedGroups(_SOURCE_CELL_KEY, DELIVERY_ORDER_COLUMNS)
    if has_skewed_group(market_files, "source_code"):
        cell_values = cell_groups.sliced(cell_values)
    else:
        cell_values = repartition_by_keys(
            cell_values, *_SOURCE_CELL_KEY, n_rows=rows.count()
        )
    changes = cell_groups.annotate(cell_values, before=lag("struct(value_pct)")).filter(
        "before IS NULL OR NOT before.value_pct <=> value_pct"
    )
    versions = cell_groups.annotate(
        changes, number=ROW_NUMBER, valid_to=lead("delivered_at")
    )
    return versions.select(
        *_SOURCE_CELL_KEY,
        *named_columns(version_no="CAST(number AS int)"),
        "value_pct",
        "delivery_id",
        *named_columns(valid_from="delivered_at"),
        "valid_to",
    )


def _get_global_figures(global_rows: DataFrame) -> DataFrame:
    """Return `global_pct` by `global_id` and the unprefixed indicator code used in market and breakdown files."""
    prefixed_rows = global_rows.filter(f"startswith(indicator_code, '{GLOBAL_PREFIX}')")
    unprefixed_code = f"substr(indicator_code, {len(GLOBAL_PREFIX) + 1})"
    return _get_first_values(prefixed_rows, "value_pct").select(
        *named_columns(
            global_id="delivery_id",
            indicator_code=unprefixed_code,
            global_pct="first_value",
        )
    )


def _get_first_values(rows: DataFrame, column: str) -> DataFrame:
    """Return the first non-null value of `column` in line order, per file and indicator code."""
    return (
        rows.filter("indicator_code IS NOT NULL")
        .groupBy("delivery_id", "indicator_code")
        .agg(
            *named_columns(
                first_value=f"min_by({column}, line_no) FILTER (WHERE {column} IS NOT NULL)"
            )
        )
    )


def _comparison_outcome_sql(left: str, right: str, null_outcome: str) -> str:
    return f"CASE WHEN {left} = {right} THEN 'agrees' WHEN {left} != {right} THEN 'differs' ELSE '{null_outcome}' END"
