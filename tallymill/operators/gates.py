"""Data quality gates that determine whether a loader rejects an entire file.

Each gate returns its `files` with `n_rows`, a count per violation type, and a `reason` that describes
the violations, or is null if the file passes. Rows are aggregated before they are joined to their
files, so a very large file or a large number of duplicates does not skew the join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tallymill.functions import headers
from tallymill.functions.expressions import named_columns
from tallymill.functions.percentages import (
    IS_OUTLIER,
    IS_UNEXPLAINED_NULL,
    out_of_range,
)
from tallymill.operators.skew import join_summary
from tallymill.operators.source_table import get_source_ids
from tallymill.sources.schemas import GLOBAL_REQUIRED_COLUMNS, MARKET_COLUMNS
from tallymill.task_sizes import repartition_by_delivery

_MARKET_KEY = ("country_code", "indicator_code")

_VIOLATION_LABELS = {
    "n_missing_columns": "missing columns",
    "n_real_nulls": "unmarked nulls",
    "n_out_of_range": "values outside 0..100",
    "n_duplicates": "repeated rows",
}


def validate_market_files(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Check that each market file has all nine columns and no unexplained nulls, out-of-range values or duplicate cells."""
    counts = _count_rows(
        rows,
        _MARKET_KEY,
        n_real_nulls=IS_UNEXPLAINED_NULL,
        n_out_of_range=out_of_range(),
    )
    missing_count = f"size({headers.missing_columns(MARKET_COLUMNS)})"
    file_counts = _join_file_counts(files, counts).select(
        "*", *named_columns(n_missing_columns=missing_count, n_duplicates="n_repeated")
    )
    return file_counts.select(
        "*", *named_columns(reason=_describe_violations(_VIOLATION_LABELS))
    )


def validate_global_files(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Check that each global file has its five required columns, unique codes and values in range. Nulls are allowed."""
    counts = _count_rows(rows, ["indicator_code"], n_out_of_range=out_of_range())
    missing_count = f"size({headers.missing_columns(GLOBAL_REQUIRED_COLUMNS)})"
    file_counts = _join_file_counts(files, counts).select(
        "*",
        *named_columns(
            n_missing_columns=missing_count,
            n_real_nulls="0L",
            n_duplicates="n_after_first",
        ),
    )
    return file_counts.select(
        "*", *named_columns(reason=_describe_violations(_VIOLATION_LABELS))
    )


def validate_report_extracts(reports: DataFrame, extracted: DataFrame) -> DataFrame:
    """Check that each report's extract has rows, values in range and unique cells. Outliers are non-blocking."""
    counts = _count_rows(
        extracted,
        _MARKET_KEY,
        n_filled="value_pct IS NOT NULL",
        n_out_of_range=out_of_range(),
        n_outliers=IS_OUTLIER,
    )
    violations = _describe_violations(
        {"n_out_of_range": "values outside 0..100", "n_repeated": "repeated rows"}
    )
    return _join_file_counts(reports, counts).select(
        "*", *named_columns(reason=f"if(n_rows = 0, 'no market pages', {violations})")
    )


def check_global_assertions(rows: DataFrame) -> DataFrame:
    """Run the stricter pre-publish checks, which also reject nulls, on each delivery of manually entered global rows."""
    violation_labels = {
        "n_null_codes": "missing codes",
        "n_after_first": "repeated codes",
        "n_null_values": "missing values",
        "n_out_of_range": "values outside 0..100",
    }
    counts = _count_rows(
        rows,
        ["indicator_code"],
        n_null_codes="indicator_code IS NULL",
        n_null_values="value_pct IS NULL",
        n_out_of_range=out_of_range(),
    )
    return counts.select(
        "delivery_id",
        "n_rows",
        *named_columns(reason=_describe_violations(violation_labels)),
    )


def summarize_gates(
    market_results: DataFrame, global_results: DataFrame, sources: DataFrame
) -> DataFrame:
    """Union the market and global gate results. Only a market file may introduce a new source."""
    count_columns = [
        "n_missing_columns",
        "n_rows",
        "n_real_nulls",
        "n_out_of_range",
        "n_duplicates",
    ]
    passed_expr = "reason IS NULL AND (kind = 'market' OR source_id IS NOT NULL)"
    return join_summary(
        market_results.unionByName(global_results),
        get_source_ids(sources),
        ["source_code"],
    ).select(
        "delivery_id",
        "kind",
        *count_columns,
        "source_id",
        *named_columns(passed=passed_expr),
    )


def _count_rows(
    rows: DataFrame, key_columns: Sequence[str], **predicates: str
) -> DataFrame:
    """Count per delivery: all rows, rows matching each predicate, rows with a duplicate key, and duplicates after the first.

    Predicates are evaluated before repartitioning, which keeps values and notes out of the shuffle.
    """
    position_column = "line_no" if "line_no" in rows.columns else "page_number"
    flagged = rows.select(
        "delivery_id", position_column, *key_columns, *named_columns(**predicates)
    )
    return (
        repartition_by_delivery(flagged, position_column)
        .groupBy("delivery_id", *key_columns)
        .agg(
            *named_columns(
                n="count(*)", **{name: f"count_if({name})" for name in predicates}
            )
        )
        .groupBy("delivery_id")
        .agg(
            *named_columns(
                n_rows="sum(n)",
                n_repeated="sum(if(n > 1, n, 0))",
                n_after_first="sum(n - 1)",
                **{name: f"sum({name})" for name in predicates},
            )
        )
    )


def _join_file_counts(files: DataFrame, counts: DataFrame) -> DataFrame:
    return files.join(counts, "delivery_id", "left").fillna(0, counts.columns[1:])


def _describe_violations(violation_labels: Mapping[str, str]) -> str:
    message_exprs = ", ".join(
        f"if({column} > 0, '{label}: ' || {column}, NULL)"
        for column, label in violation_labels.items()
    )
    return f"nullif(concat_ws('; ', {message_exprs}), '')"
