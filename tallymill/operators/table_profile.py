"""Data profiling for flat tables: row counts, fill rates, distinct counts and quantiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from tallymill.functions.expressions import named_columns, quoted, share_pct

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# Bounds the relative rank error of approximate quantiles at 1/2000.
_QUANTILE_ACCURACY = 2000


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each table. For Parquet, this reads no column data."""
    counts = (
        rows.agg(*named_columns(table_name=quoted(name), n_rows="count(*)"))
        for name, rows in tables.items()
    )
    return reduce(DataFrame.union, counts)


def profile_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's fill rate, exact distinct count, top value frequency and, for strings, length statistics.

    Each column is scanned separately, which with Parquet column pruning costs no more than a single scan
    of all of them. Value counts are partially aggregated map-side.
    """
    return reduce(
        DataFrame.union,
        (
            _profile_column(rows, name, dtype)
            for name, dtype in rows.select(*columns).dtypes
        ),
    )


def estimate_deviation_quantiles(market_rows: DataFrame) -> DataFrame:
    """Compute approximate quantiles of value minus benchmark per indicator, using mergeable sketches."""
    probabilities = ", ".join(f"{probability}D" for probability in QUANTILES.values())
    return (
        market_rows.filter(
            "indicator_code IS NOT NULL AND value_pct IS NOT NULL AND global_avg_pct IS NOT NULL"
        )
        .groupBy("indicator_code")
        .agg(
            *named_columns(
                n="count(*)",
                estimates=f"percentile_approx(value_pct - global_avg_pct, array({probabilities}), {_QUANTILE_ACCURACY})",
            )
        )
        .select(
            "indicator_code",
            "n",
            *named_columns(
                **{name: f"estimates[{i}]" for i, name in enumerate(QUANTILES)}
            ),
        )
    )


def _profile_column(rows: DataFrame, column: str, dtype: str) -> DataFrame:
    def row_count_sql(condition: str) -> str:
        return f"coalesce(sum(count) FILTER (WHERE {condition}), 0)"

    n_rows = row_count_sql("true")
    n_filled = row_count_sql("value IS NOT NULL")
    is_string = dtype == "string"
    metrics = named_columns(
        column_name=quoted(column),
        n_rows=n_rows,
        n_filled=n_filled,
        filled_pct=share_pct(n_filled, n_rows),
        n_distinct="count(value)",
        top_count="coalesce(max(count) FILTER (WHERE value IS NOT NULL), 0)",
        n_empty=row_count_sql("value = ''") if is_string else "CAST(NULL AS bigint)",
        max_length="max(length(value))" if is_string else "CAST(NULL AS int)",
    )
    return rows.groupBy(*named_columns(value=f"`{column}`")).count().agg(*metrics)
