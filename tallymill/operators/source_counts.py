"""Per-source counts of the stored market rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallymill.functions.expressions import named_columns
from tallymill.functions.percentages import IS_NOT_REPORTED, IS_UNEXPLAINED_NULL

_ROW_PREDICATES = {
    "n_rows": "true",
    "n_filled": "value_pct IS NOT NULL",
    "n_marked": IS_NOT_REPORTED,
    "n_real_nulls": IS_UNEXPLAINED_NULL,
}


def count_by_source(indicators: DataFrame) -> DataFrame:
    """Count rows by category, distinct countries and distinct indicators per non-null `source_code`, in one scan.

    Each row is counted once under its country and once under its indicator, so partial aggregation reduces a
    source to one row per code before the shuffle. Either set of counts sums to the source's totals.
    """
    unpivot_expr = (
        "stack(2, true, country_code, false, indicator_code) AS (is_country, code)"
    )
    return (
        indicators.filter("source_code IS NOT NULL")
        .select(
            "source_code",
            "country_code",
            "indicator_code",
            *named_columns(**_ROW_PREDICATES),
        )
        .selectExpr("*", unpivot_expr)
        .groupBy("source_code", "is_country", "code")
        .agg(*named_columns(**{name: f"count_if({name})" for name in _ROW_PREDICATES}))
        .groupBy("source_code")
        .agg(
            *named_columns(
                n_countries="count(code) FILTER (WHERE is_country)",
                n_indicators="count(code) FILTER (WHERE NOT is_country)",
                **{
                    name: f"sum({name}) FILTER (WHERE is_country)"
                    for name in _ROW_PREDICATES
                },
            )
        )
    )
