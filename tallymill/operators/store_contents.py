"""Store-wide reports: a data quality audit per source and a combined listing of all data tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from tallymill.functions.expressions import is_in, named_columns, quoted, string_array
from tallymill.functions.percentages import IS_UNEXPLAINED_NULL
from tallymill.sources.catalogue import Market, Rule
from tallymill.sources.store import StoreTable
from tallymill.sources.store_tables import (
    GENERATIONS,
    GLOBALS,
    INDICATORS,
    SECTORS,
    SOURCES,
)

_LISTING_FIELDS = {
    "source_code": "string",
    "segment": "string",
    "indicator_code": "string",
    "indicator_label": "string",
    "value_pct": "decimal(5,2)",
    "base_pct": "decimal(5,2)",
    "difference_pp": "decimal(5,2)",
}

# Maps each table's own column names to their names in the common listing schema.
_LISTING_ALIASES = {
    SOURCES: {},
    INDICATORS: {
        "country_code": "segment",
        "global_avg_pct": "base_pct",
        "deviation_pp": "difference_pp",
    },
    GLOBALS: {
        "theme": "segment",
        "year_prev_pct": "base_pct",
        "change_pp": "difference_pp",
    },
    GENERATIONS: {"generation": "segment"},
    SECTORS: {"sector": "segment"},
}


def audit_sources(
    sources: DataFrame,
    indicators: DataFrame,
    markets: Sequence[Market],
    rules: Sequence[Rule],
) -> DataFrame:
    """Report unexplained nulls, unexpected countries, and missing countries and indicators per source.

    Covers every `source_code` in `sources` or the stored `indicators`, including null.
    """
    country_codes = [market.country_code for market in markets]
    indicator_codes = [rule.indicator_code for rule in rules]
    audit_inputs = (
        sources.select("source_code", "delivery_id"),
        indicators.select("source_code", "country_code").distinct(),
        indicators.groupBy("source_code", "indicator_code").agg(
            *named_columns(has_nulls=f"any({IS_UNEXPLAINED_NULL})")
        ),
    )

    def sorted_list_sql(column: str, condition: str) -> str:
        return f"sort_array(collect_list({column}) FILTER (WHERE {condition}))"

    def missing_codes_sql(column: str, expected: Sequence[str]) -> str:
        return f"array_except({string_array(sorted(expected))}, {sorted_list_sql(column, is_in(column, expected))})"

    aggregates = named_columns(
        delivery_id="max(delivery_id)",
        flagged="count_if(has_nulls) > 0",
        null_indicators=sorted_list_sql("indicator_code", "has_nulls"),
        unexpected_countries=sorted_list_sql(
            "country_code", f"NOT {is_in('country_code', country_codes)}"
        ),
        missing_countries=missing_codes_sql("country_code", country_codes),
        missing_indicators=missing_codes_sql("indicator_code", indicator_codes),
    )
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        audit_inputs,
    )
    return combined.groupBy("source_code").agg(*aggregates)


def deduplicate_sources(sources: DataFrame) -> DataFrame:
    """Deduplicate the stored sources by `source_code`, keeping the row with the lowest id."""
    return (
        sources.groupBy("source_code")
        .agg(*named_columns(source="min_by(struct(*), id)"))
        .select("source.*")
    )


def union_tables(tables: Mapping[StoreTable, DataFrame]) -> DataFrame:
    """Union the five data `tables` into a common schema, filling missing columns with null."""
    source_codes = tables[SOURCES].selectExpr("id AS source_id", "source_code")
    aligned_tables = []
    for table, aliases in _LISTING_ALIASES.items():
        rows = tables[table].withColumnsRenamed(aliases)
        if "source_code" not in rows.columns:
            rows = rows.join(source_codes, "source_id", "left")
        columns = {
            name: name if name in rows.columns else f"CAST(NULL AS {dtype})"
            for name, dtype in _LISTING_FIELDS.items()
        }
        aligned_tables.append(
            rows.select(*named_columns(table_name=quoted(table.name), **columns))
        )
    return reduce(DataFrame.union, aligned_tables)
