"""Completeness checks for the columns, countries, indicators and cells of market files.

`files` are rows of the deliveries table and `rows` are market rows. Rows are aggregated before they
are joined to the expected grid, which is exploded from literals and needs no join of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallymill.functions import headers
from tallymill.functions.expressions import (
    constant_rows,
    is_in,
    named_columns,
    string_array,
)
from tallymill.functions.percentages import IS_NOT_REPORTED, IS_UNEXPLAINED_NULL
from tallymill.functions.statuses import derive_status
from tallymill.operators.extraction import NOT_ASKED
from tallymill.sources.catalogue import Market, Rule, to_sql_array_literal
from tallymill.sources.schemas import MARKET_COLUMNS, MARKET_PERCENTAGES

COVERAGE_PREDICATES = {
    "n_filled": "value_pct IS NOT NULL",
    "n_marked": IS_NOT_REPORTED,
    "n_real_nulls": IS_UNEXPLAINED_NULL,
}

_BITS_PER_MASK = 64


def inspect_headers(files: DataFrame) -> DataFrame:
    """Return each file's `missing_columns`, `extra_columns`, and whether both percentage columns are floats."""
    return files.select(
        "delivery_id",
        *named_columns(
            missing_columns=headers.missing_columns(MARKET_COLUMNS),
            extra_columns=headers.extra_columns(MARKET_COLUMNS),
            types_ok=headers.all_float(MARKET_PERCENTAGES),
        ),
    )


def check_structure(
    files: DataFrame, rows: DataFrame, markets: Sequence[Market], rules: Sequence[Rule]
) -> DataFrame:
    """Return the header checks with a status. The row count is informational and never affects the status."""
    return (
        inspect_headers(files)
        .join(rows.groupBy("delivery_id").count(), "delivery_id", "left")
        .select(
            "*",
            *named_columns(
                n_rows="coalesce(count, 0)",
                n_expected=f"{len(markets) * len(rules)}L",
                status=derive_status(
                    error="size(missing_columns) > 0", warning="NOT types_ok"
                ),
            ),
        )
        .drop("count")
    )


def find_code_mismatches(
    files: DataFrame, rows: DataFrame, markets: Sequence[Market], rules: Sequence[Rule]
) -> DataFrame:
    """Return the 'missing' and 'extra' country and indicator codes of each file."""
    expected_codes = [
        {"dimension": "country", "code": market.country_code} for market in markets
    ]
    expected_codes += [
        {"dimension": "indicator", "code": rule.indicator_code} for rule in rules
    ]
    expected = files.selectExpr(
        "delivery_id",
        f"inline({constant_rows(expected_codes, 'dimension string, code string')})",
        "true AS is_expected",
    )
    join_keys = ["delivery_id", "dimension", "code"]
    countries, indicators = (
        rows.select(
            "delivery_id",
            *named_columns(dimension=f"'{dimension}'", code=f"{dimension}_code"),
        )
        for dimension in ("country", "indicator")
    )
    actual = (
        countries.union(indicators)
        .filter("code IS NOT NULL")
        .groupBy(*join_keys)
        .count()
        .join(files.select("delivery_id"), "delivery_id")
    )
    return (
        expected.join(actual, join_keys, "full")
        .filter("count IS NULL OR is_expected IS NULL")
        .select(
            *join_keys,
            *named_columns(
                finding="if(count IS NULL, 'missing', 'extra')",
                n_rows="coalesce(count, 0)",
            ),
        )
    )


def indicator_coverage(
    files: DataFrame, rows: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Check coverage per file and rule: unexplained nulls are an error, more marked gaps than `known_gaps` a warning."""
    count_exprs = named_columns(
        **{
            name: f"count_if({predicate})"
            for name, predicate in COVERAGE_PREDICATES.items()
        }
    )
    null_country = named_columns(
        null_country=f"if({IS_UNEXPLAINED_NULL}, country_code, NULL)"
    )
    return grade_coverage(
        files,
        rows.groupBy("delivery_id", "indicator_code", *null_country).agg(*count_exprs),
        rules,
    )


def grade_coverage(
    files: DataFrame, partial_counts: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Compute `indicator_coverage` from partial counts of `COVERAGE_PREDICATES`.

    Each `null_country` must appear only once per file and indicator.
    """
    indicator_keys = ["delivery_id", "indicator_code"]
    sum_exprs = {name: f"sum({name})" for name in COVERAGE_PREDICATES}
    counts = partial_counts.groupBy(*indicator_keys).agg(
        *named_columns(**sum_exprs, countries="collect_list(null_country)")
    )
    # Force a sort-merge join: the counts compress so well that Spark would underestimate their size and broadcast them.
    return (
        files.selectExpr(
            "delivery_id",
            f"inline({to_sql_array_literal(rules, 'indicator_code string, known_gaps int')})",
        )
        .join(counts.hint("merge"), indicator_keys, "left")
        .fillna(0, list(COVERAGE_PREDICATES))
        .select(
            *indicator_keys,
            *COVERAGE_PREDICATES,
            *named_columns(null_countries="coalesce(sort_array(countries), array())"),
            "known_gaps",
            *named_columns(
                status=derive_status(
                    error="n_real_nulls > 0", warning="n_marked > known_gaps"
                )
            ),
        )
    )


def missing_cells(
    files: DataFrame, rows: DataFrame, markets: Sequence[Market], rules: Sequence[Rule]
) -> DataFrame:
    """Return every cell of the market-by-indicator grid for which a file has no value, with the reason.

    Most cells are filled, so they are shuffled as one bit each: per file and indicator,
    bitmasks record which markets have a value.
    """
    country_codes = [market.country_code for market in markets]
    known_market_rows = rows.filter(is_in("country_code", country_codes))
    mask_exprs = ", ".join(
        f"bit_or(if(market_no DIV {_BITS_PER_MASK} = {mask_no}, shiftleft(1L, market_no % {_BITS_PER_MASK}), 0))"
        for mask_no in range(len(country_codes) // _BITS_PER_MASK + 1)
    )
    filled_masks = (
        known_market_rows.filter("value_pct IS NOT NULL")
        .select(
            "*",
            *named_columns(
                market_no=f"CAST(array_position({string_array(country_codes)}, country_code) - 1 AS int)"
            ),
        )
        .groupBy("delivery_id", "indicator_code")
        .agg(*named_columns(masks=f"array({mask_exprs})"))
    )
    cell_keys = ["delivery_id", "country_code", "indicator_code"]
    null_cells = (
        known_market_rows.filter("value_pct IS NULL")
        .groupBy(*cell_keys)
        .agg(*named_columns(n="count(*)", all_marked=f"every({IS_NOT_REPORTED})"))
    )
    rule_fields = (
        "indicator_code string, absent_in array<string>, only_in array<string>"
    )
    reason_expr = f"""CASE WHEN n IS NULL THEN 'no_row' WHEN NOT all_marked THEN 'real_null'
        WHEN {NOT_ASKED} THEN 'not_asked' ELSE 'not_reported' END"""
    return (
        files.selectExpr(
            "delivery_id", f"inline({to_sql_array_literal(rules, rule_fields)})"
        )
        .join(filled_masks, ["delivery_id", "indicator_code"], "left")
        .selectExpr(
            "*",
            f"posexplode({string_array(country_codes)}) AS (market_no, country_code)",
        )
        .filter(
            f"masks IS NULL OR getbit(masks[market_no DIV {_BITS_PER_MASK}], market_no % {_BITS_PER_MASK}) = 0"
        )
        .join(null_cells, cell_keys, "left")
        .select(*cell_keys, *named_columns(n_rows="coalesce(n, 0)", reason=reason_expr))
    )
