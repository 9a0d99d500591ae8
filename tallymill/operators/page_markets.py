"""Map report pages to markets by exact match on country name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallymill.functions.expressions import (
    is_in,
    look_up,
    named_columns,
    quoted,
    struct_of,
    string_array,
)
from tallymill.functions.text import normalize_text
from tallymill.sources.catalogue import Market, to_sql_array_literal


def select_market_pages(pages: DataFrame, markets: Sequence[Market]) -> DataFrame:
    """Return pages whose `country_name` exactly matches a market, adding its `country_code`."""
    return pages.filter(_is_market_sql(markets)).select(
        "*", *named_columns(country_code=_country_code_sql(markets))
    )


def find_unknown_market_pages(pages: DataFrame, markets: Sequence[Market]) -> DataFrame:
    """Return pages that extraction skips because the country name is misspelt, unrecognised or missing."""
    return pages.filter(f"NOT coalesce({_is_market_sql(markets)}, false)")


def check_market_pages(
    reports: DataFrame, pages: DataFrame, markets: Sequence[Market]
) -> DataFrame:
    """Check that each report has exactly one page for every expected or observed country name."""
    market_names = string_array(_codes_by_name(markets))
    expected = reports.select(
        "delivery_id", *named_columns(country_name=f"explode({market_names})")
    )
    observed = (
        pages.filter("country_name IS NOT NULL")
        .groupBy("delivery_id", "country_name")
        .agg(*named_columns(n="count(*)", first_page="min(page_number)"))
        .join(reports, "delivery_id", "left_semi")
    )
    finding = f"""CASE WHEN NOT {_is_market_sql(markets)} THEN 'unknown'
        WHEN n IS NULL THEN 'no_page' WHEN n = 1 THEN 'ok' ELSE 'repeated' END"""
    return expected.join(observed, ["delivery_id", "country_name"], "full").select(
        "delivery_id",
        "country_name",
        *named_columns(
            country_code=_country_code_sql(markets), n_pages="coalesce(n, 0)"
        ),
        "first_page",
        *named_columns(finding=finding),
    )


def suggest_name_corrections(pages: DataFrame, markets: Sequence[Market]) -> DataFrame:
    """Fuzzy match each unknown country name to the closest market within the edit distance threshold.

    Case and surrounding whitespace are ignored. One edit is allowed per four characters of the market name.
    """
    normalized_name = f"lower({normalize_text('country_name')})"
    edit_distance = f"nullif(levenshtein({normalized_name}, lower(m.country_name), int(length(m.country_name) / 4)), -1)"
    candidate = struct_of(
        n_edits=edit_distance,
        country_code="m.country_code",
        market_name="m.country_name",
    )
    candidates = f"transform({to_sql_array_literal(markets, 'country_code string, country_name string')}, m -> {candidate})"
    return (
        find_unknown_market_pages(pages.filter("country_name IS NOT NULL"), markets)
        .groupBy("country_name")
        .agg(
            *named_columns(
                n_pages="count(*)", n_deliveries="count(DISTINCT delivery_id)"
            )
        )
        .select(
            "*",
            *named_columns(
                nearest=f"array_min(filter({candidates}, near -> near.n_edits IS NOT NULL))"
            ),
        )
        .select("*", "nearest.country_code", "nearest.market_name", "nearest.n_edits")
        .drop("nearest")
    )


def _codes_by_name(markets: Sequence[Market]) -> dict[str, str]:
    return {market.country_name: market.country_code for market in reversed(markets)}


def _is_market_sql(markets: Sequence[Market]) -> str:
    return is_in("country_name", _codes_by_name(markets))


def _country_code_sql(markets: Sequence[Market]) -> str:
    code_literals = {
        name: quoted(code) for name, code in _codes_by_name(markets).items()
    }
    return look_up("country_name", code_literals, otherwise="CAST(NULL AS string)")
