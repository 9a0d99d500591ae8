"""Extract indicator values from market pages using each rule's ordered patterns.

All rules are applied to a page in one projection. A rule short-circuits at the first matching
pattern, so later patterns and the whole-page fallback are only evaluated when earlier ones fail.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallymill.functions.expressions import (
    array_of,
    constant_rows,
    coalesce_of,
    named_columns,
    quoted,
    share_pct,
    struct_of,
)
from tallymill.functions.patterns import RegexSearch, lowercase_search_columns
from tallymill.functions.percentages import (
    IS_NOT_REPORTED,
    NOT_REPORTED,
    IS_UNEXPLAINED_NULL,
)
from tallymill.functions.text import normalize_text
from tallymill.operators.layout import COLUMN_NUMBERS, COLUMN_TEXTS, with_print_columns
from tallymill.operators.page_markets import select_market_pages
from tallymill.sources.catalogue import Market, Rule, to_sql_array_literal
from tallymill.sources.schemas import MARKET_COLUMNS

# Predicate that requires a row's `country_code` and its rule's `absent_in` and `only_in` columns.
NOT_ASKED = "coalesce(array_contains(absent_in, country_code) OR NOT array_contains(only_in, country_code), false)"


class MatchAttempt(NamedTuple):
    """A single rule pattern applied to one of a page's text columns."""

    found_in: str
    pattern_no: int
    search: RegexSearch


def iter_match_attempts(rule: Rule) -> Iterator[MatchAttempt]:
    """Yield a rule's searches in priority order: every pattern on its print column, then on the whole page."""
    search_targets = [("page", "whole_page")]
    if rule.page_column in COLUMN_NUMBERS:
        search_targets.insert(0, ("column", f"column_{rule.page_column}"))
    for found_in, text_column in search_targets:
        for pattern_no, pattern in enumerate(rule.patterns, 1):
            yield MatchAttempt(found_in, pattern_no, RegexSearch(text_column, pattern))


def explode_by_rule(
    pages: DataFrame,
    rules: Sequence[Rule],
    result_exprs: Iterable[str],
    result_type: str,
    keep: Sequence[str],
    rule_fields: str = "indicator_code string",
) -> DataFrame:
    """Return one row per page and rule, with the page's `keep` columns, the DDL `rule_fields`, and `found`.

    `result_exprs` holds one SQL expression per rule, in rule order, that computes `found` from a page.
    """
    results_array = array_of(result_type, result_exprs)
    zipped = f"zip_with({to_sql_array_literal(rules, rule_fields)}, {results_array}, (rule, found) -> {struct_of('rule', 'found')})"
    return pages.selectExpr(*keep, f"inline({zipped})").select(*keep, "rule.*", "found")


def extract_indicators(
    pages: DataFrame,
    words: DataFrame,
    markets: Sequence[Market],
    rules: Sequence[Rule],
    keep: Sequence[str] = ("page_id", "delivery_id"),
) -> DataFrame:
    """Return the page's `keep` columns and the nine market columns in long format, one row per market page and rule.

    Every missing value is flagged in `extraction_note`. Where the question was not asked, the value
    is set to null even if a pattern matched, since the matched sentence is about something else.
    """
    matches = explode_by_rule(
        _with_texts(select_market_pages(pages, markets), words),
        rules,
        (
            coalesce_of(attempt.search.number for attempt in iter_match_attempts(rule))
            for rule in rules
        ),
        "double",
        keep=[*keep, "country_name", "country_code", "page_number"],
        rule_fields="""indicator_code string, indicator_label string, respondent_type string,
            global_avg_pct double, absent_in array<string>, only_in array<string>, override_note string""",
    )
    note_expr = f"CASE WHEN {NOT_ASKED} THEN override_note WHEN found IS NULL THEN '{NOT_REPORTED}' ELSE '' END"
    extracted = matches.select(
        "*",
        *named_columns(
            value_pct=f"if({NOT_ASKED}, NULL, found)", extraction_note=note_expr
        ),
    )
    return extracted.select(*keep, *MARKET_COLUMNS)


def trace_provenance(
    pages: DataFrame, words: DataFrame, markets: Sequence[Market], rules: Sequence[Rule]
) -> DataFrame:
    """Return the location, pattern number, matched text and value for each market page and rule with a match."""

    def build_provenance_expr(attempt: MatchAttempt) -> str:
        origin_fields = {
            "found_in": quoted(attempt.found_in),
            "pattern_no": str(attempt.pattern_no),
        }
        return attempt.search.if_found(
            struct_of(
                **origin_fields, matched_text="matched", value_pct=attempt.search.number
            )
        )

    matches = explode_by_rule(
        _with_texts(select_market_pages(pages, markets), words),
        rules,
        (
            coalesce_of(map(build_provenance_expr, iter_match_attempts(rule)))
            for rule in rules
        ),
        "struct<found_in string, pattern_no int, matched_text string, value_pct double>",
        keep=["page_id"],
    )
    return matches.filter("found IS NOT NULL").select(
        "page_id", "indicator_code", "found.*"
    )


def compute_coverage(
    reports: DataFrame,
    extracted: DataFrame,
    markets: Sequence[Market],
    rules: Sequence[Rule],
) -> DataFrame:
    """Count the markets with an extracted value for each report and rule."""
    counts = extracted.groupBy("delivery_id", "indicator_code").agg(
        *named_columns(
            n_filled="count(DISTINCT if(value_pct IS NULL, NULL, country_code))",
            n_marked=f"count_if({IS_NOT_REPORTED})",
        )
    )
    coverage_expr = f"CASE n_filled WHEN 0 THEN 'empty' WHEN {len(markets)} THEN 'full' ELSE 'partial' END"
    return (
        reports.selectExpr(
            "delivery_id",
            f"inline({to_sql_array_literal(rules, 'indicator_code string')})",
        )
        .join(counts, ["delivery_id", "indicator_code"], "left")
        .fillna(0, ["n_filled", "n_marked"])
        .select(
            "*",
            *named_columns(
                n_missing=f"{len(markets)} - n_filled", coverage=coverage_expr
            ),
        )
    )


def compute_totals(extracted: DataFrame) -> DataFrame:
    """Count filled, not-reported and unexplained null cells per delivery, with a grand total under a null id."""
    return extracted.rollup("delivery_id").agg(
        *named_columns(
            n_rows="count(*)",
            n_filled="count(value_pct)",
            filled_pct=share_pct("count(value_pct)", "count(*)"),
            n_marked=f"count_if({IS_NOT_REPORTED})",
            n_real_nulls=f"count_if({IS_UNEXPLAINED_NULL})",
        )
    )


def build_extract_header() -> str:
    """Build the `file_columns` expression for an extract, so it can be validated like a delivered market file."""
    dtypes = {"value_pct": "float", "global_avg_pct": "float", "page_number": "integer"}
    columns = (
        {"name": name, "dtype": dtypes.get(name, "text")} for name in MARKET_COLUMNS
    )
    return constant_rows(columns, "name string, dtype string")


def _with_texts(pages: DataFrame, words: DataFrame) -> DataFrame:
    """Add every text column that a match attempt may reference. Print columns are null for a page without words."""
    return (
        with_print_columns(pages, words)
        .select("*", *named_columns(whole_page=normalize_text("page_text")))
        .select(
            "*", *named_columns(**lowercase_search_columns("whole_page", *COLUMN_TEXTS))
        )
    )
