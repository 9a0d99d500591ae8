"""Audit the pattern catalogue: usage statistics, ambiguous matches and unmatched sentences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallymill.functions.expressions import (
    array_of,
    constant_table,
    prevent_inlining,
    coalesce_of,
    named_columns,
    quoted,
    struct_of,
)
from tallymill.functions.patterns import RegexSearch, lowercase_search_columns
from tallymill.functions.text import normalize_text
from tallymill.operators.extraction import iter_match_attempts, explode_by_rule
from tallymill.operators.layout import (
    COLUMN_TEXTS,
    build_page_columns,
    with_print_columns,
)
from tallymill.sources.catalogue import Rule

_SENTENCE_BREAK = r"(?<=\.) "


def normalize_sentence(sentence: str, placeholder: str = "#") -> str:
    """Return SQL that lowercases `sentence` and replaces digit runs with `placeholder`, for grouping by wording."""
    return f"regexp_replace(lower({sentence}), '[0-9]+', '{placeholder}')"


def flag_matched_sentences(sentences: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add `is_claimed`, which is true if any pattern of any rule matches within `sentence`."""
    match_exprs = (
        RegexSearch("sentence", pattern).if_found("true")
        for rule in rules
        for pattern in rule.patterns
    )
    search_input = sentences.select(
        "*", *named_columns(**lowercase_search_columns("sentence"))
    )
    return search_input.select(
        *sentences.columns,
        *named_columns(
            is_claimed=prevent_inlining(coalesce_of([*match_exprs, "false"]))
        ),
    )


def pattern_usage(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count the pages where each pattern matches, is its rule's first match, or disagrees with that match's value."""
    page_texts = pages.select(*named_columns(text=normalize_text("page_text"))).select(
        "*", *named_columns(**lowercase_search_columns("text"))
    )
    value_exprs = (
        array_of(
            "double", (RegexSearch("text", pattern).number for pattern in rule.patterns)
        )
        for rule in rules
    )
    counts = (
        explode_by_rule(page_texts, rules, value_exprs, "array<double>", keep=[])
        .select("*", *named_columns(winning_number="get(array_compact(found), 0)"))
        .select("*", *named_columns(winner_no="array_position(found, winning_number)"))
        .selectExpr("*", "posexplode(found) AS (position, number)")
        .groupBy("indicator_code", *named_columns(pattern_no="position + 1"))
        .agg(
            *named_columns(
                n_matched="count(number)",
                n_won="count_if(position + 1 = winner_no)",
                n_disagree="count_if(number != winning_number)",
            )
        )
    )
    patterns = (
        {"indicator_code": rule.indicator_code, "pattern_no": position + 1}
        for rule in rules
        for position in range(len(rule.patterns))
    )
    catalogue = constant_table(
        pages.sparkSession, patterns, "indicator_code string, pattern_no int"
    )
    return catalogue.join(counts, ["indicator_code", "pattern_no"], "left").fillna(0)


def ambiguous_matches(
    pages: DataFrame, words: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return print column matches that span multiple percentages or start in the middle of a number."""

    def build_ambiguity_expr(search: RegexSearch) -> str:
        n_percent_signs = "regexp_count(matched, '%')"
        details = struct_of(
            value_pct=search.number,
            n_percent_signs=n_percent_signs,
            cut_number=search.number_is_cut,
        )
        # The outer struct makes coalesce stop at the first match, whether or not it is ambiguous.
        return search.if_found(
            struct_of(
                doubt=f"if({n_percent_signs} > 1 OR {search.number_is_cut}, {details}, NULL)"
            )
        )

    matches = explode_by_rule(
        with_print_columns(pages, words).select(
            "*", *named_columns(**lowercase_search_columns(*COLUMN_TEXTS))
        ),
        rules,
        (
            coalesce_of(
                build_ambiguity_expr(a.search)
                for a in iter_match_attempts(rule)
                if a.found_in == "column"
            )
            for rule in rules
        ),
        "struct<doubt struct<value_pct double, n_percent_signs int, cut_number boolean>>",
        keep=["page_id"],
    )
    return matches.filter("found.doubt IS NOT NULL").select(
        "page_id", "indicator_code", "found.doubt.*"
    )


def extract_percentage_sentences(words: DataFrame) -> DataFrame:
    """Return `page_id` and `sentence` for each print column sentence that contains a percentage."""
    return (
        build_page_columns(words)
        .select(
            "page_id",
            *named_columns(column_text=f"explode({array_of('string', COLUMN_TEXTS)})"),
        )
        .select(
            "page_id",
            *named_columns(
                sentence=f"explode(split(column_text, {quoted(_SENTENCE_BREAK)}))"
            ),
        )
        .filter("sentence RLIKE '[0-9]%'")
    )


def count_unmatched_wordings(words: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count the percentage sentences that no pattern matches, grouped by normalised wording."""
    return (
        flag_matched_sentences(extract_percentage_sentences(words), rules)
        .filter("NOT is_claimed")
        .groupBy(*named_columns(wording=normalize_sentence("sentence")))
        .agg(
            *named_columns(
                n_sentences="count(*)",
                n_pages="count(DISTINCT page_id)",
                example_page_id="min(page_id)",
            )
        )
    )
