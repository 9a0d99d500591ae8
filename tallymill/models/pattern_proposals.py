"""Propose regex patterns for wordings (normalised sentences) that the catalogue does not match.

Text matched by the existing patterns is used to learn which bigrams are specific to one indicator.
Each unmatched wording is assigned to an indicator by a majority vote of its bigrams, and the span from
those bigrams to the nearest percentage becomes the proposal. Proposals are adopted after manual review.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallymill.functions.expressions import coalesce_of, named_columns, quoted
from tallymill.functions.patterns import (
    IGNORE_CASE,
    RegexSearch,
    lowercase_search_columns,
)
from tallymill.operators.extraction import explode_by_rule
from tallymill.operators.pattern_audit import flag_matched_sentences, normalize_sentence
from tallymill.sources.catalogue import Rule
from tallymill.workspace import materialize

# A bigram is discriminative if it occurs at least this often, and nearly always with the same indicator.
MIN_OCCURRENCES = 3
MIN_PURITY = 0.9

CAPTURED_NUMBER = "([0-9]{1,3})"

_OUTER_PUNCTUATION = r"^\P{L}+|\P{L}+$"
_REGEX_METACHARACTERS = r"[\\.^$|?*+()\[\]{}]"
_ESCAPE_REPLACEMENT = r"\\$0"
# Replaces every number in a wording, so no other digits remain.
_NUMBER_TOKEN = "0"
# Marks the percentage to capture. Safe because normalised text contains no line breaks.
_PLACEHOLDER = "\n"
_OUTER_NON_LETTERS = r"\A[^\p{L}\n]+|[^\p{L}\n]+\z"


def propose_patterns(sentences: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per indicator and proposed `pattern`, with its unmatched sentence count and an example.

    `confidence` is the fraction of discriminative bigrams that voted for the indicator, taking the minimum
    over the pattern's wordings. `n_words` is the pattern's length in words; the longer it is, the less
    likely the phrase and the percentage are related.
    """
    sentence_counts = materialize(
        flag_matched_sentences(sentences, rules)
        .groupBy("sentence", "is_claimed")
        .count(),
        "sentences",
    )
    unmatched = (
        sentence_counts.filter("NOT is_claimed")
        .select(
            "*", *named_columns(wording=normalize_sentence("sentence", _NUMBER_TOKEN))
        )
        .groupBy("wording")
        .agg(
            *named_columns(
                wording_id="md5(wording)",
                n_sentences="sum(count)",
                example="min(sentence)",
            )
        )
    )
    votes = _vote_on_indicators(
        unmatched,
        _find_discriminative_bigrams(sentence_counts.filter("is_claimed"), rules),
    )
    assigned = unmatched.join(votes.filter("confidence > 0.5"), "wording_id")
    example_value = f"try_cast(regexp_extract(example_sentence, '{IGNORE_CASE}' || pattern, 1) AS double)"
    return (
        _with_pattern(assigned)
        .groupBy("indicator_code", "pattern")
        .agg(
            *named_columns(
                n_sentences="sum(n_sentences)",
                n_wordings="count(*)",
                confidence="min(confidence)",
                example_sentence="max(struct(n_sentences, example)).example",
            )
        )
        .select(
            "*",
            *named_columns(
                example_pct=example_value, n_words="size(split(pattern, ' '))"
            ),
        )
    )


def _vote_on_indicators(
    unmatched: DataFrame, discriminative_bigrams: DataFrame
) -> DataFrame:
    """For each `wording_id`, return the indicator with the most discriminative bigrams and their word span."""
    top_indicator = "max(struct(votes, indicator_code, first_word, last_word))"
    return (
        _explode_bigrams(unmatched, "wording_id")
        .join(discriminative_bigrams, "pair")
        .groupBy("wording_id", "indicator_code")
        .agg(
            *named_columns(
                votes="count(*)",
                first_word="min(position)",
                last_word="max(position) + 1",
            )
        )
        .groupBy("wording_id")
        .agg(*named_columns(best=top_indicator, confidence="max(votes) / sum(votes)"))
        .select("wording_id", "confidence", "best.*")
    )


def _find_discriminative_bigrams(
    matched_sentences: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return each discriminative bigram (`pair`) with its `indicator_code`.

    Only the matched span is used, because the rest of the sentence may be page boilerplate.
    """
    match_exprs = (
        coalesce_of(
            RegexSearch("sentence", pattern).whole_match for pattern in rule.patterns
        )
        for rule in rules
    )
    prepared = matched_sentences.select(
        "*", *named_columns(**lowercase_search_columns("sentence"))
    )
    matches = explode_by_rule(
        prepared, rules, match_exprs, "string", keep=["count"]
    ).filter("found IS NOT NULL")
    wording_columns = named_columns(wording=normalize_sentence("found", _NUMBER_TOKEN))
    wording_counts = matches.groupBy("indicator_code", *wording_columns).agg(
        *named_columns(count="sum(count)")
    )
    return (
        _explode_bigrams(wording_counts, "indicator_code", "count")
        .groupBy("pair", "indicator_code")
        .agg(*named_columns(n="sum(count)"))
        .groupBy("pair")
        .agg(*named_columns(top="max(struct(n, indicator_code))", n_all="sum(n)"))
        .filter(f"top.n >= {MIN_OCCURRENCES} AND top.n >= {MIN_PURITY} * n_all")
        .select("pair", "top.indicator_code")
    )


def _explode_bigrams(wordings: DataFrame, *keep_columns: str) -> DataFrame:
    """Explode each `wording` into one row per bigram (`pair`), with the `position` of its first word."""
    word = f"nullif(regexp_replace(token, {quoted(_OUTER_PUNCTUATION)}, ''), '')"
    bigrams = "transform(words, (word, i) -> word || ' ' || get(words, i + 1))"
    return (
        wordings.select(
            "*",
            *named_columns(words=f"transform(split(wording, ' '), token -> {word})"),
        )
        .selectExpr(*keep_columns, f"posexplode({bigrams}) AS (position, pair)")
        .filter("pair IS NOT NULL")
    )


def _with_pattern(assigned: DataFrame) -> DataFrame:
    """Add a regex `pattern` spanning the words `first_word`..`last_word` and the nearest percentage."""
    nearest_pct_position = f"""array_min(transform(tokens, (token, i) -> if(contains(token, '{_NUMBER_TOKEN}%'),
        struct(greatest(first_word - i, i - last_word) AS distance, i AS position), NULL))).position"""
    masked_token = (
        f"regexp_replace(token, '{_NUMBER_TOKEN}%.*', {quoted(_PLACEHOLDER)})"
    )
    masked_tokens = (
        f"transform(tokens, (token, i) -> if(i = number, {masked_token}, token))"
    )
    start = "least(first_word, number)"
    end = "greatest(last_word, number)"
    span = f"array_join(slice({masked_tokens}, {start} + 1, {end} - {start} + 1), ' ')"
    trimmed = f"regexp_replace({span}, {quoted(_OUTER_NON_LETTERS)}, '')"
    escaped = f"regexp_replace({trimmed}, {quoted(_REGEX_METACHARACTERS)}, {quoted(_ESCAPE_REPLACEMENT)})"
    pattern = f"replace(replace({escaped}, '{_NUMBER_TOKEN}', '[0-9]+'), {quoted(_PLACEHOLDER)}, '{CAPTURED_NUMBER}%')"
    return (
        assigned.select("*", *named_columns(tokens="split(wording, ' ')"))
        .select("*", *named_columns(number=nearest_pct_position))
        .select("*", *named_columns(pattern=pattern))
    )
