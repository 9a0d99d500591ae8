"""Tests for text normalization and regex searches. The malformed strings are synthetic."""

import random
import re

import pytest

from tallymill.functions.expressions import constant_table, named_columns, quoted
from tallymill.functions.patterns import (
    RegexSearch,
    longest_required_literal,
    lowercase_search_columns,
)
from tallymill.functions.text import normalize_text
from tests.support import collect_sorted_rows


def evaluate_on_texts(spark, texts, **expressions):
    input_df = constant_table(spark, ({"text": text} for text in texts), "text string")
    result_df = input_df.select(
        "*", *named_columns(**lowercase_search_columns("text"))
    ).select("text", *named_columns(**expressions))
    return {
        text: values[0] if len(values) == 1 else values
        for text, *values in collect_sorted_rows(result_df)
    }


def test_normalize_text_standardizes_punctuation_and_whitespace(spark):
    expected = {
        None: "",
        " \t\r\n": "",
        "don’t ‘go’ – or — do": "don't 'go' - or - do",
        "\u00a071%\u2009of\u3000\u0085Café  staff\n": "71% of Café staff",
        "PAY/\r\n Benefits and and/ or": "pay/benefits and and/ or",
        "zero\u200bwidth “stays”": "zero\u200bwidth “stays”",
    }
    assert evaluate_on_texts(spark, expected, clean=normalize_text("text")) == expected
    assert (
        evaluate_on_texts(spark, expected, clean=normalize_text(normalize_text("text")))
        == expected
    )


def test_sql_quoting_preserves_special_characters(spark):
    text = 'it\'s \\ \\% \\u0041 ${spark.app.name} "x"\n`y`'
    assert spark.range(1).selectExpr(quoted(text)).first()[0] == text


@pytest.mark.parametrize(
    ("pattern", "expected"),
    [
        ("([0-9]{1,3})% of (?:polled )?Workers agree", "workers agree"),
        (r"hiring plans \((\d+)%", "hiring plans ("),
        ("([0-9]+)%[^.]*in a café on Fridays", " on fridays"),
        ("colours? ([0-9]+)%", "colour"),
        ("long text{0,2}([0-9]+)%", "long tex"),
        ("(?:either|or) ([0-9]+)% agree", "% agree"),
        ("(?!a long warning)([0-9]+)% do", "% do"),
        ("[)|long class]x([0-9]+)%", "x"),
        ("left ([0-9]+)%|right", ""),
        ("(?x) spaced out ([0-9]+)%", ""),
        (r"\x41bc ([0-9]+)%", ""),
    ],
)
def test_longest_required_literal_returns_only_text_present_in_every_match(
    pattern, expected
):
    assert longest_required_literal(pattern) == expected


def test_regex_search_matches_python_re(spark):
    rng = random.Random(3)
    fragments = [
        "is",
        "k ",
        "s?",
        "(?:ik|é)",
        r"\.",
        "[^.]*",
        r"\s+",
        "É",
        "i{0,2}",
        r"\b",
        ".",
    ]
    patterns = [
        "".join(
            [
                *rng.choices(fragments, k=2),
                "([0-9]{1,3})%",
                *rng.choices(fragments, k=2),
            ]
        )
        for _ in range(40)
    ]
    tokens = ["is", "İS", "ıſ", "\u212a ", "k ", "é", ".", " ", "7%", "2050%", "😀"]
    texts = {"".join(rng.choices(tokens, k=25)) for _ in range(200)}
    number_exprs = {
        f"p{index}": RegexSearch("text", pattern).number
        for index, pattern in enumerate(patterns)
    }

    def extract_first_number(pattern, text):
        match = re.search(pattern, text, re.IGNORECASE)
        return match and float(match[1])

    expected = {
        text: [extract_first_number(pattern, text) for pattern in patterns]
        for text in texts
    }
    assert (
        sum(number is not None for numbers in expected.values() for number in numbers)
        > 500
    )
    assert evaluate_on_texts(spark, texts, **number_exprs) == expected


def test_truncation_flag_depends_only_on_matched_number(spark):
    search = RegexSearch("text", r"(\d{1,3})% agree")
    expected = {
        "12.5% agree": [5.0, True],
        "2050% agree": [50.0, True],
        "In 2025, 66% agree": [66.0, False],
        "Done.5% agree": [5.0, False],
        "7% agree, 1.5% agree": [7.0, False],
    }
    assert (
        evaluate_on_texts(
            spark, expected, number=search.number, cut=search.number_is_cut
        )
        == expected
    )
