"""Tests for extraction audits and published tables on small inputs with hand-computed expected results."""

from tallymill.plans.extraction import jobs as extraction
from tests.support import (
    delivery,
    make_market,
    make_page,
    collect_sorted_rows,
    make_rule,
    make_positioned_words,
)

MARKETS = [make_market("NA", "Navarel"), make_market("AD", "Adria")]
AGREE_PATTERN = "([0-9]{1,3})% agree"


def test_pages_are_matched_to_markets_by_their_exact_name(spark, data):
    pages = [
        make_page(4, "Navarel"),
        make_page(2, "Navarel"),
        make_page(3, "adria"),
        make_page(1, None),
        make_page(5, "Adria", delivery_id=2),
    ]
    data_dir = data(
        markets=MARKETS,
        deliveries=[delivery(1, kind="report"), delivery(2, kind="report")],
        report_pages=pages,
    )
    assert collect_sorted_rows(extraction.page_market_lookup(spark, data_dir)) == [
        (1, "Adria", "AD", 0, None, "no_page"),
        (1, "Navarel", "NA", 2, 2, "repeated"),
        (1, "adria", None, 1, 3, "unknown"),
        (2, "Adria", "AD", 1, 5, "ok"),
        (2, "Navarel", "NA", 0, None, "no_page"),
    ]


def test_coverage_counts_market_with_multiple_pages_once(spark, data):
    pages = [
        make_page(1, "Navarel", "1% agree, 2% leave"),
        make_page(2, "Navarel", "3% leave"),
        make_page(3, "Adria", "4% agree"),
    ]
    data_dir = data(
        markets=MARKETS,
        indicator_rules=[
            make_rule("a", AGREE_PATTERN),
            make_rule("b", "([0-9]{1,3})% leave"),
        ],
        deliveries=[delivery(1, kind="report"), delivery(2, kind="report")],
        report_pages=pages,
    )
    assert collect_sorted_rows(extraction.extraction_coverage(spark, data_dir)) == [
        (1, "a", 2, 1, 0, "full"),
        (1, "b", 1, 1, 1, "partial"),
        (2, "a", 0, 0, 2, "empty"),
        (2, "b", 0, 0, 2, "empty"),
    ]


def test_pattern_usage_counts_conflicting_matches_of_shadowed_pattern(spark, data):
    texts = [
        "7% AGREE",
        "9% left and 7% agree",
        "9% left and 7% agree",
        "5% do agree",
        None,
    ]
    data_dir = data(
        indicator_rules=[
            make_rule(
                "a", AGREE_PATTERN, "([0-9]{1,3})%[^.]*agree", "([0-9]{1,3})% never"
            )
        ],
        report_pages=[
            make_page(number, None, text) for number, text in enumerate(texts)
        ],
    )
    assert collect_sorted_rows(extraction.pattern_usage(spark, data_dir)) == [
        ("a", 1, 3, 3, 0),
        ("a", 2, 4, 1, 2),
        ("a", 3, 0, 0, 0),
    ]


def test_unmatched_sentences_are_grouped_ignoring_case_numbers_and_duplicate_word_rows(
    spark, data
):
    words = (
        make_positioned_words(
            1, "7% agree. Only 12.5% Stay. only 3.0% stay. No figure 5 %."
        )
        * 2
    )
    words += make_positioned_words(2, "", "ONLY 1.1% stay.")
    unmatched_df = extraction.unclaimed_percentages(
        spark, data(indicator_rules=[make_rule("a", AGREE_PATTERN)], page_words=words)
    )
    assert collect_sorted_rows(unmatched_df, "wording", "n_sentences", "n_pages") == [
        ("only #.#% stay.", 3, 2)
    ]


def test_layout_profile_handles_words_at_column_borders(spark, data):
    word_positions = [
        (1, 40.0),
        (1, 449.5),
        (2, 450.0),
        (2, 479.5),
        (1, 480.0),
        (1, 930.0),
        (1, 930.0),
        (2, 960.0),
    ]
    words = [
        {
            "page_id": page_id,
            "source_code": "S",
            "seq": seq,
            "word": "w",
            "x0": x0,
            "top": 0.0,
        }
        for seq, (page_id, x0) in enumerate(word_positions)
    ]
    assert collect_sorted_rows(
        extraction.source_layout_profile(spark, data(page_words=[*words, words[3]]))
    ) == [
        ("S", 1, 4, 2, 449.75, 40.0, 2),
        ("S", 2, 3, 1, 930.0, 930.0, 2),
        ("S", 3, 1, 1, 960.0, 960.0, 0),
    ]
