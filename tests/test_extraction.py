"""Tests for word ordering, pattern precedence and extraction job outputs."""

import re

from tallymill.plans.extraction import jobs
from tallymill.sources.schemas import MARKET_COLUMNS
from tests.support import (
    make_market,
    make_page,
    read_csv,
    collect_sorted_rows,
    make_rule,
    make_positioned_words,
)

MARKETS = [make_market("NA", "Navarel"), make_market("AD", "Aldrovia")]
AGREE_RULE = make_rule(
    "talent_agree", "([0-9]{1,3})% agree", "([0-9]{1,3})%[^.]*in favour", page_column=2
)


def test_words_are_ordered_by_column_line_and_position(spark, data):
    word_positions = [
        ("second", 20.0, 12.4),
        ("first", 10.0, 12.5),
        ("fifth", 1.0, 17.5),
        ("third", 479.9, 12.6),
        ("fourth", 479.9, 17.4),
        ("left", 480.0, 0.0),
        ("right", 959.9, -1.0),
    ]
    words = [
        {
            "page_id": 1,
            "source_code": "S",
            "seq": seq,
            "word": word,
            "x0": x0,
            "top": top,
        }
        for seq, (word, x0, top) in enumerate(word_positions)
    ]
    data_dir = data(
        report_pages=[make_page(1, None)],
        page_words=[
            *reversed(words),
            words[0],
            *make_positioned_words(9, "no such page"),
        ],
    )
    assert collect_sorted_rows(jobs.page_column_text(spark, data_dir)) == [
        (1, 1, 5, "first second third fourth fifth"),
        (1, 2, 2, "left right"),
        (1, 3, 0, ""),
    ]


def test_extraction_prefers_column_matches_and_earlier_patterns(spark, data):
    data_dir = data(
        markets=MARKETS,
        indicator_rules=[AGREE_RULE],
        report_pages=[
            make_page(page_id, "Navarel", "10% agree") for page_id in (1, 2, 3, 4)
        ]
        + [make_page(5, "Navarel")],
        page_words=[
            *make_positioned_words(1, "", "20% are in favour. 30% agree."),
            *make_positioned_words(2, "", "Of 83% asked, 36% are in favour."),
            *make_positioned_words(3, "40% agree", "Nothing here."),
        ],
    )
    assert collect_sorted_rows(
        jobs.extraction_provenance(spark, data_dir).drop("indicator_code")
    ) == [
        (1, "column", 1, "30% agree", 30.0),
        (2, "column", 2, "83% asked, 36% are in favour", 83.0),
        (3, "page", 1, "10% agree", 10.0),
        (4, "page", 1, "10% agree", 10.0),
    ]


def test_market_extract_writes_sorted_files_and_overwrites_on_rerun(spark, data, out):
    not_asked_rule = AGREE_RULE | {
        "indicator_code": "talent_a",
        "absent_in": ["NA"],
        "override_note": "not in RM — not asked",
    }
    catalogue = {"markets": MARKETS, "indicator_rules": [AGREE_RULE, not_asked_rule]}
    jobs.market_extract(
        spark,
        data(**catalogue, report_pages=[make_page(1, "Navarel", delivery_id=7)]),
        out,
    )
    pages = [
        make_page(1, "Navarel", "61% agree"),
        make_page(2, "Aldrovia", "No figures."),
        make_page(3, "navarel"),
        make_page(4, None),
    ]
    jobs.market_extract(spark, data(**catalogue, report_pages=pages), out)

    assert [
        partition_dir.name
        for partition_dir in (out / "market_files").glob("delivery_id=*")
    ] == ["delivery_id=1"]
    written_rows = read_csv(out / "market_files" / "delivery_id=1")
    assert tuple(written_rows[0]) == MARKET_COLUMNS
    assert [
        (r["country_code"], r["indicator_code"], r["value_pct"], r["extraction_note"])
        for r in written_rows
    ] == [
        ("AD", "talent_a", "", "not in RM"),
        ("AD", "talent_agree", "", "not in RM"),
        ("NA", "talent_a", "", "not in RM — not asked"),
        ("NA", "talent_agree", "61.0", ""),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(out / "unknown_pages")), "page_id"
    ) == [(3,), (4,)]
    totals = sorted(
        tuple(record.values()) for record in read_csv(out / "extraction_totals")
    )
    assert totals == [
        ("", "4", "1", "25.0", "3", "0"),
        ("1", "4", "1", "25.0", "3", "0"),
    ]


def test_global_extract_publishes_only_valid_deliveries(spark, data, out):
    lines_by_delivery = {
        1: [
            ("a", 50.125, 40.0),
            ("b", 50.375, 60.0),
            *((f"c{n}", 0.0, None) for n in range(5)),
        ],
        2: [("a", None, 1.0)],
        3: [("a", 1.0, None), ("a", 100.5, None)],
    }
    columns = ("indicator_code", "value_pct", "year_prev_pct")
    global_rows = [
        {
            "delivery_id": delivery_id,
            "line_no": line_no,
            "theme": "career",
            **dict(zip(columns, line)),
        }
        for delivery_id, lines in lines_by_delivery.items()
        for line_no, line in enumerate(lines, 1)
    ]
    result_df = jobs.global_extract(spark, data(global_rows=global_rows), out)

    assert collect_sorted_rows(
        result_df.filter("line_no <= 3"), "line_no", "change_pp"
    ) == [(1, 10.12), (2, -9.62), (3, None)]
    assert len(read_csv(out / "global_files")) == 7
    assert [record["line_no"] for record in read_csv(out / "global_preview")] == [
        "1",
        "2",
        "3",
        "4",
        "5",
    ]
    assert {
        record["delivery_id"]: record["reason"]
        for record in read_csv(out / "unsound_deliveries")
    } == {
        "2": "missing values: 1",
        "3": "repeated codes: 1; values outside 0..100: 1",
    }
    totals = [
        (r["theme"], r["n_rows"], r["n_with_previous"])
        for r in read_csv(out / "global_totals")
    ]
    assert sorted(totals) == [("", "7", "2"), ("career", "7", "2")]


def test_misspelled_name_matches_market_only_within_max_edit_distance(spark, data):
    names = ["Navarel", "NAVAREL ", "Aldorvia", "Aldorvia", "Navy", None]
    pages = [
        make_page(page_id, name, delivery_id=page_id)
        for page_id, name in enumerate(names)
    ]
    assert collect_sorted_rows(
        jobs.page_name_repairs(spark, data(markets=MARKETS, report_pages=pages))
    ) == [
        ("Aldorvia", 2, 2, "AD", "Aldrovia", 2),
        ("NAVAREL ", 1, 1, "NA", "Navarel", 0),
        ("Navy", 1, 1, None, None, None),
    ]


def test_calibration_detects_column_boundaries_in_shifted_layout(spark, data):
    positions = [
        x for x in range(300, 1150, 5) if not (500 <= x < 530 or 1010 <= x < 1040)
    ]
    words = [
        {
            "page_id": 1,
            "source_code": "S",
            "seq": x,
            "word": "w",
            "x0": float(x),
            "top": 0.0,
        }
        for x in positions
    ]
    assert collect_sorted_rows(
        jobs.column_border_calibration(spark, data(page_words=words))
    ) == [("S", 526, 1036, len(words), 14)]


def test_suggested_patterns_capture_correct_value_from_new_wording(spark, data):
    rules = [
        make_rule("talent_mentor", "([0-9]{1,3})% of workers meet a mentor"),
        make_rule("talent_desk", "([0-9]{1,3})% of workers share one desk"),
    ]
    sentences = [
        f"{n}% of workers {phrase}."
        for n in (10, 20, 30)
        for phrase in ("meet a mentor", "share one desk")
    ]
    sentences += [
        "With 90% online, 41% said they meet a mentor.",
        "With 80% online, 42% said they meet a mentor.",
        "Who must share one desk? (12%, base 15%).",
        "Only 5% of workers replied.",
    ]
    words = [
        word
        for page_id, sentence in enumerate(sentences)
        for word in make_positioned_words(page_id, sentence)
    ]
    suggestions_df = jobs.pattern_suggestions(
        spark, data(indicator_rules=rules, page_words=words)
    )
    assert collect_sorted_rows(
        suggestions_df, "indicator_code", "pattern", "n_sentences", "example_pct"
    ) == [
        ("talent_desk", r"share one desk\? \(([0-9]{1,3})%", 1, 12.0),
        ("talent_mentor", "([0-9]{1,3})% said they meet a mentor", 2, 42.0),
    ]


def test_pattern_suggestions_handle_literal_hash_and_fifty_word_sentence(spark, data):
    rules = [make_rule("talent_mentor", "([0-9]{1,3})% of workers meet a mentor")]
    filler = " ".join(["very"] * 46)
    sentences = [f"{n}% of workers meet a mentor." for n in (10, 20, 30)]
    sentences += ["42% of the #1 team meet a mentor.", f"43% {filler} meet a mentor."]
    words = [
        word
        for page_id, sentence in enumerate(sentences)
        for word in make_positioned_words(page_id, sentence)
    ]
    suggestions_df = jobs.pattern_suggestions(
        spark, data(indicator_rules=rules, page_words=words)
    )
    assert collect_sorted_rows(suggestions_df, "example_pct", "n_words", "pattern") == [
        (42.0, 8, "([0-9]{1,3})% of the #[0-9]+ team meet a mentor"),
        (43.0, 50, f"([0-9]{{1,3}})% {filler} meet a mentor"),
    ]


def test_suggested_patterns_capture_example_value_in_single_group(spark, small_dir):
    suggestions = collect_sorted_rows(
        jobs.pattern_suggestions(spark, small_dir),
        "pattern",
        "example_sentence",
        "example_pct",
    )
    assert suggestions
    for pattern, sentence, value in suggestions:
        assert re.compile(pattern).groups == 1
        assert float(re.search(pattern, sentence, re.IGNORECASE)[1]) == value


def test_match_is_ambiguous_if_it_spans_percentages_or_truncates_number(spark, data):
    texts = {
        1: "Of 83% asked, 36% are in favour.",
        2: "Only 12.5% agree.",
        3: "All of 1234% AGREE.",
        4: "Of 2.5%, 7% or 9% are in favour.",
        5: "Of 83% asked, 36% are in favour. 30% agree.",
        6: "See p.5% agree.",
    }
    words = [
        word
        for page_id, text in texts.items()
        for word in make_positioned_words(page_id, "1.5% agree", text)
    ]
    pages = [make_page(page_id, None, "1.5% agree") for page_id in (*texts, 7)]
    assert collect_sorted_rows(
        jobs.ambiguous_matches(
            spark,
            data(indicator_rules=[AGREE_RULE], report_pages=pages, page_words=words),
        )
    ) == [
        (1, "talent_agree", 83.0, 2, False),
        (2, "talent_agree", 5.0, 1, True),
        (3, "talent_agree", 234.0, 1, True),
        (4, "talent_agree", 5.0, 3, True),
    ]
