"""Tests for data quality checks and audits on small inputs with hand-computed expected results."""

from decimal import Decimal

from tallymill.plans.audits import jobs as audits
from tallymill.plans.loading import jobs as loading
from tallymill.plans.validation import jobs as validation
from tallymill.sources.schemas import MARKET_COLUMNS
from tests.support import (
    HEADERS,
    timestamp_at,
    make_breakdown_rows,
    delivery,
    make_global_rows,
    make_market,
    make_market_rows,
    collect_sorted_rows,
    make_rule,
    make_source,
    make_stored_rows,
)

KNOWN_GAP_NOTE = {"extraction_note": "not in RM (too few)"}
CATALOGUE = {
    "markets": [make_market("NA"), make_market("AD")],
    "indicator_rules": [make_rule("a"), make_rule("b", known_gaps=1)],
}


def make_benchmark(value):
    return {"global_avg_pct": value}


def make_column_rule(table, column, data_type="TEXT", **overrides):
    default_flags = {"is_nullable": False, "is_unique": False, "is_computed": False}
    return (
        {
            "table_name": table,
            "column_name": column,
            "column_no": 1,
            "data_type": data_type,
        }
        | default_flags
        | overrides
    )


def test_structure_check_validates_schema_ignoring_column_order_and_row_count(
    spark, data
):
    extra_columns = [
        {"name": name, "dtype": "text"} for name in ("z", "Value_pct", None, "z")
    ]
    integer_columns = [column | {"dtype": "integer"} for column in HEADERS["market"]]
    headers = [extra_columns + HEADERS["market"][::-1], integer_columns, None]
    deliveries = [
        delivery(delivery_id, file_columns=header)
        for delivery_id, header in enumerate(headers, 1)
    ]
    data_dir = data(
        **CATALOGUE,
        deliveries=[*deliveries, delivery(4, kind="global")],
        market_rows=make_market_rows(2, ("NA", "a", 1.0)),
    )
    assert collect_sorted_rows(validation.structure_check(spark, data_dir)) == [
        (1, [], ["Value_pct", "z"], True, 0, 4, "OK"),
        (2, [], [], False, 1, 4, "WAARSCHUWING"),
        (3, list(MARKET_COLUMNS), [], False, 0, 4, "FOUT"),
    ]


def test_member_check_matches_codes_exactly_and_includes_null_values(spark, data):
    rows = make_market_rows(
        1, ("NA", "a", None), ("na", "a", 1.0), ("na", "a", 1.0), (None, "a ", 1.0)
    )
    data_dir = data(
        **CATALOGUE,
        deliveries=[delivery(1), delivery(2)],
        market_rows=rows + make_market_rows(9, ("XX", "x", 1.0)),
    )
    assert collect_sorted_rows(validation.member_check(spark, data_dir)) == [
        (1, "country", "AD", "missing", 0),
        (1, "country", "na", "extra", 2),
        (1, "indicator", "a ", "extra", 1),
        (1, "indicator", "b", "missing", 0),
        (2, "country", "AD", "missing", 0),
        (2, "country", "NA", "missing", 0),
        (2, "indicator", "a", "missing", 0),
        (2, "indicator", "b", "missing", 0),
    ]


def test_coverage_allows_exactly_the_known_gaps(spark, data):
    invalid_note_cells = [
        ("NA", "a", None, {"extraction_note": " not in RM"}),
        ("NA", "a", None, {"extraction_note": "Not in RM"}),
    ]
    first_rows = make_market_rows(
        1,
        *invalid_note_cells,
        ("AD", "a", None),
        (None, "a", None),
        ("NA", "b", None, KNOWN_GAP_NOTE),
    )
    second_rows = make_market_rows(
        2, ("NA", "b", None, KNOWN_GAP_NOTE), ("AD", "b", 5.0, KNOWN_GAP_NOTE)
    )
    data_dir = data(
        **CATALOGUE,
        deliveries=[delivery(1), delivery(2)],
        market_rows=first_rows + second_rows,
    )
    assert collect_sorted_rows(validation.indicator_coverage(spark, data_dir)) == [
        (1, "a", 0, 0, 4, ["AD", "NA"], 0, "FOUT"),
        (1, "b", 0, 1, 0, [], 1, "OK"),
        (2, "a", 0, 0, 0, [], 0, "OK"),
        (2, "b", 1, 2, 0, [], 1, "WAARSCHUWING"),
    ]


def test_duplicates_conflict_unless_all_are_equal_or_all_null(spark, data):
    values_by_code = {
        "equal": (5.0, 5.0),
        "half": (5.0, None),
        "nulls": (None, None),
        "unequal": (6.0, 5.0),
        "once": (1.0,),
    }
    cells = [
        ("NA", code, value)
        for code, values in values_by_code.items()
        for value in values
    ] + [(None, "a", 1.0)] * 2
    assert collect_sorted_rows(
        validation.duplicate_keys(spark, data(market_rows=make_market_rows(1, *cells)))
    ) == [
        (1, "NA", "equal", 2, 1, 2, 5.0, 5.0, False),
        (1, "NA", "half", 2, 3, 4, 5.0, 5.0, True),
        (1, "NA", "nulls", 2, 5, 6, None, None, False),
        (1, "NA", "unequal", 2, 7, 8, 5.0, 6.0, True),
    ]


def test_outliers_exceed_25_points_and_ties_break_by_line_number(spark, data):
    cells = [
        (None, "a", value, make_benchmark(50.0))
        for value in (75.0, 75.5, 20.0, 80.0, 101.0, None)
    ]
    cells.append(("NA", "a", 99.0))
    outliers_df = validation.benchmark_outliers(
        spark, data(market_rows=make_market_rows(1, *cells))
    )
    assert collect_sorted_rows(
        outliers_df, "outlier_no", "line_no", "difference_pp", "direction"
    ) == [
        (1, 5, 51.0, "up"),
        (2, 3, 30.0, "down"),
        (3, 4, 30.0, "up"),
        (4, 2, 25.5, "up"),
    ]


def test_load_gates_counts_duplicates_and_nulls_differently_by_delivery_kind(
    spark, data
):
    global_deliveries = [
        delivery(3, kind="global"),
        delivery(4, "NEW", "global"),
        delivery(5, kind="global", file_columns=None),
    ]
    data_dir = data(
        stored_sources=[make_source(7, "S")],
        deliveries=[delivery(1, "NEW"), delivery(2), *global_deliveries],
        market_rows=make_market_rows(
            1, ("NA", "a", 0.0), ("NA", "b", 100.0), ("AD", "a", None, KNOWN_GAP_NOTE)
        )
        + make_market_rows(2, (None, "a", None), (None, "a", -0.1), ("NA", "a", 1.0)),
        global_rows=make_global_rows(3, ("a", None))
        + make_global_rows(5, (None, 1.0), (None, 100.1), (None, 1.0)),
    )
    assert collect_sorted_rows(loading.load_gates(spark, data_dir)) == [
        (1, "market", 0, 3, 0, 0, 0, None, True),
        (2, "market", 0, 3, 1, 1, 2, 7, False),
        (3, "global", 0, 1, 0, 0, 0, 7, True),
        (4, "global", 0, 0, 0, 0, 0, None, False),
        (5, "global", 5, 3, 0, 1, 2, 7, False),
    ]


def test_dictionary_column_check_validates_nullability_allowed_values_and_width(
    spark, data
):
    input_mapping = {"input_table": "market_rows"}
    data_dictionary = [
        make_column_rule(
            "t",
            "country_code",
            "CHAR(2)",
            allowed_values=["NA", "😀é"],
            **input_mapping,
        ),
        make_column_rule(
            "t", "value_pct", "DECIMAL(5,2)", is_nullable=True, **input_mapping
        ),
        make_column_rule("t", "deviation_pp", **input_mapping),
        make_column_rule("t", "indicator_code"),
    ]
    rows = make_market_rows(
        1, ("NA ", "a", 999.994), ("😀é", "a", None)
    ) + make_market_rows(2, (None, "a", -999.995))
    assert collect_sorted_rows(
        audits.dictionary_column_check(
            spark, data(data_dictionary=data_dictionary, market_rows=rows)
        )
    ) == [
        ("t", "country_code", "market_rows", 3, 1, 1, 1, 2),
        ("t", "value_pct", "market_rows", 3, 0, 0, 1, 1),
    ]


def test_dictionary_key_check_finds_duplicates_and_orphans(spark, data):
    data_dictionary = [
        make_column_rule("stored_sources", "source_code", is_unique=True),
        make_column_rule(
            "stored_indicators", "source_id", "BIGINT", refers_to="stored_sources.id"
        ),
    ]
    data_dir = data(
        data_dictionary=data_dictionary,
        stored_sources=[make_source(1, "S"), make_source(2, "S"), make_source(3, "s")],
        stored_indicators=make_stored_rows(
            (1, "S", "NA", "a", 1.0),
            (9, "S", "NA", "a", 1.0),
            (9, None, "NA", "b", None),
        ),
    )
    assert collect_sorted_rows(audits.dictionary_key_check(spark, data_dir)) == [
        ("stored_indicators", "source_id", "no_parent", "9", 2),
        ("stored_sources", "source_code", "repeated", "S", 2),
    ]


def test_store_keys_are_audited_for_known_empty_and_missing_sources(spark, data):
    cells = [
        (1, "S", "NA", "a", 1.0),
        (1, "s", "NA", "a", 1.0),
        (1, None, "AD", "a", None),
        (9, "S", "NA", "a", 1.0),
    ]
    sources = [
        make_source(1, "S", n_markets=2),
        make_source(2, "T", n_markets=1),
        make_source(3, "U"),
    ]
    assert collect_sorted_rows(
        audits.store_key_check(
            spark,
            data(stored_sources=sources, stored_indicators=make_stored_rows(*cells)),
        )
    ) == [
        (1, True, "S", 3, 2, 1, 2, True),
        (2, True, "T", 0, 0, 0, 0, False),
        (3, True, "U", 0, 0, 0, 0, None),
        (9, False, None, 1, 1, 0, 1, None),
    ]


def test_benchmark_mode_breaks_ties_by_lowest_value(spark, data):
    benchmarks_by_code = {
        "tie": (7.0, 5.0, 7.0, 5.0, 1.0),
        "gap": (5.0, None),
        "none": (None, None),
        "same": (5.0, 5.0),
        None: (1.0, 2.0),
    }
    cells = [
        ("NA", code, 1.0, make_benchmark(value))
        for code, values in benchmarks_by_code.items()
        for value in values
    ]
    assert collect_sorted_rows(
        audits.benchmark_constancy(spark, data(market_rows=make_market_rows(1, *cells)))
    ) == [
        (1, "gap", 1, 1, 5.0, 0),
        (1, "tie", 3, 0, 5.0, 3),
    ]


def test_code_prefixes_are_matched_literally(spark, data):
    cells = [("NA", code, 1.0) for code in ("talent_a", "talentXa", "Talent_a", None)]
    cells.append(("NA", "talent_a", 1.0, {"respondent_type": None}))
    data_dir = data(
        market_rows=make_market_rows(1, *cells),
        global_rows=make_global_rows(2, ("global_a", 1.0), ("talent_a", 1.0)),
    )
    assert collect_sorted_rows(audits.code_prefix_check(spark, data_dir)) == [
        ("global_rows", 2, 2, "talent_a", "global_"),
        ("market_rows", 1, 2, "talentXa", "talent_"),
        ("market_rows", 1, 3, "Talent_a", "talent_"),
        ("market_rows", 1, 4, None, "talent_"),
        ("market_rows", 1, 5, "talent_a", None),
    ]


def test_benchmarks_are_reconciled_between_latest_deliveries(spark, data):
    benchmarks = [
        ("a", None),
        ("a", 50.0),
        ("a", 1.0),
        ("b", 40.5),
        ("c", 9.0),
        (None, 9.0),
    ]
    data_dir = data(
        deliveries=[
            delivery(1),
            delivery(2, delivered_at=timestamp_at(days=0)),
            delivery(3, kind="global"),
            delivery(4, "T"),
        ],
        market_rows=make_market_rows(
            1, *(("NA", code, 1.0, make_benchmark(value)) for code, value in benchmarks)
        )
        + [
            row
            for delivery_id in (2, 4)
            for row in make_market_rows(
                delivery_id, ("NA", "a", 1.0, make_benchmark(2.0))
            )
        ],
        global_rows=make_global_rows(
            3, ("global_a", None), ("global_a", 50.0), ("global_b", 42.0), ("c", 9.0)
        ),
    )
    assert collect_sorted_rows(audits.benchmark_reconcile(spark, data_dir)) == [
        ("S", "a", 50.0, 50.0, 0.0, "agrees"),
        ("S", "b", 40.5, 42.0, -1.5, "differs"),
        ("S", "c", 9.0, None, None, "incomparable"),
    ]


def test_global_value_may_equal_but_not_exceed_segment_maximum(spark, data):
    lines = [
        f"{sector},{code},,{value}"
        for code in "abc"
        for sector, value in (("Ports", 10), ("Rail", 20))
    ]
    data_dir = data(
        deliveries=[delivery(1, kind="sector"), delivery(2, kind="global")],
        breakdown_lines=make_breakdown_rows(1, *lines, "Ports,d,,10"),
        global_rows=make_global_rows(
            2,
            ("global_a", 20.0),
            ("global_b", 20.01),
            ("global_c", None),
            ("global_d", 10.0),
        ),
    )
    assert collect_sorted_rows(
        audits.breakdown_reconcile(spark, data_dir),
        "indicator_code",
        "n_segments",
        "high_pct",
        "finding",
    ) == [
        ("a", 2, Decimal(20), "within"),
        ("b", 2, Decimal(20), "outside"),
        ("c", 2, Decimal(20), "incomparable"),
        ("d", 1, Decimal(10), "incomparable"),
    ]


def test_column_profile_distinguishes_empty_strings_from_nulls(spark, data):
    data_dir = data(
        market_rows=make_market_rows(
            1, ("", "a", 1.0), ("😀é ", "a", 1.0), ("", "A", 2.0), (None, "a", None)
        )
    )
    profile = {
        name: tuple(stats)
        for name, *stats in collect_sorted_rows(
            audits.market_column_profile(spark, data_dir)
        )
    }
    assert profile.keys() == set(MARKET_COLUMNS)
    assert profile["country_code"] == (4, 3, 75.0, 2, 2, 2, 3)
    assert profile["indicator_code"] == (4, 4, 100.0, 2, 3, 0, 1)
    assert profile["value_pct"] == (4, 3, 75.0, 2, 2, None, None)
    assert profile["extraction_note"] == (4, 0, 0.0, 0, 0, 0, None)
