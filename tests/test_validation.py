"""Tests for the validation levels and the validation job's output, using hand-written input files."""

from itertools import permutations

import pytest

from tallymill.operators.report_lines import REPORT_FIELDS
from tallymill.plans.validation import jobs
from tallymill.settings import HOT_GROUP_ROWS
from tests.support import (
    HEADERS,
    timestamp_at,
    delivery,
    make_market,
    make_market_rows,
    read_csv,
    collect_sorted_rows,
    make_rule,
    run_sql,
    settings,
    write_part,
)

KNOWN_GAP_NOTE = {"extraction_note": "not in RM"}
CATALOGUE = {
    "markets": [make_market("NA"), make_market("AD")],
    "indicator_rules": [
        make_rule(
            "high",
            comparisons=[
                {"op": ">", "other_code": "low", "description": "High beats low"}
            ],
        ),
        make_rule("low", known_gaps=1),
    ],
}
VALID_CELLS = [
    ("NA", "high", 100.0),
    ("NA", "low", 0.0),
    ("AD", "high", 60.0),
    ("AD", "low", None, KNOWN_GAP_NOTE),
]
INVALID_CELLS = [
    ("NA", "high", 40.0, {"global_avg_pct": 65.0}),
    ("NA", "low", 30.0, {"global_avg_pct": 55.5}),
    ("NA", "low", 50.0),
    ("na", "high", 100.1),
    ("na", "low", None, {"global_avg_pct": -1.0}),
]


def test_each_validation_level_reports_issues(spark, data, out):
    data_dir = data(
        **CATALOGUE,
        deliveries=[
            delivery(1),
            delivery(2),
            delivery(3, file_columns=HEADERS["market"][2:]),
        ],
        market_rows=make_market_rows(1, *VALID_CELLS)
        + make_market_rows(2, *INVALID_CELLS)
        + make_market_rows(3, *INVALID_CELLS),
    )
    assert collect_sorted_rows(jobs.market_validate(spark, data_dir, out)) == [
        (2, 2, "FOUT", None, None, "Missing countries: AD"),
        (2, 2, "FOUT", None, "low", "Filled: 2/2, real nulls: 1"),
        (2, 2, "WAARSCHUWING", None, None, "Unknown country codes: 1"),
        (2, 3, "FOUT", None, None, "Benchmarks outside 0..100: 1"),
        (2, 3, "FOUT", "na", "high", "100.1 lies outside 0..100"),
        (2, 4, "FOUT", "NA", "low", "Given 2 times"),
        (2, 5, "WAARSCHUWING", "NA", "high vs low", "40.0% is not > 40.0%"),
        (2, 6, "WAARSCHUWING", "NA", "low", "25.5 points below the benchmark"),
        (3, 1, "FOUT", None, None, "Missing columns: country_name, country_code"),
    ]
    assert len(read_csv(out / "validation" / "file=issues")) == 9
    assert sorted(
        tuple(verdict.values()) for verdict in read_csv(out / "verdicts")
    ) == [
        ("1", "0", "0", "true"),
        ("2", "5", "3", "false"),
        ("3", "1", "0", "false"),
    ]


def test_rerun_without_issues_removes_stale_issue_file(spark, data, out):
    jobs.market_validate(spark, data(**CATALOGUE, deliveries=[delivery(1)]), out)
    assert (out / "validation" / "file=issues").exists()

    valid_data_dir = data(
        **CATALOGUE,
        deliveries=[delivery(1)],
        market_rows=make_market_rows(1, *VALID_CELLS),
    )
    jobs.market_validate(spark, valid_data_dir, out)
    assert not (out / "validation" / "file=issues").exists()
    report = read_csv(out / "validation" / "file=report")
    assert list(report[0]) == ["delivery_id", *REPORT_FIELDS]
    assert {(line["check_nr"], line["status"]) for line in report} == {
        (str(level), "OK") for level in range(1, 7)
    }
    assert "Coverage: 75.0% (3/4)" in [line["result"] for line in report]


def test_comparison_with_missing_indicator_reports_warning(spark, data):
    data_dir = data(
        **CATALOGUE,
        deliveries=[delivery(1)],
        market_rows=make_market_rows(1, ("NA", "high", 1.0)),
    )
    report_df = jobs.validation_report_text(spark, data_dir).filter("check_nr = 5")
    assert collect_sorted_rows(report_df, "status", "result", "explanation") == [
        (
            "WAARSCHUWING",
            "Cannot be checked: an indicator has no values",
            "High beats low",
        )
    ]


def test_rounding_error_in_mean_of_duplicates_does_not_hide_violation(spark, data):
    data_dir = data(
        **CATALOGUE,
        market_rows=make_market_rows(1, *[("NA", "high", 0.1)] * 3, ("NA", "low", 0.1)),
    )
    assert collect_sorted_rows(
        jobs.consistency_check(spark, data_dir), "outcome", "left_value"
    ) == [("violated", 0.1)]


def test_equal_means_violate_comparison_regardless_of_order_and_partitioning(
    spark, data, out
):
    equal_cases = [(order, [0.2]) for order in permutations([0.1, 0.2, 0.3])] + [
        ([40.1, 40.2], [40.15]),
        ([1e30] * 3, [1e30]),
    ]
    greater_cases = [
        ([0.1, 0.10000000000000002], [0.1]),
        ([1e300, 1.0], [9.0]),
        ([2e-30], [1e-30]),
    ]
    cases = [*equal_cases, *(pair[::-1] for pair in equal_cases), *greater_cases]
    rows = [
        row
        for delivery_id, (high, low) in enumerate(cases)
        for row in make_market_rows(
            delivery_id,
            *(("NA", "high", pct) for pct in high),
            *(("NA", "low", pct) for pct in low),
        )
    ]
    expected_violations = [
        (delivery_id,) for delivery_id in range(2 * len(equal_cases))
    ]
    for n_parts in (1, 3):
        data_dir = data(
            **CATALOGUE,
            deliveries=[delivery(delivery_id) for delivery_id in range(len(cases))],
        )
        for part in range(n_parts):
            write_part(data_dir, "market_rows", rows[part::n_parts], part)
        violations_df = jobs.consistency_check(spark, data_dir).filter(
            "outcome = 'violated' AND left_value = right_value"
        )
        assert collect_sorted_rows(violations_df, "delivery_id") == expected_violations
        assert (
            collect_sorted_rows(
                jobs.market_validate(spark, data_dir, out).filter("check_nr = 5"),
                "delivery_id",
            )
            == expected_violations
        )
        assert (
            collect_sorted_rows(
                jobs.validation_summary(spark, data_dir).filter("n_warnings = 1"),
                "delivery_id",
            )
            == expected_violations
        )


def test_equal_means_above_one_million_violate_both_operators(spark, data):
    greater_than, less_than = ([{"op": op, "other_code": "single"}] for op in "><")
    rules = [
        make_rule("above", comparisons=greater_than),
        make_rule("below", comparisons=less_than),
        make_rule("single"),
    ]
    duplicate_cells = [
        ("NA", code, pct)
        for code in ("above", "below")
        for pct in (1000000.1, 1000000.2)
    ]
    orderings = list(permutations([*duplicate_cells, ("NA", "single", 1000000.15)]))
    rows = [
        row
        for delivery_id, order in enumerate(orderings)
        for row in make_market_rows(delivery_id, *order)
    ]
    result_df = jobs.consistency_check(
        spark, data(indicator_rules=rules, market_rows=rows)
    )
    assert collect_sorted_rows(result_df, "outcome", "left_value") == [
        ("violated", 1000000.15)
    ] * 2 * len(orderings)


def test_report_lists_all_unknown_countries_under_one_issue(spark, data):
    cells = [*VALID_CELLS, *((code, "high", 1.0) for code in ("XX", "na", "NA ", None))]
    data_dir = data(
        **CATALOGUE, deliveries=[delivery(1)], market_rows=make_market_rows(1, *cells)
    )
    assert collect_sorted_rows(
        jobs.validation_report_text(spark, data_dir).filter("status != 'OK'"),
        "country",
        "result",
    ) == [
        (None, "Unknown country codes: 3"),
        ("NA ", 'Unknown country code "NA "'),
        ("XX", 'Unknown country code "XX"'),
        ("na", 'Unknown country code "na"'),
    ]
    assert collect_sorted_rows(jobs.issue_rollup(spark, data_dir), "n_issues") == [(1,)]


@pytest.mark.parametrize("hot_group_rows", ["0", "100"])
def test_issues_are_tracked_across_redeliveries(spark, data, out, hot_group_rows):
    unknown_country_cells = [("XX", "high", 1.0), ("WW", "high", 1.0)]
    out_of_range_cell = (None, "high", 101.0)
    cells_by_delivery = {
        5: [*unknown_country_cells, out_of_range_cell, out_of_range_cell],
        2: unknown_country_cells[:1],
        3: unknown_country_cells,
        4: [out_of_range_cell],
    }
    deliveries = [
        delivery(5, delivered_at=timestamp_at(days=1)),
        delivery(2),
        delivery(3, file_columns=[]),
        delivery(4),
    ]
    data_dir = data(
        **CATALOGUE,
        deliveries=[*deliveries, delivery(6, "T")],
        market_rows=[
            row
            for delivery_id, cells in cells_by_delivery.items()
            for row in make_market_rows(delivery_id, *VALID_CELLS, *cells)
        ]
        + make_market_rows(6, ("NA", "high", 1.0)),
    )
    with settings(spark, {HOT_GROUP_ROWS.key: hot_group_rows}):
        followup_df = jobs.validation_followup(spark, data_dir, out)
    assert collect_sorted_rows(
        followup_df,
        "delivery_id",
        "check_nr",
        "indicator",
        "code",
        "state",
        "since_delivery_id",
        "n_deliveries",
    ) == [
        (2, 2, None, "WW", "gone", 5, 1),
        (2, 2, None, "XX", "open", 5, 2),
        (2, 3, "high", None, "gone", 5, 1),
        (3, 1, None, None, "new", 3, 1),
        (3, 2, None, "XX", "gone", 5, 2),
        (4, 1, None, None, "gone", 3, 1),
        (4, 3, "high", None, "new", 4, 1),
        (5, 2, None, "WW", "new", 5, 1),
        (5, 2, None, "XX", "new", 5, 1),
        (5, 3, "high", None, "new", 5, 1),
        (6, 2, None, "AD", "new", 6, 1),
        (6, 2, None, "low", "new", 6, 1),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(out / "unexpected_countries"))
    ) == [(2, ["XX"]), (5, ["WW", "XX"])]


@pytest.mark.parametrize(
    "job", [jobs.market_validate, jobs.consistency_check, jobs.validation_summary]
)
def test_unknown_operator_is_rejected(spark, data, job):
    data_dir = data(
        indicator_rules=[
            make_rule("high", comparisons=[{"op": ">=", "other_code": "low"}])
        ]
    )
    with pytest.raises(ValueError, match="high with low has the operator '>='"):
        job(spark, data_dir)


def test_rollup_counts_every_issue_once(spark, messy_dir):
    rollup_df = (
        jobs.issue_rollup(spark, messy_dir)
        .groupBy("check_nr", "status")
        .sum("n_issues")
    )
    expected_counts = (
        run_sql("validation_issues", messy_dir)
        .group_by(["check_nr", "status"])
        .aggregate([([], "count_all")])
    )
    assert collect_sorted_rows(rollup_df) == collect_sorted_rows(expected_counts)


def test_union_of_clean_and_quarantined_rows_equals_input(spark, messy_dir, out):
    jobs.row_quarantine(spark, messy_dir, out)
    input_df = spark.read.parquet(f"{messy_dir}/market_rows.parquet")
    clean_df, quarantined_df = (
        spark.read.parquet(str(out / "checked_rows" / f"verdict={v}"))
        for v in ("clean", "quarantine")
    )
    assert collect_sorted_rows(
        clean_df.union(quarantined_df), *input_df.columns
    ) == collect_sorted_rows(input_df)


def test_missing_cells_when_market_count_exceeds_bitmask_width(spark, data):
    codes = [f"{number:03d}" for number in range(130)]
    missing_codes = ["000", "063", "064", "129"]
    data_dir = data(
        markets=[make_market(code) for code in codes],
        indicator_rules=[make_rule("high")],
        deliveries=[delivery(1)],
        market_rows=make_market_rows(
            1, *((code, "high", 1.0) for code in codes if code not in missing_codes)
        ),
    )
    assert collect_sorted_rows(
        jobs.missing_cells(spark, data_dir), "country_code", "reason"
    ) == [(code, "no_row") for code in missing_codes]
