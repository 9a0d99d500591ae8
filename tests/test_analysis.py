"""Test published tables, reconciliations and audits against hand-computed results."""

from tallymill.plans.audits import jobs as audits
from tallymill.plans.loading import jobs as loading
from tests.support import (
    timestamp_at,
    delivery,
    make_market_rows,
    collect_sorted_rows,
    make_stored_rows,
)


def make_global_rows(delivery_id, *records):
    columns = ("indicator_code", "value_pct", "year_prev_pct", "notes")
    return [
        {"delivery_id": delivery_id, "line_no": line_no, **dict(zip(columns, record))}
        for line_no, record in enumerate(records, 1)
    ]


def test_value_history_creates_version_only_when_value_changes(spark, data):
    values_by_delivery = {
        1: [5.0],
        2: [5.0, 9.0],
        3: [],
        4: [None],
        5: [None],
        6: [5.0],
    }
    delivery_rows = [
        make_market_rows(delivery_id, *(("NA", "a", value) for value in values))
        for delivery_id, values in values_by_delivery.items()
    ]
    data_dir = data(
        deliveries=[delivery(delivery_id) for delivery_id in values_by_delivery],
        market_rows=[row for rows in delivery_rows for row in rows],
    )
    assert collect_sorted_rows(
        loading.value_history(spark, data_dir),
        "version_no",
        "value_pct",
        "valid_from",
        "valid_to",
    ) == [
        (1, 5.0, timestamp_at(days=1), timestamp_at(days=4)),
        (2, None, timestamp_at(days=4), timestamp_at(days=6)),
        (3, 5.0, timestamp_at(days=6), None),
    ]


def test_reload_diff_compares_values_at_stored_precision(spark, data):
    stored_values = {"same": 1.01, "both null": None, "emptied": 3.0, "gone": 4.0}
    incoming_values = {"same": 1.005, "both null": None, "emptied": None, "fresh": None}
    data_dir = data(
        deliveries=[delivery(1)],
        market_rows=make_market_rows(
            1, *(("NA", code, value) for code, value in incoming_values.items())
        ),
        stored_indicators=make_stored_rows(
            *((1, "S", "NA", code, value) for code, value in stored_values.items())
        ),
    )
    assert collect_sorted_rows(
        loading.reload_diff(spark, data_dir), "indicator_code", "change_kind"
    ) == [
        ("emptied", "changed"),
        ("fresh", "added"),
        ("gone", "removed"),
    ]


def test_previous_year_reconcile_compares_only_consecutive_years(spark, data):
    year_by_delivery = {1: 2023, 2: 2024, 3: 2026}
    data_dir = data(
        deliveries=[
            delivery(delivery_id, kind="global", survey_year=year)
            for delivery_id, year in year_by_delivery.items()
        ],
        global_rows=[
            *make_global_rows(1, ("a", None), ("a", 40.0), ("b", 50.0)),
            *make_global_rows(2, ("a", 41.0, 40.0), ("b", 52.0, 51.0)),
            *make_global_rows(3, ("a", 42.0, 41.0)),
        ],
    )
    assert collect_sorted_rows(
        audits.previous_year_reconcile(spark, data_dir),
        "delivery_id",
        "indicator_code",
        "finding",
    ) == [
        (2, "a", "agrees"),
        (2, "b", "differs"),
        (3, "a", "unverified"),
    ]


def test_citation_check_does_not_match_partial_numbers(spark, data):
    notes = [
        "p.5/14: '12.5% and 5.0% agree'",
        "p.5: '12.5% agree'",
        "see p.5: half",
        None,
    ]
    data_dir = data(
        global_rows=make_global_rows(1, *(("a", 5.0, None, note) for note in notes))
    )
    assert collect_sorted_rows(
        audits.global_citation_check(spark, data_dir).drop("delivery_id")
    ) == [
        (1, [5, 14], 2, "confirmed"),
        (2, [5], 1, "contradicted"),
        (3, [], 0, "no_figure"),
        (4, [], 0, "no_figure"),
    ]
