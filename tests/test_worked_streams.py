"""Streaming tests over two micro-batches, the second containing late data, with hand-computed expected results."""

import pytest

from tallymill.streaming import api, indicators
from tallymill.streaming.runner import Pace
from tests.support import (
    timestamp_at,
    delivery,
    make_market,
    make_market_rows,
    make_page,
    make_response,
    collect_sorted_rows,
    make_rule,
    make_stored_rows,
    write_part,
)


@pytest.fixture
def streamed(spark, data, out):
    """Provide a runner that streams a table's `first_batch`, then its `late_batch`, and returns the final rows."""

    def run_stream(job, table, first_batch, late_batch, **static_tables):
        data_dir = data(**static_tables, **{table: first_batch})
        write_part(data_dir, table, late_batch, part=1)
        return collect_sorted_rows(job(spark, data_dir, out, Pace(max_files=1)))

    return run_stream


def test_market_extract_keeps_latest_non_null_value_by_landing_time(streamed):
    first_batch = [make_page(2, "Navarel", "20% agree"), make_page(3, "Navarel", None)]
    late_batch = [
        make_page(1, "Navarel", "10% agree", landed_at=timestamp_at(minutes=2)),
        make_page(4, "Elsewhere", "40% agree"),
    ]
    rules = [
        make_rule("a", "([0-9]{1,3})% agree"),
        make_rule("b", "([0-9]{1,3})% leave"),
    ]
    catalogue = {"markets": [make_market("NA", "Navarel")], "indicator_rules": rules}
    actual_rows = streamed(
        indicators.stream_market_extract,
        "report_pages",
        first_batch,
        late_batch,
        **catalogue
    )
    assert actual_rows == [("NA", "a", 3, 2, 2, 20.0), ("NA", "b", 3, 0, None, None)]


def test_duplicates_are_counted_across_batches_and_outliers_do_not_block(streamed):
    invalid_rows = make_market_rows(
        1, (None, "a", None), ("NA", "a", 100.0), (None, "a", 100.5)
    )
    valid_rows = make_market_rows(
        2,
        ("NA", "a", 75.0, {"global_avg_pct": 50.0}),
        ("na", "a", 76.0, {"global_avg_pct": 50.0}),
    )
    first_batch = invalid_rows[:2] + valid_rows[:1]
    late_batch = invalid_rows[2:] + valid_rows[1:]
    assert streamed(
        indicators.stream_delivery_checks, "market_rows", first_batch, late_batch
    ) == [
        (1, 3, 1, 1, 0, 1, True),
        (2, 2, 0, 0, 1, 0, False),
    ]


def test_late_older_delivery_passes_validation_without_replacing_current(streamed):
    static_tables = {
        "market_rows": make_market_rows(1, ("NA", "a", 1.0), ("NA", "b", 1.0))
        + make_market_rows(2, ("NA", "a", 2.0)),
        "stored_indicators": make_stored_rows(
            (1, "S", "NA", "a", 9.0), (2, "T", "NA", "a", None)
        ),
    }
    first_batch = [delivery(2), delivery(3, "T", file_columns=None)]
    late_batch = [delivery(1, delivered_at=timestamp_at(days=2)), delivery(4, "U")]
    assert streamed(
        indicators.stream_market_load,
        "deliveries",
        first_batch,
        late_batch,
        **static_tables
    ) == [
        ("S", 2, 0, 2, 1, 1),
        ("T", 0, 1, None, 1, 0),
        ("U", 1, 0, 4, 0, 0),
    ]


def test_row_falls_in_seven_sliding_windows_with_exclusive_end(streamed):
    benchmark = {"global_avg_pct": 50.0}
    first_batch = make_market_rows(
        7,
        ("NA", "a", 75.0, benchmark),
        ("NA", "a", 99.0),
        ("NA", None, 99.0, benchmark),
    )
    late_batch = make_market_rows(1, ("NA", "a", 24.0, benchmark)) + make_market_rows(
        99, ("NA", "a", 1.0, benchmark)
    )
    deliveries = [delivery(1), delivery(7)]
    assert streamed(
        indicators.stream_outlier_windows,
        "market_rows",
        first_batch,
        late_batch,
        deliveries=deliveries,
    ) == [
        *((timestamp_at(days=day), "a", 1, 1, 100.0) for day in range(-5, 1)),
        (timestamp_at(days=1), "a", 2, 1, 50.0),
        *((timestamp_at(days=day), "a", 1, 0, 0.0) for day in range(2, 8)),
    ]


def test_responses_are_deduplicated_and_late_only_after_one_hour(streamed):
    def make_delayed_response(response_id, status, **delay):
        return make_response(
            response_id,
            "/a",
            status_code=status,
            requested_at=timestamp_at(),
            landed_at=timestamp_at(**delay),
        )

    first_batch = [
        make_delayed_response(1, 200, hours=1),
        make_delayed_response(2, 401),
        make_delayed_response(3, None),
        make_response(3600, "/a", status_code=404),
    ]
    late_batch = [
        first_batch[0],
        make_delayed_response(4, 403, hours=1, microseconds=1),
    ]
    assert streamed(
        api.stream_api_status_windows, "api_responses", first_batch, late_batch
    ) == [
        (timestamp_at(), "/a", 4, 1, 2, 0, 1, 1),
        (timestamp_at(hours=1), "/a", 1, 0, 0, 1, 0, 0),
    ]


def test_merging_older_version_updates_only_first_seen_timestamp(streamed):
    first_batch = [
        make_response(
            5,
            "/candidates",
            [{"id": 1, "status": "new"}, {"id": 1, "source": "web", "openToWork": 1}],
        )
    ]
    late_batch = [
        make_response(
            2,
            "/candidates",
            [{"id": 1, "status": "old"}, {"id": 2, "status": 7, "openToWork": True}],
        )
    ]
    assert streamed(
        api.stream_candidate_merge, "api_responses", first_batch, late_batch
    ) == [
        (1, 1, None, "web", False, 5, timestamp_at(seconds=2), timestamp_at(seconds=5)),
        (1, 2, None, None, True, 2, timestamp_at(seconds=2), timestamp_at(seconds=2)),
    ]
