"""Tests that streaming results match batch results regardless of micro-batching, input order, restarts and replays."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from tallymill.cli import JOBS
from tallymill.settings import STORE_FILE_ROWS
from tallymill.sources import filesystem
from tallymill.sources.store import Store
from tallymill.streaming import api, indicators
from tallymill.streaming.runner import Pace
from tests import messy_tables
from tests.support import (
    assert_df_equal,
    timestamp_at,
    files_only_in,
    get_scanned_files,
    make_market_rows,
    recorded_plans,
    make_response,
    collect_sorted_rows,
    run_sql,
    settings,
    write_part,
)

STREAMED_TABLES = {
    "stream_market_extract": "report_pages",
    "stream_delivery_checks": "market_rows",
    "stream_market_load": "deliveries",
    "stream_outlier_windows": "market_rows",
    "stream_api_status_windows": "api_responses",
    "stream_api_outages": "api_responses",
    "stream_candidate_merge": "api_responses",
    "stream_stage_changes": "api_responses",
}


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_out_of_order_micro_batches_with_replay_match_batch_result(
    spark, data, out, monkeypatch, name
):
    tables = messy_tables.generate_tables(seed=2)
    source_table = STREAMED_TABLES[name]
    shuffled_rows = random.Random(0).sample(
        tables[source_table], len(tables[source_table])
    )
    input_dir = data(**tables | {source_table: shuffled_rows[0::3]})
    original_publish = filesystem.publish_text

    def publish_then_fail(session, location, text):
        """Force a replay by failing after the store commits a batch but before Spark checkpoints it."""
        original_publish(session, location, text)
        if name != "stream_market_load" or "ledger" in text:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(filesystem, "publish_text", publish_then_fail)
        JOBS[name](spark, input_dir, out)

    for part in (1, 2):
        write_part(input_dir, source_table, shuffled_rows[part::3], part)
    assert_df_equal(
        JOBS[name](spark, input_dir, out, Pace(max_files=1)), run_sql(name, input_dir)
    )

    if name == "stream_market_extract":
        expected = run_sql("market_extract", input_dir)
        appended_df = Store(spark, out / name).read(indicators.EXTRACTED_ROWS)
        assert_df_equal(appended_df.select(expected.column_names), expected)


def make_daily_inputs(day, late=0):
    """Build input rows for `day`, with its own account and delivery. `late` rows fall between the on-time rows."""
    return {
        "api_responses": [
            make_response(
                100 * day + minute,
                "/pipeline",
                [{"id": 1, "stage": str(minute)}],
                status_code=status,
            )
            | {
                "account_id": day,
                "requested_at": timestamp_at(days=day, minutes=minute),
            }
            for minute, status in (
                [(4, 500), (5, 200)]
                if late
                else [(0, 500), (1, 200), (8, 500), (9, 200)]
            )
        ],
        "market_rows": [
            row | {"line_no": late}
            for row in make_market_rows(10_000 * day, ("NA", "a", 1.0))
        ],
    }


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("stream_api_outages", (api.FAILURE_TALLIES, api.DAILY_OUTAGES)),
        ("stream_api_status_windows", (api.STATUS_TALLIES, api.HOURLY_STATUS)),
        ("stream_stage_changes", (api.STAGE_SIGHTINGS, api.STAGE_CHANGES)),
        (
            "stream_delivery_checks",
            (indicators.CELL_ARRIVALS, indicators.DELIVERY_COUNTERS),
        ),
    ],
)
def test_late_data_updates_result_and_scans_at_most_two_files_per_table(
    spark, data, out, name, tables
):
    source_table = STREAMED_TABLES[name]
    input_dir = data(
        **{
            source_table: [
                row
                for day in range(100)
                for row in make_daily_inputs(day)[source_table]
            ]
        }
    )
    with settings(spark, {STORE_FILE_ROWS.key: "8"}):
        initial_rows = collect_sorted_rows(JOBS[name](spark, input_dir, out))
    store_before = Store(spark, out / name)

    write_part(
        input_dir, source_table, make_daily_inputs(3, late=1)[source_table], part=1
    )
    with recorded_plans() as plans:
        result_df = JOBS[name](spark, input_dir, out)
    assert_df_equal(result_df, run_sql(name, input_dir))
    assert collect_sorted_rows(result_df) != initial_rows
    for table in tables:
        # Rows with the same key may span a file boundary.
        scanned_files = get_scanned_files(plans, store_before, table)
        rewritten_files = files_only_in(store_before, Store(spark, out / name), table)
        assert len(store_before.files(table)) >= 12 and len(scanned_files) in (1, 2)
        assert rewritten_files == (
            []
            if table in (api.STAGE_SIGHTINGS, indicators.CELL_ARRIVALS)
            else scanned_files
        )


def test_outage_spans_day_boundaries(spark, data):
    seconds = [-301, 0, 300, *range(86_100, 173_101, 300), 259_199]
    responses = [
        make_response(second, f"/{second // 86_400}", status_code=None)
        for second in seconds
    ]
    assert collect_sorted_rows(
        api.stream_api_outages(spark, data(api_responses=responses)).drop("account_id")
    ) == [
        (timestamp_at(seconds=-301), timestamp_at(seconds=-301), 1, 1),
        (timestamp_at(seconds=0), timestamp_at(seconds=300), 2, 1),
        (timestamp_at(seconds=86_100), timestamp_at(seconds=173_100), 291, 3),
        (timestamp_at(seconds=259_199), timestamp_at(seconds=259_199), 1, 1),
    ]


def test_missing_source_table_raises_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="api_responses"):
        api.stream_api_outages(spark, tmp_path)


def test_late_failure_merges_two_outages(spark, data, out):
    def make_failure(second, endpoint="/a"):
        return make_response(second, endpoint, status_code=500)

    input_dir = data(
        api_responses=[
            make_failure(0),
            make_failure(600),
            make_failure(901),
            make_response(450, "/a", []),
        ]
    )
    assert api.stream_api_outages(spark, input_dir, out).count() == 3
    write_part(
        input_dir, "api_responses", [make_failure(300, "/b"), make_failure(600)], part=1
    )
    assert collect_sorted_rows(
        api.stream_api_outages(spark, input_dir, out).drop("account_id")
    ) == [
        (timestamp_at(seconds=0), timestamp_at(seconds=600), 3, 2),
        (timestamp_at(seconds=901), timestamp_at(seconds=901), 1, 1),
    ]


def test_late_snapshot_updates_stored_stage_changes(spark, data, out):
    def make_snapshot(second, stage):
        return make_response(second, "/pipeline", [{"id": 1, "stage": stage}])

    def collect_changes():
        return collect_sorted_rows(
            api.stream_stage_changes(spark, input_dir, out),
            "change_no",
            "to_stage",
            "seconds_in_stage",
        )

    input_dir = data(
        api_responses=[
            make_snapshot(10, "new"),
            make_snapshot(20, "new"),
            make_snapshot(90, "hired"),
        ]
    )
    assert collect_changes() == [(1, "hired", 80)]
    write_part(
        input_dir,
        "api_responses",
        [make_snapshot(40, "interview"), make_snapshot(90, "hired")],
        part=1,
    )
    assert collect_changes() == [(1, "interview", 30), (2, "hired", 50)]
