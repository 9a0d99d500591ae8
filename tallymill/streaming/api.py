"""Streaming jobs that monitor API health and update API records as responses arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.functions import json_values
from tallymill.functions.expressions import named_columns, quoted, struct_of
from tallymill.operators import api_timelines
from tallymill.operators.api_records import (
    APPLICATIONS,
    CANDIDATES,
    SNAPSHOT_ORDER_COLUMNS,
    extract_record_versions,
)
from tallymill.operators.api_timelines import APPLICATION_KEY
from tallymill.sources.outputs import Outputs
from tallymill.sources.store import StoreTable, Transaction
from tallymill.sources.tables import TableReader
from tallymill.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    make_at_least_once_handler,
    make_exactly_once_handler,
    run_batches,
)
from tallymill.streaming.summaries import merge_aggregates, recompute_changed_keys
from tallymill.workspace import materialize

__all__ = [
    "stream_api_status_windows",
    "stream_api_outages",
    "stream_candidate_merge",
    "stream_stage_changes",
]

STATUS_TALLIES = StoreTable(
    "status_tallies",
    "hour_start timestamp, endpoint string, status_class string, is_late boolean, id_block bigint, n int",
    key=("hour_start", "endpoint", "status_class", "is_late", "id_block"),
    sorted_by=("hour_start",),
)
HOURLY_STATUS = StoreTable(
    "hourly_status",
    """hour_start timestamp, endpoint string, n_responses bigint, n_ok bigint, n_denied bigint,
    n_not_found bigint, n_other bigint, n_late bigint""",
    key=("hour_start", "endpoint"),
    sorted_by=("hour_start",),
)
FAILURE_TALLIES = StoreTable(
    "failure_tallies",
    """account_id bigint, day_no bigint, endpoint string, slot_no bigint, id_block bigint, first_at timestamp,
    last_at timestamp, n int""",
    key=("account_id", "endpoint", "slot_no", "id_block"),
    sorted_by=("day_no",),
)
DAILY_OUTAGES = StoreTable(
    "daily_outages",
    "account_id bigint, day_no bigint, started_at timestamp, ended_at timestamp, endpoint string, n_failures bigint",
    key=("account_id", "day_no"),
    sorted_by=("day_no",),
)
# A crawl fetches an account's IDs in order, so adjacent IDs are updated together.
CURRENT_CANDIDATES = StoreTable(
    "candidates",
    """account_id bigint, candidate_id bigint, first_seen_at timestamp, last struct<requested_at timestamp,
    response_id bigint, item_no int, status string, source string, open_to_work boolean>""",
    key=("account_id", "candidate_id"),
)
STAGE_SIGHTINGS = StoreTable(
    "stage_sightings",
    "account_id bigint, application_id bigint, requested_at timestamp, response_id bigint, item_no int, stage string",
    key=APPLICATION_KEY,
)
STAGE_CHANGES = StoreTable(
    "stage_changes",
    """account_id bigint, application_id bigint, change_no int, from_stage string, to_stage string,
    changed_at timestamp, seconds_in_stage bigint""",
    key=APPLICATION_KEY,
)


def stream_api_status_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Count responses by status per endpoint and UTC hour, and count those that arrived over an hour late."""
    store = Outputs(spark, output_dir).store("stream_api_status_windows")

    def update_hourly_status(transaction: Transaction, counts_df: DataFrame) -> None:
        transaction.upsert(STATUS_TALLIES, counts_df)
        recompute_changed_keys(
            transaction,
            HOURLY_STATUS,
            api_timelines.hourly_status,
            STATUS_TALLIES,
            counts_df,
        )

    responses_df = TableReader(spark, data_dir).stream(
        "api_responses", pace.source_options
    )
    run_batches(
        api_timelines.count_responses_by_status(responses_df),
        store,
        make_at_least_once_handler(store, update_hourly_status),
        pace,
    )
    return store.read(HOURLY_STATUS)


def stream_api_outages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Sessionize each account's failed requests into outages.

    A late failure can merge two outages, so outages are stored split at midnight and recomputed from the day's
    time slots for each account and day in a batch. They are merged across days on read.
    """
    store = Outputs(spark, output_dir).store("stream_api_outages")

    def update_daily_outages(transaction: Transaction, counts_df: DataFrame) -> None:
        transaction.upsert(FAILURE_TALLIES, counts_df)
        recompute_changed_keys(
            transaction,
            DAILY_OUTAGES,
            api_timelines.daily_outages,
            FAILURE_TALLIES,
            counts_df,
        )

    responses_df = TableReader(spark, data_dir).stream(
        "api_responses", pace.source_options
    )
    run_batches(
        api_timelines.count_failures(responses_df),
        store,
        make_at_least_once_handler(store, update_daily_outages),
        pace,
    )
    return api_timelines.merge_daily_outages(store.read(DAILY_OUTAGES))


def stream_candidate_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the latest version of each candidate, with first-seen and last-seen timestamps."""
    store = Outputs(spark, output_dir).store("stream_candidate_merge")
    attribute_exprs = {
        "status": json_values.string("item.status"),
        "source": json_values.string("item.source"),
        "open_to_work": json_values.is_true("item.openToWork"),
    }
    columns = named_columns(
        candidate_id="id",
        last=struct_of(*SNAPSHOT_ORDER_COLUMNS, *attribute_exprs),
        first_seen_at="requested_at",
    )

    def merge_candidates(transaction: Transaction, batch_df: DataFrame) -> None:
        versions_df = extract_record_versions(
            batch_df, CANDIDATES, **attribute_exprs
        ).select("account_id", *columns)
        merge_aggregates(
            transaction,
            CURRENT_CANDIDATES,
            versions_df,
            last="max",
            first_seen_at="min",
        )

    run_batches(
        _read_endpoint_stream(CANDIDATES, TableReader(spark, data_dir), pace),
        store,
        make_exactly_once_handler(store, merge_candidates),
        pace,
    )
    latest_columns = (f"last.{column}" for column in (*attribute_exprs, "response_id"))
    timestamp_columns = ("first_seen_at", "last.requested_at AS last_seen_at")
    return store.read(CURRENT_CANDIDATES).selectExpr(
        *CURRENT_CANDIDATES.key, *latest_columns, *timestamp_columns
    )


def stream_stage_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Derive application stage changes from successive snapshots.

    A late-arriving snapshot can fall anywhere in an application's history, so all snapshots are
    stored and the stage changes are recomputed for each application in a batch.
    """
    store = Outputs(spark, output_dir).store("stream_stage_changes")

    def update_stage_changes(transaction: Transaction, batch_df: DataFrame) -> None:
        snapshots_df = materialize(
            api_timelines.extract_stage_snapshots(batch_df).distinct(), "sightings"
        )
        transaction.append(STAGE_SIGHTINGS, snapshots_df)
        recompute_changed_keys(
            transaction,
            STAGE_CHANGES,
            api_timelines.stage_changes,
            STAGE_SIGHTINGS,
            snapshots_df,
        )

    run_batches(
        _read_endpoint_stream(APPLICATIONS, TableReader(spark, data_dir), pace),
        store,
        make_exactly_once_handler(store, update_stage_changes),
        pace,
    )
    return store.read(STAGE_CHANGES)


def _read_endpoint_stream(endpoint: str, tables: TableReader, pace: Pace) -> DataFrame:
    return tables.stream("api_responses", pace.source_options).filter(
        f"endpoint = {quoted(endpoint)}"
    )
