"""Timelines of API health, outages and application stage changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions import json_values
from tallymill.functions.expressions import named_columns
from tallymill.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    micros_between,
    period_index,
)
from tallymill.operators.api_records import (
    APPLICATIONS,
    SNAPSHOT_ORDER_COLUMNS,
    extract_record_versions,
)
from tallymill.operators.api_responses import STATUS_CLASS
from tallymill.operators.ordered_groups import (
    ROW_NUMBER,
    OrderedGroups,
    has_skewed_group,
    lag,
)

IS_FAILED = "status_code IS NULL OR status_code = 429 OR status_code >= 500"

LATE_AFTER_SECONDS = 3600
# Maximum gap between consecutive failures in the same outage.
OUTAGE_GAP_SECONDS = 300

APPLICATION_KEY = ("account_id", "application_id")

# Count distinct responses with a bitmap per block of 64 ids, where duplicates set the same bit. Unlike
# streaming deduplication, this combines map-side and needs no second stateful operator.
_ID_BLOCK = "shiftright(response_id, 6)"
_DISTINCT_RESPONSES = "bit_count(bit_or(shiftleft(1L, int(response_id & 63))))"


def count_responses_by_status(responses: DataFrame) -> DataFrame:
    """Count distinct responses as `n` per hour, endpoint, status class, lateness and id block. Supports streaming."""
    is_late = f"{micros_between('requested_at', 'landed_at')} > {LATE_AFTER_SECONDS * MICROS_PER_SECOND}"
    group_columns = named_columns(
        status_class=STATUS_CLASS, is_late=is_late, id_block=_ID_BLOCK
    )
    return (
        responses.groupBy(
            F.window("requested_at", "1 hour"), "endpoint", *group_columns
        )
        .agg(*named_columns(n=_DISTINCT_RESPONSES))
        .selectExpr("window.start AS hour_start", "* EXCEPT (window)")
    )


def hourly_status(tallies: DataFrame) -> DataFrame:
    """Aggregate `count_responses_by_status` output into health metrics per hour and endpoint."""
    predicates = {
        "n_responses": "true",
        "n_ok": "status_class = 'ok'",
        "n_denied": "status_class IN ('unauthorized', 'forbidden')",
        "n_not_found": "status_class = 'not_found'",
        "n_other": "status_class IN ('error', 'other')",
        "n_late": "is_late",
    }
    sum_exprs = {
        name: f"sum(if({predicate}, n, 0))" for name, predicate in predicates.items()
    }
    return tallies.groupBy("hour_start", "endpoint").agg(*named_columns(**sum_exprs))


def count_failures(responses: DataFrame) -> DataFrame:
    """Count distinct failed calls as `n` per account, time slot, endpoint and id block. Supports streaming.

    The slot length equals the outage gap, so all failures in a slot belong to one outage and only
    the first and last timestamps are needed.
    """
    day_no, slot_no = (
        period_index("requested_at", seconds)
        for seconds in (SECONDS_PER_DAY, OUTAGE_GAP_SECONDS)
    )
    return (
        responses.filter(IS_FAILED)
        .groupBy(
            "account_id",
            "endpoint",
            *named_columns(day_no=day_no, slot_no=slot_no, id_block=_ID_BLOCK),
        )
        .agg(
            *named_columns(
                first_at="min(requested_at)",
                last_at="max(requested_at)",
                n=_DISTINCT_RESPONSES,
            )
        )
    )


def daily_outages(tallies: DataFrame) -> DataFrame:
    """Sessionize `count_failures` output into outages within each UTC day, with one row per outage and endpoint."""
    window_spec = "PARTITION BY account_id, day_no ORDER BY first_at, endpoint ROWS"
    previous_failed_at = (
        f"max(last_at) OVER ({window_spec} BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    return (
        tallies.groupBy("account_id", "day_no", "slot_no", "endpoint")
        .agg(
            *named_columns(first_at="min(first_at)", last_at="max(last_at)", n="sum(n)")
        )
        .select(
            "*",
            *named_columns(new_start=_outage_start_sql("first_at", previous_failed_at)),
        )
        .select(
            "*",
            *named_columns(
                started_at=f"max(new_start) OVER ({window_spec} UNBOUNDED PRECEDING)"
            ),
        )
        .select(
            "*",
            *named_columns(
                ended_at="max(last_at) OVER (PARTITION BY account_id, day_no, started_at)"
            ),
        )
        .groupBy("account_id", "day_no", "started_at", "ended_at", "endpoint")
        .agg(*named_columns(n_failures="sum(n)"))
    )


def merge_daily_outages(outages: DataFrame) -> DataFrame:
    """Merge `daily_outages` output across day boundaries.

    Only outages near midnight, at most two per account and day, are sorted.
    """
    gap = f"INTERVAL {OUTAGE_GAP_SECONDS} SECONDS"
    padded_start_day = period_index(f"started_at - {gap}", SECONDS_PER_DAY)
    padded_end_day = period_index(f"ended_at + {gap}", SECONDS_PER_DAY)
    window_spec = "PARTITION BY account_id ORDER BY started_at"
    merged_starts = (
        outages.filter(f"{padded_start_day} < {padded_end_day}")
        .select("account_id", "started_at", "ended_at")
        .distinct()
        .select(
            "*",
            *named_columns(
                new_start=_outage_start_sql(
                    "started_at", f"lag(ended_at) OVER ({window_spec})"
                )
            ),
        )
        .select(
            "account_id",
            "started_at",
            *named_columns(true_start=f"max(new_start) OVER ({window_spec})"),
        )
    )
    return (
        outages.join(merged_starts, ["account_id", "started_at"], "left")
        .groupBy(
            "account_id", *named_columns(started_at="coalesce(true_start, started_at)")
        )
        .agg(
            *named_columns(
                ended_at="max(ended_at)",
                n_failures="sum(n_failures)",
                n_endpoints="count(DISTINCT endpoint)",
            )
        )
    )


def _outage_start_sql(failed_at: str, previous_failed_at: str) -> str:
    """Build SQL that returns `failed_at` if the failure starts a new outage, otherwise null."""
    is_same_outage = f"{micros_between(previous_failed_at, failed_at)} <= {OUTAGE_GAP_SECONDS * MICROS_PER_SECOND}"
    return f"if({is_same_outage}, NULL, {failed_at})"


def extract_stage_snapshots(responses: DataFrame) -> DataFrame:
    """Extract every application snapshot that has a `stage`. Supports streaming."""
    return (
        extract_record_versions(
            responses, APPLICATIONS, stage=json_values.string("item.stage")
        )
        .filter("stage IS NOT NULL")
        .selectExpr(
            "account_id", "id AS application_id", *SNAPSHOT_ORDER_COLUMNS, "stage"
        )
    )


def stage_changes(sightings: DataFrame) -> DataFrame:
    """Return each application's stage transitions with the time spent in the previous stage."""
    application_groups = OrderedGroups(APPLICATION_KEY, SNAPSHOT_ORDER_COLUMNS)
    snapshots = application_groups.sliced(
        sightings.distinct(), when=has_skewed_group(sightings, *APPLICATION_KEY)
    )
    stage_entries = application_groups.annotate(
        snapshots, from_stage=lag("stage")
    ).filter("NOT stage <=> from_stage")
    numbered_entries = application_groups.annotate(
        stage_entries, stage_no=ROW_NUMBER, since=lag("requested_at")
    )
    return numbered_entries.filter("from_stage IS NOT NULL").select(
        *APPLICATION_KEY,
        *named_columns(change_no="CAST(stage_no - 1 AS int)"),
        "from_stage",
        *named_columns(
            to_stage="stage",
            changed_at="requested_at",
            seconds_in_stage=f"{micros_between('since', 'requested_at')} DIV {MICROS_PER_SECOND}",
        ),
    )
