"""Build a field-level change log of API records from repeated crawls. `id` is the only required field."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallymill.functions import json_values
from tallymill.functions.expressions import named_columns, struct_of
from tallymill.operators.api_records import SNAPSHOT_ORDER, SNAPSHOT_ORDER_COLUMNS
from tallymill.operators.ordered_groups import OrderedGroups, has_skewed_group, lag

_RECORD_KEY = ("account_id", "endpoint", "record_id")


def detect_record_changes(raw_snapshots: DataFrame) -> DataFrame:
    """Return one row per top-level field that differs between consecutive snapshots of a record.

    `raw_snapshots` is the output of `api_records.extract_raw_snapshots`, including `crawl_id`. Only a record's
    latest snapshot in each crawl is used, and crawls that lack the record are skipped. A field is 'added',
    'removed' or 'changed'; JSON null counts as a regular value. Values are compared with `json_values.json_equals`.
    """
    versions = raw_snapshots.filter("id IS NOT NULL").withColumnRenamed(
        "id", "record_id"
    )
    latest = (
        f"max_by({struct_of(*SNAPSHOT_ORDER_COLUMNS, 'members')}, {SNAPSHOT_ORDER})"
    )
    snapshots = (
        versions.groupBy(*_RECORD_KEY, "crawl_id")
        .agg(*named_columns(last=latest))
        .select(*_RECORD_KEY, "crawl_id", "last.*")
    )

    record_window = OrderedGroups(_RECORD_KEY, SNAPSHOT_ORDER_COLUMNS)
    snapshots = record_window.sliced(
        snapshots, when=has_skewed_group(versions, *_RECORD_KEY)
    )
    value_pairs = f"map_zip_with(before.members, members, (name, old, new) -> {struct_of(old_json='old', new_json='new')})"
    change_kind = "CASE WHEN old_json IS NULL THEN 'added' WHEN new_json IS NULL THEN 'removed' ELSE 'changed' END"
    return (
        record_window.annotate(snapshots, before=lag(struct_of("crawl_id", "members")))
        .filter("before IS NOT NULL")
        .selectExpr(
            *_RECORD_KEY,
            "crawl_id",
            "before",
            "requested_at",
            f"explode({value_pairs}) AS (field_name, texts)",
        )
        .select("*", "texts.*")
        .filter(f"NOT {json_values.json_equals('old_json', 'new_json')}")
        .select(
            *_RECORD_KEY,
            "crawl_id",
            "field_name",
            *named_columns(change_kind=change_kind),
            "old_json",
            "new_json",
            *named_columns(
                previous_crawl_id="before.crawl_id", changed_at="requested_at"
            ),
        )
    )
