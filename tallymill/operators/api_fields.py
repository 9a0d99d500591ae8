"""Schema-agnostic field profiling for API records. No field names are assumed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallymill.functions import json_values
from tallymill.functions.expressions import named_columns, share_pct, struct_of
from tallymill.functions.times import utc_month
from tallymill.operators.api_bodies import (
    IS_SUCCESSFUL,
    parse_bodies,
    flag_possible_duplicates,
    deduplicate_responses,
)
from tallymill.operators.api_records import (
    JSON_OBJECT_TYPE,
    parse_items,
    extract_raw_snapshots,
)
from tallymill.operators.skew import prefilter_by_sparse_keys, join_summary
from tallymill.workspace import materialize

PREVIEW_LENGTH = 80

# Minimum share for a value to be reported as frequent. The sketch's count error is less than 0.1%
# of all values, so every value above 1% is reported and none below 0.5% is.
FREQUENT_SHARE = 0.0075
_MAX_TRACKED_VALUES = 3000

# 2^14 HyperLogLog registers give a standard error of 0.8%, and negligible error at low cardinality.
_CARDINALITY_BITS = 14

# The name and JSON type of each field in a snapshot's `item`, without the values.
TYPED_FIELDS = "transform(map_entries(item), member -> {})".format(
    struct_of(field_name="member.key", json_type=json_values.type_name("member.value"))
)

_FIELD_KEY = ("endpoint", "field_name")
_EXAMPLE_AGGREGATES = {
    "response_id": "min(response_id)",
    "item_no": "min_by(item_no, response_id)",
}
# True for exactly one `_explode_fields` row per snapshot.
_IS_FIRST_FIELD = "coalesce(field_no, 0) = 0"


def profile_fields(responses: DataFrame) -> DataFrame:
    """Return the frequency and an example value per endpoint, field and JSON type."""

    def count_types(parsed: DataFrame) -> DataFrame:
        return _count_json_types(
            _explode_fields(parsed).select(
                "*", *named_columns(json_type=json_values.type_name("value"))
            ),
            "refused",
        )

    successful = _select_successful_responses(responses)
    flagged = flag_possible_duplicates(successful, successful)
    return _build_profile(
        parse_bodies(flagged, count_types, json_values.mark_oversized_integers("body")),
        responses,
    )


def profile_snapshot_fields(snapshots: DataFrame, responses: DataFrame) -> DataFrame:
    """Like `profile_fields`, for `responses` already parsed into `snapshots` with `TYPED_FIELDS` as `fields`."""
    objects = flag_possible_duplicates(
        snapshots.filter("fields IS NOT NULL"), responses
    )
    members = objects.selectExpr(
        "*", "posexplode_outer(fields) AS (field_no, field)"
    ).select("*", "field.*")
    return _build_profile(
        materialize(_count_json_types(members), "field-counts"), responses
    )


def _select_successful_responses(responses: DataFrame, *columns: str) -> DataFrame:
    return responses.filter(IS_SUCCESSFUL).select(
        "response_id", "endpoint", *columns, "status_code", "body"
    )


def _explode_fields(parsed: DataFrame) -> DataFrame:
    """Explode each snapshot's top-level fields into rows of `field_no`, `field_name` and variant `value`.

    A snapshot with no fields yields one row of nulls so that it can still be counted.
    """
    objects = parse_items(parsed, JSON_OBJECT_TYPE).filter(
        "item IS NOT NULL OR refused IS NOT NULL"
    )
    return objects.selectExpr(
        "* EXCEPT (item)", "posexplode_outer(item) AS (field_no, field_name, value)"
    )


def _compute_partial_counts(
    members: DataFrame, keys: Sequence[str], **predicates: str
) -> DataFrame:
    """Return partial counts of the `members` matching each predicate, with an example's `response_id` and `item_no`.

    Items in responses flagged `may_repeat` are counted with a bitmap, so duplicates have no effect.
    This lets a single scan and aggregation handle both unique and duplicated responses.
    """
    bitmap_keys = named_columns(
        repeat_id="if(may_repeat, response_id, NULL)",
        word_no="if(may_repeat, shiftright(item_no, 6), 0)",
    )
    count_exprs = {
        name: f"if(may_repeat, bit_count(bit_or(if({predicate}, shiftleft(1L, item_no), 0))), count_if({predicate}))"
        for name, predicate in predicates.items()
    }
    grouped = members.groupBy(*_FIELD_KEY, *keys, "may_repeat", *bitmap_keys)
    return grouped.agg(*named_columns(**count_exprs, **_EXAMPLE_AGGREGATES)).drop(
        "may_repeat", "repeat_id", "word_no"
    )


def _count_json_types(members: DataFrame, *keys: str) -> DataFrame:
    return _compute_partial_counts(
        members, ["json_type", *keys], n="true", n_sightings=_IS_FIRST_FIELD
    )


def _build_profile(partial_counts: DataFrame, responses: DataFrame) -> DataFrame:
    """Merge partial counts into a field profile and attach example values.

    Carrying a value through the aggregation would force a sort of all field rows, so only its position is
    tracked. Those few responses are then reparsed using the slower path that preserves number literals.
    """
    fields = partial_counts.filter("field_name IS NOT NULL")
    counts = fields.groupBy(*_FIELD_KEY, "json_type").agg(
        *named_columns(n="sum(n)", **_EXAMPLE_AGGREGATES)
    )
    totals = partial_counts.groupBy("endpoint").agg(
        *named_columns(n_all="sum(n_sightings)")
    )
    source_responses = prefilter_by_sparse_keys(
        _select_successful_responses(responses), counts, "response_id"
    )
    raw_values = extract_raw_snapshots(source_responses).selectExpr(
        "response_id", "item_no", "explode(members) AS (field_name, text)"
    )
    preview = f"left(if(json_type = 'string', {json_values.decode_string('text')}, text), {PREVIEW_LENGTH})"
    return (
        join_summary(counts, totals, ["endpoint"])
        .join(raw_values.distinct(), ["response_id", "item_no", "field_name"], "left")
        .select(
            *_FIELD_KEY,
            "json_type",
            "n",
            *named_columns(pct=share_pct("n", "n_all"), preview=preview),
        )
    )


def detect_schema_drift(responses: DataFrame) -> DataFrame:
    """Compute monthly fill rates per endpoint and field, flagging fields that 'appeared' or 'vanished'."""
    predicates = {
        "n_filled": json_values.is_present("value"),
        "n_sightings": _IS_FIRST_FIELD,
    }

    def count_by_month(parsed: DataFrame) -> DataFrame:
        return _compute_partial_counts(
            _explode_fields(parsed), ["month_start", "refused"], **predicates
        )

    successful = _select_successful_responses(
        responses.select("*", *named_columns(month_start=utc_month("requested_at"))),
        "month_start",
    )
    counts = (
        parse_bodies(flag_possible_duplicates(successful, successful), count_by_month)
        .groupBy(*_FIELD_KEY, "month_start")
        .agg(*named_columns(**{name: f"sum({name})" for name in predicates}))
    )
    monthly_totals = counts.groupBy("endpoint", "month_start").agg(
        *named_columns(n_records="sum(n_sightings)")
    )
    fields = counts.filter("field_name IS NOT NULL").select(*_FIELD_KEY).distinct()
    previous_pct = (
        "lag(filled_pct) OVER (PARTITION BY endpoint, field_name ORDER BY month_start)"
    )
    drift = """CASE WHEN previous_pct = 0 AND filled_pct > 0 THEN 'appeared'
        WHEN previous_pct > 0 AND filled_pct = 0 THEN 'vanished' END"""
    return (
        fields.join(monthly_totals, "endpoint")
        .join(counts, [*_FIELD_KEY, "month_start"], "left")
        .select(
            *_FIELD_KEY,
            "month_start",
            "n_records",
            *named_columns(n_filled="coalesce(n_filled, 0)"),
        )
        .select("*", *named_columns(filled_pct=share_pct("n_filled", "n_records")))
        .select("*", *named_columns(previous_pct=previous_pct))
        .select("*", *named_columns(drift=drift))
    )


def estimate_field_cardinality(responses: DataFrame) -> DataFrame:
    """Estimate the number of distinct string and integer values per field using fixed-size HyperLogLog sketches."""
    json_type = json_values.type_name("value")
    value_hash = f"if({json_type} IN ('string', 'integer'), xxhash64({json_type}, CAST(value AS string)), NULL)"
    sketches = _build_sketches(
        responses, value_hash, f"hll_sketch_agg(counted, {_CARDINALITY_BITS})"
    )
    estimate = "hll_sketch_estimate(hll_union_agg(sketch))"
    return sketches.groupBy(*_FIELD_KEY).agg(
        *named_columns(n_values="sum(n_values)", approx_distinct=estimate)
    )


def find_frequent_values(responses: DataFrame) -> DataFrame:
    """Find the most frequent string values per field using a fixed-size frequent-items sketch."""
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {_MAX_TRACKED_VALUES}), {int(1 / FREQUENT_SHARE) + 1})"
    return (
        _build_sketches(
            responses,
            json_values.string("value"),
            f"approx_top_k_accumulate(counted, {_MAX_TRACKED_VALUES})",
        )
        .groupBy(*_FIELD_KEY)
        .agg(*named_columns(n_values="sum(n_values)", top=top_k_expr))
        .selectExpr(*_FIELD_KEY, "n_values", "inline(top) AS (field_value, approx_n)")
        .filter(f"approx_n >= {FREQUENT_SHARE} * n_values")
        .select(*_FIELD_KEY, "field_value", "n_values", "approx_n")
    )


def _build_sketches(
    responses: DataFrame, value_expr: str, sketch_expr: str
) -> DataFrame:
    """Aggregate the non-null values of `value_expr` into one or two rows of `n_values` and `sketch` per field.

    Spark holds only a few sketches per task before falling back to sort-based aggregation, which rules out
    a group per duplicated response. Responses are deduplicated first instead, at the cost of a second scan.
    """

    def aggregate_sketches(parsed: DataFrame) -> DataFrame:
        grouped = (
            _explode_fields(parsed)
            .select("*", *named_columns(counted=value_expr))
            .groupBy(*_FIELD_KEY, "refused")
        )
        return grouped.agg(
            *named_columns(
                n_values="count(counted)",
                sketch=f"{sketch_expr} FILTER (WHERE counted IS NOT NULL)",
            )
        )

    successful = _select_successful_responses(responses)
    return parse_bodies(
        deduplicate_responses(successful, successful), aggregate_sketches
    ).filter("n_values > 0")
