"""Extract records from landed HTTP responses.

A collection endpoint returns an envelope, `{"total": n, "items": [...]}`. Each object in `items` is a
*snapshot* of a record. Crawls repeat, so only the latest snapshot per account, endpoint and id is
the *current record*. Only the fields that a job references are extracted from the bodies.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions import json_values
from tallymill.functions.expressions import is_in, named_columns, struct_of
from tallymill.operators.api_bodies import (
    IS_SUCCESSFUL,
    is_second_pass,
    parse_bodies,
    deduplicate_responses,
)
from tallymill.sources.schemas import to_ddl

CANDIDATES = "/candidates"
VACANCIES = "/vacancies"
CLIENTS = "/clients"
APPLICATIONS = "/pipeline"
PLACEMENTS = "/placements"
NOTES = "/candidate-notes"
COLLECTIONS = (CANDIDATES, VACANCIES, CLIENTS, APPLICATIONS, PLACEMENTS, NOTES)

RESPONSE_ORDER = "struct(requested_at, response_id)"
SNAPSHOT_ORDER_COLUMNS = ("requested_at", "response_id", "item_no")
SNAPSHOT_ORDER = struct_of(*SNAPSHOT_ORDER_COLUMNS)

JSON_OBJECT_TYPE = "map<string, variant>"

_ITEM_FIELD_PATTERN = re.compile(r"\bitem\.(\w+)")


def parse_envelopes(parsed: DataFrame, item_type: str) -> DataFrame:
    """Add `items` and the integer `total` to responses in a `parse_bodies` callback; both are null for unusable bodies.

    Elements that do not match the DDL `item_type` become null. A single value over 128 MB exceeds
    the variant size limit and raises an error identifying its response.
    """
    if is_second_pass(parsed):
        size_error = "raise_error('A value in response ' || response_id || ' is too large for a variant.')"
        field_map = f"transform_values(texts, (name, text) -> coalesce({json_values.parse_large_json('text')}, {size_error}))"
        typed_item = (
            f"try_variant_get(to_variant_object({field_map}), '$', '{item_type}')"
        )
        items = f"transform(reread.outlines, texts -> {field_map if item_type == JSON_OBJECT_TYPE else typed_item})"
        total = "reread.total"
    else:
        items = json_values.get_at_path("parsed", ".items", f"array<{item_type}>")
        total = json_values.integer(
            json_values.get_at_path("parsed", ".total", "variant")
        )
    return parsed.select("*", *named_columns(items=items)).select(
        "*", *named_columns(total=f"if(items IS NULL, NULL, {total})")
    )


def parse_items(parsed: DataFrame, item_type: str) -> DataFrame:
    """Parse envelopes into one row per `item` with a 1-based `item_no`. A response with no items keeps one row."""
    return _explode_items(parse_envelopes(parsed, item_type))


def extract_snapshots(responses: DataFrame, **columns: str) -> DataFrame:
    """Return `parse_items` rows with the response columns except `body`, the `id`, and `columns` evaluated on `item`."""
    passthrough_columns = (
        *responses.drop("body").columns,
        "item_no",
        "is_usable",
        "total",
        "refused",
    )
    extracted_columns = named_columns(id=json_values.integer("item.id"), **columns)
    marked_body = json_values.mark_oversized_integers("body")
    return parse_bodies(
        responses,
        lambda parsed: parse_items(parsed, JSON_OBJECT_TYPE).select(
            *passthrough_columns, *extracted_columns
        ),
        marked_body,
    )


def extract_raw_snapshots(responses: DataFrame) -> DataFrame:
    """Extract snapshots with each object's fields as JSON text in `members`, preserving number literals."""
    passthrough_columns = (
        *responses.drop("body").columns,
        "item_no",
        "is_usable",
        "total",
        "refused",
    )

    def extract_raw_items(parsed: DataFrame) -> DataFrame:
        objects = "reread.member_texts" if is_second_pass(parsed) else "items"
        to_json_text = (
            json_values.tidied if is_second_pass(parsed) else json_values.text_of
        )
        field_map = (
            f"transform_values(object, (name, value) -> {to_json_text('value')})"
        )
        item = struct_of(
            id=json_values.integer("items[position].id"), members=field_map
        )
        items = F.expr(f"transform({objects}, (object, position) -> {item})")
        return _explode_items(
            parse_envelopes(parsed, JSON_OBJECT_TYPE).withColumn("items", items)
        ).select(*passthrough_columns, "item.*")

    return parse_bodies(
        responses, extract_raw_items, json_values.preserve_number_literals("body")
    )


def extract_record_versions(
    responses: DataFrame, *endpoints: str, **columns: str
) -> DataFrame:
    """Extract every snapshot with an integer `id` from `endpoints`, or from all endpoints if none are given.

    `columns` are SQL expressions that reference record fields as `item.<name>`, each a variant.
    Duplicate responses produce duplicate snapshots.
    """
    field_names = ["id", *_ITEM_FIELD_PATTERN.findall(" ".join(columns.values()))]
    item_type = f"struct<{to_ddl(dict.fromkeys(field_names, 'variant'))}>"
    successful = responses.filter(
        f"{IS_SUCCESSFUL} AND {is_in('endpoint', endpoints) if endpoints else 'true'}"
    )
    response_columns = ("account_id", "endpoint", "requested_at", "response_id")

    def extract_versions(parsed: DataFrame) -> DataFrame:
        extracted_columns = named_columns(id=json_values.integer("item.id"), **columns)
        versions = parse_items(parsed, item_type).select(
            *response_columns, "item_no", *extracted_columns, "refused"
        )
        return versions.filter("id IS NOT NULL OR refused IS NOT NULL")

    return parse_bodies(
        successful.select(*response_columns, "status_code", "body"), extract_versions
    )


def current_records(responses: DataFrame, *endpoints: str, **columns: str) -> DataFrame:
    """Return `account_id`, `endpoint`, `id` and `columns` for the latest version of each record.

    The max aggregation combines map-side and is unaffected by duplicates, so bodies are never shuffled.
    """
    return get_latest_versions(
        extract_record_versions(responses, *endpoints, **columns), *columns
    )


def get_latest_versions(versions: DataFrame, *columns: str) -> DataFrame:
    """Return each record's key and latest `columns`, given rows in the `extract_record_versions` schema."""
    record_key = ["account_id", "endpoint", "id"]
    if not columns:
        return versions.select(*record_key).distinct()
    latest_expr = f"max_by({struct_of(*columns)}, {SNAPSHOT_ORDER})"
    return (
        versions.groupBy(*record_key)
        .agg(*named_columns(last=latest_expr))
        .select(*record_key, "last.*")
    )


def unpack_responses(responses: DataFrame) -> DataFrame:
    """Return every snapshot as JSON text, plus a row with a `reason` for each unreadable response or item."""
    reason = f"""CASE WHEN status_code IS NULL THEN 'no answer' WHEN NOT {IS_SUCCESSFUL} THEN 'status ' || status_code
        WHEN NOT is_json THEN 'invalid JSON' WHEN NOT is_usable THEN 'no items array'
        WHEN item.members IS NULL THEN 'item is not an object' END"""
    passthrough_columns = (
        "response_id",
        "item_no",
        "account_id",
        "endpoint",
        "requested_at",
        "total",
        "refused",
    )
    extracted_columns = named_columns(
        record_id=json_values.integer("item.members['id']"),
        n_fields="size(item.members)",
        record_json="item.text",
        reason=reason,
    )

    def extract_records(parsed: DataFrame) -> DataFrame:
        # Use the text from the body, because a variant would serialize the float 1.0 as the integer 1.
        item_texts = (
            "reread.item_texts"
            if is_second_pass(parsed)
            else json_values.element_texts("body", "items")
        )
        items_with_text = F.expr(
            f"zip_with(items, {item_texts}, (members, text) -> {struct_of('members', 'text')})"
        )
        items = _explode_items(
            parse_envelopes(parsed, JSON_OBJECT_TYPE).withColumn(
                "items", items_with_text
            )
        )
        return items.filter("item_no IS NOT NULL OR NOT is_usable").select(
            *passthrough_columns, *extracted_columns
        )

    projected = responses.select(
        "response_id", "account_id", "endpoint", "requested_at", "status_code", "body"
    )
    return deduplicate_responses(parse_bodies(projected, extract_records), responses)


def _explode_items(envelopes: DataFrame) -> DataFrame:
    # An outer explode also keeps Spark from adding a size filter that would parse each body again.
    return (
        envelopes.selectExpr("*", "items IS NOT NULL AS is_usable")
        .selectExpr("*", "posexplode_outer(items) AS (position, item)")
        .selectExpr("* EXCEPT (items, position)", "position + 1 AS item_no")
    )
