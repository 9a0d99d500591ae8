"""Lookups and upserts for the source table, which has one row per survey edition, keyed by `source_code`."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallymill.functions.expressions import named_columns, struct_of
from tallymill.operators.deliveries import DELIVERY_ORDER
from tallymill.sources.schemas import DESCRIPTION_COLUMNS

IS_DESCRIBED = (
    "source_name IS NOT NULL AND edition IS NOT NULL AND survey_year IS NOT NULL"
)


def get_source_ids(sources: DataFrame) -> DataFrame:
    """Return the `source_id` for each `source_code`, using the lowest id if a code is duplicated."""
    return sources.groupBy("source_code").agg(*named_columns(source_id="min(id)"))


def build_source_upserts(sources: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Build the source rows to upsert from `deliveries`. Rows to be inserted have a null `id`.

    Description columns are write-once, taken from the stored row or else the earliest delivery. Later deliveries
    update only `notes` and `loaded_at`, so a redelivered file cannot overwrite metadata that earlier values rely on.
    """
    incoming_sources = deliveries.groupBy("source_code").agg(
        *named_columns(
            first_offer=f"min_by({struct_of(*DESCRIPTION_COLUMNS)}, {DELIVERY_ORDER})",
            last_notes=f"max_by(notes, {DELIVERY_ORDER})",
        )
    )
    description_exprs = {
        column: f"if(id IS NULL, first_offer.{column}, {column})"
        for column in DESCRIPTION_COLUMNS
    }
    return incoming_sources.join(sources, "source_code", "left").select(
        "id",
        "source_code",
        *named_columns(
            **description_exprs, notes="last_notes", loaded_at="current_timestamp()"
        ),
    )


def classify_merge_actions(
    merged_sources: DataFrame, previous_sources: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Label each source in `merged_sources` as 'inserted', 'updated' or 'kept' relative to `previous_sources`."""
    actions = (
        previous_sources.selectExpr("source_code", "true AS stored")
        .union(deliveries.selectExpr("source_code", "false"))
        .groupBy("source_code")
        .agg(
            *named_columns(
                action="CASE WHEN every(stored) THEN 'kept' WHEN any(stored) THEN 'updated' ELSE 'inserted' END"
            )
        )
    )
    columns = ["id", *DESCRIPTION_COLUMNS, "notes"]
    return (
        merged_sources.groupBy("source_code")
        .agg(*named_columns(source=f"min_by({struct_of(*columns)}, id)"))
        .join(actions, "source_code", "left")
        .select(
            "source_code", "source.*", *named_columns(action="coalesce(action, 'kept')")
        )
    )
