"""Keep one full row per cluster of similar documents, without shuffling unclustered documents."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallymill.functions.expressions import named_columns, struct_of
from tallymill.llm.columns import wrap_rows, keep_first_per_group
from tallymill.operators.bloom import BloomFilter
from tallymill.workspace import materialize

# Join key back to a row's text, even if its id is null or duplicated.
ROW_HASH = "xxhash64(doc_id, text)"
ROW_KEY = struct_of(doc_id="bigint(doc_id)", row_hash="row_hash")


def deduplicate_by_component(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the smallest `doc_id` (nulls last) in each `component`.

    `members` identifies each component's rows by `doc_id` and `row_hash` (see `ROW_HASH`).
    Rows that are not in `members` are always kept.
    """
    keyed_members = materialize(
        members.select("component", *named_columns(key=ROW_KEY)).dropDuplicates(
            ["key"]
        ),
        "grouped-rows",
    )
    keyed_docs = wrap_rows(docs, doc_id="doc_id", row_hash=ROW_HASH).select(
        "row", *named_columns(key=ROW_KEY)
    )
    candidates, unclustered = BloomFilter.of_keys(keyed_members, "key.row_hash").split(
        keyed_docs, "key.row_hash"
    )
    joined = materialize(candidates.join(keyed_members, "key", "left"), "suspects")
    deduplicated = keep_first_per_group(
        joined.filter("component IS NOT NULL"),
        "component",
        "struct(key.doc_id IS NULL, key)",
    )
    return (
        unclustered.select("row.*")
        .union(joined.filter("component IS NULL").select("row.*"))
        .union(deduplicated)
    )
