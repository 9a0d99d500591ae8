"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts have fingerprints with a small Hamming distance.

Clustering scans the texts once and never shuffles them. Fingerprints are deduplicated before the similarity
search, so a group of exact duplicates costs no more in that step than a single document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from tallymill.functions.expressions import named_columns
from tallymill.llm.batches import (
    bounded_slices,
    byte_lengths,
    flatten_words,
    lengths_to_offsets,
    find_run_starts,
)
from tallymill.llm.pigeonring import PigeonringConfig, find_spanning_edges
from tallymill.llm.survivors import ROW_HASH, deduplicate_by_component
from tallymill.operators.components import connected_components
from tallymill.operators.skew import join_summary, with_totals
from tallymill.workspace import materialize, materialize_result

# Matches the seed of Spark's built-in `xxhash64`.
SEED = 42

_SLICE_BYTES = 1 << 20
_SHINGLE_BATCH_SIZE = 1 << 15


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, ring: PigeonringConfig = PigeonringConfig()
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (16 hex digits) and `component_id` for each row of `docs`.

    Two documents are connected if the Hamming distance between their fingerprints is at most
    `ring.max_distance`; every such pair is found. `component_id` is the smallest `doc_id` in the component.

    Null texts and texts without words have fingerprint 0 and are clustered like any other. Each row is a
    separate document, even if its `doc_id` is duplicated; a component with only null ids has a null
    `component_id`. Other columns are ignored, and empty input returns no rows.
    """
    fingerprints = materialize(
        compute_fingerprints(docs, shingle_words), "fingerprints"
    )
    components = materialize_result(
        docs.sparkSession,
        lambda: _assign_component_ids(fingerprints, ring),
        "fingerprint-components",
    )
    return join_summary(fingerprints, components, ["fingerprint"]).select(
        "doc_id",
        *named_columns(
            fingerprint="lpad(lower(hex(fingerprint)), 16, '0')",
            component_id="coalesce(component_id, doc_id)",
        ),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, ring: PigeonringConfig = PigeonringConfig()
) -> DataFrame:
    """Keep one row per `cluster_near_duplicates` component, preserving all columns regardless of their names.

    The row with the smallest `doc_id` (nulls last) is kept, once even if it is duplicated. Null texts and
    texts without words therefore collapse to one row. Texts with no near-duplicates are not shuffled,
    and empty input returns no rows.
    """

    def find_component_members() -> DataFrame:
        fingerprints = materialize(
            compute_fingerprints(docs, shingle_words, row_hash=ROW_HASH), "fingerprints"
        )
        clustered = join_summary(
            fingerprints,
            _find_component_roots(fingerprints, ring),
            ["fingerprint"],
            "inner",
        )
        return clustered.select("doc_id", "row_hash", *named_columns(component="root"))

    return deduplicate_by_component(
        docs,
        materialize_result(docs.sparkSession, find_component_members, "similar-rows"),
    )


def compute_fingerprints(
    docs: DataFrame, shingle_words: int, **extra_columns: str
) -> DataFrame:
    """Return `doc_id` and the 64-bit SimHash `fingerprint` of each full text.

    A bit is set if it is set in more than half of the text's XXH64 shingle hashes. A shingle is
    `shingle_words` consecutive words, ASCII-lowercased and joined by single spaces. Repeated shingles
    count each time, and a text with fewer words forms a single shingle. `extra_columns` are SQL
    expressions over `docs` that are passed through to the output.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def fingerprint_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in bounded_slices(byte_lengths(batch["text"]), _SLICE_BYTES):
                fingerprints = _simhash_batch(batch["text"][row_slice], shingle_words)
                yield batch[row_slice].drop_columns("text").append_column(
                    "fingerprint", pa.array(fingerprints)
                )

    texts = docs.select(
        *named_columns(doc_id="bigint(doc_id)", **extra_columns, text="text")
    )
    return texts.mapInArrow(
        fingerprint_partition, f"{texts.drop('text').schema.toDDL()}, fingerprint long"
    )


def _assign_component_ids(fingerprints: DataFrame, ring: PigeonringConfig) -> DataFrame:
    """Return the `component_id` of each `fingerprint` that has an exact or near duplicate."""
    component_roots = _find_component_roots(fingerprints, ring)
    return with_totals(
        component_roots, ["root"], "fingerprint", component_id="min(first_id)"
    ).drop("root", "first_id")


def _find_component_roots(fingerprints: DataFrame, ring: PigeonringConfig) -> DataFrame:
    """Return each `fingerprint` that has an exact or near duplicate, with its `first_id` and `root`.

    `first_id` is the fingerprint's smallest `doc_id`; `root` is the smallest fingerprint in its component.
    """
    distinct = fingerprints.groupBy("fingerprint").agg(
        *named_columns(first_id="min(doc_id)", repeated="count(*) > 1")
    )
    distinct = materialize(distinct, "distinct-fingerprints")
    star_edges = connected_components(find_spanning_edges(distinct, ring))
    roots = star_edges.selectExpr(
        "explode(array(high, low)) AS fingerprint", "low AS root"
    ).distinct()
    clustered = distinct.join(roots, "fingerprint", "left").filter(
        "repeated OR root IS NOT NULL"
    )
    return clustered.select(
        "fingerprint", "first_id", *named_columns(root="coalesce(root, fingerprint)")
    )


def _simhash_batch(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words, offsets = flatten_words(pc.ascii_lower(texts))
    words, n_words = words.cast(pa.large_binary()), np.diff(offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    shingle_offsets = lengths_to_offsets(n_shingles)
    separator = pa.scalar(b" ", words.type)

    bit_counts = np.zeros((len(texts), 64), np.int64)
    for batch_start in range(0, shingle_offsets[-1], _SHINGLE_BATCH_SIZE):
        shingle_indices = np.arange(
            batch_start, min(batch_start + _SHINGLE_BATCH_SIZE, shingle_offsets[-1])
        )
        doc_indices = (
            np.searchsorted(shingle_offsets, shingle_indices, side="right") - 1
        )
        starts, ends = (
            offsets[doc_indices] + shingle_indices - shingle_offsets[doc_indices],
            offsets[doc_indices + 1],
        )
        parts = (
            words.take(pa.array(starts + position, mask=starts + position >= ends))
            for position in range(shingle_words)
        )
        shingles = pc.binary_join_element_wise(
            *parts, separator, null_handling="skip"
        ).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SEED)),
            np.uint64,
            len(shingles),
        )
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        run_starts = find_run_starts(doc_indices)
        bit_counts[doc_indices[run_starts]] += np.add.reduceat(
            bits, run_starts, dtype=np.uint16
        )
    return np.packbits(2 * bit_counts > n_shingles[:, None]).view(np.int64)
