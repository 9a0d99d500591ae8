"""Hamming-distance similarity join on 64-bit fingerprints using the pigeonring principle (Qin and Xiao, 2018).

The bits are split into m segments arranged in a ring. If two fingerprints differ in at most k bits, there is
a starting segment from which *every* chain of l consecutive segments differs in at most k * l / m bits. Only
a few segments in the prefix of such a chain can differ, so the others form a bucket key. Candidate pairs from
a bucket must then stay within each distance budget along the chain, and only those get the full distance check.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallymill.functions.expressions import named_columns, struct_of
from tallymill.llm.batches import bounded_slices, lengths_to_offsets
from tallymill.operators.skew import join_summary

_SLICE_MEMBERS = 1 << 15


@dataclass(frozen=True)
class PigeonringConfig:
    """Pigeonring settings. Fingerprints match within `max_distance` bits; the other fields only affect performance.

    Bucket keys are built from the first `keyed_segments` segments of a chain. By default a fingerprint has
    24 keys of 32 bits, with one random collision per key among four billion fingerprints; `keyed_segments=7`
    gives 56 keys of 40 bits. A bucket with more than `tile_size` members is split into tiles of that size,
    which are compared pairwise.
    """

    max_distance: int = 3
    n_segments: int = 8
    keyed_segments: int = 5
    tile_size: int = 1024

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < self.n_segments or 64 % self.n_segments:
            raise ValueError(
                "n_segments must divide 64 and exceed max_distance, which must be at least 0"
            )
        if not 1 <= self.keyed_segments <= self.n_segments or self.tile_size < 1:
            raise ValueError(
                "keyed_segments must be from 1 to n_segments, and tile_size at least 1"
            )

    def budget(self, length: int) -> int:
        """Return the maximum number of differing bits allowed in a chain of `length` segments."""
        return length * self.max_distance // self.n_segments

    def keys(self) -> list[tuple[int, int]]:
        """Return (start segment, mask of bits that must match) for each allocation of a chain's budget."""
        positions = range(self.keyed_segments)
        choices = combinations(positions, self.budget(self.keyed_segments))
        within_budget = [
            choice
            for choice in choices
            if all(self.budget(pos + 1) > n for n, pos in enumerate(choice))
        ]
        key_positions = [
            [pos for pos in positions if pos not in differing]
            for differing in within_budget
        ]
        return [
            (start, self._bits(start, matching))
            for start in range(self.n_segments)
            for matching in key_positions
        ]

    def chains(self) -> list[tuple[np.ndarray, int]]:
        """Return (bitmask per start segment, budget) for the longest chain of each budget below `max_distance`."""
        lengths = [
            length
            for length in range(1, self.n_segments)
            if self.budget(length) < self.budget(length + 1)
        ]
        starts = range(self.n_segments)
        return [
            (
                np.array([self._bits(s, range(n)) for s in starts], np.uint64),
                self.budget(n),
            )
            for n in lengths
        ]

    def _bits(self, start: int, positions: list[int] | range) -> int:
        width = 64 // self.n_segments
        return sum(
            ((1 << width) - 1) << ((start + pos) % self.n_segments * width)
            for pos in positions
        )


def find_spanning_edges(fingerprints: DataFrame, config: PigeonringConfig) -> DataFrame:
    """Return edges (`high` > `low`) that give distinct `fingerprint` values the same components as all matching pairs.

    A task emits at most one edge per fingerprint, so a dense cluster does not produce a quadratic number of rows.
    """
    keys = (
        struct_of(start=str(start), mask=f"{np.uint64(mask).view(np.int64)}L")
        for start, mask in config.keys()
    )
    postings = fingerprints.selectExpr(
        "fingerprint", f"inline(array({', '.join(keys)}))"
    ).select(
        "fingerprint",
        "start",
        *named_columns(bucket="xxhash64(start, mask, fingerprint & mask)"),
    )
    buckets = postings.groupBy("bucket").count().filter("count > 1")
    tile_counts = buckets.select(
        "bucket", *named_columns(n_tiles=f"(count - 1) div {config.tile_size} + 1")
    )
    # Hint a sort-merge join: Spark's size estimate ignores the many keys per fingerprint, so it would broadcast the postings.
    tile_pairs = (
        join_summary(postings.hint("merge"), tile_counts, ["bucket"], "inner")
        .select(
            "*",
            *named_columns(
                tile="pmod(xxhash64(fingerprint), n_tiles)",
                other="explode(sequence(0, n_tiles - 1))",
            ),
        )
        .filter("tile != other OR n_tiles = 1")
        .groupBy(
            "bucket",
            "start",
            *named_columns(first="least(tile, other)", second="greatest(tile, other)"),
        )
        .agg(*named_columns(members="collect_list(fingerprint)"))
    )

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in bounded_slices(
                batch["members"].value_lengths().to_numpy(), _SLICE_MEMBERS
            ):
                yield _build_spanning_forest(batch[row_slice], config)

    return (
        tile_pairs.select("start", "members")
        .mapInArrow(emit_edges, "high long, low long")
        .distinct()
    )


def find_viable_pairs(
    diff_bits: np.ndarray, starts: np.ndarray, chains: list[tuple[np.ndarray, int]]
) -> np.ndarray:
    """Return the indices of pairs whose `diff_bits` stay within budget for all `chains` from their `starts`."""
    viable = np.arange(len(diff_bits))
    for masks, budget in chains:
        viable = viable[
            np.bitwise_count(diff_bits[viable] & masks[starts[viable]]) <= budget
        ]
    return viable


def _build_spanning_forest(
    tile_pairs: pa.RecordBatch, config: PigeonringConfig
) -> pa.RecordBatch:
    """Return the edges of a spanning forest over the matching fingerprints.

    Each member is compared with the member at offset 1, then 2 and so on, vectorised across all `tile_pairs`.
    """
    sizes = tile_pairs["members"].value_lengths().to_numpy()
    members = tile_pairs["members"].flatten().to_numpy()
    start_segments = np.repeat(tile_pairs["start"].to_numpy(), sizes)
    group_ends = np.repeat(lengths_to_offsets(sizes)[1:], sizes)
    fingerprints, nodes = np.unique(members, return_inverse=True)
    roots = np.arange(len(fingerprints))
    chains = config.chains()
    active = np.arange(len(members))
    for offset in range(1, sizes.max()):
        active = active[active + offset < group_ends[active]]
        diff_bits = (members[active] ^ members[active + offset]).view(np.uint64)
        candidates = find_viable_pairs(diff_bits, start_segments[active], chains)
        matches = active[
            candidates[np.bitwise_count(diff_bits[candidates]) <= config.max_distance]
        ]
        _union_sets(roots, nodes[matches], nodes[matches + offset])
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch(
        {"high": fingerprints[non_roots], "low": fingerprints[roots[non_roots]]}
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place. On entry and exit, `roots` maps each node to the lowest node in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
