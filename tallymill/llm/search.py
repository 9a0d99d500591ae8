"""Exact top-k search by inner product, using MaxScore (Turtle and Flood, 1995) over sharded posting lists.

A vector is a row with an integer `id`, distinct integer `terms` and their integer `weights`, which may
be negative, such as quantised embeddings or term impact scores. Candidates are hash-partitioned into shards
and queries into blocks, both sized in bytes. Each task indexes a shard and runs a query block against it,
and the per-shard results are merged. Nothing is broadcast, so there can be as many queries as candidates.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.expressions import named_columns
from tallymill.llm.batches import find_run_starts
from tallymill.workspace import materialize

# Shards are replicated per block and vice versa, so equal sizes minimise the shuffle for a given task memory.
SHARD_BYTES = 16 << 20
BLOCK_BYTES = 16 << 20

_HIT_COLUMNS = ("query_id", "query_hash", "id", "score")
_HIT_BYTES = 8 * len(_HIT_COLUMNS)
# Two longs for each term, and two for the id and the hash.
_VECTOR_BYTES = "16L * (size(terms) + 1)"
# A shard is searched in geometrically growing segments, so the small ones raise the pruning threshold cheaply.
_FIRST_SEGMENT = 256
_SEGMENT_GROWTH = 8
_NO_THRESHOLD = np.iinfo(np.int64).min


def quantise(
    embeddings: DataFrame,
    scale: int,
    id_column: str = "vec_id",
    column: str = "embedding",
) -> DataFrame:
    """Quantise dense vectors to integers: component `x` at index `i` becomes term `i` with weight `floor(scale * x)`.

    Vectors that are null or have a null or non-finite component are dropped.
    """
    dense = embeddings.select(
        F.col(id_column).alias("id"),
        F.col(column).cast("array<double>").alias("vector"),
    )
    finite = dense.filter(
        "forall(vector, x -> coalesce(abs(x) < double('inf'), false))"
    )
    return finite.select(
        "id",
        *named_columns(
            terms="transform(vector, (x, i) -> i)",
            weights=f"transform(vector, x -> floor({scale} * x))",
        ),
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own_id: bool = False,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each query's top `k` candidates, or all if there are fewer: `query_id`, `rank` (from 1), `id`, `score`.

    Ties are broken by ascending `id`. A term missing from either side contributes zero, so vectors may be
    empty or differ in length. Rows with a null in `id`, `terms` or `weights` are dropped, and identical rows
    are deduplicated. Different vectors with the same id are separate queries and candidates. Extra columns are
    ignored, and empty input returns no rows. An error is raised if a score could overflow 64 bits.

    Each task holds about `shard_bytes` of candidates and `block_bytes` of queries and their hits, regardless
    of vector length or `k`. A vector is never split. Neither size affects the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _deduplicate_vectors(queries)
    candidates = _deduplicate_vectors(candidates)
    n_blocks = _estimate_partition_count(
        queries, f"{_VECTOR_BYTES} + {k * _HIT_BYTES}", block_bytes
    )
    n_shards = _estimate_partition_count(candidates, _VECTOR_BYTES, shard_bytes)

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        index = _Shard(shard)
        hits = [np.empty((0, len(_HIT_COLUMNS)), np.int64)]
        query_keys = zip(block["id"].to_pylist(), block["hash"].to_pylist())
        for (query_id, query_hash), terms, weights in zip(
            query_keys, block["terms"], block["weights"]
        ):
            excluded_id = query_id if skip_own_id else None
            ids, scores = index.search(
                terms.values.to_numpy(), weights.values.to_numpy(), k, excluded_id
            )
            hits.append(
                np.column_stack(np.broadcast_arrays(query_id, query_hash, ids, scores))
            )
        return pa.table(dict(zip(_HIT_COLUMNS, np.concatenate(hits).T)))

    query_replicas = queries.select(
        "*", *named_columns(block=f"pmod(hash, {n_blocks})", shard=_each_of(n_shards))
    )
    candidate_replicas = candidates.select(
        "*", *named_columns(block=_each_of(n_blocks), shard=f"pmod(hash, {n_shards})")
    )
    cogrouped = query_replicas.groupBy("block", "shard").cogroup(
        candidate_replicas.groupBy("block", "shard")
    )
    hits = cogrouped.applyInArrow(
        search_shard, ", ".join(f"{name} long" for name in _HIT_COLUMNS)
    )
    rank = (
        "row_number() OVER (PARTITION BY query_id, query_hash ORDER BY score DESC, id)"
    )
    return hits.select("query_id", *named_columns(rank=rank), "id", "score").filter(
        f"rank <= {k}"
    )


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        *named_columns(
            id="bigint(id)",
            terms="CAST(terms AS array<long>)",
            weights="CAST(weights AS array<long>)",
        )
    )
    is_valid = "id IS NOT NULL AND size(terms) = size(weights) AND forall(concat(terms, weights), x -> x IS NOT NULL)"
    distinct = typed.filter(is_valid).distinct()
    return materialize(
        distinct.withColumn("hash", F.xxhash64("id", "terms", "weights")), "vectors"
    )


def _estimate_partition_count(
    vectors: DataFrame, row_bytes_expr: str, target_bytes: int
) -> int:
    """Return how many partitions of about `target_bytes` are needed, given a SQL expression for the row size."""
    n_rows, n_bytes = vectors.selectExpr("count(*)", f"sum({row_bytes_expr})").first()
    return min(-(-n_bytes // target_bytes), n_rows) if n_rows else 1


def _each_of(count: int) -> str:
    return f"explode(sequence(0L, {count - 1}L))"


class _Shard:
    """An index over one shard of candidates, sorted by id so that ties resolve to the smaller id."""

    def __init__(self, vectors: pa.Table) -> None:
        vectors = vectors.sort_by("id")
        boundaries = [0]
        while boundaries[-1] < len(vectors):
            boundaries.append(max(_FIRST_SEGMENT, boundaries[-1] * _SEGMENT_GROWTH))
        self._segments = [
            _Segment(vectors[start:stop]) for start, stop in pairwise(boundaries)
        ]

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int, excluded_id: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top `k` candidates."""
        ids = scores = np.empty(0, np.int64)
        for segment in self._segments:
            new_ids, new_scores = segment.beating(
                scores[-1] if len(scores) == k else _NO_THRESHOLD, terms, weights
            )
            keep_mask = new_ids != excluded_id
            ids = np.append(ids, new_ids[keep_mask])
            scores = np.append(scores, new_scores[keep_mask])
            top_indices = np.argsort(-scores, kind="stable")[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
        return ids, scores


class _Segment:
    """An inverted index mapping each term to its sorted vector positions, their weights, and the weight bounds."""

    def __init__(self, vectors: pa.Table) -> None:
        self._ids = vectors["id"].to_numpy()
        term_lists = vectors["terms"].combine_chunks()
        terms = term_lists.flatten().to_numpy()
        term_order = np.argsort(terms, kind="stable")
        positions = term_lists.value_parent_indices().to_numpy()[term_order]
        weights = vectors["weights"].combine_chunks().flatten().to_numpy()[term_order]
        starts = find_run_starts(terms[term_order])
        self._terms = terms[term_order][starts]
        self._postings = list(
            zip(np.split(positions, starts[1:]), np.split(weights, starts[1:]))
        )
        # The bounds include 0, the implicit weight of a vector that lacks the term.
        self._highest = np.maximum(np.maximum.reduceat(weights, starts), 0)
        self._lowest = np.minimum(np.minimum.reduceat(weights, starts), 0)
        self._magnitude = np.maximum(self._highest, -self._lowest.astype(float))

    def beating(
        self, threshold: int, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of the vectors that score above `threshold`.

        The terms with the lowest upper bounds are non-essential if together they cannot exceed the threshold.
        The posting lists of the essential terms are scanned in full. The non-essential lists are then probed
        in descending order of upper bound, only for vectors that could still exceed the threshold.
        """
        list_indices, weights, remaining_bounds = self._by_bound(terms, weights)
        n_essential = int((remaining_bounds[:-1] > threshold).sum())

        scores = np.zeros(len(self._ids), np.int64)
        for list_index, weight in zip(list_indices[:n_essential], weights):
            positions, impacts = self._postings[list_index]
            scores[slice(None) if len(positions) == len(scores) else positions] += (
                weight * impacts
            )

        candidates = np.flatnonzero(scores + remaining_bounds[n_essential] > threshold)
        scores = scores[candidates]
        for i in range(n_essential, len(list_indices)):
            if not len(candidates):
                break
            scores += weights[i] * self._probe(list_indices[i], candidates)
            competitive = np.flatnonzero(scores + remaining_bounds[i + 1] > threshold)
            candidates = candidates[competitive]
            scores = scores[competitive]
        return self._ids[candidates], scores

    def _by_bound(
        self, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[list[int], np.ndarray, np.ndarray]:
        """Return the query's posting list indices and weights by descending upper bound, and the bounds' suffix sums."""
        _, list_indices, query_indices = np.intersect1d(
            self._terms, terms, assume_unique=True, return_indices=True
        )
        weights = weights[query_indices]
        if np.abs(weights.astype(float)) @ self._magnitude[list_indices] >= 2.0**63:
            raise OverflowError(
                "The weights are so large that a score might not fit 64 bits."
            )
        bounds = weights * np.where(
            weights > 0, self._highest[list_indices], self._lowest[list_indices]
        )
        order = np.argsort(-bounds)
        return (
            list_indices[order].tolist(),
            weights[order],
            np.append(np.cumsum(bounds[order][::-1])[::-1], 0),
        )

    def _probe(self, number: int, wanted: np.ndarray) -> np.ndarray:
        positions, impacts = self._postings[number]
        if len(positions) == len(self._ids):
            return impacts[wanted]
        indices = np.minimum(np.searchsorted(positions, wanted), len(positions) - 1)
        return np.where(positions[indices] == wanted, impacts[indices], 0)
