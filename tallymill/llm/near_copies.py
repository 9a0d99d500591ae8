"""Near-duplicate detection using MinHash LSH with tensored banding (Andoni and Indyk, 2006).

Standard banding computes independent minhashes for every hash table. Here each document has a few
*half keys*, and each pair of half keys forms the key of one table, so the number of minhashes is
roughly the square root of what standard banding needs. Documents that share a bucket are candidate
pairs, which are verified against their full shingle sets.

The result is equivalent to an all-pairs comparison within each bucket, without the cost of running one:

1. Documents with identical shingle sets are collapsed into a single *node* up front.
2. Each node is compared with the leader (most representative node) of each of its buckets, which
   connects nearly all near-duplicates.
3. A bucket that still spans multiple components is *unresolved*. A node can link to another component
   only if enough of its shingles occur outside its own component. Counting those shingles prunes
   documents that merely share a passage from the unresolved buckets.
4. The remaining nodes outside a bucket's largest component (*strays*) are compared with the rest of the
   bucket in tiles of bounded size, using a sketch filter with no false negatives. The first pass checks
   only each node's best candidates. The second generates all pairs that pass the filter and are still
   not connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.expressions import prevent_inlining, named_columns, struct_of
from tallymill.llm.batches import lengths_to_offsets, find_run_starts
from tallymill.llm.shingles import with_shingles, with_signatures
from tallymill.llm.survivors import ROW_HASH, ROW_KEY, deduplicate_by_component
from tallymill.operators.bloom import BloomFilter
from tallymill.operators.components import connected_components
from tallymill.operators.skew import join_summary
from tallymill.workspace import materialize, materialize_result

_SKETCH = ("node", "n_shingles", "n_outside", "parity", "half_keys")
_TILE_SIDE = 512

_Sketches = dict[str, np.ndarray]


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash LSH settings. Documents match if their shingle sets' Jaccard similarity is at least `min_percent`.

    The defaults build 91 hash tables of 4 minhashes each from 28 minhashes instead of 364.
    """

    shingle_words: int = 5
    min_percent: int = 80
    n_half_keys: int = 14
    hashes_per_half: int = 2

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.hashes_per_half, self.n_half_keys - 1) < 1
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError(
                "Counts must be positive, with two half keys at least, and min_percent at most 100."
            )

    def miss_probability(self, jaccard: float) -> float:
        """Return the probability that two sets of this similarity share no bucket (fewer than two half keys match)."""
        match_prob = jaccard**self.hashes_per_half
        return (1 - match_prob) ** (self.n_half_keys - 1) * (
            1 + (self.n_half_keys - 1) * match_prob
        )

    def is_reached[Numbers: (Column, np.ndarray)](
        self, overlap: Numbers, total: Numbers
    ) -> Numbers:
        """Check the Jaccard threshold, given two sets' intersection size (`overlap`) and summed sizes (`total`)."""
        return 100 * overlap >= self.min_percent * (total - overlap)


def mark_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs`.

    `component_id` is the smallest `doc_id` in the row's connected component. Exactly one row with that
    id is marked `kept`, even if the input has duplicate rows. Null ids sort last. Full texts are
    compared, with A-Z lowercased. A text shorter than one shingle counts as a single shingle; a text
    that is null or has no words never matches. Other columns are ignored, and empty input returns no rows.
    """
    members = _assign_components(docs, similarity)
    sort_key = struct_of(
        unnumbered="doc_id IS NULL",
        doc_id="doc_id",
        row_hash="row_hash",
        row_no="row_no",
    )
    canonical_rows = members.groupBy("component").agg(
        *named_columns(first=f"min({sort_key})")
    )
    return join_summary(members, canonical_rows, ["component"], "inner").select(
        "doc_id",
        "n_shingles",
        *named_columns(component_id="first.doc_id", kept="row_no = first.row_no"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of `docs` that `mark_near_duplicates` keeps, preserving all columns regardless of name.

    Texts with no near-duplicates are not shuffled.
    """
    members = _assign_components(docs, similarity)
    duplicate_groups = members.groupBy("component").count().filter("count > 1")
    return deduplicate_by_component(
        docs, join_summary(members, duplicate_groups, ["component"], "inner")
    )


def _assign_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return `doc_id`, `row_hash`, `row_no`, `n_shingles` and `component` for each row."""
    texts = docs.select(
        "text", *named_columns(doc_id="bigint(doc_id)", row_hash=ROW_HASH)
    )

    def label_rows() -> DataFrame:
        rows = _compute_row_signatures(texts, similarity)
        component_edges = _link_nodes(
            texts, rows.filter("node = row_no AND n_shingles > 0"), similarity
        )
        return _with_component(rows.drop("half_keys"), component_edges).drop("node")

    return materialize_result(docs.sparkSession, label_rows, "near-copies")


def _compute_row_signatures(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute each row's signature, `row_no` and `node` (the lowest `row_no` with the same non-empty shingle set)."""
    signatures = with_signatures(
        texts,
        similarity.shingle_words,
        similarity.n_half_keys,
        similarity.hashes_per_half,
    )
    signatures = materialize(
        signatures.withColumn("row_no", F.monotonically_increasing_id()), "signatures"
    )
    digest_stats = (
        signatures.filter("n_shingles > 0")
        .groupBy("set_digest")
        .agg(*named_columns(first="min(row_no)", n="count(*)"))
    )
    rows = join_summary(signatures, digest_stats.filter("n > 1"), ["set_digest"])
    return materialize(
        rows.withColumn("node", F.coalesce("first", "row_no")).drop(
            "set_digest", "first", "n"
        ),
        "nodes",
    )


def _link_nodes(
    texts: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges from each node (`high`) to the lowest node in its connected component (`low`)."""
    buckets = materialize(_find_candidate_buckets(nodes, similarity), "buckets")
    shingle_sets = materialize(
        _recompute_shingles(
            texts, nodes.join(buckets, "node", "left_semi"), similarity
        ),
        "shingle-sets",
    )
    leader_pairs = (
        buckets.filter("node != leader")
        .selectExpr("node", "leader AS partner")
        .distinct()
    )
    component_edges = connected_components(
        _verify_candidate_pairs(leader_pairs, shingle_sets, similarity)
    )

    unresolved = materialize(
        _filter_unresolved_buckets(
            _with_component(buckets.drop("leader"), component_edges)
        ),
        "open-buckets",
    )
    if unresolved.isEmpty():
        return component_edges
    linkable_nodes = _filter_linkable_nodes(
        unresolved.select("node", "component").distinct(), shingle_sets, similarity
    )
    sketches = linkable_nodes.join(shingle_sets.select("node", "parity"), "node").join(
        nodes.select("node", "half_keys"), "node"
    )
    remaining = unresolved.drop("summary", "component").join(
        linkable_nodes, "node", "left_semi"
    )
    for best_only in (True, False):
        entries = materialize(
            _filter_unresolved_buckets(
                _with_component(remaining, component_edges)
            ).join(sketches, "node"),
            "open-buckets",
        )
        pairs = materialize(
            _find_cross_component_pairs(entries, similarity, best_only), "stray-pairs"
        )
        new_edges = materialize(
            _verify_candidate_pairs(pairs, shingle_sets, similarity), "bridges"
        )
        if not new_edges.isEmpty():
            component_edges = connected_components(
                component_edges.unionByName(new_edges)
            )
        if pairs.filter("has_more").isEmpty():
            break
    return component_edges


def _find_candidate_buckets(
    nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return a row per `node` in each multi-node `bucket`, with the bucket's `second_half` index and `leader`.

    A table key can be shared only if both of its half keys are, so no other keys are generated. The
    leader is the node with the most frequent half keys, typically the original among edited copies.
    """
    half_keys = nodes.selectExpr("node", "posexplode(half_keys) AS (half, half_key)")
    half_indices = range(similarity.n_half_keys)
    pivot_exprs = {
        f"half_{index}": f"max(half_key) FILTER (WHERE half = {index})"
        for index in half_indices
    }
    shared_half_keys = (
        join_summary(
            half_keys,
            half_keys.groupBy("half_key").count().filter("count > 1"),
            ["half_key"],
            "inner",
        )
        .groupBy("node")
        .agg(*named_columns(**pivot_exprs, commonness="sum(count)"))
    )
    bucket_exprs = (
        struct_of(bucket=f"half_{i} ^ half_{j}", second_half=str(j))
        for i, j in combinations(half_indices, 2)
    )
    entries = shared_half_keys.selectExpr(
        "node", "commonness", f"inline(array({', '.join(bucket_exprs)}))"
    )
    entries = materialize(entries.filter("bucket IS NOT NULL"), "table-keys")
    leaders = entries.groupBy("bucket").agg(
        *named_columns(leader="max(struct(commonness, node)).node", n="count(*)")
    )
    return join_summary(
        entries.drop("commonness"),
        leaders.filter("n > 1").drop("n"),
        ["bucket"],
        "inner",
    )


def _recompute_shingles(
    texts: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Recompute `shingles` for the given nodes, which is cheaper than storing them for every document."""
    candidate_keys = materialize(
        nodes.select("node", *named_columns(key=ROW_KEY)), "candidates"
    )
    prefiltered_texts = BloomFilter.of_keys(candidate_keys, "key.row_hash").narrow(
        texts, "row_hash"
    )
    candidate_texts = (
        prefiltered_texts.select("text", *named_columns(key=ROW_KEY))
        .dropDuplicates(["key"])
        .join(candidate_keys, "key")
    )
    return with_shingles(
        candidate_texts.select("node", "text"), similarity.shingle_words
    )


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return an edge (`high`, `low`) for each `node` and `partner` whose full shingle sets meet the threshold.

    `partner` can be a hot key. It is joined last, when the rows are large enough for Spark to detect the skew.
    """
    for join_key in ("node", "partner"):
        pairs = pairs.join(
            shingle_sets.selectExpr(
                f"node AS {join_key}", f"shingles AS {join_key}_set"
            ),
            join_key,
        )
    edge_columns = named_columns(
        high="greatest(node, partner)",
        low="least(node, partner)",
        total="bigint(size(node_set)) + size(partner_set)",
        overlap=prevent_inlining(
            "bigint(size(array_intersect(node_set, partner_set)))"
        ),
    )
    return (
        pairs.select(*edge_columns)
        .filter(similarity.is_reached(F.col("overlap"), F.col("total")))
        .select("high", "low")
    )


def _with_component(rows: DataFrame, component_edges: DataFrame) -> DataFrame:
    labelled = rows.join(
        component_edges.withColumnRenamed("high", "node"), "node", "left"
    )
    return labelled.withColumn("component", F.coalesce("low", "node")).drop("low")


def _filter_unresolved_buckets(entries: DataFrame) -> DataFrame:
    """Keep the `entries` of buckets that span multiple components, adding a per-bucket `summary` column."""
    summary_expr = struct_of(
        largest="max(struct(count, component)).component",
        n_nodes="sum(count)",
        n_strays="sum(count) - max(count)",
    )
    summaries = (
        entries.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(*named_columns(summary=summary_expr))
    )
    return join_summary(
        entries, summaries.filter("summary.n_strays > 0"), ["bucket"], "inner"
    )


def _filter_linkable_nodes(
    nodes: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep `nodes` that share enough shingles (`n_outside` of `n_shingles`) with other components to allow a match."""
    node_shingles = shingle_sets.join(nodes, "node").select(
        "node", "component", *named_columns(n_shingles="size(shingles)"), "shingles"
    )
    node_shingles = node_shingles.withColumn("shingle", F.explode("shingles")).drop(
        "shingles"
    )
    shared_shingles = (
        node_shingles.groupBy("shingle")
        .agg(*named_columns(shared="min(component) != max(component)"))
        .filter("shared")
    )
    shared_occurrences = join_summary(
        node_shingles, shared_shingles, ["shingle"], "inner"
    )
    shared_counts = shared_occurrences.groupBy("node", "n_shingles").agg(
        *named_columns(n_outside="count(*)")
    )
    return materialize(
        shared_counts.filter(
            f"100 * n_outside >= {similarity.min_percent}L * n_shingles"
        ),
        "outgoing-nodes",
    )


def _find_cross_component_pairs(
    entries: DataFrame, similarity: SimilarityConfig, best_only: bool
) -> DataFrame:
    """Pair each node outside its bucket's largest component with candidates from the bucket's other components.

    With `best_only`, each node gets at most one partner per tile, and `has_more` flags tiles that omitted pairs.
    """

    def assign_tile_expr(count_field: str) -> str:
        return f"pmod(xxhash64(node), ceil(summary.{count_field} / {_TILE_SIDE}))"

    def explode_tiles_expr(count_field: str) -> str:
        return f"explode(sequence(0, ceil(summary.{count_field} / {_TILE_SIDE}) - 1))"

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tiles = zip(
                _iter_tile_sketches(batch["members"]),
                _iter_tile_sketches(batch["strays"]),
                batch["second_half"].to_pylist(),
            )
            tile_pairs = [
                _find_tile_pairs(*tile, similarity, best_only) for tile in tiles
            ]
            node_ids, partner_ids, n_omitted = np.concatenate(tile_pairs).T
            yield pa.record_batch(
                {"node": node_ids, "partner": partner_ids, "has_more": n_omitted > 0}
            )

    # Strays pair only with lower-ranked members, so no two components are compared twice.
    sketch = struct_of(*_SKETCH, rank="if(component = summary.largest, -1, component)")
    members = entries.select(
        "*",
        *named_columns(
            row=assign_tile_expr("n_nodes"),
            column=explode_tiles_expr("n_strays"),
            member=sketch,
        ),
    )
    strays = entries.filter("component != summary.largest")
    strays = strays.select(
        "*",
        *named_columns(
            row=explode_tiles_expr("n_nodes"),
            column=assign_tile_expr("n_strays"),
            stray=sketch,
        ),
    )
    return (
        members.unionByName(strays, allowMissingColumns=True)
        .groupBy("bucket", "second_half", "row", "column")
        .agg(
            *named_columns(members="collect_list(member)", strays="collect_list(stray)")
        )
        .mapInArrow(compare_tiles, "node long, partner long, has_more boolean")
    )


def _iter_tile_sketches(sketch_lists: pa.ListArray) -> Iterator[_Sketches]:
    """Yield each tile's sketch fields as NumPy arrays with one row per node."""
    sketches = sketch_lists.flatten()
    fields = {}
    for name in sketches.type.names:
        values = sketches.field(name)
        is_nested = pa.types.is_nested(values.type) and len(values)
        fields[name] = (
            values.flatten().to_numpy().reshape(len(values), -1)
            if is_nested
            else np.asarray(values)
        )
    for start, stop in pairwise(
        lengths_to_offsets(sketch_lists.value_lengths().to_numpy()).tolist()
    ):
        yield {name: values[start:stop] for name, values in fields.items()}


def _find_tile_pairs(
    members: _Sketches,
    strays: _Sketches,
    second_half: int,
    similarity: SimilarityConfig,
    best_only: bool,
) -> np.ndarray:
    """Return (stray node, member node, omitted pair count) rows for pairs that pass the sketch filter.

    Nodes that share multiple buckets are paired only in the bucket of their first two matching half keys.
    """
    if not len(members["node"]) or not len(strays["node"]):
        return np.empty((0, 3), np.int64)
    total = members["n_shingles"][:, None] + strays["n_shingles"]
    hamming_distance = np.bitwise_count(
        (members["parity"][:, None] ^ strays["parity"]).view(np.uint64)
    ).sum(2, np.int16)
    max_overlap = np.minimum(
        (total - hamming_distance) // 2,
        np.minimum(members["n_outside"][:, None], strays["n_outside"]),
    )
    member_idx, stray_idx = np.nonzero(
        similarity.is_reached(max_overlap, total)
        & (members["rank"][:, None] < strays["rank"])
    )
    is_first_bucket = (
        members["half_keys"][member_idx, :second_half]
        == strays["half_keys"][stray_idx, :second_half]
    ).sum(1) == 1
    member_idx = member_idx[is_first_bucket]
    stray_idx = stray_idx[is_first_bucket]
    if best_only:
        sort_order = np.lexsort(
            (
                -max_overlap[member_idx, stray_idx] / total[member_idx, stray_idx],
                stray_idx,
            )
        )
        best_idx = sort_order[find_run_starts(stray_idx[sort_order])]
        member_idx = member_idx[best_idx]
        stray_idx = stray_idx[best_idx]
    n_omitted = np.full(len(stray_idx), is_first_bucket.sum() - len(stray_idx))
    return np.column_stack(
        (strays["node"][stray_idx], members["node"][member_idx], n_omitted)
    )
