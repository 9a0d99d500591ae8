"""Build a trie of conversation prefixes to measure the savings from prefix caching or tree-structured batching.

Each prefix is hashed to a 128-bit digest, so no text is shuffled. A count-min sketch prefilters the digests.
An estimate of one proves that a prefix is unique to one conversation. The remaining turns then form a linear
*tail*, whose nodes are emitted map-side. Only the other prefixes are shuffled and grouped exactly.

A node is keyed by its depth and its *owner*, the smallest `conv_id` among its members. A child's members are
a subset of its parent's, so a conversation owns all its nodes below its *fork*, the deepest node it shares
with a smaller `conv_id`. Each subtree metric is therefore a sum over the members of the subtree's root,
and needs no recursion.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from tallymill.functions.expressions import named_columns
from tallymill.llm.batches import MAX_SLICE_ROWS
from tallymill.llm.columns import word_count
from tallymill.llm.count_min import MAX_COUNTERS, CountMinSketch
from tallymill.operators.ordered_groups import (
    OrderedGroups,
    group_sum,
    has_skewed_group,
    running_sum,
)
from tallymill.operators.skew import with_totals
from tallymill.workspace import materialize, materialize_result

_DIGEST = ("digest_high", "digest_low")
_NODE = ["conv_id", "depth"]
_ROLE = "coalesce(role, '')"
_TEXT = "coalesce(text, '')"
_TURN_ORDER = OrderedGroups(("conv_id",), ("is_turn", "turn", "content", "row_no"))
# Digests are built from running sums of 32-bit hashes. Unlike a chained hash, these can be computed per slice.
_LANES = 4
_IDS_PER_RUN = 1 << 16


class Trie(NamedTuple):
    """The trie's `nodes`, and `ends`, which maps each conversation (`member`) to its last node (`conv_id`, `depth`)."""

    nodes: DataFrame
    ends: DataFrame


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    max_counters: int = MAX_COUNTERS,
) -> Trie:
    """Build the trie of `turns` (`conv_id`, `turn`, `role`, `text`), with one node per distinct conversation prefix.

    Each node has the `conv_id` of its smallest member, `depth` (0 for the root), `parent_conv_id`, `n_convs`
    (member count) and `n_children`. Two metrics cover its subtree, including the node itself: `n_leaves` counts
    the leaves, and `saved_tokens` sums the word count of each node's last turn, for all members but one.

    Every `conv_id` in `conversations` is a member of the root, even if it has no turns. `max_counters` limits
    the sketch size and does not affect the result. Conversations and texts may be of any length.

    A null role or text is treated as empty, and a null `turn` sorts first. Ties on `turn` are broken by a hash
    of role and text, and duplicate rows count as separate turns. Rows with a null `conv_id` and extra columns
    are ignored. If there are no conversations, the trie has no nodes, not even a root.
    """
    prefixes = materialize_result(
        turns.sparkSession, lambda: _compute_prefixes(turns, conversations), "prefixes"
    )
    with_estimates = prefixes.withColumn(
        "estimate", CountMinSketch.of(prefixes, _DIGEST, max_counters).estimate(_DIGEST)
    )
    is_unique = "estimate = 1 AND depth > 0"
    unique_prefixes = with_estimates.filter(is_unique)
    candidates = with_estimates.filter(f"NOT ({is_unique})")
    members = materialize_result(
        turns.sparkSession, lambda: _group_shared_prefixes(candidates), "prefix-members"
    )

    last_shared = members.filter("depth = shared_depth")
    end_columns = named_columns(
        member="conv_id", conv_id="if(depth = n_turns, owner, conv_id)", depth="n_turns"
    )
    nodes = (
        _build_shared_nodes(members.filter("depth <= shared_depth"))
        .unionByName(
            _build_tail_nodes(members.filter("depth >= shared_depth"), parent="owner")
        )
        .unionByName(_build_tail_nodes(unique_prefixes, parent="conv_id"))
    )
    return Trie(nodes, last_shared.select(*end_columns))


def with_last_turns(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """Add the `role` and `text` of each node's last turn, taken from `turns`. Both are null only for the root.

    The result stores each shared turn once. Following the parents of a conversation's last node
    reconstructs it in reverse order. Unlike building the trie, this shuffles the text.
    """
    keyed_turns = _select_with_sort_keys(
        turns.filter("conv_id IS NOT NULL"), role=_ROLE, text=_TEXT
    )
    if has_skewed_group(turns, "conv_id"):
        # Materialize first: the row numbers must be stable before they are used to assign slices.
        keyed_turns = _TURN_ORDER.sliced(materialize(keyed_turns, "turns"))
    with_depth = _TURN_ORDER.annotate(keyed_turns, depth=running_sum("is_turn"))
    return nodes.join(with_depth.select(*_NODE, "role", "text"), _NODE, "left")


def with_end_digests(trie: Trie) -> DataFrame:
    """Add `ends_sha256` to each node: the hash of the sorted, comma-separated ids of the conversations ending there.

    Id ranges are sorted and serialized in parallel. SHA-256 cannot be parallelized, so each node's
    ranges are then hashed sequentially.
    """
    shared_nodes = trie.nodes.filter("n_convs > 1")
    unshared_nodes = trie.nodes.filter("n_convs = 1")
    digests = (
        trie.ends.groupBy(*_NODE, *named_columns(run=f"member div {_IDS_PER_RUN}"))
        .agg(*named_columns(ids="array_join(sort_array(collect_list(member)), ',')"))
        .join(shared_nodes, _NODE, "left_semi")
        .repartition(*_NODE)
        .sortWithinPartitions(*_NODE, "run")
        .mapInArrow(_hash_runs, "conv_id long, depth long, ends_sha256 string")
    )
    shared_nodes = shared_nodes.join(digests, _NODE, "left").fillna(
        hashlib.sha256().hexdigest()
    )
    return shared_nodes.union(
        unshared_nodes.selectExpr(
            "*", "sha2(if(n_children = 0, string(conv_id), ''), 256)"
        )
    )


def _select_with_sort_keys(turns: DataFrame, **columns: str) -> DataFrame:
    """Select the SQL expressions in `columns` from `turns`, along with the sort keys for `_TURN_ORDER`."""
    content_hash = f"unhex(sha2(concat(length({_ROLE}), ':', {_ROLE}, {_TEXT}), 256))"
    sort_keys = named_columns(
        is_turn="1",
        turn="turn",
        content=content_hash,
        row_no="monotonically_increasing_id()",
    )
    return turns.select(
        *named_columns(conv_id="bigint(conv_id)"), *sort_keys, *named_columns(**columns)
    )


def _compute_prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return one row per conversation prefix (`depth` 0 to `n_turns`) with its digest, total `words` and `last_words`."""
    keyed_turns = materialize(
        _select_with_sort_keys(turns, last_words=word_count("text")), "turn-digests"
    )
    conv_ids = keyed_turns.select("conv_id")
    if conversations is not None:
        conv_ids = conv_ids.union(conversations.select("conv_id"))
    roots = conv_ids.distinct().select(
        "conv_id", *named_columns(is_turn="0", last_words="0L")
    )
    turns_and_roots = keyed_turns.unionByName(roots, allowMissingColumns=True).filter(
        "conv_id IS NOT NULL"
    )

    prefixes = _TURN_ORDER.annotate(
        _TURN_ORDER.sliced(
            turns_and_roots, when=has_skewed_group(keyed_turns, "conv_id")
        ),
        depth=running_sum("is_turn"),
        n_turns=group_sum("is_turn"),
        words=running_sum("last_words"),
    )
    lanes = {
        f"lane_{n}": running_sum(f"shiftright(xxhash64({n}, depth, content), 32)")
        for n in range(_LANES)
    }
    digest = {
        half: f"xxhash64('{half}', depth, {', '.join(lanes)})" for half in _DIGEST
    }
    return _TURN_ORDER.annotate(prefixes, **lanes).select(
        *_NODE, "n_turns", "words", "last_words", *named_columns(**digest)
    )


def _group_shared_prefixes(candidates: DataFrame) -> DataFrame:
    """Annotate each candidate prefix with its node's `owner` and the point where its conversation diverges."""
    candidates = materialize(candidates, "prefix-suspects")
    with_owner = with_totals(
        candidates,
        _DIGEST,
        "conv_id",
        owner="min(conv_id)",
        n_convs="sum(1)",
        longest="max(n_turns)",
    )
    non_owner_filter = "FILTER (WHERE owner != conv_id)"
    return with_totals(
        materialize(with_owner.drop(*_DIGEST), "prefix-groups"),
        ["conv_id"],
        "depth",
        shared_depth="max(if(n_convs > 1, depth, 0))",
        fork_depth=f"max(depth) {non_owner_filter}",
        fork_owner=f"max(owner) {non_owner_filter}",
        fork_words=f"max(words) {non_owner_filter}",
        owns_leaf="min(depth < n_turns OR (owner = conv_id AND longest = depth))",
    )


def _build_shared_nodes(members: DataFrame) -> DataFrame:
    """Aggregate members into nodes. A member with more turns adds a child if it owns the node or forks there."""
    parent = (
        "CASE WHEN depth = fork_depth + 1 THEN fork_owner WHEN depth > 0 THEN owner END"
    )
    aggregates = named_columns(
        parent_conv_id=f"max({parent}) FILTER (WHERE owner = conv_id)",
        n_convs="count(*)",
        n_children="count_if(depth < n_turns AND (owner = conv_id OR depth = fork_depth))",
        n_leaves="count_if(owns_leaf)",
        saved_tokens="sum(greatest(fork_words - words + last_words, 0))",
    )
    return (
        members.groupBy("owner", "depth")
        .agg(*aggregates)
        .withColumnRenamed("owner", "conv_id")
    )


def _build_tail_nodes(prefixes: DataFrame, parent: str) -> DataFrame:
    """Build the child node of each prefix that has one, assuming no other conversation shares that child."""
    return prefixes.filter("depth < n_turns").select(
        "conv_id",
        *named_columns(
            depth="depth + 1",
            parent_conv_id=parent,
            n_convs="1L",
            n_children="bigint(depth + 1 < n_turns)",
            n_leaves="1L",
            saved_tokens="0L",
        ),
    )


def _hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def compute_digest(runs: Iterator[dict]) -> str:
        digest = hashlib.sha256(next(runs)["ids"].encode())
        for run in runs:
            digest.update(f",{run['ids']}".encode())
        return digest.hexdigest()

    runs_by_node = groupby(
        (run for batch in batches for run in batch.to_pylist()), itemgetter(*_NODE)
    )
    digests = (
        dict(zip(_NODE, node), digest=compute_digest(runs))
        for node, runs in runs_by_node
    )
    return map(pa.RecordBatch.from_pylist, batched(digests, MAX_SLICE_ROWS))
