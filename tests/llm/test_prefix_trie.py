"""Test the prefix trie against a recursive reference implementation. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest

from tallymill.llm import jobs
from tallymill.llm.count_min import CountMinSketch
from tallymill.llm.prefix_trie import prefix_trie, with_end_digests, with_last_turns
from tallymill.settings import HOT_GROUP_ROWS
from tests.llm.corpus import (
    add_clashing_columns,
    create_df,
    generate_text,
    read_sample_rows,
    split_words,
)
from tests.support import collect_sorted_rows, settings

TURNS_SCHEMA = jobs.SCHEMAS["conversations"]


def hash_ids(ids):
    return hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()


def reference_trie(conversations):
    """Return the sorted trie nodes for `conversations`, a mapping from ID to a list of (role, text) turns."""
    nodes = []

    def visit(conv_ids, depth, parent_id, n_words):
        children = defaultdict(list)
        for conv_id in conv_ids:
            children[(*conversations[conv_id][depth : depth + 1],)].append(conv_id)
        terminal_ids = children.pop((), [])
        child_stats = [
            visit(child_ids, depth + 1, min(conv_ids), len(split_words(text)))
            for ((_, text),), child_ids in children.items()
        ]
        n_leaves = sum(leaves for leaves, _ in child_stats) or 1
        words_saved = (
            sum(saved for _, saved in child_stats) + (len(conv_ids) - 1) * n_words
        )
        nodes.append(
            (
                min(conv_ids),
                depth,
                parent_id,
                len(conv_ids),
                len(children),
                n_leaves,
                words_saved,
                hash_ids(terminal_ids),
            )
        )
        return n_leaves, words_saved

    visit(list(conversations), 0, None, 0)
    return sorted(nodes)


def reconstruct_conversations(trie, turns):
    """Rebuild the conversations, keyed by ID, by collecting turns from each terminal node up to the root."""
    nodes = collect_sorted_rows(
        with_last_turns(trie.nodes, turns),
        "conv_id",
        "depth",
        "parent_conv_id",
        "role",
        "text",
    )
    nodes_by_key = {node[:2]: node[2:] for node in nodes}
    assert len(nodes_by_key) == len(nodes)

    def build_prefix(conv_id, depth):
        parent_id, *turn = nodes_by_key[conv_id, depth]
        return [*build_prefix(parent_id, depth - 1), tuple(turn)] if depth else []

    return {
        conv_id: build_prefix(node_conv_id, depth)
        for conv_id, node_conv_id, depth in collect_sorted_rows(trie.ends)
    }


def to_turn_rows(conversations):
    return [
        (conv_id, 10 * n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]


@pytest.mark.parametrize(
    ("max_counters", "hot_rows"), [(1 << 28, "100000"), (1500, "5"), (1, "100000")]
)
def test_random_conversations_match_reference_for_any_sketch_size(
    spark, monkeypatch, max_counters, hot_rows
):
    monkeypatch.setattr("tallymill.llm.prefix_trie._IDS_PER_RUN", 16)
    rng = random.Random(max_counters)
    turn_pool = [("user", "a"), ("user", "b c"), ("usera", ""), ("assistant", "a")]
    conversations = {
        n: rng.choices(turn_pool, [5, 2, 1, 1], k=rng.randint(0, 9))
        for n in range(-100, 200)
    }
    conversations |= dict.fromkeys(range(200, 350), turn_pool) | {
        400: turn_pool * 50,
        401: turn_pool * 40,
    }
    ids = create_df(spark, "conv_id int", [(conv_id,) for conv_id in conversations] * 2)
    turns = create_df(spark, TURNS_SCHEMA, to_turn_rows(conversations))
    with settings(spark, {HOT_GROUP_ROWS.key: hot_rows}):
        trie = prefix_trie(turns, ids, max_counters)
        assert reconstruct_conversations(trie, turns) == conversations
    assert collect_sorted_rows(with_end_digests(trie)) == reference_trie(conversations)
    assert collect_sorted_rows(trie.ends) == [
        (
            conv_id,
            min(
                n
                for n, other in conversations.items()
                if other[: len(conv_turns)] == conv_turns
            ),
            len(conv_turns),
        )
        for conv_id, conv_turns in conversations.items()
    ]


def test_sample_data_matches_reference(spark, medium_dir):
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(
        tuple(row.values()) for row in read_sample_rows(medium_dir, "conversations")
    ):
        conversations[conv_id].append((role, text))
    expected = [
        (
            conv_id,
            depth,
            *node_fields,
            *(conversations[conv_id][depth - 1] if depth else (None, None)),
        )
        for conv_id, depth, *node_fields, _ in reference_trie(conversations)
    ]
    assert (
        collect_sorted_rows(jobs.shared_conversation_prefixes(spark, medium_dir))
        == expected
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 300_000)
    edge_case_rows = [
        (None, 0, "user", "no id"),
        (1, 5, "user", long_text),
        (1, None, None, ""),
        (2, -1, "", None),
        (2, 0, "user", long_text),
        (2, 0, "user", long_text),
        *(
            (conv_id, 0, "user", text)
            for conv_id, texts in ((3, "xy"), (4, "yx"))
            for text in texts
        ),
    ]
    turns = add_clashing_columns(create_df(spark, TURNS_SCHEMA, edge_case_rows))
    trie = prefix_trie(turns)
    restored = reconstruct_conversations(trie, turns)
    assert (
        restored[2]
        == [*restored[1], ("user", long_text)]
        == [("", ""), ("user", long_text), ("user", long_text)]
    )
    assert restored[3] == restored[4] and sorted(restored[3]) == [
        ("user", "x"),
        ("user", "y"),
    ]
    assert collect_sorted_rows(with_end_digests(trie)) == [
        (1, 0, None, 4, 2, 2, 300_002, hash_ids([])),
        (1, 1, 1, 2, 1, 1, 300_000, hash_ids([])),
        (1, 2, 1, 2, 1, 1, 300_000, hash_ids([1])),
        (2, 3, 1, 1, 0, 1, 0, hash_ids([2])),
        (3, 1, 1, 2, 1, 1, 2, hash_ids([])),
        (3, 2, 3, 2, 0, 1, 1, hash_ids([3, 4])),
    ]


def test_root_exists_for_single_conversation_but_not_empty_input(spark):
    empty_df = create_df(spark, TURNS_SCHEMA, [])
    assert with_end_digests(prefix_trie(empty_df)).isEmpty()
    root_only_trie = prefix_trie(empty_df, create_df(spark, "conv_id long", [(7,)]))
    assert collect_sorted_rows(with_end_digests(root_only_trie)) == [
        (7, 0, None, 1, 0, 1, 0, hash_ids([7]))
    ]


def test_sketch_detects_all_duplicates_with_few_false_positives(spark):
    numbers = (
        spark.range(60_000)
        .union(spark.range(1000))
        .union(spark.range(30_000).selectExpr("0"))
    )
    digests = numbers.selectExpr(
        "id", "xxhash64(1, id) AS high", "xxhash64(2, id) AS low"
    )
    estimates = digests.select(
        "id",
        CountMinSketch.of(digests, ("high", "low"))
        .estimate(("high", "low"))
        .alias("n"),
    )
    assert estimates.filter("id < 1000 AND n = 1").isEmpty()
    assert estimates.filter("id >= 1000 AND n > 1").count() < 200
