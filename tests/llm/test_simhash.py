"""Test SimHash clustering against a brute-force pairwise comparison of reference fingerprints."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tallymill.llm import jobs
from tallymill.llm.pigeonring import (
    PigeonringConfig,
    find_spanning_edges,
    find_viable_pairs,
)
from tallymill.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprints,
    cluster_near_duplicates,
)
from tallymill.workspace import materialize
from tests.llm.corpus import (
    add_clashing_columns,
    create_documents_df,
    create_df,
    generate_text,
    read_sample_rows,
    split_words,
)
from tests.support import get_plan_text, collect_sorted_rows


def reference_fingerprint(text, shingle_words):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        b" ".join(words[start : start + shingle_words])
        for start in range(max(len(words) - shingle_words + 1, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_pairs(fingerprints, max_distance):
    return (
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if ((left ^ right) % 2**64).bit_count() <= max_distance
    )


def brute_force_result(texts, shingle_words=3):
    fingerprints = [
        (doc_id, reference_fingerprint(text, shingle_words)) for doc_id, text in texts
    ]
    distinct_fingerprints = {value for _, value in fingerprints}
    components = find_connected_components(
        distinct_fingerprints, find_near_pairs(distinct_fingerprints, 3)
    )

    def get_min_doc_id(component):
        return min(
            (
                doc_id
                for doc_id, value in fingerprints
                if value in component and doc_id is not None
            ),
            default=None,
        )

    return sorted(
        (
            (doc_id, f"{value:016x}", get_min_doc_id(components[value]))
            for doc_id, value in fingerprints
        ),
        key=repr,
    )


def test_sample_data_matches_brute_force(spark, medium_dir):
    expected = brute_force_result(
        (row["doc_id"], row["text"])
        for row in read_sample_rows(medium_dir, "documents")
    )
    assert (
        sorted(
            collect_sorted_rows(jobs.fingerprint_groups(spark, medium_dir)), key=repr
        )
        == expected
    )


def test_clusters_incremental_text_versions_transitively(spark):
    words = generate_text(1, 900).split()
    texts = [(-length, " ".join(words[:length])) for length in range(600, 900, 2)]
    expected = brute_force_result(texts)
    assert (
        sorted(
            collect_sorted_rows(
                cluster_near_duplicates(
                    create_documents_df(spark, texts), shingle_words=3
                )
            ),
            key=repr,
        )
        == expected
    )
    assert (
        len({cluster_id for *_, cluster_id in expected})
        < len({value for _, value, _ in expected}) / 5
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 70_000)
    edge_case_rows = [
        (3, None),
        (2, ""),
        (1, " \t\x0b\x0c\r\n"),
        (None, "no id"),
        (None, "ONE  two"),
        (4, "one\ntwo "),
        (4, "one\ntwo "),
        (4, "another text under that id"),
        (5, "É x \x1c 😀 tie"),
        (6, "é x \x1c 😀 tie"),
        (7, "a a a a a a b"),
        (8, long_text),
        (9, f"{long_text} more"),
    ]
    result = collect_sorted_rows(
        cluster_near_duplicates(
            add_clashing_columns(create_documents_df(spark, edge_case_rows)),
            shingle_words=3,
        )
    )
    assert sorted(result, key=repr) == brute_force_result(edge_case_rows)
    assert (3, "0" * 16, 1) in result and result[-1][2] == 8


def test_deduplication_keeps_one_full_row_per_component(spark):
    words = generate_text(1, 700).split()
    versions = [(length, " ".join(words[:length])) for length in range(600, 700, 2)]
    cluster_ids = {cluster_id for *_, cluster_id in brute_force_result(versions)}
    retained_rows = [
        (1, None),
        (None, "no id"),
        (4, "one two"),
        (4, "another text under that id"),
        (5, generate_text(2, 50)),
    ]
    duplicate_rows = [
        (2, ""),
        (None, "no id"),
        (None, "ONE  two"),
        (4, "one two"),
        (6, "another text under that ID"),
    ]
    docs = add_clashing_columns(
        create_documents_df(spark, versions + retained_rows + duplicate_rows)
    )

    result = drop_near_duplicates(docs, shingle_words=3)
    expected = retained_rows + [
        version for version in versions if version[0] in cluster_ids
    ]
    assert result.columns == docs.columns and len(cluster_ids) < len(versions) / 5
    assert sorted(collect_sorted_rows(result, "doc_id", "text"), key=repr) == sorted(
        expected, key=repr
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(create_documents_df(spark, [])).isEmpty()
    assert drop_near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    docs = create_documents_df(spark, [(1, "just thrée words")])
    assert collect_sorted_rows(compute_fingerprints(docs, 3)) == collect_sorted_rows(
        docs.selectExpr("doc_id", "xxhash64(text)")
    )


@pytest.mark.parametrize(
    "ring",
    [
        PigeonringConfig(),
        PigeonringConfig(3, 8, 2),
        PigeonringConfig(3, 8, 7),
        PigeonringConfig(3, 4, 1),
        PigeonringConfig(2, 16, 9),
    ],
)
def test_all_pairs_within_max_distance_have_join_key_and_viable_chain(ring):
    bit_flips = (
        bits
        for n in range(ring.max_distance + 1)
        for bits in combinations(range(64), n)
    )
    differences = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_flips], np.uint64
    )
    matched = set()
    for start, key_mask in ring.keys():
        candidates = differences[differences & np.uint64(key_mask) == 0]
        matched.update(
            candidates[
                find_viable_pairs(
                    candidates, np.full(len(candidates), start), ring.chains()
                )
            ]
        )
    assert len(matched) == len(differences)


def test_chains_prune_dissimilar_pairs_sharing_join_key():
    start, key_mask = PigeonringConfig().keys()[0]
    differences = np.random.default_rng(0).integers(
        2**64, size=100_000, dtype=np.uint64
    ) & ~np.uint64(key_mask)
    assert (
        len(
            find_viable_pairs(
                differences,
                np.full(len(differences), start),
                PigeonringConfig().chains(),
            )
        )
        < 20
    )


@pytest.mark.parametrize(
    "ring",
    [
        PigeonringConfig(),
        PigeonringConfig(tile_size=40),
        PigeonringConfig(max_distance=5, keyed_segments=3),
    ],
)
def test_dense_and_sparse_clusters_match_brute_force_components(spark, ring):
    rng, fingerprints = random.Random(3), set()
    for n_members, bits, max_flips in (
        (900, range(26, 38), 8),
        (600, range(64), 5),
        (200, range(64), 40),
    ):
        centre = rng.getrandbits(64)
        for _ in range(n_members):
            fingerprints.add(
                (
                    centre
                    ^ sum(
                        1 << bit for bit in rng.sample(bits, rng.randint(2, max_flips))
                    )
                )
                - 2**63
            )
    edges = collect_sorted_rows(
        find_spanning_edges(
            create_df(spark, "fingerprint long", [(value,) for value in fingerprints]),
            ring,
        )
    )
    pairs = list(find_near_pairs(fingerprints, ring.max_distance))
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, pairs
    )
    assert all(high > low for high, low in edges) and len(edges) < len(pairs) / 5


@pytest.mark.parametrize(
    "fields",
    [{"max_distance": 8}, {"n_segments": 6}, {"keyed_segments": 9}, {"tile_size": 0}],
)
def test_rejects_config_that_could_miss_edges(fields):
    with pytest.raises(ValueError, match="must"):
        PigeonringConfig(**fields)


def test_fingerprint_keys_are_not_broadcast_even_for_small_input(spark):
    fingerprints = materialize(
        spark.range(100).selectExpr("xxhash64(id) AS fingerprint"), "fingerprints"
    )
    assert "BroadcastExchange" not in get_plan_text(
        find_spanning_edges(fingerprints, PigeonringConfig())
    )
