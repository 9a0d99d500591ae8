"""Tests for near-duplicate detection against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest

from tallymill.llm import jobs, near_copies
from tallymill.llm.near_copies import (
    SimilarityConfig,
    drop_near_duplicates,
    mark_near_duplicates,
)
from tallymill.llm.shingles import with_signatures
from tests.llm.corpus import (
    add_clashing_columns,
    create_documents_df,
    generate_text,
    run_corpus_sql,
    split_words,
)
from tests.support import assert_df_equal, collect_sorted_rows


def brute_force_components(docs, shingle_size):
    shingles = {}
    for doc_id, text in docs:
        words = split_words(text.lower())
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, 1))
        }
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        if groups[left] is not groups[right] and 100 * len(
            shingles[left] & shingles[right]
        ) >= 80 * len(shingles[left] | shingles[right]):
            groups |= dict.fromkeys(merged := groups[left] | groups[right], merged)
    return sorted(
        (doc_id, len(shingles[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    )


def test_duplicate_groups_match_reference_sql(spark, medium_dir):
    assert_df_equal(
        jobs.near_copy_groups(spark, medium_dir),
        run_corpus_sql("near_copy_groups", medium_dir),
    )


def test_borderline_clusters_chains_and_shared_passages_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(near_copies, "_TILE_SIDE", 32)
    rng = random.Random(3)
    base_words = generate_text(1, 100).split()
    chain_words = generate_text(2, 400).split()
    passage = generate_text(3, 80)
    edited_texts = [
        " ".join(
            word for position, word in enumerate(base_words) if position not in dropped
        )
        for dropped in (
            rng.sample(range(0, 100, 4), rng.randint(3, 4)) for _ in range(300)
        )
    ]
    chain_texts = [
        " ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)
    ]
    shared_passage_texts = [
        f"{generate_text(100 + i, 25)} {passage}" for i in range(100)
    ]
    docs = list(
        zip(
            rng.sample(range(1000), 430),
            edited_texts + chain_texts + shared_passage_texts,
        )
    )
    expected = brute_force_components(docs, 5)
    assert 110 < sum(kept for *_, kept in expected) < 390
    assert (
        collect_sorted_rows(mark_near_duplicates(create_documents_df(spark, docs)))
        == expected
    )


def test_edge_case_rows(spark):
    long_text = generate_text(4, 100_000)
    edge_case_rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (3, " \n"),
        (4, "Two Words"),
        (5, "two\twords"),
        (None, "TWO WORDS"),
        (6, "É"),
        (7, "é"),
        (8, "a b c d e f g h"),
        (9, "a b c d e f g h i"),
        (10, "j k l m n o p"),
        (11, "j k l m n o p q"),
        (12, "twice"),
        (12, "twice"),
        (13, long_text),
        (14, f"{long_text} end"),
        (15, f"{long_text} {generate_text(5, 30_000)}"),
    ]
    docs_df = add_clashing_columns(create_documents_df(spark, edge_case_rows))
    assert collect_sorted_rows(mark_near_duplicates(docs_df)) == [
        (None, 1, 4, False),
        (1, 0, 1, True),
        (2, 0, 2, True),
        (3, 0, 3, True),
        (3, 0, 3, True),
        (4, 1, 4, True),
        (5, 1, 4, False),
        (6, 1, 6, True),
        (7, 1, 7, True),
        (8, 4, 8, True),
        (9, 5, 8, False),
        (10, 3, 10, True),
        (11, 4, 11, True),
        (12, 1, 12, False),
        (12, 1, 12, True),
        (13, 99_996, 13, True),
        (14, 99_997, 13, False),
        (15, 129_996, 15, True),
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "key") == [
        (doc_id, "key") for doc_id in (1, 2, 3, 3, 4, 6, 7, 8, 10, 11, 12, 13, 15)
    ]


def test_empty_input_returns_no_rows(spark):
    assert mark_near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_half_key_collision_rate_matches_theoretical_probability(spark):
    word_lists = [generate_text(seed, 104).split() for seed in range(400)]
    docs = [
        (doc_id, " ".join(words[start : start + 94]))
        for doc_id, words in enumerate(word_lists)
        for start in (0, 10)
    ]
    signatures = collect_sorted_rows(
        with_signatures(create_documents_df(spark, docs), 5, 14, 2),
        "doc_id",
        "half_keys",
    )
    collisions = [
        a == b
        for (_, left), (_, right) in zip(signatures[::2], signatures[1::2])
        for a, b in zip(left, right)
    ]
    assert sum(collisions) / len(collisions) == pytest.approx(0.8**2, abs=0.02)
    assert SimilarityConfig().miss_probability(0.8) < 2e-5
