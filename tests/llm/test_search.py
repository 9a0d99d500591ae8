"""Test MaxScore top-k search against exhaustive scoring."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from tallymill.llm import jobs, search
from tests.llm.corpus import add_clashing_columns, create_df, run_corpus_sql
from tests.support import assert_df_equal, collect_sorted_rows

VECTORS_SCHEMA = "id long, terms array<long>, weights array<long>"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def test_nearest_neighbours_match_sql_reference(spark, medium_dir):
    assert_df_equal(
        jobs.nearest_embeddings(spark, medium_dir),
        run_corpus_sql("nearest_embeddings", medium_dir),
    )


@pytest.mark.parametrize(
    ("n_terms", "weights"),
    [(12, range(-2, 3)), (300, range(1, 50)), (12, range(-9, 0))],
)
def test_sharded_sparse_vectors_with_ties_match_exhaustive_scoring(
    spark, n_terms, weights
):
    rng = random.Random(n_terms)

    def generate_vectors(count, weight_range):
        sizes = (rng.randint(0, 12) for _ in range(count))
        return dict(
            enumerate(
                {
                    term: rng.choice(weight_range)
                    for term in rng.sample(range(n_terms), n)
                }
                for n in sizes
            )
        )

    def create_vectors_df(vectors_by_id):
        return create_df(
            spark,
            VECTORS_SCHEMA,
            [
                (vec_id, list(vector), list(vector.values()))
                for vec_id, vector in vectors_by_id.items()
            ],
        )

    queries = generate_vectors(40, range(-1, 9))
    candidates = generate_vectors(2000, weights)
    expected = []
    for query_id, query in queries.items():
        scores = {
            vec_id: sum(vector[term] * query.get(term, 0) for term in vector)
            for vec_id, vector in candidates.items()
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:7]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    assert (
        collect_sorted_rows(
            search.top_k(
                create_vectors_df(queries),
                create_vectors_df(candidates),
                7,
                shard_bytes=80_000,
                block_bytes=5000,
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    ("n_terms", "k", "n_lots"), [(9, 5, [1, 2]), (39, 5, [4, 5]), (9, 25, [1, 6])]
)
def test_shard_and_block_counts_scale_with_vector_length_and_k(
    spark, monkeypatch, n_terms, k, n_lots
):
    counts, original_each_of = [], search._each_of
    monkeypatch.setattr(
        search,
        "_each_of",
        lambda count: counts.append(count) or original_each_of(count),
    )
    vectors = spark.range(100).selectExpr(
        "id", f"sequence(1, {n_terms}) AS terms", "terms AS weights"
    )
    result = search.top_k(vectors, vectors, k, shard_bytes=16_000, block_bytes=16_000)
    assert counts == n_lots
    assert collect_sorted_rows(result, "query_id", "id") == [
        (query_id, vec_id) for query_id in range(100) for vec_id in range(k)
    ]


def test_non_essential_terms_are_probed_only_for_competitive_vectors(monkeypatch):
    terms = [[0, 1] if vec_id % 100 == 0 else [1] for vec_id in range(1000)]
    weights = [[50, 1] if vec_id % 100 == 0 else [2] for vec_id in range(1000)]
    segment = search._Segment(
        pa.table({"id": range(1000), "terms": terms, "weights": weights})
    )
    probe_calls, original_probe = [], segment._probe
    monkeypatch.setattr(
        segment,
        "_probe",
        lambda term, candidates: probe_calls.append((term, len(candidates)))
        or original_probe(term, candidates),
    )
    ids, scores = segment.beating(10, np.array([0, 1]), np.array([1, 1]))
    assert (ids.tolist(), set(scores), probe_calls) == (
        list(range(0, 1000, 100)),
        {51},
        [(1, 10)],
    )


def test_handles_edge_case_rows(spark):
    edge_case_rows = [
        (0, [1.0, -0.3]),
        (0, [1.0, -0.3]),
        (1, None),
        (2, [1.0, None]),
        (3, [float("nan"), 1.0]),
        (4, [float("-inf"), 1.0]),
        (None, [9.0, 0.0]),
        (5, []),
        (6, [-1.0]),
        (7, [0.0] * 50_000),
        (8, [1.0, -0.3, 7.0]),
        (8, [1.0, -0.3, 7.0]),
    ]
    vectors = add_clashing_columns(
        search.quantise(
            add_clashing_columns(create_df(spark, EMBEDDINGS_SCHEMA, edge_case_rows)),
            scale=2,
        )
    )
    result = search.top_k(
        vectors.filter("id < 5"), vectors, 5, skip_own_id=True, shard_bytes=1
    )
    assert collect_sorted_rows(result) == [
        (0, 1, 8, 5),
        (0, 2, 5, 0),
        (0, 3, 7, 0),
        (0, 4, 6, -4),
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = create_df(spark, VECTORS_SCHEMA, [])
    single_row_df = create_df(spark, VECTORS_SCHEMA, [(1, [1], [1])])
    assert search.top_k(single_row_df, empty_df, 5).isEmpty()
    assert search.top_k(empty_df, single_row_df, 5).isEmpty()


def test_raises_on_64_bit_score_overflow(spark):
    large_weight_df = create_df(spark, VECTORS_SCHEMA, [(1, [1], [2**40])])
    with pytest.raises(PythonException, match="64 bits"):
        search.top_k(large_weight_df, large_weight_df, 1).collect()
