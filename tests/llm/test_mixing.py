"""Tests for source mixing: hand-computed targets, and properties of the sampling rates and copy counts."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tallymill.llm import jobs, mixing
from tests.llm.corpus import (
    add_clashing_columns,
    create_df,
    read_sample_rows,
    split_words,
)
from tests.support import collect_sorted_rows

DOCUMENTS_SCHEMA = "doc_id long, source string, text string"


def group_by_source(plan_df):
    rows_by_source = defaultdict(list)
    for row in plan_df.toArrow().to_pylist():
        rows_by_source[row["source"]].append(row)
    return rows_by_source


def test_sample_meets_targets_with_exponentially_tilted_rates(spark, medium_dir):
    sizes = {
        row["doc_id"]: len(split_words(row["text"]))
        for row in read_sample_rows(medium_dir, "documents")
    }
    rows_by_source = group_by_source(jobs.source_mix(spark, medium_dir))
    assert {
        row["doc_id"]: row["size"] for rows in rows_by_source.values() for row in rows
    } == sizes
    assert sum(rows[0]["target"] for rows in rows_by_source.values()) == pytest.approx(
        1.5 * sum(sizes.values())
    )
    for rows in rows_by_source.values():
        assert sum(row["rate"] * row["size"] for row in rows) == pytest.approx(
            rows[0]["target"], rel=1e-5
        )
        assert sum(row["taken"] for row in rows) == pytest.approx(
            rows[0]["target"], rel=0.005
        )
        assert all(
            row["taken"] == row["copies"] * row["size"]
            and abs(row["copies"] - row["rate"]) < 1
            for row in rows
        )
        tilts = [math.log(row["rate"]) / row["size"] for row in rows if row["rate"] < 2]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_redistributes_excess_from_capped_sources_regardless_of_partitioning(
    spark, monkeypatch
):
    # In code point order the weights are B 3, a 1, é 2, null 3. B is capped first; its excess then caps é.
    totals = {"B": 100, "a": 30_000, "é": 7500, None: 22_400}
    records = [
        (doc_id, source, "w " * size)
        for doc_id, (source, size) in enumerate(
            (source, size)
            for source, total in totals.items()
            for _ in range(total // 20)
            for size in (1, 4, 15)
        )
    ]
    docs_df = create_df(spark, DOCUMENTS_SCHEMA, records)
    weights_df = mixing.assign_cyclic_weights(docs_df, (3, 1, 2))
    plan_df = mixing.plan_mix(docs_df, weights_df)
    rows_by_source = group_by_source(plan_df)
    targets = {"B": 200, "a": 11_200, "é": 15_000, None: 33_600}
    assert {
        source: rows[0]["target"] for source, rows in rows_by_source.items()
    } == pytest.approx(targets)
    assert {
        source: sum(row["taken"] for row in rows)
        for source, rows in rows_by_source.items()
    } == pytest.approx(targets, abs=5)

    monkeypatch.setattr(mixing, "MAX_BROADCAST_SOURCES", 0)
    shuffled_df = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        random.Random(1).sample(records, len(records)),
        partitions=5,
    )
    assert collect_sorted_rows(
        mixing.plan_mix(shuffled_df, weights_df)
    ) == collect_sorted_rows(plan_df)


def test_edge_case_rows(spark):
    edge_case_rows = [
        (1, "full", None),
        (2, "full", " "),
        (None, "full", "a b"),
        (3, "full", "said twice"),
        (3, "full", "said twice"),
        (4, "unwanted", "a"),
        (5, "wordless", ""),
        (6, None, "w " * 300_000),
    ]
    docs_df = add_clashing_columns(create_df(spark, DOCUMENTS_SCHEMA, edge_case_rows))
    weights_df = create_df(
        spark,
        "source string, weight double",
        [("full", 1.0), ("wordless", 1.0), (None, 1.0), ("absent", 9.0)],
    )
    plan = mixing.plan_mix(docs_df, weights_df, share=1.0).toArrow()
    assert collect_sorted_rows(
        plan, "doc_id", "size", "source_size", "target", "copies"
    ) == [
        (None, 2, 6, 12.0, 2),
        (1, 0, 6, 12.0, 1),
        (2, 0, 6, 12.0, 1),
        (3, 2, 6, 12.0, 2),
        (3, 2, 6, 12.0, 2),
        (4, 1, 1, 0.0, 0),
        (5, 0, 0, 0.0, 0),
        (6, 300_000, 300_000, 299_995.0, 1),
    ]
    mixed_df = mixing.mix_documents(docs_df, weights_df, share=1.0)
    assert mixed_df.columns == docs_df.columns
    assert Counter(
        doc_id for doc_id, _ in collect_sorted_rows(mixed_df, "doc_id", "copies")
    ) == {None: 2, 1: 1, 2: 1, 3: 4, 6: 1}


def test_empty_input_returns_no_rows(spark):
    docs_df = create_df(spark, DOCUMENTS_SCHEMA, [])
    assert mixing.plan_mix(
        docs_df, mixing.assign_cyclic_weights(docs_df, (1,))
    ).isEmpty()


def root_by_bisection(increasing_fn, low, high):
    for _ in range(200):
        mid = (low + high) / 2
        low, high = (mid, high) if increasing_fn(mid) < 0 else (low, mid)
    return high


def reference_targets(totals, weights):
    def compute_targets(scale):
        return [
            min(2 * total, scale * weight) for total, weight in zip(totals, weights)
        ]

    return compute_targets(
        root_by_bisection(
            lambda scale: sum(compute_targets(scale)) - 1.5 * sum(totals),
            0,
            2 * sum(totals),
        )
    )


def reference_min_entropy_rates(sizes, target):
    """Minimize entropy by pairwise coordinate descent at a fixed word total, without using the dual formulation."""
    rates = [target / sum(sizes)] * len(sizes)
    for i, j in [*combinations(range(len(sizes)), 2)] * 30:
        pair_words = rates[i] * sizes[i] + rates[j] * sizes[j]

        def compute_other_rate(rate):
            return max((pair_words - rate * sizes[i]) / sizes[j], 1e-300)

        def compute_gradient(rate):
            return (
                math.log(max(rate, 1e-300)) / sizes[i]
                - math.log(compute_other_rate(rate)) / sizes[j]
            )

        low = max((pair_words - 2 * sizes[j]) / sizes[i], 0)
        high = min(pair_words / sizes[i], 2)
        rates[i] = root_by_bisection(compute_gradient, low, high)
        rates[j] = compute_other_rate(rates[i])
    return rates


def test_targets_and_rates_match_reference_solver(spark):
    rng = random.Random(4)
    max_sizes = {"a": 8, "b": 90, "c": 40, "d": 70, "e": 20}
    sizes = {
        source: [rng.randint(1, max_size) for _ in range(6)]
        for source, max_size in max_sizes.items()
    }
    docs_df = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (n, source, "w " * size)
            for source in sizes
            for n, size in enumerate(sizes[source])
        ],
    )
    plan_df = mixing.plan_mix(
        docs_df, mixing.assign_cyclic_weights(docs_df, (3, 1, 2)), share=1.5
    )
    actual = collect_sorted_rows(plan_df, "source", "doc_id", "target", "rate")

    targets = reference_targets(
        [sum(doc_sizes) for doc_sizes in sizes.values()], (3, 1, 2, 3, 1)
    )
    rates = [
        rate
        for doc_sizes, target in zip(sizes.values(), targets)
        for rate in reference_min_entropy_rates(doc_sizes, target)
    ]
    assert [target for _, doc_id, target, _ in actual if doc_id == 0] == pytest.approx(
        targets
    )
    assert [rate for *_, rate in actual] == pytest.approx(rates, abs=2e-3)
    assert min(rates) < 1 and max(rates) == pytest.approx(2)
