"""Tests for the source audit against the reference SQL and a brute-force calculation over all terms and pairs."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallymill.llm import divergence, jobs
from tallymill.llm.divergence import Tiling, audit_sources, build_contingency_tables
from tests.llm.corpus import (
    add_clashing_columns,
    create_df,
    generate_text,
    run_corpus_sql,
)
from tests.support import assert_df_equal, collect_sorted_rows

DOCUMENTS_SCHEMA = "text string, lang string, source string"


def reference_audit(docs, min_documents=3, top_terms=200, times=1):
    """Compute the expected audit in pure Python, multiplying every term count by `times`."""
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    result = []
    for text, lang, source in docs:
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def compute_distribution(term_counts, vocab):
        total = sum(times * term_counts[term] + 1 for term in vocab)
        return {
            term: 1 + 10**9 * (times * term_counts[term] + 1) // total for term in vocab
        }

    for lang, sources in counts.items():
        vocab = [term for term, n in doc_freqs[lang].items() if n >= min_documents]
        source_dists = {
            source: compute_distribution(term_counts, vocab)
            for source, term_counts in sources.items()
        }
        lang_dist = compute_distribution(sum(sources.values(), Counter()), vocab)
        for source, p in source_dists.items():
            other_dists = {
                other: q for other, q in source_dists.items() if other != source
            }
            pairs = {
                other: sum((p[t] - q[t]) ** 2 // q[t] for t in vocab)
                for other, q in other_dists.items()
            }
            terms = {
                t: (p[t] - lang_dist[t]) ** 2 // lang_dist[t]
                for t in vocab
                if sources[source][t] and p[t] > lang_dist[t]
            }
            for part, values, limit in (
                ("pair", pairs, None),
                ("term", terms, top_terms),
            ):
                ranked = sorted(values.items(), key=lambda item: (-item[1], item[0]))[
                    :limit
                ]
                result += [
                    (lang, source, part, *item, rank)
                    for rank, item in enumerate(ranked, 1)
                ]
    return sorted(result)


def random_documents(seed):
    rng = random.Random(seed)
    terms = [*generate_text(seed, 150).split(), "É", "é", "Ab", "aB", "😀", "￮", "x y"]
    weights = [1 / rng.randint(1, 200) for _ in terms]

    def sample_text():
        return "".join(
            term + rng.choice(" @[`{\x7f\x001")
            for term in rng.choices(terms, weights, k=20)
        )

    return [
        (sample_text(), rng.choice("aab"), rng.choice(["hot"] * 5 + [*"stuvwxyz"]))
        for _ in range(120)
    ]


def test_sample_matches_reference_sql(spark, medium_dir):
    assert_df_equal(
        jobs.source_divergences(spark, medium_dir),
        run_corpus_sql("source_divergences", medium_dir),
    )


@pytest.mark.parametrize(
    "tiling", [Tiling(), Tiling(block_terms=7, panel_sources=4), Tiling(40, 1)]
)
def test_random_documents_match_reference_for_any_tiling(spark, tiling):
    docs = [*random_documents(1), ("123", "a", "no terms")]
    assert collect_sorted_rows(
        audit_sources(create_df(spark, DOCUMENTS_SCHEMA, docs), 2, 15, tiling)
    ) == reference_audit(docs, 2, 15)


def test_large_counts_scale_exactly_without_long_overflow(spark, monkeypatch):
    count_terms = divergence.count_terms
    docs = random_documents(2)

    def count_terms_inflated(texts_df, keys):
        return count_terms(texts_df, keys).selectExpr(
            "* EXCEPT (n)", f"n * {10**12} AS n"
        )

    monkeypatch.setattr(divergence, "count_terms", count_terms_inflated)
    assert collect_sorted_rows(
        audit_sources(create_df(spark, DOCUMENTS_SCHEMA, docs))
    ) == reference_audit(docs, times=10**12)


def test_edge_case_rows(spark):
    edge_case_rows = [
        (None, None, None),
        ("", "", "silent"),
        *[("tie, TIE knot knot", None, "")] * 3,
        ("other " * 300_000 + "tie", "", "long"),
        *[("other", None, "short")] * 2,
        ("too rare", "nothing kept", "a"),
        ("too rare", "nothing kept", "b"),
        *[("all alone", "one source", "a")] * 3,
    ]
    actual = collect_sorted_rows(
        audit_sources(
            add_clashing_columns(create_df(spark, DOCUMENTS_SCHEMA, edge_case_rows))
        )
    )
    assert actual == reference_audit(edge_case_rows)
    assert actual[-2:] == [
        ("nothing kept", "a", "pair", "b", 0, 1),
        ("nothing kept", "b", "pair", "a", 0, 1),
    ]
    assert [
        (item, rank) for *group, item, _, rank in actual if group == ["", "", "term"]
    ] == [("knot", 1), ("tie", 2)]


def test_empty_input_returns_no_rows(spark):
    assert audit_sources(create_df(spark, DOCUMENTS_SCHEMA, [])).isEmpty()


def test_contingency_tables_contain_joint_counts_for_every_source_pair():
    counts = np.random.default_rng(0).zipf(1.3, (3000, 4)) % 1000
    actual = Counter()
    tables = list(build_contingency_tables(counts))
    for sources, levels, joint_counts in tables:
        for i, j in zip(*np.nonzero(joint_counts)):
            actual[sources[i], levels[i], sources[j], levels[j]] += joint_counts[i, j]
    assert len(tables) > 1
    assert actual == Counter(
        (*left, *right)
        for row in counts
        for left in enumerate(row)
        for right in enumerate(row)
    )
