"""Stage-by-stage tests of the pipeline that turns documents into packed sequences."""

import runpy
import sys

import pytest

import corpus_pipeline
from tallymill.llm import jobs
from tallymill.workspace import materialize
from tests.llm.corpus import add_clashing_columns, create_df, generate_text
from tests.support import collect_sorted_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"


def apply_stages(spark, docs):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = materialize(stage(spark, docs, "unused"), name)
    return results


def ids_of(docs):
    return [doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")]


def test_each_stage_handles_edge_case_rows(spark):
    clean_rows = [
        (
            n,
            generate_text(n, 200, "abcdefg" if n % 2 else "tuvwxyz"),
            "aa" if n % 2 else "zz",
            "big",
        )
        for n in range(10, 50)
    ]
    text = clean_rows[0][1]
    edge_case_rows = [
        (1, None, "aa", "big"),
        (2, "", None, None),
        (3, "1234 !!", "zz", "big"),
        (None, generate_text(1, 30, "abcdefg"), None, None),
        (4, generate_text(4, 30_000, "tuvwxyz"), "zz", "big"),
        (5, generate_text(5, 30, "abcdefg"), "aa", "a small one"),
        (5, generate_text(5, 30, "abcdefg"), "aa", "a small one"),
        (60, text.replace(" ", "\n"), "zz", "big"),
        (61, f"{text} zzz", "zz", "big"),
    ]
    docs = add_clashing_columns(
        create_df(spark, DOCUMENTS_SCHEMA, clean_rows + edge_case_rows)
    )
    *intermediate_dfs, packed_df = apply_stages(spark, docs).values()
    identified_ids, exact_dedup_ids, near_dedup_ids, mixed_ids = map(
        ids_of, intermediate_dfs
    )

    assert all(result.columns == docs.columns for result in intermediate_dfs)
    assert identified_ids == [None, 4, 5, 5, *range(10, 50), 60, 61]
    assert exact_dedup_ids == [None, 4, 5, *range(10, 50), 61]
    assert near_dedup_ids == [None, 4, 5, *range(10, 50)]
    assert mixed_ids.count(None) == mixed_ids.count(5) == 2 and set(mixed_ids) == set(
        near_dedup_ids
    )
    packed_ids = ids_of(packed_df.selectExpr("explode(doc_ids) AS doc_id"))
    assert [doc_id for doc_id in packed_ids if doc_id != 4] == [
        doc_id for doc_id in mixed_ids if doc_id != 4
    ]
    assert packed_ids.count(4) > 15 and packed_df.filter("n_tokens > 2048").isEmpty()


def test_each_stage_handles_empty_input(spark):
    assert all(
        result.isEmpty()
        for result in apply_stages(
            spark, create_df(spark, DOCUMENTS_SCHEMA, [])
        ).values()
    )


def test_sample_data_packs_into_nearly_full_sequences(spark, small_dir):
    sequences = corpus_pipeline.run(spark, small_dir)
    assert sequences.selectExpr("avg(n_tokens)").first()[0] == pytest.approx(
        jobs.SEQUENCE_TOKENS, rel=0.02
    )
    assert sequences.selectExpr("explode(doc_ids)").distinct().count() > 140


def test_cli_help_lists_all_corpus_jobs(monkeypatch, capsys):
    monkeypatch.setattr(sys, "argv", ["tallymill.llm", "--help"])
    with pytest.raises(SystemExit):
        runpy.run_module("tallymill.llm", run_name="__main__")
    assert set(jobs.__all__) <= set(capsys.readouterr().out.split())
