"""Tests for exact deduplication."""

import hashlib
import re

import pytest

from tallymill.llm import jobs
from tallymill.llm.exact_copies import drop_exact_duplicates, mark_exact_duplicates
from tallymill.settings import BLOOM_WORDS
from tests.llm.corpus import (
    add_clashing_columns,
    create_documents_df,
    generate_text,
    run_corpus_sql,
)
from tests.support import assert_df_equal, collect_sorted_rows, settings

LONG_TEXT = generate_text(1, 200_000)
EDGE_CASE_ROWS = [
    (1, "a b"),
    (2, "a \t\r\n\x0b\x0cb"),
    (3, "a b"),
    (4, "A b"),
    (5, None),
    (6, ""),
    (8, "tie "),
    (7, " tie"),
    (None, "ti e"),
    (9, "twice"),
    (9, "twice"),
    (10, LONG_TEXT + "x"),
    (11, LONG_TEXT + "y"),
    (12, LONG_TEXT + " y"),
]


def test_duplicate_groups_match_reference_sql(spark, medium_dir):
    assert_df_equal(
        jobs.exact_copy_groups(spark, medium_dir),
        run_corpus_sql("exact_copy_groups", medium_dir),
    )


@pytest.mark.parametrize("max_words", ["1", "1024"])
def test_edge_case_rows_with_saturated_and_sparse_bloom_filters(spark, max_words):
    docs_df = add_clashing_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    with settings(spark, {BLOOM_WORDS.key: max_words}):
        marked = mark_exact_duplicates(docs_df).toArrow()
        deduplicated_df = drop_exact_duplicates(docs_df)
    assert collect_sorted_rows(marked, "doc_id", "keep_id", "group_size", "kept") == [
        (None, 7, 3, False),
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 1, True),
        (4, 4, 1, True),
        (5, 5, 2, True),
        (6, 5, 2, False),
        (7, 7, 3, True),
        (8, 7, 3, False),
        (9, 9, 2, False),
        (9, 9, 2, True),
        (10, 10, 1, True),
        (11, 12, 2, False),
        (12, 12, 2, True),
    ]
    assert (
        dict(collect_sorted_rows(marked, "doc_id", "text_sha256"))[2]
        == hashlib.sha256(b"ab").hexdigest()
    )
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "digest") == [
        (doc_id, "digest") for doc_id in (2, 3, 4, 5, 7, 9, 10, 12)
    ]


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(create_documents_df(spark, [])).isEmpty()
    assert drop_exact_duplicates(create_documents_df(spark, [])).isEmpty()


def test_unique_documents_are_not_shuffled(spark, small_dir, capsys):
    drop_exact_duplicates(jobs.read_table(spark, small_dir, "documents")).explain()
    plan = capsys.readouterr().out
    passthrough_branch = plan[plan.index("Union") : plan.index("FileScan")]
    assert "Exchange" not in passthrough_branch
    assert not re.search("Python|Arrow|Pandas", plan)
