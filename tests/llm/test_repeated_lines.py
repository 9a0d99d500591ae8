"""Test line deduplication against a brute-force pairwise comparison."""

import random

import pytest

from tallymill.llm import jobs, neighbourhoods
from tallymill.llm.repeated_lines import remove_repeated_lines
from tallymill.workspace import materialize
from tests.llm.corpus import (
    add_clashing_columns,
    create_documents_df,
    generate_text,
    read_sample_rows,
)
from tests.support import collect_sorted_rows


def is_within_edit_distance(left, right, max_edits):
    if left == right or not max_edits or abs(len(left) - len(right)) > max_edits:
        return left == right
    prefix_len = next(
        (pos for pos, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )
    left, right = left[prefix_len:], right[prefix_len:]
    return any(
        is_within_edit_distance(left[i:], right[j:], max_edits - 1)
        for i, j in ((1, 1), (1, 0), (0, 1))
    )


def brute_force_result(texts, max_edits):
    seen_lines, result = set(), []
    for doc_id, text in sorted(texts):
        lines, removed = text.split("\n"), []
        for index, line in enumerate(lines):
            if line.strip(" \t\r\x0b\x0c"):
                removed += [index] * any(
                    is_within_edit_distance(line, other, max_edits)
                    for other in seen_lines
                )
                seen_lines.add(line)
        retained_lines = (
            line for index, line in enumerate(lines) if index not in removed
        )
        result.append((doc_id, "\n".join(retained_lines), len(lines), removed))
    return result


@pytest.mark.parametrize(
    ("edits", "longest"), [(0, 30), (1, 120), (2, 14), (2, 120), (3, 60)]
)
def test_randomly_edited_lines_match_brute_force(spark, edits, longest):
    rng, alphabet = random.Random(edits), "aab é😀"
    lines = [
        "".join(rng.choices(alphabet, k=rng.randint(1, rng.choice([5, longest]))))
        for _ in range(250)
    ]
    for line in lines * 2:
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(line))
            line = (
                line[:pos]
                + rng.choice(["", *alphabet])
                + line[pos + rng.randint(0, 1) :]
            )
        lines.append(line)
    rng.shuffle(lines)
    texts = [
        (start - 300, "\n".join(lines[start : start + 5]))
        for start in range(0, len(lines), 5)
    ]
    assert collect_sorted_rows(
        remove_repeated_lines(create_documents_df(spark, texts), edits)
    ) == brute_force_result(texts, edits)


def test_sample_data_matches_brute_force(spark, small_dir):
    texts = [
        (row["doc_id"], row["text"]) for row in read_sample_rows(small_dir, "documents")
    ]
    assert collect_sorted_rows(
        remove_repeated_lines(jobs.read_table(spark, small_dir, "documents"), 1)
    ) == brute_force_result(texts, 1)
    assert collect_sorted_rows(
        jobs.texts_without_repeated_lines(spark, small_dir)
    ) == brute_force_result(texts, 2)


def test_job_removes_line_differing_by_one_short_word(spark, tmp_path):
    texts = [(1, "the cat sat on the mat"), (2, "the cat sat by the mat")]
    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted_rows(
        jobs.texts_without_repeated_lines(spark, tmp_path), "doc_id", "removed_lines"
    ) == [(1, []), (2, [0])]


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 50_000)
    edge_case_rows = [
        (1, None),
        (2, ""),
        (3, "first line\n\n \nfirst line\n"),
        (None, "first lime\nown line"),
        (4, "said twice\nsaid twice"),
        (4, "said twice\nsaid twice"),
        (5, long_text),
        (6, f"{long_text[:200_000]}#{long_text[200_000:]}"),
        (7, f"#{long_text}#"),
        (8, f"%{long_text[:1000]}%{long_text[1000:]}%"),
    ]
    assert collect_sorted_rows(
        remove_repeated_lines(
            add_clashing_columns(create_documents_df(spark, edge_case_rows))
        )
    ) == [
        (None, "own line", 2, [0]),
        (1, None, 0, []),
        (2, "", 1, []),
        (3, "first line\n\n \n", 5, [3]),
        (4, "said twice", 2, [1]),
        (4, "said twice", 2, [1]),
        (5, long_text, 1, []),
        (6, "", 1, [0]),
        (7, "", 1, [0]),
        (*edge_case_rows[-1], 1, []),
    ]


def test_deduplicates_long_lines_within_max_edits(spark):
    long_text = generate_text(1, 2000)
    texts = [
        (1, long_text),
        (2, f"#{long_text[:5000]}{long_text[5001:]}#"),
        (3, f"%%{long_text[:7000]}%%{long_text[7000:]}"),
    ]
    result = remove_repeated_lines(create_documents_df(spark, texts), max_edits=3)
    assert collect_sorted_rows(result, "doc_id", "removed_lines") == [
        (1, []),
        (2, [0]),
        (3, []),
    ]


def test_keeps_earliest_line_of_large_near_duplicate_group(spark):
    texts = [
        (doc_id, f"visitor {chr(0x4E00 + doc_id)} was here, {chr(0x9FFF - doc_id)}")
        for doc_id in range(20_000)
    ]
    assert collect_sorted_rows(
        remove_repeated_lines(create_documents_df(spark, texts)).filter("text != ''"),
        "doc_id",
    ) == [(0,)]


@pytest.fixture
def n_stencils(monkeypatch):
    """Record the row count of each intermediate table that the join materializes."""
    row_counts = []

    def materialize_and_count(stencils, purpose):
        materialized_df = materialize(stencils, purpose)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(neighbourhoods, "materialize", materialize_and_count)
    return row_counts


def test_intermediate_rows_are_linear_in_length_of_periodic_lines(spark, n_stencils):
    lines = [
        *("-" * n for n in (3000, 3002, 3005)),
        *(f"<{'=' * n}>" for n in (3002, 3000)),
        "ab" * 1500,
        "ab" * 1501,
    ]
    result = remove_repeated_lines(create_documents_df(spark, enumerate(lines)))
    assert collect_sorted_rows(result.filter("text = ''"), "doc_id") == [
        (1,),
        (4,),
        (6,),
    ]
    assert sum(n_stencils) < 5 * sum(map(len, lines))


def test_intermediate_rows_per_line_are_bounded_with_shared_prefix(spark, n_stencils):
    prefix = generate_text(0, 30)[:110]
    texts = [
        (doc_id, f"{prefix}{generate_text(doc_id + 1, 60)[:190]}")
        for doc_id in range(20_000)
    ]
    line = texts[7][1]
    texts.append((20_000, f"{line[:150]}#{line[150:280]}{line[281:]}"))
    assert collect_sorted_rows(
        remove_repeated_lines(create_documents_df(spark, texts)).filter("text = ''"),
        "doc_id",
    ) == [(20_000,)]
    # Four stencils per line use the shared first third as context; the next split distinguishes the lines.
    assert n_stencils[0] <= 4 * len(texts) and sum(n_stencils[1:]) < 100


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(create_documents_df(spark, [])).isEmpty()
