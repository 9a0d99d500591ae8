"""Tests for chat formatting: exact output and round trips. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest

from tallymill.llm import chat, jobs
from tallymill.llm.chat import (
    PartSize,
    ChatTemplate,
    format_conversations,
    compute_formatted_digests,
)
from tests.llm.corpus import (
    add_clashing_columns,
    create_df,
    generate_text,
    read_sample_rows,
)
from tests.support import get_plan_text, recorded_plans, collect_sorted_rows, settings

TURNS_SCHEMA = jobs.SCHEMAS["conversations"]
DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")


def expected_digests(turns):
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(turns):
        conversations[conv_id].append((role, text))
    for conv_id, conv_turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in conv_turns)
        loss_text = "".join(text for role, text in conv_turns if role == "assistant")
        yield conv_id, len(conv_turns), sha256(transcript), len(loss_text), sha256(
            loss_text
        )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_sample_conversations_round_trip(spark, medium_dir):
    turns = [
        tuple(row.values()) for row in read_sample_rows(medium_dir, "conversations")
    ]
    assert collect_sorted_rows(
        compute_formatted_digests(jobs.formatted_conversations(spark, medium_dir)),
        *DIGEST_COLUMNS,
    ) == list(expected_digests(turns))


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("«role»", "«says»", "«done»\n")]
)
def test_adversarial_text_and_long_conversations_round_trip(
    spark, template, monkeypatch
):
    monkeypatch.setattr(chat, "_SLICE_BYTES", 500)
    rng = random.Random(7)
    markers = (template.start, template.separator, template.end)
    fragments = [
        *markers,
        *(marker[:1] for marker in markers),
        *(marker[1:] for marker in markers),
        "\\",
        "\n",
        "😀",
        "$1",
    ]

    def generate_noise():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    turn_counts = {conv_id: rng.randint(1, 5) for conv_id in range(200)} | {-1: 300}
    turns = [
        (
            conv_id,
            turn,
            rng.choice(["assistant", "user", generate_noise()]),
            generate_noise(),
        )
        for conv_id, n_turns in turn_counts.items()
        for turn in range(n_turns)
    ]
    turns.append((-2, 0, "assistant", generate_text(1, 300_000)))
    formatted_df = format_conversations(
        create_df(spark, TURNS_SCHEMA, turns), template, part_size=PartSize(turns=16)
    )
    assert collect_sorted_rows(
        compute_formatted_digests(formatted_df, template), *DIGEST_COLUMNS
    ) == list(expected_digests(turns))
    texts = [text for (text,) in collect_sorted_rows(formatted_df, "text")]
    assert [sum(text.count(marker) for text in texts) for marker in markers] == [
        len(turns)
    ] * 3
    assert max(text.count(template.start) for text in texts) == 16


def test_gaps_in_turn_numbers_do_not_split_conversation(spark):
    turns_df = create_df(
        spark, TURNS_SCHEMA, [(1, 2000, "assistant", "b"), (1, 1000, "user", "a")]
    )
    expected = "<turn>user<text>a</turn><turn>assistant<text>b</turn>"
    assert collect_sorted_rows(format_conversations(turns_df), "part", "text") == [
        (0, expected)
    ]


@pytest.mark.parametrize("batch_rows", ["1", "2", "3"])
def test_byte_limit_splits_at_turn_boundaries_for_any_batch_size(spark, batch_rows):
    texts = ["aa", "bb", "c", "d" * 12, "e", "f"]
    turns = [
        (conv_id, turn, "", text)
        for conv_id in (None, 0, 1)
        for turn, text in enumerate(texts)
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        formatted_df = format_conversations(
            create_df(spark, TURNS_SCHEMA, turns), part_size=PartSize(bytes=5)
        )
        actual = collect_sorted_rows(
            formatted_df.select(
                "conv_id",
                "part",
                ChatTemplate().turns_in(formatted_df.text)["text"].alias("texts"),
            )
        )
    expected_parts = {0: texts[:3], 1: texts[3:4], 3: texts[4:]}
    assert actual == [
        (conv_id, *part) for conv_id in (None, 0, 1) for part in expected_parts.items()
    ]


def test_million_unnumbered_turns_avoid_collect_list_and_single_partition(spark):
    skewed_df = spark.range(1_000_000).selectExpr(
        "1 AS conv_id", "int(NULL) AS turn", "'user' AS role", "'a' AS text"
    )
    with recorded_plans() as plans:
        formatted_df = format_conversations(skewed_df)
    assert "collect_list" not in "".join(
        [get_plan_text(formatted_df), *(plan.text for plan in plans)]
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        parts = collect_sorted_rows(
            formatted_df.selectExpr(
                "part", "length(text) div 24 AS n_turns", "spark_partition_id() AS task"
            )
        )
    assert [n_turns for _, n_turns, _ in parts] == [65_536] * 15 + [16_960]
    assert len({partition_id for *_, partition_id in parts}) > 1


def test_edge_case_rows(spark):
    edge_case_rows = [
        (1, 1, "assistant", "é\\</turn>"),
        (1, 0, None, "😀"),
        (1, None, "user", "last"),
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, 0, "user", "a"),
        (None, 0, "assistant", None),
    ]
    formatted_df = format_conversations(
        add_clashing_columns(create_df(spark, TURNS_SCHEMA, edge_case_rows))
    )
    assert collect_sorted_rows(
        formatted_df.selectExpr(
            "conv_id", "part", "text", "loss_spans.start", "loss_spans.end"
        )
    ) == [
        (None, 0, "<turn>assistant<text></turn>", [21], [21]),
        (
            1,
            0,
            "<turn><text>😀</turn><turn>assistant<text>é\\\\<\\/turn></turn><turn>user<text>last</turn>",
            [41],
            [52],
        ),
        (
            2,
            0,
            "<turn>user<text>a</turn><turn>user<text>a</turn><turn>user<text>b</turn>",
            [],
            [],
        ),
    ]
    assert collect_sorted_rows(
        compute_formatted_digests(formatted_df),
        "conv_id",
        "turns_sha256",
        "loss_chars",
        "formatted_chars",
    ) == [
        (None, sha256("assistant\n\n"), 0, 28),
        (1, sha256("\n😀\nassistant\né\\</turn>\nuser\nlast\n"), 9, 86),
        (2, sha256("user\na\nuser\na\nuser\nb\n"), 0, 72),
    ]


def test_empty_input_returns_no_rows(spark):
    assert compute_formatted_digests(
        format_conversations(create_df(spark, TURNS_SCHEMA, []))
    ).isEmpty()


@pytest.mark.parametrize(
    "markers",
    [
        ("###", "<b>", "<c>"),
        ("<a>", "<a>", "<c>"),
        ("<a>", ":", "<c>"),
        ("<a>", "<b>", "<\\>"),
    ],
)
def test_rejects_markers_that_cannot_be_escaped(markers):
    with pytest.raises(ValueError, match="arker"):
        ChatTemplate(*markers)
