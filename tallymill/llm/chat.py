"""Format conversations for training using vectorized byte operations.

Spark sorts the turns, and each task formats them one Arrow batch at a time: it computes the lengths of
each turn's five segments, converts them to offsets, and scatters markers, roles and texts into a single
preallocated buffer that backs the output column. This avoids building a string per turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from itertools import batched, groupby, permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.expressions import named_columns
from tallymill.llm.batches import (
    MAX_SLICE_ROWS,
    bounded_slices,
    byte_lengths,
    lengths_to_offsets,
)
from tallymill.operators.bloom import BloomFilter
from tallymill.operators.ordered_groups import ROW_NUMBER, OrderedGroups, running_sum
from tallymill.workspace import materialize

_ESCAPE = "\\"
_SLICE_BYTES = 1 << 20
_TURN_ORDER = ("unnumbered", "turn", "role", "text")
_TURN_BYTES = "bigint(octet_length(role)) + octet_length(text)"
_FORMATTED_COLUMNS = "conv_id long, part long, text string, loss_spans array<struct<start: long, end: long>>"
_DIGEST_COLUMNS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


@dataclass(frozen=True)
class ChatTemplate:
    """Markers used to format a turn as `start`, role, `separator`, text, `end`.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first
    character of any marker. This prevents content from injecting a turn, and `unescape` reverses it exactly.
    """

    start: str = "<turn>"
    separator: str = "<text>"
    end: str = "</turn>"

    def __post_init__(self) -> None:
        markers = astuple(self)
        if any(len(marker) < 2 or _ESCAPE in marker for marker in markers):
            raise ValueError("A marker needs two characters or more, and no backslash.")
        suffixes = "".join(marker[1:] for marker in markers)
        if any(
            marker[0] in suffixes or marker in other
            for marker, other in permutations(markers, 2)
        ):
            raise ValueError(
                "Markers must differ, and their first characters must occur nowhere else in them."
            )

    def escape(self, content: Column) -> Column:
        """Escape `content` so that it contains no markers."""
        content = F.replace(content, F.lit(_ESCAPE), F.lit(2 * _ESCAPE))
        for marker in astuple(self):
            content = F.replace(
                content, F.lit(marker), F.lit(marker[0] + _ESCAPE + marker[1:])
            )
        return content

    def unescape(self, content: Column) -> Column:
        """Reverse `escape` to restore the original content."""
        return F.regexp_replace(content, r"(?s)\\(.)", "$1")

    def turns_in(self, formatted: Column) -> Column:
        """Parse formatted text into an array of structs with each turn's original `role` and `text`."""
        pattern = rf"(?s)\Q{self.start}\E(.*?)\Q{self.separator}\E(.*?)\Q{self.end}\E"
        roles, texts = (
            F.transform(
                F.regexp_extract_all(formatted, F.lit(pattern), n), self.unescape
            )
            for n in (1, 2)
        )
        return F.arrays_zip(roles.alias("role"), texts.alias("text"))


@dataclass(frozen=True)
class PartSize:
    """Thresholds for splitting a conversation: a new row starts every `turns` turns or `bytes` bytes of role and text."""

    turns: int = 1 << 16
    bytes: int = 16 << 20

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("A part needs room for one turn and one byte.")


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    part_size: PartSize = PartSize(),
) -> DataFrame:
    """Format `turns` (`conv_id`, `turn`, `role`, `text`) as `conv_id`, `part`, `text` and `loss_spans`.

    Loss spans are end-exclusive code point ranges covering the escaped text of each turn whose role is
    in `loss_roles`. Each conversation produces one row with `part` 0, regardless of turn numbering.
    To bound task memory, a conversation exceeding `part_size` is split across several rows, which
    concatenate in `part` order to the full text. A turn is never split, regardless of its length.

    A null role or text is treated as empty. A null `turn` sorts last, ties are broken by role and text,
    and duplicate rows are preserved. Rows with a null `conv_id` form a single conversation. Other
    columns are ignored, and empty input returns no rows.
    """
    normalized_cols = named_columns(
        unnumbered="turn IS NULL", role="coalesce(role, '')", text="coalesce(text, '')"
    )
    parts_df = _assign_parts(
        turns.select(
            *named_columns(conv_id="bigint(conv_id)"), "turn", *normalized_cols
        ),
        part_size,
    )
    sorted_df = parts_df.repartition("conv_id", "part").sortWithinPartitions(
        "conv_id", "part", *_TURN_ORDER
    )
    escaped_df = sorted_df.select(
        "conv_id",
        "part",
        *(template.escape(F.col(name)).alias(name) for name in ("role", "text")),
        F.col("role").isin(*loss_roles).alias("learned"),
    )

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_parts(batches):
            boundaries = _find_part_boundaries(batch)
            part_bytes = np.diff(
                lengths_to_offsets(byte_lengths(batch["text"]))[boundaries]
            )
            for part_slice in bounded_slices(part_bytes, _SLICE_BYTES):
                yield _format_batch(
                    batch[boundaries[part_slice.start] : boundaries[part_slice.stop]],
                    template,
                )

    return escaped_df.mapInArrow(format_partition, _FORMATTED_COLUMNS)


def _assign_parts(turns: DataFrame, size: PartSize) -> DataFrame:
    """Add a `part` column. Running totals are computed in slices, and only for potentially oversized conversations."""
    is_oversized = f"count(*) > {size.turns} OR sum({_TURN_BYTES}) >= {size.bytes}"
    oversized_df = (
        turns.groupBy("conv_id")
        .agg(*named_columns(too_long=is_oversized))
        .filter("too_long")
    )
    key = "xxhash64(conv_id)"
    candidates_df, short_df = BloomFilter.of_keys(
        materialize(oversized_df, "long-conversations"), key
    ).split(turns, key)

    ordered_groups = OrderedGroups(("conversation",), (*_TURN_ORDER, "row_no"))
    candidates_df = candidates_df.select(
        "*",
        *named_columns(
            conversation="struct(conv_id)", row_no="monotonically_increasing_id()"
        ),
    )
    sliced = ordered_groups.sliced(materialize(candidates_df, "long-turns"))
    cumulative_df = ordered_groups.annotate(
        sliced, position=ROW_NUMBER, n_bytes=running_sum(_TURN_BYTES)
    )
    part_expr = f"(position - 1) div {size.turns} + (n_bytes - ({_TURN_BYTES})) div {size.bytes}"
    return short_df.selectExpr("*", "0L AS part").union(
        cumulative_df.selectExpr(*short_df.columns, part_expr)
    )


def _find_part_boundaries(turns: pa.RecordBatch) -> np.ndarray:
    """Return the start index of each part in sorted `turns`, followed by the end index of the last part."""
    keys = (turns["conv_id"].is_null(), turns["conv_id"].fill_null(0), turns["part"])
    key_changed = np.any(
        [np.diff(key.to_numpy(zero_copy_only=False)) for key in keys], axis=0
    )
    return np.concatenate(([0], np.flatnonzero(key_changed) + 1, [len(turns)]))


def _align_batches_to_parts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted turns so that every batch ends on a part boundary."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = [chunk.select(["conv_id", "part"]) for chunk in (*pending[-1:], batch)]
        *_, last_start, end = _find_part_boundaries(pa.concat_batches(keys))
        split_index = len(batch) - (end - last_start)
        if last_start:
            yield pa.concat_batches([*pending, batch[:split_index]])
            pending, batch = [], batch[split_index:]
        pending.append(batch)
    if pending:
        yield pa.concat_batches(pending)


def _format_batch(turns: pa.RecordBatch, template: ChatTemplate) -> pa.RecordBatch:
    roles = turns["role"]
    texts = turns["text"]
    loss_flags = turns["learned"]
    segments = (template.start, roles, template.separator, texts, template.end)
    boundaries = _find_part_boundaries(turns)
    keys = turns.select(["conv_id", "part"]).take(boundaries[:-1])

    byte_offsets = _segment_offsets(segments, pc.binary_length, len(texts))
    buffer = pa.allocate_buffer(int(byte_offsets[-1]))
    output = np.frombuffer(buffer, np.uint8)
    for i, segment in enumerate(segments):
        _scatter(segment, byte_offsets[i : -1 : len(segments)], output)
    part_offsets = pa.py_buffer(byte_offsets[boundaries * len(segments)])
    formatted = pa.LargeStringArray.from_buffers(len(keys), part_offsets, buffer).cast(
        pa.string()
    )

    char_offsets = _segment_offsets(segments, pc.utf8_length, len(texts))
    part_starts = np.repeat(
        char_offsets[boundaries[:-1] * len(segments)], np.diff(boundaries)
    )
    loss_mask = loss_flags.to_numpy(zero_copy_only=False)
    *_, text_starts, text_ends = (
        char_offsets[:-1].reshape(-1, len(segments)).T - part_starts
    )
    spans = pa.StructArray.from_arrays(
        [text_starts[loss_mask], text_ends[loss_mask]], ["start", "end"]
    )
    loss_spans = pa.ListArray.from_arrays(
        lengths_to_offsets(loss_mask)[boundaries].astype(np.int32), spans
    )
    return keys.append_column("text", formatted).append_column("loss_spans", loss_spans)


def _segment_offsets(
    segments: Sequence[str | pa.Array], measure: pc.Function, n_turns: int
) -> np.ndarray:
    """Return the output offset of every segment of every turn, in turn order."""
    lengths = np.empty((n_turns, len(segments)), np.int64)
    for i, segment in enumerate(segments):
        lengths[:, i] = measure(
            pa.array([segment]) if isinstance(segment, str) else segment
        ).to_numpy()
    return lengths_to_offsets(lengths.ravel())


def _scatter(segment: str | pa.Array, places: np.ndarray, output: np.ndarray) -> None:
    """Copy a marker to every offset in `places`, or each string in an array to its corresponding offset."""
    if isinstance(segment, str):
        marker = np.frombuffer(segment.encode(), np.uint8)
        output[places[:, None] + np.arange(len(marker))] = marker
        return
    strings = segment.cast(pa.large_string())
    _, offsets, data = strings.buffers()
    src_offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    if src_offsets[-1] > src_offsets[0]:
        dst_indices = np.repeat(
            places - src_offsets[:-1], np.diff(src_offsets)
        ) + np.arange(src_offsets[0], src_offsets[-1])
        output[dst_indices] = np.frombuffer(data, np.uint8)[
            src_offsets[0] : src_offsets[-1]
        ]


def compute_formatted_digests(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of `format_conversations` and compute digests to validate it against the source.

    Returns one row per conversation with `n_turns`; `turns_sha256` over each turn's role and text, each
    followed by a newline; `loss_chars` and `loss_sha256` for the unescaped text in the loss spans; and
    `formatted_chars`. Digests are updated incrementally, one part at a time.
    """
    text = F.col("text")
    loss_texts = F.transform(
        "loss_spans",
        lambda span: text.substr(span["start"] + 1, span["end"] - span["start"]),
    )
    parts_df = formatted_df.select("*", template.turns_in(text).alias("turns")).select(
        "conv_id",
        "part",
        F.size("turns").alias("n_turns"),
        F.array_join(
            F.expr(
                r"transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n'))"
            ),
            "",
        ).alias("said"),
        template.unescape(F.array_join(loss_texts, "")).alias("learned"),
        F.length(text).alias("n_chars"),
    )

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = (
            _digest_conversation(conv_id, parts)
            for conv_id, parts in groupby(rows, lambda row: row["conv_id"])
        )
        for chunk in batched(digests, MAX_SLICE_ROWS):
            batch = pa.RecordBatch.from_pylist(chunk)
            yield batch.set_column(0, "conv_id", batch["conv_id"].cast(pa.int64()))

    sorted_df = parts_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_last("part")
    )
    return sorted_df.mapInArrow(digest_partition, _DIGEST_COLUMNS)


def _digest_conversation(conv_id: int | None, parts: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        turns_hash.update(part["said"].encode())
        loss_hash.update(part["learned"].encode())
        n_turns += part["n_turns"]
        loss_chars += len(part["learned"])
        formatted_chars += part["n_chars"]
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
