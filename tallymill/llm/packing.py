"""Pack documents into training sequences without splitting any document that fits in one sequence.

Document chunks (*pieces*) are partitioned round-robin, regardless of key, so each shard sees the corpus'
full range of lengths. Each task packs one shard with `bins.pack_lengths`. Full-length pieces need no
packing and are streamed through, so a task buffers at most one piece per document in its shard.

A null or empty text becomes a single-token document. Rows with a null or duplicate `doc_id` are treated
as ordinary documents. Other columns are ignored, and empty input returns no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.batches import lengths_to_offsets
from tallymill.llm.bins import pack_lengths
from tallymill.llm.tokens import Vocabulary, tokenize_and_chunk

# Each shard ends with one partially filled sequence, roughly 1 in 10,000 of its sequences.
DOCUMENTS_PER_SHARD = 16_384

_LAYOUT_COLUMNS = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
_SEQUENCE_COLUMNS = "sequence_id long, n_tokens long, doc_ids array<long>, lengths array<long>, ids binary"
_SEQUENCES_PER_BATCH = 1024

# Builds output rows from the pieces in packed order, the sequence ids and each sequence's piece offsets.
_Writer = Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table]


def pack_layout(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 2048,
    shard_size: int = DOCUMENTS_PER_SHARD,
) -> DataFrame:
    """Assign each piece to a sequence and offset without shuffling the token ids.

    Returns `doc_id`, `piece`, `start`, `length`, `ids_crc32`, `sequence_id` and `offset`, the piece's
    position in its sequence, contiguous from 0. Pieces of equal length are ordered by checksum, then
    `doc_id` and `piece`. Edge cases are handled as in `tokenize_and_chunk`; empty input returns no rows.
    """
    pieces = (
        tokenize_and_chunk(docs, vocabulary, capacity)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )
    return _pack(
        pieces,
        -(-docs.count() // shard_size),
        capacity,
        _build_layout_rows,
        _LAYOUT_COLUMNS,
    )


def pack_sequences(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 2048,
    shard_size: int = DOCUMENTS_PER_SHARD,
) -> DataFrame:
    """Pack documents into unpadded training sequences.

    Returns `sequence_id`, `n_tokens`, the pieces' `doc_ids` and `lengths` in order (for attention masks),
    and `ids` as little-endian unsigned 32-bit integers. Ties and edge cases are handled as in `pack_layout`.
    """
    pieces = tokenize_and_chunk(docs, vocabulary, capacity).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return _pack(
        pieces,
        -(-docs.count() // shard_size),
        capacity,
        _build_sequence_rows,
        _SEQUENCE_COLUMNS,
    )


def _pack(
    pieces: DataFrame, n_shards: int, capacity: int, build_rows: _Writer, schema: str
) -> DataFrame:
    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_emitted = 0
        for packed, piece_counts in _iter_sequence_batches(batches, capacity):
            sequence_ids = (
                (packed["shard"][0].as_py() << 32)
                + n_emitted
                + np.arange(len(piece_counts))
            )
            n_emitted += len(piece_counts)
            yield from build_rows(
                packed.drop_columns("shard"),
                sequence_ids,
                lengths_to_offsets(piece_counts),
            ).to_batches()

    # Sort for determinism: a shard recomputed after executor loss must produce the same sequences.
    shards = pieces.repartition(max(n_shards, 1)).sortWithinPartitions(
        "ids_crc32", "doc_id", "piece", "length"
    )
    return shards.withColumn("shard", F.spark_partition_id()).mapInArrow(
        pack_shard, schema
    )


def _iter_sequence_batches(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield a shard's sequences in batches of (pieces in packed order, piece count per sequence)."""
    buffered = []
    for batch in batches:
        is_full = batch["length"].to_numpy() == capacity
        if is_full.any():
            yield pa.table(batch.filter(is_full)), np.ones(is_full.sum(), np.int64)
        if not is_full.all():
            buffered.append(batch.filter(~is_full))
    if not buffered:
        return

    pieces = pa.Table.from_batches(buffered).combine_chunks()
    buffered.clear()
    lengths = pieces["length"].to_numpy()
    bins = pack_lengths(lengths, capacity)
    # Pieces of equal length are interchangeable, so the n-th slot of a given length gets the n-th piece of that length.
    slot_lengths = np.fromiter(chain.from_iterable(bins), np.int64)
    slot_to_piece = np.empty(len(slot_lengths), np.int64)
    slot_to_piece[np.argsort(slot_lengths, kind="stable")] = np.argsort(
        lengths, kind="stable"
    )
    piece_counts = np.fromiter(map(len, bins), np.int64)
    bin_offsets = lengths_to_offsets(piece_counts)
    for start in range(0, len(bins), _SEQUENCES_PER_BATCH):
        stop = min(start + _SEQUENCES_PER_BATCH, len(bins))
        yield pieces.take(
            slot_to_piece[bin_offsets[start] : bin_offsets[stop]]
        ), piece_counts[start:stop]


def _build_layout_rows(
    pieces: pa.Table, sequence_ids: np.ndarray, first_pieces: np.ndarray
) -> pa.Table:
    piece_counts = np.diff(first_pieces)
    token_offsets = lengths_to_offsets(pieces["length"].to_numpy())
    offset = token_offsets[:-1] - np.repeat(
        token_offsets[first_pieces[:-1]], piece_counts
    )
    return pieces.append_column(
        "sequence_id", [np.repeat(sequence_ids, piece_counts)]
    ).append_column("offset", [offset])


def _build_sequence_rows(
    pieces: pa.Table, sequence_ids: np.ndarray, first_pieces: np.ndarray
) -> pa.Table:
    def group_by_sequence(column: str) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            first_pieces.astype(np.int32), pieces[column].combine_chunks()
        )

    return pa.table(
        {
            "sequence_id": sequence_ids,
            "n_tokens": np.diff(
                lengths_to_offsets(pieces["length"].to_numpy())[first_pieces]
            ),
            "doc_ids": group_by_sequence("doc_id"),
            "lengths": group_by_sequence("length"),
            "ids": pc.binary_join(
                group_by_sequence("ids"), pa.scalar(b"", pieces["ids"].type)
            ),
        }
    )
