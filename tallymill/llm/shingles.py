"""Word shingle sets and their MinHash signatures."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from tallymill.llm.batches import (
    bounded_slices,
    byte_lengths,
    lengths_to_offsets,
    encode_words,
    find_run_starts,
)

PARITY_WORDS = 16

_SLICE_BYTES = 1 << 20


def with_shingles(df: DataFrame, width: int) -> DataFrame:
    """Replace the `text` column with `shingles`, its set of 64-bit shingle hashes, and the set's `parity` sketch.

    Each shingle flips one bit of the sketch, so the Hamming distance between two sketches is a lower
    bound on the size of the sets' symmetric difference.
    """

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for passthrough, sets in _iter_shingle_batches(batches, width):
            offsets = lengths_to_offsets(
                np.array([len(shingle_set) for shingle_set in sets])
            ).astype(np.int32)
            shingles = pa.ListArray.from_arrays(
                offsets, np.concatenate(sets).view(np.int64)
            )
            yield passthrough.append_column("shingles", shingles).append_column(
                "parity", pa.array(map(_parity_sketch, sets))
            )

    return _map_texts(df, compute_shingles, "shingles array<long>, parity array<long>")


def with_signatures(
    df: DataFrame, width: int, n_half_keys: int, hashes_per_half: int
) -> DataFrame:
    """Replace the `text` column with `n_shingles`, `set_digest` and `half_keys`.

    A half key is a hash of `hashes_per_half` MinHash values, so two sets with Jaccard similarity J
    match on it with probability `J ** hashes_per_half`.
    """
    permutations = _odd_multipliers("minhash", n_half_keys * hashes_per_half).reshape(
        n_half_keys, hashes_per_half
    )

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for passthrough, sets in _iter_shingle_batches(batches, width):
            sizes, shingles = np.array(
                [len(shingle_set) for shingle_set in sets]
            ), np.concatenate(sets)
            starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
            half_keys = np.zeros((len(sets), n_half_keys), np.uint64)
            for key_index, multipliers in enumerate(permutations):
                minhashes = [
                    np.minimum.reduceat(shingles * multiplier, starts)
                    for multiplier in multipliers
                ]
                half_keys[sizes > 0, key_index] = np.sum(
                    [_mix_hash_bits(minhash) for minhash in minhashes], axis=0
                )
            keys = pa.FixedSizeListArray.from_arrays(
                half_keys.view(np.int64).ravel(), n_half_keys
            )
            yield (
                passthrough.append_column("n_shingles", pa.array(sizes))
                .append_column(
                    "set_digest",
                    pa.array(
                        [xxhash.xxh3_128_digest(shingle_set) for shingle_set in sets]
                    ),
                )
                .append_column("half_keys", keys.cast(pa.list_(pa.int64())))
            )

    return _map_texts(
        df,
        compute_signatures,
        "n_shingles long, set_digest binary, half_keys array<long>",
    )


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted hashes of each text's distinct `width`-word shingles, after ASCII lowercasing.

    A text with fewer than `width` words yields one shingle of all its words. A text with no words yields none.
    """
    words = encode_words(pc.ascii_lower(texts))
    vocabulary = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[words.codes]
    # Zero-pad after each text so that a short text still fills one shingle.
    padded = np.insert(word_hashes, np.repeat(words.offsets[1:], width), 0)
    shingle_hashes = np.zeros(len(padded) - width, np.uint64)
    for offset, multiplier in enumerate(_odd_multipliers("place", width)):
        shingle_hashes += padded[offset : offset + len(shingle_hashes)] * multiplier
    shingle_hashes = _mix_hash_bits(shingle_hashes)

    n_words = np.diff(words.offsets)
    starts = words.offsets[:-1] + width * np.arange(len(texts))
    stops = starts + np.maximum(n_words - width + 1, n_words > 0)
    sorted_hashes = (
        np.sort(shingle_hashes[start:stop])
        for start, stop in zip(starts.tolist(), stops.tolist())
    )
    return [hashes[find_run_starts(hashes)] for hashes in sorted_hashes]


def _iter_shingle_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in batches:
        for row_slice in bounded_slices(byte_lengths(batch["text"]), _SLICE_BYTES):
            yield batch[row_slice].drop_columns("text"), shingle_sets(
                batch["text"][row_slice], width
            )


def _map_texts(df: DataFrame, map_func: Callable, new_columns_ddl: str) -> DataFrame:
    return df.mapInArrow(
        map_func, f"{df.drop('text').schema.toDDL()}, {new_columns_ddl}"
    )


def _parity_sketch(shingles: np.ndarray) -> np.ndarray:
    n_bits = 64 * PARITY_WORDS
    return np.packbits(
        np.bincount((shingles % n_bits).astype(np.intp), minlength=n_bits) & 1
    ).view(np.int64)


def _odd_multipliers(seed: str, count: int) -> np.ndarray:
    """Return `count` deterministic odd multipliers, each of which defines a permutation of the 64-bit integers."""
    return np.array(
        [xxhash.xxh3_64_intdigest(f"{seed} {n}".encode()) | 1 for n in range(count)],
        np.uint64,
    )


def _mix_hash_bits(values: np.ndarray) -> np.ndarray:
    mixed = (values ^ (values >> 32)) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ (mixed >> 29)
