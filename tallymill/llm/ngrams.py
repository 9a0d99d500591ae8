"""Hashed character n-gram features for full texts, stored as sparse rows."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallymill.llm.batches import (
    bounded_slices,
    byte_lengths,
    lengths_to_offsets,
    find_run_starts,
)

MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 18
N_FEATURES = 1 << FEATURE_BITS

_SLICE_BYTES = 1 << 17
_BOUNDARY = ord(" ")
_ODD_MULTIPLIER = np.uint32(0x9E3779B1)


class SparseRows(NamedTuple):
    """A sparse matrix in compressed sparse row (CSR) format.

    Row `i` holds the `features` and `values` from `offsets[i]` to `offsets[i + 1]`, and has at least one entry.
    """

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def row_sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum `terms` by row, given one term per stored entry."""
        return np.add.reduceat(terms, self.offsets[:-1])

    def tf_idf(self, idf: np.ndarray) -> SparseRows:
        """Convert counts to L2-normalised TF-IDF rows, using logarithmic term frequencies."""
        values = (1 + np.log(self.values)) * idf[self.features]
        norms = np.sqrt(self.row_sums(values * values))
        return self._replace(values=values / np.repeat(norms, np.diff(self.offsets)))


def count_ngrams(texts: pa.Array) -> Iterator[SparseRows]:
    """Yield the n-gram counts of `texts` in batches, preserving input order.

    Letters are lowercased, and each run of non-letters collapses to one word boundary. Nulls are treated as empty.
    """
    for row_slice in bounded_slices(byte_lengths(texts), _SLICE_BYTES):
        yield _count_batch_ngrams(texts[row_slice].fill_null("").to_pylist())


def _count_batch_ngrams(texts: list[str]) -> SparseRows:
    symbols, row_ids = _encode_symbols(texts)
    row_prefixes = row_ids << FEATURE_BITS
    keys = []
    hashes = np.zeros(len(symbols) + 1, np.uint32)
    for end_offset in range(MAX_NGRAM_LENGTH):
        hashes = (
            hashes[:-1] ^ (hashes[:-1] >> 15) ^ symbols[end_offset:]
        ) * _ODD_MULTIPLIER
        start_prefixes = row_prefixes[: len(hashes)]
        keys.append(
            (start_prefixes | (hashes >> (32 - FEATURE_BITS)))[
                start_prefixes == row_prefixes[end_offset:]
            ]
        )
    sorted_keys = np.sort(np.concatenate(keys))
    run_starts = find_run_starts(sorted_keys)
    unique_keys = sorted_keys[run_starts]
    offsets = np.searchsorted(
        unique_keys, np.arange(len(texts) + 1, dtype=np.uint32) << FEATURE_BITS
    )
    counts = np.diff(run_starts, append=len(sorted_keys)).astype(np.float32)
    return SparseRows(offsets, (unique_keys & (N_FEATURES - 1)).astype(np.intp), counts)


def _encode_symbols(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated letters and word boundaries of all texts, and the text index of each symbol."""
    code_points = np.frombuffer(
        "".join(f" {text} " for text in texts).encode("utf-32-le"), "<u4"
    ).astype(np.intp)
    alphabet = np.flatnonzero(np.bincount(code_points))
    symbol_lookup = np.zeros(alphabet[-1] + 1, np.uint32)
    symbol_lookup[alphabet] = [
        ord(char.lower()[0]) if char.isalpha() else _BOUNDARY
        for char in map(chr, alphabet.tolist())
    ]
    symbols = symbol_lookup[code_points]

    starts = lengths_to_offsets(np.array([len(text) + 2 for text in texts]))[:-1]
    is_letter = symbols != _BOUNDARY
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[starts] = True
    lengths = np.add.reduceat(keep_mask, starts, dtype=np.intp)
    return symbols[keep_mask], np.repeat(
        np.arange(len(texts), dtype=np.uint32), lengths
    )
