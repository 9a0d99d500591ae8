"""Arrow and NumPy helpers for processing batches on executors."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_SLICE_ROWS = 1 << 13


class EncodedWords(NamedTuple):
    """Dictionary-encoded words. `codes[offsets[i]:offsets[i + 1]]` holds the `vocabulary` indices for text `i`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def flatten_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split `texts` on ASCII whitespace and return a flat word array with per-text offsets. Nulls yield no words."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    is_word = pc.not_equal(tokens, "")
    word_offsets = lengths_to_offsets(is_word.to_numpy(zero_copy_only=False))
    return tokens.filter(is_word), word_offsets[token_lists.offsets.to_numpy()]


def encode_words(texts: pa.Array) -> EncodedWords:
    """Dictionary-encode the output of `flatten_words` so each distinct word can be processed once."""
    words, offsets = flatten_words(texts)
    encoded = words.dictionary_encode()
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 byte length of each text, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def bounded_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive row slices whose `sizes` sum to at most `max_size`. An oversized row gets its own slice."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1
        )
        stop = min(max(max_stop, start + 1), start + MAX_SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)
