"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tallymill.llm.batches import (
    EncodedWords,
    bounded_slices,
    byte_lengths,
    lengths_to_offsets,
    encode_words,
)

CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
TOKEN_ID_DTYPE = np.dtype("<u4")

_SLICE_BYTES = 5 << 20
_MAX_CACHED_WORDS = 500_000
_ENCODE_BATCH_SIZE = 500
_LETTERS_PATTERN = r"^\pL+$"
_PUNCTUATION_MARKS = tuple(".,;:!?")


@dataclass(frozen=True)
class Vocabulary:
    """The path to a `tokenizers` tokenizer file and its end-of-document token id.

    Set `ignores_spacing` only if the tokenizer drops whitespace and never merges across it. Each
    distinct word is then encoded only once per task, which gives the same ids several times faster.
    """

    path: str
    end_id: int
    ignores_spacing: bool = False

    @classmethod
    def word_bpe(cls, directory: str | None = None) -> Vocabulary:
        """Return the BPE vocabulary with end-of-word suffixes in `directory`, which defaults to `$TOKENIZER_DIR`."""
        return cls(
            f"{directory or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json",
            end_id=0,
            ignores_spacing=True,
        )


def tokenize_and_chunk(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int
) -> DataFrame:
    """Tokenize each full text, append `end_id`, and split into chunks of `capacity` tokens; the last may be shorter.

    Returns `doc_id`, `piece` (zero-based chunk index), `start` (token offset in the document), `length`
    and `ids` (little-endian uint32). A null or empty text yields only `end_id`. Each row is a separate
    document, even if its `doc_id` is null or duplicated. Other columns are ignored. Only the
    submitting process needs the tokenizer file.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    tokenizer_json = Path(vocabulary.path).read_text(encoding="utf-8")

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = (_CachedWordEncoder if vocabulary.ignores_spacing else _TextEncoder)(
            Tokenizer.from_str(tokenizer_json)
        )
        for batch in batches:
            for row_slice in bounded_slices(byte_lengths(batch["text"]), _SLICE_BYTES):
                ids, offsets = encoder.encode(batch["text"][row_slice])
                terminated_ids = np.insert(ids, offsets[1:], vocabulary.end_id)
                yield _build_chunk_batch(
                    batch["doc_id"][row_slice],
                    terminated_ids,
                    np.diff(offsets) + 1,
                    capacity,
                )

    return docs.selectExpr("bigint(doc_id) AS doc_id", "text").mapInArrow(
        tokenize_partition, CHUNK_SCHEMA
    )


def _build_chunk_batch(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    n_chunks = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), n_chunks)
    chunk_indices = (
        np.arange(len(doc_indices)) - lengths_to_offsets(n_chunks)[doc_indices]
    )
    chunk_lengths = np.minimum(
        doc_lengths[doc_indices] - chunk_indices * capacity, capacity
    )
    byte_offsets = lengths_to_offsets(chunk_lengths) * TOKEN_ID_DTYPE.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(ids.astype(TOKEN_ID_DTYPE, copy=False)),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": chunk_indices * capacity,
            "length": chunk_lengths,
            "ids": pa.Array.from_buffers(
                pa.large_binary(), len(doc_indices), buffers
            ).cast(pa.binary()),
        }
    )


class _TextEncoder:
    """Encodes each text independently."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        # Spark already runs one task per core, so extra threads would only oversubscribe the CPU.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        # The model's internal cache is never freed and would leak worker memory across tasks.
        if hasattr(tokenizer.model, "_resize_cache"):
            tokenizer.model._resize_cache(0)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array, and each text's offset into it."""
        ids = self._id_lists(texts.fill_null(""))
        return ids.values.to_numpy(), ids.offsets.to_numpy().astype(np.int64)

    def _id_lists(self, texts: pa.Array) -> pa.ListArray:
        id_list_type = pa.list_(pa.uint32())
        encoded_batches = [pa.array([], id_list_type)]
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            batch = (
                texts[start : start + _ENCODE_BATCH_SIZE]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            encoded_batches.append(
                pa.array([encoding.ids for encoding in encodings], id_list_type)
            )
        return pa.concat_arrays(encoded_batches)


class _CachedWordEncoder(_TextEncoder):
    """Caches token ids per word, encodes only cache misses, and concatenates the ids for each text."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__(tokenizer)
        self._known = pa.array([], pa.large_string())
        self._known_ids = self._id_lists(self._known)
        self._parts_from_marks: dict[str, bool] = {}
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        vocab = tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocab.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = encode_words(texts.cast(pa.large_string()))
        pretokens = encode_words(self._with_marks_apart(words.vocabulary))
        ids = _concat_token_ids(
            _concat_token_ids(self._remembered_ids(pretokens.vocabulary), pretokens),
            words,
        )
        return ids.values.to_numpy(), ids.offsets.to_numpy().astype(np.int64)

    def _with_marks_apart(self, words: pa.Array) -> pa.Array:
        """Insert a space between a word's letters and a single trailing punctuation mark if the token ids stay the same.

        Each final letter is checked against the tokenizer. It normalises some, such as U+0130, to end in a
        combining character, which it then merges with the punctuation mark.
        """
        stems = pc.utf8_slice_codeunits(words, 0, -1)
        last_chars = pc.utf8_slice_codeunits(words, -1)
        is_punctuated = pc.and_(
            pc.is_in(last_chars, pa.array(_PUNCTUATION_MARKS, words.type)),
            pc.match_substring_regex(stems, _LETTERS_PATTERN),
        )
        last_letters = pc.utf8_slice_codeunits(stems, -1)
        for letter in (
            set(last_letters.filter(is_punctuated).unique().to_pylist())
            - self._parts_from_marks.keys()
        ):
            probe_texts = pa.array(
                [
                    " ".join(letter + separator + mark for mark in _PUNCTUATION_MARKS)
                    for separator in ("", " ")
                ]
            )
            unspaced_ids, spaced_ids = self._id_lists(probe_texts).to_pylist()
            self._parts_from_marks[letter] = unspaced_ids == spaced_ids
        splittable_letters = pa.array(
            [
                letter
                for letter, can_split in self._parts_from_marks.items()
                if can_split
            ],
            words.type,
        )
        spaced_words = pc.binary_join_element_wise(
            stems, last_chars, pa.scalar(" ", words.type)
        )
        return pc.if_else(
            pc.and_(is_punctuated, pc.is_in(last_letters, splittable_letters)),
            spaced_words,
            words,
        )

    def _remembered_ids(self, words: pa.Array) -> pa.ListArray:
        cache_indices = pc.index_in(words, self._known).fill_null(-1).to_numpy().copy()
        misses = np.flatnonzero(cache_indices < 0)
        is_alpha = np.asarray(
            pc.match_substring_regex(words.take(misses), _LETTERS_PATTERN)
        )
        alpha_words = words.take(misses[is_alpha])
        other_words = words.take(misses[~is_alpha])
        cache_indices[np.concatenate((misses[is_alpha], misses[~is_alpha]))] = len(
            self._known
        ) + np.arange(len(misses))
        batches = (
            alpha_words[start : start + _ENCODE_BATCH_SIZE]
            for start in range(0, len(alpha_words), _ENCODE_BATCH_SIZE)
        )
        id_lists = pa.concat_arrays(
            [
                self._known_ids,
                *map(self._as_one_text, batches),
                self._id_lists(other_words),
            ]
        )
        # Frequent words appear early, so a full cache stops growing instead of evicting entries.
        if len(self._known) < _MAX_CACHED_WORDS:
            self._known, self._known_ids = (
                pa.concat_arrays([self._known, alpha_words, other_words]),
                id_lists,
            )
        return id_lists.take(cache_indices)

    def _as_one_text(self, words: pa.Array) -> pa.ListArray:
        """Encode `words` as one string and split on end-of-word tokens, at half the cost of `_id_lists`.

        Falls back to `_id_lists` if the number of end-of-word tokens does not match the number of words.
        """
        text = " ".join(words.to_numpy(zero_copy_only=False))
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.uint32)
        offsets = np.append(0, np.flatnonzero(self._ends_word[ids]) + 1).astype(
            np.int32
        )
        return (
            pa.ListArray.from_arrays(offsets, ids)
            if len(offsets) == len(words) + 1
            else self._id_lists(words)
        )


def _concat_token_ids(id_lists: pa.ListArray, words: EncodedWords) -> pa.ListArray:
    """Concatenate the token ids of each text's words. `id_lists` has one entry per word in `words.vocabulary`."""
    ids_per_word = id_lists.take(words.codes)
    return pa.ListArray.from_arrays(
        ids_per_word.offsets.take(words.offsets), ids_per_word.values
    )
