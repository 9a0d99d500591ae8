"""Term and document frequencies. A term is an ASCII-lowercased run of ASCII letters and non-ASCII characters."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallymill.functions.expressions import named_columns
from tallymill.llm.batches import (
    bounded_slices,
    byte_lengths,
    encode_words,
    find_run_starts,
)

_SLICE_BYTES = 8 << 20
_SEPARATOR_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


def count_terms(docs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count occurrences (`n`) and documents (`n_documents`) per `term`, grouped by the string columns `keys`.

    Texts are counted in full. Each task pre-aggregates its own texts, so a frequent term or a large
    group contributes one row per task to the shuffle.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in bounded_slices(byte_lengths(batch["text"]), _SLICE_BYTES):
                yield _count_terms_in_batch(
                    batch[row_slice].select(keys), batch["text"][row_slice]
                )

    schema = (
        f"{docs.select(*keys).schema.toDDL()}, term string, n long, n_documents long"
    )
    partial_counts = docs.select(*keys, "text").mapInArrow(count_partition, schema)
    return partial_counts.groupBy(*keys, "term").agg(
        *named_columns(n="sum(n)", n_documents="sum(n_documents)")
    )


def _count_terms_in_batch(keys: pa.RecordBatch, texts: pa.Array) -> pa.RecordBatch:
    """Count terms per group. Documents are ordered by key first, so one sort orders occurrences by term and group."""
    key_codes = [
        column.dictionary_encode(null_encoding="encode").indices.to_numpy()
        for column in keys.columns
    ]
    group_ids = np.unique(np.column_stack(key_codes), axis=0, return_inverse=True)[
        1
    ].ravel()
    order = np.argsort(group_ids)
    words = encode_words(_replace_separators_with_spaces(texts.take(order)))
    doc_indices = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
    occurrences = np.sort(words.codes.astype(np.int64) << 32 | doc_indices)

    first_in_document = find_run_starts(occurrences)
    term_ids = occurrences[first_in_document] >> 32
    row_indices = order[occurrences[first_in_document] & 0xFFFFFFFF]
    first_in_group = find_run_starts(term_ids << 32 | group_ids[row_indices])
    return (
        keys.take(row_indices[first_in_group])
        .append_column("term", words.vocabulary.take(term_ids[first_in_group]))
        .append_column(
            "n",
            pa.array(
                np.diff(first_in_document[first_in_group], append=len(occurrences))
            ),
        )
        .append_column(
            "n_documents", pa.array(np.diff(first_in_group, append=len(term_ids)))
        )
    )


def _replace_separators_with_spaces(texts: pa.Array) -> pa.Array:
    lowercased = pc.ascii_lower(texts.fill_null(""))
    _, offsets, data = lowercased.buffers()
    translated = pa.py_buffer(data.to_pybytes().translate(_SEPARATOR_TRANSLATION_TABLE))
    return pa.Array.from_buffers(
        lowercased.type, len(lowercased), [None, offsets, translated]
    )
