"""A count-min sketch that separates definitely unique digests from possible duplicates.

Each digest increments one counter in every row of the sketch, and its estimated count is their minimum
(Cormode and Muthukrishnan, 2005). Collisions can only overestimate, so an estimate of one guarantees
uniqueness. Since only uniqueness is queried, counters saturate at two and are finally stored as one bit each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.batches import find_run_starts

SKETCH_ROWS = 3

# 32 MB at one bit per counter. The false positive rate is 1 in 600 up to 11 million digests, and 1 in 9 at 60 million.
MAX_COUNTERS = 1 << 28

_COLUMNS_PER_DIGEST = 8
# Counters are merged in pages, sized so that an offset within a page fits in two bytes.
_PAGE_COUNTERS = 1 << 16
_BATCHES_PER_UPDATE = 64


@dataclass(frozen=True)
class CountMinSketch:
    """A sketch with `SKETCH_ROWS` rows of `width` counters, each stored as a bit that is set if its count exceeds one."""

    width: int
    above_one: Broadcast[np.ndarray]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        digest_cols: tuple[str, str],
        max_counters: int = MAX_COUNTERS,
    ) -> CountMinSketch:
        """Build a sketch from `df`. `digest_cols` must name two non-null long columns of well-distributed hashes.

        The sketch is sized by row count and capped at `max_counters`, which bounds the data collected and
        broadcast. An overloaded sketch has more false positives but never reports a duplicate as unique.
        """
        width = max(
            min(_COLUMNS_PER_DIGEST * df.count(), max_counters // SKETCH_ROWS), 1
        )

        def emit_page_updates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in batched(batches, _BATCHES_PER_UPDATE):
                yield _build_page_updates(
                    np.concatenate(
                        [
                            _counter_indices(*batch.columns, width).ravel()
                            for batch in chunk
                        ]
                    )
                )

        updates_df = df.select(*digest_cols).mapInArrow(
            emit_page_updates, "page long, places binary"
        )
        pages = (
            updates_df.groupBy("page")
            .applyInArrow(_merge_page_updates, "page long, bits binary")
            .toArrow()
        )
        bits = np.zeros(
            (-(-SKETCH_ROWS * width // _PAGE_COUNTERS), _PAGE_COUNTERS // 8), np.uint8
        )
        for page, page_bits in zip(
            pages["page"].to_pylist(), pages["bits"].to_pylist()
        ):
            bits[page] = np.frombuffer(page_bits, np.uint8)
        return cls(width, df.sparkSession.sparkContext.broadcast(bits.ravel()))

    def estimate(self, digest_cols: tuple[str, str]) -> Column:
        """Estimate the count of a digest in the sketch: 1 if definitely unique, 2 if possibly duplicated."""

        @F.arrow_udf("int")
        def estimate_count(hash1: pa.Array, hash2: pa.Array) -> pa.Array:
            indices = _counter_indices(hash1, hash2, self.width)
            above_one = self.above_one.value[indices >> 3] >> (indices & 7) & 1
            return pa.array(1 + above_one.min(axis=0), pa.int32())

        return estimate_count(*digest_cols)


def _counter_indices(hash1: pa.Array, hash2: pa.Array, width: int) -> np.ndarray:
    """Compute each digest's counter index in every row of the sketch using double hashing."""
    start, step = (hashes.to_numpy().view(np.uint64) for hashes in (hash1, hash2))
    rows = np.arange(SKETCH_ROWS, dtype=np.uint64)[:, None]
    return ((start + rows * step) % width + rows * width).astype(np.int64)


def _build_page_updates(indices: np.ndarray) -> pa.RecordBatch:
    """Group counter `indices` into offsets per page. Each is emitted at most twice, even for hot keys."""
    unique_indices, counts = np.unique(indices, return_counts=True)
    pages, offsets = np.divmod(
        np.repeat(unique_indices, np.minimum(counts, 2)), _PAGE_COUNTERS
    )
    starts = find_run_starts(pages)
    offsets_by_page = [
        page_offsets.tobytes()
        for page_offsets in np.split(offsets.astype(np.uint16), starts)[1:]
    ]
    return pa.record_batch(
        {"page": pages[starts], "places": pa.array(offsets_by_page, pa.binary())}
    )


def _merge_page_updates(
    key: tuple[pa.Scalar, ...], updates: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counters = np.zeros(_PAGE_COUNTERS, np.int64)
    for batch in updates:
        np.add.at(
            counters, np.frombuffer(b"".join(batch["places"].to_pylist()), np.uint16), 1
        )
    yield pa.record_batch(
        {
            "page": [key[0].as_py()],
            "bits": [np.packbits(counters > 1, bitorder="little").tobytes()],
        }
    )
