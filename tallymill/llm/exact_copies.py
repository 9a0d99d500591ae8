"""Two-pass exact deduplication using a Bloom filter.

The first pass hashes every text and builds a filter of possibly duplicated hashes. The second pass probes
it: rows that miss are guaranteed unique and skip the shuffle, so only duplicate candidates are shuffled
and grouped by their full SHA-256. No Python runs on the executors.

Texts are duplicates if they match after removing ASCII whitespace; null is treated as empty. Each group keeps
the row with the longest original text in code points, breaking ties by smallest `doc_id`, nulls last.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.expressions import named_columns, quoted, struct_of
from tallymill.llm.columns import WHITE_SPACE, wrap_rows, keep_first_per_group
from tallymill.operators.bloom import BloomFilter
from tallymill.operators.skew import join_summary
from tallymill.workspace import materialize

# `replace` operates directly on UTF-8 bytes, whereas a regex would decode and re-encode every text.
_NORMALISED = reduce(
    lambda expr, char: f"replace({expr}, {quoted(char)})",
    WHITE_SPACE,
    "coalesce(text, '')",
)
_DIGEST = f"unhex(sha2({_NORMALISED}, 256))"
_BLOOM_KEY = "xxhash64(digest)"
_KEEP_ORDER = struct_of(
    shortness="-length(coalesce(text, ''))",
    unnumbered="doc_id IS NULL",
    doc_id="doc_id",
)


def mark_exact_duplicates(docs_df: DataFrame) -> DataFrame:
    """Flag exact duplicates, returning `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` per input row.

    Exactly one row per group is marked `kept`, even if rows are identical in every column. Other
    columns are ignored, texts are hashed without truncation, and empty input returns no rows.
    """
    hashes_df = docs_df.select(
        "doc_id", *named_columns(digest=_DIGEST, precedence=_KEEP_ORDER)
    )
    hashes_df = materialize(
        hashes_df.withColumn("row_no", F.monotonically_increasing_id()), "fingerprints"
    )
    candidates_df, unique_df = BloomFilter.of_repeats(
        hashes_df, _BLOOM_KEY, hashes_df.count()
    ).split(hashes_df, _BLOOM_KEY)

    groups_df = candidates_df.groupBy("digest").agg(
        *named_columns(first=f"min({struct_of('precedence', 'row_no')})", n="count(*)")
    )
    joined_df = join_summary(candidates_df, groups_df, ["digest"], "inner")
    return _select_dedup_results(
        unique_df, keep_id="doc_id", group_size="1L", kept="true"
    ).unionByName(
        _select_dedup_results(
            joined_df,
            keep_id="first.precedence.doc_id",
            group_size="n",
            kept="row_no = first.row_no",
        )
    )


def drop_exact_duplicates(docs_df: DataFrame) -> DataFrame:
    """Return the rows that `mark_exact_duplicates` keeps, preserving all input columns regardless of their names.

    Only duplicate candidates' texts are shuffled. This takes three scans of `docs_df`, so it should be materialized.
    """
    wrapped_df = wrap_rows(
        docs_df,
        digest=_DIGEST,
        precedence=struct_of(rank=_KEEP_ORDER, tie="xxhash64(text)"),
    )
    candidates_df, unique_df = BloomFilter.of_repeats(
        wrapped_df, _BLOOM_KEY, docs_df.count()
    ).split(wrapped_df, _BLOOM_KEY)
    return unique_df.select("row.*").union(
        keep_first_per_group(candidates_df, "digest", "precedence")
    )


def _select_dedup_results(hashes_df: DataFrame, **columns: str) -> DataFrame:
    return hashes_df.select(
        "doc_id", *named_columns(**columns, text_sha256="lower(hex(digest))")
    )
