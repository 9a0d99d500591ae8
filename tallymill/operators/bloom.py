"""Blocked Bloom filters, built and probed using only DataFrame operations.

A key is a uniformly distributed long, such as an `xxhash64`. It selects one 64-bit word of the filter and
sets four bits in it. Filters are capped at `spark.tallymill.bloomWords` words, so they can always be
broadcast. Exceeding a filter's capacity raises its false positive rate but never causes false negatives.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.expressions import named_columns
from tallymill.settings import BLOOM_WORDS
from tallymill.workspace import materialize

_BITS_PER_KEY = 4
# One bit in each quarter of a word, chosen by the key's lowest 16 bits.
_BIT_MASK = "({})".format(
    " | ".join(
        f"shiftleft(1L, {16 * n} + int(shiftright(bloom_key, {4 * n}) & 15))"
        for n in range(_BITS_PER_KEY)
    )
)


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of `n_words` words, storing only the non-zero ones as (`bloom_word`, `bloom_bits`) rows."""

    words: DataFrame
    n_words: int

    @classmethod
    def of_keys(cls, df: DataFrame, key: str) -> BloomFilter:
        """Build a filter containing the `key` of every row."""
        n_words = BLOOM_WORDS.value_in(df.sparkSession)
        words = df.select(*named_columns(bloom_key=key)).groupBy(
            *named_columns(bloom_word=_word_index_sql(n_words))
        )
        return cls(
            words.agg(*named_columns(bloom_bits=f"bit_or({_BIT_MASK})")), n_words
        )

    @classmethod
    def of_repeats(cls, df: DataFrame, key: str, n_rows: int) -> BloomFilter:
        """Build a filter containing every duplicate `key` in `df`, which has approximately `n_rows` rows.

        All keys are inserted into a larger, distributed filter, and only the bits that were set
        twice are kept. A bit that is set but cancels out under XOR was set an even number of
        times. If that does not account for all insertions into a word, some bit was set three or
        more times, and all bits of the word are kept. These aggregates are fixed-size and
        combine map-side, regardless of how often a key repeats.
        """
        n_words = BLOOM_WORDS.value_in(df.sparkSession)
        expansion_factor = 2 * n_rows // n_words + 1
        even_count_bits = "(seen & ~odd)"
        matches_insert_count = (
            f"bit_count(odd) + 2 * bit_count({even_count_bits}) = {_BITS_PER_KEY} * n"
        )
        words = (
            df.select(*named_columns(bloom_key=key))
            .groupBy(
                *named_columns(roomy_word=_word_index_sql(expansion_factor * n_words))
            )
            .agg(
                *named_columns(
                    seen=f"bit_or({_BIT_MASK})",
                    odd=f"bit_xor({_BIT_MASK})",
                    n="count(*)",
                )
            )
            .select(
                "roomy_word",
                *named_columns(
                    twice=f"if({matches_insert_count}, {even_count_bits}, seen)"
                ),
            )
            .filter(f"bit_count(twice) >= {_BITS_PER_KEY}")
            .groupBy(*named_columns(bloom_word=f"roomy_word % {n_words}L"))
            .agg(*named_columns(bloom_bits="bit_or(twice)"))
        )
        return cls(materialize(words, "bloom-filter"), n_words)

    def flag(self, df: DataFrame, key: str, flag_column: str) -> DataFrame:
        """Add a boolean `flag_column` indicating whether `key` may be in the filter, without shuffling `df`."""
        probes = df.select("*", *named_columns(bloom_key=key)).select(
            "*", *named_columns(bloom_word=_word_index_sql(self.n_words))
        )
        joined = probes.join(F.broadcast(self.words), "bloom_word", "left")
        return joined.select(
            *df.columns,
            *named_columns(
                **{flag_column: f"({_BIT_MASK} & ~coalesce(bloom_bits, 0L)) = 0"}
            ),
        )

    def split(self, df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split `df` into possible matches and definite non-matches on `key`, without a shuffle."""
        flagged = self.flag(df, key, "bloom_hit")
        return flagged.filter("bloom_hit").drop("bloom_hit"), flagged.filter(
            "NOT bloom_hit"
        ).drop("bloom_hit")

    def narrow(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose `key` may be in the filter."""
        return self.split(df, key)[0]


def _word_index_sql(n_words: int) -> str:
    # A non-nullable index keeps Spark from inferring a not-null filter that would evaluate the key twice.
    return f"coalesce(shiftrightunsigned(bloom_key, 16) % {n_words}L, 0L)"
