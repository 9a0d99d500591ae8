"""Join helpers for skewed data, where one key accounts for a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.expressions import named_columns
from tallymill.settings import MAX_LISTED_KEYS

# About 16 MB as a hash table of longs.
MAX_BROADCAST_KEYS = 1_000_000

# One bucket per bit of a long, so a key's salts fit in a single bitmask.
_N_SALT_BUCKETS = 64


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to an aggregate over the same `keys`, allowing Spark to split skewed partitions.

    Adaptive query execution only splits a skewed join if both sides come directly from a shuffle, whereas
    an aggregate would reuse its existing partitioning. Rebalancing the small side adds that shuffle.
    """
    return rows.join(summary.hint("rebalance"), list(keys), how)


def with_totals(
    rows: DataFrame, keys: Sequence[str], salt_by: str, **agg_exprs: str
) -> DataFrame:
    """Add aggregates over all rows with the same non-null `keys`, as a skew-safe alternative to a window.

    Each of `agg_exprs` must be a `min`, `max` or `sum`. Rows are salted by hashing the SQL expression
    `salt_by` into as many buckets as there are shuffle partitions. The final window sees only one
    pre-aggregated row per key and bucket, and the result is joined back on both.
    """
    n_buckets = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_rows = rows.select(
        "*", *named_columns(lot=f"pmod(xxhash64({salt_by}), {n_buckets})")
    )
    window = f"PARTITION BY {', '.join(keys)}"
    window_exprs = {
        name: f"{expr.partition('(')[0]}({name}) OVER ({window})"
        for name, expr in agg_exprs.items()
    }
    totals = (
        salted_rows.groupBy(*keys, "lot")
        .agg(*named_columns(**agg_exprs))
        .select(*keys, "lot", *named_columns(**window_exprs))
    )
    return salted_rows.join(totals, [*keys, "lot"]).drop("lot")


def with_first_line(
    rows: DataFrame, keys: Sequence[str], among: str = "true"
) -> DataFrame:
    """Add `first_line`: the lowest `line_no` for the row's key if the key is duplicated, otherwise null.

    Key comparison is null-safe, and only rows matching the `among` predicate are counted. The join back is
    salted by line number. A bitmask tracks the salts each key actually uses, so a key that occurs twice is
    replicated at most twice, while a hot key is distributed across all salts.
    """
    salt_expr = f"pmod(hash(line_no), {_N_SALT_BUCKETS})"
    duplicates = (
        rows.filter(among)
        .groupBy(*keys)
        .agg(
            *named_columns(
                n="count(*)",
                first_line="min(line_no)",
                salts=f"bit_or(shiftleft(1L, {salt_expr}))",
            )
        )
        .filter("n > 1")
        .selectExpr(
            *(f"{key} AS repeated_{key}" for key in keys),
            "first_line",
            f"explode(filter(sequence(0, {_N_SALT_BUCKETS - 1}), s -> getbit(salts, s) = 1)) AS salt",
        )
    )
    keys_match = " AND ".join(f"{key} <=> repeated_{key}" for key in keys)
    return rows.join(
        duplicates, F.expr(f"{keys_match} AND {salt_expr} = salt"), "left"
    ).select(*rows.columns, "first_line")


def prefilter_by_keys(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Prefilter `rows` by the integer `key` values in `wanted`, without shuffling `rows`.

    A range filter on the key lets the scan skip files and row groups. If there are few enough keys to
    broadcast, a semi join drops the remaining unmatched rows; otherwise the caller's own join must drop them.
    """
    n_keys, min_key, max_key = wanted.selectExpr(
        f"count({key})", f"min({key})", f"max({key})"
    ).first()
    if not n_keys:
        return rows.limit(0)
    rows = rows.filter(f"{key} BETWEEN {min_key}L AND {max_key}L")
    if n_keys <= MAX_BROADCAST_KEYS:
        rows = rows.join(F.broadcast(wanted.select(key)), key, "left_semi")
    return rows


def prefilter_by_sparse_keys(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Prefilter `rows` by a typically small, sparse set of keys, for which a range filter would skip nothing.

    Up to `spark.tallymill.maxListedKeys` keys are pushed down as an IN predicate, so Parquet can skip the
    data between them. Larger key sets fall back to `prefilter_by_keys`.
    """
    limit = MAX_LISTED_KEYS.value_in(rows.sparkSession)
    key_rows = wanted.select(key).dropna().limit(limit + 1).collect()
    if len(key_rows) > limit:
        return prefilter_by_keys(rows, wanted, key)
    in_list = ", ".join(f"{value}L" for (value,) in sorted(set(key_rows)))
    return rows.filter(f"{key} IN ({in_list})" if in_list else "false")
