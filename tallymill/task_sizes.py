"""Size Spark tasks by the number of rows they hold in memory.

Spark sizes tasks by compressed bytes. Codes and line numbers take a byte or two compressed but about 100 in a hash
table, and a row that is exploded later counts only once, so a single task would receive many millions of rows.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from tallymill.settings import HOT_GROUP_ROWS, TASK_ROWS

# Spark's default shuffle bypass threshold: up to this many partitions, rows are written without being buffered first.
MAX_UNBUFFERED_PARTITIONS = 200

_MAX_TASK_SIZE_FACTOR = 4


def get_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return the partition count for `n_rows`, allowing up to 4x the target task size to avoid shuffle buffering."""
    n_partitions = max(ceil(n_rows / TASK_ROWS.value_in(spark)), 1)
    return max(
        min(n_partitions, MAX_UNBUFFERED_PARTITIONS),
        ceil(n_partitions / _MAX_TASK_SIZE_FACTOR),
    )


def coalesce_scan(scan_df: DataFrame, n_rows: int) -> DataFrame:
    """Coalesce a scan of `n_rows` toward the target task size, without shuffling or leaving cores idle."""
    spark = scan_df.sparkSession
    return scan_df.coalesce(
        max(
            ceil(n_rows / TASK_ROWS.value_in(spark)),
            spark.sparkContext.defaultParallelism,
        )
    )


def repartition_by_keys(df: DataFrame, *keys: str, n_rows: int) -> DataFrame:
    """Repartition `df` by `keys` for a step that holds `n_rows` in total. No-op if they fit in one task."""
    spark = df.sparkSession
    n_partitions = get_num_partitions(spark, n_rows)
    return (
        df
        if n_partitions == 1
        else df.repartition(
            max(n_partitions, spark.sparkContext.defaultParallelism), *keys
        )
    )


def repartition_by_delivery(df: DataFrame, position: str = "line_no") -> DataFrame:
    """Repartition `df` to bound task size for a per-file aggregation with roughly one group per row."""
    return repartition_by_group(df, "delivery_id", position)


def repartition_by_group(df: DataFrame, group_col: str, position: str) -> DataFrame:
    """Repartition `df` to bound task size for a per-group aggregation that holds roughly one entry per row.

    Each group stays in one partition, so the aggregation needs no further shuffle. If any group is too large for
    that, `position` is added to the partition key, so heavily duplicated rows are pre-aggregated across many tasks.
    """
    n_rows, max_group_rows = (
        df.groupBy(group_col)
        .count()
        .selectExpr("sum(count)", "max(count)")
        .fillna(0)
        .first()
    )
    is_skewed = max_group_rows > HOT_GROUP_ROWS.value_in(df.sparkSession)
    keys = (group_col, position) if is_skewed else (group_col,)
    return repartition_by_keys(df, *keys, n_rows=n_rows)
