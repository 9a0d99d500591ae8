"""Range-partitioned Parquet files of bounded size, with key-based file pruning.

Key columns are strings, integers or timestamps. As in a join, a key with a null component never matches.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import isqrt
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.expressions import named_columns, quoted
from tallymill.settings import MAX_LISTED_KEYS, STORE_FILE_ROWS
from tallymill.task_sizes import MAX_UNBUFFERED_PARTITIONS, get_num_partitions

FILE_NAME_COLUMN = "_metadata.file_name"
_ROW_INDEX_COLUMN = "_metadata.row_index"

MIN_FILE_ROWS = 1 << 14


class DataFile(NamedTuple):
    """File metadata: location, row count and min/max key (`lowest`/`highest`, None if it has no non-null key)."""

    folder: str
    name: str
    n_rows: int
    lowest: Sequence | None
    highest: Sequence | None


def get_target_rows_per_file(spark: SparkSession, table_rows: int) -> int:
    """Return the target rows per file: by default 16,384 for up to four million rows, and eight million for 10^12.

    Scaling with the square root keeps both the cost of rewriting a file and the file list small.
    """
    return STORE_FILE_ROWS.value_in(spark) or max(MIN_FILE_ROWS, 8 * isqrt(table_rows))


def get_num_range_partitions(
    spark: SparkSession, n_files: int, rows_per_file: int
) -> int:
    """Return one partition per file, or fewer when there are many files, so no task buffers its entire input."""
    return min(
        n_files,
        max(
            MAX_UNBUFFERED_PARTITIONS,
            get_num_partitions(spark, n_files * rows_per_file),
        ),
    )


def range_partition_and_sort(
    df: DataFrame, key: Sequence[str], n_partitions: int
) -> DataFrame:
    """Range-partition `df` into similarly sized partitions sorted by `key`. A hot key spans several partitions."""
    return df.repartitionByRange(
        n_partitions, *key, F.xxhash64(*df.columns)
    ).sortWithinPartitions(*key)


def file_facts(
    scan_df: DataFrame,
    key: Sequence[str],
    n_rows: int,
    many_per_key: bool = False,
    **more: str,
) -> DataFrame:
    """Compute per-file statistics: the `DataFile` fields from `name` onward, plus the numeric maxima in `more`.

    The files must be sorted by `key` and total about `n_rows` rows. Aggregating keys makes a task sort its
    entire input, so with `many_per_key` the rows are pre-aggregated by key. For other large inputs, a second
    scan selects each file's first and last row with a non-null key by row index, and only those are aggregated.
    """
    if many_per_key:
        max_exprs = {name: f"max({name})" for name in more}
        return (
            scan_df.groupBy(
                *named_columns(name=FILE_NAME_COLUMN, key=_key_struct_sql(scan_df, key))
            )
            .agg(*named_columns(n_rows="count(*)", **more))
            .groupBy("name")
            .agg(
                *named_columns(
                    n_rows="sum(n_rows)",
                    lowest="min(key)",
                    highest="max(key)",
                    **max_exprs,
                )
            )
        )
    by_file = scan_df.groupBy(*named_columns(name=FILE_NAME_COLUMN))
    if get_num_partitions(scan_df.sparkSession, n_rows) == 1:
        return by_file.agg(
            *named_columns(n_rows="count(*)", **_key_bounds_sql(scan_df, key), **more)
        )
    # Fall back to the first row so that files with only null keys stay in the result.
    boundary_indexes = ", ".join(
        f"coalesce({agg}({_ROW_INDEX_COLUMN}) FILTER (WHERE {_key_not_null_sql(key)}), 0)"
        for agg in ("min", "max")
    )
    file_stats_df = by_file.agg(
        *named_columns(n_rows="count(*)", ends=f"array({boundary_indexes})", **more)
    )
    return (
        scan_df.select(
            *named_columns(
                name=FILE_NAME_COLUMN,
                place=_ROW_INDEX_COLUMN,
                key=_key_struct_sql(scan_df, key),
            )
        )
        .join(
            F.broadcast(file_stats_df.withColumn("place", F.explode("ends"))),
            ["name", "place"],
        )
        .groupBy("name", "n_rows", *more)
        .agg(*named_columns(lowest="min(key)", highest="max(key)"))
        .select(*DataFile._fields[1:], *more)
    )


@dataclass(frozen=True)
class LookupKeys:
    """Distinct lookup `keys`: sorted in `listed` if few enough for an IN filter, else summarized by min/max `bounds`."""

    keys: DataFrame
    listed: list[tuple] | None = None
    bounds: tuple[tuple, tuple] | None = None

    @classmethod
    def of(cls, df: DataFrame, key: Sequence[str]) -> LookupKeys:
        """Build from the distinct non-null `key` values in `df`, listing at most `spark.tallymill.maxListedKeys`."""
        keys_df = df.filter(_key_not_null_sql(key)).select(*key).distinct()
        limit = MAX_LISTED_KEYS.value_in(df.sparkSession)
        collected_keys = (
            keys_df.selectExpr(*_sortable_key_columns(keys_df, key))
            .limit(limit + 1)
            .collect()
        )
        if len(collected_keys) <= limit:
            return cls(keys_df, listed=sorted(map(tuple, collected_keys)))
        return cls(
            keys_df,
            bounds=keys_df.select(
                *named_columns(**_key_bounds_sql(keys_df, key))
            ).first(),
        )

    def may_lie_in(self, file: DataFile) -> bool:
        """Return whether the file's min/max range could contain a lookup key."""
        if file.lowest is None:
            return False
        min_key = tuple(file.lowest)
        max_key = tuple(file.highest)
        if self.listed is None:
            return self.bounds[0] <= max_key and min_key <= self.bounds[1]
        return bisect_left(self.listed, min_key) < bisect_right(self.listed, max_key)

    def files_in(self, scan_df: DataFrame) -> set[str]:
        """Return the names of the scanned files that contain a lookup key. Only the key columns are read."""
        file_keys_df = (
            self.narrow(scan_df)
            .select(*self.keys.columns, *named_columns(file_name=FILE_NAME_COLUMN))
            .distinct()
        )
        file_names_df = (
            file_keys_df.join(self.keys, self.keys.columns, "left_semi")
            .select("file_name")
            .distinct()
        )
        return {name for (name,) in file_names_df.collect()}

    def narrow(self, scan_df: DataFrame) -> DataFrame:
        """Filter `scan_df` on the listed keys, if available, so predicate pushdown can skip Parquet pages."""
        return (
            scan_df
            if self.listed is None
            else scan_df.filter(" AND ".join(self._tests()))
        )

    def leave_out(self, scan_df: DataFrame) -> DataFrame:
        """Return the rows of `scan_df` that match no lookup key."""
        if self.listed is not None and len(self.keys.columns) == 1:
            return scan_df.filter(f"({next(self._tests())}) IS NOT TRUE")
        # Rebalancing shuffles the keys directly before the join, which lets Spark split skewed partitions.
        return scan_df.join(self.keys.hint("rebalance"), self.keys.columns, "left_anti")

    def _tests(self) -> Iterator[str]:
        for index, (column, data_type) in enumerate(self.keys.dtypes):
            to_literal = {
                "string": quoted,
                "timestamp": "timestamp_micros({})".format,
            }.get(data_type, str)
            values = ", ".join(
                map(to_literal, sorted({key[index] for key in self.listed}))
            )
            yield f"{column} IN ({values})" if values else "false"


def _key_not_null_sql(key: Sequence[str]) -> str:
    return " AND ".join(f"{column} IS NOT NULL" for column in key)


def _key_bounds_sql(df: DataFrame, key: Sequence[str]) -> dict[str, str]:
    key_struct = _key_struct_sql(df, key)
    return {"lowest": f"min({key_struct})", "highest": f"max({key_struct})"}


def _key_struct_sql(df: DataFrame, key: Sequence[str]) -> str:
    return f"if({_key_not_null_sql(key)}, struct({', '.join(_sortable_key_columns(df, key))}), NULL)"


def _sortable_key_columns(df: DataFrame, key: Sequence[str]) -> list[str]:
    """Return the key columns as string or integer expressions, whose values sort the same in Python and Spark."""
    types = dict(df.dtypes)
    return [
        f"unix_micros({column})" if types[column] == "timestamp" else column
        for column in key
    ]
