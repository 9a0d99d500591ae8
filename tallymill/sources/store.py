"""Sorted Parquet tables with atomic multi-table commits.

A table is a list of files, each holding a bounded number of rows from one key range, so the file count
scales with the data. An append only adds files. A replace also rewrites the files that contain its keys,
and no others. Data files are immutable: a small versioned manifest lists the current files and makes all
writes of a load visible at once. As a result, a read is a plain scan, a load's cost is proportional to what
it changes, and readers never see a partial load. Only one writer at a time is supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymill.functions.expressions import constant_table
from tallymill.sources import filesystem
from tallymill.sources.sorted_files import (
    DataFile,
    LookupKeys,
    file_facts,
    range_partition_and_sort,
    get_num_range_partitions,
    get_target_rows_per_file,
)
from tallymill.task_sizes import coalesce_scan
from tallymill.workspace import run_concurrently


@dataclass(frozen=True)
class StoreTable:
    """A store table definition. Rows are replaced by `key`; `numbered` tables assign new rows a surrogate `id`.

    Rows are clustered by `key`, unless `sorted_by` names columns that better co-locate rows that change
    together. Those columns must be constant within a key. With `many_per_key`, statistics for new files
    are computed in a single scan, which holds one aggregation entry per distinct key.
    """

    name: str
    schema: str
    key: tuple[str, ...]
    numbered: bool = False
    sorted_by: tuple[str, ...] = ()
    many_per_key: bool = False

    @property
    def order(self) -> tuple[str, ...]:
        """The sort columns used for file layout and lookups."""
        return self.sorted_by or self.key

    def own_columns(self, rows: DataFrame) -> DataFrame:
        """Select the table's columns that are present in `rows`, in schema order and cast to the schema types."""
        fields = (
            column
            for column in StructType.fromDDL(self.schema)
            if column.name in rows.columns
        )
        return rows.selectExpr(
            *(
                f"CAST({column.name} AS {column.dataType.simpleString()})"
                for column in fields
            )
        )


@dataclass
class Snapshot:
    """A point-in-time view of a store, with the list of data files for each table."""

    spark: SparkSession
    folder: str
    tables: dict[str, list[DataFile]]
    counters: dict[str, int]

    def has(self, table: StoreTable) -> bool:
        """Return whether `table` has ever been written."""
        return table.name in self.tables

    def files(self, table: StoreTable) -> list[DataFile]:
        """Return the data files of `table`."""
        return self.tables.get(table.name, [])

    def read(self, table: StoreTable, around: DataFrame | None = None) -> DataFrame:
        """Read `table`, optionally pruned to the sort keys in `around`. Pruning may leave non-matching rows.

        The returned DataFrame is unaffected by later writes.
        """
        if around is None or not self.files(table):
            return self._scan(table, self.files(table))
        lookup_keys, files = self._find(table, around)
        return lookup_keys.narrow(self._scan(table, files))

    def _find(
        self, table: StoreTable, keys_df: DataFrame
    ) -> tuple[LookupKeys, list[DataFile]]:
        """Prune files by key range. Ranges may overlap, so scan the key columns if files outnumber the listed keys."""
        lookup_keys = LookupKeys.of(table.own_columns(keys_df), table.order)
        files = list(filter(lookup_keys.may_lie_in, self.files(table)))
        if len(files) > len(lookup_keys.listed or ()):
            matching_names = lookup_keys.files_in(self._scan(table, files))
            files = [file for file in files if file.name in matching_names]
        return lookup_keys, files

    def _scan(self, table: StoreTable, files: Sequence[DataFile]) -> DataFrame:
        if not files:
            return constant_table(self.spark, [], table.schema)
        paths = (f"{self.folder}/{file.folder}/{file.name}" for file in files)
        return self.spark.read.schema(table.schema).parquet(*paths)


class Store(Snapshot):
    """The latest committed snapshot of the tables under `folder`. `version` is 0 until the first commit."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, str(folder).rstrip("/"), tables={}, counters={})
        self.version = 0
        if latest_manifest_name := next(
            filesystem.list_names_descending(spark, f"{self.folder}/versions/*.json"),
            None,
        ):
            manifest = json.loads(
                filesystem.read_text(
                    spark, f"{self.folder}/versions/{latest_manifest_name}"
                )
            )
            if "files" not in manifest:
                raise ValueError(
                    f"{self.folder} is laid out in buckets. Export it with the release that wrote it."
                )
            self.tables = {
                name: list(map(DataFile._make, files))
                for name, files in manifest["files"].items()
            }
            self.version = int(latest_manifest_name.removesuffix(".json"))
            self.counters = manifest["counters"]

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit all writes atomically when the block exits. Nothing is committed if it raises."""
        txn = Transaction(
            self.spark, self.folder, dict(self.tables), dict(self.counters)
        )
        yield txn
        manifest_json = json.dumps({"files": txn.tables, "counters": txn.counters})
        filesystem.publish_text(
            self.spark,
            f"{self.folder}/versions/{self.version + 1:010d}.json",
            manifest_json,
        )
        self.version, self.tables, self.counters = (
            self.version + 1,
            txn.tables,
            txn.counters,
        )


class Transaction(Snapshot):
    """The uncommitted next version of a store. Different tables may be written concurrently.

    A write drops columns outside the table schema. It evaluates its keys more than once, so materialize
    expensive inputs. It counts its rows to size the files, unless `as_many_as` provides an estimate or a cheaper
    DataFrame to count. The `counters`, such as a stream's last batch ID, are committed atomically with the tables.
    """

    def append(
        self,
        table: StoreTable,
        rows: DataFrame,
        as_many_as: DataFrame | int | None = None,
    ) -> None:
        """Append `rows` as new files without reading existing data."""
        self._write(
            table, [], self._scan(table, []), rows, _resolve_row_count(rows, as_many_as)
        )

    def upsert(self, table: StoreTable, rows: DataFrame) -> None:
        """Insert `rows`, replacing any existing rows with matching keys."""
        self.replace(table, rows, rows)

    def replace(
        self,
        table: StoreTable,
        keys_df: DataFrame,
        rows: DataFrame,
        as_many_as: DataFrame | int | None = None,
    ) -> DataFrame:
        """Replace all rows matching `keys_df` with `rows`, and return the updated table pruned to those keys as in `read`."""
        find_files = partial(self._find, table, keys_df)
        count_rows = partial(_resolve_row_count, rows, as_many_as)
        (lookup_keys, affected_files), n_rows = run_concurrently(
            self.spark, find_files, count_rows
        )
        replaced_keys = (
            LookupKeys(keys_df.select(*table.key).distinct())
            if table.sorted_by
            else lookup_keys
        )
        # Range partitioning samples the input, and resamples partitions that are much larger than the rest.
        # Coalesce small files so that their partitions are not much smaller than those of the new rows.
        existing_df = coalesce_scan(
            self._scan(table, affected_files),
            sum(file.n_rows for file in affected_files),
        )
        retained_df = replaced_keys.leave_out(existing_df)
        return lookup_keys.narrow(
            self._scan(
                table, self._write(table, affected_files, retained_df, rows, n_rows)
            )
        )

    def _write(
        self,
        table: StoreTable,
        affected_files: list[DataFile],
        retained_df: DataFrame,
        new_df: DataFrame,
        n_new_rows: int,
    ) -> list[DataFile]:
        """Write `retained_df` and `new_df` to new files that replace `affected_files`."""
        target_rows = get_target_rows_per_file(
            self.spark, n_new_rows + sum(file.n_rows for file in self.files(table))
        )
        n_affected_rows = sum(file.n_rows for file in affected_files)
        # Assumes the new rows replace existing ones. Otherwise files can reach twice the target size.
        n_files = round(max(n_new_rows, n_affected_rows, target_rows) / target_rows)
        rows = table.own_columns(retained_df).unionByName(
            table.own_columns(new_df), allowMissingColumns=table.numbered
        )
        n_partitions = get_num_range_partitions(self.spark, n_files, target_rows)
        max_rows = target_rows if n_partitions < n_files else 2 * target_rows
        new_files = self._new_files(
            table,
            range_partition_and_sort(rows, table.order, n_partitions),
            n_new_rows + n_affected_rows,
            max_rows,
        )
        removed_names = {file.name for file in affected_files}
        self.tables[table.name] = [
            *(file for file in self.files(table) if file.name not in removed_names),
            *new_files,
        ]
        return new_files

    def _new_files(
        self, table: StoreTable, rows: DataFrame, n_rows: int, max_rows: int
    ) -> list[DataFile]:
        subfolder = f"{table.name}/{uuid.uuid4().hex}"
        counter_key = f"{table.name}.highest_id"
        highest_id = self.counters.get(counter_key, 0)
        if table.numbered:
            # Each partition assigns IDs from its own range, so they are unique without a shuffle but have gaps.
            rows = rows.withColumn(
                "id",
                F.expr(
                    f"coalesce(id, {highest_id + 1}L + monotonically_increasing_id())"
                ),
            )
        rows.write.option("maxRecordsPerFile", max_rows).parquet(
            f"{self.folder}/{subfolder}"
        )

        written_df = self.spark.read.schema(table.schema).parquet(
            f"{self.folder}/{subfolder}"
        )
        max_id_sql = "max(id)" if table.numbered else "0"
        file_stats = file_facts(
            written_df, table.order, n_rows, table.many_per_key, highest_id=max_id_sql
        ).collect()
        if table.numbered:
            self.counters[counter_key] = max(
                [highest_id, *(file.highest_id for file in file_stats)]
            )
        return [DataFile(subfolder, *file[:-1]) for file in file_stats]


def _resolve_row_count(rows: DataFrame, as_many_as: DataFrame | int | None) -> int:
    return as_many_as if isinstance(as_many_as, int) else (as_many_as or rows).count()
