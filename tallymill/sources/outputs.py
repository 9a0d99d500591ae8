"""A job's output directory: named Parquet tables and CSV files that are overwritten on rerun."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tallymill.sources import filesystem
from tallymill.sources.store import Store
from tallymill.workspace import new_temp_path

# RFC 4180: quotes are escaped by doubling them, and there is no other escape character.
CSV_QUOTING = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

# An explicit line separator preserves carriage returns inside values.
CSV_FORMAT = CSV_QUOTING | {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable, so each must be small enough for a single task to read.
_MAX_CSV_ROWS_PER_FILE = 1_000_000


class Outputs:
    """Writes outputs to named subdirectories of `folder`, leaving its other contents untouched.

    If `folder` is omitted, a new directory under `spark.checkpoint.dir` is used.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else new_temp_path(spark, "output")
        )

    def path(self, name: str) -> str:
        """Return the path of the output `name`."""
        return f"{self.folder}/{name}"

    def store(self, name: str = "store") -> Store:
        """Open the store `name`. Reruns resume from its current state instead of overwriting it."""
        return Store(self.spark, self.path(name))

    def is_complete(self, name: str) -> bool:
        """Return whether the output `name` has a `_SUCCESS` marker from a completed write."""
        return filesystem.exists(self.spark, f"{self.path(name)}/_SUCCESS")

    def write_table(
        self, name: str, rows: DataFrame, split_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write `rows` as Parquet, partitioned by `split_by`, and return the written table."""
        _create_overwrite_writer(rows, split_by).parquet(self.path(name))
        return self.read_table(name, rows.schema)

    def read_table(self, name: str, schema: StructType | str) -> DataFrame:
        """Read a table written by `write_table`."""
        return self.spark.read.schema(schema).parquet(self.path(name))

    def write_csv(
        self,
        name: str,
        rows: DataFrame,
        split_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> None:
        """Write `rows` as CSV files with a header, partitioned by `split_by`.

        With `sort_by`, each output partition is sorted when its files are read in name order.
        Range partitioning avoids sorting a very large output partition in a single task.
        """
        if sort_by:
            num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            rows = rows.repartitionByRange(
                num_partitions, *split_by, *sort_by
            ).sortWithinPartitions(*split_by, *sort_by)
        writer = _create_overwrite_writer(rows, split_by).option(
            "maxRecordsPerFile", _MAX_CSV_ROWS_PER_FILE
        )
        writer.options(**CSV_FORMAT, emptyValue="").csv(self.path(name))

    def read_csv(self, name: str, schema: StructType | str) -> DataFrame:
        """Read files written by `write_csv`, failing if a header or value does not match `schema`.

        Only empty fields are read as null; strings such as the country code 'NA' are preserved.
        """
        reader = self.spark.read.schema(schema).options(**CSV_FORMAT)
        return reader.csv(
            self.path(name), multiLine=True, enforceSchema=False, mode="FAILFAST"
        )


def _create_overwrite_writer(
    rows: DataFrame, split_by: Sequence[str]
) -> DataFrameWriter:
    return (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*split_by)
    )
