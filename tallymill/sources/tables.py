"""Read input tables from a data directory, each a Parquet file or directory named `<name>.parquet`."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tallymill.functions.expressions import is_in, named_columns, struct_of
from tallymill.sources import catalogue, filesystem
from tallymill.sources.schemas import SCHEMAS


class TableReader:
    """Reads the tables under `data_dir` with their declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of table `name`."""
        return f"{self.data_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read table `name` with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def problem_with(self, name: str) -> str | None:
        """Return an error message if the table is unreadable or lacks declared columns, which would read as all null."""
        try:
            actual_columns = (
                self.spark.read.option("mergeSchema", "true")
                .parquet(self.path(name))
                .columns
            )
        except (PySparkException, Py4JJavaError) as error:
            return str(getattr(error, "java_exception", error)).strip().splitlines()[0]
        missing = [
            column for column in self.read(name).columns if column not in actual_columns
        ]
        return f"lacks the columns {', '.join(missing)}" if missing else None

    def stream(self, name: str, options: Mapping[str, str]) -> DataFrame:
        """Read table `name` as a streaming file source."""
        if not filesystem.exists(self.spark, self.path(name)):
            raise FileNotFoundError(self.path(name))
        # A streaming file source requires a directory or a glob. A glob also matches a single-file table.
        path_glob = f"{self.data_dir}/{{{name}.parquet}}"
        return (
            self.spark.readStream.schema(SCHEMAS[name])
            .options(**options)
            .parquet(path_glob)
        )

    def csv_files(self, folder: str) -> DataFrame:
        """Read each `<folder>/delivery_id=<n>/*.csv` as UTF-8 `content`, keyed by `file_id` (delivery ID, file name)."""
        reader = self.spark.read.schema("value string, delivery_id bigint")
        files_df = reader.text(
            f"{self.data_dir}/{folder}", wholetext=True, pathGlobFilter="*.csv"
        )
        file_id = struct_of("delivery_id", name="_metadata.file_name")
        return files_df.select(
            *named_columns(file_id=file_id, content="make_valid_utf8(value)")
        )

    def deliveries(self, *kinds: str) -> DataFrame:
        """Read the deliveries of the given kinds."""
        return self.read("deliveries").filter(is_in("kind", kinds))

    @cached_property
    def markets(self) -> list[catalogue.Market]:
        """The expected markets."""
        return catalogue.read_markets(self.read("markets"))

    @cached_property
    def rules(self) -> list[catalogue.Rule]:
        """The expected indicators with their extraction and validation rules."""
        return catalogue.read_rules(self.read("indicator_rules"))

    @cached_property
    def dictionary(self) -> list[catalogue.ColumnRule]:
        """The store's column definitions from the data dictionary."""
        return catalogue.read_dictionary(self.read("data_dictionary"))
