"""Export tables to a relational database over JDBC, for consumers that cannot read Parquet."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

INSERT_BATCH_ROWS = 500


def append_to_database(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    connections: int = 8,
) -> None:
    """Append `df` to `table` in batches, using at most `connections` concurrent connections.

    The write is not idempotent: tasks commit independently and retries can insert duplicates, so write to
    a staging table and merge from there. The JDBC driver jar must be on Spark's classpath.
    """
    options = {
        "batchsize": str(INSERT_BATCH_ROWS),
        "numPartitions": str(connections),
        **(properties or {}),
    }
    df.write.jdbc(url, table, mode="append", properties=options)
