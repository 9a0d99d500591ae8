"""Manage intermediate tables and run independent writes concurrently.

All intermediate data is stored under the shared directory set by `spark.checkpoint.dir`, so it
can be read again after an executor is lost.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallymill.sources.filesystem import resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_tables: ContextVar[list[str] | None] = ContextVar("scoped_tables", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be left unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    temp_dir = Path(tempfile.mkdtemp(prefix="tallymill-")).as_uri()
    _delete_on_exit(spark, temp_dir)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write `rows` to a temporary Parquet table and read it back.

    This truncates the lineage, freezes nondeterministic values and gives the planner accurate size statistics.
    The table is deleted when the enclosing `intermediate_scope` exits, or on application exit if there is none.
    """
    spark = rows.sparkSession
    table_dir = new_temp_path(spark, purpose)
    rows.write.parquet(table_dir)
    scoped_dirs = _scoped_tables.get()
    if scoped_dirs is None:
        _delete_on_exit(spark, table_dir)
    else:
        scoped_dirs.append(table_dir)
    return spark.read.schema(rows.schema).parquet(table_dir)


@contextmanager
def intermediate_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that `materialize` created inside the block, e.g. during one micro-batch."""
    scoped_dirs: list[str] = []
    token = _scoped_tables.set(scoped_dirs)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        for table_dir in scoped_dirs:
            filesystem, path = resolve_hadoop_path(spark, table_dir)
            filesystem.delete(path, True)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Materialize the result of `compute` and delete the intermediate tables it created."""
    outer_context = copy_context()
    with intermediate_scope(spark):
        return outer_context.run(materialize, compute(), purpose)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def _delete_on_exit(spark: SparkSession, temp_dir: str) -> None:
    filesystem, path = resolve_hadoop_path(spark, temp_dir)
    filesystem.deleteOnExit(path)
