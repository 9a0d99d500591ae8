"""File utilities for any Hadoop-compatible file system that Spark can access."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for `location`, using the session's credentials."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at `location`."""
    fs, path = resolve_hadoop_path(spark, location)
    return fs.exists(path)


def is_same_location(spark: SparkSession, location: str, other: str) -> bool:
    """Return whether two locations resolve to the same fully qualified path."""
    (fs, path), (other_fs, other_path) = resolve_hadoop_path(
        spark, location
    ), resolve_hadoop_path(spark, other)
    return fs.makeQualified(path).equals(other_fs.makeQualified(other_path))


def list_names_descending(spark: SparkSession, pattern: str) -> Iterator[str]:
    """List the names of files and directories matching the glob `pattern`, in descending order."""
    fs, path = resolve_hadoop_path(spark, pattern)
    statuses = fs.globStatus(path) or []
    return (
        statuses[index].getPath().getName() for index in reversed(range(len(statuses)))
    )


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, path = resolve_hadoop_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small text file. Raise `FileExistsError` if it already exists."""
    fs, path = resolve_hadoop_path(spark, location)
    _, temp_path = resolve_hadoop_path(spark, f"{location}.{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(location)
