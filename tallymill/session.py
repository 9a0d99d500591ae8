"""Build a SparkSession tuned for these jobs.

These settings never affect results, so the library also works with your own session.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Spark's default suits small rows. Text batches are copied several times in both the JVM and the Python worker.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

_COMMON_CONF = SMALL_ARROW_BATCH_CONF | {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even if this adds a shuffle before the next aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A single load or micro-batch generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Capturing the Python call site costs a dozen JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_CLUSTER_CONF = {
    # IDs are never evicted from streaming state, so keep it on disk rather than on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Favor GC throughput over pause times, and let the JIT compile all of Spark's generated code.
_LOCAL_JVM_OPTIONS = (
    "-XX:+UseParallelGC",
    "-XX:-DontCompileHugeMethods",
    "-XX:ReservedCodeCacheSize=512m",
)


def build_session(
    cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on `cores` local threads, or on the spark-submit master if `cores` is None."""
    config = _COMMON_CONF | (
        _CLUSTER_CONF if cores is None else _build_local_conf(cores)
    )
    return (
        SparkSession.builder.appName("tallymill")
        .config(map=config | dict(settings or {}))
        .getOrCreate()
    )


def _build_local_conf(cores: int) -> dict[str, str]:
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": " ".join(_LOCAL_JVM_OPTIONS),
        "spark.sql.shuffle.partitions": str(cores),
        # On small datasets, keep all cores busy and avoid allocating a 64 MB memory page per aggregation.
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        "spark.buffer.pageSize": "2m",
        "spark.ui.showConsoleProgress": "false",
    }
