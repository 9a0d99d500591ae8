"""Library-specific Spark settings. All are integers, and none affects job results."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession


class Setting(NamedTuple):
    """A Spark configuration key and its default value."""

    key: str
    default: int

    def value_in(self, spark: SparkSession) -> int:
        """Return the value configured in the session, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Window partitions with more rows than this are split into ranges, and the results are merged.
HOT_GROUP_ROWS = Setting("spark.tallymill.hotGroupRows", 100_000)

# Target rows per task for aggregations and sorts. On very large tables, a task may get up to four times as many.
TASK_ROWS = Setting("spark.tallymill.taskRows", 500_000)

# Bloom filter size in 64-bit words. Defaults to 16 MB: 0.5% false positives at 8 million keys, 3% at 16 million.
BLOOM_WORDS = Setting("spark.tallymill.bloomWords", 1 << 21)

# Target rows per store file; the maximum is twice this. If 0, the target is derived from the table size.
STORE_FILE_ROWS = Setting("spark.tallymill.storeFileRows", 0)

# Maximum number of keys to collect and push down as a scan filter. Larger key sets use a join.
MAX_LISTED_KEYS = Setting("spark.tallymill.maxListedKeys", 5000)

# Row limit for catalogue tables, which are inlined into query plans. Larger ones fail before a full collect.
MAX_CATALOGUE_ROWS = Setting("spark.tallymill.maxCatalogueRows", 10_000)
