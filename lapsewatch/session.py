"""Spark session configuration for the CLI. The library works with any session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_DEFAULT_CONFIG = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Most workbooks are a few kilobytes. At the default of 4 MB a task would get only 32 of them.
    "spark.sql.files.openCostInBytes": "1m",
    # Concurrent writers avoid a sort when a task writes only a few date partitions.
    _MAX_WRITERS_KEY: "4",
    "spark.sql.session.timeZone": "UTC",
    # The lapse stream holds state for every customer, so use RocksDB to keep it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions come from `spark-submit`."""
    config = {**_DEFAULT_CONFIG, **(overrides or {})}
    return SparkSession.builder.appName("lapsewatch").config(map=config).getOrCreate()


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


@contextmanager
def open_files_per_task(spark: SparkSession, max_writers: int) -> Iterator[None]:
    """Temporarily let tasks that write fewer than `max_writers` partitions skip the sort."""
    previous_max_writers = spark.conf.get(_MAX_WRITERS_KEY)
    spark.conf.set(_MAX_WRITERS_KEY, max_writers)
    try:
        yield
    finally:
        spark.conf.set(_MAX_WRITERS_KEY, previous_max_writers)
