"""Shared stream setup: a landing directory, a storage root and checkpoints under that root."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from lapsewatch.schemas import Columns, to_ddl
from lapsewatch.session import get_parallelism
from lapsewatch.sources.zones import Zones

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def _limit_listing_parallelism(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap file listing parallelism. By default Spark launches one listing task per
    file in a batch, which takes longer than reading a small file."""
    original_value = spark.conf.get(_LISTING_PARALLELISM_KEY)
    spark.conf.set(
        _LISTING_PARALLELISM_KEY, min(int(original_value), get_parallelism(spark))
    )
    try:
        yield
    finally:
        spark.conf.set(_LISTING_PARALLELISM_KEY, original_value)


class FolderStream(ABC):
    """A streaming job over files in `landing`. Files must arrive atomically, e.g. by rename.

    A new instance using the same directories resumes from the last checkpoint.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        root: str,
        files_per_batch: int = 10_000,
    ):
        self.spark = spark
        self.landing = landing
        self.zones = Zones(spark, root)
        self.files_per_batch = files_per_batch

    @abstractmethod
    def _writers(self) -> Mapping[str, DataStreamWriter]:
        """Return this job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed batch. Safe to call while the job runs."""

    def _reader(self) -> DataStreamReader:
        return self.spark.readStream.option("maxFilesPerTrigger", self.files_per_batch)

    def _arriving(self, columns: Columns) -> DataFrame:
        return self._reader().schema(to_ddl(columns)).parquet(self.landing)

    def start(self, interval: str | None = None) -> list[StreamingQuery]:
        """Start the queries, triggering every `interval` (e.g. '1 minute') or until caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return [
            writer.option("checkpointLocation", self.zones.path("checkpoints", name))
            .trigger(**trigger)
            .start()
            for name, writer in self._writers().items()
        ]

    def run(self, interval: str | None = None) -> None:
        """Start the queries and await termination. If one fails, stop the others."""
        with _limit_listing_parallelism(self.spark):
            queries = self.start(interval)
            try:
                while not all([query.awaitTermination(1) for query in queries]):
                    continue
            finally:
                for query in queries:
                    query.stop()
