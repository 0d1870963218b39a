"""The storage layout: `<root>/<zone>/<dataset>/dt=<ingest date>/...`."""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from lapsewatch.sources.files import FileSystemClient
from lapsewatch.sources.tables import write_table


def is_delivered_on(dates: Iterable[date]) -> Column:
    """Return a predicate that matches the given ingest dates and allows partition pruning."""
    date_literals = ", ".join(f"DATE '{day}'" for day in dates)
    return expr(
        f"dt IS NOT NULL AND dt IN ({date_literals})" if date_literals else "false"
    )


def rebalance_by_ingest_date(df: DataFrame) -> DataFrame:
    """Rebalance rows by ingest date before writing. Spark splits skewed dates across tasks."""
    return df.hint("rebalance", "dt")


@dataclass(frozen=True)
class Dataset:
    """A Parquet table partitioned by a date column."""

    spark: SparkSession
    path: str
    column: str = "dt"

    def folder(self, partition_date: date) -> str:
        return f"{self.path}/{self.column}={partition_date}"

    def within(self, partition_date: date, column: str) -> "Dataset":
        """Return one partition as a dataset, subpartitioned by another date column."""
        return Dataset(self.spark, self.folder(partition_date), column)

    def dates(self) -> list[date]:
        prefix = f"{self.column}="
        names = (
            name
            for name in FileSystemClient(self.spark).names(self.path)
            if name.startswith(prefix)
        )
        return [date.fromisoformat(name.removeprefix(prefix)) for name in names]

    def read(
        self, dates: Sequence[date] | None = None, schema: StructType | None = None
    ) -> DataFrame:
        """Read all partitions, or only those for `dates` without listing files in the others."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        if dates is None:
            paths = [self.path]
        else:
            paths = [self.folder(day) for day in sorted(set(dates) & set(self.dates()))]
        df = (reader.option("basePath", self.path) if paths else reader).parquet(*paths)
        return df.selectExpr(*(f"`{name}`" for name in schema.names)) if schema else df

    def publish(self, df: DataFrame, dates: Sequence[date] | None = None) -> DataFrame:
        """Overwrite only the partitions present in `df`, then read the result back.

        Pass the run's `dates` if some may have no rows, so that their stale partitions are
        replaced with empty tables. Rows are not repartitioned by date, since that would send a
        large delivery through a single task.
        """
        fs = FileSystemClient(self.spark)
        overwrite_dates = set(dates or ()) & set(self.dates())
        old_files = {day: fs.any_file(self.folder(day)) for day in overwrite_dates}
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(self.column).parquet(self.path)
        for day, old_file in old_files.items():
            if old_file and fs.exists(old_file):
                write_table(df.drop(self.column).limit(0), self.folder(day))
        return self.read(dates, df.schema)

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Yield a new staging path for `adopt`, hidden from readers and cleaned up on exit."""
        staging_dir = FileSystemClient(self.spark).make_temporary_folder(
            f"{self.path}/.staging-{uuid.uuid4().hex}"
        )
        try:
            yield f"{staging_dir.path}/rows"
        finally:
            staging_dir.remove()

    def adopt(
        self, staged: "Dataset", dates: Sequence[date], schema: StructType
    ) -> DataFrame:
        """Publish a staged dataset, moving new partitions into place without rewriting them."""
        existing_dates = set(self.dates())
        if overwrite_dates := [day for day in dates if day in existing_dates]:
            self.publish(staged.read(overwrite_dates, schema), overwrite_dates)
        fs = FileSystemClient(self.spark)
        for day in set(staged.dates()) - existing_dates:
            fs.move(staged.folder(day), self.folder(day))
        return self.read(dates, schema)


@dataclass(frozen=True)
class Zones:
    """Input and output locations for each job under one storage root."""

    spark: SparkSession
    root: str

    def path(self, zone: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{zone}/{name}"

    def dataset(self, zone: str, name: str) -> Dataset:
        return Dataset(self.spark, self.path(zone, name))

    @property
    def workbooks(self) -> Dataset:
        return self.dataset("raw", "invoices")

    @property
    def raw_lines(self) -> Dataset:
        return self.dataset("raw", "lines")

    @property
    def transactions(self) -> Dataset:
        return self.dataset("processed", "transactions")

    def quarantine(self, name: str) -> Dataset:
        return self.dataset("quarantine", name)
