"""Versioned Parquet tables with atomic copy-on-write updates.

Spark cannot overwrite a table that it is reading, and an interrupted overwrite leaves the table
incomplete. Each update therefore writes to a new directory, then commits a manifest of the current
directories. `expire` deletes superseded directories written by this run. Those from earlier runs
are never deleted here; `superseded_folders` lists them for a retention job.
"""

import uuid
from bisect import bisect_left
from collections.abc import Collection
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from lapsewatch.schemas import Columns, to_ddl
from lapsewatch.sources.files import FileSystemClient, ManagedDirectory
from lapsewatch.sources.progress import ProgressTracker

_written_in_this_run: dict[str, ManagedDirectory] = {}


def _format_version(version: int) -> str:
    return f"{version:010d}"


def _find_latest_version(commit_log: ProgressTracker) -> int:
    """Use exponential search to avoid listing a long commit log. Versions are contiguous from 1."""

    def is_missing(version: int) -> bool:
        return not commit_log.is_finished(_format_version(version))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return bisect_left(range(1, upper_bound), True, key=is_missing)


class VersionedTable:
    """A table pinned to the version that this instance loaded or last committed.

    A table consists of named partitions (`parts`), so an update rewrites only those it affects.
    `notes` holds JSON metadata committed atomically with the data. Concurrency is optimistic: if
    two writers start from the same version, the second to commit fails.
    """

    def __init__(self, spark: SparkSession, path: str, columns: Columns):
        self._spark = spark
        self._path = path
        self._columns = columns
        self._versions = ProgressTracker(spark, f"{path}/versions")
        self.version = _find_latest_version(self._versions)
        manifest = (
            self._versions.facts(_format_version(self.version)) if self.version else {}
        )
        self.parts: dict[str, str] = manifest.get("parts", {})
        self.notes: dict[str, Any] = manifest.get("notes", {})

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        subdirs = (
            subdir
            for part, subdir in self.parts.items()
            if parts is None or part in parts
        )
        paths = (f"{self._path}/data/{subdir}" for subdir in subdirs)
        reader = self._spark.read.schema(to_ddl(self._columns))
        return reader.option("recursiveFileLookup", "true").parquet(*paths)

    def replace(self, df: DataFrame, **metadata: Any) -> None:
        """Overwrite the entire table with `df`."""
        self._commit({"all": self._write(df)}, metadata)

    def add_part(self, name: str, df: DataFrame, **metadata: Any) -> None:
        """Write `df` as partition `name`, leaving other partitions unchanged."""
        self._commit(self.parts | {name: self._write(df)}, metadata)

    def replace_parts(
        self, df: DataFrame, partition_expr: Column, **metadata: Any
    ) -> None:
        """Overwrite or add the partitions present in `df`, leaving other partitions unchanged."""
        subdir = self._new_folder()
        output_df = df.select(*self._columns, partition_expr.alias("part"))
        output_df.write.mode("append").partitionBy("part").parquet(
            f"{self._path}/data/{subdir}"
        )
        names = FileSystemClient(self._spark).names(f"{self._path}/data/{subdir}")
        written_parts = {
            name.removeprefix("part="): f"{subdir}/{name}" for name in names
        }
        self._commit(self.parts | written_parts, metadata)

    def superseded_folders(self) -> list[str]:
        """List data directories up to this version that no current partition references."""
        active_dirs = {subdir.partition("/")[0] for subdir in self.parts.values()}
        return [
            f"{self._path}/data/{name}"
            for name in FileSystemClient(self._spark).names(f"{self._path}/data")
            if name not in active_dirs and int(name.partition("-")[0]) <= self.version
        ]

    def expire(self) -> None:
        """Delete superseded directories written by this run. Their readers must have finished."""
        for path in self.superseded_folders():
            if directory := _written_in_this_run.pop(path, None):
                directory.remove()

    def _new_folder(self) -> str:
        name = f"{_format_version(self.version + 1)}-{uuid.uuid4().hex[:12]}"
        path = f"{self._path}/data/{name}"
        _written_in_this_run[path] = FileSystemClient(self._spark).make_folder(path)
        return name

    def _write(self, df: DataFrame) -> str:
        subdir = self._new_folder()
        df.select(*self._columns).write.mode("append").parquet(
            f"{self._path}/data/{subdir}"
        )
        return subdir

    def _commit(self, parts: dict[str, str], metadata: dict[str, Any]) -> None:
        version = self.version + 1
        metadata = self.notes | metadata
        self._versions.finish(
            _format_version(version), {"parts": parts, "notes": metadata}
        )
        self.version, self.parts, self.notes = version, parts, metadata
