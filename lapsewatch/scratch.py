"""Materialize intermediate tables in shared storage that survives executor loss."""

import tempfile
import uuid
from contextvars import ContextVar
from pathlib import Path
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.sources.files import FileSystemClient, ManagedDirectory

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_tables: ContextVar[list[ManagedDirectory] | None] = ContextVar(
    "tables", default=None
)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master == "local" or sc.master.startswith("local["):
        return f"file:{Path(tempfile.gettempdir())}"
    raise RuntimeError(
        f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
    )


def _new_folder(spark: SparkSession, label: str) -> ManagedDirectory:
    path = f"{_get_checkpoint_dir(spark)}/lapsewatch-{label}-{uuid.uuid4().hex}"
    return FileSystemClient(spark).make_temporary_folder(path)


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a unique directory in shared storage that is deleted when the application exits."""
    return _new_folder(spark, label).path


def _store(df: DataFrame, cleanup_dirs: list[ManagedDirectory] | None) -> DataFrame:
    spark = df.sparkSession
    table_dir = _new_folder(spark, "table")
    if cleanup_dirs is not None:
        cleanup_dirs.append(table_dir)
    path = f"{table_dir.path}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a temporary Parquet table and read it back.

    This truncates lineage before operators that scan their input several times. Unlike a cache,
    the table survives executor loss, and each scan reads only the columns it needs. It is deleted
    when the innermost `ScratchScope` exits, or at application exit if no scope is active.
    """
    return _store(df, _scoped_tables.get())


class ScratchScope:
    """Context manager that cleans up intermediate storage.

    Tables materialized inside the scope are deleted on exit, and Spark removes each action's
    shuffle files as soon as that action completes. Results needed outside the scope must be
    published, collected or passed through `keep`.
    """

    def __init__(self, spark: SparkSession):
        self._settings = spark.conf
        self._tables: list[ManagedDirectory] = []

    def __enter__(self) -> Self:
        self._outer_tables = _scoped_tables.get()
        self._outer_cleanup = self._settings.get(_SHUFFLE_CLEANUP_KEY)
        _scoped_tables.set(self._tables)
        self._settings.set(_SHUFFLE_CLEANUP_KEY, "true")
        return self

    def __exit__(self, *_) -> None:
        _scoped_tables.set(self._outer_tables)
        self._settings.set(_SHUFFLE_CLEANUP_KEY, self._outer_cleanup)
        for table_dir in self._tables:
            table_dir.remove()

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize `df` so that it remains available after this scope exits."""
        return _store(df, self._outer_tables)
