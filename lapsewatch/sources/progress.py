"""Persist job progress so that an interrupted job can resume where it left off."""

from typing import Any

from pyspark.sql import SparkSession

from lapsewatch.sources.files import FileSystemClient


class ProgressTracker:
    """Stores one JSON marker file per unit of work, written only after its output is complete."""

    def __init__(self, spark: SparkSession, folder: str):
        self._files = FileSystemClient(spark)
        self._folder = folder

    def finished(self) -> list[str]:
        return [name.removesuffix(".json") for name in self._files.names(self._folder)]

    def is_finished(self, key: str) -> bool:
        return self._files.exists(f"{self._folder}/{key}.json")

    def facts(self, key: str) -> dict[str, Any]:
        return self._files.read_record(f"{self._folder}/{key}.json")

    def finish(self, key: str, metadata: dict[str, Any]) -> None:
        self._files.write_record(f"{self._folder}/{key}.json", metadata)
