"""Directory operations and JSON metadata files on any Hadoop-compatible file system."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class ManagedDirectory:
    """A directory created by this run and therefore safe to delete. It must not already exist."""

    def __init__(self, fs, location, temporary: bool):
        if fs.exists(location) or not fs.mkdirs(location):
            raise FileExistsError(
                f"cannot create a new folder at {location.toString()}"
            )
        if temporary:
            fs.deleteOnExit(location)
        self._system, self._location = fs, location
        self.path: str = fs.makeQualified(location).toString()

    def remove(self) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


class FileSystemClient:
    """Hadoop FileSystem wrapper for operations that Spark's readers and writers do not cover."""

    def __init__(self, spark: SparkSession):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def _resolve(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, as Spark's file sources do."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def names(self, directory: str) -> list[str]:
        """Sorted names of the visible entries of a folder; none if it does not exist."""
        fs, hadoop_path = self._resolve(directory)
        if not fs.exists(hadoop_path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        return sorted(name for name in names if not name.startswith((".", "_")))

    def any_file(self, directory: str) -> str | None:
        """Return one entry's path without listing the whole directory, or None if it is empty."""
        fs, hadoop_path = self._resolve(directory)
        statuses = fs.listStatusIterator(hadoop_path)
        return statuses.next().getPath().toString() if statuses.hasNext() else None

    def make_folder(self, path: str) -> ManagedDirectory:
        return ManagedDirectory(*self._resolve(path), temporary=False)

    def make_temporary_folder(self, path: str) -> ManagedDirectory:
        """Create a directory that is deleted at application exit unless removed earlier."""
        return ManagedDirectory(*self._resolve(path), temporary=True)

    def move(self, source: str, target: str) -> None:
        """Rename a directory. `target` must be on the same file system and must not exist."""
        (fs, source_path), (_, target_path) = self._resolve(source), self._resolve(
            target
        )
        fs.mkdirs(target_path.getParent())
        if fs.exists(target_path) or not fs.rename(source_path, target_path):
            raise FileExistsError(f"cannot move {source} to {target}")

    def read_record(self, path: str) -> dict[str, Any]:
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_record(self, path: str, record: dict[str, Any]) -> None:
        """Write a JSON file atomically. Existing records are never overwritten."""
        fs, hadoop_path = self._resolve(path)
        temp_path = self._path_class(
            hadoop_path.getParent(), f".draft-{uuid.uuid4().hex}"
        )
        stream = fs.create(temp_path)
        try:
            stream.write(json.dumps(record, default=str, indent=1).encode())
        finally:
            stream.close()
        if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            raise FileExistsError(f"another run has already written {path}")
