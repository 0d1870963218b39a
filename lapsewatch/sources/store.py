"""List directories and read whole files inside Spark tasks using PyArrow file systems.

Spark's built-in file sources list in one process, skip files that are empty or whose names begin
with `_` or `.`, and fail on names with a colon. Uploads can have any name and must not be skipped.
This module is pickled by value for executors and must not import the rest of the package.
"""

import re
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import batched, chain

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem

# `path` is absolute within its file system.
ENTRIES = pa.schema({"path": pa.string(), "is_file": pa.bool_()})

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_ENTRIES_PER_BATCH = 10_000


def split_location(location: str) -> tuple[str, str]:
    """Split a qualified Hadoop path into a file system URI, such as `hdfs://host`, and a path."""
    return re.fullmatch(r"([^:/]+:(?://[^/]*)?)(.*)", location, re.DOTALL).groups()


def _connect(store: str) -> tuple[FileSystem, str]:
    """Return the file system for `store` and its path prefix (the bucket, for object stores)."""
    scheme, _, authority = store.partition(":")
    if scheme == "file":
        return LocalFileSystem(), ""
    fs, prefix = FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{authority}/"
    )
    return fs, prefix.rstrip("/")


def _walk(entries: Iterable[dict], store: str, max_pending: float) -> Iterator[dict]:
    fs, prefix = _connect(store)
    pending_dirs = deque()
    for entry in entries:
        if entry["is_file"]:
            yield entry
        else:
            pending_dirs.append(entry["path"])
    while 0 < len(pending_dirs) < max_pending:
        listing = fs.get_file_info(FileSelector(prefix + pending_dirs.popleft()))
        # Sort for determinism, so that a retried task stops at the same directories.
        for file_info in sorted(listing, key=lambda info: info.path):
            path = file_info.path.removeprefix(prefix)
            if file_info.type == FileType.Directory:
                pending_dirs.append(path)
            elif file_info.is_file:
                yield {"path": path, "is_file": True}
    yield from ({"path": path, "is_file": False} for path in pending_dirs)


def expand_folders(
    batches: Iterable[pa.RecordBatch], store: str, max_pending: float
) -> Iterator[pa.RecordBatch]:
    """Expand directories in `ENTRIES` batches breadth-first until `max_pending` are queued."""
    entries = chain.from_iterable(batch.to_pylist() for batch in batches)
    for chunk in batched(_walk(entries, store, max_pending), _ENTRIES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(chunk), ENTRIES)


def read_files(
    batches: Iterable[pa.RecordBatch], base: str
) -> Iterator[pa.RecordBatch]:
    """Append `file_bytes` for each `file_path` under `base`, loading one file at a time."""
    store, base_dir = split_location(base)
    fs, prefix = _connect(store)
    for batch in batches:
        for row_index, path in enumerate(batch["file_path"].to_pylist()):
            with fs.open_input_file(f"{prefix}{base_dir.rstrip('/')}/{path}") as file:
                file_bytes = pa.array([file.read()], pa.large_binary())
            yield batch.slice(row_index, 1).append_column("file_bytes", file_bytes)
