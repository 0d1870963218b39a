"""Shuffle many small integer records as compressed blocks, called parcels.

Each task packs its records into one row per bucket. The bucket count grows with the corpus while
the batch size stays fixed, so at scale each parcel would hold a single record. With many buckets,
the shuffle therefore has two stages: parcels go to relay partitions, one per task, and each relay
repacks them for its subset of the buckets. Each bucket receives the same records in either mode.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from lapsewatch.llm.arrays import is_run_start, mix64
from lapsewatch.llm.batches import Batches

PARCELS = "bucket int, string_width int, n_bytes bigint, parcel binary"
MAX_DIRECT_BUCKETS = 8192

_INTEGER_BYTES = 8
_RELAY_BYTES = 16 << 20


@dataclass(frozen=True)
class PartitionPlan:
    """A plan for hash-partitioning records with the given integer `columns` into buckets."""

    columns: list[str]
    n_buckets: int
    n_tasks: int
    is_relayed: bool

    def send(
        self, records: pd.DataFrame, keys: pd.Series, strings: np.ndarray | None = None
    ) -> pa.RecordBatch:
        """Pack records and their matching `strings` into `PARCELS` rows, bucketed by key hash."""
        buckets = (mix64(keys.to_numpy()) % self.n_buckets).astype(np.int64)
        strings = np.empty((len(records), 0), np.uint8) if strings is None else strings
        records = records[self.columns]
        if self.is_relayed:
            return _pack(
                records.assign(bucket=buckets), buckets % self.n_tasks, strings
            )
        return _pack(records, buckets, strings)

    def _relay(self, batches: Batches) -> Batches:
        for batch in batches:
            chunk_ids = np.cumsum(batch["n_bytes"].to_numpy()) // _RELAY_BYTES
            for start, end in pairwise(
                [*np.flatnonzero(is_run_start(chunk_ids)), len(batch)]
            ):
                yield from self._repack(batch[start:end])

    def _repack(self, parcels: pa.RecordBatch) -> Batches:
        widths = parcels["string_width"].to_numpy()
        for width in np.unique(widths):
            records, string_bytes = _unpack(
                parcels.filter(widths == width), [*self.columns, "bucket"]
            )
            strings = string_bytes.reshape(len(records), width)
            yield _pack(records[self.columns], records["bucket"].to_numpy(), strings)

    def deliver(self, parcels: DataFrame) -> GroupedData:
        """Shuffle the rows produced by `send` and group them by bucket."""
        if self.is_relayed:
            relay_df = parcels.repartitionById(self.n_tasks, "bucket")
            parcels = relay_df.mapInArrow(self._relay, PARCELS)
        return parcels.repartitionById(self.n_tasks, "bucket").groupBy("bucket")

    def receive(self, parcels: pa.RecordBatch) -> tuple[pd.DataFrame, np.ndarray]:
        """Deserialize shuffled parcels into records and their concatenated string bytes."""
        return _unpack(parcels, self.columns)


def plan_partitions(
    columns: list[str], least_buckets: float, n_tasks: int
) -> PartitionPlan:
    """Create a plan with at least `least_buckets` buckets, split evenly across tasks."""
    n_buckets = n_tasks * max(1, math.ceil(least_buckets / n_tasks))
    return PartitionPlan(
        columns, n_buckets, n_tasks, n_buckets > max(MAX_DIRECT_BUCKETS, n_tasks)
    )


def _pack(
    records: pd.DataFrame, buckets: np.ndarray, strings: np.ndarray
) -> pa.RecordBatch:
    """Compress records per bucket, storing integers by byte plane so leading zeros form runs."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(is_run_start(buckets[order]))
    int_bytes = np.ascontiguousarray(records.to_numpy("<i8")).view(np.uint8)
    codec = pa.Codec("zstd", 1)
    sizes = []
    parcels = []
    for rows in np.split(order, starts)[1:]:
        payload = len(rows).to_bytes(_INTEGER_BYTES) + int_bytes[rows].T.tobytes()
        payload += strings[rows].tobytes()
        sizes.append(len(payload))
        parcels.append(codec.compress(payload, asbytes=True))
    return pa.record_batch(
        {
            "bucket": pa.array(buckets[order[starts]], pa.int32()),
            "string_width": np.full(len(starts), strings.shape[1], np.int32),
            "n_bytes": pa.array(sizes, pa.int64()),
            "parcel": pa.array(parcels, pa.binary()),
        }
    )


def _unpack(
    parcels: pa.RecordBatch, columns: list[str]
) -> tuple[pd.DataFrame, np.ndarray]:
    codec = pa.Codec("zstd")
    int_bytes = []
    strings = []
    record_size = _INTEGER_BYTES * len(columns)
    for size, parcel in zip(
        parcels["n_bytes"].to_pylist(), parcels["parcel"], strict=True
    ):
        payload = codec.decompress(parcel.as_buffer(), size, asbytes=True)
        end = _INTEGER_BYTES + record_size * int.from_bytes(payload[:_INTEGER_BYTES])
        byte_planes = np.frombuffer(payload[_INTEGER_BYTES:end], np.uint8)
        int_bytes.append(byte_planes.reshape(record_size, -1).T)
        strings.append(payload[end:])
    records = np.ascontiguousarray(np.concatenate(int_bytes)).view("<i8")
    return pd.DataFrame(records, columns=columns), np.frombuffer(
        b"".join(strings), np.uint8
    )
