"""A streaming sink whose write cost scales with batch size rather than table size."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.schemas import Columns
from lapsewatch.sources.versioned import VersionedTable

BATCHES_PER_FOLD = 48


class BatchLog:
    """A table that commits each batch ID exactly once, even if the batch is replayed.

    Each batch is written as a separate part. Once enough parts accumulate they are compacted into
    one, and `compact` can aggregate or drop rows that are no longer needed. Replaced parts are
    retained for in-flight readers until the next compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns,
        compact: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ):
        self._table = VersionedTable(spark, path, columns)
        self._columns, self._compact = columns, compact

    @property
    def last_batch(self) -> int:
        return self._table.notes.get("batch_id", -1)

    def read(self) -> DataFrame:
        return self._table.read()

    def append(self, rows: DataFrame, batch_id: int) -> None:
        if batch_id <= self.last_batch:
            # Force evaluation: a stateful query only commits state when its rows are computed.
            rows.write.format("noop").mode("append").save()
        elif len(self._table.parts) < BATCHES_PER_FOLD:
            self._table.add_part(str(batch_id), rows, batch_id=batch_id)
        else:
            self._table.expire()
            combined_df = self.read().union(rows.select(*self._columns))
            self._table.replace(self._compact(combined_df), batch_id=batch_id)
