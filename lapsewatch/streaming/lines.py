"""Streaming jobs that process incoming raw invoice lines."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from lapsewatch.operators import cleaning
from lapsewatch.schemas import PROCESSED_LINES, RAW_LINES, Columns, to_ddl
from lapsewatch.sources.files import FileSystemClient
from lapsewatch.sources.versioned import VersionedTable
from lapsewatch.streaming.base import FolderStream

_DAILY_QUALITY = {
    "order_date": "date",
    "n_lines": "bigint",
    "n_cancelled": "bigint",
    "n_bad_quantity": "bigint",
    "n_bad_price": "bigint",
    "n_no_customer": "bigint",
    "n_valid": "bigint",
    "revenue": "double",
}


class CleaningStream(FolderStream):
    """Appends valid lines to the processed zone and quarantines fractional customer IDs.

    Spark's file sink records each committed batch's files in a metadata log that readers follow,
    so every line appears exactly once regardless of retries.
    """

    _VALID = ("processed", "streamed_transactions")
    _QUARANTINED = ("quarantine", "streamed_fractional_customers")

    def _append(
        self, lines_df: DataFrame, dataset: tuple[str, str]
    ) -> DataStreamWriter:
        writer = lines_df.writeStream.format("parquet").partitionBy("dt")
        return writer.option("path", self.zones.path(*dataset))

    def _writers(self) -> dict[str, DataStreamWriter]:
        raw_df = self._arriving(RAW_LINES)
        fractional_ids_df = cleaning.filter_fractional_customer_ids(raw_df)
        return {
            "valid_lines": self._append(cleaning.clean(raw_df), self._VALID),
            "fractional_customers": self._append(fractional_ids_df, self._QUARANTINED),
        }

    def _stored(self, dataset: tuple[str, str], columns: Columns) -> DataFrame:
        existing_paths = filter(
            FileSystemClient(self.spark).exists, [self.zones.path(*dataset)]
        )
        return self.spark.read.schema(to_ddl(columns)).parquet(*existing_paths)

    def read(self) -> DataFrame:
        return self._stored(self._VALID, PROCESSED_LINES)

    def quarantined(self) -> DataFrame:
        return self._stored(self._QUARANTINED, RAW_LINES)


class DailyQualityStream(FolderStream):
    """Maintains invalid line counts and valid revenue for each sales day.

    The state is one row per calendar day. Each batch writes it in full, so replays are idempotent.
    """

    def _table(self) -> VersionedTable:
        path = self.zones.path("reports", "daily_quality")
        return VersionedTable(self.spark, path, _DAILY_QUALITY)

    def _store(self, metrics_df: DataFrame, batch_id: int) -> None:
        self._table().replace(metrics_df, batch_id=batch_id)

    def _writers(self) -> dict[str, DataStreamWriter]:
        metrics_df = cleaning.daily_quality(self._arriving(RAW_LINES))
        return {
            "daily_quality": metrics_df.writeStream.outputMode("complete").foreachBatch(
                self._store
            )
        }

    def read(self) -> DataFrame:
        return self._table().read()
