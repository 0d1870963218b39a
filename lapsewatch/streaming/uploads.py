"""Streaming ingestion of uploaded workbooks."""

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lapsewatch.operators import cleaning
from lapsewatch.schemas import UPLOADED_LINES, to_ddl
from lapsewatch.scratch import ScratchScope, materialize
from lapsewatch.sources import workbooks
from lapsewatch.sources.files import FileSystemClient
from lapsewatch.sources.zones import rebalance_by_ingest_date
from lapsewatch.streaming.base import FolderStream
from lapsewatch.streaming.batch_log import BatchLog

_FILES = {"file_path": "string", "dt": "date"}
_FILE_LOG = {**_FILES, "status": "string", "reason": "string", "n_rows": "bigint"}
_STORED_LINES = {**UPLOADED_LINES, "batch": "bigint"}
_CHECKPOINT = "workbook_batches"


class WorkbookStream(FolderStream):
    """Writes cleaned lines from new workbooks to the processed zone and logs each file once.

    Spark's file source skips hidden files, so the executors list the directory and append new
    paths to a Parquet manifest. The stream reads one manifest file per batch, and its checkpoint
    handles batch IDs and replay. Each batch overwrites its own `dt=.../batch=...` partitions and
    then commits to the log. Reads stop at the last committed batch, so a partially written batch
    stays invisible until it is retried. File names are never collected to the driver.
    """

    @property
    def _lines_path(self) -> str:
        return self.zones.path("processed", "uploaded_transactions")

    @property
    def _folder(self) -> workbooks.UploadFolder:
        return workbooks.UploadFolder(self.spark, self.landing)

    @property
    def _manifest(self) -> str:
        """The manifest path, inside the checkpoint because neither is usable without the other."""
        return f"{self.zones.path('checkpoints', _CHECKPOINT)}/manifest"

    def _log(self) -> BatchLog:
        return BatchLog(self.spark, self.zones.path("reports", "upload_log"), _FILE_LOG)

    def _open_manifest(self) -> int:
        """Initialize the manifest if needed and return the number of batches that predate it."""
        fs = FileSystemClient(self.spark)
        metadata_path = f"{self._manifest}/_start.json"
        if not fs.exists(metadata_path):
            fs.write_record(
                metadata_path, {"earlier_batches": self._log().last_batch + 1}
            )
        return fs.read_record(metadata_path)["earlier_batches"]

    def _add_to_manifest(self, listing_df: DataFrame) -> None:
        self._open_manifest()
        manifest_df = self.spark.read.schema(to_ddl(_FILES)).parquet(self._manifest)
        known_files_df = manifest_df.union(self._log().read().select(*_FILES))
        with ScratchScope(self.spark):
            new_files_df = materialize(
                listing_df.join(known_files_df, "file_path", "left_anti")
            )
            if n_batches := math.ceil(new_files_df.count() / self.files_per_batch):
                writer = new_files_df.repartition(n_batches).write.mode("append")
                writer.option("maxRecordsPerFile", self.files_per_batch).parquet(
                    self._manifest
                )

    def _store(self, batch_offset: int, files_df: DataFrame, batch_id: int) -> None:
        log = self._log()
        log_batch_id = batch_offset + batch_id
        if log_batch_id <= log.last_batch:
            return
        with ScratchScope(self.spark):
            parsed_df = materialize(workbooks.parse(self._folder.decode(files_df)))
            valid_df = rebalance_by_ingest_date(
                cleaning.clean(workbooks.extract_invoice_lines(parsed_df))
            )
            lines_df = valid_df.withColumn("batch", lit(log_batch_id)).selectExpr(
                *_STORED_LINES
            )
            writer = lines_df.write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.partitionBy("dt", "batch").parquet(self._lines_path)
            log.append(workbooks.audit(parsed_df), log_batch_id)

    def _writers(self) -> dict[str, DataStreamWriter]:
        write_batch = partial(self._store, self._open_manifest())
        reader = self.spark.readStream.option("maxFilesPerTrigger", 1).schema(
            to_ddl(_FILES)
        )
        return {
            _CHECKPOINT: reader.parquet(self._manifest).writeStream.foreachBatch(
                write_batch
            )
        }

    def _keep_listing(self, interval: str) -> StreamingQuery:
        rate_reader = self.spark.readStream.format("rate-micro-batch").option(
            "rowsPerBatch", 1
        )
        listings_df = self._folder.listed_for_each(
            rate_reader.option("numPartitions", 1).load()
        )
        return (
            listings_df.writeStream.foreachBatch(
                lambda batch_df, _: self._add_to_manifest(batch_df)
            )
            .option(
                "checkpointLocation",
                self.zones.path("checkpoints", "workbook_listings"),
            )
            .trigger(processingTime=interval)
            .start()
        )

    def start(self, interval: str | None = None) -> list[StreamingQuery]:
        if interval:
            return [*super().start(interval), self._keep_listing(interval)]
        self._add_to_manifest(self._folder.listing())
        return super().start()

    def _logged_lines(self, log: BatchLog) -> DataFrame:
        paths = [self._lines_path] if log.last_batch >= 0 else []
        lines_df = self.spark.read.schema(to_ddl(_STORED_LINES)).parquet(*paths)
        return lines_df.filter(col("batch") <= log.last_batch).drop("batch")

    def lines(self) -> DataFrame:
        """Return valid lines from committed batches, with source file, row and extra cells."""
        return self._logged_lines(self._log())

    def rejected_files(self) -> DataFrame:
        """Return files that are unreadable or lack required columns, with the rejection reason."""
        return self._log().read().filter("status != 'ok'").drop("n_rows")

    def read(self) -> DataFrame:
        """Return each file's acceptance status, input and output row counts, and total amount."""
        log = self._log()
        lines_by_file = self._logged_lines(log).groupBy("file_path")
        totals_df = lines_by_file.agg(
            expr("count(*) AS rows_out"), expr("sum(line_amount) AS amount")
        )
        files_df = log.read().selectExpr(
            "file_path",
            "dt",
            "status = 'ok' AS accepted",
            "if(accepted, n_rows, 0) AS rows_in",
        )
        return files_df.join(totals_df, "file_path", "left").fillna(0)
