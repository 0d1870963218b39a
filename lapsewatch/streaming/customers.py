"""Streaming jobs that track customer activity from incoming purchase lines.

They use event time rather than processing time: the current date is the latest sale date seen.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, lit
from pyspark.sql.streaming import DataStreamWriter

from lapsewatch.operators.activity import (
    aggregate_invoice_days,
    lapses,
    aggregate_purchase_dates,
)
from lapsewatch.operators.snapshot import (
    SnapshotWindows,
    to_purchases,
    build_features_as_of,
)
from lapsewatch.schemas import PROCESSED_LINES
from lapsewatch.streaming.base import FolderStream
from lapsewatch.streaming.batch_log import BatchLog

_RECENT_PURCHASES = {
    "customer_id": "bigint",
    "order_date": "date",
    "invoice_no": "string",
    "units": "double",
    "billionths": "double",
}
_LAPSES = {
    "customer_id": "bigint",
    "last_purchase_date": "date",
    "lapsed_on": "date",
    "returned_on": "date",
    "batch": "bigint",
}


def _get_max_date(df: DataFrame, date_column: str) -> date | None:
    return df.agg(F.max(date_column)).first()[0]


class _PurchaseStream(FolderStream):
    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        root: str,
        windows: SnapshotWindows = SnapshotWindows(),
        **options,
    ):
        super().__init__(spark, landing, root, **options)
        self.windows = windows


class CustomerFeatureStream(_PurchaseStream):
    """Maintains recency, frequency and spend features for every active customer.

    Each new day changes every customer's features, even without a purchase, so storing features
    would require a full rewrite per batch. Instead, the stream stores each batch aggregated by
    customer, day and invoice, and `read` aggregates over the lookback window.
    """

    def _log(self) -> BatchLog:
        path = self.zones.path(
            "features", f"recent_purchases_{self.windows.lookback_days}d"
        )
        return BatchLog(self.spark, path, _RECENT_PURCHASES, self._without_expired_days)

    def _without_expired_days(self, purchases_df: DataFrame) -> DataFrame:
        age_days = datediff(
            lit(_get_max_date(purchases_df, "order_date")), "order_date"
        )
        return aggregate_invoice_days(
            purchases_df.filter(age_days <= self.windows.lookback_days)
        )

    def _store(self, lines_df: DataFrame, batch_id: int) -> None:
        self._log().append(aggregate_invoice_days(to_purchases(lines_df)), batch_id)

    def _writers(self) -> dict[str, DataStreamWriter]:
        required_columns = ("customer_id", "invoice_date", "invoice_no", "line_amount")
        writer = self._arriving(PROCESSED_LINES).select(*required_columns).writeStream
        return {
            f"features_{self.windows.lookback_days}d": writer.foreachBatch(self._store)
        }

    def read(self) -> DataFrame:
        purchases_df = self._log().read()
        return build_features_as_of(
            purchases_df, _get_max_date(purchases_df, "order_date"), self.windows
        )


def _get_latest_revisions(lapses_df: DataFrame) -> DataFrame:
    """Return each customer's rows from the latest batch that updated that customer."""
    last_batch = expr("max(batch) OVER (PARTITION BY customer_id)")
    return lapses_df.withColumn("last", last_batch).filter("batch = last").drop("last")


class LapseAlertStream(_PurchaseStream):
    """Flags customers with no purchases for a full horizon, and records when they return.

    Spark's state store holds each customer's purchase dates and emits the customers updated in a
    batch. Their new rows supersede the old ones, retracting alerts invalidated by late data. Each
    customer's current inactivity period is stored with the date it will become a lapse, so alerts
    fire as event time advances, without further updates for that customer.
    """

    def _log(self) -> BatchLog:
        path = self.zones.path("alerts", f"lapses_{self.windows.horizon_days}d")
        return BatchLog(self.spark, path, _LAPSES, _get_latest_revisions)

    def _store(self, purchase_dates_df: DataFrame, batch_id: int) -> None:
        updates_df = lapses(purchase_dates_df, self.windows).withColumn(
            "batch", expr(f"{batch_id}L")
        )
        self._log().append(updates_df, batch_id)

    def _writers(self) -> dict[str, DataStreamWriter]:
        purchase_dates_df = aggregate_purchase_dates(self._arriving(PROCESSED_LINES))
        writer = purchase_dates_df.writeStream.outputMode("update").foreachBatch(
            self._store
        )
        return {f"lapses_{self.windows.horizon_days}d": writer}

    def read(self) -> DataFrame:
        lapses_df = self._log().read()
        as_of_date = lit(_get_max_date(lapses_df, "last_purchase_date"))
        return (
            _get_latest_revisions(lapses_df)
            .filter(col("lapsed_on") <= as_of_date)
            .drop("batch")
        )
