"""Queries for individual snapshot steps and features, to trace how customer metrics are derived.

Selecting a single feature benefits from column pruning: Spark skips the unused aggregates.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, date_add, date_format, date_sub

from lapsewatch.operators import snapshot
from lapsewatch.queries import inputs
from lapsewatch.queries import shared_sql as sql
from lapsewatch.queries.snapshots import CUSTOMER_SNAPSHOT_SQL, customer_snapshot
from lapsewatch.schemas import LABEL

_WINDOWS = snapshot.SnapshotWindows()
_DAYS_SINCE_REFERENCE = f"(order_date - ({sql.LATEST_LABELLED_DATE}))"


def _load_lines_and_reference_date(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, date]:
    lines_df = inputs.processed_lines(spark, data_dir)
    return lines_df, snapshot.compute_coverage(lines_df).reference_date()


def _snapshot_columns_sql(*columns: str) -> str:
    return f"SELECT customer_id, {', '.join(columns)} FROM ({CUSTOMER_SNAPSHOT_SQL})"


def reference_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last order date and the latest reference date with a complete horizon window."""
    return inputs.processed_lines(spark, data_dir).selectExpr(
        "date(max(invoice_date)) AS last_day",
        f"date_sub(last_day, {_WINDOWS.horizon_days}) AS reference_date",
    )


REFERENCE_DATE_SQL = """
SELECT max(invoice_date)::DATE AS last_day, last_day - 60 AS reference_date FROM processed_lines"""


def truncate_to_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's invoice timestamp and calendar date, excluding null timestamps."""
    purchases_df = snapshot.to_purchases(inputs.processed_lines(spark, data_dir))
    formatted_date = date_format("order_date", "yyyy-MM-dd").alias("day_text")
    return purchases_df.select(
        "customer_id", "invoice_no", "invoice_date", "order_date", formatted_date
    )


TRUNCATE_TO_DAY_SQL = f"""
WITH {sql.dated()}
SELECT customer_id, invoice_no, invoice_date, order_date, order_date::VARCHAR AS day_text
FROM dated"""


def shift_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookback start and horizon end, using each order date as the reference date."""
    purchases_df = snapshot.to_purchases(inputs.processed_lines(spark, data_dir))
    return purchases_df.groupBy("order_date").agg(
        date_sub("order_date", _WINDOWS.lookback_days).alias("lookback_start"),
        date_add("order_date", _WINDOWS.horizon_days).alias("horizon_end"),
        count("*").alias("n_lines"),
    )


SHIFT_DAYS_SQL = f"""
WITH {sql.dated()}
SELECT order_date, order_date - 180 AS lookback_start, order_date + 60 AS horizon_end,
    count(*) AS n_lines
FROM dated GROUP BY order_date"""


def lookback_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines in the lookback window, used to compute the features."""
    return snapshot.filter_lookback(*_load_lines_and_reference_date(spark, data_dir))


LOOKBACK_WINDOW_SQL = f"""
WITH {sql.dated()}
SELECT * EXCLUDE (order_date) FROM dated WHERE {_DAYS_SINCE_REFERENCE} BETWEEN -180 AND 0"""


def horizon_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines in the horizon window, used to compute the churn label."""
    return snapshot.filter_horizon(*_load_lines_and_reference_date(spark, data_dir))


HORIZON_WINDOW_SQL = f"""
WITH {sql.dated()} SELECT * EXCLUDE (order_date) FROM dated WHERE {_DAYS_SINCE_REFERENCE} BETWEEN 1 AND 60"""


def future_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines per customer in the horizon window, including new customers."""
    return snapshot.count_future_activity(
        *_load_lines_and_reference_date(spark, data_dir)
    )


FUTURE_ACTIVITY_SQL = f"""
SELECT customer_id, count(*) AS future_lines FROM ({HORIZON_WINDOW_SQL}) GROUP BY customer_id"""


def label_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each active customer's recency to their horizon line count (null if unmatched)."""
    lines_df, ref_date = _load_lines_and_reference_date(spark, data_dir)
    features_df = snapshot.build_features_as_of(
        snapshot.to_purchases(lines_df), ref_date
    )
    return snapshot.with_future_activity(
        features_df["customer_id", "recency_days"], lines_df, ref_date
    )


LABEL_LEFT_JOIN_SQL = f"""
SELECT * FROM ({_snapshot_columns_sql("recency_days")})
LEFT JOIN ({FUTURE_ACTIVITY_SQL}) USING (customer_id)"""


def fill_missing_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active customer's horizon line count, filling nulls with 0 for churners."""
    return (
        label_left_join(spark, data_dir)
        .drop("recency_days")
        .fillna({"future_lines": 0})
    )


FILL_MISSING_COUNT_SQL = f"""
SELECT customer_id, coalesce(future_lines, 0) AS future_lines FROM ({LABEL_LEFT_JOIN_SQL})"""


def churn_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each active customer 1 if they have no lines in the horizon window, otherwise 0."""
    return customer_snapshot(spark, data_dir).select("customer_id", LABEL)


CHURN_LABEL_SQL = f"""
SELECT customer_id, (future_lines = 0)::INT AS churn_60d FROM ({FILL_MISSING_COUNT_SQL})"""


def last_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest purchase date in the lookback window."""
    return customer_snapshot(spark, data_dir).select(
        "customer_id", "last_purchase_date"
    )


LAST_PURCHASE_SQL = _snapshot_columns_sql("last_purchase_date")


def recency_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of days from each customer's latest purchase to the reference date."""
    return customer_snapshot(spark, data_dir).select("customer_id", "recency_days")


RECENCY_DAYS_SQL = _snapshot_columns_sql("recency_days")


def order_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each customer's distinct invoice numbers in the lookback window."""
    return customer_snapshot(spark, data_dir).select("customer_id", "frequency_180d")


ORDER_FREQUENCY_SQL = _snapshot_columns_sql("frequency_180d")


def monetary_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's total spend in the lookback window."""
    return customer_snapshot(spark, data_dir).select("customer_id", "monetary_180d")


MONETARY_TOTAL_SQL = _snapshot_columns_sql("monetary_180d")


def active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each customer's distinct purchase dates in the lookback window."""
    return customer_snapshot(spark, data_dir).select("customer_id", "days_active_180d")


ACTIVE_DAYS_SQL = _snapshot_columns_sql("days_active_180d")


def average_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's spend per invoice, or null if all their invoice numbers are null."""
    return customer_snapshot(spark, data_dir).select("customer_id", "aov_180d")


AVERAGE_ORDER_VALUE_SQL = _snapshot_columns_sql("aov_180d")


def snapshot_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reference date and window lengths for each snapshot row."""
    metadata_cols = ("reference_date", "lookback_days", "horizon_days")
    return customer_snapshot(spark, data_dir).select("customer_id", *metadata_cols)


SNAPSHOT_METADATA_SQL = _snapshot_columns_sql(
    "reference_date", "lookback_days", "horizon_days"
)
