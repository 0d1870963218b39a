"""Queries that publish and merge tables. Each returns its result read back from storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lapsewatch.operators.activity import summarize_batches
from lapsewatch.operators.snapshot import build_snapshot
from lapsewatch.plans import merges
from lapsewatch.plans.processing import list_batch_dates
from lapsewatch.queries import inputs
from lapsewatch.queries import shared_sql as sql
from lapsewatch.scratch import create_scratch_dir
from lapsewatch.sources.tables import write_table
from lapsewatch.sources.zones import Zones


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the processed lines and validate their schema."""
    return inputs.processed_lines(spark, data_dir)


PARQUET_SCAN_SQL = "SELECT * FROM processed_lines"


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the stored snapshot to a scratch directory and read it back."""
    snapshot = inputs.customer_features(spark, data_dir)
    return write_table(snapshot, f"{create_scratch_dir(spark, 'copy')}/snapshot")


PARQUET_SINK_SQL = "SELECT * FROM customer_features"


def dated_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all lines partitioned by ingest date and read back the latest partition."""
    dataset = Zones(spark, create_scratch_dir(spark, "dated")).transactions
    published_df = dataset.publish(inputs.processed_lines(spark, data_dir))
    return dataset.read(dataset.dates()[-1:], published_df.schema)


DATED_PARTITIONS_SQL = """
SELECT * FROM processed_lines WHERE dt = (SELECT max(dt) FROM processed_lines)"""


def dated_partition_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish lines by ingest date, overwrite the latest partition and summarize each batch."""
    lines = inputs.processed_lines(spark, data_dir)
    dataset = Zones(spark, create_scratch_dir(spark, "republish")).transactions
    dataset.publish(lines)
    return summarize_batches(
        dataset.publish(lines.filter(col("dt").isin(dataset.dates()[-1:])))
    )


DATED_PARTITION_REPUBLISH_SQL = """
SELECT dt, count(*) AS n_lines, count(DISTINCT customer_id) AS n_customers,
    count(DISTINCT invoice_no) AS n_invoices, sum(line_amount) AS amount,
    min(invoice_date) AS first_sale, max(invoice_date) AS last_sale
FROM processed_lines GROUP BY dt"""


def customer_day_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily customer activity from historical batches, then merge in the latest batch."""
    lines = inputs.processed_lines(spark, data_dir)
    root = create_scratch_dir(spark, "days")
    batch_dates = list_batch_dates(lines)
    merges.merge_batches(lines, root, batch_dates[:-1])
    return merges.merge_batches(lines, root, batch_dates[-1:]).table


CUSTOMER_DAY_MERGE_SQL = f"""
WITH {sql.dated()}
SELECT customer_id, order_date, count(*) AS n_lines, count(DISTINCT invoice_no) AS n_invoices,
    sum(line_amount) AS amount, max(dt) AS last_dt
FROM dated GROUP BY customer_id, order_date"""


def snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a new snapshot into a copy of the stored one and return the customer table."""
    root = create_scratch_dir(spark, "upsert")
    merges.upsert_snapshot(inputs.customer_features(spark, data_dir), root)
    new_snapshot = build_snapshot(inputs.processed_lines(spark, data_dir))
    return merges.upsert_snapshot(new_snapshot, root).table


SNAPSHOT_UPSERT_SQL = f"""
WITH {sql.dated()}, {sql.snapshot()},
candidates AS (
    SELECT *, true AS fresh FROM snapshot UNION ALL SELECT *, false FROM customer_features)
SELECT * EXCLUDE (fresh),
    CASE WHEN NOT fresh THEN 'kept'
         WHEN count(*) OVER (PARTITION BY customer_id) = 2 THEN 'updated'
         ELSE 'inserted' END AS merge_action
FROM candidates
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY reference_date DESC, fresh DESC) = 1"""
