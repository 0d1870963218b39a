"""Queries that build customer snapshots from invoice lines and validate the churn label."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.operators import activity, label_checks
from lapsewatch.operators.snapshot import SnapshotWindows, build_snapshot
from lapsewatch.plans import snapshots
from lapsewatch.queries import inputs
from lapsewatch.queries import shared_sql as sql
from lapsewatch.scratch import create_scratch_dir


def customer_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the latest snapshot with a complete label horizon, without publishing it."""
    return build_snapshot(inputs.processed_lines(spark, data_dir))


CUSTOMER_SNAPSHOT_SQL = f"WITH {sql.dated()}, {sql.snapshot()} SELECT * FROM snapshot"


def snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest snapshot with a complete label horizon and read it back."""
    root = create_scratch_dir(spark, "snapshot")
    source = inputs.location(data_dir, "processed_lines")
    return snapshots.publish_snapshot(spark, root, source=source).table


SNAPSHOT_JOB_SQL = CUSTOMER_SNAPSHOT_SQL


def snapshot_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill labelled snapshots at 30-day intervals and read them back."""
    root = create_scratch_dir(spark, "history")
    source = inputs.location(data_dir, "processed_lines")
    return snapshots.publish_snapshot_history(spark, root, source=source).table


SNAPSHOT_BACKFILL_SQL = f"""
WITH {sql.dated()}, {sql.snapshot(sql.BACKFILL_DATES)} SELECT * FROM snapshot"""


def churn_window_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare customer counts, features and churn rates across lookback and horizon lengths."""
    candidates = [
        SnapshotWindows(*lengths) for lengths in product((90, 180, 270), (30, 60, 90))
    ]
    return label_checks.compute_window_sensitivity(
        inputs.processed_lines(spark, data_dir), candidates
    )


CHURN_WINDOW_SENSITIVITY_SQL = f"""
WITH {sql.dated()},
windows AS (
    SELECT *, (SELECT max(order_date) FROM dated) - horizon_days AS reference_date
    FROM (SELECT *, unnest([30, 60, 90]) AS horizon_days
          FROM (SELECT unnest([90, 180, 270]) AS lookback_days))),
customers AS (
    SELECT lookback_days, horizon_days, (max(order_date) <= reference_date)::INT AS churned,
        count(DISTINCT invoice_no) FILTER (order_date <= reference_date) AS frequency,
        sum(line_amount) FILTER (order_date <= reference_date) AS spend
    FROM windows JOIN dated
        ON order_date BETWEEN reference_date - lookback_days AND reference_date + horizon_days
    GROUP BY lookback_days, horizon_days, reference_date, customer_id HAVING spend IS NOT NULL)
SELECT lookback_days, horizon_days, reference_date, count(churned) AS n_customers,
    count(*) FILTER (churned = 1) AS n_churned, avg(churned) AS churn_rate,
    avg(frequency) AS mean_frequency, avg(spend) AS mean_spend
FROM windows LEFT JOIN customers USING (lookback_days, horizon_days)
WHERE reference_date IS NOT NULL GROUP BY 1, 2, 3"""


def purchase_gap_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of days between purchases to validate the 60-day churn threshold."""
    return activity.purchase_gap_histogram(inputs.processed_lines(spark, data_dir))


PURCHASE_GAP_PROFILE_SQL = f"""
WITH {sql.dated()},
gaps AS (
    SELECT customer_id,
        (order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date))::INT
            AS gap_days
    FROM (SELECT DISTINCT customer_id, order_date FROM dated))
SELECT gap_days, count(*) AS n_gaps, count(DISTINCT customer_id) AS n_customers,
    sum(count(*)) OVER (ORDER BY gap_days) / sum(count(*)) OVER () AS cum_share
FROM gaps WHERE gap_days IS NOT NULL GROUP BY gap_days"""


def churner_return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reactivation rate and time to return for the stored snapshot, by label and recency."""
    snapshot = inputs.customer_features(spark, data_dir)
    return label_checks.compute_reactivation_rates(
        snapshot, inputs.processed_lines(spark, data_dir)
    )


CHURNER_RETURN_RATE_SQL = f"""
WITH {sql.dated()},
customers AS (
    SELECT churn_60d, {sql.RECENCY_BIN} AS recency_bin, sum(line_amount) AS spend,
        min(order_date - (reference_date + horizon_days)) AS wait
    FROM customer_features c LEFT JOIN dated d
        ON c.customer_id = d.customer_id AND order_date > reference_date + horizon_days
    GROUP BY c.customer_id, churn_60d, recency_days)
SELECT churn_60d, recency_bin, count(*) AS n_customers, count(wait) AS n_returned,
    n_returned / n_customers AS return_rate, avg(wait) AS mean_days_to_return,
    coalesce(sum(spend), 0) AS later_spend
FROM customers GROUP BY churn_60d, recency_bin"""


def late_line_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose previous snapshot features or label change with late-arriving data."""
    return label_checks.find_restated_customers(inputs.processed_lines(spark, data_dir))


_PREVIOUS_REFERENCE_DATE = "SELECT max(order_date) - 60 AS reference_date FROM earlier"
LATE_LINE_RESTATEMENT_SQL = f"""
WITH {sql.dated()},
earlier AS (SELECT * FROM dated WHERE dt < (SELECT max(dt) FROM processed_lines)),
{sql.snapshot(_PREVIOUS_REFERENCE_DATE, "earlier", "o")}, {sql.snapshot(_PREVIOUS_REFERENCE_DATE, "dated", "n")}
SELECT customer_id, o.recency_days AS old_recency, n.recency_days AS new_recency,
    o.frequency_180d AS old_frequency, n.frequency_180d AS new_frequency,
    o.monetary_180d AS old_monetary, n.monetary_180d AS new_monetary,
    o.churn_60d AS old_churn, n.churn_60d AS new_churn
FROM n LEFT JOIN o USING (customer_id)
WHERE old_churn IS DISTINCT FROM new_churn OR old_recency != new_recency
    OR old_frequency != new_frequency OR old_monetary != new_monetary"""
