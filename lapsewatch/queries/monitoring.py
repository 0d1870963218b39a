"""Checks on scoring and pricing assumptions: feature drift, spend accuracy and churn horizon."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.operators import drift, retention, spend_checks
from lapsewatch.operators.snapshot import build_snapshot
from lapsewatch.plans.reports import FEATURE_COLUMNS
from lapsewatch.queries import inputs
from lapsewatch.queries import shared_sql as sql


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model feature's drift between the stored snapshot and a newly built one."""
    current_df = build_snapshot(inputs.processed_lines(spark, data_dir))
    return drift.compute_feature_drift(
        inputs.customer_features(spark, data_dir), current_df, FEATURE_COLUMNS
    )


def _binned_sql(feature: str) -> str:
    edges_sql = f"SELECT list(edge) FROM {sql.quantile_edges(10, feature)} WHERE i BETWEEN 1 AND 9"
    return f"""
    SELECT '{feature}' AS feature, fresh, {feature}::DOUBLE AS x,
        CASE WHEN x IS NOT NULL THEN len(list_filter(edges, lambda edge: edge < x)) END AS bin
    FROM (SELECT *, ({edges_sql}) AS edges FROM sides)"""


FEATURE_DRIFT_SQL = f"""
WITH {sql.dated()}, {sql.snapshot()},
sides AS (SELECT *, false AS fresh FROM customer_features UNION ALL SELECT *, true FROM snapshot),
binned AS ({sql.union_all(map(_binned_sql, FEATURE_COLUMNS))}),
shares AS (
    SELECT feature, b / sum(b) OVER (PARTITION BY feature) AS p,
        c / sum(c) OVER (PARTITION BY feature) AS q
    FROM (SELECT feature, count(*) FILTER (NOT fresh) + 0.5 AS b, count(*) FILTER (fresh) + 0.5 AS c
          FROM binned GROUP BY feature, bin))
SELECT feature, count(*) FILTER (NOT fresh) AS n_baseline, count(*) FILTER (fresh) AS n_current,
    avg(x) FILTER (NOT fresh) AS mean_baseline, avg(x) FILTER (fresh) AS mean_current,
    CASE WHEN n_baseline > 0 AND n_current > 0 THEN any_value(gap) END AS psi,
    CASE WHEN psi >= 0.25 THEN 'major' WHEN psi >= 0.1 THEN 'moderate' WHEN psi < 0.1 THEN 'none'
        END AS shift
FROM binned
JOIN (SELECT feature, sum((q - p) * ln(q / p)) AS gap FROM shares GROUP BY feature) USING (feature)
GROUP BY feature"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention rate and revenue for each first-purchase cohort."""
    return retention.cohort_retention(inputs.processed_lines(spark, data_dir))


COHORT_RETENTION_SQL = f"""
WITH {sql.dated()},
cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (SELECT customer_id, date_trunc('month', min(order_date))::DATE AS cohort_month
          FROM dated GROUP BY customer_id))
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_later,
    count(DISTINCT customer_id) AS n_active, sum(line_amount) AS revenue, cohort_size,
    n_active / cohort_size AS retention
FROM dated JOIN cohorts USING (customer_id) GROUP BY cohort_month, months_later, cohort_size"""


def repurchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Kaplan-Meier repurchase probability by day, including right-censored intervals."""
    return retention.repurchase_curve(inputs.processed_lines(spark, data_dir))


REPURCHASE_CURVE_SQL = f"""
WITH {sql.dated()},
silences AS (
    SELECT lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS returned_on,
        (coalesce(returned_on, max(order_date) OVER ()) - order_date)::INT AS days
    FROM (SELECT DISTINCT customer_id, order_date FROM dated))
SELECT *, 1 - product(1 - n_returned / n_watched) OVER (ORDER BY silent_days) AS returned_share
FROM (
    SELECT silent_days, count(*) AS n_watched,
        count(returned_on) FILTER (days = silent_days) AS n_returned
    FROM (SELECT DISTINCT days AS silent_days FROM silences WHERE days > 0)
    JOIN silences ON days >= silent_days GROUP BY silent_days)"""


def repeated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sales in each batch that duplicate one from the same or an earlier batch."""
    return spend_checks.count_duplicate_sales(inputs.processed_lines(spark, data_dir))


REPEATED_SALES_SQL = f"""
SELECT dt, count(*) AS n_lines, count(*) FILTER (is_copy AND dt = first_dt) AS n_repeated,
    count(*) FILTER (is_copy AND dt > first_dt) AS n_resent,
    count(*) FILTER (unidentifiable) AS n_unidentifiable,
    coalesce(sum(quantity * unit_price) FILTER (is_copy), 0) AS surplus_amount,
    surplus_amount / sum(quantity * unit_price) AS surplus_share
FROM (
    SELECT *, invoice_no IS NULL AND invoice_date IS NULL AS unidentifiable,
        row_number() OVER sale > 1 AND NOT unidentifiable AS is_copy, min(dt) OVER sale AS first_dt
    FROM processed_lines
    WINDOW sale AS (PARTITION BY {", ".join(spend_checks.SALE_KEY)} ORDER BY dt))
GROUP BY dt"""


def net_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer spend net of cancellations and returns, which cleaning does not deduct."""
    return spend_checks.net_spend(inputs.raw_lines(spark, data_dir))


NET_SPEND_SQL = f"""
WITH {sql.CLEANING_CTES},
sales AS (SELECT customer_id, sum(line_amount) AS sold FROM valid GROUP BY customer_id),
refunds AS (
    SELECT customer_number AS customer_id, sum(abs(quantity * unit_price)) AS repaid FROM tested
    WHERE NOT (bad_price OR no_customer) AND (cancelled AND quantity > 0 OR quantity < 0)
    GROUP BY customer_number)
SELECT customer_id, coalesce(sold, 0) AS gross_spend, coalesce(repaid, 0) AS refunded,
    gross_spend - refunded AS net_spend, refunded / sold AS refund_share
FROM sales FULL JOIN refunds USING (customer_id)"""
