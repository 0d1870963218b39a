"""Retention metrics over time that do not depend on a fixed churn horizon."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, desc, expr, lit, product

from lapsewatch.operators.activity import (
    aggregate_purchase_dates,
    compute_purchase_gaps,
)
from lapsewatch.operators.snapshot import compute_coverage


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute active customers, retention and revenue by first-purchase month and `months_later`.

    The earliest cohort also includes customers acquired before the history begins. Lines are
    pre-aggregated, which limits even the largest customer to one row per month.
    """
    month = expr("trunc(invoice_date, 'month') AS month")
    by_customer_month = lines.filter("invoice_date IS NOT NULL").groupBy(
        "customer_id", month
    )
    monthly_spend = by_customer_month.agg(
        expr("sum(line_amount) AS amount")
    ).withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    months_later = expr("int(months_between(month, cohort_month)) AS months_later")
    cohort_stats = monthly_spend.groupBy("cohort_month", months_later).agg(
        expr("count(*) AS n_active"), expr("sum(amount) AS revenue")
    )
    cohort_size = F.max("n_active").over(Window.partitionBy("cohort_month"))
    return cohort_stats.withColumns(
        {"cohort_size": cohort_size, "retention": col("n_active") / cohort_size}
    )


def repurchase_curve(lines: DataFrame) -> DataFrame:
    """Estimate the share of purchases followed by another within each number of `silent_days`.

    Uses the Kaplan-Meier estimator. Purchase gaps still open at the end of the history are
    right-censored; dropping them would overstate the repurchase rate.
    """
    gap_end = coalesce("returned_on", lit(compute_coverage(lines).last_day))
    duration = datediff(gap_end, "last_purchase_date").alias("silent_days")
    by_duration = compute_purchase_gaps(aggregate_purchase_dates(lines)).groupBy(
        duration
    )
    counts = by_duration.agg(
        expr("count(*) AS n"), expr("count(returned_on) AS n_returned")
    )
    # Unpartitioned windows are safe here: one row per duration, at most one per day of history.
    asc_window = Window.orderBy("silent_days")
    desc_window = Window.orderBy(desc("silent_days"))
    at_risk = counts.filter("silent_days > 0").withColumn(
        "n_watched", F.sum("n").over(desc_window)
    )
    survival = product(expr("1 - n_returned / n_watched")).over(asc_window)
    return at_risk.select(
        "silent_days", "n_watched", "n_returned", (1 - survival).alias("returned_share")
    )
