"""Purchase history aggregations: batch summaries, invoice days and gaps between purchases."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from lapsewatch.operators.snapshot import SnapshotWindows

INVOICE_DAY_KEY = ("customer_id", "order_date", "invoice_no")


def summarize_batches(lines: DataFrame) -> DataFrame:
    """Return the counts, revenue and time range for each batch of processed invoice lines."""
    return lines.groupBy("dt").agg(
        expr("count(*) AS n_lines"),
        expr("count(DISTINCT customer_id) AS n_customers"),
        expr("count(DISTINCT invoice_no) AS n_invoices"),
        expr("sum(line_amount) AS amount"),
        expr("min(invoice_date) AS first_sale"),
        expr("max(invoice_date) AS last_sale"),
    )


def aggregate_invoice_days(purchases: DataFrame) -> DataFrame:
    """Sum purchases by customer, day and invoice, the grain required for snapshot features.

    The result can be unioned with new purchases and re-aggregated.
    """
    sum_exprs = (expr(f"sum({name}) AS {name}") for name in ("units", "billionths"))
    return purchases.groupBy(*INVOICE_DAY_KEY).agg(*sum_exprs)


def aggregate_purchase_dates(lines: DataFrame) -> DataFrame:
    """Collect each customer's distinct purchase dates into `days`, ascending. Supports streaming.

    Sets are built map-side and hold at most one entry per date, so even a heavily skewed customer
    costs no more than one who buys once a day.
    """
    days = expr("sort_array(collect_set(date(invoice_date))) AS days")
    return lines.filter("invoice_date IS NOT NULL").groupBy("customer_id").agg(days)


def compute_purchase_gaps(purchase_dates: DataFrame) -> DataFrame:
    """Pair each `last_purchase_date` with the next one, `returned_on` (null for the latest)."""
    date_pairs = "inline(arrays_zip(days, slice(days, 2, size(days))))"
    return purchase_dates.selectExpr(
        "customer_id", f"{date_pairs} AS (last_purchase_date, returned_on)"
    )


def lapses(
    purchase_dates: DataFrame, windows: SnapshotWindows = SnapshotWindows()
) -> DataFrame:
    """Return gaps with no repeat purchase within the horizon. `lapsed_on` may be in the future."""
    gaps = compute_purchase_gaps(purchase_dates).selectExpr(
        "customer_id",
        "last_purchase_date",
        f"date_add(last_purchase_date, {windows.horizon_days}) AS lapsed_on",
        "returned_on",
    )
    return gaps.filter("returned_on IS NULL OR returned_on > lapsed_on")


def purchase_gap_histogram(lines: DataFrame) -> DataFrame:
    """Return a histogram of the days between each customer's consecutive purchase dates."""
    closed_gaps = compute_purchase_gaps(aggregate_purchase_dates(lines)).filter(
        "returned_on IS NOT NULL"
    )
    gaps = closed_gaps.selectExpr(
        "customer_id", "datediff(returned_on, last_purchase_date) AS gap_days"
    )
    histogram = gaps.groupBy("gap_days").agg(
        expr("count(*) AS n_gaps"), expr("count(DISTINCT customer_id) AS n_customers")
    )
    # An unpartitioned window is safe: one row per gap length, so at most one per day of history.
    running_window = Window.orderBy("gap_days")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total = F.sum("n_gaps")
    return histogram.withColumn(
        "cum_share", total.over(running_window) / total.over(full_window)
    )
