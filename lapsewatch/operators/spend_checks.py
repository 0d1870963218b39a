"""Checks on how much spend is overstated by duplicates and ignored refunds.

Cleaning deliberately keeps duplicate lines and drops refunds without netting them. Spend drives
both a customer's segment and retention value, so these checks quantify the impact of each choice.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from lapsewatch.operators import cleaning

# Composite key that identifies a sale, used to detect duplicate lines.
SALE_KEY = (
    "customer_id",
    "invoice_no",
    "invoice_date",
    "stock_code",
    "quantity",
    "unit_price",
)


def count_duplicate_sales(lines: DataFrame) -> DataFrame:
    """Count duplicates per batch of processed lines: sales already seen in an earlier batch
    (`resent`), and extra copies of sales first seen in this batch (`repeated`).

    A line with neither invoice number nor date could be any purchase of that product. It is
    counted as `unidentifiable` and never as a duplicate.

    Lines are shuffled once. A histogram with one bin per batch is exact and supports map-side
    aggregation, so the state per sale does not grow with the number of duplicates.
    """
    n_bins = max(lines.select("dt").distinct().count(), 2)
    batch_histogram = expr(
        f"histogram_numeric(double(unix_date(dt)), {n_bins}) AS arrivals"
    )
    sales = (
        lines.groupBy(*SALE_KEY)
        .agg(batch_histogram)
        .withColumn("amount", cleaning.line_amount())
    )
    sales_by_batch = sales.selectExpr(
        "*", "posexplode(arrivals) AS (place, arrival)"
    ).selectExpr(
        "date_from_unix_date(int(rint(arrival.x))) AS dt",
        "bigint(arrival.y) AS n",
        "if(invoice_no IS NULL AND invoice_date IS NULL, n, 0) AS unidentifiable",
        "if(unidentifiable > 0, 0, n - int(place = 0)) AS surplus",
        "rint(arrival.x) = rint(arrivals[0].x) AS is_new",
        "amount",
    )
    return sales_by_batch.groupBy("dt").agg(
        expr("sum(n) AS n_lines"),
        expr("sum(if(is_new, surplus, 0)) AS n_repeated"),
        expr("sum(if(is_new, 0, surplus)) AS n_resent"),
        expr("sum(unidentifiable) AS n_unidentifiable"),
        expr("sum(surplus * amount) AS surplus_amount"),
        expr("try_divide(sum(surplus * amount), sum(n * amount)) AS surplus_share"),
    )


def net_spend(raw: DataFrame) -> DataFrame:
    """Compute each customer's valid spend net of cancellations and returns.

    A customer with only refunds has a negative total and a null `refund_share`.
    """
    rules = cleaning.validation_rules(raw)
    priced_lines = raw.filter(rules["bad_price"]).select(
        cleaning.customer_number(raw).alias("customer_id"),
        (rules["cancelled"] & rules["bad_quantity"]).alias("is_sale"),
        F.abs(cleaning.line_amount()).alias("amount"),
    )
    by_customer = priced_lines.filter("amount > 0").groupBy("customer_id")
    totals = by_customer.agg(
        expr("sum(if(is_sale, amount, 0D)) AS gross_spend"),
        expr("sum(if(is_sale, 0D, amount)) AS refunded"),
    )
    return totals.filter("customer_id IS NOT NULL").selectExpr(
        "*",
        "gross_spend - refunded AS net_spend",
        "try_divide(refunded, gross_spend) AS refund_share",
    )
