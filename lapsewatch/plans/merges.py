"""Jobs that merge into stored tables. An interrupted job leaves the previous version readable."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, to_date

from lapsewatch.operators.activity import INVOICE_DAY_KEY
from lapsewatch.plans.processing import list_batch_dates
from lapsewatch.plans.result import JobResult, finished
from lapsewatch.schemas import PROCESSED_LINES, SNAPSHOT, conform_to_schema
from lapsewatch.sources.versioned import VersionedTable
from lapsewatch.sources.zones import Zones, is_delivered_on

CUSTOMER_DAYS_SCHEMA = {
    "customer_id": "bigint",
    "order_date": "date",
    "n_lines": "bigint",
    "n_invoices": "bigint",
    "amount": "double",
    "last_dt": "date",
}
_INVOICE_LEDGER_SCHEMA = {
    "customer_id": "bigint",
    "order_date": "date",
    "invoice_no": "string",
    "dt": "date",
    "n_lines": "bigint",
    "amount": "double",
}
CUSTOMERS_SCHEMA = {**SNAPSHOT, "merge_action": "string"}


def customer_days(spark: SparkSession, root: str) -> VersionedTable:
    """Return the table of daily activity per customer, partitioned by order month."""
    path = Zones(spark, root).path("features", "customer_days")
    return VersionedTable(spark, path, CUSTOMER_DAYS_SCHEMA)


def customers(spark: SparkSession, root: str) -> VersionedTable:
    """Return the table holding the latest features and label for every customer seen so far."""
    return VersionedTable(
        spark, Zones(spark, root).path("features", "customers"), CUSTOMERS_SCHEMA
    )


def _order_month() -> Column:
    return expr("string(trunc(order_date, 'month'))")


def _compute_daily_deltas(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Compute deltas from new ledger rows without recounting an invoice on the same order date."""
    entries_df = incoming_df.unionByName(
        existing_df.select(*INVOICE_DAY_KEY), allowMissingColumns=True
    )
    invoices_df = entries_df.groupBy(*INVOICE_DAY_KEY).agg(
        expr("sum(n_lines) AS n_lines"),
        expr("sum(amount) AS amount"),
        expr("max(dt) AS last_dt"),
        expr("bool_or(dt IS NULL) AS is_known"),
    )
    is_new = expr("bigint(invoice_no IS NOT NULL AND NOT is_known)")
    return (
        invoices_df.filter("n_lines > 0")
        .withColumn("n_invoices", is_new)
        .select(*CUSTOMER_DAYS_SCHEMA)
    )


def _build_ledger_entries(lines_df: DataFrame) -> DataFrame:
    dated_df = lines_df.withColumn("order_date", to_date("invoice_date")).dropna(
        subset="order_date"
    )
    return dated_df.groupBy(*INVOICE_DAY_KEY, "dt").agg(
        expr("count(*) AS n_lines"), expr("sum(line_amount) AS amount")
    )


def _aggregate_customer_days(df: DataFrame) -> DataFrame:
    sums = (
        expr(f"sum({name}) AS {name}") for name in ("n_lines", "n_invoices", "amount")
    )
    return df.groupBy("customer_id", "order_date").agg(
        *sums, expr("max(last_dt) AS last_dt")
    )


def merge_batches(
    lines_df: DataFrame, root: str, dates: Sequence[date] | None = None
) -> JobResult:
    """Idempotently merge the batches for `dates` (all by default) into the daily activity table.

    A per-batch invoice ledger tracks the invoices already counted for each order date. This
    deduplicates invoices split across batches without a per-day set, which a high-volume customer
    would overflow. Only the month partitions affected by the new lines are read and rewritten.
    """
    spark = lines_df.sparkSession
    lines_df = conform_to_schema(lines_df, PROCESSED_LINES, "processed lines")
    table = customer_days(spark, root)
    merged_dates = table.notes.get("deliveries", [])
    requested_dates = (
        list_batch_dates(lines_df) if dates is None else sorted(set(dates))
    )
    pending_dates = [day for day in requested_dates if str(day) not in merged_dates]
    if not pending_dates:
        return finished(
            "merge days", table.read(), {"merged_now": [], "months_rewritten": []}
        )

    ledger_path = Zones(spark, root).path("features", "customer_day_invoices")
    ledger = VersionedTable(spark, ledger_path, _INVOICE_LEDGER_SCHEMA)
    ledger.replace_parts(
        _build_ledger_entries(lines_df.filter(is_delivered_on(pending_dates))),
        col("dt"),
    )
    # Don't mark empty batches as merged, since their data may arrive late.
    new_dates = [str(day) for day in pending_dates if str(day) in ledger.parts]

    incoming_df = ledger.read(new_dates)
    months = sorted(
        row[0] for row in incoming_df.select(_order_month()).distinct().collect()
    )
    start_date = to_date(lit(min(months, default=None)))
    existing_df = ledger.read(merged_dates).filter(
        (col("order_date") >= start_date) & _order_month().isin(months)
    )
    updated_df = _aggregate_customer_days(
        table.read(months).union(_compute_daily_deltas(incoming_df, existing_df))
    )
    table.replace_parts(
        updated_df, _order_month(), deliveries=sorted(merged_dates + new_dates)
    )
    return finished(
        "merge days",
        table.read(),
        {"merged_now": new_dates, "months_rewritten": months},
    )


def upsert(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Merge two snapshots, keeping the latest row per customer. The incoming row wins ties."""
    row_struct = f"struct({', '.join(SNAPSHOT)})"
    joined_df = existing_df.selectExpr("customer_id", f"{row_struct} AS stored").join(
        incoming_df.selectExpr("customer_id", f"{row_struct} AS fresh"),
        "customer_id",
        "full",
    )
    merged_df = joined_df.selectExpr(
        """CASE WHEN stored IS NULL THEN 'inserted'
                WHEN fresh.reference_date >= stored.reference_date THEN 'updated'
                ELSE 'kept' END AS merge_action""",
        "if(merge_action = 'kept', stored, fresh) AS latest",
    )
    return merged_df.select("latest.*", "merge_action")


def upsert_snapshot(incoming_df: DataFrame, root: str) -> JobResult:
    """Upsert a snapshot into the customer table, creating the table on the first run."""
    incoming_df = conform_to_schema(incoming_df, SNAPSHOT, "snapshot")
    table = customers(incoming_df.sparkSession, root)
    if table.version:
        table.replace(upsert(table.read(), incoming_df))
    else:
        table.replace(incoming_df.withColumn("merge_action", lit("inserted")))
    merged_df = table.read()
    action_counts = dict.fromkeys(("inserted", "updated", "kept"), 0)
    action_counts.update(merged_df.groupBy("merge_action").count().collect())
    return finished("upsert", merged_df, {**action_counts, "version": table.version})
