"""Point-in-time customer snapshots: recency, frequency and spend, with a churn label.

Features come from the lookback window, `[reference - lookback, reference]`, and the label from
the horizon window, `(reference, reference + horizon]`. Both are read in one scan.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, datediff, expr, lit, to_date

from lapsewatch.bounded import local_table
from lapsewatch.errors import DataError
from lapsewatch.functions.money import amount_from_parts, amount_parts
from lapsewatch.operators.slots import slice_count
from lapsewatch.schemas import LABEL, SNAPSHOT, UNLABELLED
from lapsewatch.session import get_parallelism

_SAMPLED_LINES_PER_SLICE = 100
_GATHERED_LINES_PER_TASK = 200_000


@dataclass(frozen=True)
class SnapshotWindows:
    """Window lengths in days: the feature lookback and label horizon around a reference date."""

    lookback_days: int = 180
    horizon_days: int = 60

    def __post_init__(self):
        if self.lookback_days < 0 or self.horizon_days < 1:
            raise ValueError(
                f"need a lookback of at least 0 and a horizon of at least 1: {self}"
            )

    def first_day(self, reference: date) -> date:
        return reference - timedelta(self.lookback_days)

    def last_day(self, reference: date) -> date:
        return reference + timedelta(self.horizon_days)


class Coverage(NamedTuple):
    """Row count and date range of invoice lines. The range bounds are None if no line has a date."""

    n_lines: int
    first_day: date | None
    last_day: date | None
    latest_dt: date | None

    def reference_date(self, windows: SnapshotWindows = SnapshotWindows()) -> date:
        """Return the latest date whose horizon is fully covered by the data."""
        if self.last_day is None:
            raise DataError(
                "no line has an invoice date, so there is no reference date"
            )
        return self.last_day - timedelta(windows.horizon_days)

    def past_reference_dates(
        self, windows: SnapshotWindows = SnapshotWindows(), step_days: int = 30
    ) -> list[date]:
        """Return the latest reference date, then earlier ones whose lookback is fully covered."""
        latest = self.reference_date(windows)
        max_offset = max((windows.first_day(latest) - self.first_day).days, 0)
        return [
            latest - timedelta(offset) for offset in range(0, max_offset + 1, step_days)
        ]


def compute_coverage(lines: DataFrame) -> Coverage:
    """Collect the row count and date range, so later scans can use date literals to skip files."""
    latest_dt = "max(dt)" if "dt" in lines.columns else "NULL"
    date_bounds = ("date(min(invoice_date))", "date(max(invoice_date))")
    return Coverage(*lines.selectExpr("count(*)", *date_bounds, latest_dt).first())


def filter_date_range(lines: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return the lines invoiced between `start_date` and `end_date`, inclusive."""
    return lines.filter(
        f"date(invoice_date) BETWEEN DATE '{start_date}' AND DATE '{end_date}'"
    )


def filter_lookback(
    lines: DataFrame, reference: date, windows: SnapshotWindows = SnapshotWindows()
) -> DataFrame:
    return filter_date_range(lines, windows.first_day(reference), reference)


def filter_horizon(
    lines: DataFrame, reference: date, windows: SnapshotWindows = SnapshotWindows()
) -> DataFrame:
    return filter_date_range(
        lines, reference + timedelta(1), windows.last_day(reference)
    )


def to_purchases(lines: DataFrame) -> DataFrame:
    """Drop undated lines, add `order_date`, and split the amount into `units` and `billionths`."""
    units, billionths = amount_parts(col("line_amount"))
    return lines.filter("invoice_date IS NOT NULL").withColumns(
        {
            "order_date": to_date("invoice_date"),
            "units": units,
            "billionths": billionths,
        }
    )


def _count_distinct_days(lookback_days: int) -> Column:
    """Count distinct purchase days with a bitmap, because a second distinct aggregate would make
    Spark triple the rows."""
    bit_counts = (
        f"bit_count(bit_or(if(age BETWEEN {start} AND {start + 63},"
        f" shiftleft(1L, age - {start}), 0L)))"
        for start in range(0, lookback_days + 1, 64)
    )
    return expr(f"bigint({' + '.join(bit_counts)}) AS days_active_180d")


def _aggregate_snapshot(purchases: DataFrame, windows: SnapshotWindows) -> DataFrame:
    """Aggregate purchases into snapshot rows. Each must be in the windows of its `reference_date`.

    The distinct invoice count makes Spark shuffle on customer and invoice first, which spreads a
    skewed customer across all tasks. Both shuffles use map-side aggregation.
    """
    with_age = purchases.selectExpr("*", "datediff(reference_date, order_date) AS age")
    spend = amount_from_parts(
        expr("sum(if(age >= 0, units, 0D))"), expr("sum(if(age >= 0, billionths, 0D))")
    )
    customers = with_age.groupBy("reference_date", "customer_id").agg(
        expr("min(if(age >= 0, age, NULL)) AS recency"),
        expr("count(DISTINCT if(age >= 0, invoice_no, NULL)) AS frequency_180d"),
        spend.alias("monetary_180d"),
        _count_distinct_days(windows.lookback_days),
        expr(f"int(min(age) >= 0) AS {LABEL}"),
    )
    derived_columns = {
        "last_purchase_date": "date_sub(reference_date, recency)",
        "recency_days": "bigint(recency)",
        "aov_180d": "monetary_180d / nullif(frequency_180d, 0)",
        "lookback_days": windows.lookback_days,
        "horizon_days": windows.horizon_days,
    }
    active = customers.filter("recency IS NOT NULL")
    return active.selectExpr(
        *(f"{derived_columns.get(name, name)} AS {name}" for name in SNAPSHOT)
    )


def _with_reference_dates(
    purchases: DataFrame, references: Sequence[date], windows: SnapshotWindows
) -> DataFrame:
    """Range-join each purchase to the reference dates whose windows contain it.

    Dates are binned into blocks as long as both windows combined, and the block is the join key.
    A long history or an outlier date therefore adds no work per line.
    """
    block_days = windows.lookback_days + windows.horizon_days + 1
    block_references = {
        (day.toordinal() // block_days, reference)
        for reference in references
        for day in (windows.first_day(reference), windows.last_day(reference))
    }
    schema = {"block": "bigint", "reference_date": "date"}
    block_lookup = broadcast(
        local_table(purchases.sparkSession, sorted(block_references), schema)
    )
    block = expr(
        f"(unix_date(order_date) + {date(1970, 1, 1).toordinal()}) DIV {block_days}"
    )
    offset = datediff("order_date", "reference_date")
    candidates = purchases.withColumn("block", block).join(block_lookup, "block")
    return candidates.filter(
        offset.between(-windows.lookback_days, windows.horizon_days)
    )


def _large_customers(lines: DataFrame, n_lines: int) -> set[int | None]:
    """Find skewed customer IDs: those with more lines than an average slice.

    There are at most about `slice_count` of them. Detection uses a bounded sample and affects only
    partitioning, never the result.
    """
    n_slices = slice_count(lines.sparkSession)
    sample_fraction = min(_SAMPLED_LINES_PER_SLICE * n_slices / max(n_lines, 1), 1.0)
    counts = (
        lines.select("customer_id")
        .sample(sample_fraction, seed=0)
        .groupBy("customer_id")
        .count()
    )
    skewed = counts.filter(col("count") > sample_fraction * n_lines / n_slices)
    return {row.customer_id for row in skewed.collect()}


def _is_customer_in(customers: set[int | None]) -> Column:
    """Build a null-safe membership predicate, so it and its negation together cover every row."""
    customer_id = col("customer_id")
    is_member = customer_id.isNotNull() & customer_id.isin(sorted(customers - {None}))
    return is_member | customer_id.isNull() if None in customers else is_member


def _preaggregate_by_customer(purchases: DataFrame, n_lines: int) -> DataFrame:
    """Sum per invoice and day, then partition by customer so `_aggregate_snapshot` needs no shuffle.

    Spark would size partitions by shuffle bytes, ignoring the later join fan-out. Each task also
    holds the aggregation state of two stages, so up to twice the usual partition count is used.
    """
    amount_sums = (F.sum(name).alias(name) for name in ("units", "billionths"))
    invoice_totals = purchases.groupBy("customer_id", "invoice_no", "order_date").agg(
        *amount_sums
    )
    n_partitions = min(
        n_lines // _GATHERED_LINES_PER_TASK + 1,
        2 * get_parallelism(purchases.sparkSession),
    )
    return invoice_totals.repartition(n_partitions, "customer_id")


def build_snapshots(
    lines: DataFrame,
    references: Sequence[date],
    windows: SnapshotWindows = SnapshotWindows(),
    n_lines: int | None = None,
) -> DataFrame:
    """Build one labelled row per reference date and customer with a purchase in its lookback.

    If the windows overlap, pass `n_lines`, the row count of `lines`. Purchases are then partitioned
    by customer before being replicated per reference date, so the copies are not shuffled. Skewed
    customers are read separately and stay distributed across all tasks.
    """
    start_date = windows.first_day(min(references))
    end_date = windows.last_day(max(references))
    purchases = to_purchases(filter_date_range(lines, start_date, end_date))
    if len(references) == 1:
        return _aggregate_snapshot(
            purchases.withColumn("reference_date", lit(references[0])), windows
        )

    def to_snapshots(df: DataFrame) -> DataFrame:
        return _aggregate_snapshot(
            _with_reference_dates(df, references, windows), windows
        )

    if n_lines is None:
        return to_snapshots(purchases)
    skewed_ids = _large_customers(lines, n_lines)
    non_skewed = to_snapshots(
        _preaggregate_by_customer(
            purchases.filter(~_is_customer_in(skewed_ids)), n_lines
        )
    )
    return (
        non_skewed.union(to_snapshots(purchases.filter(_is_customer_in(skewed_ids))))
        if skewed_ids
        else non_skewed
    )


def build_snapshot(
    lines: DataFrame,
    reference: date | None = None,
    windows: SnapshotWindows = SnapshotWindows(),
) -> DataFrame:
    """Build the labelled snapshot for one date, defaulting to the latest with a full horizon."""
    return build_snapshots(
        lines, [reference or compute_coverage(lines).reference_date(windows)], windows
    )


def build_features_as_of(
    purchases: DataFrame,
    reference: date | None,
    windows: SnapshotWindows = SnapshotWindows(),
) -> DataFrame:
    """Build unlabelled features from the output of `to_purchases`, optionally pre-aggregated.

    The result is empty if `reference` is None, which happens when there are no sales yet.
    """
    lookback_purchases = purchases.withColumn(
        "reference_date", lit(reference).cast("date")
    ).filter(
        f"order_date BETWEEN date_sub(reference_date, {windows.lookback_days}) AND reference_date"
    )
    return _aggregate_snapshot(lookback_purchases, windows).selectExpr(*UNLABELLED)


def count_future_activity(
    lines: DataFrame, reference: date, windows: SnapshotWindows = SnapshotWindows()
) -> DataFrame:
    """Count each customer's lines in the horizon window, which determine the churn label."""
    horizon_lines = filter_horizon(lines, reference, windows)
    return horizon_lines.groupBy("customer_id").agg(count("*").alias("future_lines"))


def with_future_activity(
    customers: DataFrame,
    lines: DataFrame,
    reference: date,
    windows: SnapshotWindows = SnapshotWindows(),
) -> DataFrame:
    """Left-join `future_lines`, null for inactive customers. Customers first seen later are excluded."""
    return customers.join(
        count_future_activity(lines, reference, windows), "customer_id", "left"
    )
