"""Spend segmentation and binning, with churn rates per segment and bin."""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, expr, get, lit

from lapsewatch.bounded import local_table
from lapsewatch.concurrency import run_concurrently
from lapsewatch.errors import DataError
from lapsewatch.functions.bins import RECENCY_EDGES, bin_bounds, bin_index, recency_bin
from lapsewatch.operators.distribution import Distribution
from lapsewatch.operators.ordering import top_k
from lapsewatch.operators.quantiles import quantile_edges
from lapsewatch.schemas import LABEL

SPEND = "monetary_180d"
# Spend tercile names, in ascending order.
SEGMENTS = ("low", "mid", "high")


def segment_edges(customers: DataFrame, distinct: bool = False) -> list[float]:
    """Return the four exact spend tercile edges. With `distinct`, duplicates raise `DataError`."""
    edges = quantile_edges(customers, SPEND, len(SEGMENTS))
    duplicate_edges = [lower for lower, upper in pairwise(edges) if lower == upper]
    if distinct and duplicate_edges:
        raise DataError(
            f"segment edges coincide at a spend of {duplicate_edges[0]}: too many customers share that"
            f" value to form {len(SEGMENTS)} segments"
        )
    return edges


def with_value_segment(customers: DataFrame, distinct_edges: bool = False) -> DataFrame:
    """Add the spend tercile as `value_segment`, with `segment_lower` and `segment_upper`.

    Customers with equal spend share a segment. If ties produce duplicate edges, a segment can be
    empty; set `distinct_edges` to raise an error instead.
    """
    edges = segment_edges(customers, distinct_edges)
    index = bin_index(col(SPEND), edges)
    lower, upper = bin_bounds(index, edges)
    segment_name = get(lit(list(SEGMENTS)), index)
    return customers.withColumns(
        {"value_segment": segment_name, "segment_lower": lower, "segment_upper": upper}
    )


def segment_from_rank() -> Column:
    """Derive the value segment from existing spend ranks, without another pass over the data.

    A value is at or below an edge if and only if its first sorted position is.
    """
    when_clauses = (
        f"WHEN {len(SEGMENTS)} * ({SPEND}_first - 1) <= {edge} * ({SPEND}_count - 1) THEN '{name}'"
        for edge, name in enumerate(SEGMENTS, start=1)
    )
    return expr(f"CASE {' '.join(when_clauses)} END")


def validate_distinct_edges(customers: DataFrame, spend_dist: Distribution) -> None:
    """Raise on duplicate segment edges. Rows are scanned only if two edges share a bucket."""
    if not spend_dist.n_values:
        return
    step = Fraction(spend_dist.n_values - 1, len(SEGMENTS))
    edge_buckets = {
        spend_dist.slot_at(math.floor(edge * step)) for edge in range(len(SEGMENTS) + 1)
    }
    if len(edge_buckets) <= len(SEGMENTS):
        segment_edges(customers, distinct=True)


def spend_bin_edges(customers: DataFrame, n_bins: int = 10) -> list[float]:
    """Return exact equal-frequency spend bin edges. Duplicates are dropped, leaving fewer bins."""
    return sorted(set(quantile_edges(customers, SPEND, n_bins)))


def with_spend_bin(customers: DataFrame, edges: Sequence[float]) -> DataFrame:
    """Add `spend_bin` with its `spend_lower` and `spend_upper` edges."""
    lower, upper = bin_bounds(col("spend_bin"), edges)
    binned = customers.withColumn("spend_bin", bin_index(col(SPEND), edges))
    return binned.withColumns({"spend_lower": lower, "spend_upper": upper})


def _churn_aggregates() -> list[Column]:
    return [expr(f"count({LABEL}) AS n"), expr(f"avg({LABEL}) AS churn_rate")]


def churn_by_bin(
    customers: DataFrame, column: str, edges: Sequence[float], *extra_aggs: Column
) -> DataFrame:
    """Compute the customer count, churn rate and any `extra_aggs` for each bin.

    A placeholder row per bin is added before aggregating, so empty bins appear with `n` = 0.
    """
    binned = customers.select(
        bin_index(col(column), edges).alias("bin_index"), column, LABEL
    )
    n_bins = max(len(edges) - 1, 0)
    placeholders = local_table(
        customers.sparkSession, zip(range(n_bins)), {"bin_index": "int"}
    )
    grouped = binned.unionByName(placeholders, allowMissingColumns=True).groupBy(
        "bin_index"
    )
    bin_stats = grouped.agg(
        *_churn_aggregates(), *extra_aggs, expr("count(bin_index) > 0 AS within_edges")
    )
    lower, upper = bin_bounds(col("bin_index"), edges)
    bounds = (lower.alias("bin_lower"), upper.alias("bin_upper"))
    return bin_stats.filter("within_edges").select(
        "bin_index", *bounds, *bin_stats.columns[1:-1]
    )


def churn_by_value(customers: DataFrame, column: str, n_lowest: int = 20) -> DataFrame:
    """Compute size and churn rate for the `n_lowest` values of a count column, one bin per value."""
    rates = customers.groupBy(column).agg(*_churn_aggregates()).dropna(subset=column)
    return top_k(rates, [asc(column)], n_lowest).selectExpr(
        "int(position - 1) AS bin_index",
        f"double(`{column}`) AS bin_lower",
        f"double(`{column}`) AS bin_upper",
        "n",
        "churn_rate",
    )


def churn_by_feature(customers: DataFrame) -> DataFrame:
    """Compute binned churn rates separately for recency, frequency and spend."""
    tables = {
        "recency": churn_by_bin(customers, "recency_days", RECENCY_EDGES),
        "frequency": churn_by_value(customers, "frequency_180d"),
        "spend": churn_by_bin(customers, SPEND, spend_bin_edges(customers)),
    }
    recency, frequency, spend = (
        table.selectExpr(f"'{feature}' AS feature", "*")
        for feature, table in tables.items()
    )
    return recency.union(frequency).union(spend)


def build_churn_cube(customers: DataFrame, max_frequency_band: int = 6) -> DataFrame:
    """Aggregate churn by recency bin, frequency band and segment, marking subtotals -1 or 'all'.

    Customers are pre-aggregated per cell, so the cube expands cells rather than customer rows.
    """
    cells = with_value_segment(customers).groupBy(
        recency_bin().alias("recency_bin"),
        expr(f"int(least(frequency_180d, {max_frequency_band})) AS frequency_band"),
        "value_segment",
    )
    counts = cells.agg(
        expr("count(*) AS n"), expr(f"sum({LABEL}) AS n_churned")
    ).dropna()
    totals = counts.cube("recency_bin", "frequency_band", "value_segment").agg(
        expr("sum(n) AS n"),
        expr("sum(n_churned) AS n_churned"),
        expr("sum(n_churned) / sum(n) AS churn_rate"),
    )
    return totals.fillna(
        {"recency_bin": -1, "frequency_band": -1, "value_segment": "all"}
    )


def segment_migration(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Aggregate customers and spend by segment transition. Terciles are computed per snapshot."""

    def assign_segments(
        customers: DataFrame, segment_col: str, spend_col: str
    ) -> DataFrame:
        return with_value_segment(customers).selectExpr(
            "customer_id", f"value_segment AS {segment_col}", f"{SPEND} AS {spend_col}"
        )

    segmented = run_concurrently(
        earlier.sparkSession,
        {
            "old": lambda: assign_segments(earlier, "from_segment", "old_spend"),
            "new": lambda: assign_segments(later, "to_segment", "new_spend"),
        },
    )
    transitions = (
        segmented["old"].join(segmented["new"], "customer_id", "full").fillna("absent")
    )
    return transitions.groupBy("from_segment", "to_segment").agg(
        expr("count(*) AS n"),
        expr("coalesce(sum(old_spend), 0D) AS old_spend"),
        expr("coalesce(sum(new_spend), 0D) AS new_spend"),
    )
