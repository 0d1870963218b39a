"""Broadcast and skew hints for joins against narrow lookup tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from lapsewatch.bounded import MAX_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Mark a narrow, materialized table for broadcast if it is small. Larger ones are shuffled."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Rebalance a per-key aggregate before joining it back to its source rows.

    Spark splits a skewed join key across tasks only if both sides come directly from a shuffle.
    Without the hint, the final aggregation runs in the join stage, which prevents that split.
    """
    return aggregated.hint("rebalance")
