"""Approximate queries with error bounds, for inputs where exact computation is too expensive."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.operators import segments, sketches
from lapsewatch.operators.scoring import with_risk_estimate
from lapsewatch.queries import inputs


def approx_line_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate raw quantity and price percentiles per batch and overall, within 0.1% rank error."""
    raw_df = inputs.raw_lines(spark, data_dir)
    percentiles = (25, 50, 75, 90, 95, 99)
    return sketches.percentiles_by_batch(
        raw_df, ("quantity", "unit_price"), percentiles
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers, products and countries that appear in at least 0.5% of raw lines."""
    raw_df = inputs.raw_lines(spark, data_dir)
    return sketches.frequent_values(raw_df, ("customer_id", "stock_code", "country"))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers and invoices in each possible reference date's lookback."""
    return sketches.estimate_lookback_counts(inputs.processed_lines(spark, data_dir))


def approx_spend_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact churn rates per spend decile, using bin edges within 0.1% rank error."""
    snapshot_df = inputs.customer_features(spark, data_dir)
    edges = sketches.approximate_edges(snapshot_df, segments.SPEND)
    return segments.churn_by_bin(snapshot_df, segments.SPEND, edges)


def approx_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each customer's rule score to within 0.002 without shuffling the customer table."""
    estimated_df = with_risk_estimate(inputs.customer_features(spark, data_dir))
    return estimated_df.select("customer_id", "risk_estimate")
