"""Poisson and binomial cumulative distribution functions, tabulated in Spark SQL.

Each input row produces one output row per count `k` within 12 standard deviations plus 40 of its
mean. The probability mass outside that range is below 1e-30, far under double precision. Masses
are computed in log space from the ratio of consecutive terms, so large means do not underflow.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    sequence,
    sqrt,
    when,
)


def _tabulate_cdf(
    df: DataFrame, key: str, mean: Column, max_k: Column, pmf_ratio: Column
) -> DataFrame:
    """Tabulate the CDF for each key, given `pmf_ratio = P(k) / P(k - 1)`."""
    half_width = 12 * sqrt(mean) + 40
    min_k = greatest(floor(mean - half_width), lit(0))
    k_values = sequence(min_k, least(ceil(mean + half_width), max_k))
    key_window = Window.partitionBy(key)
    running_window = key_window.orderBy("k").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    log_ratio = when(col("k") > min_k, log(pmf_ratio)).otherwise(0.0)
    return (
        df.withColumn("k", explode(k_values))
        .withColumn("log_mass", F.sum(log_ratio).over(running_window))
        .withColumn("mass", exp(col("log_mass") - F.max("log_mass").over(key_window)))
        .withColumn("cdf", F.sum("mass").over(running_window))
        .withColumn("cdf", col("cdf") / F.max("cdf").over(key_window))
        .drop("log_mass", "mass")
    )


def poisson_cdf(df: DataFrame, key: str, mean: Column) -> DataFrame:
    """Add `k` and `cdf`, the probability of at most `k` events.

    `key` must be unique and `mean` must be positive.
    """
    return _tabulate_cdf(df, key, mean, lit(None).cast("bigint"), mean / col("k"))


def binomial_cdf(
    df: DataFrame, key: str, trials: Column, success_prob: float
) -> DataFrame:
    """Add `k` and `cdf`, the probability of at most `k` successes. `key` must be unique."""
    pmf_ratio = (trials - col("k") + 1) / col("k") * (success_prob / (1 - success_prob))
    return _tabulate_cdf(df, key, trials * success_prob, trials, pmf_ratio)
