"""Single-pass estimates from fixed-size sketches, for inputs too large to profile exactly.

One sketch per task and group would overload the single task that merges a large group. Sketches
are therefore merged in two stages: within each salt bucket (the `lane` column), then across them.
"""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    expr,
    lit,
    map_from_arrays,
    spark_partition_id,
    theta_sketch_estimate,
    to_date,
)

from lapsewatch.operators.profiling import as_column_values
from lapsewatch.operators.slots import cast_to_double
from lapsewatch.operators.snapshot import SnapshotWindows, compute_coverage
from lapsewatch.session import get_parallelism

_N_SALT_BUCKETS = 64
# A KLL quantile sketch of this size has a rank error of about 0.04%.
_QUANTILE_SKETCH_SIZE = 8_000
# A theta sketch of 2^14 hashes is exact up to that distinct count, with 0.8% error above it.
_DISTINCT_SKETCH_BITS = 14
# A frequent-items sketch with m counters over N values has an error of at most this times N / m.
_FREQUENT_ITEMS_ERROR = 3.5


def _with_salt(df: DataFrame) -> DataFrame:
    return df.withColumn("lane", spark_partition_id() % _N_SALT_BUCKETS)


def _quantile_sketch(column: str) -> Column:
    return expr(f"kll_sketch_agg_double({column}, {_QUANTILE_SKETCH_SIZE}) AS sketch")


def _merged_quantile_sketch() -> Column:
    return expr(f"kll_merge_agg_double(sketch, {_QUANTILE_SKETCH_SIZE}) AS sketch")


def _quantile_estimates(levels: Iterable[float]) -> Column:
    levels_sql = ", ".join(f"{level}D" for level in levels)
    return expr(f"kll_sketch_get_quantile_double(sketch, array({levels_sql}))")


def approximate_edges(df: DataFrame, column: str, n_bins: int = 10) -> list[float]:
    """Estimate equal-frequency bin edges. The min and max are exact; duplicate edges are kept."""
    salted = _with_salt(df.select(cast_to_double(df, column).alias("value")).dropna())
    partial_sketches = salted.groupBy("lane").agg(
        _quantile_sketch("value"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
    )
    merged = partial_sketches.agg(
        _merged_quantile_sketch(),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    )
    estimates = _quantile_estimates(step / n_bins for step in range(n_bins)).alias(
        "estimates"
    )
    stats = (
        merged.filter("lowest IS NOT NULL")
        .select("lowest", estimates, "highest")
        .first()
    )
    return [stats.lowest, *stats.estimates[1:], stats.highest] if stats else []


def percentiles_by_batch(
    lines: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of numeric columns per batch and overall (labelled 'all')."""
    numeric = lines.selectExpr(
        "dt", *(f"double(`{name}`) AS `{name}`" for name in columns)
    )
    salted = _with_salt(as_column_values(numeric, columns, "dt"))
    partial_sketches = salted.groupBy("dt", "column_name", "lane").agg(
        _quantile_sketch("column_value")
    )
    with_overall = partial_sketches.selectExpr(
        "explode(array(string(dt), 'all')) AS delivery", "*"
    )
    merged = with_overall.groupBy("delivery", "column_name").agg(
        _merged_quantile_sketch()
    )
    estimates = _quantile_estimates(percent / 100 for percent in percentiles)
    estimates_by_level = map_from_arrays(lit(list(percentiles)), estimates)
    exploded = merged.select(
        "*", explode(estimates_by_level).alias("percent_level", "estimate")
    )
    return exploded.selectExpr(
        "delivery",
        "column_name",
        "percent_level",
        "kll_sketch_get_n_double(sketch) AS n",
        "estimate",
    )


def frequent_values(
    lines: DataFrame,
    columns: Sequence[str],
    min_share: float = 0.005,
    tolerance: float = 0.001,
) -> DataFrame:
    """Find all values in at least `min_share` of a column's rows, and none below
    `min_share - tolerance`. Count error is at most `tolerance` / 2 of the column's row count.
    """
    if not 0 < tolerance < min_share:
        raise ValueError("the tolerance must be above 0 and below the share looked for")
    n_counters = math.ceil(2 * _FREQUENT_ITEMS_ERROR / tolerance)
    max_candidates = min(math.ceil(1 / (min_share - tolerance)), n_counters)
    salted_groups = _with_salt(as_column_values(lines, columns)).groupBy(
        "column_name", "lane"
    )
    partial_sketches = salted_groups.agg(
        expr("count(*) AS n"),
        expr(f"approx_top_k_accumulate(column_value, {n_counters}) AS sketch"),
    )
    combine_sql = f"approx_top_k_combine(sketch, {n_counters})"
    merged = partial_sketches.groupBy("column_name").agg(
        expr("sum(n) AS n"),
        expr(f"approx_top_k_estimate({combine_sql}, {max_candidates}) AS leaders"),
    )
    candidates = merged.selectExpr(
        "column_name", "inline(leaders) AS (column_value, n_estimate)", "n"
    )
    return candidates.filter(
        col("n_estimate") >= (min_share - tolerance / 2) * col("n")
    ).drop("n")


def _distinct_sketch(column: str) -> Column:
    """Build a theta sketch, hashing values first because the sketch ignores empty strings."""
    hash_sql = f"if({column} IS NULL, NULL, xxhash64({column}))"
    return expr(f"theta_sketch_agg({hash_sql}, {_DISTINCT_SKETCH_BITS})")


def _merge_daily_sketches(over_clause: str = "") -> list[Column]:
    aggregates = {
        "n_lines": "sum(n_lines)",
        "customers": f"theta_union_agg(customers, {_DISTINCT_SKETCH_BITS})",
        "invoices": f"theta_union_agg(invoices, {_DISTINCT_SKETCH_BITS})",
    }
    return [
        expr(f"{agg_sql} {over_clause} AS {name}")
        for name, agg_sql in aggregates.items()
    ]


def _build_daily_sketches(
    lines: DataFrame, first_day: Column, n_days: int
) -> DataFrame:
    """Count lines and sketch customers and invoices per zero-based `day`, including empty days."""
    day = datediff(to_date("invoice_date"), first_day).alias("day")
    salted_groups = _with_salt(lines.filter("invoice_date IS NOT NULL")).groupBy(
        day, "lane"
    )
    partial_sketches = salted_groups.agg(
        count("*").alias("n_lines"),
        _distinct_sketch("customer_id").alias("customers"),
        _distinct_sketch("invoice_no").alias("invoices"),
    )
    date_spine = lines.sparkSession.range(n_days).selectExpr(
        "int(id) AS day", "0L AS n_lines"
    )
    gap_filled = partial_sketches.unionByName(date_spine, allowMissingColumns=True)
    return gap_filled.groupBy("day").agg(*_merge_daily_sketches())


def estimate_lookback_counts(
    lines: DataFrame, windows: SnapshotWindows = SnapshotWindows()
) -> DataFrame:
    """Count lines and estimate distinct customers and invoices in each day's lookback window.

    Each day is sketched once. The date range is split into blocks of one window length, so every
    window is a suffix of one block plus a prefix of the next. Forward and backward cumulative
    unions within each block cover all windows in three merges per day, whatever the window length.
    """
    coverage = compute_coverage(lines)
    n_days = (
        (coverage.last_day - coverage.first_day).days + 1 if coverage.last_day else 0
    )
    first_day = lit(coverage.first_day).cast("date")
    block_days = windows.lookback_days + 1
    daily_sketches = _build_daily_sketches(lines, first_day, n_days).selectExpr(
        "*", f"day DIV {block_days} AS block", "explode(array(1, -1)) AS direction"
    )
    # These rows are few but expensive to merge, so Spark must not coalesce them into one task.
    repartitioned = daily_sketches.repartition(
        get_parallelism(lines.sparkSession), "block", "direction"
    )
    cumulative_aggs = _merge_daily_sketches(
        "OVER (PARTITION BY block, direction ORDER BY day * direction)"
    )
    cumulative = repartitioned.select("day", "direction", *cumulative_aggs)
    # Skip suffixes that span a whole block, because the forward union already covers them.
    window_parts = cumulative.filter(
        f"direction = 1 OR day % {block_days} != 0"
    ).withColumn("day", expr(f"if(direction = 1, day, day + {block_days - 1})"))
    lookbacks = (
        window_parts.filter(col("day") < n_days)
        .groupBy("day")
        .agg(*_merge_daily_sketches())
    )
    return lookbacks.select(
        date_add(first_day, "day").alias("reference_date"),
        "n_lines",
        theta_sketch_estimate("customers").alias("active_customers"),
        theta_sketch_estimate("invoices").alias("invoices"),
    )
