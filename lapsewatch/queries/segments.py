"""Queries that bin and segment the stored snapshot and compare churn across the groups."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.functions.bins import RECENCY_EDGES, bin_bounds, recency_bin
from lapsewatch.operators import segments
from lapsewatch.operators.segments import SPEND
from lapsewatch.operators.snapshot import build_snapshot
from lapsewatch.plans.reports import explore_snapshot
from lapsewatch.queries import inputs
from lapsewatch.queries import shared_sql as sql
from lapsewatch.scratch import materialize

_SPEND_BINS = f"""(
    SELECT (row_number() OVER (ORDER BY edge) - 1)::INT AS bin_index, edge AS bin_lower,
        lead(edge) OVER (ORDER BY edge) AS bin_upper
    FROM (SELECT DISTINCT edge FROM {sql.quantile_edges(10)}) QUALIFY bin_upper IS NOT NULL)"""
_RECENCY_BINS = """(
    SELECT unnest(range(7))::INT AS bin_index,
        unnest([0, 7, 14, 30, 60, 90, 120])::DOUBLE AS bin_lower,
        unnest([7, 14, 30, 60, 90, 120, 180])::DOUBLE AS bin_upper)"""


def _in_bin_sql(column: str) -> str:
    return f"({column} > bin_lower OR bin_index = 0) AND {column} <= bin_upper"


def _churn_by_bin_sql(bins_sql: str, column: str) -> str:
    return f"""
    SELECT bin_index, bin_lower, bin_upper, count(customer_id) AS n, avg(churn_60d) AS churn_rate
    FROM {bins_sql} LEFT JOIN customer_features ON {_in_bin_sql(column)} GROUP BY ALL"""


def fixed_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency bin and its edges."""
    binned_df = inputs.customer_features(spark, data_dir).withColumn(
        "recency_bin", recency_bin()
    )
    lower, upper = bin_bounds(binned_df.recency_bin, RECENCY_EDGES)
    bounds = (lower.alias("bin_lower"), upper.alias("bin_upper"))
    return binned_df.select("customer_id", "recency_days", "recency_bin", *bounds)


FIXED_BINS_SQL = f"""
SELECT customer_id, recency_days, bin_index AS recency_bin, bin_lower, bin_upper
FROM customer_features LEFT JOIN {_RECENCY_BINS} ON {_in_bin_sql("recency_days")}"""


def _load_with_spend_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    snapshot_df = inputs.customer_features(spark, data_dir)
    return segments.with_spend_bin(snapshot_df, segments.spend_bin_edges(snapshot_df))


def quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's spend and exact spend decile."""
    binned_df = _load_with_spend_decile(spark, data_dir)
    return binned_df.select(
        "customer_id", SPEND, "spend_bin", "spend_lower", "spend_upper"
    )


QUANTILE_BINS_SQL = f"""
SELECT customer_id, monetary_180d, bin_index AS spend_bin, bin_lower AS spend_lower,
    bin_upper AS spend_upper
FROM customer_features LEFT JOIN {_SPEND_BINS} ON {_in_bin_sql(SPEND)}"""


def customer_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer a recency bin and an exact spend decile."""
    binned_df = _load_with_spend_decile(spark, data_dir).withColumn(
        "recency_bin", recency_bin()
    )
    return binned_df.select(
        "customer_id", "recency_bin", "spend_bin", "spend_lower", "spend_upper"
    )


CUSTOMER_BINS_SQL = f"""
SELECT customer_id, recency_bin, spend_bin, spend_lower, spend_upper
FROM ({FIXED_BINS_SQL}) JOIN ({QUANTILE_BINS_SQL}) USING (customer_id)"""


def value_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer a low, mid or high spend tercile. Fails on duplicate bin edges."""
    snapshot_df = inputs.customer_features(spark, data_dir).select("customer_id", SPEND)
    return segments.with_value_segment(snapshot_df, distinct_edges=True)


VALUE_SEGMENTS_SQL = f"""
WITH {sql.segmented()}
SELECT customer_id, monetary_180d, value_segment, segment_lower, segment_upper FROM segmented"""


def churn_by_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and churn rate for each recency bin."""
    snapshot_df = inputs.customer_features(spark, data_dir)
    return segments.churn_by_bin(snapshot_df, "recency_days", RECENCY_EDGES)


CHURN_BY_RECENCY_SQL = _churn_by_bin_sql(_RECENCY_BINS, "recency_days")


def churn_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and churn rate for each of the 20 lowest order frequencies."""
    return segments.churn_by_value(
        inputs.customer_features(spark, data_dir), "frequency_180d"
    )


CHURN_BY_FREQUENCY_SQL = """
SELECT (row_number() OVER (ORDER BY frequency_180d) - 1)::INT AS bin_index,
    frequency_180d::DOUBLE AS bin_lower, frequency_180d::DOUBLE AS bin_upper, count(*) AS n,
    avg(churn_60d) AS churn_rate
FROM customer_features GROUP BY frequency_180d QUALIFY bin_index < 20"""


def churn_by_spend_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and churn rate for each exact spend decile."""
    snapshot_df = inputs.customer_features(spark, data_dir)
    return segments.churn_by_bin(
        snapshot_df, SPEND, segments.spend_bin_edges(snapshot_df)
    )


CHURN_BY_SPEND_DECILE_SQL = _churn_by_bin_sql(_SPEND_BINS, SPEND)


def snapshot_explore_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report churn rates by recency, frequency and spend."""
    return explore_snapshot(spark, inputs.snapshot_location(data_dir)).table


SNAPSHOT_EXPLORE_JOB_SQL = f"""
SELECT 'recency' AS feature, * FROM ({CHURN_BY_RECENCY_SQL})
UNION ALL SELECT 'frequency', * FROM ({CHURN_BY_FREQUENCY_SQL})
UNION ALL SELECT 'spend', * FROM ({CHURN_BY_SPEND_DECILE_SQL})"""


def churn_by_rfm_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return churn for each combination of recency, frequency and spend bins, with subtotals."""
    return segments.build_churn_cube(inputs.customer_features(spark, data_dir))


CHURN_BY_RFM_CELL_SQL = f"""
WITH {sql.segmented()},
cells AS (
    SELECT {sql.RECENCY_BIN} AS r, least(frequency_180d, 6)::INT AS f, value_segment AS m, churn_60d
    FROM segmented)
SELECT coalesce(r, -1) AS recency_bin, coalesce(f, -1) AS frequency_band,
    coalesce(m, 'all') AS value_segment, count(*) AS n, sum(churn_60d)::BIGINT AS n_churned,
    avg(churn_60d) AS churn_rate
FROM cells GROUP BY CUBE (r, f, m) HAVING n > 0"""


def value_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize spend segment transitions from the stored snapshot to a newly built one."""
    new_snapshot_df = build_snapshot(inputs.processed_lines(spark, data_dir)).select(
        "customer_id", SPEND
    )
    return segments.segment_migration(
        inputs.customer_features(spark, data_dir), materialize(new_snapshot_df)
    )


VALUE_SEGMENT_MIGRATION_SQL = f"""
WITH {sql.dated()}, {sql.snapshot()}, {sql.segmented(name="o")}, {sql.segmented("snapshot", "f")}
SELECT coalesce(o.value_segment, 'absent') AS from_segment,
    coalesce(f.value_segment, 'absent') AS to_segment, count(*) AS n,
    coalesce(sum(o.monetary_180d), 0) AS old_spend, coalesce(sum(f.monetary_180d), 0) AS new_spend
FROM o FULL JOIN f USING (customer_id) GROUP BY 1, 2"""
