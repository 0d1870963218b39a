"""Exact profiling queries for the raw lines, processed lines and stored snapshot."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.operators import evaluation, profiling
from lapsewatch.operators.ordering import preview
from lapsewatch.operators.sampling import sample_values
from lapsewatch.operators.scoring import with_risk_score
from lapsewatch.plans import reports
from lapsewatch.queries import inputs
from lapsewatch.queries import shared_sql as sql
from lapsewatch.schemas import INVOICE_LINE, PROCESSED_LINES, RAW_LINES, SNAPSHOT
from lapsewatch.scratch import materialize
from lapsewatch.sources.tables import with_row_id

_STAGES = {
    "raw_lines": RAW_LINES,
    "processed_lines": PROCESSED_LINES,
    "customer_features": SNAPSHOT,
}
_CLEANED_STAGES = ("processed_lines", "customer_features")
_VALUE_COUNT_COLUMNS = ("invoice_no", "stock_code", "customer_id", "country")
_ALL_PERCENTILES = (25, 50, 75, 90, 95, 99)


def _report_per_table(
    spark: SparkSession,
    data_dir: str,
    table_names: Sequence[str],
    report_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `report_fn` to each table as stored and union the results, tagged by `table_name`."""
    tables = {
        name: spark.read.parquet(inputs.location(data_dir, name))
        for name in table_names
    }
    report_dfs = (
        report_fn(tables[name]).selectExpr(f"'{name}' AS table_name", "*")
        for name in table_names
    )
    return reduce(DataFrame.union, report_dfs)


def _missing_count_sql(column: str, data_type: str) -> str:
    nan_clause = f" OR isnan({column})" if data_type == "double" else ""
    return f"count(*) FILTER ({column} IS NULL{nan_clause})"


def _summary_stats_sql(
    table: str, column_exprs: dict[str, str], percentiles: tuple[int, ...]
) -> str:
    return sql.union_all(
        f"""SELECT '{name}' AS column_name, count({expr}) AS n,
            {sql.statistics(expr, percentiles)} FROM {table}"""
        for name, expr in column_exprs.items()
    )


def raw_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw lines for missing values, mixed-format identifiers and numeric ranges."""
    return reports.profile_raw_lines(
        spark, inputs.location(data_dir, "raw_lines")
    ).table


def _column_profile_sql(column: str, data_type: str) -> str:
    digits_only_count = f"count(*) FILTER (regexp_full_match({column}, '[0-9]+'))"
    numeric_expr = {"string": "NULL", "timestamp_ntz": f"epoch({column})"}.get(
        data_type, column
    )
    return f"""
    SELECT '{column}' AS column_name, count(*) AS n_rows,
        {_missing_count_sql(column, data_type)} AS n_missing, n_missing / nullif(n_rows, 0) AS null_rate,
        {digits_only_count if data_type == "string" else "NULL::BIGINT"} AS n_digits_only,
        {sql.statistics(numeric_expr)}
    FROM raw_lines"""


RAW_PROFILE_JOB_SQL = sql.union_all(
    _column_profile_sql(*field) for field in INVOICE_LINE.items()
)


def stage_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shape and column types of the raw, processed and snapshot tables."""
    return _report_per_table(spark, data_dir, list(_STAGES), profiling.schema_report)


def _schema_sql(table: str) -> str:
    return f"""
    SELECT name AS column_name, (cid + 1)::INT AS column_position,
        CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
             WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(type) END AS data_type,
        (SELECT count(*) FROM {table}) AS n_rows, (count(*) OVER ())::INT AS n_columns
    FROM pragma_table_info('{table}')"""


STAGE_SCHEMA_REPORT_SQL = sql.union_all(
    f"SELECT '{table}' AS table_name, * FROM ({_schema_sql(table)})"
    for table in _STAGES
)


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, position and type of each column in the raw lines."""
    return profiling.schema_report(inputs.raw_lines(spark, data_dir))


SCHEMA_REPORT_SQL = _schema_sql("raw_lines")


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts for each pipeline stage."""
    return _report_per_table(spark, data_dir, list(_STAGES), profiling.shape)


TABLE_SHAPE_SQL = (
    f"SELECT DISTINCT table_name, n_rows, n_columns FROM ({STAGE_SCHEMA_REPORT_SQL})"
)


def null_rate_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the columns of the processed and snapshot tables by missing-value rate."""
    return _report_per_table(spark, data_dir, _CLEANED_STAGES, profiling.worst_missing)


_MISSING_PER_COLUMN_SQL = sql.union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name,
        {_missing_count_sql(column, data_type)} AS n_missing, n_missing / nullif(count(*), 0) AS null_rate
    FROM {table}"""
    for table in _CLEANED_STAGES
    for column, data_type in _STAGES[table].items()
)
NULL_RATE_RANKING_SQL = f"""
SELECT *,
    (row_number() OVER (PARTITION BY table_name ORDER BY n_missing DESC, column_name))::INT
        AS rate_position
FROM ({_MISSING_PER_COLUMN_SQL}) QUALIFY rate_position <= 20"""


def null_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw `customer_id` null rate. Lines without an ID are excluded from snapshots."""
    customer_ids_df = inputs.raw_lines(spark, data_dir).select("customer_id")
    return profiling.missing_values(customer_ids_df).drop("n_digits_only")


NULL_RATE_SQL = """
SELECT 'customer_id' AS column_name, count(*) AS n_rows, n_rows - count(customer_id) AS n_missing,
    n_missing / nullif(n_rows, 0) AS null_rate
FROM raw_lines"""


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for the raw identifier and country columns, most frequent first."""
    return profiling.value_counts(
        inputs.raw_lines(spark, data_dir), _VALUE_COUNT_COLUMNS
    )


VALUE_COUNTS_SQL = sql.union_all(
    f"""SELECT '{column}' AS column_name, {column} AS column_value, count(*) AS n,
        row_number() OVER (ORDER BY count(*) DESC, {column}) AS count_position
    FROM raw_lines WHERE {column} IS NOT NULL GROUP BY {column}"""
    for column in _VALUE_COUNT_COLUMNS
)


def identifier_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample exactly 20 raw values from each identifier column for inspection."""
    return reports.sample_identifiers(inputs.raw_lines(spark, data_dir))


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample exactly 20 raw `customer_id` values for inspection."""
    lines_df = with_row_id(inputs.raw_lines(spark, data_dir))
    return sample_values(lines_df, ["customer_id"], "row_identity")


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five customers in the stored snapshot."""
    return preview(inputs.customer_features(spark, data_dir))


PREVIEW_ROWS_SQL = "SELECT * FROM customer_features ORDER BY ALL LIMIT 5"


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the numeric and timestamp columns of the processed lines, with exact quartiles."""
    lines_df = inputs.processed_lines(spark, data_dir).drop("customer_id")
    return profiling.describe(lines_df, repetitive=True)


DESCRIBE_NUMERIC_SQL = _summary_stats_sql(
    "processed_lines",
    {
        "quantity": "quantity",
        "invoice_date": "epoch(invoice_date)",
        "unit_price": "unit_price",
        "line_amount": "line_amount",
    },
    profiling.QUARTILES,
)


def describe_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the four snapshot features, with upper-tail percentiles."""
    snapshot_df = inputs.customer_features(spark, data_dir)
    return profiling.describe(
        snapshot_df, reports.FEATURE_COLUMNS, profiling.TAIL_PERCENTILES
    )


DESCRIBE_PERCENTILES_SQL = _summary_stats_sql(
    "customer_features",
    {name: name for name in reports.FEATURE_COLUMNS},
    profiling.TAIL_PERCENTILES,
)


def snapshot_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the snapshot features and rule score, with exact percentiles up to p99."""
    scored_df = with_risk_score(inputs.customer_features(spark, data_dir))
    features_df = materialize(scored_df.select(*reports.FEATURE_COLUMNS, "risk_score"))
    stats_df = profiling.describe(features_df, percentiles=_ALL_PERCENTILES)
    return stats_df.withColumnRenamed("column_name", "feature")


_SCORED_FEATURES = {name: name for name in (*reports.FEATURE_COLUMNS, "risk_score")}
SNAPSHOT_PERCENTILES_SQL = f"""
WITH {sql.scored()}
SELECT * RENAME (column_name AS feature)
FROM ({_summary_stats_sql("scored", _SCORED_FEATURES, _ALL_PERCENTILES)})"""


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return churned and retained customer counts with the base churn rate."""
    return evaluation.label_balance(inputs.customer_features(spark, data_dir))


LABEL_BALANCE_SQL = """
SELECT churn_60d, count(*) AS n, count(*) / sum(count(*)) OVER () AS share,
    (SELECT avg(churn_60d) FROM customer_features) AS base_rate
FROM customer_features GROUP BY churn_60d"""


def base_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall churn rate, which is the expected precision of random targeting."""
    return evaluation.base_rate(inputs.customer_features(spark, data_dir))


BASE_RATE_SQL = (
    "SELECT count(*) AS n_customers, avg(churn_60d) AS base_rate FROM customer_features"
)
