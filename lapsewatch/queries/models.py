"""Queries that train and evaluate churn models on the stored snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lapsewatch.models.clusters import cluster_customers
from lapsewatch.models.features import (
    Z_SCORE_COLUMNS,
    Scaling,
    split_missing_order_value,
    feature_columns,
)
from lapsewatch.models.validation import fit_segment_coefficients
from lapsewatch.operators.sampling import with_stratified_split
from lapsewatch.plans import training
from lapsewatch.plans.reports import FEATURE_COLUMNS
from lapsewatch.queries import inputs
from lapsewatch.schemas import LABEL
from lapsewatch.scratch import create_scratch_dir


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the snapshot's feature columns and label for export to other tools."""
    label = col(LABEL).alias("label")
    return inputs.customer_features(spark, data_dir).select(
        "customer_id", *FEATURE_COLUMNS, label
    )


PROJECT_COLUMNS_SQL = """
SELECT customer_id, recency_days, frequency_180d, monetary_180d, aov_180d, churn_60d AS label
FROM customer_features"""


def log_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ln(1 + x) to each customer's spend and average order value to reduce right skew."""
    features_df = inputs.customer_features(spark, data_dir).select(
        "customer_id", *feature_columns()
    )
    return features_df.select("customer_id", "monetary_180d_log", "aov_180d_log")


LOG_TRANSFORM_SQL = """
SELECT customer_id, ln(1 + monetary_180d) AS monetary_180d_log, ln(1 + aov_180d) AS aov_180d_log
FROM customer_features"""


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four unscaled features and the label for customers with an average order value."""
    usable_df, _ = split_missing_order_value(inputs.customer_features(spark, data_dir))
    return usable_df.select("customer_id", *feature_columns(), LABEL)


FEATURE_MATRIX_SQL = """
SELECT customer_id, recency_days::DOUBLE AS recency_days, frequency_180d::DOUBLE AS frequency_180d,
    ln(1 + monetary_180d) AS monetary_180d_log, ln(1 + aov_180d) AS aov_180d_log, churn_60d
FROM customer_features WHERE aov_180d IS NOT NULL"""


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the model features over all customers with an average order value."""
    return training.standardize(spark, inputs.snapshot_location(data_dir)).table


def _z_score_sql(column: str) -> str:
    return f"({column} - avg({column}) OVER ()) / coalesce(nullif(stddev_pop({column}) OVER (), 0), 1)"


STANDARDIZED_FEATURES_SQL = f"""
SELECT customer_id, monetary_180d_log, aov_180d_log,
    {_z_score_sql("recency_days")} AS recency_z,
    {_z_score_sql("frequency_180d")} AS frequency_z,
    {_z_score_sql("monetary_180d_log")} AS monetary_z,
    {_z_score_sql("aov_180d_log")} AS aov_z,
    churn_60d
FROM ({FEATURE_MATRIX_SQL})"""


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the training and validation sets using training set statistics only."""
    usable_df, _ = split_missing_order_value(inputs.customer_features(spark, data_dir))
    customers_df = with_stratified_split(usable_df)
    scaled_df = Scaling.learn(customers_df.filter("split_name = 'train'")).apply(
        customers_df
    )
    return scaled_df.select("customer_id", "split_name", *Z_SCORE_COLUMNS, LABEL)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to an exact 70/30 train/validation split, stratified by churn label."""
    return with_stratified_split(
        inputs.customer_features(spark, data_dir).select("customer_id", LABEL)
    )


def logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the baseline model on the full snapshot and return its coefficients and scaling."""
    return training.fit_model(spark, inputs.snapshot_location(data_dir)).table


def churn_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's churn probability with a model fitted on the training set only."""
    return training.predict_with_hold_out(
        spark, inputs.snapshot_location(data_dir)
    ).table


def baseline_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare AUC, precision and lift of the baseline model and the rule on the validation set."""
    return training.compare_with_rule(spark, inputs.snapshot_location(data_dir)).table


def model_vs_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation lift of the model and the rule, and their difference, per capacity."""
    pivoted = (
        baseline_model_job(spark, data_dir)
        .groupBy("k")
        .pivot("scorer", ["model", "rule"])
    )
    return pivoted.max("lift").selectExpr(
        "k", "model AS model_lift", "rule AS rule_lift", "model - rule AS lift_gain"
    )


def model_gain_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap interval for the model's lift gain over the rule at each capacity."""
    return training.estimate_gain(spark, inputs.snapshot_location(data_dir)).table


def model_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-fold AUC and log loss of the baseline model at three penalty strengths."""
    return training.cross_validate(spark, inputs.snapshot_location(data_dir)).table


def segment_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one model per value segment to compare feature coefficients across segments."""
    return fit_segment_coefficients(inputs.customer_features(spark, data_dir))


def interaction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict churn probabilities with the random forest challenger model."""
    return training.train_challenger(spark, inputs.snapshot_location(data_dir)).table


def out_of_time_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the stored snapshot, save and reload it, then score a later snapshot."""
    lines_df = inputs.processed_lines(spark, data_dir)
    snapshot_path = inputs.snapshot_location(data_dir)
    result = training.score_out_of_time(
        lines_df, snapshot_path, f"{create_scratch_dir(spark, 'model')}/saved"
    )
    return result.table.select(
        "customer_id", "reference_date", "seen_in_training", LABEL, "churn_probability"
    )


def rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four behavioural segments by recency, frequency and spend."""
    return cluster_customers(inputs.customer_features(spark, data_dir))
