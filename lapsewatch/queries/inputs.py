"""Readers for the input tables in a data directory, each stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.schemas import WORKBOOKS, conform_to_schema
from lapsewatch.sources import tables


def location(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def snapshot_location(data_dir: str) -> str:
    return location(data_dir, "customer_features")


def workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uploaded spreadsheets, one row per file."""
    path = location(data_dir, "workbooks")
    return conform_to_schema(spark.read.parquet(path), WORKBOOKS, path)


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw invoice lines."""
    return tables.read_raw_lines(spark, location(data_dir, "raw_lines"))


def processed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the validated purchase lines."""
    return tables.read_processed_lines(spark, location(data_dir, "processed_lines"))


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored, labelled customer snapshot."""
    return tables.read_snapshot(spark, snapshot_location(data_dir))


def policy_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the what-if retention offers per policy and value segment."""
    return tables.read_policy_terms(spark, location(data_dir, "policy_terms"))


def campaign_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read past campaigns' target lists, including control group assignments."""
    return tables.read_campaign_contacts(spark, location(data_dir, "campaign_contacts"))
