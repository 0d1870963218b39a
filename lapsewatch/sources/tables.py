"""Parquet table I/O with schema validation on read, for any file system that Spark supports."""

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from lapsewatch.schemas import (
    CAMPAIGN_CONTACTS,
    POLICY_TERMS,
    PROCESSED_LINES,
    RAW_LINES,
    SNAPSHOT,
    Columns,
    conform_to_schema,
    require_columns,
    normalize_column_names,
)
from lapsewatch.sources.nanosecond import read_nanosecond_parquet

_WINDOW_SUFFIX_PATTERN = re.compile(r"_\d+d$")


def _read_table(spark: SparkSession, path: str, columns: Columns) -> DataFrame:
    """Read a table and normalize its column names, handling pandas nanosecond timestamps."""
    try:
        return normalize_column_names(spark.read.parquet(path))
    except AnalysisException as error:
        if error.getCondition() != "PARQUET_TYPE_ILLEGAL":
            raise
    return read_nanosecond_parquet(spark, path, columns)


def read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw lines. Invoice columns keep their stored types until the cleaning step."""
    lines = _read_table(spark, path, RAW_LINES)
    require_columns(lines, RAW_LINES, path)
    return conform_to_schema(lines, {"dt": "date"}, path)


def read_processed_lines(spark: SparkSession, path: str) -> DataFrame:
    return conform_to_schema(
        _read_table(spark, path, PROCESSED_LINES), PROCESSED_LINES, path
    )


def read_policy_terms(spark: SparkSession, path: str) -> DataFrame:
    return conform_to_schema(spark.read.parquet(path), POLICY_TERMS, path)


def read_campaign_contacts(spark: SparkSession, path: str) -> DataFrame:
    return conform_to_schema(
        _read_table(spark, path, CAMPAIGN_CONTACTS), CAMPAIGN_CONTACTS, path
    )


def read_snapshot(
    spark: SparkSession, path: str, columns: Columns = SNAPSHOT
) -> DataFrame:
    """Read a snapshot and rename window-suffixed columns to the standard names operators expect.

    `lookback_days` and `horizon_days` hold the actual window lengths. Only `columns` are required.
    """
    df = _read_table(spark, path, SNAPSHOT)
    standard_names = {_WINDOW_SUFFIX_PATTERN.sub("_", name): name for name in SNAPSHOT}
    name_map = {
        name: standard_names.get(_WINDOW_SUFFIX_PATTERN.sub("_", name), name)
        for name in df.columns
    }
    renames = {old: new for old, new in name_map.items() if new not in df.columns}
    return conform_to_schema(
        df.withColumnsRenamed(renames) if renames else df, columns, path
    )


def rename_for_windows(
    snapshot: DataFrame, lookback_days: int, horizon_days: int
) -> DataFrame:
    """Rename columns for storage by actual window length, e.g. `monetary_90d` and `churn_30d`."""
    suffixes = {"_180d": f"_{lookback_days}d", "_60d": f"_{horizon_days}d"}
    renames = {
        name: _WINDOW_SUFFIX_PATTERN.sub(lambda match: suffixes[match[0]], name)
        for name in SNAPSHOT
    }
    return snapshot.withColumnsRenamed(renames)


def with_row_id(scan_df: DataFrame, column_name: str = "row_identity") -> DataFrame:
    """Add a row ID to a Parquet scan, hashing file and row index to distinguish duplicate rows."""
    metadata_columns = "_metadata.file_name, _metadata.file_size, _metadata.row_index"
    return scan_df.selectExpr("*", f"xxhash64({metadata_columns}) AS `{column_name}`")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
