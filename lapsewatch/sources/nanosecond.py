"""Read Parquet files with nanosecond timestamps, which pandas writes but Spark rejects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lapsewatch.functions.dates import nanosecond_timestamp
from lapsewatch.schemas import Columns, normalize_column_names


def read_nanosecond_parquet(
    spark: SparkSession, path: str, columns: Columns
) -> DataFrame:
    """Read a table whose declared date and timestamp columns may be stored in nanoseconds.

    Schema merging reads all file footers on the executors, so mixed time units fail instead of
    being misread. Inference needs `nanosAsLong`, so a separate session isolates that setting.
    """
    inference_session = spark.newSession()
    inference_session.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    schema = inference_session.read.option("mergeSchema", "true").parquet(path).schema
    df = normalize_column_names(spark.read.schema(schema).parquet(path))
    timestamp_columns = {
        name: nanosecond_timestamp(col(name))
        for name, data_type in df.dtypes
        if data_type == "bigint" and columns.get(name) in ("timestamp_ntz", "date")
    }
    return df.withColumns(timestamp_columns)
