"""Helpers for creating, collecting and broadcasting small DataFrames."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast

from lapsewatch.schemas import Columns

MAX_BROADCAST_ROWS = 100_000
_ARROW_TYPES = {
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
}


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], columns: Columns
) -> DataFrame:
    """Create a small DataFrame that is embedded in the query plan and needs no Python worker."""
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in columns.items()}
    )
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def collect_if_small(df: DataFrame, limit: int) -> list[Row] | None:
    """Collect `df` to the driver, or return None if it has more than `limit` rows."""
    rows = df.take(limit + 1)
    return rows if len(rows) <= limit else None


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Mark a narrow DataFrame for broadcast if it is small; otherwise leave it to be shuffled."""
    first_rows = df.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if first_rows.num_rows > MAX_BROADCAST_ROWS:
        return df
    return broadcast(df.sparkSession.createDataFrame(first_rows, df.schema))
