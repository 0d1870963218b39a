"""Helpers for building small test tables and comparing results with reference implementations."""

import io
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from lapsewatch.sources.files import FileSystemClient

_ARROW_TYPES = {
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(rows, columns):
    """Build an Arrow table from dictionaries or from tuples in column order."""
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in columns.items()}
    )
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark, rows, columns):
    schema_ddl = ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
    return spark.createDataFrame(make_arrow_table(rows, columns), schema_ddl)


def write_parquet(path, rows, columns):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, columns), path)
    return str(path)


def evaluate(spark, column_fn, values, data_type="string"):
    """Apply a column function to each value and return the results in input order."""
    df = make_df(spark, enumerate(values), {"i": "int", "value": data_type})
    return [row[1] for row in sorted(df.select("i", column_fn(df.value)).collect())]


def collect_multiset(df):
    """Collect rows into a Counter for order-independent comparison that preserves duplicates."""
    return Counter(map(tuple, df.collect()))


def collect_by_key(df, n_keys=1):
    """Map each row's first `n_keys` values to its remaining values. Keys must be unique."""
    rows = df.collect()
    values_by_key = {
        row[:n_keys] if n_keys > 1 else row[0]: row[n_keys:] for row in rows
    }
    assert len(values_by_key) == len(rows)
    return values_by_key


def approx_by_key(expected):
    """Wrap expected values in `pytest.approx` for comparison with a `collect_by_key` result."""
    return {key: pytest.approx(values) for key, values in expected.items()}


def as_pandas(df):
    return df.toArrow().to_pandas()


def read_stored_table(data_dir, table_name):
    return pd.read_parquet(Path(data_dir) / f"{table_name}.parquet")


def list_parquet_files(directory):
    return {
        str(path.relative_to(directory)) for path in Path(directory).rglob("*.parquet")
    }


def plan_of(df):
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


@contextmanager
def watching_writes(inspect_fn):
    """Yield a list that records `inspect_fn(df)` just before each Parquet write."""
    original_write = DataFrameWriter.parquet
    observations = []

    def record_and_write(writer, path):
        observations.append(inspect_fn(writer._df))
        original_write(writer, path)

    with mock.patch.object(DataFrameWriter, "parquet", record_and_write):
        yield observations


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def _crash_at_commit(path_substring, written):
    original_write_record = FileSystemClient.write_record

    def write_or_crash(fs_client, path, record):
        if written or path_substring not in path:
            original_write_record(fs_client, path, record)
        if path_substring in path:
            raise SimulatedCrash(path)

    return mock.patch.object(FileSystemClient, "write_record", write_or_crash)


def crash_before_commit(path_substring):
    """Simulate a job crash after its data is written but before the commit record is written."""
    return _crash_at_commit(path_substring, written=False)


def crash_after_commit(path_substring):
    """Simulate a stream crash after its output is committed but before Spark commits the batch."""
    return _crash_at_commit(path_substring, written=True)


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, sql, data_dir):
    """Assert that `df` has the same columns, types and rows as the DuckDB result of `sql`.

    Row order is ignored, and floating-point columns are compared with a tolerance of 1e-9.
    """
    actual, expected = df.toArrow(), run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    assert (
        actual.select(exact_columns).to_pylist()
        == expected.select(exact_columns).to_pylist()
    )
    for name in float_columns:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        actual_values = actual[name].to_numpy()
        expected_values = expected[name].to_numpy()
        np.testing.assert_allclose(
            actual_values, expected_values, rtol=1e-9, atol=1e-9, err_msg=name
        )


def reference_rule_scores(customers):
    """Compute rule scores from pandas ranks, dividing only once so rounding cannot break ties."""
    ranks = customers[["recency_days", "frequency_180d", "monetary_180d"]].rank()
    weighted_rank_sum = (
        2 * ranks.recency_days - ranks.frequency_180d - ranks.monetary_180d
    )
    return (weighted_rank_sum / len(customers) + 2) / 4


def pairwise_auc(scores, labels):
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    signs = np.sign(scores[labels == 1][:, None] - scores[labels == 0][None, :])
    return (signs.mean() + 1) / 2


def build_feature_matrix(customers):
    log_features = np.log1p(customers[["monetary_180d", "aov_180d"]])
    return np.column_stack(
        [customers.recency_days, customers.frequency_180d, log_features]
    )


class ReferenceModel:
    """Reference implementation of the baseline logistic regression model. Uses gradient descent
    with momentum so that it is independent of the library's solver."""

    def __init__(self, train_df, penalty=1.0):
        features = build_feature_matrix(train_df)
        labels = train_df.churn_60d.to_numpy()
        self.means = features.mean(axis=0)
        self.scales = np.where(np.ptp(features, axis=0) > 0, features.std(axis=0), 1.0)
        design_matrix = self._design(train_df)
        l2_penalties = penalty * np.array([1.0, 1, 1, 1, 0])
        learning_rate = 1 / (np.linalg.norm(design_matrix, 2) ** 2 / 4 + penalty)
        self.coefficients = np.zeros(5)
        velocity = np.zeros(5)
        for _ in range(100_000):
            errors = 1 / (1 + np.exp(-design_matrix @ self.coefficients)) - labels
            gradient = design_matrix.T @ errors + l2_penalties * self.coefficients
            if np.abs(gradient).max() < 1e-9:
                return
            velocity = 0.9 * velocity - learning_rate * gradient
            self.coefficients = self.coefficients + velocity
        raise AssertionError("gradient descent did not settle")

    def _design(self, customers):
        standardized = (build_feature_matrix(customers) - self.means) / self.scales
        return np.column_stack([standardized, np.ones(len(customers))])

    def probability(self, customers):
        return 1 / (1 + np.exp(-self._design(customers) @ self.coefficients))
