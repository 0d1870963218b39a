"""Bounded samples for model fitting, selected by hash to be independent of partitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import shiftrightunsigned, xxhash64


def uniform(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic uniform value in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / float(2**52)


def sample_fraction(limit: int, n_rows: int) -> float:
    """Return a fraction that oversamples enough to yield `limit` rows with high probability."""
    return (2 * limit + 50) / max(n_rows, 1)


def sample_at_most(df: DataFrame, key_col: str, limit: int, n_rows: int) -> DataFrame:
    """Sample up to `limit` of `n_rows` rows. Prefiltering bounds the shuffle at any task count."""
    candidates_df = df.filter(uniform(key_col) <= sample_fraction(limit, n_rows))
    return candidates_df.orderBy(uniform(key_col), key_col).limit(limit)
