"""Strategies for splitting numeric values into range buckets that can be sorted independently.

Bucket IDs are monotonic: a larger value never gets a smaller ID. The strategy affects only how
work is partitioned, never the result.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import IntegralType, TimestampNTZType

from lapsewatch.functions.dates import SECONDS_PER_DAY, epoch_seconds
from lapsewatch.session import get_parallelism

_SLICES_PER_TASK = 8
_MIN_SLICES, _MAX_SLICES = 64, 16_384
_SAMPLED_ROWS_PER_SLICE = 1_000
# Exclusive bounds on the base-2 logarithm of any positive, finite double.
_MIN_EXPONENT, _MAX_EXPONENT = -1075, 1025


@dataclass(frozen=True)
class FixedWidthBuckets:
    """Equal-width buckets. A width of 1 gives each integer its own bucket."""

    width: float = 1

    def assign(self, df: DataFrame, value: str, name: str) -> DataFrame:
        return df.withColumn(name, expr(f"floor({value} / {self.width}D)"))


@dataclass(frozen=True)
class LogScaleBuckets:
    """Logarithmically spaced buckets, suited to long-tailed values such as spend."""

    per_doubling: int

    def assign(self, df: DataFrame, value: str, name: str) -> DataFrame:
        shifted_log2 = f"least(log2(abs({value})), {_MAX_EXPONENT}) + {-_MIN_EXPONENT}"
        bucket_sql = (
            f"bigint(sign({value})) * floor(({shifted_log2}) * {self.per_doubling})"
        )
        return df.withColumn(name, expr(bucket_sql))


@dataclass(frozen=True)
class CutPointBuckets:
    """One bucket for each cut point, and one for each interval between cut points."""

    values: Sequence[float]

    def assign(self, df: DataFrame, value: str, name: str) -> DataFrame:
        successors = (math.nextafter(cut, math.inf) + 0.0 for cut in self.values)
        splits = sorted({-math.inf, 0.0, math.inf, *self.values, *successors})
        bucketed = Bucketizer(splits=splits, inputCol=value, outputCol=name).transform(
            df
        )
        # The last bucket includes its upper bound, so move infinity into a separate bucket.
        return bucketed.withColumn(
            name, expr(f"bigint({name}) + int({value} = double('inf'))")
        )


Bucketing = FixedWidthBuckets | LogScaleBuckets | CutPointBuckets


def slice_count(spark: SparkSession) -> int:
    """Return the number of slices to use for sort-based operations.

    Several slices per task balance the load. The upper limit bounds every per-slice table that is
    collected or broadcast, regardless of input size.
    """
    return min(max(_SLICES_PER_TASK * get_parallelism(spark), _MIN_SLICES), _MAX_SLICES)


def cast_to_double(df: DataFrame, column: str) -> Column:
    """Cast a column to double, mapping NaN to null, -0.0 to 0.0 and timestamps to epoch seconds."""
    if isinstance(df.schema[column].dataType, TimestampNTZType):
        return epoch_seconds(col(f"`{column}`"))
    return expr(f"nanvl(double(`{column}`), NULL) + 0D")


def default_bucketing(df: DataFrame, column: str, n_slices: int) -> Bucketing:
    """Choose a bucketing strategy that usually suits the column's type, without scanning data."""
    data_type = df.schema[column].dataType
    if isinstance(data_type, IntegralType):
        return FixedWidthBuckets()
    if isinstance(data_type, TimestampNTZType):
        return FixedWidthBuckets(SECONDS_PER_DAY)
    return LogScaleBuckets(math.ceil(n_slices / 2))


def compute_quantile_cuts(
    df: DataFrame, columns: Sequence[str], n_slices: int
) -> dict[str, CutPointBuckets]:
    """Compute cut points leaving under 2 / `n_slices` of the rows per interval, regardless of skew.

    Any value more frequent than that is always a cut point. Quantiles are estimated on a
    bounded sample, because a single task has to merge the sketches from all other tasks.
    """
    sample_fraction = min(_SAMPLED_ROWS_PER_SLICE * n_slices / max(df.count(), 1), 1.0)
    values = df.select(
        *(cast_to_double(df, column).alias(column) for column in columns)
    )
    levels = [step / n_slices for step in range(n_slices + 1)]
    quantiles = values.sample(sample_fraction, seed=0).approxQuantile(
        list(columns), levels, 0.25 / n_slices
    )
    return {
        column: CutPointBuckets(sorted(set(cuts)))
        for column, cuts in zip(columns, quantiles)
    }
