"""Random samples and splits of exact size.

Randomness comes from a seeded hash of each row's ID, so results are deterministic across
clusters, partitionings and task retries.
"""

import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, broadcast, col, expr, lit, when, xxhash64

from lapsewatch.bounded import local_table
from lapsewatch.errors import DataError
from lapsewatch.operators.ordering import top_k
from lapsewatch.operators.slots import slice_count
from lapsewatch.schemas import LABEL

# The fraction of customers held out for validation, and the default random seed.
VALIDATION_SHARE = 0.3
SEED = 42

ClassSizes = Mapping[int, int]
_BOUNDARY_SCHEMA = {"label": "int", "slice": "bigint", "offset": "bigint"}


def sample_values(
    df: DataFrame, columns: Sequence[str], id_column: str, n: int = 20, seed: int = SEED
) -> DataFrame:
    """Sample each column's values from up to `n` rows, without replacement, in a single scan.

    `id_column` must be unique, even across otherwise duplicate rows.
    """
    string_columns = (col(name).cast("string") for name in columns)
    hashed = df.select(xxhash64(lit(seed), id_column).alias("_lot"), *string_columns)
    sampled = top_k(hashed, [asc(name) for name in hashed.columns], n, position="_draw")
    values = sampled.unpivot("_draw", list(columns), "column_name", "sampled_value")
    return values.selectExpr("column_name", "int(_draw) AS draw", "sampled_value")


def _stratified_split_index(
    customers: DataFrame,
    seed: int,
    get_split_starts: Callable[[ClassSizes], Mapping[int, Sequence[int]]],
    group: str = f"if({LABEL} IN (0, 1), {LABEL}, -1)",
) -> Column:
    """Randomly split each class and return each row's zero-based split index.

    `get_split_starts` returns, per class, the start position of every split after the first.

    No global sort is needed. Counts per hash bucket locate the buckets that contain a split
    boundary, only those are searched, and the result is a per-row threshold comparison. The hash
    is one-to-one on 64-bit integers, so customers cannot collide.
    """
    spark = customers.sparkSession
    hash_sql = f"xxhash64({int(seed)}L, bigint(customer_id))"
    bucket_sql = f"shiftright({hash_sql}, {64 - slice_count(spark).bit_length()})"
    hashed = customers.selectExpr(
        f"{group} AS label", f"{bucket_sql} AS slice", f"{hash_sql} AS lot"
    )
    bucket_counts = sorted(hashed.groupBy("label", "slice").count().collect())
    sizes, bucket_ranges = Counter(), []
    for label, bucket_id, n_rows in bucket_counts:
        bucket_ranges.append((label, bucket_id, sizes[label], n_rows))
        sizes[label] += n_rows
    if -1 in sizes:
        raise DataError(f"{LABEL} must be 0 or 1 for every customer")

    split_starts = get_split_starts(sizes)
    boundaries = [
        (label, bucket_id, start - rows_before)
        for label, bucket_id, rows_before, n_rows in bucket_ranges
        for start in split_starts[label]
        if rows_before <= start < rows_before + n_rows
    ]
    candidates = hashed.filter(
        col("slice").isin([bucket_id for _, bucket_id, _ in boundaries])
    ).selectExpr(
        "*", "row_number() OVER (PARTITION BY slice, label ORDER BY lot) - 1 AS offset"
    )
    thresholds = candidates.join(
        broadcast(local_table(spark, boundaries, _BOUNDARY_SCHEMA)),
        list(_BOUNDARY_SCHEMA),
    )
    indicators = (
        f"int({group} = {row.label} AND {hash_sql} >= {row.lot}L)"
        for row in thresholds.collect()
    )
    return expr(" + ".join(indicators) or "0")


def is_sampled(
    customers: DataFrame,
    get_sample_size: Callable[[int], int],
    seed: int = SEED,
    group: str = "0",
) -> Column:
    """Flag a random sample of exactly `get_sample_size(n)` customers from each group of size `n`.

    `group` is a SQL expression for a low-cardinality, zero-based group ID.
    """

    def get_sample_ends(sizes: ClassSizes) -> dict[int, list[int]]:
        return {group_id: [get_sample_size(size)] for group_id, size in sizes.items()}

    return _stratified_split_index(customers, seed, get_sample_ends, group) == 0


def _validation_size(n_customers: int, share: float) -> int:
    if not 0 < share < 1:
        raise ValueError(f"the validation share must lie between 0 and 1, got {share}")
    return math.ceil(Fraction(str(share)) * n_customers)


def with_random_split(
    customers: DataFrame, validation_share: float = VALIDATION_SHARE, seed: int = SEED
) -> DataFrame:
    """Add `split_name` ('train' or 'validation') using an exact-size, unstratified split."""
    is_validation = is_sampled(
        customers, lambda size: _validation_size(size, validation_share), seed
    )
    return customers.withColumn(
        "split_name", when(is_validation, "validation").otherwise("train")
    )


def allocate_validation_sizes(sizes: ClassSizes, share: float) -> dict[int, int]:
    """Allocate `share` of all rows, rounded up, across classes by the largest remainder method."""
    total = sum(sizes.values())
    n_validation = _validation_size(total, share)
    quotas = {label: n_validation * size // total for label, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda label: (-(n_validation * sizes[label] % total), label)
    )
    for label in by_remainder[: n_validation - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def with_stratified_split(
    customers: DataFrame, validation_share: float = VALIDATION_SHARE, seed: int = SEED
) -> DataFrame:
    """Add `split_name` ('train' or 'validation') using an exact-size split stratified by churn."""

    def get_train_starts(sizes: ClassSizes) -> dict[int, list[int]]:
        return {
            label: [n]
            for label, n in allocate_validation_sizes(sizes, validation_share).items()
        }

    split_index = _stratified_split_index(customers, seed, get_train_starts)
    return customers.withColumn(
        "split_name", when(split_index == 0, "validation").otherwise("train")
    )


def with_stratified_fold(
    customers: DataFrame, n_folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Add a zero-based `fold` index. Within each class, fold sizes differ by at most one."""
    if n_folds < 2:
        raise ValueError(f"need at least two folds, got {n_folds}")

    def get_fold_starts(sizes: ClassSizes) -> dict[int, list[int]]:
        folds = range(1, n_folds)
        return {
            label: [size * fold // n_folds for fold in folds]
            for label, size in sizes.items()
        }

    return customers.withColumn(
        "fold", _stratified_split_index(customers, seed, get_fold_starts)
    )
