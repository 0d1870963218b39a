"""Exact column histograms over ordered buckets, used to compute ranks and quantiles.

An unpartitioned window runs in a single task. To avoid that, one pass counts the rows in each
value range, which gives every bucket's row offset. A single-value bucket needs no sorting,
regardless of its size. Other buckets are sorted independently, so the counts are also used to
detect skew: if one is too large, the column is rebucketed using its own quantiles.
"""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from lapsewatch.bounded import collect_if_small
from lapsewatch.operators.slots import (
    Bucketing,
    cast_to_double,
    compute_quantile_cuts,
    slice_count,
    default_bucketing,
)

# Maximum number of bucket counts collected to the driver or subsequently broadcast.
MAX_LISTED_SLOTS = 250_000
# A multi-value bucket is skewed if it exceeds this multiple of the average slice size.
_SLICES_PER_CROWD = 4
# Up to this many rows, sorting a bucket is faster than another pass to split it.
_MIN_CROWD = 5_000


class Bucket(NamedTuple):
    """Bucket statistics. `entries` is the sort size, less than `rows` for pre-aggregated input."""

    number: int
    rows_before: int
    rows: int
    entries: int
    lowest: float
    highest: float

    @property
    def only_value(self) -> float | None:
        """The bucket's single distinct value, or None if it has several."""
        return self.lowest if self.lowest == self.highest else None


@dataclass(frozen=True)
class Distribution:
    """The non-empty buckets of one column in ascending order, for each group of rows."""

    column: str
    slotting: Bucketing
    by: tuple[str, ...]
    groups: Mapping[tuple, Sequence[Bucket]]
    n_missing: int

    @property
    def n_values(self) -> int:
        return sum(
            buckets[-1].rows_before + buckets[-1].rows
            for buckets in self.groups.values()
        )

    def slot_at(self, position: int) -> Bucket:
        """Return the bucket containing a zero-based position in the sorted, ungrouped column."""
        buckets = self.groups[()]
        return buckets[
            bisect_right(buckets, position, key=lambda bucket: bucket.rows_before) - 1
        ]

    def mixed_slots(self) -> set[int]:
        """Return the IDs of buckets that need sorting: those with multiple values in any group."""
        return {
            bucket.number
            for bucket in chain(*self.groups.values())
            if bucket.only_value is None
        }

    def largest_sort(self) -> int:
        """Return the maximum per-group entry count among the buckets in `mixed_slots`."""
        mixed_ids = self.mixed_slots()
        sizes = (
            bucket.entries
            for bucket in chain(*self.groups.values())
            if bucket.number in mixed_ids
        )
        return max(sizes, default=0)

    def common_value_slots(self, min_rows: float) -> set[int]:
        """Return the IDs of single-value buckets with more than `min_rows` rows in any group."""
        large_ids = {
            bucket.number
            for bucket in chain(*self.groups.values())
            if bucket.rows > min_rows
        }
        return large_ids - self.mixed_slots()


def bucketize_values(
    df: DataFrame,
    bucketings: Mapping[str, Bucketing],
    by: Sequence[str] = (),
    weight: str = "1",
) -> DataFrame:
    """Bucketize and unpivot columns to rows of `_column` index, `_slot`, `_value` and `_weight`."""
    value_exprs = (
        cast_to_double(df, name).alias(f"_value{i}")
        for i, name in enumerate(bucketings)
    )
    wide = df.select(*by, expr(f"{weight} AS _weight"), *value_exprs)
    for i, bucketing in enumerate(bucketings.values()):
        wide = bucketing.assign(wide, f"_value{i}", f"_slot{i}")
    structs = (
        f"struct({i} AS _column, _slot{i} AS _slot, _value{i} AS _value)"
        for i in range(len(bucketings))
    )
    return wide.selectExpr(*by, f"inline(array({', '.join(structs)}))", "_weight")


def _bucket_counts(
    df: DataFrame, bucketings: Mapping[str, Bucketing], by: Sequence[str], weight: str
) -> DataFrame:
    buckets = bucketize_values(df, bucketings, by, weight).groupBy(
        *by, "_column", "_slot"
    )
    return buckets.agg(
        *map(expr, ("sum(_weight)", "count(*)", "min(_value)", "max(_value)"))
    )


def _build_distributions(
    bucketings: Mapping[str, Bucketing], by: Sequence[str], counts: Sequence[Row]
) -> dict[str, Distribution]:
    groups = [defaultdict(list) for _ in bucketings]
    n_missing = [0] * len(bucketings)
    sorted_counts = sorted(counts, key=lambda row: row["_slot"] or 0)
    for (
        *group_key,
        col_idx,
        bucket_id,
        n_rows,
        n_entries,
        min_value,
        max_value,
    ) in sorted_counts:
        if bucket_id is None:
            n_missing[col_idx] += n_rows
            continue
        buckets = groups[col_idx][tuple(group_key)]
        row_offset = buckets[-1].rows_before + buckets[-1].rows if buckets else 0
        buckets.append(
            Bucket(bucket_id, row_offset, n_rows, n_entries, min_value, max_value)
        )
    return {
        name: Distribution(
            name, bucketing, tuple(by), dict(groups[col_idx]), n_missing[col_idx]
        )
        for col_idx, (name, bucketing) in enumerate(bucketings.items())
    }


def _compute_with_quantile_buckets(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], n_slices: int, weight: str
) -> dict[str, Distribution]:
    """Compute distributions over quantile buckets, coarsening until the counts can be collected.

    Groups also partition the work, so a larger number of groups needs fewer buckets each.
    """
    while n_slices:
        bucketings = compute_quantile_cuts(df, columns, n_slices)
        counts = collect_if_small(
            _bucket_counts(df, bucketings, by, weight), MAX_LISTED_SLOTS
        )
        if counts is not None:
            return _build_distributions(bucketings, by, counts)
        n_slices //= 4
    raise ValueError(f"{', '.join(by)} must form a short list of groups")


def compute_distributions(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    max_share: float | None = None,
    weight: str = "1",
) -> dict[str, Distribution]:
    """Compute numeric or temporal distributions, usually in one pass that shuffles only counts.

    `by` is for low-cardinality grouping keys defined by the caller, such as reference dates.
    `max_share` is the maximum fraction of rows in a multi-value bucket; by default it is small
    enough to spread the sorting over all tasks. `weight` is a SQL expression for the number of
    rows that each row represents in pre-aggregated input.
    """
    if max_share:
        n_slices, min_skew_rows = math.ceil(_SLICES_PER_CROWD / max_share), 0
    else:
        n_slices, min_skew_rows = slice_count(df.sparkSession), _MIN_CROWD
    bucketings = {name: default_bucketing(df, name, n_slices) for name in columns}
    counts = collect_if_small(
        _bucket_counts(df, bucketings, by, weight), MAX_LISTED_SLOTS
    )
    candidates = {} if counts is None else _build_distributions(bucketings, by, counts)
    distributions = {
        name: dist
        for name, dist in candidates.items()
        if dist.largest_sort()
        <= max(dist.n_values * _SLICES_PER_CROWD / n_slices, min_skew_rows)
    }
    if remaining_cols := [name for name in columns if name not in distributions]:
        distributions |= _compute_with_quantile_buckets(
            df, remaining_cols, by, n_slices, weight
        )
    return {name: distributions[name] for name in columns}
