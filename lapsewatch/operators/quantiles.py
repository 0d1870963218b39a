"""Exact, linearly interpolated quantiles.

Spark's exact `percentile` holds every distinct value in one task. This module uses bucket counts
to locate the buckets that contain the target positions, and sorts only those.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from lapsewatch.bounded import local_table
from lapsewatch.operators.distribution import (
    Distribution,
    compute_distributions,
    bucketize_values,
)

Distributions = Mapping[str, Distribution]
# A column name and a zero-based position in its sorted values.
ColumnPosition = tuple[str, int]
_TARGET_SCHEMA = {
    "_column": "int",
    "_slot": "bigint",
    "position": "bigint",
    "offset": "bigint",
}


def _search_buckets(
    df: DataFrame,
    distributions: Distributions,
    positions: Sequence[ColumnPosition],
    weight: str,
) -> dict[ColumnPosition, float]:
    """Look up the values at `positions`, sorting only within the buckets that contain them."""
    names = sorted({name for name, _ in positions})
    targets = []
    for name, position in positions:
        bucket = distributions[name].slot_at(position)
        targets.append(
            (names.index(name), bucket.number, position, position - bucket.rows_before)
        )
    bucketings = {name: distributions[name].slotting for name in names}
    bucket_keys = sorted(
        {str(bucket * len(names) + column) for column, bucket, *_ in targets}
    )
    candidates = bucketize_values(df, bucketings, weight=weight).filter(
        f"_slot * {len(names)} + _column IN ({', '.join(bucket_keys)})"
    )
    window = "PARTITION BY _column, _slot ORDER BY _value ROWS UNBOUNDED PRECEDING"
    cumulative = candidates.withColumn("through", expr(f"sum(_weight) OVER ({window})"))
    offsets = broadcast(local_table(df.sparkSession, targets, _TARGET_SCHEMA))
    matched = cumulative.join(offsets, ["_column", "_slot"]).filter(
        "offset BETWEEN through - _weight AND through - 1"
    )
    return {
        (names[row["_column"]], row.position): row["_value"]
        for row in matched.collect()
    }


def _get_values_at_positions(
    df: DataFrame,
    distributions: Distributions,
    positions: set[ColumnPosition],
    weight: str,
) -> dict[ColumnPosition, float]:
    values = {
        (name, pos): distributions[name].slot_at(pos).only_value
        for name, pos in positions
    }
    if unresolved := [key for key, value in values.items() if value is None]:
        values |= _search_buckets(df, distributions, unresolved, weight)
    return values


def _interpolate(lower: float, upper: float, fraction: Fraction) -> float:
    """Interpolate linearly, staying below `upper` so rounding never crosses a bin edge."""
    if lower == upper:
        return lower
    return min(lower + (upper - lower) * float(fraction), math.nextafter(upper, lower))


def quantiles(
    df: DataFrame, columns: Sequence[str], levels: Sequence[Fraction], weight: str = "1"
) -> dict[str, list[float]]:
    """Return each column's values at sorted positions `level * (n - 1)`, or [] if it has none.

    Levels are fractions because 0.7 * (n - 1) in floating point can fall just below an integer
    position and miss the value at that position.
    """
    distributions = compute_distributions(df, columns, weight=weight)
    positions = {
        name: [level * (dist.n_values - 1) for level in levels] if dist.n_values else []
        for name, dist in distributions.items()
    }
    neighbours = {
        (name, round_fn(position))
        for name in columns
        for position in positions[name]
        for round_fn in (math.floor, math.ceil)
    }
    values = _get_values_at_positions(df, distributions, neighbours, weight)
    return {
        name: [
            _interpolate(
                values[name, math.floor(pos)], values[name, math.ceil(pos)], pos % 1
            )
            for pos in positions[name]
        ]
        for name in columns
    }


def quantile_edges(df: DataFrame, column: str, n_bins: int) -> list[float]:
    """Return the `n_bins + 1` edges of equal-frequency bins, including duplicate edges."""
    levels = [Fraction(step, n_bins) for step in range(n_bins + 1)]
    return quantiles(df, [column], levels)[column]
