"""Row numbers, running totals and top-k over a total order, without a single-partition sort.

Every `order` must end in a unique tie-breaker column, so that row numbers are deterministic
across task retries.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    expr,
    lit,
    pmod,
    spark_partition_id,
    struct,
)

from lapsewatch.bounded import broadcast_if_small
from lapsewatch.operators.slots import slice_count
from lapsewatch.scratch import materialize
from lapsewatch.session import get_parallelism

# Up to this many rows, top-k merges per-partition heaps instead of running a full sort.
MAX_HEAP_ROWS = 10_000
_MAX_SHORTLISTS_PER_GROUP = 1_024
_EARLY_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


@dataclass(frozen=True)
class OrderedRows:
    """A DataFrame whose `position` column numbers its rows from 1 to `size`."""

    rows: DataFrame
    position: str
    size: int

    def head(self, k: int) -> "OrderedRows":
        top_rows = self.rows.filter(col(self.position) <= k)
        return replace(self, rows=top_rows, size=min(k, self.size))

    def percent_band(self, step: int) -> Column:
        """Return the smallest top-percent band that contains each row.

        Bands are multiples of `step` percent, with their row counts rounded up.
        """
        if step < 1 or 100 % step:
            raise ValueError(f"the step must divide 100 percent, got {step}")
        band_index = f"(`{self.position}` - 1) * {100 // step} DIV {max(self.size, 1)}"
        return expr(f"int({band_index} + 1) * {step}")

    def with_running_totals(self, totals: Mapping[str, str]) -> DataFrame:
        """Add a running total, including the current row, for each `name: column` entry.

        Positions are split into equal-sized blocks. A window sums within each block, and the total
        of the preceding blocks is added from an array with one offset per block.
        """
        block_size = self.size // slice_count(self.rows.sparkSession) + 1
        block_id = f"(`{self.position}` - 1) DIV {block_size}"
        sum_exprs = (
            expr(f"coalesce(sum(`{totals[name]}`), 0) AS `{name}`") for name in totals
        )
        block_totals = sorted(
            self.rows.groupBy(expr(block_id)).agg(*sum_exprs).collect()
        )
        window = (
            f"PARTITION BY _block ORDER BY `{self.position}` ROWS UNBOUNDED PRECEDING"
        )
        running_totals = {}
        for name, column in totals.items():
            offset = _array_lookup_sql(
                accumulate((row[name] for row in block_totals), initial=0), "_block"
            )
            running_totals[name] = expr(
                f"{offset} + coalesce(sum(`{column}`) OVER ({window}), 0)"
            )
        return (
            self.rows.selectExpr("*", f"{block_id} AS _block")
            .withColumns(running_totals)
            .drop("_block")
        )


def _array_lookup_sql(numbers: Iterable[int | float], index: str) -> str:
    """Build SQL that looks up a zero-based index in a small array of numeric literals."""
    literals = (f"double('{n}')" if isinstance(n, float) else str(n) for n in numbers)
    return f"get(array({', '.join(literals)}), int({index}))"


def order_rows(
    df: DataFrame, order: Sequence[Column], position: str = "position"
) -> OrderedRows:
    """Assign global row numbers, starting at 1, with a single range shuffle.

    Spark resamples range boundaries each time a plan runs, so the sorted partitions are
    materialized before they are counted. One row per shuffle partition is collected.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    id_exprs = (
        "spark_partition_id() AS _range",
        "monotonically_increasing_id() AS _serial",
    )
    materialized = materialize(sorted_df.selectExpr("*", *id_exprs))
    partition_stats = sorted(
        materialized.groupBy("_range").agg(F.min("_serial"), count("*")).collect()
    )
    offsets, total_rows = {0: 0}, 0
    for partition_id, min_row_id, n_rows in partition_stats:
        offsets[partition_id] = total_rows + 1 - min_row_id
        total_rows += n_rows
    offset = _array_lookup_sql(
        (offsets.get(partition_id, 0) for partition_id in range(max(offsets) + 1)),
        "_range",
    )
    numbered = materialized.selectExpr(
        "* EXCEPT (_range, _serial)", f"_serial + {offset} AS `{position}`"
    )
    return OrderedRows(numbered, position, total_rows)


def with_group_row_number(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    position: str = "position",
) -> DataFrame:
    """Number the rows of each group from 1. Supports arbitrarily large groups and null keys."""
    numbered = order_rows(df, [*map(col, by), *order], "_overall").rows
    # Wrap the join key in a struct to make the join null-safe.
    keyed = numbered.withColumn("_group", struct(*by))
    group_starts = keyed.groupBy("_group").agg(F.min("_overall").alias("_start"))
    row_number = expr("_overall - _start + 1").alias(position)
    return keyed.join(broadcast_if_small(group_starts), "_group").select(
        *df.columns, row_number
    )


def top_k(
    df: DataFrame,
    order: Sequence[Column],
    k: int,
    by: Sequence[str] = (),
    position: str = "position",
) -> DataFrame:
    """Return the top `k` rows, overall or per group, with their one-based position."""
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    if k > MAX_HEAP_ROWS and by:
        return with_group_row_number(df, by, order, position).filter(col(position) <= k)
    if k > MAX_HEAP_ROWS:
        return order_rows(df, order, position).head(k).rows
    candidates = _partial_top_k(df, order, k, by) if by else df.orderBy(*order).limit(k)
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    top_rows = candidates.withColumn(position, row_number).filter(col(position) <= k)
    return top_rows.withColumn(position, col(position).cast("bigint"))


def _partial_top_k(
    df: DataFrame, order: Sequence[Column], k: int, by: Sequence[str]
) -> DataFrame:
    """Salt each group and keep the top `k` rows per salt, so no task processes a whole group.
    The result always contains the group's overall top `k`.

    For a small `k`, Spark applies the limit before the shuffle. The partition ID is then used as
    the salt, so each task shuffles only `k` rows per group. For a larger `k`, rows are spread
    evenly by hash.
    """
    spark = df.sparkSession
    n_salts = min(get_parallelism(spark), _MAX_SHORTLISTS_PER_GROUP)
    has_limit_pushdown = k <= int(spark.conf.get(_EARLY_LIMIT_SETTING))
    salt = pmod(
        spark_partition_id() if has_limit_pushdown else expr("hash(*)"), lit(n_salts)
    )
    row_number = F.row_number().over(Window.partitionBy(*by, "_part").orderBy(*order))
    numbered = df.withColumn("_part", salt).withColumn("_number", row_number)
    return numbered.filter(col("_number") <= k).drop("_part", "_number")


def explode_top_k_by_capacity(
    ranked: DataFrame, ks: Sequence[int], position: str
) -> DataFrame:
    """Repeat each ranked row for every capacity `k` greater than or equal to its position."""
    return explode_capacities(ranked, ks).filter(col(position) <= col("k"))


def explode_capacities(df: DataFrame, ks: Sequence[int]) -> DataFrame:
    """Repeat each row once for every distinct capacity `k`."""
    if not ks or min(ks) < 1:
        raise ValueError(f"capacities must be at least 1, got {list(ks)}")
    literals = ", ".join(f"{int(k)}L" for k in sorted(set(ks)))
    return df.selectExpr("*", f"explode(array({literals})) AS k")


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Return the first `n` rows, sorted by all columns from left to right for determinism."""
    return df.orderBy(*(asc_nulls_last(f"`{name}`") for name in df.columns)).limit(n)
