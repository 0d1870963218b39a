"""Global ranking, with tied values assigned their average rank."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, asc_nulls_last, broadcast, coalesce, col, expr

from lapsewatch.bounded import local_table
from lapsewatch.operators.distribution import Distribution, compute_distributions
from lapsewatch.operators.ordering import order_rows
from lapsewatch.operators.slots import cast_to_double, slice_count


def _build_bucket_lookup(df: DataFrame, distribution: Distribution) -> DataFrame:
    """Build a lookup table with one row per group and bucket.

    `compute_distributions` bounds the row count, so the table is safe to broadcast.
    """
    dtypes = dict(df.dtypes)
    schema = {name: dtypes[name] for name in distribution.by}
    schema |= dict.fromkeys(("_slot", "_rows_before", "_rows", "_group_rows"), "bigint")
    rows = [
        (
            *group,
            bucket.number,
            bucket.rows_before,
            bucket.rows,
            buckets[-1].rows_before + buckets[-1].rows,
        )
        for group, buckets in distribution.groups.items()
        for bucket in buckets
    ]
    return broadcast(local_table(df.sparkSession, rows, schema))


def _with_ranks_in_buckets(
    bucketed: DataFrame, distribution: Distribution, key: str
) -> DataFrame:
    """Rank the rows within each bucket.

    Missing and high-frequency values may make up most of the table. They need no sorting, so
    they are salted by `key` to avoid skew and pass through the window unranked.
    """
    n_salts = slice_count(bucketed.sparkSession)
    skewed_buckets = distribution.common_value_slots(
        min_rows=distribution.n_values / n_salts
    )
    literals = (
        ", ".join(f"{bucket_id}L" for bucket_id in sorted(skewed_buckets)) or "NULL"
    )
    skip_ranking = f"_slot IS NULL OR _slot IN ({literals})"
    partition_keys = (
        "_slot",
        f"if({skip_ranking}, pmod(hash(`{key}`), {n_salts}), 0)",
        *distribution.by,
    )
    window = (
        f"PARTITION BY {', '.join(partition_keys)} ORDER BY `{distribution.column}`"
    )
    return bucketed.withColumns(
        {
            "_first": expr(f"if({skip_ranking}, NULL, rank() OVER ({window}))"),
            "_last": expr(f"if({skip_ranking}, NULL, count(*) OVER ({window}))"),
        }
    )


def with_rank_range(
    df: DataFrame, distribution: Distribution, key: str, exact: bool = True
) -> DataFrame:
    """Add `<column>_first` and `<column>_last`, the one-based min and max rank of a value and its
    ties, and `<column>_count`, the number of ranked values. All are null for a missing value.

    `key` is any column that uniquely identifies a row. With `exact=False`, a value gets the rank
    range of its whole bucket, which avoids a shuffle.
    """
    column = distribution.column
    numeric_df = df.withColumn("_value", cast_to_double(df, column))
    bucketed = distribution.slotting.assign(numeric_df, "_value", "_slot")
    min_rank, max_rank = "1", "_rows"
    if exact and distribution.mixed_slots():
        bucketed = _with_ranks_in_buckets(bucketed, distribution, key)
        min_rank = "coalesce(_first, 1)"
        max_rank = "coalesce(_last, _rows)"
    joined = bucketed.join(
        _build_bucket_lookup(df, distribution), [*distribution.by, "_slot"], "left"
    )
    return joined.selectExpr(
        *(f"`{name}`" for name in df.columns),
        f"_rows_before + {min_rank} AS `{column}_first`",
        f"_rows_before + {max_rank} AS `{column}_last`",
        f"_group_rows AS `{column}_count`",
    )


def _rank_range_columns(column: str) -> list[str]:
    return [f"{column}_first", f"{column}_last", f"{column}_count"]


def _percentile_rank(column: str) -> Column:
    return expr(f"(`{column}_first` + `{column}_last`) / (2 * `{column}_count`)")


def with_percentile_rank(df: DataFrame, column: str, key: str) -> DataFrame:
    """Add `pct_rank`, the average rank divided by the number of values, and `inverse_pct_rank`.

    Unlike `percent_rank` and `cume_dist`, this maps 10, 20, 20, 30 to 0.25, 0.625, 0.625, 1.
    """
    ranked = with_rank_range(df, compute_distributions(df, [column])[column], key)
    pct_rank = _percentile_rank(column)
    ranked = ranked.withColumns(
        {"pct_rank": pct_rank, "inverse_pct_rank": 1 - pct_rank}
    )
    return ranked.drop(*_rank_range_columns(column))


def with_asc_desc_ranks(df: DataFrame, column: str, key: str) -> DataFrame:
    """Add percentile ranks, `position_asc` and `position_desc` (nulls last, ties broken by `key`).

    Ties keep their order in both directions, so the descending position is derived from the
    ascending one and the table is sorted only once.
    """
    min_rank, max_rank, count = (col(name) for name in _rank_range_columns(column))
    sorted_df = order_rows(df, [asc_nulls_last(column), asc(key)], "position_asc").rows
    ranked = with_rank_range(
        sorted_df, compute_distributions(df, [column])[column], key
    )
    position = col("position_asc")
    pct_rank = _percentile_rank(column)
    return ranked.select(
        *sorted_df.columns,
        coalesce(count - max_rank + position - min_rank + 1, position).alias(
            "position_desc"
        ),
        pct_rank.alias("pct_rank"),
        (1 - pct_rank).alias("inverse_pct_rank"),
    )
