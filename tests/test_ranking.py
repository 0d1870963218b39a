"""Tests for ranks, quantiles and row positions, using pandas and NumPy as references."""

import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import asc, desc, desc_nulls_last, spark_partition_id

from lapsewatch.operators import distribution, ordering
from lapsewatch.operators.quantiles import quantile_edges, quantiles
from lapsewatch.operators.ranking import with_percentile_rank, with_rank_range
from lapsewatch.operators.slots import CutPointBuckets, LogScaleBuckets
from tests.support import as_pandas, make_df

EDGE_CASE_VALUES = [
    None,
    math.nan,
    0.0,
    -0.0,
    1.0,
    1.0 + 2**-52,
    5e-324,
    math.inf,
    -math.inf,
    1.7e308,
]


def create_indexed_df(spark, values, data_type="double"):
    return make_df(spark, enumerate(values), {"id": "bigint", "value": data_type})


def create_skewed_df(spark, n=30_000):
    """Create a DataFrame where a third of the rows share one value and a sixth are null."""
    value_expr = "CASE WHEN id % 3 = 0 THEN 0.25D WHEN id % 6 != 1 THEN hash(id) % 9000 / 1e4 END"
    return spark.range(n, numPartitions=5).selectExpr("id", f"{value_expr} AS value")


def assert_ranks_match_pandas(df):
    ranked_pdf = as_pandas(with_percentile_rank(df, "value", "id"))
    np.testing.assert_allclose(
        ranked_pdf.pct_rank, ranked_pdf.value.astype(float).rank(pct=True)
    )
    np.testing.assert_allclose(ranked_pdf.inverse_pct_rank, 1 - ranked_pdf.pct_rank)


def test_ties_get_average_rank(spark):
    ranked_df = with_percentile_rank(
        create_indexed_df(spark, [10, 20, 20, 30, None], "bigint"), "value", "id"
    )
    assert [row.pct_rank for row in sorted(ranked_df.collect())] == [
        0.25,
        0.625,
        0.625,
        1.0,
        None,
    ]


@settings(max_examples=6, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_VALUES) | st.floats(-5, 5), min_size=20, max_size=300
    )
)
def test_ranks_match_pandas_for_edge_case_doubles(spark, values):
    assert_ranks_match_pandas(create_indexed_df(spark, values))


def test_ranks_match_pandas_for_skewed_data(spark):
    assert_ranks_match_pandas(create_skewed_df(spark))


@pytest.mark.parametrize(
    "slotting", [LogScaleBuckets(32), CutPointBuckets([-math.inf, 0.0, 1.0, math.inf])]
)
def test_bucket_assignment_is_monotonic(spark, slotting):
    values = sorted(
        {sign * value for value in EDGE_CASE_VALUES[2:] for sign in (1, -1)}
    )
    buckets = as_pandas(
        slotting.assign(create_indexed_df(spark, values), "value", "slot")
    ).slot.tolist()
    assert buckets == sorted(buckets)
    assert len(set(buckets)) > len(values) / 2


def test_narrow_value_range_is_bucketed_by_quantile(spark):
    df = spark.range(100_000).selectExpr("id", "1e9 + hash(id) % 50000 / 1e3 AS value")
    assert (
        distribution.compute_distributions(df, ["value"])["value"].largest_sort()
        < 100_000 / 16
    )
    assert_ranks_match_pandas(df)


def test_high_cardinality_integers_fall_back_to_cut_point_buckets(spark, monkeypatch):
    monkeypatch.setattr(distribution, "MAX_LISTED_SLOTS", 50)
    df = spark.range(3000).selectExpr("id", "id * id % 1009 AS value")
    assert isinstance(
        distribution.compute_distributions(df, ["value"])["value"].slotting,
        CutPointBuckets,
    )
    assert_ranks_match_pandas(df)


def test_only_single_value_buckets_are_large(spark):
    value_dist = distribution.compute_distributions(
        create_skewed_df(spark), ["value"], max_share=4 / 64
    )["value"]
    shares = {
        bucket: bucket.rows / value_dist.n_values for bucket in value_dist.groups[()]
    }
    assert max(shares, key=shares.get).only_value == 0.25
    assert all(
        share < 2 / 64 for bucket, share in shares.items() if bucket.only_value is None
    )


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE coalescing to keep all shuffle partitions, as Spark does on large data."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_ranking_spreads_skewed_value_across_partitions(spark, uncoalesced):
    df = create_skewed_df(spark)
    ranked_df = with_rank_range(
        df, distribution.compute_distributions(df, ["value"])["value"], "id"
    )
    partition_ids = as_pandas(ranked_df.withColumn("task", spark_partition_id())).task
    assert partition_ids.value_counts(normalize=True).max() < 0.22


def test_positions_and_running_totals_span_partitions(spark, uncoalesced):
    ordered = ordering.order_rows(
        create_skewed_df(spark), [desc_nulls_last("value"), asc("id")]
    )
    actual = as_pandas(
        ordered.with_running_totals({"total": "value", "id_total": "id"})
    )
    actual = actual.sort_values(["value", "id"], ascending=[False, True])
    assert len(ordered.rows.inputFiles()) == 8
    assert actual.position.tolist() == list(range(1, ordered.size + 1))
    assert actual.id_total.tolist() == actual.id.cumsum().tolist()
    np.testing.assert_allclose(actual.total, actual.value.fillna(0).cumsum())


@pytest.mark.parametrize("heap_rows", [1000, 3])
@pytest.mark.parametrize("by", [[], ["group"]])
def test_top_k_heap_and_sort_paths_match_pandas(spark, monkeypatch, heap_rows, by):
    monkeypatch.setattr(ordering, "MAX_HEAP_ROWS", heap_rows)
    df = spark.range(500).selectExpr("id", "id % 7 AS value", "int(id < 4) AS group")
    actual = as_pandas(ordering.top_k(df, [desc("value"), asc("id")], 10, by))
    expected = as_pandas(df).sort_values(["value", "id"], ascending=[False, True])
    expected["position"] = expected.groupby(by or (lambda _: 0)).cumcount() + 1
    expected = expected[expected.position <= 10]
    assert dict(zip(actual.id, actual.position)) == dict(
        zip(expected.id, expected.position)
    )


def test_capacities_below_one_are_rejected(spark):
    with pytest.raises(ValueError, match="at least 1"):
        ordering.explode_capacities(spark.range(1), [0, 5])


def test_quantiles_interpolate_like_numpy(spark):
    df = create_skewed_df(spark)
    levels = [Fraction(percent, 100) for percent in (0, 1, 25, 50, 90, 99, 100)]
    actual = quantiles(df, ["value", "id"], levels)
    for name, values in as_pandas(df).items():
        np.testing.assert_allclose(
            actual[name], np.nanquantile(values, [float(q) for q in levels])
        )


def test_quantile_at_integer_position_returns_exact_value(spark):
    values = [step / 10 for step in range(721)]
    assert quantile_edges(create_indexed_df(spark, values), "value", 10) == values[::72]


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.integers(0, 300), min_size=1, max_size=300))
def test_quantile_edges_match_pandas(spark, cents):
    values = [cent / 100 for cent in cents]
    expected = pd.Series(values).quantile(np.linspace(0, 1, 5))
    np.testing.assert_allclose(
        quantile_edges(create_indexed_df(spark, values), "value", 4), expected
    )


def test_quantile_edges_are_empty_when_all_values_are_null_or_nan(spark):
    assert quantile_edges(create_indexed_df(spark, [None, math.nan]), "value", 3) == []
