"""Tests that samples, splits and folds are exactly sized, unbiased and deterministic."""

from collections import Counter

import pytest

from lapsewatch.errors import DataError
from lapsewatch.operators.sampling import (
    allocate_validation_sizes,
    with_stratified_fold,
    with_stratified_split,
)
from lapsewatch.plans.reports import sample_identifiers
from lapsewatch.queries import profiles
from lapsewatch.schemas import RAW_LINES
from tests.made_up_shop import raw_line
from tests.support import as_pandas, collect_multiset, write_parquet


def create_labelled_customers(spark, n, n_churned, partitions=3):
    customers_df = spark.range(n, numPartitions=partitions)
    return customers_df.selectExpr(
        "id AS customer_id", f"int(id < {n_churned}) AS churn_60d"
    )


@pytest.mark.parametrize(
    "sizes, quotas",
    [
        ({0: 60, 1: 40}, {0: 18, 1: 12}),
        ({0: 5, 1: 5}, {0: 2, 1: 1}),
        ({0: 1, 1: 6}, {0: 0, 1: 3}),
        ({1: 10}, {1: 3}),
        ({}, {}),
    ],
)
def test_validation_sizes_are_allocated_by_largest_remainder(sizes, quotas):
    assert allocate_validation_sizes(sizes, 0.3) == quotas


def test_stratified_split_is_exact_unbiased_and_independent_of_partitioning(spark):
    split_df = with_stratified_split(create_labelled_customers(spark, 10_000, 4_000))
    validation_pdf = as_pandas(split_df).query("split_name == 'validation'")
    assert Counter(validation_pdf.churn_60d) == {0: 1_800, 1: 1_200}
    assert all(
        250 < n < 350 for n in Counter(validation_pdf.customer_id // 1_000).values()
    )
    assert collect_multiset(split_df) == collect_multiset(
        with_stratified_split(
            create_labelled_customers(spark, 10_000, 4_000, partitions=11)
        )
    )
    assert collect_multiset(split_df) != collect_multiset(
        with_stratified_split(create_labelled_customers(spark, 10_000, 4_000), seed=1)
    )


def test_folds_differ_by_at_most_one_customer_per_class(spark):
    sizes = collect_multiset(
        with_stratified_fold(create_labelled_customers(spark, 1_006, 3)).select(
            "churn_60d", "fold"
        )
    )
    assert sorted(sizes[0, fold] for fold in range(5)) == [200, 200, 201, 201, 201]
    assert sorted(sizes[1, fold] for fold in range(5)) == [0, 0, 1, 1, 1]


def test_stratified_split_rejects_null_labels(spark):
    unlabelled_df = create_labelled_customers(spark, 5, 2).replace(1, None, "churn_60d")
    with pytest.raises(DataError, match="must be 0 or 1"):
        with_stratified_split(unlabelled_df)


def test_small_table_is_fully_sampled_including_duplicates_and_nulls(spark, tmp_path):
    lines = [raw_line(), raw_line(), raw_line(invoice_no=None, customer_id=" 17 ")]
    write_parquet(tmp_path / "raw_lines.parquet", lines, RAW_LINES)
    assert collect_multiset(
        profiles.identifier_sample(spark, tmp_path).drop("draw")
    ) == {
        ("invoice_no", "1001"): 2,
        ("invoice_no", None): 1,
        ("stock_code", "A1"): 3,
    }
    sampled_rows = profiles.sample_rows(spark, tmp_path).collect()
    assert sorted(row.sampled_value for row in sampled_rows) == [" 17 ", "17", "17"]
    assert sorted(row.draw for row in sampled_rows) == [1, 2, 3]


def test_duplicate_lines_are_sampled_independently(spark, tmp_path):
    lines = [raw_line()] * 2_000 + [raw_line(invoice_no=f"n{n}") for n in range(4_000)]
    lines_df = spark.read.parquet(
        write_parquet(tmp_path / "lines.parquet", lines, RAW_LINES)
    )
    sample_df = sample_identifiers(lines_df, n=600).where("column_name = 'invoice_no'")
    counts = Counter(row.sampled_value for row in sample_df.collect())
    assert counts.total() == 600
    assert 160 < counts.pop("1001") < 240
    assert set(counts.values()) == {1}
    assert collect_multiset(sample_df) <= collect_multiset(
        sample_identifiers(lines_df, n=600)
    )
