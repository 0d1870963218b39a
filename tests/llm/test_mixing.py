"""Tests for Poisson replication: copy count distribution, source proportions and row order."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, length, spark_partition_id

from lapsewatch.llm import queries
from lapsewatch.llm.discrete import poisson_cdf
from lapsewatch.llm.mixing import mix, repetition_rates
from lapsewatch.session import get_parallelism
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import collect_multiset, read_stored_table

SOURCED_DOCUMENTS = "doc_id bigint, source string, text string"


def poisson_pmf(k, mean):
    return math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))


@pytest.fixture(scope="module")
def documents(spark):
    """Documents skewed by source: 9,000 `hot`, 900 `cold`, 99 null and one `rare`."""
    source_expr = (
        "if(id < 9000, 'hot', if(id < 9900, 'cold', if(id = 9999, 'rare', NULL)))"
    )
    return spark.range(10_000, numPartitions=3).selectExpr(
        "id AS doc_id", f"{source_expr} AS source"
    )


@pytest.mark.parametrize("mean", [0.001, 2.5, 5000.0])
def test_poisson_cdf_matches_cumulative_pmf(spark, mean):
    means_df = table(spark, [(mean,)], "mean double")
    rows = sorted(poisson_cdf(means_df, "mean", col("mean")).collect())
    for _, k, cdf in rows[::25]:
        assert cdf == pytest.approx(
            sum(poisson_pmf(j, mean) for j in range(k + 1)), abs=1e-9
        )


def test_mixture_matches_source_weights_with_poisson_copy_counts(documents):
    weights = {"hot": 9, "cold": 6, "rare": 5, "absent": 100}
    rates_df = repetition_rates(documents, weights, budget=20_000)
    assert {row.source: row.rate for row in rates_df.collect()} == pytest.approx(
        {"hot": 1, "cold": 20 / 3, "rare": 5000, None: 0}
    )
    rows = mix(documents, rates_df).collect()
    source_counts = Counter(row.source for row in rows)
    assert source_counts == pytest.approx(
        {"hot": 9000, "cold": 6000, "rare": 5000}, rel=0.05
    )
    copy_counts = Counter(row.doc_id for row in rows)
    assert {(row.doc_id, row.copy_index) for row in rows} == {
        (doc_id, index)
        for doc_id, count in copy_counts.items()
        for index in range(count)
    }
    histogram = Counter(copy_counts[doc_id] for doc_id in range(9000))
    assert all(abs(histogram[k] / 9000 - poisson_pmf(k, 1)) < 0.02 for k in range(6))
    assert {row.source for row in rows[:100]} == set(source_counts)


def test_row_order_depends_on_seed_not_partitioning(documents):
    rates_df = repetition_rates(documents)
    baseline = mix(documents, rates_df).collect()
    assert baseline == mix(documents.repartition(7), rates_df).collect()
    assert baseline == sorted(baseline, key=lambda row: row.shuffle_key)
    assert baseline[:20] != mix(documents, rates_df, seed=1).take(20)


def test_balances_skewed_source_across_partitions_in_one_scan(spark, documents):
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    mixed_df = mix(
        documents.mapInArrow(count_rows, documents.schema), repetition_rates(documents)
    )
    partition_sizes = Counter(mixed_df.select(spark_partition_id()).collect()).values()
    assert n_read.value == 10_000
    assert len(partition_sizes) == get_parallelism(spark)
    assert max(partition_sizes) < 2 * min(partition_sizes)


def test_temperature_smooths_weights_and_empty_sources_get_zero_rate(spark):
    rows = [
        (1, "big", "x" * 90_000),
        (2, None, "x" * 10_000),
        (3, "none", None),
        (4, "none", ""),
    ]
    rates_df = repetition_rates(
        table(spark, rows, SOURCED_DOCUMENTS), size=length("text")
    )
    assert {row.source: row[1:] for row in rates_df.collect()} == {
        "big": (90_000, 0.75, pytest.approx(5 / 6)),
        None: (10_000, 0.25, 2.5),
        "none": (0, 0, 0),
    }


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    df = table(spark, [(None, None, None)] * 2, SOURCED_DOCUMENTS)
    conflicting_df = with_conflicting_columns(
        df, "copy_index", "cdf", "fewest", "rate", "size"
    )
    mixed_df = mix(conflicting_df, repetition_rates(conflicting_df, budget=100))
    assert set(collect_multiset(mixed_df).values()) == {2}
    assert set(mixed_df.select("cdf", "fewest", "rate").collect()) == {("theirs",) * 3}


def test_handles_empty_input_and_rejects_negative_weights(spark):
    empty_df = table(spark, [], SOURCED_DOCUMENTS)
    assert mix(empty_df, repetition_rates(empty_df)).isEmpty()
    with pytest.raises(ValueError, match="not negative"):
        repetition_rates(empty_df, {"a": -1})


def test_query_preserves_text_and_approximate_row_count(spark, sample_shop):
    texts = read_stored_table(sample_shop, "documents").set_index("doc_id").text
    rows = queries.source_mixture(spark, sample_shop).collect()
    assert all(row.text == texts[row.doc_id] for row in rows)
    assert len(rows) == pytest.approx(len(texts), rel=0.15)
