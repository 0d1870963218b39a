"""Tests for the query plan and storage properties that jobs need to scale on a large cluster."""

import re
from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import asc, desc

from lapsewatch import bounded
from lapsewatch.concurrency import run_concurrently
from lapsewatch.operators import cleaning, ordering
from lapsewatch.operators.scoring import with_risk_estimate, with_risk_score
from lapsewatch.operators.snapshot import build_snapshot
from lapsewatch.plans.end_to_end import run_all_stages
from lapsewatch.queries import inputs
from lapsewatch.scratch import ScratchScope, materialize, create_scratch_dir
from lapsewatch.sources.zones import Zones, is_delivered_on
from tests.support import collect_multiset, plan_of


def get_shuffles(plan):
    """Return the partitioning type and first key of each shuffle, in reverse execution order."""
    return re.findall(r"\bExchange (\w+)(?:\((\w+))?", plan)


def test_cleaning_pushes_down_filter_and_avoids_shuffles_and_python_udfs(
    spark, awkward_shop
):
    plan = plan_of(cleaning.clean(inputs.raw_lines(spark, awkward_shop)))
    assert not get_shuffles(plan)
    assert "Python" not in plan
    assert "GreaterThan(quantity,0)" in plan


def test_cleaning_parses_customer_id_once(spark, awkward_shop):
    plan = plan_of(cleaning.clean(inputs.raw_lines(spark, awkward_shop)))
    assert plan.count("substring_index(customer_id") == 1


def test_snapshot_scans_once_with_column_pruning_and_date_pushdown(spark, awkward_shop):
    plan = plan_of(
        build_snapshot(inputs.processed_lines(spark, awkward_shop), date(2023, 12, 1))
    )
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert (
        re.sub(r":\w+", "", read_schema)
        == "invoice_no,invoice_date,customer_id,line_amount"
    )
    assert "GreaterThanOrEqual(invoice_date,2023-06-04T00:00)" in plan
    assert "LessThan(invoice_date,2024-01-31T00:00)" in plan


def test_snapshot_preaggregates_by_invoice_to_avoid_customer_skew(spark, awkward_shop):
    plan = plan_of(
        build_snapshot(inputs.processed_lines(spark, awkward_shop), date(2023, 12, 1))
    )
    customer_keys, invoice_keys = re.findall(
        r"Exchange hashpartitioning\((.*), \d+\)", plan
    )
    assert invoice_keys.startswith(f"{customer_keys}, ")
    assert "Expand" not in plan


def test_risk_score_shuffles_once_and_risk_estimate_does_not_shuffle(
    spark, awkward_shop
):
    customers_df = inputs.customer_features(spark, awkward_shop)
    assert get_shuffles(plan_of(with_risk_score(customers_df))) == [
        ("hashpartitioning", "_slot")
    ]
    assert not get_shuffles(plan_of(with_risk_estimate(customers_df)))


def test_reading_one_delivery_date_prunes_other_partitions(spark, awkward_shop, root):
    dataset = Zones(spark, root).transactions
    published_df = dataset.publish(inputs.processed_lines(spark, awkward_shop))
    day = dataset.dates()[0]
    assert all(f"/dt={day}/" in file for file in dataset.read([day]).inputFiles())
    filtered_df = published_df.filter(is_delivered_on([day]))
    assert re.search(rf"PartitionFilters: [^\]]*{day}", plan_of(filtered_df))


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def list_checkpoint_paths(spark):
    return set(Path(spark.conf.get("spark.checkpoint.dir")).iterdir())


def test_scratch_scope_deletes_all_but_retained_tables(spark):
    paths_before = list_checkpoint_paths(spark)
    with ScratchScope(spark) as outer:
        with ScratchScope(spark) as inner:
            results = run_concurrently(
                spark, {"rows": lambda: materialize(spark.range(3))}
            )
            inner_df = inner.keep(results["rows"])
        retained_df = outer.keep(inner_df)
    assert (len(list_checkpoint_paths(spark) - paths_before), retained_df.count()) == (
        1,
        3,
    )


def test_end_to_end_run_cleans_up_scratch_tables(spark, awkward_shop, root):
    paths_before = list_checkpoint_paths(spark)
    assert run_all_stages(
        spark, root, inputs.location(awkward_shop, "raw_lines")
    ).table.count()
    assert list_checkpoint_paths(spark) == paths_before


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="set spark.checkpoint.dir"):
        create_scratch_dir(mock_spark, "table")


def test_positions_do_not_change_when_shuffle_output_is_lost(spark):
    df = spark.range(20_000, numPartitions=4).selectExpr("id", "hash(id) % 3 AS score")
    ordered = ordering.order_rows(df, [desc("score"), asc("id")])
    running_totals_df = ordered.with_running_totals({"total": "id"})
    rows_before = sorted(running_totals_df.collect())
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(running_totals_df.collect()) == rows_before


@pytest.mark.parametrize("limit", [100, 3])
def test_group_offsets_are_broadcast_only_within_row_limit(spark, monkeypatch, limit):
    monkeypatch.setattr(bounded, "MAX_BROADCAST_ROWS", limit)
    df = spark.range(40).selectExpr("id", "id % 10 AS group")
    assert (bounded.broadcast_if_small(df) is df) == (limit < 40)
    numbered_rows = ordering.with_group_row_number(df, ["group"], [asc("id")]).collect()
    assert {row.id: row.position for row in numbered_rows} == {
        n: n // 10 + 1 for n in range(40)
    }


def test_partial_top_k_emits_k_rows_per_group_per_partition(spark):
    df = spark.range(2000, numPartitions=2).selectExpr("id", "id % 3 AS group")
    assert ordering._partial_top_k(df, [asc("id")], 5, ["group"]).count() == 2 * 3 * 5


def test_top_k_preserves_null_groups_and_duplicate_rows(spark):
    df = spark.range(90, numPartitions=20).selectExpr(
        "id", "nullif(id % 2, 0) AS group"
    )
    top_df = ordering.top_k(df.union(df), [asc("id")], 3, by=["group"])
    assert collect_multiset(top_df) == {
        (first_id + offset, group, position): 1
        for first_id, group in ((0, None), (1, 1))
        for position, offset in enumerate((0, 0, 2), 1)
    }
    assert ordering.top_k(df.limit(0), [asc("id")], 3, by=["group"]).isEmpty()


@pytest.mark.parametrize("k", [ordering.MAX_HEAP_ROWS, ordering.MAX_HEAP_ROWS + 1])
def test_top_k_preserves_null_group_on_heap_and_sort_paths(spark, k):
    df = spark.range(9).selectExpr("id", "nullif(id % 3, 0) AS group")
    top_rows = ordering.top_k(df, [asc("id")], k, by=["group"]).collect()
    assert {row.id: row.position for row in top_rows} == {
        n: n // 3 + 1 for n in range(9)
    }
