"""Tests for snapshots that share shuffles across multiple reference dates."""

import re

import pytest

from lapsewatch.operators import snapshot
from lapsewatch.operators.rule_checks import backtest_rule
from lapsewatch.operators.snapshot import build_snapshots
from lapsewatch.queries import inputs
from lapsewatch.schemas import PROCESSED_LINES
from lapsewatch.session import get_parallelism
from tests.made_up_shop import WHOLESALER_ID, purchase_on_day, day, purchase
from tests.support import (
    collect_multiset,
    make_df,
    collect_by_key,
    plan_of,
    watching_writes,
)

REFERENCE_DATES = [day(offset) for offset in (180, 181, 200, 201, 340)]
SMALL_CUSTOMERS = [purchase_on_day(n, n) for n in range(1, 400)]


def test_backtest_replicates_purchases_only_after_shuffle(spark):
    with watching_writes(plan_of) as plans:
        backtest_rule(make_df(spark, SMALL_CUSTOMERS, PROCESSED_LINES))
    post_join_plan, pre_join_plan = plans[0].split("BroadcastHashJoin")
    assert "Exchange" not in post_join_plan
    assert pre_join_plan.count("+- Exchange ") == 2


def test_skewed_customer_is_not_shuffled_to_single_partition(spark, awkward_shop):
    lines = inputs.processed_lines(spark, awkward_shop)
    plan = plan_of(build_snapshots(lines, REFERENCE_DATES, n_lines=lines.count()))
    regular_plan, skewed_plan, _ = re.split(r"FileScan.*", plan)
    assert re.search(
        rf"REPARTITION.*NOT \(customer_id#\w+ = {WHOLESALER_ID}\)",
        regular_plan,
        re.DOTALL,
    )
    assert "REPARTITION" not in skewed_plan and f" = {WHOLESALER_ID})" in skewed_plan


def test_partition_count_scales_with_line_count(spark):
    lines = make_df(spark, SMALL_CUSTOMERS, PROCESSED_LINES)
    plans = (
        plan_of(build_snapshots(lines, REFERENCE_DATES, n_lines=n))
        for n in (10**6, 10**10)
    )
    small_count, large_count = (
        int(re.search(r"(\d+)\), REPARTITION", plan)[1]) for plan in plans
    )
    assert small_count < large_count == 2 * get_parallelism(spark)


def test_multi_day_invoice_counts_once_per_lookback_window(spark):
    invoice_lines = [purchase_on_day(0, offset, "a") for offset in (0, 0, 20, 300)]
    lines = make_df(spark, invoice_lines + SMALL_CUSTOMERS, PROCESSED_LINES)
    actual = build_snapshots(lines, REFERENCE_DATES, n_lines=lines.count()).filter(
        "customer_id = 0"
    )
    assert collect_by_key(
        actual.select("reference_date", "frequency_180d", "monetary_180d")
    ) == {
        day(180): (1, 30),
        day(181): (1, 10),
        day(200): (1, 10),
        day(340): (1, 10),
    }


@pytest.mark.parametrize("large", [set(), {None}, {WHOLESALER_ID, 901}])
def test_results_are_independent_of_skewed_key_selection(
    spark, awkward_shop, monkeypatch, large
):
    monkeypatch.setattr(snapshot, "_large_customers", lambda *_: large)
    edge_cases = [
        purchase_on_day(None, 200),
        purchase_on_day(901, 200, None),
        purchase_on_day(902, 200, "", None),
        purchase(1, None),
    ]
    edge_cases += [
        purchase_on_day(901, 201, None),
        purchase_on_day(903, 200, ""),
        purchase_on_day(903, 201, "", float("inf")),
    ]
    lines = inputs.processed_lines(spark, awkward_shop)
    lines = lines.unionByName(make_df(spark, edge_cases * 2, PROCESSED_LINES))
    actual = build_snapshots(lines, REFERENCE_DATES, n_lines=10**6)
    assert collect_multiset(actual) == collect_multiset(
        build_snapshots(lines, REFERENCE_DATES)
    )


def test_empty_input_returns_no_rows(spark):
    assert build_snapshots(
        make_df(spark, [], PROCESSED_LINES), REFERENCE_DATES, n_lines=0
    ).isEmpty()
