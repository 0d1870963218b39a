"""Tests for campaign launches, uplift measurement and value forecasts, using synthetic data."""

import math
import random

import pytest

from lapsewatch.plans.campaigns import price_campaign
from lapsewatch.plans.forecasts import forecast_value
from lapsewatch.plans.launch import launch_campaign
from lapsewatch.queries import experiments, inputs
from lapsewatch.schemas import (
    CAMPAIGN_CONTACTS,
    POLICY_TERMS,
    PROCESSED_LINES,
    SNAPSHOT,
)
from tests.made_up_shop import FIVE_CUSTOMERS, purchase_on_day, day
from tests.support import (
    approx_by_key,
    as_pandas,
    collect_by_key,
    list_parquet_files,
    read_stored_table,
    write_parquet,
)


@pytest.fixture(scope="module")
def past_campaign(tmp_path_factory):
    """Transactions span days 1 to 61, so only day 0 and 1 contacts have a full outcome window."""
    data_dir = tmp_path_factory.mktemp("past")
    contacts = [
        *[
            (1, "call", day(0), False),
            (1, "call", day(0), True),
            (1, "call", day(-9), None),
        ],
        *[(2, "call", day(0), False)] * 2,
        *[(3, "call", day(0), True), (3, "call", day(1), False)],
        *[
            (4, "call", day(1), True),
            (5, "call", day(-1), False),
            (5, "call", day(0), False),
        ],
        *[
            (9, "call", day(0), False),
            (5, "late", day(2), False),
            (5, "untermed", day(0), False),
        ],
    ]
    lines = [
        purchase_on_day(9, 1),
        purchase_on_day(2, 60, amount=50.0),
        purchase_on_day(3, 61),
        purchase_on_day(4, 61, amount=8.0),
    ]
    terms = [("call", "low", 1.0, 0.1), ("call", "high", 4.0, 0.5)]
    write_parquet(data_dir / "campaign_contacts.parquet", contacts, CAMPAIGN_CONTACTS)
    write_parquet(data_dir / "processed_lines.parquet", lines, PROCESSED_LINES)
    write_parquet(data_dir / "customer_features.parquet", FIVE_CUSTOMERS, SNAPSHOT)
    write_parquet(data_dir / "policy_terms.parquet", terms, POLICY_TERMS)
    return data_dir


def test_uplift_uses_first_contact_per_customer(spark, past_campaign):
    margin = math.exp(1.96 * math.sqrt(0.5))
    assert collect_by_key(
        experiments.measured_uplift(spark, past_campaign), 2
    ) == approx_by_key(
        {
            ("call", "low"): (2, 1, 1, 1, 0.5, 1 - 0.5 * margin, 1 - 0.5 / margin),
            ("call", "high"): (0, 1, 0, 0, None, None, None),
            ("untermed", "high"): (1, 0, 1, 0, None, None, None),
        }
    )


def test_realized_value_requires_treatment_and_control_groups(spark, past_campaign):
    points = [
        (1, 1, 0, 1, -0.1, None, None),
        (2, 2, 0, 2, 4.9, None, None),
        (3, 2, 1, 2, 4.9, 50, 48),
        (4, 2, 2, 2, 4.9, 42, 40),
    ]
    k_by_percent = dict(zip(range(10, 101, 10), [1, 1, 2, 2, 2, 3, 3, 4, 4, 4]))
    expected = {("call", percent): points[k - 1] for percent, k in k_by_percent.items()}
    assert collect_by_key(
        experiments.realized_campaign_value(spark, past_campaign), 2
    ) == approx_by_key(expected)


def test_launch_targets_profitable_customers_with_exact_control_fraction(
    spark, tmp_path, root
):
    """Customer `n` spent 1000 * n + 1 on day `n`, so risk decreases with customer ID."""
    lines = [purchase_on_day(n, n, amount=1000.0 * n + 1) for n in range(36)]
    contacts = [
        (1, "x", day(-24), True),
        (2, "x", day(-25), False),
        (3, "x", None, None),
    ]
    log_path = write_parquet(tmp_path / "contacts.parquet", contacts, CAMPAIGN_CONTACTS)
    source = write_parquet(tmp_path / "lines.parquet", lines, PROCESSED_LINES)
    result = launch_campaign(spark, root, log_path, source=source)
    targets = sorted(result.table.collect())
    assert [row[:3] for row in targets] == [
        (n, "segmented", day(36)) for n in range(2, 36)
    ]
    assert [row.list_position for row in targets] == list(range(1, 35))
    assert result.report["left_out"] == dict(
        under_observation=1, no_value=1, beyond_capacity=0
    )
    sizes = {
        name: tuple(stats.values())[:3]
        for name, stats in result.report["segments"].items()
    }
    assert sizes == {"low": (8, 2, 40), "mid": (10, 2, 50), "high": (10, 2, 100)}

    random.Random(1).shuffle(lines)
    shuffled = write_parquet(tmp_path / "shuffled.parquet", lines, PROCESSED_LINES)
    assert (
        sorted(launch_campaign(spark, root, log_path, source=shuffled).table.collect())
        == targets
    )

    files_before = list_parquet_files(root)
    later_source = write_parquet(
        tmp_path / "later.parquet", [*lines, purchase_on_day(35, 36)], PROCESSED_LINES
    )
    capped = launch_campaign(spark, root, log_path, capacity=9, source=later_source)
    assert sorted(row.in_control_group for row in capped.table.collect()) == [
        False
    ] * 8 + [True]
    assert files_before < list_parquet_files(root)


def test_forecast_outperforms_past_spend_and_supports_campaign_pricing(
    spark, sample_shop, root
):
    result = forecast_value(
        spark, root, source=inputs.location(sample_shop, "processed_lines")
    )
    actual = as_pandas(result.table).set_index("customer_id").sort_index()
    lines = read_stored_table(sample_shop, "processed_lines")
    age_days = (
        lines.invoice_date.max().normalize() - lines.invoice_date.dt.normalize()
    ).dt.days
    past, future = (
        lines[age_days.between(*bounds)].groupby("customer_id").line_amount.sum()
        for bounds in ((180, 360), (0, 179))
    )
    assert actual.monetary_180d.to_dict() == pytest.approx(past.to_dict())
    assert list(actual.future_spend) == pytest.approx(
        list(future.reindex(past.index, fill_value=0))
    )

    held_out = actual[actual.split_name == "validation"].drop(columns="split_name")
    assert len(held_out) == math.ceil(3 * len(actual) / 10)
    clipped = held_out.clip(upper=held_out.future_spend.quantile(0.99))
    mse = clipped.sub(clipped.future_spend, axis=0).pow(2).mean()
    correlations = held_out.rank().corr().future_spend
    for name, metrics in result.report["validation"].items():
        assert tuple(metrics.values()) == pytest.approx((correlations[name], mse[name]))
    assert correlations.predicted_spend > correlations.monetary_180d
    assert mse.predicted_spend < 0.9 * mse.monetary_180d
    priced = price_campaign(
        spark, result.report["location"], [50], value="predicted_spend"
    )
    assert priced.table.count() == 1


def test_validation_targets_do_not_leak_into_forecast(spark, tmp_path, root):
    def run_forecast(name, lines):
        source = write_parquet(tmp_path / name, lines, PROCESSED_LINES)
        forecast_df = forecast_value(spark, root, source=source).table
        return collect_by_key(
            forecast_df.select("customer_id", "split_name", "predicted_spend")
        )

    lines = [purchase_on_day(n, n, amount=n + 1.0) for n in range(40)]
    lines += [purchase_on_day(n, 300, amount=2.0 * n + 1) for n in range(0, 40, 2)]
    before = run_forecast("before", lines)
    outliers = [
        purchase_on_day(n, 299, amount=1e6)
        for n, (split, _) in before.items()
        if split != "train"
    ]
    assert run_forecast("after", lines + outliers) == approx_by_key(before)
    assert run_forecast("alone", [purchase_on_day(1, 0), purchase_on_day(2, 180)]) == {
        1: ("validation", 0)
    }
