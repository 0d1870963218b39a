"""Check that approximate queries stay within their documented error bounds."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from lapsewatch.operators import sketches
from lapsewatch.operators.snapshot import SnapshotWindows
from lapsewatch.queries import estimates
from tests.support import as_pandas, reference_rule_scores, read_stored_table


@pytest.fixture(params=["awkward_shop", "sample_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def assert_near_rank(values, estimate, quantile):
    assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1


def assert_lookback_sizes(actual, lines, lookback_days):
    lines = lines.dropna(subset="invoice_date")
    days = lines.invoice_date.dt.normalize()
    assert sorted(row.reference_date for row in actual) == list(
        pd.date_range(days.min(), days.max()).date
    )
    for ref_date, n_lines, *distinct_counts in actual:
        window_lines = lines[
            days.between(str(ref_date - timedelta(lookback_days)), str(ref_date))
        ]
        assert n_lines == len(window_lines)
        expected = [
            window_lines.customer_id.nunique(),
            window_lines.invoice_no.nunique(),
        ]
        assert distinct_counts == pytest.approx(expected, rel=0.05)


def test_line_percentiles_are_within_rank_error(spark, shop):
    raw = read_stored_table(shop, "raw_lines")
    batches = {"all": raw} | {str(day): lines for day, lines in raw.groupby("dt")}
    actual = estimates.approx_line_percentiles(spark, shop).collect()
    assert len(actual) == len(batches) * 2 * 6
    for row in actual:
        values = batches[row.delivery][row.column_name].dropna()
        assert row.n == len(values)
        assert_near_rank(values, row.estimate, row.percent_level / 100)


def test_frequent_values_are_within_count_error(spark, shop):
    raw = read_stored_table(shop, "raw_lines")
    actual = estimates.approx_frequent_values(spark, shop).collect()
    for name in ("customer_id", "stock_code", "country"):
        counts = raw[name].value_counts()
        n = raw[name].count()
        reported = {
            row.column_value: row.n_estimate
            for row in actual
            if row.column_name == name
        }
        assert {*counts.index[counts >= 0.005 * n]} <= reported.keys()
        assert reported.keys() <= {*counts.index[counts >= 0.004 * n]}
        assert reported == pytest.approx(
            counts[list(reported)].to_dict(), abs=0.001 * n
        )


def test_spend_deciles_have_exact_counts_within_approximate_edges(spark, shop):
    customers = read_stored_table(shop, "customer_features")
    spend = customers.monetary_180d
    bins = sorted(estimates.approx_spend_deciles(spark, shop).collect())
    assert (len(bins), bins[0].bin_lower, bins[-1].bin_upper) == (
        10,
        spend.min(),
        spend.max(),
    )
    for index, lower, upper, n, churn_rate in bins:
        labels = customers.churn_60d[
            spend.between(lower, upper, "right" if index else "both")
        ]
        assert (n, churn_rate) == (
            len(labels),
            pytest.approx(labels.mean()) if n else None,
        )
        assert_near_rank(spend, upper, (index + 1) / 10)


def test_risk_estimates_are_within_tolerance_and_monotonic_in_spend(spark, shop):
    customers = read_stored_table(shop, "customer_features").merge(
        as_pandas(estimates.approx_risk_score(spark, shop))
    )
    np.testing.assert_allclose(
        customers.risk_estimate, reference_rule_scores(customers), atol=0.002
    )
    groups = customers.sort_values("monetary_180d").groupby(
        ["recency_days", "frequency_180d"]
    )
    assert groups.risk_estimate.is_monotonic_decreasing.all()


def test_lookback_counts_on_edge_case_data(spark, awkward_shop):
    actual = estimates.approx_active_customers(spark, awkward_shop).collect()
    assert_lookback_sizes(
        actual, read_stored_table(awkward_shop, "processed_lines"), 180
    )


def test_lookback_counts_above_sketch_capacity_with_date_gap(spark):
    lines = spark.range(200_000).selectExpr(
        "if(id % 3 = 0, 0, id DIV 2) AS customer_id",
        "string(id) AS invoice_no",
        "make_timestamp_ntz(2024, 1, array(1, 2, 3, 10)[id % 4], 0, 0, 0) AS invoice_date",
    )
    actual = sketches.estimate_lookback_counts(
        lines, SnapshotWindows(lookback_days=2)
    ).collect()
    assert_lookback_sizes(actual, as_pandas(lines), 2)
