"""Check queries over small synthetic purchase histories against hand-computed results."""

from datetime import date

import pytest

from lapsewatch.operators.drift import compute_feature_drift
from lapsewatch.queries import monitoring, rule, segments, snapshots
from lapsewatch.schemas import PROCESSED_LINES, RAW_LINES, SNAPSHOT
from tests.made_up_shop import FIVE_CUSTOMERS, purchase_on_day, day, purchase, raw_line
from tests.support import approx_by_key, make_df, collect_by_key, plan_of, write_parquet

FEBRUARY = date(2024, 2, 3)
MARCH = date(2024, 3, 3)
# The last day is 400, so the default lookback is days 160 to 340 and the horizon 341 to 400.
PURCHASE_HISTORY = [
    *(purchase_on_day(1, 130, "a", 10.0), purchase_on_day(1, 160, "b", 20.0)),
    *(purchase_on_day(1, 340, "c", 30.0), purchase_on_day(1, 400, "d", 5.0)),
    *(
        purchase_on_day(2, 160, "e", 40.0),
        purchase_on_day(2, 160, "e", 40.0),
        purchase_on_day(2, 220, "f", 20.0),
    ),
    *(purchase_on_day(6, 310, None, 7.0), purchase_on_day(6, 341, "g", 1.0)),
    purchase(4, None),
]


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that runs a query on the given lines and the five-customer snapshot."""

    def run_query(query, lines=PURCHASE_HISTORY):
        write_parquet(tmp_path / "processed_lines.parquet", lines, PROCESSED_LINES)
        write_parquet(tmp_path / "customer_features.parquet", FIVE_CUSTOMERS, SNAPSHOT)
        return query(spark, tmp_path)

    return run_query


def test_windows_include_both_lookback_bounds_and_horizon_end(ask):
    actual = collect_by_key(ask(snapshots.churn_window_sensitivity), 2)
    expected = {
        (90, 30): (day(370), 2, 1, 0.5, 1, 19),
        (90, 90): (day(310), 2, 1, 0.5, 0.5, 13.5),
        (180, 60): (day(340), 3, 1, 1 / 3, 4 / 3, 157 / 3),
        (270, 90): (day(310), 3, 1, 1 / 3, 4 / 3, 137 / 3),
    }
    assert (len(actual), {key: actual[key] for key in expected}) == (
        9,
        approx_by_key(expected),
    )


def test_late_lines_restate_labels_and_features_and_add_new_customers(ask):
    late_lines = [
        purchase_on_day(2, 400),
        purchase_on_day(6, 310, "h", 1.0),
        purchase_on_day(7, 340, "i", 3.0),
        purchase_on_day(1, 401),
    ]
    lines = PURCHASE_HISTORY + [line | {"dt": MARCH} for line in late_lines]
    restated_df = ask(snapshots.late_line_restatement, lines)
    assert collect_by_key(restated_df) == {
        2: (120, 120, 2, 2, 100, 100, 1, 0),
        6: (30, 30, 0, 1, 7, 8, 0, 0),
        7: (None, 0, None, 1, None, 3, None, 1),
    }


def test_purchase_gaps_exclude_time_after_last_purchase(ask):
    expected = {30: (1, 1, 0.2), 31: (1, 1, 0.4), 60: (2, 2, 0.8), 180: (1, 1, 1)}
    assert collect_by_key(ask(snapshots.purchase_gap_profile)) == approx_by_key(
        expected
    )


def test_repurchase_curve_counts_open_gaps_as_at_risk_until_censored(ask):
    """Customers 6 and 2 have been inactive for 59 and 180 days when the history ends."""
    assert collect_by_key(ask(monitoring.repurchase_curve)) == approx_by_key(
        {
            30: (7, 1, 1 / 7),
            31: (6, 1, 2 / 7),
            59: (5, 0, 2 / 7),
            60: (4, 2, 9 / 14),
            180: (2, 1, 23 / 28),
        }
    )


def test_value_segments_are_computed_per_snapshot(ask):
    assert collect_by_key(ask(segments.value_segment_migration), 2) == {
        ("low", "mid"): (1, 10, 50),
        ("low", "high"): (1, 100, 100),
        ("low", "absent"): (1, 100, 0),
        ("high", "absent"): (2, 2400, 0),
        ("absent", "low"): (1, 0, 7),
    }


def test_return_rate_excludes_purchase_on_last_day_of_label_window(ask):
    """The stored snapshot's label window ends on day -1."""
    lines = [
        purchase_on_day(1, -1),
        purchase_on_day(2, 0),
        purchase_on_day(2, 0),
        purchase_on_day(4, 9),
        purchase_on_day(9, 3),
    ]
    lines.append(purchase(5, None))
    assert collect_by_key(ask(snapshots.churner_return_rate, lines), 2) == {
        (1, 6): (1, 0, 0, None, 0),
        (1, 3): (1, 1, 1, 1, 20),
        (0, 3): (1, 0, 0, None, 0),
        (1, 0): (1, 1, 1, 10, 10),
        (0, 0): (1, 0, 0, None, 0),
    }


def test_country_target_lists_handle_timestamp_ties_and_null_countries(ask):
    purchases = [(1, 400, "b"), (1, 400, "B"), (2, 390, "b"), (2, 395, None)]
    purchases += [(3, 380, None), (3, 1, "b")]
    lines = [
        purchase_on_day(customer_id, day_offset) | {"country": country}
        for customer_id, day_offset, country in purchases
    ]
    expected = {1: ("B", 1, 7 / 24), 2: ("b", 1, 11 / 24)}
    assert collect_by_key(ask(rule.country_target_lists, lines)) == approx_by_key(
        expected
    )


def test_backtest_evaluates_each_snapshot_date_on_its_own_horizon(ask):
    """Fifty repeat customers buy again on day 371, one day after the earlier horizon ends."""
    lapsed_lines = [
        purchase_on_day(customer_id, 170) for customer_id in range(100, 200)
    ]
    active_lines = [
        purchase_on_day(customer_id, day_offset)
        for customer_id in range(50)
        for day_offset in (130, 300, 371, 400)
    ]
    actual = collect_by_key(ask(rule.rule_backtest, lapsed_lines + active_lines), 2)
    assert actual == approx_by_key(
        {(day(310), k): (150, 1, 1, 1) for k in (100, 200, 500, 1000)}
        | {(day(340), k): (150, 2 / 3, 2 / 3, 1) for k in (200, 500, 1000)}
        | {(day(340), 100): (150, 2 / 3, 1, 1.5)}
    )


def test_cohorts_are_grouped_by_calendar_month(ask):
    dates = {
        1: ["2023-12-31", "2024-01-01"],
        2: ["2023-12-01", "2023-12-02"],
        3: ["2024-01-31", None],
    }
    lines = [
        purchase(customer_id, invoice_date)
        for customer_id in dates
        for invoice_date in dates[customer_id]
    ]
    assert collect_by_key(ask(monitoring.cohort_retention, lines), 2) == {
        (date(2023, 12, 1), 0): (2, 30, 2, 1),
        (date(2023, 12, 1), 1): (1, 10, 2, 0.5),
        (date(2024, 1, 1), 0): (1, 10, 1, 1),
    }


def test_lines_with_null_invoice_number_and_date_are_never_duplicates(ask):
    sale = purchase_on_day(1, 5)
    no_number = purchase_on_day(1, 5, None)
    no_number_or_date = purchase(1, None, None)
    redelivered_lines = [
        line | {"dt": MARCH} for line in (sale, sale, no_number, no_number_or_date)
    ]
    result_df = ask(
        monitoring.repeated_sales,
        [
            sale,
            sale,
            no_number,
            no_number_or_date,
            no_number_or_date,
            *redelivered_lines,
        ],
    )
    assert plan_of(result_df).count("hashpartitioning(customer_id") == 1
    assert collect_by_key(result_df) == approx_by_key(
        {FEBRUARY: (5, 1, 0, 2, 10, 0.2), MARCH: (4, 0, 3, 1, 30, 0.75)}
    )


def test_customer_with_only_refunds_has_negative_net_spend(spark, tmp_path):
    refunds = [
        raw_line(invoice_no="C1", quantity=1),
        raw_line(customer_id="18", quantity=-4),
    ]
    ignored_lines = [raw_line(customer_id=None), raw_line(customer_id="19", quantity=0)]
    write_parquet(
        tmp_path / "raw_lines.parquet",
        [raw_line(), *refunds, *ignored_lines],
        RAW_LINES,
    )
    expected = {17: (5, 2.5, 2.5, 0.5), 18: (0, 10, -10, None)}
    assert collect_by_key(monitoring.net_spend(spark, tmp_path)) == expected


def test_drift_is_null_when_either_snapshot_is_empty(spark):
    snapshot_df = make_df(spark, FIVE_CUSTOMERS, SNAPSHOT)
    for snapshot_pair in (
        (snapshot_df, snapshot_df.limit(0)),
        (snapshot_df.limit(0), snapshot_df),
    ):
        drift_df = compute_feature_drift(
            *snapshot_pair, ["recency_days", "frequency_180d"]
        )
        assert drift_df.select("psi", "shift").collect() == [(None, None)] * 2
