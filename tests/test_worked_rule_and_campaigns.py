"""Test rule and campaign queries against hand-calculated results for five synthetic customers.

| customer | score | segment | churned | uniform value | segmented value |
| 1        | 0.9   | low     | yes     | -4.1          | -4.55           |
| 2        | 0.6   | low     | yes     | 1             | -2              |
| 3        | 0.6   | low     | no      | 1             | -2              |
| 4        | 0.3   | high    | yes     | 7             | 26              |
| 5        | 0.1   | high    | no      | 15            | 50              |

Every score lies on a bin boundary, and the spend of 100 lies on a segment boundary.
"""

import pytest

from lapsewatch.errors import DataError, SchemaError
from lapsewatch.operators import campaign, pricing
from lapsewatch.plans.campaigns import price_campaign, reprice_campaign
from lapsewatch.queries import campaigns, inputs, rule, segments
from lapsewatch.schemas import POLICY_TERMS, SNAPSHOT
from tests.made_up_shop import FIVE_CUSTOMERS, customer
from tests.support import (
    ReferenceModel,
    approx_by_key,
    collect_by_key,
    read_stored_table,
    write_parquet,
)

CAMPAIGN_TERMS = [
    ("call", "low", 1.0, 0.1),
    ("call", "mid", 2.0, 0.2),
    ("call", "high", 4.0, 0.5),
    ("Call", "high", 4.0, 0.5),
    ("draft", "low", 3.0, 0.25),
    ("draft", "High", 0.0, 0.9),
    ("free", "low", 0.0, 0.0),
]


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("five")
    write_parquet(data_dir / "customer_features.parquet", FIVE_CUSTOMERS, SNAPSHOT)
    write_parquet(data_dir / "policy_terms.parquet", CAMPAIGN_TERMS, POLICY_TERMS)
    return str(data_dir)


@pytest.fixture(scope="module")
def priced(spark, shop):
    return pricing.price_customers(inputs.customer_features(spark, shop))


def test_roc_curve_groups_tied_scores_into_one_point(spark, shop):
    assert collect_by_key(rule.rule_roc_curve(spark, shop)) == approx_by_key(
        {
            1: (0.9, 1, 0, 1 / 3, 0, 1),
            2: (0.6, 2, 1, 2 / 3, 0.5, 2 / 3),
            3: (0.3, 3, 1, 1, 0.5, 0.75),
            4: (0.1, 3, 2, 1, 1, 0.6),
        }
    )


def test_gains_table_rounds_up_fractional_capacity(spark, shop):
    gains = collect_by_key(rule.rule_gains_table(spark, shop))
    assert len(gains) == 100
    assert {percent: gains[percent] for percent in (20, 21, 60, 100)} == approx_by_key(
        {
            20: (1, 1, 5 / 3, 1 / 3, 10 / 510),
            21: (2, 2, 5 / 3, 2 / 3, 110 / 510),
            60: (3, 2, 10 / 9, 2 / 3, 110 / 510),
            100: (5, 3, 1, 1, 1),
        }
    )


def test_boundary_score_falls_in_lower_bin(spark, shop):
    populated_bins = {
        0: (1, 0.1, 0, 0.01),
        2: (1, 0.3, 1, 0.49),
        5: (2, 0.6, 0.5, 0.26),
        8: (1, 0.9, 1, 0.01),
    }
    empty_bins = dict.fromkeys(range(10), (0, None, None, None))
    assert collect_by_key(rule.rule_score_reliability(spark, shop)) == approx_by_key(
        empty_bins | populated_bins
    )


def test_offsetting_weights_produce_tied_scores(spark, tmp_path):
    """Frequency is the only feature that ranks the churner as lower risk, so its weight determines the AUC."""
    customers = [customer(1, 90, 5, 10.0, churned=1), customer(2, 10, 1, 90.0)]
    write_parquet(tmp_path / "customer_features.parquet", customers, SNAPSHOT)
    results = collect_by_key(rule.rule_weight_search(spark, tmp_path), 3)
    aucs = {0: 1, 25: 1, 50: 0.5, 75: 0, 100: 0}
    assert len(results) == 15
    assert results == {weights: (aucs[weights[1]], 0.5, 1) for weights in results}


def test_churn_by_rfm_cell_includes_subtotals(spark, shop):
    cells = collect_by_key(segments.churn_by_rfm_cell(spark, shop), 3)
    expected = {
        (6, 1, "low"): (1, 1, 1),
        (3, 2, "low"): (2, 1, 0.5),
        (0, 6, "high"): (2, 1, 0.5),
        (0, -1, "all"): (2, 1, 0.5),
        (-1, -1, "low"): (3, 2, 2 / 3),
        (-1, -1, "all"): (5, 3, 0.6),
    }
    assert (len(cells), {key: cells[key] for key in expected}) == (
        21,
        approx_by_key(expected),
    )


def test_budget_limit_is_inclusive(priced):
    assert collect_by_key(
        campaign.compute_budget_reach(priced, budgets=[4, 24, 25]), 2
    ) == approx_by_key(
        {
            ("uniform", 4): (0, 0, 0),
            ("uniform", 24): (4, 20, 4.9),
            ("uniform", 25): (5, 25, 19.9),
            ("segmented", 4): (0, 0, 0),
            ("segmented", 24): (3, 15, -8.55),
            ("segmented", 25): (4, 25, 17.45),
        }
    )


def test_value_ranking_outperforms_risk_ranking_until_all_customers_are_targeted(
    priced,
):
    assert collect_by_key(
        campaign.compare_risk_and_value_ranking(priced, ks=[2, 5, 6]), 2
    ) == approx_by_key(
        {
            ("uniform", 2): (-3.1, 22),
            ("uniform", 5): (19.9, 19.9),
            ("segmented", 2): (-6.55, 76),
            ("segmented", 5): (67.45, 67.45),
        }
    )


def test_tied_customers_fall_in_different_deciles(spark, shop):
    assert collect_by_key(
        campaigns.campaign_segment_mix(spark, shop), 2
    ) == approx_by_key(
        {
            (0, "low"): (1, -4.1, -4.55),
            (2, "low"): (1, 1, -2),
            (4, "low"): (1, 1, -2),
            (6, "high"): (1, 7, 26),
            (8, "high"): (1, 15, 50),
        }
    )


def test_scenario_curves_exclude_incomplete_policies(spark, shop):
    points = [(1, 1, -0.1), (2, 2, 4.9), (3, 3, 9.9), (4, 7, 65.9), (5, 11, 161.9)]
    expected = {
        ("call", 10 * decile): points[(decile - 1) // 2] for decile in range(1, 11)
    }
    assert collect_by_key(
        campaigns.policy_scenario_curves(spark, shop), 2
    ) == approx_by_key(expected)


def test_best_offer_excludes_zero_value_offers_and_breaks_ties_by_name(spark, shop):
    assert collect_by_key(
        campaigns.best_offer_per_customer(spark, shop)
    ) == approx_by_key(
        {
            1: ("low", None, 0, 0),
            2: ("low", "draft", 3, 12),
            3: ("low", "draft", 3, 12),
            4: ("high", "Call", 4, 56),
            5: ("high", "Call", 4, 96),
        }
    )


def test_computes_break_even_terms(priced):
    expected = {1: (9, 5 / 9, 0.9), 5: (449, 25 / 449, 8.98)}
    assert collect_by_key(
        campaign.compute_break_even_terms(priced, ks=[1, 5, 6])
    ) == approx_by_key(expected)


def test_pricing_with_calibrated_probability_and_order_value(spark, shop):
    """Calibration pools customers 2 to 4 (average order values 50, 50 and 400 / 6) at probability 2 / 3."""
    pricing_columns = {"chance": "calibrated_probability", "value": "aov_180d"}
    curves = price_campaign(
        spark, inputs.snapshot_location(shop), [1, 5], **pricing_columns
    ).table
    assert dict(curves.select("k", "cum_ev_uniform").collect()) == approx_by_key(
        {1: -4, 5: 109 / 9 - 25}
    )


def test_pricing_with_custom_ranking_column(spark, shop):
    curves = price_campaign(
        spark, inputs.snapshot_location(shop), [1], order="monetary_180d"
    ).table
    assert collect_by_key(curves) == approx_by_key({1: (15, 50, 35)})


def test_repricing_covers_all_probability_value_and_policy_combinations(spark, shop):
    curves = collect_by_key(
        reprice_campaign(spark, inputs.snapshot_location(shop), [2, 5, 9]).table, 4
    )
    customers = read_stored_table(shop, "customer_features")
    model_benefit = (
        0.1 * ReferenceModel(customers).probability(customers) @ customers.monetary_180d
    )
    expected = {
        ("rule", "monetary_180d", "uniform", 2): (6.9, 10, -3.1),
        ("rule", "monetary_180d", "segmented", 5): (102.45, 35, 67.45),
        ("calibrated", "monetary_180d", "uniform", 5): (41, 25, 16),
        ("calibrated", "aov_180d", "uniform", 5): (109 / 9, 25, 109 / 9 - 25),
        ("model", "monetary_180d", "uniform", 5): (
            model_benefit,
            25,
            model_benefit - 25,
        ),
    }
    assert (len(curves), {key: curves[key] for key in expected}) == (
        24,
        approx_by_key(expected),
    )


def test_rejects_invalid_pricing_columns(spark, shop):
    location = inputs.snapshot_location(shop)
    with pytest.raises(SchemaError, match="lacks required columns: margin"):
        price_campaign(spark, location, value="margin")
    with pytest.raises(
        DataError, match=r"frequency_180d lies outside \[0, 1\] for 4 customers"
    ):
        reprice_campaign(spark, location, chances={"orders": "frequency_180d"})
