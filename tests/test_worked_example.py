"""Check 18 invoice lines against hand-computed results, from cleaning to campaign value."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from lapsewatch.functions.bins import RECENCY_EDGES
from lapsewatch.operators import campaign, cleaning, evaluation, pricing, segments
from lapsewatch.operators.scoring import with_risk_score
from lapsewatch.operators.snapshot import build_snapshot
from lapsewatch.schemas import RAW_LINES
from lapsewatch.scratch import materialize
from tests.made_up_shop import raw_line
from tests.support import make_df

INVOICE_LINES = [
    ("1000", 1, "2011-04-12 23:59", 99.0, "1"),
    ("1001", 2, "2011-04-13 00:00", 5.0, "1"),
    ("1002", 1, "2011-10-10 23:59", 20.0, "2.0"),
    ("1002", 1, "2011-10-10 23:59", 20.0, "2"),
    ("1003", 3, "2011-10-10 08:00", 20.0, "2"),
    ("1004", 1, "2011-10-11 00:00", 1.0, "2"),
    ("1005", 10, "2011-10-03 12:00", 30.0, "3"),
    ("1006", 1, "2011-12-09 12:50", 1.0, "3"),
    ("c1007", 4, "2011-10-03 09:00", 50.0, "4"),
    ("C1008", 4, "2011-12-20 09:00", 50.0, "4"),
    (None, 5, "2011-08-11 10:00", 10.0, "5"),
    ("1009", 1, "2011-11-01 10:00", 5.0, "6"),
    ("1010", -1, "2011-11-01 10:00", 5.0, "1"),
    ("1011", 0, "2011-11-01 10:00", 5.0, "1"),
    ("1012", 1, "2011-11-01 10:00", 0.0, "1"),
    ("1013", 1, "2011-11-01 10:00", math.nan, "1"),
    ("1014", 1, "2011-09-01 10:00", 5.0, None),
    ("1015", 1, "2011-09-01 10:00", 5.0, "abc"),
]


@pytest.fixture(scope="module")
def valid(spark):
    columns = ("invoice_no", "quantity", "invoice_date", "unit_price", "customer_id")
    rows = [raw_line(**dict(zip(columns, line))) for line in INVOICE_LINES]
    parsed_rows = [
        row | {"invoice_date": datetime.fromisoformat(row["invoice_date"])}
        for row in rows
    ]
    return cleaning.clean(make_df(spark, parsed_rows, RAW_LINES))


@pytest.fixture(scope="module")
def snapshot(valid):
    return materialize(build_snapshot(valid))


def column(df, name, order_by):
    return [row[name] for row in sorted(df.collect(), key=lambda row: row[order_by])]


def test_cleaning_keeps_eleven_lines_and_is_idempotent(valid):
    assert valid.count() == 11
    assert cleaning.clean(valid).collect() == valid.collect()


def test_snapshot(snapshot):
    metadata = (date(2011, 10, 10), 180, 60)
    assert sorted(map(tuple, snapshot.collect())) == [
        (1, date(2011, 4, 13), 1, 10.0, 1, 180, 10.0, 1, *metadata),
        (2, date(2011, 10, 10), 2, 100.0, 1, 0, 50.0, 0, *metadata),
        (3, date(2011, 10, 3), 1, 300.0, 1, 7, 300.0, 0, *metadata),
        (4, date(2011, 10, 3), 1, 200.0, 1, 7, 200.0, 1, *metadata),
        (5, date(2011, 8, 11), 0, 50.0, 1, 60, None, 1, *metadata),
    ]


def test_rule_score_and_evaluation_metrics(snapshot):
    scored_df = materialize(with_risk_score(snapshot))
    assert column(scored_df, "risk_score", "customer_id") == [
        0.80,
        0.20,
        0.35,
        0.40,
        0.75,
    ]
    lift_df = evaluation.lift_at_k(scored_df, ks=[2, 4, 10])
    assert column(lift_df, "precision_at_k", "k") == [1.0, 0.75, 0.6]
    assert column(lift_df, "lift", "k") == pytest.approx([5 / 3, 1.25, 1.0])
    auc_df = evaluation.auc_by_scorer(
        scored_df, {name: col(name) for name in ("recency_days", "risk_score")}
    )
    assert column(auc_df, "auc", "scorer") == [11 / 12, 1.0]


def test_empty_recency_bins_are_included(snapshot):
    bins_df = segments.churn_by_bin(snapshot, "recency_days", RECENCY_EDGES)
    assert column(bins_df, "n", "bin_index") == [3, 0, 0, 1, 0, 0, 1]


def test_values_outside_bin_edges_are_excluded(snapshot):
    bins_df = segments.churn_by_bin(snapshot, "recency_days", [1, 7, 90])
    assert column(bins_df, "n", "bin_index") == [2, 1]


def test_campaign_value(snapshot):
    priced_df = materialize(pricing.price_customers(snapshot, distinct_edges=True))
    assert column(priced_df, "value_segment", "customer_id") == [
        "low",
        "mid",
        "high",
        "high",
        "low",
    ]
    cumulative_df = campaign.compute_cumulative_values(priced_df)
    assert column(cumulative_df, "cum_ev_uniform", "risk_position") == pytest.approx(
        [-4.2, -5.45, -2.45, 3.05, 0.05]
    )
    curves_df = campaign.compute_value_curves(priced_df, ks=[2, 4, 10])
    assert column(curves_df, "cum_ev_segmented", "k") == pytest.approx([-7.725, 27.775])
    best_capacities = campaign.find_best_capacities(priced_df, ks=[2, 4, 10]).collect()
    assert {
        (row.policy_name, row.search_range, row.best_k, row.break_even_k)
        for row in best_capacities
    } == {
        ("uniform", "listed", 4, 4),
        ("uniform", "any", 4, 4),
        ("segmented", "listed", 4, 4),
        ("segmented", "any", 4, 3),
    }
