"""Robustness checks for the scoring rule: weight grid search and backtesting."""

from collections.abc import Sequence
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.operators.evaluation import LIFT_CAPACITIES, compare_scorers, lift_at_k
from lapsewatch.operators.scoring import (
    RANK_POINT_COLUMNS,
    RULE_FEATURES,
    RuleWeights,
    compute_feature_distributions,
    rule_score,
    with_feature_ranks,
    with_risk_score,
)
from lapsewatch.operators.slots import FixedWidthBuckets, slice_count
from lapsewatch.operators.snapshot import (
    SnapshotWindows,
    build_snapshots,
    compute_coverage,
)
from lapsewatch.schemas import LABEL
from lapsewatch.scratch import materialize


def rule_score_buckets(spark: SparkSession) -> FixedWidthBuckets:
    """Return fixed-width buckets for rule scores.

    Scores lie on a regular grid in [0, 1], so a fixed width bounds the distinct values per bucket.
    """
    return FixedWidthBuckets(1 / slice_count(spark))


def weight_grid(step: int = 25) -> list[RuleWeights]:
    """Return all combinations of the three feature weights that sum to 100, in steps of `step`."""
    return [
        RuleWeights(recency, frequency, 100 - recency - frequency)
        for recency in range(0, 101, step)
        for frequency in range(0, 101 - recency, step)
    ]


def grid_search_weights(
    customers: DataFrame, grid: Sequence[RuleWeights], k: int = 1000
) -> DataFrame:
    """Compute AUC, precision and lift for each set of rule weights, ranking features only once."""
    ranked = with_feature_ranks(customers, compute_feature_distributions(customers))
    ranked = materialize(ranked.select("customer_id", LABEL, *RANK_POINT_COLUMNS))
    scores = {
        "/".join(map(str, astuple(weights))): rule_score(weights) for weights in grid
    }
    metrics = compare_scorers(
        ranked, scores, [k], rule_score_buckets(customers.sparkSession)
    )
    return metrics.selectExpr(
        "int(split_part(scorer, '/', 1)) AS recency_weight",
        "int(split_part(scorer, '/', 2)) AS frequency_weight",
        "int(split_part(scorer, '/', 3)) AS monetary_weight",
        "auc",
        f"precision_at_k AS precision_at_{k}",
        f"lift AS lift_at_{k}",
    )


def backtest_rule(
    lines: DataFrame,
    windows: SnapshotWindows = SnapshotWindows(),
    weights: RuleWeights = RuleWeights(),
    ks: Sequence[int] = LIFT_CAPACITIES,
) -> DataFrame:
    """Compute `lift_at_k` for each past `reference_date`, scoring with point-in-time features."""
    coverage = compute_coverage(lines)
    snapshots = build_snapshots(
        lines, coverage.past_reference_dates(windows), windows, coverage.n_lines
    )
    by = ["reference_date"]
    materialized = materialize(
        snapshots.select(*by, "customer_id", *RULE_FEATURES, LABEL)
    )
    return lift_at_k(with_risk_score(materialized, weights, by), ks=ks, by=by)
