"""Jobs for targeting and pricing retention campaigns."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.concurrency import run_concurrently
from lapsewatch.models.calibration import with_calibrated_probability
from lapsewatch.models.features import split_missing_order_value
from lapsewatch.models.logistic import fit_churn_model
from lapsewatch.operators import campaign, pricing, targeting
from lapsewatch.operators.scoring import RuleWeights, top_k_by_risk, with_risk_score
from lapsewatch.operators.segments import SPEND
from lapsewatch.operators.snapshot import SnapshotWindows, compute_coverage
from lapsewatch.plans.result import JobResult, finished
from lapsewatch.schemas import LABEL, UNLABELLED, require_columns
from lapsewatch.scratch import ScratchScope, materialize, create_scratch_dir
from lapsewatch.sources.tables import (
    read_policy_terms,
    read_processed_lines,
    read_snapshot,
    write_table,
)
from lapsewatch.sources.zones import Zones

# Churn probability sources that the pricing jobs can compute, mapped to their output columns.
PROBABILITY_SOURCES = {
    "rule": "risk_score",
    "calibrated": "calibrated_probability",
    "model": "churn_probability",
}
VALUE_COLUMNS = (SPEND, "aov_180d")


def _with_probabilities(
    segmented: DataFrame, required_cols: Collection[str]
) -> DataFrame:
    """Fit and add required probability columns missing from the snapshot. Fitting needs the label."""
    missing_cols = set(required_cols) - set(segmented.columns)
    cols_to_fit = missing_cols & set(PROBABILITY_SOURCES.values())
    require_columns(
        segmented,
        sorted(missing_cols - cols_to_fit) + [LABEL] * bool(cols_to_fit),
        "the snapshot",
    )
    if cols_to_fit:
        segmented = materialize(segmented)
    if "churn_probability" in cols_to_fit:
        segmented = fit_churn_model(segmented).score(segmented)
    if "calibrated_probability" in cols_to_fit:
        segmented = with_calibrated_probability(segmented)
    return segmented


def price_campaign(
    spark: SparkSession,
    location: str,
    ks: Sequence[int] = campaign.CAPACITIES,
    policies: pricing.Policies = pricing.STANDARD_POLICIES,
    weights: RuleWeights = RuleWeights(),
    chance: str = "risk_score",
    value: str = SPEND,
    order: str = "risk_score",
) -> JobResult:
    """Compute the total expected value of contacting the riskiest customers, by capacity and policy.

    `chance` (churn probability), `value` (customer value) and `order` (contact priority) each name
    a column of the snapshot or of `PROBABILITY_SOURCES`. If any of them depends on average order
    value, customers without one are excluded.
    """
    pricing.validate_policies(policies)
    snapshot = read_snapshot(spark, location, UNLABELLED)
    required_cols = {chance, value, order}
    report = {
        "capacities": list(ks),
        "policies": policies,
        "probability": chance,
        "value": value,
    }
    if required_cols & ({"churn_probability"} - set(snapshot.columns) | {"aov_180d"}):
        snapshot, excluded = split_missing_order_value(snapshot)
        report["n_set_aside"] = excluded.count()
    segmented = pricing.score_and_segment(snapshot, weights, distinct_edges=True)
    customers = _with_probabilities(segmented, required_cols)
    if (chance, value) != ("risk_score", SPEND):
        pricing.validate_pricing_inputs(customers, [chance], [value])
    priced = pricing.with_expected_values(customers, policies, chance, value)
    curves = campaign.compute_value_curves(priced, policies, ks, order)
    return finished("price", curves, report, priced=priced)


def reprice_campaign(
    spark: SparkSession,
    location: str,
    ks: Sequence[int] = campaign.CAPACITIES,
    policies: pricing.Policies = pricing.STANDARD_POLICIES,
    chances: Mapping[str, str] = PROBABILITY_SOURCES,
    value_cols: Sequence[str] = VALUE_COLUMNS,
    order: str = "risk_score",
) -> JobResult:
    """Like `price_campaign`, but compare several probabilities (`name: column`) and value columns.

    Customers without an average order value are excluded, so all combinations use the same rows.
    """
    pricing.validate_policies(policies)
    eligible, excluded = split_missing_order_value(
        read_snapshot(spark, location, UNLABELLED)
    )
    with ScratchScope(spark) as scope:
        segmented = pricing.score_and_segment(eligible, distinct_edges=True)
        customers = _with_probabilities(
            segmented, [*chances.values(), *value_cols, order]
        )
        pricing.validate_pricing_inputs(customers, chances.values(), value_cols)
        curves = campaign.compute_sensitivity_curves(
            customers, chances, value_cols, policies, ks, order
        )
        table = scope.keep(curves)
    return finished(
        "reprice", table, {"n_set_aside": excluded.count()}, set_aside=excluded
    )


def list_targets(
    spark: SparkSession,
    source: str,
    k: int,
    per_country: bool = False,
    windows: SnapshotWindows = SnapshotWindows(),
    weights: RuleWeights = RuleWeights(),
) -> JobResult:
    """List the `k` highest-risk customers as of the latest invoice date, overall or per country."""
    lines = read_processed_lines(spark, source)
    as_of_date = compute_coverage(lines).last_day
    if per_country:
        table = targeting.top_k_by_country(lines, as_of_date, k, windows, weights)
    else:
        table = top_k_by_risk(
            targeting.score_as_of(lines, as_of_date, windows, weights), k
        )
    return finished(
        "targets", table, {"reference_date": as_of_date, "weights": asdict(weights)}
    )


def compare_policies(
    spark: SparkSession, location: str, terms_location: str, root: str | None = None
) -> JobResult:
    """Compute value curves for every complete policy in the policy terms table.

    Incomplete policies are quarantined with their missing segments, under `root` if given, or else
    in a scratch directory that lasts until the application exits. The report includes their count
    and location.
    """
    terms = read_policy_terms(spark, terms_location)
    quarantine_path = (
        Zones(spark, root or create_scratch_dir(spark, "scenarios"))
        .quarantine("policies")
        .path
    )
    rejected = write_table(pricing.find_incomplete_policies(terms), quarantine_path)
    segmented = pricing.score_and_segment(read_snapshot(spark, location))
    curves = campaign.compute_scenario_curves(segmented, terms)
    report = {
        "n_rejected_policies": rejected.count(),
        "rejected_policies_location": quarantine_path,
    }
    return finished("scenarios", curves, report, rejected=rejected)


def backtest_pricing(
    spark: SparkSession, location: str, ks: Sequence[int] = campaign.CAPACITIES
) -> JobResult:
    """Compare savings computed from the rule score, the model probability and observed churn."""
    eligible, excluded = split_missing_order_value(read_snapshot(spark, location))
    results = run_concurrently(
        spark,
        {
            "model": lambda: fit_churn_model(eligible),
            "scored": lambda: with_risk_score(eligible),
            "n_set_aside": excluded.count,
        },
    )
    probability_cols = {
        "saved_by_score": "risk_score",
        "saved_by_model": "churn_probability",
        "saved_by_outcome": LABEL,
    }
    table = campaign.compute_savings_by_probability(
        results["model"].score(results["scored"]), probability_cols, ks=ks
    )
    report = {
        "n_set_aside": results["n_set_aside"],
        "converged": results["model"].converged,
    }
    return finished("backtest pricing", table, report, set_aside=excluded)
