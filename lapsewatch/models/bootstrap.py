"""Bootstrap confidence interval for the difference in lift between the model and the rule.

Uses a paired Poisson bootstrap: each replicate assigns every customer a Poisson(1) weight, shared
by both scorers. Only customers near the top of either ranking can enter the top k, so only these
candidates need individual weights. The rest affect only the base rate, through a per-class sum of
Poisson weights, which can be sampled as a single Poisson draw. The replicates therefore have the
same distribution as a full bootstrap, at a cost independent of the number of customers.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from lapsewatch.bounded import local_table
from lapsewatch.operators.evaluation import LIFT_CAPACITIES, top_k_by_scorer
from lapsewatch.operators.ordering import explode_capacities
from lapsewatch.operators.sampling import SEED
from lapsewatch.schemas import LABEL
from lapsewatch.scratch import materialize

# Replicate 0 gives every customer a weight of 1, so it yields the observed statistics.
_OBSERVED_REPLICATE = 0
_POISSON_CDF = list(
    accumulate(math.exp(-1) / math.factorial(count) for count in range(16))
)
_SCORERS = ("model", "rule")
_OTHER_COUNTS_SCHEMA = {
    "replicate": "int",
    "other_churned": "bigint",
    "other_stayed": "bigint",
}


def _resample(customers: DataFrame, n_replicates: int, seed: int) -> DataFrame:
    """Repeat each row once per `replicate` and add the customer's Poisson weight as `times`."""
    repartitioned = customers.repartition(
        customers.sparkSession.sparkContext.defaultParallelism
    )
    replicated = repartitioned.selectExpr(
        "*", f"explode(sequence(0, {n_replicates})) AS replicate"
    )
    uniform_hash = F.expr(
        f"shiftrightunsigned(xxhash64({int(seed)}L, replicate, customer_id), 11)"
    )
    indicators = (f"int(lot >= {int(cum_prob * 2**53)}L)" for cum_prob in _POISSON_CDF)
    weight = F.expr(
        f"if(replicate = {_OBSERVED_REPLICATE}, 1, {' + '.join(indicators)})"
    )
    return (
        replicated.withColumn("lot", uniform_hash)
        .withColumn("times", weight)
        .drop("lot")
    )


def _top_k_counts(
    scores: DataFrame, max_rank: int, ks: Sequence[int], n_replicates: int, seed: int
) -> DataFrame:
    """Count customers and churners per replicate and `k`, in each top k and among all candidates.

    Weights accumulate in rank order, and the last customer's weight is clipped to fit within `k`.
    """
    candidates = top_k_by_scorer(
        scores, {name: col(name) for name in _SCORERS}, max_rank
    )
    dedup_flag = "scorer = min(scorer) OVER (PARTITION BY customer_id) AS first_listing"
    window_spec = (
        "PARTITION BY replicate, scorer ORDER BY position ROWS UNBOUNDED PRECEDING"
    )
    resampled = _resample(candidates.selectExpr("*", dedup_flag), n_replicates, seed)
    cumulative = resampled.selectExpr(
        "*", f"sum(times) OVER ({window_spec}) AS through"
    )
    weight_exprs = {"leaders": "if(first_listing, times, 0)"} | {
        name: f"if(scorer = '{name}', greatest(least(times, k - through + times), 0), 0)"
        for name in _SCORERS
    }
    grouped = explode_capacities(cumulative, ks).groupBy("replicate", "k")
    return grouped.agg(
        *(F.expr(f"sum({expr}) AS n_{name}") for name, expr in weight_exprs.items()),
        *(
            F.expr(f"sum({expr} * {LABEL}) AS churned_{name}")
            for name, expr in weight_exprs.items()
        ),
    )


def _resampled_lifts(
    scores: DataFrame, ks: Sequence[int], n_replicates: int, seed: int
) -> DataFrame:
    """Return the `model` and `rule` lift and `n_customers` for each replicate and `k`."""
    n_customers, n_churned = scores.selectExpr(
        "count(*)", f"count_if({LABEL} = 1)"
    ).first()
    max_rank = max(ks) + 5 * math.isqrt(max(ks)) + 10
    while True:
        top_k_counts = materialize(
            _top_k_counts(scores, max_rank, ks, n_replicates, seed)
        )
        n_underfilled, n_candidates, n_churned_candidates = top_k_counts.selectExpr(
            "count_if(least(n_model, n_rule) < k)",
            f"coalesce(max(n_leaders) FILTER (WHERE replicate = {_OBSERVED_REPLICATE}), 0)",
            f"coalesce(max(churned_leaders) FILTER (WHERE replicate = {_OBSERVED_REPLICATE}), 0)",
        ).first()
        if not n_underfilled or max_rank >= n_customers:
            break
        max_rank *= 2

    n_other_churned = n_churned - n_churned_candidates
    class_sizes = (n_other_churned, n_customers - n_candidates - n_other_churned)
    draws = [
        class_sizes,
        *np.random.default_rng(seed).poisson(class_sizes, (n_replicates, 2)).tolist(),
    ]
    rows = [(replicate, *counts) for replicate, counts in enumerate(draws)]
    other_counts = broadcast(
        local_table(scores.sparkSession, rows, _OTHER_COUNTS_SCHEMA)
    )
    return top_k_counts.join(other_counts, "replicate").selectExpr(
        "replicate",
        "k",
        "n_leaders + other_churned + other_stayed AS n_customers",
        "try_divide(churned_leaders + other_churned, n_customers) AS base_rate",
        *(
            f"try_divide(churned_{name}, n_{name} * base_rate) AS {name}"
            for name in _SCORERS
        ),
    )


def gain_interval(
    scores: DataFrame,
    ks: Sequence[int] = LIFT_CAPACITIES,
    n_replicates: int = 400,
    confidence: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Return `model` lift minus `rule` lift for each capacity, with a percentile confidence
    interval. `model_justified` is true when the lower bound is above 0."""
    if n_replicates < 2 or not 0 < confidence < 1:
        raise ValueError(
            "need at least two replicates and a confidence between 0 and 1"
        )
    lifts = _resampled_lifts(scores, ks, n_replicates, seed)
    observed_filter = f"FILTER (WHERE replicate = {_OBSERVED_REPLICATE})"
    resampled_filter = f"FILTER (WHERE replicate != {_OBSERVED_REPLICATE})"
    tail_prob = (1 - confidence) / 2
    summary = lifts.groupBy("k").agg(
        F.expr(f"max(n_customers) {observed_filter} AS n_validation"),
        F.expr(f"max(model) {observed_filter} AS model_lift"),
        F.expr(f"max(rule) {observed_filter} AS rule_lift"),
        F.expr(f"max(model - rule) {observed_filter} AS lift_gain"),
        F.expr(
            f"percentile(model - rule, {tail_prob}D) {resampled_filter} AS gain_lower"
        ),
        F.expr(
            f"percentile(model - rule, {1 - tail_prob}D) {resampled_filter} AS gain_upper"
        ),
        F.expr(f"avg(int(model > rule)) {resampled_filter} AS share_model_ahead"),
        F.expr(f"count(model - rule) {resampled_filter} AS n_replicates"),
    )
    return summary.selectExpr("*", "coalesce(gain_lower > 0, false) AS model_justified")
