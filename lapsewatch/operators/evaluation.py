"""Evaluation metrics for churn scores: precision, lift, ROC curves, gains and calibration."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, expr, get, lit, posexplode

from lapsewatch.operators.distribution import compute_distributions
from lapsewatch.operators.ordering import (
    order_rows,
    top_k,
    explode_capacities,
    explode_top_k_by_capacity,
)
from lapsewatch.operators.scoring import score_desc_order, rank_by_risk
from lapsewatch.operators.segments import churn_by_bin
from lapsewatch.operators.slots import Bucketing, cast_to_double
from lapsewatch.schemas import LABEL

# The campaign sizes at which a ranking is evaluated.
LIFT_CAPACITIES = (100, 200, 500, 1000)


def base_rate(customers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the customer count `n_customers` and the churn rate `base_rate`."""
    count_expr = expr("count(*) AS n_customers")
    rate_expr = expr(f"avg({LABEL}) AS base_rate")
    return customers.groupBy(*by).agg(count_expr, rate_expr)


def label_balance(customers: DataFrame) -> DataFrame:
    """Return the count and share of each observed label, along with the base rate."""
    counts = customers.selectExpr(
        "count(*) AS total", f"count_if({LABEL} = 1) AS churned"
    )
    labels = counts.selectExpr(
        f"stack(2, 0, total - churned, 1, churned) AS ({LABEL}, n)", "*"
    )
    return labels.filter("n > 0").selectExpr(
        LABEL, "n", "n / total AS share", "churned / total AS base_rate"
    )


def top_k_by_scorer(
    customers: DataFrame, scores: Mapping[str, Column], k: int
) -> DataFrame:
    """Return the top `k` customers for each `scorer`, with their `position` and label.

    One heap-based scan per scorer is far cheaper than sorting a combined table of all scores.
    """
    rankings = []
    for name, score in scores.items():
        projected = customers.select("customer_id", LABEL, score.alias("score"))
        top_rows = top_k(projected, score_desc_order("score"), k)
        rankings.append(
            top_rows.select("customer_id", LABEL, "position", lit(name).alias("scorer"))
        )
    return reduce(DataFrame.union, rankings)


def _compute_lift(
    top_rows: DataFrame, rates: DataFrame, ks: Sequence[int], by: Sequence[str]
) -> DataFrame:
    targeted = explode_top_k_by_capacity(top_rows, ks, "position")
    hits = targeted.groupBy(*by, "k").agg(expr(f"sum({LABEL}) AS hits"))
    joined = explode_capacities(rates, ks).join(hits, [*by, "k"], "left")
    return joined.selectExpr(
        *(name for name in rates.columns if name != "base_rate"),
        "k",
        "least(k, n_customers) AS n_targeted",
        "coalesce(hits, 0) AS n_churned",
        "try_divide(n_churned, n_targeted) AS precision_at_k",
        "base_rate",
        "try_divide(precision_at_k, base_rate) AS lift",
    )


def lift_at_k(
    scored: DataFrame,
    score: str = "risk_score",
    ks: Sequence[int] = LIFT_CAPACITIES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute precision and lift for the top `k` customers, or all customers if there are fewer.

    The top-k selection runs once, at the largest `k`. Lift is null if no customers churned.
    """
    projected = scored.select(*by, "customer_id", score, LABEL)
    return _compute_lift(
        top_k(projected, score_desc_order(score), max(ks), by),
        base_rate(projected, by),
        ks,
        by,
    )


def _class_counts() -> list[Column]:
    return [
        expr(f"count_if({LABEL} = 1) AS churned"),
        expr(f"count_if({LABEL} = 0) AS stayed"),
    ]


def roc_auc(
    scored: DataFrame,
    score: str = "risk_score",
    by: Sequence[str] = (),
    slotting: Bucketing | None = None,
) -> DataFrame:
    """Compute exact ROC AUC: the fraction of churned/retained pairs where the churner ranks higher.

    Ties count as half. Pairs are never materialized: customers are counted per distinct score,
    pairs within a score bucket come from a running count, and pairs across buckets from bucket
    totals. Missing scores are excluded. Passing `slotting` skips the pass that picks a bucketing.
    """
    projected = scored.select(*by, cast_to_double(scored, score).alias("score"), LABEL)
    slotting = slotting or compute_distributions(projected, ["score"])["score"].slotting
    masked_label = expr(f"if(score IS NULL, NULL, {LABEL})")
    per_score = (
        projected.withColumn(LABEL, masked_label)
        .groupBy(*by, "score")
        .agg(*_class_counts())
    )

    def aggregate_pairs(
        counts: DataFrame, group_cols: Sequence[str], order_col: str
    ) -> DataFrame:
        """Sum counts per group, pairing each churner with retained customers in preceding rows."""
        window = Window.partitionBy(*group_cols).orderBy(order_col)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        sum_exprs = (expr(f"sum({name}) AS {name}") for name in ("churned", "stayed"))
        grouped = counts.withColumn(
            "through", F.sum("stayed").over(running_window)
        ).groupBy(*group_cols)
        return grouped.agg(
            *sum_exprs, expr("sum(wins + double(churned) * (through - stayed)) AS wins")
        )

    # Count pairs as doubles, because the total can overflow a 64-bit integer.
    ties = per_score.selectExpr("*", "0.5D * churned * stayed AS wins")
    per_bucket = aggregate_pairs(
        slotting.assign(ties, "score", "slot"), ["slot", *by], "score"
    )
    return aggregate_pairs(per_bucket, by, "slot").selectExpr(
        *by,
        "coalesce(churned, 0) AS n_churned",
        "coalesce(stayed, 0) AS n_retained",
        "try_divide(wins, double(churned) * stayed) AS auc",
    )


def auc_by_scorer(
    customers: DataFrame,
    scores: Mapping[str, Column],
    slotting: Bucketing | None = None,
) -> DataFrame:
    """Compute `roc_auc` for multiple scorers in one job. Higher scores must mean higher risk."""
    score_array = array(*(score.cast("double") for score in scores.values()))
    unpivoted = customers.select(LABEL, posexplode(score_array).alias("index", "score"))
    scorer_name = get(lit(list(scores)), col("index")).alias("scorer")
    # A placeholder row keeps each scorer in the output even if there are no customers.
    placeholders = customers.sparkSession.range(
        len(scores), numPartitions=1
    ).selectExpr("int(id) index")
    padded = unpivoted.unionByName(placeholders, allowMissingColumns=True)
    aucs = roc_auc(padded, "score", ["index"], slotting)
    return aucs.select(scorer_name, "n_churned", "n_retained", "auc")


def compare_scorers(
    customers: DataFrame,
    scores: Mapping[str, Column],
    ks: Sequence[int] = LIFT_CAPACITIES,
    slotting: Bucketing | None = None,
) -> DataFrame:
    """Compute `lift_at_k` and `auc` for each scorer. Every customer must have all scores."""
    rates = auc_by_scorer(customers, scores, slotting).selectExpr(
        "scorer",
        "auc",
        "n_churned + n_retained AS n_customers",
        "try_divide(n_churned, n_customers) AS base_rate",
    )
    return _compute_lift(
        top_k_by_scorer(customers, scores, max(ks)), rates, ks, ["scorer"]
    )


def roc_curve(scored: DataFrame, score: str = "risk_score") -> DataFrame:
    """Compute true and false positives, using each distinct score as an inclusive threshold."""
    per_score = scored.groupBy(col(score).alias("threshold")).agg(*_class_counts())
    thresholds = order_rows(per_score, [desc("threshold")], "threshold_index")
    n_churned, n_retained = thresholds.rows.selectExpr(
        "sum(churned)", "sum(stayed)"
    ).first()
    running_totals = thresholds.with_running_totals(
        {"true_positives": "churned", "false_positives": "stayed"}
    )
    return running_totals.selectExpr(
        "threshold_index",
        "threshold",
        "true_positives",
        "false_positives",
        f"try_divide(true_positives, {n_churned or 0}L) AS recall",
        f"try_divide(false_positives, {n_retained or 0}L) AS false_positive_rate",
        "true_positives / (true_positives + false_positives) AS precision_at_threshold",
    )


def gains_table(scored: DataFrame, step_percent: int = 1) -> DataFrame:
    """Compute cumulative gains in churners and their spend by percentage of customers targeted."""
    ranked = rank_by_risk(
        scored.select("customer_id", "risk_score", "monetary_180d", LABEL)
    )
    bands = ranked.rows.groupBy(ranked.percent_band(step_percent).alias("band")).agg(
        expr("count(*) AS n"),
        expr(f"sum({LABEL}) AS churned"),
        expr(f"sum({LABEL} * monetary_180d) AS spend"),
    )
    capacities = (
        f"explode(sequence({step_percent}, 100, {step_percent})) AS capacity_percent"
    )
    cum_count, cum_churned, cum_spend = (
        f"sum(if(band <= capacity_percent, {name}, 0))"
        for name in ("n", "churned", "spend")
    )
    per_capacity = bands.selectExpr("*", capacities).groupBy("capacity_percent")
    return per_capacity.agg(
        expr(f"{cum_count} AS k"),
        expr(f"{cum_churned} AS n_churned"),
        expr(f"try_divide({cum_churned} / {cum_count}, sum(churned) / sum(n)) AS lift"),
        expr(f"try_divide({cum_churned}, sum(churned)) AS churner_share"),
        expr(f"try_divide({cum_spend}, sum(spend)) AS churned_spend_share"),
    )


def calibration_curve(
    scored: DataFrame, score: str = "risk_score", n_bins: int = 10
) -> DataFrame:
    """Compare mean score with observed churn rate in equal-width bins, including empty bins."""
    bins = churn_by_bin(
        scored,
        score,
        [i / n_bins for i in range(n_bins + 1)],
        expr(f"avg(`{score}`) AS mean_score"),
        expr(f"avg((`{score}` - {LABEL}) * (`{score}` - {LABEL})) AS brier"),
    )
    return bins.selectExpr(
        "bin_index AS score_band", "n", "mean_score", "churn_rate", "brier"
    )
