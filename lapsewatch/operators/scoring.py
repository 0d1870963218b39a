"""Rule-based risk score: a weighted mean of the recency, frequency and spend percentile ranks.

The score ranks customers but is not a probability: it averages 0.5 regardless of the churn rate.
"""

from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, desc, expr

from lapsewatch.errors import DataError
from lapsewatch.operators.distribution import Distribution, compute_distributions
from lapsewatch.operators.ordering import OrderedRows, order_rows, top_k
from lapsewatch.operators.ranking import with_rank_range

RULE_FEATURES = ("monetary_180d", "frequency_180d", "recency_days")

# A feature's points are its percentile rank times `rank_scale` (twice the customer count), so
# they are always integers. Weighting them and dividing only once gives mathematically equal
# scores the same double, so floating-point rounding cannot break ties.
_RANK_POINT_EXPRESSIONS = {
    "recency_points": "recency_days_first + recency_days_last",
    "frequency_points": "2 * frequency_180d_count - frequency_180d_first - frequency_180d_last",
    "monetary_points": "2 * monetary_180d_count - monetary_180d_first - monetary_180d_last",
}
RANK_POINT_COLUMNS = (*_RANK_POINT_EXPRESSIONS, "rank_scale")
SPEND_RANK_COLUMNS = ("monetary_180d_first", "monetary_180d_count")


@dataclass(frozen=True)
class RuleWeights:
    """Integer percentage weights for long inactivity, low order frequency and low spend."""

    recency: int = 50
    frequency: int = 25
    monetary: int = 25

    def __post_init__(self):
        weights = astuple(self)
        if sum(weights) != 100 or any(
            not isinstance(weight, int) or weight < 0 for weight in weights
        ):
            raise ValueError(
                f"weights must be whole percentages that add up to 100: {self}"
            )


def rule_score(weights: RuleWeights = RuleWeights()) -> Column:
    """Return the rule score expression for the output of `with_feature_ranks`."""
    terms = (
        f"{weight}D * {points_col}"
        for weight, points_col in zip(astuple(weights), _RANK_POINT_EXPRESSIONS)
    )
    return expr(f"({' + '.join(terms)}) / (100D * rank_scale)")


def compute_feature_distributions(
    customers: DataFrame, by: Sequence[str] = (), max_share: float | None = None
) -> dict[str, Distribution]:
    """Compute the feature distributions used for ranking. Missing values raise `DataError`."""
    distributions = compute_distributions(customers, RULE_FEATURES, by, max_share)
    incomplete_features = [
        name for name, distribution in distributions.items() if distribution.n_missing
    ]
    if incomplete_features:
        raise DataError(
            f"the rule cannot score customers without {', '.join(incomplete_features)}"
        )
    return distributions


def with_feature_ranks(
    customers: DataFrame, distributions: Mapping[str, Distribution], exact: bool = True
) -> DataFrame:
    """Add `RANK_POINT_COLUMNS` for scoring and `SPEND_RANK_COLUMNS` for segmentation.

    Only spend requires a shuffle, so it is ranked first, while the rows are narrowest.
    """
    ranked = customers
    for feature in RULE_FEATURES:
        ranked = with_rank_range(ranked, distributions[feature], "customer_id", exact)
    return ranked.selectExpr(
        *(f"`{name}`" for name in customers.columns),
        *(
            f"double({expression}) AS {name}"
            for name, expression in _RANK_POINT_EXPRESSIONS.items()
        ),
        "2D * recency_days_count AS rank_scale",
        *SPEND_RANK_COLUMNS,
    )


def with_risk_score(
    customers: DataFrame, weights: RuleWeights = RuleWeights(), by: Sequence[str] = ()
) -> DataFrame:
    """Add `recency_rank`, `frequency_rank`, `monetary_rank` and `risk_score`; higher is riskier.

    If `by` columns are given, such as the reference date, ranks are computed within each group.
    """
    ranked = with_feature_ranks(customers, compute_feature_distributions(customers, by))
    ranks = {
        name.replace("points", "rank"): expr(f"{name} / rank_scale")
        for name in _RANK_POINT_EXPRESSIONS
    }
    scored = ranked.withColumns({**ranks, "risk_score": rule_score(weights)})
    return scored.drop(*RANK_POINT_COLUMNS, *SPEND_RANK_COLUMNS)


def _max_rank_error(distribution: Distribution) -> float:
    """Return the maximum distance between a percentile rank and its bucket's midpoint rank."""
    return distribution.largest_sort() / (2 * max(distribution.n_values, 1))


def with_risk_estimate(
    customers: DataFrame, weights: RuleWeights = RuleWeights(), max_error: float = 0.002
) -> DataFrame:
    """Add `risk_estimate`, within `max_error` of the rule score, without shuffling customer rows.

    Each value is assigned its bucket's midpoint rank. The error bound is checked against exact
    bucket counts, and the buckets are refined until it holds.
    """
    if not 1e-4 <= max_error <= 1:
        raise ValueError(
            "max_error must lie between 0.0001 and 1; use the exact score below that"
        )
    feature_weights = {
        "recency_days": weights.recency / 100,
        "frequency_180d": weights.frequency / 100,
        "monetary_180d": weights.monetary / 100,
    }
    # Recency and frequency ranks are usually exact, so spend gets the entire error budget.
    max_share = 2 * max_error / max(feature_weights["monetary_180d"], max_error)
    error = float("inf")
    while error > max_error:
        distributions = compute_feature_distributions(customers, max_share=max_share)
        error = sum(
            feature_weights[name] * _max_rank_error(distributions[name])
            for name in feature_weights
        )
        max_share /= 4
    ranked = with_feature_ranks(customers, distributions, exact=False)
    return ranked.withColumn("risk_estimate", rule_score(weights)).drop(
        *RANK_POINT_COLUMNS, *SPEND_RANK_COLUMNS
    )


def score_desc_order(score_col: str = "risk_score") -> list[Column]:
    """Return the sort keys for contact priority: score descending, then customer ID ascending."""
    return [desc(score_col), asc("customer_id")]


def rank_by_risk(scored: DataFrame) -> OrderedRows:
    """Rank all scored customers by descending risk, adding `risk_position`."""
    return order_rows(scored, score_desc_order(), "risk_position")


def top_k_by_risk(scored: DataFrame, k: int) -> DataFrame:
    """Return the `k` highest-risk customers as a campaign target list, with `risk_position`."""
    return top_k(scored, score_desc_order(), k, position="risk_position")


def build_nested_target_lists(scored: DataFrame, ks: Sequence[int]) -> DataFrame:
    """Return the top `max(ks)` customers; `smallest_k` is the lowest capacity that includes each."""
    when_clauses = (
        f"WHEN risk_position <= {int(k)} THEN {int(k)}L" for k in sorted(ks)
    )
    return top_k_by_risk(scored, max(ks)).selectExpr(
        "*", f"CASE {' '.join(when_clauses)} END AS smallest_k"
    )
