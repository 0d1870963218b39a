"""Expected value of a retention contact: churn probability x uplift x spend, minus its cost."""

from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr

from lapsewatch.bounded import collect_if_small
from lapsewatch.errors import DataError
from lapsewatch.operators.scoring import (
    RANK_POINT_COLUMNS,
    SPEND_RANK_COLUMNS,
    RuleWeights,
    compute_feature_distributions,
    rule_score,
    with_feature_ranks,
)
from lapsewatch.operators.segments import (
    SEGMENTS,
    SPEND,
    validate_distinct_edges,
    segment_from_rank,
)
from lapsewatch.schemas import require_columns
from lapsewatch.session import get_parallelism

# Maximum number of offers to broadcast.
MAX_INLINE_OFFERS = 10_000
_OFFER_WORTH = f"risk_score * offer.uplift * {SPEND} - offer.unit_cost"


class OfferTerms(NamedTuple):
    """The cost of one contact and the relative reduction in churn probability it achieves."""

    unit_cost: float
    uplift: float


Policy = Mapping[str, OfferTerms]
Policies = Mapping[str, Policy]

# The two standard policies: one offer for all customers, and offers tiered by spend.
UNIFORM_TERMS = OfferTerms(5.0, 0.10)
STANDARD_POLICIES: Policies = {
    "uniform": dict.fromkeys(SEGMENTS, UNIFORM_TERMS),
    "segmented": {
        "low": OfferTerms(5.0, 0.05),
        "mid": OfferTerms(5.0, 0.10),
        "high": OfferTerms(10.0, 0.30),
    },
}


def expected_saved_spend(
    uplift: Column | float, chance: str = "risk_score", value: str = SPEND
) -> Column:
    """Return the spend that a contact is expected to retain."""
    return col(chance) * uplift * col(value)


def expected_value(
    unit_cost: Column | float,
    uplift: Column | float,
    chance: str = "risk_score",
    value: str = SPEND,
) -> Column:
    return expected_saved_spend(uplift, chance, value) - unit_cost


def validate_pricing_inputs(
    customers: DataFrame, chances: Collection[str], values: Collection[str]
) -> None:
    """Raise unless every customer's `chances` are within [0, 1] and their `values` are finite."""
    require_columns(customers, [*chances, *values], "the snapshot")
    checks = {
        f"{name} lies outside [0, 1]": f"`{name}` BETWEEN 0 AND 1" for name in chances
    }
    checks |= {
        f"{name} is not a finite number": f"abs(`{name}`) < double('inf')"
        for name in values
    }
    counts = customers.selectExpr(
        *(f"count_if(({check}) IS NOT TRUE)" for check in checks.values())
    )
    errors = [
        f"{message} for {n} customers"
        for message, n in zip(checks, counts.first())
        if n
    ]
    if errors:
        raise DataError("; ".join(errors))


def score_and_segment(
    customers: DataFrame,
    weights: RuleWeights = RuleWeights(),
    distinct_edges: bool = False,
) -> DataFrame:
    """Add `risk_score` and `value_segment`, reusing the same spend ranking for both."""
    distributions = compute_feature_distributions(customers)
    if distinct_edges:
        validate_distinct_edges(customers, distributions[SPEND])
    new_columns = {
        "risk_score": rule_score(weights),
        "value_segment": segment_from_rank(),
    }
    ranked = with_feature_ranks(customers, distributions)
    return ranked.withColumns(new_columns).drop(
        *RANK_POINT_COLUMNS, *SPEND_RANK_COLUMNS
    )


def validate_policies(policies: Policies) -> None:
    """Require at least one policy, each covering all segments and named with a valid identifier."""
    if not policies:
        raise DataError("there is no policy to price")
    for name, policy in policies.items():
        if not (name.isascii() and name.isidentifier()):
            raise DataError(
                f"policy name {name!r} must consist of letters, digits and '_'"
            )
        missing = [segment for segment in SEGMENTS if segment not in policy]
        if missing:
            raise DataError(
                f"policy {name!r} has no terms for segments: {', '.join(missing)}"
            )


def segment_terms(policy: Policy) -> tuple[Column, Column]:
    """Look up the unit cost and uplift by `value_segment`. An unknown segment fails the query."""
    error_sql = "raise_error(concat('no policy terms for segment ', nvl(value_segment, 'null')))"

    def lookup(field: str) -> Column:
        cases = (
            f"WHEN '{name}' THEN {float(getattr(policy[name], field))}D"
            for name in SEGMENTS
        )
        return expr(f"CASE value_segment {' '.join(cases)} ELSE {error_sql} END")

    return lookup("unit_cost"), lookup("uplift")


def with_expected_values(
    segmented: DataFrame,
    policies: Policies = STANDARD_POLICIES,
    chance: str = "risk_score",
    value: str = SPEND,
) -> DataFrame:
    """Add `cost_<policy>`, `uplift_<policy>` and `ev_<policy>` for each policy."""
    validate_policies(policies)
    new_columns = {}
    for name, policy in policies.items():
        cost, uplift = segment_terms(policy)
        new_columns |= {f"cost_{name}": cost, f"uplift_{name}": uplift}
        new_columns[f"ev_{name}"] = expected_value(cost, uplift, chance, value)
    return segmented.withColumns(new_columns)


def price_customers(
    customers: DataFrame,
    policies: Policies = STANDARD_POLICIES,
    weights: RuleWeights = RuleWeights(),
    distinct_edges: bool = False,
) -> DataFrame:
    """Score, segment and price a snapshot under each policy."""
    return with_expected_values(
        score_and_segment(customers, weights, distinct_edges), policies
    )


def find_incomplete_policies(terms: DataFrame) -> DataFrame:
    """Return the policies in `terms` that lack a segment, with their `missing_segments`."""
    segment_checks = (
        f"if(bool_or(value_segment = '{name}'), NULL, '{name}')" for name in SEGMENTS
    )
    missing = expr(f"concat_ws(',', {', '.join(segment_checks)}) AS missing_segments")
    return terms.groupBy("policy_name").agg(missing).filter("missing_segments != ''")


def filter_complete_policies(terms: DataFrame) -> DataFrame:
    """Filter `terms` to the policies that cover every segment."""
    return terms.join(find_incomplete_policies(terms), "policy_name", "left_anti")


def _best_offers_inline(segmented: DataFrame, offers: DataFrame) -> DataFrame:
    segment_offers = offers.groupBy("value_segment").agg(
        expr("sort_array(collect_list(offer)) AS menu")
    )
    priced = segmented.join(
        broadcast(segment_offers), "value_segment", "left"
    ).withColumn("worths", expr(f"transform(menu, offer -> {_OFFER_WORTH})"))
    best_offer_sql = "get(menu, int(array_position(worths, worth)) - 1) AS offer"
    return priced.selectExpr("*", "array_max(worths) AS worth", best_offer_sql)


def _best_offers_salted_join(segmented: DataFrame, offers: DataFrame) -> DataFrame:
    """Select the best offers, salting the join to avoid skew as there are only three segments."""
    n_salts = get_parallelism(segmented.sparkSession)
    salted = segmented.withColumn("salt", expr(f"pmod(hash(customer_id), {n_salts})"))
    replicated_offers = offers.withColumn(
        "salt", expr(f"explode(sequence(0, {n_salts - 1}))")
    )
    candidates = salted.join(replicated_offers, ["value_segment", "salt"], "left")
    min_loss = expr(f"min(struct(-({_OFFER_WORTH}) AS loss, offer)) AS best")
    best_offers = candidates.groupBy("customer_id", "value_segment", "salt").agg(
        min_loss
    )
    return best_offers.selectExpr("*", "-best.loss AS worth", "best.offer")


def select_best_offers(segmented: DataFrame, terms: DataFrame) -> DataFrame:
    """Select the best offer for each customer's segment, or none if no expected value exceeds 0.

    Ties are broken by ascending policy name. A small `terms` table is broadcast and evaluated per
    row to avoid shuffling the customers; a large one uses a salted join.
    """
    offers = terms.selectExpr(
        "value_segment", "struct(policy_name, unit_cost, uplift) AS offer"
    )
    can_broadcast = collect_if_small(offers, MAX_INLINE_OFFERS) is not None
    best_offers = (
        _best_offers_inline(segmented, offers)
        if can_broadcast
        else _best_offers_salted_join(segmented, offers)
    )
    return best_offers.selectExpr(
        "customer_id",
        "value_segment",
        "if(worth > 0, offer.policy_name, NULL) AS policy_name",
        "if(worth > 0, offer.unit_cost, 0D) AS unit_cost",
        "if(worth > 0, worth, 0D) AS expected_value",
    )
