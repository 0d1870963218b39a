"""Campaign decisions: how many customers to contact, and under which policy.

Customers are contacted in order of risk, not expected value, and those with a negative expected
value are not skipped. Most functions take the output of `pricing.price_customers` and its policies.
"""

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, try_divide

from lapsewatch.operators.ordering import top_k, explode_top_k_by_capacity
from lapsewatch.operators.pricing import (
    STANDARD_POLICIES,
    UNIFORM_TERMS,
    Policies,
    OfferTerms,
    filter_complete_policies,
    expected_saved_spend,
    segment_terms,
)
from lapsewatch.operators.scoring import score_desc_order, rank_by_risk
from lapsewatch.operators.segments import SPEND
from lapsewatch.scratch import materialize

# The campaign sizes at which expected value is reported.
CAPACITIES = (50, 100, 200, 300, 500, 800, 1000, 1500, 2000)
BUDGETS = (1_000, 10_000, 100_000, 1_000_000)


def sum_at_capacities(
    customers: DataFrame,
    sum_cols: Mapping[str, str],
    ks: Sequence[int],
    score: str = "risk_score",
) -> DataFrame:
    """Sum each `alias: column` in `sum_cols` over the top `k` customers by score. Any `k` that
    exceeds the customer count is omitted."""
    projected = customers.select(
        *dict.fromkeys(("customer_id", score, *sum_cols.values()))
    )
    targeted = explode_top_k_by_capacity(
        top_k(projected, score_desc_order(score), max(ks)), ks, "position"
    )
    sum_exprs = (
        F.expr(f"sum(`{column}`) AS `{name}`") for name, column in sum_cols.items()
    )
    curve = targeted.groupBy("k").agg(*sum_exprs, F.expr("count(*) AS reached"))
    return curve.filter("reached = k").drop("reached")


def compute_value_curves(
    priced: DataFrame,
    policies: Policies = STANDARD_POLICIES,
    ks: Sequence[int] = CAPACITIES,
    score: str = "risk_score",
) -> DataFrame:
    """Compute the cumulative expected value `cum_ev_<policy>` at each capacity. With exactly two
    policies, also add `ev_difference`: the second minus the first."""
    sum_cols = {f"cum_ev_{name}": f"ev_{name}" for name in policies}
    curves = sum_at_capacities(priced, sum_cols, ks, score)
    if len(sum_cols) != 2:
        return curves
    first_col, second_col = sum_cols
    return curves.selectExpr("*", f"{second_col} - {first_col} AS ev_difference")


def compute_cumulative_values(
    priced: DataFrame, policies: Policies = STANDARD_POLICIES
) -> DataFrame:
    """Return the full value curves: `risk_position` and `cum_ev_<policy>` for every customer."""
    sum_cols = {f"cum_ev_{name}": f"ev_{name}" for name in policies}
    ranked = rank_by_risk(
        priced.select("customer_id", "risk_score", *sum_cols.values())
    )
    running_totals = ranked.with_running_totals(sum_cols)
    return running_totals.select(
        "customer_id", "risk_position", "risk_score", *sum_cols
    )


def _unpivot_policies(
    df: DataFrame, policies: Policies, metrics: Sequence[str], *id_cols: str
):
    """Unpivot the `<metric>_<policy>` columns into one row per `policy_name`."""
    rows = (
        ", ".join([f"'{name}'", *(f"{metric}_{name}" for metric in metrics)])
        for name in policies
    )
    stack_expr = f"stack({len(policies)}, {', '.join(rows)}) AS (policy_name, {', '.join(metrics)})"
    return df.selectExpr(stack_expr, *id_cols)


def find_best_capacities(
    priced: DataFrame,
    policies: Policies = STANDARD_POLICIES,
    ks: Sequence[int] = CAPACITIES,
) -> DataFrame:
    """Find each policy's optimal and break-even capacity, among `ks` and among all capacities."""
    search_ranges = {
        "listed": f"risk_position IN ({', '.join(str(int(k)) for k in ks)})",
        "any": "true",
    }
    agg_exprs = [
        f"""named_struct(
            'policy_name', '{name}',
            'search_range', '{search_range}',
            'peak', max(named_struct('total', cum_ev_{name}, 'minus_k', -risk_position))
                FILTER (WHERE {predicate}),
            'break_even_k', min(risk_position) FILTER (WHERE {predicate} AND cum_ev_{name} > 0))"""
        for name in policies
        for search_range, predicate in search_ranges.items()
    ]
    summary = compute_cumulative_values(priced, policies).selectExpr(
        f"inline(array({', '.join(agg_exprs)}))"
    )
    return summary.filter("peak IS NOT NULL").selectExpr(
        "policy_name",
        "search_range",
        "-peak.minus_k AS best_k",
        "peak.total AS cum_ev",
        "peak.total > 0 AS profitable",
        "break_even_k",
    )


def compute_budget_reach(
    priced: DataFrame,
    policies: Policies = STANDARD_POLICIES,
    budgets: Sequence[int] = BUDGETS,
) -> DataFrame:
    """Count the highest-risk customers each budget covers, with total cost and expected value."""
    sum_cols = {f"total_cost_{name}": f"cost_{name}" for name in policies}
    sum_cols |= {f"cum_ev_{name}": f"ev_{name}" for name in policies}
    ranked = rank_by_risk(
        priced.select("customer_id", "risk_score", *sum_cols.values())
    )
    min_cost = min(
        terms.unit_cost for policy in policies.values() for terms in policy.values()
    )
    if min_cost > 0:
        ranked = ranked.head(math.ceil(max(budgets) / min_cost))
    agg_exprs = [
        f"""named_struct(
            'policy_name', '{name}',
            'budget', {int(budget)}L,
            'last', max(named_struct('n', risk_position, 'cost', total_cost_{name},
                                     'value', cum_ev_{name}))
                FILTER (WHERE total_cost_{name} <= {int(budget)}))"""
        for name in policies
        for budget in budgets
    ]
    summary = ranked.with_running_totals(sum_cols).selectExpr(
        f"inline(array({', '.join(agg_exprs)}))"
    )
    return summary.selectExpr(
        "policy_name",
        "budget",
        "coalesce(last.n, 0) AS n_targeted",
        "coalesce(last.cost, 0) AS total_cost",
        "coalesce(last.value, 0) AS cum_ev",
    )


def compare_risk_and_value_ranking(
    priced: DataFrame,
    policies: Policies = STANDARD_POLICIES,
    ks: Sequence[int] = CAPACITIES,
) -> DataFrame:
    """Compare each policy's expected value over the top `k` customers by risk and by value."""
    ev_cols = [f"ev_{name}" for name in policies]
    projected = materialize(priced.select("customer_id", "risk_score", *ev_cols))
    by_risk = _unpivot_policies(
        compute_value_curves(projected, policies, ks), policies, ["cum_ev"], "k"
    )
    curves = [
        sum_at_capacities(
            projected, {"cum_ev_by_value": ev_col}, ks, score=ev_col
        ).withColumn("policy_name", lit(name))
        for name, ev_col in zip(policies, ev_cols)
    ]
    joined = by_risk.join(reduce(DataFrame.union, curves), ["policy_name", "k"])
    return joined.withColumnRenamed("cum_ev", "cum_ev_by_risk")


def compute_segment_mix(
    priced: DataFrame, policies: Policies = STANDARD_POLICIES
) -> DataFrame:
    """Count customers and sum expected value by risk decile (0 is riskiest) and value segment."""
    ev_cols = [f"ev_{name}" for name in policies]
    ranked = rank_by_risk(
        priced.select("customer_id", "risk_score", "value_segment", *ev_cols)
    )
    decile = (ranked.percent_band(10) / 10 - 1).cast("int").alias("risk_decile")
    sum_exprs = (F.expr(f"sum({ev_col}) AS {ev_col}") for ev_col in ev_cols)
    return ranked.rows.groupBy(decile, "value_segment").agg(
        F.expr("count(*) AS n"), *sum_exprs
    )


def compute_scenario_curves(
    segmented: DataFrame, terms: DataFrame, step_percent: int = 10
) -> DataFrame:
    """Compute cost and expected value of each complete policy in `terms`, by percentage targeted.

    Expected value is linear in the offer terms, so customers are pre-aggregated by percentile band
    and segment before the join to policies. Extra policies add no customer-level work.
    """
    ranked = rank_by_risk(
        segmented.select("customer_id", "risk_score", "value_segment", SPEND)
    )
    bands = ranked.rows.groupBy(
        ranked.percent_band(step_percent).alias("band"), "value_segment"
    )
    totals = bands.agg(
        F.expr("count(*) AS n"), F.expr(f"sum(risk_score * {SPEND}) AS at_risk")
    )
    exploded = totals.selectExpr(
        "*", f"explode(sequence(band, 100, {step_percent})) AS capacity_percent"
    )
    priced = exploded.join(filter_complete_policies(terms), "value_segment")
    return priced.groupBy("policy_name", "capacity_percent").agg(
        F.expr("sum(n) AS k"),
        F.expr("sum(n * unit_cost) AS total_cost"),
        F.expr("sum(at_risk * uplift - n * unit_cost) AS cum_ev"),
    )


def compute_savings_by_probability(
    scored: DataFrame,
    prob_cols: Mapping[str, str],
    terms: OfferTerms = UNIFORM_TERMS,
    ks: Sequence[int] = CAPACITIES,
) -> DataFrame:
    """Sum expected saved spend over the top `k` by risk, per `name: column` churn probability."""
    savings = {
        name: expected_saved_spend(terms.uplift, column)
        for name, column in prob_cols.items()
    }
    curve = sum_at_capacities(
        scored.withColumns(savings), {name: name for name in prob_cols}, ks
    )
    total_cost = (col("k") * float(terms.unit_cost)).alias("total_cost")
    return curve.select("k", total_cost, *prob_cols)


def compute_sensitivity_curves(
    segmented: DataFrame,
    prob_cols: Mapping[str, str],
    value_cols: Sequence[str],
    policies: Policies = STANDARD_POLICIES,
    ks: Sequence[int] = CAPACITIES,
    score: str = "risk_score",
) -> DataFrame:
    """Compute a curve for each combination of churn probability (`name: column`), customer value
    column and policy, at capacities `ks` and for all customers. All curves rank by `score`.
    """
    amount_exprs, scenarios = {}, []
    for i, (source, value_col, name) in enumerate(
        product(prob_cols, value_cols, policies)
    ):
        cost, uplift = segment_terms(policies[name])
        amount_exprs[f"_cost_{name}"] = cost
        amount_exprs[f"_saved_{i}"] = expected_saved_spend(
            uplift, prob_cols[source], value_col
        )
        fields = {
            "probability_source": lit(source),
            "value_column": lit(value_col),
            "policy_name": lit(name),
            "k": col("k"),
            "saved_value": col(f"_saved_{i}"),
            "total_cost": col(f"_cost_{name}"),
        }
        scenarios.append(struct(*(expr.alias(field) for field, expr in fields.items())))
    priced = segmented.withColumns(amount_exprs)
    sum_exprs = (F.sum(name).alias(name) for name in amount_exprs)
    totals = priced.agg(count("*").alias("k"), *sum_exprs).filter("k > 0")
    n_customers = segmented.count()
    if smaller_ks := [k for k in ks if k < n_customers]:
        sum_cols = {name: name for name in amount_exprs}
        totals = totals.unionByName(
            sum_at_capacities(priced, sum_cols, smaller_ks, score)
        )
    curves = totals.select(inline(array(*scenarios)))
    return curves.selectExpr("*", "saved_value - total_cost AS cum_ev")


def compute_break_even_terms(
    scored: DataFrame, terms: OfferTerms = UNIFORM_TERMS, ks: Sequence[int] = CAPACITIES
) -> DataFrame:
    """Compute an offer's break-even uplift and unit cost at each capacity.

    `min_uplift` is the break-even uplift at the assumed cost, and `max_unit_cost` is the
    break-even cost at the assumed uplift.
    """
    at_risk = scored.withColumn("at_risk", expected_saved_spend(uplift=1.0))
    spend, k = col("spend_at_risk"), col("k")
    return sum_at_capacities(at_risk, {"spend_at_risk": "at_risk"}, ks).withColumns(
        {
            "min_uplift": try_divide(k * terms.unit_cost, spend),
            "max_unit_cost": spend * terms.uplift / k,
        }
    )
