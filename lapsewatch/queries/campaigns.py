"""Expected value of retention campaigns by customer, capacity, budget and policy."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.operators import campaign, pricing
from lapsewatch.operators.scoring import with_risk_score
from lapsewatch.operators.segments import SPEND, with_value_segment
from lapsewatch.plans import campaigns
from lapsewatch.plans.end_to_end import run_all_stages
from lapsewatch.plans.forecasts import forecast_value
from lapsewatch.queries import inputs
from lapsewatch.queries import shared_sql as sql
from lapsewatch.scratch import create_scratch_dir


def _load_priced_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.price_customers(inputs.customer_features(spark, data_dir))


def raw_to_campaign_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from raw lines to priced, ranked customers, publishing every stage."""
    output_dir = create_scratch_dir(spark, "campaign")
    return run_all_stages(
        spark, output_dir, source=inputs.location(data_dir, "raw_lines")
    ).table


RAW_TO_CAMPAIGN_JOB_SQL = f"""
WITH {sql.CLEANING_CTES}, {sql.dated("valid")}, {sql.snapshot()}, {sql.priced("snapshot")}
SELECT customer_id, reference_date, recency_days, frequency_180d, monetary_180d, churn_60d,
    risk_score, risk_position, value_segment, ev_uniform, ev_segmented
FROM priced"""


def customer_expected_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected value of contacting each customer under both standard policies."""
    snapshot_df = inputs.customer_features(spark, data_dir)
    return pricing.price_customers(snapshot_df, distinct_edges=True).selectExpr(
        "customer_id",
        "risk_score",
        "value_segment",
        "cost_segmented AS unit_cost",
        "uplift_segmented AS uplift",
        "ev_uniform",
        "ev_segmented",
    )


CUSTOMER_EXPECTED_VALUE_SQL = f"""
WITH {sql.priced()}
SELECT customer_id, risk_score, value_segment, unit_cost, uplift, ev_uniform, ev_segmented
FROM priced"""


def uniform_policy_ev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's risk score, spend and expected value under the uniform policy."""
    ev_col = pricing.expected_value(*pricing.UNIFORM_TERMS).alias("ev_uniform")
    scored_df = with_risk_score(inputs.customer_features(spark, data_dir))
    return scored_df.select("customer_id", "risk_score", SPEND, ev_col)


UNIFORM_POLICY_EV_SQL = f"""
WITH {sql.priced()} SELECT customer_id, risk_score, monetary_180d, ev_uniform FROM priced"""


def segmented_policy_ev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's expected value under the segmented policy, along with its inputs."""
    columns = ("customer_id", "risk_score", SPEND, "value_segment", "ev_segmented")
    return _load_priced_customers(spark, data_dir).select(*columns)


SEGMENTED_POLICY_EV_SQL = f"""
WITH {sql.priced()}
SELECT customer_id, risk_score, monetary_180d, value_segment, ev_segmented FROM priced"""


def policy_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each customer's unit cost and uplift under the segmented policy."""
    unit_cost, uplift = pricing.segment_terms(pricing.STANDARD_POLICIES["segmented"])
    return with_value_segment(inputs.customer_features(spark, data_dir)).select(
        "customer_id",
        "value_segment",
        unit_cost.alias("unit_cost"),
        uplift.alias("uplift"),
    )


POLICY_LOOKUP_JOIN_SQL = f"""
WITH {sql.priced()} SELECT customer_id, value_segment, unit_cost, uplift FROM priced"""


def campaign_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both policies' expected value for the highest-risk customers at each capacity."""
    return campaigns.price_campaign(spark, inputs.snapshot_location(data_dir)).table


CAMPAIGN_VALUE_JOB_SQL = f"""
WITH {sql.priced()}
SELECT k, sum(ev_uniform) AS cum_ev_uniform, sum(ev_segmented) AS cum_ev_segmented,
    cum_ev_segmented - cum_ev_uniform AS ev_difference
FROM priced JOIN {sql.VALUE_CAPACITIES} ON k BETWEEN risk_position AND n_customers GROUP BY k"""


def cumulative_ev_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the uniform policy's cumulative expected value at each capacity."""
    ev_df = uniform_policy_ev(spark, data_dir)
    return campaign.sum_at_capacities(
        ev_df, {"cum_ev": "ev_uniform"}, campaign.CAPACITIES
    )


CUMULATIVE_EV_CURVE_SQL = (
    f"SELECT k, cum_ev_uniform AS cum_ev FROM ({CAMPAIGN_VALUE_JOB_SQL})"
)


def policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard policy with the higher expected value per capacity, and its margin."""
    return campaign.compute_value_curves(
        _load_priced_customers(spark, data_dir)
    ).selectExpr(
        "k",
        "if(ev_difference > 0, 'segmented', 'uniform') AS better_policy",
        "greatest(cum_ev_uniform, cum_ev_segmented) AS cum_ev",
        "abs(ev_difference) AS lead",
    )


POLICY_COMPARISON_SQL = f"""
SELECT k, CASE WHEN ev_difference > 0 THEN 'segmented' ELSE 'uniform' END AS better_policy,
    greatest(cum_ev_uniform, cum_ev_segmented) AS cum_ev, abs(ev_difference) AS lead
FROM ({CAMPAIGN_VALUE_JOB_SQL})"""


def running_expected_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by risk and compute the cumulative expected value of both policies."""
    return campaign.compute_cumulative_values(_load_priced_customers(spark, data_dir))


RUNNING_EXPECTED_VALUE_SQL = f"""
WITH {sql.priced()}
SELECT customer_id, risk_position, risk_score, sum(ev_uniform) OVER earlier AS cum_ev_uniform,
    sum(ev_segmented) OVER earlier AS cum_ev_segmented
FROM priced WINDOW earlier AS (ORDER BY risk_position)"""


def best_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each policy's break-even capacity and the capacity that maximises expected value."""
    return campaign.find_best_capacities(_load_priced_customers(spark, data_dir))


BEST_CAPACITY_SQL = f"""
WITH {sql.priced()},
tried AS (
    SELECT policy_name, 'any' AS search_range, risk_position AS k, cum_ev AS total FROM by_policy
    UNION ALL SELECT policy_name, 'listed', k, cum_ev
    FROM by_policy JOIN {sql.VALUE_CAPACITIES} ON k = risk_position)
SELECT policy_name, search_range, first(k ORDER BY total DESC, k) AS best_k, max(total) AS cum_ev,
    cum_ev > 0 AS profitable, min(k) FILTER (total > 0) AS break_even_k
FROM tried GROUP BY policy_name, search_range"""


def budget_limited_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reach and expected value per budget and policy, targeting customers by risk."""
    return campaign.compute_budget_reach(_load_priced_customers(spark, data_dir))


BUDGET_LIMITED_CAMPAIGNS_SQL = f"""
WITH {sql.priced()},
budgets AS (
    SELECT *, unnest([1000, 10000, 100000, 1000000])::BIGINT AS budget
    FROM (SELECT unnest(['uniform', 'segmented']) AS policy_name))
SELECT b.policy_name, budget, count(ev) AS n_targeted, coalesce(sum(cost), 0) AS total_cost,
    coalesce(sum(ev), 0) AS cum_ev
FROM budgets b LEFT JOIN by_policy p ON b.policy_name = p.policy_name AND p.total_cost <= budget
GROUP BY b.policy_name, budget"""


def value_ranked_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare campaign value when customers are ranked by expected value versus by risk."""
    return campaign.compare_risk_and_value_ranking(
        _load_priced_customers(spark, data_dir)
    )


VALUE_RANKED_CURVE_SQL = f"""
WITH {sql.priced()},
by_value AS (
    SELECT policy_name, row_number() OVER best AS k, sum(ev) OVER best AS cum_ev_by_value
    FROM by_policy WINDOW best AS (PARTITION BY policy_name ORDER BY ev DESC, risk_position))
SELECT policy_name, k, cum_ev AS cum_ev_by_risk, cum_ev_by_value
FROM (SELECT *, risk_position AS k FROM by_policy) JOIN by_value USING (policy_name, k)
WHERE k IN {sql.VALUE_CAPACITIES}"""


def campaign_segment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each policy's expected value by risk decile and value segment."""
    return campaign.compute_segment_mix(_load_priced_customers(spark, data_dir))


CAMPAIGN_SEGMENT_MIX_SQL = f"""
WITH {sql.priced()}
SELECT (10 * (risk_position - 1) // n_customers)::INT AS risk_decile, value_segment, count(*) AS n,
    sum(ev_uniform) AS ev_uniform, sum(ev_segmented) AS ev_segmented
FROM priced GROUP BY 1, 2"""


def policy_scenario_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each what-if policy that covers all segments at capacities from 10% to 100%."""
    snapshot_path = inputs.snapshot_location(data_dir)
    terms_path = inputs.location(data_dir, "policy_terms")
    return campaigns.compare_policies(spark, snapshot_path, terms_path).table


POLICY_SCENARIO_CURVES_SQL = f"""
WITH {sql.scored()}, {sql.segmented("scored")},
complete AS (
    SELECT * FROM policy_terms WHERE value_segment IN ('low', 'mid', 'high')
    QUALIFY count(*) OVER (PARTITION BY policy_name) = 3)
SELECT policy_name, step::INT AS capacity_percent, count(*) AS k, sum(unit_cost) AS total_cost,
    sum(risk_score * uplift * monetary_180d - unit_cost) AS cum_ev
FROM segmented JOIN complete USING (value_segment)
JOIN range(10, 101, 10) steps(step) ON risk_position <= (step * n_customers + 99) // 100
GROUP BY policy_name, step"""


def best_offer_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the offer with the highest positive expected value for each customer, if any."""
    segmented_df = pricing.score_and_segment(inputs.customer_features(spark, data_dir))
    return pricing.select_best_offers(
        segmented_df, inputs.policy_terms(spark, data_dir)
    )


BEST_OFFER_PER_CUSTOMER_SQL = f"""
WITH {sql.scored()}, {sql.segmented("scored")},
best AS (
    SELECT customer_id, policy_name, unit_cost,
        risk_score * uplift * monetary_180d - unit_cost AS worth
    FROM segmented JOIN policy_terms USING (value_segment) WHERE worth > 0
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY worth DESC, policy_name) = 1)
SELECT customer_id, value_segment, policy_name, coalesce(unit_cost, 0) AS unit_cost,
    coalesce(worth, 0) AS expected_value
FROM segmented LEFT JOIN best USING (customer_id)"""


def campaign_value_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare savings computed from the rule score, the model probability and actual churn."""
    return campaigns.backtest_pricing(spark, inputs.snapshot_location(data_dir)).table


def campaign_repricing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price both policies for each combination of churn probability and customer value metric."""
    return campaigns.reprice_campaign(spark, inputs.snapshot_location(data_dir)).table


def value_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's forecast spend for the next 180 days and their historical spend."""
    lines_path = inputs.location(data_dir, "processed_lines")
    return forecast_value(
        spark, create_scratch_dir(spark, "forecast"), source=lines_path
    ).table


def break_even_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum uplift and maximum unit cost at which the uniform policy breaks even."""
    return campaign.compute_break_even_terms(
        with_risk_score(inputs.customer_features(spark, data_dir))
    )


BREAK_EVEN_TERMS_SQL = f"""
WITH {sql.scored()}
SELECT k, sum(risk_score * monetary_180d) AS spend_at_risk, 5 * k / spend_at_risk AS min_uplift,
    0.1 * spend_at_risk / k AS max_unit_cost
FROM scored JOIN {sql.VALUE_CAPACITIES} ON k BETWEEN risk_position AND n_customers GROUP BY k"""
