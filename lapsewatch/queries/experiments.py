"""Queries that launch a campaign with a control group and measure the effect of past campaigns."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.operators import experiments
from lapsewatch.operators.pricing import score_and_segment
from lapsewatch.operators.segments import SPEND, with_value_segment
from lapsewatch.plans.launch import launch_campaign
from lapsewatch.queries import inputs
from lapsewatch.queries import shared_sql as sql
from lapsewatch.scratch import create_scratch_dir

_OUTCOMES_CTE = f"""{sql.dated()}, {sql.scored()}, {sql.segmented("scored")},
firsts AS (
    SELECT customer_id, policy_name, contact_date, bool_and(in_control_group) AS control
    FROM campaign_contacts WHERE contact_date IS NOT NULL AND in_control_group IS NOT NULL
    GROUP BY customer_id, policy_name, contact_date
    QUALIFY contact_date = min(contact_date) OVER (PARTITION BY customer_id, policy_name)),
outcomes AS (
    SELECT *, (SELECT sum(line_amount) FROM dated d WHERE d.customer_id = f.customer_id
               AND order_date BETWEEN contact_date + 1 AND contact_date + 60) AS spend
    FROM firsts f JOIN segmented USING (customer_id)
    WHERE contact_date + 1 >= (SELECT min(order_date) FROM dated)
        AND contact_date + 60 <= (SELECT max(order_date) FROM dated))"""


def _load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    contacts_df = inputs.campaign_contacts(spark, data_dir)
    return experiments.compute_campaign_outcomes(
        contacts_df, inputs.processed_lines(spark, data_dir)
    )


def campaign_launch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the next campaign's target list, including a control group."""
    contacts_path = inputs.location(data_dir, "campaign_contacts")
    lines_path = inputs.location(data_dir, "processed_lines")
    return launch_campaign(
        spark, create_scratch_dir(spark, "launch"), contacts_path, source=lines_path
    ).table


def measured_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate past campaigns' uplift per value segment, relative to their control groups."""
    segmented_df = with_value_segment(inputs.customer_features(spark, data_dir))
    segment_lookup_df = segmented_df.select("customer_id", "value_segment")
    return experiments.estimate_uplift(
        _load_outcomes(spark, data_dir).join(segment_lookup_df, "customer_id")
    )


MEASURED_UPLIFT_SQL = f"""
WITH {_OUTCOMES_CTE}
SELECT * EXCLUDE (r, s), 1 - r AS uplift, 1 - r * exp(1.96 * s) AS uplift_low,
    1 - r * exp(-1.96 * s) AS uplift_high
FROM (
    SELECT *, (churned_contacted / nullif(n_contacted, 0))
            / (nullif(churned_control, 0) / n_control) AS r,
        sqrt((1 / nullif(churned_contacted, 0) - 1 / n_contacted)
            + (1 / nullif(churned_control, 0) - 1 / n_control)) AS s
    FROM (
        SELECT policy_name, value_segment, count(*) FILTER (NOT control) AS n_contacted,
            count(*) FILTER (control) AS n_control,
            count(*) FILTER (spend IS NULL AND NOT control) AS churned_contacted,
            count(*) FILTER (spend IS NULL AND control) AS churned_control
        FROM outcomes GROUP BY policy_name, value_segment))"""


def realized_campaign_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare past campaigns' incremental value over control groups with their expected value."""
    segmented_df = score_and_segment(inputs.customer_features(spark, data_dir))
    scores_df = segmented_df.select("customer_id", "risk_score", "value_segment", SPEND)
    outcomes_df = _load_outcomes(spark, data_dir).join(scores_df, "customer_id")
    return experiments.compute_realized_values(
        outcomes_df, inputs.policy_terms(spark, data_dir)
    )


REALIZED_CAMPAIGN_VALUE_SQL = f"""
WITH {_OUTCOMES_CTE},
listed AS (
    SELECT *, row_number() OVER (PARTITION BY policy_name ORDER BY risk_position) AS place,
        count(*) OVER (PARTITION BY policy_name) AS n_listed
    FROM outcomes JOIN policy_terms USING (policy_name, value_segment))
SELECT policy_name, step::INT AS capacity_percent, count(*) AS k,
    count(*) FILTER (NOT control) AS n_contacted, count(*) FILTER (control) AS n_control,
    coalesce(sum(unit_cost) FILTER (NOT control), 0) AS total_cost,
    coalesce(sum(risk_score * uplift * monetary_180d - unit_cost) FILTER (NOT control), 0)
        AS expected_value,
    sum(coalesce(spend, 0)) FILTER (NOT control)
        - n_contacted * avg(coalesce(spend, 0)) FILTER (control) AS extra_spend,
    extra_spend - total_cost AS realized_value
FROM listed JOIN range(10, 101, 10) steps(step) ON place <= (step * n_listed + 99) // 100
GROUP BY policy_name, step"""
