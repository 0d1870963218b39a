"""Job that publishes the next campaign's contact list, with a control group for measuring uplift."""

import math
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, expr, when

from lapsewatch.operators import pricing
from lapsewatch.operators.sampling import SEED, is_sampled
from lapsewatch.operators.scoring import RuleWeights, rank_by_risk
from lapsewatch.operators.segments import SEGMENTS
from lapsewatch.operators.snapshot import (
    SnapshotWindows,
    to_purchases,
    compute_coverage,
    build_features_as_of,
)
from lapsewatch.plans.result import JobResult, finished, collect_records
from lapsewatch.scratch import ScratchScope, materialize
from lapsewatch.sources.tables import read_campaign_contacts, read_processed_lines
from lapsewatch.sources.zones import Dataset, Zones

CONTROL_SHARE = 0.2
SEGMENTED_POLICIES = {"segmented": pricing.STANDARD_POLICIES["segmented"]}

_SEGMENT_INDEX_SQL = (
    f"int(array_position(array({', '.join(map(repr, SEGMENTS))}), value_segment))"
)


def _with_exclusion_reason(
    priced_df: DataFrame, contacts_df: DataFrame, windows: SnapshotWindows
) -> DataFrame:
    """Add the exclusion reason as `left_out`, which is null for eligible customers.

    Customers listed within the last horizon are still under observation, whether they were in the
    treatment or the control group.
    """
    latest_contacts_df = contacts_df.groupBy("customer_id").agg(
        F.max("contact_date").alias("last_listed")
    )
    under_observation = col("last_listed") > date_sub(
        "reference_date", windows.horizon_days
    )
    reason = when(under_observation, "under_observation").when(
        expr("expected_value <= 0"), "no_value"
    )
    return priced_df.join(latest_contacts_df, "customer_id", "left").withColumn(
        "left_out", reason
    )


def _summarize_by_segment(campaign_df: DataFrame) -> dict[str, dict]:
    """Return campaign totals per segment. Controls contribute no cost or expected value."""
    totals_df = campaign_df.groupBy("value_segment").agg(
        expr("count_if(NOT in_control_group) AS contacts"),
        expr("count_if(in_control_group) AS controls"),
        expr("sum(if(in_control_group, 0D, unit_cost)) AS cost"),
        expr("sum(if(in_control_group, 0D, expected_value)) AS expected_value"),
    )
    return {row.pop("value_segment"): row for row in collect_records(totals_df)}


def launch_campaign(
    spark: SparkSession,
    root: str,
    contacts_path: str,
    policies: pricing.Policies = SEGMENTED_POLICIES,
    control_share: float = CONTROL_SHARE,
    seed: int = SEED,
    capacity: int | None = None,
    source: str | None = None,
    windows: SnapshotWindows = SnapshotWindows(),
    weights: RuleWeights = RuleWeights(),
) -> JobResult:
    """Publish the contact list for the day after the last sale, ranked by descending risk.

    Customers are excluded if they are under observation according to the log at `contacts_path`,
    have zero or negative expected value, or rank beyond `capacity`. Exactly `control_share` of
    each segment, rounded down, is sampled into the control group. A rerun overwrites only the
    partition for its contact date.
    """
    pricing.validate_policies(policies)
    if (
        len(policies) != 1
        or not 0 <= control_share < 1
        or (capacity is not None and capacity < 1)
    ):
        raise ValueError(
            "need one policy, a control share in [0, 1) and a capacity of at least 1"
        )
    (policy_name,) = policies
    zones = Zones(spark, root)
    lines_df = read_processed_lines(spark, source or zones.transactions.path)
    contacts_df = read_campaign_contacts(spark, contacts_path)
    as_of_date = compute_coverage(lines_df).last_day
    contact_dates = [as_of_date + timedelta(1)] if as_of_date else []
    contact_lists = Dataset(spark, zones.path("campaign", "lists"), "contact_date")

    def compute_control_size(segment_size: int) -> int:
        return math.floor(Fraction(str(control_share)) * segment_size)

    with ScratchScope(spark):
        active_df = materialize(
            build_features_as_of(to_purchases(lines_df), as_of_date, windows)
        )
        priced_df = pricing.price_customers(
            active_df, policies, weights, distinct_edges=True
        ).selectExpr(
            *("customer_id", "reference_date", "value_segment", "risk_score"),
            *(
                f"cost_{policy_name} AS unit_cost",
                f"ev_{policy_name} AS expected_value",
            ),
        )
        flagged_df = materialize(
            _with_exclusion_reason(priced_df, contacts_df, windows)
        )
        eligible = rank_by_risk(flagged_df.filter("left_out IS NULL"))
        selected = eligible.head(capacity or eligible.size)
        is_control = is_sampled(
            selected.rows, compute_control_size, seed, group=_SEGMENT_INDEX_SQL
        )
        campaign_df = selected.rows.withColumn("in_control_group", is_control)
        output_df = campaign_df.selectExpr(
            "customer_id",
            f"'{policy_name}' AS policy_name",
            "date_add(reference_date, 1) AS contact_date",
            "in_control_group",
            "risk_position AS list_position",
            *("value_segment", "risk_score", "expected_value"),
        )
        published_df = contact_lists.publish(output_df, contact_dates)
        exclusion_counts = dict(flagged_df.groupBy("left_out").count().collect())
        report = {
            "contact_date": next(iter(contact_dates), None),
            "location": contact_lists.path,
            "left_out": {
                "under_observation": exclusion_counts.get("under_observation", 0),
                "no_value": exclusion_counts.get("no_value", 0),
                "beyond_capacity": eligible.size - selected.size,
            },
            "segments": _summarize_by_segment(campaign_df),
        }
    return finished("launch", published_df, report)
