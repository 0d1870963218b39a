"""Measure the uplift and realized value of past campaigns against holdout control groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, exp, lit, sqrt, try_divide, when

from lapsewatch.bounded import broadcast_if_small
from lapsewatch.operators.ordering import with_group_row_number
from lapsewatch.operators.pricing import expected_value
from lapsewatch.operators.scoring import score_desc_order
from lapsewatch.operators.snapshot import SnapshotWindows, compute_coverage
from lapsewatch.schemas import CAMPAIGN_CONTACTS
from lapsewatch.scratch import materialize

# The z-score for a two-sided 95% confidence interval.
Z_95 = 1.96


def get_first_contacts(contacts: DataFrame) -> DataFrame:
    """Deduplicate to the earliest contact per customer and policy, ignoring rows with nulls.

    A customer with both treatment and control records on that date counts as contacted.
    """
    valid_contacts = contacts.dropna(subset=list(CAMPAIGN_CONTACTS))
    earliest = F.expr("min(struct(contact_date, in_control_group)) AS first")
    first_contacts = valid_contacts.groupBy("customer_id", "policy_name").agg(earliest)
    return first_contacts.select("customer_id", "policy_name", "first.*")


def compute_campaign_outcomes(
    contacts: DataFrame, lines: DataFrame, windows: SnapshotWindows = SnapshotWindows()
) -> DataFrame:
    """Compute `churned` and `spend` over the horizon following each first contact.

    Contacts whose horizon is not fully covered by `lines` are excluded. Lines are pre-aggregated
    by day to limit skew, so each customer contributes at most one row per day to the join.
    """
    coverage = compute_coverage(lines)
    horizon = windows.horizon_days
    first_day, last_day = (
        lit(day).cast("date") for day in (coverage.first_day, coverage.last_day)
    )
    start = date_add("contact_date", 1)
    end = date_add("contact_date", horizon)
    eligible_contacts = get_first_contacts(contacts).filter(
        (start >= first_day) & (end <= last_day)
    )
    per_day = lines.groupBy(
        F.expr("customer_id AS buyer"), F.expr("date(invoice_date) AS day")
    )
    daily_spend = per_day.agg(F.sum("line_amount").alias("amount"))
    join_condition = (col("customer_id") == col("buyer")) & col("day").between(
        start, end
    )
    return (
        eligible_contacts.join(daily_spend, join_condition, "left")
        .groupBy(*eligible_contacts.columns)
        .agg(
            F.expr("count(day) = 0 AS churned"),
            F.expr("coalesce(sum(amount), 0D) AS spend"),
        )
    )


def estimate_uplift(outcomes: DataFrame) -> DataFrame:
    """Estimate the relative churn reduction from contact, per policy and `value_segment`.

    The 95% confidence interval uses the standard log risk ratio method. Metrics that would divide
    by zero are null.
    """
    counts = outcomes.groupBy("policy_name", "value_segment").agg(
        F.expr("count_if(NOT in_control_group) AS n_contacted"),
        F.expr("count_if(in_control_group) AS n_control"),
        F.expr("count_if(churned AND NOT in_control_group) AS churned_contacted"),
        F.expr("count_if(churned AND in_control_group) AS churned_control"),
    )
    groups = ("contacted", "control")
    risk_ratio = try_divide(
        *(try_divide(f"churned_{group}", f"n_{group}") for group in groups)
    )
    contacted_variance, control_variance = (
        F.expr(f"try_divide(1, churned_{group}) - try_divide(1, n_{group})")
        for group in groups
    )
    margin = Z_95 * sqrt(contacted_variance + control_variance)
    return counts.withColumns(
        {
            "uplift": 1 - risk_ratio,
            "uplift_low": 1 - risk_ratio * exp(margin),
            "uplift_high": 1 - risk_ratio * exp(-margin),
        }
    )


def compute_realized_values(
    outcomes: DataFrame, terms: DataFrame, step_percent: int = 10
) -> DataFrame:
    """Compare cumulative expected and realized value by risk percentile within each policy.

    `outcomes` must include each customer's `risk_score`, spend and `value_segment`. Customers whose
    policy has no terms for their segment are excluded. Realized metrics are null when either the
    contacted or the control group is empty.
    """
    if step_percent < 1 or 100 % step_percent:
        raise ValueError(f"the step must divide 100 percent, got {step_percent}")
    offers = broadcast_if_small(terms.distinct())
    priced = materialize(outcomes.join(offers, ["policy_name", "value_segment"]))
    counts = broadcast_if_small(
        priced.groupBy("policy_name").agg(count("*").alias("n_listed"))
    )
    numbered = with_group_row_number(priced, ["policy_name"], score_desc_order())
    ranked = numbered.join(counts, "policy_name")
    band = f"int((position - 1) * {100 // step_percent} DIV n_listed + 1) * {step_percent} AS band"
    is_control = col("in_control_group")
    ev_expr = expected_value(col("unit_cost"), col("uplift"))
    metric_exprs = {
        "k": lit(1),
        "n_contacted": (~is_control).cast("int"),
        "n_control": is_control.cast("int"),
        "total_cost": when(is_control, 0.0).otherwise(col("unit_cost")),
        "expected_value": when(is_control, 0.0).otherwise(ev_expr),
        "contacted_spend": when(~is_control, col("spend")),
        "control_spend": when(is_control, col("spend")),
    }
    bands = ranked.groupBy("policy_name", F.expr(band)).agg(
        *(F.sum(expr).alias(name) for name, expr in metric_exprs.items())
    )
    capacities = F.expr(f"explode(sequence(band, 100, {step_percent}))")
    exploded = bands.withColumn("capacity_percent", capacities)
    totals = exploded.groupBy("policy_name", "capacity_percent").agg(
        *(F.sum(name).alias(name) for name in metric_exprs)
    )
    return totals.selectExpr(
        "* EXCEPT (contacted_spend, control_spend)",
        "contacted_spend - n_contacted * try_divide(control_spend, n_control) AS extra_spend",
        "extra_spend - total_cost AS realized_value",
    )
