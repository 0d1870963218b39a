"""Campaign target selection from the latest invoice lines, before churn labels are available."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from lapsewatch.functions.dates import time_since_epoch
from lapsewatch.operators.ordering import top_k
from lapsewatch.operators.scoring import (
    RULE_FEATURES,
    RuleWeights,
    score_desc_order,
    with_risk_score,
)
from lapsewatch.operators.snapshot import (
    SnapshotWindows,
    to_purchases,
    build_features_as_of,
    filter_lookback,
)
from lapsewatch.scratch import materialize


def score_as_of(
    lines: DataFrame,
    as_of_date: date | None,
    windows: SnapshotWindows = SnapshotWindows(),
    weights: RuleWeights = RuleWeights(),
) -> DataFrame:
    """Compute features and rule scores for customers active in the lookback ending `as_of_date`."""
    features = build_features_as_of(to_purchases(lines), as_of_date, windows)
    materialized = materialize(
        features.select("customer_id", "reference_date", *RULE_FEATURES)
    )
    return with_risk_score(materialized, weights)


def get_latest_country(lines: DataFrame) -> DataFrame:
    """Return each customer's latest non-null country, breaking ties by country ascending."""
    valid_lines = lines.filter("country IS NOT NULL AND invoice_date IS NOT NULL")
    last_seen = valid_lines.groupBy("customer_id", "country").agg(
        F.max("invoice_date").alias("seen")
    )
    latest_country = F.min(struct(-time_since_epoch(col("seen")), "country"))["country"]
    return last_seen.groupBy("customer_id").agg(latest_country.alias("country"))


def top_k_by_country(
    lines: DataFrame,
    as_of_date: date | None,
    k: int = 100,
    windows: SnapshotWindows = SnapshotWindows(),
    weights: RuleWeights = RuleWeights(),
) -> DataFrame:
    """Return the `k` highest-risk customers per country, using scores computed across all countries."""
    lookback_lines = (
        filter_lookback(lines, as_of_date, windows) if as_of_date else lines
    )
    scores = score_as_of(lines, as_of_date, windows, weights).select(
        "customer_id", "risk_score"
    )
    scores_with_country = scores.join(get_latest_country(lookback_lines), "customer_id")
    return top_k(scores_with_country, score_desc_order(), k, by=["country"]).selectExpr(
        "customer_id", "country", "int(position) AS country_position", "risk_score"
    )
