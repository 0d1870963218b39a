"""Queries that rank customers by the rule score and evaluate how well it predicts churn."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, col, desc_nulls_last

from lapsewatch.models.calibration import with_calibrated_probability
from lapsewatch.operators import evaluation, ranking, rule_checks, scoring, targeting
from lapsewatch.operators.ordering import order_rows
from lapsewatch.operators.snapshot import compute_coverage
from lapsewatch.queries import inputs
from lapsewatch.queries import shared_sql as sql
from lapsewatch.schemas import LABEL
from lapsewatch.scratch import materialize

_FEATURES = ("recency_days", "frequency_180d", "monetary_180d")
_LOWER_IS_RISKIER = ("frequency_180d", "monetary_180d", "days_active_180d", "aov_180d")


def _load_scored_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.with_risk_score(inputs.customer_features(spark, data_dir))


def _auc_sql(score_expr: str) -> str:
    """Build SQL that computes ROC AUC over the `scored` CTE using the rank-sum formula."""
    return f"""
    SELECT count(*) FILTER (churn_60d = 1) AS n_churned,
        count(*) FILTER (churn_60d = 0) AS n_retained,
        (sum(doubled * churn_60d) - n_churned * (n_churned + 1))
            / nullif(2 * n_churned * n_retained, 0) AS auc
    FROM (SELECT churn_60d, {sql.doubled_rank(score_expr)} AS doubled
          FROM scored WHERE {score_expr} IS NOT NULL)"""


def rule_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's rule score and its three component percentile ranks."""
    rank_cols = ("recency_rank", "frequency_rank", "monetary_rank")
    return _load_scored_customers(spark, data_dir).select(
        "customer_id", *rank_cols, "risk_score"
    )


RULE_RISK_SCORE_SQL = f"""
WITH {sql.scored()}
SELECT customer_id, r / (2 * n_customers) AS recency_rank, f / (2 * n_customers) AS frequency_rank,
    m / (2 * n_customers) AS monetary_rank, risk_score
FROM scored"""


def percentile_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency percentile rank, using the average rank for ties."""
    recency_df = inputs.customer_features(spark, data_dir).select(
        "customer_id", "recency_days"
    )
    ranked_df = ranking.with_percentile_rank(recency_df, "recency_days", "customer_id")
    return ranked_df.drop("inverse_pct_rank")


PERCENTILE_RANK_SQL = f"""
SELECT customer_id, recency_days,
    {sql.doubled_rank("recency_days")} / (2 * count(*) OVER ()) AS pct_rank
FROM customer_features"""


def inverse_percentile_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one minus each customer's spend percentile rank, so lower spend ranks higher."""
    spend_df = inputs.customer_features(spark, data_dir).select(
        "customer_id", "monetary_180d"
    )
    return ranking.with_percentile_rank(spend_df, "monetary_180d", "customer_id").drop(
        "pct_rank"
    )


INVERSE_PERCENTILE_RANK_SQL = f"""
SELECT customer_id, monetary_180d,
    1 - {sql.doubled_rank("monetary_180d")} / (2 * count(*) OVER ()) AS inverse_pct_rank
FROM customer_features"""


def order_value_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ascending, descending and percentile ranks by average order value."""
    aov_df = inputs.customer_features(spark, data_dir).select("customer_id", "aov_180d")
    return ranking.with_asc_desc_ranks(aov_df, "aov_180d", "customer_id")


ORDER_VALUE_RANKING_SQL = f"""
SELECT customer_id, aov_180d,
    row_number() OVER (ORDER BY aov_180d NULLS LAST, customer_id) AS position_asc,
    row_number() OVER (ORDER BY aov_180d DESC NULLS LAST, customer_id) AS position_desc,
    CASE WHEN aov_180d IS NOT NULL
         THEN {sql.doubled_rank("aov_180d")} / (2 * count(aov_180d) OVER ()) END AS pct_rank,
    1 - pct_rank AS inverse_pct_rank
FROM customer_features"""


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add row numbers to the snapshot by descending average order value, nulls last."""
    sort_keys = [desc_nulls_last("aov_180d"), asc("customer_id")]
    return order_rows(inputs.customer_features(spark, data_dir), sort_keys).rows


SORT_ROWS_SQL = """
SELECT *, row_number() OVER (ORDER BY aov_180d DESC NULLS LAST, customer_id) AS position
FROM customer_features"""


def risk_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by descending risk score to set contact priority."""
    return scoring.rank_by_risk(
        _load_scored_customers(spark, data_dir).select("customer_id", "risk_score")
    ).rows


RISK_POSITION_SQL = (
    f"WITH {sql.scored()} SELECT customer_id, risk_score, risk_position FROM scored"
)


def running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative customer spend in descending risk order."""
    spend_df = _load_scored_customers(spark, data_dir).select(
        "customer_id", "risk_score", "monetary_180d"
    )
    return scoring.rank_by_risk(spend_df).with_running_totals(
        {"cum_spend": "monetary_180d"}
    )


RUNNING_TOTAL_SQL = f"""
WITH {sql.scored()}
SELECT customer_id, risk_score, monetary_180d, risk_position,
    sum(monetary_180d) OVER (ORDER BY risk_position) AS cum_spend
FROM scored"""


def top_k_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build target lists for campaign capacities of 100, 200, 500 and 1000."""
    targets_df = scoring.build_nested_target_lists(
        _load_scored_customers(spark, data_dir), evaluation.LIFT_CAPACITIES
    )
    return targets_df.select(
        "customer_id", "risk_position", "smallest_k", "risk_score", *_FEATURES, LABEL
    )


TOP_K_CUSTOMERS_SQL = f"""
WITH {sql.scored()}
SELECT customer_id, risk_position, min(k) AS smallest_k, risk_score, recency_days, frequency_180d,
    monetary_180d, churn_60d
FROM scored JOIN {sql.LIFT_CAPACITIES} ON risk_position <= k GROUP BY ALL"""


def rule_lift_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rule's precision@k and its lift over the base churn rate."""
    return evaluation.lift_at_k(_load_scored_customers(spark, data_dir)).drop(
        "n_customers"
    )


RULE_LIFT_AT_K_SQL = f"""
WITH {sql.scored()}
SELECT *, precision_at_k / nullif(base_rate, 0) AS lift
FROM (
    SELECT k, count(customer_id) AS n_targeted, count(*) FILTER (churn_60d = 1) AS n_churned,
        avg(churn_60d) AS precision_at_k, (SELECT avg(churn_60d) FROM scored) AS base_rate
    FROM {sql.LIFT_CAPACITIES} LEFT JOIN scored ON risk_position <= k GROUP BY k)"""


def precision_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of churners among the rule's top k customers at each capacity."""
    return rule_lift_at_k(spark, data_dir).select("k", "precision_at_k")


PRECISION_AT_K_SQL = f"SELECT k, precision_at_k FROM ({RULE_LIFT_AT_K_SQL})"


def lift_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift@k for recency alone, as a baseline for the three-feature rule."""
    lift_df = evaluation.lift_at_k(
        inputs.customer_features(spark, data_dir), "recency_days"
    )
    return lift_df.select("k", "precision_at_k", "lift")


LIFT_AT_K_SQL = f"""
SELECT k, avg(churn_60d) AS precision_at_k,
    precision_at_k / (SELECT nullif(avg(churn_60d), 0) FROM customer_features) AS lift
FROM {sql.LIFT_CAPACITIES} LEFT JOIN (
    SELECT *, row_number() OVER (ORDER BY recency_days DESC, customer_id) AS position
    FROM customer_features) ON position <= k
GROUP BY k"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of the rule score."""
    score_buckets = rule_checks.rule_score_buckets(spark)
    return evaluation.roc_auc(
        _load_scored_customers(spark, data_dir), slotting=score_buckets
    )


ROC_AUC_SQL = f"WITH {sql.scored()} {_auc_sql('points')}"


def roc_auc_by_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of the rule score and of each individual feature."""
    score_exprs = {name: col(name) for name in ("risk_score", "recency_days")}
    score_exprs |= {name: -col(name) for name in _LOWER_IS_RISKIER}
    scored_df = materialize(
        _load_scored_customers(spark, data_dir).select(
            "customer_id", LABEL, *score_exprs
        )
    )
    return evaluation.auc_by_scorer(scored_df, score_exprs)


_SCORERS = {"risk_score": "points", "recency_days": "recency_days"}
_SCORERS |= {name: f"-{name}" for name in _LOWER_IS_RISKIER}
ROC_AUC_BY_SCORER_SQL = f"WITH {sql.scored()}" + sql.union_all(
    f"SELECT '{name}' AS scorer, * FROM ({_auc_sql(expr)})"
    for name, expr in _SCORERS.items()
)


def rule_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute true and false positives, precision and recall at each rule score threshold."""
    return evaluation.roc_curve(_load_scored_customers(spark, data_dir))


RULE_ROC_CURVE_SQL = f"""
WITH {sql.scored()}
SELECT row_number() OVER higher AS threshold_index, risk_score AS threshold,
    (sum(churned) OVER higher)::BIGINT AS true_positives,
    (sum(stayed) OVER higher)::BIGINT AS false_positives,
    true_positives / nullif(sum(churned) OVER (), 0) AS recall,
    false_positives / nullif(sum(stayed) OVER (), 0) AS false_positive_rate,
    true_positives / (true_positives + false_positives) AS precision_at_threshold
FROM (SELECT risk_score, sum(churn_60d) AS churned, sum(1 - churn_60d) AS stayed
      FROM scored GROUP BY risk_score)
WINDOW higher AS (ORDER BY risk_score DESC)"""


def rule_gains_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative gains in churners and churned spend by percent of customers targeted."""
    return evaluation.gains_table(_load_scored_customers(spark, data_dir))


RULE_GAINS_TABLE_SQL = f"""
WITH {sql.scored()},
running AS (
    SELECT risk_position AS k, n_customers,
        (sum(churn_60d) OVER earlier)::BIGINT AS n_churned,
        n_churned / k / nullif(avg(churn_60d) OVER (), 0) AS lift,
        n_churned / nullif(sum(churn_60d) OVER (), 0) AS churner_share,
        sum(churn_60d * monetary_180d) OVER earlier
            / nullif(sum(churn_60d * monetary_180d) OVER (), 0) AS churned_spend_share
    FROM scored WINDOW earlier AS (ORDER BY risk_position))
SELECT step::INT AS capacity_percent, k, n_churned, lift, churner_share, churned_spend_share
FROM running JOIN range(1, 101) steps(step) ON k = (step * n_customers + 99) // 100"""


def rule_weight_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search the rule weights in 25% steps and return ranking metrics per combination."""
    snapshot_df = inputs.customer_features(spark, data_dir)
    return rule_checks.grid_search_weights(snapshot_df, rule_checks.weight_grid())


def _weighted_rule_sql(weights: scoring.RuleWeights) -> str:
    score_expr = (
        f"({weights.recency} * r + {weights.frequency} * f + {weights.monetary} * m)"
    )
    return f"""
    SELECT *, precision_at_1000 / (SELECT nullif(avg(churn_60d), 0) FROM scored) AS lift_at_1000
    FROM (
        SELECT {weights.recency} AS recency_weight, {weights.frequency} AS frequency_weight,
            {weights.monetary} AS monetary_weight, (SELECT auc FROM ({_auc_sql(score_expr)})) AS auc,
            avg(churn_60d) AS precision_at_1000
        FROM (SELECT churn_60d FROM scored ORDER BY {score_expr} DESC, customer_id LIMIT 1000))"""


RULE_WEIGHT_SEARCH_SQL = f"WITH {sql.scored()}" + sql.union_all(
    map(_weighted_rule_sql, rule_checks.weight_grid())
)


def rule_score_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the calibration curve of the rule score, which pricing treats as a probability."""
    return evaluation.calibration_curve(_load_scored_customers(spark, data_dir))


RULE_SCORE_RELIABILITY_SQL = f"""
WITH {sql.scored()}
SELECT band::INT AS score_band, count(customer_id) AS n, avg(risk_score) AS mean_score,
    avg(churn_60d) AS churn_rate, avg((risk_score - churn_60d) ** 2) AS brier
FROM range(10) bands(band) LEFT JOIN scored ON band = (10 * points - 1) // (8 * n_customers)
GROUP BY band"""


def rule_score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the rule score to a churn probability using a non-decreasing mapping."""
    scored_df = materialize(
        _load_scored_customers(spark, data_dir).select(
            "customer_id", "risk_score", LABEL
        )
    )
    return with_calibrated_probability(scored_df).drop(LABEL)


def rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the rule's precision and lift across historical reference dates."""
    lift_df = rule_checks.backtest_rule(inputs.processed_lines(spark, data_dir))
    return lift_df.select(
        "reference_date", "k", "n_customers", "base_rate", "precision_at_k", "lift"
    )


RULE_BACKTEST_SQL = f"""
WITH {sql.dated()}, {sql.snapshot(sql.BACKFILL_DATES)}, {sql.scored("snapshot", "reference_date")}
SELECT reference_date, k, n_customers, base_rate, avg(churn_60d) AS precision_at_k,
    precision_at_k / nullif(base_rate, 0) AS lift
FROM (SELECT *, avg(churn_60d) OVER (PARTITION BY reference_date) AS base_rate FROM scored)
JOIN {sql.LIFT_CAPACITIES} ON risk_position <= k
GROUP BY reference_date, k, n_customers, base_rate"""


def current_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank active customers by risk as of the latest order date, before labels are available."""
    lines_df = inputs.processed_lines(spark, data_dir)
    scored_df = targeting.score_as_of(lines_df, compute_coverage(lines_df).last_day)
    projected_df = scored_df.select(
        "customer_id", "reference_date", *_FEATURES, "risk_score"
    )
    return scoring.rank_by_risk(projected_df).rows


_CURRENT_SCORES_CTES = (
    f"{sql.dated()}, {sql.snapshot(sql.LAST_ORDER_DATE)}, {sql.scored('snapshot')}"
)
CURRENT_RISK_SCORES_SQL = f"""
WITH {_CURRENT_SCORES_CTES}
SELECT customer_id, reference_date, recency_days, frequency_180d, monetary_180d, risk_score,
    risk_position
FROM scored"""


def country_target_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 highest-risk customers per country as of the latest order date."""
    lines_df = inputs.processed_lines(spark, data_dir)
    return targeting.top_k_by_country(lines_df, compute_coverage(lines_df).last_day)


COUNTRY_TARGET_LISTS_SQL = f"""
WITH {_CURRENT_SCORES_CTES},
homes AS (
    SELECT customer_id, first(country ORDER BY invoice_date DESC, country) AS country
    FROM dated WHERE country IS NOT NULL AND order_date >= ({sql.LAST_ORDER_DATE}) - 180
    GROUP BY customer_id)
SELECT customer_id, country,
    (row_number() OVER (PARTITION BY country ORDER BY risk_position))::INT AS country_position,
    risk_score
FROM scored JOIN homes USING (customer_id) QUALIFY country_position <= 100"""
