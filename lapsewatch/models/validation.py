"""Baseline model validation: rule comparison, cross-validation and per-segment coefficients."""

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from lapsewatch.bounded import local_table
from lapsewatch.concurrency import run_concurrently
from lapsewatch.models.features import (
    FEATURE_EXPRESSIONS,
    split_missing_order_value,
    feature_columns,
)
from lapsewatch.models.folds import fit_fold_models
from lapsewatch.models.logistic import ChurnModel, TrainingSet, log_loss
from lapsewatch.operators.evaluation import roc_auc
from lapsewatch.operators.sampling import SEED, with_stratified_fold
from lapsewatch.operators.scoring import RULE_FEATURES, with_risk_score
from lapsewatch.operators.segments import SEGMENTS, with_value_segment
from lapsewatch.schemas import LABEL
from lapsewatch.scratch import materialize

PENALTIES = (1, 100, 10_000)
_FIT_KEY_SCHEMA = {"penalty": "int", "fold": "int"}
_MODEL_INPUTS = ("customer_id", LABEL, *RULE_FEATURES, "aov_180d")
_SEGMENT_COEFFICIENTS_SCHEMA = {
    "value_segment": "string",
    "term": "string",
    "coefficient": "double",
    "n_train": "bigint",
}


def with_holdout_rule_score(holdout: DataFrame) -> DataFrame:
    """Return the model inputs with the `rule` score. Ranks are computed within the holdout set
    only, so the rule has no more information about these customers than the model does.
    """
    scored = with_risk_score(holdout.select(*_MODEL_INPUTS))
    return scored.selectExpr(*_MODEL_INPUTS, "risk_score AS rule")


def _out_of_fold_margins(
    customers: DataFrame, models: Mapping[tuple[int, int], ChurnModel]
) -> DataFrame:
    """Return each customer's `margin` per penalty, using the model that held out their fold."""
    rows = [(*key, *model.unscaled_coefficients()) for key, model in models.items()]
    weight_schema = {f"{name}_weight": "double" for name in FEATURE_EXPRESSIONS}
    coefficients = local_table(
        customers.sparkSession,
        rows,
        {**_FIT_KEY_SCHEMA, **weight_schema, "intercept": "double"},
    )
    dot_product = " + ".join(f"{name}_weight * {name}" for name in FEATURE_EXPRESSIONS)
    joined = customers.select("fold", LABEL, *feature_columns()).join(
        broadcast(coefficients), "fold"
    )
    return joined.selectExpr(
        *_FIT_KEY_SCHEMA, LABEL, f"intercept + {dot_product} AS margin"
    )


def cross_validate(
    customers: DataFrame,
    penalties: Sequence[int] = PENALTIES,
    n_folds: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Return AUC and log loss per penalty and fold, fitting scaling and weights on the other folds."""
    with_folds = materialize(
        with_stratified_fold(customers.select(*_MODEL_INPUTS), n_folds, seed)
    )
    models = fit_fold_models(with_folds, n_folds, penalties)
    scored = _out_of_fold_margins(with_folds, models)
    losses = scored.groupBy(*_FIT_KEY_SCHEMA).agg(
        expr("count(*) AS n_validation"), expr(f"avg({log_loss('margin')}) AS log_loss")
    )
    metrics = losses.join(
        roc_auc(scored, "margin", list(_FIT_KEY_SCHEMA)), list(_FIT_KEY_SCHEMA)
    )
    all_folds = local_table(with_folds.sparkSession, models, _FIT_KEY_SCHEMA).join(
        metrics, list(_FIT_KEY_SCHEMA), "left"
    )
    return all_folds.fillna({"n_validation": 0}).select(
        *_FIT_KEY_SCHEMA, "n_validation", "auc", "log_loss"
    )


def rank_penalties_by_loss(fold_metrics: DataFrame) -> DataFrame:
    """Return the mean cross-validation AUC and log loss per penalty, lowest loss first."""
    means = fold_metrics.groupBy("penalty").agg(
        expr("avg(auc) AS mean_auc"), expr("avg(log_loss) AS mean_log_loss")
    )
    return means.orderBy("mean_log_loss", "penalty")


def _fit_segment_coefficient_rows(segmented: DataFrame, segment: str) -> list[tuple]:
    training = TrainingSet.of(segmented.filter(col("value_segment") == segment))
    term_rows = training.fit().term_rows() if training.has_both_classes else []
    return [
        (segment, term, coefficient, training.n_customers)
        for term, coefficient, *_ in term_rows
    ]


def fit_segment_coefficients(snapshot: DataFrame) -> DataFrame:
    """Fit one model per spend segment and return the coefficients. Skip single-class segments."""
    spark = snapshot.sparkSession
    valid_customers, _ = split_missing_order_value(with_value_segment(snapshot))
    tasks = {
        segment: partial(_fit_segment_coefficient_rows, valid_customers, segment)
        for segment in SEGMENTS
    }
    return local_table(
        spark,
        chain(*run_concurrently(spark, tasks).values()),
        _SEGMENT_COEFFICIENTS_SCHEMA,
    )
