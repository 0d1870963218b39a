"""Jobs that train, evaluate and apply churn models.

Every job excludes customers with no average order value. Their count is reported as
`n_set_aside`, and their rows are returned in the `set_aside` side table.
"""

from collections.abc import Sequence
from dataclasses import asdict, replace
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lapsewatch.concurrency import run_concurrently
from lapsewatch.models import bootstrap, validation
from lapsewatch.models.challenger import fit_forest
from lapsewatch.models.features import (
    Z_SCORE_COLUMNS,
    FEATURE_EXPRESSIONS,
    Scaling,
    split_missing_order_value,
)
from lapsewatch.models.logistic import ChurnModel, fit_churn_model
from lapsewatch.operators.evaluation import LIFT_CAPACITIES, compare_scorers
from lapsewatch.operators.sampling import SEED, VALIDATION_SHARE, with_stratified_split
from lapsewatch.operators.snapshot import build_snapshot
from lapsewatch.plans.result import JobResult, finished, collect_records
from lapsewatch.schemas import LABEL
from lapsewatch.scratch import materialize
from lapsewatch.sources.tables import read_snapshot

_PREDICTION_COLUMNS = ("customer_id", "split_name", LABEL, "churn_probability")


class HoldOut(NamedTuple):
    """Stratified split settings: the fraction of each class to hold out and the random seed."""

    share: float = VALIDATION_SHARE
    seed: int = SEED


class _Population:
    """A snapshot split into usable customers and the excluded ones reported in the job result."""

    def __init__(self, snapshot: DataFrame):
        self.usable, self._set_aside = split_missing_order_value(snapshot)

    def split(self, holdout: HoldOut) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return all usable customers with `split_name`, then the training and validation sets."""
        split_df = with_stratified_split(self.usable, *holdout)
        return (
            split_df,
            split_df.filter("split_name = 'train'"),
            split_df.filter("split_name = 'validation'"),
        )

    def finish(self, job_name: str, output_df: DataFrame, **report: Any) -> JobResult:
        report["n_set_aside"] = self._set_aside.count()
        return finished(job_name, output_df, report, set_aside=self._set_aside)


def standardize(spark: SparkSession, snapshot_path: str) -> JobResult:
    """Standardize the model features. Use the reported `scaling` to rebuild the `Scaling`."""
    population = _Population(read_snapshot(spark, snapshot_path))
    scaling = Scaling.learn(population.usable)
    log_exprs = (
        f"{expr} AS {name}"
        for name, expr in FEATURE_EXPRESSIONS.items()
        if name.endswith("_log")
    )
    scaled_df = scaling.apply(population.usable)
    output_df = scaled_df.selectExpr("customer_id", *log_exprs, *Z_SCORE_COLUMNS, LABEL)
    return population.finish("standardize", output_df, scaling=asdict(scaling))


def fit_model(
    spark: SparkSession, snapshot_path: str, model_path: str | None = None
) -> JobResult:
    """Fit the baseline model on a full snapshot, and save it if `model_path` is given."""
    population = _Population(read_snapshot(spark, snapshot_path))
    model = fit_churn_model(population.usable)
    if model_path:
        model.save(spark, model_path)
    model_df = model.as_table(spark).drop("converged")
    return population.finish(
        "fit", model_df, n_train=model.n_train, converged=model.converged
    )


def apply_model(snapshot: DataFrame, model_path: str) -> JobResult:
    """Add `churn_probability` using a saved model and its stored scaling parameters."""
    population = _Population(snapshot)
    model = ChurnModel.load(snapshot.sparkSession, model_path)
    return population.finish(
        "apply model", model.score(population.usable), n_train=model.n_train
    )


def score_out_of_time(
    lines_df: DataFrame, snapshot_path: str, model_path: str
) -> JobResult:
    """Train and save a model on the stored snapshot, then score a later one built from `lines_df`.

    The `seen_in_training` flag allows new and known customers to be evaluated separately.
    """
    spark = lines_df.sparkSession
    tasks = {
        "model": lambda: fit_model(spark, snapshot_path, model_path),
        "later": lambda: materialize(build_snapshot(lines_df)),
    }
    result = apply_model(run_concurrently(spark, tasks)["later"], model_path)
    train_df = _Population(read_snapshot(spark, snapshot_path)).usable
    seen_df = train_df.selectExpr("customer_id", "true AS seen_in_training")
    flagged_df = result.table.join(seen_df, "customer_id", "left").fillna(
        {"seen_in_training": False}
    )
    return replace(result, table=flagged_df)


def predict_with_hold_out(
    spark: SparkSession, snapshot_path: str, holdout: HoldOut = HoldOut()
) -> JobResult:
    """Fit on the training set and predict churn probability for every usable customer."""
    population = _Population(read_snapshot(spark, snapshot_path))
    customers_df, train_df, _ = population.split(holdout)
    model = fit_churn_model(train_df)
    predictions_df = model.score(customers_df).select(*_PREDICTION_COLUMNS)
    return population.finish("predict", predictions_df, model=asdict(model))


def _score_hold_out(
    population: _Population, holdout: HoldOut
) -> tuple[ChurnModel, DataFrame]:
    _, train_df, validation_df = population.split(holdout)
    results = run_concurrently(
        validation_df.sparkSession,
        {
            "model": lambda: fit_churn_model(train_df),
            "ranked": lambda: materialize(
                validation.with_holdout_rule_score(validation_df)
            ),
        },
    )
    return results["model"], results["ranked"].withColumn(
        "model", results["model"].probability()
    )


def compare_with_rule(
    spark: SparkSession,
    snapshot_path: str,
    holdout: HoldOut = HoldOut(),
    ks: Sequence[int] = LIFT_CAPACITIES,
) -> JobResult:
    """Compare AUC, precision and lift of the baseline model and the rule on the validation set."""
    population = _Population(read_snapshot(spark, snapshot_path))
    model, scores_df = _score_hold_out(population, holdout)
    metrics_df = compare_scorers(
        scores_df, {name: col(name) for name in ("model", "rule")}, ks
    )
    output_df = metrics_df.selectExpr(
        "scorer",
        "k",
        "n_customers AS n_validation",
        "base_rate",
        "precision_at_k",
        "lift",
        "auc",
    )
    return population.finish("baseline", output_df, model=asdict(model))


def estimate_gain(
    spark: SparkSession,
    snapshot_path: str,
    holdout: HoldOut = HoldOut(),
    ks: Sequence[int] = LIFT_CAPACITIES,
) -> JobResult:
    """Bootstrap a confidence interval for the model's lift gain over the rule."""
    population = _Population(read_snapshot(spark, snapshot_path))
    model, scores_df = _score_hold_out(population, holdout)
    intervals_df = bootstrap.gain_interval(scores_df, ks, seed=holdout.seed)
    return population.finish("gain", intervals_df, model=asdict(model))


def cross_validate(
    spark: SparkSession,
    snapshot_path: str,
    penalties: Sequence[int] = validation.PENALTIES,
    n_folds: int = 5,
    seed: int = SEED,
) -> JobResult:
    """Compute metrics per penalty and fold, reporting the penalty with the lowest mean log loss."""
    population = _Population(read_snapshot(spark, snapshot_path))
    metrics_df = materialize(
        validation.cross_validate(population.usable, penalties, n_folds, seed)
    )
    ranking = collect_records(validation.rank_penalties_by_loss(metrics_df))
    return population.finish(
        "cross-validate",
        metrics_df,
        best_penalty=ranking[0]["penalty"],
        penalties=ranking,
    )


def train_challenger(
    spark: SparkSession, snapshot_path: str, holdout: HoldOut = HoldOut()
) -> JobResult:
    """Predict churn with a random forest and report validation metrics for it and the baseline."""
    population = _Population(read_snapshot(spark, snapshot_path))
    customers_df, train_df, _ = population.split(holdout)
    tasks = {
        "baseline": lambda: fit_churn_model(train_df),
        "forest": lambda: fit_forest(train_df),
    }
    models = run_concurrently(spark, tasks)
    baseline = models["baseline"].probability().alias("baseline")
    scored_df = materialize(
        models["forest"].score(customers_df).select(*_PREDICTION_COLUMNS, baseline)
    )
    scorers = {"challenger": col("churn_probability"), "baseline": col("baseline")}
    metrics_df = compare_scorers(scored_df.filter("split_name = 'validation'"), scorers)
    return population.finish(
        "challenger", scored_df.drop("baseline"), validation=collect_records(metrics_df)
    )
