"""Customer spend forecast, used in place of historical spend in expected-value calculations.

Future spend is zero for many customers and long-tailed for the rest, which suits a Tweedie
distribution. MLlib fits its mean as a log-linear function of the snapshot features.
"""

import math
from dataclasses import dataclass
from datetime import date
from fractions import Fraction

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    least,
    lit,
    stddev_pop,
    struct,
    try_divide,
)

from lapsewatch.functions.money import amount_from_parts
from lapsewatch.models.features import feature_vector
from lapsewatch.operators.distribution import compute_distributions
from lapsewatch.operators.quantiles import quantiles
from lapsewatch.operators.ranking import with_rank_range
from lapsewatch.operators.segments import SPEND
from lapsewatch.operators.snapshot import (
    SnapshotWindows,
    to_purchases,
    build_features_as_of,
    filter_horizon,
)

_FEATURE_EXPRESSIONS = (
    "log1p(monetary_180d)",
    "log1p(frequency_180d)",
    "ln(days_active_180d)",
    "recency_days / 180D",
)
_VARIANCE_POWER = 1.5
# Cap training spend at this quantile so that an outlier, such as a wholesaler, cannot dominate.
_TRAINING_CAP_QUANTILE = Fraction(995, 1000)
_EVALUATION_CAP_QUANTILE = Fraction(99, 100)
_MAX_ITERATIONS = 50
_MAX_EXPONENT = 100


def with_future_spend(
    lines: DataFrame, reference_date: date, windows: SnapshotWindows
) -> DataFrame:
    """Return features and spend over the horizon for customers active at `reference_date`."""
    future_purchases = to_purchases(
        filter_horizon(lines, reference_date, windows)
    ).groupBy("customer_id")
    spend = future_purchases.agg(
        amount_from_parts(F.sum("units"), F.sum("billionths")).alias("future_spend")
    )
    features = build_features_as_of(to_purchases(lines), reference_date, windows)
    return features.join(spend, "customer_id", "left").fillna({"future_spend": 0.0})


@dataclass(frozen=True)
class SpendModel:
    """Log-linear model that predicts spend as `scale * exp(weights @ features)`."""

    scale: float
    weights: tuple[float, ...]
    converged: bool

    def predict(self, customers: DataFrame) -> DataFrame:
        """Add a finite, non-negative `predicted_spend` column."""
        exponent = " + ".join(
            f"{weight}D * {expr}"
            for weight, expr in zip(self.weights, _FEATURE_EXPRESSIONS)
        )
        forecast = F.expr(f"{self.scale}D * exp(least({exponent}, {_MAX_EXPONENT}))")
        return customers.withColumn("predicted_spend", forecast)


def _spend_quantile(customers: DataFrame, probability: Fraction) -> float:
    return next(
        iter(quantiles(customers, ["future_spend"], [probability])["future_spend"]), 0.0
    )


def fit_spend_model(training: DataFrame) -> SpendModel:
    """Fit a Tweedie GLM on `with_future_spend` output, falling back to the mean if buyers are few."""
    spend = least(
        col("future_spend"), lit(_spend_quantile(training, _TRAINING_CAP_QUANTILE))
    )
    summary = training.agg(count("*"), count_if(spend > 0), avg(spend))
    n_customers, n_buyers, mean = summary.first()
    if n_buyers <= len(_FEATURE_EXPRESSIONS):
        return SpendModel(
            mean or 0.0, (0.0,) * len(_FEATURE_EXPRESSIONS), converged=True
        )
    estimator = GeneralizedLinearRegression(
        family="tweedie",
        variancePower=_VARIANCE_POWER,
        linkPower=0.0,
        regParam=1 / n_customers,
        maxIter=_MAX_ITERATIONS,
        tol=1e-5,
    )
    model = estimator.fit(
        training.select(
            feature_vector(_FEATURE_EXPRESSIONS), (spend / mean).alias("label")
        )
    )
    converged = model.summary.numIterations < _MAX_ITERATIONS
    weights = tuple(model.coefficients.toArray().tolist())
    return SpendModel(mean * math.exp(model.intercept), weights, converged)


def evaluate_forecast(predictions: DataFrame) -> dict[str, dict[str, float | None]]:
    """Return Spearman correlation and MSE against future spend for predicted and historical spend.

    MSE is computed with all amounts capped at the 99th percentile of future spend.
    """
    estimate_cols = ("predicted_spend", SPEND)
    cap = _spend_quantile(predictions, _EVALUATION_CAP_QUANTILE)
    ranked = predictions.select("customer_id", "future_spend", *estimate_cols)
    for distribution in compute_distributions(ranked, ranked.columns[1:]).values():
        ranked = with_rank_range(ranked, distribution, "customer_id")

    def rank(name: str) -> Column:
        return F.expr(f"{name}_first + {name}_last")

    def build_metrics(name: str) -> Column:
        pred_rank = rank(name)
        true_rank = rank("future_spend")
        correlation = try_divide(
            covar_pop(pred_rank, true_rank),
            stddev_pop(pred_rank) * stddev_pop(true_rank),
        )
        mse = F.expr(
            f"avg(pow(least({name}, {cap}D) - least(future_spend, {cap}D), 2))"
        )
        return struct(
            correlation.alias("rank_correlation"), mse.alias("mean_squared_error")
        )

    return (
        ranked.agg(*(build_metrics(name).alias(name) for name in estimate_cols))
        .first()
        .asDict(True)
    )
