"""The baseline churn model: L2-regularised logistic regression on standardised features.

MLlib minimises the summed log loss plus `penalty` times half the sum of squared weights. The
intercept is not penalised. The fitted model is a plain column expression, so scoring needs
neither vectors nor a shuffle.
"""

import logging
import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import exp, expr

from lapsewatch.bounded import local_table
from lapsewatch.errors import DataError
from lapsewatch.models.features import (
    FEATURE_EXPRESSIONS,
    Scaling,
    feature_vector,
    label_column,
    feature_columns,
)
from lapsewatch.schemas import LABEL, to_ddl

log = logging.getLogger(__name__)

MAX_ITERATIONS = 1000
# This leaves the weights within about 1e-7 of the exact minimum.
_TOLERANCE = 1e-10
_MODEL_SCHEMA = {
    "term": "string",
    "coefficient": "double",
    "feature_mean": "double",
    "feature_scale": "double",
    "n_train": "bigint",
    "converged": "boolean",
}


def log_loss(margin: str) -> str:
    """Return numerically stable SQL for the per-row log loss, avoiding overflow and log(0)."""
    return f"greatest({margin}, 0D) - {LABEL} * {margin} + ln(1 + exp(-abs({margin})))"


@dataclass(frozen=True)
class ChurnModel:
    """Standardised coefficients and their feature scaling. Positive weights increase churn risk."""

    scaling: Scaling
    weights: tuple[float, ...]
    intercept: float
    n_train: int
    converged: bool

    def margin(self) -> Column:
        """Return the log odds of churn as an expression over the snapshot columns."""
        terms = (
            f"{weight}D * ({z})"
            for weight, z in zip(self.weights, self.scaling.formulas())
        )
        return expr(f"{self.intercept}D + {' + '.join(terms)}")

    def probability(self) -> Column:
        return 1 / (1 + exp(-self.margin()))

    def score(self, customers: DataFrame) -> DataFrame:
        return customers.withColumn("churn_probability", self.probability())

    def unscaled_coefficients(self) -> list[float]:
        """Return the equivalent coefficients for unscaled features, with the intercept last."""
        weights = [
            weight / scale for weight, scale in zip(self.weights, self.scaling.scales)
        ]
        return [*weights, self.intercept - math.sumprod(weights, self.scaling.means)]

    def term_rows(self) -> list[tuple]:
        """Return (term, coefficient, mean, scale) rows, with the intercept last."""
        feature_rows = zip(
            FEATURE_EXPRESSIONS, self.weights, self.scaling.means, self.scaling.scales
        )
        return [*feature_rows, ("intercept", self.intercept, None, None)]

    def as_table(self, spark: SparkSession) -> DataFrame:
        rows = [(*row, self.n_train, self.converged) for row in self.term_rows()]
        return local_table(spark, rows, _MODEL_SCHEMA)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model and its scaling as a five-row Parquet table. `path` must not exist."""
        self.as_table(spark).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ChurnModel":
        expected_terms = {*FEATURE_EXPRESSIONS, "intercept"}
        rows = (
            spark.read.schema(to_ddl(_MODEL_SCHEMA))
            .parquet(path)
            .take(len(expected_terms) + 1)
        )
        rows_by_term = {row.term: row for row in rows}
        if len(rows) != len(expected_terms) or rows_by_term.keys() != expected_terms:
            raise DataError(f"{path} does not hold a churn model")
        feature_rows = [rows_by_term[term] for term in FEATURE_EXPRESSIONS]
        intercept = rows_by_term["intercept"]
        scaling = Scaling(
            tuple(row.feature_mean for row in feature_rows),
            tuple(row.feature_scale for row in feature_rows),
        )
        weights = tuple(row.coefficient for row in feature_rows)
        return cls(
            scaling,
            weights,
            intercept.coefficient,
            intercept.n_train,
            intercept.converged,
        )


@dataclass(frozen=True)
class TrainingSet:
    """Training rows and the scaling fitted on them alone. Every row must have an order value."""

    customers: DataFrame
    scaling: Scaling
    n_customers: int
    n_churned: int

    @classmethod
    def of(cls, customers: DataFrame) -> "TrainingSet":
        counts = (expr("count(*) AS n"), expr(f"count_if({LABEL} = 1) AS churned"))
        stats = (
            customers.select(LABEL, *feature_columns())
            .agg(*counts, *Scaling.aggregates())
            .first()
        )
        return cls(customers, Scaling.from_row(stats), stats.n, stats.churned)

    @property
    def has_both_classes(self) -> bool:
        return 0 < self.n_churned < self.n_customers

    def require_unique_minimum(self, penalty: float) -> None:
        if penalty <= 0:
            raise ValueError("the penalty must be above 0 for the minimum to be unique")
        if not self.has_both_classes:
            raise DataError(
                "training lacks a class: it needs both churned and retained customers"
            )

    def fit(
        self, penalty: float = 1.0, max_iterations: int = MAX_ITERATIONS
    ) -> ChurnModel:
        self.require_unique_minimum(penalty)
        # MLlib regularises the mean loss, so divide the penalty by the row count. Its built-in
        # standardisation is disabled because it uses the sample standard deviation.
        estimator = LogisticRegression(
            regParam=penalty / self.n_customers,
            standardization=False,
            maxIter=max_iterations,
            tol=_TOLERANCE,
        )
        inputs = self.customers.select(
            feature_vector(self.scaling.formulas()), label_column()
        )
        model = estimator.fit(inputs)
        converged = model.summary.totalIterations < max_iterations
        if not converged:
            log.warning(
                "the churn model did not converge in %d iterations", max_iterations
            )
        weights = tuple(model.coefficients.toArray().tolist())
        return ChurnModel(
            self.scaling, weights, model.intercept, self.n_customers, converged
        )


def fit_churn_model(training: DataFrame) -> ChurnModel:
    """Fit the feature scaling and model weights. Every training row must have an order value."""
    return TrainingSet.of(training).fit()
