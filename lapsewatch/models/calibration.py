"""Calibration of ranking scores into churn probabilities for expected-value calculations."""

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count

from lapsewatch.schemas import LABEL


def with_calibrated_probability(
    scored: DataFrame, score_col: str = "risk_score"
) -> DataFrame:
    """Add `calibrated_probability` using isotonic regression of the churn label on the score.

    Rows are first aggregated by score, so a heavily tied score becomes a single weighted point.
    MLlib then fits each score range in parallel and merges only the resulting steps.
    """
    churn_rates = scored.groupBy(score_col).agg(
        avg(LABEL).alias("rate"), count("*").alias("n")
    )
    estimator = IsotonicRegression(
        featuresCol=score_col,
        labelCol="rate",
        weightCol="n",
        predictionCol="calibrated_probability",
    )
    return estimator.fit(churn_rates).transform(scored)
