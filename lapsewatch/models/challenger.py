"""Random forest challenger that captures nonlinearities and interactions the baseline cannot."""

from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lapsewatch.models.features import FEATURE_EXPRESSIONS, feature_vector, label_column
from lapsewatch.operators.sampling import SEED


@dataclass(frozen=True)
class ForestModel:
    forest: RandomForestClassificationModel

    def score(self, customers: DataFrame) -> DataFrame:
        """Add `churn_probability`, the churn rate of the customer's leaf averaged over all trees."""
        predictions = self.forest.transform(
            customers.select("*", feature_vector(FEATURE_EXPRESSIONS.values()))
        )
        probability = vector_to_array(col("probability"))[1].alias("churn_probability")
        return predictions.select(*customers.columns, probability)


def fit_forest(
    training: DataFrame,
    n_trees: int = 30,
    max_depth: int = 6,
    min_leaf_size: int = 25,
    seed: int = SEED,
) -> ForestModel:
    """Train all trees together, one pass per level. Large leaves keep probabilities calibrated."""
    estimator = RandomForestClassifier(
        numTrees=n_trees,
        maxDepth=max_depth,
        minInstancesPerNode=min_leaf_size,
        seed=seed,
        predictionCol="",
        rawPredictionCol="",
    )
    model = estimator.fit(
        training.select(feature_vector(FEATURE_EXPRESSIONS.values()), label_column())
    )
    # Copy the model to drop its training summary. The summary references the Spark session, which
    # cannot be serialised for scoring tasks once any of its jobs has used an `Observation`.
    return ForestModel(model.copy())
