"""Feature definitions and standardisation for the churn model."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lapsewatch.schemas import LABEL

# Model features, in order, mapped to their SQL expressions over the snapshot columns.
FEATURE_EXPRESSIONS = {
    "recency_days": "double(recency_days)",
    "frequency_180d": "double(frequency_180d)",
    "monetary_180d_log": "log1p(monetary_180d)",
    "aov_180d_log": "log1p(aov_180d)",
}
Z_SCORE_COLUMNS = ("recency_z", "frequency_z", "monetary_z", "aov_z")


def split_missing_order_value(customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split customers into valid model inputs and rows with a missing average order value."""
    has_aov = F.expr(
        "aov_180d IS NOT NULL AND NOT isnan(aov_180d) AND aov_180d < double('inf')"
    )
    return customers.filter(has_aov), customers.filter(~has_aov)


def feature_columns() -> list[Column]:
    return [F.expr(f"{expr} AS {name}") for name, expr in FEATURE_EXPRESSIONS.items()]


def feature_vector(exprs: Collection[str]) -> Column:
    """Build the MLlib `features` column. Size metadata avoids an extra pass to infer the size."""
    vector = array_to_vector(F.expr(f"array({', '.join(exprs)})"))
    return vector.alias("features", metadata={"ml_attr": {"num_attrs": len(exprs)}})


def label_column() -> Column:
    """Build the MLlib `label` column, with metadata marking it as binary."""
    binary_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    return F.expr(f"double({LABEL})").alias("label", metadata=binary_metadata)


@dataclass(frozen=True)
class Scaling:
    """Per-feature mean and population standard deviation. Constant features use a scale of 1."""

    means: tuple[float, ...]
    scales: tuple[float, ...]

    @staticmethod
    def aggregates() -> list[Column]:
        """Return the aggregate expressions over `feature_columns` that `from_row` expects."""
        means = ", ".join(
            f"if(min({c}) = max({c}), min({c}), avg({c}))" for c in FEATURE_EXPRESSIONS
        )
        scales = ", ".join(
            f"if(min({c}) = max({c}), 1D, stddev_pop({c}))" for c in FEATURE_EXPRESSIONS
        )
        return [
            F.expr(f"array({means}) AS means"),
            F.expr(f"array({scales}) AS scales"),
        ]

    @classmethod
    def from_row(cls, row: Row) -> "Scaling":
        means = tuple(mean or 0.0 for mean in row.means)
        return cls(means, tuple(scale or 1.0 for scale in row.scales))

    @classmethod
    def learn(cls, training: DataFrame) -> "Scaling":
        return cls.from_row(
            training.select(*feature_columns()).agg(*cls.aggregates()).first()
        )

    def formulas(self) -> list[str]:
        """Return a SQL expression over the snapshot columns for each standardised feature."""
        feature_params = zip(FEATURE_EXPRESSIONS.values(), self.means, self.scales)
        return [
            f"({expr} - ({mean}D)) / {scale}D" for expr, mean, scale in feature_params
        ]

    def apply(self, customers: DataFrame) -> DataFrame:
        """Add z-score columns to training or unseen data."""
        z_scores = zip(self.formulas(), Z_SCORE_COLUMNS)
        return customers.selectExpr(
            "*", *(f"{expr} AS {name}" for expr, name in z_scores)
        )
