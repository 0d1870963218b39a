"""Detect feature drift between current customers and a model's or rule's validation baseline."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, inline, lit, struct, when

from lapsewatch.functions.bins import bin_index
from lapsewatch.operators.quantiles import quantiles

# Conventional population stability index (PSI) thresholds for moderate and major drift.
MODERATE_SHIFT, MAJOR_SHIFT = 0.1, 0.25
_SIDES = ("baseline", "current")


def compute_feature_drift(
    baseline: DataFrame, current: DataFrame, features: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Compute each feature's population stability index `psi` between two snapshots, and classify
    its `shift` as 'none', 'moderate' or 'major'.

    Bin edges are the baseline's exact quantiles, unbounded at both ends, with an extra bin for
    missing values. Additive smoothing (0.5 per snapshot in every non-empty bin) keeps PSI finite.
    If either snapshot is empty, `psi` and `shift` are null.
    """
    inner_edges = quantiles(
        baseline, features, [Fraction(i, n_bins) for i in range(1, n_bins)]
    )
    structs = []
    for name, edges in inner_edges.items():
        value = expr(f"double(`{name}`)")
        bin_expr = bin_index(value, [-math.inf, *edges, math.inf]).alias("bin")
        structs.append(
            struct(lit(name).alias("feature"), bin_expr, value.alias("value"))
        )
    combined = baseline.selectExpr("'baseline' AS side", *features).union(
        current.selectExpr("'current' AS side", *features)
    )
    bins = combined.select("side", inline(array(*structs))).groupBy("feature", "bin")
    counts = bins.agg(
        *(expr(f"count_if(side = '{side}') AS n_{side}") for side in _SIDES),
        *(
            expr(f"sum(value) FILTER (WHERE side = '{side}') AS total_{side}")
            for side in _SIDES
        ),
    )
    share_exprs = (
        f"(n_{side} + 0.5D) / sum(n_{side} + 0.5D) OVER (PARTITION BY feature) AS share_{side}"
        for side in _SIDES
    )
    mean_exprs = (
        f"try_divide(sum(total_{side}), sum(if(bin IS NULL, 0, n_{side}))) AS mean_{side}"
        for side in _SIDES
    )
    per_feature = counts.selectExpr("*", *share_exprs).groupBy("feature")
    metrics = per_feature.agg(
        *(expr(f"sum(n_{side}) AS n_{side}") for side in _SIDES),
        *map(expr, mean_exprs),
        expr(
            "sum((share_current - share_baseline) * ln(share_current / share_baseline)) AS psi"
        ),
    )
    psi = expr("if(n_baseline > 0 AND n_current > 0, psi, NULL)")
    shift = when(psi >= MAJOR_SHIFT, "major").when(psi >= MODERATE_SHIFT, "moderate")
    return metrics.withColumns(
        {"psi": psi, "shift": shift.when(psi.isNotNull(), "none")}
    )
