"""Behavioural segmentation using k-means on standardised recency, log frequency and log spend.

Multiple k-means++ initialisations are refined with Lloyd's algorithm. Each pass over the data
updates all of them, and the result with the lowest cost on the full dataset is selected.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, bround

from lapsewatch.operators.sampling import SEED

log = logging.getLogger(__name__)

Centres = Sequence[Sequence[float]]

MAX_PASSES = 100
# Spend comes first, so that sorting centroids orders them by spend.
_FEATURE_EXPRS = {
    "_spend": "log1p(monetary_180d)",
    "_frequency": "log1p(frequency_180d)",
    "_recency": "double(recency_days)",
}
_MISASSIGNED_FRACTION = 0.008
# Floating-point sums vary slightly with row order. Rounding keeps results reproducible.
_DECIMALS = 10


def _select_features(customers: DataFrame) -> DataFrame:
    moments = customers.selectExpr(
        *(f"array(avg({expr}), stddev_pop({expr}))" for expr in _FEATURE_EXPRS.values())
    ).first()
    scaled_exprs = []
    for (name, expr), feature_moments in zip(_FEATURE_EXPRS.items(), moments):
        mean, stddev = (round(moment or 0.0, _DECIMALS) for moment in feature_moments)
        scaled_exprs.append(f"({expr} - ({mean}D)) / {stddev or 1.0}D AS {name}")
    return customers.selectExpr("customer_id", *scaled_exprs)


def _centres_literal(centroids: Centres) -> str:
    """Build a flat SQL array literal. Spark compiles it as a reference, so passes share codegen."""
    return f"array({', '.join(f'{coord}D' for centroid in centroids for coord in centroid)})"


def _explode_initializations(
    points: DataFrame, centroid_sets: Sequence[Centres]
) -> DataFrame:
    literals = ", ".join(map(_centres_literal, centroid_sets))
    return points.selectExpr(
        "*", f"posexplode(array({literals})) AS (start, coordinates)"
    )


def _squared_distance(centroid_index: int | str) -> str:
    offset = f"{len(_FEATURE_EXPRS)} * ({centroid_index})"
    diffs = (
        f"({name} - coordinates[{offset} + {i}])"
        for i, name in enumerate(_FEATURE_EXPRS)
    )
    return " + ".join(f"{diff} * {diff}" for diff in diffs)


def _with_nearest_centroid(
    points: DataFrame, indices: range, output_col: str
) -> DataFrame:
    """Add the nearest centroid's zero-based position in `indices` and its squared distance."""
    distance_exprs = {
        f"{output_col}_{index}": _squared_distance(index) for index in indices
    }
    cases = " ".join(f"WHEN {name} THEN {i}" for i, name in enumerate(distance_exprs))
    return points.selectExpr(
        "*",
        *(f"{expr} AS {name}" for name, expr in distance_exprs.items()),
        f"least({', '.join(distance_exprs)}, NULL) AS {output_col}_square",
        f"CASE {output_col}_square {cases} END AS {output_col}",
    )


def _init_centroids(
    points: DataFrame, k: int, n_starts: int, seed: int
) -> list[Centres]:
    """Sample centroids with k-means++, weighting by squared distance to the nearest one so far.

    Each initialisation has `k` centroids unless there are fewer than `k` distinct points.
    """
    centroid_sets: list[list] = [[] for _ in range(n_starts)]
    for i in range(k):
        candidates = _explode_initializations(points, centroid_sets)
        weight = "1D"
        if i:
            candidates = _with_nearest_centroid(candidates, range(i), "seed")
            weight = "seed_square"
        row_hash = f"xxhash64({int(seed)}L, {i}, start, customer_id)"
        exponential_draw = (
            f"-ln((shiftrightunsigned({row_hash}, 12) + 0.5D) / {2**52}D)"
        )
        sampled_point = F.expr(
            f"max(struct({weight} / {exponential_draw}, {', '.join(_FEATURE_EXPRS)}))"
        )
        for start, (priority, *centroid) in (
            candidates.groupBy("start").agg(sampled_point).collect()
        ):
            if priority > 0:
                centroid_sets[start].append(centroid)
        if len(centroid_sets[0]) == i:
            break
    return centroid_sets


@dataclass(frozen=True)
class Clustering:
    """K-means state: the `centres` used for assignment and the resulting cluster `means`.

    `misplaced_share` is the fraction of customers closer to another cluster's mean than their own.
    `cost` is the within-cluster sum of squared distances to the mean.
    """

    centres: Centres
    means: Centres
    n_empty: int = 0
    misplaced_share: float = 0.0
    cost: float = 0.0

    @property
    def converged(self) -> bool:
        return self.misplaced_share <= _MISASSIGNED_FRACTION


def _run_kmeans_iteration(
    points: DataFrame, states: list[Clustering]
) -> list[tuple[Clustering, Clustering]]:
    """Run one Lloyd iteration for all states in a single pass and return (evaluated, next) pairs."""
    k = len(states[0].centres)
    exploded = _explode_initializations(
        points, [[*state.means, *state.centres] for state in states]
    )
    assigned = _with_nearest_centroid(
        _with_nearest_centroid(exploded, range(k), "next"), range(k, 2 * k), "own"
    )
    cluster_stats = assigned.groupBy("start", "next").agg(
        array(*(bround(avg(name), _DECIMALS) for name in _FEATURE_EXPRS)).alias("mean"),
        F.expr("count(*) AS n"),
        F.expr("count_if(next = own) AS stayed"),
        F.expr(f"sum({_squared_distance('own')}) AS cost"),
    )
    stats_rows = sorted(cluster_stats.collect())
    transitions = []
    for start, state in enumerate(states):
        rows = [row for row in stats_rows if row.start == start]
        evaluated = Clustering(
            state.centres,
            state.means,
            n_empty=k - sum(row.stayed > 0 for row in rows),
            misplaced_share=1
            - sum(row.stayed for row in rows) / sum(row.n for row in rows),
            cost=float(f"{sum(row.cost for row in rows):.9g}"),
        )
        means = dict(enumerate(state.means)) | {row.next: row.mean for row in rows}
        transitions.append((evaluated, Clustering(state.means, list(means.values()))))
    return transitions


def _fit_kmeans(
    points: DataFrame, k: int, n_starts: int, seed: int, max_passes: int
) -> Clustering:
    centroid_sets = _init_centroids(points, k, n_starts, seed)
    if not centroid_sets[0]:
        return Clustering([], [])
    active_states = [
        updated
        for _, updated in _run_kmeans_iteration(
            points, [Clustering(init, init) for init in centroid_sets]
        )
    ]
    candidates = []
    for _ in range(max_passes):
        transitions = _run_kmeans_iteration(points, active_states)
        candidates += [evaluated for evaluated, _ in transitions]
        active_states = [
            updated for evaluated, updated in transitions if not evaluated.converged
        ]
        if not active_states:
            break
    return min(
        candidates, key=lambda state: (state.n_empty, not state.converged, state.cost)
    )


def fit_clusters(
    customers: DataFrame,
    k: int = 4,
    n_starts: int = 8,
    seed: int = SEED,
    max_passes: int = MAX_PASSES,
) -> tuple[DataFrame, Clustering]:
    """Return the `cluster_customers` assignments and the `Clustering`, which reports convergence."""
    if min(k, n_starts, max_passes) < 1:
        raise ValueError("k, n_starts and max_passes must each be at least 1")
    points = _select_features(customers)
    best = _fit_kmeans(points, k, n_starts, seed, max_passes)
    if not best.centres:
        return (
            customers.selectExpr("customer_id", "0 AS cluster_id", "0D AS distance"),
            best,
        )
    if not best.converged:
        log.warning(
            "k-means did not converge in %d passes: %.1f%% of customers have a nearer centre",
            max_passes,
            100 * best.misplaced_share,
        )
    means, centroids = zip(*sorted(zip(best.means, best.centres)))
    with_centroids = points.selectExpr(
        "*", f"{_centres_literal(means + centroids)} AS coordinates"
    )
    assigned = _with_nearest_centroid(
        with_centroids, range(len(means), 2 * len(means)), "cluster_id"
    )
    distance = f"sqrt({_squared_distance('cluster_id')}) AS distance"
    return assigned.selectExpr("customer_id", "cluster_id", distance), best


def cluster_customers(customers: DataFrame, k: int = 4, seed: int = SEED) -> DataFrame:
    """Return each customer's `cluster_id` (from 0 by ascending spend) and `distance` to its mean."""
    return fit_clusters(customers, k, seed=seed)[0]
