"""Local and distributed connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    inline,
    struct,
    when,
)

from lapsewatch.llm.joins import prepare_for_skew_join
from lapsewatch.scratch import materialize


def local_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node in `0..n_nodes - 1` with the minimum node of its component."""
    leaders = np.arange(n_nodes)
    while (is_unmerged := leaders[left] != leaders[right]).any():
        left = leaders[left[is_unmerged]]
        right = leaders[right[is_unmerged]]
        np.minimum.at(leaders, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(leaders[leaders], leaders):
            leaders = leaders[leaders]
    return leaders


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directions = [("node", "leader"), ("leader", "node")]
    arcs = (
        struct(col(a).alias("node"), col(b).alias("neighbour")) for a, b in directions
    )
    return edges.select(inline(array(*arcs)))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a leader has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), expr("any(neighbour < node)").alias("is_led"))
    )
    return degrees.filter("is_led AND degree > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its leader to that leader's minimum leader, if it has one."""
    min_leaders = edges.groupBy("node").agg(F.min("leader")).toDF("leader", "least")
    joined = edges.join(prepare_for_skew_join(min_leaders), "leader", "left")
    return joined.select("node", coalesce("least", "leader").alias("leader"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its leaders to its minimum leader."""
    min_leaders = prepare_for_skew_join(
        edges.groupBy("node").agg(F.min("leader").alias("least"))
    )
    src = when(col("leader") == col("least"), col("node")).otherwise(col("leader"))
    return edges.join(min_leaders, "node").select(
        src.alias("node"), col("least").alias("leader")
    )


def distinct_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate and materialize the edges.

    Repartitions by both endpoints, regardless of how an upstream join partitioned them.
    """
    return materialize(
        edges.select("node", "leader").repartition("node", "leader").distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node to the minimum node of its component, which itself gets no row.

    The input must come from `distinct_edges` and, like the result, have `leader < node`. Large-star
    and small-star steps alternate (Kiveris et al. 2014), which never adds edges and converges in a
    polylogarithmic number of steps. Neighbours are only aggregated and joined, never collected,
    so node degrees may be arbitrarily skewed. Each step is materialized to survive executor loss.
    """
    while not _is_star_forest(edges):
        edges = distinct_edges(_large_star(_small_star(edges)))
    return edges
