"""Candidate generation with the Chosen Path algorithm (Christiani, Pagh and Sivertsen 2018).

Each repetition buckets all sets by one sampled token, so sets that share that token stay together.
Small buckets are searched by brute force on their sketches. Larger buckets are split recursively,
with two branches per level, by tokens sampled for that bucket. Splitting cannot separate near
duplicates, so a dense cluster in a large bucket is linked to a pivot and removed from the
recursion. The target recall determines the number of repetitions, which share the same shuffles.

Each bucket emits a cluster of similar sets as a star around its minimum node, never as all pairs.
The output is therefore linear in the input regardless of the number of duplicates, and both sets
of every candidate pair share a star.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    size,
    when,
    xxhash64,
    zip_with,
)

from lapsewatch.llm.arrays import is_run_start
from lapsewatch.llm.batches import Batches
from lapsewatch.llm.components import distinct_edges, local_connected_components
from lapsewatch.llm.joins import prepare_for_skew_join
from lapsewatch.llm.shingles import SKETCH_SIZE
from lapsewatch.scratch import materialize

_BRANCHES = 2
_MAX_DEPTH = 24
# Above roughly this sketch agreement, branching twice costs more than pairwise comparison.
_CLOSE_AGREEMENT = SKETCH_SIZE * 9 // 16
_DENSE_SHARE = 0.25


def required_repetitions(threshold: float, miss_rate: float) -> int:
    """Return the number of repetitions needed to keep false negatives within `miss_rate`.

    A pair survives a split with probability `threshold` and is found if any of its paths survives.
    """
    subtree_miss_prob = 0.0
    for _ in range(_MAX_DEPTH):
        subtree_miss_prob = (1 - threshold * (1 - subtree_miss_prob)) ** _BRANCHES
    run_miss_prob = 1 - threshold * (1 - subtree_miss_prob)
    return math.ceil(math.log(miss_rate, run_miss_prob)) if run_miss_prob else 1


def min_sketch_agreement(threshold: float, miss_rate: float) -> int:
    """Return how many sketch samples must match, keeping false negatives within `miss_rate`."""
    cdf = 0.0
    for n in range(SKETCH_SIZE):
        cdf += (
            math.comb(SKETCH_SIZE, n)
            * threshold**n
            * (1 - threshold) ** (SKETCH_SIZE - n)
        )
        if cdf > miss_rate:
            return n
    return SKETCH_SIZE


def _brute_force(batch: pa.RecordBatch, min_agreement: int) -> pa.RecordBatch:
    """Compare all pairs within each bucket, skipping those already connected.

    The batch must contain complete buckets, each sorted by node.
    """
    buckets = batch["bucket"].to_numpy()
    sketches = (
        batch["sketch"].flatten().to_numpy().astype(np.uint8).reshape(-1, SKETCH_SIZE)
    )
    indices = leaders = np.arange(len(buckets))
    rank_in_bucket = indices - np.maximum.accumulate(indices * is_run_start(buckets))
    active = indices
    for lag in range(1, rank_in_bucket.max(initial=0) + 1):
        active = active[rank_in_bucket[active] >= lag]
        unlinked = active[leaders[active] != leaders[active - lag]]
        matches = sketches.take(unlinked, axis=0) == sketches.take(
            unlinked - lag, axis=0
        )
        similar = unlinked[
            matches.view(np.uint8).sum(axis=1, dtype=np.uint8) >= min_agreement
        ]
        if len(similar):
            merged = local_connected_components(
                len(indices), leaders[similar], leaders[similar - lag]
            )
            leaders = merged[leaders]
    leaves = np.flatnonzero(leaders != indices)
    nodes = batch["node"]
    return pa.record_batch(
        {"node": nodes.take(leaves), "leader": nodes.take(leaders[leaves])}
    )


def _search_small_buckets(members: DataFrame, min_agreement: int) -> DataFrame:
    def search_partition(batches: Batches) -> Batches:
        pending = []
        for batch in batches:
            rows = pa.concat_batches([*pending, batch])
            last_bucket_start = np.flatnonzero(is_run_start(rows["bucket"].to_numpy()))[
                -1
            ]
            yield _brute_force(rows[:last_bucket_start], min_agreement)
            pending = [rows[last_bucket_start:]]
        yield from (_brute_force(rows, min_agreement) for rows in pending)

    partitioned = members.select("bucket", "node", "sketch").repartition("bucket")
    sorted_members = partitioned.sortWithinPartitions("bucket", "node")
    return sorted_members.mapInArrow(search_partition, "node binary, leader binary")


def _child_bucket(branch: Column, sample_index: Column) -> Column:
    """Hash the branch and the sketch token at `sample_index` into a child bucket id."""
    return xxhash64(branch, col("sketch")[sample_index])


def _drop_singleton_buckets(paths: DataFrame) -> DataFrame:
    """Add each bucket's `size` and `pivot`, and drop buckets that contain only one set."""
    buckets = paths.groupBy("bucket").agg(
        count("*").alias("size"), F.min("node").alias("pivot")
    )
    return paths.join(prepare_for_skew_join(buckets.filter("size > 1")), "bucket")


def _compare_with_pivot(members: DataFrame) -> DataFrame:
    """Replace each sketch with its `agreement` with the pivot and its `children` buckets."""
    pivots = members.filter("node = pivot").select(
        "bucket", col("sketch").alias("pivot_sketch")
    )
    matches = zip_with("sketch", "pivot_sketch", lambda x, y: x == y)
    branches = [xxhash64("bucket", lit(i)) for i in range(_BRANCHES)]
    children = (
        _child_bucket(b, pmod(b, lit(SKETCH_SIZE)).cast("int")) for b in branches
    )
    return members.join(pivots, "bucket").select(
        "bucket",
        "node",
        "pivot",
        size(array_remove(matches, False)).alias("agreement"),
        array(*children).alias("children"),
    )


def _split_buckets(
    compared: DataFrame, min_agreement: int
) -> tuple[DataFrame, DataFrame]:
    """Return the sets linked to the pivots of dense buckets, and the paths for the next level.

    By the triangle inequality, a linked set can be pruned if it is much closer to the pivot than
    every unlinked set: all its candidates in this bucket are then already in its group.
    """
    is_close = col("agreement") >= _CLOSE_AGREEMENT
    max_unlinked = F.max(when(~is_close, col("agreement")))
    dense_buckets = (
        compared.groupBy("bucket")
        .agg(
            avg(is_close.cast("int")).alias("close_share"),
            coalesce(max_unlinked + SKETCH_SIZE - min_agreement, lit(0)).alias(
                "done_above"
            ),
        )
        .filter(col("close_share") >= _DENSE_SHARE)
    )
    joined = compared.join(prepare_for_skew_join(dense_buckets), "bucket", "left")
    remaining = joined.filter("done_above IS NULL OR agreement <= done_above")
    return (
        joined.filter(is_close & col("done_above").isNotNull()),
        remaining.select("node", explode("children").alias("bucket")),
    )


def candidate_edges(
    sets: DataFrame, threshold: float, recall: float, bucket_limit: int
) -> DataFrame:
    """Return edges `node > leader` connecting similar rows of a `(node, sketch)` table.

    The table must be materialized. The false negative budget, `1 - recall`, is split evenly
    between the path search and the sketch comparison.
    """
    miss_rate = (1 - recall) / 2
    min_agreement = min_sketch_agreement(threshold, miss_rate)
    n_runs = required_repetitions(threshold, miss_rate)
    roots = array(
        *(_child_bucket(lit(run), lit(run % SKETCH_SIZE)) for run in range(n_runs))
    )
    paths = sets.select("node", explode(roots).alias("bucket"))
    small_buckets, pivot_links = [], []
    for depth in range(_MAX_DEPTH + 1):
        level = materialize(_drop_singleton_buckets(paths))
        small_buckets.append(level.filter(col("size") <= bucket_limit))
        large_buckets = level.filter(col("size") > bucket_limit)
        if depth == _MAX_DEPTH or not large_buckets.count():
            pivot_links.append(large_buckets)
            break
        compared = materialize(_compare_with_pivot(large_buckets.join(sets, "node")))
        clusters, paths = _split_buckets(compared, min_agreement)
        pivot_links.append(clusters)
    edges = _search_small_buckets(
        reduce(DataFrame.union, small_buckets).join(sets, "node"), min_agreement
    )
    pivot_edges = (
        df.filter("node > pivot").select("node", "pivot") for df in pivot_links
    )
    return distinct_edges(reduce(DataFrame.union, pivot_edges, edges))
