"""Approximate nearest neighbour search by inner product, using a permutation index.

Each vector is indexed by its ranked nearest pivots and assigned to one pivot's cell. Cells are
split into shards of bounded size, and queries are shuffled in blocks to the shards of their
nearest cells. Each shard's inverted index ranks its vectors by Spearman footrule distance, and
candidates within a radius are reranked by exact inner product.

The number of cells to probe and the radius depend on the data. Both are tuned against a
brute-force search over a sample of the queries, so that the measured recall meets a target.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    col,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
)

from lapsewatch.llm.arrays import list_array, lengths_to_offsets
from lapsewatch.llm.batches import Batches, column
from lapsewatch.llm.permutations import InvertedFile, Pivots, as_matrix, l2_normalize
from lapsewatch.llm.samples import sample_at_most
from lapsewatch.scratch import materialize

_ASSIGNED_SCHEMA = (
    "id bigint, vector array<double>, permutation array<smallint>, cells array<int>"
)
_MATCHES_SCHEMA = (
    "query_id bigint, vec_id bigint, score double, footrule bigint, cell int"
)
_ROW_BATCH_SIZE = 256
# Oversample, because duplicate vectors yield only one pivot.
_DRAWS_PER_PIVOT = 2


@dataclass(frozen=True)
class PermutationIndex:
    """A materialized table of `id`, `vector`, `permutation` and `cell`, with its build metadata."""

    entries: DataFrame
    pivots: Pivots
    cell_sizes: np.ndarray
    shard_size: int


@dataclass(frozen=True)
class SearchParams:
    """The number of cells probed per query, the footrule radius, and their recall on a sample."""

    n_probes: int
    radius: float
    recall: float


def _filter_valid_vectors(df: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """Keep rows with a non-null id and a non-zero vector whose components are all finite."""
    typed_df = df.select(
        column(vec_id).cast("bigint"), column(vector).cast("array<double>")
    )
    # NaN sorts above all values. With no match, array_contains is null if any element is null.
    max_abs = greatest(array_max("vector"), -array_min("vector"))
    is_valid = (
        (max_abs > 0) & (max_abs < math.inf) & ~array_contains("vector", math.inf)
    )
    return typed_df.toDF("id", "vector").filter(col("id").isNotNull() & is_valid)


def _assign_cells(
    vectors: DataFrame, pivots: Pivots, count_cells: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Add each vector's `permutation` and nearest `cells`; `count_cells` sets how many to keep."""

    def assign_batches(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), _ROW_BATCH_SIZE):
                rows = batch.slice(start, _ROW_BATCH_SIZE)
                permutations, cells = pivots.orderings(as_matrix(rows["vector"]))
                counts = np.minimum(count_cells(cells), pivots.n_cells)
                nearest = cells[np.arange(pivots.n_cells) < counts[:, None]].astype(
                    np.int32
                )
                offsets = np.arange(len(rows) + 1) * permutations.shape[1]
                rows = rows.append_column(
                    "permutation", list_array(permutations.ravel(), offsets)
                )
                yield rows.append_column(
                    "cells", list_array(nearest, lengths_to_offsets(counts))
                )

    same_dim_df = vectors.filter(size("vector") == pivots.points.shape[1])
    return (
        same_dim_df.groupBy("id")
        .agg(F.min("vector").alias("vector"))
        .mapInArrow(assign_batches, _ASSIGNED_SCHEMA)
    )


def _rows_per_cell(df: DataFrame, n_cells: int) -> np.ndarray:
    cell_counts = df.groupBy("cell").count().toArrow()
    cells, counts = (values.to_numpy() for values in cell_counts.columns)
    return np.bincount(cells, counts, n_cells)


def build_index(
    embeddings: DataFrame,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    n_pivots: int = 1024,
    prefix_length: int = 64,
    shard_size: int = 16_384,
) -> PermutationIndex:
    """Index all valid vectors, sampling at most `n_pivots` distinct vectors as pivots.

    A row is dropped if its id is null, or if its vector is null, is zero, has a null or non-finite
    component, or differs from the most common dimension. Rows are deduplicated by id, keeping the
    lexicographically smallest vector.
    """
    if not 1 <= n_pivots <= np.iinfo(np.int16).max:
        raise ValueError("n_pivots must lie between 1 and 32767")
    vectors = _filter_valid_vectors(embeddings, vec_id, vector)
    dim_counts = vectors.groupBy(size("vector").alias("length")).count()
    dim, n_rows = dim_counts.orderBy(desc("count"), "length").first() or (1, 0)
    same_dim_df = vectors.filter(size("vector") == dim)
    sample = sample_at_most(
        same_dim_df, "id", _DRAWS_PER_PIVOT * n_pivots, n_rows
    ).toArrow()["vector"]
    candidates = l2_normalize(as_matrix(sample)) if len(sample) else np.ones((1, dim))
    points = candidates[
        np.sort(np.unique(candidates, axis=0, return_index=True)[1])[:n_pivots]
    ]
    # Target half a shard per cell to leave headroom for skew.
    n_cells = min(len(points), max(1, 2 * n_rows // shard_size))
    pivots = Pivots(points, min(prefix_length, len(points)), n_cells)
    assigned = _assign_cells(vectors, pivots, lambda cells: np.ones(len(cells), int))
    entries = materialize(assigned.withColumn("cell", col("cells")[0]).drop("cells"))
    return PermutationIndex(
        entries, pivots, _rows_per_cell(entries, n_cells), shard_size
    )


def _search_shard(
    queries: pa.Table, shard: pa.Table, k: int, radius: float
) -> pa.Table:
    """Return each query's top `k` matches within the radius, widening it if needed to find `k`."""
    matches = [(np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64))]
    if len(queries) and len(shard):
        ids = shard["id"].to_numpy()
        vectors = as_matrix(shard["vector"])
        inverted_index = InvertedFile(as_matrix(shard["permutation"]))
        kth = min(k, len(ids) - 1)
        query_matrices = (
            as_matrix(queries[name]) for name in ("vector", "permutation")
        )
        for query_id, vector, permutation in zip(
            queries["id"].to_numpy(), *query_matrices, strict=True
        ):
            footrules = inverted_index.footrules(permutation)
            effective_radius = max(radius, np.partition(footrules, kth)[kth])
            rows = np.flatnonzero((footrules <= effective_radius) & (ids != query_id))
            scores = (vectors[rows] * vector).sum(axis=1)
            top_k = np.lexsort([ids[rows], -scores])[:k]
            matches.append((rows[top_k], scores[top_k], footrules[rows[top_k]]))
    counts = [len(rows) for rows, _, _ in matches[1:]]
    rows, scores, footrules = map(np.concatenate, zip(*matches, strict=True))
    return pa.table(
        {
            "query_id": np.repeat(queries["id"].to_numpy()[: len(counts)], counts),
            "vec_id": shard["id"].take(rows),
            "score": scores,
            "footrule": footrules,
            "cell": shard["cell"].take(rows),
        }
    )


def _best(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return matches.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )


def tune(
    index: PermutationIndex,
    queries: DataFrame,
    k: int,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    recall: float = 0.97,
    sample_size: int = 200,
) -> SearchParams:
    """Choose search parameters that reach the target `recall` on `sample_size` sampled queries.

    The ground truth comes from one full scan of the index. At most half of the allowed misses are
    allocated to unprobed cells, and the rest to the radius.
    """
    n_cells = index.pivots.n_cells
    valid_queries = _filter_valid_vectors(queries, vec_id, vector)
    sample_df = sample_at_most(valid_queries, "id", sample_size, valid_queries.count())
    sample = _assign_cells(
        sample_df, index.pivots, lambda cells: np.full(len(cells), n_cells)
    ).toArrow()

    def search_brute_force(batches: Batches) -> Batches:
        for batch in batches:
            yield from _search_shard(sample, pa.table(batch), k, math.inf).to_batches()

    ground_truth = _best(
        index.entries.mapInArrow(search_brute_force, _MATCHES_SCHEMA), k
    ).collect()
    if not ground_truth:
        return SearchParams(n_cells, math.inf, 1.0)
    cells_by_query = dict(
        zip(sample["id"].to_pylist(), sample["cells"].to_pylist(), strict=True)
    )
    cell_ranks = np.array(
        [cells_by_query[row.query_id].index(row.cell) + 1 for row in ground_truth]
    )
    n_probes = int(np.quantile(cell_ranks, (1 + recall) / 2, method="higher"))
    footrules = np.sort(
        np.array([row.footrule for row in ground_truth])[cell_ranks <= n_probes]
    )
    radius = footrules[min(math.ceil(recall * len(ground_truth)), len(footrules)) - 1]
    return SearchParams(
        n_probes, float(radius), float((footrules <= radius).sum() / len(ground_truth))
    )


def _salt_columns(
    rows_per_cell: np.ndarray, rows_per_salt: int
) -> tuple[Column, Column]:
    """Return a row's salt within its cell, and an explode over all of that cell's salt values."""
    counts = np.maximum(1, np.ceil(rows_per_cell / rows_per_salt)).astype(int)
    n_salts = lit(counts.tolist())[col("cell")]
    return pmod(F.hash("id"), n_salts), explode(sequence(lit(0), n_salts - 1))


def search(
    index: PermutationIndex,
    queries: DataFrame,
    k: int,
    params: SearchParams,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    block_size: int = 2048,
) -> DataFrame:
    """Return each query's top `k` matches: `query_id`, 1-based `rank`, `vec_id` and exact `score`.

    Self-matches by id are excluded, and ties are broken by the smaller `vec_id`. With fewer than
    `k` candidates, all are returned. Invalid queries are dropped by the rules of `build_index`.
    """
    cell_sizes = index.cell_sizes

    def count_cells(cells: np.ndarray) -> np.ndarray:
        min_probes = (np.cumsum(cell_sizes[cells], axis=1) <= k).sum(axis=1) + 1
        return np.maximum(min_probes, params.n_probes)

    assigned = materialize(
        _assign_cells(
            _filter_valid_vectors(queries, vec_id, vector), index.pivots, count_cells
        )
    )
    probes = assigned.withColumn("cell", explode("cells")).drop("cells")
    shard_id, all_shard_ids = _salt_columns(cell_sizes, index.shard_size)
    block_id, all_block_ids = _salt_columns(
        _rows_per_cell(probes, len(cell_sizes)), block_size
    )
    group_keys = ["cell", "shard", "block"]
    blocks = probes.withColumns({"shard": all_shard_ids, "block": block_id}).groupBy(
        *group_keys
    )
    shards = index.entries.withColumns(
        {"shard": shard_id, "block": all_block_ids}
    ).groupBy(*group_keys)

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k, params.radius)

    matches = blocks.cogroup(shards).applyInArrow(search_shard, _MATCHES_SCHEMA)
    return _best(matches, k).select("query_id", "rank", "vec_id", "score")
