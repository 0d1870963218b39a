"""Tests for the permutation index against brute-force nearest neighbour search."""

import math

import numpy as np
import pytest

from lapsewatch.llm import neighbours, queries
from lapsewatch.llm.permutations import InvertedFile
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import plan_of, read_stored_table

EMBEDDINGS = "vec_id bigint, embedding array<double>"


def index_and_search(embeddings, query_df, k, **index_options):
    index = neighbours.build_index(embeddings, **index_options)
    search_params = neighbours.tune(index, query_df, k, sample_size=60)
    return (
        neighbours.search(index, query_df, k, search_params, block_size=50),
        search_params,
        index,
    )


def compute_recall(results, vectors, query_ids, k):
    ground_truth = set()
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1)
        ranked_ids = np.argsort(-scores, kind="stable")
        ground_truth |= {
            (query_id, vec_id) for vec_id in ranked_ids[ranked_ids != query_id][:k]
        }
    assert len(results) == len(ground_truth)
    for row in results:
        assert row.score == pytest.approx(
            vectors[row.query_id] @ vectors[row.vec_id], rel=1e-12
        )
    assert sorted(results) == sorted(
        results, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    return len(ground_truth & {(row.query_id, row.vec_id) for row in results}) / len(
        ground_truth
    )


def test_inverted_file_computes_footrule_distances():
    rng = np.random.default_rng(16)
    query, *rows = (rng.permutation(12)[:5].tolist() for _ in range(40))

    def get_rank(prefix, pivot):
        return prefix.index(pivot) if pivot in prefix else 5

    expected = [
        sum(abs(get_rank(query, p) - get_rank(row, p)) for p in range(12))
        for row in rows
    ]
    assert InvertedFile(np.array(rows)).footrules(np.array(query)).tolist() == expected


def test_recall_on_clusters_with_unequal_norms_and_heavily_duplicated_vector(spark):
    rng = np.random.default_rng(17)
    centroids = rng.normal(size=(15, 16))
    vectors = centroids[rng.integers(15, size=3000)] + 0.4 * rng.normal(size=(3000, 16))
    vectors[::3] = vectors[0]
    embeddings = table(spark, enumerate(vectors.tolist()), EMBEDDINGS)
    query_df = embeddings.filter("vec_id % 20 = 0")
    index_options = {"n_pivots": 128, "prefix_length": 24, "shard_size": 300}
    result_df, search_params, index = index_and_search(
        embeddings, query_df, 10, **index_options
    )
    assert compute_recall(result_df.collect(), vectors, range(0, 3000, 20), 10) >= 0.9
    assert (
        search_params.n_probes < index.pivots.n_cells and index.cell_sizes.sum() == 3000
    )
    assert "Cartesian" not in plan_of(result_df) and "NestedLoop" not in plan_of(
        result_df
    )


def test_handles_invalid_vectors_ties_duplicates_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [
        (3, [1.0, 0.0]),
        (1, [2.0, 0.0]),
        (1, [2.0, 0.0]),
        (2, [2.0, 0.0]),
        (0, [-1.0, 5.0]),
    ]
    rows += [(None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    embeddings = with_conflicting_columns(
        table(spark, rows, EMBEDDINGS), "id", "vector", "score", "cell"
    )
    result_df, _, _ = index_and_search(embeddings, embeddings.filter("vec_id >= 3"), 20)
    assert sorted(result_df.collect()) == [
        (3, 1, 1, 2.0),
        (3, 2, 2, 2.0),
        (3, 3, 0, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_neighbours_without_candidates(spark, rows):
    embeddings = table(spark, rows, EMBEDDINGS)
    assert index_and_search(embeddings, embeddings, 5)[0].isEmpty()


def test_query_meets_recall_target(spark, sample_shop):
    vectors = np.stack(
        read_stored_table(sample_shop, "embeddings").sort_values("vec_id").embedding
    )
    results = queries.nearest_embeddings(spark, sample_shop).collect()
    assert (
        compute_recall(results, vectors.astype(float), range(0, len(vectors), 20), 20)
        >= 0.9
    )
