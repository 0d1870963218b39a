"""Tests for the chosen-path Jaccard join against a brute-force all-pairs reference."""

import random

import numpy as np
import pyarrow as pa
import pytest

from lapsewatch.llm import chosen_path
from lapsewatch.llm.components import (
    connected_components,
    distinct_edges,
    local_connected_components,
)
from lapsewatch.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    jaccard_classes,
)
from lapsewatch.llm.shingles import minhash_sketches
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
    words,
)
from tests.support import collect_multiset


def shingles(text):
    tokens = (text or "").encode().split()
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    }


def are_similar(left, right):
    overlap = len(left & right)
    return overlap > 0 and 5 * overlap >= 4 * (len(left) + len(right) - overlap)


def brute_force_jaccard_join(texts):
    """Return `(doc_id, class_id, n_links)` for each text, keyed by document ID."""
    shingle_sets = list(map(shingles, texts))
    adjacency = [
        [j for j, right in enumerate(shingle_sets) if are_similar(left, right)]
        for left in shingle_sets
    ]
    class_ids, previous_ids = list(range(len(texts))), None
    while class_ids != previous_ids:
        previous_ids = class_ids
        class_ids = [
            min(previous_ids[j] for j in [i, *neighbours])
            for i, neighbours in enumerate(adjacency)
        ]
    return {
        i: (i, class_ids[i], max(len(adjacency[i]) - 1, 0)) for i in range(len(texts))
    }


def replace_random_words(rng, base, n_edits):
    positions = set(rng.sample(range(len(base)), n_edits))
    return " ".join(
        f"edit{rng.random()}" if i in positions else word for i, word in enumerate(base)
    )


@pytest.fixture(scope="module")
def texts():
    """Duplicates, a dense cluster, a chain, a shared passage, threshold pairs and edge cases."""
    rng = random.Random(6)
    base = words(rng, 150)
    chain = words(rng, 300)
    passage = generate_text(rng, 30)
    numbers = list(map(str, range(60)))
    long_base = words(rng, 20_000)
    corpus = [
        *[generate_text(rng, 40)] * 20,
        *(
            replace_random_words(rng, base, rng.choice([1, 1, 2, 3, 5]))
            for _ in range(70)
        ),
        *(" ".join(chain[start : start + 100]) for start in range(0, 200, 8)),
        *(f"{passage} {generate_text(rng, 40)}" for _ in range(40)),
        *(" ".join(numbers[:length]) for length in (43, 44, 54)),
        *(replace_random_words(rng, long_base, 9) for _ in range(2)),
        *("two words", "two\n words", "Two words"),
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize("limits", [{}, {"bucket_limit": 12, "block_sets": 8}], ids=str)
def test_classes_and_link_counts_match_brute_force(spark, texts, limits):
    classes_df = jaccard_classes(make_documents(spark, texts), JoinSettings(**limits))
    assert collect_by_id(classes_df) == brute_force_jaccard_join(texts)


def test_keeps_one_row_per_class_with_null_and_duplicate_ids(spark):
    rng = random.Random(7)
    text_a, text_b, text_c, text_d = (generate_text(rng, 60) for _ in range(4))
    rows = [
        (None, text_a),
        (5, text_a),
        (3, f"{text_a} more"),
        (8, text_b),
        (8, text_b),
        (8, text_c),
    ]
    rows += [(None, text_d), (None, text_d), (9, None), (10, None)]
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(table(spark, rows), "node", "class_id", "row")
    )
    expected = [
        (3, f"{text_a} more"),
        (8, text_b),
        (8, text_c),
        (None, text_d),
        (9, None),
        (10, None),
    ]
    assert collect_multiset(deduped_df) == {
        (*row, *["theirs"] * 4): 1 for row in expected
    }


def test_empty_input_returns_no_rows(spark):
    assert jaccard_classes(table(spark, [])).collect() == []


def test_minhash_agreement_approximates_jaccard_similarity():
    numbers = list(map(str, range(1004)))
    texts = pa.array([" ".join(numbers), " ".join(numbers[:804])])
    agreements = [
        np.mean(np.equal(*minhash_sketches(texts, 5, seed).to_pylist()))
        for seed in range(40)
    ]
    assert np.mean(agreements) == pytest.approx(0.8, abs=0.02)


def test_higher_recall_requires_more_repetitions_and_lower_sketch_threshold():
    assert [
        chosen_path.required_repetitions(0.8, miss_rate)
        for miss_rate in (0.1, 0.01, 5e-5)
    ] == [2, 4, 8]
    assert (
        chosen_path.min_sketch_agreement(0.8, 5e-5)
        < chosen_path.min_sketch_agreement(0.8, 0.01)
        < 103
    )
    assert (
        chosen_path.required_repetitions(1, 0.01),
        chosen_path.min_sketch_agreement(1, 0.01),
    ) == (1, 128)


def test_connected_components_of_shuffled_path_and_star_graph(spark):
    path = np.random.default_rng(8).permutation(40)
    left = np.append(path[:-1], [70] * 30)
    right = np.append(path[1:], range(40, 70))
    expected = [0] * 40 + [40] * 31
    assert local_connected_components(71, left, right).tolist() == expected
    edges = zip(
        np.maximum(left, right).tolist(), np.minimum(left, right).tolist(), strict=True
    )
    components_df = connected_components(
        distinct_edges(table(spark, edges, "node int, leader int"))
    )
    assert sorted(components_df.collect()) == [
        pair for pair in enumerate(expected) if pair[0] != pair[1]
    ]
