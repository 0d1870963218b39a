"""Tests for suffix-array deduplication against a set-based sliding-window reference."""

import random
import re
from hashlib import sha256
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pandas as pd
import pytest

from lapsewatch.llm import parcels, queries
from lapsewatch.llm.suffix_array import longest_previous_factors
from lapsewatch.llm.suffix_dedup import remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import read_stored_table


def reference_dedup(rows, window=50):
    """Return the removed spans and retained bytes for each `(doc_id, text)`."""
    seen_ngrams, results = set(), {}
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    for _, group in groupby(sorted_rows, lambda row: row[0]):
        group_ngrams = set()
        for doc_id, text in group:
            content = (text or "").encode()
            removal_mask = bytearray(len(content))
            for start in range(len(content) - window + 1):
                group_ngrams.add(ngram := content[start : start + window])
                if ngram in seen_ngrams:
                    removal_mask[start : start + window] = b"x" * window
            kept_bytes = bytes(
                byte
                for byte, is_removed in zip(content, removal_mask, strict=True)
                if not is_removed
            )
            results[doc_id, text] = [
                match.span() for match in re.finditer(b"x+", removal_mask)
            ], kept_bytes
        seen_ngrams |= group_ngrams
    return results


def assert_matches_reference(result_df, rows, window=50):
    expected = reference_dedup(rows, window)
    actual = result_df.collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert (row.spans, row.kept) == expected[row.doc_id, row.text]
        assert (
            row.n_bytes
            == len((row.text or "").encode())
            == row.n_removed + len(row.kept)
        )


@pytest.mark.parametrize("seed", range(5))
def test_longest_previous_factors_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    content = rng.integers(1, 3, 200).astype(np.uint8)
    starts = np.arange(200)
    lengths = 20 - starts % 20
    doc_ids = np.repeat(rng.integers(6, size=10), 20)
    suffixes = [
        bytes(content[start : start + n])
        for start, n in zip(starts, lengths, strict=True)
    ]
    match_lengths = [
        max(
            [
                0,
                *(
                    len(commonprefix([suffix, suffixes[j]]))
                    for j in starts[doc_ids < doc_id]
                ),
            ]
        )
        for suffix, doc_id in zip(suffixes, doc_ids, strict=True)
    ]
    actual = longest_previous_factors(content, starts, lengths, doc_ids, 3)
    assert actual.tolist() == [n if n >= 3 else 0 for n in match_lengths]


@pytest.fixture(scope="module")
def repetitive_rows():
    rng = random.Random(18)
    passage = generate_text(rng, 60, "east")
    intra_doc_repeat = generate_text(rng, 20)
    boundary_text = "0123456789" * 4 + "abcdefghi"
    texts = [
        *(
            generate_text(rng, 9) + passage[rng.randrange(99) :] + generate_text(rng, 9)
            for _ in range(60)
        ),
        *[generate_text(rng, 30)] * 3,
        *(
            f"{intra_doc_repeat}|{intra_doc_repeat}",
            f"<{boundary_text}>",
            f"({boundary_text})",
            f"[{boundary_text}>",
        ),
        *("ab" * 500, "ba" * 40, "a" * 49, "a" * 50, "\x00" * 60, "\x00" * 51),
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    return [(i * 10**15 - 10**16, text) for i, text in enumerate(texts)]


@pytest.mark.parametrize(
    "window, segments_per_shard", [(50, 20_000), (50, 100), (7, 400)]
)
def test_matches_reference_on_duplicates_shared_passages_and_periodic_texts(
    spark, repetitive_rows, window, segments_per_shard
):
    documents = table(spark, repetitive_rows)
    result_df = remove_repeats(documents, window, segments_per_shard=segments_per_shard)
    assert_matches_reference(result_df, repetitive_rows, window)


def test_multi_stage_shuffle_matches_reference(spark, repetitive_rows, monkeypatch):
    monkeypatch.setattr(parcels, "MAX_DIRECT_BUCKETS", 1)
    monkeypatch.setattr("lapsewatch.llm.suffix_dedup._ANCHORS_PER_BUCKET", 50)
    result_df = remove_repeats(table(spark, repetitive_rows), segments_per_shard=50)
    assert_matches_reference(result_df, repetitive_rows)


def test_batch_packs_into_one_block_per_task_regardless_of_bucket_count():
    records = pd.DataFrame({"key": range(100_000)})
    partition_plan = parcels.plan_partitions(
        ["key"], least_buckets=10_000_000, n_tasks=200
    )
    assert len(partition_plan.send(records, records["key"])) == 200


def test_handles_long_text_without_matching_across_document_boundaries(spark):
    long_text = generate_text(random.Random(19), 60_000)
    rows = list(
        enumerate([long_text[:30], long_text[30:60], long_text[-200:], long_text])
    )
    assert_matches_reference(remove_repeats(table(spark, rows).coalesce(1)), rows)


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(spark):
    rng = random.Random(20)
    text_a, text_b, text_c = (generate_text(rng, 20) for _ in range(3))
    rows = [
        (1, text_a),
        (1, text_a),
        (1, text_b + text_a),
        (2, text_b),
        (2, text_c + text_a),
    ]
    rows += [(None, text_c), (None, None)]
    result_df = remove_repeats(
        with_conflicting_columns(
            table(spark, rows), "notes", "variant", "spans", "kept"
        )
    )
    assert_matches_reference(result_df, rows)
    assert set(result_df.select("notes", "variant", "`a.b`").collect()) == {
        ("theirs",) * 3
    }


def test_preserves_short_text_sharing_id_with_long_text(spark):
    rows = [(1, "x" * 60), (2, "x" * 60), (2, "short"), (None, "x" * 60), (None, None)]
    assert_matches_reference(remove_repeats(table(spark, rows)), rows)


def test_preserves_partially_matched_multibyte_characters(spark):
    shared_text = "0123456789" * 6
    documents = make_documents(spark, [f"é{shared_text}é", f"ũ{shared_text}è"])
    assert (
        collect_by_id(remove_repeats(documents, whole_characters=True))[1].kept.decode()
        == "ũè"
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(table(spark, [])).collect() == []


def test_query_returns_digest_of_retained_bytes(spark, sample_shop):
    documents = read_stored_table(sample_shop, "documents")
    expected = reference_dedup(list(zip(documents.doc_id, documents.text, strict=True)))
    assert collect_by_id(queries.repeated_passages(spark, sample_shop)) == {
        doc_id: (
            doc_id,
            n_bytes := len(text.encode()),
            n_bytes - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, kept_bytes) in expected.items()
    }
