"""Tests for language identification accuracy on unseen texts."""

import random
import tracemalloc
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from lapsewatch.errors import DataError
from lapsewatch.llm import language_id, queries
from lapsewatch.llm.arrays import CharacterTable
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import collect_multiset, read_stored_table

LABELLED = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model where `mixed` spans two scripts and about 5% of `north` is mislabelled."""
    rng = random.Random(11)
    labels = {"north": "north", "south": "mixed", "east": "mixed"}
    rows = [
        (generate_text(rng, 60, lang), label)
        for lang, label in labels.items()
        for _ in range(100)
    ]
    rows += [(generate_text(rng, 60, "south"), "north") for _ in range(5)]
    rows += [(None, "north"), ("123", "digits"), ("skavik", None), *rows[:3]]
    labelled_df = with_conflicting_columns(
        table(spark, rows, LABELLED), "rank", "draw", "score"
    )
    return language_id.fit(labelled_df, max_texts_per_language=150)


def test_identifies_unseen_texts_across_scripts(spark, model):
    rng = random.Random(12)
    languages = list(SYLLABLES) * 20
    texts = [generate_text(rng, rng.choice([3, 60, 5000]), lang) for lang in languages]
    predictions = collect_by_id(
        language_id.identify(make_documents(spark, texts), model)
    )
    assert [predictions[i].lang_pred for i in range(60)] == [
        "north",
        "mixed",
        "mixed",
    ] * 20
    latin, cyrillic = (
        {predictions[i].centroid for i in range(start, 60, 3)} for start in (1, 2)
    )
    assert not latin & cyrillic


def test_rejects_unknown_language_and_accepts_most_known_texts(spark, model):
    rng = random.Random(13)
    texts = [
        "the quick brown fox jumps over the lazy dog",
        *(generate_text(rng, 90) for _ in range(30)),
    ]
    predictions = collect_by_id(
        language_id.identify(make_documents(spark, texts), model)
    )
    assert predictions[0].rejected and predictions[0].lang_pred != "und"
    assert sum(row.rejected for row in predictions.values()) <= 3


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "12 + 3", "\u0301", "梦"]
    predictions = collect_by_id(
        language_id.identify(make_documents(spark, texts), model)
    )
    for doc_id, text in enumerate(texts):
        assert (predictions[doc_id].lang_pred == "und") == (
            not any(map(str.isalpha, text or ""))
        )
        assert 0 <= predictions[doc_id].score <= 1


def test_score_is_independent_of_other_rows_in_batch(spark, model):
    df = table(spark, [(None, "skavik"), (1, "mi za"), (None, "skavik")]).coalesce(1)
    predictions_df = language_id.identify(with_conflicting_columns(df, "score"), model)
    first, second = predictions_df.filter("doc_id IS NULL").collect()
    assert first == second and first.lang_pred == "north"


def test_handles_empty_input_and_rejects_too_many_languages(spark, model):
    empty_model = language_id.fit(table(spark, [], LABELLED))
    assert language_id.identify(make_documents(spark, ["ska"]), empty_model).first()[
        2:5
    ] == ("und", 0, True)
    assert language_id.identify(table(spark, []), model).isEmpty()
    with pytest.raises(DataError, match="more than 250 languages"):
        language_id.fit(table(spark, [("a", str(i)) for i in range(251)], LABELLED))


def plain_term_counts(text):
    codes = [0, *map(language_id._letter_code, text or ""), 0]
    counts = Counter()
    for prev_code, current_code, next_code in zip(codes, codes[1:], codes[2:]):
        ngram_hash = 0
        for code in (current_code, prev_code, next_code) if current_code % 2 else ():
            ngram_hash = ((ngram_hash ^ ngram_hash >> 15) + code) * 0x9E3779B1 % 2**32
            counts[ngram_hash >> 16] += 1
    return sorted(counts.items())


@pytest.mark.parametrize(
    "texts", [[None, "12"], [*EDGE_CASE_TEXTS, "x", "x", "Skavik ñe кало", ""]]
)
def test_term_counts_match_python_reference(texts):
    letter_table = CharacterTable(language_id._letter_code)
    features, counts, offsets = language_id._term_counts(pa.array(texts), letter_table)
    pairs = list(zip(features, counts, strict=True))
    actual = [pairs[start:end] for start, end in zip(offsets, offsets[1:])]
    assert actual == list(map(plain_term_counts, texts))


def test_term_counting_has_bounded_peak_memory():
    rng = random.Random(16)
    letter_table = CharacterTable(language_id._letter_code)
    texts = [generate_text(rng, 300) for _ in range(100)]
    language_id._term_counts(pa.array(texts), letter_table)
    tracemalloc.start()
    language_id._term_counts(pa.array(texts), letter_table)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    bytes_per_copy = 3 * 4 * sum(map(len, texts))
    assert peak_bytes < 4 * bytes_per_copy


@pytest.mark.parametrize("n_mislabelled", [0, 4])
def test_fit_and_identify_matches_separate_calls(spark, n_mislabelled):
    rng = random.Random(14)
    samples = [
        (generate_text(rng, 60, lang), lang)
        for lang in ("north", "south")
        for _ in range(60)
    ]
    samples += [
        (generate_text(rng, 60, "south"), "north") for _ in range(n_mislabelled)
    ]
    samples += [(text, "south") for text, _ in samples[120:]] * 3
    edge_cases = [
        (None, "north"),
        ("", "north"),
        ("12", "digits"),
        ("the lazy fox", None),
        (None, None),
    ]
    rows = [(i % 50, *sample, True) for i, sample in enumerate(samples)]
    rows += [
        (None, *sample, flag)
        for sample in edge_cases + samples[:3]
        for flag in (True, False, None)
    ] * 2
    documents = table(spark, rows, f"doc_id bigint, {LABELLED}, is_training boolean")
    separate_model = language_id.fit(documents.filter("is_training"), coverage=0.8)
    predictions_df = language_id.fit_and_identify(
        documents, col("is_training"), coverage=0.8
    )
    assert collect_multiset(predictions_df) == collect_multiset(
        language_id.identify(documents, separate_model).drop("text")
    )
    assert bool(predictions_df.inputFiles()) == (not n_mislabelled)


def test_fit_and_identify_handles_empty_input(spark):
    assert language_id.fit_and_identify(table(spark, [], LABELLED), lit(True)).isEmpty()


def test_query_classifies_each_text_once(spark, tmp_path, monkeypatch):
    rng = random.Random(15)
    rows = [
        (i, generate_text(rng, 60, lang), lang)
        for i, lang in enumerate(list(SYLLABLES) * 20)
    ]
    documents = table(spark, rows, f"doc_id bigint, {LABELLED}")
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    n_classified = spark.sparkContext.accumulator(0)
    with_computed = language_id.with_computed

    def with_computed_spy(df, text, kernel, *args):
        def count_and_classify(texts):
            n_classified.add(len(texts))
            return kernel(texts)

        return with_computed(df, text, count_and_classify, *args)

    monkeypatch.setattr(language_id, "with_computed", with_computed_spy)
    assert len(queries.document_languages(spark, str(tmp_path)).collect()) == len(rows)
    assert n_classified.value == len(rows)


def test_query_is_accurate_with_held_out_labels_masked(spark, sample_shop, tmp_path):
    documents = read_stored_table(sample_shop, "documents")
    is_held_out = documents.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2
    )
    masked_documents = documents.assign(lang=documents.lang.mask(is_held_out, "hidden"))
    masked_documents.to_parquet(tmp_path / "documents.parquet")
    predictions = collect_by_id(queries.document_languages(spark, str(tmp_path)))
    assert [predictions[doc_id].held_out for doc_id in documents.doc_id] == list(
        is_held_out
    )
    is_correct = documents.lang == [
        predictions[doc_id].lang_pred for doc_id in documents.doc_id
    ]
    assert is_correct[is_held_out].mean() >= 0.98
