"""Tests for quality counts and the false rejection bound of the calibrated cutoffs."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from lapsewatch.llm import quality, queries
from lapsewatch.llm.discrete import binomial_cdf
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import plan_of, read_stored_table

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LABELLED = "lang string, good boolean, x double, y double, text_digest bigint, base_failed boolean"


def plain_counts(text):
    words = re.findall(quality.WORD, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(quality.WORD, line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def make_signal_columns():
    return {"x": col("x"), "y": col("y")}


def test_counts_match_reference_on_edge_case_repetitive_and_long_texts(spark):
    rng = random.Random(3)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "\n", "#", "\r\n"], k=n)) for n in range(90)
    ]
    threshold_text = "a b c d e " * 2 + " ".join(map(str, range(40)))
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        threshold_text,
        generate_text(rng, 20_000) * 2,
    ]
    actual = collect_by_id(
        quality.measure(make_documents(spark, texts)).select("doc_id", *COUNT_COLUMNS)
    )
    assert [actual[i][1:] for i in range(len(texts))] == list(map(plain_counts, texts))
    assert plain_counts(threshold_text)[-2:] == (10, False)


def test_binomial_cdf_matches_exact_values(spark):
    sizes_df = table(spark, [(1,), (60,), (1000,)], "n bigint")
    for n, k, cdf in binomial_cdf(sizes_df, "n", col("n"), 0.25).collect():
        expected = sum(math.comb(n, j) * 3 ** (n - j) for j in range(k + 1)) / 4**n
        assert cdf == pytest.approx(expected, rel=1e-9, abs=1e-25)


def test_false_rejection_rate_is_at_most_alpha_in_every_stratum(spark):
    """Good signals are uniform on [0, 0.5], so a cutoff's true false rejection rate is known."""
    rng = random.Random(4)
    rows = [
        (
            f"s{stratum}",
            is_good,
            rng.uniform(0, upper_bound),
            rng.uniform(0, upper_bound),
            0,
            False,
        )
        for stratum in range(12)
        for is_good, upper_bound, count in ((True, 0.5, 400), (False, 0.6, 900))
        for _ in range(count)
    ]
    cutoffs = quality.calibrate(
        table(spark, rows, LABELLED),
        col("good"),
        alpha=0.1,
        signals=make_signal_columns(),
    ).collect()
    assert len(cutoffs) == 24
    assert all(row.p_value <= 0.05 / 12 for row in cutoffs)
    for stratum in {row.stratum for row in cutoffs}:
        acceptance_rate = math.prod(
            min(row.cutoff / 0.5, 1) for row in cutoffs if row.stratum == stratum
        )
        assert 0.9 <= acceptance_rate < 1


def test_stratum_requires_enough_distinct_good_texts_to_reject_rows(spark):
    """With three strata, n = 80 is the smallest sample size where 0.95 ** n < 0.05 / 3."""
    digests_by_lang = {None: range(80), "few": range(79), "copies": [7] * 500}
    good_rows = [
        (lang, True, 0.1, 0.1, digest, False)
        for lang, digests in digests_by_lang.items()
        for digest in digests
    ]
    bad_rows = [
        (lang, label, 0.9, 0.9, -1, False)
        for lang in digests_by_lang
        for label in (False, None)
    ]
    labelled_df = table(spark, good_rows + bad_rows, LABELLED)
    cutoffs_df = quality.calibrate(
        labelled_df, col("good"), signals=make_signal_columns()
    )
    assert cutoffs_df.collect() == [(None, "x", 0.5, 0, 1, 80, pytest.approx(0.95**80))]
    result_df = quality.apply_cutoffs(
        labelled_df, cutoffs_df, signals=make_signal_columns()
    )
    assert (
        result_df.where("NOT kept").select("lang", "failed_rules").collect()
        == [(None, ["x"])] * 2
    )


@pytest.mark.parametrize("n_rows", [0, 2])
def test_handles_missing_labels_duplicate_rows_and_conflicting_columns(spark, n_rows):
    df = table(spark, [(None, generate_text(random.Random(5), 30))] * n_rows)
    metrics_df = quality.measure(
        with_conflicting_columns(df, "lang", "n_words", "kept", "stratum", "cutoffs")
    )
    cutoffs_df = quality.calibrate(metrics_df, lit(None).cast("boolean"))
    result_df = quality.apply_cutoffs(metrics_df, cutoffs_df)[
        "n_words", "kept", "stratum", "cutoffs"
    ]
    assert result_df.collect() == [(30, True, "theirs", "theirs")] * n_rows


def test_query_runs_in_jvm_and_rejects_low_quality_documents(spark, sample_shop):
    metrics_df = quality.measure(queries.read_table(spark, sample_shop, "documents"))
    result_df = queries.quality_verdicts(spark, sample_shop)
    assert not re.search(
        "Python|Arrow|Pandas", plan_of(metrics_df) + plan_of(result_df)
    )
    actual = collect_by_id(result_df)
    documents = read_stored_table(sample_shop, "documents")
    assert [actual[doc_id][1:7] for doc_id in documents.doc_id] == list(
        map(plain_counts, documents.text)
    )
    labels = read_stored_table(sample_shop, "labels")
    confusion_matrix = Counter(
        (label, actual[doc_id].kept)
        for doc_id, label in zip(labels.doc_id, labels.quality, strict=True)
        if not actual[doc_id].base_failed
    )
    assert confusion_matrix[1, False] <= 0.05 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] > confusion_matrix[0, True]
