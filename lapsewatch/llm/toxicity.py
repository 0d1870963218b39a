"""Toxicity scoring for deobfuscated text (see `deobfuscation`).

One insult makes a long text toxic, so evidence is not averaged. The deobfuscated text is scored by
a noisy-OR model: each term has its own probability of making a text toxic, and the score is the
probability that at least one term in the text does. A term is a word, a stem (a word prefix), or a
stem that recurs in a different word: one harmless word may share a prefix with an insult, but
several rarely do. There is no predefined word list; terms and probabilities are learned from
labelled texts.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, sha2

from lapsewatch.llm.arrays import (
    SpanHasher,
    list_array,
    to_python_strings,
    mix64,
    find_true_runs,
)
from lapsewatch.llm.batches import (
    Batches,
    column,
    share,
    slice_batches,
    unique_column_name,
    with_computed,
)
from lapsewatch.llm.deobfuscation import Deobfuscator
from lapsewatch.llm.jaccard_join import jaccard_classes
from lapsewatch.llm.joins import broadcast_if_small, prepare_for_skew_join
from lapsewatch.llm.samples import sample_at_most
from lapsewatch.llm.spelling import BOUNDARY, fit_spelling
from lapsewatch.schemas import Columns
from lapsewatch.scratch import ScratchScope, materialize

THRESHOLD = 0.5
STEM_LENGTHS = range(3, 8)

_SLICE_BYTES = 1 << 20
_FILTER_SLOTS = 1 << 18
# Minimum support (number of toxic texts) and lift (toxic vs. clean rate) for a candidate term.
_MIN_TEXTS = 2
_MIN_LIFT = 4
# Shrinkage prior for weak terms: add a fixed pseudocount of clean texts to each term, plus a
# fraction of the term's own count to allow for label noise.
_PRIOR_CLEAN_TEXTS = 1.5
_LABEL_NOISE = 0.03
_FITTING_PASSES = 35


def _is_repeat_in_text(text_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that already occurred in the same text."""
    return pd.Series(hashes + text_ids.astype(np.uint64)).duplicated().to_numpy()


def _terms(
    code_points: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word, stem and recurring stem."""
    starts, ends = find_true_runs(code_points != BOUNDARY)
    hash_spans = SpanHasher(code_points)
    word_text_ids = np.repeat(
        np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets))
    )
    word_hashes = hash_spans(starts, ends + 1)
    is_first = ~_is_repeat_in_text(word_text_ids, word_hashes)
    text_ids = [word_text_ids[is_first]]
    hashes = [word_hashes[is_first]]
    for length in STEM_LENGTHS:
        word_idx = np.flatnonzero(is_first & (ends - starts >= length))
        stems = hash_spans(starts[word_idx], starts[word_idx] + length)
        text_ids.append(word_text_ids[word_idx])
        hashes.append(
            np.where(
                _is_repeat_in_text(word_text_ids[word_idx], stems), mix64(stems), stems
            )
        )
    return np.concatenate(text_ids), np.concatenate(hashes).view(np.int64)


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model: sorted term hashes, per-term probabilities and a leak (baseline) probability."""

    deobfuscator: Deobfuscator
    terms: np.ndarray
    chances: np.ndarray
    leak: float

    def hits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted, distinct (text index, term index) pairs for the terms found in `texts`."""
        text_ids, hashes = _terms(*self.deobfuscator.restore(to_python_strings(texts)))
        prefilter = np.zeros(_FILTER_SLOTS, bool)
        prefilter[self.terms & _FILTER_SLOTS - 1] = True
        candidates = np.flatnonzero(prefilter[hashes & _FILTER_SLOTS - 1])
        term_ids = np.searchsorted(self.terms[:-1], hashes[candidates])
        pairs = (text_ids[candidates] << 32 | term_ids)[
            self.terms[term_ids] == hashes[candidates]
        ]
        return np.divmod(np.unique(pairs), 1 << 32)

    def scores(self, texts: pa.Array) -> np.ndarray:
        text_ids, term_ids = self.hits(texts)
        return _noisy_or(text_ids, self.chances[term_ids], self.leak, len(texts))


def _noisy_or(
    text_ids: np.ndarray, probs: np.ndarray, leak: float, n_texts: int
) -> np.ndarray:
    return 1 - (1 - leak) * np.exp(np.bincount(text_ids, np.log1p(-probs), n_texts))


def _class_sizes(labels: DataFrame) -> dict[bool, int]:
    return {True: 0, False: 0} | dict(labels.groupBy("toxic").count().collect())


def _sample_labels(
    labels: DataFrame, class_sizes: dict[bool, int], limit: int
) -> DataFrame:
    """Sample at most `limit` rows from each class."""
    toxic_df, clean_df = (
        sample_at_most(labels.where(col("toxic") == label), "doc_id", limit, size)
        for label, size in class_sizes.items()
    )
    return materialize(toxic_df.union(clean_df))


def _weight_near_duplicates(sample: DataFrame) -> DataFrame:
    """Deduplicate texts per class and add a `weight` that sums to 1 in each near-duplicate group.

    Near duplicates with different labels are weighted separately, as they may differ only by the insult.
    """
    dedup_key = sha2(concat_ws(" ", col("toxic").cast("string"), "text"), 256)
    texts = materialize(
        sample.withColumn("doc_id", dedup_key).dropDuplicates(["doc_id"])
    )
    members = jaccard_classes(texts).join(texts.drop("text"), "doc_id")
    group_weights = members.groupBy("class_id", "toxic").agg(
        (1 / count("*")).alias("weight")
    )
    weights = members.join(
        prepare_for_skew_join(group_weights), ["class_id", "toxic"]
    ).select("doc_id", "weight")
    return texts.join(broadcast_if_small(materialize(weights)), "doc_id").drop("doc_id")


def _sum_weights(weight_col: str) -> Column:
    """Sum the weights, rounding so that a complete near-duplicate group totals exactly 1."""
    return F.round(F.sum(weight_col), 6)


def _candidate_terms(
    sample: DataFrame, deobfuscator: Deobfuscator, class_sizes: dict[bool, float]
) -> pa.Table:
    """Return the sorted terms with enough support and lift, and their weighted counts per class."""
    shared_deobfuscator = share(sample.sparkSession, deobfuscator)

    def count_terms(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            text_ids, hashes = _terms(
                *shared_deobfuscator.value.restore(to_python_strings(batch["text"]))
            )
            codes, terms = pd.factorize(hashes)
            codes, text_ids = np.divmod(
                pd.unique(codes * len(batch) + text_ids), len(batch)
            )
            is_toxic, weights = (
                batch[name].to_numpy(False)[text_ids] for name in ("toxic", "weight")
            )
            n_toxic, n_clean = (
                np.bincount(codes, weights * mask) for mask in (is_toxic, ~is_toxic)
            )
            if len(terms):
                yield pa.record_batch(
                    {"term": terms, "n_toxic": n_toxic, "n_clean": n_clean}
                )

    lift = (
        col("n_toxic")
        / max(class_sizes[True], 1)
        * class_sizes[False]
        / (col("n_clean") + 0.5)
    )
    candidates = (
        sample.mapInArrow(count_terms, "term bigint, n_toxic double, n_clean double")
        .groupBy("term")
        .agg(*(_sum_weights(name).alias(name) for name in ("n_toxic", "n_clean")))
        .where((col("n_toxic") >= _MIN_TEXTS) & (lift >= _MIN_LIFT))
    )
    return candidates.toArrow().sort_by("term")


def _fit_term_probabilities(
    model: ToxicityModel, term_sets: pa.Table, n_clean: np.ndarray, total_clean: float
) -> ToxicityModel:
    """Fit the term and leak probabilities by expectation maximization.

    Each toxic text is attributed to its terms by their posterior probability of causing the label,
    so terms that only co-occur with stronger ones are downweighted. `term_sets` holds the terms of
    the toxic texts. Clean texts need no attribution, so their per-term and total weights suffice.
    """
    weights = term_sets["weight"].to_numpy()
    term_lists = term_sets["terms"].combine_chunks()
    text_ids = term_lists.value_parent_indices().to_numpy()
    term_ids = term_lists.flatten().to_numpy()
    n_toxic = np.bincount(term_ids, weights[text_ids], len(model.terms))
    n_texts = (1 + _LABEL_NOISE) * (n_toxic + n_clean) + _PRIOR_CLEAN_TEXTS
    probs, leak = n_toxic / n_texts, 0.01
    for _ in range(_FITTING_PASSES):
        posterior_scale = weights / _noisy_or(
            text_ids, probs[term_ids], leak, len(weights)
        )
        probs = (
            probs
            * np.bincount(term_ids, posterior_scale[text_ids], len(probs))
            / n_texts
        )
        leak = (leak * posterior_scale.sum() + 1) / (weights.sum() + total_clean + 100)
    return replace(model, chances=probs, leak=leak)


def _apply_model(
    df: DataFrame, text: str, model: ToxicityModel, compute: Callable, outputs: Columns
) -> DataFrame:
    shared_model = share(df.sparkSession, model)
    return with_computed(
        df,
        text,
        lambda texts: compute(shared_model.value, texts),
        outputs,
        _SLICE_BYTES,
    )


def _term_lists(model: ToxicityModel, texts: pa.Array) -> list[pa.Array]:
    text_ids, term_ids = model.hits(texts)
    return [
        list_array(
            term_ids.astype(np.int32),
            np.searchsorted(text_ids, np.arange(len(texts) + 1)),
        )
    ]


def fit(
    documents: DataFrame,
    labels: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    label: str = "toxic",
    max_texts_per_class: int = 20_000,
) -> ToxicityModel:
    """Fit a spelling model on all `documents`, and a classifier on those labelled 0 or 1 in `labels`.

    The classifier is fitted on at most `max_texts_per_class` labelled texts per class, reweighted
    to the true class ratio. Each group of exact or near duplicates in the sample counts as one
    text, and every term with enough support and lift is kept. Null ids and labels are ignored, and
    an id with multiple labels takes the maximum. Unless both classes are present, the model has no
    terms and gives every text the same score.
    """
    deobfuscator = Deobfuscator(fit_spelling(documents, text))
    typed_labels = labels.select(column(doc_id), column(label).cast("boolean")).toDF(
        "doc_id", "toxic"
    )
    valid_labels = (
        typed_labels.dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    with ScratchScope(documents.sparkSession):
        class_sizes = _class_sizes(valid_labels)
        sampled_labels = _sample_labels(valid_labels, class_sizes, max_texts_per_class)
        sample_sizes = _class_sizes(sampled_labels)
        texts = documents.select(column(doc_id), column(text).cast("string")).toDF(
            "doc_id", "text"
        )
        sample = _weight_near_duplicates(
            texts.join(broadcast_if_small(sampled_labels), "doc_id")
        )
        group_counts = {True: 0, False: 0} | dict(
            sample.groupBy("toxic").agg(_sum_weights("weight")).collect()
        )
        candidates = _candidate_terms(sample, deobfuscator, group_counts)
        terms, n_clean = (candidates[name].to_numpy() for name in ("term", "n_clean"))
        model = ToxicityModel(deobfuscator, terms, np.zeros(len(terms)), 0.0)
        toxic_weight, clean_weight = (
            class_sizes[c] / max(sample_sizes[c], 1) for c in (True, False)
        )
        weight_ratio = clean_weight / max(toxic_weight, 1)
        toxic_terms = _apply_model(
            sample.where("toxic"), "text", model, _term_lists, {"terms": "array<int>"}
        )
        term_sets = (
            toxic_terms.groupBy("terms")
            .agg(F.sum("weight").alias("weight"))
            .orderBy("terms")
        )
        return _fit_term_probabilities(
            model,
            term_sets.toArrow(),
            weight_ratio * n_clean,
            weight_ratio * group_counts[False],
        )


def score(documents: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 if `score >= THRESHOLD`, else 0) without a shuffle.

    Null or empty text gets the baseline score of a text with no known terms. Duplicate rows are
    preserved, and input columns with these names are replaced.
    """

    def score_batch(worker_model: ToxicityModel, texts: pa.Array) -> list[np.ndarray]:
        scores = worker_model.scores(texts)
        return [scores, (scores >= THRESHOLD).astype(np.int32)]

    return _apply_model(
        documents, text, model, score_batch, {"score": "double", "predicted": "int"}
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Filter out the rows that `score` predicts to be toxic, leaving the columns unchanged."""
    flag_col = unique_column_name(documents, "is_clean")

    def flag_clean(worker_model: ToxicityModel, texts: pa.Array) -> list[np.ndarray]:
        return [worker_model.scores(texts) < THRESHOLD]

    return (
        _apply_model(documents, text, model, flag_clean, {flag_col: "boolean"})
        .where(flag_col)
        .drop(flag_col)
    )


def restore(
    documents: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add `restored`, the deobfuscated text used for scoring. Null text yields an empty string."""

    def deobfuscate_batch(
        worker_model: ToxicityModel, texts: pa.Array
    ) -> list[list[str]]:
        code_points, offsets = worker_model.deobfuscator.restore(
            to_python_strings(texts)
        )
        decoded = code_points.tobytes().decode("utf-32-le")
        parts = (decoded[start:end] for start, end in pairwise(offsets))
        return [[" ".join(part.split()) for part in parts]]

    return _apply_model(
        documents, text, model, deobfuscate_batch, {"restored": "string"}
    )
