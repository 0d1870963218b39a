"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed letter n-grams. Spherical
k-means fits several centroids per language, so different scripts and styles need not share one. A
text is assigned the language of the centroid with the highest cosine similarity, and is rejected
if it is farther from that centroid than nearly all of the centroid's training texts.
"""

import unicodedata
from dataclasses import dataclass, replace
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, create_map, get, lit, row_number

from lapsewatch.bounded import collect_if_small
from lapsewatch.errors import DataError
from lapsewatch.llm.arrays import (
    CharacterTable,
    is_run_start,
    flatten_code_points,
    to_python_strings,
)
from lapsewatch.llm.batches import Batches, column, share, slice_batches, with_computed
from lapsewatch.llm.samples import sample_fraction, uniform
from lapsewatch.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 250
OUTPUTS = {
    "lang_pred": "string",
    "score": "double",
    "rejected": "boolean",
    "centroid": "int",
}

_FEATURE_BITS = 16
_N_FEATURES = 1 << _FEATURE_BITS
_MULTIPLIER = 0x9E3779B1
_CLUSTERING_PASSES = 10
_SMALLEST_CLUSTER_SHARE = 0.02
_DISTANCE_LEVELS = 1000
_COVERAGE = 0.99

Vector = tuple[np.ndarray, np.ndarray]


def _letter_code(char: str) -> int:
    """Return twice the lowercase code point for marks, that plus 1 for letters, and 0 otherwise."""
    category = unicodedata.category(char)[0]
    return 2 * ord(char.lower()[0]) + (category == "L") if category in "LM" else 0


def _extend_ngram_hashes(hashes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Extend each n-gram hash by one character."""
    return ((hashes ^ hashes >> 15) + codes) * _MULTIPLIER


def _term_counts(texts: pa.Array, letters: CharacterTable) -> tuple[np.ndarray, ...]:
    """Return hashed unigram, bigram and trigram features, their counts and per-text offsets."""
    code_points, offsets = flatten_code_points(to_python_strings(texts))
    codes = letters[code_points].view(np.uint32)
    positions = np.flatnonzero(codes.astype(np.uint8) & 1 > 0)
    unigrams = codes.take(positions) * _MULTIPLIER
    bigrams = _extend_ngram_hashes(unigrams, codes.take(positions - 1))
    trigrams = _extend_ngram_hashes(bigrams, codes[1:].take(positions))
    features = np.stack([unigrams, bigrams, trigrams], axis=1).ravel()
    features >>= 32 - _FEATURE_BITS
    # Each text's features are contiguous, and many small sorts are cheaper than one global sort.
    bounds = 3 * np.searchsorted(positions, offsets)
    for start, end in pairwise(bounds.tolist()):
        features[start:end].sort()
    is_start = np.append(is_run_start(features), True)
    is_start[bounds] = True
    edges = np.flatnonzero(is_start)
    return (
        features[edges[:-1]].astype(np.uint16),
        np.diff(edges),
        np.searchsorted(edges, bounds),
    )


def _unit_vectors(
    texts: pa.Array, letters: CharacterTable, idf: np.ndarray
) -> list[Vector]:
    features, counts, offsets = _term_counts(texts, letters)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
    weights /= np.sqrt(np.bincount(text_indices, weights**2))[text_indices]
    return [
        (features[start:end], weights[start:end]) for start, end in pairwise(offsets)
    ]


def _cosines(vectors: list[Vector], centroids: np.ndarray) -> np.ndarray:
    return np.array(
        [weights @ centroids.take(features, axis=0) for features, weights in vectors]
    )


def _normalized_centroids(vectors: list[Vector], assignments: np.ndarray) -> np.ndarray:
    """Return one L2-normalized centroid column per cluster, dropping undersized clusters."""
    sizes = np.bincount(assignments)
    sums = np.zeros((len(sizes), _N_FEATURES), np.float32)
    for (features, weights), cluster in zip(vectors, assignments, strict=True):
        sums[cluster, features] += weights
    sums = sums[sizes >= min(_SMALLEST_CLUSTER_SHARE * len(vectors), sizes.max())]
    return np.ascontiguousarray((sums / np.linalg.norm(sums, axis=1, keepdims=True)).T)


def _spherical_k_means(vectors: list[Vector], k: int) -> np.ndarray:
    centroids = _normalized_centroids(vectors, np.arange(len(vectors)) % k)
    for _ in range(_CLUSTERING_PASSES):
        centroids = _normalized_centroids(
            vectors, _cosines(vectors, centroids).argmax(axis=1)
        )
    return centroids


@dataclass(frozen=True)
class LanguageModel:
    """Fitted classifier. Columns of `centroids` align with `languages` and rejection `radii`."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    radii: np.ndarray
    letters: CharacterTable

    def classify(self, texts: pa.Array) -> list:
        """Compute the `OUTPUTS` columns for a batch of texts."""
        vectors = _unit_vectors(texts, self.letters, self.idf)
        # Append a fallback column with cosine 0, chosen only if there are no letters or centroids.
        no_letter = np.array([[not len(features)] for features, _ in vectors])
        cosines = np.hstack(
            [_cosines(vectors, self.centroids) - no_letter, 0 * no_letter]
        )
        nearest = cosines.argmax(axis=1)
        scores = cosines.max(axis=1).clip(0, 1).astype(float)
        predictions = pa.array([*self.languages, UNDETERMINED]).take(nearest)
        return [
            predictions,
            scores,
            1 - scores > np.append(self.radii, 0)[nearest],
            nearest,
        ]


def _inverse_document_frequencies(train_df: DataFrame, n_documents: int) -> np.ndarray:
    def count_document_frequencies(batches: Batches) -> Batches:
        letters = CharacterTable(_letter_code)
        totals = np.zeros(_N_FEATURES, np.int64)
        for batch in slice_batches(batches, "text"):
            totals += np.bincount(
                _term_counts(batch["text"], letters)[0], minlength=_N_FEATURES
            )
        yield pa.record_batch(
            {"feature": np.flatnonzero(totals), "n": totals[totals > 0]}
        )

    partial_counts = train_df.select("text").mapInArrow(
        count_document_frequencies, "feature bigint, n bigint"
    )
    counts = partial_counts.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    frequencies = np.bincount(
        counts["feature"].to_numpy(), counts["n"].to_numpy(), _N_FEATURES
    )
    return (1 + np.log((1 + n_documents) / (1 + frequencies))).astype(np.float32)


def _sample_per_language(
    train_df: DataFrame, sizes: dict[str, int], limit: int
) -> DataFrame:
    """Sample up to `limit` distinct texts per language, prefiltering to keep the shuffle small."""
    pairs = (
        (lit(lang), lit(sample_fraction(limit, size))) for lang, size in sizes.items()
    )
    fractions = create_map(*chain(*pairs))
    hashed = train_df.withColumn("draw", uniform("text"))
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    candidates = hashed.filter(col("draw") <= fractions[col("lang")]).dropDuplicates(
        ["lang", "draw"]
    )
    return candidates.withColumn("rank", rank).filter(col("rank") <= limit)


def _fit_centroids(
    sample: DataFrame, idf: np.ndarray, k: int
) -> tuple[np.ndarray, list[str]]:
    def cluster_texts(texts: pa.Table) -> pa.Table:
        letters = CharacterTable(_letter_code)
        batches = slice_batches(texts.sort_by("rank").to_batches(), "text")
        vectors = (
            vec
            for batch in batches
            for vec in _unit_vectors(batch["text"], letters, idf)
        )
        non_empty = [vector for vector in vectors if len(vector[0])]
        centroids = _spherical_k_means(non_empty, k).T.tobytes() if non_empty else b""
        return pa.table({"lang": texts["lang"][:1], "centroids": [centroids]})

    per_language = sample.groupBy("lang").applyInArrow(
        cluster_texts, "lang string, centroids binary"
    )
    rows = sorted(per_language.collect())
    matrices = [
        np.frombuffer(buffer, np.float32).reshape(-1, _N_FEATURES) for _, buffer in rows
    ]
    languages = [
        lang for (lang, _), matrix in zip(rows, matrices, strict=True) for _ in matrix
    ]
    return (
        np.concatenate([np.empty((0, _N_FEATURES), np.float32), *matrices]).T.copy(),
        languages,
    )


def _fit_rejection_radii(
    model: LanguageModel, predictions: DataFrame, coverage: float
) -> LanguageModel:
    """Calibrate the rejection radii and prune centroids caused by label noise.

    Such centroids mostly match texts labelled with other languages.
    """
    is_correct = (col("lang") == col("lang_pred")).cast("int")
    distance_bin = ceil((1 - col("score")) * _DISTANCE_LEVELS)
    counts = predictions.groupBy(is_correct, "centroid", distance_bin).count().toArrow()
    *bin_indices, bin_counts = (values.to_numpy() for values in counts.columns)
    histogram = np.zeros((2, len(model.languages) + 1, _DISTANCE_LEVELS + 1))
    histogram[tuple(bin_indices)] = bin_counts
    incorrect, correct = histogram[:, :-1].cumsum(axis=2)
    radii = (correct < coverage * correct[:, -1:]).sum(axis=1) / _DISTANCE_LEVELS
    languages = np.array(model.languages, object)
    is_reliable = correct[:, -1] > incorrect[:, -1]
    mask = is_reliable | ~np.isin(languages, languages[is_reliable])
    centroids = np.ascontiguousarray(model.centroids[:, mask])
    return replace(
        model, centroids=centroids, languages=list(languages[mask]), radii=radii[mask]
    )


def fit(
    labelled: DataFrame,
    text: str = "text",
    lang: str = "lang",
    centroids_per_language: int = 4,
    max_texts_per_language: int = 2000,
    coverage: float | None = _COVERAGE,
) -> LanguageModel:
    """Fit a model on the rows with a non-null text and language.

    Centroids are fitted on a hash-based sample of at most `max_texts_per_language` texts. Document
    frequencies and rejection radii use all rows: each centroid accepts the fraction `coverage` of
    the texts it classifies correctly. A model fitted on no rows leaves every text undetermined.
    With `coverage=None`, the radii are not calibrated and no centroid is validated against labels.
    """
    columns = {"text": text, "lang": lang}
    train_df = labelled.select(
        *(column(columns[name]).cast("string").alias(name) for name in columns)
    )
    train_df = train_df.dropna()
    sizes = collect_if_small(train_df.groupBy("lang").count(), MAX_LANGUAGES)
    if sizes is None:
        raise DataError(f"{lang} holds more than {MAX_LANGUAGES} languages")
    idf = _inverse_document_frequencies(train_df, sum(n for _, n in sizes))
    sample = _sample_per_language(
        train_df, dict(sizes) or {UNDETERMINED: 1}, max_texts_per_language
    )
    centroids, languages = _fit_centroids(sample, idf, centroids_per_language)
    radii = np.ones(len(languages))
    letters = CharacterTable(_letter_code)
    model = LanguageModel(idf, centroids, languages, radii, letters)
    return (
        model
        if coverage is None
        else _fit_rejection_radii(model, identify(train_df, model), coverage)
    )


def identify(
    documents: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add the nearest `centroid`, its language `lang_pred`, the cosine `score`, and `rejected`.

    Rejected texts keep their predicted language, so callers can decide how to handle them. A text
    that is null or has no letters is labelled `und`, scores 0 and is rejected. Ties are broken by
    language sort order. Duplicate rows are preserved; input columns with these names are replaced.
    """
    shared_model = share(documents.sparkSession, model)
    return with_computed(
        documents, text, lambda texts: shared_model.value.classify(texts), OUTPUTS
    )


def fit_and_identify(
    documents: DataFrame, is_training: Column, coverage: float = _COVERAGE
) -> DataFrame:
    """Fit on the training rows' `text` and `lang`, classify all documents, and drop `text`.

    Calibrating the radii requires a prediction for every training text. These predictions are
    materialized and reused, unless pruning a centroid invalidates them.
    """
    train_df = documents.filter(is_training)
    uncalibrated_model = fit(train_df, coverage=None)
    train_preds = materialize(identify(train_df, uncalibrated_model).drop("text"))
    labelled = train_preds.withColumn("lang", col("lang").cast("string")).dropna(
        subset="lang"
    )
    model = _fit_rejection_radii(uncalibrated_model, labelled, coverage)
    if model.languages != uncalibrated_model.languages:
        return identify(documents, model).drop("text")
    radius = get(lit([*model.radii.tolist(), 0.0]), col("centroid"))
    holdout_preds = identify(
        documents.filter(~is_training.eqNullSafe(True)), model
    ).drop("text")
    return holdout_preds.unionByName(
        train_preds.withColumn("rejected", 1 - col("score") > radius)
    )
