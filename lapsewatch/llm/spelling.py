"""A character n-gram language model of word spellings in a corpus."""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.arrays import (
    CharacterTable,
    flatten_code_points,
    to_python_strings,
    mix64,
)
from lapsewatch.llm.batches import Batches, column, slice_batches

ORDER = 4
BOUNDARY = ord(" ")

# N-grams are packed at 16 bits per character, with the last character in the lowest bits.
# An n-gram's context is the prefix before its last character.
_CHARACTER_BITS = 16
_CHARACTER_MASK = (1 << _CHARACTER_BITS) - 1
_CELL_BITS = 21
# Smoothing weight of the next lower-order estimate, as a pseudocount.
_PRIOR_COUNT = 2.0
_ALPHABET_SIZE = 256


def normalize_char(char: str) -> str:
    """Lower-case a character, mapping full-width and stylized forms to the base form (NFKC)."""
    return unicodedata.normalize("NFKC", char).lower()[0]


def is_letter(char: str) -> bool:
    return unicodedata.category(char)[0] in "LM"


def _letter_or_boundary(char: str) -> int:
    return (
        ord(normalized) if is_letter(normalized := normalize_char(char)) else BOUNDARY
    )


def _count_table_indices(
    ngrams: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of each n-gram's last `length` characters and of their context."""
    suffixes = ngrams & (1 << _CHARACTER_BITS * length) - 1
    hashes = mix64(suffixes), mix64(suffixes | _CHARACTER_MASK)
    return tuple((h >> 64 - _CELL_BITS).view(np.int64) for h in hashes)


def extend_contexts(
    contexts: np.ndarray, code_points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Append a character to each context and return the resulting n-grams and next contexts."""
    ngrams = contexts << _CHARACTER_BITS | code_points.astype(np.uint16)
    next_contexts = ngrams & (1 << _CHARACTER_BITS * (ORDER - 1)) - 1
    return ngrams, np.where(code_points == BOUNDARY, BOUNDARY, next_contexts)


@dataclass(frozen=True)
class SpellingModel:
    """Counts of all n-grams up to length `ORDER`, hashed into a fixed-size table."""

    counts: np.ndarray

    def costs(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the negative log probability of each n-gram's last character.

        Probabilities are interpolated across context lengths.
        """
        probs = 1 / _ALPHABET_SIZE
        for length in range(1, ORDER + 1):
            counts, context_counts = (
                self.counts.take(idx) for idx in _count_table_indices(ngrams, length)
            )
            # Hash collisions can make an n-gram's count exceed its context's count.
            counts = np.minimum(counts, context_counts)
            probs = (counts + _PRIOR_COUNT * probs) / (context_counts + _PRIOR_COUNT)
        return -np.log(probs)

    def costs_at(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return `costs` at `positions` in an array of letters and boundaries.

        `symbols` must end with a boundary.
        """
        contexts = np.full(len(positions), BOUNDARY, np.uint64)
        for lag in reversed(range(ORDER)):
            ngrams, contexts = extend_contexts(contexts, symbols[positions - lag])
        codes, unique_ngrams = pd.factorize(ngrams)
        return self.costs(unique_ngrams)[codes]


def _count_word_ngrams(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return n-grams and their counts, truncating each n-gram at its word's leading boundary."""
    reversed_symbols = np.append(
        symbols[::-1].astype("<u2"), np.full(ORDER - 1, BOUNDARY, "<u2")
    )
    ngrams = np.ndarray(len(symbols), "<u8", reversed_symbols, strides=(2,))
    ngrams, counts = np.unique(ngrams, return_counts=True)
    for length in range(2, ORDER):
        is_word_start = (
            ngrams >> _CHARACTER_BITS * (length - 1) & _CHARACTER_MASK == BOUNDARY
        )
        ngrams[is_word_start] &= (1 << _CHARACTER_BITS * length) - 1
    in_word = ngrams != BOUNDARY << _CHARACTER_BITS | BOUNDARY
    return ngrams[in_word], counts[in_word]


def fit_spelling(documents: DataFrame, text_col: str = "text") -> SpellingModel:
    """Fit the model by counting every word's n-grams. Only per-partition totals are shuffled."""

    def count_partition(batches: Batches) -> Batches:
        symbols = CharacterTable(_letter_or_boundary)
        totals = np.zeros(1 << _CELL_BITS, np.int64)
        for batch in slice_batches(batches, "text"):
            ngrams, counts = _count_word_ngrams(
                symbols[flatten_code_points(to_python_strings(batch["text"]))[0]]
            )
            for length in range(1, ORDER + 1):
                long_enough = ngrams >> _CHARACTER_BITS * (length - 1) > 0
                for buckets in _count_table_indices(ngrams[long_enough], length):
                    np.add.at(totals, buckets, counts[long_enough])
        yield pa.record_batch({"cell": np.flatnonzero(totals), "n": totals[totals > 0]})

    texts = documents.select(column(text_col).cast("string").alias("text"))
    sums = (
        texts.mapInArrow(count_partition, "cell bigint, n bigint")
        .groupBy("cell")
        .agg(F.sum("n"))
    )
    buckets, counts = (values.to_numpy() for values in sums.toArrow().columns)
    return SpellingModel(
        np.bincount(buckets, counts, 1 << _CELL_BITS).astype(np.float32)
    )
