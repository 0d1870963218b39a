"""64-bit word shingle hashes and their MinHash sketches."""

import numpy as np
import pyarrow as pa

from lapsewatch.llm import arrays

SKETCH_SIZE = 128

_MULTIPLIER = 0xC2B2AE3D27D4EB4F


def hashed_shingles(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes in order, including duplicates, and per-text offsets into them.

    Words are split on ASCII whitespace and are case-sensitive. A text with fewer than `n_words`
    words produces a single shingle of all its words, and a text with no words produces none.
    """
    content, offsets = arrays.flatten_bytes(texts)
    content = np.insert(content, offsets[1:], ord(" "))
    starts, ends = arrays.find_true_runs(
        (content != ord(" ")) & ((content < 9) | (content > 13))
    )
    word_offsets = np.searchsorted(starts, offsets + np.arange(len(offsets)))
    counts = np.diff(word_offsets)
    # Zero-pad each text so that short texts still produce a complete shingle.
    padded_offsets = arrays.lengths_to_offsets(counts + n_words - 1)
    words = np.zeros(padded_offsets[-1] + n_words, np.uint64)
    words[arrays.concat_ranges(padded_offsets[:-1], counts)] = arrays.SpanHasher(
        content
    )(starts, ends)
    window_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for offset in range(n_words):
        window_hashes *= _MULTIPLIER
        window_hashes += words[offset : offset + len(window_hashes)]
    n_shingles = np.maximum(counts - n_words + 1, counts > 0)
    shingles = arrays.mix64(
        window_hashes[arrays.concat_ranges(padded_offsets[:-1], n_shingles)]
    )
    return shingles, arrays.lengths_to_offsets(n_shingles)


def shingle_sets(texts: pa.Array, n_words: int) -> pa.Array:
    """Return each text's distinct shingle hashes as a list of signed integers."""
    shingles, offsets = hashed_shingles(texts, n_words)
    sorted_shingles = map(np.sort, np.split(shingles.view(np.int64), offsets[1:-1]))
    sets = [values[arrays.is_run_start(values)] for values in sorted_shingles]
    return arrays.list_array(
        np.concatenate(sets), arrays.lengths_to_offsets([len(s) for s in sets])
    )


def minhash_sketches(texts: pa.Array, n_words: int, seed: int) -> pa.Array:
    """Return a MinHash sketch of `SKETCH_SIZE` values per text, or null if it has no shingles.

    Each value identifies the minimum shingle under one random permutation, so two texts match
    at a given position with probability equal to their Jaccard similarity.
    """
    shingles, offsets = hashed_shingles(texts, n_words)
    has_words = np.diff(offsets) > 0
    starts = offsets[:-1][has_words]
    multipliers = (
        np.random.default_rng(seed).integers(2**64, size=SKETCH_SIZE, dtype=np.uint64)
        | 1
    )
    minhashes = np.zeros((SKETCH_SIZE, len(texts)), np.uint64)
    ranks = np.empty_like(shingles)
    for row, multiplier in zip(minhashes, multipliers, strict=True):
        row[has_words] = np.minimum.reduceat(
            np.multiply(shingles, multiplier, out=ranks), starts
        )
    sketch_values = arrays.mix64(minhashes.T.ravel()).astype(np.int32)
    sketch_offsets = pa.array(np.arange(len(texts) + 1) * SKETCH_SIZE, pa.int32())
    return pa.ListArray.from_arrays(
        sketch_offsets, sketch_values, mask=pa.array(~has_words)
    )
