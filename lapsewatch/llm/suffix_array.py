"""Longest previous factors over the suffixes within a single task (Crochemore and Ilie 2008).

Among suffixes from earlier documents, the one sharing the longest prefix with a given suffix is
its nearest predecessor or successor in suffix order. All longest matches can therefore be found
with two nearest-smaller-value searches on document id, each tracking the minimum of the LCP array.
"""

import numpy as np

from lapsewatch.llm.segments import padded_substrings


def _sort_suffixes(
    content: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the longest common prefix (LCP) length of each adjacent pair."""
    width = int(lengths.max())
    rows = padded_substrings(content, starts, lengths, width)
    order = np.argsort(rows.view(f"S{width}").ravel(), kind="stable")
    rows, lengths = rows[order], lengths[order]
    mismatches = np.ones((len(rows) - 1, width + 1), bool)
    np.not_equal(rows[1:], rows[:-1], out=mismatches[:, :width])
    return order, np.minimum(
        mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1])
    )


def _match_with_previous_smaller(
    doc_ids: np.ndarray, lcp: np.ndarray, min_len: int
) -> np.ndarray:
    """Return each suffix's LCP length with its nearest predecessor that has a smaller document id.

    Uses pointer jumping, stopping once the match is shorter than `min_len`.
    """
    previous = np.arange(len(doc_ids)) - 1
    match_lengths = np.concatenate([[0], lcp])
    active = np.flatnonzero(match_lengths >= min_len)
    while len(active):
        active = active[doc_ids[previous[active]] >= doc_ids[active]]
        skipped = previous[active]
        match_lengths[active] = np.minimum(
            match_lengths[active], match_lengths[skipped]
        )
        previous[active] = previous[skipped]
        active = active[match_lengths[active] >= min_len]
    return np.where(match_lengths >= min_len, match_lengths, 0)


def longest_previous_factors(
    content: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    doc_ids: np.ndarray,
    min_len: int,
) -> np.ndarray:
    """Return each suffix's maximum LCP length with any suffix that has a smaller document id.

    Suffix `i` is `content[starts[i]:starts[i] + lengths[i]]`. Factors shorter than `min_len` are
    reported as 0.
    """
    order, lcp = _sort_suffixes(content, starts, lengths)
    ordered_doc_ids = doc_ids[order]
    left_matches = _match_with_previous_smaller(ordered_doc_ids, lcp, min_len)
    right_matches = _match_with_previous_smaller(
        ordered_doc_ids[::-1], lcp[::-1], min_len
    )[::-1]
    factors = np.empty(len(order), np.int64)
    factors[order] = np.maximum(left_matches, right_matches)
    return factors
