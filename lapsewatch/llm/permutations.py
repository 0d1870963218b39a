"""Pivot permutations of vectors and their Spearman footrule distance (Amato and Savino 2008)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix with one row per list."""
    array = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return array.flatten().to_numpy().reshape(len(array), -1)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


@dataclass(frozen=True)
class Pivots:
    """Unit-length pivot vectors. The first `n_cells` also partition the space into cells."""

    points: np.ndarray
    prefix_length: int
    n_cells: int

    def orderings(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest `prefix_length` pivots and all cells, sorted by distance."""
        distances = -l2_normalize(vectors) @ self.points.T
        permutations = np.argsort(distances, axis=1)[:, : self.prefix_length]
        return permutations.astype(np.int16), np.argsort(
            distances[:, : self.n_cells], axis=1
        )


class InvertedFile:
    """An inverted index from each pivot to the rows whose permutation prefix contains it.

    Each posting is weighted by the pivot's distance from the end of the prefix.
    """

    def __init__(self, permutations: np.ndarray):
        self.n_rows, self.prefix_length = permutations.shape
        order = np.argsort(permutations, axis=None, kind="stable")
        pivots, starts = np.unique(permutations.ravel()[order], return_index=True)
        rows, positions = np.divmod(order, self.prefix_length)
        weights = (self.prefix_length - positions).astype(np.int32)
        posting_lists = zip(
            np.split(rows, starts[1:]), np.split(weights, starts[1:]), strict=True
        )
        self.postings = dict(zip(pivots.tolist(), posting_lists, strict=True))

    def footrules(self, permutation: np.ndarray) -> np.ndarray:
        """Compute the Spearman footrule distance from `permutation` to every row.

        Only the posting lists of its pivots are read. A pivot missing from a prefix is ranked just
        past its end. Starting from the distance between disjoint prefixes, each shared pivot
        subtracts twice the smaller of its two weights.
        """
        length = self.prefix_length
        rows = [np.empty(0, np.int64)]
        overlaps = [np.empty(0, np.int32)]
        for position, pivot in enumerate(permutation.tolist()):
            if pivot in self.postings:
                posting_rows, weights = self.postings[pivot]
                rows.append(posting_rows)
                overlaps.append(np.minimum(weights, length - position))
        total_overlap = np.bincount(
            np.concatenate(rows), np.concatenate(overlaps), self.n_rows
        )
        return length * (length + 1) - 2 * total_overlap.astype(np.int64)
