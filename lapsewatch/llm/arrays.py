"""Shared NumPy and Arrow helpers that run inside executor tasks."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

_ODD_MULTIPLIER = 0x9E3779B97F4A7C15
_CODE_POINTS = 0x110000


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each bit depends on every input bit."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, treating null as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    data = np.frombuffer(data or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data.ravel())]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_python_strings(texts: pa.Array) -> list[str]:
    """Decode to Python strings, treating null as empty and replacing invalid UTF-8 with U+FFFD."""
    return [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.binary()).to_pylist()
    ]


def flatten_code_points(
    texts: list[str], gap: str = "\n"
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and offsets of all texts, with `gap` after each text."""
    encoded = gap.join([*texts, ""]).encode("utf-32-le")
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + len(gap)
    return np.frombuffer(encoded, np.uint32), lengths_to_offsets(lengths)


class CharacterTable:
    """A lookup table that memoizes a function from characters to non-negative integers."""

    def __init__(self, function: Callable[[str], int]):
        self._function = function
        self._values = np.empty(0, np.int32)

    def __getitem__(self, code_points: np.ndarray) -> np.ndarray:
        if not len(self._values):
            self._values = np.full(_CODE_POINTS, -1, np.int32)
        values = self._values.take(code_points)
        if values.min(initial=0) >= 0:
            return values
        for code_point in np.unique(code_points[values < 0]).tolist():
            self._values[code_point] = self._function(chr(code_point))
        return self._values.take(code_points)


class SpanHasher:
    """Compute the 64-bit hash of any span of a sequence in constant time using prefix sums."""

    def __init__(self, values: np.ndarray):
        weighted = self._powers(_ODD_MULTIPLIER, len(values) + 1)
        weighted[0] = 0
        weighted[1:] *= values.astype(np.uint32) + 1
        self._sums = np.cumsum(weighted, out=weighted)
        self._unshift = self._powers(pow(_ODD_MULTIPLIER, -1, 2**64), len(values) + 1)

    @staticmethod
    def _powers(base: int, count: int) -> np.ndarray:
        powers = np.full(count, base, np.uint64)
        return np.cumprod(powers, out=powers)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._unshift[starts])
