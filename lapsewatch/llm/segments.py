"""Split texts into segments that can be partitioned while keeping equal substrings co-located.

A window is a substring of the minimum repeat length. Its anchor is its minimizer: the smallest
hash among its substrings of half that length. Equal windows have equal anchors, and adjacent
windows usually share an anchor, so each run of such windows is shuffled as a single segment.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from lapsewatch.llm.arrays import is_run_start, flatten_bytes, concat_ranges, mix64
from lapsewatch.llm.batches import SLICE_BYTES

_WORD_BYTES = 8
_MULTIPLIER = 0xD6E8FEB86659FD93


def substring_hashes(content: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of `length` bytes, processing eight bytes at a time."""
    count = len(content) - length + 1
    padded = np.append(content, np.zeros(_WORD_BYTES, np.uint8))
    words = np.ndarray(len(content), "<u8", padded, strides=(1,)).copy()
    if length < _WORD_BYTES:
        words &= (1 << 8 * length) - 1
    hashes = np.zeros(count, np.uint64)
    last_offset = max(length - _WORD_BYTES, 0)
    for offset in [*range(0, last_offset, _WORD_BYTES), last_offset]:
        hashes ^= hashes >> 32
        hashes += words[offset : offset + count]
        hashes *= _MULTIPLIER
    return hashes


def padded_substrings(
    content: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Return a matrix with one zero-padded substring per row."""
    rows = sliding_window_view(np.append(content, np.zeros(width, np.uint8)), width)[
        starts
    ]
    rows *= np.tri(width + 1, width, -1, np.uint8)[lengths]
    return rows


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


@dataclass(frozen=True)
class Segmenter:
    """Splits texts into segments for a given window length.

    Each segment is a row with its text's `doc_id` and `variant`, `start` (its offset in that
    text), `n_windows`, `anchor`, and `place` (its offset in the source byte buffer).
    """

    window: int

    @property
    def reach(self) -> int:
        """Maximum number of windows per segment."""
        return self.window // 2 + 1

    @property
    def width(self) -> int:
        """Maximum segment length in bytes."""
        return self.window + self.reach - 1

    def _anchor_runs(self, content: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and value of each run of equal anchors."""
        anchor_bytes = self.window - self.reach + 1
        step = SLICE_BYTES // _WORD_BYTES
        positions, anchors = [], []
        for start in range(0, len(content) - self.window + 1, step):
            hashes = substring_hashes(
                content[start : start + step + self.window - 1], anchor_bytes
            )
            minimizers = _sliding_minimum(hashes, self.reach)
            run_starts = np.flatnonzero(is_run_start(minimizers))
            positions.append(start + run_starts)
            anchors.append(minimizers[run_starts])
        positions = np.concatenate(positions)
        anchors = np.concatenate(anchors)
        is_new_anchor = is_run_start(anchors)
        return positions[is_new_anchor], anchors[is_new_anchor]

    def cut(self, texts: pa.RecordBatch) -> pd.DataFrame:
        """Split texts into segments. Each text must contain at least one window.

        Every window belongs to exactly one segment, and a text's segment boundaries depend only
        on that text.
        """
        content, offsets = flatten_bytes(texts["text"])
        run_starts, anchors = self._anchor_runs(content)
        past_last_window = offsets[1:] - self.window + 1
        bounds = np.sort(np.concatenate([run_starts, offsets[:-1], past_last_window]))
        bounds = bounds[is_run_start(bounds)]
        first_runs = np.searchsorted(bounds, offsets[:-1])
        runs = concat_ranges(
            first_runs, np.searchsorted(bounds, past_last_window) - first_runs
        )
        # Only periodic text produces runs longer than `reach`, which need multiple segments.
        n_parts = -((bounds[runs] - bounds[runs + 1]) // self.reach)
        runs = np.repeat(runs, n_parts)
        positions = bounds[runs] + self.reach * concat_ranges(
            np.zeros_like(n_parts), n_parts
        )
        text_idx = np.searchsorted(offsets, positions, "right") - 1
        segment_anchors = mix64(anchors)[
            np.searchsorted(run_starts, positions, "right") - 1
        ]
        return pd.DataFrame(
            {
                "doc_id": texts["doc_id"].to_numpy()[text_idx],
                "variant": texts["variant"].to_numpy()[text_idx],
                "start": positions - offsets[text_idx],
                "n_windows": np.minimum(bounds[runs + 1] - positions, self.reach),
                "anchor": segment_anchors.view(np.int64),
                "place": positions,
            }
        )

    def strings(self, segments: pd.DataFrame, content: np.ndarray) -> np.ndarray:
        """Return a byte matrix with one row per segment."""
        lengths = segments["n_windows"].to_numpy() + self.window - 1
        return padded_substrings(
            content, segments["place"].to_numpy(), lengths, self.width
        )

    def suffixes(self, segments: pd.DataFrame) -> pd.DataFrame:
        """Explode segments to one row per window, with `place` indexing the flattened `strings`.

        `n_windows` is the number of windows from that window to the end of its segment.
        """
        counts = segments["n_windows"].to_numpy()
        segment_idx = np.repeat(np.arange(len(segments)), counts)
        window_offsets = concat_ranges(np.zeros_like(counts), counts)
        return pd.DataFrame(
            {
                "doc_id": segments["doc_id"].to_numpy()[segment_idx],
                "variant": segments["variant"].to_numpy()[segment_idx],
                "start": segments["start"].to_numpy()[segment_idx] + window_offsets,
                "n_windows": counts[segment_idx] - window_offsets,
                "place": segment_idx * self.width + window_offsets,
            }
        )
