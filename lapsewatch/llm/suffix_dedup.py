"""Substring deduplication: remove text found in an earlier document, using longest previous factors.

A suffix array of the whole corpus would not fit on one machine, and shuffling every suffix would
move fifty times the input size. The suffix array is built in independent shards instead: suffixes
are partitioned by the anchor of their first window (see `segments`), which colocates all potential
matches.

1. Shuffle only the anchors. A suffix with a unique anchor cannot match, so it is not shuffled.
2. Shuffle the remaining segments with their bytes. Each shard sorts its suffixes and computes their
   longest previous factors. To avoid skew, segments are deduplicated before and after the shuffle,
   and the windows of a hot anchor are partitioned individually.
3. Join the matches back to their documents and remove the matched spans.

Hashes only determine partitioning. Every match is found by comparing bytes.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    count,
    count_distinct,
    explode,
    flatten,
    lit,
    octet_length,
    size,
    xxhash64,
)

from lapsewatch.llm import arrays
from lapsewatch.llm.batches import Batches, slice_batches, with_computed
from lapsewatch.llm.parcels import PARCELS, PartitionPlan, plan_partitions
from lapsewatch.llm.segments import Segmenter, substring_hashes
from lapsewatch.llm.suffix_array import longest_previous_factors
from lapsewatch.scratch import ScratchScope, materialize
from lapsewatch.session import get_parallelism

OUTPUTS = {
    "n_bytes": "bigint",
    "n_removed": "bigint",
    "spans": "array<struct<start: bigint, end: bigint>>",
    "kept": "binary",
}

_TEXT_KEY = ["doc_id", "variant"]
_OCCURRENCE_COLUMNS = [*_TEXT_KEY, "start", "anchor", "count"]
_SEGMENT_COLUMNS = [*_TEXT_KEY, "start", "n_windows", "source"]
_ANNOTATIONS_SCHEMA = "doc_id bigint, variant bigint, notes array<int>"

# A segment's `source` is the start of an identical segment in the same text, or one of these sentinels.
_MATCHED, _UNDECIDED = -1, -2

_MAX_DOC_ID = 2**63 - 1
_HOT_SLOTS = 1 << 22
_MERGE_BYTES = 8 << 20
_ANCHORS_PER_BUCKET = 500_000
_HOT_SEGMENT_BATCH_SIZE = 10_000


def _build_annotations(records: pd.DataFrame, value_cols: list[str]) -> pa.RecordBatch:
    """Return one row per text, with its records' `value_cols` flattened in row-major order."""
    order = np.lexsort([records[name] for name in _TEXT_KEY])
    doc_id, variant = (records[name].to_numpy()[order] for name in _TEXT_KEY)
    group_starts = np.flatnonzero(arrays.is_run_start(doc_id, variant))
    flat_values = records[value_cols].to_numpy(np.int32)[order].ravel()
    annotations = arrays.list_array(
        flat_values, np.append(group_starts, len(order)) * len(value_cols)
    )
    return pa.record_batch(
        {
            "doc_id": doc_id[group_starts],
            "variant": variant[group_starts],
            "notes": annotations,
        }
    )


def _group_annotations_by_text(notes: DataFrame) -> DataFrame:
    """Collect each text's annotations into one row, whose size is proportional to the text's."""
    return notes.groupBy(*_TEXT_KEY).agg(flatten(collect_list("notes")).alias("notes"))


@dataclass(frozen=True)
class _AnchorCounter:
    """Step 1: record the start offset of every segment whose anchor occurs more than once."""

    segmenter: Segmenter
    route: PartitionPlan
    hot_count: int

    def deal(self, batches: Batches) -> Batches:
        """Count anchors per batch, sending only the first occurrence and count to the anchor's bucket."""
        for texts in slice_batches(batches, "text", _MERGE_BYTES):
            occurrences = self.segmenter.cut(texts)
            codes, _ = pd.factorize(occurrences["anchor"])
            is_first = arrays.is_run_start(np.maximum.accumulate(codes))
            partition_keys = (occurrences["anchor"] // 2**32).where(
                is_first, occurrences["doc_id"]
            )
            occurrences["count"] = np.bincount(codes)[codes] * is_first
            occurrences["anchor"] %= 2**32
            yield self.route.send(occurrences, partition_keys)

    def gather(self, batches: Batches) -> Batches:
        """Yield repeated-anchor annotations, then a null-`doc_id` row listing the bucket's hot slots."""
        anchor_counts = None
        for batch in batches:
            received, _ = self.route.receive(batch)
            combined = pd.concat(
                [anchor_counts, received[received["count"] > 0]], ignore_index=True
            )
            totals = combined.groupby("anchor", sort=False)["count"].transform("sum")
            newly_repeated = combined[(combined["count"] == 1) & (totals > 1)]
            yield _build_annotations(
                pd.concat([received[received["count"] != 1], newly_repeated]), ["start"]
            )
            anchor_counts = combined.assign(count=totals).drop_duplicates("anchor")
        hot_slots = (
            anchor_counts.loc[anchor_counts["count"] > self.hot_count, "anchor"]
            % _HOT_SLOTS
        )
        hot_slot_array = pa.array([hot_slots.to_numpy()], pa.list_(pa.int32()))
        yield pa.record_batch(
            dict.fromkeys(_TEXT_KEY, pa.nulls(1, pa.int64()))
            | {"notes": hot_slot_array}
        )


def _deduplicate_segments(
    segments: pd.DataFrame, strings: np.ndarray
) -> tuple[pd.DataFrame, np.ndarray, pd.DataFrame]:
    """Return the first occurrences of segments, their strings, and the duplicates with `source` set."""
    binary_values = arrays.binary_array(
        strings, np.arange(len(strings) + 1) * strings.shape[1]
    )
    codes = binary_values.dictionary_encode().indices.to_numpy().astype(np.int64)
    codes = codes * strings.shape[1] + segments["n_windows"].to_numpy()
    doc_id, variant, start = (
        segments[name].to_numpy() for name in [*_TEXT_KEY, "start"]
    )
    order = np.lexsort([doc_id, codes])
    is_group_start = arrays.is_run_start(codes[order])
    first_idx = np.empty_like(order)
    first_idx[order] = order[is_group_start][np.cumsum(is_group_start) - 1]
    is_local_repeat = (variant == variant[first_idx]) & (
        first_idx != np.arange(len(first_idx))
    )
    source = np.select(
        [doc_id > doc_id[first_idx], is_local_repeat],
        [_MATCHED, start[first_idx]],
        _UNDECIDED,
    )
    annotated = segments.assign(source=source)
    is_undecided = source == _UNDECIDED
    return annotated[is_undecided], strings[is_undecided], annotated[~is_undecided]


@dataclass(frozen=True)
class _SuffixShards:
    """Step 2: record `(start, n_windows, source)` for windows with an earlier occurrence."""

    segmenter: Segmenter
    route: PartitionPlan
    hot_slots: np.ndarray

    def deal(self, batches: Batches) -> Batches:
        for texts in slice_batches(batches, "text", _MERGE_BYTES):
            content, offsets = arrays.flatten_bytes(texts["text"])
            annotations = texts["notes"]
            is_candidate = np.zeros(len(content), bool)
            is_candidate[
                np.repeat(offsets[:-1], annotations.value_lengths())
                + annotations.flatten()
            ] = True
            segments = self.segmenter.cut(texts)
            segments = segments[is_candidate[segments["place"]]]
            segments, strings, duplicates = _deduplicate_segments(
                segments, self.segmenter.strings(segments, content)
            )
            is_hot = np.isin(segments["anchor"] % _HOT_SLOTS, self.hot_slots)
            yield from self._parcels(segments[~is_hot], strings[~is_hot], duplicates)
            hot_rows = np.flatnonzero(is_hot)
            for batch_start in range(0, len(hot_rows), _HOT_SEGMENT_BATCH_SIZE):
                rows = hot_rows[batch_start : batch_start + _HOT_SEGMENT_BATCH_SIZE]
                yield from self._window_parcels(
                    segments.iloc[rows], strings[rows].ravel()
                )

    def _window_parcels(self, segments: pd.DataFrame, content: np.ndarray) -> Batches:
        windows = self.segmenter.suffixes(segments).assign(n_windows=1)
        windows["anchor"] = substring_hashes(content, self.segmenter.window)[
            windows["place"]
        ]
        yield from self._parcels(
            *_deduplicate_segments(windows, self.segmenter.strings(windows, content))
        )

    def _parcels(
        self, segments: pd.DataFrame, strings: np.ndarray, duplicates: pd.DataFrame
    ) -> Batches:
        yield self.route.send(segments, segments["anchor"], strings)
        yield self.route.send(duplicates, duplicates["doc_id"])

    def gather(self, batches: Batches) -> Batches:
        segments, strings = None, np.empty(0, np.uint8)
        for batch in batches:
            received, content = self.route.receive(batch)
            is_undecided = received["source"] == _UNDECIDED
            segments, strings, duplicates = _deduplicate_segments(
                pd.concat([segments, received[is_undecided]]),
                np.append(strings, content).reshape(-1, self.segmenter.width),
            )
            yield _build_annotations(
                pd.concat([received[~is_undecided], duplicates]), _SEGMENT_COLUMNS[2:]
            )
        if len(segments):
            yield _build_annotations(
                self._matched_runs(segments, strings.ravel()), _SEGMENT_COLUMNS[2:]
            )

    def _matched_runs(
        self, segments: pd.DataFrame, content: np.ndarray
    ) -> pd.DataFrame:
        window_size = self.segmenter.window
        suffixes = self.segmenter.suffixes(segments)
        positions = suffixes["place"].to_numpy()
        doc_ids = suffixes["doc_id"].to_numpy()
        lengths = suffixes["n_windows"].to_numpy() + window_size - 1
        factors = longest_previous_factors(
            content, positions, lengths, doc_ids, window_size
        )
        matched_rows = np.flatnonzero(factors >= window_size)
        positions = positions[matched_rows]
        is_run_start = arrays.is_run_start(
            positions - np.arange(len(positions)), positions // self.segmenter.width
        )
        run_starts = np.flatnonzero(is_run_start)
        n_windows = np.diff(run_starts, append=len(positions))
        return suffixes.iloc[matched_rows[run_starts]].assign(
            n_windows=n_windows, source=_MATCHED
        )


def _matched_windows(notes: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets that start a window found in an earlier document."""
    start, n_windows, source = notes.flatten().to_numpy().reshape(-1, 3).T
    base_offsets = np.repeat(
        offsets[:-1], notes.value_lengths().fill_null(0).to_numpy() // 3
    )
    is_matched = np.zeros(offsets[-1], bool)
    is_direct = source == _MATCHED
    is_matched[
        arrays.concat_ranges((base_offsets + start)[is_direct], n_windows[is_direct])
    ] = True
    duplicates, originals = (
        arrays.concat_ranges((base_offsets + pos)[~is_direct], n_windows[~is_direct])
        for pos in (start, source)
    )
    while (newly_matched := is_matched[originals] & ~is_matched[duplicates]).any():
        is_matched[duplicates[newly_matched]] = True
    return is_matched


def _remove_matched_spans(
    window_size: int, whole_characters: bool, texts: pa.Array, notes: pa.Array
) -> list:
    content, offsets = arrays.flatten_bytes(texts)
    starts, ends = arrays.find_true_runs(_matched_windows(notes, offsets))
    coverage_deltas = np.zeros(len(content) + 1, np.int32)
    coverage_deltas[starts] += 1
    coverage_deltas[ends + window_size - 1] -= 1
    is_removed = np.cumsum(coverage_deltas[:-1], dtype=np.int32) > 0
    if whole_characters and len(starts):
        continuations = np.flatnonzero(content[1:] & 0xC0 == 0x80) + 1
        while len(
            splits := continuations[
                is_removed[continuations] != is_removed[continuations - 1]
            ]
        ):
            is_removed[splits] = is_removed[splits - 1] = False
    # Insert a False separator after each text so that spans cannot cross text boundaries.
    starts, ends = arrays.find_true_runs(np.insert(is_removed, offsets[1:], False))
    padded_offsets = offsets + np.arange(len(offsets))
    span_offsets = np.searchsorted(starts, padded_offsets)
    base_offsets = np.repeat(padded_offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - base_offsets, ends - base_offsets], ["start", "end"]
    )
    cumulative_removed = arrays.lengths_to_offsets(ends - starts)[span_offsets]
    return [
        np.diff(offsets),
        np.diff(cumulative_removed),
        arrays.list_array(spans, span_offsets),
        arrays.binary_array(content[~is_removed], offsets - cumulative_removed),
    ]


def _exchange(texts: DataFrame, step: _AnchorCounter | _SuffixShards) -> DataFrame:
    """Run a step's map side (`deal`), shuffle its output, and reduce each bucket (`gather`).

    Map-side aggregation depends on row order. Sorting makes it deterministic, so a task retried
    after an executor failure reproduces exactly the output that other buckets have already fetched.
    """
    map_output = texts.sortWithinPartitions(*_TEXT_KEY).mapInArrow(step.deal, PARCELS)
    return step.route.deliver(map_output).applyInArrow(
        _as_function(step.gather), _ANNOTATIONS_SCHEMA
    )


def _as_function(method: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """Wrap a bound method so that Spark does not mistake `self` for the grouping key parameter."""

    def reduce_bucket(batches: Batches) -> Batches:
        yield from method(batches)

    return reduce_bucket


def _find_matches(
    texts: DataFrame, n_bytes: int, segmenter: Segmenter, segments_per_shard: int
) -> DataFrame:
    n_tasks = get_parallelism(texts.sparkSession)
    n_anchors = 2 * n_bytes / (segmenter.reach + 1)
    anchor_plan = plan_partitions(
        _OCCURRENCE_COLUMNS, n_anchors / _ANCHORS_PER_BUCKET, n_tasks
    )
    anchor_counter = _AnchorCounter(
        segmenter, anchor_plan, hot_count=segments_per_shard // 4
    )
    anchors_df = materialize(_exchange(texts, anchor_counter))
    repeated_df = anchors_df.where("doc_id IS NOT NULL")
    hot_slots_df = (
        anchors_df.where("doc_id IS NULL").select(explode("notes")).distinct()
    )
    n_segments = repeated_df.agg(F.sum(size("notes"))).first()[0] or 0
    shard_plan = plan_partitions(
        _SEGMENT_COLUMNS, n_segments / segments_per_shard, n_tasks
    )
    suffix_shards = _SuffixShards(
        segmenter, shard_plan, hot_slots=hot_slots_df.toArrow()[0].to_numpy()
    )
    annotated_df = texts.join(
        _group_annotations_by_text(repeated_df).hint("merge"), _TEXT_KEY
    )
    return _group_annotations_by_text(_exchange(annotated_df, suffix_shards))


def _distinct_texts_with_variant(
    documents: DataFrame, doc_id: Column, text: Column, window_size: int
) -> tuple[DataFrame, Column, int]:
    """Return distinct (id, text) rows, the `variant` that disambiguates ids, and the total bytes."""
    eligible_df = documents.where(octet_length(text) >= window_size)
    n_bytes, n_duplicate_ids = eligible_df.agg(
        F.sum(octet_length(text)), count("*") - count_distinct(doc_id)
    ).first()
    variant = xxhash64(text) if n_duplicate_ids else lit(0).cast("bigint")
    texts = eligible_df.select(
        doc_id.alias("doc_id"), variant.alias("variant"), text.alias("text")
    )
    return texts.distinct() if n_duplicate_ids else texts, variant, n_bytes or 0


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = 50,
    text: str = "text",
    doc_id: str = "doc_id",
    whole_characters: bool = False,
    segments_per_shard: int = 20_000,
) -> DataFrame:
    """Remove every substring of at least `min_bytes` that occurs in a document with a smaller id.

    Adds `n_bytes` (UTF-8), `n_removed`, the maximal removed `spans` as byte offsets with exclusive
    ends, and the `kept` bytes; input columns with these names are replaced. Matches are computed
    on the original input and never cross document boundaries. With `whole_characters`, partially
    matched characters are retained, so `kept` is valid UTF-8.

    Every row is returned, and null text is treated as empty. Repeats within a document are retained.
    Rows with the same id are not deduplicated against each other, and null ids sort last.
    `segments_per_shard` controls memory use per task and does not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    id_expr = coalesce(documents[f"`{doc_id}`"].cast("bigint"), lit(_MAX_DOC_ID))
    with ScratchScope(documents.sparkSession) as scope:
        text_expr = documents[f"`{text}`"].cast("string")
        texts, variant, n_bytes = _distinct_texts_with_variant(
            documents, id_expr, text_expr, min_bytes
        )
        lazy_matches = _find_matches(
            texts, n_bytes, Segmenter(min_bytes), segments_per_shard
        )
        matches = scope.keep(lazy_matches)
    join_condition = (id_expr == matches["doc_id"]) & (variant == matches["variant"])
    annotated_df = (
        documents.join(
            matches, join_condition & (octet_length(text_expr) >= min_bytes), "left"
        )
        .withColumn("spans", matches["notes"])
        .drop(*(matches[name] for name in matches.columns))
    )
    remove_spans = partial(_remove_matched_spans, min_bytes, whole_characters)
    return with_computed(
        annotated_df, text, remove_spans, OUTPUTS, more_inputs=["spans"]
    )
