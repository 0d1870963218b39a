"""SentencePiece encoding and decoding, with token ids matching the `sentencepiece` library.

Each batch of texts is normalized, which replaces spaces with a marker, and split into words at
boundaries that no piece can span. Only distinct words are segmented, in sorted order (see
`piece_lattice`). The library loads the model and normalizes text, but does not segment documents.

When two segmentations of a word tie under a unigram model, the result may differ from the
library's, whose tie-breaking depends on rounding error accumulated over the preceding text.
"""

from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from lapsewatch.errors import DataError
from lapsewatch.llm.arrays import (
    binary_array,
    flatten_bytes,
    list_array,
    to_python_strings,
)
from lapsewatch.llm.batches import column, share, with_computed
from lapsewatch.llm.piece_lattice import Lattice

SPACE_MARK = "▁"

# Larger slices allow more reuse of repeated words and shared prefixes.
_SLICE_BYTES = 4 << 20
_WORD_CACHE_SIZE = 700_000


def _is_bpe(processor: SentencePieceProcessor) -> bool:
    """Detect a BPE model by attempting n-best encoding, which only unigram models support."""
    try:
        processor.nbest_encode_as_ids("a", 1)
    except RuntimeError:
        return True
    return False


def _decode_utf8_lossy(content: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with one U+FFFD."""
    try:
        return content.decode()
    except UnicodeDecodeError:
        escaped = content.decode(errors="surrogateescape")
        return escaped.translate(dict.fromkeys(range(0xDC80, 0xDD00), "�"))


class PieceModel:
    """A SentencePiece unigram or BPE model. Use `load_model` to load one from a file."""

    def __init__(self, processor: SentencePieceProcessor):
        self._processor = processor
        ids, byte_ids, surfaces = {}, {}, []
        for piece_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                byte_ids[surfaces[-1][0]] = piece_id
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(piece.replace(SPACE_MARK, " ").encode())
                ids[piece] = piece_id
        self.pieces = list(ids)
        self._surfaces = pa.array(surfaces, pa.large_binary())
        adds_space = processor.normalize("a").startswith(SPACE_MARK)
        self._opens_with_added_space = np.zeros(len(surfaces), bool)
        self._opens_with_added_space[[ids[p] for p in ids if p[0] == SPACE_MARK]] = (
            adds_space
        )
        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[:, 0x80:0xC0] = False
        for piece_bytes in (piece.encode() for piece in ids):
            self._may_cut[list(piece_bytes[:-1]), list(piece_bytes[1:])] = False
        scores = {
            piece: processor.get_score(piece_id) for piece, piece_id in ids.items()
        }
        self._lattice = Lattice(
            ids, scores, byte_ids, processor.unk_id(), _is_bpe(processor)
        )
        self._recent_words = pa.array([], pa.binary())
        self._recent_ids = pa.array([], pa.list_(pa.int32()))

    def _words(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Normalize and split texts, returning dictionary-encoded words and per-text offsets."""
        raw = texts.cast(pa.binary()).fill_null(b"").to_pylist()
        content, offsets = flatten_bytes(
            pa.array(map(self._processor.normalize, raw), pa.binary())
        )
        is_boundary = np.ones(len(content) + 1, bool)
        is_boundary[1:-1] = self._may_cut[content[:-1], content[1:]]
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        return binary_array(content, bounds).dictionary_encode(), np.searchsorted(
            bounds, offsets
        )

    def _segment(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct words, reusing cached results from recent batches."""
        positions = pc.index_in(self._recent_words, words).fill_null(-1).to_numpy()
        cache_rows = np.full(len(words), -1)
        cache_rows[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        misses = np.flatnonzero(cache_rows < 0)
        misses = misses[pc.sort_indices(words.take(misses)).to_numpy()]
        cache_rows[misses] = len(positions) + np.arange(len(misses))
        ids, ends = array("i"), array("i", [0])
        for word_ids in self._lattice.segment(
            words.take(misses).cast(pa.string()).to_pylist()
        ):
            ids.extend(word_ids)
            ends.append(len(ids))
        cache = pa.concat_arrays(
            [self._recent_ids, list_array(np.asarray(ids), np.asarray(ends))]
        )
        retained_rows = np.flatnonzero(positions < 0)[:_WORD_CACHE_SIZE]
        self._recent_words = pa.concat_arrays(
            [words, self._recent_words.take(retained_rows)]
        )
        self._recent_ids = cache.take(np.append(cache_rows, retained_rows))
        return self._recent_ids[: len(words)]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        words, word_offsets = self._words(texts)
        ids_per_word = self._segment(words.dictionary).take(words.indices)
        ids = ids_per_word.values.to_numpy()
        offsets = ids_per_word.offsets.to_numpy()[word_offsets]
        # Collapse each run of unknown characters into a single unknown token.
        unknown = np.flatnonzero(ids == self._processor.unk_id())
        if len(redundant := np.setdiff1d(unknown[1:][np.diff(unknown) == 1], offsets)):
            ids = np.delete(ids, redundant)
            offsets = offsets - np.searchsorted(redundant, offsets)
        return list_array(ids, offsets)

    def decode(self, id_lists: pa.Array) -> list[str | None]:
        """Decode each id list, returning None if it is null or has a null or out-of-range id."""
        return [self._text_of(ids.values) if ids.is_valid else None for ids in id_lists]

    def _text_of(self, ids: pa.Array) -> str | None:
        piece_ids = ids.fill_null(-1).to_numpy()
        if piece_ids.min(initial=0) < 0 or piece_ids.max(initial=0) >= len(
            self._surfaces
        ):
            return None
        content, offsets = flatten_bytes(self._surfaces.take(ids))
        if not len(content):
            return ""
        first_visible = piece_ids[np.searchsorted(offsets, 0, "right") - 1]
        return _decode_utf8_lossy(
            content[int(self._opens_with_added_space[first_visible]) :].tobytes()
        )


def load_model(path: str) -> PieceModel:
    """Load a `.model` file on the driver. Executors do not need access to the file.

    Raises `DataError` for models with non-standard segmentation, such as user-defined symbols.
    """
    processor = SentencePieceProcessor(model_file=str(path))
    probe_model = PieceModel(processor)
    probes = [piece.replace(SPACE_MARK, " ") for piece in probe_model.pieces]
    actual = probe_model.encode(pa.array(probes)).to_pylist()
    expected = processor.encode(probes)
    if list(map(sorted, actual)) != list(map(sorted, expected)):
        raise DataError(
            f"{path} is neither a plain unigram model nor a plain BPE model"
        )
    return PieceModel(processor)


def encode(
    documents: DataFrame,
    model: PieceModel,
    text_col: str = "text",
    verify: bool = False,
) -> DataFrame:
    """Add the token `ids` of each full text, without BOS/EOS, in one scan without a shuffle.

    If `verify` is set, also add `round_trip`, which is true if the ids decode to the original
    text. Null text is treated as empty and produces no ids. Duplicate rows are preserved, and
    existing columns with the output names are overwritten.
    """
    shared_model = share(documents.sparkSession, model)

    def encode_batch(texts: pa.Array) -> list:
        ids = shared_model.value.encode(texts)
        if not verify:
            return [ids]
        pairs = zip(
            shared_model.value.decode(ids), to_python_strings(texts), strict=True
        )
        return [ids, [decoded == original for decoded, original in pairs]]

    output_types = {"ids": "array<int>"} | ({"round_trip": "boolean"} if verify else {})
    return with_computed(documents, text_col, encode_batch, output_types, _SLICE_BYTES)


def decode(encoded_df: DataFrame, model: PieceModel, ids_col: str = "ids") -> DataFrame:
    """Add or overwrite `text`, which is null for a null list or any null or out-of-range id."""
    shared_model = share(encoded_df.sparkSession, model)

    @arrow_udf("string")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return pa.array(shared_model.value.decode(id_lists), pa.string())

    return encoded_df.withColumn("text", decode_batch(column(ids_col)))
