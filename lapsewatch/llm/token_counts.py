"""Count tokens with a tokenizer compiled into finite-state transducers.

Tokens are never materialized. One transducer finds the word boundaries defined by the split
pattern. A second, compiled from the BPE merges, counts the tokens completed by each byte of those
words. Both process a whole batch of texts in chunks (see `transducers`).
"""

import json
import re
import unicodedata
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from lapsewatch.errors import DataError
from lapsewatch.llm.arrays import (
    CharacterTable,
    flatten_code_points,
    lengths_to_offsets,
    to_python_strings,
)
from lapsewatch.llm.batches import share, with_computed
from lapsewatch.llm.bpe_transducer import N_SYMBOLS, WORD_END, BpeTransducer, Merges
from lapsewatch.llm.transducers import Step, emitted_counts, table_step

# The pre-tokenizer that the word transducer implements.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_CONTRACTIONS = ["s", "t", "re", "ve", "m", "ll", "d"]
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

# Character classes. The last two are apostrophes that may start a one- or two-letter contraction.
_SPACE, _LETTER, _DIGIT, _OTHER, _OPENS_ONE, _OPENS_TWO = range(6)
# States of the word transducer.
_STATES = _BETWEEN, _IN_LETTERS, _IN_OTHERS, _ONE_TO_GO, _TWO_TO_GO = range(5)

_SLICE_BYTES = 1 << 20


def _word_transducer() -> Step:
    """Build a transducer that emits 1 on each character that starts a word."""
    state_by_class = [
        _BETWEEN,
        _IN_LETTERS,
        _BETWEEN,
        _IN_OTHERS,
        _ONE_TO_GO,
        _TWO_TO_GO,
    ]
    next_states = np.tile(state_by_class, (len(_STATES), 1))
    outputs = np.ones(next_states.shape, np.int8)
    outputs[:, _SPACE] = 0
    for state, classes, target in [
        (_IN_LETTERS, [_LETTER], _IN_LETTERS),
        (_IN_OTHERS, [_OTHER, _OPENS_ONE, _OPENS_TWO], _IN_OTHERS),
        (_ONE_TO_GO, [_LETTER], _BETWEEN),
        (_TWO_TO_GO, [_LETTER], _ONE_TO_GO),
    ]:
        next_states[state, classes], outputs[state, classes] = target, 0
    return table_step(next_states, outputs)


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its byte-level BPE character: itself if visible, else one from U+0100 up."""
    substitutes = map(chr, range(256, 512))
    chars = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in chars
    ]


def _read_merges(model: dict) -> Merges:
    byte_chars = _bytes_to_unicode()
    base_tokens = byte_chars + [
        char + model["end_of_word_suffix"] for char in byte_chars
    ]
    pairs = [
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    ]
    token_ids = {
        token: token_id
        for token_id, token in enumerate(base_tokens + list(map("".join, pairs)))
    }
    if (
        len(token_ids) != N_SYMBOLS + len(pairs)
        or not token_ids.keys() <= model["vocab"].keys()
    ):
        raise DataError(
            "the vocabulary must hold every byte, and make each token by one merge"
        )
    id_pairs = [(token_ids[left], token_ids[right]) for left, right in pairs]
    if any(max(pair) >= token_id for token_id, pair in enumerate(id_pairs, N_SYMBOLS)):
        raise DataError("a merge uses a token that only a later merge makes")
    return Merges(id_pairs)


def _require_supported(config: dict) -> None:
    model = config["model"]
    steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    options = ["single_word", "lstrip", "rstrip", "normalized"]
    if not (
        model.get("type") == "BPE"
        and model.get("end_of_word_suffix")
        and not any(
            map(model.get, ["dropout", "continuing_subword_prefix", "ignore_merges"])
        )
        and (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and [step["type"] for step in steps] == ["Split", "ByteLevel"]
        and (steps[0]["pattern"], steps[0]["behavior"])
        == ({"Regex": SPLIT_PATTERN}, "Removed")
        and steps[0]["invert"]
        and not (steps[1]["add_prefix_space"] or steps[1]["use_regex"])
        and not any(
            token[option] for token in config["added_tokens"] for option in options
        )
    ):
        raise DataError(
            "only lower-casing, byte-level BPE with word ends can be compiled"
        )


class TokenCounter:
    """A compiled tokenizer. Create one with `compile_tokenizer`."""

    def __init__(self, tokenizer: Tokenizer, merges: Merges, max_transducer_bytes: int):
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._added = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._merges = merges
        self._max_transducer_bytes = max_transducer_bytes
        self._transducer: BpeTransducer | None = None
        self._characters = CharacterTable(self._describe)

    def _describe(self, char: str) -> int:
        """Bit-pack a character's lowercase code point and class, per the tokenizer's Unicode tables."""
        lowercase = self._normalizer.normalize_str(char)[0]
        n_letter_splits, n_punct_splits = (
            len(self._pre_tokenizer.pre_tokenize_str(context + lowercase + context))
            for context in "a!"
        )
        char_class = {1: _LETTER, 2: _SPACE}.get(
            n_letter_splits, _OTHER if n_punct_splits == 1 else _DIGIT
        )
        return ord(lowercase) << 3 | char_class

    def _composed(self, text: str) -> str:
        """Run the full normalizer only when a one-to-one character mapping is insufficient."""
        if "İ" not in text and unicodedata.is_normalized("NFC", text):
            return text
        return self._normalizer.normalize_str(text)

    def _symbols(self, passages: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes of all words with end-of-word markers, and each passage's offset."""
        code_points, offsets = flatten_code_points(
            list(map(self._composed, passages)), gap="  "
        )
        char_info = self._characters[code_points]
        lowercase = char_info >> 3
        classes = char_info.astype(np.uint8) & 7
        apostrophes = np.flatnonzero(lowercase == ord("'"))
        for suffix in _CONTRACTIONS:
            matches = [
                lowercase[apostrophes + n] == ord(char)
                for n, char in enumerate(suffix, 1)
            ]
            classes[apostrophes[np.all(matches, axis=0)]] = _OTHER + len(suffix)
        in_word = classes != _SPACE
        ends_word = np.roll(emitted_counts(_word_transducer(), classes)[in_word], -1)
        content = np.frombuffer(
            lowercase[in_word].tobytes().decode("utf-32-le").encode(), np.uint8
        )
        last_bytes = np.flatnonzero(np.roll(content & 0xC0 != 0x80, -1))
        symbols = content.astype(np.int16)
        symbols[last_bytes[ends_word > 0]] += WORD_END
        char_offsets = lengths_to_offsets(
            np.add.reduceat(in_word, offsets[:-1], dtype=np.int32)
        )
        return symbols, np.append(-1, last_bytes)[char_offsets] + 1

    def count(self, texts: list[str]) -> np.ndarray:
        """Return the number of tokens in each text."""
        if (
            self._transducer is None
            or self._transducer.n_bytes > self._max_transducer_bytes
        ):
            self._transducer = BpeTransducer(self._merges)
        split_texts = [self._added.split(text) for text in texts]
        symbols, offsets = self._symbols(
            [passage for passages in split_texts for passage in passages]
        )
        token_offsets = lengths_to_offsets(
            emitted_counts(self._transducer.step, symbols)
        )
        n_passages = np.array([len(passages) for passages in split_texts])
        return (
            np.diff(token_offsets[offsets[lengths_to_offsets(n_passages)]])
            + n_passages
            - 1
        )


def compile_tokenizer(path: str, max_transducer_bytes: int = 128 << 20) -> TokenCounter:
    """Compile a `tokenizers` JSON file. Only the driver needs access to the file.

    A worker resets its transducer once it exceeds `max_transducer_bytes`; counts are unaffected.
    """
    config_json = Path(path).read_text(encoding="utf-8")
    config = json.loads(config_json)
    _require_supported(config)
    merges = _read_merges(config["model"])
    return TokenCounter(Tokenizer.from_str(config_json), merges, max_transducer_bytes)


def count_tokens(
    documents: DataFrame, counter: TokenCounter, text: str = "text"
) -> DataFrame:
    """Add `n_tokens` to every row, in one scan without a shuffle.

    Counts match the `tokenizers` library, excluding BOS and EOS tokens. A special token in the
    text counts as one token. Null text has 0 tokens. Duplicate rows are preserved, and an input
    column named `n_tokens` is replaced.
    """
    shared_counter = share(documents.sparkSession, counter)

    def count_batch(texts: pa.Array) -> list[np.ndarray]:
        return [shared_counter.value.count(to_python_strings(texts))]

    return with_computed(
        documents, text, count_batch, {"n_tokens": "bigint"}, _SLICE_BYTES
    )
