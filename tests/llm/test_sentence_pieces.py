"""Tests for shared-prefix Viterbi against SentencePiece and brute-force segmentation."""

import random
import struct
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from lapsewatch.llm import queries
from lapsewatch.llm.piece_lattice import Lattice
from lapsewatch.llm.sentence_pieces import decode, encode, load_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    table,
    tokenizer_path,
    with_conflicting_columns,
)
from tests.support import read_stored_table

FRAGMENTS = [*"aeinrst  .=-1\né梦😀▁", "    ", "the", "<s>", "<0x41>"]


@pytest.fixture(scope="module")
def model():
    return load_model(tokenizer_path(queries.PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_path(queries.PIECE_MODEL))


@settings(max_examples=100, deadline=None)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_encode_and_decode_match_library_on_arbitrary_text(model, library, texts):
    ids = model.encode(pa.array(texts))
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    assert model.decode(ids) == [text.replace("▁", " ") for text in texts]


def test_unigram_lattice_finds_maximum_likelihood_segmentation():
    rng = random.Random(9)
    pieces = ["a", "b", "ab", "ba", "bb", "aab", "abab", "bbb"]
    scores = {piece: -rng.uniform(1, 5) for piece in pieces}

    def compute_best_score(word):
        prefixes = (piece for piece in pieces if word.startswith(piece))
        return max(
            (
                scores[prefix] + compute_best_score(word[len(prefix) :])
                for prefix in prefixes
            ),
            default=0,
        )

    lattice = Lattice(
        {piece: i for i, piece in enumerate(pieces)}, scores, {}, 99, is_bpe=False
    )
    words = sorted(
        "".join(word) for length in range(1, 8) for word in product("ab", repeat=length)
    )
    for word, ids in zip(words, lattice.segment(words), strict=True):
        assert "".join(pieces[i] for i in ids) == word
        assert sum(scores[pieces[i]] for i in ids) == pytest.approx(
            compute_best_score(word)
        )
    assert list(lattice.segment(["a?a"])) == [[0, 99, 0]]


def build_unigram_model(scores):
    """Serialize a protobuf model with `<unk>`, the given pieces and default settings."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    unk_piece = encode_field(1, encode_field(1, b"<unk>") + b"\x18\x02")
    pieces = (
        encode_field(
            1, encode_field(1, piece.encode()) + b"\x15" + struct.pack("<f", score)
        )
        for piece, score in scores.items()
    )
    return b"".join([unk_piece, *pieces])


def test_unigram_encoding_matches_library(tmp_path):
    rng = random.Random(23)
    pieces = ["▁", "a", "b", "▁a", "▁ab", "aa", "ab", "ba", "bb", "aab", "abab", "bbb"]
    path = tmp_path / "unigram.model"
    # These scores sum exactly in floating point, so rounding cannot affect tie-breaking.
    path.write_bytes(
        build_unigram_model({piece: -rng.randrange(64, 320) / 64 for piece in pieces})
    )
    texts = ["".join(rng.choices("aaabbb  ?", k=rng.randrange(30))) for _ in range(500)]
    expected = SentencePieceProcessor(model_file=str(path)).encode(texts)
    assert load_model(path).encode(pa.array(texts)).to_pylist() == expected


def test_edge_case_and_long_texts_round_trip(spark, model, library):
    texts = [
        *EDGE_CASE_TEXTS,
        " " * 5001,
        "=" * 4097,
        generate_text(random.Random(10), 60_000, "east"),
    ]
    encoded_df = encode(make_documents(spark, texts), model, verify=True)
    actual = collect_by_id(decode(encoded_df.drop("text"), model))
    assert actual == {
        i: (i, library.encode(text or ""), True, text or "")
        for i, text in enumerate(texts)
    }


def test_literal_whitespace_marker_fails_round_trip_check(spark, model):
    assert (
        not encode(make_documents(spark, ["a▁b"]), model, verify=True)
        .first()
        .round_trip
    )


def test_decode_handles_special_malformed_and_out_of_range_ids(spark, model, library):
    decodable = [[1, 261, 2], [0, 261], [28705, 261], [200, 200, 261], [229, 153, 100]]
    sequences = [*decodable, [], None, [5, None], [32_000], [-1]]
    actual = collect_by_id(
        decode(
            table(spark, enumerate(sequences), "doc_id int, ids array<bigint>"), model
        )
    )
    expected = [*map(library.decode, decodable), "", None, None, None, None]
    assert [actual[i].text for i in range(len(sequences))] == expected


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(
    spark, model, library
):
    df = with_conflicting_columns(
        table(spark, [(None, "a cat")] * 2), "ids", "round_trip"
    )
    encoded_df = encode(df, model).select("ids", "round_trip")
    assert encoded_df.collect() == [(library.encode("a cat"), "theirs")] * 2
    assert decode(encode(table(spark, []), model), model).isEmpty()


def test_query_encodes_every_document(spark, sample_shop, library):
    actual = collect_by_id(queries.document_pieces(spark, sample_shop))
    documents = read_stored_table(sample_shop, "documents")
    expected = zip(documents.doc_id, library.encode(list(documents.text)), strict=True)
    assert actual == {doc_id: (doc_id, ids, len(ids), True) for doc_id, ids in expected}
