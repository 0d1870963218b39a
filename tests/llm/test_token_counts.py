"""Tests for the compiled transducers against the tokenizers library and naive BPE merging."""

import random
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lapsewatch.errors import DataError
from lapsewatch.llm import queries
from lapsewatch.llm.bpe_transducer import N_SYMBOLS, WORD_END, BpeTransducer, Merges
from lapsewatch.llm.token_counts import compile_tokenizer, count_tokens
from lapsewatch.llm.transducers import emitted_counts, table_step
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

FRAGMENTS = [
    *"aeinrstlvdm'' !-3½İΣ\u0301\n",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "'re",
    "'LL",
]


@pytest.fixture(scope="module")
def counter():
    return compile_tokenizer(tokenizer_path(queries.COUNTING_TOKENIZER))


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.COUNTING_TOKENIZER))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


def test_scan_composes_chunks_with_unpredictable_entry_states():
    rng = np.random.default_rng(0)
    transitions = np.stack([rng.permutation(7) for _ in range(3)], axis=1)
    emissions = rng.integers(5, size=(7, 3))
    symbols = rng.integers(3, size=2000)
    state, expected = 0, []
    for symbol in symbols:
        expected.append(emissions[state, symbol])
        state = transitions[state, symbol]
    assert (
        emitted_counts(table_step(transitions, emissions), symbols, 12).tolist()
        == expected
    )


@pytest.mark.parametrize("seed", range(8))
def test_counts_match_naive_bpe_on_random_merge_lists(seed):
    rng, merges = random.Random(seed), []
    inner_tokens = [0, 1]
    final_tokens = [WORD_END, WORD_END + 1]
    while len(merges) < 25:
        if (
            pair := (rng.choice(inner_tokens), rng.choice(inner_tokens + final_tokens))
        ) not in merges:
            (inner_tokens if pair[1] in inner_tokens else final_tokens).append(
                N_SYMBOLS + len(merges)
            )
            merges.append(pair)

    def count_bpe_tokens(tokens):
        while candidates := [
            (merges.index(p), i) for i, p in enumerate(pairwise(tokens)) if p in merges
        ]:
            rank, position = min(candidates)
            tokens = [*tokens[:position], N_SYMBOLS + rank, *tokens[position + 2 :]]
        return len(tokens)

    words = [[*word[:-1], word[-1] + WORD_END] for word in product([0, 1], repeat=9)]
    counts = emitted_counts(BpeTransducer(Merges(merges)).step, np.ravel(words))
    assert counts.reshape(-1, 9).sum(axis=1).tolist() == list(
        map(count_bpe_tokens, words)
    )


@settings(max_examples=60, deadline=None)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_counts_match_library_on_arbitrary_text(counter, library_count, texts):
    assert counter.count(texts).tolist() == list(map(library_count, texts))


def test_counts_match_library_on_edge_case_periodic_and_long_texts(
    spark, counter, library_count
):
    texts = [
        *EDGE_CASE_TEXTS,
        "ab" * 20_001,
        "!" * 9_999,
        generate_text(random.Random(2), 150_000),
    ]
    actual = collect_by_id(count_tokens(make_documents(spark, texts), counter))
    assert [actual[i].n_tokens for i in range(len(texts))] == list(
        map(library_count, texts)
    )


def test_resetting_transducer_does_not_change_counts(library_count):
    uncached_counter = compile_tokenizer(tokenizer_path(queries.COUNTING_TOKENIZER), 0)
    for text in ("unbelievably so", "it's believable"):
        assert uncached_counter.count([text]).tolist() == [library_count(text)]


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark, counter):
    df = with_conflicting_columns(
        table(spark, [(None, "a cat"), (None, "a cat")]), "n_tokens", "column_0"
    )
    counts_df = count_tokens(df, counter)
    assert counts_df.select("n_tokens", "column_0").collect() == [(2, "theirs")] * 2
    assert count_tokens(table(spark, []), counter).isEmpty()


def test_rejects_unsupported_tokenizer():
    with pytest.raises(DataError, match="can be compiled"):
        compile_tokenizer(tokenizer_path("byte_bpe_50k.json"))


def test_query_counts_tokens_for_every_document(spark, sample_shop, library_count):
    actual = collect_by_id(queries.document_token_counts(spark, sample_shop))
    documents = read_stored_table(sample_shop, "documents")
    assert actual == {
        doc_id: (
            doc_id,
            len(text.encode()),
            (n_tokens := library_count(text)),
            n_tokens > 2048,
        )
        for doc_id, text in zip(documents.doc_id, documents.text, strict=True)
    }
