"""Tests for deobfuscating spaced-out and letterless words. All abusive examples are synthetic."""

import random
from itertools import pairwise

import pytest

from lapsewatch.llm.deobfuscation import Deobfuscator
from lapsewatch.llm.spelling import fit_spelling
from tests.llm.corpus import make_documents, generate_text


@pytest.fixture(scope="module")
def restore(spark):
    rng = random.Random(21)
    texts = [
        f"{generate_text(rng, 200)} {insult}" for insult in ["idiot", "ass", "sot"] * 30
    ]
    deobfuscator = Deobfuscator(fit_spelling(make_documents(spark, texts)))

    def deobfuscate(*input_texts):
        code_points, offsets = deobfuscator.restore(list(input_texts))
        joined = "".join(map(chr, code_points))
        return [" ".join(joined[start:end].split()) for start, end in pairwise(offsets)]

    return deobfuscate


@pytest.mark.parametrize("gap", ["  ", ". ", " - ", "...", "\r\n", " " * 200])
def test_joins_letters_across_gaps_of_any_width(restore, gap):
    assert restore(f"Skavik, {gap.join('id1ot')} nor.", "gren") == [
        "skavik idiot nor",
        "gren",
    ]


def test_splits_on_wider_gap_only_when_spelling_model_agrees(restore):
    assert restore("i d  i o   t", "n o r  i d i o t") == ["idiot", "nor idiot"]
    assert restore("i  d  i  o  t    " * 50) == [" ".join(["idiot"] * 50)]


def test_does_not_join_letters_across_documents(restore):
    assert restore(*"idiot", "") == [*"idiot", ""]


@pytest.mark.parametrize(
    "disguise, word",
    [
        ("@$$", "ass"),
        ("455", "ass"),
        ("(@$$$$)", "ass"),
        ("455!!!", "ass"),
        ("$0+", "sot"),
    ],
)
def test_restores_words_written_entirely_in_leetspeak(restore, disguise, word):
    assert restore(f"Skavik {disguise} nor", disguise) == [f"skavik {word} nor", word]


def test_drops_numbers_and_symbols_that_match_no_word(restore):
    assert restore("nor 2024 $$$ !!! 1999 $20 9245529 ++ gren") == ["nor gren"]
