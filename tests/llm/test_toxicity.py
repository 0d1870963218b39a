"""Toxicity classifier tests, including held-out accuracy. Insults and obfuscations are synthetic."""

import random
import zlib

import pytest

from lapsewatch.llm import queries, toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import pairwise_auc, read_stored_table

LABELS = "doc_id bigint, toxic int"
INSULTS = ["blockhead", "dimwit", "lout"]
OBFUSCATED_INSULTS = {
    "bl0ckh34d": "blockhead",
    "D1MW1T!!!": "dimwit",
    "1out": "lout",
    "d i m w i t": "dimwit",
    "l.o.u.t.": "lout",
    "b l 0 c k h e @ d": "blockhead",
    "looooouuut": "lout",
    "dimmwit": "dimwit",
    "bloockheadd": "blockhead",
    "dimw it": "dimwit",
    "bloc khead": "blockhead",
    "block-head": "blockhead",
    "dim\u200bwit": "dimwit",
    "d*mwit": "dimwit",
    "ｌｏｕｔ": "lout",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(14)
    insults = [INSULTS[n % 3] if n % 5 == 0 else "" for n in range(400)]
    texts = [
        f"{generate_text(rng, 20)} {insult} {generate_text(rng, 20)}"
        for insult in insults
    ]
    labels = [(n, int(bool(insult))) for n, insult in enumerate(insults)]
    labels += [(None, 1), (1, None), (0, 1), (999, 1)]
    documents_df = with_conflicting_columns(
        make_documents(spark, [*texts, *EDGE_CASE_TEXTS]), "toxic", "terms"
    )
    return toxicity.fit(
        documents_df, table(spark, labels, LABELS), max_texts_per_class=200
    )


def test_obfuscated_insults_are_restored_and_detected(spark, model):
    documents_df = make_documents(
        spark, [f"Skavik, {obfuscated} nor." for obfuscated in OBFUSCATED_INSULTS]
    )
    rows_by_id = collect_by_id(
        toxicity.restore(toxicity.score(documents_df, model), model)
    )
    assert [
        (rows_by_id[n].restored, rows_by_id[n].predicted)
        for n in range(len(OBFUSCATED_INSULTS))
    ] == [(f"skavik {insult} nor", 1) for insult in OBFUSCATED_INSULTS.values()]


def test_numbers_and_punctuation_are_not_decoded_as_letters(spark, model):
    documents_df = make_documents(spark, ["Skavik! 2024 norhal$$$ | gren,vik 3.5"])
    assert (
        toxicity.restore(documents_df, model).first().restored
        == "skavik norhal gren vik"
    )


def test_restore_leaves_plain_text_unchanged(spark, model):
    plain_text = generate_text(random.Random(16), 5_000)
    assert (
        toxicity.restore(make_documents(spark, [plain_text]), model).first().restored
        == plain_text
    )


def test_learns_stem_that_is_toxic_only_when_repeated(spark):
    rng = random.Random(17)

    def make_text(n_stems):
        suffixes = ("".join(rng.choices("bcdfghjklm", k=6)) for _ in range(n_stems))
        return " ".join(
            [generate_text(rng, 20), *(f"oaf{suffix}" for suffix in suffixes)]
        )

    train_df = make_documents(
        spark, [make_text(2 if n % 10 == 0 else n % 2) for n in range(600)]
    )
    labels_df = table(spark, [(n, int(n % 10 == 0)) for n in range(600)], LABELS)
    test_df = make_documents(
        spark, ["skavik oafen", "oafen skavik oafen", "oafen skavik oafish"]
    )
    rows_by_id = collect_by_id(
        toxicity.score(test_df, toxicity.fit(train_df, labels_df))
    )
    assert [rows_by_id[n].predicted for n in range(3)] == [0, 0, 1]


def generate_gibberish(rng, n_words):
    return " ".join("".join(rng.choices("bcfjpqxyz", k=9)) for _ in range(n_words))


def fit_with_extra_examples(spark, extra_examples):
    """Fit a model on 400 short texts (20% toxic) plus the (text, label) pairs in `extra_examples`."""
    rng = random.Random(18)
    insults = [INSULTS[n % 3] if n % 5 == 0 else "" for n in range(400)]
    rows = [
        (f"{generate_text(rng, 40)} {insult}", int(bool(insult))) for insult in insults
    ] + extra_examples
    texts, labels = zip(*rows, strict=True)
    return toxicity.fit(
        make_documents(spark, texts), table(spark, enumerate(labels), LABELS)
    )


def test_duplicates_of_long_toxic_text_count_as_one_example(spark):
    long_text = f"{generate_gibberish(random.Random(19), 2_000)} lout"
    duplicates = [long_text] * 60 + [f"{long_text} {'w' * n}" for n in range(1, 61)]
    baseline_model = fit_with_extra_examples(spark, [(long_text, 1)])
    duplicates_model = fit_with_extra_examples(
        spark, [(text, 1) for text in duplicates]
    )
    test_df = make_documents(
        spark, [*INSULTS, long_text, long_text.removesuffix("lout")]
    )
    rows_by_id = collect_by_id(toxicity.score(test_df, duplicates_model))
    assert [rows_by_id[n].predicted for n in range(5)] == [1, 1, 1, 1, 0]
    assert list(duplicates_model.terms) == list(baseline_model.terms)
    assert [*duplicates_model.chances, duplicates_model.leak] == pytest.approx(
        [*baseline_model.chances, baseline_model.leak]
    )


def test_rare_insult_is_retained_among_thousands_of_stronger_terms(spark):
    rng = random.Random(20)
    common_terms = generate_gibberish(rng, 2_000).split()
    toxic_examples = [
        (" ".join(rng.sample(common_terms, len(common_terms))), 1) for _ in range(8)
    ]
    clean_texts = [generate_text(rng, 100) for _ in range(5)]
    paired_examples = [
        row for text in clean_texts for row in [(text, 0), (f"{text} oaf", 1)]
    ]
    fitted_model = fit_with_extra_examples(spark, toxic_examples + paired_examples)
    assert (
        toxicity.score(make_documents(spark, ["skavik oaf"]), fitted_model)
        .first()
        .predicted
        == 1
    )
    assert len(fitted_model.terms) > 5_000


def test_detects_single_insult_at_end_of_very_long_text(spark, model):
    long_text = generate_text(random.Random(15), 150_000)
    rows_by_id = collect_by_id(
        toxicity.score(
            make_documents(spark, [long_text, f"{long_text} l0ut", "a1" * 20_000]),
            model,
        )
    )
    assert [rows_by_id[n].predicted for n in range(3)] == [0, 1, 0]


def test_drop_toxic_preserves_edge_case_rows_duplicates_and_columns(spark, model):
    documents_df = table(
        spark, [(None, text) for text in [*EDGE_CASE_TEXTS, "lout"] * 2]
    )
    clean_df = toxicity.drop_toxic(
        with_conflicting_columns(documents_df, "is_clean", "score"), model
    )
    assert clean_df.drop("text").collect() == [(None, *["theirs"] * 3)] * 2 * len(
        EDGE_CASE_TEXTS
    )
    assert all(
        0 <= row.score < 0.5 for row in toxicity.score(clean_df, model).collect()
    )


def test_empty_input_yields_no_toxic_predictions(spark):
    empty_model = toxicity.fit(table(spark, []), table(spark, [], LABELS))
    assert (
        toxicity.score(make_documents(spark, ["l0ut"]), empty_model).first().predicted
        == 0
    )
    assert toxicity.score(table(spark, []), empty_model).isEmpty()


def test_query_is_accurate_when_held_out_labels_are_flipped(
    spark, sample_shop, tmp_path
):
    larger_data_dir = sample_shop.replace("sf0.01", "sf0.1")
    labels = read_stored_table(larger_data_dir, "labels")
    is_held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    labels.assign(toxic=labels.toxic ^ is_held_out.astype(int)).to_parquet(
        tmp_path / "labels.parquet"
    )
    read_stored_table(larger_data_dir, "documents").to_parquet(
        tmp_path / "documents.parquet", row_group_size=1000
    )
    rows_by_id = collect_by_id(queries.toxicity_scores(spark, str(tmp_path)))
    assert [rows_by_id[n].held_out for n in labels.doc_id] == list(is_held_out)
    test_labels = labels[is_held_out]
    assert (
        pairwise_auc(
            [rows_by_id[n].score for n in test_labels.doc_id], test_labels.toxic
        )
        >= 0.95
    )
    assert (
        test_labels.toxic == [rows_by_id[n].predicted for n in test_labels.doc_id]
    ).mean() >= 0.97
