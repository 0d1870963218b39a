"""Tests for the five pipeline stages on known cases. All texts, even toxic ones, are synthetic."""

import random
from collections import Counter
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from lapsewatch.llm import queries
from lapsewatch.scratch import materialize
from tests.llm.corpus import (
    collect_by_id,
    generate_text,
    tokenizer_path,
    with_conflicting_columns,
)
from tests.support import collect_multiset, write_parquet

COLUMNS = dict(
    doc_id="bigint", text="string", lang="string", source="string", n_chars="bigint"
)
TOXIC_IDS = range(0, 200, 10)
COPY, NEAR_COPY, FIRST_QUOTE, SECOND_QUOTE, ONLY_QUOTE, NULL_TEXT, EMPTY_TEXT = range(
    200, 207
)
PASSAGE = generate_text(random.Random(21), 60, "south")


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    rng = random.Random(22)
    path = tmp_path_factory.mktemp("corpus")
    texts = [
        " ".join(f"{word}{i}" for word in generate_text(rng, 80).split())
        for i in range(200)
    ]
    texts = [
        text + " blockhead" * (doc_id in TOXIC_IDS) for doc_id, text in enumerate(texts)
    ]
    prefix = generate_text(rng, 70, "east")
    suffix = generate_text(rng, 70)
    texts += [
        texts[1],
        f"{texts[2]} more",
        f"{prefix}|{PASSAGE}",
        f"{PASSAGE}|{suffix}",
        PASSAGE,
    ]
    rows = [
        (
            doc_id,
            text,
            None,
            [None, "hot", "hot", "cold"][doc_id % 4],
            text and len(text) or 0,
        )
        for doc_id, text in enumerate([*texts, None, ""])
    ]
    write_parquet(path / "documents.parquet", [*rows, rows[3]], COLUMNS)
    labels = [(doc_id, int(doc_id in TOXIC_IDS)) for doc_id in range(150)]
    write_parquet(path / "labels.parquet", labels, {"doc_id": "bigint", "toxic": "int"})
    return str(path)


@pytest.fixture(scope="module")
def results(spark, folder):
    """Run the stages on documents with extra columns and return the outputs by stage name."""
    df = with_conflicting_columns(
        queries.read_table(spark, folder, "documents"), "row", "kept", "copy_index"
    )
    stage_outputs = {"input": df}
    for name, stage in corpus_pipeline.STAGES:
        df = stage_outputs[name] = materialize(stage(spark, df, folder))
    return stage_outputs


def ids(df):
    return Counter(row.doc_id for row in df.collect())


def test_all_stages_except_last_preserve_schema(results):
    *upstream_dfs, _ = results.values()
    for df in upstream_dfs:
        assert df.dtypes == results["input"].dtypes
        assert set(df.select("row", "kept", "copy_index").collect()) == {
            ("theirs",) * 3
        }


def test_toxicity_stage_drops_only_toxic_documents(results):
    assert ids(results["input"]) - ids(results["toxicity"]) == Counter(TOXIC_IDS)


def test_near_duplicates_stage_drops_only_later_duplicates(results):
    dropped_ids = ids(results["toxicity"]) - ids(results["near_duplicates"])
    assert dropped_ids == Counter([3, COPY, NEAR_COPY])


def test_suffix_dedup_stage_keeps_only_first_occurrence_of_passage(results):
    before = collect_by_id(results["near_duplicates"])
    after = collect_by_id(results["suffix_dedup"])
    assert {doc_id for doc_id in before if before[doc_id] != after.get(doc_id)} == {
        SECOND_QUOTE,
        ONLY_QUOTE,
    }
    assert [doc_id for doc_id, row in after.items() if PASSAGE in (row.text or "")] == [
        FIRST_QUOTE
    ]
    assert after[SECOND_QUOTE].text == before[SECOND_QUOTE].text.removeprefix(PASSAGE)
    assert after[SECOND_QUOTE].n_chars == len(after[SECOND_QUOTE].text)
    assert (after[NULL_TEXT].text, after[EMPTY_TEXT].text) == (None, "")
    assert ONLY_QUOTE not in after


def test_sentencepiece_stage_encodes_every_mixture_row(results):
    mixed_rows = collect_multiset(results["source_mixing"])
    assert (
        mixed_rows.keys() < collect_multiset(results["suffix_dedup"]).keys()
        and max(mixed_rows.values()) > 1
    )
    processor = SentencePieceProcessor(model_file=tokenizer_path(queries.PIECE_MODEL))
    expected = [
        (row[0], processor.encode(row[1] or "")) for row in mixed_rows.elements()
    ]
    assert sorted(results["sentencepiece"].select("doc_id", "ids").collect()) == sorted(
        expected
    )


def test_run_matches_staged_output_and_cleans_up_intermediate_checkpoints(
    spark, folder, results
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    encoded_df = corpus_pipeline.run(spark, folder)
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
    assert sorted(encoded_df.collect()) == sorted(results["sentencepiece"].collect())


def test_every_stage_handles_empty_input(spark, folder, results):
    empty_df = results["input"].limit(0)
    assert all(
        stage(spark, empty_df, folder).isEmpty() for _, stage in corpus_pipeline.STAGES
    )
