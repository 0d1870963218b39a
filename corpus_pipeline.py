"""Five-stage pipeline that converts raw documents to shuffled token IDs.

Each stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory.
Every stage except the last preserves the columns of `docs`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from lapsewatch.llm import jaccard_join, queries, suffix_dedup, toxicity
from lapsewatch.llm.batches import column
from lapsewatch.scratch import ScratchScope, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a model trained on `sf_dir` labels. Keep null and empty texts."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, and all texts without words."""
    return jaccard_join.drop_near_duplicates(docs)


def _with_row_struct(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select `input_cols` plus a `row` struct of all columns, so operators cannot overwrite them."""
    return docs.select(*input_cols, struct(*map(column, docs.columns)).alias("row"))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in earlier documents, update `n_chars` and drop emptied documents."""
    deduped_df = suffix_dedup.remove_repeats(
        _with_row_struct(docs, "doc_id", "text"), whole_characters=True
    )
    text = col("kept").cast("string")
    row = col("row").withField("text", text)
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", length(text).cast(docs.schema["n_chars"].dataType)
        )
    row = when(col("n_removed") > 0, row).otherwise(col("row"))
    filtered_df = deduped_df.filter("n_removed = 0 OR n_removed < n_bytes")
    return filtered_df.select(row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to rebalance sources. Copies keep their `doc_id`."""
    return queries.tempered_mixture(
        _with_row_struct(docs, "doc_id", "source", "text")
    ).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece IDs and check that they decode to the original text."""
    return queries.encode_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("suffix_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with ScratchScope(spark) as scope:
        for _, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return scope.keep(final_stage(spark, docs, sf_dir))
