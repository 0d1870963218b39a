"""Queries that run each operator on a full table in a data directory, with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length, sha2, size

from lapsewatch.bounded import local_table
from lapsewatch.errors import InputError
from lapsewatch.llm import (
    jaccard_join,
    language_id,
    mixing,
    neighbours,
    quality,
    sentence_pieces,
    suffix_dedup,
    token_counts,
    toxicity,
    url_filter,
)
from lapsewatch.queries.inputs import location
from lapsewatch.scratch import materialize

# Default URL rules as (host, path, verdict) tuples.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
COUNTING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 2048
N_NEIGHBOURS = 20
QUERY_STRIDE = 20


def _tokenizer_path(name: str, tokenizer_dir: str | None) -> str:
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise InputError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, name)


def _in_fold(fold: int, n_folds: int) -> Column:
    """Test fold membership using the CRC32 of `doc_id`, so other systems can reproduce it."""
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(location(data_dir, name))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page's URL."""
    index = url_filter.build_index(
        local_table(spark, URL_RULES, url_filter.RULES_SCHEMA)
    )
    urls = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.filter_urls(urls, index).drop("url")


URL_VERDICTS_SQL = f"""
WITH rules(host, path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM parsed p
LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    counter = token_counts.compile_tokenizer(
        _tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes")
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", n_bytes, "text"
    )
    counts_df = token_counts.count_tokens(documents, counter).drop("text")
    return counts_df.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and verdict, using rules calibrated per language."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "lang", "text"
    )
    metrics_df = materialize(quality.measure(documents).drop("text"))
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    cutoffs = quality.calibrate(
        metrics_df.join(labels, "doc_id"), good=col("quality") == 1
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    verdicts_df = quality.apply_cutoffs(metrics_df, cutoffs)
    return verdicts_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", "failed_rules"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return jaccard_join.jaccard_classes(read_table(spark, data_dir, "documents"))


def encode_documents(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the SentencePiece ids, token count and round-trip check result for each row."""
    model = sentence_pieces.load_model(_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    encoded_df = sentence_pieces.encode(
        documents.select("doc_id", "text"), model, verify=True
    )
    n_tokens = size("ids").cast("bigint").alias("n_tokens")
    return encoded_df.select("doc_id", "ids", n_tokens, "round_trip")


def document_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document with SentencePiece and check that it round-trips."""
    return encode_documents(read_table(spark, data_dir, "documents"), tokenizer_dir)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, 4)
    )
    input_df = documents.select("doc_id", "held_out", "text", "lang")
    predictions_df = language_id.fit_and_identify(
        input_df, is_training=~col("held_out")
    )
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit a toxicity model, holding out 20% of the labels from training."""
    labels = read_table(spark, data_dir, "labels").filter(~_in_fold(0, 5))
    return toxicity.fit(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    held_out = _in_fold(0, 5).alias("held_out")
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", held_out, "text"
    )
    return toxicity.score(documents, toxicity_model(spark, data_dir)).drop("text")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest neighbours of every 20th vector, and report recall on a sample."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_STRIDE == 0)
    index = neighbours.build_index(embeddings)
    search_params = neighbours.tune(index, queries, N_NEIGHBOURS)
    neighbours_df = neighbours.search(index, queries, N_NEIGHBOURS, search_params)
    return neighbours_df.withColumn("sample_recall", lit(search_params.recall))


def tempered_mixture(documents: DataFrame) -> DataFrame:
    """Resample to the same total size, weighting sources by the square root of their byte count."""
    return mixing.mix(
        documents, mixing.repetition_rates(documents, size=octet_length("text"))
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the documents to rebalance their sources, and assign a global random order."""
    return tempered_mixture(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 50+ bytes and return per-document removal stats and a kept-text digest."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return suffix_dedup.remove_repeats(documents).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
