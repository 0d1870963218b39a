"""A self-join of documents on the Jaccard similarity of their word shingles.

Identical texts are deduplicated first. Chosen Path then finds candidate groups (`chosen_path`),
which are verified on their full shingle sets (`exact_links`). The classes are the connected
components of the verified links.
"""

from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    sha2,
    struct,
    substring,
    unhex,
)

from lapsewatch.llm.batches import column, with_computed
from lapsewatch.llm.chosen_path import candidate_edges
from lapsewatch.llm.components import connected_components, distinct_edges
from lapsewatch.llm.exact_links import exact_links
from lapsewatch.llm.joins import broadcast_if_small, prepare_for_skew_join
from lapsewatch.llm.shingles import shingle_sets, minhash_sketches
from lapsewatch.scratch import ScratchScope, materialize

_DIGEST_BYTES = 16


@dataclass(frozen=True)
class JoinSettings:
    """Settings for the Jaccard similarity join.

    Documents are linked if their sets of `n_words`-word shingles have a Jaccard similarity of at
    least `threshold`. A pair exactly at the threshold is found with probability `recall`, more
    similar pairs with higher probability, and identical texts always. `bucket_limit` and
    `block_sets` limit the number of sets that one task compares at a time.
    """

    n_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    seed: int = 0
    bucket_limit: int = 2000
    block_sets: int = 500

    def __post_init__(self):
        if not (0.5 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(f"need 0.5 < threshold <= 1 and 0 < recall < 1: {self}")
        if min(self.n_words, self.bucket_limit, self.block_sets) < 1:
            raise ValueError(f"n_words and the limits must be at least 1: {self}")


def _digest(text: Column) -> Column:
    non_null_text = coalesce(text.cast("string"), lit(""))
    return substring(unhex(sha2(non_null_text, 256)), 1, _DIGEST_BYTES)


def _sketch_texts(texts: DataFrame, n_words: int, seed: int) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> list[pa.Array]:
        return [minhash_sketches(batch, n_words, seed)]

    return with_computed(texts, "text", sketch_batch, {"sketch": "array<int>"}).drop(
        "text"
    )


def _group_members(
    texts: DataFrame, sets: DataFrame, groups: DataFrame, n_words: int
) -> DataFrame:
    """Compute the shingles of each distinct text in a candidate group from its first document."""
    leaves = groups.select(col("leader").alias("group"), "node")
    leaders = leaves.select("group", col("group").alias("node")).distinct()
    members = materialize(leaves.unionByName(leaders).join(sets.drop("sketch"), "node"))
    members = broadcast_if_small(members.withColumnRenamed("node", "wanted"))
    matched = (
        texts.join(members, expr("doc_id <=> first_id AND node = wanted"))
        .select("group", "node", "copies", "text")
        .dropDuplicates(["node"])
    )

    def shingle_batch(batch: pa.Array) -> list[pa.Array]:
        return [shingle_sets(batch, n_words)]

    return with_computed(
        matched, "text", shingle_batch, {"shingles": "array<bigint>"}
    ).drop("text")


def _assign_classes(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return each linked text's class id (the minimum document id) and link count per copy."""
    leaders = connected_components(distinct_edges(links.filter("leader < node")))
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked_sets = materialize(
        sets.join(leaders, "node", "left")
        .join(link_counts, "node", "left")
        .select(
            "node",
            "first_id",
            coalesce("leader", "node").alias("leader"),
            (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
        .filter("n_links > 0")
    )
    first_doc = F.min(struct(isnull("first_id"), "first_id", "node"))
    representatives = linked_sets.groupBy("leader").agg(first_doc.alias("first"))
    return linked_sets.join(prepare_for_skew_join(representatives), "leader").select(
        "node",
        col("first.first_id").alias("class_id"),
        "n_links",
        (col("node") == col("first.node")).alias("is_first_text"),
    )


def _similarity_join(
    documents: DataFrame, settings: JoinSettings, text: str, doc_id: str
) -> DataFrame:
    texts = documents.select(
        column(doc_id).alias("doc_id"),
        _digest(column(text)).alias("node"),
        column(text).alias("text"),
    )
    with ScratchScope(documents.sparkSession) as scope:
        sketches = materialize(_sketch_texts(texts, settings.n_words, settings.seed))
        sets = materialize(
            sketches.filter("sketch IS NOT NULL")
            .groupBy("node")
            .agg(
                F.min("doc_id").alias("first_id"),
                count("*").alias("copies"),
                any_value("sketch").alias("sketch"),
            )
        )
        candidates = candidate_edges(
            sets["node", "sketch"],
            settings.threshold,
            settings.recall,
            settings.bucket_limit,
        )
        groups = connected_components(candidates)
        members = materialize(_group_members(texts, sets, groups, settings.n_words))
        threshold = Fraction(settings.threshold).limit_denominator()
        links = materialize(
            exact_links(members, candidates, threshold, settings.block_sets)
        )
        return scope.keep(
            sketches.join(_assign_classes(sets, links), "node", "left").select(
                "doc_id",
                coalesce("class_id", "doc_id").alias("class_id"),
                coalesce("n_links", lit(0)).alias("n_links"),
                "node",
                "is_first_text",
            )
        )


def jaccard_classes(
    documents: DataFrame,
    settings: JoinSettings = JoinSettings(),
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Cluster near duplicates, returning `doc_id`, `class_id` and `n_links` for each document.

    `n_links` counts the other rows that a document is linked to, and `class_id` is the minimum id
    in its connected component.

    A text shorter than a shingle has one shingle. A null text or one without words has no links.
    Duplicate rows are treated like any other identical texts. A null id is returned unchanged, and
    is used as `class_id` only if the class has no other id. Only the text and id columns are read.
    """
    return _similarity_join(documents, settings, text, doc_id).select(
        "doc_id", "class_id", "n_links"
    )


def drop_near_duplicates(
    documents: DataFrame,
    settings: JoinSettings = JoinSettings(),
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Keep exactly one row per class from `jaccard_classes`, choosing one with the minimum id."""
    classes = _similarity_join(documents, settings, text, doc_id).filter("n_links > 0")
    is_first = col("is_first_text") & col("doc_id").eqNullSafe(col("class_id"))
    key_counts = classes.groupBy("doc_id", "node", is_first.alias("is_first")).count()
    id_col = documents[f"`{doc_id}`"]
    text_digest = _digest(documents[f"`{text}`"])

    def filter_documents(keys: DataFrame, how: str) -> DataFrame:
        keys = broadcast_if_small(keys)
        join_condition = id_col.eqNullSafe(keys["doc_id"]) & (
            text_digest == keys["node"]
        )
        return documents.join(keys, join_condition, how)

    unique_docs = filter_documents(
        materialize(key_counts.filter("NOT is_first OR count > 1")), "left_anti"
    )
    duplicate_keys = key_counts.filter("is_first AND count > 1")
    if duplicate_keys.isEmpty():
        return unique_docs
    any_row = any_value(struct(*map(column, documents.columns))).alias("row")
    duplicates = filter_documents(duplicate_keys, "left_semi").groupBy(
        id_col.alias("id"), text_digest
    )
    return unique_docs.union(duplicates.agg(any_row).select("row.*"))
