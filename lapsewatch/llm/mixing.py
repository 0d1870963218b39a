"""Mix sources to target weights using Poisson resampling.

A source with a given `size` and a target fraction `weight` of the `budget` has a repetition rate
of `weight * budget / size`. Each document's copy count is drawn from a Poisson distribution with
that mean, by inverse transform sampling on a hash of the document id. Sampling is independent of
partitioning, so task retries produce the same rows, and no source has to be collected in one
place.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from lapsewatch.bounded import local_table
from lapsewatch.llm.batches import column
from lapsewatch.llm.discrete import poisson_cdf
from lapsewatch.llm.joins import broadcast_if_small
from lapsewatch.llm.samples import uniform
from lapsewatch.scratch import materialize
from lapsewatch.session import get_parallelism

# Generate copies in runs of this size, so one document's copies can be spread across tasks.
_COPIES_PER_RUN = 1024


def repetition_rates(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    budget: float | None = None,
    source: str = "source",
    size: Column | None = None,
) -> DataFrame:
    """Return one row per `source` with its `size`, target `weight` and repetition `rate`.

    `size` is the size of each document (default 1); null and negative sizes count as 0. `weights`
    are normalized to sum to 1 over non-empty sources, and omitted sources get weight 0. Without
    `weights`, each source is weighted by its size to the power `1 / temperature`. `budget` is the
    expected size of the mixture and defaults to the input size. Null counts as a separate source.
    """
    if temperature <= 0 or not 0 <= (budget or 0) < math.inf:
        raise ValueError(
            "temperature must be above 0, and budget finite and not negative"
        )
    if not all(0 <= weight < math.inf for weight in (weights or {}).values()):
        raise ValueError("weights must be finite and not negative")
    doc_size = lit(1) if size is None else greatest(size, lit(0))
    sources = materialize(
        documents.groupBy(column(source).cast("string").alias("source")).agg(
            F.sum(doc_size).cast("double").alias("size")
        )
    )
    if weights is None:
        targets = sources.withColumn("weight", F.pow("size", 1 / temperature))
    else:
        schema = {"named": "string", "weight": "double"}
        weights_df = broadcast(
            local_table(documents.sparkSession, weights.items(), schema)
        )
        targets = sources.join(
            weights_df, col("source").eqNullSafe(col("named")), "left"
        )
    raw_weight = coalesce(when(col("size") > 0, col("weight")), lit(0.0))
    total_weight, total_size = targets.agg(F.sum(raw_weight), F.sum("size")).first()
    weight = raw_weight / (total_weight or 1.0)
    rate = try_divide(weight * (total_size if budget is None else budget), "size")
    return targets.select(
        "source", "size", weight.alias("weight"), coalesce(rate, lit(0.0)).alias("rate")
    )


def _inversion_tables(rates: DataFrame) -> DataFrame:
    """Build each source's Poisson CDF, starting at `fewest`, the lowest plausible copy count."""
    return (
        poisson_cdf(rates.filter("rate > 0"), "source", col("rate"))
        .groupBy("source")
        .agg(
            F.min("k").alias("fewest"),
            sort_array(collect_list(when(col("cdf") < 1, col("cdf")))).alias("cdf"),
        )
    )


def _sort_by_shuffle_key(df: DataFrame) -> DataFrame:
    """Sort by `shuffle_key`. Hashes are uniform, so range partitioning needs no sampling pass."""
    n_partitions = get_parallelism(df.sparkSession)
    high_bits = shiftright("shuffle_key", 32) + 2**31
    partition_id = shiftright(high_bits * n_partitions, 32).cast("int")
    return df.repartitionById(n_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )


def mix(
    documents: DataFrame,
    rates: DataFrame,
    source: str = "source",
    doc_id: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Replicate each document at its source's rate and sort the copies into a global random order.

    Adds a zero-based `copy_index` and the sort key `shuffle_key`; input columns with these names
    are replaced. A document is dropped if its sampled count is 0 or its source has no rate. Within
    a source, rows with the same id (including null) get the same count, and each of them is
    replicated. The text is never inspected.
    """
    cdf_lookup = broadcast_if_small(materialize(_inversion_tables(rates)))
    hash_cols = [lit(seed), documents[f"`{doc_id}`"], cdf_lookup["source"]]
    draw = uniform(*hash_cols)
    n_copies = cdf_lookup["fewest"] + F.size(
        F.filter(cdf_lookup["cdf"], lambda prob: prob < draw)
    )
    run_bounds = transform(
        sequence(lit(0), n_copies - 1, lit(_COPIES_PER_RUN)),
        lambda start: array(start, least(start + _COPIES_PER_RUN, n_copies) - 1),
    )
    join_condition = (
        documents[f"`{source}`"].cast("string").eqNullSafe(cdf_lookup["source"])
    )
    runs = (
        documents.join(cdf_lookup, join_condition)
        .withColumn("copy_index", explode(when(n_copies > 0, run_bounds)))
        .withColumn("shuffle_key", xxhash64(*hash_cols))
        .drop(*(cdf_lookup[name] for name in cdf_lookup.columns))
    )
    if not rates.filter(col("rate") > _COPIES_PER_RUN).isEmpty():
        runs = runs.repartition(
            get_parallelism(runs.sparkSession), "shuffle_key", "copy_index"
        )
    run = col("copy_index")
    replicated = runs.withColumn("copy_index", explode(sequence(run[0], run[1])))
    return _sort_by_shuffle_key(
        replicated.withColumn("shuffle_key", xxhash64("shuffle_key", "copy_index"))
    )
