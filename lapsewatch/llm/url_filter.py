"""URL allowlists and blocklists, stored as a sorted array of 64-bit digests.

Spark hashes the rules and sorts them into shards, each an Arrow file in shared storage. Every
executor fetches the shards once and memory-maps them, so all its workers share one copy and only
the pages that a search touches are read. URLs are looked up in batches by vectorised binary search,
and each digest match is verified against the full key to rule out hash collisions.
"""

import math
import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    lit,
    pmod,
    regexp_extract,
    shiftright,
    substring,
    translate,
    xxhash64,
)

from lapsewatch.errors import DataError
from lapsewatch.llm.arrays import to_python_strings
from lapsewatch.llm.batches import column, with_computed
from lapsewatch.scratch import create_scratch_dir
from lapsewatch.sources.files import FileSystemClient

RULES_SCHEMA = {"host": "string", "path": "string", "verdict": "string"}
ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SPARK_HASH_SEED = 42
_BYTES_PER_ENTRY = 32
# Spark's text writer writes a value's raw bytes on any file system, then appends this line separator.
_SHARD_ENDING = "\n"


def _lower_ascii(text: Column) -> Column:
    return translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def host_and_path(url: Column) -> dict[str, Column]:
    """Extract the ASCII-lowercased host after the first `://`, and the path. Both may be empty."""
    host, path = (
        coalesce(regexp_extract(url, _HOST_AND_PATH, n), lit("")) for n in (1, 2)
    )
    return {"host": _lower_ascii(host), "path": path}


@dataclass(frozen=True)
class RuleIndex:
    """A sharded index of URL rules. Each key is stored in shard `digest mod len(shards)`."""

    shards: tuple[str, ...]
    digest_bits: int
    longest_host: int

    def find(self, keys: set[str]) -> dict[str, dict]:
        """Look up the index entries for `keys`, omitting missing keys. Runs inside a Spark task."""
        lookup_keys = pa.array(list(keys), pa.string())
        hashes = [
            xxhash.xxh64_intdigest(key.encode(), _SPARK_HASH_SEED) for key in keys
        ]
        digests = np.array(hashes, np.uint64).view(np.int64) >> (64 - self.digest_bits)
        entries_by_key = {}
        for shard_id, file_name in enumerate(self.shards):
            mapped_file = pa.memory_map(SparkFiles.get(file_name))
            entries = pa.ipc.open_file(
                mapped_file, mapped_file.size() - len(_SHARD_ENDING)
            ).get_batch(0)
            shard_digests = entries["digest"].to_numpy()
            probes = np.flatnonzero(digests % len(self.shards) == shard_id)
            positions = np.searchsorted(shard_digests, digests[probes], "left")
            ends = np.searchsorted(shard_digests, digests[probes], "right")
            while (pending := positions < ends).any():
                probes = probes[pending]
                positions = positions[pending]
                ends = ends[pending]
                candidates = entries.take(positions)
                matches = candidates.filter(
                    pc.equal(candidates["key"], lookup_keys.take(probes))
                )
                entries_by_key |= {entry["key"]: entry for entry in matches.to_pylist()}
                positions = positions + 1
        return entries_by_key

    def decide(self, targets: list[str]) -> list[tuple[str, str] | None]:
        """Return the highest-precedence (rule, verdict) per host-plus-path, or None if unmatched."""
        hosts = [target.partition("/")[0] for target in targets]
        domains_by_host = {
            host: _candidate_domains(host, self.longest_host) for host in set(hosts)
        }
        domain_entries = self.find(
            {domain for domains in domains_by_host.values() for domain in domains}
        )
        candidates = [
            [
                target[len(host) - len(domain) : len(host) + length]
                for domain in domains_by_host[host]
                if domain in domain_entries
                for length in domain_entries[domain]["path_lengths"]
                if len(host) + length <= len(target)
            ]
            for host, target in zip(hosts, targets, strict=True)
        ]
        entries = self.find({key for keys in candidates for key in keys})
        rules = {key: (key, entry["verdict"]) for key, entry in entries.items()}
        return [
            max(
                (rules[key] for key in keys if key in rules),
                key=_precedence,
                default=None,
            )
            for keys in candidates
        ]


def _candidate_domains(host: str, max_length: int) -> list[str]:
    """Return the host and each parent domain that is short enough to have a rule."""
    suffix = host[-max_length - 1 :]
    return [host, *(suffix[i + 1 :] for i, char in enumerate(suffix) if char == ".")]


def _precedence(rule: tuple[str, str]) -> tuple[int, bool]:
    key, verdict = rule
    return len(key), verdict == BLOCK


def _build_index_entries(rules: DataFrame) -> DataFrame:
    """Build one entry per rule, and one per host listing the path lengths of its rules."""
    valid_rules = rules.select(
        _lower_ascii(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    ).filter(
        ~col("host").contains("/")
        & substring("path", 1, 1).isin("", "/")
        & col("verdict").isin(ALLOW, BLOCK)
    )
    return (
        valid_rules.select(concat("host", "path").alias("key"), "verdict")
        .unionByName(
            valid_rules.select(
                col("host").alias("key"), F.length("path").alias("path_length")
            ),
            allowMissingColumns=True,
        )
        .groupBy("key")
        .agg(
            F.max("verdict").alias("verdict"),
            collect_set("path_length").alias("path_lengths"),
        )
    )


def _serialize_shard(entries: pa.Table) -> bytes:
    sorted_entries = entries.select(
        ["digest", "key", "verdict", "path_lengths"]
    ).sort_by("digest")
    columns = [values.combine_chunks() for values in sorted_entries.columns]
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, sorted_entries.schema) as writer:
        writer.write_batch(pa.record_batch(columns, schema=sorted_entries.schema))
    return sink.getvalue().to_pybytes()


def build_index(
    rules: DataFrame,
    shard_bytes: int = 64 << 20,
    max_index_bytes: int = 16 << 30,
    digest_bits: int = 64,
) -> RuleIndex:
    """Index a `RULES_SCHEMA` table for `filter_urls`. The index is valid until the application ends.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. A null
    path matches every path. Invalid rules (a null host, a path without a leading slash, an unknown
    verdict) are dropped. If duplicate rules conflict, the block rule takes precedence.

    Each shard of about `shard_bytes` is written by the task that sorts it. Each executor stores the
    whole index on local disk, so exceeding `max_index_bytes` raises `DataError`. Reducing
    `digest_bits` causes more hash collisions but never changes a verdict.
    """
    spark = rules.sparkSession
    entries = _build_index_entries(rules)
    index_bytes, longest_host = entries.selectExpr(
        f"coalesce(sum(octet_length(key) + {_BYTES_PER_ENTRY}), 0)",
        "coalesce(max(length(substring_index(key, '/', 1))), 0)",
    ).first()
    if index_bytes > max_index_bytes:
        raise DataError(
            f"the rules need {index_bytes} bytes on each executor; raise max_index_bytes"
        )
    n_shards = max(1, math.ceil(index_bytes / shard_bytes))

    def build_shard(shard_ids: pa.Table, shard_entries: pa.Table) -> pa.Table:
        return shard_ids.append_column("content", [[_serialize_shard(shard_entries)]])

    hashed_df = entries.withColumn(
        "digest", shiftright(xxhash64("key"), 64 - digest_bits)
    )
    shards = (
        spark.range(n_shards)
        .groupBy("id")
        .cogroup(
            hashed_df.withColumn("shard", pmod("digest", lit(n_shards))).groupBy(
                "shard"
            )
        )
        .applyInArrow(build_shard, "id bigint, content binary")
    )
    index_dir = create_scratch_dir(spark, "url-rules")
    index_id = uuid.uuid4().hex
    file_names = tuple(
        f"url-rules-{index_id}-{shard_id}.arrow" for shard_id in range(n_shards)
    )
    writer = shards.select("id", col("content").cast("string")).write.partitionBy("id")
    writer.text(f"{index_dir}/sorted", compression="none", lineSep=_SHARD_ENDING)
    fs = FileSystemClient(spark)
    for shard_id, file_name in enumerate(file_names):
        (part_file,) = fs.names(f"{index_dir}/sorted/id={shard_id}")
        fs.move(
            f"{index_dir}/sorted/id={shard_id}/{part_file}", f"{index_dir}/{file_name}"
        )
        spark.sparkContext.addFile(f"{index_dir}/{file_name}")
    return RuleIndex(file_names, digest_bits, longest_host)


def filter_urls(
    pages: DataFrame, index: RuleIndex, url: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add `host`, `path`, the matched `rule` and the `verdict` to every row, without a shuffle.

    The longest matching rule (host plus path) takes precedence; ties go to a block rule, then to
    the longer host. If no rule matches, `rule` is null and the verdict is `default`. A null URL,
    or one without `://`, has an empty host and path. Duplicate rows are preserved, and input
    columns with the same names as the output columns are replaced.
    """

    def match_rules(targets: pa.Array) -> list[tuple]:
        decisions = index.decide(to_python_strings(targets))
        return list(
            zip(*(decision or (None, default) for decision in decisions), strict=True)
        )

    parsed_df = pages.withColumns(host_and_path(column(url)))
    targets_df = parsed_df.withColumn("rule", concat("host", "path"))
    return with_computed(
        targets_df, "rule", match_rules, {"rule": "string", "verdict": "string"}
    )
