"""Count exact similarity links within candidate groups without emitting every pair.

A typical group fits in one tile, where a matrix product gives all intersection sizes. A larger
group is split into blocks of bounded size, and each tile compares two blocks. A set is sent only
to tiles in which it has a candidate, so the cost of a long chain is linear in its length. Most
comparisons in a dense group are also pruned, because the Jaccard distance is a metric. With
`d = 1 - threshold`, sets are assigned to zones by their distance from the group's centre:

- core sets, within `d / 2`, form a clique, so their link counts need no comparisons;
- rim sets, within `3d / 2`, are compared with every zone;
- far sets, the remainder, cannot match the core and are not compared with it.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    size,
    when,
    xxhash64,
)

from lapsewatch.llm.components import local_connected_components
from lapsewatch.llm.joins import prepare_for_skew_join
from lapsewatch.scratch import materialize

_LINKS_SCHEMA = "node binary, leader binary, n_links bigint"
_ZONES = _CORE, _RIM, _FAR = range(3)
# For each zone, the zones that it is compared with.
_ZONES_TO_COMPARE = [[_RIM], [_CORE, _RIM, _FAR], [_RIM, _FAR]]
_SHINGLES_PER_SET = 1000
_COLUMN_BATCH_SIZE = 4096


def _intersection_sizes(
    sets: pa.Array, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each pair of `left` and `right` sets.

    The count is not valid for a set paired with itself.
    """
    shingles = sets.flatten().dictionary_encode().indices.to_numpy()
    set_ids = np.repeat(np.arange(len(sets)), sets.value_lengths())
    is_shared = np.bincount(shingles) > 1
    set_ids = set_ids[is_shared[shingles]]
    shingles = shingles[is_shared[shingles]]
    batch_ids, columns = np.divmod(
        np.cumsum(is_shared)[shingles] - 1, _COLUMN_BATCH_SIZE
    )
    counts = np.zeros((len(left), len(right)), np.int64)
    for batch_id in range(batch_ids.max(initial=-1) + 1):
        in_batch = batch_ids == batch_id
        incidence = np.zeros((len(sets), columns[in_batch].max() + 1), np.float32)
        incidence[set_ids[in_batch], columns[in_batch]] = 1
        counts += (incidence[left] @ incidence[right].T).astype(np.int64)
    return counts


def _link_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return each linked set's link count and its component's minimum node within this tile."""
    tile = tile.sort_by("node").combine_chunks().to_batches()[0]
    blocks = tile["block"].to_numpy()
    copies = tile["copies"].to_numpy()
    left, right = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
    )
    sizes = tile["shingles"].value_lengths().to_numpy().astype(np.int64)
    intersection_sizes = _intersection_sizes(tile["shingles"], left, right)
    union_sizes = sizes[left, None] + sizes[right] - intersection_sizes
    linked = (
        intersection_sizes * threshold.denominator >= union_sizes * threshold.numerator
    )
    rows, columns = np.nonzero(
        np.triu(linked, 1) if tile["low"][0] == tile["high"][0] else linked
    )
    src, dst = left[rows], right[columns]
    n_links = np.bincount(np.append(src, dst), copies[np.append(dst, src)], len(tile))
    leaders = local_connected_components(len(tile), src, dst)
    nodes = tile["node"]
    links = {
        "node": nodes,
        "leader": nodes.take(leaders),
        "n_links": n_links.astype(np.int64),
    }
    return pa.table(links).filter(n_links > 0)


def _n_blocks(block_size: int, condition: Column) -> Column:
    """Build an aggregate for the number of blocks needed by the sets matching `condition`.

    A large set occupies several slots in a block.
    """
    slots = greatest(size("shingles") / _SHINGLES_PER_SET, lit(1))
    return ceil(F.sum(when(condition, ceil(slots)).otherwise(0)) / block_size)


def _block_id(n_blocks: Column) -> Column:
    return pmod(xxhash64("node"), n_blocks)


def _with_zones(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each set a `zone` by its Jaccard distance from the group's centre.

    The centre consists of the shingles found in a majority of the sets in the group's first block.
    The choice of centre affects only performance.
    """
    first_block = members.filter(_block_id(col("n_blocks")) == 0)
    sample_sizes = first_block.groupBy("group").agg(count("*").alias("voters"))
    centres = (
        first_block.select("group", explode("shingles").alias("shingle"))
        .groupBy("group", "shingle")
        .count()
        .join(sample_sizes, "group")
        .filter("2 * count > voters")
        .groupBy("group")
        .agg(collect_list("shingle").alias("centre"))
    )
    intersection_size = size(array_intersect("shingles", "centre")).cast("bigint")
    union_size = size("shingles") + size("centre") - col("shared")
    twice_distance = 2 * (union_size - col("shared")) * threshold.denominator
    link_distance = union_size * (threshold.denominator - threshold.numerator)
    zone = (
        when(col("centre").isNull(), _FAR)
        .when(twice_distance <= link_distance, _CORE)
        .when(twice_distance <= 3 * link_distance, _RIM)
        .otherwise(_FAR)
    )
    return (
        members.join(materialize(centres), "group", "left")
        .withColumn("shared", intersection_size)
        .select("group", "node", "copies", "shingles", zone.alias("zone"))
    )


def _find_partner_blocks(blocks: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the `partner` blocks that each set must be compared with.

    A partner block contains a member of one of the set's stars, in a zone it is compared with.
    """
    endpoints = candidates.select(
        explode(array("node", "leader")).alias("node"), "leader"
    )
    stars = materialize(endpoints.distinct().join(blocks, "node"))
    compared_zone = explode(lit(_ZONES_TO_COMPARE)[col("zone")]).alias("zone")
    partners = stars.select(
        "leader", compared_zone, col("block").alias("partner")
    ).distinct()
    return (
        stars.join(prepare_for_skew_join(partners), ["leader", "zone"])
        .select("node", "partner")
        .distinct()
    )


def _split_large_groups(
    members: DataFrame, candidates: DataFrame, threshold: Fraction, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the links within each core, and one row per set and `partner` block to compare."""
    zoned = materialize(_with_zones(members, threshold))
    zone = col("zone")
    in_core = col("zone") == _CORE
    group_stats = zoned.groupBy("group").agg(
        array(*(_n_blocks(block_size, zone == zone_id) for zone_id in _ZONES)).alias(
            "n_blocks"
        ),
        F.min(when(in_core, col("node"))).alias("leader"),
        F.sum(when(in_core, col("copies"))).alias("core_copies"),
    )
    with_stats = zoned.join(materialize(group_stats), "group")
    n_core_links = col("core_copies") - col("copies")
    core_links = with_stats.filter(in_core).select(
        "node", "leader", n_core_links.alias("n_links")
    )

    n_blocks = col("n_blocks")
    block_offsets = array(lit(0), n_blocks[_CORE], n_blocks[_CORE] + n_blocks[_RIM])
    with_blocks = with_stats.withColumn(
        "block", block_offsets[zone] + _block_id(n_blocks[zone])
    )
    partners = _find_partner_blocks(
        with_blocks.select("node", "zone", "block"), candidates
    )
    return core_links, with_blocks.join(partners, "node")


def exact_links(
    members: DataFrame, candidates: DataFrame, threshold: Fraction, block_size: int
) -> DataFrame:
    """Compute `(node, leader, n_links)` from a materialized `(group, node, copies, shingles)` table.

    `candidates` holds the star edges that the groups were built from. A node's `n_links` values
    sum to the total copies of the other sets similar to it. The node-to-leader edges have exactly
    the same connected components as the links.
    """
    sizes = members.groupBy("group").agg(
        _n_blocks(block_size, lit(True)).alias("n_blocks")
    )
    large_groups = materialize(sizes.filter("n_blocks > 1"))
    single_tile_cols = dict.fromkeys(["block", "partner"], lit(0).cast("bigint"))
    tile_rows = members.join(large_groups, "group", "left_anti").withColumns(
        single_tile_cols
    )
    core_links = None
    if not large_groups.isEmpty():
        large_members = members.join(large_groups, "group")
        core_links, tiled = _split_large_groups(
            large_members, candidates, threshold, block_size
        )
        tile_rows = tile_rows.unionByName(tiled.select(*tile_rows.columns))

    def link_tile(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, threshold)

    tile_keys = {"low": least("block", "partner"), "high": greatest("block", "partner")}
    links = (
        tile_rows.withColumns(tile_keys)
        .groupBy("group", *tile_keys)
        .applyInArrow(link_tile, _LINKS_SCHEMA)
    )
    return links if core_links is None else links.unionByName(core_links)
