"""Link similar members within groups of any size, without materializing all pairs.

Each task compares the members of a tile in memory and emits a spanning forest, with at most one
link per member. Members that are already connected are not compared again.

A small group fits in one tile. A large group is hash-partitioned into chunks, and its most central
member (the anchor) is replicated to each. Members that connect to the anchor form the core and need
no further comparison with each other. In a group of duplicates the core covers every member, so the
cost is linear. The remaining unmatched members are then compared with all other members in a second
pass, so no link is missed. That pass is quadratic in the number of unmatched members, so callers
can supply their own linking strategy for groups that have many.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.llm import batches
from depotflow.operators.lookups import broadcast_if_small, join_lookup
from depotflow.session import get_default_partition_count
from depotflow.sources.scratch import stage

# Takes a tile's contents and returns a predicate that compares one member with an array of others.
Comparer = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]

# The first pass only needs to find the core, which takes fewer comparisons with small chunks.
_FIRST_PASS_SPLIT = 16
_OUTPUT_ROWS = 10_000


class LargeGroupRule(NamedTuple):
    """Linking strategy for groups with more than ``size`` unmatched members.

    ``link`` receives all members of those groups, along with their ``anchor``.
    """

    size: int
    link: Callable[[DataFrame], DataFrame]


def spanning_links(
    members: DataFrame,
    comparer: Comparer,
    chunk_weight: int,
    crowds: LargeGroupRule | None = None,
) -> DataFrame:
    """Return links (``doc_id``, ``other``) with the same components as each group's similar pairs.

    ``members`` is read several times and must have ``group``, ``doc_id``, the ``content`` to
    compare, its ``weight``, and ``centrality``. Tile weight is at most about twice ``chunk_weight``.
    """
    group_stats = members.groupBy("group").agg(
        F.sum("weight").alias("total"),
        F.max_by("doc_id", F.struct("centrality", F.bitwise_not("doc_id"))).alias(
            "anchor"
        ),
    )
    first_pass_weight = math.ceil(chunk_weight / _FIRST_PASS_SPLIT)
    large_groups = stage(
        group_stats.filter(F.col("total") > first_pass_weight), "large-groups"
    )

    num_chunks = _chunk_count(F.coalesce("total", F.lit(1)), first_pass_weight)
    is_anchor = F.col("doc_id").eqNullSafe(F.col("anchor"))
    tile_ids = F.when(is_anchor, _numbers(num_chunks)).otherwise(
        F.array(_assign_chunk(num_chunks))
    )
    flagged_members = join_lookup(members, large_groups, "group", "left").withColumn(
        "core", is_anchor
    )
    chunk_links = stage(_link_tiles(flagged_members, tile_ids, comparer), "chunk-links")
    links = chunk_links.select("doc_id", "other")
    if large_groups.isEmpty():
        return links

    core = chunk_links.filter("core").select("group", "doc_id", "core").distinct()
    group_members = join_lookup(members, large_groups, "group")
    group_members = group_members.join(
        broadcast_if_small(stage(core, "core-members")), ["group", "doc_id"], "left"
    )
    group_members = group_members.withColumn("core", F.coalesce("core", is_anchor))
    unmatched_stats = group_members.filter("NOT core").groupBy("group")
    unmatched_stats = unmatched_stats.agg(
        F.sum("weight").alias("loose_total"), F.count("*").alias("loose_members")
    )
    unmatched_stats = stage(unmatched_stats, "loose-groups")
    if crowds:
        is_oversized = F.col("loose_members") > crowds.size
        oversized_groups = unmatched_stats.filter(is_oversized)
        unmatched_stats = unmatched_stats.filter(~is_oversized)
        if not oversized_groups.isEmpty():
            links = links.unionByName(
                crowds.link(
                    join_lookup(group_members, oversized_groups, "group", "semi")
                )
            )
    if unmatched_stats.isEmpty():
        return links
    group_members = join_lookup(group_members, unmatched_stats, "group")
    return links.unionByName(
        _link_unmatched_members(group_members, comparer, chunk_weight)
    )


def _link_unmatched_members(
    members: DataFrame, comparer: Comparer, chunk_weight: int
) -> DataFrame:
    """Compare each chunk of unmatched members with every chunk in the same group."""
    unmatched_chunks = _chunk_count(F.col("loose_total"), chunk_weight)
    core_chunks = _chunk_count(F.col("total") - F.col("loose_total"), chunk_weight)
    num_chunks = unmatched_chunks + core_chunks
    chunk_id = F.when(
        F.col("core"), unmatched_chunks + _assign_chunk(core_chunks)
    ).otherwise(_assign_chunk(unmatched_chunks))
    paired_ids = _numbers(F.when(F.col("core"), unmatched_chunks).otherwise(num_chunks))
    tile_ids = F.transform(
        paired_ids,
        lambda other: F.least(chunk_id, other) * num_chunks
        + F.greatest(chunk_id, other),
    )
    return _link_tiles(members, tile_ids, comparer).select("doc_id", "other")


def _link_tiles(members: DataFrame, tile_ids: Column, comparer: Comparer) -> DataFrame:
    """Link non-core members to their component root (``other``), flagging those now in the ``core``."""

    def link_partition(record_batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        buffer, row_count = [], 0
        for (group, _), tile in batches.groups(record_batches, "group", "tile"):
            ids = tile["doc_id"].to_numpy()
            core_start = tile["core"].false_count
            roots = _find_component_roots(
                comparer(tile["content"]), len(ids), core_start
            )
            linked = np.flatnonzero(roots[:core_start] != np.arange(core_start))
            roots = roots[linked]
            buffer.append(
                (
                    np.full(len(linked), group),
                    ids[linked],
                    ids[roots],
                    roots >= core_start,
                )
            )
            if (row_count := row_count + len(ids)) >= _OUTPUT_ROWS:
                yield [np.concatenate(column) for column in zip(*buffer)]
                buffer, row_count = [], 0
        if buffer:
            yield [np.concatenate(column) for column in zip(*buffer)]

    partitioned = (
        members.select(
            "group", F.explode(tile_ids).alias("tile"), "doc_id", "core", "content"
        )
        .repartition(get_default_partition_count(members.sparkSession), "group", "tile")
        .sortWithinPartitions("group", "tile", "core", "doc_id")
    )
    schema = "group long, doc_id long, other long, core boolean"
    return batches.map_batches(partitioned, link_partition, schema)


def _find_component_roots(
    is_similar: Callable[[int, np.ndarray], np.ndarray], size: int, core_start: int
) -> np.ndarray:
    """Return each member's component root: the first core member if any, else the first member.

    Members from index ``core_start`` onward form the core and are already known to be connected.
    """
    roots = np.minimum(np.arange(size), core_start)
    for member in range(min(core_start, size - 1)):
        candidates = member + 1 + np.flatnonzero(roots[member + 1 :] != roots[member])
        if len(candidates) and len(
            matches := candidates[is_similar(member, candidates)]
        ):
            merge_mask = np.zeros(size + 1, np.bool_)
            merge_mask[roots[matches]] = merge_mask[roots[member]] = True
            roots[merge_mask[roots]] = (
                core_start if merge_mask[core_start] else merge_mask.argmax()
            )
    return roots


def _chunk_count(weight: Column, chunk_weight: int) -> Column:
    return F.ceil(weight / chunk_weight)


def _assign_chunk(num_chunks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), num_chunks)


def _numbers(count: Column) -> Column:
    return F.sequence(F.lit(0), count - 1)
