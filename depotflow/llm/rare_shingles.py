"""Split large clusters of similar but non-duplicate texts, such as pages built from one template.

Signatures cannot distinguish 75% similarity from 80%, so such pages all land in one cluster. Three
exact filters split the cluster without an all-pairs comparison and without false negatives:

- Prefix filter: each text's shingles are sorted by ascending frequency within its cluster. Two
  near-duplicates must share a shingle near the start of both lists (Chaudhuri et al., 2006).
- Positional filter: the overlap is bounded by the shingles remaining from the first shared one,
  and must be large enough for both set sizes (Xiao et al., 2008). Template shingles sort last, so
  this prunes the groups they would form.
- Bitmap filter: texts still grouped under a shingle are compared by parity bitmaps. Shared
  shingles cancel out, so the Hamming distance is a lower bound on the size of the symmetric
  difference (Sandes et al., 2020).
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.llm import arrays, batches
from depotflow.llm.components import connected_components
from depotflow.llm.linking import spanning_links
from depotflow.llm.words import NON_SPACE, TokenizedBatch, split_at_offsets
from depotflow.operators.lookups import broadcast_if_small, join_lookup
from depotflow.sources.scratch import stage

CHUNK_BITMAPS = 4096
CHUNK_BYTES = 2 << 20

_BITS_PER_SHINGLE = 4


def regroup_by_rare_shingles(
    cluster_members: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Split ``spanning_links`` members with text ``content`` into much smaller groups.

    Two members of a group stay together if they share at least ``percent`` of their shingles.
    Members with no possible match are dropped.
    """
    cluster_members = cluster_members.withColumn(
        "member", F.xxhash64("group", "doc_id", "content")
    )
    shingle_sets = stage(
        _build_shingle_sets(cluster_members, shingle_words), "shingle-sets"
    )
    candidates = stage(
        _filter_candidate_prefixes(_prefix_shingles(shingle_sets, percent), percent),
        "rare-shingles",
    )
    memberships = candidates.groupBy("member").agg(
        F.collect_list(F.struct(F.col("shingle").alias("group"), "slack")).alias(
            "groups"
        )
    )
    bitmaps = stage(
        memberships.join(shingle_sets.drop("shingles"), "member"), "set-bitmaps"
    )
    members = bitmaps.select(
        F.col("member").alias("doc_id"),
        F.inline("groups").alias("group", "centrality"),
        F.greatest(F.length("bitmap"), F.lit(CHUNK_BYTES // CHUNK_BITMAPS)).alias(
            "weight"
        ),
        F.struct("bitmap", "size").alias("content"),
    )
    links = spanning_links(
        members, partial(_compare_bitmaps, percent=percent), CHUNK_BYTES
    )

    components = connected_components(links)
    roots = components.select("component_id", "component_id").distinct()
    centrality = bitmaps.select(
        "member", F.array_max("groups.slack").alias("centrality")
    )
    groups = stage(
        components.union(roots).toDF("member", "group").join(centrality, "member"),
        "groups",
    )
    texts = cluster_members.select("member", "doc_id", "weight", "content")
    return stage(
        texts.join(broadcast_if_small(groups), "member").drop("member"),
        "regrouped-texts",
    )


def _build_shingle_sets(cluster_members: DataFrame, shingle_words: int) -> DataFrame:
    """Return each member's set ``size``, parity ``bitmap`` and ``shingles`` hashed with its group."""

    def encode_shingle_sets(record_batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches.slice_batches(record_batches):
            shingles = TokenizedBatch(batch["text"], NON_SPACE).shingles(shingle_words)
            row_indices = arrays.parent_indices(shingles.counts)
            group_ids = batch["group"].to_numpy().view(np.uint64)
            hashes = arrays.combine_hashes(shingles.hashes(), group_ids[row_indices])
            distinct_indices = np.sort(
                arrays.distinct_indices_per_row(hashes, row_indices)
            )
            hashes = hashes[distinct_indices].view(np.int64)
            row_indices = row_indices[distinct_indices]
            sizes = np.bincount(row_indices, minlength=batch.num_rows)

            widths = 1 << np.ceil(
                np.log2(np.maximum(_BITS_PER_SHINGLE * sizes, 64))
            ).astype(int)
            bit_offsets = arrays.offsets(widths)
            bit_counts = np.bincount(
                bit_offsets[row_indices] + hashes % widths[row_indices],
                minlength=bit_offsets[-1],
            )
            bitmaps = split_at_offsets(np.packbits(bit_counts & 1), bit_offsets // 8)
            yield [
                batch["member"],
                sizes,
                bitmaps,
                batches.to_list_array(hashes, sizes),
            ]

    texts = cluster_members.select("member", "group", F.col("content").alias("text"))
    schema = "member long, size long, bitmap binary, shingles array<long>"
    return batches.map_batches(texts, encode_shingle_sets, schema)


def _prefix_shingles(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Return each ``shingle`` that could be the first a ``member`` shares with a near-duplicate.

    For such a match, ``percent`` times the other set's size cannot exceed the member's ``slack``.
    """
    postings = shingle_sets.select(
        "member", "size", F.explode("shingles").alias("shingle")
    )
    shared_shingles = stage(
        postings.groupBy("shingle").count().filter("count > 1"), "shared-shingles"
    )
    by_frequency_desc = F.sort_array(
        F.collect_list(F.struct("count", "shingle")), asc=False
    )
    ranked = (
        join_lookup(postings, shared_shingles, "shingle")
        .groupBy("member", "size")
        .agg(by_frequency_desc["shingle"].alias("shingles"))
        .select("member", "size", F.posexplode("shingles").alias("commoner", "shingle"))
    )
    max_overlap = F.col("commoner").cast("long") + 1
    size = F.col("size")
    slack = max_overlap * (100 + percent) - percent * size
    prefixes = ranked.filter(100 * max_overlap >= percent * size)
    return stage(
        prefixes.select("member", "size", "shingle", slack.alias("slack")),
        "set-prefixes",
    )


def _filter_candidate_prefixes(prefixes: DataFrame, percent: int) -> DataFrame:
    """Prune prefixes by per-shingle size and slack bounds, keeping one shingle per distinct group."""
    bounds = prefixes.groupBy("shingle").agg(
        F.min("size").alias("least_size"), F.max("slack").alias("most_slack")
    )
    bounds = stage(
        bounds.filter(F.col("most_slack") >= percent * F.col("least_size")),
        "best-cases",
    )
    candidates = join_lookup(prefixes, bounds, "shingle").filter(
        (F.col("slack") >= percent * F.col("least_size"))
        & (F.col("most_slack") >= percent * F.col("size"))
    )
    member_checksum = F.sum(F.col("member").cast("decimal(19)")).alias("members")
    distinct_groups = (
        candidates.groupBy("shingle")
        .agg(F.count("*").alias("count"), member_checksum)
        .filter("count > 1")
        .groupBy("count", "members")
        .agg(F.min("shingle").alias("shingle"))
    )
    representatives = stage(distinct_groups.select("shingle"), "distinct-groups")
    return join_lookup(candidates, representatives, "shingle", "semi").select(
        "member", "shingle", "slack"
    )


def _compare_bitmaps(members: pa.StructArray, percent: int) -> Callable:
    """Return a match predicate with no false negatives, XOR-folding bitmaps to the minimum width."""
    bitmaps = [
        np.frombuffer(bitmap, np.uint64)
        for bitmap in members.field("bitmap").to_pylist()
    ]
    width = min(map(len, bitmaps))
    sizes = members.field("size").to_numpy()
    matrix = np.array(
        [np.bitwise_xor.reduce(bitmap.reshape(-1, width)) for bitmap in bitmaps]
    )

    def may_match(member: int, others: np.ndarray) -> np.ndarray:
        hamming_distances = np.bitwise_count(matrix[others] ^ matrix[member]).sum(
            axis=1, dtype=np.int64
        )
        return hamming_distances * (100 + percent) <= (100 - percent) * (
            sizes[member] + sizes[others]
        )

    return may_match
