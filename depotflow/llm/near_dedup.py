"""Near-duplicate detection by min-max hashing (Ji et al., 2013).

A signature stores both the minimum and maximum hash of a document's shingles under each
permutation. Each matches between two documents with a probability equal to their Jaccard
similarity, so a signature of the usual length needs half as many permutations, with no increase in
variance. Candidates are narrowed in three steps, and only the last shuffles any text:

1. Documents that match on a whole signature band share an LSH bucket. Near-duplicates share several
   buckets, so each document skips its few largest ones, which are dominated by boilerplate.
2. Within buckets, documents with sufficiently similar full signatures are linked into clusters. In
   a large group of duplicates, a few representatives replace all the members close to them.
3. Within clusters, links are verified on the full shingle sets, comparing the actual words. A
   cluster with many unmatched texts is first split by its rare shingles.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.llm import arrays, batches, rare_shingles
from depotflow.llm.components import connected_components
from depotflow.llm.corpus import join_findings, unique_column_name
from depotflow.llm.linking import LargeGroupRule, spanning_links
from depotflow.llm.words import (
    NON_SPACE,
    TokenizedBatch,
    split_at_offsets,
    to_utf8_buffer,
)
from depotflow.operators.lookups import broadcast_if_small, join_lookup
from depotflow.sources.scratch import stage

# Chunk sizes for large buckets and clusters; see ``depotflow.llm.linking``.
CHUNK_SIGNATURES = 2048
CHUNK_TEXTS = 1024
CHUNK_BYTES = 2 << 20
# Minimum bucket size at which the document with the lowest id can act as a representative.
FAMILY_SIZE = 64
# Buckets and clusters with more unmatched members than this skip pairwise comparison.
CROWD_SIGNATURES = 8192
CROWD_TEXTS = 1024

_SIGNATURE_ERROR_PROBABILITY = 1e-7
_SHINGLES_IN_CACHE = 1 << 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Documents are linked if the Jaccard similarity of their ``shingle_words``-word shingles is at
    least ``percent``.

    A pair is a candidate if it matches on at least ``shared_bands`` of the ``bands``. With the
    defaults, the false negative rate is one in a million at exactly 80% similarity and one in 18
    billion at 85%. Reduce ``band_values`` when lowering ``percent``.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 64
    band_values: int = 6
    shared_bands: int = 3
    seed: int = 0

    def __post_init__(self):
        if self.bands % 2:
            raise ValueError("bands must be even: half hold minima and half maxima")

    def signatures(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle count and signature (one byte per minimum or maximum)."""
        shingles = TokenizedBatch(texts, NON_SPACE).shingles(self.shingle_words)
        hashes = arrays.mix64(shingles.hashes())
        text_indices = arrays.parent_indices(shingles.counts)
        sizes = np.bincount(
            text_indices[arrays.distinct_indices_per_row(hashes, text_indices)],
            minlength=len(texts),
        )

        # Multiplying by an odd number permutes the 32-bit values.
        permutation_ids = np.arange(
            1, self.bands * self.band_values // 2 + 1, dtype=np.uint64
        )
        multipliers = (
            arrays.combine_hashes(permutation_ids, self.seed).astype(np.uint32) | 1
        )
        values = hashes.astype(np.uint32)
        minima = np.full(
            (len(multipliers), len(texts)), np.iinfo(np.uint32).max, np.uint32
        )
        maxima = np.zeros_like(minima)
        for start in range(0, len(values), _SHINGLES_IN_CACHE):
            block = slice(start, start + _SHINGLES_IN_CACHE)
            text_starts = arrays.run_bounds(text_indices[block])[:-1]
            block_min, block_max = np.empty(
                (2, len(multipliers), len(text_starts)), np.uint32
            )
            for index, multiplier in enumerate(multipliers):
                permuted = values[block] * multiplier
                np.minimum.reduceat(permuted, text_starts, out=block_min[index])
                np.maximum.reduceat(permuted, text_starts, out=block_max[index])
            block_texts = text_indices[block][text_starts]
            minima[:, block_texts] = np.minimum(minima[:, block_texts], block_min)
            maxima[:, block_texts] = np.maximum(maxima[:, block_texts], block_max)

        # Put minima and maxima in separate bands so the values within a band are independent.
        extrema = arrays.mix64(np.vstack([minima, maxima]).astype(np.uint64))
        return sizes, np.ascontiguousarray(extrema.T, np.uint8)

    def compare_signatures(self, members: pa.StructArray, needed: int) -> Callable:
        """Return a predicate for whether two members may match on ``needed`` signature values.

        The check also covers the documents each member represents, whose signatures differ from
        the member's ``signature`` in at most ``radius`` values.
        """
        signatures = members.field("signature")
        radius = members.field("radius").to_numpy()
        matrix = np.frombuffer(to_utf8_buffer(signatures)[0], np.uint8).reshape(
            len(members), -1
        )

        def is_candidate(member: int, others: np.ndarray) -> np.ndarray:
            match_counts = (
                (matrix[others] == matrix[member])
                .view(np.uint8)
                .sum(axis=1, dtype=np.uint16)
            )
            return match_counts + radius[others] + radius[member] >= needed

        return is_candidate

    def compare_texts(self, texts: pa.Array) -> Callable:
        """Return a predicate that checks pairs of ``texts`` against the exact Jaccard threshold."""
        shingles = TokenizedBatch(texts, NON_SPACE).shingles(self.shingle_words)
        encoded_shingles = shingles.phrases().dictionary_encode().indices.to_numpy()
        entries = np.sort(
            arrays.parent_indices(shingles.counts) << 32 | encoded_shingles
        )
        text_indices, shingle_ids = np.divmod(
            entries[arrays.run_bounds(entries)[:-1]], 1 << 32
        )
        sizes = np.bincount(text_indices, minlength=len(texts))

        # Allocate bits only for shingles in multiple texts, since no others can be in an intersection.
        is_shared = np.bincount(shingle_ids) > 1
        bit_indices = (np.cumsum(is_shared) - 1)[
            shingle_ids[is_shared[shingle_ids]]
        ].astype(np.uint64)
        bitsets = np.zeros((len(texts), is_shared.sum() // 64 + 1), np.uint64)
        np.add.at(
            bitsets,
            (text_indices[is_shared[shingle_ids]], bit_indices // 64),
            np.uint64(1) << bit_indices % 64,
        )

        def is_similar(member: int, others: np.ndarray) -> np.ndarray:
            nonzero_blocks = np.flatnonzero(bitsets[member])
            bit_counts = np.bitwise_count(
                bitsets[others[:, None], nonzero_blocks]
                & bitsets[member, nonzero_blocks]
            )
            intersection_sizes = bit_counts.sum(axis=1, dtype=np.int64)
            return 100 * intersection_sizes >= self.percent * (
                sizes[member] + sizes[others] - intersection_sizes
            )

        return is_similar

    def agreement_needed(self) -> int:
        """Return the number of matching signature values that near-duplicates almost always reach."""
        signature_length = self.bands * self.band_values
        threshold = self.percent / 100
        probabilities = (
            math.exp(
                math.log(math.comb(signature_length, matches))
                + matches * math.log(threshold)
            )
            * (1 - threshold) ** (signature_length - matches)
            for matches in range(signature_length + 1)
        )
        return sum(
            cumulative <= _SIGNATURE_ERROR_PROBABILITY
            for cumulative in accumulate(probabilities)
        )


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicates, returning ``n_shingles``, ``component_id`` and ``kept`` per ``doc_id``.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Words
    are split on ASCII whitespace, with A-Z lowercased. A text with too few words forms one shingle;
    a null or blank text has none and is never linked. Long texts are not truncated.

    Rows with a null id are dropped. Rows that share an id are treated as one document, with all of
    their links and their largest shingle count. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").filter(
        "doc_id IS NOT NULL"
    )
    signed = stage(_compute_signatures(docs, similarity), "signatures")
    candidates = stage(
        _find_bucket_candidates(signed.filter("n_shingles > 0"), similarity), "suspects"
    )
    clustered = stage(_cluster_candidates(candidates, similarity), "clusters")

    clustered = clustered.withColumnRenamed("doc_id", "member")
    members = join_findings(docs, F.col("doc_id"), clustered, F.col("member")).select(
        "group",
        "doc_id",
        "centrality",
        F.greatest(F.octet_length("text"), F.lit(CHUNK_BYTES // CHUNK_TEXTS)).alias(
            "weight"
        ),
        F.col("text").alias("content"),
    )
    members = stage(members.distinct(), "cluster-texts")
    link_texts = partial(
        spanning_links, comparer=similarity.compare_texts, chunk_weight=CHUNK_BYTES
    )

    def regroup_and_link(cluster_members: DataFrame) -> DataFrame:
        return link_texts(
            rare_shingles.regroup_by_rare_shingles(
                cluster_members, similarity.shingle_words, similarity.percent
            )
        )

    links = link_texts(members, crowds=LargeGroupRule(CROWD_TEXTS, regroup_and_link))

    shingle_counts = signed.groupBy("doc_id").agg(
        F.max("n_shingles").alias("n_shingles")
    )
    return shingle_counts.join(connected_components(links), "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.isnull("component_id").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    other_versions: DataFrame | None = None,
) -> DataFrame:
    """Drop the rows that ``near_duplicate_groups`` does not keep, leaving the rest unchanged.

    Rows with a null id are kept, and rows that share an id are kept or dropped together.

    ``other_versions`` can supply an alternate ``text`` for some ``doc_id``s, such as the text before
    an edit. A document is then dropped if either version is grouped with any version of a smaller
    id. Its two versions are grouped independently, so they cannot merge two groups.
    """
    if other_versions is None:
        duplicate_ids = (
            near_duplicate_groups(docs, similarity).filter("NOT kept").select("doc_id")
        )
    else:
        duplicate_ids = _find_duplicates_across_versions(
            docs, other_versions, similarity
        )
    join_key = unique_column_name(docs)
    duplicate_ids = stage(duplicate_ids.toDF(join_key), "copies")
    return join_findings(
        docs, F.col("doc_id").cast("long"), duplicate_ids, F.col(join_key), "anti"
    )


def _find_duplicates_across_versions(
    docs: DataFrame, other_versions: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    owner_id = F.col("doc_id").cast("long")
    # An alternate version is identified by its document's id with the sign bit flipped.
    versions = docs.select(
        owner_id.alias("doc_id"), owner_id.alias("owner"), "text"
    ).union(
        other_versions.select(owner_id.bitwiseXOR(F.lit(-(1 << 63))), owner_id, "text")
    )
    duplicate_versions = near_duplicate_groups(versions, similarity).filter("NOT kept")
    grouped = duplicate_versions.select(
        F.explode(F.array("doc_id", "component_id")).alias("doc_id"), "component_id"
    )
    owners = versions.select("doc_id", "owner").distinct()
    grouped = stage(grouped.distinct().join(owners, "doc_id"), "grouped-versions")
    min_owner_ids = stage(
        grouped.groupBy("component_id").agg(F.min("owner").alias("first")), "originals"
    )
    duplicates = join_lookup(grouped, min_owner_ids, "component_id").filter(
        "owner > first"
    )
    return duplicates.select("owner").distinct()


def _compute_signatures(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def compute_batch_signatures(record_batches):
        for batch in batches.slice_batches(record_batches):
            shingle_counts, signatures = similarity.signatures(batch["text"])
            offsets = np.arange(len(signatures) + 1) * signatures.shape[1]
            yield [
                batch["doc_id"],
                shingle_counts,
                split_at_offsets(signatures, offsets),
            ]

    return batches.map_batches(
        docs, compute_batch_signatures, "doc_id long, n_shingles long, signature binary"
    )


def _find_bucket_candidates(
    signed: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return documents that share LSH ``buckets``, with their ``centrality``.

    See ``_with_representatives`` for the remaining output columns.
    """
    band_width = similarity.band_values
    bands = signed.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(similarity.bands - 1)))
    )
    band_bytes = F.substring(
        "signature", F.col("band") * band_width + 1, F.lit(band_width)
    )
    entries = bands.select("doc_id", F.xxhash64("band", band_bytes).alias("bucket"))

    # Very similar documents collide in most bands, so deduplicate buckets with the same members.
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(
            F.count("*").alias("size"),
            F.min("doc_id").alias("lowest"),
            F.sum(F.xxhash64("doc_id").cast("decimal(19)")).alias("members"),
        )
        .filter("size > 1")
        .groupBy("size", "lowest", "members")
        .agg(F.min("bucket").alias("bucket"), F.count("*").cast("int").alias("bands"))
        .drop("members")
    )
    shared_buckets = stage(shared_buckets, "buckets")

    # All documents sort buckets in the same order. The smallest bucket a pair shares therefore comes
    # after all of its other shared bands, and both documents retain it.
    per_band = F.collect_set(
        F.array_repeat(F.struct("size", "bucket", "lowest"), "bands")
    )
    largest_first = F.sort_array(F.flatten(per_band), asc=False)
    retained_buckets = F.slice(
        largest_first, similarity.shared_bands, F.size(largest_first)
    )
    memberships = (
        join_lookup(entries, shared_buckets, "bucket")
        .groupBy("doc_id")
        .agg(
            F.array_distinct(retained_buckets["bucket"]).alias("buckets"),
            F.get(retained_buckets, 0)["lowest"].alias("stand_in"),
            F.sum("size").alias("centrality"),
        )
        .filter(F.size("buckets") > 0)
    )
    candidates = memberships.join(
        signed.select("doc_id", "signature"), "doc_id"
    ).distinct()
    representatives = shared_buckets.filter(F.col("size") >= FAMILY_SIZE).select(
        F.col("lowest").alias("doc_id")
    )
    representatives = signed.join(broadcast_if_small(representatives), "doc_id", "semi")
    return _with_representatives(candidates, representatives, similarity)


def _with_representatives(
    candidates: DataFrame, representatives: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep each proposed ``stand_in`` that is in ``representatives`` and close enough to be linked.

    A represented document takes its representative's ``signature``, and ``radius`` records the
    Hamming distance from its original signature.
    """
    signature_length = similarity.bands * similarity.band_values

    def differs_at(position: Column) -> Column:
        return F.substring("signature", position, F.lit(1)) != F.substring(
            "theirs", position, F.lit(1)
        )

    hamming_distance = F.size(
        F.filter(F.sequence(F.lit(1), F.lit(signature_length)), differs_at)
    )
    is_close = F.col("radius") <= signature_length - similarity.agreement_needed()
    representative_signatures = representatives.selectExpr(
        "doc_id AS stand_in", "signature AS theirs"
    )
    return (
        join_lookup(candidates, representative_signatures, "stand_in", "left")
        .withColumn("radius", F.when(F.isnotnull("theirs"), hamming_distance))
        .select(
            "doc_id",
            "buckets",
            "centrality",
            F.when(is_close, F.col("stand_in")).alias("stand_in"),
            F.when(is_close, F.col("theirs"))
            .otherwise(F.col("signature"))
            .alias("signature"),
            F.when(is_close, F.col("radius")).otherwise(0).alias("radius"),
        )
    )


def _cluster_candidates(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign a cluster id (``group``) to each document whose signature is close to another's."""
    represented = candidates.filter("stand_in IS NOT NULL")
    max_aggs = F.max("radius").alias("radius"), F.max("centrality").alias("centrality")
    representatives = (
        represented.groupBy("stand_in", "signature", "buckets")
        .agg(*max_aggs)
        .withColumn("group", F.explode("buckets"))
        .groupBy(F.col("stand_in").alias("doc_id"), "signature", "group")
        .agg(*max_aggs)
    )
    unrepresented = candidates.filter("stand_in IS NULL").withColumn(
        "group", F.explode("buckets")
    )
    members = unrepresented.select(representatives.columns).union(
        stage(representatives, "stand-ins")
    )
    members = members.withColumns(
        {"weight": F.lit(1), "content": F.struct("signature", "radius")}
    )

    comparer = partial(
        similarity.compare_signatures, needed=similarity.agreement_needed()
    )
    # Treat an oversized bucket as one cluster; the exact text comparison splits it later.
    single_cluster_rule = LargeGroupRule(
        CROWD_SIGNATURES, lambda df: df.selectExpr("doc_id", "anchor AS other")
    )
    links = spanning_links(members, comparer, CHUNK_SIGNATURES, single_cluster_rule)
    non_roots = connected_components(
        links.union(represented.select("doc_id", "stand_in"))
    )
    roots = non_roots.select("component_id", "component_id").distinct()
    centrality = candidates.select("doc_id", "centrality").distinct()
    return non_roots.union(roots).toDF("doc_id", "group").join(centrality, "doc_id")
