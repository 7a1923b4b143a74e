"""Exact top-k search by inner product, with block-max pruning.

Pruning is only effective when a block holds similar vectors, so the index sorts the corpus by
similarity, partitions it into shards and stores each shard as blocks. A search has two passes:

1. Each query searches its home zone, the one with the highest-scoring centroid. Its k-th best
   score there becomes the pruning threshold (the floor).
2. It then searches only the remaining zones and blocks whose upper bound meets that threshold.

Small query sets are broadcast to the stored blocks, so only hits are shuffled. Large query sets are
routed to their candidate shards and streamed through them. To mitigate skew, a shard is replicated
once for each additional million queries routed to it.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator, Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotflow.llm import arrays, batches
from depotflow.llm.bisection import Bisection
from depotflow.llm.block_max import BlockIndex, Queries, upper_bounds
from depotflow.operators.combine import union_by_name
from depotflow.operators.lookups import fits_broadcast
from depotflow.session import get_default_partition_count, get_partition_count_for_rows
from depotflow.sources.scratch import stage

BLOCK_VECTORS = 32
SHARD_VECTORS = 32_768
BATCH_QUERIES = 1024
# Shards with more queries than this are salted into lanes that separate tasks can search.
LANE_QUERIES = 1 << 20
# Maximum size of the sample used to fit the shard ordering. Every vector is still indexed.
SAMPLE_BYTES = 8 << 20
# Size limit for the zone map. Adjacent shards share a zone and its bounds as needed to fit.
ZONES_BYTES = 8 << 20

_BLOCKS_TYPE = "shard int, ids array<long>, vectors array<long>, highest array<long>, lowest array<long>"
_HITS_TYPE = "query_id long, vec_id long, score long"


def quantise(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and each ``embedding`` as an integer ``vector`` of ``floor(scale * x)``.

    Embeddings that are null or contain a null, NaN or infinite component are dropped.
    """
    components = F.col("embedding").cast("array<double>")
    is_valid = F.forall(components, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    vector = F.transform(components, lambda x: F.floor(x * scale))
    return embeddings.filter(is_valid).select("vec_id", vector.alias("vector"))


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    *,
    skip_own_id: bool = False,
    block_vectors: int = BLOCK_VECTORS,
    shard_vectors: int = SHARD_VECTORS,
    batch_queries: int = BATCH_QUERIES,
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Ties are
    broken by ascending ``vec_id``, and a query with fewer than ``k`` candidates returns fewer rows,
    possibly none. Rows with a null id, vector or component are dropped. Duplicate ids resolve to
    the vector with the lowest hash. Shorter vectors are zero-padded. Ranks are always exact; scores
    that overflow are clamped to the 64-bit range.
    """
    index = VectorIndex.build(corpus, block_vectors, shard_vectors)
    return index.search(
        queries, k, skip_own_id=skip_own_id, batch_queries=batch_queries
    )


@dataclass(frozen=True)
class ZoneMap:
    """The bounding box and centroid of each zone of ``stride`` consecutive shards."""

    stride: int
    highest: np.ndarray
    lowest: np.ndarray
    centre: np.ndarray

    @property
    def width(self) -> int:
        """The dimensionality of the corpus vectors."""
        return self.centre.shape[1]


@dataclass(frozen=True)
class VectorIndex:
    """A reusable search index over a corpus stored as ``blocks``.

    ``blocks_scored`` counts the query-block pairs that could not be pruned.
    """

    blocks: DataFrame
    shards: int
    zones: Broadcast
    blocks_scored: Accumulator

    @classmethod
    def build(
        cls,
        corpus: DataFrame,
        block_vectors: int = BLOCK_VECTORS,
        shard_vectors: int = SHARD_VECTORS,
    ) -> "VectorIndex":
        """Build the index in one shuffle. See ``top_k`` for the input requirements."""
        spark, (corpus, count, width) = corpus.sparkSession, _vectors(corpus)

        def build_blocks(record_batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for batch in batches.coalesce_batches(record_batches, 2 * shard_vectors):
                vectors = _to_matrix(batch["vector"], width)
                leaves = Bisection(vectors, block_vectors).leaves
                order, sizes = np.concatenate(leaves), np.array(list(map(len, leaves)))
                vectors = vectors[order]
                starts = arrays.offsets(sizes)[:-1]
                bounds = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(
                    vectors, starts
                )
                yield [
                    batch["shard"][: len(sizes)],
                    batches.to_list_array(batch["vec_id"].take(order), sizes),
                    batches.to_list_array(vectors.ravel(), sizes * width),
                    *(
                        batches.to_list_array(bound.ravel(), np.full(len(sizes), width))
                        for bound in bounds
                    ),
                ]

        # Include the id in the partition key so that identical vectors can span multiple shards.
        sort_keys = ["leaf", "along", "vec_id"]
        shards = get_partition_count_for_rows(
            spark, count, (math.ceil(shard_vectors / 16), shard_vectors)
        )
        sharded = (
            _with_locality_keys(corpus, count, width)
            .repartitionByRange(shards, *sort_keys)
            .sortWithinPartitions(*sort_keys)
            .withColumn("shard", F.spark_partition_id())
        )
        blocks = stage(
            batches.map_batches(sharded, build_blocks, _BLOCKS_TYPE), "vector-blocks"
        )
        shards = (blocks.agg(F.max("shard")).first()[0] or 0) + 1
        zones = spark.sparkContext.broadcast(_build_zone_map(blocks, shards, width))
        blocks = blocks.drop("highest", "lowest")
        return cls(blocks, shards, zones, spark.sparkContext.accumulator(0))

    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        skip_own_id: bool = False,
        batch_queries: int = BATCH_QUERIES,
    ) -> DataFrame:
        """Return the top ``k`` matches for each query, as described in ``top_k``."""
        zones = self.zones

        def assign_home_zones(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[list]:
            for batch in _split_batches(record_batches, batch_queries):
                scores = (
                    _to_matrix(batch["vector"], zones.value.width)
                    @ zones.value.centre.T
                )
                yield [*batch.columns, scores.argmax(axis=1)]

        schema = "vec_id long, vector array<long>, home long"
        staged_queries = stage(
            batches.map_batches(_vectors(queries)[0], assign_home_zones, schema),
            "queries",
        )
        run_pass = self._in_place if fits_broadcast(staged_queries) else self._routed
        home_pass = _Pass(
            zones, self.blocks_scored, k, skip_own_id, batch_queries, at_home=True
        )

        null_thresholds = dict.fromkeys(
            ["floor_score", "floor_id"], F.lit(None).cast("long")
        )
        home_hits = stage(
            _rank_top_k(
                run_pass(staged_queries.withColumns(null_thresholds), home_pass), k
            ),
            "first-hits",
        )
        thresholds = home_hits.filter(F.col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS floor_score", "vec_id AS floor_id"
        )
        remaining_hits = run_pass(
            staged_queries.join(thresholds, "vec_id", "left"),
            replace(home_pass, at_home=False),
        )
        return _rank_top_k(home_hits.drop("rank").unionByName(remaining_hits), k)

    def _in_place(self, queries: DataFrame, search_pass: "_Pass") -> DataFrame:
        broadcast_queries = queries.sparkSession.sparkContext.broadcast(
            queries.toArrow().combine_chunks()
        )

        def search_stored_shards(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[list]:
            for (shard,), blocks in batches.groups(record_batches, "shard"):
                zone = np.array([shard // search_pass.zones.value.stride])
                query_batches = _split_batches(
                    broadcast_queries.value.to_batches(), search_pass.batch_queries
                )
                shard_queries = (
                    batch.filter(search_pass.visits(batch, zone)[:, 0])
                    for batch in query_batches
                )
                yield from search_pass.hits(blocks, shard_queries)

        return batches.map_batches(self.blocks, search_stored_shards, _HITS_TYPE)

    def _routed(self, queries: DataFrame, search_pass: "_Pass") -> DataFrame:
        def route_queries(record_batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for batch in _split_batches(record_batches, search_pass.batch_queries):
                zone_mask = search_pass.visits(
                    batch, np.arange(len(search_pass.zones.value.centre))
                )
                yield [
                    *batch.columns,
                    batches.to_list_array(
                        zone_mask.nonzero()[1], zone_mask.sum(axis=1)
                    ),
                ]

        def search_candidate_shards(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[list]:
            groups = batches.stream_groups(record_batches, "shard", "lane", "asks")
            for _, lane_groups in groupby(groups, lambda group: group[0][:2]):
                (*_, is_query), group_batches = next(lane_groups)
                if not is_query:
                    blocks = pa.concat_batches(list(group_batches))
                    yield from search_pass.hits(
                        blocks, (batch for _, group in lane_groups for batch in group)
                    )

        stride = self.zones.value.stride
        schema = f"{queries.schema.toDDL()}, zones array<long>"
        routes = stage(
            batches.map_batches(queries, route_queries, schema), "query-routes"
        )
        routed_queries = routes.select(
            *queries.columns, F.explode("zones").alias("zone")
        )
        # There is one row per searched zone, so ``ZONES_BYTES`` bounds the size of this broadcast.
        lane_counts = routed_queries.groupBy("zone").agg(
            F.ceil(F.count("*") / LANE_QUERIES).alias("lanes")
        )
        lane_counts = F.broadcast(stage(lane_counts, "zone-lanes"))
        routed_queries = routed_queries.join(lane_counts, "zone").selectExpr(
            *queries.columns,
            f"explode(sequence(zone * {stride}, (zone + 1) * {stride} - 1)) AS shard",
            "pmod(xxhash64(vec_id), lanes) AS lane",
            "1 AS asks",
        )
        replicated_blocks = self.blocks.join(
            lane_counts, F.expr(f"shard div {stride} = zone")
        ).selectExpr(
            *self.blocks.columns, "explode(sequence(0, lanes - 1)) AS lane", "0 AS asks"
        )
        copartitioned = (
            union_by_name([replicated_blocks, routed_queries])
            .repartition(
                max(self.shards, get_default_partition_count(queries.sparkSession)),
                "shard",
                "lane",
            )
            .sortWithinPartitions("shard", "lane", "asks")
        )
        return batches.map_batches(copartitioned, search_candidate_shards, _HITS_TYPE)


@dataclass(frozen=True)
class _Pass:
    """Task context for one search pass, over either the home zone (``at_home``) or all others."""

    zones: Broadcast
    blocks_scored: Accumulator
    k: int
    skip_own_id: bool
    batch_queries: int
    at_home: bool

    def visits(self, batch: pa.RecordBatch, zone_ids: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the ``zone_ids`` that each query must search."""
        zones = self.zones.value
        is_home = batch["home"].to_numpy()[:, None] == zone_ids
        if self.at_home:
            return is_home
        queries = _to_queries(batch, zones.width)
        bounds = upper_bounds(
            queries.vectors, zones.highest[zone_ids], zones.lowest[zone_ids]
        )
        meets_threshold = bounds >= queries.floor_score.astype(bounds.dtype)[:, None]
        return ~is_home & (meets_threshold | ~queries.has_floor[:, None])

    def hits(
        self, blocks: pa.RecordBatch, query_batches: Iterable[pa.RecordBatch]
    ) -> Iterator[list]:
        """Yield one shard's top-k hits for a stream of query batches."""
        width = self.zones.value.width
        batch_size = self.batch_queries
        index = _build_block_index(blocks, width)
        for batch in _split_batches(
            batches.coalesce_batches(query_batches, batch_size), batch_size
        ):
            yield index.search(_to_queries(batch, width), self.k, self.skip_own_id)
        self.blocks_scored.add(index.blocks_scored)


def _vectors(df: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the valid vectors deduplicated by id, their count and the maximum dimensionality."""
    typed_df = df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    valid_df = typed_df.dropna().filter(F.forall("vector", lambda x: x.isNotNull()))
    row_count, id_count, width = valid_df.agg(
        F.count("*"), F.count_distinct("vec_id"), F.max(F.size("vector"))
    ).first()
    if id_count < row_count:
        lowest_hash_vector = F.min_by("vector", F.xxhash64("vector"))
        valid_df = valid_df.groupBy("vec_id").agg(lowest_hash_vector.alias("vector"))
    return valid_df, id_count, width or 1


def _with_locality_keys(corpus: DataFrame, count: int, width: int) -> DataFrame:
    """Add sort keys that cluster similar vectors: the tree ``leaf`` and the position ``along`` it."""
    max_sample_rows = max(SAMPLE_BYTES // (8 * width), 1)
    sample_df = corpus.filter(
        F.xxhash64("vec_id") % (count // max_sample_rows + 1) == 0
    ).limit(max_sample_rows)
    sample = _to_matrix(sample_df.toArrow()["vector"].combine_chunks(), width)
    tree = corpus.sparkSession.sparkContext.broadcast(Bisection(sample, BLOCK_VECTORS))

    def assign_locality_keys(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[list]:
        for batch in record_batches:
            yield [
                *batch.columns,
                *tree.value.places(_to_matrix(batch["vector"], width)),
            ]

    schema = "vec_id long, vector array<long>, leaf long, along double"
    return batches.map_batches(corpus, assign_locality_keys, schema)


def _build_zone_map(blocks: DataFrame, shards: int, width: int) -> ZoneMap:
    stride = math.ceil(shards / max(ZONES_BYTES // (3 * 8 * width), 1))
    block_bounds = blocks.select(
        F.expr(f"shard div {stride} AS zone"),
        F.posexplode(F.arrays_zip("highest", "lowest")).alias("dimension", "box"),
    )
    midpoint = F.col("box.highest") / 2 + F.col("box.lowest") / 2
    zone_stats = block_bounds.groupBy("zone", "dimension").agg(
        F.max("box.highest"), F.min("box.lowest"), F.avg(midpoint)
    )
    zone, dimension, *columns = (
        column.to_numpy() for column in zone_stats.toArrow().columns
    )
    matrices = [
        np.zeros((math.ceil(shards / stride), width), column.dtype)
        for column in columns
    ]
    for matrix, values in zip(matrices, columns):
        matrix[zone, dimension] = values
    return ZoneMap(stride, *matrices)


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _split_batches(
    record_batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, size)
        for batch in record_batches
        for start in range(0, batch.num_rows, size)
    )


def _build_block_index(blocks: pa.RecordBatch, width: int) -> BlockIndex:
    ids, vectors = (blocks[name].flatten().to_numpy() for name in ("ids", "vectors"))
    sizes = pc.list_value_length(blocks["ids"]).to_numpy()
    return BlockIndex(ids, vectors.reshape(-1, width), sizes)


def _to_queries(batch: pa.RecordBatch, width: int) -> Queries:
    has_threshold = batch["floor_id"].is_valid().to_numpy(zero_copy_only=False)
    thresholds = (
        pc.fill_null(batch[name], 0).to_numpy() for name in ("floor_score", "floor_id")
    )
    return Queries(
        batch["vec_id"].to_numpy(),
        _to_matrix(batch["vector"], width),
        has_threshold,
        *thresholds,
    )


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Stack vectors, zero-padded or truncated to ``width``. Corpus components beyond it are zero."""
    lengths = pc.list_value_length(vectors).to_numpy()
    value_mask = np.arange(lengths.max(initial=width)) < lengths[:, None]
    matrix = np.zeros(value_mask.shape, np.int64)
    matrix[value_mask] = vectors.flatten().to_numpy()
    return matrix[:, :width]
