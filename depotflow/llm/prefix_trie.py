"""Build a trie of conversations to measure the savings from training on shared prefixes once.

A node is a distinct prefix of turns, identified by a chained SHA-256 digest. Texts are hashed
map-side and never shuffled. A count-min sketch of the digests then proves most prefixes unique.
Every extension of a unique prefix is also unique, so these tails become nodes without aggregation.
Only potentially shared prefixes are grouped by digest.

There is no level-by-level traversal. Each conversation shares its path with a lower-id conversation
down to some depth, its *fork*, and is the lowest-id member of all its deeper nodes. The fork alone
determines its contribution to the subtree of each node on its path, so subtree totals are simple
sums over members. Partial aggregation before the shuffle avoids skew at the root and at common
first turns.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotflow.llm import arrays, batches
from depotflow.llm.count_min import MAX_COUNTERS, CountMin
from depotflow.operators.lookups import join_lookup
from depotflow.sources.scratch import stage

_ROOT_DIGEST = bytes(32)
# A node's conversation ids are collected in pieces, each covering an id range of this size.
_IDS_PER_PIECE = 1 << 14
# The parent node's lowest member id. Valid on the row of the node's own lowest-id member.
_PARENT_ID_EXPR = (
    "CASE depth WHEN 0 THEN NULL WHEN fork_depth + 1 THEN fork_first ELSE conv_id END"
)


@dataclass(frozen=True)
class PrefixTrie:
    """A trie's ``nodes``, with ``endings`` mapping each ``conv_id`` to its terminal ``node``.

    A node's members are the conversations that start with its prefix. A subtree includes its root.

    ==================  ==========================================================================
    ``node``            digest of the node's turns
    ``conv_id``         lowest member id; together with ``depth``, also identifies the node
    ``depth``           number of turns; 0 for the root
    ``parent_conv_id``  the parent's ``conv_id``, or null for the root
    ``n_convs``         number of members
    ``n_ends``          number of members that end at this node
    ``n_children``      number of distinct next turns
    ``n_leaves``        number of leaf nodes in the subtree
    ``saved_tokens``    sum over the subtree of the code points in each node's last text, counted
                        once per member except the first
    ==================  ==========================================================================
    """

    nodes: DataFrame
    endings: DataFrame


def build_trie(
    turns_df: DataFrame,
    conv_ids_df: DataFrame | None = None,
    max_counters: int = MAX_COUNTERS,
) -> PrefixTrie:
    """Build a trie from ``turns_df``, which has ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are equal if their roles and full texts match, with null treated as empty. They are
    ordered by ``turn``, nulls first, with ties broken by content digest. A duplicate row counts as
    another turn. Rows with a null ``conv_id`` and extra columns are ignored. ``conv_ids_df`` may
    list additional conversations, which have no turns and end at the root. If there are no
    conversations, the trie has no nodes.

    ``max_counters`` caps the sketch size. A more saturated sketch causes more prefixes to be
    grouped, but does not change the result.
    """
    prefixes_df = stage(_build_prefixes(turns_df, conv_ids_df), "prefixes")
    sketch = CountMin.of(prefixes_df.select("node"), max_counters)
    marked_df = stage(_mark_unique_prefixes(prefixes_df, sketch), "screened-prefixes")

    shared_df = marked_df.filter("tail_step IS NULL")
    forks_df = stage(_find_branch_nodes(shared_df), "forks")
    shared_nodes_df = stage(
        _shared_nodes(shared_df.join(forks_df, "conv_id")), "shared-nodes"
    )

    # Only the first node of a unique tail needs a join to find its parent's lowest member id.
    tail_starts_df = marked_df.filter("tail_step = 0").join(forks_df, "conv_id", "left")
    tail_rest_df = marked_df.filter("tail_step > 0")
    unique_nodes_df = _unique_nodes(tail_starts_df, _PARENT_ID_EXPR).union(
        _unique_nodes(tail_rest_df, "conv_id")
    )
    endings_df = marked_df.filter("is_last").select("conv_id", "node")
    return PrefixTrie(unique_nodes_df.unionByName(shared_nodes_df), endings_df)


def nodes_with_ending_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, a digest of the sorted, comma-joined ids ending there.

    SHA-256 cannot be split across tasks, so the ids are sorted and serialized in parallel pieces.
    Each node's pieces are then hashed incrementally, with only one batch in memory at a time.
    """

    def hash_pieces(record_batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        current_node = hasher = None
        for batch in record_batches:
            completed = []
            for node, piece in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
                if node == current_node:
                    hasher.update(b"," + piece)
                    continue
                if current_node:
                    completed.append((current_node, hasher.hexdigest()))
                current_node, hasher = node, hashlib.sha256(piece)
            if completed:
                yield list(zip(*completed))
        if current_node:
            yield [[current_node], [hasher.hexdigest()]]

    is_shared_terminal = (F.col("n_convs") > 1) & (F.col("n_ends") > 0)
    shared_terminals_df = trie.nodes.filter(is_shared_terminal)
    joined_ids = F.array_join(
        F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
    )
    piece_start = F.col("conv_id") - F.pmod("conv_id", F.lit(_IDS_PER_PIECE))
    pieces_df = (
        join_lookup(trie.endings, shared_terminals_df.select("node"), "node", "semi")
        .groupBy("node", piece_start.alias("piece"))
        .agg(joined_ids.cast("binary").alias("ids"))
        .repartition("node")
        .sortWithinPartitions("node", "piece")
    )
    digests_df = batches.map_batches(
        pieces_df, hash_pieces, "node binary, ends_sha256 string"
    )

    ending_id = F.when(F.col("n_ends") > 0, F.col("conv_id").cast("string")).otherwise(
        ""
    )
    other_nodes_df = trie.nodes.filter(~is_shared_terminal).withColumn(
        "ends_sha256", F.sha2(ending_id, 256)
    )
    return other_nodes_df.unionByName(shared_terminals_df.join(digests_df, "node"))


def _build_prefixes(turns_df: DataFrame, conv_ids_df: DataFrame | None) -> DataFrame:
    """Return ``node``, text ``length`` and running ``total`` per conversation and ``depth``."""
    conv_id = F.col("conv_id").cast("long").alias("conv_id")
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    content_hash = F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text), 256))
    hashed_turns_df = turns_df.select(
        conv_id, "turn", content_hash.alias("content"), F.length(text).alias("length")
    )
    roots_df = turns_df.select(conv_id)
    if conv_ids_df is not None:
        roots_df = roots_df.union(conv_ids_df.select(conv_id))

    turn_window = Window.partitionBy("conv_id").orderBy(
        F.isnotnull("content"), "turn", "content"
    )
    ordered_df = (
        hashed_turns_df.unionByName(roots_df.distinct(), allowMissingColumns=True)
        .filter("conv_id IS NOT NULL")
        .select(
            "conv_id",
            (F.row_number().over(turn_window) - 1).alias("depth"),
            F.isnull(F.lead("conv_id").over(turn_window)).alias("is_last"),
            F.coalesce("length", F.lit(0)).alias("length"),
            "content",
        )
        .sortWithinPartitions("conv_id", "depth")
    )

    def chain_digests(record_batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        node, total = _ROOT_DIGEST, 0
        for batch in record_batches:
            nodes, totals = [], []
            for turn_hash, length in zip(
                batch["content"].to_pylist(), batch["length"].to_pylist()
            ):
                node = (
                    _ROOT_DIGEST
                    if turn_hash is None
                    else hashlib.sha256(node + turn_hash).digest()
                )
                total = 0 if turn_hash is None else total + length
                nodes.append(node)
                totals.append(total)
            yield [*batch.columns[:4], nodes, totals]

    output_schema = "conv_id long, depth long, is_last boolean, length long, node binary, total long"
    return batches.map_batches(ordered_df, chain_digests, output_schema)


def _mark_unique_prefixes(prefixes_df: DataFrame, sketch: CountMin) -> DataFrame:
    """Add ``tail_step``: turns since the first provably unique prefix, or null before one."""
    sketch_broadcast = prefixes_df.sparkSession.sparkContext.broadcast(sketch)
    sentinel_depth = np.iinfo(np.int64).max

    def add_tail_steps(record_batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in record_batches:
            depth = batch["depth"].to_numpy()
            unique_depth = np.where(
                sketch_broadcast.value.estimates(batch["node"]) == 1,
                depth,
                sentinel_depth,
            )
            run_lengths = np.diff(arrays.run_bounds(batch["conv_id"].to_numpy()))
            tail_step = depth - np.repeat(
                arrays.reduce_rows(np.minimum, unique_depth, run_lengths), run_lengths
            )
            yield [*batch.columns, pa.array(tail_step, mask=tail_step < 0)]

    return batches.map_batches(
        prefixes_df, add_tail_steps, f"{prefixes_df.schema.toDDL()}, tail_step long"
    )


def _find_branch_nodes(shared_df: DataFrame) -> DataFrame:
    """Return the deepest node each ``conv_id`` shares with a lower id, and its ``has_leaf`` flag.

    ``has_leaf`` is true for the lowest-id conversation that ends at a leaf. The lowest member id
    never decreases along a path, so its maximum is the value at the fork.
    """
    nodes_df = shared_df.groupBy("node").agg(
        F.min("conv_id").alias("first"),
        F.bool_or(~F.col("is_last")).alias("has_children"),
        F.count("*").alias("members"),
    )
    nodes_df = stage(nodes_df.filter("members > 1").drop("members"), "first-members")
    has_lower_member = (F.col("first") < F.col("conv_id")).eqNullSafe(True)
    ends_without_leaf = F.col("is_last") & (
        has_lower_member | F.col("has_children").eqNullSafe(True)
    )
    return (
        join_lookup(shared_df, nodes_df, "node", "left")
        .groupBy("conv_id")
        .agg(
            F.max(F.when(has_lower_member, F.col("depth")).otherwise(-1)).alias(
                "fork_depth"
            ),
            F.max(F.when(has_lower_member, F.col("total"))).alias("fork_total"),
            F.max(F.when(has_lower_member, F.col("first"))).alias("fork_first"),
            (~F.bool_or(ends_without_leaf)).alias("has_leaf"),
        )
    )


def _shared_nodes(members_df: DataFrame) -> DataFrame:
    aggregations = {
        "conv_id": "min(conv_id)",
        "parent_conv_id": f"min_by({_PARENT_ID_EXPR}, conv_id)",
        "n_convs": "count(*)",
        "n_ends": "count_if(is_last)",
        "n_children": "count_if(NOT is_last AND depth >= fork_depth)",
        "n_leaves": "count_if(has_leaf)",
        "saved_tokens": "sum(if(depth <= fork_depth, fork_total - total + length, 0))",
    }
    return members_df.groupBy("node", "depth").agg(
        *(F.expr(expr).alias(name) for name, expr in aggregations.items())
    )


def _unique_nodes(prefixes_df: DataFrame, parent_id_expr: str) -> DataFrame:
    return prefixes_df.selectExpr(
        "node",
        "conv_id",
        "depth",
        f"{parent_id_expr} AS parent_conv_id",
        "1L AS n_convs",
        "bigint(is_last) AS n_ends",
        "bigint(NOT is_last) AS n_children",
        "1L AS n_leaves",
        "0L AS saved_tokens",
    )
