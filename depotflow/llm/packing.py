"""Pack documents into training sequences using first-fit decreasing bin packing.

Each document is split into full-length pieces and a shorter remainder. Documents are assigned to
groups by hash, and Spark sorts each group's pieces by descending length. Each task streams the
pieces and tracks the remaining capacity of each sequence in a tournament tree, so it does not
accumulate token ids in memory.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.llm import arrays, batches, tokenizing
from depotflow.llm.words import to_utf8_buffer
from depotflow.operators.lookups import join_lookup
from depotflow.session import get_default_partition_count
from depotflow.sources.scratch import stage

SEQUENCE_TOKENS = 1024
GROUP_DOCUMENTS = 8192

# Encoding uses 15x the slice size in memory, on top of the tokenizer's own footprint.
_SLICE_BYTES = 2 << 20


class FirstFit:
    """First-fit packer for equal-sized bins, backed by a tournament tree.

    Each node stores the maximum remaining capacity in its subtree. The tree starts with
    ``initial_bins`` leaves and doubles whenever an item does not fit in any bin.
    """

    def __init__(self, size: int, initial_bins: int):
        self._size, self._used = size, 0
        self._numbers: list[int] = []
        self._build([size] * (1 << (initial_bins - 1).bit_length()))

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the first bin that fits it and return the bin id and item offset."""
        if length == self._size:
            return self._next_number(), 0
        if self._room[1] < length:
            self._build(self._room[self._leaves :] + [self._size] * self._leaves)
        capacity, node = self._room, 1
        while node < self._leaves:
            node = 2 * node if capacity[2 * node] >= length else 2 * node + 1

        offset = self._size - capacity[node]
        if offset == 0:
            self._numbers.append(self._next_number())
        bin_id = self._numbers[node - self._leaves]
        capacity[node] -= length
        while node := node // 2:
            capacity[node] = max(capacity[2 * node], capacity[2 * node + 1])
        return bin_id, offset

    def _build(self, leaves: list[int]) -> None:
        self._leaves, self._room = len(leaves), [0] * len(leaves) + leaves
        for node in range(len(leaves) - 1, 0, -1):
            self._room[node] = max(self._room[2 * node], self._room[2 * node + 1])

    def _next_number(self) -> int:
        self._used += 1
        return self._used - 1


def pack_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    group_documents: int = GROUP_DOCUMENTS,
    end_id: int = tokenizing.END_ID,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and assign every piece to a sequence.

    Returns one row per piece: ``doc_id``, its ``start`` in the document, its ``length``, the
    document's ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and ``ids`` as
    little-endian unsigned 32-bit integers. Other columns are dropped.

    A null or empty text yields only the end id, and long texts are never truncated. Every row is
    packed, including those with a null or duplicate ``doc_id``, and heavily duplicated rows are
    spread across all groups. Ties in piece length are broken by hash, so the result depends on the
    rows and ``seed`` but not on the input partitioning.
    """
    num_groups = max(math.ceil(docs.count() / group_documents), 1)
    tokenizer_broadcast = tokenizing.broadcast_tokenizer(docs.sparkSession, tokenizer)

    def tokenize_and_split(record_batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        encoder = tokenizing.encoder_for(tokenizer_broadcast.value)
        for batch in batches.slice_batches(record_batches, _SLICE_BYTES):
            ids, doc_tokens = encoder.encode(batch["text"], end_id)
            piece_counts = -(-doc_tokens // sequence_tokens)
            row_idx = arrays.parent_indices(piece_counts)
            start = arrays.concat_ranges(0, piece_counts) * sequence_tokens
            length = np.minimum(doc_tokens[row_idx] - start, sequence_tokens)
            compact_ids = tokenizing.id_bytes(ids, length, ids.dtype)
            doc_id = batch["doc_id"].take(row_idx)
            group_hash = batch["draw"].take(row_idx)
            yield [doc_id, start, length, doc_tokens[row_idx], group_hash, compact_ids]

    def assign_sequences(record_batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        current_group, packer = None, None
        for batch in record_batches:
            groups = batch["group"].to_numpy()
            lengths = batch["length"].to_numpy()
            placements = []
            for group, length in zip(groups.tolist(), lengths.tolist()):
                if group != current_group:
                    current_group = group
                    packer = FirstFit(sequence_tokens, group_documents)
                placements.append(packer.place(length))
            bin_ids, offsets = np.array(placements).T
            compact_ids, _ = to_utf8_buffer(batch["ids"])
            ids = np.frombuffer(compact_ids, f"u{len(compact_ids) // lengths.sum()}")
            sequence_ids = bin_ids * num_groups + groups
            yield [
                *batch.columns[:4],
                sequence_ids,
                offsets,
                tokenizing.id_bytes(ids, lengths),
            ]

    piece_schema = "doc_id long, start long, length long, doc_tokens long"
    hashed_df = _with_group_draws(docs.select("doc_id", "text"), group_documents, seed)
    pieces_df = (
        batches.map_batches(
            hashed_df, tokenize_and_split, f"{piece_schema}, draw long, ids binary"
        )
        .withColumn("group", F.pmod("draw", F.lit(num_groups)))
        .repartitionById(
            min(num_groups, get_default_partition_count(docs.sparkSession)),
            F.col("group").cast("int"),
        )
        .sortWithinPartitions("group", F.desc("length"), "draw", "start")
    )
    output_schema = f"{piece_schema}, sequence_id long, offset long, ids binary"
    return batches.map_batches(pieces_df, assign_sequences, output_schema)


def assemble_sequences(
    pieces_df: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Concatenate the pieces from ``pack_documents`` into one row per ``sequence_id``.

    ``ids`` is padded to ``sequence_tokens`` unless the sequence's ``n_tokens`` is a power of two,
    in which case it can be batched as is. ``doc_ids`` and ``offsets`` support attention masking.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("parts")
    )
    ids = F.aggregate(
        "parts", F.lit(b""), lambda acc, piece: F.concat(acc, piece["ids"])
    )
    padded_ids = F.rpad(ids, 4 * sequence_tokens, F.lit(pad_id.to_bytes(4, "little")))
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
        F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded_ids).alias("ids"),
    )


def _with_group_draws(docs: DataFrame, group_documents: int, seed: int) -> DataFrame:
    """Add ``draw``, the hash that determines each row's group.

    Duplicate rows would all hash to the same group. To avoid this skew, rows whose id occurs more
    than ``group_documents`` times are collapsed to counts and re-expanded in blocks, with each
    copy's hash salted by its copy number.
    """
    group_hash = F.xxhash64("doc_id", "text", F.lit(seed))
    hashed_df = docs.withColumn("id_hash", F.xxhash64("doc_id"))
    hot_keys_df = (
        hashed_df.groupBy("id_hash").count().filter(F.col("count") > group_documents)
    )
    hot_keys_df = stage(hot_keys_df.select("id_hash"), "crowded-ids")
    if hot_keys_df.isEmpty():
        return docs.withColumn("draw", group_hash)

    block_start = F.col("first")
    last_copy = F.col("count") - 1
    copy_indices = F.sequence(
        block_start, F.least(block_start + group_documents - 1, last_copy)
    )
    salted_df = (
        join_lookup(hashed_df, hot_keys_df, "id_hash", "semi")
        .groupBy("doc_id", "text")
        .count()
        .withColumn(
            "first", F.explode(F.sequence(F.lit(0), last_copy, F.lit(group_documents)))
        )
        .repartition(
            get_default_partition_count(docs.sparkSession), group_hash, block_start
        )
        .withColumn("copy", F.explode(copy_indices))
        .select("doc_id", "text", F.xxhash64(group_hash, "copy").alias("draw"))
    )
    unsalted_df = join_lookup(hashed_df, hot_keys_df, "id_hash", "anti")
    return unsalted_df.select("doc_id", "text", group_hash.alias("draw")).union(
        salted_df
    )
