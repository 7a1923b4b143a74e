"""Sum integer records by key, for writers that each store a subset of the output shards.

Each task pre-aggregates its own records, which removes skew from hot keys. Records are sharded by a
hash of the full key, so shards are evenly sized. ``RowSumAggregator`` uses Spark's
``groupBy().sum()`` for the final aggregation. However, a corpus has nearly as many distinct n-grams
as words, and as rows they take several times its size. When disk space is limited, use
``PackedSumAggregator`` to shuffle them in compressed blocks.
"""

import struct
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.llm import arrays, batches
from depotflow.llm.hash_arrays import shard_of
from depotflow.session import get_default_partition_count

# Equal-length unsigned integer columns: the key columns, followed by the value columns to sum.
Records = list[np.ndarray]
RecordExtractor = Callable[[Iterator[pa.RecordBatch]], Iterable[Records]]

_BLOCKS_TYPE = "shard long, block binary"
_BUFFER_RECORDS = 1 << 20


def key_hashes(keys: Records) -> np.ndarray:
    """Return the hash of each record's key."""
    hashes = np.zeros(len(keys[0]), np.uint64)
    for column in keys:
        hashes = arrays.combine_hashes(hashes, column)
    return hashes


@dataclass(frozen=True)
class RowSumAggregator:
    """Sums records by key into ``shards`` shards, using plain Spark rows.

    ``keys`` and ``amounts`` are the numbers of key columns and value columns.
    """

    keys: int
    amounts: int
    shards: int

    def send(self, df: DataFrame, extract_records: RecordExtractor) -> DataFrame:
        """Extract and pre-aggregate records from ``df``, assigning each to a ``shard``."""

        def pre_aggregate(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for records in _buffer_records(extract_records(batch_iter)):
                hashes, partial_sums = self._by_hash(records)
                columns = shard_of(hashes, self.shards), *partial_sums
                yield [column.astype(np.int64) for column in columns]

        schema = ", ".join(f"{name} long" for name in ("shard", *self._names))
        return batches.map_batches(df, pre_aggregate, schema)

    def add_up(self, partial_sums: DataFrame) -> DataFrame:
        """Sum the output of ``send``. Input already partitioned by shard needs no extra shuffle."""
        value_cols = self._names[self.keys :]
        key_cols = partial_sums.drop(*value_cols).columns
        return partial_sums.groupBy(key_cols).agg(
            *(F.sum(name).alias(name) for name in value_cols)
        )

    def receive(self, shard: pa.RecordBatch) -> tuple[np.ndarray, Records]:
        """Return a shard's sorted, distinct key hashes and their summed records. Runs in a task."""
        records = [shard[name].to_numpy().view(np.uint64) for name in self._names]
        hashes = key_hashes(records[: self.keys])
        order = np.argsort(hashes)
        return hashes[order], [_downcast(column[order]) for column in records]

    @property
    def _names(self) -> list[str]:
        return [f"column{index}" for index in range(self.keys + self.amounts)]

    def _by_hash(self, records: Records) -> tuple[np.ndarray, Records]:
        hashes = key_hashes(records[: self.keys])
        order = np.argsort(hashes)
        hashes = hashes[order]
        starts = arrays.run_bounds(hashes)[:-1]
        return hashes[starts], self._summed(records, order, starts)

    def _summed(
        self, records: Records, order: np.ndarray, starts: np.ndarray
    ) -> Records:
        keys = [column[order[starts]] for column in records[: self.keys]]
        values = (column[order] for column in records[self.keys :])
        return keys + [
            _downcast(np.add.reduceat(column, starts, dtype=np.uint64))
            for column in values
        ]


@dataclass(frozen=True)
class PackedSumAggregator(RowSumAggregator):
    """Sums records by key using compressed blocks, at about five bytes per record.

    Each row packs a task's records for one shard. To keep blocks large, a task writes at most
    ``fan_out`` at a time. With more shards than that, records are first shuffled to an intermediate
    shard near their target, where they are partially aggregated and shuffled again.
    """

    fan_out: int = 256

    def send(self, df: DataFrame, extract_records: RecordExtractor) -> DataFrame:
        first_stride, *relay_strides = self._strides()

        def emit_blocks(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[list]:
            return self._blocks(
                extract_records(batch_iter),
                first_stride,
                TaskContext.get().partitionId(),
            )

        return reduce(
            self._relayed,
            relay_strides,
            batches.map_batches(df, emit_blocks, _BLOCKS_TYPE),
        )

    def add_up(self, partial_sums: DataFrame) -> DataFrame:
        return partial_sums

    def receive(self, shard: pa.RecordBatch) -> tuple[np.ndarray, Records]:
        return self._by_hash(_concat_records(map(_unpack, shard["block"])))

    def _strides(self) -> list[int]:
        """Return the number of adjacent shards a record can be routed to at each shuffle stage."""
        strides = [1]
        while strides[0] * self.fan_out < self.shards:
            strides.insert(0, strides[0] * self.fan_out)
        return strides

    def _relayed(self, blocks: DataFrame, stride: int) -> DataFrame:
        def reaggregate(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for (shard,), group in batches.groups(batch_iter, "shard"):
                yield from self._blocks(map(_unpack, group["block"]), stride, shard)

        shuffled = blocks.repartition(
            get_default_partition_count(blocks.sparkSession), "shard"
        )
        return batches.map_batches(
            shuffled.sortWithinPartitions("shard"), reaggregate, _BLOCKS_TYPE
        )

    def _blocks(
        self, stream: Iterable[Records], stride: int, source_id: int
    ) -> Iterator[list]:
        """Pre-aggregate records and yield compressed blocks with their destination shards.

        The destination depends only on the key and ``source_id``, so retries route identically.
        """
        compressor = zstandard.ZstdCompressor(level=1)
        for records in _buffer_records(stream):
            # Sort by the first column so that it delta-encodes to small values.
            first_col = records[0].astype(np.uint64)
            hashes = key_hashes(records[: self.keys])
            bits = int(first_col.max()).bit_length()
            order = np.argsort(
                first_col << np.uint64(64 - bits) | hashes >> np.uint64(bits)
            )
            starts = arrays.run_bounds(hashes[order])[:-1]
            records = self._summed(records, order, starts)

            shard_groups = shard_of(hashes[order[starts]], self.shards) // stride
            order = np.argsort(_downcast(shard_groups), kind="stable")
            records, shard_groups = [column[order] for column in records], shard_groups[
                order
            ]
            bounds = arrays.run_bounds(shard_groups)
            base_shards = shard_groups[bounds[:-1]].astype(np.int64) * stride
            chunks = (
                [column[start:stop] for column in records]
                for start, stop in pairwise(bounds)
            )
            blocks = [_pack(chunk, compressor) for chunk in chunks]
            yield [
                base_shards + source_id % np.minimum(stride, self.shards - base_shards),
                blocks,
            ]


def _buffer_records(stream: Iterable[Records]) -> Iterator[Records]:
    buffer, size = [], 0
    for records in stream:
        buffer.append([_downcast(column) for column in records])
        if (size := size + len(records[0])) >= _BUFFER_RECORDS:
            batch = _concat_records(buffer)
            buffer = []
            size = 0
            yield batch
    if size:
        yield _concat_records(buffer)


def _concat_records(chunks: Iterable[Records]) -> Records:
    return [np.concatenate(column) for column in zip(*chunks)]


def _downcast(column: np.ndarray) -> np.ndarray:
    return column.astype(np.min_scalar_type(int(column.max(initial=0))), copy=False)


def _pack(records: Records, compressor: zstandard.ZstdCompressor) -> bytes:
    """Compress each byte plane of each column as a separate block with its own statistics."""
    deltas = records[0].copy()
    deltas[1:] -= records[0][:-1]
    columns = [_downcast(column) for column in (deltas, *records[1:])]
    widths = bytes(column.itemsize for column in columns)
    frame = compressor.compressobj(size=sum(widths) * len(deltas))
    chunks = [struct.pack("B", len(widths)), widths]
    for column in columns:
        for plane in column.view(np.uint8).reshape(len(deltas), -1).T:
            chunks.append(frame.compress(plane.tobytes()))
            chunks.append(frame.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*chunks, frame.flush()])


def _unpack(value: pa.Scalar) -> Records:
    block = value.as_py()
    widths = block[1 : 1 + block[0]]
    payload = zstandard.decompress(block[1 + len(widths) :])
    planes = np.frombuffer(payload, np.uint8).reshape(sum(widths), -1)
    deltas, *other_columns = (
        np.ascontiguousarray(planes[start:stop].T).view(f"u{stop - start}").ravel()
        for start, stop in pairwise(arrays.offsets(list(widths)))
    )
    return [_downcast(np.cumsum(deltas, dtype=np.uint64)), *other_columns]
