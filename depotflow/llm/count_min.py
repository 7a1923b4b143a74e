"""A count-min sketch (Cormode and Muthukrishnan, 2005) for detecting possible duplicates.

Every item increments one counter in each row of the sketch, and its estimate is the minimum of
those counters. The sketch never underestimates, so an estimate of one proves the item is unique.
Only uniqueness is queried, so each counter is reduced to a single bit once counting is done.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from depotflow.llm import arrays, batches
from depotflow.llm.words import split_at_offsets, to_utf8_buffer
from depotflow.session import get_default_partition_count

ROWS = 3
# At this row width per item, 99% of unique items are identified as unique.
COUNTERS_PER_ITEM = 4
# Caps the final sketch at 32 MB, since it is broadcast.
MAX_COUNTERS = 1 << 28

_SEGMENT_COUNTERS = 1 << 16
_BATCH_ITEMS = 1 << 20


@dataclass(frozen=True)
class CountMin:
    """A sketch of ``ROWS`` by ``width`` counters, stored as a bitmap of those greater than one."""

    width: int
    above_one: np.ndarray

    @classmethod
    def of(cls, digests: DataFrame, max_counters: int = MAX_COUNTERS) -> "CountMin":
        """Build a sketch from a materialised column of SHA-256 digests.

        Overestimates become more likely once the sketch is capped at ``max_counters``. Counter
        increments are shuffled as two-byte offsets and summed per segment of the sketch. Each
        batch emits at most two increments per counter, however frequent the item.
        """
        width = max(min(COUNTERS_PER_ITEM * digests.count(), max_counters // ROWS), 1)
        num_segments = -(-ROWS * width // _SEGMENT_COUNTERS)

        def emit_increments(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for batch in batches.coalesce_batches(batch_iter, _BATCH_ITEMS):
                counters, counts = np.unique(
                    _counter_indices(batch[0], width), return_counts=True
                )
                segment, offset = np.divmod(
                    counters.repeat(np.minimum(counts, 2)), _SEGMENT_COUNTERS
                )
                bounds = arrays.run_bounds(segment)
                yield [
                    segment[bounds[:-1]],
                    split_at_offsets(offset.astype("<u2"), 2 * bounds),
                ]

        def sum_increments(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for (segment,), chunks in batches.stream_groups(batch_iter, "segment"):
                counts = np.zeros(_SEGMENT_COUNTERS, np.int64)
                for chunk in chunks:
                    offsets = np.frombuffer(to_utf8_buffer(chunk["offsets"])[0], "<u2")
                    counts += np.bincount(offsets, minlength=_SEGMENT_COUNTERS)
                yield [
                    [segment],
                    [np.packbits(counts > 1, bitorder="little").tobytes()],
                ]

        increments = (
            batches.map_batches(
                digests, emit_increments, "segment long, offsets binary"
            )
            .repartition(
                min(num_segments, get_default_partition_count(digests.sparkSession)),
                "segment",
            )
            .sortWithinPartitions("segment")
        )
        bitmaps = batches.map_batches(
            increments, sum_increments, "segment long, bits binary"
        )
        above_one = np.zeros((num_segments, _SEGMENT_COUNTERS // 8), np.uint8)
        for segment, bits in bitmaps.collect():
            above_one[segment] = np.frombuffer(bits, np.uint8)
        return cls(width, above_one.ravel())

    def estimates(self, digests: pa.Array) -> np.ndarray:
        """For each digest already in the sketch, return 1 if it is certainly unique, otherwise 2."""
        counters = _counter_indices(digests, self.width)
        return 1 + (self.above_one[counters >> 3] >> (counters & 7) & 1).min(axis=1)


def _counter_indices(digests: pa.Array, width: int) -> np.ndarray:
    """Return each digest's counter index per row, using its 64-bit words as independent hashes."""
    hashes = np.frombuffer(to_utf8_buffer(digests)[0], "<u8").reshape(-1, 4)[:, :ROWS]
    return (hashes % np.uint64(width)).astype(np.int64) + width * np.arange(ROWS)
