"""Lookup tables from 64-bit hashes to integer rows, stored as sorted arrays in memory-mapped files.

A table is written one shard at a time, with shards assigned to files round-robin. Shard layout:

==========  ====================================================================================
buckets     the start offset for each hash prefix; a bucket holds 8 to 16 hashes
hashes      the next 32 bits of each hash, in ascending order
codes       the dictionary code (row index) of each hash, in 1, 2 or 4 bytes
rows        the distinct rows, which are few, since most n-grams have the same small counts
==========  ====================================================================================

Each entry takes five or six bytes. The false positive rate is below one in 250 million lookups.
The file footer stores the offsets of these arrays for each of its shards.

Each task writes one file, so the file count grows with the table. Lookups incur overhead for each
memory map they access, so workers group large numbers of files into a few mapped volumes.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa

from depotflow.llm import arrays, shared_files

MAX_VOLUMES = 256
SHARDS_PER_FILE = 8

_OFFSETS = ("buckets_at", "hashes_at", "codes_at", "rows_at")
_DIRECTORY = np.dtype(
    [(name, "<i8") for name in ("bits", "entries", "code_bytes", *_OFFSETS)]
)


def shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Assign each hash to a shard based on its low-order bits."""
    return hashes.astype(np.uint32) % np.uint32(shards)


@dataclass(frozen=True)
class HashTable:
    """A sharded, file-backed hash table with ``width`` values per row."""

    folder_uri: str
    name: str
    shards: int
    width: int

    @property
    def files(self) -> int:
        """The file count. Shard ``s`` is in file ``s % files``, up to ``SHARDS_PER_FILE`` per file."""
        return self._volumes * -(-self.shards // (self._volumes * SHARDS_PER_FILE))

    @contextmanager
    def writer(self, file_idx: int) -> Iterator[Callable]:
        """Yield a function that appends a shard to the file, given its id, sorted hashes and columns."""
        directory = np.zeros(self._shards_per_file, _DIRECTORY)

        def write_array(values: np.ndarray) -> int:
            """Write an array padded to a multiple of the row size, and return its start offset."""
            offset = stream.tell()
            stream.write(values.tobytes() + bytes(-values.nbytes % (8 * self.width)))
            return offset

        def append_shard(
            shard: int, hashes: np.ndarray, values: list[np.ndarray]
        ) -> None:
            bits = max(len(hashes).bit_length() - 4, 0)
            bucket, remainder = _split_hashes(hashes, np.uint64(bits))
            bucket_offsets = np.searchsorted(bucket, np.arange((1 << bits) + 1)).astype(
                "<u4"
            )
            codes, rows = _distinct_rows(values)
            offsets = map(write_array, (bucket_offsets, remainder, codes, rows))
            directory[shard // self.files] = (
                bits,
                len(hashes),
                codes.itemsize,
                *offsets,
            )

        with shared_files.create(self._uri(file_idx)) as stream:
            # This zero row is the default for missing hashes and the only bucket of an empty shard.
            write_array(np.zeros(self.width, np.int64))
            yield append_shard
            stream.write(
                bytes(-directory.nbytes % (8 * self.width)) + directory.tobytes()
            )

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the row for each hash, returning zeros for missing hashes."""
        slot, volume = np.divmod(
            shard_of(hashes, self.shards), np.uint32(self._volumes)
        )
        order = np.argsort(volume.astype(np.uint16), kind="stable")
        hashes = hashes[order]
        slot = slot[order].astype(np.int64)
        volume = volume[order]
        rows = np.empty((len(order), self.width), np.int64)
        inverse_order = np.empty_like(order)
        for start, stop in pairwise(arrays.run_bounds(volume)):
            mapped = _cached_memory_map(
                self, range(volume[start], self.files, self._volumes)
            )
            rows[start:stop] = mapped.get(hashes[start:stop], slot[start:stop])
        inverse_order[order] = np.arange(len(order))
        return rows.take(inverse_order, axis=0)

    def contents(self, file_idx: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each shard in a file, yield its distinct rows and the number of hashes per row."""
        with shared_files.open_file(self._uri(file_idx)) as stream:
            content = stream.read_buffer()
        return _Volume(
            content, [content.size], self._shards_per_file, self.width
        ).contents()

    @property
    def _volumes(self) -> int:
        return min(self.shards, MAX_VOLUMES)

    @property
    def _shards_per_file(self) -> int:
        return -(-self.shards // self.files)

    def _uri(self, file_idx: int) -> str:
        return f"{self.folder_uri}/{self.name}-{file_idx:05d}.hashes"

    def _map(self, files: range) -> "_Volume":
        content, sizes = shared_files.memory_map(list(map(self._uri, files)))
        return _Volume(content, sizes, self._shards_per_file, self.width)


_cached_memory_map = lru_cache(maxsize=8 * MAX_VOLUMES)(HashTable._map)


class _Volume:
    """Concatenated files of the given ``sizes``, with shard slots interleaved across the files."""

    def __init__(
        self, content: pa.Buffer, sizes: list[int], shards_per_file: int, width: int
    ):
        self._bytes = np.frombuffer(content, np.uint8)
        bounds = arrays.offsets(sizes)
        footer_size = shards_per_file * _DIRECTORY.itemsize
        directories = [
            self._bytes[end - footer_size : end].view(_DIRECTORY) for end in bounds[1:]
        ]
        directories = np.stack(directories, axis=1)
        for name in _OFFSETS:
            directories[name] += bounds[:-1]
        self._directory = directories.ravel()
        self._words = self._bytes.view("<u4")
        self._words_anywhere = np.ndarray(
            len(self._bytes) - 3, "<u4", self._bytes, strides=1
        )
        int64_view = self._bytes.view("<i8")
        self._rows = int64_view[: len(int64_view) // width * width].reshape(-1, width)
        self._first_row = self._directory["rows_at"] // (8 * width)

    def get(self, hashes: np.ndarray, slot: np.ndarray) -> np.ndarray:
        directory, words = self._directory, self._words
        bucket, remainder = _split_hashes(
            hashes, directory["bits"].astype(np.uint64)[slot]
        )
        bucket += (directory["buckets_at"] // 4)[slot]
        hashes_offset = (directory["hashes_at"] // 4)[slot]

        # Vectorised binary search of each bucket for the last hash <= the target.
        bucket_start = words[bucket]
        position = hashes_offset + bucket_start
        size = words[bucket + 1] - bucket_start
        for _ in range(int(size.max()).bit_length()):
            half = size >> 1
            position += half * (words.take(position + half) <= remainder)
            size -= half
        found = (words[position] == remainder) & (size > 0)

        code_bytes = directory["code_bytes"][slot]
        code_offset = (
            directory["codes_at"][slot] + (position - hashes_offset) * code_bytes
        )
        codes = self._words_anywhere[code_offset] & ((1 << 8 * code_bytes) - 1)
        return self._rows.take(found * (self._first_row[slot] + codes), axis=0)

    def contents(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for shard, first_row in zip(self._directory, self._first_row):
            if shard["entries"]:
                dtype = f"<u{shard['code_bytes']}"
                codes = np.frombuffer(
                    self._bytes, dtype, shard["entries"], shard["codes_at"]
                )
                counts = np.bincount(codes)
                yield self._rows[first_row : first_row + len(counts)], counts


def _split_hashes(
    hashes: np.ndarray, bits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split each hash into a bucket index (the leading ``bits``) and a remainder (the next 32)."""
    prefix = hashes >> (np.uint64(32) - bits)
    return (prefix >> np.uint64(32)).astype(np.int64), prefix.astype("<u4")


def _distinct_rows(values: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    row_hashes = np.zeros(len(values[0]), np.uint64)
    for column in values:
        row_hashes = arrays.combine_hashes(
            row_hashes + np.uint64(1), column.astype(np.uint64)
        )
    encoded = pa.array(row_hashes).dictionary_encode()
    codes = encoded.indices.to_numpy()
    distinct_idx = np.zeros(len(encoded.dictionary), np.int64)
    distinct_idx[codes] = np.arange(len(codes))
    rows = np.column_stack([column[distinct_idx].astype("<i8") for column in values])
    return codes.astype(np.min_scalar_type(len(distinct_idx))), rows
