"""Patched frame-of-reference (PFOR) coding of unsigned 32-bit integers (Zukowski et al., 2006).

Each block stores ``BLOCK`` values in the following little-endian layout:

====================  =========================================================================
header                the block's minimum (4 bytes), then ``width``, the number of exceptions
                      and the bytes per exception (1 byte each)
packed values         the low ``width`` bits of each value's offset from the minimum, with the
                      first value in the least significant bits
exception positions   1 byte for each value that needs more than ``width`` bits
exception values      the remaining high bits of those values
====================  =========================================================================

Encoding and decoding are vectorized across blocks of the same bit width.
"""

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from depotflow.llm import arrays

BLOCK = 128
PERCENTILE = 90
HEADER = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)


def encode(
    values: np.ndarray, percentile: float = PERCENTILE
) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values`` and return the encoded bytes and the size of each block.

    Each block uses the smallest bit width that fits ``percentile`` percent of its values. A partial
    final block is padded with its last value.
    """
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(0, np.int64)
    blocks = np.pad(
        values.astype(np.uint32), (0, -len(values) % BLOCK), "edge"
    ).reshape(-1, BLOCK)
    minimum = blocks.min(axis=1)
    blocks -= minimum[:, None]
    sorted_blocks = np.sort(blocks, axis=1)
    width = _bit_length(
        sorted_blocks[:, max(math.ceil(BLOCK * percentile / 100), 1) - 1]
    )
    high_bytes = (_bit_length(sorted_blocks[:, -1]) - width + 7) // 8
    low_mask = ((1 << width) - 1).astype(np.uint32)[:, None]

    exception_idx = np.flatnonzero(blocks > low_mask)
    block_idx, position = np.divmod(exception_idx, BLOCK)
    high_bits = blocks.ravel()[exception_idx] >> width[block_idx]
    exception_counts = np.bincount(block_idx, minlength=len(blocks))
    blocks &= low_mask

    sizes = HEADER.itemsize + width * BLOCK // 8 + exception_counts * (1 + high_bytes)
    starts = arrays.offsets(sizes)[:-1]
    out = np.empty(sizes.sum(), np.uint8)
    headers = np.rec.fromarrays(
        [minimum, width, exception_counts, high_bytes], dtype=HEADER
    )
    _write_rows(out, starts, headers)
    for bits in np.unique(width[width > 0]).tolist():
        matches_width = width == bits
        _write_rows(
            out,
            starts[matches_width] + HEADER.itemsize,
            _pack(blocks[matches_width], bits),
        )
    position_offsets, high_offsets = _exception_offsets(
        starts, width, exception_counts, high_bytes
    )
    out[position_offsets] = position
    for byte in range(high_bytes.max()):
        has_byte = high_bytes[block_idx] > byte
        out[high_offsets[has_byte] + byte] = (high_bits[has_byte] >> 8 * byte) & 0xFF
    return out, sizes


def decode(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks that begin at the byte offsets ``starts`` in ``data``."""
    if not len(starts):
        return np.zeros(0, np.uint32)
    headers = sliding_window_view(data, HEADER.itemsize)[starts].view(HEADER).ravel()
    width, exception_counts, high_bytes = (
        headers[name].astype(np.int64) for name in HEADER.names[1:]
    )
    blocks = np.zeros((len(starts), BLOCK), np.uint32)
    for bits in np.unique(width[width > 0]).tolist():
        matches_width = width == bits
        packed = sliding_window_view(data, bits * BLOCK // 8)[
            starts[matches_width] + HEADER.itemsize
        ]
        blocks[matches_width] = _unpack(packed.view("<u4"), bits)

    block_idx = arrays.parent_indices(exception_counts)
    position_offsets, high_offsets = _exception_offsets(
        starts, width, exception_counts, high_bytes
    )
    high_bits = np.zeros(len(block_idx), np.int64)
    for byte in range(high_bytes.max()):
        has_byte = high_bytes[block_idx] > byte
        high_bits[has_byte] |= (
            data[high_offsets[has_byte] + byte].astype(np.int64) << 8 * byte
        )
    blocks[block_idx, data[position_offsets]] |= (high_bits << width[block_idx]).astype(
        np.uint32
    )
    blocks += headers["minimum"][:, None]
    return blocks.ravel()


def _exception_offsets(
    starts: np.ndarray,
    width: np.ndarray,
    exception_counts: np.ndarray,
    high_bytes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offsets of each exception's position and high bits."""
    section_starts = starts + HEADER.itemsize + width * BLOCK // 8
    block_idx = arrays.parent_indices(exception_counts)
    ordinal = arrays.concat_ranges(0, exception_counts)
    return (
        section_starts[block_idx] + ordinal,
        (section_starts + exception_counts)[block_idx]
        + ordinal * high_bytes[block_idx],
    )


def _pack(values: np.ndarray, bits: int) -> np.ndarray:
    """Bit-pack each group of 32 values into ``bits`` 32-bit words."""
    lanes = np.ascontiguousarray(values.reshape(-1, 32).T)
    words = np.zeros((bits, lanes.shape[1]), "<u4")
    for lane_idx, lane in enumerate(lanes):
        word_idx, shift = divmod(lane_idx * bits, 32)
        words[word_idx] |= lane << shift
        if shift + bits > 32:
            words[word_idx + 1] |= lane >> (32 - shift)
    return np.ascontiguousarray(words.T)


def _unpack(packed: np.ndarray, bits: int) -> np.ndarray:
    words = np.ascontiguousarray(packed.reshape(-1, bits).T)
    lanes = np.empty((32, words.shape[1]), np.uint32)
    for lane_idx in range(32):
        word_idx, shift = divmod(lane_idx * bits, 32)
        lanes[lane_idx] = words[word_idx] >> shift
        if shift + bits > 32:
            lanes[lane_idx] |= words[word_idx + 1] << (32 - shift)
    lanes &= np.uint32((1 << bits) - 1)
    return lanes.T.reshape(-1, BLOCK)


def _write_rows(out: np.ndarray, starts: np.ndarray, rows: np.ndarray) -> None:
    rows = np.asarray(rows).view(np.uint8).reshape(len(starts), -1)
    sliding_window_view(out, rows.shape[1], writeable=True)[starts] = rows


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)
