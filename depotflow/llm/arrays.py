"""NumPy helpers for hashing and for ragged arrays stored as flat values plus row lengths."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so each output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def combine_hashes(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    """Combine each hash with an additional value."""
    return mix64(hashes * ODD_MULTIPLIER + values)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` of all rows."""
    row_offsets = offsets(lengths)
    return np.repeat(starts - row_offsets[:-1], lengths) + np.arange(row_offsets[-1])


def range_coverage_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking positions in any range. Ranges may overlap."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def reduce_rows(ufunc: np.ufunc, values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Reduce each row along the first axis, returning 0 for empty rows."""
    non_empty = lengths > 0
    reduced = ufunc.reduceat(values, offsets(lengths)[:-1][non_empty])
    result = np.zeros((len(lengths), *values.shape[1:]), reduced.dtype)
    result[non_empty] = reduced
    return result


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the last run's end offset."""
    is_boundary = np.zeros(len(columns[0]) + 1, np.bool_)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def distinct_indices_per_row(hashes: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Return one element index per distinct (row, hash) pair, in no particular order."""
    keys = hashes + mix64(row_indices.astype(np.uint64))
    order = np.argsort(keys)
    return order[run_bounds(keys[order])[:-1]]


class HashSet:
    """Sorted 64-bit hashes with a sparse prefilter that rejects most misses in a single lookup."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        prefix_bits = min(len(self.hashes).bit_length() + 6, 25)
        self._shift = np.uint64(64 - prefix_bits)
        self._occupied = np.zeros(1 << prefix_bits, np.bool_)
        self._occupied[self.hashes >> self._shift] = True

    def __len__(self) -> int:
        return len(self.hashes)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input indices of matching hashes and their positions in the sorted set."""
        candidates = np.flatnonzero(
            self._occupied[(hashes >> self._shift).view(np.int64)]
        )
        positions = np.minimum(
            np.searchsorted(self.hashes, hashes[candidates]), len(self) - 1
        )
        is_match = self.hashes[positions] == hashes[candidates]
        return candidates[is_match], positions[is_match]
