"""Helpers for array columns that hold one node's daily time series.

Smoothing and inventory simulation are recurrences: each day depends on the previous day's result,
which window functions cannot express. Their Arrow UDFs iterate over the days once per block of
series, vectorized with NumPy across the series in the block.
"""

import sys
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Serialize these helpers with the UDFs so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MEANS_BLOCK_SIZE = 128


def last_items(items: Column, count: int) -> Column:
    """Return the last ``count`` items of a non-empty array, or all of them if there are fewer."""
    return F.slice(items, -F.least(F.size(items), F.lit(count)), count)


def array_sum(values: Column) -> Column:
    """Sum the elements of an integer array."""
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def recent_means(dates: Column, units: Column, window_sizes: Sequence[int]) -> Column:
    """Return a non-empty series' trailing mean for each window size, then seven weekday means.

    Window sizes are in rows. The weekday means run from Monday to Sunday over the largest window,
    and are null for weekdays with no rows.
    """

    def compute_block_means(date_lists: pa.Array, series: pa.Array) -> pa.Array:
        values, lengths = to_matrix(series, np.int64)
        # The Unix epoch was a Thursday.
        weekday = (
            to_matrix(date_lists.cast(pa.list_(pa.int32())), np.int32)[0] + 3
        ) % 7
        lag = lengths - np.arange(len(values))[:, None]
        masks = [
            *(lag <= size for size in window_sizes),
            *(weekday == day for day in range(7)),
        ]
        valid_masks = np.array(masks) & (lag > 0)
        sums, counts = (
            terms.sum(axis=1).T.ravel() for terms in (valid_masks * values, valid_masks)
        )
        means = pa.array(sums / np.maximum(counts, 1), mask=counts == 0)
        offsets = np.arange(0, len(means) + 1, len(masks), dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, means)

    @F.arrow_udf("array<double>")
    def series_means(date_lists: pa.Array, series: pa.Array) -> pa.Array:
        return apply_in_blocks(
            compute_block_means, _MEANS_BLOCK_SIZE, date_lists, series
        )

    return series_means(
        last_items(dates, max(window_sizes)), last_items(units, max(window_sizes))
    )


def to_matrix(series: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Convert lists to a zero-padded (steps, series) matrix and return it with the list lengths."""
    lengths = series.value_lengths().to_numpy()
    valid_mask = np.arange(lengths.max()) < lengths[:, None]
    matrix = np.zeros(valid_mask.shape, dtype)
    matrix[valid_mask] = series.flatten().to_numpy()
    return np.ascontiguousarray(matrix.T), lengths


def to_lists(matrix: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Convert each matrix column to an unpadded list; the inverse of ``to_matrix``."""
    valid_mask = np.arange(len(matrix)) < lengths[:, None]
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.T[valid_mask])


def apply_in_blocks(
    kernel: Callable[..., pa.Array], block_size: int, *columns: pa.Array
) -> pa.Array:
    """Apply ``kernel`` to ``block_size`` rows at a time to keep intermediate matrices small."""
    starts = range(0, len(columns[0]), block_size)
    return pa.concat_arrays(
        [
            kernel(*(column.slice(start, block_size) for column in columns))
            for start in starts
        ]
    )
