"""Vectorized tokenization of text batches, using arrays to avoid a Python object per word."""

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from depotflow.llm import arrays


def _build_word_byte_table(separators: Iterable[int]) -> bytes:
    excluded = set(separators)
    return bytes(value not in excluded for value in range(256))


# Lookup tables that flag word bytes. Both treat all non-ASCII characters as word characters.
NON_SPACE = _build_word_byte_table(b" \t\n\v\f\r")
ALPHANUMERIC = _build_word_byte_table(
    value for value in range(128) if not chr(value).isalnum()
)

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64)
_LONG_WORD_BYTES = 32
_PHRASE_BATCH_SIZE = 1 << 16


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated text bytes and their boundary offsets, treating nulls as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if not len(texts):
        return b"", np.zeros(1, np.int64)
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def split_at_offsets(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of the slices between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class TokenizedBatch:
    """A batch of texts split into ASCII-lowercased words, indexed across the whole batch.

    Word ``i`` is ``data[start[i]:end[i]]``, and text ``t`` contains the words from ``bounds[t]``
    to ``bounds[t + 1]`` (exclusive).
    """

    def __init__(self, texts: pa.Array, word_byte_table: bytes):
        data, self.text_bounds = to_utf8_buffer(texts)
        self.data = data.lower() + bytes(8)
        in_word = np.frombuffer(
            b"\0" + data.translate(word_byte_table) + b"\0", np.bool_
        )
        prev_in_word = in_word[:-1]
        next_in_word = in_word[1:]
        continues_word = prev_in_word & next_in_word
        continues_word[self.text_bounds] = False
        self.start = np.flatnonzero(next_in_word ^ continues_word)
        self.end = np.flatnonzero(prev_in_word ^ continues_word)
        self.bounds = np.searchsorted(self.start, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.start)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return arrays.parent_indices(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        lengths = self.end - self.start
        hashes = arrays.combine_hashes(
            lengths.view(np.uint64), self.bytes_at(self.start, lengths)
        )
        remaining = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            chunk = self.bytes_at(
                self.start[remaining] + offset, lengths[remaining] - offset
            )
            hashes[remaining] = arrays.combine_hashes(hashes[remaining], chunk)
            remaining = remaining[lengths[remaining] > offset + 8]
        for idx in remaining:
            hashes[idx] = xxhash.xxh3_64_intdigest(
                self.data[self.start[idx] : self.end[idx]]
            )
        return hashes

    def bytes_at(self, offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes at each offset as a little-endian integer."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        return uint64_view[offsets] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def window_hashes(self, max_length: int) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each window length from 1 to ``max_length`` with a rolling hash per start word.

        Windows may cross text boundaries; use ``fits`` to select those that do not.
        """
        rolling_hashes = self.hashes
        yield 1, rolling_hashes
        for length in range(2, max_length + 1):
            rolling_hashes = (
                rolling_hashes[:-1] * arrays.ODD_MULTIPLIER + self.hashes[length - 1 :]
            )
            yield length, rolling_hashes

    def fits(self, first: np.ndarray, length: int) -> np.ndarray:
        """Return whether each window starting at a word index in ``first`` stays in one text."""
        return (
            first + length
            <= self.bounds[np.searchsorted(self.bounds, first, side="right")]
        )

    def shingles(self, length: int) -> "Shingles":
        """Return all ``length``-word shingles. A shorter text with any words is one shingle."""
        return Shingles(self, length)

    def phrases(self, first: np.ndarray, lengths: np.ndarray | int) -> pa.Array:
        """Join each range of words with single spaces and return a binary array."""
        lengths = np.broadcast_to(lengths, first.shape)
        separator = pa.scalar(b" ", pa.large_binary())
        chunks = []
        for start in range(0, max(len(first), 1), _PHRASE_BATCH_SIZE):
            batch = slice(start, start + _PHRASE_BATCH_SIZE)
            words = self._words_and_gaps.take(
                2 * arrays.concat_ranges(first[batch], lengths[batch])
            )
            word_lists = pa.LargeListArray.from_arrays(
                arrays.offsets(lengths[batch]), words
            )
            chunks.append(pc.binary_join(word_lists, separator))
        return pa.concat_arrays(chunks)

    def code_points(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert inclusive word index ranges to start and end code point offsets in their text."""
        if not len(first):
            return first, last
        text_start = self.text_bounds[
            np.searchsorted(self.bounds, first, side="right") - 1
        ]
        text_start, start, end = (
            offsets - np.searchsorted(self._continuation_bytes, offsets)
            for offsets in (text_start, self.start[first], self.end[last])
        )
        return start - text_start, end - text_start

    def overlapping(
        self, text_idx: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the half-open range of word indices that overlaps each code point span."""
        continuations = self._continuation_bytes
        code_points_before = continuations - np.arange(len(continuations))
        text_start = self.text_bounds[text_idx] - np.searchsorted(
            continuations, self.text_bounds[text_idx]
        )
        start, end = (
            offsets + np.searchsorted(code_points_before, offsets, side="right")
            for offsets in (text_start + start, text_start + end)
        )
        ranges = np.searchsorted(self.end, start, side="right"), np.searchsorted(
            self.start, end
        )
        first, stop = np.clip(ranges, self.bounds[text_idx], self.bounds[text_idx + 1])
        return first, np.maximum(first, stop)

    def within(self, spans: pa.Array) -> np.ndarray:
        """Return a mask of the words that overlap any ``start``/``end`` span of their text."""
        flat_spans = spans.flatten()
        if not len(flat_spans):
            return np.zeros(len(self), np.bool_)
        text_idx = arrays.parent_indices(
            pc.fill_null(pc.list_value_length(spans), 0).to_numpy()
        )
        start, end = (flat_spans.field(name).to_numpy() for name in ("start", "end"))
        return arrays.range_coverage_mask(
            len(self), *self.overlapping(text_idx, start, end)
        )

    def spans(self, mask: np.ndarray) -> pa.Array:
        """Merge each text's consecutive selected words into ``start``/``end`` code point spans."""
        mid_span = np.zeros(len(self) + 1, np.bool_)
        mid_span[1:-1] = mask[1:] & mask[:-1]
        mid_span[self.bounds] = False
        first = np.flatnonzero(mask ^ mid_span[:-1])
        last = np.flatnonzero(mask ^ mid_span[1:])
        spans = pa.StructArray.from_arrays(
            self.code_points(first, last), ["start", "end"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(first, self.bounds).astype(np.int32), spans
        )

    @cached_property
    def _words_and_gaps(self) -> pa.Array:
        offsets = np.append(
            np.column_stack([self.start, self.end]).ravel(), len(self.data)
        )
        return split_at_offsets(self.data, offsets)

    @cached_property
    def _continuation_bytes(self) -> np.ndarray:
        return np.flatnonzero(np.frombuffer(self.data, np.uint8) & 0xC0 == 0x80)


class Shingles:
    """A batch's shingles in text order, including duplicates: ``counts[t]`` for text ``t``."""

    def __init__(self, words: TokenizedBatch, length: int):
        self._words, self._length = words, length
        self.counts = np.maximum(words.counts - length + 1, np.minimum(words.counts, 1))
        self.first = arrays.concat_ranges(words.bounds[:-1], self.counts)
        self.lengths = np.repeat(np.minimum(words.counts, length), self.counts)

    def hashes(self) -> np.ndarray:
        """Return the hash of each shingle, as computed by ``TokenizedBatch.window_hashes``."""
        hashes = np.empty(len(self.first), np.uint64)
        for length, rolling_hashes in self._words.window_hashes(self._length):
            mask = self.lengths == length
            hashes[mask] = rolling_hashes[self.first[mask]]
        return hashes

    def phrases(self) -> pa.Array:
        """Return the text of each shingle, for exact comparisons that do not rely on a hash."""
        return self._words.phrases(self.first, self.lengths)
