"""Detect and remove benchmark contamination in training documents.

The benchmark's word windows (n-grams) are broadcast as a hash set. Each task slides a window over
its documents and verifies every hash match against the benchmark's words. Words are runs of
letters, digits and non-ASCII characters, with A-Z lowercased, so matching ignores differences in
ASCII case, punctuation and whitespace.
"""

from collections.abc import Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.llm import arrays, batches
from depotflow.llm.corpus import SPANS_TYPE, attach, row_key, unique_column_name
from depotflow.llm.words import ALPHANUMERIC, TokenizedBatch
from depotflow.operators.ranking import with_running_total

WINDOW_WORDS = 10
# Maximum bytes of benchmark text per broadcast. The broadcast uses about ten times as much memory.
PART_BYTES = 8 << 20


class BenchmarkWindows:
    """An inverted index from distinct word windows to the benchmark items that contain them."""

    def __init__(self, items: pa.Table, window: int):
        self.item_ids = items["item_id"].combine_chunks()
        self._words = TokenizedBatch(items["text"].combine_chunks(), ALPHANUMERIC)
        shingles = self._words.shingles(window)
        hashes = shingles.hashes()
        phrase_ids = shingles.phrases().dictionary_encode().indices.to_numpy()

        order = np.lexsort((phrase_ids, hashes))
        self._items = arrays.parent_indices(shingles.counts)[order].astype(np.int32)
        self._item_bounds = arrays.run_bounds(phrase_ids[order])
        distinct_idx = order[self._item_bounds[:-1]]
        self._first = shingles.first[distinct_idx].astype(np.int32)
        self._length = shingles.lengths[distinct_idx].astype(np.int32)
        self._lengths = set(np.unique(self._length).tolist())
        self._hashes = arrays.HashSet(hashes)
        self._window_bounds = arrays.run_bounds(hashes[distinct_idx])

    def occurrences(
        self, words: TokenizedBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each verified match's start and exclusive end word offsets, and its window index."""
        match_starts = [np.zeros(0, np.int64)]
        match_windows = [np.zeros(0, np.int64)]
        for length, hashes in words.window_hashes(max(self._lengths, default=1)):
            if length not in self._lengths:
                continue
            starts, ranks = self._hashes.find(hashes)
            candidate_counts = np.diff(self._window_bounds)[ranks] * words.fits(
                starts, length
            )
            starts = np.repeat(starts, candidate_counts)
            window_idx = arrays.concat_ranges(
                self._window_bounds[ranks], candidate_counts
            )
            expected = self._words.phrases(
                self._first[window_idx], self._length[window_idx]
            )
            is_match = pc.equal(words.phrases(starts, length), expected).to_numpy(
                zero_copy_only=False
            )
            match_starts.append(starts[is_match])
            match_windows.append(window_idx[is_match])
        starts = np.concatenate(match_starts)
        window_idx = np.concatenate(match_windows)
        return starts, starts + self._length[window_idx], window_idx

    def items_with(self, windows: np.ndarray) -> list[str]:
        """Return the ids of the items that contain any of the given windows."""
        windows = np.unique(windows)
        starts = self._item_bounds[windows]
        items = self._items[
            arrays.concat_ranges(starts, self._item_bounds[windows + 1] - starts)
        ]
        return self.item_ids.take(np.unique(items)).drop_null().to_pylist()


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Flag the words in each ``text`` that match a window of a benchmark item.

    ``benchmark`` has ``item_id`` and ``text`` columns. A window is ``window`` consecutive words of
    an item, or the entire item if it is shorter. Adds or overwrites the columns ``n_words``,
    ``n_hit`` (flagged word count), ``spans`` (flagged ranges in code points) and ``items`` (sorted
    ids of the matched items).

    Null and empty texts have no words, in both inputs. Duplicate item ids are listed once, and an
    item with a null id flags words but is not listed. All rows are returned, including duplicates,
    and texts are never truncated.

    A benchmark larger than ``part_bytes`` is broadcast in parts, with one corpus scan per part.
    """
    *leading_parts, last_part = _split_benchmark(benchmark, part_bytes)
    temp_col = unique_column_name(docs)
    null_findings = F.lit(None).cast(
        f"struct<spans: {SPANS_TYPE}, items: array<string>>"
    )
    annotated = docs.withColumn(temp_col, null_findings)
    for part in leading_parts:
        matched = _scan_for_contamination(
            annotated, part, window, F.col(temp_col)
        ).filter("n_hit > 0")
        findings = matched.select(row_key().alias("key"), "spans", "items").distinct()
        annotated = attach(docs, findings, temp_col)
    return _scan_for_contamination(annotated, last_part, window, F.col(temp_col)).drop(
        temp_col
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: Literal["documents", "spans"] = "documents",
    window: int = WINDOW_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Remove the ``documents`` that ``find_contamination`` flags, or only their flagged ``spans``.

    The result has exactly the columns of ``docs``, regardless of their names.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    nested = docs.select("doc_id", "text", F.struct("*").alias("row"))
    annotated = find_contamination(nested, benchmark, window, part_bytes)
    if remove == "documents":
        return annotated.filter("n_hit = 0").select("row.*")
    cleaned = batches.annotate(
        annotated, _remove_spans, "remainder string", F.col("spans")
    )
    row = F.col("row").withField("text", F.coalesce("remainder", "text"))
    return cleaned.select(row.alias("row")).select("row.*")


def _split_benchmark(benchmark: DataFrame, part_bytes: int) -> list[DataFrame]:
    """Split the benchmark into parts that each exceed ``part_bytes`` by at most one item."""
    items = (
        benchmark.select(F.col("item_id").cast("string"), "text")
        .filter("text != ''")
        .distinct()
    )
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text")).cast("long")
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= part_bytes:
        return [items]
    items = with_running_total(items, item_bytes, ["item_id", "text"], "end")
    part_id = F.floor((F.col("end") - 1) / part_bytes)
    return [
        items.filter(part_id == index)
        for index in range((total_bytes - 1) // part_bytes + 1)
    ]


def _scan_for_contamination(
    docs: DataFrame, items: DataFrame, window: int, prior_findings: Column
) -> DataFrame:
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        BenchmarkWindows(items.toArrow(), window)
    )

    def flag_matches(texts: pa.Array, prior_spans: pa.Array) -> list:
        words = TokenizedBatch(texts, ALPHANUMERIC)
        starts, stops, windows = broadcast_index.value.occurrences(words)
        hit_mask = arrays.range_coverage_mask(len(words), starts, stops) | words.within(
            prior_spans
        )
        matched_items = [[]] * len(texts)
        for text_idx, text_windows in _group_by_text(words, starts, windows):
            matched_items[text_idx] = broadcast_index.value.items_with(text_windows)
        hit_counts = arrays.reduce_rows(np.add, hit_mask, words.counts)
        return [words.counts, hit_counts, words.spans(hit_mask), matched_items]

    schema = f"n_words long, n_hit long, spans {SPANS_TYPE}, items array<string>"
    annotated = batches.annotate(docs, flag_matches, schema, prior_findings["spans"])
    all_items = F.array_union("items", F.coalesce(prior_findings["items"], F.array()))
    return annotated.withColumn("items", F.sort_array(all_items))


def _group_by_text(
    words: TokenizedBatch, starts: np.ndarray, values: np.ndarray
) -> Iterator[tuple]:
    order = np.argsort(starts)
    bounds = np.searchsorted(starts[order], words.bounds)
    for text_idx in np.flatnonzero(np.diff(bounds)):
        yield text_idx, values[order[bounds[text_idx] : bounds[text_idx + 1]]]


def _remove_spans(texts: pa.Array, spans: pa.Array) -> list:
    cleaned_texts = [None] * len(texts)
    for row in np.flatnonzero(pc.list_value_length(spans).to_numpy()):
        text, row_spans = texts[row].as_py(), spans[row].as_py()
        starts = [0, *(span["end"] for span in row_spans)]
        stops = [*(span["start"] for span in row_spans), len(text)]
        cleaned_texts[row] = "".join(
            text[start:stop] for start, stop in zip(starts, stops)
        )
    return [cleaned_texts]
