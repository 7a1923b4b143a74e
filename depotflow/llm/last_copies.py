"""Filter documents from a line-deduplicated corpus without losing shared passages.

Line deduplication keeps a passage only in the first document that contains it. If a later filter
drops that document, the passage is lost from the corpus, even if the other documents that had it
pass the filter. A near-duplicate also stops resembling its original once its shared lines are
removed. These functions address both problems by looking up the pre-deduplication text.

Passages are tracked as pairs of consecutive non-blank lines. Only the hashes of these pairs are
shuffled, with map-side aggregation, so a common passage does not become a hot key.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.llm import batches
from depotflow.llm.corpus import (
    attach,
    join_findings,
    row_key,
    unique_column_name,
    with_text,
)
from depotflow.llm.expressions import let, index_range
from depotflow.llm.line_dedup import ChunkingConfig, non_blank_line_indices, line_size
from depotflow.operators.combine import union_by_name
from depotflow.operators.lookups import join_lookup
from depotflow.sources.scratch import stage


def find_shortened_documents(docs: DataFrame, originals: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and the original text (``uncut``) of documents that lost lines.

    A document is treated as unchanged if its id is null, maps to multiple texts or is missing from
    ``originals``, or if its text contains a line that is not in the original.
    """
    before, after = (
        df.select(_doc_id_column(), "text").dropna() for df in (originals, docs)
    )

    def hash_text_by_id(df: DataFrame, hash_col: str) -> DataFrame:
        text_hash = F.xxhash64("text")
        unique_hash = F.when(F.min(text_hash) == F.max(text_hash), F.min(text_hash))
        return df.groupBy(F.col("doc_id").alias("changed")).agg(
            unique_hash.alias(hash_col)
        )

    changed = (
        hash_text_by_id(before, "was")
        .join(hash_text_by_id(after, "now"), "changed")
        .filter("was != now")
    )
    changed = stage(changed.select("changed"), "changed-ids")
    before, after = (
        join_findings(df, F.col("doc_id"), changed, F.col("changed"))
        .drop("changed")
        .distinct()
        for df in (before, after)
    )
    joined = after.join(before.withColumnRenamed("text", "uncut"), "doc_id")
    added_lines = F.array_except(F.split("text", "\n"), F.split("uncut", "\n"))
    return stage(
        joined.filter((F.col("text") == "") | (F.size(added_lines) == 0)), "shortened"
    )


def restore_lost_passages(
    docs: DataFrame,
    retained: DataFrame,
    shortened: DataFrame,
    chunking: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Restore to ``retained`` the passages that survived only in the dropped rows of ``docs``.

    ``shortened`` is the output of ``find_shortened_documents``. Each lost passage is reinserted at
    its original position in the first retained document it was removed from. Documents that lost
    all their lines and regain none are dropped. Other rows, including duplicates, are unchanged.
    """
    if shortened.isEmpty():
        return retained
    target_ids = retained.select(_doc_id_column().alias("staying")).distinct()
    target_ids = stage(
        target_ids.join(shortened, F.col("staying") == F.col("doc_id"), "semi"),
        "staying-ids",
    )
    targets = join_findings(
        shortened, F.col("doc_id"), target_ids, F.col("staying")
    ).select(
        row_key().alias("key"),
        F.col("uncut").alias("text"),
        F.col("text").alias("left"),
    )
    last_copies = _find_last_copies(
        targets, _select_keyed_text(docs), _select_keyed_text(retained), chunking
    )
    targets = join_findings(targets, F.col("key"), last_copies, F.col("holder"), "left")

    def restore_batch(uncut: pa.Array, left: pa.Array, indices: pa.Array) -> list:
        return [
            list(
                map(
                    _restore_lines, *(col.to_pylist() for col in (uncut, left, indices))
                )
            )
        ]

    affected = targets.filter("lines IS NOT NULL OR left = ''")
    texts = batches.annotate(
        affected, restore_batch, "restored string", F.col("left"), F.col("lines")
    )
    temp_col = unique_column_name(retained)
    joined = attach(retained, texts.select("key", "restored"), temp_col)
    restored_text = F.col(temp_col)["restored"]
    return with_text(joined.filter(~restored_text.eqNullSafe("")), restored_text).drop(
        temp_col
    )


def retain_shared_passages(
    docs: DataFrame,
    retained: DataFrame,
    reference_docs: DataFrame,
    chunking: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Return the dropped ``docs`` rows that hold the last copy of a passage in ``reference_docs``.

    ``retained`` holds the rows that passed the filter. Returned rows keep all their columns, with
    the text reduced to these passages. Each passage is kept only in its first document.
    """
    temp_col = unique_column_name(docs)
    last_copies = _find_last_copies(
        _select_keyed_text(docs),
        _select_keyed_text(reference_docs),
        _select_keyed_text(retained),
        chunking,
    )
    match = F.col(temp_col)
    matched_docs = join_findings(
        docs,
        row_key(),
        last_copies.select(F.struct("*").alias(temp_col)),
        match["holder"],
    )

    def extract_shared_text(lines: Column) -> Column:
        return F.array_join(F.transform(match["lines"], lambda i: lines[i]), "\n")

    return with_text(
        matched_docs, let(F.split("text", "\n"), extract_shared_text)
    ).drop(temp_col)


def _find_last_copies(
    candidates: DataFrame,
    reference_docs: DataFrame,
    retained: DataFrame,
    chunking: ChunkingConfig,
) -> DataFrame:
    """Find passages in both ``candidates`` and ``reference_docs`` but missing from ``retained``.

    Returns the line indices (``lines``) of their first occurrences per candidate key (``holder``).
    """
    passages, *others = (
        _hash_passages(df, chunking) for df in (candidates, reference_docs, retained)
    )
    occurrences = (
        df.select("passage", F.lit(source_bit).alias("side"))
        for df, source_bit in zip((passages, *others), (0b001, 0b010, 0b100))
    )
    source_masks = (
        union_by_name(occurrences)
        .groupBy("passage")
        .agg(F.bit_or("side").alias("seen"))
    )
    missing = stage(
        source_masks.filter(F.col("seen") == 0b011).select("passage"),
        "vanishing-passages",
    )
    last_copies = (
        join_lookup(passages, missing, "passage", "semi")
        .groupBy("passage")
        .agg(F.min(F.struct("key", "first", "last")).alias("place"))
        .selectExpr(
            "place.key AS holder", "explode(sequence(place.first, place.last)) AS line"
        )
        .groupBy("holder")
        .agg(F.sort_array(F.collect_set("line")).alias("lines"))
    )
    return stage(
        last_copies.limit(0) if missing.isEmpty() else last_copies, "last-copies"
    )


def _hash_passages(df: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Hash each minimal removable ``passage``, with its ``first`` and ``last`` line indices."""

    def build_passages(lines: Column, indices: Column) -> Column:
        def hash_passage(first: Column, last: Column) -> Column:
            passage_hash = F.xxhash64(lines[first], F.when(last > first, lines[last]))
            return F.struct(
                passage_hash.alias("passage"), first.alias("first"), last.alias("last")
            )

        line_pairs = F.transform(
            index_range(F.lit(1), F.size(indices)),
            lambda i: hash_passage(indices[i - 1], indices[i]),
        )
        if chunking.paragraph_bytes is None:
            return line_pairs
        long_lines = F.filter(
            indices, lambda i: line_size(lines[i]) >= chunking.paragraph_bytes
        )
        return F.concat(
            line_pairs, F.transform(long_lines, lambda i: hash_passage(i, i))
        )

    passages = let(
        F.split("text", "\n"),
        lambda lines: let(
            non_blank_line_indices(lines),
            lambda indices: build_passages(lines, indices),
        ),
    )
    return df.select("key", F.inline(passages))


def _restore_lines(uncut: str, left: str, due: list[int] | None) -> str:
    """Merge the ``uncut`` lines at indices ``due`` into the remaining text ``left``, in order."""
    pending = left.split("\n")[::-1] if left else []
    to_restore = set(due or ())
    lines = []
    for index, line in enumerate(uncut.split("\n")):
        if pending and line == pending[-1]:
            lines.append(pending.pop())
        elif index in to_restore:
            lines.append(line)
    return "\n".join(lines + pending[::-1])


def _select_keyed_text(docs: DataFrame) -> DataFrame:
    return docs.select(row_key().alias("key"), "text")


def _doc_id_column() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")
