"""Shared helpers for operators on a corpus: a DataFrame with ``doc_id`` and ``text`` columns."""

from itertools import count
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.operators.lookups import fits_broadcast
from depotflow.sources.scratch import stage

ROW_KEY_TYPE = "struct<doc_id: long, digest: long>"
SPANS_TYPE = "array<struct<start: long, end: long>>"
# Size of the bitmap filter (16 MB) that avoids shuffling documents without findings.
SIEVE_BITS = 1 << 27

# Number of bits in one bitmap returned by Spark's ``bitmap_construct_agg``.
_BITMAP_BITS = 1 << 15


def row_key() -> Column:
    """Build a join key that handles null or duplicate ``doc_id``. Identical rows share a key."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, F.xxhash64("text").alias("digest"))


def unique_column_name(docs: DataFrame, *reserved: str) -> str:
    """Return a temporary column name that is neither in ``docs`` nor ``reserved``."""
    used_names = {name.lower() for name in (*docs.columns, *reserved)}
    return next(
        name for suffix in count() if (name := f"_work{suffix}") not in used_names
    )


def attach(docs: DataFrame, findings: DataFrame, col_name: str) -> DataFrame:
    """Left join ``findings`` to ``docs`` by its ``key``, as the struct column ``col_name``.

    Typically few documents have findings, in which case no text is shuffled.
    """
    findings = stage(findings.select(F.struct("*").alias(col_name)), "findings")
    return join_findings(docs, row_key(), findings, F.col(col_name)["key"], "left")


def join_findings(
    docs: DataFrame,
    key: Column,
    findings: DataFrame,
    findings_key: Column,
    how: Literal["inner", "left", "anti"] = "inner",
) -> DataFrame:
    """Join ``docs`` to materialised ``findings``, shuffling as little text as possible.

    The join keys must have the same type. ``findings`` is broadcast if it is small. Otherwise a
    fixed-size bitmap filter is broadcast, and only the documents that pass it are shuffled. The
    filter is skipped when there are more findings than bits, since nearly all documents would
    pass. All three strategies return the same rows.
    """
    join_condition = key == findings_key
    if fits_broadcast(findings):
        return docs.join(F.broadcast(findings), join_condition, how)
    if findings.count() > SIEVE_BITS:
        return docs.join(findings, join_condition, how)

    candidates, unmatched = _split_by_bitmap_filter(
        docs, key, findings.select(findings_key.alias("key"))
    )
    joined = candidates.join(findings, join_condition, how)
    if how == "left":
        unmatched = unmatched.select(
            "*", *(F.lit(None).cast(field.dataType) for field in findings.schema)
        )
    return joined if how == "inner" else joined.union(unmatched)


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace each row's text where ``text`` is not null, and update ``n_chars`` if present."""
    updates = {"text": F.coalesce(text, F.col("text"))}
    if "n_chars" in docs.columns:
        length = F.length(text).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = F.coalesce(length, F.col("n_chars"))
    return docs.withColumns(updates)


def text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in UTF-8 bytes."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def _split_by_bitmap_filter(
    docs: DataFrame, key: Column, wanted: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into rows whose ``key`` may be in ``wanted`` and definite non-matches."""
    temp_col = unique_column_name(docs)
    bucket, bit = _bitmap_position(F.col("key"))
    bitmaps = wanted.groupBy(bucket.alias("number")).agg(
        F.bitmap_construct_agg(bit).alias("bits")
    )
    bitmap_filter = stage(
        bitmaps.select(F.struct("number", "bits").alias(temp_col)), "sieve"
    )

    bucket, bit = _bitmap_position(key)
    byte = F.substring(F.col(temp_col)["bits"], (bit / 8).cast("int") + 1, F.lit(1))
    is_set = F.getbit(
        F.conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int")
    ).eqNullSafe(1)
    joined = docs.join(
        F.broadcast(bitmap_filter), bucket == F.col(temp_col)["number"], "left"
    )
    return joined.filter(is_set).drop(temp_col), joined.filter(~is_set).drop(temp_col)


def _bitmap_position(key: Column) -> tuple[Column, Column]:
    """Return a key's bitmap bucket number and its bit position within that bitmap."""
    position = F.pmod(F.xxhash64(key), F.lit(SIEVE_BITS))
    return F.floor(position / _BITMAP_BITS), position % _BITMAP_BITS
