"""Skew-resistant joins to lookup tables with one row per key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from depotflow.sources.scratch import checkpoint

BROADCAST_BYTES = 32 << 20
HEAVY_KEYS = 1000


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the uncompressed size is at most ``BROADCAST_BYTES``. Scans ``df`` once."""
    row_bytes = sum(_size(df[field.name], field.dataType) for field in df.schema) + 16
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized ``df`` if it fits; otherwise the join shuffles."""
    return F.broadcast(df) if fits_broadcast(df) else df


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a materialized ``lookup`` of any size (inner, left, semi or anti).

    A small lookup is broadcast in full. For a large one, only the rows for the ``HEAVY_KEYS`` most
    frequent keys are broadcast, so no shuffled key accounts for more than 0.1% of ``df``.
    Adaptive query execution alone can miss these hot keys: it detects skew by size in bytes, and
    identical rows compress to almost nothing.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), key, how)
    top_key_counts = (
        df.groupBy(key).count().orderBy(F.desc("count"), key).limit(HEAVY_KEYS)
    )
    hot_keys = F.broadcast(
        checkpoint(top_key_counts.select(F.col(key).alias("_heavy_key")))
    )
    is_hot_key = F.col(key).eqNullSafe(F.col("_heavy_key"))
    hot_lookup = F.broadcast(lookup.join(hot_keys, is_hot_key, "semi"))
    hot_joined = df.join(hot_keys, is_hot_key, "semi").join(hot_lookup, key, how)
    return hot_joined.unionByName(
        df.join(hot_keys, is_hot_key, "anti").join(lookup, key, how)
    )


def _size(value: Column, kind: DataType) -> Column:
    zero = F.lit(0).cast("bigint")
    match kind:
        case StringType() | BinaryType():
            payload_bytes = F.octet_length(value)
        case ArrayType():
            payload_bytes = F.aggregate(
                value, zero, lambda acc, x: acc + _size(x, kind.elementType)
            )
        case StructType():
            payload_bytes = (
                sum(_size(value[field.name], field.dataType) for field in kind) + 8
            )
        case _:
            payload_bytes = zero
    return F.coalesce(payload_bytes, zero) + 8
