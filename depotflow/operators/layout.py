"""Partition sizing for the single shuffle that downstream steps on a large table reuse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.defaults import SEED
from depotflow.operators.lookups import fits_broadcast
from depotflow.session import get_partition_count_for_rows

# Up to this many daily rows can be grouped and sorted in a few hundred MB.
ROWS_PER_TASK = (20_000, 750_000)
_SAMPLE_ONE_IN = 500


def balanced_tasks(rows: DataFrame, key: Sequence[str]) -> int | None:
    """Return the partition count for a shuffle by ``key``; None if one key would fill a partition.

    The estimate comes from a sample, which affects only partitioning and never the query results.
    """
    _, total_rows, max_key_rows = _estimate_key_counts(rows, key)
    num_partitions = get_partition_count_for_rows(
        rows.sparkSession, total_rows, ROWS_PER_TASK
    )
    return num_partitions if max_key_rows * num_partitions < total_rows else None


def plan_partitions_and_hot_keys(rows: DataFrame, key: str) -> tuple[int | None, list]:
    """Return the partition count for a shuffle by ``key``, and the hot keys.

    A hot key would fill a partition on its own, so there are no more hot keys than partitions. The
    partition count is None if one key accounts for at least half of all rows.
    """
    key_counts, total_rows, max_key_rows = _estimate_key_counts(rows, [key])
    num_partitions = get_partition_count_for_rows(
        rows.sparkSession, total_rows, ROWS_PER_TASK
    )
    if max_key_rows * num_partitions < total_rows:
        return num_partitions, []
    if 2 * max_key_rows >= total_rows:
        return None, []
    return num_partitions, [
        row[0]
        for row in key_counts.filter(
            F.col("_rows") * num_partitions >= total_rows
        ).collect()
    ]


def hint_hash_join(lookup: DataFrame, num_partitions: int) -> DataFrame:
    """Hint a materialized ``lookup`` so that rows partitioned by its key join it without a sort.

    A small lookup is broadcast. A large one uses a shuffle hash join if its rows per partition are
    few enough, and otherwise gets no hint.
    """
    if fits_broadcast(lookup):
        return F.broadcast(lookup)
    return (
        lookup.hint("shuffle_hash")
        if lookup.count() <= num_partitions * ROWS_PER_TASK[1]
        else lookup
    )


def repartition_for_aggregation(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition materialized rows by ``key`` if a default shuffle gives tasks too many groups."""
    max_groups = (
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        * ROWS_PER_TASK[1]
    )
    group_count = F.approx_count_distinct(F.xxhash64(*key))
    if rows.count() <= max_groups or rows.agg(group_count).first()[0] <= max_groups:
        return rows
    num_partitions = balanced_tasks(rows, key)
    return rows.repartition(num_partitions, *key) if num_partitions else rows


def _estimate_key_counts(
    rows: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, int, int]:
    """Estimate row counts per ``key`` (as ``_rows``), their sum and their maximum from a sample."""
    sampled = rows.select(*key).sample(1 / _SAMPLE_ONE_IN, SEED)
    key_counts = sampled.groupBy(*key).agg(
        (F.count("*") * _SAMPLE_ONE_IN).alias("_rows")
    )
    total_rows, max_key_rows = key_counts.agg(F.sum("_rows"), F.max("_rows")).first()
    return key_counts, total_rows or 0, max_key_rows or 0
