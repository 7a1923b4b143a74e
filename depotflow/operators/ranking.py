"""Compute global ranks and running totals without shuffling all rows to a single partition.

A window without ``partitionBy`` sorts everything in a single task. Instead, rows are
range-partitioned by the sort order, and each partition's running total is offset by the totals of
the preceding partitions. The sort key must be unique, which also lets a skewed value span many
partitions. Small tables are processed in a single partition.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotflow.operators.lookups import join_lookup
from depotflow.sources.scratch import checkpoint

SortOrder = Sequence[Column | str]

ONE_RANGE_ROWS = 100_000


def with_running_total(
    df: DataFrame,
    value: Column,
    order_by: SortOrder,
    output_col: str,
    grand_total: str | None = None,
) -> DataFrame:
    """Add the inclusive running total of ``value`` and, optionally, its grand total."""
    df = checkpoint(df)
    partition_window = Window.partitionBy("_range")
    running_window = partition_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, 0
    )
    if df.count() <= ONE_RANGE_ROWS:
        windows = {output_col: running_window} | (
            {grand_total: partition_window} if grand_total else {}
        )
        sums = {column: F.sum(value).over(window) for column, window in windows.items()}
        return _with_partition_id(df.coalesce(1)).withColumns(sums).drop("_range")

    # Checkpoint to pin the sampled range boundaries, so offsets stay valid if a task is retried.
    partitioned = checkpoint(_with_partition_id(df.repartitionByRange(*order_by)))
    per_partition = partitioned.groupBy("_range").agg(F.sum(value).alias("total"))
    totals = dict(per_partition.collect())
    ordered_totals = (
        totals.get(index) or 0 for index in range(max(totals, default=0) + 1)
    )
    sql_type = per_partition.schema["total"].dataType.simpleString()
    offsets = F.split(
        F.lit(",".join(map(str, accumulate(ordered_totals, initial=0)))), ","
    )
    offsets = offsets.cast(f"array<{sql_type}>")

    new_cols = {
        output_col: (offsets[F.col("_range")] + F.sum(value).over(running_window)).cast(
            sql_type
        )
    }
    if grand_total:
        new_cols[grand_total] = F.element_at(offsets, -1)
    return partitioned.withColumns(new_cols).drop("_range")


def with_row_number(df: DataFrame, order_by: SortOrder, output_col: str) -> DataFrame:
    """Add a global row number, starting at 1."""
    return with_running_total(df, F.lit(1), order_by, output_col)


def with_group_row_number(
    df: DataFrame, group: str, order_by: SortOrder, output_col: str, group_size_col: str
) -> DataFrame:
    """Add a 1-based row number per group and the group's size. Intended for a few large groups."""
    numbered = with_row_number(df, [group, *order_by], output_col)
    group_stats = numbered.groupBy(group).agg(
        F.min(output_col).alias("_first"), F.count("*").alias(group_size_col)
    )
    group_row_number = F.col(output_col) - F.col("_first") + 1
    return (
        join_lookup(numbered, group_stats, group)
        .withColumn(output_col, group_row_number)
        .drop("_first")
    )


def with_dense_rank(
    df: DataFrame, keys: list[str], order_by: SortOrder, output_col: str
) -> DataFrame:
    """Add a dense rank over non-null ``keys``, sorted by ``order_by``; ties share a rank."""
    df = checkpoint(df)
    join_key = F.struct(*keys).alias("_tie")
    ranks = with_row_number(df.select(keys).distinct(), order_by, output_col).select(
        join_key, output_col
    )
    return join_lookup(df.select("*", join_key), ranks, "_tie").drop("_tie")


def top(df: DataFrame, keys: SortOrder, count: int, output_col: str) -> DataFrame:
    """Return the ``count`` rows with the lowest ``keys``, numbered from 1.

    Each task emits only its local top rows, so at most ``count`` rows are ever collected.
    """
    entry = F.struct(F.struct(*keys).alias("keys"), F.struct(*df.columns).alias("row"))
    top_rows = (
        df.orderBy(*keys)
        .limit(count)
        .agg(F.sort_array(F.collect_list(entry)).alias("best"))
    )
    return top_rows.select(F.posexplode("best")).select(
        "col.row.*", (F.col("pos") + 1).alias(output_col)
    )


def _with_partition_id(df: DataFrame) -> DataFrame:
    return df.withColumn("_range", F.spark_partition_id())
