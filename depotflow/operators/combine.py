"""Union and aggregation helpers that combine results without joins."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALL = "All"


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    unioned, *remaining = dfs
    for df in remaining:
        unioned = unioned.unionByName(df, allowMissingColumns=True)
    return unioned


def merge_summaries(*summaries: DataFrame) -> DataFrame:
    """Merge single-row DataFrames with different columns into one row."""
    unioned = union_by_name(summaries)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def aggregate_with_totals(
    df: DataFrame,
    dimensions: dict[str, str],
    agg_exprs: list[Column],
    within: Iterable[str] = (),
) -> DataFrame:
    """Aggregate by two dimensions with subtotals and a grand total, like a pivot table.

    ``dimensions`` maps each of the two columns to the ``grain`` label of its subtotals. Rolled-up
    columns are set to ``All``. Columns in ``within`` are part of every grouping set. Each input
    row is expanded four times, so pass pre-aggregated data.
    """
    row_dim, col_dim = dimensions
    keys = list(within)
    grouping_sets = [
        [*dims, *keys] for dims in ([row_dim, col_dim], [row_dim], [col_dim], [])
    ]
    grain_labels = F.lit(["cell", dimensions[row_dim], dimensions[col_dim], "total"])
    grain = grain_labels[2 * F.grouping(row_dim) + F.grouping(col_dim)]
    totals = df.groupingSets(grouping_sets, row_dim, col_dim, *keys).agg(
        grain.alias("grain"), *agg_exprs
    )
    labels = {
        column: F.when(
            F.col("grain").isin("cell", subtotal_grain), F.col(column)
        ).otherwise(ALL)
        for column, subtotal_grain in dimensions.items()
    }
    return totals.withColumns(labels).select("grain", *totals.drop("grain").columns)
