"""Mergeable quantile sketches stored as DataFrames (DDSketch; Masson, Rim and Lee, 2019).

A sketch is a histogram with logarithmic buckets, stored as the ``bucket`` and ``count`` rows of one
key. Merging sums the counts, so it is lossless and order-independent: quantiles are identical
across tasks, retries and crawls merged months apart. Spark's built-in sketches are randomized or
partition-dependent, which would move documents across a threshold from run to run.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Maximum relative error of a quantile estimate. A sketch has 230 rows per order of magnitude.
RELATIVE_ERROR = 0.005

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_ZERO_BUCKET = -(1 << 20)


def build_sketches(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Build a sketch of a finite ``value`` per ``keys``. Nulls are skipped; negatives become 0."""
    bucket = F.when(
        value > 0, F.ceil(F.log(value) / math.log(_BUCKET_GROWTH_FACTOR))
    ).otherwise(_ZERO_BUCKET)
    return df.filter(value.isNotNull()).groupBy(*keys, bucket.alias("bucket")).count()


def merge(sketches_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys`` by summing their bucket counts."""
    return sketches_df.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches_df: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return the value ``count`` and one quantile column per named probability, grouped by ``keys``.

    The quantile for probability p is the smallest value whose cumulative frequency is at least p.
    """
    key_window = Window.partitionBy(*keys)
    cumulative_df = merge(sketches_df, keys).withColumns(
        {
            "so_far": F.sum("count").over(key_window.orderBy("bucket")),
            "total": F.sum("count").over(key_window),
        }
    )

    def estimate_quantile(probability: float) -> Column:
        bucket = F.min(
            F.when(F.col("so_far") >= probability * F.col("total"), F.col("bucket"))
        )
        return (
            2
            * F.pow(F.lit(_BUCKET_GROWTH_FACTOR), bucket)
            / (1 + _BUCKET_GROWTH_FACTOR)
        )

    quantile_columns = (
        estimate_quantile(probability).alias(name)
        for name, probability in probabilities.items()
    )
    return cumulative_df.groupBy(*keys).agg(
        F.sum("count").alias("count"), *quantile_columns
    )
