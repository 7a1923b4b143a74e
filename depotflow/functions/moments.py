"""Mean and standard deviation computed from a count, a sum and a sum of squares.

Unlike ``stddev_samp``, these aggregates are additive: node totals roll up into SKU totals, or
accumulate over time, without rescanning the daily rows. Integer sums are also exact (up to 2**53
for the sum of squares), so results do not depend on row order or partitioning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from depotflow.functions.rounding import as_column, ratio

DEMAND_MOMENTS = ("total_days", "total_units", "squared_units")

# Fallback standard deviation of daily demand when there is only one day of history.
SINGLE_DAY_DEVIATION = 0.5


def sum_of_squares(value: Column | str) -> Column:
    """Aggregate the sum of squares as a double to avoid integer overflow."""
    double_value = as_column(value).cast("double")
    return F.sum(double_value * double_value)


def sample_deviation(
    count: Column | str, total: Column | str, sum_squares: Column | str
) -> Column:
    """Return the sample standard deviation, or null for fewer than two values."""
    n, sum_x, sum_xx = (
        as_column(moment).cast("double") for moment in (count, total, sum_squares)
    )
    # Above 2**53, floating-point error can make the difference slightly negative.
    numerator = n * sum_xx - sum_x * sum_x
    return F.sqrt(
        F.try_divide(F.when(numerator < 0, 0.0).otherwise(numerator), n * (n - 1))
    )


def demand_moments() -> list[Column]:
    """Return aggregate expressions that compute ``DEMAND_MOMENTS`` from daily demand rows."""
    return [
        F.count("*").alias("total_days"),
        F.sum("demand_units").alias("total_units"),
        sum_of_squares("demand_units").alias("squared_units"),
    ]


def planning_demand_stats() -> dict[str, Column]:
    """Derive the daily mean and standard deviation for stock planning from ``DEMAND_MOMENTS``."""
    return {
        "mean_daily_demand": ratio("total_units", "total_days"),
        "std_daily_demand": F.coalesce(
            sample_deviation(*DEMAND_MOMENTS), F.lit(SINGLE_DAY_DEVIATION)
        ),
    }
