"""Split each node's time series into history and evaluation windows."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.defaults import HOLDOUT_DAYS
from depotflow.sources.schemas import NODE_KEY

FORECAST_COLUMNS = ["forecast_date", *NODE_KEY, "actual_units", "forecast_units"]

# Maps a date to the first day of its forecast window, or to null if it is in no window.
OriginRule = Callable[[Column], Column]


def single_origin(cutoff: date) -> OriginRule:
    """Return a rule for a single window, from ``cutoff`` to the end of the series."""
    return lambda day: F.when(day >= F.lit(cutoff), F.lit(cutoff))


def rolling_origins(last_day: date, days: int = HOLDOUT_DAYS) -> OriginRule:
    """Return a rule for tumbling windows of ``days`` days, one of which ends on ``last_day``."""
    return lambda day: F.date_sub(
        day, F.pmod(F.datediff(day, F.lit(last_day)) - 1, F.lit(days))
    )


def quarterly_origins(days: int = HOLDOUT_DAYS) -> OriginRule:
    """Return a rule for windows of ``days`` days, aligned to the end of each quarter.

    The first window of a quarter may be shorter.
    """

    def get_origin(day: Column) -> Column:
        quarter_start = F.trunc(day, "quarter")
        window_offset = F.pmod(
            F.datediff(day, F.add_months(quarter_start, 3)), F.lit(days)
        )
        return F.greatest(quarter_start, F.date_sub(day, window_offset))

    return get_origin


def build_forecast_windows(series: DataFrame, origin_rule: OriginRule) -> DataFrame:
    """Split each ``node_series`` at every ``origin_date`` that has history and rows in its window.

    ``past_dates`` and ``past_units`` hold the history before the origin; ``dates`` and ``actuals``
    hold the forecast window. Keeping them separate prevents target leakage.
    """
    series = series.withColumn("origins", F.transform("dates", origin_rule))
    origin = F.col("origin_date")
    windows = series.withColumn(
        "origin_date", F.explode(F.array_distinct("origins"))
    ).withColumns(
        {
            "known": (F.array_position("origins", origin) - 1).cast("int"),
            "scored": F.size("origins") - F.size(F.array_remove("origins", origin)),
        }
    )
    history_size = F.col("known")
    window_size = F.col("scored")
    return windows.filter(history_size > 0).select(
        *NODE_KEY,
        "origin_date",
        F.slice("dates", 1, history_size).alias("past_dates"),
        F.slice("units", 1, history_size).alias("past_units"),
        F.slice("dates", history_size + 1, window_size).alias("dates"),
        F.slice("units", history_size + 1, window_size).alias("actuals"),
    )


def explode_window_days(windows: DataFrame) -> DataFrame:
    """Explode each window into one row per day, with a zero-based ``step`` and ``actual_units``."""
    # Windows are never empty; posexplode_outer avoids an inferred filter that slices each twice.
    daily = windows.select(
        "*", F.posexplode_outer("dates").alias("step", "forecast_date")
    )
    return daily.withColumn("actual_units", F.get("actuals", "step"))
