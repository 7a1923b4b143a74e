"""Baseline forecasts that need no training, used to benchmark the trained models."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.functions.rounding import rounded_ratio
from depotflow.functions.series import array_sum, last_items
from depotflow.operators.demand import node_series
from depotflow.operators.forecasting.windows import (
    build_forecast_windows,
    single_origin,
    explode_window_days,
)
from depotflow.sources.schemas import NODE_KEY
from depotflow.sources.scratch import stage

BASELINE_MODELS = ("naive", "seasonal_naive", "trailing_mean")
WEEK, TRAILING_ROWS = 7, 14


def forecast_holdout(demand: DataFrame, cutoff: date) -> DataFrame:
    """Run ``forecast_baselines`` for the rows on or after ``cutoff``.

    Nodes with a row for each of the 14 days before the cutoff need no older data, so most of the
    history never has to be sorted into series.
    """
    demand_date = F.col("demand_date")
    is_recent = demand_date >= F.date_sub(F.lit(cutoff), TRAILING_ROWS)
    recent = demand.filter(is_recent)
    counts = recent.groupBy(NODE_KEY).agg(
        F.count_if(demand_date < F.lit(cutoff)).alias("known")
    )
    # Stage the node list so that Spark knows its size and can apply it as early as the scan.
    nodes_with_gaps = stage(
        counts.filter(F.col("known") < TRAILING_ROWS).select(NODE_KEY),
        "nodes-with-gaps",
    )
    older = demand.filter(~is_recent).join(nodes_with_gaps, NODE_KEY, "left_semi")
    series = node_series(recent.unionByName(older))
    return forecast_baselines(build_forecast_windows(series, single_origin(cutoff)))


def forecast_baselines(windows: DataFrame) -> DataFrame:
    """Compute three baseline forecasts for each day in the output of ``build_forecast_windows``.

    ``naive`` repeats the last value. ``seasonal_naive`` repeats the same weekday from the last
    seven rows, falling back to the mean of all history. ``trailing_mean`` averages the last 14
    rows. Forecasts are rounded to three decimals.
    """
    past_units = F.col("past_units")
    trailing_units = last_items(past_units, TRAILING_ROWS)
    weekdays = F.transform(F.reverse(last_items(F.col("past_dates"), WEEK)), F.weekday)
    has_missing_weekday = F.size(F.array_distinct("weekdays")) < WEEK
    history_stats = windows.withColumn("weekdays", weekdays).select(
        *NODE_KEY,
        "origin_date",
        "dates",
        "actuals",
        "weekdays",
        F.reverse(last_items(past_units, WEEK))
        .cast("array<decimal(18,3)>")
        .alias("newest_first"),
        rounded_ratio(array_sum(trailing_units), F.size(trailing_units), 3).alias(
            "trailing_mean"
        ),
        F.when(
            has_missing_weekday,
            rounded_ratio(array_sum(past_units), F.size(past_units), 3),
        ).alias("mean"),
    )
    weekday_index = (
        F.array_position("weekdays", F.weekday("forecast_date")).cast("int") - 1
    )
    daily = explode_window_days(history_stats).withColumns(
        {
            "naive": F.col("newest_first")[0],
            "seasonal_naive": F.coalesce(F.get("newest_first", weekday_index), "mean"),
        }
    )
    id_cols = ["origin_date", "forecast_date", *NODE_KEY, "actual_units"]
    return daily.unpivot(id_cols, list(BASELINE_MODELS), "model_name", "forecast_units")
