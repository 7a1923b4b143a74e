"""A global linear demand model that forecasts all nodes weeks ahead from a fixed origin.

Features use only data available on the origin date: the node's recent levels and weekday pattern,
and the calendar. The model is trained on every historical window to predict the residual from the
four-week mean, so a model with no weights predicts that mean.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.defaults import HORIZONS
from depotflow.functions.rounding import sum_or_zero
from depotflow.functions.series import array_sum, last_items, recent_means
from depotflow.operators.calendar import build_calendar_dim
from depotflow.operators.demand import node_series
from depotflow.operators.forecasting.windows import (
    OriginRule,
    build_forecast_windows,
    rolling_origins,
    explode_window_days,
)
from depotflow.sources.schemas import NODE_KEY
from depotflow.sources.scratch import stage

# A node is active if it has a demand row within this many days.
ACTIVE_DAYS = 28

# Lookback lengths, in rows, for the short-, medium- and long-term levels.
_WEEK, _MONTH, _QUARTER = 7, 28, 91
_RIDGE_PENALTY = 1e-4
# A column whose variance is below this fraction of its mean square is constant up to rounding.
_CONSTANT_TOLERANCE = 1e-12
# Round weights and scores to remove floating-point noise caused by summation order.
_DECIMAL_PLACES = 7


@dataclass(frozen=True)
class DemandModel:
    """Linear model with weights keyed by feature name, small enough to store as JSON."""

    intercept: float = 0.0
    weights: Mapping[str, float] = field(default_factory=dict)

    def forecast(self) -> Column:
        """Predict units for a ``build_examples`` row; 0 for a node that has stopped selling."""
        residual = sum(weight * F.col(name) for name, weight in self.weights.items())
        prediction = F.greatest(
            F.col("month_level") + self.intercept + residual, F.lit(0.0)
        )
        return F.when(F.col("quarter_level") > 0, prediction).otherwise(0.0)


def build_examples(
    series: DataFrame, calendar: DataFrame, origin_rule: OriginRule
) -> DataFrame:
    """Build one example per forecastable day of ``node_series``, with features as of its origin."""
    history_stats = stage(
        _summarize_history(build_forecast_windows(series, origin_rule)), "origin-states"
    )
    return _with_features(history_stats, calendar)


def fit(training: DataFrame) -> DemandModel:
    """Fit by weighted least squares in a single pass over the output of ``build_examples``.

    Sales variance grows with the sales level, so high-volume nodes are down-weighted.
    """
    examples_with_sales = training.filter(F.col("quarter_level") > 0)
    feature_names = list(_feature_columns())
    labeled = examples_with_sales.select(
        *feature_names,
        (F.col("actual_units") - F.col("month_level")).alias("label"),
        (1 / (1 + F.col("quarter_level"))).alias("weight"),
    )
    gram_matrix = _compute_gram_matrix(labeled)
    if gram_matrix is None:
        return DemandModel()
    intercept, *weights = _solve_ridge(gram_matrix).round(_DECIMAL_PLACES).tolist()
    return DemandModel(intercept, dict(zip(feature_names, weights, strict=True)))


def evaluate_challenger(
    examples: DataFrame, challenger: DemandModel, incumbent: DemandModel
) -> DataFrame:
    """Score both models on ``examples``; ``promoted`` is true if the challenger has a lower MAE."""
    challenger_mae, incumbent_mae = (
        F.round(F.avg(F.abs(model.forecast() - F.col("actual_units"))), _DECIMAL_PLACES)
        for model in (challenger, incumbent)
    )
    return examples.agg(
        F.count("*").alias("trial_points"),
        sum_or_zero("actual_units").alias("trial_units"),
        challenger_mae.alias("challenger_mae"),
        incumbent_mae.alias("incumbent_mae"),
        F.coalesce(challenger_mae < incumbent_mae, F.lit(False)).alias("promoted"),
    )


def forecast_holdout(demand: DataFrame, calendar: DataFrame, cutoff: date) -> DataFrame:
    """Train on rows before ``cutoff`` and forecast the rest without using their actuals."""
    origin_rule = rolling_origins(cutoff - timedelta(days=1))
    examples = build_examples(
        node_series(demand),
        calendar,
        lambda day: F.least(origin_rule(day), F.lit(cutoff)),
    )
    in_holdout = F.col("origin_date") == F.lit(cutoff)
    model = fit(examples.filter(~in_holdout))
    return examples.filter(in_holdout).select(
        "forecast_date",
        *NODE_KEY,
        (F.datediff("forecast_date", "origin_date") + 1).alias("days_ahead"),
        "actual_units",
        model.forecast().alias("forecast_units"),
    )


def forecast_horizon_totals(
    model: DemandModel,
    series: DataFrame,
    calendar: DataFrame,
    last_day: date,
    horizons: Sequence[int] = HORIZONS,
) -> DataFrame:
    """Forecast total units per active node and horizon, from series up to ``last_day``."""
    active_since = F.lit(last_day - timedelta(days=ACTIVE_DAYS - 1))
    origin = F.lit(last_day + timedelta(days=1))
    latest_dates = last_items(F.col("dates"), ACTIVE_DAYS)
    recent_count = F.size(F.filter(latest_dates, lambda day: day >= active_since))
    windows = series.filter(F.element_at("dates", -1) >= active_since).select(
        *NODE_KEY,
        array_sum(F.slice("units", -recent_count, recent_count)).alias("recent_units"),
        origin.alias("origin_date"),
        F.col("dates").alias("past_dates"),
        F.col("units").alias("past_units"),
        F.sequence(origin, F.date_add(origin, max(horizons) - 1)).alias("dates"),
        F.lit(None).cast("array<bigint>").alias("actuals"),
    )
    daily = _with_features(_summarize_history(windows), calendar).withColumn(
        "units", model.forecast()
    )
    return (
        daily.withColumn("horizon_days", F.explode(F.lit(list(horizons))))
        .filter(F.col("step") < F.col("horizon_days"))
        .groupBy(
            *NODE_KEY,
            "horizon_days",
            F.lit(last_day).alias("origin_date"),
            "recent_units",
        )
        .agg(F.sum("units").alias("forecast_units"))
    )


def _compute_gram_matrix(df: DataFrame) -> np.ndarray | None:
    """Compute the Gram matrix weighted by ``weight``, or return None if ``df`` is empty.

    The matrix covers an intercept column of ones followed by every column except ``weight``.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (
                column.to_numpy() for column in batch.drop_columns("weight").columns
            )
            terms = np.array([np.ones(batch.num_rows), *columns])
            sums = ((terms * batch["weight"].to_numpy()) @ terms.T).ravel()
            yield pa.record_batch({"pair": np.arange(len(sums)), "product": sums})

    partial_sums = df.mapInArrow(compute_partial_sums, "pair bigint, product double")
    sums = [
        total
        for _, total in sorted(partial_sums.groupBy("pair").sum("product").collect())
    ]
    return np.reshape(sums, (len(df.columns), -1)) if sums else None


def _solve_ridge(products: np.ndarray) -> np.ndarray:
    """Solve for the ridge regression intercept and weights.

    ``products`` is the ``_compute_gram_matrix`` result for the features followed by the label.
    As in MLlib, the penalty applies to standardized columns, and constant features get zero weight.
    """
    means = products[0, 1:] / products[0, 0]
    second_moments = products[1:, 1:] / products[0, 0]
    covariance = second_moments - np.outer(means, means)
    variance = covariance.diagonal()
    has_variance = variance > _CONSTANT_TOLERANCE * second_moments.diagonal()
    weights = np.zeros(len(means) - 1)
    if has_variance[-1]:
        feature_indices = np.flatnonzero(has_variance[:-1])
        penalty = (
            np.diag(variance[feature_indices]) * _RIDGE_PENALTY / np.sqrt(variance[-1])
        )
        regularized_cov = covariance[np.ix_(feature_indices, feature_indices)] + penalty
        weights[feature_indices] = np.linalg.solve(
            regularized_cov, covariance[feature_indices, -1]
        )
    return np.append(means[-1] - means[:-1] @ weights, weights)


def _summarize_history(windows: DataFrame) -> DataFrame:
    """Summarize each window's history as three trailing means and a mean per weekday."""
    lookbacks = {"week_level": _WEEK, "month_level": _MONTH, "quarter_level": _QUARTER}
    means = recent_means(
        F.col("past_dates"), F.col("past_units"), list(lookbacks.values())
    )
    levels = {name: F.col("means")[index] for index, name in enumerate(lookbacks)}
    levels["weekday_levels"] = F.slice("means", len(lookbacks) + 1, _WEEK)
    history_stats = windows.withColumn("means", means).withColumns(levels)
    return history_stats.drop("past_dates", "past_units", "means")


def _with_features(history_stats: DataFrame, calendar: DataFrame) -> DataFrame:
    events = build_calendar_dim(calendar).select(
        F.col("date_id").alias("forecast_date"), "is_event"
    )
    return (
        explode_window_days(history_stats)
        .join(events, "forecast_date", "left")
        .withColumns(_feature_columns())
    )


def _feature_columns() -> dict[str, Column]:
    week, month, quarter = map(F.col, ("week_level", "month_level", "quarter_level"))
    weekday = F.weekday("forecast_date")
    decay = F.exp(-F.datediff("forecast_date", "origin_date") / _WEEK)
    return {
        "last_week": week - month,
        "last_week_fading": (week - month) * decay,
        "last_quarter": quarter - month,
        "own_weekday": F.coalesce(F.get("weekday_levels", weekday), quarter) - quarter,
        "event": F.when(F.col("is_event") == 1, month).otherwise(0.0),
        **{
            f"weekday_{day}": F.when(weekday == day, month).otherwise(0.0)
            for day in range(_WEEK)
        },
    }
