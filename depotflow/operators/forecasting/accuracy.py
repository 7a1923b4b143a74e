"""Forecast error metrics and model comparison reports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotflow.defaults import HORIZONS
from depotflow.functions.rounding import exact_ratio, percentage, ratio
from depotflow.operators.ranking import top
from depotflow.sources.schemas import FACT_DEMAND_FORECASTS

# Minimum WAPE denominator, so that models can still be ranked when actual units sum to 0.
_MIN_ACTUALS = 1e-5
_SUM_COLUMNS = ("actual_units", "forecast_units", "absolute_error", "squared_error")


def with_errors(forecasts: DataFrame) -> DataFrame:
    """Round ``forecast_units`` to three decimals and add error columns for the rounded value."""
    forecast = F.col("forecast_units")
    error = F.col("error")
    return (
        forecasts.withColumn(
            "forecast_units", F.bround(forecast, 3).cast("decimal(18,3)")
        )
        .withColumn("error", (F.col("actual_units") - forecast).cast("decimal(18,3)"))
        .withColumn("absolute_error", F.abs(error))
        .withColumn("squared_error", F.bround(error * error, 3).cast("decimal(28,3)"))
    )


def build_forecast_fact(
    forecasts: DataFrame, cutoff: date, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Build the forecast fact. ``horizon_days`` is the shortest horizon covering a row's date."""
    days_since_cutoff = F.datediff("forecast_date", F.lit(cutoff))
    bucket = F.coalesce(
        *(F.when(days_since_cutoff < h, h) for h in horizons), F.lit(horizons[-1])
    )
    fact = with_errors(forecasts).withColumn("horizon_days", bucket)
    return fact.select(FACT_DEMAND_FORECASTS.columns)


def aggregate_errors(fact: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the exact, additive sums per group from which all metrics are derived."""
    return fact.groupBy(*group_cols).agg(
        F.count("*").alias("points"),
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
    )


def with_metrics(sums: DataFrame) -> DataFrame:
    """Add MAE, RMSE, bias (forecast - actual), WAPE and accuracy to ``aggregate_errors`` output."""
    actuals = F.greatest(F.col("actual_units").cast("double"), F.lit(_MIN_ACTUALS))
    wape = percentage("absolute_error", actuals)
    return sums.withColumns(
        {
            "mae": ratio("absolute_error", "points"),
            "rmse": F.sqrt(ratio("squared_error", "points")),
            "bias": ratio(F.col("forecast_units") - F.col("actual_units"), "points"),
            "wape_pct": wape,
            "accuracy_pct": 100 - wape,
        }
    )


def benchmark_by_horizon(
    fact: DataFrame, cutoff: date, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Compute cumulative metrics per model and horizon; longer horizons include shorter ones."""
    # The stored squared error is rounded, which could put RMSE below MAE for very small errors.
    exact_errors = fact.withColumn("squared_error", F.col("error") * F.col("error"))
    daily_sums = aggregate_errors(exact_errors, "model_name", "forecast_date")
    sums = (
        daily_sums.withColumn("horizon_days", F.explode(F.lit(list(horizons))))
        .filter(F.datediff("forecast_date", F.lit(cutoff)) < F.col("horizon_days"))
        .groupBy("model_name", "horizon_days")
        .agg(*(F.sum(name).alias(name) for name in ("points", *_SUM_COLUMNS)))
    )
    return with_metrics(sums).drop("forecast_units", "absolute_error", "squared_error")


def compare_champion_to_baseline(fact: DataFrame, baseline: str = "naive") -> DataFrame:
    """Return the lowest-WAPE model and its gain over ``baseline``; empty if ``fact`` is empty."""
    model_scores = with_metrics(aggregate_errors(fact, "model_name"))
    metrics = F.struct("wape_pct", "model_name", "mae")
    comparison = model_scores.agg(
        F.min(metrics).alias("champion"),
        F.min(F.when(F.col("model_name") == baseline, metrics)).alias("baseline"),
    )
    champion_metrics = F.col("champion")
    baseline_metrics = F.col("baseline")
    return comparison.filter(champion_metrics.isNotNull()).select(
        champion_metrics["model_name"].alias("champion_model"),
        champion_metrics["wape_pct"].alias("champion_wape_pct"),
        champion_metrics["mae"].alias("champion_mae"),
        baseline_metrics["wape_pct"].alias(f"{baseline}_wape_pct"),
        baseline_metrics["mae"].alias(f"{baseline}_mae"),
        (baseline_metrics["wape_pct"] - champion_metrics["wape_pct"]).alias(
            "wape_gain_points"
        ),
        (baseline_metrics["mae"] - champion_metrics["mae"]).alias("mae_gain"),
    )


def rank_models_by_origin(forecasts: DataFrame) -> DataFrame:
    """Score and rank the models separately for each forecast origin."""
    scores = with_metrics(
        aggregate_errors(with_errors(forecasts), "origin_date", "model_name")
    )
    rank_window = Window.partitionBy("origin_date").orderBy("wape_pct", "model_name")
    return scores.select(
        F.col("origin_date").alias("cutoff_date"),
        "model_name",
        "points",
        "actual_units",
        "mae",
        "bias",
        "wape_pct",
        F.row_number().over(rank_window).alias("model_rank"),
    )


def compute_daily_totals(fact: DataFrame) -> DataFrame:
    """Sum actual and forecast units across all nodes, per day and model."""
    sums = aggregate_errors(fact, "forecast_date", "model_name").withColumnRenamed(
        "points", "nodes"
    )
    return sums.drop("absolute_error", "squared_error")


def compute_accuracy_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Compute metrics per model, category and horizon bucket; WAPE is null for zero sales."""
    group_cols = ["model_name", "category", "horizon_days"]
    scores = with_metrics(aggregate_errors(_with_category(fact, products), *group_cols))
    wape = percentage("absolute_error", "actual_units")
    return scores.select(
        *group_cols,
        "points",
        "actual_units",
        "forecast_units",
        "mae",
        "rmse",
        wape.alias("wape_pct"),
        (100 - wape).alias("accuracy_pct"),
    )


def compute_wape_by_model_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Compute WAPE, as a fraction, per model and category over the whole holdout."""
    sums = aggregate_errors(_with_category(fact, products), "model_name", "category")
    return sums.select(
        "model_name", "category", "actual_units", "absolute_error", _wape_fraction()
    )


def get_top_error_skus(
    fact: DataFrame, products: DataFrame, model: str, count: int = 10
) -> DataFrame:
    """Return the ``count`` SKUs with the highest WAPE for ``model``."""
    sku_metrics = with_metrics(
        aggregate_errors(fact.filter(F.col("model_name") == model), "sku_id")
    )
    scores = sku_metrics.select("sku_id", "actual_units", "mae", _wape_fraction())
    worst_skus = top(scores, [-F.col("wape"), "sku_id"], count, "error_rank")
    return worst_skus.join(products, "sku_id").select(
        "sku_id", "error_rank", "sku_name", "category", "actual_units", "mae", "wape"
    )


def _with_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    return fact.join(products.select("sku_id", "category"), "sku_id")


def _wape_fraction() -> Column:
    # Use decimal division so that equal fractions compare equal.
    fraction = exact_ratio("absolute_error", "actual_units").cast("double")
    return F.coalesce(fraction, F.lit(0.0)).alias("wape")
