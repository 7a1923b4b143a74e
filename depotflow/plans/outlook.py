"""Production forecasting and retraining jobs for the demand model."""

from dataclasses import asdict
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from depotflow.defaults import HOLDOUT_DAYS
from depotflow.operators.forecasting import regression, windows
from depotflow.operators.forecasting.regression import DemandModel
from depotflow.plans.star import Folders, StarSchema
from depotflow.session import run_concurrently
from depotflow.sources import files, scratch
from depotflow.sources.folders import TableFolder

MODEL_HISTORY_SCHEMA = """version int, retrain_date date, trial_points bigint, trial_units bigint,
    challenger_mae double, incumbent_version int, incumbent_mae double, promoted boolean,
    version_in_use int"""


class ModelRegistry:
    """Model versions and their evaluation results. Version 0 is the four-week mean baseline."""

    def __init__(self, output: TableFolder):
        self._journal = files.Journal(
            output.spark, output.location("demand_model_versions")
        )

    @property
    def history(self) -> list[dict]:
        """One ``MODEL_HISTORY_SCHEMA`` record, plus its ``model``, per version starting at 1."""
        return self._journal.state.get("history", [])

    @property
    def in_use(self) -> int:
        """The most recently promoted version, or 0 if none has been promoted."""
        return self.history[-1]["version_in_use"] if self.history else 0

    @property
    def last_retrained(self) -> date:
        """The retrain date of the latest version."""
        return (
            date.fromisoformat(self.history[-1]["retrain_date"])
            if self.history
            else date.min
        )

    def model(self, version: int) -> DemandModel:
        """Return the model for the given version."""
        return (
            DemandModel(**self.history[version - 1]["model"])
            if version
            else DemandModel()
        )

    def add(self, retrain_date: date, challenger: DemandModel, evaluation: Row) -> None:
        """Register a challenger and its ``evaluate_challenger`` result against the incumbent."""
        version = len(self.history) + 1
        record = evaluation.asDict() | {
            "version": version,
            "retrain_date": retrain_date.isoformat(),
            "incumbent_version": self.in_use,
            "version_in_use": version if evaluation.promoted else self.in_use,
            "model": asdict(challenger),
        }
        self._journal.commit({"history": [*self.history, record]})


def forecast_next_28_days(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    *,
    promoted: bool = False,
) -> DataFrame:
    """Train on all history and publish 7-, 14- and 28-day demand forecasts for each active node.

    With ``promoted``, skip training and use the current model from the quarterly retraining
    registry in ``output_dir``. The model is saved under ``demand_models`` and reloaded to generate
    the forecasts, which overwrite the ``demand_outlook`` partition for the origin date.
    """
    star = StarSchema(spark, data_dir)
    output = TableFolder.for_output(spark, output_dir)
    origin, series = star.last_day, star.series
    if promoted:
        registry = ModelRegistry(output)
        model = registry.model(registry.in_use)
    else:
        series = scratch.stage(series, "series")
        examples = regression.build_examples(
            series, star.calendar, windows.rolling_origins(origin)
        )
        model = regression.fit(examples)
    path = output.location("demand_models", f"{origin}.json")
    files.write_json(spark, path, asdict(model))
    saved_model = DemandModel(**files.read_json(spark, path))
    forecasts = regression.forecast_horizon_totals(
        saved_model, series, star.calendar, origin
    )
    return output.write_partition("demand_outlook", forecasts, "origin_date", origin)


def forecast_quarterly_retraining(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Retrain the demand model after each quarter and promote it if it outperforms the incumbent.

    The quarter's last 28 days are the holdout set. A challenger is trained on all earlier demand
    and promoted if it has a lower absolute error on the holdout. Every version is stored under
    ``demand_model_versions``, so a rerun trains only for new quarters. Writes and returns
    ``demand_model_history``, one row per version.
    """
    star = StarSchema(spark, data_dir)
    output = TableFolder.for_output(spark, output_dir)
    registry = ModelRegistry(output)
    if retrain_dates := _get_retrain_dates(
        max(star.first_day, registry.last_retrained), star.last_day
    ):
        _retrain(star, registry, retrain_dates)
    history = files.records_to_df(spark, registry.history, MODEL_HISTORY_SCHEMA)
    return output.write("demand_model_history", history)


def _retrain(star: StarSchema, versions: ModelRegistry, due: list[date]) -> None:
    examples = regression.build_examples(
        star.series, star.calendar, windows.quarterly_origins()
    )
    origin = F.col("origin_date")
    holdout_starts = [F.lit(day - timedelta(days=HOLDOUT_DAYS)) for day in due]
    fit_tasks = (
        partial(regression.fit, examples.filter(origin < start))
        for start in holdout_starts
    )
    challengers = run_concurrently(star.spark, *fit_tasks)
    for day, start, challenger in zip(due, holdout_starts, challengers, strict=True):
        # A challenger has no weights if there was too little history to train on.
        if challenger.weights:
            incumbent = versions.model(versions.in_use)
            evaluation = regression.evaluate_challenger(
                examples.filter(origin == start), challenger, incumbent
            )
            versions.add(day, challenger, evaluation.first())


def _get_retrain_dates(first: date, last: date) -> list[date]:
    """Return the day after each quarter end between ``first`` and ``last``, inclusive."""
    years = range(first.year, last.year + 2)
    quarter_starts = (date(year, month, 1) for year in years for month in (1, 4, 7, 10))
    return [
        start for start in quarter_starts if first < start <= last + timedelta(days=1)
    ]
