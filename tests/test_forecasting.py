"""Tests for forecast baselines, accuracy metrics, model persistence and retraining."""

import json
import statistics
from datetime import date
from decimal import Decimal
from random import Random

import pytest

from depotflow.operators.forecasting import (
    accuracy,
    baselines,
    features,
    regression,
)
from depotflow.plans import outlook
from depotflow.plans.star import StarSchema
from depotflow.sources.folders import TableFolder
from depotflow.sources.scratch import stage
from tests.support import assert_same_rows, day, make_demand_df, make_df

WEEKLY_PATTERN = [2, 1, 0, 3, 6, 12, 9]
TRAINING_DAYS = 112
CUTOFF = day(TRAINING_DAYS)


def make_noisy_series():
    rng = Random(3)
    return {
        f"K{n}": [
            scale * WEEKLY_PATTERN[t % 7] + rng.randrange(3)
            for t in range(TRAINING_DAYS + 28)
        ]
        for n, scale in enumerate([1, 1, 2, 3])
    }


def calendar():
    return make_df("date_id date, wday int, event_name_1 string", [(day(0), 3, None)])


def seasonal_naive(demand_df, cutoff):
    return baselines.forecast_holdout(demand_df, cutoff).filter(
        "model_name = 'seasonal_naive'"
    )


def test_baselines_skip_missing_days():
    series = {
        "A": [8, None, 1, None, None, None, None, 2, 5, 5],
        "new": [None] * 8 + [4],
    }
    fact_df = accuracy.build_forecast_fact(
        baselines.forecast_holdout(make_demand_df(series), day(8)), day(8)
    )
    mean = Decimal("3.667")
    assert_same_rows(
        fact_df.select(
            "forecast_date", "model_name", "forecast_units", "squared_error"
        ).collect(),
        [
            (day(8), "naive", Decimal("2.000"), Decimal("9.000")),
            (day(9), "naive", Decimal("2.000"), Decimal("9.000")),
            (day(8), "seasonal_naive", mean, Decimal("1.777")),
            (day(9), "seasonal_naive", Decimal("1.000"), Decimal("16.000")),
            (day(8), "trailing_mean", mean, Decimal("1.777")),
            (day(9), "trailing_mean", mean, Decimal("1.777")),
        ],
    )


def test_buckets_are_disjoint_and_benchmark_horizons_are_cumulative():
    forecasts_df = make_df(
        """forecast_date date, sku_id string, warehouse_id string, model_name string,
        actual_units bigint, forecast_units double""",
        [(day(offset), "A", "W", "m", 2, 3.0) for offset in (6, 7, 13, 14, 27, 28)],
    )
    fact_df = accuracy.build_forecast_fact(forecasts_df, day(0))
    assert sorted(row.horizon_days for row in fact_df.collect()) == [
        7,
        14,
        14,
        28,
        28,
        28,
    ]
    counts_by_horizon = {7: 1, 14: 3, 28: 5}
    assert_same_rows(
        accuracy.benchmark_by_horizon(fact_df, day(0)).collect(),
        [
            ("m", days, n, 2 * n, 1.0, 1.0, 1.0, 50.0, 50.0)
            for days, n in counts_by_horizon.items()
        ],
    )


def test_forecast_is_plausible_and_reproducible_from_saved_model(
    spark, sample_dir, tmp_path
):
    rows = outlook.forecast_next_28_days(spark, sample_dir, str(tmp_path)).collect()
    totals = {row[:3]: row.forecast_units for row in rows}
    rows_28d = [row for row in rows if row.horizon_days == 28]
    assert all(
        0 <= totals[*r[:2], 7] <= totals[*r[:2], 14] <= r.forecast_units
        for r in rows_28d
    )
    forecast_units = [r.forecast_units for r in rows_28d]
    recent_units = [r.recent_units for r in rows_28d]
    assert 0.8 < sum(forecast_units) / sum(recent_units) < 1.2
    assert statistics.correlation(forecast_units, recent_units) > 0.9

    star = StarSchema(spark, sample_dir)
    model_params = json.loads(
        (tmp_path / "demand_models" / f"{star.last_day}.json").read_text()
    )
    model = regression.DemandModel(**model_params)
    reproduced_df = regression.forecast_horizon_totals(
        model, star.series, star.calendar, star.last_day
    )
    assert_same_rows(reproduced_df.collect(), rows)


def test_retraining_keeps_the_better_model_and_resumes(
    spark, sample_dir, tmp_path, monkeypatch
):
    def run_retraining():
        history_df = outlook.forecast_quarterly_retraining(
            spark, sample_dir, str(tmp_path)
        )
        return sorted(history_df.collect())

    history, active_version = run_retraining(), 0
    assert [row.retrain_date for row in history] == [
        date(2025, month, 1) for month in (1, 4, 7)
    ]
    for row in history:
        assert row.incumbent_version == active_version
        assert row.promoted == (row.challenger_mae < row.incumbent_mae)
        active_version = row.version if row.promoted else active_version
        assert row.version_in_use == active_version

    monkeypatch.setattr(
        regression, "fit", lambda _: pytest.fail("nothing needs training")
    )
    assert run_retraining() == history
    outlook.forecast_next_28_days(spark, sample_dir, str(tmp_path), promoted=True)
    (model_path,) = (tmp_path / "demand_models").glob("*.json")
    active_model = outlook.ModelRegistry(TableFolder(spark, tmp_path)).model(
        active_version
    )
    assert regression.DemandModel(**json.loads(model_path.read_text())) == active_model
