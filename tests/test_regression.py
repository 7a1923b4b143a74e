"""The linear model matches MLlib and is fitted in a single pass over the training data."""

from statistics import fmean

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from depotflow.operators.forecasting import regression
from tests.support import day, make_df

FEATURE_COLUMNS = [
    "last_week",
    "last_week_fading",
    "last_quarter",
    "own_weekday",
    "event",
]
FEATURE_COLUMNS += [f"weekday_{weekday}" for weekday in range(7)]


@pytest.fixture
def examples(spark):
    columns = [*FEATURE_COLUMNS, "month_level", "quarter_level", "noise"]
    random_exprs = (f"pmod(hash(id, '{name}'), 10) / 3 AS {name}" for name in columns)
    df = (
        spark.range(2000, numPartitions=2)
        .selectExpr(*random_exprs)
        .withColumn("event", F.lit(0.0))
    )
    return df.withColumn(
        "actual_units", F.expr("bigint(month_level + 2 * last_week + noise)")
    )


def test_single_pass_fit_matches_mllib_coefficients(spark, examples):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    model = regression.fit(examples.mapInArrow(count_rows, examples.schema))
    assert rows_read.value == 2000

    training_df = examples.filter("quarter_level > 0").selectExpr(
        "*", "actual_units - month_level AS label", "1 / (1 + quarter_level) AS weight"
    )
    features_df = VectorAssembler(
        inputCols=FEATURE_COLUMNS, outputCol="features"
    ).transform(training_df)
    mllib_model = LinearRegression(
        weightCol="weight", solver="normal", regParam=1e-4
    ).fit(features_df)
    assert model.intercept == pytest.approx(mllib_model.intercept, abs=1e-7)
    assert model.weights == pytest.approx(
        dict(zip(FEATURE_COLUMNS, mllib_model.coefficients)), abs=1e-7
    )


def test_constant_residual_fits_intercept_only(examples):
    model = regression.fit(
        examples.withColumn("actual_units", F.col("month_level") + 3)
    )
    assert model == regression.DemandModel(3, dict.fromkeys(FEATURE_COLUMNS, 0))


def test_history_summary_computes_trailing_and_weekday_means():
    histories = [[3], [0, 1, 2, 7, 9], [offset for offset in range(200) if offset % 11]]
    windows = [
        (n, [*map(day, offsets)], [t * t % 13 for t in offsets])
        for n, offsets in enumerate(histories)
    ]
    schema = "id int, past_dates array<date>, past_units array<bigint>"
    summaries = sorted(
        regression._summarize_history(make_df(schema, windows)).collect()
    )
    for summary, (window_id, dates, units) in zip(summaries, windows, strict=True):
        recent = list(zip(dates, units, strict=True))[-91:]
        by_weekday = (
            [quantity for sale_date, quantity in recent if sale_date.weekday() == n]
            for n in range(7)
        )
        trailing_means = (fmean(units[-window_size:]) for window_size in (7, 28, 91))
        assert summary == (
            window_id,
            *trailing_means,
            [fmean(sales) if sales else None for sales in by_weekday],
        )
