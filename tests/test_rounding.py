"""Rounding and statistical moments match exact arithmetic."""

import statistics
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from depotflow.functions.draws import normal_draw
from depotflow.functions.moments import sample_deviation, sum_of_squares
from depotflow.functions.rounding import ceil_units, round_decimal, rounded_ratio
from tests.support import make_df, to_value_map

TIES = [(n, 2000) for n in range(-7, 8)]


@given(
    st.lists(
        st.tuples(st.integers(-(10**14), 10**14), st.integers(1, 10**9)), min_size=50
    )
)
def test_ratios_round_half_to_even(cases):
    df = make_df("n bigint, d bigint", cases + TIES)
    for n, d, result in df.select("*", rounded_ratio("n", "d", 3)).collect():
        assert Fraction(result) == round(Fraction(n, d), 3)


def test_half_up_rounds_away_from_zero_and_zero_denominator_returns_null():
    df = make_df("n int, d int", [(1, 4), (-1, 4), (5, 0)])
    result_df = df.select("n", rounded_ratio("n", "d", 1, half_up=True).alias("r"))
    assert to_value_map(result_df, "n", "r") == {
        1: Decimal("0.3"),
        -1: Decimal("-0.3"),
        5: None,
    }


def test_rounding_and_ceiling_ignore_floating_point_error(spark):
    result_df = spark.range(1).select(
        round_decimal(F.lit(0.125 + 1e-16), 2),
        round_decimal(F.lit(0.135 - 1e-16), 2),
        ceil_units(F.lit(0.1) * 3 * 10),
        ceil_units(F.lit(3.000001)),
    )
    assert tuple(result_df.first()) == (Decimal("0.12"), Decimal("0.14"), 3, 4)


def test_sample_stddev_from_moments():
    groups = {
        "one": [4],
        "flat": [7] * 9,
        "mixed": [0, 0, 3, 577],
        "huge": [4 * 10**9, 0, 1],
    }
    df = make_df(
        "name string, x bigint", [(name, x) for name, xs in groups.items() for x in xs]
    )
    stddev = sample_deviation(F.count("*"), F.sum("x"), sum_of_squares("x"))
    assert to_value_map(df.groupBy("name").agg(stddev.alias("s")), "name", "s") == {
        name: pytest.approx(statistics.stdev(xs)) if len(xs) > 1 else None
        for name, xs in groups.items()
    }


def test_draws_are_standard_normal_and_uncorrelated_across_seeds(spark):
    samples_df = spark.range(200_000).select(
        *(normal_draw(s, "id").alias(f"s{s}") for s in (1, 2))
    )
    tail_probability = F.avg((F.col("s1") > 1.645).cast("int"))
    stats = samples_df.agg(
        F.avg("s1"), F.stddev("s1"), tail_probability, F.corr("s1", "s2")
    ).first()
    assert tuple(stats) == pytest.approx((0, 1, 0.05, 0), abs=0.01)
