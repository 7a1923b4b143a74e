"""Tests for the physical plan properties that scalability depends on."""

import re

import pytest
from pyspark.sql import functions as F
from depotflow.cli import COMMANDS
from depotflow.operators import demand
from depotflow.operators.lookups import join_lookup
from depotflow.plans.star import StarSchema
from tests.support import assert_same_rows


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", "1000")

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def plans_of(spark, monkeypatch, plan_of):
    """Provide a helper that builds a report and returns it with its checkpoint plans and final plan."""
    dataframe_cls, plans = type(spark.range(0)), []
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df):
        plans.append(plan_of(df))
        return original_checkpoint(df)

    def capture_plans(build_report):
        result_df = build_report()
        return result_df, [*plans, plan_of(result_df)]

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    return capture_plans


def test_rejected_rows_are_found_without_shuffling_the_feed(
    spark, awkward_dir, configure, plan_of
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    star = StarSchema(spark, awkward_dir)
    broadcast_dims = (F.broadcast(star.warehouses), F.broadcast(star.calendar))
    plan = plan_of(demand.get_rejected_rows(star.feed, star.products, *broadcast_dims))
    assert "Exchange hashpartitioning" not in plan and "product_master" not in plan
    assert plan.count("daily_demand") == 1


def test_lookup_join_keeps_skewed_key_spread_across_partitions(spark, as_if_large):
    skewed_df = spark.range(3000, numPartitions=4).selectExpr(
        "nullif(if(id % 3 = 0, 0, id), 1) AS key"
    )
    lookup_df = spark.range(0, 3000, 2).selectExpr("id AS key", "true AS even")
    joined_df = join_lookup(skewed_df, lookup_df, "key", "left")
    assert_same_rows(
        joined_df.collect(), skewed_df.join(lookup_df, "key", "left").collect()
    )
    key_partitions = joined_df.selectExpr(
        "key", "spark_partition_id() AS task"
    ).collect()
    assert len({row.task for row in key_partitions if row.key == 0}) == 4
