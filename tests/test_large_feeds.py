"""Tests for shuffle count, partition sizing, skew handling and correctness on large feeds."""

import re
from itertools import groupby
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from depotflow.operators import demand, layout, snapshot
from depotflow.operators.forecasting.features import build_feature_table
from depotflow.plans.live_tables import LiveDemand
from depotflow.plans.star import StarSchema
from depotflow.sources.folders import TableFolder
from depotflow.sources.schemas import (
    DIM_PRODUCTS,
    LIVE_DEMAND,
    WEEKLY_PRICES,
    store_sales_wide,
)
from tests.support import MONDAY, day, make_df

SKUS, DAYS = 1000, 100
NUM_KEYS = SKUS * DAYS


@pytest.fixture
def feed(spark):
    """Build a feed with one unit per SKU per day, plus corrections to two for the first day."""
    return spark.range(NUM_KEYS + SKUS, numPartitions=4).selectExpr(
        "id AS demand_id",
        f"date_add(date'{MONDAY}', int(id % {NUM_KEYS} div {SKUS})) AS demand_date",
        f"string(id % {SKUS}) AS sku_id",
        "concat('W', id % 2) AS warehouse_id",
        f"1 + id div {NUM_KEYS} AS demand_units",
        "cast(nullif(id % 2, 0) AS decimal(18,2)) AS sell_price",
    )


@pytest.fixture
def products():
    return make_df(
        "sku_id string, category string, base_sell_price decimal(18,2), unit_cost decimal(18,2)",
        [(str(sku), "FOODS", 3, 1) for sku in range(SKUS)],
    )


@pytest.fixture
def shuffles_of(capsys):
    def get_shuffle_keys(df):
        df.explain()
        return re.findall(
            r"Exchange (?:hash|range)partitioning\((\w+)", capsys.readouterr().out
        )

    return get_shuffle_keys


def add_hot_key_duplicates(feed):
    hot_key_df = feed.filter("demand_id = 0")
    return feed.union(
        hot_key_df.crossJoin(feed.sparkSession.range(4 * NUM_KEYS)).drop("id")
    )


def test_merge_shuffles_once_and_clusters_rows_by_date(feed, products, shuffles_of):
    base_row = {
        "demand_date": day(1),
        "warehouse_id": "W0",
        "sell_price": 1,
        "unit_cost": 1,
    }
    existing_rows = [
        base_row | {"sku_id": "0", "demand_id": -1, "demand_units": 50},
        base_row | {"sku_id": "2", "demand_id": 2 * NUM_KEYS, "demand_units": 8},
    ]
    merged_df = demand.merge_demand(make_df(LIVE_DEMAND, existing_rows), feed, products)
    assert shuffles_of(merged_df) == ["demand_date"]
    totals = merged_df.agg(
        F.count("*"), F.sum("demand_units"), F.sum("previous_id")
    ).first()
    assert totals == (NUM_KEYS, NUM_KEYS + SKUS + 7, 2 * NUM_KEYS - 1)
    assert (
        merged_df.select("demand_date", F.spark_partition_id()).distinct().count()
        < DAYS + 10
    )


def test_merge_deduplicates_hot_key_before_shuffle(feed, products, shuffles_of):
    merged_df = demand.merge_demand(
        make_df(LIVE_DEMAND, []), add_hot_key_duplicates(feed), products
    )
    assert len(shuffles_of(merged_df)) == 2
    assert merged_df.agg(F.count("*"), F.sum("demand_units")).first() == (
        NUM_KEYS,
        NUM_KEYS + SKUS,
    )


def fact_of(feed, products):
    calendar_rows = [(day(offset), 3, None) for offset in range(DAYS)]
    calendar_df = make_df("date_id date, wday int, event_name_1 string", calendar_rows)
    warehouses_df = make_df("warehouse_id string", [("W0",), ("W1",)])
    return demand.build_demand_fact(
        feed, products, F.broadcast(warehouses_df), F.broadcast(calendar_df)
    )


@pytest.mark.parametrize("per_node", [demand.node_totals, demand.node_series])
def test_per_node_aggregation_reuses_feed_partitioning(
    feed, products, shuffles_of, per_node
):
    assert shuffles_of(per_node(fact_of(feed, products))) == ["sku_id"]


def test_large_catalog_is_shuffled_to_match_feed(
    feed, products, shuffles_of, as_if_large
):
    fact_df = fact_of(feed, products)
    assert shuffles_of(fact_df) == ["sku_id", "sku_id"]
    totals = fact_df.agg(F.count("*"), F.sum("demand_units"), F.sum("revenue")).first()
    assert totals == (NUM_KEYS, NUM_KEYS + SKUS, 2 * (NUM_KEYS + SKUS))


def test_fact_deduplicates_hot_key_before_shuffle(feed, products, shuffles_of):
    fact_df = fact_of(add_hot_key_duplicates(feed), products)
    assert shuffles_of(fact_df) == ["demand_date"]
    assert fact_df.agg(F.count("*"), F.sum("demand_units")).first() == (
        NUM_KEYS,
        NUM_KEYS + SKUS,
    )


def get_max_partition_rows(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_partition_size_defaults_do_not_override_session_config(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1g")
    StarSchema(session, tmp_path)
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "16m"
    assert session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "1g"


def test_feature_table_reuses_feed_partitioning(feed, products, shuffles_of):
    features_df = build_feature_table(fact_of(feed, products), products, feed)
    assert shuffles_of(features_df) == ["sku_id"]
    totals = features_df.agg(F.count("*"), F.sum("lag_7"), F.max("sku_code")).first()
    assert totals == (NUM_KEYS, (DAYS - 7 + 1) * SKUS, SKUS - 1)


def test_merge_joins_large_catalog_once_without_sorting(
    feed, products, as_if_large, capsys
):
    with patch.object(
        demand, "balanced_tasks", wraps=layout.balanced_tasks
    ) as sizing_spy:
        merged_df = demand.merge_demand(
            make_df(LIVE_DEMAND, []), feed, products.filter("sku_id != '0'")
        )
    for call in sizing_spy.call_args_list:
        call.args[0].explain()
    assert "Join" not in capsys.readouterr().out
    merged_df.explain()
    assert "Sort" not in capsys.readouterr().out
    totals = merged_df.agg(F.count("*"), F.sum("revenue")).first()
    assert totals == (NUM_KEYS - DAYS, 2 * (NUM_KEYS + SKUS) - 3 * (DAYS + 1))


def test_live_demand_files_are_sorted_and_zstd_compressed(
    spark, feed, products, tmp_path
):
    table = LiveDemand(tmp_path, TableFolder(spark, tmp_path)).table
    batch_df = feed.filter(F.col("demand_date") < day(2))
    table.replace(
        1, demand.merge_demand(table.read(), batch_df, products), laid_out=True
    )
    files = [pq.ParquetFile(path) for path in tmp_path.rglob("part-*.parquet")]
    ids_per_file = [file.read()["demand_id"].to_pylist() for file in files]
    assert sum(map(len, ids_per_file)) == 2 * SKUS and all(
        ids == sorted(ids) for ids in ids_per_file
    )
    assert {file.metadata.row_group(0).column(0).compression for file in files} == {
        "ZSTD"
    }


@pytest.fixture
def shared_demand(spark, feed, products, tmp_path):
    star = StarSchema(spark, tmp_path)
    star.demand = fact_of(feed, products)
    star.share("demand")
    return star.demand


def test_shared_demand_stores_node_rows_contiguously(shared_demand):
    skus_per_file = (
        pq.read_table(path)["sku_id"].to_pylist() for path in shared_demand.inputFiles()
    )
    assert [
        len(list(group)) for skus in skus_per_file for _, group in groupby(skus)
    ] == [DAYS] * SKUS


def test_feed_with_one_skewed_sku_stays_partitioned_by_sku(
    spark, feed, products, shuffles_of
):
    duplicates_df = (
        feed.filter("demand_id = 0").crossJoin(spark.range(NUM_KEYS // 2)).drop("id")
    )
    with patch.object(layout, "ROWS_PER_TASK", (1, 20_000)):
        fact_df = fact_of(feed.union(duplicates_df), products)
    assert shuffles_of(fact_df) == ["sku_id", "demand_date"]
    assert fact_df.select("sku_id", F.spark_partition_id()).distinct().count() == SKUS
    assert fact_df.agg(F.count("*"), F.sum("demand_units")).first() == (
        NUM_KEYS,
        NUM_KEYS + SKUS,
    )


def test_fact_joins_large_catalog_without_sorting(feed, products, as_if_large, capsys):
    totals_df = demand.node_totals(fact_of(feed, products))
    totals_df.explain()
    assert "Sort" not in capsys.readouterr().out
    assert totals_df.agg(F.count("*"), F.sum("total_revenue")).first() == (
        SKUS,
        2 * (NUM_KEYS + SKUS),
    )


def test_shared_demand_derives_amount_columns_on_read(shared_demand, feed, products):
    amount_cols = ["revenue", "cogs", "gross_profit"]
    assert set(amount_cols).isdisjoint(
        pq.read_table(shared_demand.inputFiles()[0]).column_names
    )
    assert shared_demand.dtypes == fact_of(feed, products).dtypes
    units = NUM_KEYS + SKUS
    assert shared_demand.agg(*map(F.sum, amount_cols)).first() == (
        2 * units,
        units,
        units,
    )
