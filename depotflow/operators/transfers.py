"""Plan transfers of surplus stock between warehouses to reduce new purchases."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotflow.functions.inventory import value_at_cost

COVER_DAYS = 14


def plan_stock_transfers(
    stock: DataFrame, products: DataFrame, cover_days: int = COVER_DAYS
) -> DataFrame:
    """Return the units of each SKU to transfer between warehouses and their value at cost.

    A node's target is its reorder point plus ``cover_days`` of demand (at least one unit). A node
    at or below its reorder point has a deficit equal to its target minus its inventory position.
    For other nodes, on-hand stock beyond backorders and the target is surplus. Nodes with the
    lowest coverage are filled first, from the largest surplus, with ties broken by ascending
    warehouse ID. Any remaining deficit must be purchased.
    """
    if cover_days < 0:
        raise ValueError("cover_days must not be negative")
    # Compute separate running totals of surpluses and deficits per SKU. Each interval between
    # consecutive breakpoints is one transfer, which avoids a pairwise join of warehouses. A SKU
    # has at most one row per warehouse.
    is_source = F.col("gives")
    warehouse = F.col("warehouse_id")
    priority = F.when(is_source, -F.col("units")).otherwise(F.col("days_of_coverage"))
    priority_window = Window.partitionBy("sku_id", "gives").orderBy(priority, warehouse)
    breakpoints = (
        _compute_surpluses_and_deficits(stock, cover_days)
        .repartition("sku_id")
        .withColumn("end", F.sum("units").over(priority_window))
        .groupBy("sku_id", "end")
        .agg(
            F.max(F.when(is_source, warehouse)).alias("giver"),
            F.max(F.when(~is_source, warehouse)).alias("taker"),
        )
    )
    reverse_window = Window.partitionBy("sku_id").orderBy(F.desc("end"))
    transfers = breakpoints.select(
        "sku_id",
        F.last("giver", ignorenulls=True)
        .over(reverse_window)
        .alias("from_warehouse_id"),
        F.last("taker", ignorenulls=True).over(reverse_window).alias("to_warehouse_id"),
        (F.col("end") - F.lead("end", default=0).over(reverse_window)).alias(
            "transfer_units"
        ),
    ).dropna()
    return (
        transfers.join(products.select("sku_id", "unit_cost"), "sku_id")
        .withColumn("transfer_value", value_at_cost(F.col("transfer_units")))
        .drop("unit_cost")
    )


def _compute_surpluses_and_deficits(stock: DataFrame, cover_days: int) -> DataFrame:
    position = F.col("inventory_position")
    reorder_point = F.col("reorder_point")
    cover_units = F.ceil(F.col("mean_daily_demand") * cover_days).cast("bigint")
    target = reorder_point + F.greatest(cover_units, F.lit(1))
    available_units = F.least(
        F.col("on_hand_inventory") - F.col("backorders"), position
    )
    is_source = position > reorder_point
    units = F.when(is_source, available_units - target).otherwise(target - position)
    return stock.select(
        "sku_id",
        "warehouse_id",
        "days_of_coverage",
        is_source.alias("gives"),
        units.alias("units"),
    ).filter("units > 0")
