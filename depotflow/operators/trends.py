"""Daily and monthly demand aggregates and trends."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotflow.functions.rounding import MONEY_TOTAL, percentage
from depotflow.operators.combine import aggregate_with_totals

# 2**14 HyperLogLog registers give a standard error of 0.8% at 16 KB per sketch.
_SKETCH_BITS = 14


def daily_warehouse_demand(demand: DataFrame) -> DataFrame:
    """Aggregate reported and sold SKU counts, units and revenue by day and warehouse."""
    return demand.groupBy("demand_date", "warehouse_id").agg(
        F.count("*").alias("skus_reported"),
        F.count_if(F.col("demand_units") > 0).alias("skus_sold"),
        F.sum("demand_units").alias("total_units"),
        F.sum("revenue").alias("total_revenue"),
    )


def aggregate_monthly_warehouse_demand(demand: DataFrame) -> DataFrame:
    """Sum demand units by warehouse and month-end date."""
    return demand.groupBy(
        F.last_day("demand_date").alias("month_end"), "warehouse_id"
    ).agg(F.sum("demand_units").alias("total_units"))


def compute_monthly_sales_trends(
    demand: DataFrame, products: DataFrame, warehouses: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compute monthly sales, growth and a three-month rolling average by warehouse and category.

    Months without rows are skipped, not counted as zero.
    """
    month_cols = ["cal_year", "cal_month"]
    month_lookup = calendar.select(F.col("date_id").alias("demand_date"), *month_cols)
    monthly_node_sales = (
        demand.join(month_lookup, "demand_date")
        .groupBy("sku_id", "warehouse_id", *month_cols)
        .agg(F.sum("demand_units").alias("units"), F.sum("revenue").alias("revenue"))
    )
    totals = (
        monthly_node_sales.join(products.select("sku_id", "category"), "sku_id")
        .groupBy(*month_cols, "warehouse_id", "category")
        .agg(
            F.sum("units").alias("total_units"),
            F.sum("revenue").cast(MONEY_TOTAL).alias("total_revenue"),
            F.count("*").alias("active_skus"),
        )
    )
    month_window = Window.partitionBy("warehouse_id", "category").orderBy(*month_cols)
    prev_units = F.lag("total_units").over(month_window)
    return totals.join(warehouses, "warehouse_id").select(
        *month_cols,
        "warehouse_id",
        "category",
        "warehouse_name",
        "sales_region",
        "total_units",
        "total_revenue",
        "active_skus",
        prev_units.alias("prev_units"),
        percentage(F.col("total_units") - prev_units, prev_units).alias("growth_pct"),
        F.avg("total_units")
        .over(month_window.rowsBetween(-2, 0))
        .alias("rolling_3_avg_units"),
    )


def estimate_active_skus(demand: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Estimate the distinct SKUs sold per month and region, with subtotals.

    Daily rows are aggregated into one HyperLogLog sketch per group; subtotals merge the sketches.
    """
    regions = warehouses.select("warehouse_id", "sales_region")
    sketches = (
        demand.filter(F.col("demand_units") > 0)
        .join(regions, "warehouse_id")
        .groupBy(F.trunc("demand_date", "month").alias("month"), "sales_region")
        .agg(
            F.sum("demand_units").alias("units"),
            F.hll_sketch_agg(F.xxhash64("sku_id"), _SKETCH_BITS).alias("skus"),
        )
    )
    return aggregate_with_totals(
        sketches.withColumn("month_label", F.date_format("month", "yyyy-MM")),
        {"month_label": "month", "sales_region": "region"},
        [
            F.sum("units").alias("total_units"),
            F.hll_sketch_estimate(F.hll_union_agg("skus")).alias("active_skus"),
        ],
    )
