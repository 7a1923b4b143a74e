"""Product segmentation by revenue (ABC) and demand variability (XYZ)."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.functions.classes import (
    ABC_CUTS,
    XYZ_CUTS,
    abc_class,
    map_lookup,
    xyz_class,
)
from depotflow.functions.moments import DEMAND_MOMENTS, demand_moments, sample_deviation
from depotflow.functions.rounding import (
    MONEY_TOTAL,
    exact_ratio,
    percentage,
    ratio,
    round_decimal,
    rounded_ratio,
)
from depotflow.operators.combine import ALL
from depotflow.operators.lookups import join_lookup
from depotflow.operators.ranking import with_running_total
from depotflow.sources.schemas import NODE_KEY
from depotflow.sources.scratch import checkpoint

CLASS_COLUMNS = ["abc_class", "xyz_class", "abc_xyz_segment"]

# Stocking strategy for each ABC-XYZ segment.
STRATEGIES = {
    "AX": "automate_lean",
    "AY": "watch_closely",
    "AZ": "tailored_buffer",
    "BX": "review_periodically",
    "BY": "standard_buffer",
    "BZ": "combine_orders",
    "CX": "buy_in_bulk",
    "CY": "low_priority",
    "CZ": "phase_out",
}


def build_revenue_curve(node_totals: DataFrame) -> DataFrame:
    """Compute per-SKU totals and daily statistics, plus ``running_revenue`` and ``all_revenue``.

    The statistics pool rows from all warehouses without first summing demand by date.
    """
    sum_exprs = (
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in node_totals.drop(*NODE_KEY).schema
    )
    curve = with_running_total(
        node_totals.groupBy("sku_id").agg(*sum_exprs),
        F.col("total_revenue"),
        [F.desc("total_revenue"), "sku_id"],
        "running_revenue",
        grand_total="all_revenue",
    )
    return curve.withColumns(
        {
            "mean_daily_demand": ratio("total_units", "total_days"),
            "std_daily_demand": sample_deviation(*DEMAND_MOMENTS),
        }
    )


def sku_classes(
    node_totals: DataFrame,
    abc_thresholds: Sequence[Decimal] = ABC_CUTS,
    xyz_thresholds: Sequence[Decimal] = XYZ_CUTS,
) -> DataFrame:
    """Classify SKUs with demand history by cumulative revenue share and coefficient of variation.

    Both metrics are first rounded to their stored precision of four decimal places. A SKU with
    all-zero demand has no variation, so it is classified as X.
    """
    nonzero_mean = F.coalesce(F.nullifzero("mean_daily_demand"), F.lit(1e-6))
    sku_metrics = build_revenue_curve(node_totals).withColumns(
        {
            "cv": round_decimal(F.col("std_daily_demand") / nonzero_mean, 4),
            "cum_revenue_share": rounded_ratio("running_revenue", "all_revenue", 4),
        }
    )
    abc = abc_class(F.col("cum_revenue_share"), abc_thresholds)
    xyz = xyz_class(F.col("cv"), xyz_thresholds)
    return sku_metrics.withColumns(
        {"abc_class": abc, "xyz_class": xyz, "abc_xyz_segment": F.concat(abc, xyz)}
    )


def build_sku_profile(demand: DataFrame, products: DataFrame) -> DataFrame:
    """Return each product's totals, statistics and classes, or nulls if it has no demand rows."""
    sku_totals = demand.groupBy("sku_id").agg(
        *demand_moments(),
        F.count_if(F.col("demand_units") == 0).alias("zero_demand_days"),
        F.sum("revenue").alias("total_revenue"),
        F.sum("cogs").alias("total_cogs"),
    )
    profile = products.select("sku_id", "category").join(
        sku_classes(sku_totals), "sku_id", "left"
    )
    return profile.select(
        "sku_id",
        "category",
        "total_revenue",
        "total_cogs",
        "total_units",
        "total_days",
        "zero_demand_days",
        ratio("zero_demand_days", "total_days").alias("zero_demand_ratio"),
        "mean_daily_demand",
        "std_daily_demand",
        "cv",
        "cum_revenue_share",
        *CLASS_COLUMNS,
    )


def summarize_abc_classes(classes: DataFrame) -> DataFrame:
    """Aggregate SKU count, revenue, units and maximum cumulative revenue share per ABC class."""
    return (
        classes.dropna(subset="abc_class")
        .groupBy("abc_class")
        .agg(
            F.count("*").alias("sku_count"),
            F.sum("total_revenue").cast(MONEY_TOTAL).alias("total_revenue"),
            F.sum("total_units").alias("total_units"),
            F.max("cum_revenue_share").alias("revenue_share"),
        )
    )


def count_skus_by_segment(classes: DataFrame, margins: bool = True) -> DataFrame:
    """Count SKUs by ABC class (rows) and XYZ class (columns), optionally with an ``All`` row."""
    count_exprs = [
        *(
            F.count_if(F.col("xyz_class") == c).alias(f"{c.lower()}_skus")
            for c in "XYZ"
        ),
        F.count("*").alias("all_skus"),
    ]
    classified = classes.dropna(subset="abc_class")
    crosstab = classified.groupBy("abc_class").agg(*count_exprs)
    if not margins:
        return crosstab
    return crosstab.unionByName(
        classified.agg(F.lit(ALL).alias("abc_class"), *count_exprs)
    )


def recommend_stocking_strategy(
    node_totals: DataFrame, products: DataFrame
) -> DataFrame:
    """Recommend a stocking strategy for each SKU with demand history.

    Unlike ``sku_classes``, this uses the unrounded revenue share and classifies a SKU with
    all-zero demand as Z, which marks it for phase-out.
    """
    curve = build_revenue_curve(
        node_totals.select(*NODE_KEY, *DEMAND_MOMENTS, "total_revenue")
    )
    cv = round_decimal(ratio("std_daily_demand", "mean_daily_demand"), 4, half_up=True)
    segmented = curve.join(products, "sku_id").select(
        "sku_id",
        "sku_name",
        "category",
        "total_revenue",
        percentage("running_revenue", "all_revenue").alias("cum_revenue_pct"),
        cv.alias("cv"),
        abc_class(exact_ratio("running_revenue", "all_revenue")).alias("abc_class"),
        xyz_class(cv).alias("xyz_class"),
    )
    segment = F.concat("abc_class", "xyz_class")
    return segmented.withColumns(
        {"abc_xyz_segment": segment, "strategy": map_lookup(segment, STRATEGIES)}
    )


def assign_node_abc_classes(node_totals: DataFrame) -> DataFrame:
    """Assign an ABC class to every node with positive revenue.

    Only distinct revenue values are sorted, as a large network has far fewer of them than nodes.
    Nodes tied on revenue get the same cumulative share, which includes all of the tied nodes.
    """
    node_revenue = checkpoint(
        node_totals.select(*NODE_KEY, "total_revenue").filter("total_revenue > 0")
    )
    revenue_groups = node_revenue.groupBy("total_revenue").agg(
        F.sum("total_revenue").alias("combined")
    )
    curve = with_running_total(
        revenue_groups,
        F.col("combined"),
        [F.desc("total_revenue")],
        "running",
        grand_total="all",
    )
    cum_share = ratio("running", "all")
    return join_lookup(node_revenue, curve, "total_revenue").select(
        *node_revenue.columns,
        cum_share.alias("cum_revenue_share"),
        abc_class(cum_share).alias("abc_class"),
    )
