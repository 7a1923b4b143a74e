"""Replenishment worklists and stock reports built from the inventory snapshot.

Reports use the snapshot's stored values so that they stay consistent with the source table.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.functions.classes import map_lookup
from depotflow.functions.inventory import value_at_cost
from depotflow.functions.rounding import ratio, rounded_ratio
from depotflow.operators.ranking import (
    top,
    with_dense_rank,
    with_row_number,
    with_group_row_number,
)
from depotflow.sources.schemas import NODE_KEY

# Days of coverage: the healthy range (inclusive) and the slow-moving stock threshold.
HEALTHY_COVERAGE_DAYS = (7, 30)
SLOW_MOVING_DAYS = 45
URGENCY_LEVELS = {1: "critical", 2: "high", 3: "medium"}


def enrich_snapshot(
    snapshot: DataFrame,
    products: DataFrame,
    warehouses: DataFrame,
    suppliers: DataFrame,
) -> DataFrame:
    """Enrich the snapshot with the names and purchasing terms that this module's reports need."""
    product_attrs = products.select(
        "sku_id",
        "sku_name",
        "category",
        "unit_cost",
        "moq",
        "batch_order_multiple",
        F.col("preferred_supplier_id").alias("supplier_id"),
    )
    return (
        snapshot.join(product_attrs, "sku_id")
        .join(warehouses.select("warehouse_id", "warehouse_name"), "warehouse_id")
        .join(suppliers.select("supplier_id", "supplier_name"), "supplier_id")
    )


def compute_capital_coverage(nodes: DataFrame) -> DataFrame:
    """Compute each node's stock value and coverage status, ranked by descending capital."""
    on_hand = F.col("on_hand_inventory")
    daily_demand = F.col("mean_daily_demand")
    min_days, max_days = HEALTHY_COVERAGE_DAYS
    status = (
        F.when(daily_demand == 0, "dead")
        .when(on_hand < min_days * daily_demand, "critical")
        .when(on_hand <= max_days * daily_demand, "healthy")
        .otherwise("overstocked")
    )
    coverage = nodes.select(
        *NODE_KEY,
        "warehouse_name",
        "sku_name",
        "category",
        "on_hand_inventory",
        "inventory_position",
        "unit_cost",
        value_at_cost(on_hand).alias("capital_on_hand"),
        value_at_cost("inventory_position").alias("capital_position"),
        "mean_daily_demand",
        ratio(on_hand, daily_demand).alias("coverage_days"),
        status.alias("coverage_status"),
    )
    return with_row_number(
        coverage, [F.desc("capital_on_hand"), *NODE_KEY], "capital_rank"
    )


def get_at_risk_nodes(nodes: DataFrame) -> DataFrame:
    """Return nodes with a stockout risk or reorder point flag, ranked by earliest stockout."""
    on_hand = F.col("on_hand_inventory")
    daily_demand = F.col("mean_daily_demand")
    lead_time_demand = (daily_demand * F.col("lead_time_days")).cast("decimal(18,3)")
    status = (
        F.when(on_hand <= 0, "stocked_out")
        .when(on_hand < lead_time_demand, "out_before_delivery")
        .when(_deficit() >= 0, "below_rop")
        .otherwise("safe")
    )
    at_risk = nodes.filter("is_stockout_risk = 1 OR is_below_rop = 1").select(
        *NODE_KEY,
        "warehouse_name",
        "sku_name",
        "on_hand_inventory",
        "on_order_inventory",
        "backorders",
        "lead_time_days",
        lead_time_demand.alias("lead_time_demand"),
        F.col("safety_stock_variable_lt").alias("safety_stock"),
        "reorder_point",
        rounded_ratio(on_hand, daily_demand, 1, half_up=True).alias(
            "days_until_stockout"
        ),
        status.alias("status"),
    )
    order_by = [F.asc_nulls_first("days_until_stockout"), *NODE_KEY]
    return with_row_number(at_risk, order_by, "urgency_rank")


def recommend_purchases(nodes: DataFrame) -> DataFrame:
    """Recommend an order for each node at or below its reorder point, largest deficit first."""
    order_lines = _build_order_lines(nodes).select(
        *NODE_KEY,
        "sku_name",
        "category",
        "supplier_id",
        "supplier_name",
        "on_hand_inventory",
        "on_order_inventory",
        "inventory_position",
        "reorder_point",
        _deficit().alias("inventory_deficit"),
        "eoq",
        "moq",
        "recommended_qty",
        value_at_cost("recommended_qty").alias("estimated_spend"),
    )
    return with_row_number(
        order_lines, [F.desc("inventory_deficit"), *NODE_KEY], "deficit_rank"
    )


def build_dispatch_board(nodes: DataFrame) -> DataFrame:
    """Dense-rank the recommended orders by urgency, then by descending order value."""
    priority = (
        F.when(F.col("on_hand_inventory") <= 0, 1)
        .when(F.col("days_of_coverage") < F.col("lead_time_days"), 2)
        .otherwise(3)
    )
    order_lines = _build_order_lines(nodes).select(
        *NODE_KEY,
        priority.alias("priority_code"),
        map_lookup(priority, URGENCY_LEVELS).alias("urgency_level"),
        "warehouse_name",
        "sku_name",
        "category",
        "supplier_id",
        "supplier_name",
        "on_hand_inventory",
        "inventory_position",
        "reorder_point",
        "days_of_coverage",
        "recommended_qty",
        value_at_cost("recommended_qty").alias("order_value"),
    )
    order_by = ["priority_code", F.desc("order_value")]
    ranked = with_dense_rank(
        order_lines, ["priority_code", "order_value"], order_by, "action_rank"
    )
    return ranked.select(*NODE_KEY, "action_rank", *order_lines.drop(*NODE_KEY).columns)


def draft_orders(board: DataFrame, suppliers: DataFrame, order_date: date) -> DataFrame:
    """Group the lines of the dispatch board into one order per supplier and warehouse."""
    orders = board.groupBy("supplier_id", "warehouse_id").agg(
        F.count("*").alias("line_count"),
        F.sum("recommended_qty").alias("order_units"),
        F.sum("order_value").alias("order_value"),
        F.min("priority_code").alias("priority_code"),
        F.min("action_rank").alias("first_action_rank"),
    )
    return orders.join(suppliers, "supplier_id").select(
        "supplier_id",
        "warehouse_id",
        F.lit(order_date).alias("order_date"),
        F.date_add(F.lit(order_date), "contracted_lead_time_days").alias(
            "expected_delivery_date"
        ),
        *orders.drop("supplier_id", "warehouse_id").columns,
    )


def build_action_board(nodes: DataFrame, within: str | None = None) -> DataFrame:
    """Rank nodes due for reorder, lowest coverage first, and add the cost of an EOQ order.

    If ``within`` is given, the ranking is partitioned by that column.
    """
    key_cols = [within, *NODE_KEY] if within else NODE_KEY
    reorder_nodes = nodes.filter("is_below_rop = 1").select(
        *key_cols,
        "warehouse_name",
        "sku_name",
        "category",
        "supplier_name",
        "on_hand_inventory",
        "inventory_position",
        "reorder_point",
        "days_of_coverage",
        "eoq",
        value_at_cost("eoq").alias("order_spend"),
    )
    order_by = ["days_of_coverage", *NODE_KEY]
    if within:
        ranked = with_group_row_number(
            reorder_nodes, within, order_by, "board_rank", "board_size"
        )
    else:
        ranked = with_row_number(reorder_nodes, order_by, "board_rank")
    return ranked.select(
        *key_cols, "board_rank", *reorder_nodes.drop(*key_cols).columns
    )


def get_slow_moving_stock(nodes: DataFrame, days: int = SLOW_MOVING_DAYS) -> DataFrame:
    """Return class A and B nodes with demand and over ``days`` of stock, largest capital first."""
    on_hand = F.col("on_hand_inventory")
    daily_demand = F.col("mean_daily_demand")
    slow_moving = nodes.filter(
        F.col("abc_class").isin("A", "B")
        & (daily_demand > 0)
        & (on_hand > days * daily_demand)
    )
    report = slow_moving.select(
        *NODE_KEY,
        "sku_name",
        "category",
        "abc_class",
        "xyz_class",
        "on_hand_inventory",
        "unit_cost",
        value_at_cost(on_hand).alias("capital_locked"),
        "mean_daily_demand",
        ratio(on_hand, daily_demand).alias("coverage_days"),
    )
    return with_row_number(
        report, [F.desc("capital_locked"), *NODE_KEY], "capital_rank"
    )


def summarize_capital_by_category_warehouse(
    nodes: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate node count and inventory capital by ``group_cols``, category and warehouse."""
    return nodes.groupBy(*group_cols, "category", "warehouse_id", "warehouse_name").agg(
        F.count("*").alias("nodes"),
        F.sum("inventory_capital_tied").alias("capital_tied"),
    )


def select_coverage_vs_capital(
    nodes: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Select one point per node for the coverage vs. capital chart, keeping ``extra_cols``."""
    return nodes.select(
        *extra_cols,
        *NODE_KEY,
        "sku_name",
        "abc_class",
        "days_of_coverage",
        "inventory_capital_tied",
        "mean_daily_demand",
    )


def summarize_value_by_segment(snapshot: DataFrame) -> DataFrame:
    """Aggregate node count and inventory value by ABC-XYZ segment."""
    return snapshot.groupBy("abc_class", "xyz_class").agg(
        F.count("*").alias("nodes"),
        F.sum("inventory_capital_tied").alias("inventory_value"),
    )


def get_top_critical_items(
    snapshot: DataFrame, products: DataFrame, count: int = 15
) -> DataFrame:
    """Return the SKUs with the lowest ratio of stock to reorder point across all warehouses."""
    metrics = {
        "on_hand_units": F.sum("on_hand_inventory"),
        "reorder_point_units": F.sum("reorder_point"),
        "safety_stock_units": F.sum("safety_stock_variable_lt"),
        "stock_ratio": ratio(F.sum("on_hand_inventory"), F.sum("reorder_point")),
    }
    per_sku = snapshot.groupBy("sku_id").agg(
        *(expr.alias(name) for name, expr in metrics.items())
    )
    valid_skus = per_sku.dropna(subset="stock_ratio")
    critical = top(valid_skus, ["stock_ratio", "sku_id"], count, "critical_rank")
    return critical.join(products, "sku_id").select(
        "sku_id", "critical_rank", "sku_name", *metrics
    )


def _deficit() -> Column:
    return F.col("reorder_point") - F.col("inventory_position")


def _build_order_lines(nodes: DataFrame) -> DataFrame:
    """Return nodes due for reorder, with a whole-pack quantity covering deficit, EOQ and MOQ."""
    required_qty = F.greatest(_deficit(), "eoq", "moq")
    rounded_qty = required_qty + F.pmod(-required_qty, "batch_order_multiple")
    return nodes.filter(_deficit() >= 0).withColumn("recommended_qty", rounded_qty)
