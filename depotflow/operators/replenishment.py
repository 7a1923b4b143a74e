"""Safety stock, reorder points and order quantities per node."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotflow.defaults import SERVICE_LEVEL
from depotflow.functions.classes import map_lookup
from depotflow.functions.inventory import (
    value_at_cost,
    economic_order_quantity,
    round_to_order_quantity,
    reorder_point,
    safety_stock,
    z_score,
)
from depotflow.functions.moments import (
    DEMAND_MOMENTS,
    demand_moments,
    planning_demand_stats,
)
from depotflow.functions.rounding import ceil_units, ratio
from depotflow.sources.schemas import NODE_KEY

# Baseline heuristic that planned policies are compared with, in days of mean demand.
BASELINE_REORDER_DAYS = 14
BASELINE_ORDER_DAYS = 21
CLASS_SERVICE_LEVELS = {"A": 0.98, "B": 0.95, "C": 0.90}

REVIEW_CYCLE_DAYS, MIN_CYCLE_DAYS = 18, 7
NO_HISTORY_DAILY_DEMAND = 2.0
# Maximum number of warehouse IDs to inline in a query plan as an array literal.
LISTED_WAREHOUSES = 10_000

PARAMETER_COLUMNS = [
    *NODE_KEY,
    "total_days",
    "total_units",
    "mean_daily_demand",
    "std_daily_demand",
    "cv_demand",
    "lead_time_days",
    "lead_time_std_days",
    "safety_stock_fixed_lt",
    "safety_stock_variable_lt",
    "reorder_point",
    "eoq",
    "baseline_rop",
    "baseline_order_qty",
]


def join_supply_terms(products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Join products to their preferred supplier's contracted lead time, keeping valid ones only."""
    contracts = suppliers.select(
        "supplier_id",
        F.col("contracted_lead_time_days").alias("lead_time_days"),
        "lead_time_std_days",
    ).filter(F.col("lead_time_days") >= 0)
    product_terms = products.select(
        "sku_id",
        F.col("preferred_supplier_id").alias("supplier_id"),
        "base_sell_price",
        "unit_cost",
        "moq",
        "batch_order_multiple",
        "fixed_ordering_cost",
    )
    return product_terms.join(contracts, "supplier_id")


def get_orderable_terms(products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Return supply terms for products with a valid order multiple, MOQ and ordering cost."""
    return join_supply_terms(products, suppliers).filter(
        "batch_order_multiple >= 1 AND moq >= 1 AND fixed_ordering_cost >= 0"
    )


def build_replenishment_plan(
    node_totals: DataFrame,
    products: DataFrame,
    warehouses: DataFrame,
    suppliers: DataFrame,
    service_level: float = SERVICE_LEVEL,
) -> DataFrame:
    """Return ``PARAMETER_COLUMNS`` for each node, followed by the underlying cost and supply terms.

    Nodes whose product is filtered out by ``get_orderable_terms`` are excluded.
    """
    holding_rates = warehouses.selectExpr(
        "warehouse_id", "annual_holding_cost_rate AS holding_rate"
    )
    nodes = (
        node_totals.select(*NODE_KEY, *DEMAND_MOMENTS)
        .join(get_orderable_terms(products, suppliers), "sku_id")
        .join(holding_rates, "warehouse_id")
        .withColumns(planning_demand_stats())
    )
    z = z_score(service_level)
    mean_demand = F.col("mean_daily_demand")
    plan = nodes.withColumns(
        {
            "service_level_target": F.lit(service_level),
            "z_score": F.lit(z),
            "cv_demand": F.col("std_daily_demand")
            / F.greatest(mean_demand, F.lit(0.001)),
            "safety_stock_fixed_lt": safety_stock(z, lead_deviation=F.lit(0)),
            "safety_stock_variable_lt": safety_stock(z),
            "eoq": economic_order_quantity(mean_demand, "holding_rate"),
            "baseline_rop": ceil_units(BASELINE_REORDER_DAYS * mean_demand),
            "baseline_order_qty": round_to_order_quantity(
                BASELINE_ORDER_DAYS * mean_demand
            ),
        }
    ).withColumn("reorder_point", reorder_point("safety_stock_variable_lt"))
    return plan.select(*PARAMETER_COLUMNS, *plan.drop(*PARAMETER_COLUMNS).columns)


def compute_cycle_order_sizes(
    node_totals: DataFrame,
    products: DataFrame,
    warehouses: DataFrame,
    cycle_days: int = REVIEW_CYCLE_DAYS,
) -> DataFrame:
    """Size one review cycle's order for every product-warehouse pair, with or without history.

    Pairs are built by exploding an array literal of warehouse IDs, which needs no shuffle. Above
    ``LISTED_WAREHOUSES`` warehouses, this falls back to a cross join.
    """
    valid_products = products.filter("batch_order_multiple >= 1")
    warehouse_keys = warehouses.select("warehouse_id")
    warehouse_ids = [
        row.warehouse_id for row in warehouse_keys.take(LISTED_WAREHOUSES + 1)
    ]
    if len(warehouse_ids) <= LISTED_WAREHOUSES:
        nodes = valid_products.withColumn(
            "warehouse_id", F.explode(F.lit(warehouse_ids).cast("array<string>"))
        )
    else:
        nodes = valid_products.crossJoin(warehouse_keys)
    mean_demand = F.coalesce(
        ratio("total_units", "total_days"), F.lit(NO_HISTORY_DAILY_DEMAND)
    )
    return nodes.join(node_totals, NODE_KEY, "left").select(
        *NODE_KEY,
        F.isnotnull("total_days").alias("has_history"),
        mean_demand.alias("mean_daily_demand"),
        round_to_order_quantity(mean_demand * max(cycle_days, MIN_CYCLE_DAYS)).alias(
            "order_size"
        ),
    )


def replan_by_abc_class(
    plan: DataFrame,
    classes: DataFrame,
    service_levels: Mapping[str, float] = CLASS_SERVICE_LEVELS,
) -> DataFrame:
    """Re-plan each node at its ABC class's service level and report the change from ``plan``."""
    abc = F.col("abc_class")
    buffer = safety_stock(
        map_lookup(
            abc, {name: z_score(level) for name, level in service_levels.items()}
        )
    )
    safety_stock_change = buffer - F.col("safety_stock_variable_lt")
    return plan.join(classes.select("sku_id", "abc_class"), "sku_id").select(
        *NODE_KEY,
        "abc_class",
        map_lookup(abc, service_levels).alias("service_level"),
        buffer.alias("safety_stock"),
        reorder_point(buffer).alias("reorder_point"),
        safety_stock_change.alias("safety_stock_change"),
        value_at_cost(safety_stock_change).alias("capital_change"),
    )


def replan_with_observed_lead_times(
    plan: DataFrame, lead_time_stats: DataFrame
) -> DataFrame:
    """Re-plan each node with observed lead times if its supplier has at least two orders."""
    observed_stats = lead_time_stats.filter(F.col("total_orders") >= 2).select(
        "supplier_id", "avg_actual_lt", "std_actual_lt"
    )
    lead_time_columns = {
        "lead_source": F.when(F.isnull("avg_actual_lt"), "contracted").otherwise(
            "observed"
        ),
        "lead_mean": F.coalesce(
            "avg_actual_lt", F.col("lead_time_days").cast("double")
        ),
        "lead_std": F.coalesce(
            "std_actual_lt", F.col("lead_time_std_days").cast("double")
        ),
    }
    nodes = plan.join(observed_stats, "supplier_id", "left").withColumns(
        lead_time_columns
    )
    buffer = safety_stock(
        F.col("z_score"), lead_time="lead_mean", lead_deviation="lead_std"
    )
    rop = reorder_point(buffer, lead_time="lead_mean")
    return nodes.select(
        *NODE_KEY,
        "supplier_id",
        *lead_time_columns,
        *_revised_plan_columns(buffer, rop),
    )


def replan_from_forecasts(plan: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Re-plan each node using the forecast and RMSE of its model with the lowest absolute error."""
    model_metrics = forecasts.groupBy(*NODE_KEY, "model_name").agg(
        F.sum("absolute_error").alias("total_error"),
        ratio(F.sum("forecast_units"), F.count("*")).alias("forecast_daily_demand"),
        F.sqrt(ratio(F.sum("squared_error"), F.count("*"))).alias("forecast_rmse"),
    )
    model_columns = ["model_name", "forecast_daily_demand", "forecast_rmse"]
    best_models = model_metrics.groupBy(NODE_KEY).agg(
        F.min(F.struct("total_error", *model_columns)).alias("best")
    )
    buffer = safety_stock(F.col("z_score"), "forecast_daily_demand", "forecast_rmse")
    return plan.join(best_models.select(*NODE_KEY, "best.*"), NODE_KEY).select(
        *NODE_KEY,
        *model_columns,
        *_revised_plan_columns(buffer, reorder_point(buffer, "forecast_daily_demand")),
    )


def compute_quarterly_reorder_points(
    demand: DataFrame,
    products: DataFrame,
    suppliers: DataFrame,
    service_level: float = SERVICE_LEVEL,
) -> DataFrame:
    """Compute each node's reorder point per calendar quarter, using only that quarter's demand."""
    quarter_start = F.trunc("demand_date", "quarter").alias("quarter_start")
    quarterly_stats = (
        demand.groupBy(*NODE_KEY, quarter_start)
        .agg(*demand_moments())
        .join(join_supply_terms(products, suppliers), "sku_id")
        .withColumns(planning_demand_stats())
    )
    buffer = safety_stock(z_score(service_level))
    reorder_points = quarterly_stats.select(
        *NODE_KEY,
        "quarter_start",
        "total_days",
        "mean_daily_demand",
        "std_daily_demand",
        buffer.alias("safety_stock"),
        reorder_point(buffer).alias("reorder_point"),
    )
    previous_rop = F.lag("reorder_point").over(
        Window.partitionBy(NODE_KEY).orderBy("quarter_start")
    )
    return reorder_points.withColumn(
        "reorder_point_change", F.col("reorder_point") - previous_rop
    )


def _revised_plan_columns(buffer: Column, rop: Column) -> list[Column]:
    return [
        buffer.alias("safety_stock"),
        rop.alias("reorder_point"),
        (rop - F.col("reorder_point")).alias("reorder_point_change"),
    ]
