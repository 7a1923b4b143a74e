"""Current and historical inventory snapshots comparing stock counts with the replenishment plan."""

from collections.abc import Collection
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotflow.functions.inventory import (
    value_at_cost,
    inventory_position,
    reorder_point,
    safety_stock,
)
from depotflow.functions.moments import (
    DEMAND_MOMENTS,
    demand_moments,
    planning_demand_stats,
)
from depotflow.functions.rounding import (
    ratio,
    round_decimal,
    rounded_ratio,
    sum_or_zero,
)
from depotflow.operators.combine import union_by_name
from depotflow.operators.demand import node_history_window, with_node_hash
from depotflow.operators.segmentation import CLASS_COLUMNS
from depotflow.sources.schemas import FACT_INVENTORY_SNAPSHOT, NODE_KEY, REORDER_ALERTS

STOCK_COLUMNS = ["on_hand_inventory", "on_order_inventory", "backorders"]

# Floor on daily demand, so that dead stock has finite days of coverage.
MIN_COVERAGE_DEMAND = Decimal("0.05")
# Default classes for SKUs that have not been profiled.
DEFAULT_CLASSES = {"abc_class": "B", "xyz_class": "Y", "abc_xyz_segment": "BY"}


def deduplicate_counts(stock_counts: DataFrame) -> DataFrame:
    """Deduplicate resent stock counts by count date and node."""
    return stock_counts.dropDuplicates(["count_date", *NODE_KEY])


def get_latest_counts(stock_counts: DataFrame, as_of: date) -> DataFrame:
    """Return each node's latest stock count on or before ``as_of``."""
    return (
        stock_counts.filter(F.col("count_date") <= F.lit(as_of))
        .groupBy(NODE_KEY)
        .agg(*(F.max_by(name, "count_date").alias(name) for name in STOCK_COLUMNS))
    )


def compute_stock_health(
    plan: DataFrame, stock_counts: DataFrame, as_of: date
) -> DataFrame:
    """Compute the snapshot columns, except ABC-XYZ classes, for planned nodes with a stock count.

    Formulas use the unrounded demand statistics; the table stores them rounded.
    """
    nodes = plan.join(get_latest_counts(stock_counts, as_of), NODE_KEY)
    total_days = F.col("total_days")
    on_hand = F.col("on_hand_inventory")
    coverage_demand = F.greatest("total_units", total_days * MIN_COVERAGE_DEMAND)
    stock_health = nodes.withColumns(
        {
            "snapshot_date": F.lit(as_of),
            "mean_daily_demand": rounded_ratio("total_units", total_days, 3),
            "std_daily_demand": round_decimal(F.col("std_daily_demand"), 3),
            "cv_demand": round_decimal(F.col("cv_demand"), 4),
            "days_of_coverage": rounded_ratio(on_hand * total_days, coverage_demand, 1),
            "inventory_capital_tied": value_at_cost(on_hand),
            **_position_and_flags(),
        }
    )
    return stock_health.select(
        [c for c in FACT_INVENTORY_SNAPSHOT.columns if c not in CLASS_COLUMNS]
    )


def build_inventory_snapshot(stock_health: DataFrame, classes: DataFrame) -> DataFrame:
    """Add each SKU's ABC and XYZ class to the output of ``compute_stock_health``."""
    classified = stock_health.join(
        classes.select("sku_id", *CLASS_COLUMNS), "sku_id", "left"
    )
    return classified.fillna(DEFAULT_CLASSES).select(FACT_INVENTORY_SNAPSHOT.columns)


def get_excluded_nodes(
    node_totals: DataFrame, plan: DataFrame, snapshot: DataFrame
) -> DataFrame:
    """Return nodes that have demand but no snapshot row, with the exclusion ``reason``."""
    missing_nodes = node_totals.select(NODE_KEY).join(snapshot, NODE_KEY, "left_anti")
    planned_nodes = plan.select(*NODE_KEY, F.lit("no_stock_count").alias("reason"))
    return missing_nodes.join(planned_nodes, NODE_KEY, "left").fillna(
        {"reason": "unusable_supplier_terms"}
    )


def summarize_inventory(
    snapshot: DataFrame, group_keys: Collection[str] = ()
) -> DataFrame:
    """Aggregate stock, capital, reorder, risk and safety stock metrics, overall or per group."""
    node_count = F.count("*")
    below_rop_count = sum_or_zero("is_below_rop")
    at_risk_count = sum_or_zero("is_stockout_risk")
    avg_columns = (
        "days_of_coverage",
        "safety_stock_fixed_lt",
        "safety_stock_variable_lt",
    )
    return snapshot.groupBy(*group_keys).agg(
        node_count.alias("nodes"),
        sum_or_zero("on_hand_inventory").alias("on_hand_units"),
        sum_or_zero("inventory_capital_tied").alias("capital_tied"),
        below_rop_count.alias("below_rop_nodes"),
        at_risk_count.alias("at_risk_nodes"),
        ratio(below_rop_count, node_count).alias("below_rop_share"),
        ratio(at_risk_count, node_count).alias("at_risk_share"),
        *(ratio(F.sum(name), node_count).alias(f"avg_{name}") for name in avg_columns),
    )


def build_snapshot_history(
    demand: DataFrame,
    stock_counts: DataFrame,
    supply_terms: DataFrame,
    z: float,
    dates: Collection[date],
) -> DataFrame:
    """Build point-in-time snapshots for stock counts on ``dates``, using demand through each date.

    ``supply_terms`` holds the lead times of the SKUs to plan. Stock counts and demand moments are
    unioned into one timeline per node and the moments are summed cumulatively, so demand is read
    once regardless of the number of dates.
    """
    sorted_dates = sorted(dates)
    snapshot_counts = deduplicate_counts(
        stock_counts.filter(F.col("count_date").isin(sorted_dates))
    )
    # Assign each demand row to the first snapshot date on or after its demand date.
    period_moments = (
        demand.filter(F.col("demand_date") <= F.lit(sorted_dates[-1]))
        .groupBy(
            *NODE_KEY,
            _first_on_or_after(F.col("demand_date"), sorted_dates).alias("count_date"),
        )
        .agg(*demand_moments())
    )
    cumulative_window = node_history_window("count_date").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    timeline = with_node_hash(
        union_by_name([period_moments, snapshot_counts])
    ).withColumns(
        {name: F.sum(name).over(cumulative_window) for name in DEMAND_MOMENTS}
    )
    plan_history = (
        timeline.filter(F.isnotnull("on_hand_inventory") & F.isnotnull("total_days"))
        .join(supply_terms, "sku_id")
        .withColumns(planning_demand_stats())
        .withColumn("safety_stock", safety_stock(z))
        .withColumn("reorder_point", reorder_point("safety_stock"))
    )
    status_columns = _position_and_flags()
    return plan_history.withColumns(status_columns).select(
        F.col("count_date").alias("snapshot_date"),
        *NODE_KEY,
        F.col("total_days").alias("history_days"),
        "mean_daily_demand",
        "safety_stock",
        "reorder_point",
        "on_hand_inventory",
        *status_columns,
    )


def build_reorder_alerts(
    stock_counts: DataFrame,
    reorder_points: DataFrame,
    prior_alerts: DataFrame | None = None,
) -> DataFrame:
    """Build one alert per run of consecutive stock counts at or below a node's reorder point.

    ``stock_counts`` must already be deduplicated (see ``deduplicate_counts``). An alert closes on
    the date of the next count above the reorder point. ``prior_alerts`` holds alerts opened before
    their node's ``stock_counts``, which are used in place of the earlier counts they summarize.
    """
    intervals = stock_counts.join(
        reorder_points.select(*NODE_KEY, "reorder_point"), NODE_KEY
    ).select(
        *NODE_KEY,
        "reorder_point",
        F.col("count_date").alias("opened_date"),
        F.col("count_date").alias("last_low_date"),
        F.lit(1).cast("bigint").alias("low_counts"),
        inventory_position().alias("lowest_position"),
    )
    if prior_alerts is not None:
        intervals = intervals.unionByName(prior_alerts.select(intervals.columns))
    is_low_stock = F.col("lowest_position") <= F.col("reorder_point")
    # Gaps and islands: scanning newest first gives every count in a run the same closing date.
    descending_window = Window.partitionBy(NODE_KEY).orderBy(F.desc("opened_date"))
    closed_date = F.min(F.when(~is_low_stock, F.col("opened_date"))).over(
        descending_window
    )
    alerts = (
        intervals.withColumn("closed_date", closed_date)
        .filter(is_low_stock)
        .groupBy(*NODE_KEY, "reorder_point", "closed_date")
        .agg(
            F.min("opened_date").alias("opened_date"),
            F.max("last_low_date").alias("last_low_date"),
            F.sum("low_counts").alias("low_counts"),
            F.min("lowest_position").alias("lowest_position"),
        )
    )
    return alerts.select(REORDER_ALERTS.columns)


def _position_and_flags() -> dict[str, Column]:
    is_below_rop = inventory_position() <= F.col("reorder_point")
    # On-hand stock is below lead time demand; cross-multiplied to use integer arithmetic.
    has_shortfall = F.expr(
        "on_hand_inventory * total_days < total_units * lead_time_days"
    )
    return {
        "inventory_position": inventory_position(),
        "is_below_rop": is_below_rop.cast("int"),
        "is_stockout_risk": (is_below_rop | has_shortfall).cast("int"),
    }


def _first_on_or_after(date_column: Column, sorted_dates: list[date]) -> Column:
    """Build a binary search expression for the first date on or after ``date_column``.

    Assumes that the last of ``sorted_dates`` is on or after ``date_column``.
    """
    if len(sorted_dates) == 1:
        return F.lit(sorted_dates[0])
    earlier = sorted_dates[: len(sorted_dates) // 2]
    later = sorted_dates[len(sorted_dates) // 2 :]
    return F.when(
        date_column <= F.lit(earlier[-1]), _first_on_or_after(date_column, earlier)
    ).otherwise(_first_on_or_after(date_column, later))
