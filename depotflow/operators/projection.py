"""Project daily stock, assuming demand stays at its mean and open orders arrive when due."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotflow.sources.schemas import NODE_KEY

PROJECTION_DAYS = 28
_UNITS_TYPE = "decimal(28,3)"


def get_open_orders(orders: DataFrame, as_of: date) -> DataFrame:
    """Return placed, undelivered orders with a positive quantity, flagged with ``is_overdue``.

    ``due_date`` is the announced delivery date, falling back to the supplier's contracted date.
    """
    as_of_date = F.lit(as_of)
    due_date = F.coalesce("actual_delivery_date", "expected_delivery_date")
    is_undelivered = F.coalesce(F.col("actual_delivery_date") > as_of_date, F.lit(True))
    placed_orders = orders.filter(
        (F.col("order_date") <= as_of_date) & (F.col("order_quantity") > 0)
    )
    return placed_orders.filter(is_undelivered).select(
        "po_id",
        *NODE_KEY,
        "supplier_id",
        "order_date",
        "order_quantity",
        due_date.alias("due_date"),
        (due_date <= as_of_date).alias("is_overdue"),
    )


def compute_node_supply(
    snapshot: DataFrame,
    open_orders: DataFrame,
    as_of: date,
    horizon_days: int = PROJECTION_DAYS,
) -> DataFrame:
    """Compute each node's opening stock and daily arrivals within the projection horizon.

    ``open_orders`` is the output of ``get_open_orders``. Overdue orders are assumed never to arrive
    and are reported only as a total.
    """
    due_date = F.col("due_date")
    units = F.col("units")
    is_overdue = F.col("is_overdue")
    in_horizon = ~is_overdue & (F.datediff(due_date, F.lit(as_of)) <= horizon_days)
    per_node = (
        open_orders.groupBy(*NODE_KEY, due_date, is_overdue)
        .agg(F.sum("order_quantity").alias("units"))
        .groupBy(NODE_KEY)
        .agg(
            F.sum(F.when(is_overdue, units)).alias("overdue_units"),
            F.min(F.when(~is_overdue, due_date)).alias("next_delivery_date"),
            F.collect_list(F.when(in_horizon, F.struct(due_date, units))).alias(
                "arrivals"
            ),
        )
    )
    return snapshot.join(per_node, NODE_KEY, "left").select(
        *NODE_KEY,
        F.expr("greatest(on_hand_inventory - backorders, 0)").alias("opening_stock"),
        F.zeroifnull("overdue_units").alias("overdue_units"),
        "next_delivery_date",
        "mean_daily_demand",
        F.map_from_entries("arrivals").alias("arrivals"),
    )


def project_daily_stock(
    supply: DataFrame, as_of: date, horizon_days: int = PROJECTION_DAYS
) -> DataFrame:
    """Project each node's arrivals, lost demand and ending stock for each day after ``as_of``.

    No day-by-day simulation is needed. A stock balance that may go negative is a running sum, and
    cumulative lost demand is how far its running minimum falls below zero.
    """
    as_of_date = F.lit(as_of)
    dates = F.explode(
        F.sequence(F.date_add(as_of_date, 1), F.date_add(as_of_date, horizon_days))
    )
    node_window = Window.partitionBy(NODE_KEY).orderBy("projected_date")
    arriving_units = F.zeroifnull(F.try_element_at("arrivals", "projected_date"))
    cumulative_demand = F.col("mean_daily_demand") * F.datediff(
        "projected_date", as_of_date
    )
    balance = (
        F.col("opening_stock")
        + F.sum("arriving_units").over(node_window)
        - cumulative_demand
    )
    cumulative_lost = F.col("lost_so_far")
    return (
        supply.withColumn("projected_date", dates)
        .withColumn("arriving_units", arriving_units)
        .withColumn("balance", balance.cast(_UNITS_TYPE))
        .withColumn(
            "lost_so_far", F.greatest(-F.min("balance").over(node_window), F.lit(0))
        )
        .select(
            *NODE_KEY,
            "projected_date",
            "arriving_units",
            (cumulative_lost - F.lag(cumulative_lost, default=0).over(node_window))
            .cast(_UNITS_TYPE)
            .alias("lost_units"),
            (F.col("balance") + cumulative_lost)
            .cast(_UNITS_TYPE)
            .alias("ending_stock"),
        )
    )


def summarize_projection(supply: DataFrame, daily_stock: DataFrame) -> DataFrame:
    """Aggregate ``project_daily_stock`` output per node, flagging stockouts before any delivery."""
    is_stockout = F.col("lost_units") > 0
    totals = daily_stock.groupBy(NODE_KEY).agg(
        F.sum("arriving_units").alias("inbound_units"),
        F.sum("lost_units").cast(_UNITS_TYPE).alias("lost_units"),
        F.max_by("ending_stock", "projected_date").alias("ending_stock"),
        F.count_if(is_stockout).cast("int").alias("short_days"),
        F.min(F.when(is_stockout, F.col("projected_date"))).alias("first_short_date"),
    )
    stockout_before_delivery = F.expr(
        "coalesce(first_short_date < next_delivery_date, short_days > 0)"
    )
    nodes = supply.drop("mean_daily_demand", "arrivals")
    return nodes.join(totals, NODE_KEY).withColumn(
        "runs_out_first", stockout_before_delivery.cast("int")
    )
