"""Backtests of replenishment policies against historical demand.

Nodes are independent, so each node's series is joined to its policies and simulated within its
partition. Lead times are measured in rows of the series: days without a demand row do not count.
"""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.defaults import SEED
from depotflow.functions.draws import normal_draw
from depotflow.functions.inventory import (
    value_at_cost,
    reorder_point,
    safety_stock,
    z_score,
)
from depotflow.functions.rounding import (
    MONEY,
    MONEY_TOTAL,
    from_minor_units,
    percentage,
    ratio,
    rounded_ratio,
    sum_or_zero,
)
from depotflow.functions.stock_flow import daily_flow, total_flow
from depotflow.operators.demand import node_series
from depotflow.session import get_default_partition_count
from depotflow.sources.schemas import NODE_KEY

BASELINE, OPTIMIZED = "baseline", "optimized"

# Opening stock in days of mean demand; the optimized policy adds its safety stock.
BASELINE_OPENING_DAYS = 10
OPTIMIZED_OPENING_DAYS = 7
MIN_OPENING_STOCK = 5
# Penalty per unit of lost sales, in addition to the lost margin.
GOODWILL_COST = Decimal("2.00")
SERVICE_PERCENTS = (90, 95, 98, 99)

POLICY_COLUMNS = [
    *NODE_KEY,
    "policy_name",
    "reorder_point",
    "order_qty",
    "opening_stock",
    "lead_days",
    "unit_cost",
    "fixed_ordering_cost",
    "holding_rate",
    "stockout_penalty",
]
COST_TYPES = ("holding", "ordering", "stockout")


def build_policy_table(
    plan: DataFrame, goodwill_cost: Decimal = GOODWILL_COST
) -> DataFrame:
    """Build both policies per node, with ``POLICY_COLUMNS`` and the contracted lead time."""
    opening_stock = _opening_stock(BASELINE_OPENING_DAYS)
    policies = F.array(
        _policy_struct(
            BASELINE, F.col("baseline_rop"), F.col("baseline_order_qty"), opening_stock
        ),
        _optimized_policy_struct(F.col("safety_stock_variable_lt")),
    )
    return plan.select(
        *NODE_KEY,
        F.inline(policies),
        *_cost_columns(goodwill_cost),
        "lead_time_days",
        "lead_time_std_days",
    )


def sample_lead_times(seed: int = SEED) -> Column:
    """Sample Gaussian lead times from the supplier's terms for ``simulate_policy_ledger``."""

    def sample_lead_time(day: Column) -> Column:
        noise = F.col("lead_time_std_days") * normal_draw(
            seed, *NODE_KEY, "policy_name", day
        )
        return F.greatest(F.rint(F.col("lead_time_days") + noise), F.lit(1)).cast("int")

    return F.transform("dates", sample_lead_time)


def simulate_policy_ledger(
    demand: DataFrame,
    policies: DataFrame,
    start_date: date,
    lead_times: Column | None = None,
) -> DataFrame:
    """Simulate each policy from ``start_date``, returning one row per day, node and policy.

    Each day, due orders arrive, demand is fulfilled from stock or lost, and one order is placed if
    stock plus open orders is at or below the reorder point. Orders use the policy's ``lead_days``
    unless ``lead_times`` provides a lead time for each of the node's ``dates``, in which case the
    ledger includes it as ``drawn_lead_days``.
    """
    contracted_lead_times = F.array_repeat("lead_days", F.size("dates"))
    simulations = (
        _join_demand_series(
            policies, demand.filter(F.col("demand_date") >= F.lit(start_date))
        )
        .withColumn(
            "leads", contracted_lead_times if lead_times is None else lead_times
        )
        .withColumn("flow", daily_flow(F.col("units"), F.col("leads")))
    )
    daily_rows = simulations.select(
        "*", F.posexplode("dates").alias("step", "demand_date")
    )

    def at_step(name: str) -> Column:
        return F.col(name)[F.col("step")]

    lost_units = at_step("units") - at_step("flow.fulfilled")
    has_order = at_step("flow.placed") > 0
    ledger = daily_rows.select(
        "demand_date",
        *NODE_KEY,
        "policy_name",
        F.when(has_order, at_step("leads")).alias("drawn_lead_days"),
        at_step("flow.received").alias("po_received_units"),
        (at_step("flow.on_hand") + at_step("flow.fulfilled")).alias(
            "beginning_inventory"
        ),
        at_step("units").alias("demand_units"),
        at_step("flow.fulfilled").alias("fulfilled_units"),
        lost_units.alias("lost_sales_units"),
        at_step("flow.on_hand").alias("ending_inventory"),
        at_step("flow.placed").alias("po_placed_units"),
        at_step("flow.on_order").alias("ending_on_order"),
        (lost_units > 0).cast("int").alias("is_stockout"),
        "unit_cost",
        from_minor_units(at_step("flow.holding_mills"), 3).alias("holding_cost"),
        F.when(has_order, F.col("fixed_ordering_cost"))
        .otherwise(0)
        .alias("ordering_cost"),
        (lost_units * F.col("stockout_penalty")).cast(MONEY).alias("stockout_cost"),
        from_minor_units(at_step("flow.total_cents"), 2).alias("total_cost"),
    )
    return ledger.drop("drawn_lead_days") if lead_times is None else ledger


def simulate_policy_totals(demand: DataFrame, policies: DataFrame) -> DataFrame:
    """Simulate all of ``demand`` and return totals per node and policy, without daily rows."""
    simulations = _join_demand_series(policies, demand)
    simulations = simulations.withColumn(
        "flow", total_flow(F.col("units"), F.col("lead_days"))
    )
    return simulations.select(
        *NODE_KEY,
        "policy_name",
        F.size("units").cast("bigint").alias("total_days"),
        F.col("flow.stockouts").alias("stockout_days"),
        F.col("flow.orders").alias("orders_placed"),
        (F.col("flow.fulfilled") + F.col("flow.lost")).alias("total_demand"),
        F.col("flow.fulfilled").alias("total_fulfilled"),
        F.col("flow.lost").alias("total_lost_sales"),
        F.col("flow.received").alias("total_received"),
        F.col("flow.on_hand").alias("final_inventory"),
        F.col("flow.on_order").alias("final_on_order"),
        from_minor_units(F.col("flow.total_cents"), 2, precision=28).alias(
            "total_cost"
        ),
    )


def select_cheapest_service_levels(
    demand: DataFrame,
    plan: DataFrame,
    service_percents: Sequence[int] = SERVICE_PERCENTS,
    goodwill_cost: Decimal = GOODWILL_COST,
) -> DataFrame:
    """Select the service level that minimizes each node's optimized policy cost on ``demand``.

    Ties go to the lowest level. ``savings_vs_95`` is null unless 95 is in ``service_percents``.
    """
    level_cols = ["service_level_pct", "safety_stock"]
    levels = (
        F.struct(F.lit(pct), safety_stock(z_score(pct / 100)))
        for pct in service_percents
    )
    simulations = (
        _join_demand_series(plan, demand)
        .select("*", F.inline(F.array(*levels)).alias(*level_cols))
        .withColumn("rule", _optimized_policy_struct(F.col("safety_stock")))
        .select(
            *NODE_KEY, "units", *level_cols, "rule.*", *_cost_columns(goodwill_cost)
        )
        .withColumn("flow", total_flow(F.col("units"), F.col("lead_days")))
    )
    cost_cents = F.col("flow.total_cents")
    outcome = F.struct(
        cost_cents.alias("cents"), *level_cols, "reorder_point", F.col("flow.lost")
    )
    cheapest = simulations.groupBy(NODE_KEY).agg(
        F.min(outcome).alias("best"),
        F.min(F.when(F.col("service_level_pct") == 95, cost_cents)).alias(
            "cents_at_95"
        ),
    )
    savings = F.col("cents_at_95") - F.col("best.cents")
    return cheapest.select(
        *NODE_KEY,
        *(f"best.{name}" for name in (*level_cols, "reorder_point")),
        F.col("best.lost").alias("total_lost_sales"),
        from_minor_units(F.col("best.cents"), 2, precision=28).alias("total_cost"),
        from_minor_units(savings, 2, precision=28).alias("savings_vs_95"),
    )


def compare_policies(ledger: DataFrame) -> DataFrame:
    """Aggregate service and cost metrics for each policy over the whole ledger."""
    agg_exprs = {
        "total_observations": F.count("*"),
        "stockout_occurrences": F.sum("is_stockout"),
        "total_demand": F.sum("demand_units"),
        "total_fulfilled": F.sum("fulfilled_units"),
        "total_lost_sales": F.sum("lost_sales_units"),
        **{
            f"total_{cost_type}_cost": F.sum(f"{cost_type}_cost")
            for cost_type in COST_TYPES
        },
        "total_modeled_cost": F.sum("total_cost"),
    }
    per_node = ledger.groupBy("policy_name", *NODE_KEY).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items()),
        F.sum("ending_inventory").alias("stock"),
        F.sum(value_at_cost("ending_inventory")).alias("capital"),
    )
    dtypes = dict(per_node.dtypes)
    node_count = F.count("*")
    row_count = F.sum("total_observations")
    return per_node.groupBy("policy_name").agg(
        node_count.alias("nodes"),
        *(F.sum(name).cast(dtypes[name]).alias(name) for name in agg_exprs),
        ratio(F.sum("stock"), row_count).alias("avg_inventory"),
        percentage(F.sum("total_fulfilled"), F.sum("total_demand")).alias(
            "fill_rate_pct"
        ),
        percentage(F.sum("stockout_occurrences"), row_count).alias("stockout_rate_pct"),
        (ratio(F.sum("capital"), row_count) * node_count).alias("avg_working_capital"),
    )


def compute_policy_savings(ledger: DataFrame) -> DataFrame:
    """Return the optimized policy's savings over the baseline as a single row."""
    baseline_cost, optimized_cost = (
        sum_or_zero(F.when(F.col("policy_name") == name, F.col("total_cost")))
        for name in (BASELINE, OPTIMIZED)
    )
    return ledger.agg(
        baseline_cost.alias("baseline_cost"),
        optimized_cost.alias("optimized_cost"),
        (baseline_cost - optimized_cost).cast(MONEY_TOTAL).alias("savings"),
        percentage(baseline_cost - optimized_cost, baseline_cost).alias("savings_pct"),
    )


def summarize_costs_by_type(ledger: DataFrame) -> DataFrame:
    """Sum each policy's holding, ordering and stockout costs and unpivot them into three rows."""
    totals = ledger.groupBy("policy_name").agg(
        *(
            F.sum(f"{name}_cost").cast("decimal(28,3)").alias(name)
            for name in COST_TYPES
        )
    )
    return totals.unpivot("policy_name", list(COST_TYPES), "cost_type", "amount")


def summarize_costs_by_warehouse_category(
    ledger: DataFrame, products: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Aggregate service and cost metrics by policy, warehouse and product category."""
    group_cols = ["policy_name", "warehouse_id", "category"]
    unit_cols = ("demand_units", "fulfilled_units", "lost_sales_units")
    totals = (
        ledger.join(products.select("sku_id", "category"), "sku_id")
        .groupBy(group_cols)
        .agg(
            *(F.sum(name).alias(name) for name in unit_cols),
            percentage(F.sum("fulfilled_units"), F.sum("demand_units")).alias(
                "fill_rate_pct"
            ),
            *(
                F.sum(f"{name}_cost").alias(f"{name}_cost")
                for name in (*COST_TYPES, "total")
            ),
        )
    )
    return totals.join(warehouses, "warehouse_id").select(
        *group_cols, "warehouse_name", *totals.drop(*group_cols).columns
    )


def _join_demand_series(node_params: DataFrame, demand: DataFrame) -> DataFrame:
    """Join each node's demand series to ``node_params``, repartitioning for full parallelism.

    The series arrays look small to the optimizer, but simulating them is most of the work.
    """
    series = node_series(demand).repartition(
        get_default_partition_count(demand.sparkSession), *NODE_KEY
    )
    return series.join(node_params.hint("merge"), NODE_KEY)


def _opening_stock(days: int, safety_stock_units: Column | int = 0) -> Column:
    units = safety_stock_units + days * rounded_ratio("total_units", "total_days", 3)
    return F.greatest(F.bround(units).cast("bigint"), F.lit(MIN_OPENING_STOCK))


def _policy_struct(
    name: str, rop: Column, order_qty: Column, opening_stock: Column
) -> Column:
    return F.struct(
        F.lit(name).alias("policy_name"),
        rop.alias("reorder_point"),
        order_qty.alias("order_qty"),
        opening_stock.alias("opening_stock"),
    )


def _optimized_policy_struct(safety_stock_units: Column) -> Column:
    opening_stock = _opening_stock(OPTIMIZED_OPENING_DAYS, safety_stock_units)
    return _policy_struct(
        OPTIMIZED, reorder_point(safety_stock_units), F.col("eoq"), opening_stock
    )


def _cost_columns(goodwill_cost: Decimal) -> list[Column | str]:
    penalty = F.col("base_sell_price") - F.col("unit_cost") + goodwill_cost
    return [
        F.greatest("lead_time_days", F.lit(1)).alias("lead_days"),
        "unit_cost",
        "fixed_ordering_cost",
        "holding_rate",
        penalty.cast(MONEY).alias("stockout_penalty"),
    ]
