"""Stress tests that apply the inventory formulas to the snapshot under different assumptions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.defaults import SERVICE_LEVEL
from depotflow.functions.classes import map_lookup
from depotflow.functions.inventory import (
    annual_demand,
    economic_order_quantity,
    exact_z_score,
    reorder_point,
    safety_stock,
)
from depotflow.functions.rounding import TOLERANCE, as_column, percentage
from depotflow.operators.slicing import STOCK_FILTERS, match_views
from depotflow.sources.schemas import NODE_KEY


@dataclass(frozen=True)
class Scenario:
    """Multipliers for mean demand, lead time and holding rate, plus a target service level."""

    name: str
    demand: float = 1.0
    lead_time: float = 1.0
    holding: float = 1.0
    service_level: float = SERVICE_LEVEL


BASELINE = Scenario("baseline")
# Standard stress tests: single-factor shocks, then a combined demand and lead time shock.
STRESS_SCENARIOS = (
    BASELINE,
    Scenario("demand_10", demand=1.1),
    Scenario("demand_20", demand=1.2),
    Scenario("demand_30", demand=1.3),
    Scenario("lead_20", lead_time=1.2),
    Scenario("lead_50", lead_time=1.5),
    Scenario("service_90", service_level=0.90),
    Scenario("service_98", service_level=0.98),
    Scenario("service_99", service_level=0.99),
    Scenario("holding_25", holding=1.25),
    Scenario("holding_50", holding=1.5),
    Scenario("compound", demand=1.2, lead_time=1.5),
)

# The inclusive range of each what-if parameter, in percent.
PARAMETER_RANGES = {
    "demand_pct": (-20, 50),
    "lead_time_pct": (0, 100),
    "service_pct": (85, 99),
    "holding_pct": (15, 35),
}
# Variance floor, so that even constant demand gets one unit of safety stock in stress tests.
MIN_VARIANCE = 0.01

SETTING_COLUMNS = [
    "scenario",
    "demand_multiplier",
    "lead_time_multiplier",
    "holding_multiplier",
    "service_level_pct",
    "z_score",
]
IMPACT_COLUMNS = [
    "scenario",
    *NODE_KEY,
    "safety_stock",
    "reorder_point",
    "eoq",
    "working_capital",
    "annual_holding_cost",
    "annual_ordering_cost",
    "is_at_risk",
]


def scenario_nodes(
    snapshot: DataFrame,
    products: DataFrame,
    warehouses: DataFrame,
    scenarios: Sequence[Scenario] = STRESS_SCENARIOS,
) -> DataFrame:
    """Re-plan every node per scenario, returning ``SETTING_COLUMNS`` and ``IMPACT_COLUMNS``."""
    nodes = _with_cost_terms(snapshot, products, warehouses).drop("z_score")
    settings = F.inline(F.array(*map(_scenario_struct, scenarios))).alias(
        *SETTING_COLUMNS
    )
    impact = _replan(
        F.col("demand_multiplier"),
        F.col("lead_time_multiplier"),
        F.col("z_score"),
        F.col("holding_multiplier") * F.col("annual_holding_cost_rate"),
    )
    return nodes.select("*", settings).select(
        *SETTING_COLUMNS,
        *NODE_KEY,
        *(column.alias(name) for name, column in impact.items()),
    )


def summarize_scenarios(impact: DataFrame) -> DataFrame:
    """Aggregate the output of ``scenario_nodes`` to network totals, one row per scenario."""
    holding_cost = _deterministic_sum("annual_holding_cost")
    ordering_cost = _deterministic_sum("annual_ordering_cost")
    return impact.groupBy(SETTING_COLUMNS).agg(
        F.avg("safety_stock").alias("avg_safety_stock"),
        F.avg("reorder_point").alias("avg_reorder_point"),
        _deterministic_sum("working_capital").alias("working_capital"),
        holding_cost.alias("annual_holding_cost"),
        ordering_cost.alias("annual_ordering_cost"),
        (holding_cost + ordering_cost).alias("annual_policy_cost"),
        F.sum("is_at_risk").alias("at_risk_nodes"),
        percentage(F.sum("is_at_risk"), F.count("*")).alias("at_risk_pct"),
    )


def build_scenario_matrix(
    impact: DataFrame, baseline: str = BASELINE.name
) -> DataFrame:
    """Extend ``summarize_scenarios`` with each scenario's cost rank and deltas to ``baseline``."""
    summary = summarize_scenarios(impact)
    # There are few scenarios, so collect them into one row, sorted by cost, with the baseline.
    metrics = F.struct(
        "annual_policy_cost", *summary.drop("annual_policy_cost").columns
    )
    collected = summary.agg(
        F.sort_array(F.collect_list(metrics)).alias("by_cost"),
        F.max(F.when(F.col("scenario") == baseline, metrics)).alias("base"),
    )
    ranked = collected.select("base", F.posexplode("by_cost").alias("cheaper", "own"))
    cost_gap = F.col("own.annual_policy_cost") - F.col("base.annual_policy_cost")
    return ranked.select(
        *(f"own.{name}" for name in summary.columns),
        cost_gap.alias("cost_gap"),
        percentage(cost_gap, "base.annual_policy_cost").alias("cost_gap_pct"),
        (F.col("own.working_capital") - F.col("base.working_capital")).alias(
            "capital_gap"
        ),
        (F.col("cheaper") + 1).alias("cost_rank"),
    )


def build_service_level_curve(summary: DataFrame) -> DataFrame:
    """Return working capital and safety stock for scenarios that vary only the service level."""
    service_only_filter = (
        "demand_multiplier = 1 AND lead_time_multiplier = 1 AND holding_multiplier = 1"
    )
    return summary.filter(service_only_filter).select(
        F.round("service_level_pct").cast("int").alias("service_level_pct"),
        "working_capital",
        "avg_safety_stock",
    )


def validate_parameters(parameters: Mapping[str, int]) -> None:
    """Raise ``ValueError`` if any what-if parameter is outside ``PARAMETER_RANGES``."""
    for name, (low, high) in PARAMETER_RANGES.items():
        if not low <= parameters[name] <= high:
            raise ValueError(
                f"{name} must be from {low} to {high}, not {parameters[name]}"
            )


def run_what_if(
    snapshot: DataFrame, products: DataFrame, warehouses: DataFrame, views: DataFrame
) -> DataFrame:
    """Run each view's what-if analysis on its warehouse and category."""
    return summarize_what_if(
        compute_what_if_nodes(snapshot, products, warehouses, views), views
    )


def compute_what_if_nodes(
    snapshot: DataFrame, products: DataFrame, warehouses: DataFrame, views: DataFrame
) -> DataFrame:
    """Re-plan each view's snapshot rows with its parameters, adding ``new_...`` result columns.

    Views with a parameter outside ``PARAMETER_RANGES`` are skipped. A view's holding rate
    overrides the warehouse rates.
    """
    low, high = PARAMETER_RANGES["service_pct"]
    z_scores = {
        percent: exact_z_score(percent / 100) for percent in range(low, high + 1)
    }
    valid_views = _filter_valid_views(views).withColumn(
        "view_z", map_lookup(F.col("service_pct"), z_scores)
    )

    baseline_plan = _replan(
        1.0, 1.0, exact_z_score(SERVICE_LEVEL), F.col("annual_holding_cost_rate")
    )
    nodes = _with_cost_terms(snapshot, products, warehouses)
    nodes = nodes.withColumn("usual_capital", baseline_plan["working_capital"])
    new_plan = _replan(
        1 + F.col("demand_pct") / 100,
        1 + F.col("lead_time_pct") / 100,
        F.col("view_z"),
        F.col("holding_pct") / 100,
    )
    return match_views(nodes, valid_views, STOCK_FILTERS).withColumns(
        {f"new_{name}": column for name, column in new_plan.items()}
    )


def summarize_what_if(what_if_nodes: DataFrame, views: DataFrame) -> DataFrame:
    """Aggregate the output of ``compute_what_if_nodes`` per view.

    Changes are measured against the stored snapshot, and capital against the baseline scenario.
    """
    buffer, rop, at_risk = map(
        F.col, ("new_safety_stock", "new_reorder_point", "new_is_at_risk")
    )
    policy_cost = F.col("new_annual_holding_cost") + F.col("new_annual_ordering_cost")
    capital = _deterministic_sum("new_working_capital")
    baseline_capital = _deterministic_sum("usual_capital")
    view_metrics = what_if_nodes.groupBy("view_id").agg(
        F.count("*").alias("nodes"),
        F.avg(buffer).alias("avg_safety_stock"),
        F.avg(rop).alias("avg_reorder_point"),
        capital.alias("working_capital"),
        _deterministic_sum(policy_cost).alias("annual_policy_cost"),
        F.sum(at_risk).alias("at_risk_nodes"),
        F.avg(buffer - F.col("safety_stock_variable_lt")).alias("safety_stock_change"),
        F.avg(rop - F.col("reorder_point")).alias("reorder_point_change"),
        F.sum(at_risk - F.col("is_stockout_risk")).alias("at_risk_change"),
        percentage(capital - baseline_capital, baseline_capital).alias(
            "capital_change_pct"
        ),
    )
    summary = (
        _filter_valid_views(views)
        .select("view_id")
        .join(view_metrics, "view_id", "left")
    )
    return summary.fillna(0, ["nodes", "at_risk_nodes", "at_risk_change"])


def _filter_valid_views(views: DataFrame) -> DataFrame:
    for name, (low, high) in PARAMETER_RANGES.items():
        views = views.filter(F.col(name).between(low, high))
    return views


def _with_cost_terms(
    snapshot: DataFrame, products: DataFrame, warehouses: DataFrame
) -> DataFrame:
    product_columns = (
        "category",
        "unit_cost",
        "moq",
        "batch_order_multiple",
        "fixed_ordering_cost",
    )
    holding_rates = warehouses.select("warehouse_id", "annual_holding_cost_rate")
    return snapshot.join(products.select("sku_id", *product_columns), "sku_id").join(
        holding_rates, "warehouse_id"
    )


def _scenario_struct(scenario: Scenario) -> Column:
    factors = (scenario.demand, scenario.lead_time, scenario.holding)
    service_settings = (
        100 * scenario.service_level,
        exact_z_score(scenario.service_level),
    )
    return F.struct(
        F.lit(scenario.name),
        *(F.lit(float(value)) for value in factors + service_settings),
    )


def _replan(
    demand_factor: Column | float,
    lead_time_factor: Column | float,
    z: Column | float,
    holding_rate: Column,
) -> dict[str, Column]:
    """Build plan columns with demand and lead time means and variances scaled by the factors."""
    daily_demand = demand_factor * F.col("mean_daily_demand").cast("double")
    lead_time = lead_time_factor * F.col("lead_time_days")
    buffer = safety_stock(
        z,
        daily_demand,
        F.sqrt(F.lit(demand_factor)) * F.col("std_daily_demand"),
        lead_time,
        F.sqrt(F.lit(lead_time_factor)) * F.col("lead_time_std_days"),
        MIN_VARIANCE,
    )
    rop = reorder_point(buffer, daily_demand, lead_time)
    eoq = economic_order_quantity(daily_demand, holding_rate)
    capital = (eoq / 2 + buffer) * F.col("unit_cost")
    has_shortfall = F.col("on_hand_inventory") < daily_demand * lead_time - TOLERANCE
    return {
        "safety_stock": buffer,
        "reorder_point": rop,
        "eoq": eoq,
        "working_capital": capital,
        "annual_holding_cost": capital * holding_rate,
        "annual_ordering_cost": F.col("fixed_ordering_cost")
        * annual_demand(daily_demand)
        / eoq,
        "is_at_risk": (has_shortfall | (F.col("inventory_position") <= rop)).cast(
            "int"
        ),
    }


def _deterministic_sum(amount: Column | str) -> Column:
    """Sum doubles as decimals so that the total does not depend on row order."""
    return F.sum(as_column(amount).cast("decimal(38,14)")).cast("double")
