"""Compute the dashboard's 41 measures for any grouping and filters.

Each fact table is first reduced separately to additive base aggregates per group. A measure is a
formula over the sums of those aggregates, so there is no join fan-out between facts, and a
subtotal's ratio is computed from its own sums rather than from finer-grained ratios.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.operators.backtest import BASELINE, OPTIMIZED
from depotflow.operators.boards import SLOW_MOVING_DAYS
from depotflow.operators.combine import ALL, union_by_name, aggregate_with_totals
from depotflow.operators.slicing import Dimensions, find_date_key
from depotflow.sources.scratch import checkpoint

# Row-level expressions to sum for each fact. Scenario results are non-additive and only compared.
BASE_AGGREGATES = {
    "snapshot": {
        "nodes": "1",
        "capital": "inventory_capital_tied",
        "on_hand": "on_hand_inventory",
        "on_order": "on_order_inventory",
        "at_risk": "is_stockout_risk",
        "buffer": "safety_stock_variable_lt",
        "trigger_level": "reorder_point",
        "coverage": "days_of_coverage",
        "due": "is_below_rop",
        "deficit": "is_below_rop * (reorder_point - inventory_position)",
        "due_spend": "is_below_rop * greatest(eoq, moq) * unit_cost",
        "slow_capital": f"if(days_of_coverage > {SLOW_MOVING_DAYS}, inventory_capital_tied, null)",
    },
    "ledger": {
        f"{policy}_{name}": f"if(policy_name = '{policy}', {expr}, null)"
        for policy in (BASELINE, OPTIMIZED)
        for name, expr in {
            "days": "1",
            "stockouts": "is_stockout",
            "demanded": "demand_units",
            "served": "fulfilled_units",
            "spent": "total_cost",
        }.items()
    },
    "demand": {"sold": "demand_units", "takings": "revenue", "profit": "gross_profit"},
    "forecasts": {
        "points": "1",
        "actual": "actual_units",
        "expected": "forecast_units",
        "missed": "absolute_error",
        "missed_squared": "squared_error",
    },
    "orders": {
        "placed": "1",
        "ordered_value": "total_po_cost",
        "dated": "if(is_on_time IS NULL, null, 1)",
        "punctual": "is_on_time",
        "lead_days": "actual_lead_time_days",
        "delay_days": "lead_time_variance_days",
    },
}
# Product attributes required by each fact's base aggregates.
PRODUCT_COLUMNS = {"snapshot": ["moq", "unit_cost"]}


def _sum_sql(expr: str) -> str:
    return f"coalesce(sum({expr}), 0)"


def _decimal_sum_sql(expr: str, places: int = 2) -> str:
    return f"cast({_sum_sql(expr)} AS decimal(28,{places}))"


def _mean_sql(expr: str, count: str) -> str:
    return f"try_divide(double(sum({expr})), double(sum({count})))"


def _rate_sql(numerator: str, denominator: str) -> str:
    return f"coalesce({_mean_sql(numerator, denominator)}, 0)"


def _shared(column: str) -> str:
    """Build SQL for the value common to all scenarios in a group, or null if they differ."""
    all_equal = f"min({column}) = max({column}) AND count({column}) = count(scenario)"
    return f"if({all_equal}, min({column}), null)"


_SAVINGS_SQL = "coalesce(baseline_spent, 0) - coalesce(optimized_spent, 0)"

# Measure formulas, keyed by source fact table.
FORMULAS = {
    "snapshot": {
        "inventory_value": _decimal_sum_sql("capital"),
        "on_hand_units": _sum_sql("on_hand"),
        "on_order_units": _sum_sql("on_order"),
        "at_risk_nodes": _sum_sql("at_risk"),
        "safety_stock_units": _sum_sql("buffer"),
        "reorder_point_units": _sum_sql("trigger_level"),
        "avg_days_of_coverage": _mean_sql("coverage", "nodes"),
        "below_rop_nodes": _sum_sql("due"),
        "deficit_units": _sum_sql("deficit"),
        "recommended_spend": _decimal_sum_sql("due_spend"),
        "slow_moving_capital": _decimal_sum_sql("slow_capital"),
    },
    "ledger": {
        "fill_rate_optimized": _rate_sql("optimized_served", "optimized_demanded"),
        "fill_rate_baseline": _rate_sql("baseline_served", "baseline_demanded"),
        "stockout_rate_optimized": _rate_sql("optimized_stockouts", "optimized_days"),
        "cost_optimized": _decimal_sum_sql("optimized_spent"),
        "cost_baseline": _decimal_sum_sql("baseline_spent"),
        "net_savings": _decimal_sum_sql(_SAVINGS_SQL),
        "savings_share": _rate_sql(_SAVINGS_SQL, "baseline_spent"),
    },
    "demand": {
        "demand_units": _sum_sql("sold"),
        "revenue": _decimal_sum_sql("takings"),
        "gross_profit": _decimal_sum_sql("profit"),
        "gross_margin": _rate_sql("profit", "takings"),
    },
    "forecasts": {
        "actual_units": _sum_sql("actual"),
        "forecast_units": _decimal_sum_sql("expected", places=3),
        "wape": _rate_sql("missed", "actual"),
        "accuracy": "1 - " + _rate_sql("missed", "actual"),
        "mae": _mean_sql("missed", "points"),
        "rmse": f"sqrt({_mean_sql('missed_squared', 'points')})",
        "mean_error": _mean_sql("actual - expected", "points"),
    },
    "orders": {
        "po_count": _sum_sql("placed"),
        "po_spend": _decimal_sum_sql("ordered_value"),
        "late_pos": _sum_sql("dated - punctual"),
        "otd_rate": _rate_sql("punctual", "dated"),
        "avg_actual_lt": _mean_sql("lead_days", "dated"),
        "avg_contracted_lt": _mean_sql("lead_days - delay_days", "dated"),
        "avg_delay_days": _mean_sql("delay_days", "dated"),
    },
    "scenarios": {
        "scenario_working_capital": _shared("working_capital"),
        "scenario_annual_policy_cost": _shared("annual_policy_cost"),
        "scenario_cost_gap": _shared("cost_gap"),
        "scenario_cost_gap_pct": _shared("cost_gap_pct"),
        "scenario_at_risk_nodes": _shared("at_risk_nodes"),
    },
}
# Maps each measure to its source fact table.
MEASURES = {name: fact for fact, formulas in FORMULAS.items() for name in formulas}

_STOCK_KPIS = ["inventory_value", "on_hand_units", "on_order_units", "at_risk_nodes"]
_NETWORK_AXES = {"warehouse_id": "warehouse", "category": "category"}


def get_required_facts(measures: Collection[str]) -> list[str]:
    """Return the names of the fact tables required by ``measures``."""
    if not measures:
        raise ValueError("no measure is asked for")
    if unknown := [name for name in measures if name not in MEASURES]:
        raise ValueError(f"unknown measures {unknown}; choose from {list(MEASURES)}")
    return list(dict.fromkeys(MEASURES[name] for name in measures))


def evaluate(
    facts: Mapping[str, DataFrame],
    dimensions: Dimensions,
    measures: Sequence[str],
    by: Sequence[str] = (),
    filters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Compute ``measures`` grouped by the attributes in ``by``, returning one row per group.

    An attribute is any dimension or fact column. As on a dashboard, an attribute unrelated to a
    fact neither filters nor groups it: when grouping by month, every month shows the same stock
    value. Groups come from the facts related to all of ``by``, so at least one such fact is needed.
    Forecast measures count actuals once per model unless ``model_name`` is grouped or filtered.
    """
    filters = filters or {}
    aggregates_by_keys: dict[tuple[str, ...], list[DataFrame]] = {}
    available_cols = set()
    for fact in get_required_facts(measures):
        rows = dimensions.attach(
            facts[fact], [*by, *filters, *PRODUCT_COLUMNS.get(fact, [])]
        )
        available_cols.update(rows.columns)
        keys = tuple(name for name in by if name in rows.columns)
        fact_filters = {
            name: allowed for name, allowed in filters.items() if name in rows.columns
        }
        pre_aggregated = aggregate_by_attributes(
            fact, facts[fact], dimensions, [*keys, *fact_filters]
        )
        aggregates = tally(
            fact, dimensions.slice(pre_aggregated, fact_filters), keys, again=True
        )
        aggregates_by_keys.setdefault(keys, []).append(aggregates)
    if unmatched_filters := [name for name in filters if name not in available_cols]:
        raise ValueError(
            f"the filters {unmatched_filters} reach none of these measures"
        )
    if tuple(by) not in aggregates_by_keys:
        raise ValueError(f"none of these measures can be grouped by all of {list(by)}")

    cells = union_by_name(aggregates_by_keys.pop(tuple(by)))
    if aggregates_by_keys:
        cells = checkpoint(cells)
    groups = cells.select(*by).distinct()
    expanded = (
        _expand_to_groups(groups, union_by_name(dfs), keys)
        for keys, dfs in aggregates_by_keys.items()
    )
    return (
        union_by_name([cells, *expanded]).groupBy(*by).agg(*_measure_columns(measures))
    )


def build_executive_page(
    snapshot: DataFrame, ledger: DataFrame, products: DataFrame
) -> DataFrame:
    """Summarize stock, risk, service and savings by warehouse and category, with totals."""
    cells = union_by_name(
        [
            _aggregate_by_warehouse_category("snapshot", snapshot, products),
            _aggregate_by_warehouse_category("ledger", ledger, products),
        ]
    )
    return aggregate_with_totals(
        cells, _NETWORK_AXES, _measure_columns([*_STOCK_KPIS, *FORMULAS["ledger"]])
    )


def build_demand_page(
    demand: DataFrame, forecasts: DataFrame, products: DataFrame, models: Sequence[str]
) -> DataFrame:
    """Summarize sales, margin and per-model errors by warehouse and category, with totals."""
    sales = _aggregate_by_warehouse_category("demand", demand, products)
    selected_forecasts = forecasts.filter(F.col("model_name").isin(*models))
    cells = union_by_name(
        [
            sales.withColumn("model_name", F.explode(F.lit(list(models)))),
            _aggregate_by_warehouse_category(
                "forecasts", selected_forecasts, products, "model_name"
            ),
        ]
    )
    measure_cols = _measure_columns([*FORMULAS["demand"], *FORMULAS["forecasts"]])
    return aggregate_with_totals(
        cells, _NETWORK_AXES, measure_cols, within=["model_name"]
    )


def build_inventory_page(snapshot: DataFrame, products: DataFrame) -> DataFrame:
    """Summarize safety stock, coverage, deficits and slow-moving stock.

    Results are grouped by warehouse and category, with totals.
    """
    names = [name for name in FORMULAS["snapshot"] if name not in _STOCK_KPIS]
    cells = _aggregate_by_warehouse_category("snapshot", snapshot, products)
    return aggregate_with_totals(cells, _NETWORK_AXES, _measure_columns(names))


def build_supplier_page(orders: DataFrame) -> DataFrame:
    """Summarize orders, spend and on-time delivery by supplier and warehouse, with totals."""
    axes = {"supplier_id": "supplier", "warehouse_id": "warehouse"}
    return aggregate_with_totals(
        tally("orders", orders, axes), axes, _measure_columns(FORMULAS["orders"])
    )


def build_scenario_page(matrix: DataFrame) -> DataFrame:
    """Compute the KPI cards for each individual scenario and for the ``All`` selection."""
    kpi_cols = [
        F.expr(formula).alias(name.removeprefix("scenario_"))
        for name, formula in FORMULAS["scenarios"].items()
    ]
    matrix = checkpoint(matrix)
    per_scenario = matrix.groupBy(F.col("scenario").alias("selection")).agg(*kpi_cols)
    return per_scenario.unionByName(
        matrix.agg(F.lit(ALL).alias("selection"), *kpi_cols)
    )


def tally(
    fact: str, rows: DataFrame, by: Collection[str], again: bool = False
) -> DataFrame:
    """Sum a fact's ``BASE_AGGREGATES`` per group; set ``again`` if ``rows`` is pre-aggregated."""
    if fact not in BASE_AGGREGATES:
        return rows
    exprs = {
        name: name if again else expr for name, expr in BASE_AGGREGATES[fact].items()
    }
    sums = (F.expr(f"sum({expr}) AS {name}") for name, expr in exprs.items())
    return rows.groupBy(*by).agg(*sums)


def aggregate_by_attributes(
    fact: str, rows: DataFrame, dimensions: Dimensions, attributes: Collection[str]
) -> DataFrame:
    """Aggregate a fact by at least ``attributes``, all of which must be related to it.

    Daily facts are pre-aggregated per SKU before joining products and suppliers, so only the
    aggregates are shuffled when the catalogue is too large to broadcast.
    """
    product_cols = {*dimensions.products.columns, *dimensions.suppliers.columns} - {
        *rows.columns
    }
    deferred_cols = (
        product_cols.intersection(attributes) if find_date_key(rows) else set()
    )
    by = list(
        dict.fromkeys(
            "sku_id" if name in deferred_cols else name for name in attributes
        )
    )
    rows = dimensions.attach(rows, [*by, *PRODUCT_COLUMNS.get(fact, [])])
    return dimensions.attach(tally(fact, rows, by), deferred_cols)


def _aggregate_by_warehouse_category(
    fact: str, rows: DataFrame, products: DataFrame, *extra_keys: str
) -> DataFrame:
    attributes = products.select("sku_id", "category", *PRODUCT_COLUMNS.get(fact, []))
    return tally(fact, rows.join(attributes, "sku_id"), [*_NETWORK_AXES, *extra_keys])


def _measure_columns(names: Iterable[str]) -> list[Column]:
    return [F.expr(FORMULAS[MEASURES[name]][name]).alias(name) for name in names]


def _expand_to_groups(
    groups: DataFrame, aggregates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replicate ``aggregates`` grouped only by ``keys`` across the finer-grained ``groups``."""
    # Each key has only one row per fact or per scenario.
    collected = F.collect_list(F.struct(*aggregates.drop(*keys).columns)).alias(
        "_tallies"
    )
    if keys:
        # Null struct fields compare equal, so a struct key makes the join null-safe.
        join_key = F.struct(*keys).alias("_key")
        joined = groups.select("*", join_key).join(
            aggregates.groupBy(join_key).agg(collected), "_key"
        )
    else:
        joined = groups.withColumn("_tallies", aggregates.agg(collected).scalar())
    return joined.select(*groups.columns, F.inline("_tallies"))
