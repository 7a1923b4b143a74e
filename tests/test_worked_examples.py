"""Tests for reports using small, hand-calculated examples that cover boundaries and ties."""

import math
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from depotflow.functions.moments import sample_deviation
from depotflow.operators import (
    backtest,
    boards,
    compliance,
    projection,
    replenishment,
    scenarios,
    segmentation,
    slicing,
    suppliers,
    trends,
)
from depotflow.operators.demand import node_series, node_totals
from depotflow.operators.forecasting import accuracy, baselines, features, windows
from depotflow.sources import schemas
from tests.support import (
    assert_same_rows,
    day,
    make_demand_df,
    make_df,
    index_by_key,
    masters,
    to_value_map,
    make_constant_demand_nodes,
    make_constant_demand_snapshot,
)


def values(df, *columns):
    """Collect rows as sorted tuples, converting decimals to strings so scale is compared too."""
    rows = (df.select(*columns) if columns else df).collect()
    normalized = (
        tuple(str(v) if isinstance(v, Decimal) else v for v in row) for row in rows
    )
    return sorted(normalized, key=str)


def make_variable_demand_plan(skus):
    """Build a plan with demand mean 2, stddev 2, lead time 4 (safety stock 7, reorder point 15)."""
    totals = node_totals(make_demand_df(dict.fromkeys(skus, [0, 2, 4])))
    return replenishment.build_replenishment_plan(totals, *masters(skus))


def make_forecast_fact(*rows):
    """Build a forecast fact table from (model, SKU, holdout day offset, forecast, actual) rows."""
    forecasts = make_df(
        """model_name string, sku_id string, warehouse_id string, forecast_date date,
        forecast_units double, actual_units bigint""",
        [(model, sku, "W", day(offset), *units) for model, sku, offset, *units in rows],
    )
    return accuracy.build_forecast_fact(forecasts, day(0))


def test_features_use_row_based_windows_and_encode_only_products_with_sales():
    sales = make_demand_df({"b": [0, 1, None, *range(2, 9)], "B": [5]})
    products = make_df(
        "sku_id string, category string, base_sell_price decimal(18,2)",
        [("b", "TOYS", 4), ("B", "food", 0), ("A", "ART", 1)],
    )
    rows = index_by_key(
        features.build_feature_table(sales, products), "sku_id", "demand_date"
    )
    day_7, day_8, day_9 = (rows["b", day(offset)] for offset in (7, 8, 9))
    assert (day_7.lag_7, day_7.rolling_mean_7, day_7.rolling_std_7) == (
        None,
        None,
        None,
    )
    assert (day_8.lag_7, day_8.rolling_mean_7, day_8.lag_14) == (0, 3, None)
    assert (day_9.lag_7, day_9.rolling_mean_7) == (1, 4)
    assert day_9.rolling_std_7 == pytest.approx(math.sqrt(28 / 6))
    assert rows["b", day(5)][4:12] == (1, 0, 0, 5, 1, 1, 0, 0.25)
    assert rows["B", day(0)][4:12] == (0, 0, 1, 0, 1, 0, 0, None)


def test_rolling_origins_are_28_days_apart_and_tied_models_rank_by_name():
    series = node_series(make_demand_df({"A": [6] + [2] * 28 + [3] * 28}))
    forecast_windows = windows.build_forecast_windows(
        series, windows.rolling_origins(day(56))
    )
    ranked = accuracy.rank_models_by_origin(
        baselines.forecast_baselines(forecast_windows)
    )
    scores = {day(1): (56, 4.0, 4.0, 200.0), day(29): (84, 1.0, -1.0, 100 / 3)}
    ranks = {"naive": 1, "seasonal_naive": 2, "trailing_mean": 3}
    assert_same_rows(
        ranked.collect(),
        [
            (origin, name, 28, *metrics, rank)
            for origin, metrics in scores.items()
            for name, rank in ranks.items()
        ],
    )


@pytest.fixture
def three_models():
    """Return forecasts where two models tie at a total absolute error of 2 and naive has 6."""
    return make_forecast_fact(
        *[("naive", "A", 6, 7, 4), ("naive", "A", 7, 1, 4)],
        *[("trend", "A", 6, 3, 4), ("trend", "A", 7, 3, 4)],
        *[("Zebra", "A", 6, 4, 4), ("Zebra", "A", 7, 2, 4)],
    )


def test_champion_ties_break_by_model_name_in_byte_order(three_models):
    assert values(accuracy.compare_champion_to_baseline(three_models)) == [
        ("Zebra", 25, 1, 75, 3, 50, 2)
    ]


def test_node_is_replanned_from_best_forecast(three_models):
    # Daily demand 3, MSE 2, lead time 4 days: safety stock 1.645 * sqrt(8) = 4.65 rounds up to 5,
    # so the reorder point is 12 + 5 = 17.
    replanned = replenishment.replan_from_forecasts(
        make_variable_demand_plan("AB"), three_models
    )
    assert values(replanned) == [("A", "W", "Zebra", 3, math.sqrt(2), 5, 17, 2)]


def test_forecast_errors_do_not_cancel_and_horizon_buckets_do_not_overlap():
    fact = make_forecast_fact(
        ("m", "A", 6, 4, 1), ("m", "B", 6, 0, 1), ("m", "C", 7, 0.5, 0)
    )
    products = make_df(
        "sku_id string, category string", [("A", "X"), ("B", "X"), ("C", "Y")]
    )
    assert values(accuracy.compute_daily_totals(fact)) == [
        (day(6), "m", 2, 2, "4.000"),
        (day(7), "m", 1, 0, "0.500"),
    ]
    assert values(accuracy.compute_accuracy_by_category(fact, products)) == [
        ("m", "X", 7, 2, 2, "4.000", 2, math.sqrt(5), 200, -100),
        ("m", "Y", 14, 1, 0, "0.500", 0.5, 0.5, None, None),
    ]
    assert values(accuracy.compute_wape_by_model_category(fact, products)) == [
        ("m", "X", 2, "4.000", 2),
        ("m", "Y", 0, "0.500", 0),
    ]


@pytest.mark.parametrize(("cycle_days", "size", "listed"), [(18, 40, 1), (1, 15, 0)])
def test_cycle_orders_with_and_without_history(monkeypatch, cycle_days, size, listed):
    monkeypatch.setattr(replenishment, "LISTED_WAREHOUSES", listed)
    totals = node_totals(make_demand_df({"A": [1, 3], "B": [0]}))
    orders = replenishment.compute_cycle_order_sizes(
        totals, *masters("ABC")[:2], cycle_days
    )
    assert values(orders.drop("warehouse_id")) == [
        ("A", True, 2, size),
        ("B", True, 0, 8),
        ("C", False, 2, size),
    ]


def test_service_levels_by_abc_class():
    classes = make_df("sku_id string, abc_class string", zip("ABC", "ABC"))
    replanned = replenishment.replan_by_abc_class(
        make_variable_demand_plan("ABC"), classes
    )
    assert values(replanned.drop(*schemas.NODE_KEY)) == [
        ("A", 0.98, 9, 17, 2, "2.42"),
        ("B", 0.95, 7, 15, 0, "0.00"),
        ("C", 0.90, 6, 14, -1, "-1.21"),
    ]


@pytest.mark.parametrize(
    ("orders", "expected"),
    [(1, ("contracted", 4, 0, 7, 15, 0)), (2, ("observed", 9, 4, 17, 35, 20))],
)
def test_observed_lead_times_require_at_least_two_orders(orders, expected):
    stats = make_df(
        "supplier_id string, total_orders bigint, avg_actual_lt double, std_actual_lt double",
        [("V", orders, 9, 4)],
    )
    replanned = replenishment.replan_with_observed_lead_times(
        make_variable_demand_plan("A"), stats
    )
    assert values(replanned) == [("A", "W", "V", *expected)]


def test_quarterly_reorder_points_include_last_day_of_quarter():
    products, _, vendors = masters("A")
    sales = make_demand_df({"A": [None] * 82 + [0, 2, 4, 1]})
    assert values(
        replenishment.compute_quarterly_reorder_points(sales, products, vendors)
    ) == [
        ("A", "W", date(2025, 1, 1), 3, 2, 2, 7, 15, None),
        ("A", "W", date(2025, 4, 1), 1, 1, 0.5, 2, 6, -9),
    ]


def test_cost_ties_select_lowest_service_level():
    # Opening stock for the four service levels is 20, 21, 23 and 24 units; a lost sale costs 2.79.
    sales = make_demand_df({"A": [23], "B": [20]})
    assert values(
        backtest.select_cheapest_service_levels(sales, make_variable_demand_plan("AB"))
    ) == [
        ("A", "W", 98, 9, 17, 0, "0.00", "5.58"),
        ("B", "W", 90, 6, 14, 0, "0.00", "0.00"),
    ]


def test_at_risk_node_status_at_each_boundary():
    nodes = make_constant_demand_nodes(
        out=(0, 50, 0), b=(7, 50, 0), a=(7, 0, 0), due=(8, 0, 0), fine=(8, 1, 0)
    )
    columns = ("urgency_rank", "sku_id", "days_until_stockout", "status")
    assert values(boards.get_at_risk_nodes(nodes), *columns) == [
        (1, "out", "0.0", "stocked_out"),
        (2, "a", "3.5", "out_before_delivery"),
        (3, "b", "3.5", "out_before_delivery"),
        (4, "due", "4.0", "below_rop"),
    ]


def test_critical_items_aggregate_across_warehouses_and_break_ties_by_sku_id():
    stock = make_df(
        "sku_id string, on_hand_inventory int, reorder_point int, safety_stock_variable_lt int",
        [
            ("B", 0, 6, 1),
            ("B", 4, 2, 1),
            ("A", 1, 2, 1),
            ("C", -1, 4, 0),
            ("D", 0, 0, 0),
        ],
    )
    critical = boards.get_top_critical_items(stock, masters("ABCD")[0], count=2)
    assert values(critical.drop("sku_name")) == [
        ("A", 2, 1, 2, 1, 0.5),
        ("C", 1, -1, 4, 0, -0.25),
    ]


def test_what_if_parameter_bounds_are_inclusive_and_filters_match_exactly():
    params = {
        "demand_pct": 50,
        "lead_time_pct": 100,
        "service_pct": 99,
        "holding_pct": 35,
    }
    overrides = [
        {"category": "FOODS", "supplier_id": "X"},
        {"category": "foods"},
        {"demand_pct": 51},
    ]
    views = make_df(
        schemas.DASHBOARD_VIEWS,
        [{"view_id": n} | params | override for n, override in enumerate(overrides)],
    )
    # The reorder point is daily demand of 3 over 8 days plus one unit of safety stock.
    # Average inventory is half the order quantity of 8 plus safety stock, at a unit cost of 1.21.
    assert_same_rows(
        scenarios.run_what_if(
            make_constant_demand_snapshot(A=(25, 0, 0)), *masters("A")[:2], views
        ).collect(),
        [
            (0, 1, 1.0, 25.0, 6.05, 2.1175, 1, 1.0, 17.0, 1, 0.0),
            (1, 0, None, None, None, None, 0, None, None, 0, None),
        ],
    )


def test_view_date_range_is_inclusive_and_orders_filter_by_order_supplier():
    calendar = make_df("date_id date", [(day(n),) for n in range(4)])
    order = {
        "sku_id": "A",
        "warehouse_id": "W",
        "supplier_id": "other",
        "order_quantity": 50,
    }
    facts = {
        "demand": make_demand_df({"A": [1, 2, 4, 8], "B": [16]}),
        "orders": make_df(schemas.FACT_PURCHASE_ORDERS, [order]),
    }
    filters = [{"date_from": day(1), "date_to": day(2)}, {"supplier_id": "V"}]
    views = make_df(
        schemas.DASHBOARD_VIEWS,
        [{"view_id": n} | view_filter for n, view_filter in enumerate(filters)],
    )
    dimensions = slicing.Dimensions(*masters("AB"), calendar)
    assert values(slicing.compute_view_totals(facts, dimensions, views)) == [
        (0, "demand", 2, 1, 6),
        (0, "orders", 1, 1, 50),
        (1, "demand", 5, 2, 31),
        (1, "orders", 0, 0, 0),
    ]


def test_monthly_trends_skip_missing_months_and_growth_from_zero_is_null():
    units = {0: 0, 30: 4, 90: 8, 120: 6}
    sales = make_demand_df({"A": [units.get(n) for n in range(121)], "B": [0]})
    calendar = make_df(
        "date_id date, cal_year int, cal_month int",
        [(day(n), 2025, day(n).month) for n in units],
    )
    monthly_trends = trends.compute_monthly_sales_trends(
        sales, *masters("AB")[:2], calendar
    )
    assert values(monthly_trends, "cal_month", *monthly_trends.columns[-4:]) == [
        (1, 2, None, None, 0),
        (2, 1, 0, None, 2),
        (4, 1, 4, 100, 4),
        (5, 1, 8, -25, 6),
    ]


def test_supplier_with_90_percent_on_time_rate_is_not_risky():
    stats = make_df(
        "supplier_id string, supplier_name string, on_time_orders bigint, total_orders bigint",
        [("V", "used", 8, 10), ("U", "unused", 0, 1), ("T", "just fine", 9, 10)],
    )
    stock = make_constant_demand_snapshot(A=(10, 0, 0), B=(1, 0, 0))
    assert values(
        suppliers.compute_risky_supplier_exposure(stats, stock, masters("AB")[0])
    ) == [
        ("U", "unused", 0, 0, 0, "0.00"),
        ("V", "used", 0.8, 2, 2, "13.31"),
    ]


def test_node_abc_class_upper_bounds_are_inclusive():
    totals = node_totals(
        make_demand_df({"a": [160], "b": [30], "c": [5], "d": [5], "e": [0]})
    )
    assert values(
        segmentation.assign_node_abc_classes(totals).drop(
            "warehouse_id", "total_revenue"
        )
    ) == [
        ("a", 0.8, "A"),
        ("b", 0.95, "B"),
        ("c", 1, "C"),
        ("d", 1, "C"),
    ]


def test_cost_summary_fill_rate_is_null_without_demand():
    unit_columns = ("demand_units", "fulfilled_units", "lost_sales_units")
    base_row = {
        "sku_id": "A",
        "warehouse_id": "W",
        "holding_cost": 0.004,
        "total_cost": 1.5,
    }
    daily_rows = [("busy", 3, 3, 0), ("busy", 5, 3, 2), ("idle", 0, 0, 0)]
    simulation = make_df(
        schemas.FACT_INVENTORY_SIMULATION,
        [
            base_row | dict(zip(("policy_name", *unit_columns), row))
            for row in daily_rows
        ],
    )
    costs = backtest.summarize_costs_by_warehouse_category(
        simulation, *masters("A")[:2]
    )
    assert values(
        costs,
        "policy_name",
        *unit_columns,
        "fill_rate_pct",
        "holding_cost",
        "total_cost",
    ) == [
        ("busy", 8, 6, 2, 75, "0.008", "3.00"),
        ("idle", 0, 0, 0, None, "0.004", "1.50"),
    ]


def test_projection_treats_unmet_demand_as_lost_sales_and_ignores_overdue_orders():
    def make_order(sku, expected_offset, actual_offset, quantity):
        dates = {"expected_delivery_date": day(expected_offset), "order_date": day(-9)}
        dates["actual_delivery_date"] = actual_offset and day(actual_offset)
        return dates | {"sku_id": sku, "warehouse_id": "W", "order_quantity": quantity}

    order_rows = [
        ("A", 0, None, 7),
        ("A", 1, 5, 20),
        ("A", 5, None, 30),
        ("A", 2, -1, 99),
    ]
    order_rows += [("B", 29, None, 5), ("C", 1, None, 2), ("C", 28, None, 3)]
    orders = make_df(
        schemas.FACT_PURCHASE_ORDERS, [make_order(*row) for row in order_rows]
    )
    stock = make_constant_demand_snapshot(A=(6, 500, 1), B=(56, 0, 0), C=(1, 0, 4))
    supply = projection.compute_node_supply(
        stock, projection.get_open_orders(orders, day(0)), day(0)
    )
    daily = projection.project_daily_stock(supply, day(0))
    lost_units = to_value_map(
        daily.filter("sku_id = 'A' AND lost_units > 0"), "projected_date", "lost_units"
    )
    assert lost_units == {day(3): 1, day(4): 2}
    assert values(
        projection.summarize_projection(supply, daily).drop("warehouse_id")
    ) == [
        ("A", 5, 7, day(5), 50, "3.000", "2.000", 2, day(3), 1),
        ("B", 56, 0, day(29), 0, "0.000", "0.000", 0, None, 0),
        ("C", 0, 0, day(1), 5, "52.000", "1.000", 26, day(2), 0),
    ]


def test_breach_streak_spans_empty_month_and_resets_when_target_is_met():
    delivery_offsets = [(0, 3), (60, None), (90, 90), (91, 92), (120, 125), (121, None)]
    base_order = {"supplier_id": "V", "total_po_cost": 10}
    orders = [
        base_order
        | {
            "expected_delivery_date": day(expected),
            "actual_delivery_date": actual and day(actual),
        }
        for expected, actual in delivery_offsets
    ]
    due_orders = compliance.get_due_orders(
        make_df(schemas.FACT_PURCHASE_ORDERS, orders), day(120)
    )
    supplier_terms = make_df(
        schemas.SUPPLIER_MASTER, [{"supplier_id": "V", "target_on_time_rate": 0.5}]
    )
    monthly_compliance = compliance.compute_monthly_compliance(
        due_orders, supplier_terms
    )
    assert values(monthly_compliance.drop("supplier_id", "target_on_time_rate")) == [
        (date(2025, 1, 1), 1, 0, 1, 0, "10.00", 3, 0, 1, 1),
        (date(2025, 3, 1), 1, 0, 0, 1, "10.00", 60, 0, 1, 2),
        (date(2025, 4, 1), 2, 1, 1, 0, "10.00", 1, 0.5, 0, 0),
        (date(2025, 5, 1), 1, 0, 0, 1, "10.00", 0, 0, 1, 1),
    ]
    assert compliance.breach_orders(due_orders, monthly_compliance).count() == 3


def test_sample_deviation_ignores_rounding_error_and_propagates_null(spark):
    noisy_stddev = sample_deviation(F.lit(2), F.lit(2e9), F.lit(2e18 - 1024))
    null_stddev = sample_deviation(F.lit(2), F.lit(None), F.lit(1))
    assert spark.range(1).select(noisy_stddev, null_stddev).first() == (0, None)
