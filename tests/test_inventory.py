"""Hand-calculated test cases for replenishment formulas, snapshot flags and report thresholds."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from depotflow.functions import inventory
from depotflow.operators import boards, scenarios, snapshot
from depotflow.sources import schemas
from tests.support import (
    assert_same_rows,
    day,
    make_df,
    index_by_key,
    masters,
    to_value_map,
    make_constant_demand_nodes,
    make_constant_demand_snapshot,
)


def test_replenishment_formulas():
    node_df = make_df(
        """mean_daily_demand double, std_daily_demand double, lead_time_days int,
        lead_time_std_days double, unit_cost double, fixed_ordering_cost double, moq bigint,
        batch_order_multiple bigint""",
        [(5.181, 4.324, 4, 0.8, 1.21, 75, 96, 24)],
    )
    safety_stock = inventory.safety_stock(1.645)
    result_df = node_df.select(
        inventory.safety_stock(1.645, lead_deviation=F.lit(0)),
        safety_stock,
        inventory.reorder_point(safety_stock),
        inventory.economic_order_quantity("mean_daily_demand", F.lit(0.25)),
        inventory.round_to_order_quantity(F.lit(21 * 5.181)),
        inventory.round_to_order_quantity(F.lit(1.0)),
    )
    assert tuple(result_df.first()) == (15, 16, 37, 984, 120, 96)


def test_z_score_uses_exact_quantile_for_unlisted_service_levels():
    assert inventory.z_score(0.95) == 1.645
    assert inventory.z_score(0.975) == pytest.approx(1.959964)
    with pytest.raises(ValueError, match="between 0 and 1"):
        inventory.z_score(95)


def test_reorder_point_and_stockout_risk_flags():
    snapshot_df = make_constant_demand_snapshot(
        at=(8, 0, 0), above=(8, 1, 0), owed=(10, 0, 2), waiting=(7, 200, 0)
    )
    assert {
        row.sku_id: (row.is_below_rop, row.is_stockout_risk)
        for row in snapshot_df.collect()
    } == {
        "at": (1, 1),
        "above": (0, 0),
        "owed": (1, 1),
        "waiting": (0, 1),
    }


def test_unclassified_sku_defaults_to_classes_b_and_y():
    classes_df = make_df(
        "sku_id string, abc_class string, xyz_class string, abc_xyz_segment string", []
    )
    row = snapshot.build_inventory_snapshot(
        make_constant_demand_snapshot(A=(1, 0, 0)), classes_df
    ).first()
    assert row[-3:] == ("B", "Y", "BY")


def test_coverage_thresholds_at_7_30_and_45_days():
    nodes_df = make_constant_demand_nodes(
        **{f"K{units}": (units, 0, 0) for units in (13, 14, 60, 61, 90, 91)}
    )
    assert to_value_map(
        boards.compute_capital_coverage(nodes_df),
        "on_hand_inventory",
        "coverage_status",
    ) == {
        13: "critical",
        14: "healthy",
        60: "healthy",
        **dict.fromkeys((61, 90, 91), "overstocked"),
    }
    classified_df = nodes_df.withColumns(
        {"abc_class": F.lit("B"), "xyz_class": F.lit("X")}
    )
    assert to_value_map(
        boards.get_slow_moving_stock(classified_df), "sku_id", "coverage_days"
    ) == {"K91": 45.5}


def test_dispatch_board_rounds_to_order_multiples_and_uses_dense_rank():
    nodes_df = make_constant_demand_nodes(
        out=(-9, 0, 0), a=(3, 0, 0), b=(4, 0, 0), due=(8, 0, 0), fine=(9, 0, 0)
    )
    board_rows = boards.build_dispatch_board(nodes_df).collect()
    assert {
        r.sku_id: (r.action_rank, r.urgency_level, r.recommended_qty)
        for r in board_rows
    } == {
        "out": (1, "critical", 20),
        "a": (2, "high", 10),
        "b": (2, "high", 10),
        "due": (3, "medium", 10),
    }
    assert max(row.order_value for row in board_rows) == Decimal("24.20")


def test_alerts_span_missing_weeks_and_close_on_recovery():
    positions = {0: 9, 7: 5, 21: 2, 28: 6, 35: 7, 42: 4}
    rows = [(day(offset), "A", "W", units, 0, 0) for offset, units in positions.items()]
    counts_df = make_df(schemas.STOCK_COUNTS, rows)
    reorder_points_df = make_df(
        "sku_id string, warehouse_id string, reorder_point bigint", [("A", "W", 5)]
    )
    assert_same_rows(
        snapshot.build_reorder_alerts(counts_df, reorder_points_df).collect(),
        [
            ("A", "W", day(7), day(28), 2, 2, 5, day(21)),
            ("A", "W", day(42), None, 1, 4, 5, day(42)),
        ],
    )


def test_supports_custom_scenarios():
    products_df, warehouses_df, _ = masters("A")
    custom_scenarios = [
        scenarios.Scenario("today"),
        scenarios.Scenario("strike", lead_time=3),
    ]
    impact_df = scenarios.scenario_nodes(
        make_constant_demand_snapshot(A=(20, 0, 0)),
        products_df,
        warehouses_df,
        custom_scenarios,
    )
    matrix = index_by_key(
        scenarios.build_scenario_matrix(impact_df, baseline="today"), "scenario"
    )
    assert {
        name: (row.avg_reorder_point, row.at_risk_nodes) for name, row in matrix.items()
    } == {
        "today": (9, 0),
        "strike": (25, 1),
    }
    assert matrix["today"].cost_gap == 0
