"""Surplus stock is transferred to the lowest-coverage nodes without taking any source below its target."""

from decimal import Decimal

import pytest

from depotflow.operators.transfers import plan_stock_transfers
from tests.support import make_df, masters

STOCK_SCHEMA = """sku_id string, warehouse_id string, on_hand_inventory bigint, backorders bigint,
    inventory_position bigint, reorder_point bigint, mean_daily_demand decimal(18,3),
    days_of_coverage decimal(18,1)"""


def compute_transfers(*stock_levels, cover_days=3):
    """Plan transfers with daily demand of 1.5 and a reorder point of 10 (a target of 15 at 3 cover days)."""
    rows = [
        (
            sku,
            warehouse,
            on_hand,
            backorders,
            on_hand + on_order - backorders,
            10,
            1.5,
            round(on_hand / 1.5, 1),
        )
        for sku, warehouse, on_hand, on_order, backorders in stock_levels
    ]
    return sorted(
        plan_stock_transfers(
            make_df(STOCK_SCHEMA, rows), masters("ABCD")[0], cover_days
        ).collect()
    )


def test_largest_surplus_is_allocated_to_lowest_coverage_first():
    sources = [("A", "G1", 20, 0, 0), ("A", "G2", 35, 0, 2)]
    destinations = [("A", "T1", 10, 0, 0), ("A", "T2", 0, 0, 0), ("A", "T3", 9, 0, 0)]
    assert compute_transfers(*sources, *destinations) == [
        ("A", "G1", "T1", 2, Decimal("2.42")),
        ("A", "G1", "T3", 3, Decimal("3.63")),
        ("A", "G2", "T2", 15, Decimal("18.15")),
        ("A", "G2", "T3", 3, Decimal("3.63")),
    ]


def test_handles_ties_on_order_stock_and_skus_without_source_or_destination():
    tied = [("A", "G2", 20, 0, 0), ("A", "G1", 20, 0, 0), ("A", "T", 10, 0, 0)]
    surplus_on_order = [("B", "G", 15, 100, 0), ("B", "T", 0, 0, 0)]
    above_reorder_point = [
        ("C", "G", 99, 0, 0),
        ("C", "T1", 11, 0, 0),
        ("C", "T2", 0, 11, 0),
    ]
    transfers = compute_transfers(
        *tied, *surplus_on_order, *above_reorder_point, ("D", "T", -3, 0, 0)
    )
    assert transfers == [("A", "G1", "T", 5, Decimal("6.05"))]


def test_empty_input_returns_no_transfers_and_negative_cover_days_raises():
    assert compute_transfers() == []
    with pytest.raises(ValueError, match="cover_days"):
        compute_transfers(cover_days=-1)
