"""Tests for demand feed deduplication, validation and gap filling."""

from datetime import datetime

import pytest

from depotflow.operators import demand
from depotflow.sources import schemas
from tests.support import assert_same_rows, day, make_df, index_by_key, to_value_map


@pytest.fixture
def masters():
    product = {"sku_id": "A", "item_id": "I", "base_sell_price": 2, "unit_cost": 1.5}
    calendar_rows = [
        (
            day(n),
            f"d_{n + 1}",
            n // 2,
            (n + 2) % 7 + 1,
            1,
            2025,
            {1: "None", 5: "Fair"}.get(n),
        )
        for n in (0, 1, 2, 3, 5)
    ]
    return (
        make_df(schemas.PRODUCT_MASTER, [product]),
        make_df(schemas.WAREHOUSE_MASTER, [{"warehouse_id": "W", "store_id": "S"}]),
        make_df(schemas.RETAIL_CALENDAR, calendar_rows),
    )


def feed(*rows):
    return make_df(schemas.DAILY_DEMAND, [(*row, datetime(2025, 2, 1)) for row in rows])


def test_fact_keeps_latest_valid_row_without_inheriting_earlier_price(masters):
    feed_df = feed(
        (1, day(0), "A", "W", 4, 9),
        (2, day(0), "A", "W", 3, None),
        (2, day(0), "A", "W", 3, None),
        (3, day(0), "A", "W", -1, 9),
        (4, day(5), "A", "W", 2, 0),
    )
    fact_by_date = index_by_key(
        demand.build_demand_fact(feed_df, *masters), "demand_date"
    )
    assert fact_by_date[day(0)][3:] == (3, 2, 1.5, 6, 4.5, 1.5, "None", 0, 0)
    assert fact_by_date[day(5)][3:] == (2, 0, 1.5, 0, 3, -3, "Fair", 1, 1)


def test_rejected_rows_include_rejection_reason(masters):
    feed_df = feed(
        (0, day(0), "A", "W", 0, None),
        (1, None, "A", "W", 1, 1),
        (2, day(1), "A", "W", None, 1),
        (3, day(1), "A", "W", -2, 1),
        (4, day(4), "A", "W", 1, 1),
        (5, day(1), "a", "W", 1, 1),
        (6, day(1), "A", "W ", 1, 1),
    )
    assert demand.build_demand_fact(feed_df, *masters).count() == 1
    assert to_value_map(
        demand.get_rejected_rows(feed_df, *masters), "demand_id", "reason"
    ) == {
        1: "missing_key",
        2: "missing_units",
        3: "negative_units",
        4: "unknown_date",
        5: "unknown_sku",
        6: "unknown_warehouse",
    }


def test_date_search_skips_dates_without_rows():
    demand_df = make_df("demand_date date", [(day(n),) for n in (0, 2, 3, 30)])
    candidates = [day(n) for n in range(40)]
    assert demand.find_dates_with_rows(demand_df, candidates[::-1], 3) == [
        day(30),
        day(3),
        day(2),
    ]
    assert demand.find_dates_with_rows(demand_df, candidates, 1) == [day(0)]
    assert len(demand.find_dates_with_rows(demand_df, candidates, 28)) == 4


def test_fills_leading_interior_and_trailing_gaps_only_for_calendar_dates(masters):
    demand_df = make_df(
        "demand_date date, sku_id string, warehouse_id string, demand_units bigint",
        [(day(1), "A", "W", 0), (day(3), "A", "W", 7)],
    )
    filled_df = demand.fill_missing_dates(demand_df, masters[2], day(0), day(5))
    assert_same_rows(
        filled_df.select("demand_date", "demand_units", "is_filled").collect(),
        [
            (day(0), 0, 1),
            (day(1), 0, 0),
            (day(2), 0, 1),
            (day(3), 7, 0),
            (day(5), 0, 1),
        ],
    )
