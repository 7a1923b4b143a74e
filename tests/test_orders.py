"""Tests for the purchase order fact, the order book and supplier scoring."""

from datetime import datetime
from decimal import Decimal
from itertools import permutations
from depotflow.operators import orders, suppliers
from depotflow.sources import schemas
from depotflow.sources.scratch import checkpoint
from tests.support import day, make_df, to_value_map

SUPPLIER_STATS_SCHEMA = """supplier_id string, supplier_name string, country string, contracted_lead_time_days int,
    total_orders bigint, on_time_orders bigint, total_spend decimal(28,2), total_delay_days bigint,
    avg_actual_lt double, std_actual_lt double, max_actual_lt int"""


def make_supplier_stats_df(**cases):
    """Build stats for 10,000 orders per supplier from (contracted days, on-time orders, total delay, stddev)."""
    return make_df(
        SUPPLIER_STATS_SCHEMA,
        [
            (supplier_id, "", "", days, 10_000, on_time, 0, delay, 0.0, stddev, 0)
            for supplier_id, (days, on_time, delay, stddev) in cases.items()
        ],
    )


def test_orders_are_enriched_or_quarantined():
    master_dfs = (
        make_df("sku_id string, unit_cost decimal(18,2)", [("A", 1.5)]),
        make_df("warehouse_id string", [("W",)]),
        make_df("supplier_id string, contracted_lead_time_days int", [("V", 4)]),
    )
    raw_df = make_df(
        schemas.PURCHASE_ORDERS,
        [
            ("on the day", "A", "W", "V", day(0), day(4), 2),
            ("announced", "A", "W", "V", day(0), day(5), 2),
            ("undated", "A", "W", "V", day(0), None, 0),
            ("unknown_sku", "B", "X", "V", day(0), None, 2),
            ("unknown_warehouse", "A", "X", "V", day(0), None, 2),
            ("unknown_supplier", "A", "W", "v", day(0), None, 2),
            ("delivered_before_order", "A", "W", "V", day(0), day(-1), 2),
        ],
    )
    fact_rows = orders.build_order_fact(raw_df, *master_dfs, as_of=day(4)).collect()
    assert {
        r.po_id: (r.status, r.received_quantity, r.is_on_time) for r in fact_rows
    } == {
        "on the day": ("Delivered", 2, 1),
        "announced": ("In-Transit", 0, 0),
        "undated": ("In-Transit", 0, None),
    }
    rejected = to_value_map(
        orders.get_rejected_orders(raw_df, *master_dfs), "po_id", "reason"
    )
    assert len(rejected) == 4 and all(
        po_id == reason for po_id, reason in rejected.items()
    )


def test_order_book_is_independent_of_update_arrival_order():
    histories = {
        "cancelled": [(1, "upsert", 1), (3, "upsert", 2), (2, "cancel", 3)],
        "revived": [(1, "upsert", 1), (2, "cancel", 2), (3, "upsert", 2)],
    }
    updates_by_po = {
        f"{name} {n}": updates
        for name, history in histories.items()
        for n, updates in enumerate(permutations(history))
    }
    initial_orders = [
        (po_id, "A", "W", "V", day(0), day(3), 9)
        for po_id in [*updates_by_po, "untouched"]
    ]
    order_book_df = orders.init_order_book(
        make_df(schemas.PURCHASE_ORDERS, initial_orders)
    )
    for batch_index in (0, 1, 2, 0):
        batch = [
            (
                update_id,
                po_id,
                op,
                datetime(2025, 1, update_day),
                "A",
                "W",
                "V",
                day(0),
                None,
                update_id,
                None,
            )
            for po_id, updates in updates_by_po.items()
            for update_id, op, update_day in [updates[batch_index]]
        ]
        order_book_df = checkpoint(
            orders.apply_order_updates(
                order_book_df, make_df(schemas.PO_UPDATES, batch)
            )
        )

    active_orders = orders.live_orders(order_book_df).collect()
    assert {
        r.po_id: (r.origin, r.order_quantity, r.actual_delivery_date)
        for r in active_orders
    } == {
        "untouched": ("kept", 9, day(3)),
        **{f"revived {n}": ("updated", 3, None) for n in range(6)},
    }


def test_risk_scores_and_tiers():
    scores_df = suppliers.compute_risk_scores(
        make_supplier_stats_df(
            erratic=(28, 7995, 9600, 6.8067),
            twelve=(10, 7600, 0, 0.0),
            six=(10, 8800, 0, 0.0),
            early=(10, 10_000, -30_000, 1.0),
            instant=(0, 10_000, 0, 0.0),
            single=(10, 10_000, 0, None),
        )
    )
    assert {
        r.supplier_id: (r.risk_rank, r.risk_score, r.risk_tier)
        for r in scores_df.collect()
    } == {
        "erratic": (1, Decimal("15.92"), "high"),
        "twelve": (2, 12, "high"),
        "six": (3, 6, "moderate"),
        "early": (4, 2, "low"),
        "instant": (5, None, "high"),
        "single": (6, None, "high"),
    }


def test_scorecard_tiers_begin_at_exactly_90_and_95_percent():
    cases = {str(on_time): (5, on_time, 0, 1.0) for on_time in (8999, 9000, 9499, 9500)}
    tiers = to_value_map(
        suppliers.build_otd_scorecard(make_supplier_stats_df(**cases)),
        "otd_rank",
        "tier",
    )
    assert tiers == {1: "high_risk", 2: "standard", 3: "standard", 4: "preferred"}


def assert_within_half_a_percent_of_rank(row, lead_times):
    assert row.total_orders == len(lead_times)
    for percentile in suppliers.LEAD_PERCENTILES:
        estimate = row[f"lead_p{percentile}"]
        assert estimate in lead_times
        assert 100 * sum(days <= estimate for days in lead_times) >= (
            percentile - 0.5
        ) * len(lead_times)
        assert 100 * sum(days < estimate for days in lead_times) <= (
            percentile + 0.5
        ) * len(lead_times)


def test_lead_time_quantiles_for_supplier_spanning_many_partitions(spark):
    fact_df = spark.range(200_000, numPartitions=16).selectExpr(
        "'V' AS supplier_id",
        "5 AS contracted_lead_time_days",
        "int(id * id % 997 * id / 200000) AS actual_lead_time_days",
    )
    lead_times = [n * n % 997 * n // 200_000 for n in range(200_000)]
    assert_within_half_a_percent_of_rank(
        suppliers.estimate_lead_time_quantiles(fact_df).first(), lead_times
    )
