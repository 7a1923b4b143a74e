"""Stock counts reconcile with the previous count, deliveries and sales, or report a variance."""

from decimal import Decimal

from depotflow.operators.reconciliation import reconcile_stock_counts
from depotflow.sources import schemas
from tests.support import day, make_demand_df, make_df, masters

ORDERS_SCHEMA = "sku_id string, warehouse_id string, actual_delivery_date date, received_quantity bigint"


def test_reconciliation_assigns_each_status():
    stock_levels = {0: 10, 2: 12, 3: -1, 4: 0, 7: 0}
    counts = [
        (day(offset), "A", "W", units, 5, 5) for offset, units in stock_levels.items()
    ] * 2
    unknown_nodes = [("A", "w"), ("a", "W")]
    counts += [
        (day(offset), *node, 1, 0, 0) for node in unknown_nodes for offset in (0, 1)
    ]
    counts.append((day(0), "once", "W", 1, 0, 0))
    # The opening count already includes deliveries received on the same day.
    deliveries = [(day(0), 99), (day(2), 3), (day(2), 2), (None, 0), (day(8), 99)]
    periods_df = reconcile_stock_counts(
        make_df(schemas.STOCK_COUNTS, counts),
        make_df(ORDERS_SCHEMA, [("A", "W", *delivery) for delivery in deliveries]),
        make_demand_df({"A": [99, 1, None, 4, 0, None, 2]}),
        make_demand_df({"A": [None, 50, 2, 50, 50]}),
        *masters(["A", "once"])[:2],
    )
    assert [row[2:] for row in sorted(periods_df.collect())] == [
        (day(0), day(2), 10, 5, 3, 12, 0, 0, 0, "balanced"),
        (day(2), day(3), 12, 0, 4, -1, 0, -9, Decimal("-10.89"), "loss"),
        (day(3), day(4), -1, 0, 0, 0, 0, 1, Decimal("1.21"), "gain"),
        (day(4), day(7), 0, 0, 2, 0, 2, 2, Decimal("2.42"), "incomplete"),
    ]
