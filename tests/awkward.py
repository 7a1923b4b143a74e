"""A synthetic edge-case dataset with every data quality issue and tie the inputs may contain."""

from datetime import date, datetime, time, timedelta
from itertools import product
from random import Random

from depotflow.defaults import BUSINESS_DATE, EXPORT_DAYS
from depotflow.sources import schemas

EDGE_CASE_NAMES = [
    '12" box, "new"',
    " padded ",
    "two\nlines",
    "back\\slash",
    "crème",
    "",
    "a\r\nb",
]
MISSING_CALENDAR_DAYS = {9, 40}
HISTORY_DAYS = 100
MASTER_TABLES = (
    schemas.RETAIL_CALENDAR,
    schemas.WAREHOUSE_MASTER,
    schemas.SUPPLIER_MASTER,
    schemas.PRODUCT_MASTER,
    schemas.DASHBOARD_VIEWS,
)
WAREHOUSES = ["W1", "w1", "All"]


def days_ago(days: int) -> date:
    return BUSINESS_DATE - timedelta(days=days)


def build_edge_case_tables() -> dict[schemas.Table, list]:
    rng = Random(7)
    orders = _make_purchase_order_rows(rng)
    return {
        schemas.RETAIL_CALENDAR: _make_calendar_rows(),
        schemas.WAREHOUSE_MASTER: [
            ("W1", "S1", "Twin, Depot", "A", "AA", "North", 100, 0.25, 1, 1),
            ("w1", "S2", "Twin, Depot", "B", "AA", "All", 200, 0.1825, 1, 1),
            ("All", "S3", "Größe", "C", "BB", "North", 300, 0, 1, 1),
            ("IDLE", "S4", "Idle", "D", "BB", "South", 400, 0.2, 1, 1),
        ],
        schemas.SUPPLIER_MASTER: [
            ("V0", "Same", "X", "FOODS", 4, 0.8, 0.9, "net"),
            ("V1", "Same", "X", "FOODS", 9, 0, 0.9, "net"),
            ("V2", ' "Quoted" ', "Y", "HOUSEHOLD", 0, 1.5, 0.9, "net"),
            ("V3", "Slow", "Y", "FOODS", 40, 6.25, 0.9, "net"),
            ("V4", "Negative", "Z", "GARDEN", -2, 1, 0.9, "net"),
            ("V5", "One order", "Z", "GARDEN", 3, 1, 0.9, "net"),
            ("V6", "No order", "Z", "GARDEN", 2, 0.5, 0.9, "net"),
        ],
        schemas.PRODUCT_MASTER: _make_product_rows(),
        schemas.DAILY_DEMAND: _make_demand_feed_rows(rng),
        schemas.STOCK_COUNTS: _make_stock_count_rows(rng),
        schemas.PURCHASE_ORDERS: orders,
        schemas.PO_UPDATES: _make_po_update_rows(rng, orders),
        schemas.store_sales_wide(
            range(EXPORT_DAYS.start - 2, EXPORT_DAYS.stop)
        ): _make_sales_rows(rng),
        schemas.WEEKLY_PRICES: _make_price_rows(rng),
        schemas.DEMAND_FILE_LINES: _make_demand_file_lines(rng),
        schemas.DASHBOARD_VIEWS: [
            (1, None, None, None, None, None, 0, 0, 95, 22),
            (2, "W1", "FOODS", None, days_ago(20), None, 50, 100, 99, 35),
            (3, None, "foods", None, None, days_ago(9), -20, 0, 85, 15),
            (4, "All", None, "V0", days_ago(40), days_ago(9), 10, 30, 90, 20),
            (5, None, None, "V1", days_ago(3), days_ago(5), 51, 0, 95, 22),
            (
                6,
                None,
                "HOBBIES",
                None,
                date(1999, 1, 1),
                date(9999, 12, 31),
                0,
                0,
                100,
                22,
            ),
            (7, None, None, None, days_ago(2), days_ago(2), 0, 0, 95, 22),
        ],
    }


def _get_week_number(days_back: int) -> int:
    return (1000 - days_back) // 7


def _make_calendar_rows() -> list[tuple]:
    rows = []
    for days_back in set(range(-10, 120)) - MISSING_CALENDAR_DAYS | {729, 730}:
        day = days_ago(days_back)
        event = {0: "Fair, Day", 1: "None", 2: ""}.get(days_back % 17)
        day_label = f"d_{EXPORT_DAYS[-1] - days_back}"
        wday = (day.weekday() + 2) % 7 + 1
        rows.append(
            (
                day,
                day_label,
                _get_week_number(days_back),
                wday,
                day.month,
                day.year,
                event,
            )
        )
    return rows


def _make_product_rows() -> list[tuple]:
    # Price, unit cost, supplier, minimum order quantity, order multiple and ordering cost.
    product_terms = [
        (2.50, 1.21, "V0", 96, 24, 75),
        (2.50, 1.21, "V0", 96, 24, 75),
        (0, 0, "V1", 8, 5, 0),
        (1.00, 7.30, "V2", 1, 1, 0.60),
        (9.99, 5.00, "V3", 2, 2, 1.50),
        (3.00, 1.00, "V4", 6, 6, 5),
        (3.00, 1.00, "GONE", 6, 6, 5),
        (3.00, 1.00, "V0", 0, 6, 5),
        (3.00, 1.00, "V0", 6, 0, 5),
        (3.00, 1.00, "V0", 6, 6, -5),
        (4.00, 3.65, "V1", 3, 1, 0.05),
        (4.00, 0, "V5", 1, 1, 2),
        (6.00, 2.00, "V6", 10, 4, 12),
        (6.00, 2.00, "V1", 1, 1, 0.10),
        (8.00, 2.00, "V0", 5, 5, 3),
        (8.00, 2.00, "V0", 5, 5, 3),
    ]
    categories = ["FOODS", "HOUSEHOLD", "HOBBIES", "All"]
    return [
        (
            f"K{i}",
            f"ITEM_{i}",
            EDGE_CASE_NAMES[i % 7],
            categories[i // 2 % 4],
            "D",
            *terms,
        )
        for i, terms in enumerate(product_terms)
    ]


def _make_demand_series(rng: Random, sku: int, warehouse: str) -> dict[int, int]:
    """Return demand units keyed by days ago. SKUs 0 and 1 are identical; SKU 15 has no demand."""
    history = range(HISTORY_DAYS)
    fixed_series = {
        0: {days_back: 3 + days_back % 7 for days_back in history},
        1: {days_back: 3 + days_back % 7 for days_back in history},
        10: dict.fromkeys(history, 2),
        11: dict.fromkeys(history, 0),
        12: {50: 4} if warehouse == "W1" else {},
        14: {days_back: days_back % 2 for days_back in range(16)},
        15: {},
    }
    max_days_back = rng.choice([30, 45, HISTORY_DAYS])
    min_days_back = rng.choice([0, 0, 0, 29])
    sampled_days = [
        days_back
        for days_back in range(min_days_back, max_days_back)
        if rng.random() < 0.85
    ]
    return fixed_series.get(
        sku,
        {
            days_back: rng.choice([0, 0, 0, 1, 1, 2, 5, 19])
            for days_back in sampled_days
        },
    )


def _make_demand_feed_rows(rng: Random) -> list[tuple]:
    prices = [None, 0, 2.25]
    rows = [
        [
            days_ago(days_back),
            f"K{sku}",
            warehouse,
            units,
            None if sku < 2 else rng.choice(prices),
        ]
        for sku, warehouse in product(range(16), WAREHOUSES)
        for days_back, units in _make_demand_series(rng, sku, warehouse).items()
    ]
    template_rows = [row for row in rows if row[1] in ("K2", "K3", "K4", "K13")]
    mutations = [
        (0, None),
        (0, date(2001, 1, 1)),
        (1, None),
        (1, "k3"),
        (1, " K3"),
        (1, ""),
    ]
    mutations += [(2, None), (2, "W9"), (3, None), (3, -1), (3, 11), (3, 0), (4, None)]
    for column_index, value in mutations * 6:
        rows.append(list(rng.choice(template_rows)))
        rows[-1][column_index] = value
    # A calendar date whose only record has an unknown SKU.
    rows.append([days_ago(-3), "K99", "W1", 5, 1])

    feed = []
    for demand_id, row in enumerate(rows):
        received_date = (row[0] or BUSINESS_DATE) + timedelta(
            days=rng.choice([1, 1, 1, 2, 25])
        )
        feed.append(
            (
                demand_id,
                *row,
                datetime.combine(received_date, rng.choice([time.min, time.max])),
            )
        )
    # Skew the data: a third of all rows are duplicates of a single row.
    feed += rng.sample(feed, 80) + [feed[0]] * (len(feed) // 2)
    rng.shuffle(feed)
    return feed


def _make_stock_count_rows(rng: Random) -> list[tuple]:
    quantity_choices = ([-3, 0, 14, 60, 90, 400], [0, 0, 24], [0, 2])
    counts = [
        (days_ago(days_back), sku, warehouse, *map(rng.choice, quantity_choices))
        for sku in [*(f"K{i}" for i in range(16)), "K99"]
        for warehouse, days_back in product(WAREHOUSES, (-7, 0, 7, 14, 35, 63, 200))
        if rng.random() < 0.8 and (sku, warehouse) != ("K4", "W1")
    ]
    return counts + rng.sample(counts, 20)


def _make_purchase_order_rows(rng: Random) -> list[tuple]:
    orders = [("P-single", "K0", "W1", "V5", days_ago(9), days_ago(1), 4)]
    for po_number in range(150):
        order_date = days_ago(rng.randrange(30))
        lead_time_days = rng.choice([None, -1, 0, 3, 4, 4, 9, 12])
        sku = rng.choice(["K0", "K2", "K4", "K13", "K99"])
        supplier = rng.choice(["V0", "V0", "V0", "V1", "V2", "V3", "V4", "GONE"])
        delivery_date = (
            None
            if lead_time_days is None
            else order_date + timedelta(days=lead_time_days)
        )
        warehouse = rng.choice([*WAREHOUSES, "W9"])
        quantity = rng.choice([0, 6, 48])
        orders.append(
            (
                f"P{po_number}",
                sku,
                warehouse,
                supplier,
                order_date,
                delivery_date,
                quantity,
            )
        )
    return orders


def _make_po_update_rows(rng: Random, orders: list[tuple]) -> list[tuple]:
    updates = [
        (
            update_id,
            f"P{rng.randrange(130, 165)}",
            rng.choice(["upsert", "upsert", "cancel", "CANCEL"]),
            datetime(2025, 10, rng.randint(1, 3)),
            *rng.choice(orders)[1:],
            rng.choice([None, *EDGE_CASE_NAMES]),
        )
        for update_id in range(90)
    ]
    updates += rng.sample(updates, 10)
    rng.shuffle(updates)
    return updates


def _make_sales_rows(rng: Random) -> list[tuple]:
    rows = []
    for item, store in product([*range(14), 99], ["S1", "S2", "S9"]):
        category = rng.choice(["FOODS"] * 5 + ["HOUSEHOLD", "HOBBIES", "GARDEN"])
        unit_choices = [None] if item == 3 else [None, -2, 0, 0, 1, 4]
        daily_units = [rng.choice(unit_choices) for _ in range(len(EXPORT_DAYS) + 2)]
        if rng.random() < 0.8:
            ids = (
                f"ITEM_{item}_{store}",
                f"ITEM_{item}",
                f"D{store}",
                category,
                store,
                "S",
            )
            rows.append((*ids, *daily_units))
    return rows + rows[:4]


def _make_price_rows(rng: Random) -> list[tuple]:
    prices = [
        (store, f"ITEM_{item}", week, rng.choice([None, 0.2, 0.25 + 3 * item]))
        for item, store in product([*range(11), 77], ["S1", "S2", "S9"])
        for week in range(_get_week_number(130), _get_week_number(0) + 1)
        if rng.random() < 0.7
    ]
    return prices + rng.sample(prices, 40)


def _make_demand_file_lines(rng: Random) -> list[tuple]:
    field_choices = [
        ["2024-02-29"] * 6 + ["2023-02-29", '"2024-01-05"', "2024-1-5", "0000-01-01"],
        ["K1"] * 5 + ['"K,1"', "", 'K"1'],
        ["W1"] * 5 + [" W1", '""'],
        ["7"] * 5 + ["007", "-1", "1234567890", "٣"],
        ["1.5", "2", "", "0.99", "1.", "1.234"],
        ["", "Fair", '"A ""big"", day"', "x,y", '"open', "\r", "é\r\r"],
    ]
    lines = [
        "header",
        None,
        "",
        *(",".join(map(rng.choice, field_choices)) for _ in range(300)),
    ]
    return [
        (line_id, "upload.csv", line_id + 1, line) for line_id, line in enumerate(lines)
    ]
