"""Tests for product catalog rules, velocity bands and stratified pilot sampling."""

from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from depotflow.operators import catalog
from depotflow.operators.combine import union_by_name
from depotflow.sources import schemas
from tests.support import assert_same_rows, make_df, index_by_key

BANDS_SCHEMA = "item_id string, category string, band string, total_units bigint"
ONE_DAY = range(1, 2)


def make_single_store_df():
    return make_df(schemas.WAREHOUSE_MASTER, [{"warehouse_id": "W", "store_id": "S"}])


def make_sales_df(items):
    rows = [
        ("id", item, "D", category, "S", "X", units) for item, category, units in items
    ]
    return make_df(schemas.store_sales_wide(ONE_DAY), rows)


def test_lot_sizes_change_at_unit_cost_thresholds():
    items_df = make_df("unit_cost decimal(18,2)", [(2.99,), (3,), (9.99,), (10,)])
    lot_sizes = [
        row[1:]
        for row in catalog.with_order_constraints(items_df)
        .orderBy("unit_cost")
        .collect()
    ]
    assert lot_sizes == [(96, 24), (48, 12), (48, 12), (24, 6)]


def test_catalog_assigns_sku_ids_prices_and_suppliers():
    items = [(f"F{n:04}", "FOODS", 1) for n in range(1000)]
    items += [("A", "HOBBIES", 1), ("B", "GARDEN", 1)]
    prices_df = make_df(
        schemas.WEEKLY_PRICES,
        [
            ("S", "F0000", 1, 0.2),
            ("S", "F0000", 1, 0.2),
            ("S", "F0000", 2, 0.25),
            ("T", "A", 1, 9),
        ],
    )
    suppliers_df = make_df(
        "supplier_id string, category_specialty string", [(s, "FOODS") for s in "YX"]
    )
    products_by_item = index_by_key(
        catalog.build_product_catalog(
            make_sales_df(items), prices_df, make_single_store_df(), suppliers_df
        ),
        "item_id",
    )

    def get_product_fields(item_id):
        row = products_by_item[item_id]
        return row.sku_id, row.base_sell_price, row.unit_cost, row.preferred_supplier_id

    assert "B" not in products_by_item
    assert get_product_fields("F0000") == (
        "SKU-001",
        Decimal("0.22"),
        Decimal("0.50"),
        "Y",
    )
    assert get_product_fields("F0999") == (
        "SKU-1000",
        Decimal("3.99"),
        Decimal("2.87"),
        "X",
    )
    assert get_product_fields("A") == (
        "SKU-1001",
        Decimal("3.99"),
        Decimal("2.23"),
        None,
    )


def test_band_sizes_round_down():
    items = [(f"{size}-{n}", str(size), n) for size in (6, 7, 20) for n in range(size)]
    bands_df = catalog.assign_velocity_bands(
        make_sales_df(items), make_single_store_df(), ONE_DAY
    )
    sizes = Counter((row.category, row.band) for row in bands_df.collect())
    for category, expected in {
        "6": [0, 3, 3],
        "7": [1, 3, 3],
        "20": [3, 10, 7],
    }.items():
        assert [
            sizes[category, band] for band in ("fast", "medium", "slow")
        ] == expected


def test_sample_meets_quotas_regardless_of_row_order():
    sizes = {
        ("FOODS", "fast"): 30,
        ("FOODS", "slow"): 4,
        ("HOBBIES", "fast"): 9,
        ("X", "fast"): 9,
    }
    rows = [
        (f"{c}{b}{n}", c, b, n) for (c, b), size in sizes.items() for n in range(size)
    ]
    sample = catalog.sample_bands(make_df(BANDS_SCHEMA, rows)).collect()

    sample_counts = Counter((row.category, row.band) for row in sample)
    assert sample_counts == {
        ("FOODS", "fast"): 7,
        ("FOODS", "slow"): 4,
        ("HOBBIES", "fast"): 5,
    }
    assert len({row.item_id for row in sample}) == len(sample)
    assert all(row.band_size == sizes[row.category, row.band] for row in sample)
    shuffled_df = make_df(BANDS_SCHEMA, rows[::-1]).repartition(5)
    assert_same_rows(catalog.sample_bands(shuffled_df).collect(), sample)


def test_sampling_is_approximately_uniform_within_band():
    quotas = {str(category): {"fast": 1} for category in range(100)}
    bands_df = make_df(
        BANDS_SCHEMA, [(f"{c}-{n}", c, "fast", n) for c in quotas for n in range(4)]
    )
    samples_df = union_by_name(
        catalog.sample_bands(bands_df, quotas, seed) for seed in range(4)
    )
    selection_counts = Counter(row.total_units for row in samples_df.collect())
    assert all(65 <= selection_counts[n] <= 135 for n in range(4))
