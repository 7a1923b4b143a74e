"""Tests for ABC/XYZ class boundaries and approximate distinct SKU counts."""

from depotflow.operators import segmentation, trends
from depotflow.operators.demand import node_totals
from depotflow.sources.schemas import PRODUCT_MASTER
from tests.support import make_demand_df, make_df, to_value_map


def get_profile_and_report_segments(series):
    """Return each SKU's segment in the stored profile and in the strategy report."""
    totals_df = node_totals(make_demand_df(series))
    products_df = make_df(PRODUCT_MASTER, [{"sku_id": sku} for sku in series])
    results = (
        segmentation.sku_classes(totals_df),
        segmentation.recommend_stocking_strategy(totals_df, products_df),
    )
    profile_segments, report_segments = (
        to_value_map(df, "sku_id", "abc_xyz_segment") for df in results
    )
    return {sku: (profile_segments[sku], report_segments[sku]) for sku in series}


def test_class_upper_bounds_are_inclusive():
    # Cumulative revenue shares are exactly 0.80 and 0.95; coefficients of variation are exactly 0.55 and 0.95.
    series = {"top": [720, 1600, 2480], "middle": [15, 300, 585], "tail": [4, 100, 196]}
    assert get_profile_and_report_segments(series) == {
        "top": ("AX", "AX"),
        "middle": ("BY", "BY"),
        "tail": ("CZ", "CZ"),
    }


def test_profile_and_strategy_report_differ_on_rounding_and_unsold_products():
    assert get_profile_and_report_segments(
        {"top": [80_004], "rest": [19_996], "unsold": [0, 0]}
    ) == {
        "top": ("AZ", "BZ"),
        "rest": ("CZ", "CZ"),
        "unsold": ("CX", "CZ"),
    }


def test_all_skus_are_class_c_when_total_revenue_is_zero():
    assert get_profile_and_report_segments({"unsold": [0, 0]}) == {
        "unsold": ("CX", "CZ")
    }


def test_segment_matrix_has_totals_row_even_without_products():
    classes_df = make_df("abc_class string, xyz_class string", [(None, None)])
    assert segmentation.count_skus_by_segment(classes_df).collect() == [
        ("All", 0, 0, 0, 0)
    ]


def test_merged_sketches_count_each_sku_once(spark):
    # The two months share 20,000 of the 100,000 SKUs.
    demand_df = spark.range(120_000).selectExpr(
        "if(id < 60000, DATE '2025-01-31', DATE '2025-02-01') AS demand_date",
        "string(id % 100000) AS sku_id",
        "'W' AS warehouse_id",
        "1 AS demand_units",
    )
    regions_df = make_df("warehouse_id string, sales_region string", [("W", "North")])
    rows = trends.estimate_active_skus(demand_df, regions_df).collect()
    assert {row.grain for row in rows} == {"cell", "month", "region", "total"}
    for row in rows:
        exact_count = 100_000 if row.month_label == "All" else 60_000
        assert abs(row.active_skus - exact_count) <= 0.05 * exact_count
