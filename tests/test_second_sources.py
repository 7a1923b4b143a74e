"""Dual sourcing moves part of each high-risk supplier's volume to the fastest lower-risk category specialist."""

import pytest

from depotflow.operators.second_sources import (
    build_dual_sourcing_plan,
    summarize_volume_shifts,
)
from depotflow.plans import sourcing
from tests.support import assert_same_rows, make_df, read_output_table

SCORES_SCHEMA = """supplier_id string, contracted_lead_time_days int, otd_rate decimal(18,4),
    risk_score decimal(18,2), risk_tier string, category_specialty string"""
PLAN_SCHEMA = """sku_id string, warehouse_id string, supplier_id string, mean_daily_demand double,
    unit_cost decimal(18,2), lead_time_days int, category string"""


def test_plan_handles_ties_and_category_without_second_source():
    scores_df = make_df(
        SCORES_SCHEMA,
        [
            ("risky", 3, 0.5, 30, "high", "FOODS"),
            ("slow", 9, 1.0, 0, "low", "FOODS"),
            ("a-scores-worse", 4, 0.9, 8, "moderate", "FOODS"),
            ("b", 4, 0.9, 7, "moderate", "FOODS"),
            ("c", 4, 1.0, 7, "moderate", "FOODS"),
            ("other-case", 1, 1.0, 0, "low", "garden"),
        ],
    )
    nodes_df = make_df(
        PLAN_SCHEMA,
        [
            ("bread", "W", "risky", 2.0, 1.5, 3, "FOODS"),
            ("unsold", "W", "risky", 0.0, 1.5, 3, "FOODS"),
            ("rake", "W", "risky", 1.0, 9, 3, "GARDEN"),
            ("safe", "W", "slow", 1.0, 1, 9, "FOODS"),
            ("unscored", "W", "new", 1.0, 1, 2, "FOODS"),
        ],
    )
    plan_df = build_dual_sourcing_plan(
        nodes_df.drop("category"),
        scores_df.drop("category_specialty"),
        nodes_df,
        scores_df,
    )
    assert_same_rows(
        plan_df.collect(),
        [
            ("bread", "W", "risky", "b", 730.0, 219.0, 328.5, -1, 87.6),
            ("unsold", "W", "risky", "b", 0.0, 0.0, 0.0, -1, 0.0),
            ("rake", "W", "risky", None, 365.0, 0.0, 0.0, None, 0.0),
        ],
    )
    expected_shifts = [("risky", 3, -219.0, -328.5), ("b", 2, 219.0, 328.5)]
    assert_same_rows(summarize_volume_shifts(plan_df).collect(), expected_shifts)


def test_rerun_overwrites_both_tables_and_volume_shifts_net_to_zero(
    spark, sample_dir, tmp_path
):
    sourcing.dual_sourcing_job(spark, sample_dir, str(tmp_path), share=0.9)
    plan_rows = sourcing.dual_sourcing_job(spark, sample_dir, str(tmp_path)).collect()
    shifts_df = read_output_table(spark, tmp_path, "supplier_volume_shifts")
    unit_changes = [row.units_change for row in shifts_df.collect()]
    moved_units = sum(row.moved_units for row in plan_rows)
    assert 0 < moved_units <= 0.301 * sum(row.annual_units for row in plan_rows)
    assert (sum(map(abs, unit_changes)), sum(unit_changes)) == pytest.approx(
        (2 * moved_units, 0), abs=1e-6
    )
