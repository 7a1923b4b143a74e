"""Ad hoc measure queries follow the star schema's relationships."""

import pytest
from depotflow.operators import measures
from depotflow.operators.slicing import Between, Dimensions, match_views
from depotflow.sources import schemas
from tests.support import assert_same_rows, day, make_df


@pytest.fixture
def ask():
    """Return a measure query helper. Product A's preferred supplier is V1, but its only order is with V2."""
    dimensions = Dimensions(
        make_df(
            "sku_id string, category string, preferred_supplier_id string, moq int, unit_cost int",
            [("A", "FOODS", "V1", 1, 2), ("B", "TOYS", "GONE", 1, 2)],
        ),
        make_df("warehouse_id string, sales_region string", [("W", "North")]),
        make_df(
            "supplier_id string, country string", [("V1", "Here"), ("V2", "There")]
        ),
        make_df("date_id date, cal_month int", [(day(0), 1), (day(30), 2)]),
    )
    base_row = {"warehouse_id": "W"}
    sales = [("A", 0, 1), ("A", 30, 2), ("B", 30, 4)]
    facts = {
        "demand": make_df(
            schemas.FACT_DAILY_DEMAND,
            [
                base_row | {"sku_id": s, "demand_date": day(n), "demand_units": u}
                for s, n, u in sales
            ],
        ),
        "snapshot": make_df(
            schemas.FACT_INVENTORY_SNAPSHOT,
            [
                base_row | {"sku_id": s, "on_hand_inventory": u}
                for s, u in [("A", 10), ("B", 20)]
            ],
        ),
        "orders": make_df(
            schemas.FACT_PURCHASE_ORDERS,
            [base_row | {"sku_id": "A", "supplier_id": "V2"}],
        ),
        "scenarios": make_df(
            schemas.SCENARIO_RESULTS,
            [
                {"scenario": "calm", "at_risk_nodes": 1},
                {"scenario": "storm", "at_risk_nodes": 2},
            ],
        ),
    }
    default_measures = ("demand_units", "on_hand_units", "po_count")
    return lambda names=default_measures, **kwargs: measures.evaluate(
        facts, dimensions, names, **kwargs
    ).collect()


def test_there_are_41_measures():
    assert len(measures.MEASURES) == 41


def test_combining_facts_does_not_fan_out(ask):
    assert ask() == [(7, 30, 1)]
    assert_same_rows(ask(by=["category"]), [("FOODS", 3, 10, 1), ("TOYS", 4, 20, 0)])


def test_date_dimension_applies_to_demand_but_not_stock_or_orders(ask):
    assert ask(filters={"date_id": Between(high=day(29))}) == [(1, 30, 1)]
    assert_same_rows(ask(by=["cal_month"]), [(1, 1, 30, 1), (2, 6, 30, 1)])
    assert_same_rows(
        ask(by=["category", "cal_month"]),
        [("FOODS", 1, 1, 10, 1), ("FOODS", 2, 2, 10, 1), ("TOYS", 2, 4, 20, 0)],
    )


def test_suppliers_join_orders_directly_and_other_facts_via_products(ask):
    assert ask(filters={"supplier_id": "V1"}) == [(3, 10, 0)]
    assert ask(filters={"country": ["There", "Elsewhere"]}) == [(0, 0, 1)]
    assert_same_rows(
        ask(by=["country", "cal_month"]),
        [("Here", 1, 1, 10, 0), ("Here", 2, 2, 10, 0), (None, 2, 4, 20, 0)],
    )


def test_scenario_measure_requires_a_single_value(ask):
    scenario_measures = ["scenario_at_risk_nodes"]
    assert ask(scenario_measures) == [(None,)]
    filters = {"scenario": "storm", "category": "TOYS"}
    assert ask([*scenario_measures, "demand_units"], filters=filters) == [(2, 4)]


@pytest.mark.parametrize(
    "mistake",
    [{"names": ["profit"]}, {"by": ["colour"]}, {"filters": {"colour": "red"}}],
)
def test_rejects_unknown_measures_and_attributes(ask, mistake):
    with pytest.raises(ValueError, match="profit|colour"):
        ask(**mistake)


def test_row_matches_each_view_at_most_once_even_with_null_attribute():
    df = make_df("id int, a string, b string", [(1, "x", "y"), (2, "x", None)])
    views_df = make_df(
        "view int, a string, b string",
        [(1, None, None), (2, "x", None), (3, None, "y")],
    )
    matched_df = match_views(df, views_df, ["a", "b"]).select("id", "view")
    assert_same_rows(matched_df.collect(), [(1, 1), (1, 2), (1, 3), (2, 1), (2, 2)])
