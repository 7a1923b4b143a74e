"""Batched measure requests match individual evaluation and scan each fact table only once."""

import json
from dataclasses import replace
from functools import partial
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from depotflow.operators import measure_requests, measures
from depotflow.operators.slicing import Between, Dimensions
from depotflow.plans import dashboard
from depotflow.plans.star import StarSchema
from depotflow.session import run_concurrently
from depotflow.sources import schemas
from tests.awkward import MASTER_TABLES, build_edge_case_tables, days_ago
from tests.support import (
    assert_same_rows,
    day,
    make_demand_df,
    make_df,
    masters,
    write_tables,
)


def answered_alone(star, request):
    names, group_by = (
        list(dict.fromkeys(name for name in requested or () if name is not None))
        for requested in (request.measures, request.group_by)
    )
    filters = {
        name: value
        for name, value in dashboard.DEFAULT_FILTERS.items()
        if name not in group_by
    }
    filters |= {
        n: request[n] for n in measure_requests.FILTERS if request[n] is not None
    }
    filters["date_id"] = Between(request.date_from, request.date_to)
    calendar = star.calendar.withColumn(
        "year_month", F.date_format("date_id", "yyyy-MM")
    )
    dimensions = replace(star.dimensions, calendar=calendar)
    try:
        facts = {
            name: getattr(star, name) for name in measures.get_required_facts(names)
        }
        available_cols = {
            c for df in facts.values() for c in dimensions.attach(df, filters).columns
        }
        filters = {
            name: allowed for name, allowed in filters.items() if name in available_cols
        }
        result_df = measures.evaluate(facts, dimensions, names, group_by, filters)
    except ValueError as error:
        return [(request.request_id, None, None, None, str(error))]
    to_json = partial(json.dumps, separators=",:", ensure_ascii=False)
    return [
        (
            request.request_id,
            to_json({key: row[key] for key in group_by}),
            name,
            row[name],
            None,
        )
        for row in result_df.withColumns(
            {name: F.col(name).cast("double") for name in names}
        ).collect()
        for name in names
    ]


def test_batched_requests_match_individual_evaluation(spark, sample_dir):
    star = StarSchema(spark, sample_dir)
    star.share_inputs_of(measures.FORMULAS)
    star.share(*measures.FORMULAS)
    requests = star.read(schemas.MEASURE_REQUESTS).collect()
    expected = run_concurrently(
        spark, *(partial(answered_alone, star, request) for request in requests)
    )
    actual = dashboard.saved_measure_answers(spark, sample_dir).collect()
    assert_same_rows(actual, [row for rows in expected for row in rows])
    assert {row.measure for row in actual} == {None, *measures.MEASURES}


@pytest.mark.parametrize("count", [1, 600])
def test_fact_is_scanned_once_across_requests_and_grains(
    spark, awkward_dir, count, request
):
    if count > 1:
        request.getfixturevalue("as_if_large")
    star = StarSchema(spark, awkward_dir)
    rows_read = spark.sparkContext.accumulator(0)
    star.share("demand")

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    groupings = [[], ["sku_id"], ["warehouse_id", "category"]]
    requests = [
        {"request_id": i, "measures": ["demand_units"], "group_by": groupings[i % 3]}
        | {"date_from": days_ago(i % 200)}
        for i in range(count)
    ]
    requests_df = measure_requests.questions(
        make_df(schemas.MEASURE_REQUESTS, requests), {}
    )
    _, attributes = measure_requests.get_referenced_names(
        requests_df, ["sku_id", "warehouse_id", "category"]
    )
    facts = {"demand": star.demand.mapInArrow(count_rows, star.demand.schema)}
    result_df = measure_requests.evaluate_requests(
        requests_df, facts, star.dimensions, attributes
    )
    totals = dict(result_df.groupBy("request_id").sum("value").collect())

    demand_rows = star.demand.collect()
    assert rows_read.value == len(demand_rows)
    for i, saved_request in enumerate(requests):
        units_in_range = (
            row.demand_units
            for row in demand_rows
            if row.demand_date >= saved_request["date_from"]
        )
        assert totals[i] == sum(units_in_range)


@pytest.mark.parametrize("asked", [[], [["unheard_of"]], [["po_count"]]])
def test_only_requested_fact_tables_are_required(spark, tmp_path, asked):
    required_tables = (*MASTER_TABLES, schemas.PURCHASE_ORDERS)
    tables = {
        table: rows
        for table, rows in build_edge_case_tables().items()
        if table in required_tables
    }
    tables[schemas.MEASURE_REQUESTS] = [
        {"request_id": 1, "measures": names} for names in asked
    ]
    result_df = dashboard.saved_measure_answers(spark, write_tables(tmp_path, tables))
    assert result_df.columns == ["request_id", "cell", "measure", "value", "refusal"]
    assert len(result_df.collect()) == len(asked)


def make_two_sku_tables():
    """Return two days of sales for one known and one unknown SKU, plus the dimensions."""
    sales_df = make_demand_df({"A": [1, 2], "B": [10, 20]}).withColumn(
        "gross_profit", F.col("revenue")
    )
    return sales_df, Dimensions(
        *masters(["A"]), make_df("date_id date", [(day(0),), (day(1),)])
    )


def test_aggregates_are_rolled_up_before_json_serialization(capsys):
    sales_df, dimensions = make_two_sku_tables()
    request_options = [
        {},
        {"group_by": ["category"]},
        {"category": "FOODS"},
        {"date_from": day(1)},
    ]
    requests = [
        {"request_id": i, "measures": ["demand_units"]} | options
        for i, options in enumerate(request_options)
    ]
    requests_df = measure_requests.questions(
        make_df(schemas.MEASURE_REQUESTS, requests), {}
    )
    with patch.object(measure_requests, "tally", wraps=measures.tally) as tally_spy:
        result_df = measure_requests.evaluate_requests(
            requests_df, {"demand": sales_df}, dimensions, ["category"]
        )
    tally_spy.call_args.args[1].explain()
    assert "json" not in capsys.readouterr().out.lower()
    assert sorted(result_df.select("request_id", "cell", "value").collect()) == [
        (0, "{}", 33),
        (1, '{"category":"FOODS"}', 3),
        (1, '{"category":null}', 30),
        (2, "{}", 3),
        (3, "{}", 22),
    ]


def test_daily_fact_is_aggregated_before_joining_large_dimension(as_if_large, capsys):
    sales_df, dimensions = make_two_sku_tables()
    result_df = measures.evaluate(
        {"demand": sales_df}, dimensions, ["demand_units"], ["category"]
    )
    result_df.explain()
    _, plan_below_join = capsys.readouterr().out.split("Join")
    assert "partial_sum(demand_units" in plan_below_join
    assert set(result_df.collect()) == {("FOODS", 3), (None, 30)}
