"""Tests for the supplier SLA review job and saved measure queries."""

import json
from decimal import Decimal

import pytest
from depotflow.plans import dashboard, sourcing
from depotflow.sources import schemas
from tests.awkward import days_ago
from tests.support import index_by_key, read_output_table, write_tables


def test_sla_review_partitions_breach_orders_by_supplier(spark, awkward_dir, tmp_path):
    sourcing.supplier_sla_review_job(
        spark, awkward_dir, str(tmp_path), as_of=days_ago(-60)
    )
    monthly_sla_df = sourcing.supplier_sla_review_job(spark, awkward_dir, str(tmp_path))
    breaches = monthly_sla_df.filter("is_breach = 1").collect()
    breach_order_count = sum(row.late_orders + row.overdue_orders for row in breaches)
    assert (
        len(index_by_key(read_output_table(spark, tmp_path, "breach_orders"), "po_id"))
        == breach_order_count
        > 0
    )
    partition_dirs = {
        path.name for path in tmp_path.glob("breach_orders.parquet/supplier_id=*")
    }
    assert partition_dirs == {f"supplier_id={row.supplier_id}" for row in breaches}


def test_saved_queries_are_evaluated_or_rejected_independently(
    spark, awkward_dir, tmp_path
):
    base_request = {
        "measures": ["demand_units", None, "demand_units"],
        "category": "FOODS",
    }
    requests = [
        base_request
        | {
            "group_by": ["sku_id", "year_month"],
            "date_from": days_ago(0),
            "scenario": "any",
        },
        {"measures": ["po_count", "revenue"], "group_by": None},
        {"measures": ["Revenue"]},
        {"measures": []},
        base_request | {"group_by": ["aisle"]},
    ]
    request_rows = [{"request_id": i} | request for i, request in enumerate(requests)]
    input_dirs = [
        write_tables(tmp_path, {schemas.MEASURE_REQUESTS: request_rows}),
        awkward_dir,
    ]
    results_df = dashboard.saved_measure_answers(spark, input_dirs)
    results = index_by_key(results_df, "request_id", "cell", "measure")

    cell = json.dumps({"sku_id": "K0", "year_month": "2025-09"}, separators=",:")
    assert results[0, cell, "demand_units"].value == 9
    totals_df = dashboard.ad_hoc_measure_query(
        spark, input_dirs, measures=["po_count", "revenue"], by=[]
    )
    for measure, value in totals_df.first().asDict().items():
        assert Decimal(str(results[1, "{}", measure].value)) == value
    assert {row.request_id for row in results.values() if row.refusal} == {2, 3, 4}
