"""End-to-end tests for job outputs and reruns."""

import logging

import pytest

from depotflow import statements
from depotflow.plans import (
    stock_reports,
)
from depotflow.sources import schemas
from tests.awkward import build_edge_case_tables
from tests.support import (
    index_by_key,
    run_sql,
    read_output_table,
    write_tables,
)


def count_statement_rows(data_dir, statement_name):
    return len(run_sql(data_dir, statements.load(statement_name)).fetchall())


def write_edge_case_tables_except(folder, *excluded):
    tables = {
        table: rows
        for table, rows in build_edge_case_tables().items()
        if table not in excluded
    }
    return write_tables(folder, tables)


def test_weekly_order_dispatch_is_idempotent(spark, awkward_dir, tmp_path):
    def run_dispatch():
        stock_reports.weekly_order_dispatch(spark, awkward_dir, str(tmp_path))
        return index_by_key(
            read_output_table(spark, tmp_path, "draft_orders"), "draft_id"
        )

    headers = run_dispatch()
    assert run_dispatch() == headers
    lines = index_by_key(
        read_output_table(spark, tmp_path, "draft_order_lines"), *schemas.NODE_KEY
    ).values()
    for draft_id, header in headers.items():
        line_values = [line.order_value for line in lines if line.draft_id == draft_id]
        assert (header.line_count, header.order_value) == (
            len(line_values),
            sum(line_values),
        )
    partition_dirs = {
        path.name for path in tmp_path.glob("draft_order_lines.parquet/*/supplier_id=*")
    }
    assert partition_dirs == {
        f"supplier_id={header.supplier_id}" for header in headers.values()
    }
