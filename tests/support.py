"""Helpers for building small test tables and comparing results."""

from collections.abc import Iterable, Mapping
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from depotflow import statements
from depotflow.operators import boards, replenishment, snapshot
from depotflow.operators.demand import node_totals
from depotflow.sources import schemas
from depotflow.sources.schemas import Table

MONDAY = date(2025, 1, 6)
DEFAULT_PRODUCT_TERMS = {
    "category": "FOODS",
    "unit_cost": 1.21,
    "base_sell_price": 2,
    "preferred_supplier_id": "V",
    "moq": 8,
    "batch_order_multiple": 5,
    "fixed_ordering_cost": 0,
}

Rows = Iterable[tuple | Mapping]


def day(offset: int) -> date:
    """Return the date ``offset`` days after ``MONDAY``."""
    return MONDAY + timedelta(days=offset)


def make_arrow_table(schema: Table | str, rows: Rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Missing keys are null; decimals accept numbers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(getattr(schema, "ddl", schema)))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]

    def get_column_values(field: pa.Field) -> list:
        values = [record.get(field.name) for record in records]
        if pa.types.is_decimal(field.type):
            return [None if value is None else Decimal(str(value)) for value in values]
        return values

    return pa.table(
        [get_column_values(field) for field in arrow_schema], schema=arrow_schema
    )


def make_df(schema: Table | str, rows: Rows) -> DataFrame:
    """Build a DataFrame from rows in any format that ``make_arrow_table`` accepts."""
    return SparkSession.active().createDataFrame(make_arrow_table(schema, rows))


def make_demand_df(series: Mapping[str, Iterable[int | None]]) -> DataFrame:
    """Build a single-warehouse demand fact from daily units per SKU; None marks a missing day."""
    return make_df(
        "demand_date date, sku_id string, warehouse_id string, demand_units bigint,"
        "sell_price decimal(18,2), revenue decimal(18,2), cogs decimal(18,2), is_event int",
        [
            (day(offset), sku, "W", units, 1, units, 0, 0)
            for sku, daily_units in series.items()
            for offset, units in enumerate(daily_units)
            if units is not None
        ],
    )


def masters(skus):
    """Build master tables: default products, one warehouse, one supplier with a 4-day lead time."""
    supplier = {
        "supplier_id": "V",
        "contracted_lead_time_days": 4,
        "lead_time_std_days": 0,
    }
    return (
        make_df(
            schemas.PRODUCT_MASTER,
            [DEFAULT_PRODUCT_TERMS | {"sku_id": sku} for sku in skus],
        ),
        make_df(
            schemas.WAREHOUSE_MASTER,
            [{"warehouse_id": "W", "annual_holding_cost_rate": 0.25}],
        ),
        make_df(schemas.SUPPLIER_MASTER, [supplier]),
    )


def make_constant_demand_snapshot(**levels):
    """Build a stock snapshot from (on hand, on order, backordered) levels per SKU.

    Every SKU sells 2 units a day and has a reorder point of 8.
    """
    totals_df = node_totals(make_demand_df(dict.fromkeys(levels, [2, 2, 2])))
    plan_df = replenishment.build_replenishment_plan(totals_df, *masters(levels))
    counts_df = make_df(
        schemas.STOCK_COUNTS,
        [(day(0), sku, "W", *stock) for sku, stock in levels.items()],
    )
    return snapshot.compute_stock_health(plan_df, counts_df, day(0))


def make_constant_demand_nodes(**levels):
    """Build a constant-demand snapshot enriched with the master data that reports need."""
    return boards.enrich_snapshot(
        make_constant_demand_snapshot(**levels), *masters(levels)
    )


def write_tables(
    folder: Path, tables: Mapping[Table, Rows], part: str | None = None
) -> str:
    """Write each table as a single Parquet file, or as a file named ``part`` in its directory."""
    for table, rows in tables.items():
        path = folder / f"{table.name}.parquet"
        if part:
            path /= f"{part}.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(make_arrow_table(table, rows), path)
    return str(folder)


def read_output_table(spark: SparkSession, folder: Path | str, name: str) -> DataFrame:
    """Read a Parquet table written by a job."""
    return spark.read.parquet(str(Path(folder) / f"{name}.parquet"))


def index_by_key(df: DataFrame, *keys: str) -> dict[object, Row]:
    """Collect rows into a dict indexed by the key columns, asserting that keys are unique."""
    rows = df.collect()
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[k] for k in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def to_value_map(df: DataFrame, key: str, value: str) -> dict:
    """Return a dict mapping the ``key`` column to the ``value`` column."""
    return {row_key: row[value] for row_key, row in index_by_key(df, key).items()}


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run SQL in DuckDB against the Parquet tables in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.sql(
            f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
        )
    return connection.sql(sql)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows are equal, ignoring order and allowing a small tolerance for floats."""

    def sort_key(row: tuple) -> list[str]:
        return [str(value) for value in row if not isinstance(value, float)]

    def approx_if_float(value: object) -> object:
        return (
            pytest.approx(value, rel=1e-9, abs=1e-8)
            if isinstance(value, float)
            else value
        )

    actual, expected = (
        sorted(map(tuple, rows), key=sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        if actual_row != expected_row:
            assert actual_row == tuple(map(approx_if_float, expected_row))


def assert_matches_statement(
    result_df: DataFrame, statement_name: str, data_dir: str
) -> None:
    """Assert that the result matches the schema and rows returned by the named SQL statement."""
    expected = run_sql(data_dir, statements.load(statement_name))
    spark_types = {"varchar": "string", "integer": "int"}
    types = [
        spark_types.get(dtype, dtype)
        for dtype in (str(t).lower() for t in expected.types)
    ]
    assert result_df.dtypes == list(zip(expected.columns, types, strict=True))
    assert_same_rows(result_df.collect(), expected.fetchall())
