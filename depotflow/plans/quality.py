"""Data quality audits for the raw tables and the demand fact. With ``strict``, failures raise."""

from pyspark.sql import DataFrame, SparkSession

from depotflow.operators import audits, demand
from depotflow.operators.audits import ForeignKey, NotNull, Unique
from depotflow.plans.findings import log_rows
from depotflow.plans.star import Folders, StarSchema
from depotflow.sources import schemas, scratch

RAW_TABLES = (
    schemas.DAILY_DEMAND,
    schemas.PURCHASE_ORDERS,
    schemas.STOCK_COUNTS,
    schemas.PRODUCT_MASTER,
    schemas.WAREHOUSE_MASTER,
    schemas.SUPPLIER_MASTER,
    schemas.RETAIL_CALENDAR,
)
# Constraints the raw tables would need to satisfy to load into the star schema without cleaning.
RAW_TABLE_RULES = (
    NotNull("daily_demand", audits.FEED_FIELDS),
    NotNull("purchase_orders", ["actual_delivery_date"]),
    ForeignKey("daily_demand", "demand_date", "retail_calendar", "date_id"),
    ForeignKey("daily_demand", "sku_id", "product_master", "sku_id"),
    ForeignKey("daily_demand", "warehouse_id", "warehouse_master", "warehouse_id"),
    ForeignKey("purchase_orders", "sku_id", "product_master", "sku_id"),
    ForeignKey("purchase_orders", "warehouse_id", "warehouse_master", "warehouse_id"),
    ForeignKey("purchase_orders", "supplier_id", "supplier_master", "supplier_id"),
    ForeignKey("stock_counts", "sku_id", "product_master", "sku_id"),
    ForeignKey("stock_counts", "warehouse_id", "warehouse_master", "warehouse_id"),
    ForeignKey(
        "product_master", "preferred_supplier_id", "supplier_master", "supplier_id"
    ),
    Unique("daily_demand", ["demand_id"]),
    Unique("purchase_orders", ["po_id"]),
    Unique("stock_counts", ["count_date", "sku_id", "warehouse_id"]),
    Unique("product_master", ["sku_id"]),
    Unique("warehouse_master", ["warehouse_id"]),
    Unique("warehouse_master", ["store_id"]),
    Unique("supplier_master", ["supplier_id"]),
    Unique("retail_calendar", ["date_id"]),
)


def demand_null_audit(
    spark: SparkSession, data_dir: Folders, *, strict: bool = False
) -> DataFrame:
    """Count missing values in each of the eight core demand fields of the raw feed."""
    star = StarSchema(spark, data_dir)
    return _check_findings(
        audits.feed_null_audit(star.feed, star.products), "null audit", strict
    )


def demand_duplicate_audit(
    spark: SparkSession, data_dir: Folders, *, strict: bool = False
) -> DataFrame:
    """Count duplicate (date, node) keys in the raw feed, split into resent rows and corrections."""
    findings = audits.feed_duplicate_audit(StarSchema(spark, data_dir).feed)
    return _check_findings(findings, "duplicate audit", strict)


def demand_continuity_audit(
    spark: SparkSession, data_dir: Folders, *, strict: bool = False
) -> DataFrame:
    """Count missing dates in each node's history and log the range across all nodes."""
    star = StarSchema(spark, data_dir)
    findings = audits.continuity_audit(star.demand, star.calendar)
    log_rows("continuity audit", audits.continuity_summary(findings))
    return _check_findings(findings, "continuity audit", strict)


def constraint_audit(
    spark: SparkSession, data_dir: Folders, *, strict: bool = False
) -> DataFrame:
    """Count the raw rows that violate each unique, foreign-key and not-null constraint."""
    star = StarSchema(spark, data_dir)
    tables = {table.name: star.read(table) for table in RAW_TABLES}
    return _check_findings(
        audits.constraint_audit(tables, RAW_TABLE_RULES), "constraint audit", strict
    )


def demand_reject_summary(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Count rejected feed rows by arrival month and rejection reason."""
    star = StarSchema(spark, data_dir)
    return audits.reject_summary(
        demand.get_rejected_rows(star.feed, *star.demand_masters)
    )


def demand_gap_fill(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Fill missing dates in each node's demand series with zero units."""
    star = StarSchema(spark, data_dir)
    return demand.fill_missing_dates(
        star.demand, star.calendar, star.first_day, star.last_day
    )


def dataset_summary(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Summarize the dataset in one row: size, date range, sales, purchases and on-time delivery."""
    star = StarSchema(spark, data_dir)
    return audits.dataset_summary(*star.masters, star.demand, star.orders)


def _check_findings(findings: DataFrame, audit_name: str, strict: bool) -> DataFrame:
    if strict:
        findings = scratch.checkpoint(findings)
        audits.enforce(findings, audit_name)
    return findings
