"""Reports for buyers and planners, built from a single day's inventory snapshot."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.defaults import BUSINESS_DATE
from depotflow.operators import boards, transfers
from depotflow.plans.star import Folders, StarSchema
from depotflow.session import run_concurrently
from depotflow.sources.folders import TableFolder


def dispatch_board(
    spark: SparkSession, data_dir: Folders, *, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Rank the orders that are due across the network by urgency and value."""
    return boards.build_dispatch_board(_load_enriched_nodes(spark, data_dir, as_of))


def weekly_order_dispatch(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    *,
    as_of: date = BUSINESS_DATE,
) -> DataFrame:
    """Build one draft purchase order per supplier and warehouse from the dispatch board.

    Writes ``draft_orders`` and ``draft_order_lines``, the latter subpartitioned by supplier. Reruns
    are idempotent: they overwrite the date's partition and generate the same ``draft_id`` for each
    order, so procurement never receives duplicates.
    """
    star = StarSchema(spark, data_dir, as_of)
    output = TableFolder.for_output(spark, output_dir)
    order_lines = boards.build_dispatch_board(star.described(star.stock))
    order_headers = boards.draft_orders(order_lines, star.suppliers, as_of)
    draft_id = F.md5(
        F.to_json(F.array(F.lit(as_of.isoformat()), "supplier_id", "warehouse_id"))
    )
    write_partition = partial(output.write_partition, column="order_date", value=as_of)
    stored_headers, _ = run_concurrently(
        spark,
        partial(
            write_partition,
            "draft_orders",
            order_headers.withColumn("draft_id", draft_id),
        ),
        partial(
            write_partition,
            "draft_order_lines",
            order_lines.withColumn("draft_id", draft_id),
            split_by="supplier_id",
        ),
    )
    return stored_headers.drop("draft_id")


def purchase_recommendations(
    spark: SparkSession, data_dir: Folders, *, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Recommend a purchase, with its cost, for each node at or below its reorder point."""
    return boards.recommend_purchases(_load_enriched_nodes(spark, data_dir, as_of))


def stock_transfer_plan(
    spark: SparkSession,
    data_dir: Folders,
    *,
    as_of: date = BUSINESS_DATE,
    cover_days: int = transfers.COVER_DAYS,
) -> DataFrame:
    """Plan transfers of surplus stock from other warehouses to nodes due for an order."""
    star = StarSchema(spark, data_dir, as_of)
    return transfers.plan_stock_transfers(star.stock, star.products, cover_days)


def action_board(
    spark: SparkSession,
    data_dir: Folders,
    *,
    as_of: date = BUSINESS_DATE,
    warehouse: str | None = None,
    category: str | None = None,
) -> DataFrame:
    """List the nodes due for an order with their supplier, lowest coverage first."""
    return boards.build_action_board(
        _load_enriched_nodes(spark, data_dir, as_of, warehouse, category)
    )


def stockout_vulnerability(
    spark: SparkSession, data_dir: Folders, *, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """List the nodes that are out of stock or may run out before a delivery, soonest first."""
    return boards.get_at_risk_nodes(_load_enriched_nodes(spark, data_dir, as_of))


def top_critical_items(
    spark: SparkSession, data_dir: Folders, *, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """List the 15 products with the least stock relative to their reorder points."""
    star = StarSchema(spark, data_dir, as_of)
    return boards.get_top_critical_items(star.stock, star.products)


def capital_coverage(
    spark: SparkSession, data_dir: Folders, *, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Report each node's inventory value and classify its days of coverage, highest value first."""
    return boards.compute_capital_coverage(_load_enriched_nodes(spark, data_dir, as_of))


def capital_by_category_warehouse(
    spark: SparkSession,
    data_dir: Folders,
    *,
    as_of: date = BUSINESS_DATE,
    warehouse: str | None = None,
    category: str | None = None,
) -> DataFrame:
    """Sum the capital tied up in inventory by category and warehouse."""
    return boards.summarize_capital_by_category_warehouse(
        _load_enriched_nodes(spark, data_dir, as_of, warehouse, category)
    )


def slow_moving_stock(
    spark: SparkSession, data_dir: Folders, *, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Report the capital tied up in class A and B nodes with over 45 days of coverage."""
    star = StarSchema(spark, data_dir, as_of)
    return boards.get_slow_moving_stock(star.described(star.snapshot))


def coverage_vs_capital(
    spark: SparkSession,
    data_dir: Folders,
    *,
    as_of: date = BUSINESS_DATE,
    warehouse: str | None = None,
    category: str | None = None,
) -> DataFrame:
    """Return each node's coverage, capital, class and demand for the inventory health chart."""
    star = StarSchema(spark, data_dir, as_of)
    nodes = star.selected(star.snapshot, warehouse, category)
    return boards.select_coverage_vs_capital(star.described(nodes))


def nine_box_value(
    spark: SparkSession, data_dir: Folders, *, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Return the node count and inventory value for each ABC-XYZ segment."""
    return boards.summarize_value_by_segment(
        StarSchema(spark, data_dir, as_of).snapshot
    )


def _load_enriched_nodes(
    spark: SparkSession,
    data_dir: Folders,
    as_of: date,
    warehouse: str | None = None,
    category: str | None = None,
) -> DataFrame:
    star = StarSchema(spark, data_dir, as_of)
    return star.described(star.selected(star.stock, warehouse, category))
