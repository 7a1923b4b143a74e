"""Dashboard stock reports and what-if analysis, for saved and ad hoc views."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.defaults import BUSINESS_DATE
from depotflow.operators import boards, scenarios, snapshot
from depotflow.operators.slicing import STOCK_FILTERS, match_views
from depotflow.plans.star import Folders, StarSchema
from depotflow.session import run_concurrently
from depotflow.sources import schemas
from depotflow.sources.files import records_to_df
from depotflow.sources.folders import TableFolder

AD_HOC_VIEW_ID = "one_off"
_VIEW_SCHEMA = """view_id string, warehouse_id string, category string, demand_pct int,
    lead_time_pct int, service_pct int, holding_pct int"""


def what_if(
    spark: SparkSession,
    data_dir: Folders,
    *,
    as_of: date = BUSINESS_DATE,
    warehouse: str | None = None,
    category: str | None = None,
    demand_pct: int = 0,
    lead_time_pct: int = 0,
    service_pct: int = 95,
    holding_pct: int = 22,
) -> DataFrame:
    """Run an ad hoc what-if analysis on demand, lead time, service level and holding rate."""
    params = _build_parameters(demand_pct, lead_time_pct, service_pct, holding_pct)
    scenarios.validate_parameters(params)
    star = StarSchema(spark, data_dir, as_of)
    view = _build_ad_hoc_view(spark, warehouse, category, params)
    return scenarios.run_what_if(star.stock, star.products, star.warehouses, view).drop(
        "view_id"
    )


def stock_dashboard_job(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    *,
    as_of: date = BUSINESS_DATE,
    warehouse: str | None = None,
    category: str | None = "FOODS",
    demand_pct: int = 20,
    lead_time_pct: int = 50,
    service_pct: int = 95,
    holding_pct: int = 22,
) -> DataFrame:
    """Refresh the stock reports and what-if results for every saved view and one ad hoc view.

    A view filters the snapshot by warehouse and category. The arguments define the ``one_off``
    view, which needs no ``dashboard_views`` table. Writes five ``dashboard_...`` tables with the
    view ID in a ``setting`` column. Views with an out-of-range parameter get no what-if results.
    Returns each view's nodes with their action board rank and what-if replenishment plan.
    """
    star = StarSchema(spark, data_dir, as_of)
    output = TableFolder.for_output(spark, output_dir)
    params = _build_parameters(demand_pct, lead_time_pct, service_pct, holding_pct)
    views = _build_ad_hoc_view(spark, warehouse, category, params)
    if star.has(schemas.DASHBOARD_VIEWS):
        views = views.unionByName(star.read(schemas.DASHBOARD_VIEWS).to(views.schema))

    star.share("snapshot")
    view_filters = views.select("view_id", *STOCK_FILTERS)
    nodes = match_views(star.described(star.snapshot), view_filters, STOCK_FILTERS)
    what_if_nodes = scenarios.compute_what_if_nodes(
        star.snapshot, star.products, star.warehouses, views
    )
    board = boards.build_action_board(nodes, within="view_id")
    reports = {
        "inventory_summary": _summarize_views(nodes, views),
        "capital_by_category_warehouse": boards.summarize_capital_by_category_warehouse(
            nodes, ["view_id"]
        ),
        "coverage_vs_capital": boards.select_coverage_vs_capital(nodes, ["view_id"]),
        "action_board": board,
        "what_if": scenarios.summarize_what_if(what_if_nodes, views),
    }

    def write_report(name: str) -> None:
        output.write(
            f"dashboard_{name}", reports[name].withColumnRenamed("view_id", "setting")
        )

    run_concurrently(spark, *(partial(write_report, name) for name in reports))
    return _build_node_report(nodes, board, what_if_nodes).withColumnRenamed(
        "view_id", "setting"
    )


def _build_parameters(*percentages: int) -> dict[str, int]:
    return dict(zip(scenarios.PARAMETER_RANGES, percentages, strict=True))


def _build_ad_hoc_view(
    spark: SparkSession,
    warehouse: str | None,
    category: str | None,
    levers: dict[str, int],
) -> DataFrame:
    view = {"view_id": AD_HOC_VIEW_ID, "warehouse_id": warehouse, "category": category}
    return records_to_df(spark, [view | levers], _VIEW_SCHEMA)


def _summarize_views(nodes: DataFrame, views: DataFrame) -> DataFrame:
    """Return one inventory summary per view, including views that match no nodes."""
    summaries = snapshot.summarize_inventory(nodes, ["view_id"])
    total_cols = [
        "nodes",
        "on_hand_units",
        "capital_tied",
        "below_rop_nodes",
        "at_risk_nodes",
    ]
    return (
        views.select("view_id").join(summaries, "view_id", "left").fillna(0, total_cols)
    )


def _build_node_report(
    nodes: DataFrame, board: DataFrame, what_if_nodes: DataFrame
) -> DataFrame:
    join_keys = ["view_id", *schemas.NODE_KEY]
    what_if_plan = what_if_nodes.select(
        *join_keys,
        F.col("new_safety_stock").alias("what_if_safety_stock"),
        F.col("new_reorder_point").alias("what_if_reorder_point"),
        F.col("new_working_capital").alias("what_if_working_capital"),
        F.col("new_is_at_risk").alias("what_if_at_risk"),
    )
    return (
        nodes.select(
            *join_keys, "abc_class", "days_of_coverage", "inventory_capital_tied"
        )
        .join(board.select(*join_keys, "board_rank", "order_spend"), join_keys, "left")
        .join(what_if_plan, join_keys, "left")
    )
