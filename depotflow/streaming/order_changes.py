"""Streaming job that maintains a supplier scorecard from purchase order updates."""

from pyspark.sql import DataFrame, SparkSession

from depotflow.operators.orders import live_orders
from depotflow.operators.suppliers import build_delivery_scorecard, aggregate_deliveries
from depotflow.plans.live_tables import OrderBook
from depotflow.plans.star import Folders, StarSchema
from depotflow.sources.folders import TableFolder
from depotflow.sources.schemas import PO_UPDATES
from depotflow.sources.versioned import DerivedTable, VersionedTable
from depotflow.streaming.runner import AVAILABLE_NOW, Pace, run_file_stream


def stream_supplier_otd(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain ``supplier_otd``: each supplier's open orders and on-time delivery rate.

    Updates are merged into ``order_book``, which is initialized from ``purchase_orders``. Scores
    are rolled up from ``delivery_tallies``, where only the changed months are recomputed.
    """
    star = StarSchema(spark, data_dir)
    output = TableFolder.for_output(spark, output_dir)
    output.claim("stream_supplier_otd")
    order_book = OrderBook(star, output)
    aggregates_table = DerivedTable(
        output.location("delivery_tallies"),
        order_book.table,
        lambda df: aggregate_deliveries(live_orders(df)),
    )

    def compute_scorecard() -> DataFrame:
        return build_delivery_scorecard(
            aggregates_table.read(), StarSchema(spark, data_dir).suppliers
        )

    scorecard_table = VersionedTable(
        spark, output.location("supplier_otd"), compute_scorecard().schema
    )

    def refresh_scorecard() -> None:
        aggregates_table.catch_up()
        if not scorecard_table.has_applied(order_book.table.last_batch):
            scorecard_table.replace(order_book.table.last_batch, compute_scorecard())

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        order_book.merge(batch_id, batch_df)
        refresh_scorecard()

    run_file_stream(star, PO_UPDATES, output, process_batch, pace)
    # If no updates have arrived yet, build the scorecard from the initial orders.
    refresh_scorecard()
    return scorecard_table.read()
