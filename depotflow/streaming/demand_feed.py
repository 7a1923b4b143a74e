"""Streaming jobs that maintain live views of the daily demand feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.operators import audits, trends
from depotflow.plans.live_tables import LiveDemand
from depotflow.plans.star import Folders, StarSchema
from depotflow.sources.folders import TableFolder
from depotflow.sources.schemas import DAILY_DEMAND, FEED_ARRIVALS
from depotflow.sources.scratch import stage
from depotflow.sources.versioned import DerivedTable
from depotflow.streaming.runner import AVAILABLE_NOW, Pace, run_file_stream


def stream_demand_upsert(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Upsert the feed into ``live_demand``, applying corrections and ignoring duplicate rows."""
    star = StarSchema(spark, data_dir)
    output = TableFolder.for_output(spark, output_dir)
    output.claim("stream_demand_upsert")
    live_demand = LiveDemand(data_dir, output)
    run_file_stream(star, DAILY_DEMAND, output, live_demand.merge, pace)
    return live_demand.table.read().drop("unit_cost", "previous_id")


def stream_daily_warehouse_demand(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain ``daily_warehouse_demand``, recomputing past days for late rows and corrections."""
    star = StarSchema(spark, data_dir)
    output = TableFolder.for_output(spark, output_dir)
    output.claim("stream_daily_warehouse_demand")
    live_demand = LiveDemand(data_dir, output)
    totals_table = DerivedTable(
        output.location("daily_warehouse_demand"),
        live_demand.table,
        trends.daily_warehouse_demand,
    )

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        live_demand.merge(batch_id, batch_df)
        totals_table.catch_up()

    run_file_stream(star, DAILY_DEMAND, output, process_batch, pace)
    return totals_table.read()


def stream_feed_quality(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain ``feed_quality``: duplicate, incomplete, unknown-key, negative and late rows per day.

    ``feed_arrivals`` stores every ``demand_id``, so duplicates are detected across batches.
    """
    star = StarSchema(spark, data_dir)
    output = TableFolder.for_output(spark, output_dir)
    output.claim("stream_feed_quality")
    arrivals_table = output.versioned(FEED_ARRIVALS, F.col("received_date"))
    quality_table = DerivedTable(
        output.location("feed_quality"), arrivals_table, audits.feed_quality
    )

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        masters = StarSchema(spark, data_dir).demand_masters
        checked_df = stage(audits.checked_arrivals(batch_df, *masters), "arrivals")
        arrivals_table.merge(batch_id, checked_df, audits.merge_arrivals, laid_out=True)
        quality_table.catch_up()

    run_file_stream(star, DAILY_DEMAND, output, process_batch, pace)
    return quality_table.read()
