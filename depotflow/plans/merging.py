"""Batch jobs that merge changes into persisted tables incrementally, avoiding a full reload."""

from collections.abc import Iterator, Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.plans.live_tables import LiveDemand, OrderBook
from depotflow.plans.star import Folders, StarSchema
from depotflow.session import run_concurrently
from depotflow.sources import schemas
from depotflow.sources.deliveries import MAX_FILES, Deliveries
from depotflow.sources.files import Journal
from depotflow.sources.folders import TableFolder

# Arrival dates that split the demand feed into batches.
BATCH_BOUNDARIES = (date(2025, 9, 1), date(2025, 9, 15), date(2025, 9, 29))

MERGE_LOG_SCHEMA = """batch_no int, rows_read bigint, rows_rejected bigint, keys_inserted bigint,
    keys_updated bigint, table_rows bigint, table_units bigint"""


def demand_incremental_merge(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    *,
    boundaries: Sequence[date] = BATCH_BOUNDARIES,
    max_files: int = MAX_FILES,
) -> DataFrame:
    """Merge the demand feed into ``live_demand`` in arrival-date batches and return the merge log.

    Each batch rewrites only the date partitions it has rows for and quarantines invalid rows in
    ``rejected_arrivals``. A rerun resumes after the last committed batch and adds batches for new
    files, regardless of their row timestamps. A replaced file is treated as new, and merging its
    old rows again is a no-op. A backlog is processed up to ``max_files`` files at a time, oldest
    first, until it is empty.
    """
    star = StarSchema(spark, data_dir)
    output = TableFolder.for_output(spark, output_dir)
    output.claim("demand_incremental_merge")
    source_folder = star.folder_of(schemas.DAILY_DEMAND)
    live_demand = LiveDemand(data_dir, output)
    tracker = Deliveries(
        source_folder, schemas.DAILY_DEMAND, output.location("_merge_plan"), max_files
    )
    merge_log = Journal(spark, output.location("_merge_log"))

    last_committed = merge_log.state["batch_no"] if merge_log.state else 0
    for batch_id, batch_df in _iter_pending_batches(
        tracker, boundaries, last_committed
    ):
        entry, daily_totals = _merge_batch(
            live_demand, batch_id, batch_df, merge_log.state.get("days", {})
        )
        merge_log.commit(entry | {"days": daily_totals})
    return merge_log.entries(MERGE_LOG_SCHEMA).orderBy("batch_no")


def po_updates_merge(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Merge new, delivered, amended and cancelled orders into the ``order_book`` table.

    The table is initialized from ``purchase_orders``. Returns the orders that are not cancelled.
    """
    star = StarSchema(spark, data_dir)
    output = TableFolder.for_output(spark, output_dir)
    output.claim("po_updates_merge")
    order_book = OrderBook(star, output)
    order_book.merge(order_book.table.last_batch + 1, star.read(schemas.PO_UPDATES))
    return order_book.live_orders()


def _iter_pending_batches(
    tracker: Deliveries, boundaries: Sequence[date], last_committed: int
) -> Iterator[tuple[int, DataFrame]]:
    """Yield the ID and rows of each batch after ``last_committed`` until no new files remain."""
    plan = tracker.latest or _plan_next_batches(tracker, boundaries)
    while plan:
        batches = enumerate(plan["spans"], start=plan["first_batch"])
        if pending := [
            (batch_id, span) for batch_id, span in batches if batch_id > last_committed
        ]:
            feed = tracker.latest_rows()
            yield from (
                (batch_id, feed.filter(_received_in(span)))
                for batch_id, span in pending
            )
        plan = _plan_next_batches(tracker, boundaries)


def _plan_next_batches(tracker: Deliveries, boundaries: Sequence[date]) -> dict | None:
    """Plan batches for the next files, if any, with one arrival-date range in ``spans`` per batch.

    The plan is persisted before any batch runs, so a retry reads the same rows. The first plan has
    a batch for every range defined by ``boundaries``; later plans skip empty ranges.
    """
    new_files = tracker.waiting()
    previous_plan = tracker.latest
    if previous_plan and not new_files:
        return None

    spans = list(
        pairwise([None, *(day.isoformat() for day in sorted(boundaries)), None])
    )
    first_batch = 1
    if previous_plan:
        feed = tracker.read(new_files)
        counts = feed.agg(*(F.count_if(_received_in(span)) for span in spans)).first()
        spans = [span for span, count in zip(spans, counts, strict=True) if count]
        first_batch = previous_plan["first_batch"] + len(previous_plan["spans"])
    tracker.take(new_files, {"first_batch": first_batch, "spans": spans})
    return tracker.latest


def _received_in(span: Sequence[str | None]) -> Column:
    """Return a predicate for ``received_at`` in ``[start, end)``. Nulls match the last range."""
    start, end = (day and F.lit(day).cast("timestamp_ntz") for day in span)
    received_at = F.col("received_at")
    at_or_after_start = F.lit(True) if start is None else received_at >= start
    return (
        at_or_after_start | received_at.isNull()
        if end is None
        else at_or_after_start & (received_at < end)
    )


def _merge_batch(
    live_demand: LiveDemand, number: int, batch_df: DataFrame, days: dict
) -> tuple[dict, dict]:
    """Merge one batch and return its log entry and the updated row and unit totals per day."""
    rejected = live_demand.merge(number, batch_df)
    affected_days = [
        day
        for day, batch_id in live_demand.table.versions.items()
        if batch_id == number
    ]
    per_day = live_demand.table.read(affected_days).groupBy("demand_date")
    counts = per_day.agg(
        F.count("*").alias("rows"),
        F.sum("demand_units").alias("units"),
        F.count_if(F.isnull("previous_id")).alias("inserted"),
        F.count_if(F.col("demand_id") > F.col("previous_id")).alias("updated"),
    )
    spark = batch_df.sparkSession
    rows_read, rows_rejected, daily_stats = run_concurrently(
        spark, batch_df.count, rejected.count, counts.collect
    )
    days = days | {
        str(stats.demand_date): [stats.rows, stats.units] for stats in daily_stats
    }
    entry = {
        "batch_no": number,
        "rows_read": rows_read,
        "rows_rejected": rows_rejected,
        "keys_inserted": sum(stats.inserted for stats in daily_stats),
        "keys_updated": sum(stats.updated for stats in daily_stats),
        "table_rows": sum(count for count, _ in days.values()),
        "table_units": sum(units for _, units in days.values()),
    }
    return entry, days
