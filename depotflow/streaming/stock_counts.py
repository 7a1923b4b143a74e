"""Streaming job that maintains reorder alerts from incoming stock counts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.operators.lookups import broadcast_if_small
from depotflow.operators.snapshot import deduplicate_counts, build_reorder_alerts
from depotflow.plans.star import Folders, StarSchema
from depotflow.sources import schemas
from depotflow.sources.folders import TableFolder
from depotflow.sources.schemas import NODE_KEY
from depotflow.sources.scratch import checkpoint
from depotflow.streaming.runner import AVAILABLE_NOW, Pace, run_file_stream


def stream_reorder_alerts(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``reorder_alerts``: one alert per continuous period at or below the reorder point.

    All counts are stored in ``counts_seen``, so a late count can extend, split or close an alert.
    Each run registers the nodes that have started selling. A node's reorder point is fixed at
    registration, so its old and new alerts stay comparable.
    """
    star = StarSchema(spark, data_dir)
    output = TableFolder.for_output(spark, output_dir)
    output.claim("stream_reorder_alerts")
    tables = _AlertTables(output)
    tables.admit(star.plan)
    run_file_stream(star, schemas.STOCK_COUNTS, output, tables.merge, pace)
    return tables.alerts.read().drop("last_low_date")


class _AlertTables:
    """State tables for the reorder alert stream.

    Counts are partitioned by count date and alerts by closed date, so a batch reads only recent
    partitions. Recomputing alerts is idempotent, so the job can safely stop at any point.
    """

    def __init__(self, output: TableFolder):
        self.points = output.versioned(schemas.REORDER_POINTS)
        self.counts = output.versioned(
            schemas.PROCESSED_STOCK_COUNTS, F.col("count_date")
        )
        self.alerts = output.versioned(schemas.REORDER_ALERTS, F.col("closed_date"))

    def admit(self, plan: DataFrame) -> None:
        """Register reorder points for new nodes in ``plan`` and backfill their alerts."""
        existing_df = self.points.read()
        new_df = checkpoint(
            plan.select(existing_df.columns).join(existing_df, NODE_KEY, "left_anti")
        )
        if not new_df.isEmpty():
            self._revise(self.counts.read().join(new_df, NODE_KEY, "left_semi"), new_df)
            self.points.replace(
                self.points.last_batch + 1, existing_df.unionByName(new_df)
            )

    def merge(self, batch: int, batch_df: DataFrame) -> None:
        """Merge a batch of stock counts and recompute the affected alerts."""
        self.counts.merge(
            batch,
            batch_df,
            lambda old_df, new_df: deduplicate_counts(old_df.unionByName(new_df)),
        )
        self._revise(batch_df, self.points.read())

    def _revise(self, changes_df: DataFrame, points: DataFrame) -> None:
        """Recompute each node's alerts, starting from its earliest count in ``changes_df``."""
        nodes_df = checkpoint(
            changes_df.groupBy(NODE_KEY).agg(F.min("count_date").alias("since"))
        )
        if (min_changed_date := _get_min_date(nodes_df, "since")) is None:
            return
        nodes_df = broadcast_if_small(nodes_df)
        recent_partitions = self.alerts.partitions_from(min_changed_date)
        existing_df = self.alerts.read(recent_partitions).join(
            nodes_df, NODE_KEY, "left"
        )
        is_stale = F.expr(
            "since IS NOT NULL AND (closed_date IS NULL OR closed_date >= since)"
        )

        # An ongoing alert resumes from its stored state, unless a late count falls within its period.
        ongoing_df = existing_df.filter(is_stale).filter("opened_date < since")
        to_rebuild_df = ongoing_df.filter("last_low_date >= since").select(
            *NODE_KEY, "opened_date"
        )
        start_date = min(
            _get_min_date(to_rebuild_df, "opened_date") or min_changed_date,
            min_changed_date,
        )
        counts_df = (
            self.counts.read(self.counts.partitions_from(start_date))
            .join(nodes_df, NODE_KEY)
            .join(to_rebuild_df, NODE_KEY, "left")
            .filter("count_date >= coalesce(opened_date, since)")
        )
        recomputed_df = checkpoint(
            build_reorder_alerts(
                counts_df, points, ongoing_df.filter("last_low_date < since")
            )
        )
        merged_df = (
            existing_df.filter(~is_stale).drop("since").unionByName(recomputed_df)
        )
        affected_partitions = {
            *recent_partitions,
            *self.alerts.partitions_of(recomputed_df),
        }
        self.alerts.replace(self.alerts.last_batch + 1, merged_df, affected_partitions)


def _get_min_date(df: DataFrame, column: str) -> date | None:
    return df.agg(F.min(column)).first()[0]
