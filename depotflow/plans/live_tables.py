"""Persisted tables updated incrementally by both batch and streaming jobs."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.operators import demand, orders
from depotflow.operators.lookups import broadcast_if_small
from depotflow.plans.star import Folders, StarSchema
from depotflow.session import run_concurrently
from depotflow.sources import schemas
from depotflow.sources.folders import TableFolder, month_of
from depotflow.sources.scratch import checkpoint


class LiveDemand:
    """``live_demand``: the latest valid feed row per date and node, priced, partitioned by day."""

    def __init__(self, data_dir: Folders, output: TableFolder):
        self._data_dir = data_dir
        self._output = output
        self.table = output.versioned(
            schemas.LIVE_DEMAND, F.col("demand_date"), ["demand_id"]
        )

    def merge(self, batch_id: int, feed: DataFrame) -> DataFrame:
        """Upsert a batch of feed rows and return those quarantined in ``rejected_arrivals``.

        Each batch is validated and priced against the master data current when it arrives.
        Replaying a batch is idempotent for both tables.
        """
        spark = self._output.spark
        products, warehouses, calendar = StarSchema(
            spark, self._data_dir
        ).demand_masters
        candidates = demand.filter_candidate_rows(feed, warehouses, calendar)
        upsert = partial(demand.merge_demand, products=products)

        def quarantine() -> DataFrame:
            invalid_rows = demand.get_rejected_rows(
                feed, products, warehouses, calendar
            )
            return self._output.write_partition(
                "rejected_arrivals", invalid_rows, "batch", batch_id
            )

        merge = partial(self.table.merge, batch_id, candidates, upsert, laid_out=True)
        _, rejected = run_concurrently(feed.sparkSession, merge, quarantine)
        return rejected


class OrderBook:
    """``order_book``: every order with its latest update, partitioned by order month.

    Updates mostly affect recent orders, so old partitions are rarely rewritten. Batch 0 is the
    initial load from ``purchase_orders``.
    """

    def __init__(self, star: StarSchema, output: TableFolder):
        self.table = output.versioned(schemas.ORDER_BOOK, month_of("order_date"))
        if not self.table.has_applied(0):
            self.table.replace(
                0, orders.init_order_book(star.read(schemas.PURCHASE_ORDERS))
            )

    def merge(self, batch_id: int, updates: DataFrame) -> None:
        """Apply a batch of order updates, unless it has already been applied."""
        if self.table.has_applied(batch_id):
            return
        affected_months = self._months_of(updates)
        merged = orders.apply_order_updates(self.table.read(affected_months), updates)
        self.table.replace(batch_id, merged, affected_months)

    def live_orders(self) -> DataFrame:
        """Return the orders that are not cancelled."""
        return orders.live_orders(self.table.read())

    def _months_of(self, updates: DataFrame) -> list[str]:
        """Return the month partitions that the updates target or move an order out of.

        Other partitions are searched only for orders missing from the target partitions. These are
        mostly new, so when IDs increase over time, file statistics rule them out without a scan.
        """
        target_months = self.table.partitions_of(updates)
        po_ids = updates.select("po_id").distinct()
        unmatched_ids = checkpoint(
            po_ids.join(self.table.read(target_months), "po_id", "left_anti")
        )
        min_id, max_id = unmatched_ids.agg(F.min("po_id"), F.max("po_id")).first()
        if min_id is None:
            return target_months
        other_orders = self.table.read(self.table.versions.keys() - target_months)
        candidates = other_orders.filter(F.col("po_id").between(min_id, max_id))
        moved_orders = candidates.join(
            broadcast_if_small(unmatched_ids), "po_id", "left_semi"
        )
        return target_months + self.table.partitions_of(moved_orders)
