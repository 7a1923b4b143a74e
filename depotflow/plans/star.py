"""Star schema backed by one or more data directories."""

from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import cached_property, partial
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.defaults import BUSINESS_DATE, HOLDOUT_DAYS, SERVICE_LEVEL
from depotflow.operators import (
    backtest,
    boards,
    demand,
    orders,
    scenarios,
    segmentation,
    snapshot,
)
from depotflow.operators.forecasting import accuracy, baselines, features
from depotflow.operators.replenishment import build_replenishment_plan
from depotflow.operators.slicing import Dimensions
from depotflow.operators.suppliers import compute_lead_time_stats
from depotflow.session import limit_task_input, run_concurrently
from depotflow.sources import schemas, scratch
from depotflow.sources.folders import MissingTable, TableFolder
from depotflow.sources.schemas import Table

# A single data directory, or several that are searched in order.
Folders = str | PathLike | Sequence[str | PathLike]

# Fact tables persisted by jobs, keyed by ``StarSchema`` attribute name.
FACTS = {
    "demand": schemas.FACT_DAILY_DEMAND,
    "orders": schemas.FACT_PURCHASE_ORDERS,
    "snapshot": schemas.FACT_INVENTORY_SNAPSHOT,
    "forecasts": schemas.FACT_DEMAND_FORECASTS,
    "ledger": schemas.FACT_INVENTORY_SIMULATION,
    "scenarios": schemas.SCENARIO_RESULTS,
}


def folder_paths(data_dir: Folders) -> list[str]:
    """Normalize one or more directories to a list of path strings."""
    return (
        [str(data_dir)]
        if isinstance(data_dir, str | PathLike)
        else list(map(str, data_dir))
    )


class StarSchema:
    """Lazily built dimension and fact tables, exposed as attributes.

    Facts persisted in one of the data directories are read from there. The rest are derived from
    the raw tables, so reports run on either raw data or job output. The ``derive_`` methods always
    recompute their fact; jobs use them for the tables they own.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: Folders,
        as_of: date = BUSINESS_DATE,
        service_level: float = SERVICE_LEVEL,
    ):
        limit_task_input(spark)
        self.spark = spark
        self.folders = [TableFolder(spark, path) for path in folder_paths(data_dir)]
        self.as_of = as_of
        self.service_level = service_level
        self._shared: set[str] = set()

    def folder_of(self, table: Table) -> TableFolder:
        """Return the first directory that contains ``table``."""
        for folder in self.folders:
            if folder.format_of(table.name):
                return folder
        raise MissingTable(
            f"no table {table.name} in {[folder.path for folder in self.folders]}"
        )

    def has(self, table: Table) -> bool:
        """Return whether ``table`` exists in any data directory."""
        return any(folder.format_of(table.name) for folder in self.folders)

    def read(self, table: Table) -> DataFrame:
        """Read a persisted table."""
        return self.folder_of(table).read(table)

    def read_checked(self, table: Table) -> DataFrame:
        """Read an external input table after validating that its declared columns exist."""
        self.folder_of(table).check_columns(table)
        return self.read(table)

    def is_stored(self, name: str) -> bool:
        """Return whether the table attribute ``name`` is read from files rather than derived."""
        if name in self._shared or (name in FACTS and self.has(FACTS[name])):
            return True
        return name == "demand" and self._live_demand is not None

    def share(self, *names: str) -> None:
        """Materialize derived tables concurrently, so repeated reads do not recompute them."""
        derived = [name for name in names if not self.is_stored(name)]
        run_concurrently(self.spark, *(partial(self._share, name) for name in derived))

    def share_inputs_of(self, facts: Iterable[str]) -> None:
        """Materialize the upstream tables that more than one of ``facts`` would have to derive."""
        derived = {name for name in facts if not self.is_stored(name)}
        if len(derived - {"orders"}) > 1:
            self.share("demand")
        if len(derived & {"snapshot", "ledger", "scenarios"}) > 1:
            self.share("node_totals")

    @cached_property
    def calendar(self) -> DataFrame:
        return self._dimension(schemas.DIM_DATE, schemas.RETAIL_CALENDAR)

    @cached_property
    def products(self) -> DataFrame:
        return self._dimension(schemas.DIM_PRODUCTS, schemas.PRODUCT_MASTER)

    @cached_property
    def warehouses(self) -> DataFrame:
        return self._dimension(schemas.DIM_WAREHOUSES, schemas.WAREHOUSE_MASTER)

    @cached_property
    def suppliers(self) -> DataFrame:
        return self._dimension(schemas.DIM_SUPPLIERS, schemas.SUPPLIER_MASTER)

    @property
    def dimensions(self) -> Dimensions:
        return Dimensions(self.products, self.warehouses, self.suppliers, self.calendar)

    @property
    def masters(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """The product, warehouse and supplier dimensions referenced by orders and stock."""
        return self.products, self.warehouses, self.suppliers

    @property
    def demand_masters(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """The product, warehouse and calendar dimensions referenced by demand rows."""
        return self.products, self.warehouses, self.calendar

    @cached_property
    def feed(self) -> DataFrame:
        """The raw daily demand feed."""
        return self.read(schemas.DAILY_DEMAND)

    @cached_property
    def demand(self) -> DataFrame:
        """The daily demand fact. If it is not persisted, ``live_demand`` is used when available."""
        if self.has(schemas.FACT_DAILY_DEMAND) or self._live_demand is None:
            return self._fact(schemas.FACT_DAILY_DEMAND, self.derive_demand)
        return demand.with_calendar_attributes(self._live_demand, self.calendar)

    def derive_demand(self) -> DataFrame:
        return demand.build_demand_fact(self.feed, *self.demand_masters)

    def demand_dates(self, count: int, *, latest: bool = True) -> list[date]:
        """Return up to ``count`` demand dates, newest first if ``latest``, else oldest first."""
        candidate_dates = self._reported_dates[::-1] if latest else self._reported_dates
        if self.is_stored("demand"):
            return candidate_dates[:count]
        valid_df = self._candidate_rows.join(self.products, "sku_id", "left_semi")
        return demand.find_dates_with_rows(valid_df, candidate_dates, count)

    @cached_property
    def first_day(self) -> date:
        """The earliest demand date, or ``as_of`` if there is no demand."""
        return min(self.demand_dates(1, latest=False), default=self.as_of)

    @cached_property
    def last_day(self) -> date:
        """The latest demand date, or ``as_of`` if there is no demand."""
        return max(self.demand_dates(1), default=self.as_of)

    @cached_property
    def cutoff(self) -> date:
        """The forecast holdout and policy backtest start date; ``as_of`` if there is no demand."""
        return min(self.demand_dates(HOLDOUT_DAYS), default=self.as_of)

    @cached_property
    def node_totals(self) -> DataFrame:
        """Demand per node, aggregated over its full history."""
        return demand.node_totals(self.demand)

    @property
    def series(self) -> DataFrame:
        """Demand time series per node, as arrays."""
        return demand.node_series(self.demand)

    @cached_property
    def sku_classes(self) -> DataFrame:
        """ABC and XYZ classes for each SKU with sales."""
        return segmentation.sku_classes(self.node_totals)

    @cached_property
    def orders(self) -> DataFrame:
        """The purchase order fact."""
        return self._fact(schemas.FACT_PURCHASE_ORDERS, self.derive_orders)

    def derive_orders(self) -> DataFrame:
        return orders.build_order_fact(
            self.read(schemas.PURCHASE_ORDERS), *self.masters, self.as_of
        )

    @property
    def supplier_stats(self) -> DataFrame:
        """Observed lead time statistics per supplier."""
        return compute_lead_time_stats(self.orders, self.suppliers)

    @property
    def plan(self) -> DataFrame:
        """Replenishment parameters per node."""
        return build_replenishment_plan(
            self.node_totals, *self.masters, self.service_level
        )

    @cached_property
    def stock(self) -> DataFrame:
        """The snapshot for reports that need no ABC or XYZ class; avoids ranking all SKUs."""
        stored_df = self._stored_for_date(schemas.FACT_INVENTORY_SNAPSHOT)
        return self._derive_stock() if stored_df is None else stored_df

    @cached_property
    def snapshot(self) -> DataFrame:
        """The inventory snapshot on ``as_of``."""
        stored_df = self._stored_for_date(schemas.FACT_INVENTORY_SNAPSHOT)
        return self.derive_snapshot() if stored_df is None else stored_df

    def derive_snapshot(self) -> DataFrame:
        self.share("node_totals")
        return snapshot.build_inventory_snapshot(self._derive_stock(), self.sku_classes)

    def described(self, stock: DataFrame) -> DataFrame:
        """Enrich snapshot rows with product, warehouse and supplier names and terms."""
        return boards.enrich_snapshot(stock, *self.masters)

    def selected(
        self, df: DataFrame, warehouse: str | None, category: str | None
    ) -> DataFrame:
        """Filter a fact by warehouse and product category; None disables that filter."""
        criteria = {"warehouse_id": warehouse, "category": category}
        filters = {name: value for name, value in criteria.items() if value is not None}
        return self.dimensions.slice(df, filters)

    @cached_property
    def forecasts(self) -> DataFrame:
        """The forecast fact, derived from the baseline models if it is not persisted."""
        return self._fact(schemas.FACT_DEMAND_FORECASTS, self.derive_forecasts)

    def derive_forecasts(self) -> DataFrame:
        forecasts = baselines.forecast_holdout(self.demand, self.cutoff)
        return accuracy.build_forecast_fact(forecasts, self.cutoff)

    @property
    def forecast_models(self) -> list[str]:
        """The names of the models in the forecast fact."""
        stored_models = []
        if self.is_stored("forecasts"):
            stored_models = [
                row[0]
                for row in self.forecasts.select("model_name").distinct().collect()
            ]
        return sorted(stored_models or baselines.BASELINE_MODELS)

    def derive_features(self) -> DataFrame:
        nodes = self.demand if self.is_stored("demand") else self._candidate_rows
        return features.build_feature_table(self.demand, self.products, nodes)

    @property
    def policies(self) -> DataFrame:
        """Baseline and optimized ordering policies per node."""
        return backtest.build_policy_table(self.plan)

    @cached_property
    def ledger(self) -> DataFrame:
        """The daily ledger of the policy backtest."""
        return self._fact(schemas.FACT_INVENTORY_SIMULATION, self.derive_ledger)

    def derive_ledger(self) -> DataFrame:
        return backtest.simulate_policy_ledger(self.demand, self.policies, self.cutoff)

    @cached_property
    def scenarios(self) -> DataFrame:
        """Network-level results per stress scenario, for the stock on ``as_of``."""
        stored_df = self._stored_for_date(schemas.DATED_SCENARIO_RESULTS)
        return (
            self.derive_scenarios()
            if stored_df is None
            else stored_df.drop("snapshot_date")
        )

    def derive_scenarios(self) -> DataFrame:
        return scenarios.build_scenario_matrix(self.scenario_nodes)

    @property
    def scenario_nodes(self) -> DataFrame:
        """The replenishment plan per node and stress scenario."""
        return scenarios.scenario_nodes(self.stock, self.products, self.warehouses)

    @cached_property
    def _live_demand(self) -> DataFrame | None:
        tables = (folder.versioned(schemas.LIVE_DEMAND) for folder in self.folders)
        return next((table.read() for table in tables if table.versions), None)

    @cached_property
    def _reported_dates(self) -> list[date]:
        """Candidate demand dates, found by scanning only the date column."""
        if self.is_stored("demand"):
            return demand.demand_dates(self.demand)
        calendar_dates = self.calendar.selectExpr("date_id AS demand_date")
        return demand.demand_dates(
            self.feed.join(calendar_dates, "demand_date", "left_semi")
        )

    @property
    def _candidate_rows(self) -> DataFrame:
        return demand.filter_candidate_rows(self.feed, self.warehouses, self.calendar)

    def _share(self, name: str) -> None:
        materialize = (
            demand.staged_fact
            if name == "demand"
            else partial(scratch.stage, label=name)
        )
        setattr(self, name, materialize(getattr(self, name)))
        self._shared.add(name)

    def _dimension(self, dim_table: Table, master_table: Table) -> DataFrame:
        return self.read(dim_table if self.has(dim_table) else master_table)

    def _fact(self, table: Table, derive: Callable[[], DataFrame]) -> DataFrame:
        return self.read(table) if self.has(table) else derive()

    def _derive_stock(self) -> DataFrame:
        return snapshot.compute_stock_health(
            self.plan, self.read(schemas.STOCK_COUNTS), self.as_of
        )

    def _stored_for_date(self, table: Table) -> DataFrame | None:
        if not self.has(table):
            return None
        df = self.read(table).filter(F.col("snapshot_date") == F.lit(self.as_of))
        return None if df.isEmpty() else df
