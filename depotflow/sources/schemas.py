"""Explicit schemas and keys for the raw inputs and the star schema. No schema is inferred."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql.types import StructType

# A node is one SKU at one warehouse.
NODE_KEY = ["sku_id", "warehouse_id"]
DEMAND_KEY = ["demand_date", *NODE_KEY]


@dataclass(frozen=True)
class Table:
    """A table definition. ``key`` is empty for raw feeds, which may contain duplicate rows.

    ``free_text`` marks tables that may have multiline CSV values; such files are not splittable.
    """

    name: str
    ddl: str
    key: tuple[str, ...] = ()
    free_text: bool = True

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


RETAIL_CALENDAR = Table(
    "retail_calendar",
    """date_id date, d string, wm_yr_wk bigint, wday int, cal_month int, cal_year int,
    event_name_1 string""",
    ("date_id",),
)
PRODUCT_MASTER = Table(
    "product_master",
    """sku_id string, item_id string, sku_name string, category string, department string,
    base_sell_price decimal(18,2), unit_cost decimal(18,2), preferred_supplier_id string,
    moq bigint, batch_order_multiple bigint, fixed_ordering_cost decimal(18,2)""",
    ("sku_id",),
)
WAREHOUSE_MASTER = Table(
    "warehouse_master",
    """warehouse_id string, store_id string, warehouse_name string, city string,
    state_code string, sales_region string, storage_capacity_units bigint,
    annual_holding_cost_rate decimal(18,4), fixed_order_cost decimal(18,2),
    handling_cost_per_unit decimal(18,2)""",
    ("warehouse_id",),
)
SUPPLIER_MASTER = Table(
    "supplier_master",
    """supplier_id string, supplier_name string, country string, category_specialty string,
    contracted_lead_time_days int, lead_time_std_days decimal(18,2),
    target_on_time_rate decimal(18,4), payment_terms string""",
    ("supplier_id",),
)
DAILY_DEMAND = Table(
    "daily_demand",
    """demand_id bigint, demand_date date, sku_id string, warehouse_id string,
    demand_units bigint, sell_price decimal(18,2), received_at timestamp_ntz""",
    free_text=False,
)
WEEKLY_PRICES = Table(
    "weekly_prices",
    "store_id string, item_id string, wm_yr_wk bigint, sell_price decimal(18,2)",
    free_text=False,
)
DEMAND_FILE_LINES = Table(
    "demand_file_lines",
    "line_id bigint, file_name string, line_no int, line_text string",
    ("line_id",),
)
PURCHASE_ORDERS = Table(
    "purchase_orders",
    """po_id string, sku_id string, warehouse_id string, supplier_id string, order_date date,
    actual_delivery_date date, order_quantity bigint""",
    ("po_id",),
    free_text=False,
)
PO_UPDATES = Table(
    "po_updates",
    """update_id bigint, po_id string, change_type string, changed_at timestamp_ntz,
    sku_id string, warehouse_id string, supplier_id string, order_date date,
    actual_delivery_date date, order_quantity bigint, remarks string""",
)
STOCK_COUNTS = Table(
    "stock_counts",
    """count_date date, sku_id string, warehouse_id string, on_hand_inventory bigint,
    on_order_inventory bigint, backorders bigint""",
    free_text=False,
)
DASHBOARD_VIEWS = Table(
    "dashboard_views",
    """view_id bigint, warehouse_id string, category string, supplier_id string, date_from date,
    date_to date, demand_pct int, lead_time_pct int, service_pct int, holding_pct int""",
    ("view_id",),
)
MEASURE_REQUESTS = Table(
    "measure_requests",
    """request_id bigint, measures array<string>, group_by array<string>, warehouse_id string,
    category string, supplier_id string, date_from date, date_to date, model_name string,
    horizon_days int, scenario string""",
    ("request_id",),
)


def get_day_column_names(days: Iterable[int]) -> list[str]:
    """Return the store export's column names for the given day numbers."""
    return [f"d_{day}" for day in days]


def store_sales_wide(days: Iterable[int]) -> Table:
    """Return the table definition of the wide store export, limited to the given days."""
    id_columns = ("id", "item_id", "dept_id", "cat_id", "store_id", "state_id")
    columns = [f"{name} string" for name in id_columns] + [
        f"{day} bigint" for day in get_day_column_names(days)
    ]
    return Table("store_sales_wide", ", ".join(columns), free_text=False)


DIM_DATE = Table("dim_date", RETAIL_CALENDAR.ddl, RETAIL_CALENDAR.key)
DIM_PRODUCTS = Table("dim_products", PRODUCT_MASTER.ddl, PRODUCT_MASTER.key)
DIM_WAREHOUSES = Table("dim_warehouses", WAREHOUSE_MASTER.ddl, WAREHOUSE_MASTER.key)
DIM_SUPPLIERS = Table("dim_suppliers", SUPPLIER_MASTER.ddl, SUPPLIER_MASTER.key)

FACT_DAILY_DEMAND = Table(
    "fact_daily_demand",
    """demand_date date, sku_id string, warehouse_id string, demand_units bigint,
    sell_price decimal(18,2), unit_cost decimal(18,2), revenue decimal(18,2), cogs decimal(18,2),
    gross_profit decimal(18,2), event_name string, is_event int, is_weekend int""",
    tuple(DEMAND_KEY),
)
FACT_PURCHASE_ORDERS = Table(
    "fact_purchase_orders",
    """po_id string, sku_id string, warehouse_id string, supplier_id string, order_date date,
    expected_delivery_date date, actual_delivery_date date, order_quantity bigint,
    received_quantity bigint, contracted_lead_time_days int, actual_lead_time_days int,
    lead_time_variance_days int, is_on_time int, unit_cost decimal(18,2),
    total_po_cost decimal(18,2), status string""",
    ("po_id",),
)
FACT_INVENTORY_SNAPSHOT = Table(
    "fact_inventory_snapshot",
    """snapshot_date date, sku_id string, warehouse_id string, on_hand_inventory bigint,
    on_order_inventory bigint, backorders bigint, inventory_position bigint,
    mean_daily_demand decimal(18,3), std_daily_demand decimal(18,3), cv_demand decimal(18,4),
    lead_time_days int, lead_time_std_days decimal(18,2), service_level_target double,
    z_score double, safety_stock_fixed_lt bigint, safety_stock_variable_lt bigint,
    reorder_point bigint, eoq bigint, baseline_rop bigint, baseline_order_qty bigint,
    days_of_coverage decimal(18,1), inventory_capital_tied decimal(18,2), is_below_rop int,
    is_stockout_risk int, abc_class string, xyz_class string, abc_xyz_segment string""",
    ("snapshot_date", *NODE_KEY),
)
FACT_DEMAND_FORECASTS = Table(
    "fact_demand_forecasts",
    """forecast_date date, sku_id string, warehouse_id string, model_name string,
    horizon_days int, forecast_units decimal(18,3), actual_units bigint, error decimal(18,3),
    absolute_error decimal(18,3), squared_error decimal(28,3)""",
    ("forecast_date", *NODE_KEY, "model_name"),
)
FACT_INVENTORY_SIMULATION = Table(
    "fact_inventory_simulation",
    """demand_date date, sku_id string, warehouse_id string, policy_name string,
    po_received_units bigint, beginning_inventory bigint, demand_units bigint,
    fulfilled_units bigint, lost_sales_units bigint, ending_inventory bigint,
    po_placed_units bigint, ending_on_order bigint, is_stockout int, unit_cost decimal(18,2),
    holding_cost decimal(18,3), ordering_cost decimal(18,2), stockout_cost decimal(18,2),
    total_cost decimal(18,2)""",
    (*DEMAND_KEY, "policy_name"),
)
SCENARIO_RESULTS = Table(
    "scenario_results",
    """scenario string, demand_multiplier double, lead_time_multiplier double,
    holding_multiplier double, service_level_pct double, z_score double, avg_safety_stock double,
    avg_reorder_point double, working_capital double, annual_holding_cost double,
    annual_ordering_cost double, annual_policy_cost double, at_risk_nodes bigint,
    at_risk_pct double, cost_gap double, cost_gap_pct double, capital_gap double, cost_rank int""",
    ("scenario",),
)
# Storage schema: one set of results per snapshot date.
DATED_SCENARIO_RESULTS = Table(
    SCENARIO_RESULTS.name,
    f"snapshot_date date, {SCENARIO_RESULTS.ddl}",
    ("snapshot_date", *SCENARIO_RESULTS.key),
)

# The tables below are updated incrementally and stored as versioned tables.
LIVE_DEMAND = Table(
    "live_demand",
    """demand_date date, sku_id string, warehouse_id string, demand_id bigint, demand_units bigint,
    sell_price decimal(18,2), unit_cost decimal(18,2), revenue decimal(18,2),
    gross_profit decimal(18,2), previous_id bigint""",
    tuple(DEMAND_KEY),
)
FEED_ARRIVALS = Table(
    "feed_arrivals",
    """received_date date, demand_id bigint, copies bigint, incomplete boolean,
    unknown_key boolean, negative boolean, late boolean""",
    ("demand_id",),
)
# Cancelled orders are kept as tombstones, so an older, late-arriving update cannot restore them.
ORDER_BOOK = Table(
    "order_book",
    f"""{PURCHASE_ORDERS.ddl}, last_update_id bigint, remarks string, changed_at timestamp_ntz,
    is_cancelled boolean, is_original boolean""",
    ("po_id",),
)
PROCESSED_STOCK_COUNTS = Table(
    "counts_seen", STOCK_COUNTS.ddl, ("count_date", *NODE_KEY)
)
REORDER_POINTS = Table(
    "reorder_points",
    "sku_id string, warehouse_id string, reorder_point bigint",
    tuple(NODE_KEY),
)
REORDER_ALERTS = Table(
    "reorder_alerts",
    """sku_id string, warehouse_id string, opened_date date, closed_date date, low_counts bigint,
    lowest_position bigint, reorder_point bigint, last_low_date date""",
    (*NODE_KEY, "opened_date"),
)
SNAPSHOT_HISTORY = Table(
    "snapshot_history",
    """snapshot_date date, sku_id string, warehouse_id string, history_days bigint,
    mean_daily_demand double, safety_stock bigint, reorder_point bigint, on_hand_inventory bigint,
    inventory_position bigint, is_below_rop int, is_stockout_risk int""",
    ("snapshot_date", *NODE_KEY),
)
