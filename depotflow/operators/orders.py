"""Build the validated purchase order fact table and maintain the order book from a change feed."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.functions.inventory import value_at_cost
from depotflow.operators.lookups import broadcast_if_small, join_lookup
from depotflow.sources.schemas import FACT_PURCHASE_ORDERS, PURCHASE_ORDERS


def with_punctuality(orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Add on-time delivery metrics based on each supplier's contracted lead time.

    An order is dropped if its supplier is unknown or it was delivered before it was placed.
    """
    contracts = suppliers.select("supplier_id", "contracted_lead_time_days")
    actual = _lead_time_days()
    contracted = F.col("contracted_lead_time_days")
    valid_orders = orders.filter(actual.isNull() | (actual >= 0))
    return valid_orders.join(contracts, "supplier_id").withColumns(
        {
            "expected_delivery_date": F.date_add("order_date", contracted),
            "actual_lead_time_days": actual,
            "lead_time_variance_days": actual - contracted,
            "is_on_time": (actual <= contracted).cast("int"),
        }
    )


def build_order_fact(
    orders: DataFrame,
    products: DataFrame,
    warehouses: DataFrame,
    suppliers: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return valid orders with on-time delivery metrics, cost and delivery status on ``as_of``."""
    warehouse_orders = orders.join(warehouses, "warehouse_id", "left_semi")
    orders_with_cost = join_lookup(
        warehouse_orders, products.select("sku_id", "unit_cost"), "sku_id"
    )
    is_delivered = F.col("actual_delivery_date") <= F.lit(as_of)
    enriched = with_punctuality(orders_with_cost, suppliers).withColumns(
        {
            "received_quantity": F.when(
                is_delivered, F.col("order_quantity")
            ).otherwise(0),
            "total_po_cost": value_at_cost("order_quantity"),
            "status": F.when(is_delivered, "Delivered").otherwise("In-Transit"),
        }
    )
    return enriched.select(FACT_PURCHASE_ORDERS.columns)


def get_rejected_orders(
    orders: DataFrame, products: DataFrame, warehouses: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Return the orders that ``build_order_fact`` drops, with the first applicable ``reason``."""
    checked, reasons = orders, []
    for entity, dimension in {
        "sku": products,
        "warehouse": warehouses,
        "supplier": suppliers,
    }.items():
        known_keys = dimension.select(
            f"{entity}_id", F.lit(True).alias(f"known_{entity}")
        )
        checked = join_lookup(checked, known_keys, f"{entity}_id", "left")
        reasons.append(F.when(F.isnull(f"known_{entity}"), f"unknown_{entity}"))
    reason = F.coalesce(
        *reasons, F.when(_lead_time_days() < 0, "delivered_before_order")
    )
    return checked.select(*orders.columns, reason.alias("reason")).filter(
        F.isnotnull("reason")
    )


def init_order_book(orders: DataFrame) -> DataFrame:
    """Create the initial ``ORDER_BOOK``, with no updates applied."""
    return orders.select(PURCHASE_ORDERS.columns).withColumns(
        {
            "last_update_id": F.lit(None).cast("bigint"),
            "remarks": F.lit(None).cast("string"),
            "changed_at": F.lit(None).cast("timestamp_ntz"),
            "is_cancelled": F.lit(False),
            "is_original": F.lit(True),
        }
    )


def apply_order_updates(order_book: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert changes into the order book, keeping the latest by ``changed_at``, then ``update_id``.

    The merge takes a maximum, so it is idempotent and independent of update order and batching.
    """
    changes = updates.withColumns(
        {
            "last_update_id": F.col("update_id"),
            "is_cancelled": F.col("change_type") == "cancel",
            "is_original": F.lit(False),
        }
    ).select(order_book.columns)
    payload = F.struct(*order_book.drop("po_id", "is_original").columns)
    changed_ids = broadcast_if_small(updates.select("po_id").distinct())
    # Null fields sort first, so any update supersedes an order that has never been updated.
    merged = (
        order_book.join(changed_ids, "po_id", "left_semi")
        .unionByName(changes)
        .groupBy("po_id")
        .agg(
            F.max_by(payload, F.struct("changed_at", "last_update_id")).alias("winner"),
            F.max("is_original").alias("is_original"),
        )
    )
    unchanged = order_book.join(changed_ids, "po_id", "left_anti")
    return unchanged.unionByName(merged.select("po_id", "winner.*", "is_original"))


def live_orders(order_book: DataFrame) -> DataFrame:
    """Return non-cancelled orders with their ``origin``: kept, updated or inserted."""
    origin = (
        F.when(F.isnull("last_update_id"), "kept")
        .when(F.col("is_original"), "updated")
        .otherwise("inserted")
    )
    return order_book.filter(~F.col("is_cancelled")).select(
        *PURCHASE_ORDERS.columns, "last_update_id", "remarks", origin.alias("origin")
    )


def _lead_time_days() -> Column:
    return F.datediff("actual_delivery_date", "order_date")
