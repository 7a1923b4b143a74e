"""Reconcile each stock count against the previous count and the receipts and sales in between."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotflow.operators.combine import union_by_name
from depotflow.operators.lookups import join_lookup
from depotflow.sources.schemas import NODE_KEY


def reconcile_stock_counts(
    counts: DataFrame,
    orders: DataFrame,
    feed_sales: DataFrame,
    export_sales: DataFrame,
    products: DataFrame,
    warehouses: DataFrame,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return one row per pair of consecutive stock counts at a known node, with its variance.

    A period begins the day after its opening count. The feed takes precedence over the store export
    when both report a day. A period with days missing from both is ``incomplete``, since its
    variance may be unreported sales; any other is a ``loss``, ``balanced`` or a ``gain``.

    Counts and movements are merged into one row per node and day to avoid a range join: a period's
    movements are the difference between the running totals at its two counts. The data is
    repartitioned by node, into ``num_partitions`` partitions if given.
    """
    counts_by_day = counts.groupBy(*NODE_KEY, F.col("count_date").alias("day"))
    receipts_by_day = orders.groupBy(
        *NODE_KEY, F.col("actual_delivery_date").alias("day")
    )
    sources = [
        counts_by_day.agg(F.max("on_hand_inventory").alias("stock")),
        receipts_by_day.agg(F.sum("received_quantity").alias("received")),
        feed_sales.selectExpr(
            *NODE_KEY, "demand_date AS day", "demand_units AS in_feed"
        ),
        export_sales.selectExpr(
            *NODE_KEY, "demand_date AS day", "demand_units AS in_export"
        ),
    ]
    events = union_by_name(sources).filter("day IS NOT NULL")
    daily = (
        (
            events.repartition(num_partitions, *NODE_KEY)
            if num_partitions
            else events.repartition(*NODE_KEY)
        )
        .groupBy(*NODE_KEY, "day")
        .agg(
            F.max("stock").alias("stock"),
            F.max("received").alias("received"),
            F.coalesce(F.max("in_feed"), F.max("in_export")).alias("sold"),
        )
    )
    node_window = Window.partitionBy(NODE_KEY).orderBy("day")
    totals = {
        "received": F.sum("received"),
        "sold": F.sum("sold"),
        "reported": F.count("sold"),
    }
    running_totals = {
        name: F.coalesce(total.over(node_window), F.lit(0))
        for name, total in totals.items()
    }
    totals_at_counts = daily.withColumns(running_totals).filter("stock IS NOT NULL")
    periods = totals_at_counts.select(
        *NODE_KEY,
        F.lag("day").over(node_window).alias("opening_date"),
        F.col("day").alias("closing_date"),
        F.lag("stock").over(node_window).alias("opening_stock"),
        F.col("stock").alias("closing_stock"),
        *((F.col(name) - F.lag(name).over(node_window)).alias(name) for name in totals),
    ).filter("opening_date IS NOT NULL")
    matched_periods = join_lookup(
        periods, warehouses.select("warehouse_id"), "warehouse_id", "semi"
    )

    missing_days = F.datediff("closing_date", "opening_date") - F.col("reported")
    variance = F.expr("closing_stock - (opening_stock + received - sold)")
    status = (
        F.when(missing_days > 0, "incomplete")
        .when(variance < 0, "loss")
        .when(variance > 0, "gain")
    )
    return matched_periods.join(
        products.select("sku_id", "unit_cost"), "sku_id"
    ).select(
        *NODE_KEY,
        "opening_date",
        "closing_date",
        "opening_stock",
        F.col("received").alias("received_units"),
        F.col("sold").alias("sold_units"),
        "closing_stock",
        missing_days.cast("int").alias("missing_days"),
        variance.alias("variance_units"),
        (variance * F.col("unit_cost")).cast("decimal(28,2)").alias("variance_value"),
        status.otherwise("balanced").alias("status"),
    )


def summarize_warehouse_variances(periods: DataFrame) -> DataFrame:
    """Count reconciled periods and sum their variance by warehouse and status."""
    return periods.groupBy("warehouse_id", "status").agg(
        F.count("*").alias("periods"),
        F.sum("variance_units").alias("variance_units"),
        F.sum("variance_value").cast("decimal(28,2)").alias("variance_value"),
    )
