"""Monthly supplier compliance with on-time delivery SLAs."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotflow.functions.rounding import MONEY_TOTAL, ratio, sum_or_zero
from depotflow.operators.lookups import broadcast_if_small

SUPPLIER_MONTH_KEY = ["supplier_id", "month_start"]
OUTCOMES = ("on_time", "late", "overdue")


def get_due_orders(orders: DataFrame, as_of: date) -> DataFrame:
    """Return orders due by ``as_of``, with their due month, ``outcome`` and ``delay_days``.

    An order not delivered by ``as_of`` is overdue, even if it has a later delivery date recorded.
    """
    cutoff = F.lit(as_of)
    expected = F.col("expected_delivery_date")
    delivered = F.when(
        F.col("actual_delivery_date") <= cutoff, F.col("actual_delivery_date")
    )
    outcome = F.when(delivered <= expected, "on_time").when(
        delivered > expected, "late"
    )
    return orders.filter(expected <= cutoff).withColumns(
        {
            "month_start": F.trunc(expected, "month"),
            "outcome": outcome.otherwise("overdue"),
            "delay_days": F.greatest(
                F.datediff(F.coalesce(delivered, cutoff), expected), F.lit(0)
            ),
        }
    )


def compute_monthly_compliance(
    due_orders: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Compute each supplier's monthly compliance and breach streak from ``get_due_orders`` output.

    A month without due orders neither breaks nor extends a streak.
    """
    outcome = F.col("outcome")
    missed_spend = sum_or_zero(F.when(outcome != "on_time", F.col("total_po_cost")))
    monthly_totals = due_orders.groupBy(SUPPLIER_MONTH_KEY).agg(
        F.count("*").alias("due_orders"),
        *(F.count_if(outcome == name).alias(f"{name}_orders") for name in OUTCOMES),
        missed_spend.cast(MONEY_TOTAL).alias("missed_spend"),
        F.sum("delay_days").alias("delay_days"),
    )
    window = Window.partitionBy("supplier_id").orderBy("month_start")
    last_compliant_month = F.max(
        F.when(F.col("is_breach") == 0, F.col("month_no"))
    ).over(window)
    return (
        monthly_totals.withColumn(
            "compliance_rate", ratio("on_time_orders", "due_orders")
        )
        .join(suppliers.select("supplier_id", "target_on_time_rate"), "supplier_id")
        .withColumn(
            "is_breach",
            F.expr("int(on_time_orders < due_orders * target_on_time_rate)"),
        )
        .withColumn("month_no", F.row_number().over(window))
        .withColumn(
            "breach_streak", F.col("month_no") - F.zeroifnull(last_compliant_month)
        )
        .drop("month_no")
    )


def breach_orders(due_orders: DataFrame, compliance: DataFrame) -> DataFrame:
    """Return late and overdue orders from months in which the supplier breached its SLA."""
    breaches = broadcast_if_small(
        compliance.filter("is_breach = 1").select(SUPPLIER_MONTH_KEY)
    )
    return due_orders.filter("outcome != 'on_time'").join(
        breaches, SUPPLIER_MONTH_KEY, "left_semi"
    )
