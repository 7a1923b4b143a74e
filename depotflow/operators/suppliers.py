"""Supplier delivery performance metrics derived from the purchase order fact table."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.functions.moments import sample_deviation, sum_of_squares
from depotflow.functions.rounding import (
    MONEY_TOTAL,
    percentage,
    ratio,
    round_decimal,
    rounded_ratio,
    sum_or_zero,
)
from depotflow.operators.ranking import with_row_number

# Risk score weights for late delivery rate, mean delay and lead-time standard deviation.
RISK_WEIGHTS = (50, 30, 20)
# Minimum scores for the moderate and high risk tiers.
RISK_THRESHOLDS = (6, 12)
# Minimum on-time percentages for the preferred and standard supplier tiers.
PREFERRED_PCT, STANDARD_PCT = 95, 90
LEAD_PERCENTILES = (50, 90, 95, 99)

# Accuracy for percentile_approx; the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def compute_lead_time_stats(orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Join the supplier master to spend and lead-time statistics for delivered orders."""
    lead_time = F.col("actual_lead_time_days")
    order_count = F.count("*")
    totals = (
        orders.filter(lead_time.isNotNull())
        .groupBy("supplier_id")
        .agg(
            order_count.alias("total_orders"),
            F.sum("is_on_time").alias("on_time_orders"),
            F.sum("total_po_cost").alias("total_spend"),
            F.sum("lead_time_variance_days").alias("total_delay_days"),
            F.avg(lead_time).alias("avg_actual_lt"),
            sample_deviation(
                order_count, F.sum(lead_time), sum_of_squares(lead_time)
            ).alias("std_actual_lt"),
            F.max(lead_time).alias("max_actual_lt"),
        )
    )
    return suppliers.join(totals, "supplier_id")


def compute_risk_scores(
    stats: DataFrame,
    weights: Sequence[int] = RISK_WEIGHTS,
    thresholds: Sequence[int] = RISK_THRESHOLDS,
) -> DataFrame:
    """Rank suppliers by delivery risk. Suppliers with a null score are classified as high risk."""
    with_rates = stats.withColumns(
        {
            "otd_rate": rounded_ratio("on_time_orders", "total_orders", 4),
            "lt_bias_days": rounded_ratio("total_delay_days", "total_orders", 2),
        }
    )
    late_weight, delay_weight, std_weight = weights
    weighted_days = delay_weight * F.greatest(
        "lt_bias_days", F.lit(0)
    ) + std_weight * F.col("std_actual_lt")
    raw_score = late_weight * (1 - F.col("otd_rate")) + ratio(
        weighted_days, "contracted_lead_time_days"
    )
    scored = with_rates.select(
        "supplier_id",
        "supplier_name",
        "country",
        "contracted_lead_time_days",
        "total_orders",
        "total_spend",
        "avg_actual_lt",
        "std_actual_lt",
        "max_actual_lt",
        "otd_rate",
        "lt_bias_days",
        round_decimal(raw_score, 2).alias("risk_score"),
    )
    score = F.col("risk_score")
    tier = (
        F.when(score < thresholds[0], "low")
        .when(score < thresholds[1], "moderate")
        .otherwise("high")
    )
    return with_row_number(
        scored.withColumn("risk_tier", tier),
        [score.desc_nulls_last(), "supplier_id"],
        "risk_rank",
    )


def build_otd_scorecard(stats: DataFrame) -> DataFrame:
    """Tier and rank suppliers by on-time delivery (OTD) rate, worst first."""
    scaled_on_time = 100 * F.col("on_time_orders")
    total_orders = F.col("total_orders")
    tier = (
        F.when(scaled_on_time >= PREFERRED_PCT * total_orders, "preferred")
        .when(scaled_on_time >= STANDARD_PCT * total_orders, "standard")
        .otherwise("high_risk")
    )
    scorecard = stats.select(
        "supplier_id",
        "supplier_name",
        "country",
        "contracted_lead_time_days",
        "total_orders",
        "avg_actual_lt",
        "std_actual_lt",
        ratio("total_delay_days", total_orders).alias("avg_delay_days"),
        percentage("on_time_orders", total_orders).alias("on_time_pct"),
        "total_spend",
        tier.alias("tier"),
    )
    return with_row_number(scorecard, ["on_time_pct", "supplier_id"], "otd_rank")


def estimate_lead_time_quantiles(
    orders: DataFrame, percentiles: Sequence[int] = LEAD_PERCENTILES
) -> DataFrame:
    """Estimate each supplier's lead-time percentiles using mergeable quantile sketches."""
    lead_time = F.col("actual_lead_time_days")
    quantiles = F.percentile_approx(
        lead_time, [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        orders.filter(lead_time.isNotNull())
        .groupBy("supplier_id")
        .agg(
            F.count("*").alias("total_orders"),
            F.max("contracted_lead_time_days").alias("contracted_lead_time_days"),
            *(
                quantiles[index].alias(f"lead_p{p}")
                for index, p in enumerate(percentiles)
            ),
        )
    )


def compute_risky_supplier_exposure(
    stats: DataFrame,
    snapshot: DataFrame,
    products: DataFrame,
    min_otd: Decimal = Decimal("0.90"),
) -> DataFrame:
    """Aggregate inventory by preferred supplier, for those with an OTD rate below ``min_otd``."""
    per_sku = snapshot.groupBy("sku_id").agg(
        F.count("*").alias("nodes"), F.sum("inventory_capital_tied").alias("capital")
    )
    sku_suppliers = products.select(
        "sku_id", F.col("preferred_supplier_id").alias("supplier_id")
    )
    exposure = (
        per_sku.join(sku_suppliers, "sku_id")
        .groupBy("supplier_id")
        .agg(
            F.count("*").alias("sku_count"),
            F.sum("nodes").alias("nodes"),
            F.sum("capital").cast(MONEY_TOTAL).alias("inventory_value"),
        )
    )
    risky_suppliers = stats.filter(
        F.col("on_time_orders") < F.col("total_orders") * min_otd
    ).select(
        "supplier_id",
        "supplier_name",
        ratio("on_time_orders", "total_orders").alias("otd_rate"),
    )
    return risky_suppliers.join(exposure, "supplier_id", "left").fillna(0)


def aggregate_deliveries(orders: DataFrame) -> DataFrame:
    """Aggregate orders and units by order month, supplier and lead time (null for open orders).

    The aggregates are additive across months and independent of contract terms, so unchanged
    months do not need to be recomputed.
    """
    lead_time = F.datediff("actual_delivery_date", "order_date").alias("lead_time_days")
    month = F.trunc("order_date", "month").alias("order_date")
    return orders.groupBy(month, "supplier_id", lead_time).agg(
        F.count("*").alias("orders"), F.sum("order_quantity").alias("units")
    )


def build_delivery_scorecard(
    delivery_totals: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Summarize open orders and on-time delivery per known supplier from ``aggregate_deliveries``.

    Orders with a negative lead time are excluded.
    """
    lead_time = F.col("lead_time_days")
    order_count = F.col("orders")
    is_open = lead_time.isNull()
    delivered_count = sum_or_zero(F.when(~is_open, order_count))
    late_count = sum_or_zero(
        F.when(lead_time > F.col("contracted_lead_time_days"), order_count)
    )
    return (
        delivery_totals.filter(is_open | (lead_time >= 0))
        .join(suppliers, "supplier_id")
        .groupBy("supplier_id")
        .agg(
            sum_or_zero(F.when(is_open, order_count)).alias("open_orders"),
            sum_or_zero(F.when(is_open, F.col("units"))).alias("open_units"),
            delivered_count.alias("dated_orders"),
            late_count.alias("late_orders"),
            ratio(F.sum(lead_time * order_count), delivered_count).alias(
                "avg_actual_lt"
            ),
            ratio(delivered_count - late_count, delivered_count).alias("otd_rate"),
        )
    )
