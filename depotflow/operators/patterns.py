"""Classify node demand by frequency and variability (Syntetos, Boylan and Croston, 2005)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.functions.rounding import ratio
from depotflow.sources.schemas import NODE_KEY

# Published thresholds, scaled by 100, for the average demand interval (ADI, in days) and the
# squared coefficient of variation (CV2) of demand size.
ADI_THRESHOLD_PCT = 132
CV2_THRESHOLD_PCT = 49


def classify_demand_patterns(demand: DataFrame) -> DataFrame:
    """Classify each node's ``demand_pattern`` over its reported days.

    Demand is ``intermittent`` if ADI is high, ``erratic`` if CV2 is high, ``lumpy`` if both are and
    ``smooth`` if neither is. A value equal to its threshold counts as high. Nodes that never sold
    are classified as ``no_sales`` and have null metrics.
    """
    units = F.col("demand_units").cast("decimal(19,0)")
    node_stats = demand.groupBy(NODE_KEY).agg(
        F.count("*").alias("reported_days"),
        F.count_if(units > 0).alias("selling_days"),
        F.sum(units).alias("total"),
        F.sum(units * units).alias("squares"),
    )
    selling_days = F.col("selling_days")
    squared_total = F.col("total") * F.col("total")
    cv2_numerator = selling_days * F.col("squares") - squared_total
    is_high_adi = 100 * F.col("reported_days") >= ADI_THRESHOLD_PCT * selling_days
    is_high_cv2 = 100 * cv2_numerator >= CV2_THRESHOLD_PCT * squared_total
    pattern = (
        F.when(selling_days == 0, "no_sales")
        .when(is_high_adi & is_high_cv2, "lumpy")
        .when(is_high_adi, "intermittent")
        .when(is_high_cv2, "erratic")
        .otherwise("smooth")
    )
    return node_stats.select(
        *NODE_KEY,
        "reported_days",
        "selling_days",
        ratio("reported_days", selling_days).alias("days_per_sale"),
        ratio(cv2_numerator, squared_total).alias("size_cv_squared"),
        pattern.alias("demand_pattern"),
    )
