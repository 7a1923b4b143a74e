"""Dual sourcing: reallocate part of the volume of high-risk suppliers to lower-risk ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.operators.lookups import join_lookup
from depotflow.sources.schemas import NODE_KEY

SECOND_SOURCE_SHARE = 0.30
DAYS_PER_YEAR = 365


def select_second_sources(risk_scores: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Select each category's ``second`` source from its low- or moderate-risk specialist suppliers.

    Candidates are ranked by shortest contracted lead time, then lowest risk score and supplier ID.
    """
    specialties = suppliers.selectExpr("supplier_id", "category_specialty AS category")
    sort_key = F.struct(
        "contracted_lead_time_days", "risk_score", "supplier_id", "otd_rate"
    )
    candidates = risk_scores.filter("risk_tier != 'high'").join(
        specialties, "supplier_id"
    )
    return candidates.groupBy("category").agg(F.min(sort_key).alias("second"))


def build_dual_sourcing_plan(
    plan: DataFrame,
    risk_scores: DataFrame,
    products: DataFrame,
    suppliers: DataFrame,
    share: float = SECOND_SOURCE_SHARE,
) -> DataFrame:
    """Estimate the per-node impact of moving ``share`` of annual volume from high-risk suppliers.

    ``plan`` is the replenishment plan and ``risk_scores`` holds the stored supplier risk scores.
    Second sources are assumed to have unlimited capacity and the same unit cost.
    ``lead_days_saved`` and ``late_units_avoided`` may be negative. No volume is moved in
    categories without a second source.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"the share to move must be between 0 and 1, not {share}")
    high_risk_suppliers = risk_scores.filter("risk_tier = 'high'").select(
        "supplier_id", "otd_rate"
    )
    nodes = join_lookup(plan, high_risk_suppliers, "supplier_id")
    nodes = nodes.join(products.select("sku_id", "category"), "sku_id")
    nodes = join_lookup(
        nodes, select_second_sources(risk_scores, suppliers), "category", "left"
    )

    second_source = F.col("second")
    annual_units = DAYS_PER_YEAR * F.col("mean_daily_demand")
    moved_units = F.when(second_source.isNotNull(), share * annual_units).otherwise(0.0)
    otd_rate_change = F.coalesce(
        second_source["otd_rate"] - F.col("otd_rate"), F.lit(0)
    )
    return nodes.select(
        *NODE_KEY,
        "supplier_id",
        second_source["supplier_id"].alias("second_supplier_id"),
        annual_units.alias("annual_units"),
        moved_units.alias("moved_units"),
        (moved_units * F.col("unit_cost")).alias("moved_spend"),
        (F.col("lead_time_days") - second_source["contracted_lead_time_days"]).alias(
            "lead_days_saved"
        ),
        (moved_units * otd_rate_change).alias("late_units_avoided"),
    )


def summarize_volume_shifts(sourcing_plan: DataFrame) -> DataFrame:
    """Return each supplier's node count and net change in annual units and spend."""
    signed_suppliers = F.array(
        F.struct("supplier_id", F.lit(-1).alias("sign")),
        F.struct(
            F.col("second_supplier_id").alias("supplier_id"), F.lit(1).alias("sign")
        ),
    )
    shifts = sourcing_plan.select(
        "moved_units", "moved_spend", F.inline(signed_suppliers)
    )
    by_supplier = shifts.filter("supplier_id IS NOT NULL").groupBy("supplier_id")
    return by_supplier.agg(
        F.count("*").alias("nodes"),
        F.sum(F.col("sign") * F.col("moved_units")).alias("units_change"),
        F.sum(F.col("sign") * F.col("moved_spend")).alias("spend_change"),
    )
