"""Reports and jobs for supplier delivery performance, risk exposure and dual sourcing."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from depotflow.defaults import BUSINESS_DATE
from depotflow.operators import compliance, second_sources, suppliers
from depotflow.plans.star import Folders, StarSchema
from depotflow.sources.folders import TableFolder
from depotflow.sources.scratch import checkpoint


def supplier_risk_scores(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Rank suppliers by risk, scored on late deliveries, mean delay and lead-time variability."""
    return suppliers.compute_risk_scores(StarSchema(spark, data_dir).supplier_stats)


def supplier_otd_scorecard(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Tier and rank suppliers by on-time delivery (OTD) rate, worst first."""
    return suppliers.build_otd_scorecard(StarSchema(spark, data_dir).supplier_stats)


def supplier_sla_review_job(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    *,
    as_of: date = BUSINESS_DATE,
) -> DataFrame:
    """Check each supplier's monthly on-time delivery rate against its SLA.

    Orders that are overdue on ``as_of`` count as late. Writes and returns
    ``supplier_compliance``, and writes the orders behind each breach to ``breach_orders``,
    partitioned by supplier.
    """
    star = StarSchema(spark, data_dir, as_of)
    output = TableFolder.for_output(spark, output_dir)
    due_orders = compliance.get_due_orders(star.orders, as_of)
    monthly_sla = output.write(
        "supplier_compliance",
        compliance.compute_monthly_compliance(due_orders, star.suppliers),
    )
    output.write(
        "breach_orders",
        compliance.breach_orders(due_orders, monthly_sla),
        split_by="supplier_id",
    )
    return monthly_sla


def dual_sourcing_job(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    *,
    share: float = second_sources.SECOND_SOURCE_SHARE,
) -> DataFrame:
    """Plan to move a share of each high-risk supplier's volume to a safer, faster second source.

    Writes and returns the per-node ``dual_sourcing_plan``, and writes each supplier's annual
    volume change to ``supplier_volume_shifts``.
    """
    star = StarSchema(spark, data_dir)
    output = TableFolder.for_output(spark, output_dir)
    risk_scores = checkpoint(suppliers.compute_risk_scores(star.supplier_stats))
    plan = second_sources.build_dual_sourcing_plan(
        star.plan, risk_scores, star.products, star.suppliers, share
    )
    plan = output.write("dual_sourcing_plan", plan)
    output.write("supplier_volume_shifts", second_sources.summarize_volume_shifts(plan))
    return plan


def approx_lead_time_quantiles(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Estimate each supplier's median and tail lead times, which the mean does not capture."""
    return suppliers.estimate_lead_time_quantiles(StarSchema(spark, data_dir).orders)


def risky_supplier_exposure(
    spark: SparkSession, data_dir: Folders, *, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Compute the inventory value exposed to suppliers with an on-time delivery rate below 90%."""
    star = StarSchema(spark, data_dir, as_of)
    return suppliers.compute_risky_supplier_exposure(
        star.supplier_stats, star.stock, star.products
    )
