"""Inventory formulas shared by snapshots, backtests and scenarios.

Safety stock and the economic order quantity follow Silver, Pyke and Peterson, "Inventory
Management and Production Planning and Scheduling" (1998).
"""

from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

from depotflow.functions.rounding import MONEY, as_column, ceil_units

DAYS_PER_YEAR = 365

# Z-scores for common service levels, as published in standard planning tables.
TABLE_Z_SCORES = {0.90: 1.282, 0.95: 1.645, 0.98: 2.054, 0.99: 2.326}


def exact_z_score(service_level: float) -> float:
    """The normal quantile of a service level between 0 and 1."""
    if not 0 < service_level < 1:
        raise ValueError(f"service level must lie between 0 and 1, got {service_level}")
    return NormalDist().inv_cdf(service_level)


def z_score(service_level: float) -> float:
    """Look up the z-score for a common service level, falling back to the exact quantile."""
    return TABLE_Z_SCORES.get(service_level) or exact_z_score(service_level)


def safety_stock(
    z: Column | float,
    mean_demand: Column | str = "mean_daily_demand",
    std_demand: Column | str = "std_daily_demand",
    lead_time: Column | str = "lead_time_days",
    lead_deviation: Column | str = "lead_time_std_days",
    min_variance: float = 0.0,
) -> Column:
    """Return the units covering ``z`` standard deviations of demand over a variable lead time."""
    mu_demand, sigma_demand, mu_lead, sigma_lead = (
        as_column(term).cast("double")
        for term in (mean_demand, std_demand, lead_time, lead_deviation)
    )
    variance = mu_lead * F.pow(sigma_demand, 2) + F.pow(mu_demand * sigma_lead, 2)
    return ceil_units(z * F.sqrt(F.greatest(variance, F.lit(min_variance))))


def reorder_point(
    safety_stock_units: Column | str,
    mean_demand: Column | str = "mean_daily_demand",
    lead_time: Column | str = "lead_time_days",
) -> Column:
    """Return expected lead-time demand plus safety stock."""
    return ceil_units(as_column(mean_demand) * as_column(lead_time)) + as_column(
        safety_stock_units
    )


def round_to_order_quantity(units: Column) -> Column:
    """Round ``units`` up to a multiple of ``batch_order_multiple``, with a minimum of ``moq``."""
    pack_size = F.col("batch_order_multiple")
    return F.greatest(F.col("moq"), pack_size * ceil_units(units / pack_size))


def annual_demand(mean_demand: Column | str) -> Column:
    """Annualize mean daily demand, with a minimum of one unit."""
    return F.greatest(DAYS_PER_YEAR * as_column(mean_demand), F.lit(1.0))


def economic_order_quantity(
    mean_demand: Column | str, holding_rate: Column | str
) -> Column:
    """Return the orderable quantity that balances ``fixed_ordering_cost`` against holding cost."""
    unit_cost = F.col("unit_cost").cast("double")
    annual_holding_cost = F.greatest(
        as_column(holding_rate).cast("double") * unit_cost, F.lit(0.01)
    )
    ordering_cost = F.col("fixed_ordering_cost").cast("double")
    return round_to_order_quantity(
        F.sqrt(2 * annual_demand(mean_demand) * ordering_cost / annual_holding_cost)
    )


def inventory_position() -> Column:
    """Return on-hand plus on-order inventory, minus backorders."""
    return (
        F.col("on_hand_inventory") + F.col("on_order_inventory") - F.col("backorders")
    )


def value_at_cost(units: Column | str) -> Column:
    """Return the value of ``units`` at the row's ``unit_cost``."""
    return (as_column(units) * F.col("unit_cost")).cast(MONEY)
