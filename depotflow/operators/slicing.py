"""Filter fact tables by the dimensions of the star schema.

Filters propagate one way, from a dimension to its related facts. Date filters apply to demand,
forecasts and the ledger, but not to orders or the snapshot. Supplier filters apply directly to
orders, and to all other facts through the product's preferred supplier. Scenario results are not
related to any dimension.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotflow.operators.combine import union_by_name
from depotflow.operators.lookups import broadcast_if_small
from depotflow.sources.schemas import NODE_KEY

# Fact table foreign keys to the calendar dimension.
DATE_KEY_COLUMNS = ("demand_date", "forecast_date")
# The measure shown for each fact table on the dashboard's filter bar.
FACT_UNITS = {
    "demand": "demand_units",
    "forecasts": "actual_units",
    "ledger": "fulfilled_units",
    "snapshot": "on_hand_inventory",
    "orders": "order_quantity",
}
STOCK_FILTERS = ["warehouse_id", "category"]
VIEW_FILTERS = [*STOCK_FILTERS, "supplier_id"]


@dataclass(frozen=True)
class Between:
    """An inclusive range filter; a bound of ``None`` means unbounded."""

    low: Any = None
    high: Any = None


@dataclass(frozen=True)
class Dimensions:
    """The four dimension tables, with methods to enrich and filter facts by their attributes."""

    products: DataFrame
    warehouses: DataFrame
    suppliers: DataFrame
    calendar: DataFrame

    def attach(self, fact_df: DataFrame, attributes: Collection[str]) -> DataFrame:
        """Add the applicable ``attributes`` to a fact table, joining only the dimensions needed."""
        if "sku_id" not in fact_df.columns:
            return fact_df
        required_columns = set(attributes) - set(fact_df.columns)
        if required_columns & set(self.suppliers.columns):
            required_columns.add("supplier_id")
        products = self.products.withColumn(
            "supplier_id", F.col("preferred_supplier_id")
        )
        dimensions_by_key = {
            "sku_id": products,
            "warehouse_id": self.warehouses,
            "supplier_id": self.suppliers,
        }
        if (date_key := find_date_key(fact_df)) and required_columns & set(
            self.calendar.columns
        ):
            fact_df = fact_df.withColumn("date_id", F.col(date_key))
            dimensions_by_key["date_id"] = self.calendar
        for join_key, dimension in dimensions_by_key.items():
            missing_columns = [
                c
                for c in dimension.columns
                if c in required_columns and c not in fact_df.columns
            ]
            if missing_columns:
                fact_df = fact_df.join(
                    dimension.select(join_key, *missing_columns), join_key, "left"
                )
        return fact_df

    def slice(self, fact_df: DataFrame, filters: Mapping[str, Any]) -> DataFrame:
        """Return the fact rows that match every applicable filter.

        A filter maps an attribute to one value, to a list, tuple or set of them, or to ``Between``.
        """
        enriched = self.attach(fact_df, filters)
        for attribute, allowed in filters.items():
            if attribute in enriched.columns:
                enriched = enriched.filter(_matches_filter(F.col(attribute), allowed))
        return enriched.select(fact_df.columns)


def match_views(
    df: DataFrame, views: DataFrame, filter_columns: Sequence[str]
) -> DataFrame:
    """Join rows to saved views on string ``filter_columns``; a null in a view is a wildcard.

    Each row is exploded into every combination of its values and wildcards to allow an equi-join.
    Every row produces the all-wildcard key, so the views are broadcast when small enough to avoid
    a skewed shuffle.
    """
    key_options = [
        (F.col(name), F.lit(None).cast("string").alias(name)) for name in filter_columns
    ]
    patterns = F.array(*(F.struct(*pattern) for pattern in product(*key_options)))
    # A row with a null filter column produces duplicate join keys, so deduplicate them.
    has_no_nulls = F.expr(
        " AND ".join(f"{name} IS NOT NULL" for name in filter_columns)
    )
    join_keys = F.when(has_no_nulls, patterns).otherwise(F.array_distinct(patterns))
    keyed_views = broadcast_if_small(
        views.withColumn("pattern", F.struct(*filter_columns)).drop(*filter_columns)
    )
    return (
        df.withColumn("pattern", F.explode(join_keys))
        .join(keyed_views, "pattern")
        .drop("pattern")
    )


def compute_view_totals(
    facts: Mapping[str, DataFrame], dimensions: Dimensions, views: DataFrame
) -> DataFrame:
    """Compute the matching row count, distinct SKU count and units per saved view and fact table.

    Each fact is read once for all views and pre-aggregated by node and period before the join.
    """
    date_periods = map_dates_to_periods(dimensions.calendar, views)
    period_totals = union_by_name(
        _aggregate_by_period(name, df, dimensions, date_periods)
        for name, df in facts.items()
    )
    period = F.col("period")
    matched = match_views(period_totals, views, VIEW_FILTERS).filter(
        period.isNull() | within(period, F.col("date_from"), F.col("date_to"))
    )
    view_totals = matched.groupBy("view_id", "fact_name").agg(
        F.sum("rows").alias("row_count"),
        F.count_distinct("sku_id").alias("sku_count"),
        F.sum("units").alias("units"),
    )
    view_fact_pairs = views.select(
        "view_id", F.explode(F.lit(list(facts))).alias("fact_name")
    )
    return view_fact_pairs.join(view_totals, ["view_id", "fact_name"], "left").fillna(0)


def map_dates_to_periods(calendar: DataFrame, views: DataFrame) -> DataFrame:
    """Map each date to its period start, splitting at year and view date range boundaries."""
    boundaries = views.select(
        F.explode(F.array("date_from", F.date_add("date_to", 1))).alias("edge")
    )
    dates = union_by_name([calendar.select("date_id"), boundaries.dropna()])
    date_column = F.coalesce("date_id", "edge")
    ytd_window = Window.partitionBy(F.year(date_column)).orderBy(date_column)
    period_start = F.coalesce(
        F.max("edge").over(ytd_window), F.min("date_id").over(ytd_window)
    )
    return dates.select("date_id", period_start.alias("period")).dropna()


def _aggregate_by_period(
    fact_name: str, fact_df: DataFrame, dimensions: Dimensions, date_periods: DataFrame
) -> DataFrame:
    group_keys = [
        name for name in (*NODE_KEY, "supplier_id") if name in fact_df.columns
    ]
    if date_key := find_date_key(fact_df):
        fact_df = fact_df.join(
            date_periods.withColumnRenamed("date_id", date_key), date_key
        )
    else:
        fact_df = fact_df.withColumn("period", F.lit(None).cast("date"))
    period_totals = fact_df.groupBy(*group_keys, "period").agg(
        F.count("*").alias("rows"), F.sum(FACT_UNITS[fact_name]).alias("units")
    )
    return dimensions.attach(period_totals, VIEW_FILTERS).withColumn(
        "fact_name", F.lit(fact_name)
    )


def find_date_key(fact_df: DataFrame) -> str | None:
    """Return the name of the fact table's date key column, or ``None`` if it has none."""
    return next((name for name in DATE_KEY_COLUMNS if name in fact_df.columns), None)


def _matches_filter(value: Column, allowed: Any) -> Column:
    if isinstance(allowed, Between):
        return within(value, F.lit(allowed.low), F.lit(allowed.high))
    if isinstance(allowed, list | tuple | set):
        return value.isin(list(allowed))
    return value.eqNullSafe(F.lit(allowed))


def within(value: Column, low: Column, high: Column) -> Column:
    """Check whether ``value`` is in an inclusive range, treating a null bound as unbounded."""
    return (low.isNull() | (value >= low)) & (high.isNull() | (value <= high))
