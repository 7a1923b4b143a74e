"""Measures for the dashboard's five pages, filter bar and ad hoc queries."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.defaults import BUSINESS_DATE
from depotflow.operators import measure_requests, slicing
from depotflow.operators import measures as dashboard
from depotflow.operators.segmentation import CLASS_COLUMNS
from depotflow.plans.star import FACTS, Folders, StarSchema
from depotflow.sources import schemas
from depotflow.sources.scratch import stage

# Default values of the dashboard's model and scenario selectors.
DEFAULT_FILTERS = {"model_name": "seasonal_naive", "scenario": "baseline"}


def executive_measures(
    spark: SparkSession, data_dir: Folders, *, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Return stock value, risk, fill rates and savings by warehouse and category, with totals."""
    star = StarSchema(spark, data_dir, as_of)
    return dashboard.build_executive_page(star.stock, star.ledger, star.products)


def demand_measures(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return sales, margin and per-model forecast errors by warehouse and category, with totals."""
    star = StarSchema(spark, data_dir)
    return dashboard.build_demand_page(
        star.demand, star.forecasts, star.products, star.forecast_models
    )


def inventory_measures(
    spark: SparkSession, data_dir: Folders, *, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Return buffers, coverage, deficits and slow movers by warehouse and category, with totals."""
    star = StarSchema(spark, data_dir, as_of)
    return dashboard.build_inventory_page(star.stock, star.products)


def supplier_measures(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return orders, spend, on-time rates and lead times by supplier and warehouse, with totals."""
    return dashboard.build_supplier_page(StarSchema(spark, data_dir).orders)


def scenario_measures(
    spark: SparkSession, data_dir: Folders, *, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Return the scenario page's five KPIs for each scenario selection."""
    return dashboard.build_scenario_page(StarSchema(spark, data_dir, as_of).scenarios)


def slice_facts(
    spark: SparkSession, data_dir: Folders, *, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Compute totals for the five fact tables under each saved dashboard view's filters."""
    star = StarSchema(spark, data_dir, as_of)
    views = star.read(schemas.DASHBOARD_VIEWS)
    return slicing.compute_view_totals(
        _load_facts(star, slicing.FACT_UNITS), star.dimensions, views
    )


def ad_hoc_measure_query(
    spark: SparkSession,
    data_dir: Folders,
    *,
    measures: Sequence[str] = tuple(dashboard.MEASURES),
    by: Sequence[str] = ("sales_region", "category"),
    filters: Mapping[str, Any] | None = None,
    as_of: date = BUSINESS_DATE,
) -> DataFrame:
    """Evaluate any of the 41 measures with the given grouping columns and filters.

    Only the fact tables required by ``measures`` are read. The model and scenario fall back to
    ``DEFAULT_FILTERS`` unless they appear in ``by`` or ``filters``.
    """
    star = StarSchema(spark, data_dir, as_of)
    filters = dict(filters or {})
    needs_classes = not set(CLASS_COLUMNS).isdisjoint([*by, *filters])
    facts = _load_facts(star, dashboard.get_required_facts(measures), needs_classes)
    return _evaluate(facts, star.dimensions, measures, by, filters)


def saved_measure_answers(
    spark: SparkSession, data_dir: Folders, *, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Evaluate all saved ``measure_requests``, scanning each required fact table once.

    Returns one row per request, group and measure; ``cell`` holds the group key as JSON. Duplicate
    and null entries in a request's lists are ignored. Filters that apply to none of its fact
    tables are also ignored, because a saved filter bar may include settings for other pages
    (``ad_hoc_measure_query`` rejects such filters). An invalid request produces a single row with
    the reason in ``refusal``.
    """
    star = StarSchema(spark, data_dir, as_of)
    calendar = star.calendar.withColumn(
        "year_month", F.date_format("date_id", "yyyy-MM")
    )
    tables = (*FACTS.values(), *star.masters, calendar)
    saved_requests = star.read(schemas.MEASURE_REQUESTS)
    requests = stage(
        measure_requests.questions(saved_requests, DEFAULT_FILTERS), "questions"
    )
    fact_names, attributes = measure_requests.get_referenced_names(
        requests, {name for table in tables for name in table.columns}
    )
    facts = _load_facts(
        star, fact_names, with_classes=not set(CLASS_COLUMNS).isdisjoint(attributes)
    )
    dimensions = replace(star.dimensions, calendar=calendar)
    return measure_requests.evaluate_requests(requests, facts, dimensions, attributes)


def _evaluate(
    facts: Mapping[str, DataFrame],
    dimensions: slicing.Dimensions,
    measures: Sequence[str],
    by: Sequence[str],
    filters: Mapping[str, Any],
) -> DataFrame:
    default_filters = {
        column: value
        for column, value in DEFAULT_FILTERS.items()
        if column not in by and any(column in fact.columns for fact in facts.values())
    }
    return dashboard.evaluate(
        facts, dimensions, measures, by, default_filters | filters
    )


def _load_facts(
    star: StarSchema, names: Collection[str], with_classes: bool = False
) -> dict[str, DataFrame]:
    star.share_inputs_of(names)
    return {
        name: (
            star.stock
            if name == "snapshot" and not with_classes
            else getattr(star, name)
        )
        for name in names
    }
