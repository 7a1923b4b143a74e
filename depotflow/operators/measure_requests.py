"""Evaluate any number of saved dashboard measure requests with a single scan of each fact table.

Requests stay in a DataFrame. Each fact is pre-aggregated once by all referenced attributes, then
rolled up to each *grain*: the attributes that a request groups by and filters on. Requests join
the aggregates at their grain using their filter values as the join key. An extra request therefore
costs only its own cells, and an extra grain one more pass over the aggregates, not the fact table.

Attributes differ in type, so their values are serialized as *labels*: JSON members like
``"horizon":7``. Labels are expensive to build and compare, so they are added only after the rollup.
"""

from collections import ChainMap
from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.operators import slicing
from depotflow.operators.combine import union_by_name
from depotflow.operators.lookups import broadcast_if_small, join_lookup
from depotflow.operators.measures import (
    FORMULAS,
    MEASURES,
    PRODUCT_COLUMNS,
    aggregate_by_attributes,
    tally,
)
from depotflow.session import run_concurrently
from depotflow.sources.scratch import stage

FILTERS = (*slicing.VIEW_FILTERS, "model_name", "horizon_days", "scenario")


def questions(requests: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Normalize each request into its ``measures``, ``facts``, grouping (``by``) and ``filters``.

    Null and duplicate entries are dropped. ``defaults`` fills in selectors that a request neither
    groups by nor sets. Requests with no measures or unknown ones get an error in ``refusal``.
    """
    measures, by = (
        F.array_distinct(F.array_compact(F.coalesce(name, _names(()))))
        for name in ("measures", "group_by")
    )
    selectors = {
        name: F.coalesce(name, F.when(~F.array_contains(by, name), default))
        for name, default in defaults.items()
    }
    filters = _create_map(
        {name: F.when(F.isnotnull(name), _label(name)) for name in FILTERS}
    )
    unknown = F.array_except(measures, _names(MEASURES))
    choices = F.lit(f"; choose from {list(MEASURES)}")
    error = F.when(F.size(measures) == 0, "no measure is asked for").when(
        F.size(unknown) > 0,
        F.concat(F.lit("unknown measures "), _format_name_list(unknown), choices),
    )
    measure_to_fact = _create_map(
        {name: F.lit(fact) for name, fact in MEASURES.items()}
    )
    return requests.withColumns(selectors).select(
        "request_id",
        measures.alias("measures"),
        F.array_distinct(
            F.transform(measures, lambda name: measure_to_fact[name])
        ).alias("facts"),
        by.alias("by"),
        F.map_filter(filters, lambda _, label: label.isNotNull()).alias("filters"),
        "date_from",
        "date_to",
        error.alias("refusal"),
    )


def get_referenced_names(
    requests: DataFrame, known: Collection[str]
) -> tuple[list[str], list[str]]:
    """Return the facts and ``known`` attributes referenced by valid requests from ``questions``."""
    attributes = F.array_intersect(_names(known), F.concat("by", F.map_keys("filters")))
    valid = requests.filter("refusal IS NULL")
    facts, attributes = (
        sorted(name for (name,) in valid.select(F.explode(names)).distinct().collect())
        for names in (F.col("facts"), attributes)
    )
    return facts, attributes


def evaluate_requests(
    requests: DataFrame,
    facts: Mapping[str, DataFrame],
    dimensions: slicing.Dimensions,
    attributes: Collection[str],
) -> DataFrame:
    """Return result rows of ``request_id``, ``cell``, ``measure``, ``value`` and ``refusal``.

    ``requests`` is the materialized output of ``questions``; ``facts`` and ``attributes`` are those
    listed by ``get_referenced_names``. Values match ``measures.evaluate``, except that a filter
    that applies to none of a request's facts is ignored, since a saved filter bar may hold
    settings meant for other pages.
    """
    enriched_facts = {
        fact: dimensions.attach(rows, [*attributes, *PRODUCT_COLUMNS.get(fact, [])])
        for fact, rows in facts.items()
    }
    plans = stage(
        _with_fact_subqueries(requests, enriched_facts, attributes), "request-plans"
    )
    rejected = plans.filter("refusal IS NOT NULL").selectExpr(
        "request_id",
        "string(null) cell",
        "string(null) measure",
        "double(null) value",
        "refusal",
    )
    if not facts:
        return rejected

    plans = plans.filter("refusal IS NULL")
    periods = broadcast_if_small(
        stage(slicing.map_dates_to_periods(dimensions.calendar, plans), "periods")
    )
    subqueries = plans.select("request_id", "date_from", "date_to", F.inline("parts"))

    def evaluate_fact(fact: str) -> tuple[DataFrame, dict]:
        """Return one fact's staged results and its default measure values for empty input."""
        fact_attributes = [
            name for name in attributes if name in enriched_facts[fact].columns
        ]
        rows = _with_period(facts[fact], periods)
        aggregates = aggregate_by_attributes(
            fact, rows, dimensions, [*fact_attributes, "period"]
        )
        fact_defaults = aggregates.limit(0).agg(_measure_map(fact)).first()[0]
        return (
            stage(
                _evaluate_fact_measures(fact, aggregates, fact_attributes, subqueries),
                f"{fact}-answers",
            ),
            fact_defaults,
        )

    results, defaults = zip(
        *run_concurrently(
            requests.sparkSession, *(partial(evaluate_fact, fact) for fact in facts)
        )
    )
    return union_by_name(
        [
            rejected,
            _resolve_cell_values(plans, union_by_name(results), ChainMap(*defaults)),
        ]
    )


def _with_fact_subqueries(
    requests: DataFrame,
    enriched_facts: Mapping[str, DataFrame],
    attributes: Collection[str],
) -> DataFrame:
    """Add ``parts``: one subquery per fact, with its ``grain`` and filter labels (``wanted``)."""
    applicable = {
        fact: set(attributes).intersection(rows.columns)
        for fact, rows in enriched_facts.items()
    }
    fact_to_attributes = _create_map(
        {fact: _names(applicable.get(fact, ())) for fact in FORMULAS}
    )
    dated_facts = _names(
        [fact for fact, rows in enriched_facts.items() if slicing.find_date_key(rows)]
    )
    has_date_filter = F.isnotnull("date_from") | F.isnotnull("date_to")

    def build_subquery(fact: Column) -> Column:
        group_keys = F.array_intersect(fact_to_attributes[fact], "by")
        filter_keys = F.array_intersect(fact_to_attributes[fact], F.map_keys("filters"))
        by_period = has_date_filter & F.array_contains(dated_facts, fact)
        grain = F.struct(
            group_keys.alias("keys"),
            filter_keys.alias("tested"),
            by_period.alias("by_period"),
        )
        return F.struct(
            fact.alias("fact"),
            grain.alias("grain"),
            _select_labels(F.col("filters"), filter_keys).alias("wanted"),
            (F.size(group_keys) == F.size("by")).alias("sets_cells"),
        )

    subqueries = F.transform(F.array_compact("facts"), build_subquery)
    grouping_error = F.concat(
        F.lit("none of these measures can be grouped by all of "),
        _format_name_list("by"),
    )
    error = F.coalesce(
        "refusal",
        F.when(~F.array_contains(subqueries["sets_cells"], True), grouping_error),
    )
    return requests.withColumns({"parts": subqueries, "refusal": error}).drop(
        "filters", "facts"
    )


def _with_period(rows: DataFrame, periods: DataFrame) -> DataFrame:
    """Add a ``period`` column to a fact table; it is null if the fact has no date key."""
    if date_key := slicing.find_date_key(rows):
        rows = rows.join(
            periods.withColumnRenamed("date_id", date_key), date_key, "left"
        )
        return rows.withColumn("period", F.coalesce("period", date_key))
    return rows.withColumn("period", F.lit(None).cast("date"))


def _roll_up_aggregates(
    fact: str, aggregates: DataFrame, attributes: Sequence[str], parts: DataFrame
) -> DataFrame:
    """Roll ``aggregates`` up to every ``grain`` in ``parts``, adding ``labels`` and ``_period``.

    Grains that retain the same subset of the fact's ``attributes`` share one aggregation. Its
    grouping ID is ``level``: one digit per attribute and one for the period, set to 1 if retained.
    """
    grain_attributes = F.concat("grain.keys", "grain.tested")
    flags = [
        *(F.array_contains(grain_attributes, name) for name in attributes),
        F.col("grain.by_period"),
    ]
    level = F.concat(*(F.when(flag, "1").otherwise("0") for flag in flags))
    levels = parts.groupBy(level.alias("level")).agg(
        F.collect_set("grain").alias("grains")
    )
    grains = levels.agg(
        F.map_from_entries(F.collect_list(F.struct("level", "grains")))
    ).scalar()

    positions = enumerate([*attributes, "period"], start=1)
    is_retained = {
        name: F.substring("level", position, 1) == "1" for position, name in positions
    }
    group_cols = {
        f"_{name}": F.when(flag, F.col(name)) for name, flag in is_retained.items()
    }
    exploded = aggregates.withColumn("grains", grains).withColumn(
        "level", F.explode(F.map_keys("grains"))
    )
    rolled_up = tally(
        fact, exploded.withColumns(group_cols), ["level", *group_cols], again=True
    )
    labels = _create_map(
        {
            name: F.when(is_retained[name], _label(name, f"_{name}"))
            for name in attributes
        }
    )
    labelled = rolled_up.withColumns(
        {"labels": labels.cast("map<string, string>"), "grains": grains}
    )
    return labelled.withColumn("grain", F.explode(F.col("grains")[F.col("level")]))


def _evaluate_fact_measures(
    fact: str, aggregates: DataFrame, attributes: Sequence[str], parts: DataFrame
) -> DataFrame:
    """Compute a fact's measure ``values`` for each request and ``group``."""
    parts = parts.filter(F.col("fact") == fact)
    rolled_up = _roll_up_aggregates(fact, aggregates, attributes, parts).withColumns(
        {
            "group": _select_labels(F.col("labels"), F.col("grain.keys")),
            "wanted": _select_labels(F.col("labels"), F.col("grain.tested")),
        }
    )
    period = F.col("_period")
    return (
        rolled_up.join(broadcast_if_small(parts), ["grain", "wanted"])
        .filter(
            period.isNull()
            | slicing.within(period, F.col("date_from"), F.col("date_to"))
        )
        .groupBy("request_id", "fact", "sets_cells", "grain.keys", "group")
        .agg(_measure_map(fact).alias("values"))
    )


def _resolve_cell_values(
    plans: DataFrame, results: DataFrame, defaults: Mapping[str, float]
) -> DataFrame:
    """Look up each cell's values in each fact's matching group, falling back to ``defaults``."""
    totals = plans.filter(F.size("by") == 0).selectExpr(
        "request_id", "by AS keys", "by AS group"
    )
    cells = results.filter("sets_cells").select(totals.columns).union(totals).distinct()
    labels = F.map_from_arrays("keys", "group")
    group = _select_labels(labels, F.col("grain.keys")).alias("group")
    keyed_cells = (
        join_lookup(cells, plans, "request_id")
        .select("*", F.inline("parts"))
        .select(
            F.struct("request_id", "fact", group).alias("result"),
            F.format_string(
                "{%s}", F.array_join(_select_labels(labels, F.col("by")), ",")
            ).alias("cell"),
            "measures",
        )
    )
    # Convert the map to an array so the values count towards the broadcast size estimate.
    value_lookup = results.selectExpr(
        "struct(request_id, fact, group) result", "map_entries(values) own"
    )
    fact_to_measures = _create_map(
        {fact: _names(formulas) for fact, formulas in FORMULAS.items()}
    )
    measure = F.explode(
        F.array_intersect("measures", fact_to_measures[F.col("result.fact")])
    )
    default_map = _create_map(
        {name: F.lit(value).cast("double") for name, value in defaults.items()}
    )
    value = F.coalesce(F.map_from_entries("own"), default_map)[F.col("measure")]
    joined = join_lookup(keyed_cells, value_lookup, "result", "left").withColumn(
        "measure", measure
    )
    return joined.select("result.request_id", "cell", "measure", value.alias("value"))


def _measure_map(fact: str) -> Column:
    return _create_map(
        {
            name: F.expr(formula).cast("double")
            for name, formula in FORMULAS[fact].items()
        }
    )


def _label(name: str, column: str | None = None) -> Column:
    json_object = F.to_json(
        F.struct(F.col(column or name).alias(name)), {"ignoreNullFields": "false"}
    )
    return F.substring(json_object, F.lit(2), F.length(json_object) - 2)


def _select_labels(labels: Column, names: Column) -> Column:
    return F.transform(names, lambda name: labels[name])


def _create_map(entries: Mapping[str, Column]) -> Column:
    return F.create_map(
        *(arg for key, value in entries.items() for arg in (F.lit(key), value))
    )


def _names(names: Collection[str]) -> Column:
    return F.lit(sorted(names)).cast("array<string>")


def _format_name_list(names: Column | str) -> Column:
    return F.format_string("['%s']", F.array_join(names, "', '"))
