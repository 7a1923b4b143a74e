"""Build the priced demand fact from the raw daily feed, and derive per-node views of it.

The fact has one row per date and node, and all its dates are in the calendar. The row count per
node is therefore bounded by the number of calendar days, regardless of skew in the feed.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from depotflow.functions.inventory import value_at_cost
from depotflow.functions.moments import demand_moments
from depotflow.functions.rounding import MONEY
from depotflow.operators.calendar import build_calendar_dim, get_dates_between
from depotflow.operators.combine import union_by_name
from depotflow.operators.layout import (
    balanced_tasks,
    hint_hash_join,
    plan_partitions_and_hot_keys,
)
from depotflow.operators.lookups import fits_broadcast, join_lookup
from depotflow.sources.schemas import (
    DEMAND_KEY,
    FACT_DAILY_DEMAND,
    LIVE_DEMAND,
    NODE_KEY,
)
from depotflow.sources.scratch import checkpoint, stage


def filter_candidate_rows(
    feed: DataFrame, warehouses: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return feed rows with non-negative units and a known date and warehouse.

    A candidate is valid if its SKU is also known. The products table grows with the data, so that
    check may need a shuffle and is best deferred until the row count has been reduced.
    """
    return (
        feed.filter("demand_units >= 0")
        .join(calendar.selectExpr("date_id AS demand_date"), "demand_date", "left_semi")
        .join(warehouses, "warehouse_id", "left_semi")
    )


def flag_unknown_keys(
    feed: DataFrame, products: DataFrame, warehouses: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Add ``unknown_date``, ``unknown_warehouse`` and ``unknown_sku``; null keys are not flagged.

    The feed is joined to its small set of unknown SKUs rather than to all products, so it is not
    shuffled however large the products table is.
    """
    unknown_skus = (
        feed.select("sku_id").dropna().distinct().join(products, "sku_id", "left_anti")
    )
    sku_flags = checkpoint(unknown_skus.withColumn("unknown_sku", F.lit(True)))
    date_flags = calendar.selectExpr("date_id AS demand_date", "false AS unknown_date")
    warehouse_flags = warehouses.selectExpr(
        "warehouse_id", "false AS unknown_warehouse"
    )
    joined = (
        join_lookup(feed, sku_flags, "sku_id", "left")
        .fillna({"unknown_sku": False})
        .join(date_flags, "demand_date", "left")
        .join(warehouse_flags, "warehouse_id", "left")
    )
    key_flag_pairs = (lookup.columns for lookup in (date_flags, warehouse_flags))
    return joined.withColumns(
        {flag: F.coalesce(flag, F.isnotnull(key)) for key, flag in key_flag_pairs}
    )


def get_rejected_rows(
    feed: DataFrame, products: DataFrame, warehouses: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return the feed rows that fail validation, with the first failed check as ``reason``."""
    has_null_key = (
        F.isnull("demand_date") | F.isnull("sku_id") | F.isnull("warehouse_id")
    )
    reason = (
        F.when(has_null_key, "missing_key")
        .when(F.isnull("demand_units"), "missing_units")
        .when(F.col("demand_units") < 0, "negative_units")
        .when(F.col("unknown_date"), "unknown_date")
        .when(F.col("unknown_sku"), "unknown_sku")
        .when(F.col("unknown_warehouse"), "unknown_warehouse")
    )
    flagged = flag_unknown_keys(feed, products, warehouses, calendar)
    return flagged.select(*feed.columns, reason.alias("reason")).filter(
        F.isnotnull("reason")
    )


def with_financial_metrics(df: DataFrame) -> DataFrame:
    """Add ``revenue``, ``cogs`` and ``gross_profit``, derived from units, price and cost."""
    margin = F.col("sell_price") - F.col("unit_cost")
    return df.withColumns(
        {
            "revenue": (F.col("demand_units") * F.col("sell_price")).cast(MONEY),
            "cogs": value_at_cost("demand_units"),
            "gross_profit": (F.col("demand_units") * margin.cast(MONEY)).cast(MONEY),
        }
    )


def with_calendar_attributes(priced: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add calendar attributes and financial metrics, and select the demand fact columns.

    Expects one priced row per date and node, with all dates present in the calendar.
    """
    date_dim = build_calendar_dim(calendar).withColumnRenamed("date_id", "demand_date")
    return with_financial_metrics(priced.join(date_dim, "demand_date")).select(
        FACT_DAILY_DEMAND.columns
    )


def build_demand_fact(
    feed: DataFrame, products: DataFrame, warehouses: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Build the demand fact from the valid row with the highest ``demand_id`` per date and node.

    The feed is shuffled once, by SKU. Deduplication, the products join and all downstream per-SKU
    or per-node steps reuse that partitioning, and a write keeps each SKU in one task's files. Hot
    SKUs that would fill a partition, such as placeholders or heavily duplicated keys, are
    deduplicated before the shuffle. If one SKU is half of the feed, the whole feed is deduplicated
    first.
    """
    value_cols = ["demand_units", "sell_price"]
    candidates = feed.filter("demand_units >= 0 AND sku_id IS NOT NULL")
    num_partitions, hot_skus = plan_partitions_and_hot_keys(candidates, "sku_id")
    if hot_skus:
        is_hot_sku = F.col("sku_id").isin(hot_skus)
        deduplicated_hot = _deduplicate_demand(
            candidates.filter(is_hot_sku), *value_cols
        )
        candidates = union_by_name([candidates.filter(~is_hot_sku), deduplicated_hot])
    if num_partitions:
        candidates = candidates.repartition(num_partitions, "sku_id")
    latest = _deduplicate_demand(candidates, *value_cols)
    matched = latest.join(warehouses.select("warehouse_id"), "warehouse_id")
    prices = (
        hint_hash_join(_select_prices(products), num_partitions)
        if num_partitions
        else _select_prices(products)
    )
    return with_calendar_attributes(
        _fill_missing_price(matched.join(prices, "sku_id")), calendar
    )


def staged_fact(demand: DataFrame) -> DataFrame:
    """Materialize the output of ``build_demand_fact`` for repeated reads.

    Rows are clustered by node so that keys and cost benefit from run-length encoding. If units,
    price and cost are present, the financial metrics are recomputed on read instead of stored.
    """
    by_node = demand.sortWithinPartitions(F.xxhash64(*NODE_KEY))
    if not {"demand_units", "sell_price", "unit_cost"}.issubset(demand.columns):
        return stage(by_node, "demand")
    staged = stage(by_node.drop("revenue", "cogs", "gross_profit"), "demand")
    return with_financial_metrics(staged).select(demand.columns)


def merge_demand(
    stored: DataFrame, candidates: DataFrame, products: DataFrame
) -> DataFrame:
    """Price the output of ``filter_candidate_rows`` and upsert it into ``LIVE_DEMAND`` rows.

    The row with the highest ``demand_id`` is kept for each key. ``previous_id`` is the key's id
    before the merge, or null for a new key. Each output partition covers few dates, so the result
    can be written by date without repartitioning. One shuffle both deduplicates and partitions the
    rows, unless heavily duplicated keys require map-side aggregation first.
    """
    value_cols = ["demand_units", "sell_price", "unit_cost"]
    columns = [*DEMAND_KEY, "demand_id", *value_cols]
    updates = _fill_missing_price(
        _join_prices(candidates, _select_prices(products))
    ).select(columns)
    combined = union_by_name(
        [stored.selectExpr(*columns, "demand_id AS previous_id"), updates]
    )
    # Sizing partitions from the priced rows would run the price join and its shuffle twice.
    keys = union_by_name(df.select(DEMAND_KEY) for df in (stored, candidates))
    if num_partitions := balanced_tasks(keys, DEMAND_KEY):
        combined = combined.repartitionByRange(num_partitions, *DEMAND_KEY)
    merged = _deduplicate_demand(
        combined, *value_cols, also=[F.max("previous_id").alias("previous_id")]
    )
    by_date = merged if num_partitions else merged.hint("rebalance", "demand_date")
    return with_financial_metrics(by_date).select(LIVE_DEMAND.columns)


def demand_dates(demand: DataFrame) -> list[date]:
    """Collect the distinct demand dates in order. The result size is bounded by the calendar."""
    return sorted(row[0] for row in demand.select("demand_date").distinct().collect())


def find_dates_with_rows(
    df: DataFrame, candidate_dates: Sequence[date], count: int
) -> list[date]:
    """Return the first ``count`` of ``candidate_dates`` that have rows in ``df``.

    The dates must be sorted, ascending or descending. They are searched in growing batches, so
    usually only a small part of ``df`` is computed.
    """
    found, start, batch_size = [], 0, count
    while len(found) < count and start < len(candidate_dates):
        batch = candidate_dates[start : start + batch_size]
        present = demand_dates(
            df.filter(F.col("demand_date").between(min(batch), max(batch)))
        )
        found += [day for day in batch if day in present]
        start = start + batch_size
        batch_size = 4 * batch_size
    return found[:count]


def node_totals(demand: DataFrame) -> DataFrame:
    """Aggregate demand moments and total revenue per node."""
    return demand.groupBy(NODE_KEY).agg(
        *demand_moments(), F.sum("revenue").alias("total_revenue")
    )


def with_node_hash(df: DataFrame) -> DataFrame:
    """Add the ``node_hash`` column required by ``node_history_window``.

    Spark sorts on an 8-byte prefix of the first key, which SKU ids often share. Leading with a hash
    lets it cluster each node's rows without string comparisons.
    """
    return df.withColumn("node_hash", F.xxhash64(*NODE_KEY))


def node_history_window(date_col: str = "demand_date") -> WindowSpec:
    """Return a window partitioned by node and ordered by date."""
    return Window.partitionBy("node_hash", *NODE_KEY).orderBy(date_col)


def node_series(demand: DataFrame) -> DataFrame:
    """Return one row per node, with arrays of its sorted ``dates`` and the matching ``units``."""
    sorted_days = F.sort_array(F.collect_list(F.struct("demand_date", "demand_units")))
    grouped = (
        with_node_hash(demand)
        .groupBy("node_hash", *NODE_KEY)
        .agg(sorted_days.alias("days"))
    )
    return grouped.select(
        *NODE_KEY,
        F.col("days.demand_date").alias("dates"),
        F.col("days.demand_units").alias("units"),
    )


def fill_missing_dates(
    demand: DataFrame, calendar: DataFrame, first: date, last: date
) -> DataFrame:
    """Zero-fill each node's missing calendar dates from ``first`` to ``last``.

    The range must cover all dates in ``demand``. Each row is exploded into itself and the gap that
    follows it, which avoids a cross join of nodes and dates.
    """
    window = node_history_window()
    is_first_row = F.isnull(F.lag("demand_date").over(window))
    date_ranges = with_node_hash(demand).select(
        *NODE_KEY,
        "demand_units",
        F.col("demand_date").alias("reported"),
        F.when(is_first_row, F.lit(first))
        .otherwise(F.col("demand_date"))
        .alias("start"),
        F.coalesce(
            F.date_sub(F.lead("demand_date").over(window), 1), F.lit(last)
        ).alias("end"),
    )
    daily = date_ranges.withColumn("demand_date", F.explode(F.sequence("start", "end")))
    is_filled = F.col("demand_date") != F.col("reported")
    return daily.join(
        get_dates_between(calendar, first, last), "demand_date", "left_semi"
    ).select(
        *DEMAND_KEY,
        F.when(is_filled, 0).otherwise(F.col("demand_units")).alias("demand_units"),
        is_filled.cast("int").alias("is_filled"),
    )


def _deduplicate_demand(
    df: DataFrame, *value_cols: str, also: Sequence[Column] = ()
) -> DataFrame:
    """Keep the highest ``demand_id`` per date and node, along with that row's ``value_cols``."""
    latest_values = (F.max_by(name, "demand_id").alias(name) for name in value_cols)
    return df.groupBy(DEMAND_KEY).agg(
        F.max("demand_id").alias("demand_id"), *latest_values, *also
    )


def _select_prices(products: DataFrame) -> DataFrame:
    return products.select("sku_id", "base_sell_price", "unit_cost")


def _join_prices(df: DataFrame, prices: DataFrame) -> DataFrame:
    """Join feed rows to a price table of any size, avoiding a sort that may spill if possible."""
    if fits_broadcast(prices):
        return df.join(F.broadcast(prices), "sku_id")
    if num_partitions := balanced_tasks(df, ["sku_id"]):
        return df.repartition(num_partitions, "sku_id").join(
            hint_hash_join(prices, num_partitions), "sku_id"
        )
    return join_lookup(df, prices, "sku_id")


def _fill_missing_price(df: DataFrame) -> DataFrame:
    return df.withColumn("sell_price", F.coalesce("sell_price", "base_sell_price"))
