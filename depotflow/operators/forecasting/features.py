"""Feature engineering for the boosted-tree model."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotflow.functions.moments import sample_deviation
from depotflow.functions.rounding import ratio
from depotflow.operators.demand import node_history_window, with_node_hash
from depotflow.operators.lookups import broadcast_if_small, join_lookup
from depotflow.operators.ranking import with_row_number
from depotflow.sources.schemas import DEMAND_KEY, NODE_KEY
from depotflow.sources.scratch import checkpoint

LAGS = (7, 14, 21, 28)
ROLLING_WINDOWS = (7, 14, 28)
CODE_COLUMNS = {
    "sku_id": "sku_code",
    "warehouse_id": "warehouse_code",
    "category": "category_code",
}
FEATURES = [
    *CODE_COLUMNS.values(),
    "day_of_week",
    "month_no",
    "is_weekend",
    "is_event",
    "price_ratio",
    *(f"lag_{lag}" for lag in LAGS),
    *(f"rolling_{stat}_{size}" for size in ROLLING_WINDOWS for stat in ("mean", "std")),
]


def build_feature_table(
    demand: DataFrame, products: DataFrame, nodes: DataFrame | None = None
) -> DataFrame:
    """Return the key, units and ``FEATURES`` for each demand row.

    ``nodes`` may be any cheaper-to-read table with the same nodes as ``demand`` for known products.
    """
    skus, warehouses = _build_code_lookups(demand if nodes is None else nodes, products)
    # The window and join keys both include the SKU, so they reuse the fact's partitioning.
    enriched = with_history_features(demand.join(broadcast_if_small(skus), "sku_id"))
    enriched = join_lookup(enriched, warehouses, "warehouse_id")
    features = enriched.withColumns(calendar_price_features())
    return features.select(*DEMAND_KEY, "demand_units", *FEATURES)


def calendar_price_features() -> dict[str, Column]:
    """Return columns for weekday (Monday is 0), month, weekend flag and sell/list price ratio."""
    weekday = F.weekday("demand_date")
    return {
        "day_of_week": weekday,
        "month_no": F.month("demand_date"),
        "is_weekend": (weekday >= 5).cast("int"),
        "price_ratio": ratio("sell_price", "base_sell_price"),
    }


def with_history_features(demand: DataFrame) -> DataFrame:
    """Add lags and rolling statistics over each node's preceding rows; null until enough exist.

    Each rolling sum is the difference of two exact running sums, so unlike a sliding frame, its
    cost does not grow with the window size.
    """
    window = node_history_window()
    units = F.col("demand_units")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    terms = {"_units": units, "_squares": units.cast("decimal(18,0)") * units}
    running_sums = {
        name: F.zeroifnull(F.sum(term).over(preceding)) for name, term in terms.items()
    }

    features = {f"lag_{lag}": F.lag(units, lag).over(window) for lag in LAGS}
    for size in ROLLING_WINDOWS:
        total, sum_squares = (
            F.col(name) - F.lag(name, size).over(window) for name in running_sums
        )
        features[f"rolling_mean_{size}"] = total / size
        features[f"rolling_std_{size}"] = sample_deviation(
            F.lit(size), total, sum_squares
        )
    cumulative = with_node_hash(demand).withColumns(running_sums)
    return cumulative.withColumns(features).drop("node_hash", *running_sums)


def _build_code_lookups(
    df: DataFrame, products: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Build ordinal code lookups for the known SKUs (with list price) and warehouses in ``df``."""
    nodes = checkpoint(
        df.select(NODE_KEY).distinct().join(products, "sku_id", "left_semi")
    )
    product_attrs = products.select("sku_id", "category", "base_sell_price")
    skus = _with_ordinal_code(
        product_attrs.join(nodes, "sku_id", "left_semi"), "sku_id"
    )
    categories = _with_ordinal_code(skus.select("category").distinct(), "category")
    warehouses = _with_ordinal_code(
        nodes.select("warehouse_id").distinct(), "warehouse_id"
    )
    return checkpoint(join_lookup(skus, categories, "category")), checkpoint(warehouses)


def _with_ordinal_code(df: DataFrame, key: str) -> DataFrame:
    """Add a zero-based ordinal code, ordered by the unique ``key`` column."""
    code_col = CODE_COLUMNS[key]
    return with_row_number(df, [key], code_col).withColumn(
        code_col, F.col(code_col) - 1
    )
