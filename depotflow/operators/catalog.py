"""Product catalog, sales velocity bands and pilot sample derived from the store export."""

from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotflow.defaults import SEED
from depotflow.functions.classes import map_lookup
from depotflow.functions.rounding import MONEY, round_decimal, rounded_ratio
from depotflow.operators.lookups import broadcast_if_small, join_lookup
from depotflow.operators.ranking import with_row_number, with_group_row_number
from depotflow.operators.store_export import at_known_stores, day_cells


@dataclass(frozen=True)
class CategoryTerms:
    """Purchasing cost parameters for a product category."""

    gross_margin_rate: Decimal
    fixed_ordering_cost: Decimal


# The stocked categories. Their order determines SKU numbering.
CATEGORY_TERMS = {
    "FOODS": CategoryTerms(Decimal("0.28"), Decimal("75")),
    "HOUSEHOLD": CategoryTerms(Decimal("0.36"), Decimal("90")),
    "HOBBIES": CategoryTerms(Decimal("0.44"), Decimal("110")),
}
# Default price for items with no price history, and the lower bound on unit cost.
FALLBACK_PRICE = Decimal("3.99")
MIN_UNIT_COST = Decimal("0.50")
# (exclusive unit cost limit, MOQ, pack size); the last band has no upper limit.
PACK_BANDS = ((3, 96, 24), (10, 48, 12), (None, 24, 6))

# Fast and medium band cutoffs, as cumulative percentages of a category's items, best sellers first.
FAST_PCT, MEDIUM_PCT = 15, 65
# Sample sizes for the pilot portfolio, by category and band.
PILOT_QUOTAS = {
    "FOODS": {"fast": 7, "medium": 7, "slow": 6},
    "HOUSEHOLD": {"fast": 5, "medium": 5, "slow": 5},
    "HOBBIES": {"fast": 5, "medium": 5, "slow": 5},
}

Quotas = Mapping[str, Mapping[str, int]]


def build_product_catalog(
    sales: DataFrame,
    prices: DataFrame,
    warehouses: DataFrame,
    suppliers: DataFrame,
    terms: Mapping[str, CategoryTerms] = CATEGORY_TERMS,
) -> DataFrame:
    """Build the product dimension for items that known stores sell in the stocked categories."""
    listings = at_known_stores(
        sales.select("item_id", "store_id", "cat_id", "dept_id"), warehouses
    )
    items = _aggregate_by_item(listings).filter(F.col("category").isin(*terms))
    category_order = F.array_position(F.lit(list(terms)), F.col("category"))
    numbered = with_row_number(items, [category_order, "item_id"], "position")
    costed = with_costs(numbered, at_known_stores(prices, warehouses), terms)
    return with_order_constraints(with_preferred_supplier(costed, suppliers)).select(
        "item_id",
        F.format_string("SKU-%03d", "position").alias("sku_id"),
        F.concat("department", F.lit("_"), F.right("item_id", F.lit(3))).alias(
            "sku_name"
        ),
        "category",
        "department",
        "base_sell_price",
        "unit_cost",
        "gross_margin_rate",
        "preferred_supplier_id",
        "moq",
        "batch_order_multiple",
        "fixed_ordering_cost",
    )


def with_costs(
    items: DataFrame,
    prices: DataFrame,
    terms: Mapping[str, CategoryTerms] = CATEGORY_TERMS,
) -> DataFrame:
    """Add each item's mean weekly price, its category's terms and a margin-based unit cost."""
    weekly_prices = (
        prices.select("item_id", "store_id", "wm_yr_wk", "sell_price")
        .dropna()
        .distinct()
    )
    mean_price = rounded_ratio(F.sum("sell_price"), F.count("*"), 2)
    item_prices = weekly_prices.groupBy("item_id").agg(
        mean_price.alias("base_sell_price")
    )

    category = F.col("category")
    margin = map_lookup(
        category, {name: t.gross_margin_rate for name, t in terms.items()}
    )
    ordering_cost = map_lookup(
        category, {name: t.fixed_ordering_cost for name, t in terms.items()}
    )
    price = F.coalesce("base_sell_price", F.lit(FALLBACK_PRICE))
    return items.join(item_prices, "item_id", "left").withColumns(
        {
            "base_sell_price": price,
            "unit_cost": round_decimal(
                F.greatest(price * (1 - margin), F.lit(MIN_UNIT_COST)), 2
            ),
            "gross_margin_rate": margin.cast("double"),
            "fixed_ordering_cost": ordering_cost.cast(MONEY),
        }
    )


def with_preferred_supplier(items: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Assign items to their category's suppliers round-robin, by catalog ``position``."""
    category_window = Window.partitionBy("category_specialty").orderBy("supplier_id")
    indexed_suppliers = suppliers.select(
        F.col("category_specialty").alias("category"),
        (F.row_number().over(category_window) - 1).alias("seat"),
        F.col("supplier_id").alias("preferred_supplier_id"),
    )
    supplier_counts = indexed_suppliers.groupBy("category").agg(
        F.count("*").alias("pool_size")
    )
    return (
        join_lookup(items, supplier_counts, "category", "left")
        .withColumn("seat", F.pmod("position", "pool_size"))
        .join(broadcast_if_small(indexed_suppliers), ["category", "seat"], "left")
        .drop("seat", "pool_size")
    )


def with_order_constraints(items: DataFrame) -> DataFrame:
    """Add ``moq`` and ``batch_order_multiple``: cheaper items are bought in larger lots."""
    band_exprs = (
        F.when(
            F.lit(True) if limit is None else F.col("unit_cost") < limit,
            F.lit([moq, pack]),
        )
        for limit, moq, pack in PACK_BANDS
    )
    constraints = F.coalesce(*band_exprs).cast("array<bigint>")
    return items.withColumns(
        {"moq": constraints[0], "batch_order_multiple": constraints[1]}
    )


def assign_velocity_bands(
    sales: DataFrame, warehouses: DataFrame, days: range
) -> DataFrame:
    """Rank items per category by units sold at known stores and label them fast, medium or slow."""
    zero = F.lit(0).cast("bigint")
    units = F.aggregate(day_cells(days), zero, lambda acc, x: acc + F.greatest(x, zero))
    per_store = sales.select(
        "item_id", "store_id", "cat_id", "dept_id", units.alias("units")
    )
    items = _aggregate_by_item(
        at_known_stores(per_store.distinct(), warehouses),
        F.sum("units").alias("total_units"),
    )
    ranked = with_group_row_number(
        items, "category", [F.desc("total_units"), "item_id"], "velocity_rank", "items"
    )
    rank = F.col("velocity_rank")
    item_count = F.col("items")
    band = (
        F.when(100 * rank <= FAST_PCT * item_count, "fast")
        .when(100 * rank <= MEDIUM_PCT * item_count, "medium")
        .otherwise("slow")
    )
    return ranked.select(*items.columns, "velocity_rank", band.alias("band"))


def sample_bands(
    bands: DataFrame, quotas: Quotas = PILOT_QUOTAS, seed: int = SEED
) -> DataFrame:
    """Draw a stratified sample without replacement; bands below their quota are kept in full.

    Items are ordered by a seeded hash, so the sample does not depend on row order.
    """
    strata_cols = ["category", "band"]
    window = Window.partitionBy(strata_cols).orderBy(
        F.xxhash64(F.lit(seed), "item_id"), "item_id"
    )
    # A constant limit lets each task keep only its top-k rows per stratum before the shuffle.
    max_quota = max(
        quota for band_quotas in quotas.values() for quota in band_quotas.values()
    )
    ranked = bands.withColumn("draw_no", F.row_number().over(window))
    return (
        ranked.filter(F.col("draw_no") <= max_quota)
        .join(summarize_band_quotas(bands, quotas), strata_cols)
        .filter(F.col("draw_no") <= F.col("quota"))
        .select(*strata_cols, "draw_no", "band_size", "item_id", "total_units")
    )


def summarize_band_quotas(bands: DataFrame, quotas: Quotas = PILOT_QUOTAS) -> DataFrame:
    """Return each sampled band's ``quota`` and ``band_size`` (0 if the band is empty)."""
    strata = [
        F.struct(*map(F.lit, (category, band, quota)))
        for category, band_quotas in quotas.items()
        for band, quota in band_quotas.items()
    ]
    quota_rows = bands.sparkSession.tvf.inline(F.array(*strata)).toDF(
        "category", "band", "quota"
    )
    band_sizes = bands.groupBy("category", "band").agg(F.count("*").alias("band_size"))
    return quota_rows.join(band_sizes, ["category", "band"], "left").fillna(
        {"band_size": 0}
    )


def _aggregate_by_item(sales: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Aggregate to one row per item, taking category and department from the lowest store ID."""
    return sales.groupBy("item_id").agg(
        F.min_by("cat_id", "store_id").alias("category"),
        F.min_by("dept_id", "store_id").alias("department"),
        *agg_exprs,
    )
