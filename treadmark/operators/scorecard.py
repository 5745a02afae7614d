"""Store scorecard building blocks: eligibility, prices, measures, ratios.

The scorecard sums fourteen stock-gated measures over every store-product
pair of an eligible store. A pair with no POS row and no stock row adds 0
to every measure, so pairs are built only from keys that occur in POS or
inventory; idle stores are added back with zeros by a left join from the
store list. This replaces the store-by-catalog cross product with joins
whose size follows the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treadmark.defaults import EXCLUDED_MARKET_VENDOR, SET_SIZE
from treadmark.functions.columns import positive_ratio

STORE = ["client_id", "org_unit_id"]
PAIR = ["client_id", "org_unit_id", "ipm_id"]

# Measures summed per store, in published order.
DOUBLE_MEASURES = [
    "sales_total", "sales_inventory", "profit_total", "profit_inventory",
    "cost_total", "cost_inventory", "retail_total", "retail_inventory",
    "inventory_cost", "set_cost", "unit_count", "avg_unit_count",
]
COUNT_MEASURES = ["sku_count", "avg_sku_count"]
MEASURES = DOUBLE_MEASURES + COUNT_MEASURES

PRICE_LEVELS = ["store", "pos", "product", "style", "brand"]


def eligible_stores(org_units: DataFrame, demo_units: DataFrame,
                    client_filter: Column | None = None) -> DataFrame:
    """Units with a parent whose vendor is not excluded, or that are demos.

    A NULL vendor means the unit has no store record; it qualifies only as
    a demo. ``client_filter`` restricts the client scope (NULL excludes).
    """
    demos = (demo_units.select(F.col("demo_org_unit_id").alias("org_unit_id"))
             .distinct().withColumn("is_demo", F.lit(True)))
    vendor = F.col("vendor_id")
    units = org_units.join(demos, "org_unit_id", "left")
    keep = F.col("parent_id").isNotNull() & (
        (vendor.isNotNull() & (vendor != EXCLUDED_MARKET_VENDOR))
        | F.coalesce(F.col("is_demo"), F.lit(False)))
    if client_filter is not None:
        keep = keep & F.coalesce(client_filter, F.lit(False))
    return units.where(keep).select(*STORE).distinct()


def pos_for_horizon(pos_sales: DataFrame, horizon: int) -> DataFrame:
    return pos_sales.where(F.col("horizon") == horizon).drop("horizon")


def store_product_pairs(eligible: DataFrame, products: DataFrame,
                        pos: DataFrame, inventory: DataFrame) -> DataFrame:
    """Eligible store and product-master rows that have POS or stock."""
    keys = pos.select(*PAIR).unionByName(inventory.select(*PAIR)).distinct()
    return (keys.join(eligible, STORE)
            .join(products.select("ipm_id", "style", "mfg_name"), "ipm_id")
            .select(*PAIR, "style", "mfg_name"))


def _price_level(price_book: DataFrame, level: str, keys: list[str]) -> DataFrame:
    return (price_book.where(F.col("price_level") == level)
            .select(*keys, F.col("cost").alias(f"{level}_cost"),
                    F.col("retail").alias(f"{level}_retail")))


def attach_stock_and_prices(pairs: DataFrame, pos: DataFrame, inventory: DataFrame,
                            price_book: DataFrame) -> DataFrame:
    """Left-join POS, stock and the four price levels to each pair.

    Every matching row multiplies the pair's rows, as each lookup is a
    plain left join on its keys.
    """
    pos_cols = pos.select(*PAIR, "store_units", F.col("cost").alias("pos_cost"),
                          F.col("retail").alias("pos_retail"))
    stock = inventory.select(*PAIR, "qoh", "avg_qoh")
    store_prices = _price_level(price_book, "store", PAIR)
    product_prices = _price_level(price_book, "product", ["ipm_id"])
    style_prices = _price_level(price_book, "style", ["style", "mfg_name"])
    brand_prices = _price_level(price_book, "brand", ["mfg_name"])
    return (pairs.join(pos_cols, PAIR, "left")
            .join(stock, PAIR, "left")
            .join(store_prices, PAIR, "left")
            .join(product_prices, "ipm_id", "left")
            .join(style_prices, ["style", "mfg_name"], "left")
            .join(brand_prices, "mfg_name", "left"))


def _first_price(kind: str) -> tuple[Column, Column]:
    values = [F.col(f"{level}_{kind}") for level in PRICE_LEVELS]
    price = F.coalesce(*values, F.lit(0.0))
    source = F.lit("none")
    for level in reversed(PRICE_LEVELS):
        source = F.when(F.col(f"{level}_{kind}").isNotNull(), F.lit(level)).otherwise(source)
    return price, source


def resolve_prices(attached: DataFrame) -> DataFrame:
    """Cost and retail, each from the first level that has one, else 0."""
    cost, cost_source = _first_price("cost")
    retail, retail_source = _first_price("retail")
    return attached.select(*PAIR, cost.alias("cost"), cost_source.alias("cost_source"),
                           retail.alias("retail"), retail_source.alias("retail_source"))


def priced_pairs(attached: DataFrame, price_mode: str = "as_written") -> DataFrame:
    """Pairs with ``u``, ``c`` and ``r`` for the measures.

    ``as_written`` takes the store price, else the POS price with a missing
    value as 0, so the product, style and brand averages are never used.
    ``cascade`` falls back through all five levels before 0.
    """
    if price_mode == "as_written":
        cost = F.coalesce(F.col("store_cost"), F.col("pos_cost"), F.lit(0.0))
        retail = F.coalesce(F.col("store_retail"), F.col("pos_retail"), F.lit(0.0))
    elif price_mode == "cascade":
        cost, _ = _first_price("cost")
        retail, _ = _first_price("retail")
    else:
        raise ValueError(f"unknown price mode {price_mode!r}")
    return attached.select(
        *PAIR, "mfg_name", "qoh", "avg_qoh",
        F.coalesce(F.col("store_units"), F.lit(0.0)).alias("u"),
        cost.alias("c"), retail.alias("r"))


def stock_gated_measures(priced: DataFrame, set_size: int = SET_SIZE) -> DataFrame:
    """The fourteen measures of each priced pair row.

    Inventory measures count only when average stock is positive; unit and
    SKU counts only when current stock is positive. A NULL gate is false.
    """
    u, c, r = F.col("u"), F.col("c"), F.col("r")
    avg_qoh, qoh = F.col("avg_qoh"), F.col("qoh")
    stocked = F.coalesce(avg_qoh > 0, F.lit(False))
    on_hand = F.coalesce(qoh > 0, F.lit(False))

    def gated(value: Column, gate: Column = stocked) -> Column:
        return F.when(gate, value).otherwise(F.lit(0.0))

    profit = u * (r - c)
    return priced.select(
        *PAIR, "mfg_name",
        u.alias("sales_total"), gated(u).alias("sales_inventory"),
        profit.alias("profit_total"), gated(profit).alias("profit_inventory"),
        (u * c).alias("cost_total"), gated(u * c).alias("cost_inventory"),
        (u * r).alias("retail_total"), gated(u * r).alias("retail_inventory"),
        gated(c * avg_qoh).alias("inventory_cost"),
        gated(c * F.lit(float(set_size))).alias("set_cost"),
        gated(qoh, on_hand).alias("unit_count"),
        gated(avg_qoh).alias("avg_unit_count"),
        F.when(on_hand, F.lit(1)).otherwise(F.lit(0)).cast("long").alias("sku_count"),
        F.when(stocked, F.lit(1)).otherwise(F.lit(0)).cast("long").alias("avg_sku_count"),
    )


def store_totals(measures: DataFrame, eligible: DataFrame) -> DataFrame:
    """Measures summed per eligible store; stores without rows get zeros."""
    sums = measures.groupBy(*STORE).agg(*[F.sum(m).alias(m) for m in MEASURES])
    zeros = [F.coalesce(F.col(m), F.lit(0.0)).alias(m) for m in DOUBLE_MEASURES]
    zeros += [F.coalesce(F.col(m), F.lit(0)).cast("long").alias(m) for m in COUNT_MEASURES]
    return eligible.join(sums, STORE, "left").select(*STORE, *zeros)


def kpi_ratios(totals: DataFrame, set_size: int = SET_SIZE) -> DataFrame:
    """Adds the twelve scorecard ratios, each 0 unless its denominator is positive."""
    col = F.col
    return totals.withColumns({
        "sales_pct": positive_ratio(col("sales_inventory"), col("sales_total")),
        "profit_pct": positive_ratio(col("profit_inventory"), col("profit_total")),
        "gmroi_units": positive_ratio(col("profit_inventory"), col("inventory_cost")),
        "turns_units": positive_ratio(col("sales_inventory"), col("unit_count")),
        "gmroi_skus": positive_ratio(col("profit_inventory"), col("set_cost")),
        "turns_skus": positive_ratio(col("sales_inventory"),
                                     col("sku_count") * F.lit(set_size)),
        "margin_inventory": positive_ratio(col("profit_inventory"), col("sales_inventory")),
        "margin_inventory_pct": positive_ratio(col("profit_inventory"),
                                               col("retail_inventory")),
        "markup_inventory_pct": positive_ratio(col("profit_inventory"),
                                               col("cost_inventory")),
        "margin_total": positive_ratio(col("profit_total"), col("sales_total")),
        "margin_total_pct": positive_ratio(col("profit_total"), col("retail_total")),
        "markup_total_pct": positive_ratio(col("profit_total"), col("cost_total")),
    })


def label_stores(totals: DataFrame, org_units: DataFrame, coverage: DataFrame) -> DataFrame:
    """Keeps active stores and adds their name and market coverage (0 if none)."""
    active = (org_units.where(F.col("active"))
              .select(*STORE, F.col("name").alias("store_name")))
    return (totals.join(active, STORE)
            .join(coverage, STORE, "left")
            .withColumn("market_coverage",
                        F.coalesce(F.col("market_coverage"), F.lit(0.0))))


def reward_adjusted_profit(pos: DataFrame, products: DataFrame,
                           rewards: DataFrame) -> DataFrame:
    """POS profit with the brand's back-end reward, per unit or as a percentage.

    Modes compare exactly; an unknown or missing mode leaves the profit as
    it is, and a NULL result becomes 0.
    """
    joined = (pos.join(products.select("ipm_id", "mfg_name"), "ipm_id")
              .join(rewards.select("client_id", "mfg_name", "reward_mode", "reward_value"),
                    ["client_id", "mfg_name"], "left"))
    mode, value = F.col("reward_mode"), F.col("reward_value")
    profit, units = F.col("store_profit"), F.col("store_units")
    adjusted = (F.when(mode == "dollars", profit + units * value)
                .when(mode == "percent", profit * (F.lit(1.0) + value / F.lit(100.0)))
                .otherwise(profit))
    return joined.select("client_id", "org_unit_id", "ipm_id", "mfg_name", "reward_mode",
                         "store_profit", F.coalesce(adjusted, F.lit(0.0)).alias("adjusted_profit"),
                         "store_units")
