"""Declared schemas of the input and published tables.

Inputs are read with these schemas, so a file whose column types differ
fails at scan time instead of flowing on with a silently changed type.
"""

from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DoubleType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


L, S, D, B, DT, TS, I = (LongType(), StringType(), DoubleType(), BooleanType(),
                         DateType(), TimestampType(), IntegerType())

TXN_LINES = _schema(
    ("txn_id", L), ("client_id", L), ("org_unit_id", L), ("vendor_id", L),
    ("ipm_id", S), ("customer_zipcode", S), ("date", DT), ("units_sold", D),
    ("ext_retail", D), ("ext_cost", D), ("loaded_at", TS))

ORG_UNITS = _schema(
    ("org_unit_id", L), ("client_id", L), ("parent_id", L), ("name", S),
    ("active", B), ("vendor_id", L))

DEMO_UNITS = _schema(("demo_org_unit_id", L))

MARKET_ZIP_CODES = _schema(("client_id", L), ("org_unit_id", L), ("zip_code", S))

MARKET_DEMAND = _schema(
    ("zip_code", S), ("date", DT), ("size_code", S), ("tier", S),
    ("tire_type", S), ("atd_units", D), ("exp_tires", D))

ZIP_RADIUS = _schema(
    ("snapshot_date", DT), ("zip_code", S), ("distance", L),
    ("zip_array", ArrayType(S, True)), ("store_count", L), ("zip_count", L),
    ("pass_5store_check", B), ("pass_10store_check", B))

PRODUCT_MASTER = _schema(
    ("ipm_id", S), ("size_code", S), ("tier", S), ("tire_type", S),
    ("style", S), ("mfg_name", S))

TIRE_TYPES = _schema(("tire_type", S), ("market_insights_tire_type", S))

INVENTORY = _schema(
    ("client_id", L), ("org_unit_id", L), ("ipm_id", S), ("qoh", D), ("avg_qoh", D))

POS_SALES = _schema(
    ("horizon", L), ("client_id", L), ("org_unit_id", L), ("ipm_id", S),
    ("store_units", D), ("store_profit", D), ("total_cost", D),
    ("total_retail", D), ("cost", D), ("retail", D))

PRICE_BOOK = _schema(
    ("price_level", S), ("client_id", L), ("org_unit_id", L), ("ipm_id", S),
    ("style", S), ("mfg_name", S), ("cost", D), ("retail", D))

BACKEND_REWARDS = _schema(
    ("client_id", L), ("mfg_name", S), ("reward_mode", S), ("reward_value", D))

INPUTS = {
    "txn_lines": TXN_LINES,
    "org_units": ORG_UNITS,
    "demo_units": DEMO_UNITS,
    "market_zip_codes": MARKET_ZIP_CODES,
    "market_demand": MARKET_DEMAND,
    "zip_radius": ZIP_RADIUS,
    "product_master": PRODUCT_MASTER,
    "tire_types": TIRE_TYPES,
    "inventory": INVENTORY,
    "pos_sales": POS_SALES,
    "price_book": PRICE_BOOK,
    "backend_rewards": BACKEND_REWARDS,
}

# Published tables.

MARKET_SALES = _schema(
    ("client_id", L), ("org_unit_id", L), ("size_code", S), ("tier", S),
    ("tire_type", S), ("group_atd_units", D), ("group_exp_tires", D))

AREA_PRICE_INDEX = _schema(
    ("month_period", L), ("zip_code", S), ("zip3", L), ("mfg_name", S),
    ("ipm_id", S), ("distance", L), ("size_code", S),
    ("count_unique_stores", L), ("total_units_sold", D),
    ("unit_retail_normalized", D), ("margin_dollar_normalized", D))

PRICE_INDEX_RUNS = _schema(
    ("as_of", DT), ("month_period", L), ("published_groups", L), ("centre_zips", L),
    ("products", L), ("mean_unit_retail", D))

STORE_SUMMARY = _schema(
    ("snapshot_date", DT), ("client_id", L), ("org_unit_id", L),
    ("store_name", S), ("market_coverage", D), ("sales_inventory", D),
    ("sales_total", D), ("sales_pct", D), ("profit_inventory", D),
    ("profit_total", D), ("profit_pct", D), ("inventory_cost", D),
    ("unit_count", D), ("avg_unit_count", D), ("gmroi_units", D),
    ("turns_units", D), ("sku_count", L), ("avg_sku_count", L),
    ("gmroi_skus", D), ("turns_skus", D), ("margin_inventory", D),
    ("margin_inventory_pct", D), ("markup_inventory_pct", D),
    ("margin_total", D), ("margin_total_pct", D), ("markup_total_pct", D),
    ("horizon", L))

SALES_BOOKS = _schema(
    ("client_id", L), ("org_unit_id", L), ("sale_month", DT), ("book_month", DT),
    ("units_sold", D), ("ext_retail", D), ("ext_cost", D))

# How far the feed had arrived when the books were last posted.
SALES_BOOKS_RUNS = _schema(("arrived_until", TS))
