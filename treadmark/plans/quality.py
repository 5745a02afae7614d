"""Data-quality reports and the transaction intake job.

The reports point at input rows that change job results without failing
them: repeated keys that multiply joined rows, unrecognised reward modes,
orphaned demo listings, inconsistent POS horizons, late feeds. The intake
job publishes clean, distinct sales lines partitioned by sale month and a
quarantine table of rejected lines with their reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treadmark import schemas
from treadmark.operators import intake, quality
from treadmark.sources.sinks import read_published, replace_table
from treadmark.sources.tables import Tables

ACCEPTED_TABLE = "sales_lines"
REJECTED_TABLE = "sales_line_rejects"
LOCATED_TABLE = "located_sales_lines"
UNLOCATED_TABLE = "unlocated_sales_lines"
REJECT_SCHEMA = schemas.StructType([
    schemas.StructField("txn_id", schemas.LongType()),
    schemas.StructField("client_id", schemas.LongType()),
    schemas.StructField("org_unit_id", schemas.LongType()),
    schemas.StructField("date", schemas.DateType()),
    schemas.StructField("reason", schemas.StringType()),
])
TXN_COLUMNS = [f.name for f in schemas.TXN_LINES.fields]


def run_intake(tables: Tables) -> tuple[str, str]:
    """Publish accepted lines (by sale month) and rejected lines; return their paths.

    Both tables are replaced whole, so a rerun never appends twice.
    """
    classified = intake.classify(tables.txn_lines).persist()
    accepted_path = tables.output_path(ACCEPTED_TABLE)
    rejected_path = tables.output_path(REJECTED_TABLE)
    accepted = (classified.where(F.col("reason").isNull()).drop("reason")
                .withColumn("sale_month", intake.sale_month()))
    replace_table(accepted, accepted_path, partition_by=["sale_month"])
    rejected = classified.where(F.col("reason").isNotNull()).select(
        "txn_id", "client_id", "org_unit_id", "date", "reason")
    replace_table(rejected, rejected_path)
    classified.unpersist()
    return accepted_path, rejected_path


def repair_customer_zips(tables: Tables) -> tuple[str, str]:
    """Publish the sales lines with a known customer ZIP, written in five digits,
    and the others with the reason; return their paths.

    Both tables are replaced whole and keep every delivered line between them.
    Repairing the first table again changes nothing.
    """
    lines = intake.with_repaired_zips(tables.txn_lines, tables.zip_radius)
    located_path = tables.output_path(LOCATED_TABLE)
    unlocated_path = tables.output_path(UNLOCATED_TABLE)
    located = lines.where(F.col("zip_code").isNotNull()).withColumn(
        "customer_zipcode", F.col("zip_code"))
    replace_table(located.select(*TXN_COLUMNS), located_path)
    replace_table(lines.where(F.col("zip_code").isNull()).select(*TXN_COLUMNS, "status"),
                  unlocated_path)
    return located_path, unlocated_path


# Queries: (spark, root) -> DataFrame.

def customer_zip_repair(spark: SparkSession, root: str) -> DataFrame:
    """Repair customer ZIPs on all sales lines and report each distinct repair."""
    tables = Tables(spark, root)
    repair_customer_zips(tables)
    return intake.zip_repairs(tables.txn_lines, tables.zip_radius)


def transaction_intake(spark: SparkSession, root: str) -> DataFrame:
    """Run intake and return the accepted, distinct sales lines."""
    accepted_path, _ = run_intake(Tables(spark, root))
    schema = schemas.StructType(schemas.TXN_LINES.fields
                                + [schemas.StructField("sale_month", schemas.StringType())])
    return read_published(spark, accepted_path, schema).select(*TXN_COLUMNS)


def transaction_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Run intake and return the quarantined lines with their reason."""
    _, rejected_path = run_intake(Tables(spark, root))
    return read_published(spark, rejected_path, REJECT_SCHEMA)


def late_arrivals_by_store(spark: SparkSession, root: str) -> DataFrame:
    """Per store, lines that arrived more than a week after their sale date."""
    return intake.late_arrivals(Tables(spark, root).txn_lines)


def demo_unit_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Demo unit ids that match no org unit."""
    tables = Tables(spark, root)
    return quality.orphan_demo_units(tables.demo_units, tables.org_units)


def pos_horizon_inconsistencies(spark: SparkSession, root: str) -> DataFrame:
    """POS rollups where a shorter horizon shows more units than a longer one."""
    return quality.horizon_inconsistencies(Tables(spark, root).pos_sales)


def reward_mode_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Reward rows with an unrecognised mode or a missing value."""
    return quality.reward_anomalies(Tables(spark, root).backend_rewards)


def price_book_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Price keys listed more than once at one level."""
    return quality.price_key_conflicts(Tables(spark, root).price_book)


def market_zip_prefix_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Stores listing one five-digit ZIP more than once in their market."""
    zips = Tables(spark, root).market_zip_codes.where(F.col("zip_code").isNotNull())
    return (quality.repeated_keys(
        zips.withColumn("zip5", F.substring("zip_code", 1, 5)),
        ["client_id", "org_unit_id", "zip5"],
        F.count_distinct("zip_code").alias("distinct_codes")))


def product_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Product master keys listed more than once."""
    products = Tables(spark, root).product_master
    return quality.repeated_keys(
        products.where(F.col("ipm_id").isNotNull()), ["ipm_id"],
        quality.distinct_rows(products.columns).alias("distinct_rows"))


def inventory_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Store-product pairs with more than one stock record."""
    return quality.repeated_keys(
        Tables(spark, root).inventory, ["client_id", "org_unit_id", "ipm_id"],
        F.min("qoh").alias("min_qoh"), F.max("qoh").alias("max_qoh"))


# Reference SQL (DuckDB dialect).

TRANSACTION_INTAKE_SQL = """
SELECT DISTINCT * FROM txn_lines
WHERE date IS NOT NULL AND units_sold IS NOT NULL AND ext_retail IS NOT NULL
  AND ext_cost IS NOT NULL
"""

TRANSACTION_REJECTS_SQL = """
SELECT txn_id, client_id, org_unit_id, date,
       CASE WHEN date IS NULL THEN 'missing_date'
            WHEN units_sold IS NULL THEN 'missing_units'
            ELSE 'missing_amount' END AS reason
FROM (SELECT DISTINCT * FROM txn_lines)
WHERE date IS NULL OR units_sold IS NULL OR ext_retail IS NULL OR ext_cost IS NULL
"""

LATE_ARRIVALS_BY_STORE_SQL = """
WITH d AS (SELECT DISTINCT * FROM txn_lines WHERE date IS NOT NULL),
  l AS (SELECT *, epoch_us(loaded_at) AS us, (date - DATE '1970-01-01') AS dn FROM d)
SELECT org_unit_id, COUNT(*) AS late_lines, SUM(units_sold) AS late_units,
       MAX(CAST(floor(us / 86400000000) AS BIGINT) - dn) AS max_delay_days
FROM l WHERE us > (dn + 8) * 86400000000
GROUP BY org_unit_id
"""

DEMO_UNIT_ORPHANS_SQL = """
SELECT demo_org_unit_id, COUNT(*) AS listings FROM demo_units
WHERE demo_org_unit_id NOT IN (SELECT org_unit_id FROM org_units)
GROUP BY demo_org_unit_id
"""

POS_HORIZON_INCONSISTENCIES_SQL = """
SELECT a.client_id, a.org_unit_id, a.ipm_id, a.horizon AS short_horizon,
       b.horizon AS long_horizon, a.store_units AS short_units, b.store_units AS long_units
FROM pos_sales a JOIN pos_sales b
  ON a.client_id = b.client_id AND a.org_unit_id = b.org_unit_id AND a.ipm_id = b.ipm_id
WHERE a.horizon < b.horizon AND a.store_units > b.store_units
"""

REWARD_MODE_ANOMALIES_SQL = """
SELECT client_id, mfg_name, reward_mode, reward_value,
       CASE WHEN reward_mode IS NULL OR reward_mode NOT IN ('dollars', 'percent')
            THEN 'unknown_mode' ELSE 'missing_value' END AS issue
FROM backend_rewards
WHERE reward_mode IS NULL OR reward_mode NOT IN ('dollars', 'percent') OR reward_value IS NULL
"""

PRICE_BOOK_KEY_CONFLICTS_SQL = """
WITH k AS (
  SELECT price_level, client_id, org_unit_id, ipm_id, NULL AS style, NULL AS mfg_name
  FROM price_book WHERE price_level = 'store'
  UNION ALL SELECT price_level, NULL, NULL, ipm_id, NULL, NULL
  FROM price_book WHERE price_level = 'product'
  UNION ALL SELECT price_level, NULL, NULL, NULL, style, mfg_name
  FROM price_book WHERE price_level = 'style'
  UNION ALL SELECT price_level, NULL, NULL, NULL, NULL, mfg_name
  FROM price_book WHERE price_level = 'brand')
SELECT price_level,
       CASE price_level
         WHEN 'store' THEN COALESCE(CAST(client_id AS VARCHAR), '') || '|'
                           || COALESCE(CAST(org_unit_id AS VARCHAR), '') || '|'
                           || COALESCE(ipm_id, '')
         WHEN 'product' THEN COALESCE(ipm_id, '')
         WHEN 'style' THEN COALESCE(style, '') || '|' || COALESCE(mfg_name, '')
         ELSE COALESCE(mfg_name, '') END AS key_text,
       COUNT(*) AS row_count
FROM k GROUP BY price_level, client_id, org_unit_id, ipm_id, style, mfg_name
HAVING COUNT(*) >= 2
"""

MARKET_ZIP_PREFIX_CONFLICTS_SQL = """
SELECT client_id, org_unit_id, substr(zip_code, 1, 5) AS zip5, COUNT(*) AS row_count,
       COUNT(DISTINCT zip_code) AS distinct_codes
FROM market_zip_codes WHERE zip_code IS NOT NULL
GROUP BY client_id, org_unit_id, substr(zip_code, 1, 5)
HAVING COUNT(*) >= 2
"""

PRODUCT_KEY_CONFLICTS_SQL = """
SELECT ipm_id, COUNT(*) AS row_count,
       COUNT(DISTINCT (ipm_id, size_code, tier, tire_type, style, mfg_name)) AS distinct_rows
FROM product_master WHERE ipm_id IS NOT NULL
GROUP BY ipm_id HAVING COUNT(*) >= 2
"""

INVENTORY_KEY_CONFLICTS_SQL = """
SELECT client_id, org_unit_id, ipm_id, COUNT(*) AS row_count, MIN(qoh) AS min_qoh,
       MAX(qoh) AS max_qoh
FROM inventory GROUP BY client_id, org_unit_id, ipm_id HAVING COUNT(*) >= 2
"""

CUSTOMER_ZIP_REPAIR_SQL = """
WITH t AS (
    SELECT customer_zipcode, trim(customer_zipcode, ' ') AS z, COUNT(*) AS sales_lines,
           SUM(units_sold) AS units_sold
    FROM txn_lines GROUP BY customer_zipcode),
  r AS (SELECT *, CASE WHEN regexp_full_match(z, '[0-9]{5}(-[0-9]{4})?') THEN z[1:5]
                       WHEN regexp_full_match(z, '[0-9]{1,4}') THEN lpad(z, 5, '0') END AS wanted
        FROM t),
  k AS (SELECT DISTINCT zip_code FROM zip_radius)
SELECT r.customer_zipcode, k.zip_code,
       CASE WHEN z IS NULL OR z = '' THEN 'missing' WHEN k.zip_code IS NULL THEN 'unknown'
            WHEN k.zip_code = r.customer_zipcode THEN 'valid' ELSE 'repaired' END AS status,
       sales_lines, units_sold
FROM r LEFT JOIN k ON k.zip_code = r.wanted
"""
