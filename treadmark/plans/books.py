"""Monthly sales books, and the rollups and prices that the scorecard takes as input.

``sales_month_close`` keeps books that stay as they are once a month is closed: what
arrives or changes later is posted to the first month still open. The other jobs turn
raw sales lines into per-product sales, latest prices and settled returns.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treadmark import schemas
from treadmark.defaults import DEFAULT_AS_OF, SCORECARD_HORIZONS
from treadmark.operators import books
from treadmark.session import checkpoint_dir
from treadmark.sources.sinks import (
    read_or_empty, read_published, replace_partitions, replace_table,
)
from treadmark.sources.tables import Tables
from treadmark.streaming.jobs import LATEST_ORDER, TXN_KEY
from treadmark.streaming.merge import pick_one

BOOKS_TABLE = "sales_books"
BOOKS_RUNS_TABLE = "sales_books_runs"
ROLLUPS_TABLE = "pos_sales"
PRICES_TABLE = "latest_prices"


def post_books(tables: Tables) -> str:
    """Bring the monthly books up to date with all lines that have arrived.

    The feed is complete up to its latest ``loaded_at``. A run notes how far that was,
    and the next one replaces only the months that were still open then. So closed
    books keep their files, and a repeated or resumed run posts nothing twice.
    """
    spark = tables.spark
    checkpoint_dir(spark)
    path, runs = tables.output_path(BOOKS_TABLE), tables.output_path(BOOKS_RUNS_TABLE)
    arrived = tables.txn_lines.agg(F.max("loaded_at").alias("arrived_until")).checkpoint(eager=True)
    postings = books.book_postings(tables.txn_lines)
    before = read_or_empty(spark, runs, schemas.SALES_BOOKS_RUNS).select(
        books.first_open_month(F.col("arrived_until"))).first()
    if before is not None and before[0] is not None:
        postings = postings.where(F.col("book_month") >= F.lit(before[0]))
    replace_partitions(books.book_totals(postings).checkpoint(eager=True), path, "book_month", [])
    replace_table(arrived, runs)
    return path


def publish_rollups(tables: Tables, as_of: date = DEFAULT_AS_OF,
                    horizons: tuple[int, ...] = SCORECARD_HORIZONS) -> list[str]:
    """Write the sales rollup of each horizon to a table of its own; return the paths."""
    checkpoint_dir(tables.spark)
    rows = books.sales_rollups(books.product_lines(tables.txn_lines), as_of,
                               horizons).checkpoint(eager=True)
    paths = [tables.output_path(f"{ROLLUPS_TABLE}_{months}_months") for months in horizons]
    for months, path in zip(horizons, paths):
        replace_table(rows.where(F.col("horizon") == months), path)
    return paths


def publish_prices(tables: Tables, as_of: date = DEFAULT_AS_OF) -> list[str]:
    """Write the store prices and each level of averages to a table of its own."""
    checkpoint_dir(tables.spark)
    lines = books.product_lines(tables.txn_lines)
    store = books.latest_store_prices(lines, as_of).checkpoint(eager=True)
    sums = books.price_sums(store).checkpoint(eager=True)
    products = tables.product_master
    levels = {"store": store, "product": books.mean_prices(sums, ["ipm_id"]),
              "style": books.mean_prices(sums, ["style", "mfg_name"], products),
              "brand": books.mean_prices(sums, ["mfg_name"], products)}
    paths = []
    for level, rows in levels.items():
        columns = [F.lit(level).alias(f.name) if f.name == "price_level"
                   else F.col(f.name) if f.name in rows.columns
                   else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.PRICE_BOOK]
        paths.append(tables.output_path(f"{PRICES_TABLE}_{level}"))
        replace_table(rows.select(*columns), paths[-1])
    return paths


def _read_all(spark: SparkSession, paths: list[str], schema) -> DataFrame:
    rows = read_published(spark, paths[0], schema)
    for path in paths[1:]:
        rows = rows.unionByName(read_published(spark, path, schema))
    return rows


# Queries: (spark, root) -> DataFrame.

def sales_month_close(spark: SparkSession, root: str) -> DataFrame:
    """Monthly books per store, with late and corrected lines in the first open month."""
    path = post_books(Tables(spark, root))
    return read_published(spark, path, schemas.SALES_BOOKS).select(*schemas.SALES_BOOKS.names)


def pos_sales_rollups(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Sales, cost and profit per store and product over 3, 6 and 12 months."""
    paths = publish_rollups(Tables(spark, root), as_of)
    return _read_all(spark, paths, schemas.POS_SALES)


def latest_prices(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Latest store prices, and their averages per product, style and brand."""
    return _read_all(spark, publish_prices(Tables(spark, root), as_of), schemas.PRICE_BOOK)


def return_settlement(spark: SparkSession, root: str) -> DataFrame:
    """Returned units matched to the latest sales of the same store and product."""
    lines = pick_one(Tables(spark, root).txn_lines, TXN_KEY, LATEST_ORDER)
    return books.settled_returns(lines)


# Reference SQL (DuckDB dialect) at the default run date 2026-11-01.

_PRODUCT_LINES = """
  lines AS (SELECT DISTINCT * FROM txn_lines
            WHERE date IS NOT NULL AND units_sold IS NOT NULL AND ext_retail IS NOT NULL
              AND ext_cost IS NOT NULL AND ipm_id IS NOT NULL)"""

POS_SALES_ROLLUPS_SQL = f"""
WITH {_PRODUCT_LINES},
  sums AS (
    SELECT h.horizon, client_id, org_unit_id, ipm_id, round(SUM(units_sold), 2) AS store_units,
           round(SUM(ext_cost), 2) AS total_cost, round(SUM(ext_retail), 2) AS total_retail
    FROM lines JOIN (VALUES (CAST(3 AS BIGINT), DATE '2026-08-01'), (6, DATE '2026-05-01'),
                            (12, DATE '2025-11-01')) h(horizon, since) ON date > h.since
    GROUP BY ALL)
SELECT horizon, client_id, org_unit_id, ipm_id, store_units,
       round(total_retail - total_cost, 2) AS store_profit, total_cost, total_retail,
       CASE WHEN store_units > 0 THEN total_cost / store_units END AS cost,
       CASE WHEN store_units > 0 THEN total_retail / store_units END AS retail
FROM sums
"""

LATEST_PRICES_SQL = f"""
WITH {_PRODUCT_LINES},
  sold AS (SELECT * FROM lines WHERE units_sold > 0 AND date <= DATE '2026-11-01'),
  store AS (
    SELECT client_id, org_unit_id, ipm_id, SUM(ext_cost) / SUM(units_sold) AS cost,
           SUM(ext_retail) / SUM(units_sold) AS retail
    FROM sold s
    WHERE date = (SELECT MAX(date) FROM sold x WHERE x.client_id = s.client_id
                  AND x.org_unit_id = s.org_unit_id AND x.ipm_id = s.ipm_id)
    GROUP BY ALL)
SELECT 'store' AS price_level, client_id, org_unit_id, ipm_id, NULL AS style, NULL AS mfg_name,
       cost, retail FROM store
UNION ALL
SELECT 'product', NULL, NULL, ipm_id, NULL, NULL, AVG(cost), AVG(retail) FROM store GROUP BY ipm_id
UNION ALL
SELECT 'style', NULL, NULL, NULL, style, mfg_name, AVG(cost), AVG(retail)
FROM store JOIN (SELECT DISTINCT ipm_id, style, mfg_name FROM product_master) USING (ipm_id)
WHERE style IS NOT NULL AND mfg_name IS NOT NULL GROUP BY style, mfg_name
UNION ALL
SELECT 'brand', NULL, NULL, NULL, NULL, mfg_name, AVG(cost), AVG(retail)
FROM store JOIN (SELECT DISTINCT ipm_id, mfg_name FROM product_master) USING (ipm_id)
WHERE mfg_name IS NOT NULL GROUP BY mfg_name
"""

_VERSION = ("{'client_id': client_id, 'org_unit_id': org_unit_id, 'date': date, "
            "'units': units_sold, 'retail': ext_retail, 'cost': ext_cost}")

SALES_MONTH_CLOSE_SQL = f"""
WITH versions AS (
    SELECT make_timestamp(epoch_us(loaded_at)) AS arrived, {_VERSION} AS line,
           lag({_VERSION}) OVER (
             PARTITION BY txn_id
             ORDER BY loaded_at, client_id NULLS FIRST, org_unit_id NULLS FIRST,
                      vendor_id NULLS FIRST, ipm_id NULLS FIRST, customer_zipcode NULLS FIRST,
                      date NULLS FIRST, units_sold NULLS FIRST, ext_retail NULLS FIRST,
                      ext_cost NULLS FIRST) AS earlier
    FROM (SELECT DISTINCT * FROM txn_lines)),
  postings AS (SELECT arrived, line, 1 AS sign FROM versions
               UNION ALL SELECT arrived, earlier, -1 FROM versions WHERE earlier IS NOT NULL),
  months AS (
    SELECT *, CAST(date_trunc('month', line.date) AS DATE) AS sale_month,
           CAST(date_trunc('month', arrived) - CASE
             WHEN arrived <= date_trunc('month', arrived) + INTERVAL 7 DAY THEN INTERVAL 1 MONTH
             ELSE INTERVAL 0 MONTH END AS DATE) AS first_open
    FROM postings WHERE line.date IS NOT NULL)
SELECT line.client_id AS client_id, line.org_unit_id AS org_unit_id, sale_month,
       greatest(sale_month, first_open) AS book_month,
       round(SUM(sign * coalesce(line.units, 0)), 2) AS units_sold,
       round(SUM(sign * coalesce(line.retail, 0)), 2) AS ext_retail,
       round(SUM(sign * coalesce(line.cost, 0)), 2) AS ext_cost
FROM months GROUP BY ALL
"""
