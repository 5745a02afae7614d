"""Where to open stores, send stock and widen the assortment.

These jobs turn the market, stock and sales tables into decisions: sites for new
stores, transfers of idle stock, stores that compete with each other, and
products to order for the demand groups a store does not stock.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treadmark.defaults import DEFAULT_AS_OF
from treadmark.functions.columns import zip5
from treadmark.operators import demand, placement
from treadmark.operators import scorecard as sc
from treadmark.operators.filters import forward_window, latest_snapshot
from treadmark.plans import market, scorecard
from treadmark.sources.tables import Tables

#: Miles from a new store to the ZIPs it can serve.
SITE_DISTANCE = 10


def _active_stores(tables: Tables) -> DataFrame:
    return tables.org_units.where("active").select(*placement.STORE).distinct()


# Queries: (spark, root) -> DataFrame.

def new_store_sites(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF,
                    horizon: int = 3) -> DataFrame:
    """For each client, the five ZIPs where new stores reach most unserved demand."""
    tables = Tables(spark, root)
    units = F.sum(F.round("exp_tires", 2).cast("decimal(18,2)")).alias("units")
    wanted = forward_window(tables.market_demand, as_of, horizon).groupBy("zip_code").agg(units)
    reach = latest_snapshot(tables.zip_radius, as_of).where(
        F.col("distance") == SITE_DISTANCE).select(
        F.col("zip_code").alias("site"), F.explode("zip_array").alias("zip_code"))
    served = tables.market_zip_codes.join(_active_stores(tables), placement.STORE, "left_semi")
    return placement.choose_sites(tables.org_units.select("client_id").distinct(),
                                  served.select("client_id", zip5(F.col("zip_code"))
                                                .alias("zip_code")), reach, wanted)


def stock_transfers(spark: SparkSession, root: str, horizon: int = 3) -> DataFrame:
    """Idle stock to send to stores of the same client that sold out of it.

    Stock is idle when the store sold none of the product in twelve months.
    """
    tables = Tables(spark, root)
    moving = sc.pos_for_horizon(tables.pos_sales, 12).where("store_units > 0")
    offers = (tables.inventory.groupBy(*sc.PAIR)
              .agg(F.floor(F.min("qoh")).cast("long").alias("units")).where("units > 0")
              .join(moving, sc.PAIR, "left_anti"))
    needs = (scorecard.stockout_sellers(spark, root, horizon)
             .join(_active_stores(tables), placement.STORE, "left_semi")
             .groupBy(*sc.PAIR).agg(F.floor(F.max("store_units")).cast("long").alias("units"))
             .where("units > 0"))
    return placement.match_supply(offers, needs, ["client_id", "ipm_id"])


def replenishment_orders(spark: SparkSession, root: str, horizon: int = 3) -> DataFrame:
    """What each active store must order to sell as much again as it just sold.

    Its own stock and planned transfers are used first; orders come in whole sets.
    """
    tables = Tables(spark, root)
    sold = (sc.pos_for_horizon(tables.pos_sales, horizon).where("store_units > 0")
            .join(_active_stores(tables), placement.STORE, "left_semi")
            .select(*sc.PAIR, F.floor("store_units").cast("long").alias("sold_units")))
    stock = tables.inventory.groupBy(*sc.PAIR).agg(
        F.greatest(F.floor(F.min("qoh")), F.lit(0)).cast("long").alias("stock_units"))
    moved = stock_transfers(spark, root, horizon).select("client_id", "ipm_id", F.inline(F.array(
        F.struct(F.col("to_org_unit_id").alias("org_unit_id"), F.col("units")),
        F.struct(F.col("from_org_unit_id").alias("org_unit_id"),
                 (-F.col("units")).alias("units")))))
    moved = moved.groupBy(*sc.PAIR).agg(F.sum("units").alias("transfer_units"))
    costs = scorecard.resolved_prices(spark, root, horizon).groupBy(*sc.PAIR).agg(
        F.max("cost").alias("cost"))
    return placement.order_shortfalls(sold, stock, moved, costs, sc.PAIR)


def store_market_overlap(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF,
                         horizon: int = 3) -> DataFrame:
    """Pairs of a client's stores that draw on the same ZIPs, and by how much."""
    return placement.market_overlap(market.shares(Tables(spark, root), as_of, horizon))


def assortment_proposal(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF,
                        horizon: int = 3) -> DataFrame:
    """Products that sell best around a store, for its largest uncovered groups."""
    tables = Tables(spark, root)
    markets = tables.market_zip_codes.select(
        *placement.STORE, zip5(F.col("zip_code")).alias("zip_code")).distinct()
    return placement.proposed_products(
        market.top_uncovered_demand_groups(spark, root, as_of, horizon), tables.product_master,
        markets, demand.market_sales_lines(tables.txn_lines, as_of, horizon))


# Reference SQL (DuckDB dialect).

STORE_MARKET_OVERLAP_SQL = f"""
WITH s AS (SELECT * FROM ({market.STORE_ZIP_SHARE_SQL})
           WHERE zip_code IS NOT NULL AND units_sold_pct > 0)
SELECT a.client_id, a.org_unit_id AS org_unit_a, b.org_unit_id AS org_unit_b,
       COUNT(*) AS shared_zips, SUM(least(a.units_sold_pct, b.units_sold_pct)) AS overlap
FROM s a JOIN s b ON a.client_id = b.client_id AND a.zip_code = b.zip_code
                 AND a.org_unit_id < b.org_unit_id
GROUP BY ALL
"""

ASSORTMENT_PROPOSAL_SQL = f"""
WITH gaps AS ({market.TOP_UNCOVERED_DEMAND_GROUPS_SQL}),
  near AS (
    SELECT g.client_id, g.org_unit_id, g.group_rank, t.ipm_id, SUM(t.units_sold) AS local_units,
           COUNT(DISTINCT t.org_unit_id) AS selling_stores
    FROM gaps g
    JOIN txn_lines t ON t.date > DATE '2026-08-01' AND t.vendor_id <> 50
    WHERE t.ipm_id IN (SELECT p.ipm_id FROM product_master p WHERE p.size_code = g.size_code
                       AND p.tier = g.tier AND p.tire_type = g.tire_type)
      AND t.customer_zipcode IN (SELECT substr(z.zip_code, 1, 5) FROM market_zip_codes z
                                 WHERE z.client_id = g.client_id AND z.org_unit_id = g.org_unit_id)
    GROUP BY ALL)
SELECT client_id, org_unit_id, group_rank, CAST(n AS INTEGER) AS product_rank, ipm_id, local_units,
       selling_stores
FROM (SELECT *, row_number() OVER (PARTITION BY client_id, org_unit_id, group_rank
                                   ORDER BY local_units DESC, ipm_id) AS n
      FROM near WHERE local_units > 0)
WHERE n <= 3
"""

# Offers and needs as stretches of one line; each pair gets its common part.
STOCK_TRANSFERS_SQL = f"""
WITH offers AS (
    SELECT client_id, org_unit_id, ipm_id, CAST(floor(MIN(qoh)) AS BIGINT) AS n
    FROM inventory i
    WHERE NOT EXISTS (SELECT 1 FROM pos_sales p WHERE p.horizon = 12 AND p.store_units > 0
                      AND p.client_id = i.client_id AND p.org_unit_id = i.org_unit_id
                      AND p.ipm_id = i.ipm_id)
    GROUP BY ALL HAVING n > 0),
  needs AS (
    SELECT DISTINCT client_id, org_unit_id, ipm_id, CAST(floor(store_units) AS BIGINT) AS n
    FROM ({scorecard.STOCKOUT_SELLERS_SQL}) s
    WHERE store_units >= 1 AND EXISTS (SELECT 1 FROM org_units o WHERE o.active
          AND o.client_id = s.client_id AND o.org_unit_id = s.org_unit_id)),
  o AS (SELECT *, SUM(n) OVER w AS upto FROM offers
        WINDOW w AS (PARTITION BY client_id, ipm_id ORDER BY n DESC, org_unit_id
                     ROWS UNBOUNDED PRECEDING)),
  d AS (SELECT *, SUM(n) OVER w AS upto FROM needs
        WINDOW w AS (PARTITION BY client_id, ipm_id ORDER BY n DESC, org_unit_id
                     ROWS UNBOUNDED PRECEDING))
SELECT o.client_id, o.ipm_id, o.org_unit_id AS from_org_unit_id, d.org_unit_id AS to_org_unit_id,
       CAST(least(o.upto, d.upto) - greatest(o.upto - o.n, d.upto - d.n) AS BIGINT) AS units
FROM o JOIN d ON o.client_id = d.client_id AND o.ipm_id = d.ipm_id
             AND o.upto - o.n < d.upto AND d.upto - d.n < o.upto
"""

REPLENISHMENT_ORDERS_SQL = f"""
WITH moves AS ({STOCK_TRANSFERS_SQL}),
  prices AS ({scorecard.RESOLVED_PRICES_SQL}),
  needs AS (
    SELECT client_id, org_unit_id, ipm_id, CAST(floor(store_units) AS BIGINT) AS sold_units,
           CAST(greatest(coalesce((
             SELECT floor(MIN(qoh)) FROM inventory i WHERE i.client_id = p.client_id
             AND i.org_unit_id = p.org_unit_id AND i.ipm_id = p.ipm_id), 0), 0) AS BIGINT)
             AS stock_units,
           CAST(coalesce((SELECT SUM(units) FROM moves m WHERE m.client_id = p.client_id
                          AND m.ipm_id = p.ipm_id AND m.to_org_unit_id = p.org_unit_id), 0)
                - coalesce((SELECT SUM(units) FROM moves m WHERE m.client_id = p.client_id
                            AND m.ipm_id = p.ipm_id AND m.from_org_unit_id = p.org_unit_id), 0)
                AS BIGINT) AS transfer_units,
           (SELECT MAX(cost) FROM prices r WHERE r.client_id = p.client_id
            AND r.org_unit_id = p.org_unit_id AND r.ipm_id = p.ipm_id) AS cost
    FROM pos_sales p
    WHERE horizon = 3 AND store_units > 0
      AND EXISTS (SELECT 1 FROM org_units o WHERE o.active AND o.client_id = p.client_id
                  AND o.org_unit_id = p.org_unit_id)),
  short AS (SELECT *, sold_units - stock_units - transfer_units AS short_units FROM needs)
SELECT client_id, org_unit_id, ipm_id, sold_units, stock_units, transfer_units, short_units,
       CAST(ceil(short_units / 4.0) * 4 AS BIGINT) AS order_units,
       ceil(short_units / 4.0) * 4 * cost AS order_cost
FROM short WHERE short_units > 0
"""
