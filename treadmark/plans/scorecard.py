"""Store scorecard job, its price and measure steps, and the reports on it.

``store_summary`` publishes one dated row per active, eligible store:
market coverage, sales, profit, inventory cost, GMROI, turns, margins and
markups. The table is partitioned by ``snapshot_date`` and ``horizon``; a
run for a client scope replaces only that scope's rows of its slice.
"""

from __future__ import annotations

import posixpath
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from treadmark import schemas
from treadmark.defaults import DEFAULT_AS_OF, SCORECARD_HORIZONS
from treadmark.functions.columns import positive_ratio
from treadmark.operators import scorecard as sc
from treadmark.plans.market import (
    _BLEND, _market_sales_sql, compute_market_sales, coverage_of, publish_market_sales,
)
from treadmark.sources.sinks import (
    is_published, read_published, replace_snapshot_slice, replace_table,
)
from treadmark.sources.tables import Tables

SCORECARD_TABLE = "store_summary_data"
CASCADE_TABLE = "store_summary_cascade"
RUNS_TABLE = "store_summary_runs"


def store_measures(tables: Tables, horizon: int = 3, price_mode: str = "as_written",
                   client_filter: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Eligible stores and the measure rows of their store-product pairs."""
    eligible = sc.eligible_stores(tables.org_units, tables.demo_units, client_filter)
    pos = sc.pos_for_horizon(tables.pos_sales, horizon)
    pairs = sc.store_product_pairs(eligible, tables.product_master, pos, tables.inventory)
    attached = sc.attach_stock_and_prices(pairs, pos, tables.inventory, tables.price_book)
    return eligible, sc.stock_gated_measures(sc.priced_pairs(attached, price_mode))


def compute_store_summary(tables: Tables, market: DataFrame, as_of: date = DEFAULT_AS_OF,
                          horizon: int = 3, price_mode: str = "as_written",
                          client_filter: Column | None = None) -> DataFrame:
    """Scorecard rows of one horizon from the allocation ``market``."""
    eligible, measures = store_measures(tables, horizon, price_mode, client_filter)
    totals = sc.store_totals(measures, eligible)
    labelled = sc.label_stores(totals, tables.org_units, coverage_of(tables, market))
    return (sc.kpi_ratios(labelled)
            .withColumns({"snapshot_date": F.lit(as_of),
                          "horizon": F.lit(horizon).cast("long")})
            .to(schemas.STORE_SUMMARY))


def _slice_dir(path: str, as_of: date, horizon: int) -> str:
    return posixpath.join(path, f"snapshot_date={as_of.isoformat()}", f"horizon={horizon}")


def read_slice(spark: SparkSession, path: str, as_of: date, horizon: int,
               client_filter: Column | None = None) -> DataFrame:
    """Rows of one published slice, limited to a client scope if given."""
    data = schemas.StructType([f for f in schemas.STORE_SUMMARY.fields
                               if f.name not in ("snapshot_date", "horizon")])
    rows = read_published(spark, _slice_dir(path, as_of, horizon), data)
    if client_filter is not None:
        rows = rows.where(F.coalesce(client_filter, F.lit(False)))
    return (rows.withColumns({"snapshot_date": F.lit(as_of),
                              "horizon": F.lit(horizon).cast("long")})
            .to(schemas.STORE_SUMMARY))


def publish_store_summary(tables: Tables, as_of: date = DEFAULT_AS_OF, horizon: int = 3,
                          client_filter: Column | None = None,
                          price_mode: str = "as_written",
                          table: str = SCORECARD_TABLE) -> DataFrame:
    """Publish the allocation, then refresh this scope's scorecard slice.

    Returns the slice rows of the scope as published.
    """
    market = publish_market_sales(tables, as_of, horizon)
    result = compute_store_summary(tables, market, as_of, horizon, price_mode, client_filter)
    path = tables.output_path(table)
    replace_snapshot_slice(result, path, schemas.STORE_SUMMARY, as_of, horizon, client_filter)
    return read_slice(tables.spark, path, as_of, horizon, client_filter)


def _run_marker(tables: Tables, as_of: date, horizon: int) -> str:
    """Where a finished run is noted. The folder names the state of the inputs,
    so a run over changed inputs is not taken for finished."""
    return posixpath.join(_slice_dir(tables.output_path(RUNS_TABLE), as_of, horizon),
                          f"inputs={tables.input_digest()}")


def run_all_horizons(tables: Tables, as_of: date = DEFAULT_AS_OF,
                     horizons: tuple[int, ...] = SCORECARD_HORIZONS,
                     resume: bool = True) -> DataFrame:
    """Nightly run: allocation then scorecard for each horizon, one snapshot.

    Each horizon's slice is replaced whole and then marked finished, so a
    run resumed after a stop skips finished horizons and redoes the rest.
    Changed inputs make every horizon due again.
    """
    spark = tables.spark
    for horizon in horizons:
        marker = _run_marker(tables, as_of, horizon)
        if resume and is_published(spark, marker):
            continue
        publish_store_summary(tables, as_of, horizon)
        replace_table(spark.range(1).select(F.current_timestamp().alias("finished_at")), marker)
    path = tables.output_path(SCORECARD_TABLE)
    slices = [read_slice(spark, path, as_of, h) for h in horizons]
    result = slices[0]
    for other in slices[1:]:
        result = result.unionByName(other)
    return result


# Queries: (spark, root) -> DataFrame.

def eligible_stores(spark: SparkSession, root: str) -> DataFrame:
    """Org units that get a scorecard."""
    tables = Tables(spark, root)
    return sc.eligible_stores(tables.org_units, tables.demo_units)


def reward_adjusted_profit(spark: SparkSession, root: str, horizon: int = 3) -> DataFrame:
    """POS profit per store and product with the back-end reward added."""
    tables = Tables(spark, root)
    return sc.reward_adjusted_profit(sc.pos_for_horizon(tables.pos_sales, horizon),
                                     tables.product_master,
                                     tables.backend_rewards).drop("store_units")


def brand_reward_value(spark: SparkSession, root: str, horizon: int = 3) -> DataFrame:
    """Total back-end reward each client earns per brand."""
    tables = Tables(spark, root)
    adjusted = sc.reward_adjusted_profit(sc.pos_for_horizon(tables.pos_sales, horizon),
                                         tables.product_master, tables.backend_rewards)
    reward = F.col("adjusted_profit") - F.coalesce(F.col("store_profit"), F.lit(0.0))
    return (adjusted.groupBy("client_id", "mfg_name")
            .agg(F.sum(reward).alias("reward_value"), F.count(F.lit(1)).alias("pos_rows")))


def _attached(tables: Tables, horizon: int) -> DataFrame:
    eligible = sc.eligible_stores(tables.org_units, tables.demo_units)
    pos = sc.pos_for_horizon(tables.pos_sales, horizon)
    pairs = sc.store_product_pairs(eligible, tables.product_master, pos, tables.inventory)
    return sc.attach_stock_and_prices(pairs, pos, tables.inventory, tables.price_book)


def resolved_prices(spark: SparkSession, root: str, horizon: int = 3) -> DataFrame:
    """Unit cost and retail per store-product pair under the full fallback."""
    return sc.resolve_prices(_attached(Tables(spark, root), horizon))


def price_source_mix(spark: SparkSession, root: str, horizon: int = 3) -> DataFrame:
    """How often each price level supplies cost and retail."""
    resolved = sc.resolve_prices(_attached(Tables(spark, root), horizon))
    stacked = resolved.select(F.explode(F.array(
        F.struct(F.lit("cost").alias("price"), F.col("cost_source").alias("source")),
        F.struct(F.lit("retail").alias("price"), F.col("retail_source").alias("source")),
    )).alias("p")).select("p.price", "p.source")
    return stacked.groupBy("price", "source").agg(F.count(F.lit(1)).alias("pair_rows"))


def store_product_measures(spark: SparkSession, root: str, horizon: int = 3) -> DataFrame:
    """Fourteen stock-gated measures per store-product pair row."""
    _, measures = store_measures(Tables(spark, root), horizon)
    return measures.drop("mfg_name")


def store_measure_totals(spark: SparkSession, root: str, horizon: int = 3) -> DataFrame:
    """The fourteen measures summed per eligible store, idle stores with zeros."""
    eligible, measures = store_measures(Tables(spark, root), horizon)
    return sc.store_totals(measures, eligible)


def store_summary(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF,
                  horizon: int = 3, client_filter: Column | None = None) -> DataFrame:
    """Publish and return the dated scorecard slice."""
    return publish_store_summary(Tables(spark, root), as_of, horizon, client_filter)


def store_summary_cascade(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF,
                          horizon: int = 3, client_filter: Column | None = None) -> DataFrame:
    """The scorecard priced with the full store-POS-product-style-brand fallback."""
    return publish_store_summary(Tables(spark, root), as_of, horizon, client_filter,
                                 price_mode="cascade", table=CASCADE_TABLE)


def scorecard_all_horizons(spark: SparkSession, root: str,
                           as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Nightly snapshot for horizons 3, 6 and 12."""
    rows = run_all_horizons(Tables(spark, root), as_of)
    return rows.select("snapshot_date", "client_id", "org_unit_id", "store_name",
                       "market_coverage", "sales_inventory", "sales_total",
                       "profit_inventory", "profit_total", "inventory_cost",
                       "gmroi_units", "turns_units", "horizon")


def _summary(spark: SparkSession, root: str, as_of: date, horizon: int) -> DataFrame:
    tables = Tables(spark, root)
    return compute_store_summary(tables, compute_market_sales(tables, as_of, horizon),
                                 as_of, horizon)


def brand_scorecard(spark: SparkSession, root: str, horizon: int = 3) -> DataFrame:
    """Scorecard measures per client and brand, with brand GMROI and margin."""
    _, measures = store_measures(Tables(spark, root), horizon)
    sums = ["sales_total", "sales_inventory", "profit_total", "profit_inventory",
            "inventory_cost", "retail_total"]
    selling = F.when(F.col("sales_total") > 0, F.col("org_unit_id"))
    return (measures.groupBy("client_id", "mfg_name")
            .agg(F.countDistinct(selling).alias("stores"), *[F.sum(c).alias(c) for c in sums])
            .withColumns({
                "gmroi": positive_ratio(F.col("profit_inventory"), F.col("inventory_cost")),
                "margin_total_pct": positive_ratio(F.col("profit_total"), F.col("retail_total")),
            }))


def parent_unit_rollup(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF,
                       horizon: int = 3) -> DataFrame:
    """Store scorecards rolled up to their parent org unit."""
    summary = _summary(spark, root, as_of, horizon)
    parents = Tables(spark, root).org_units.select("client_id", "org_unit_id", "parent_id")
    sums = ["sales_total", "sales_inventory", "profit_total", "profit_inventory",
            "inventory_cost", "unit_count"]
    return (summary.join(parents, ["client_id", "org_unit_id"])
            .groupBy("client_id", "parent_id")
            .agg(F.count(F.lit(1)).alias("stores"), *[F.sum(c).alias(c) for c in sums],
                 F.avg("market_coverage").alias("market_coverage"))
            .withColumns({
                "gmroi_units": positive_ratio(F.col("profit_inventory"), F.col("inventory_cost")),
                "turns_units": positive_ratio(F.col("sales_inventory"), F.col("unit_count")),
            }))


def client_scorecard_totals(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF,
                            horizon: int = 3) -> DataFrame:
    """One summary line per client over its store scorecards."""
    summary = _summary(spark, root, as_of, horizon)
    sums = ["sales_total", "profit_total", "profit_inventory", "inventory_cost"]
    return (summary.groupBy("client_id")
            .agg(F.count(F.lit(1)).alias("stores"),
                 F.count(F.when(F.col("sales_total") == 0, F.lit(1))).alias("idle_stores"),
                 *[F.sum(c).alias(c) for c in sums],
                 F.avg("market_coverage").alias("market_coverage"))
            .withColumn("gmroi_units",
                        positive_ratio(F.col("profit_inventory"), F.col("inventory_cost"))))


def store_profit_rank(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF,
                      horizon: int = 3) -> DataFrame:
    """League table: each client's stores ranked by profit, with GMROI rank."""
    summary = _summary(spark, root, as_of, horizon)
    client = Window.partitionBy("client_id")
    return summary.select(
        "client_id", "org_unit_id", "profit_total",
        F.rank().over(client.orderBy(F.col("profit_total").desc())).alias("profit_rank"),
        "gmroi_units",
        F.rank().over(client.orderBy(F.col("gmroi_units").desc())).alias("gmroi_rank"),
        F.count(F.lit(1)).over(client).alias("stores_in_client"))


def stockout_sellers(spark: SparkSession, root: str, horizon: int = 3) -> DataFrame:
    """Products a store sold over the horizon but has no stock of now."""
    tables = Tables(spark, root)
    sold = sc.pos_for_horizon(tables.pos_sales, horizon).where(F.col("store_units") > 0)
    stock = (tables.inventory.groupBy(*sc.PAIR)
             .agg(F.max(F.coalesce(F.col("qoh") > 0, F.lit(False))).alias("in_stock"))
             .withColumn("has_stock_record", F.lit(True)))
    return (sold.join(stock, sc.PAIR, "left")
            .where(~F.coalesce(F.col("in_stock"), F.lit(False)))
            .select(*sc.PAIR, "store_units",
                    F.coalesce(F.col("has_stock_record"), F.lit(False))
                    .alias("has_stock_record")))


def dead_stock_value(spark: SparkSession, root: str, horizon: int = 12) -> DataFrame:
    """Stock on hand that sold nothing over the last twelve months, at store cost."""
    tables = Tables(spark, root)
    sold = (sc.pos_for_horizon(tables.pos_sales, horizon)
            .where(F.col("store_units") > 0).select(*sc.PAIR))
    store_cost = (tables.price_book.where(F.col("price_level") == "store")
                  .select(*sc.PAIR, F.col("cost").alias("unit_cost")))
    dead = (tables.inventory.where(F.col("qoh") > 0)
            .join(sold, sc.PAIR, "left_anti")
            .join(store_cost, sc.PAIR, "left"))
    return (dead.groupBy("client_id", "org_unit_id")
            .agg(F.count(F.lit(1)).alias("dead_skus"), F.sum("qoh").alias("dead_units"),
                 F.coalesce(F.sum(F.col("qoh") * F.col("unit_cost")), F.lit(0.0))
                 .alias("dead_value")))


# Reference SQL (DuckDB dialect) at the default run date and horizon 3. The
# pairs are formed as the dense store-by-catalog product, the form the sparse
# Spark plan must agree with.

def _measures_sql(horizon: int, cascade: bool) -> str:
    if cascade:
        cost = "COALESCE(sp.cost, s.cost, pp.cost, sy.cost, b.cost, 0)"
        retail = "COALESCE(sp.retail, s.retail, pp.retail, sy.retail, b.retail, 0)"
    else:
        cost = "COALESCE(sp.cost, COALESCE(s.cost, 0))"
        retail = "COALESCE(sp.retail, COALESCE(s.retail, 0))"
    return f"""
  elig AS (
    SELECT DISTINCT client_id, org_unit_id FROM org_units
    WHERE parent_id IS NOT NULL
      AND ((vendor_id IS NOT NULL AND vendor_id <> 50)
           OR org_unit_id IN (SELECT demo_org_unit_id FROM demo_units))),
  pos AS (SELECT * FROM pos_sales WHERE horizon = {horizon}),
  dense AS (
    SELECT e.client_id, e.org_unit_id, p.ipm_id, p.style, p.mfg_name
    FROM elig e CROSS JOIN product_master p),
  pairs AS (
    SELECT * FROM dense d
    WHERE EXISTS (SELECT 1 FROM pos s WHERE s.client_id = d.client_id
                  AND s.org_unit_id = d.org_unit_id AND s.ipm_id = d.ipm_id)
       OR EXISTS (SELECT 1 FROM inventory i WHERE i.client_id = d.client_id
                  AND i.org_unit_id = d.org_unit_id AND i.ipm_id = d.ipm_id)),
  joined AS (
    SELECT pr.client_id, pr.org_unit_id, pr.ipm_id, pr.mfg_name,
           COALESCE(s.store_units, 0) AS u, {cost} AS c, {retail} AS r,
           i.qoh, i.avg_qoh,
           sp.cost AS store_cost, s.cost AS pos_cost, pp.cost AS product_cost,
           sy.cost AS style_cost, b.cost AS brand_cost,
           sp.retail AS store_retail, s.retail AS pos_retail, pp.retail AS product_retail,
           sy.retail AS style_retail, b.retail AS brand_retail
    FROM pairs pr
    LEFT JOIN pos s ON s.client_id = pr.client_id AND s.org_unit_id = pr.org_unit_id
                   AND s.ipm_id = pr.ipm_id
    LEFT JOIN inventory i ON i.client_id = pr.client_id AND i.org_unit_id = pr.org_unit_id
                         AND i.ipm_id = pr.ipm_id
    LEFT JOIN (SELECT * FROM price_book WHERE price_level = 'store') sp
           ON sp.client_id = pr.client_id AND sp.org_unit_id = pr.org_unit_id
          AND sp.ipm_id = pr.ipm_id
    LEFT JOIN (SELECT * FROM price_book WHERE price_level = 'product') pp
           ON pp.ipm_id = pr.ipm_id
    LEFT JOIN (SELECT * FROM price_book WHERE price_level = 'style') sy
           ON sy.style = pr.style AND sy.mfg_name = pr.mfg_name
    LEFT JOIN (SELECT * FROM price_book WHERE price_level = 'brand') b
           ON b.mfg_name = pr.mfg_name),
  meas AS (
    SELECT client_id, org_unit_id, ipm_id, mfg_name,
           u AS sales_total,
           CASE WHEN avg_qoh > 0 THEN u ELSE 0 END AS sales_inventory,
           u * (r - c) AS profit_total,
           CASE WHEN avg_qoh > 0 THEN u * (r - c) ELSE 0 END AS profit_inventory,
           u * c AS cost_total,
           CASE WHEN avg_qoh > 0 THEN u * c ELSE 0 END AS cost_inventory,
           u * r AS retail_total,
           CASE WHEN avg_qoh > 0 THEN u * r ELSE 0 END AS retail_inventory,
           CASE WHEN avg_qoh > 0 THEN c * avg_qoh ELSE 0 END AS inventory_cost,
           CASE WHEN avg_qoh > 0 THEN c * 4 ELSE 0 END AS set_cost,
           CASE WHEN qoh > 0 THEN qoh ELSE 0 END AS unit_count,
           CASE WHEN avg_qoh > 0 THEN avg_qoh ELSE 0 END AS avg_unit_count,
           CAST(CASE WHEN qoh > 0 THEN 1 ELSE 0 END AS BIGINT) AS sku_count,
           CAST(CASE WHEN avg_qoh > 0 THEN 1 ELSE 0 END AS BIGINT) AS avg_sku_count
    FROM joined),
  sums AS (
    SELECT client_id, org_unit_id,
           SUM(sales_total) AS sales_total, SUM(sales_inventory) AS sales_inventory,
           SUM(profit_total) AS profit_total, SUM(profit_inventory) AS profit_inventory,
           SUM(cost_total) AS cost_total, SUM(cost_inventory) AS cost_inventory,
           SUM(retail_total) AS retail_total, SUM(retail_inventory) AS retail_inventory,
           SUM(inventory_cost) AS inventory_cost, SUM(set_cost) AS set_cost,
           SUM(unit_count) AS unit_count, SUM(avg_unit_count) AS avg_unit_count,
           SUM(sku_count) AS sku_count, SUM(avg_sku_count) AS avg_sku_count
    FROM meas GROUP BY client_id, org_unit_id),
  totals AS (
    SELECT e.client_id, e.org_unit_id,
           COALESCE(sales_total, 0)::DOUBLE AS sales_total,
           COALESCE(sales_inventory, 0)::DOUBLE AS sales_inventory,
           COALESCE(profit_total, 0)::DOUBLE AS profit_total,
           COALESCE(profit_inventory, 0)::DOUBLE AS profit_inventory,
           COALESCE(cost_total, 0)::DOUBLE AS cost_total,
           COALESCE(cost_inventory, 0)::DOUBLE AS cost_inventory,
           COALESCE(retail_total, 0)::DOUBLE AS retail_total,
           COALESCE(retail_inventory, 0)::DOUBLE AS retail_inventory,
           COALESCE(inventory_cost, 0)::DOUBLE AS inventory_cost,
           COALESCE(set_cost, 0)::DOUBLE AS set_cost,
           COALESCE(unit_count, 0)::DOUBLE AS unit_count,
           COALESCE(avg_unit_count, 0)::DOUBLE AS avg_unit_count,
           COALESCE(sku_count, 0)::BIGINT AS sku_count,
           COALESCE(avg_sku_count, 0)::BIGINT AS avg_sku_count
    FROM elig e LEFT JOIN sums USING (client_id, org_unit_id))"""


def _ratio(n: str, d: str) -> str:
    return f"CASE WHEN {d} > 0 THEN {n} / {d} ELSE 0 END::DOUBLE"


def _summary_sql(horizon: int, cascade: bool, sales_since: str, demand_filter: str) -> str:
    market = _market_sales_sql(f"date > DATE '{sales_since}'", demand_filter)
    return market + _BLEND + "," + _measures_sql(horizon, cascade) + f""",
  summary AS (
    SELECT DATE '2026-11-01' AS snapshot_date, t.client_id, t.org_unit_id,
           o.name AS store_name, COALESCE(c.market_coverage, 0)::DOUBLE AS market_coverage,
           t.sales_inventory, t.sales_total,
           {_ratio("t.sales_inventory", "t.sales_total")} AS sales_pct,
           t.profit_inventory, t.profit_total,
           {_ratio("t.profit_inventory", "t.profit_total")} AS profit_pct,
           t.inventory_cost, t.unit_count, t.avg_unit_count,
           {_ratio("t.profit_inventory", "t.inventory_cost")} AS gmroi_units,
           {_ratio("t.sales_inventory", "t.unit_count")} AS turns_units,
           t.sku_count, t.avg_sku_count,
           {_ratio("t.profit_inventory", "t.set_cost")} AS gmroi_skus,
           {_ratio("t.sales_inventory", "(4 * t.sku_count)")} AS turns_skus,
           {_ratio("t.profit_inventory", "t.sales_inventory")} AS margin_inventory,
           {_ratio("t.profit_inventory", "t.retail_inventory")} AS margin_inventory_pct,
           {_ratio("t.profit_inventory", "t.cost_inventory")} AS markup_inventory_pct,
           {_ratio("t.profit_total", "t.sales_total")} AS margin_total,
           {_ratio("t.profit_total", "t.retail_total")} AS margin_total_pct,
           {_ratio("t.profit_total", "t.cost_total")} AS markup_total_pct,
           CAST({horizon} AS BIGINT) AS horizon
    FROM totals t
    JOIN org_units o ON o.client_id = t.client_id AND o.org_unit_id = t.org_unit_id AND o.active
    LEFT JOIN coverage c ON c.client_id = t.client_id AND c.org_unit_id = t.org_unit_id)"""


_FORWARD_3 = "d.date BETWEEN DATE '2026-12-01' AND DATE '2027-02-28'"
_SUMMARY_3 = _summary_sql(3, False, "2026-08-01", _FORWARD_3)

ELIGIBLE_STORES_SQL = """
SELECT DISTINCT client_id, org_unit_id FROM org_units
WHERE parent_id IS NOT NULL
  AND ((vendor_id IS NOT NULL AND vendor_id <> 50)
       OR org_unit_id IN (SELECT demo_org_unit_id FROM demo_units))
"""

_REWARDS = """
WITH adj AS (
  SELECT s.client_id, s.org_unit_id, s.ipm_id, p.mfg_name, r.reward_mode, s.store_profit,
         COALESCE(CASE WHEN r.reward_mode = 'dollars'
                         THEN s.store_profit + s.store_units * r.reward_value
                       WHEN r.reward_mode = 'percent'
                         THEN s.store_profit * (1 + r.reward_value / 100)
                       ELSE s.store_profit END, 0)::DOUBLE AS adjusted_profit
  FROM pos_sales s
  JOIN product_master p ON p.ipm_id = s.ipm_id
  LEFT JOIN backend_rewards r ON r.client_id = s.client_id AND r.mfg_name = p.mfg_name
  WHERE s.horizon = 3)"""

REWARD_ADJUSTED_PROFIT_SQL = _REWARDS + "\nSELECT * FROM adj\n"

BRAND_REWARD_VALUE_SQL = _REWARDS + """
SELECT client_id, mfg_name, SUM(adjusted_profit - COALESCE(store_profit, 0)) AS reward_value,
       COUNT(*) AS pos_rows
FROM adj GROUP BY client_id, mfg_name
"""

_MEASURES_3 = "WITH " + _measures_sql(3, False)
_CASCADE_3 = "WITH " + _measures_sql(3, True)

_SOURCE = """CASE WHEN store_{k} IS NOT NULL THEN 'store' WHEN pos_{k} IS NOT NULL THEN 'pos'
                  WHEN product_{k} IS NOT NULL THEN 'product'
                  WHEN style_{k} IS NOT NULL THEN 'style'
                  WHEN brand_{k} IS NOT NULL THEN 'brand' ELSE 'none' END"""

RESOLVED_PRICES_SQL = _CASCADE_3 + f"""
SELECT client_id, org_unit_id, ipm_id, c AS cost, {_SOURCE.format(k="cost")} AS cost_source,
       r AS retail, {_SOURCE.format(k="retail")} AS retail_source
FROM joined
"""

PRICE_SOURCE_MIX_SQL = _CASCADE_3 + f""",
  resolved AS (SELECT {_SOURCE.format(k="cost")} AS cs, {_SOURCE.format(k="retail")} AS rs
               FROM joined)
SELECT 'cost' AS price, cs AS source, COUNT(*) AS pair_rows FROM resolved GROUP BY cs
UNION ALL
SELECT 'retail' AS price, rs AS source, COUNT(*) AS pair_rows FROM resolved GROUP BY rs
"""

STORE_PRODUCT_MEASURES_SQL = _MEASURES_3 + """
SELECT * EXCLUDE (mfg_name) FROM meas
"""

STORE_MEASURE_TOTALS_SQL = _MEASURES_3 + """
SELECT * FROM totals
"""

STORE_SUMMARY_SQL = _SUMMARY_3 + "\nSELECT * FROM summary\n"

STORE_SUMMARY_CASCADE_SQL = (_summary_sql(3, True, "2026-08-01", _FORWARD_3)
                             + "\nSELECT * FROM summary\n")

SCORECARD_ALL_HORIZONS_SQL = " UNION ALL ".join(
    f"SELECT * FROM ({_summary_sql(h, False, since, dem)} "
    "SELECT snapshot_date, client_id, org_unit_id, store_name, market_coverage, "
    "sales_inventory, sales_total, profit_inventory, profit_total, inventory_cost, "
    "gmroi_units, turns_units, horizon FROM summary)"
    for h, since, dem in [
        (3, "2026-08-01", _FORWARD_3),
        (6, "2026-05-01", "d.date BETWEEN DATE '2026-12-01' AND DATE '2027-05-31'"),
        (12, "2025-11-01", "TRUE"),
    ])

BRAND_SCORECARD_SQL = _MEASURES_3 + f"""
SELECT client_id, mfg_name,
       COUNT(DISTINCT CASE WHEN sales_total > 0 THEN org_unit_id END) AS stores,
       SUM(sales_total) AS sales_total, SUM(sales_inventory) AS sales_inventory,
       SUM(profit_total) AS profit_total, SUM(profit_inventory) AS profit_inventory,
       SUM(inventory_cost) AS inventory_cost, SUM(retail_total) AS retail_total,
       {_ratio("SUM(profit_inventory)", "SUM(inventory_cost)")} AS gmroi,
       {_ratio("SUM(profit_total)", "SUM(retail_total)")} AS margin_total_pct
FROM meas GROUP BY client_id, mfg_name
"""

PARENT_UNIT_ROLLUP_SQL = _SUMMARY_3 + f"""
SELECT s.client_id, o.parent_id, COUNT(*) AS stores,
       SUM(sales_total) AS sales_total, SUM(sales_inventory) AS sales_inventory,
       SUM(profit_total) AS profit_total, SUM(profit_inventory) AS profit_inventory,
       SUM(inventory_cost) AS inventory_cost, SUM(unit_count) AS unit_count,
       {_ratio("SUM(profit_inventory)", "SUM(inventory_cost)")} AS gmroi_units,
       {_ratio("SUM(sales_inventory)", "SUM(unit_count)")} AS turns_units,
       AVG(market_coverage) AS market_coverage
FROM summary s JOIN org_units o ON o.client_id = s.client_id AND o.org_unit_id = s.org_unit_id
GROUP BY s.client_id, o.parent_id
"""

CLIENT_SCORECARD_TOTALS_SQL = _SUMMARY_3 + f"""
SELECT client_id, COUNT(*) AS stores, COUNT(*) FILTER (WHERE sales_total = 0) AS idle_stores,
       SUM(sales_total) AS sales_total, SUM(profit_total) AS profit_total,
       SUM(profit_inventory) AS profit_inventory, SUM(inventory_cost) AS inventory_cost,
       {_ratio("SUM(profit_inventory)", "SUM(inventory_cost)")} AS gmroi_units,
       AVG(market_coverage) AS market_coverage
FROM summary GROUP BY client_id
"""

STORE_PROFIT_RANK_SQL = _SUMMARY_3 + """
SELECT client_id, org_unit_id, profit_total,
       CAST(1 + (SELECT COUNT(*) FROM summary b WHERE b.client_id = a.client_id
                 AND b.profit_total > a.profit_total) AS INTEGER) AS profit_rank,
       gmroi_units,
       CAST(1 + (SELECT COUNT(*) FROM summary b WHERE b.client_id = a.client_id
                 AND b.gmroi_units > a.gmroi_units) AS INTEGER) AS gmroi_rank,
       (SELECT COUNT(*) FROM summary b WHERE b.client_id = a.client_id) AS stores_in_client
FROM summary a
"""

STOCKOUT_SELLERS_SQL = """
SELECT s.client_id, s.org_unit_id, s.ipm_id, s.store_units,
       EXISTS (SELECT 1 FROM inventory i WHERE i.client_id = s.client_id
               AND i.org_unit_id = s.org_unit_id AND i.ipm_id = s.ipm_id) AS has_stock_record
FROM pos_sales s
WHERE s.horizon = 3 AND s.store_units > 0
  AND NOT EXISTS (SELECT 1 FROM inventory i WHERE i.client_id = s.client_id
                  AND i.org_unit_id = s.org_unit_id AND i.ipm_id = s.ipm_id AND i.qoh > 0)
"""

DEAD_STOCK_VALUE_SQL = """
SELECT i.client_id, i.org_unit_id, COUNT(*) AS dead_skus, SUM(i.qoh) AS dead_units,
       COALESCE(SUM(i.qoh * p.cost), 0) AS dead_value
FROM inventory i
LEFT JOIN (SELECT * FROM price_book WHERE price_level = 'store') p
       ON p.client_id = i.client_id AND p.org_unit_id = i.org_unit_id AND p.ipm_id = i.ipm_id
WHERE i.qoh > 0
  AND NOT EXISTS (SELECT 1 FROM pos_sales s WHERE s.horizon = 12 AND s.store_units > 0
                  AND s.client_id = i.client_id AND s.org_unit_id = i.org_unit_id
                  AND s.ipm_id = i.ipm_id)
GROUP BY i.client_id, i.org_unit_id
"""
