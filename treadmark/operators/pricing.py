"""Area price index: volume-weighted unit price and margin around each ZIP.

Sales lines are sent once between tasks, to one that has all sales of their
product around the centres of a three-digit ZIP area. There they are reduced to
one row per (customer ZIP, store, product) and lookback, and copied to every
centre ZIP whose radius holds the customer ZIP. Inside each price group a row's
weight is its share of the group's units; where one row reaches 20% of a group of
five or more, such rows are capped at 20% and every other row gets an equal share, once.
Groups sold by fewer than five distinct stores are suppressed.

All lookbacks of a run date are computed by one plan.
Their bounds cut the calendar into bands; sales are summed once per band, and
each lookback adds up the bands that it spans.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from treadmark.defaults import EXCLUDED_PRICE_VENDOR
from treadmark.functions.columns import shift_months, zip3_number
from treadmark.operators.filters import exclude_vendors

PRICE_KEYS = ["customer_zipcode", "org_unit_id", "mfg_name", "size_code", "ipm_id",
              "market_insights_tire_type"]
GROUP_KEYS = ["zip_code", "zip3", "mfg_name", "ipm_id", "distance", "size_code"]
# Sales lines whose copies around all centre ZIPs one task can sort in memory.
LINES_PER_TASK = 50_000
DOMINANT_SHARE = 0.2
MIN_ROWS = 5
MIN_STORES = 5


def _null_date() -> Column:
    return F.lit(None).cast("date")


def tag_periods(txn: DataFrame, as_ofs: Sequence[date], lookbacks: Sequence[int],
                bounded: bool = False) -> DataFrame:
    """One row per sales line and (``as_of``, ``month_period``) it falls in.

    A line belongs to lookback L of run date ``a`` when it is dated after
    ``a`` minus L months and, if ``bounded``, before ``a``. The widest bounds
    are applied first as plain filters so that they reach the scan.
    """
    periods = []
    for as_of in as_ofs:
        for months in lookbacks:
            periods.append(F.struct(
                F.lit(as_of).alias("as_of"), F.lit(months).cast("long").alias("month_period"),
                F.lit(shift_months(as_of, -months)).alias("since"),
                (F.lit(as_of) if bounded else _null_date()).alias("until")))
    earliest = min(shift_months(a, -m) for a in as_ofs for m in lookbacks)
    rows = txn.where(F.col("date") > F.lit(earliest))
    if bounded:
        rows = rows.where(F.col("date") < F.lit(max(as_ofs)))
    day = F.col("date")
    hits = F.filter(F.array(*periods),
                    lambda p: (day > p["since"]) & (p["until"].isNull() | (day < p["until"])))
    return (rows.withColumn("period", F.explode(hits))
            .withColumns({"as_of": F.col("period.as_of"),
                          "month_period": F.col("period.month_period")})
            .drop("period"))


def band_totals(txn: DataFrame, as_ofs: Sequence[date], lookbacks: Sequence[int],
                bounded: bool = False, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Sales of each customer ZIP, store and product (and ``extra_keys``) summed per
    (``as_of``, ``month_period``), with the bounds of :func:`tag_periods`.

    Between two neighbouring bounds all lines belong to the same lookbacks, so
    lines are summed within these bands first. Only the sums are repeated for
    every lookback that holds their band.
    """
    def last_day_before(as_of: date) -> date:
        return as_of - timedelta(days=1)

    starts = {shift_months(a, -m) for a in as_ofs for m in lookbacks}
    bounds = sorted(starts | ({last_day_before(a) for a in as_ofs} if bounded else set()))
    rows = txn.where(F.col("date") > F.lit(bounds[0]))
    if bounded:
        rows = rows.where(F.col("date") < F.lit(max(as_ofs)))
    # Band k holds the days after bound k, up to the next one.
    band = reduce(lambda found, k: found.when(F.col("date") > F.lit(bounds[k]), k),
                  reversed(range(len(bounds) - 1)),
                  F.when(F.col("date") > F.lit(bounds[-1]), len(bounds) - 1))
    sums = (rows.withColumn("band", band)
            .groupBy("band", *extra_keys, "customer_zipcode", "org_unit_id", "ipm_id")
            .agg(F.sum("units_sold").alias("units_sold"), F.sum("ext_retail").alias("ext_retail"),
                 F.sum("ext_cost").alias("ext_cost"), F.count("date").alias("observations")))
    periods = [F.struct(F.lit(a).alias("as_of"), F.lit(m).cast("long").alias("month_period"),
                        F.lit(bounds.index(shift_months(a, -m))).alias("first"),
                        F.lit(bounds.index(last_day_before(a)) if bounded else len(bounds))
                        .alias("end"))
               for a in as_ofs for m in lookbacks]
    spans = F.filter(F.array(*periods), lambda p: (p["first"] <= F.col("band"))
                     & (F.col("band") < p["end"]))
    return (sums.withColumn("period", F.explode(spans))
            .groupBy("period.as_of", "period.month_period", *extra_keys, "customer_zipcode",
                     "org_unit_id", "ipm_id")
            .agg(*[F.sum(c).alias(c) for c in ("units_sold", "ext_retail", "ext_cost",
                                               "observations")]))


def price_sales(txn: DataFrame) -> DataFrame:
    """Sales lines from vendors that count for prices."""
    return exclude_vendors(txn, [EXCLUDED_PRICE_VENDOR])


def enrich_products(sales: DataFrame, products: DataFrame, tire_types: DataFrame) -> DataFrame:
    """Adds brand, size and reporting tire type; unknown products keep NULLs.

    Both lookups are left joins, so a repeated key repeats the sale.
    """
    catalog = products.select("ipm_id", "mfg_name", "size_code", "tire_type")
    return (sales.join(catalog, "ipm_id", "left")
            .join(tire_types.select("tire_type", "market_insights_tire_type"),
                  "tire_type", "left"))


def weighted_unit_price(enriched: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Units, revenue, cost, unit price and unit margin per customer ZIP,
    store and product; ratios are NULL when units are 0 or NULL.

    Rows that are sums of lines say how many dated ones in ``observations``.
    """
    summed = "observations" in enriched.columns
    units = F.col("total_units_sold")
    return (enriched.groupBy(*extra_keys, *PRICE_KEYS)
            .agg(F.sum("units_sold").alias("total_units_sold"),
                 F.sum("ext_retail").alias("total_retail"),
                 F.sum("ext_cost").alias("total_unit_cost"),
                 (F.sum("observations") if summed else F.count("date"))
                 .alias("count_observations"))
            .withColumns({
                "unit_retail": F.try_divide(F.col("total_retail"), units),
                "unit_margin": F.try_divide(F.col("total_retail") - F.col("total_unit_cost"),
                                            units),
            }))


def radius_rows(zip_radius: DataFrame, as_ofs: Sequence[date], bounded: bool = False,
                max_age_months: int = 1) -> DataFrame:
    """For each run date, the rows of its newest fresh radius snapshot.

    A snapshot is fresh from ``as_of`` minus ``max_age_months`` on (and up to
    ``as_of`` when ``bounded``); a run date with none gets no rows.
    """
    windows = [F.struct(F.lit(a).alias("as_of"),
                        F.lit(shift_months(a, -max_age_months)).alias("since"),
                        (F.lit(a) if bounded else _null_date()).alias("until"))
               for a in as_ofs]
    snap = F.col("snapshot_date")
    earliest = min(shift_months(a, -max_age_months) for a in as_ofs)
    tagged = (zip_radius.where(snap >= F.lit(earliest))
              .withColumn("run", F.explode(F.filter(
                  F.array(*windows),
                  lambda w: (snap >= w["since"]) & (w["until"].isNull() | (snap <= w["until"])))))
              .withColumn("as_of", F.col("run.as_of")).drop("run"))
    newest = tagged.groupBy("as_of").agg(F.max("snapshot_date").alias("snapshot_date"))
    return tagged.join(newest, ["as_of", "snapshot_date"], "left_semi")


def explode_radius(rows: DataFrame) -> DataFrame:
    """One row per centre ZIP, distance and neighbour; NULL or empty arrays give none."""
    keep = [c for c in ("as_of",) if c in rows.columns]
    return rows.select(*keep, "zip_code", zip3_number(F.col("zip_code")).alias("zip3"),
                       "distance", F.explode("zip_array").alias("candidate_zip"))


def radius_join(prices: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Gives each centre ZIP the priced rows of the customer ZIPs in its radius.

    When both sides carry a run date they are matched on it too.
    """
    tags = [c for c in ("as_of", "month_period") if c in prices.columns]
    cond = [prices["customer_zipcode"] == neighbours["candidate_zip"]]
    if "as_of" in prices.columns and "as_of" in neighbours.columns:
        cond.append(prices["as_of"] == neighbours["as_of"])
    return prices.join(neighbours, cond).select(
        *[prices[c] for c in tags], neighbours["zip_code"], neighbours["zip3"],
        neighbours["distance"], prices["org_unit_id"], prices["mfg_name"], prices["ipm_id"],
        prices["size_code"], prices["total_units_sold"], prices["unit_retail"],
        prices["unit_margin"])


def send_to_areas(sales: DataFrame, neighbours: DataFrame, lines: int) -> DataFrame:
    """Sales once for each three-digit ``area`` that has a centre ZIP near the customer,
    with all sales of a product around an area in one partition.

    ``lines`` is the number of sales lines, which sets that of tasks.
    """
    spark = sales.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-lines // LINES_PER_TASK))
    areas = neighbours.select(F.col("candidate_zip").alias("customer_zipcode"),
                              F.col("zip3").alias("area")).distinct()
    return (sales.join(F.broadcast(areas), "customer_zipcode")
            .repartition(tasks, "area", "ipm_id"))


def radius_join_by_area(prices: DataFrame, neighbours: DataFrame, lines: int) -> DataFrame:
    """The rows of :func:`radius_join`, with every price group in one partition.

    Priced rows are copied to an area's centres and distances where
    :func:`send_to_areas` has put them, so groups need no further shuffle; rows
    without an ``area`` are sent first. The neighbourhoods are broadcast: their number
    depends on the map, not on sales.
    """
    sent = prices if "area" in prices.columns else send_to_areas(prices, neighbours, lines)
    near = F.broadcast(neighbours.withColumnRenamed("as_of", "run"))
    return (sent.join(near, (F.col("as_of") == F.col("run")) & F.col("area").eqNullSafe(F.col("zip3"))
                      & (F.col("customer_zipcode") == F.col("candidate_zip")))
            .select("as_of", "month_period", "zip_code", F.col("area").alias("zip3"), "distance",
                    "org_unit_id", "mfg_name", "ipm_id", "size_code", "total_units_sold",
                    "unit_retail", "unit_margin"))


def enough_stores(rows: DataFrame, keys: Sequence[str], min_stores: int = MIN_STORES) -> DataFrame:
    """Rows of the groups in which at least ``min_stores`` distinct stores sell, with
    their number in ``count_unique_stores``."""
    stores = F.size(F.collect_set("org_unit_id").over(Window.partitionBy(*keys)))
    return (rows.withColumn("count_unique_stores", stores.cast("long"))
            .where(F.col("count_unique_stores") >= min_stores))


def capped_weights(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Adds ``group_size``, ``weight``, ``new_weight`` and ``normalized_weight``.

    ``weight`` is the row's share of its group's units (NULL when those sum
    to 0). In groups of at least five rows where some weight reaches 20%,
    those rows get 20% and the rest ``1 / n``; weights are then rescaled to
    sum to one. The group windows share one partitioning.
    """
    group = Window.partitionBy(*keys)
    n = F.count(F.lit(1)).over(group)
    with_weight = rows.withColumns({
        "group_size": n,
        "weight": F.try_divide(F.col("total_units_sold"),
                               F.sum("total_units_sold").over(group)),
    })
    weight, size = F.col("weight"), F.col("group_size")
    dominant = F.max("weight").over(group) >= DOMINANT_SHARE
    new_weight = (F.when((size >= MIN_ROWS) & (weight >= DOMINANT_SHARE), F.lit(DOMINANT_SHARE))
                  .when((size >= MIN_ROWS) & dominant, F.lit(1.0) / size)
                  .otherwise(weight))
    capped = with_weight.withColumn("new_weight", new_weight)
    return capped.withColumn(
        "normalized_weight",
        F.try_divide(F.col("new_weight"), F.sum("new_weight").over(group)))


def min_store_rollup(weighted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Index per group of :func:`enough_stores`: weighted price and margin, units and
    distinct stores."""
    w = F.col("normalized_weight")
    return (weighted.groupBy(*keys)
            .agg(F.max("count_unique_stores").alias("count_unique_stores"),
                 F.sum("total_units_sold").alias("total_units_sold"),
                 F.sum(w * F.col("unit_retail")).alias("unit_retail_normalized"),
                 F.sum(w * F.col("unit_margin")).alias("margin_dollar_normalized")))


def suppression_summary(spread: DataFrame, keys: Sequence[str], by: Sequence[str],
                        min_stores: int = MIN_STORES) -> DataFrame:
    """How many price groups the store minimum suppresses, and their units.

    Groups of ``keys`` are counted per ``by``; a group is suppressed when
    fewer than ``min_stores`` distinct stores sell in it.
    """
    groups = (spread.groupBy(*keys)
              .agg(F.countDistinct("org_unit_id").alias("stores"),
                   F.sum("total_units_sold").alias("units")))
    small = F.col("stores") < min_stores
    summary = groups.groupBy(*by).agg(
        F.count(F.lit(1)).alias("price_groups"),
        F.count(F.when(~small, F.lit(1))).alias("published_groups"),
        F.count(F.when(small, F.lit(1))).alias("suppressed_groups"),
        F.sum("units").alias("total_units"),
        F.coalesce(F.sum(F.when(small, F.col("units"))), F.lit(0.0)).alias("suppressed_units"))
    return summary.withColumn(
        "suppressed_units_share",
        F.when(F.col("total_units") > 0, F.col("suppressed_units") / F.col("total_units")))


def area_sales(txn: DataFrame, products: DataFrame, tire_types: DataFrame,
               zip_radius: DataFrame, as_ofs: Sequence[date], lookbacks: Sequence[int],
               bounded: bool = False) -> DataFrame:
    """Priced rows around every centre ZIP, for every run date and lookback."""
    neighbours = explode_radius(radius_rows(zip_radius, as_ofs, bounded))
    lines = txn.count()
    periods = band_totals(send_to_areas(price_sales(txn), neighbours, lines), as_ofs, lookbacks,
                          bounded, ["area"])
    prices = weighted_unit_price(enrich_products(periods, products, tire_types),
                                 ["as_of", "month_period", "area"])
    return radius_join_by_area(prices, neighbours, lines)


def area_price_index(txn: DataFrame, products: DataFrame, tire_types: DataFrame,
                     zip_radius: DataFrame, as_ofs: Sequence[date],
                     lookbacks: Sequence[int], bounded: bool = False) -> DataFrame:
    """The index for every run date in ``as_ofs`` and every lookback, keyed
    by ``as_of`` and ``month_period``."""
    spread = area_sales(txn, products, tire_types, zip_radius, as_ofs, lookbacks, bounded)
    # Sorting starts with the keys that tell most groups apart.
    keys = ["ipm_id", "zip_code", "distance", "month_period", "as_of", "zip3", "mfg_name",
            "size_code"]
    return min_store_rollup(capped_weights(enough_stores(spread, keys), keys), keys)


def nearest_area_price(products: DataFrame, shares: DataFrame, index: DataFrame) -> DataFrame:
    """Index price of each store's product around the store's customer ZIPs.

    The ZIPs count by their share of the store's units. Only the smallest distance
    at which the index has a price is used. Prices are summed by distance before
    the nearest is picked, so a store that sells into every ZIP needs no sort.

    Stores meet their own stock before the index, so prices of products that a
    store does not hold are never copied to it.
    """
    pair = ["client_id", "org_unit_id", "ipm_id"]
    priced = index.where("unit_retail_normalized IS NOT NULL").select(
        "zip_code", "ipm_id", "distance", F.col("unit_retail_normalized").alias("price")).join(
        products.select("ipm_id").distinct(), "ipm_id", "left_semi")
    weights = shares.where("units_sold_pct > 0").select(
        "client_id", "org_unit_id", "zip_code", F.col("units_sold_pct").alias("share"))
    sums = (products.select(*pair).distinct().join(weights, ["client_id", "org_unit_id"])
            .join(priced, ["zip_code", "ipm_id"])
            .groupBy(*pair, "distance")
            .agg((F.sum(F.expr("price * share")) / F.sum("share")).alias("area_retail")))
    return (sums.groupBy(*pair).agg(F.min(F.struct("distance", "area_retail")).alias("nearest"))
            .select(*pair, "nearest.*"))
