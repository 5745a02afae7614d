"""Where stores, stock and products should go: site choice, stock transfers,
overlapping markets and products for assortment gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from treadmark.defaults import SET_SIZE
from treadmark.session import settle

STORE = ["client_id", "org_unit_id"]
GROUP = ["size_code", "tier", "tire_type"]
#: Stores of a client in one ZIP that are compared within one task.
ZIP_STORES = 500


def choose_sites(clients: DataFrame, served: DataFrame, reach: DataFrame, demand: DataFrame,
                 picks: int = 5) -> DataFrame:
    """Greedy choice of the sites that add most unserved demand, per client.

    ``served`` has ``client_id`` and ``zip_code``; ``reach`` has ``site`` and each
    ``zip_code`` it reaches; ``demand`` has ``zip_code`` and decimal ``units``, so
    sums are exact. Returns ``client_id``, ``site_rank``, ``zip_code`` and
    ``added_demand``. Equal sites go by ZIP, and a client's list ends when no site
    adds anything.

    Sites are put in order of their whole demand once. A client loses demand only
    at sites that reach a ZIP it serves, so its best site is one of these or the
    first in order that it has not touched. No client is paired with all sites.
    """
    worth = settle(reach.distinct().join(demand.where("units > 0"), "zip_code"))
    order = Window.orderBy(F.desc("total"), "site")  # one row per ZIP of the country at most
    totals = settle(worth.groupBy("site").agg(F.sum("units").alias("total"))
                    .withColumn("place", F.row_number().over(order)))
    served = served.where(F.col("zip_code").isNotNull()).distinct()
    chosen = []
    for rank in range(1, picks + 1):
        touched = (served.join(worth, "zip_code").groupBy("client_id", "site")
                   .agg(F.sum("units").alias("lost")).join(totals, "site"))
        # Places without a gap from 1 on are all touched; the next one is not.
        nth = F.row_number().over(Window.partitionBy("client_id").orderBy("place"))
        untouched = (touched.withColumn("nth", nth).groupBy("client_id")
                     .agg((F.count(F.when(F.col("place") == F.col("nth"), 1)) + 1).alias("place")))
        fresh = (clients.join(untouched, "client_id", "left")
                 .select("client_id", F.coalesce("place", F.lit(1)).alias("place"))
                 .join(totals, "place").select("client_id", "site", F.col("total").alias("added")))
        offers = touched.select("client_id", "site", (F.col("total") - F.col("lost")).alias("added"))
        best = settle(offers.where("added > 0").unionByName(fresh).groupBy("client_id")
                      .agg(F.min(F.struct((-F.col("added")).alias("less"), "site")).alias("best"))
                      .select("client_id", F.lit(rank).alias("site_rank"),
                              F.col("best.site").alias("site"),
                              (-F.col("best.less")).cast("double").alias("added_demand")))
        chosen.append(best)
        served = settle(served.unionByName(best.join(reach, "site").select("client_id", "zip_code"))
                        .distinct())
    result = chosen[0]
    for best in chosen[1:]:
        result = result.unionByName(best)
    return result.select("client_id", "site_rank", F.col("site").alias("zip_code"), "added_demand")


def match_supply(offers: DataFrame, needs: DataFrame, keys: list[str]) -> DataFrame:
    """Fill needs from offers with equal ``keys``, both from largest to smallest.

    Both have the keys, ``org_unit_id`` and whole ``units`` above 0; equal units go
    by ``org_unit_id``. Returns the keys, ``from_org_unit_id``, ``to_org_unit_id``
    and ``units``.

    Laid end to end, offers and needs are two rows of stretches on one line. A
    stretch of each begins at every running sum; what lies between two beginnings
    goes from the offer to the need that cover it. So the work grows with offers
    and needs, not with their pairs.
    """
    largest = Window.partitionBy(*keys).orderBy(F.desc("units"), "org_unit_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)

    def laid(rows: DataFrame, giver, taker, offered, needed) -> DataFrame:
        return rows.select(*keys, (F.sum("units").over(largest) - F.col("units")).alias("start"),
                           giver.cast("long").alias("giver"), taker.cast("long").alias("taker"),
                           offered.cast("long").alias("offered"),
                           needed.cast("long").alias("needed"))

    store, units, none = F.col("org_unit_id"), F.col("units"), F.lit(None)
    line = laid(offers, store, none, units, none).unionByName(
        laid(needs, none, store, none, units))
    so_far = whole.orderBy("start").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.least(F.lead("start").over(whole.orderBy("start")), F.sum("offered").over(whole),
                  F.sum("needed").over(whole))
    return (line.select(*keys, F.last("giver", True).over(so_far).alias("from_org_unit_id"),
                        F.last("taker", True).over(so_far).alias("to_org_unit_id"),
                        (end - F.col("start")).alias("units"), F.sum("offered").over(whole)
                        .alias("all_offered"), F.sum("needed").over(whole).alias("all_needed"))
            .where("units > 0 AND all_offered > 0 AND all_needed > 0")
            .drop("all_offered", "all_needed"))


def order_shortfalls(sold: DataFrame, stock: DataFrame, moved: DataFrame, costs: DataFrame,
                     keys: list[str], set_size: int = SET_SIZE) -> DataFrame:
    """Orders for what stock and transfers leave short of the units sold.

    Each table has ``keys`` once: ``sold_units``, ``stock_units``, the net
    ``transfer_units`` and the unit ``cost``. Orders are rounded up to whole sets.
    """
    none = F.lit(0).cast("long")
    needs = (sold.join(stock, keys, "left").join(moved, keys, "left")
             .select(*keys, "sold_units", F.coalesce("stock_units", none).alias("stock_units"),
                     F.coalesce("transfer_units", none).alias("transfer_units"))
             .withColumn("short_units", F.expr("sold_units - stock_units - transfer_units"))
             .where("short_units > 0"))
    sets = F.ceil(F.col("short_units") / set_size)
    return (needs.withColumn("order_units", (sets * set_size).cast("long"))
            .join(costs, keys, "left")
            .withColumn("order_cost", F.col("order_units") * F.col("cost")).drop("cost"))


def market_overlap(shares: DataFrame, zip_stores: int = ZIP_STORES) -> DataFrame:
    """Pairs of a client's stores with common customer ZIPs, by overlapping share.

    ``shares`` has the store, ``zip_code`` and ``units_sold_pct``. ``overlap`` sums
    the smaller share of each common ZIP, as exact decimals.

    The stores of a ZIP are dealt into blocks of about ``zip_stores``, and pairs of
    blocks are compared, so that a ZIP into which very many stores sell is the
    work of many tasks.
    """
    rows = shares.where("zip_code IS NOT NULL AND units_sold_pct > 0").select(
        *STORE, "zip_code", F.col("units_sold_pct").cast("decimal(18,3)").alias("share"))
    blocks = (rows.groupBy("client_id", "zip_code").agg(F.count(F.lit(1)).alias("stores"))
              .where("stores > 1")
              .select("client_id", "zip_code",
                      F.ceil(F.col("stores") / zip_stores).cast("int").alias("blocks")))
    placed = (rows.join(blocks, ["client_id", "zip_code"])
              .withColumn("own", F.pmod(F.xxhash64("org_unit_id"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    # Each pair of blocks meets once, whichever store has the smaller id.
    met = placed.select("client_id", "zip_code", F.least("own", "other").alias("low"),
                        F.greatest("own", "other").alias("high"), "own",
                        F.struct("org_unit_id", "share").alias("store"))
    left = met.where("own = low").withColumnRenamed("store", "a").drop("own")
    right = met.where("own = high").withColumnRenamed("store", "b").drop("own")
    a, b = F.col("a.org_unit_id"), F.col("b.org_unit_id")
    pairs = left.join(right, ["client_id", "zip_code", "low", "high"]).where(
        F.when(F.col("low") == F.col("high"), a < b).otherwise(a != b))
    return (pairs.groupBy("client_id", F.least(a, b).alias("org_unit_a"),
                          F.greatest(a, b).alias("org_unit_b"))
            .agg(F.count(F.lit(1)).alias("shared_zips"),
                 F.sum(F.least("a.share", "b.share")).cast("double").alias("overlap")))


def proposed_products(gaps: DataFrame, products: DataFrame, markets: DataFrame,
                      sales: DataFrame, top: int = 3) -> DataFrame:
    """The best sellers of each store's market that fit its assortment gaps.

    ``gaps`` has the store, ``group_rank`` and the demand group; ``markets`` has the
    store and each ``zip_code`` of its market once. Sales are summed per ZIP,
    product and seller before they meet a market, so a line counts once.
    """
    fitting = gaps.join(products.select("ipm_id", *GROUP).distinct(), GROUP).select(
        *STORE, "group_rank", "ipm_id")
    local = (sales.join(fitting.select("ipm_id").distinct(), "ipm_id", "left_semi")
             .groupBy(F.col("customer_zipcode").alias("zip_code"), "ipm_id",
                      F.col("org_unit_id").alias("seller"))
             .agg(F.sum("units_sold").alias("units")))
    gap = [*STORE, "group_rank", "ipm_id"]
    sold = (fitting.join(markets, STORE).join(local, ["zip_code", "ipm_id"])
            .groupBy(*gap, "seller").agg(F.sum("units").alias("units"))
            .groupBy(*gap).agg(F.sum("units").alias("local_units"),
                               F.count(F.lit(1)).alias("selling_stores"))
            .where("local_units > 0"))
    order = Window.partitionBy(*STORE, "group_rank").orderBy(F.desc("local_units"), "ipm_id")
    return (sold.withColumn("product_rank", F.row_number().over(order))
            .where(F.col("product_rank") <= top)
            .select(*STORE, "group_rank", "product_rank", "ipm_id", "local_units",
                    "selling_stores"))
