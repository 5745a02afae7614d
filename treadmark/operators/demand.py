"""Market demand allocation: how much of each ZIP's demand a store owns.

A store's share of a ZIP is the part of the store's own recent unit sales
that its customers in that ZIP bought. Each ZIP's forward market demand is
weighted by that share and summed per store and demand group.

Sales are aggregated to (store, customer ZIP) before any join, so the
largest table is reduced by map-side partial aggregation first and a store
that sells into every ZIP costs one row per ZIP, not one per sales line.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treadmark.defaults import EXCLUDED_MARKET_VENDOR
from treadmark.functions.columns import shift_months, zip5
from treadmark.operators.filters import (
    exclude_vendors, forward_window, trailing_sales,
)

STORE = ["client_id", "org_unit_id"]
GROUP = ["size_code", "tier", "tire_type"]
# Market demand rows whose allocation one task can hold in memory.
DEMAND_ROWS_PER_TASK = 50_000


def market_sales_lines(txn: DataFrame, as_of: date, horizon: int) -> DataFrame:
    """Sales lines in the horizon from vendors that count for the market."""
    return exclude_vendors(trailing_sales(txn, as_of, horizon), [EXCLUDED_MARKET_VENDOR])


def zip_units(sales: DataFrame) -> DataFrame:
    """Units sold per client, store and customer ZIP."""
    return (sales.groupBy("client_id", "org_unit_id", "customer_zipcode")
            .agg(F.sum("units_sold").alias("zip_units")))


def store_units(units_by_zip: DataFrame) -> DataFrame:
    """Units sold per store (``org_unit_id``), whatever the client.

    Takes :func:`zip_units` output, so the sales scan and its shuffle are
    shared with the share computation.
    """
    return (units_by_zip.groupBy("org_unit_id")
            .agg(F.sum("zip_units").alias("store_sales")))


def market_zip_copies(market_zip_codes: DataFrame) -> DataFrame:
    """How many market rows each store lists per five-character ZIP prefix.

    A sale matches every listed row with its prefix, so a prefix listed
    twice counts the sale twice.
    """
    return (market_zip_codes.where(F.col("zip_code").isNotNull())
            .groupBy("client_id", "org_unit_id", zip5(F.col("zip_code")).alias("zip5"))
            .agg(F.count(F.lit(1)).alias("copies")))


def active_units(org_units: DataFrame) -> DataFrame:
    return org_units.where(F.col("active")).select("org_unit_id")


def zip_share(units_by_zip: DataFrame, org_units: DataFrame,
              market_zip_codes: DataFrame) -> DataFrame:
    """Each active store's share of its units sold per market ZIP.

    ``units_sold_pct`` is rounded to three places, halves away from zero.
    Stores whose net units are 0 get no rows; a NULL share means the units
    in the ZIP are unknown.
    """
    totals = store_units(units_by_zip)
    copies = market_zip_copies(market_zip_codes)
    active = units_by_zip.join(active_units(org_units), "org_unit_id")
    matched = active.join(
        copies,
        (active.client_id == copies.client_id)
        & (active.org_unit_id == copies.org_unit_id)
        & (active.customer_zipcode == copies.zip5),
        "left",
    ).select(
        active.client_id, active.org_unit_id,
        active.customer_zipcode.alias("zip_code"),
        (active.zip_units * F.coalesce(copies.copies, F.lit(1))).alias("units"),
    )
    per_zip = (matched.groupBy("client_id", "org_unit_id", "zip_code")
               .agg(F.sum("units").alias("units")))
    return (per_zip.join(totals, "org_unit_id")
            .where(F.col("store_sales").isNull() | (F.col("store_sales") != 0))
            .select("client_id", "org_unit_id", "zip_code",
                    F.round(F.try_divide("units", "store_sales"), 3)
                    .alias("units_sold_pct")))


def demand_by_zip(demand: DataFrame, as_of: date, horizon: int) -> DataFrame:
    """Forward demand summed per ZIP and demand group over the window.

    Shares do not depend on the date, so demand is reduced over dates
    before it meets the shares.
    """
    return (forward_window(demand, as_of, horizon)
            .groupBy("zip_code", *GROUP)
            .agg(F.sum("atd_units").alias("atd_units"),
                 F.sum("exp_tires").alias("exp_tires"),
                 F.count(F.lit(1)).alias("demand_rows")))


def trailing_demand_by_zip(demand: DataFrame, as_of: date, months: int) -> DataFrame:
    """Demand summed per ZIP and demand group over the ``months`` whole
    months before the month of ``as_of``."""
    end = as_of.replace(day=1)
    start = shift_months(end, -months)
    return (demand.where((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end)))
            .groupBy("zip_code", *GROUP)
            .agg(F.sum("atd_units").alias("atd_units"),
                 F.sum("exp_tires").alias("exp_tires"),
                 F.count(F.lit(1)).alias("demand_rows")))


def group_units(sales: DataFrame, org_units: DataFrame, products: DataFrame) -> DataFrame:
    """Units each active store sold per demand group.

    A product id listed more than once with the same group counts once.
    """
    groups = products.select("ipm_id", *GROUP).distinct()
    return (sales.join(active_units(org_units), "org_unit_id").join(groups, "ipm_id")
            .groupBy(*STORE, *GROUP).agg(F.sum("units_sold").alias("units_sold")))


def capture_rates(allocated: DataFrame, sold: DataFrame) -> DataFrame:
    """Allocated demand beside units sold per store and demand group.

    Groups present on either side appear; NULL group keys match each other.
    A rate is NULL unless its allocated demand is above 0.
    """
    keys = [*STORE, *GROUP]
    a, s = allocated.alias("a"), sold.alias("s")
    cond = [F.col(f"a.{k}").eqNullSafe(F.col(f"s.{k}")) for k in keys]
    joined = a.join(s, cond, "full")
    units = F.coalesce(F.col("s.units_sold"), F.lit(0.0))
    atd, exp = F.col("a.group_atd_units"), F.col("a.group_exp_tires")
    return joined.select(
        *[F.coalesce(F.col(f"a.{k}"), F.col(f"s.{k}")).alias(k) for k in keys],
        units.alias("units_sold"),
        atd.alias("allocated_atd_units"), exp.alias("allocated_exp_tires"),
        F.when(atd > 0, units / atd).alias("capture_rate_atd"),
        F.when(exp > 0, units / exp).alias("capture_rate_exp"))


def allocate_demand(shares: DataFrame, zip_demand: DataFrame, demand_rows: int = 0) -> DataFrame:
    """Demand per store and group: each ZIP's demand times the store's share.

    A NULL share weighs 1. ZIPs match exactly; a NULL ZIP matches nothing.

    Every store of a ZIP meets every demand group there, which gives far more rows
    than either input has. Stores sell mostly to neighbouring ZIPs, so the ZIPs of a
    three-digit area meet in one task, and only sums per area leave it.
    ``demand_rows`` is the size of the demand table, which sets the number of tasks.
    """
    spark = shares.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                -(-demand_rows // DEMAND_ROWS_PER_TASK))
    store = F.struct(*STORE, F.coalesce("units_sold_pct", F.lit(1.0)).alias("weight"))
    group = F.struct(*GROUP, "atd_units", "exp_tires")
    sides = (shares.select("zip_code", store.alias("store"))
             .unionByName(zip_demand.select("zip_code", group.alias("demand")),
                          allowMissingColumns=True)
             .where(F.col("zip_code").isNotNull())
             .withColumn("area", F.substring("zip_code", 1, 3)))
    met = (sides.repartition(tasks, "area").groupBy("area", "zip_code")
           .agg(F.collect_list("store").alias("stores"), F.collect_list("demand").alias("groups"))
           .select("area", "groups", F.explode("stores").alias("store"))
           .select("area", "store.*", F.explode("groups").alias("demand"))
           .select("area", *STORE, "weight", "demand.*"))
    sums = met.groupBy("area", *STORE, *GROUP).agg(
        *[F.sum(F.col(c) * F.col("weight")).alias(c) for c in ("atd_units", "exp_tires")])
    return (sums.repartition(tasks, *STORE).groupBy(*STORE, *GROUP)
            .agg(F.sum("atd_units").alias("group_atd_units"),
                 F.sum("exp_tires").alias("group_exp_tires")))


def unallocated_share(shares: DataFrame, zip_demand: DataFrame) -> DataFrame:
    """Per store, the share of its ZIPs that has no demand to allocate."""
    demand_zips = (zip_demand.select("zip_code").where(F.col("zip_code").isNotNull())
                   .distinct().withColumn("has_demand", F.lit(True)))
    flagged = shares.join(demand_zips, "zip_code", "left")
    lost = F.col("has_demand").isNull()
    return (flagged.groupBy(*STORE)
            .agg(F.coalesce(F.sum(F.when(lost, F.col("units_sold_pct"))), F.lit(0.0))
                 .alias("unallocated_pct"),
                 F.count(F.lit(1)).alias("zip_rows"),
                 F.count(F.when(lost, F.lit(1))).alias("unallocated_rows")))
