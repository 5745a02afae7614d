"""Low-cost approximate reports: store reach, price quantiles, local best
sellers and a sketch-based five-store check."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treadmark.defaults import DEFAULT_AS_OF
from treadmark.functions.columns import shift_months
from treadmark.operators import pricing, sketches
from treadmark.sources.tables import Tables

# Products above this share of a ZIP's units are reported. The reports must
# include every product above 5% and no product at 4% or less.
TOP_PRODUCT_SHARE = 0.045


def approx_store_customer_zips(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct customer ZIPs each store sells to, exact when few."""
    txn = Tables(spark, root).txn_lines
    return (sketches.approx_distinct(txn, ["org_unit_id"], "customer_zipcode")
            .select("org_unit_id", F.col("approx").alias("approx_zips")))


def approx_unit_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile unit price per product."""
    txn = Tables(spark, root).txn_lines
    priced = (txn.where((F.col("units_sold") > 0) & F.col("ext_retail").isNotNull())
              .withColumn("unit_price", F.col("ext_retail") / F.col("units_sold")))
    return (sketches.approx_quantiles(priced, ["ipm_id"], "unit_price", [0.5, 0.9])
            .select("ipm_id", "lines", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90")))


def approx_top_products_per_zip(spark: SparkSession, root: str) -> DataFrame:
    """Products holding a large share of each customer ZIP's units."""
    txn = Tables(spark, root).txn_lines
    sold = txn.where((F.col("units_sold") > 0) & F.col("customer_zipcode").isNotNull()
                     & F.col("ipm_id").isNotNull())
    return (sketches.heavy_hitters(sold, ["customer_zipcode"], "ipm_id", "units_sold",
                                   TOP_PRODUCT_SHARE)
            .select("customer_zipcode", "ipm_id", F.col("units").alias("est_units")))


def approx_radius_store_counts(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF,
                               months: int = 12) -> DataFrame:
    """Estimated distinct selling stores per centre ZIP and distance.

    Each customer ZIP gets one sketch of its selling stores; a centre ZIP's
    count merges the sketches of the ZIPs in its radius, so no distinct set
    of (ZIP, store) pairs is ever shuffled.
    """
    tables = Tables(spark, root)
    sales = pricing.price_sales(tables.txn_lines).where(
        F.col("date") > F.lit(shift_months(as_of, -months)))
    zip_sketches = (sales.where(F.col("customer_zipcode").isNotNull())
                    .groupBy("customer_zipcode")
                    .agg(sketches.distinct_sketch("org_unit_id").alias("stores")))
    rows = pricing.radius_rows(tables.zip_radius, [as_of])
    neighbours = pricing.explode_radius(rows).select("zip_code", "distance", "candidate_zip")
    reached = sketches.merge_sketches(
        neighbours.join(zip_sketches, neighbours.candidate_zip == zip_sketches.customer_zipcode),
        ["zip_code", "distance"], "stores")
    return (rows.select("zip_code", "distance").join(reached, ["zip_code", "distance"], "left")
            .select("zip_code", "distance",
                    F.coalesce(F.col("approx"), F.lit(0)).cast("long").alias("approx_stores")))
