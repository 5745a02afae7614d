"""Price index queries against their reference SQL."""

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from treadmark import schemas
from treadmark.operators import pricing


def test_price_groups_meet_in_one_partition_before_rows_are_copied(spark):
    day = date(2026, 11, 1)
    prices = spark.createDataFrame(
        [(day, m, zip_code, store, "brand", "size", f"item{item}", 2.0, 10.0, 1.0)
         for m in (1, 3) for zip_code in ("10001", "20001", "K1A") for store in range(4)
         for item in range(9)],
        "as_of date, month_period long, customer_zipcode string, org_unit_id long, mfg_name string,"
        " size_code string, ipm_id string, total_units_sold double, unit_retail double,"
        " unit_margin double")
    # A centre in another area, one that is no number, and a neighbour that is listed twice.
    near = pricing.explode_radius(spark.createDataFrame(
        [(day, "10001", 5, ["10001"]), (day, "10001", 25, ["10001", "20001", "20001"]),
         (day, "20002", 25, ["10001", "K1A"]), (day, "K1B", 5, ["K1A", "20001"])],
        "as_of date, zip_code string, distance long, zip_array array<string>"))
    spread = pricing.radius_join_by_area(prices.repartition(5), near, lines=1)
    plain = pricing.radius_join(prices, near)
    assert spread.count() == 2 * 4 * 9 * 8
    assert plain.exceptAll(spread.select(plain.columns)).count() == 0
    places = (spread.withColumn("place", F.spark_partition_id())
              .groupBy("as_of", "month_period", *pricing.GROUP_KEYS)
              .agg(F.countDistinct("place").alias("places")))
    assert places.where("places > 1").count() == 0
    # Weights and sums follow without another shuffle of the copied rows.
    keys = ["as_of", "month_period", *pricing.GROUP_KEYS]
    index = pricing.capped_weights(pricing.enough_stores(spread, keys), keys)
    plan = index._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # listing the areas, grouping the rows


def test_stores_are_priced_only_for_products_they_stock(spark):
    products = spark.createDataFrame([(1, 10, "a")],
                                     "client_id long, org_unit_id long, ipm_id string")
    shares = spark.createDataFrame(
        [(1, 10, "02134", 1.0)],
        "client_id long, org_unit_id long, zip_code string, units_sold_pct double")
    index = spark.createDataFrame(
        [("02134", "a", 5, 90.0), ("02134", "b", 5, 80.0)],
        "zip_code string, ipm_id string, distance long, unit_retail_normalized double")
    area = pricing.nearest_area_price(products, shares, index)
    assert [tuple(r) for r in area.collect()] == [(1, 10, "a", 5, 90.0)]
    plan = area._jdf.queryExecution().optimizedPlan().toString()
    by_zip = [line for line in plan.splitlines() if "Join" in line and "(zip_code#" in line]
    assert by_zip and all("(ipm_id#" in line for line in by_zip)
