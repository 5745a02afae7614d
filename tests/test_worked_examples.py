"""The three main jobs on small tables whose results were worked out by hand."""

from __future__ import annotations

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from treadmark import schemas
from treadmark.operators import pricing
from treadmark.sources.tables import Tables

AS_OF = date(2026, 11, 1)


@pytest.fixture
def tables(spark):
    def build(**rows):
        frames = {name: spark.createDataFrame(rows.get(name, []), schema)
                  for name, schema in schemas.INPUTS.items()}
        return Tables(spark, "unused").with_overrides(**frames)
    return build


def _sale(store, zip_code, day, units, retail=0.0, vendor=7, product="p1"):
    return (1, 1, store, vendor, product, zip_code, day, units, retail, 0.0, None)


def test_area_price_index(tables):
    day = date(2026, 10, 15)
    # p1: the first of six stores sells 3 of 8 units and is capped to 1/5; the others get
    # 1/6 each. Scaled to one these are 6/31 and 5/31: 62 * 6/31 + 31 * 25/31 = 37.
    lines = [_sale(1, "98101", day, 3.0, 3 * 62.0)]
    lines += [_sale(s, "98101", day, 1.0, 31.0) for s in range(2, 7)]
    # p2 has four stores, one too few.
    lines += [_sale(s, "98101", day, 1.0, 50.0, product="p2") for s in range(4)]
    t = tables(txn_lines=lines, tire_types=[("W", "Winter")],
               product_master=[("p1", "S", "T", "W", "x", "M"), ("p2", "S", "T", "W", "x", "M")],
               zip_radius=[(date(2026, 10, 26), "98109", 5, ["98101", None], 0, 0, True, True)])
    rows = pricing.area_price_index(t.txn_lines, t.product_master, t.tire_types, t.zip_radius,
                                    [AS_OF], [1, 12]).collect()
    assert sorted((r.month_period, r.zip_code, r.ipm_id, r.count_unique_stores, r.total_units_sold,
                   round(r.unit_retail_normalized, 9)) for r in rows) == [
        (1, "98109", "p1", 6, 8.0, 37.0), (12, "98109", "p1", 6, 8.0, 37.0)]


@pytest.mark.parametrize("bounded", [False, True])
def test_date_bands_give_the_sums_of_every_lookback(tables, bounded):
    rng = random.Random(9)
    # Days around the bounds of several run dates, and lines without a date or units.
    days = [date(2026, m, d) for m in range(5, 12) for d in (1, 2, 28)] + [None]
    lines = [_sale(rng.randint(1, 2), rng.choice(["98101", None]), rng.choice(days),
                   rng.choice([1.0, 2.0, None]), 3.0) for _ in range(400)]
    txn = tables(txn_lines=lines).txn_lines
    periods = [date(2026, 9, 1), date(2026, 10, 1), AS_OF], [1, 2, 3]
    keys = ["as_of", "month_period", "customer_zipcode", "org_unit_id", "ipm_id"]
    plain = (pricing.tag_periods(txn, *periods, bounded).groupBy(*keys)
             .agg(F.sum("units_sold"), F.sum("ext_retail"), F.sum("ext_cost"), F.count("date")))
    got = pricing.band_totals(txn, *periods, bounded)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, plain.collect()),
                                                                key=str)
