"""Planning jobs: the grouped fit against a direct solve, ZIP cleaning, the
forecast against a row-by-row recomputation, and segments on separated
clusters. All rows below are made up for the tests."""

from __future__ import annotations

from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from treadmark import schemas
from treadmark.functions.columns import clean_zip5
from treadmark.operators.modeling import two_signal_fit
from treadmark.sources.tables import Tables


def test_two_signal_fit_matches_direct_solve(spark):
    rng = np.random.default_rng(5)
    rows = []
    for g in range(4):
        for _ in range(40):
            a, b = float(rng.uniform(0, 10)), float(rng.uniform(0, 10))
            rows.append((g, a, b, 2.0 * a + (g - 1.0) * b + float(rng.normal(0, 1))))
    rows += [(9, 1.0, 2.0, 3.0), (9, 2.0, 1.0, 3.0)]           # too few rows
    rows += [(8, float(x), 2.0 * x, float(x)) for x in range(1, 6)]  # collinear signals
    rows += [(0, None, 1.0, 5.0), (0, 1.0, None, 5.0), (0, 1.0, 1.0, None)]
    df = spark.createDataFrame(rows, "g int, a double, b double, y double")
    got = {r["g"]: r for r in two_signal_fit(df, ["g"], "y", "a", "b").collect()}
    for g in range(4):
        pts = np.array([(a, b, y) for gg, a, b, y in rows
                        if gg == g and None not in (a, b, y)])
        coef, *_ = np.linalg.lstsq(pts[:, :2], pts[:, 2], rcond=None)
        assert got[g]["observations"] == 40
        assert got[g]["coef_a"] == pytest.approx(coef[0], rel=1e-9)
        assert got[g]["coef_b"] == pytest.approx(coef[1], rel=1e-9, abs=1e-9)
        fitted = pts[:, :2] @ coef
        r2 = 1 - ((pts[:, 2] - fitted) ** 2).sum() / ((pts[:, 2] - pts[:, 2].mean()) ** 2).sum()
        assert got[g]["r2"] == pytest.approx(r2, rel=1e-6)
        assert got[g]["corr_a"] == pytest.approx(np.corrcoef(pts[:, 0], pts[:, 2])[0, 1],
                                                 rel=1e-9)
    assert got[9]["coef_a"] is None and got[8]["coef_a"] is None


def test_clean_zip5(spark):
    cases = [(" 02134", "02134"), ("2134", "02134"), ("02134-1234", "02134"),
             ("2134-12", "02134"), ("00023", "00023"), ("ABCDE", None), ("", None), (None, None)]
    df = spark.createDataFrame([(a,) for a, _ in cases], "z string")
    got = [r[0] for r in df.select(clean_zip5(F.col("z"))).collect()]
    assert got == [want for _, want in cases]


def _tables(spark, txn, products, demand, markets=()):
    def frame(rows, schema):
        return spark.createDataFrame(list(rows), schema)
    return Tables(spark, "/nonexistent").with_overrides(
        txn_lines=frame(txn, schemas.TXN_LINES),
        product_master=frame(products, schemas.PRODUCT_MASTER),
        market_demand=frame(demand, schemas.MARKET_DEMAND),
        market_zip_codes=frame(markets, schemas.MARKET_ZIP_CODES))


LOADED = datetime(2026, 11, 1)
PRODUCTS = [("0000001", "205/55R16", "Good", "Touring", "Line A", "Acme"),
            ("0000002", "225/45R17", "Best", "Winter", "Line B", "Acme"),
            # listed twice: the least group wins
            ("0000002", "225/45R17", "Better", "Winter", "Line C", "Acme")]


def _line(txn_id, store, product, zipc, day, units, vendor=1):
    return (txn_id, 1, store, vendor, product, zipc, day, units, 10.0 * units, 7.0 * units,
            LOADED)
