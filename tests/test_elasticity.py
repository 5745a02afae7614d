"""Price elasticity against a plain least-squares fit with all its constants."""

from __future__ import annotations

import datetime
import math
import random

import numpy as np
import pytest

from treadmark import schemas
from treadmark.operators import elasticity


def _line(i, store, product, month, units, retail):
    return (i, 1, store, 7, product, "98101", datetime.date(2026, month, 3), units, retail, 1.0,
            datetime.datetime(2026, month, 4))


def _plain_fit(rows):
    pairs = sorted({r[:2] for r in rows})
    months = sorted({r[2] for r in rows})
    design = np.array([[math.log(r[4] / r[3]), *(r[:2] == p for p in pairs),
                        *(r[2] == m for m in months)] for r in rows], float)
    y = np.log([r[3] for r in rows])
    found, _, rank, _ = np.linalg.lstsq(design, y, rcond=None)
    rest = y - design @ found
    error = np.sqrt(np.linalg.pinv(design.T @ design)[0, 0] * (rest @ rest) / (len(rows) - rank))
    return found[0], error


def test_equals_the_plain_fit(spark):
    rng = random.Random(3)
    seen = [(store, product, month, float(rng.randint(1, 9)), 50 + 100 * rng.random())
            for store in range(8) for product in "abc" for month in range(1, 7)
            if rng.random() < 0.7]
    # Product d keeps its price; e was sold in one month alone.
    flat = [(1, "d", month, float(month), 70.0 * month) for month in range(1, 5)]
    single = [(store, "e", 2, 2.0, 90.0 + store) for store in range(3)]
    lines = spark.createDataFrame([_line(i, *r) for i, r in enumerate(seen + flat + single)],
                                  schemas.TXN_LINES)
    products = spark.createDataFrame(
        [("a", "North"), ("a", "North"), ("b", "North"), ("b", "South"), ("c", "South"),
         ("c", None), ("d", "Flat"), ("e", "Single"), ("f", "Unsold")],
        "ipm_id string, mfg_name string")
    found = {r.mfg_name: r for r in elasticity.price_elasticity(lines, products).collect()}
    assert found.keys() == {"North", "South", "Flat", "Single"}
    for brand, sold in (("North", "ab"), ("South", "bc")):
        rows = [r for r in seen if r[1] in sold]
        slope, error = _plain_fit(rows)
        assert found[brand].elasticity == pytest.approx(slope)
        assert found[brand].std_error == pytest.approx(error)
        assert found[brand].observations == len(rows)
    assert tuple(found["Flat"])[1:] == (None, None, 4)
    assert tuple(found["Single"])[1:] == (None, None, 3)
