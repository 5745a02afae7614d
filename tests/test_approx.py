"""Approximate queries checked against exact answers within their error bounds."""

import math

from treadmark.plans import approx
from tests.compare import duck


def _within(pairs, exact_upto, rel95=0.05, rel_all=0.20):
    big = []
    for exact, est in pairs:
        if exact <= exact_upto:
            assert est == exact, (exact, est)
        else:
            big.append(abs(est - exact) / exact)
    if big:
        assert max(big) <= rel_all
        assert sum(e <= rel95 for e in big) >= 0.95 * len(big)


def test_store_customer_zips(spark, sf001, odd_dir):
    for root in (sf001, odd_dir):
        got = {r.org_unit_id: r.approx_zips
               for r in approx.approx_store_customer_zips(spark, root).collect()}
        want = dict(duck(root).sql(
            "SELECT org_unit_id, COUNT(DISTINCT customer_zipcode) FROM txn_lines "
            "GROUP BY org_unit_id").fetchall())
        assert set(got) == set(want)
        _within([(want[k], got[k]) for k in want], exact_upto=100)


def test_unit_price_quantiles(spark, sf001):
    got = {r.ipm_id: r for r in approx.approx_unit_price_quantiles(spark, sf001).collect()}
    prices = duck(sf001).sql(
        "SELECT ipm_id, list(ext_retail / units_sold ORDER BY ext_retail / units_sold) "
        "FROM txn_lines WHERE units_sold > 0 AND ext_retail IS NOT NULL GROUP BY ipm_id"
    ).fetchall()
    assert len(got) == len(prices)
    for ipm_id, values in prices:
        row = got[ipm_id]
        n = len(values)
        assert row.lines == n
        slack = max(1, math.floor(0.01 * n))
        for p, est in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(p * n)
            lo = values[max(0, target - 1 - slack)]
            hi = values[min(n - 1, target - 1 + slack)]
            assert lo - 1e-9 <= est <= hi + 1e-9, (ipm_id, p, est, lo, hi)


def test_top_products_per_zip(spark, sf001, odd_dir):
    for root in (sf001, odd_dir):
        got = {(r.customer_zipcode, r.ipm_id): r.est_units
               for r in approx.approx_top_products_per_zip(spark, root).collect()}
        rows = duck(root).sql(
            "WITH s AS (SELECT customer_zipcode z, ipm_id i, SUM(units_sold) u FROM txn_lines "
            "WHERE units_sold > 0 AND customer_zipcode IS NOT NULL AND ipm_id IS NOT NULL "
            "GROUP BY ALL) SELECT z, i, u, SUM(u) OVER (PARTITION BY z) FROM s").fetchall()
        assert got
        for z, i, u, n in rows:
            if u > 0.05 * n:
                assert (z, i) in got
                assert abs(got[(z, i)] - u) <= 0.01 * n
            if u <= 0.04 * n:
                assert (z, i) not in got
