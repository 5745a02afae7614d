"""Placement jobs: reference SQL and plain loops on small tables."""

from __future__ import annotations

import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from treadmark.operators import placement
from treadmark.plans import placement as p

CASES = [
    ("stock_transfers", p.stock_transfers, p.STOCK_TRANSFERS_SQL),
    ("store_market_overlap", p.store_market_overlap, p.STORE_MARKET_OVERLAP_SQL),
    ("replenishment_orders", p.replenishment_orders, p.REPLENISHMENT_ORDERS_SQL),
    ("assortment_proposal", p.assortment_proposal, p.ASSORTMENT_PROPOSAL_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, query, sql):
    root = request.getfixturevalue(which)
    n = assert_same(query(spark, root), duck(root), sql)
    if which == "sf001":
        assert n > 0


def _greedy(clients, served, reach, units, picks=5):
    """Plain greedy choice, looking at every site each time."""
    sites = defaultdict(set)
    for site, z in reach:
        sites[site].add(z)
    rows = []
    for client in clients:
        have = {z for c, z in served if c == client}
        for rank in range(1, picks + 1):
            added, site = min((-sum(units.get(z, 0) for z in zips - have), s)
                              for s, zips in sites.items())
            if added == 0:
                break
            rows.append((client, rank, site, float(-added)))
            have |= sites[site]
    return sorted(rows)


def test_sites_equal_a_plain_greedy_choice(spark):
    rng = random.Random(5)
    zips = [f"{z:05d}" for z in range(40)]
    # Few different amounts, so that many sites tie.
    units = {z: Decimal(rng.choice([0, 1, 1, 2])) / 10 for z in zips[:35]}
    reach = [(s, z) for s in zips[:30] for z in rng.choices([*zips, s], k=5)]
    served = [(c, z) for c in range(1, 7) for z in rng.sample(zips, 6 * c - 6)]
    served += [(8, z) for z in zips]
    clients = [*range(1, 7), 8, 9]
    got = placement.choose_sites(
        spark.createDataFrame([(c,) for c in clients], "client_id long"),
        spark.createDataFrame([*served, (1, None)], "client_id long, zip_code string"),
        spark.createDataFrame(reach, "site string, zip_code string"),
        spark.createDataFrame([*units.items()], "zip_code string, units decimal(18,2)"))
    assert sorted(map(tuple, got.collect())) == _greedy(clients, served, reach, units)


def test_sites_on_the_sample_tables(spark, sf001):
    con = duck(sf001)
    units = dict(con.sql("""
        SELECT zip_code, SUM(CAST(round(exp_tires, 2) AS DECIMAL(18, 2))) FROM market_demand
        WHERE date BETWEEN DATE '2026-12-01' AND DATE '2027-02-28' AND exp_tires IS NOT NULL
        GROUP BY zip_code""").fetchall())
    reach = con.sql("""
        SELECT zip_code, unnest(zip_array) FROM zip_radius WHERE distance = 10 AND snapshot_date =
        (SELECT MAX(snapshot_date) FROM zip_radius WHERE snapshot_date >= DATE '2026-10-01')
        """).fetchall()
    served = con.sql("""
        SELECT m.client_id, substr(m.zip_code, 1, 5) FROM market_zip_codes m
        JOIN org_units o USING (client_id, org_unit_id) WHERE o.active""").fetchall()
    clients = [c for c, in con.sql("SELECT DISTINCT client_id FROM org_units").fetchall()]
    got = sorted(map(tuple, p.new_store_sites(spark, sf001).collect()))
    assert got == _greedy(clients, served, reach, units)


def test_transfers_equal_a_plain_loop(spark):
    rng = random.Random(8)
    offers = [(k, s, rng.randint(1, 6)) for k in range(8) for s in range(rng.randint(0, 9))]
    needs = [(k, 100 + s, rng.randint(1, 6)) for k in range(8) for s in range(rng.randint(0, 9))]
    want = []
    for k in range(8):
        left = [[s, n] for key, s, n in sorted(offers, key=lambda o: (-o[2], o[1])) if key == k]
        wanted = [(s, n) for key, s, n in needs if key == k]
        for to, need in sorted(wanted, key=lambda d: (-d[1], d[0])):
            for offer in left:
                sent = min(need, offer[1])
                if sent:
                    want.append((k, offer[0], to, sent))
                    offer[1] -= sent
                    need -= sent
    columns = "k int, org_unit_id long, units long"
    got = placement.match_supply(spark.createDataFrame(offers, columns),
                                 spark.createDataFrame(needs, columns), ["k"])
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_overlap_does_not_depend_on_blocks_or_order(spark):
    rng = random.Random(3)
    rows = [(1, s, f"z{z}", rng.randint(1, 900) / 1000) for z in range(4)
            for s in rng.sample(range(40), 25)]
    shares = spark.createDataFrame(rows, "client_id long, org_unit_id long, zip_code string, "
                                         "units_sold_pct double")
    whole = sorted(map(tuple, placement.market_overlap(shares).collect()))
    assert sorted(map(tuple, placement.market_overlap(shares, zip_stores=4).collect())) == whole
    swapped = placement.market_overlap(shares.withColumn("org_unit_id", 100 - F.col("org_unit_id")))
    assert sorted((c, 100 - b, 100 - a, n, o) for c, a, b, n, o in swapped.collect()) == whole
