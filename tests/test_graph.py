"""Graph, hierarchy and LCM jobs: reference SQL and hand-built cases."""

import pytest
from pyspark.sql import functions as F

from treadmark.operators import graph


def _grid(spark, missing=()):
    cells = [(r * 10 + c, 0, r, c) for r in range(3) for c in range(3) if (r, c) not in missing]
    return spark.createDataFrame(cells, "node_id long, grid long, row long, col long")


def test_open_grid_has_24_edges_and_a_four_hop_route(spark):
    cells = _grid(spark)
    edges = graph.grid_edges(cells)
    assert edges.count() == 24
    nodes = cells.select(F.col("node_id").alias("node"))
    targets = spark.createDataFrame([(0,)], "node long")
    hops = graph.shortest_hops(nodes, edges, targets)
    assert {r.node: r.hops for r in hops.collect()}[22] == 4
    steps = graph.routes(graph.next_hops(edges, hops),
                         spark.createDataFrame([(22,)], "node long")).orderBy("step")
    path = [(r.src, r.dst) for r in steps.collect()]
    assert len(path) == 4 and path[0][0] == 22 and path[-1][1] == 0
    assert all(b[0] == a[1] for a, b in zip(path, path[1:]))


def test_blocked_grid_is_unreachable(spark):
    cells = _grid(spark, missing=[(0, 1), (1, 0)])
    edges = graph.grid_edges(cells)
    nodes = cells.select(F.col("node_id").alias("node"))
    targets = spark.createDataFrame([(0,)], "node long")
    hops = graph.shortest_hops(nodes, edges, targets)
    assert {r.node: r.reachable for r in hops.collect()}[22] is False
    steps = graph.routes(graph.next_hops(edges, hops),
                         spark.createDataFrame([(22,)], "node long"))
    assert steps.count() == 0


def test_round_limit_raises(spark):
    nodes = spark.createDataFrame([(i,) for i in range(5)], "node long")
    edges = spark.createDataFrame([(i + 1, i) for i in range(4)], "src long, dst long")
    targets = spark.createDataFrame([(0,)], "node long")
    with pytest.raises(graph.RoundLimitExceeded):
        graph.shortest_hops(nodes, edges, targets, max_rounds=2)


def test_hierarchy_with_cycle_and_broken_chain(spark):
    units = spark.createDataFrame(
        [(1, None), (2, 1), (3, 2), (4, 99), (5, 4), (6, 7), (7, 6), (8, 6)],
        "unit long, parent long")
    got = {r.org_unit_id: (r.root_id, r.depth, r.broken, r.cycle)
           for r in graph.flatten_hierarchy(units).collect()}
    assert got == {1: (1, 0, False, False), 2: (1, 1, False, False), 3: (1, 2, False, False),
                   4: (4, 0, True, False), 5: (4, 1, True, False),
                   6: (None, None, False, True), 7: (None, None, False, True),
                   8: (None, None, False, True)}


def test_components_match_union_find_on_long_chains(spark):
    from treadmark.operators import graph as ops
    # A shuffled 200-node path, a ring, a lone node and a pair.
    order = list(range(200))
    import random
    random.Random(4).shuffle(order)
    pairs = [(order[i], order[i + 1]) for i in range(199)]
    pairs += [(300 + i, 300 + (i + 1) % 30) for i in range(30)]
    pairs += [(500, 501)]
    node_ids = sorted({n for p in pairs for n in p} | {400})
    parent = {n: n for n in node_ids}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n
    for a, b in pairs:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    nodes = spark.createDataFrame([(n,) for n in node_ids], "node long")
    edges = spark.createDataFrame(pairs, "src long, dst long")
    got = {r["node"]: (r["component"], r["component_size"])
           for r in ops.connected_components(nodes, edges).collect()}
    members = {}
    for n in node_ids:
        members.setdefault(find(n), []).append(n)
    want = {n: (min(members[find(n)]), len(members[find(n)])) for n in node_ids}
    assert got == want


def test_strides_find_the_same_distances_as_single_steps(spark):
    cells = graph.grid_cells(spark.createDataFrame(
        [(f"{n:05d}",) for n in range(0, 320) if n % 7 and n % 11 or n == 0], "zip_code string"))
    edges = graph.grid_edges(cells)
    nodes = cells.select(F.col("node_id").alias("node"))
    targets = spark.createDataFrame([(0,), (130,), (9999,)], "node long")
    one = graph.shortest_hops(nodes, edges, targets)
    far = graph.shortest_hops_by_strides(nodes, edges, targets, doublings=2)
    assert sorted(map(tuple, far.collect()), key=str) == sorted(map(tuple, one.collect()), key=str)
    assert far.agg(F.max("hops")).first()[0] > 8
    with pytest.raises(graph.RoundLimitExceeded):
        graph.shortest_hops_by_strides(nodes, edges, targets, doublings=0, max_rounds=3)


def test_routes_on_a_cycle_raise_at_the_limit(spark):
    ring = spark.createDataFrame([(1, 2), (2, 3), (3, 1)], "src long, dst long")
    with pytest.raises(graph.RoundLimitExceeded):
        graph.routes(ring, spark.createDataFrame([(1,)], "node long"), max_doublings=4)
