"""Graph jobs on edge tables: grid links, reachability, routes, components,
and hierarchy flattening.

Each search is a loop of frontier joins that runs on the executors. The
driver only counts the new frontier to decide whether to go on; every round
is written into the shared checkpoint folder, so lineage stays short
and a lost executor recomputes one round, not the whole search. A search
that has not settled by its round limit raises instead of reporting the
remaining nodes as unreachable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treadmark.session import settle

GRID_WIDTH = 32
BLOCK = 1000
# Directions in tie-break order, with their (row, column) offsets.
DIRECTIONS = [("North", -1, 0), ("South", 1, 0), ("East", 0, 1), ("West", 0, -1)]
MAX_ROUNDS = 1000
#: Rounds of joining route pieces, each of which doubles their length.
MAX_DOUBLINGS = 20


class RoundLimitExceeded(RuntimeError):
    """A frontier search did not settle within its round limit."""


def grid_cells(codes: DataFrame, column: str = "zip_code") -> DataFrame:
    """Five-digit codes laid out as cells of a 32-wide grid per block of 1000."""
    v = F.col(column).cast("long")
    digits = codes.where(F.col(column).rlike("^[0-9]{5}$")).select(column).distinct()
    return digits.select(
        v.alias("node_id"), (v / F.lit(BLOCK)).cast("long").alias("grid"),
        ((v % BLOCK) / F.lit(GRID_WIDTH)).cast("long").alias("row"),
        ((v % BLOCK) % GRID_WIDTH).alias("col"))


def grid_edges(cells: DataFrame) -> DataFrame:
    """North, South, East and West links between present cells of one grid."""
    offsets = F.array(*[F.struct(F.lit(name).alias("direction"), F.lit(dr).alias("dr"),
                                 F.lit(dc).alias("dc")) for name, dr, dc in DIRECTIONS])
    wanted = cells.select("node_id", "grid", "row", "col",
                          F.explode(offsets).alias("o")).select(
        F.col("node_id").alias("src"), "grid", (F.col("row") + F.col("o.dr")).alias("row"),
        (F.col("col") + F.col("o.dc")).alias("col"), F.col("o.direction").alias("direction"))
    return wanted.join(cells, ["grid", "row", "col"]).select(
        "src", F.col("node_id").alias("dst"), "direction")


def shortest_hops(nodes: DataFrame, edges: DataFrame, targets: DataFrame,
                  max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Fewest edges from each node to any target (0 for a target), by a
    breadth-first search backwards from the targets.

    ``nodes`` has ``node``; ``edges`` has ``src`` and ``dst``; ``targets``
    has ``node``. Returns ``node``, ``reachable`` and ``hops`` (NULL when
    unreachable) for every node.
    """
    rev = edges.select("src", "dst").distinct()
    frontier = settle(targets.join(nodes, "node", "left_semi").distinct()
                       .withColumn("hops", F.lit(0)))
    visited = frontier
    rounds = 0
    while frontier.count() > 0:
        rounds += 1
        if rounds > max_rounds:
            raise RoundLimitExceeded(f"search still growing after {max_rounds} rounds")
        step = (frontier.join(rev, frontier.node == rev.dst)
                .select(F.col("src").alias("node"), (F.col("hops") + 1).alias("hops"))
                .distinct()
                .join(visited.select("node"), "node", "left_anti"))
        frontier = settle(step)
        visited = settle(visited.unionByName(frontier))
    return (nodes.join(visited, "node", "left")
            .select("node", F.col("hops").isNotNull().alias("reachable"),
                    F.col("hops").cast("int").alias("hops")))


def links_within(edges: DataFrame, doublings: int) -> DataFrame:
    """Pairs (``src``, ``dst``) at most ``2 ** doublings`` edges apart, with the
    fewest ``hops`` between them.

    Each round joins the known pieces end to end. A node's surroundings must be
    small, as on a grid, where 8 hops reach at most 144 cells.
    """
    near = edges.select("src", "dst", F.lit(1).alias("hops")).distinct()
    for _ in range(doublings):
        onward = near.select(F.col("src").alias("dst"), F.col("dst").alias("end"),
                             F.col("hops").alias("more"))
        longer = near.join(onward, "dst").select(
            "src", F.col("end").alias("dst"), (F.col("hops") + F.col("more")).alias("hops"))
        near = settle(near.unionByName(longer).where(F.col("src") != F.col("dst"))
                       .groupBy("src", "dst").agg(F.min("hops").alias("hops")))
    return near


def shortest_hops_by_strides(nodes: DataFrame, edges: DataFrame, targets: DataFrame,
                             doublings: int = 3, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """The result of ``shortest_hops`` for graphs of long ways and few
    neighbours: a round goes ``2 ** doublings`` edges instead of one.

    Every shortest way consists of strides of that length and a rest, and all of
    these are known links, so distances settle stride by stride.
    """
    near = links_within(edges, doublings)
    best = settle(targets.join(nodes, "node", "left_semi").distinct()
                   .select("node", F.lit(0).alias("hops"), F.lit(True).alias("new")))
    rounds = 0
    while best.where("new").count() > 0:
        rounds += 1
        if rounds > max_rounds:
            raise RoundLimitExceeded(f"search still growing after {max_rounds} rounds")
        reached = best.where("new").select(F.col("node").alias("dst"), F.col("hops").alias("rest"))
        offers = (near.join(reached, "dst").groupBy(F.col("src").alias("node"))
                  .agg(F.min(F.col("hops") + F.col("rest")).alias("offer")))
        closer = F.col("offer").isNotNull() & (F.col("hops").isNull()
                                               | (F.col("offer") < F.col("hops")))
        best = settle(best.drop("new").join(offers, "node", "full").select(
            "node", F.least("hops", "offer").alias("hops"), closer.alias("new")))
    return (nodes.join(best, "node", "left")
            .select("node", F.col("hops").isNotNull().alias("reachable"), "hops"))


def next_hops(edges: DataFrame, hops: DataFrame, order: Column | None = None) -> DataFrame:
    """For each reachable non-target node, the neighbour one hop closer that is
    first by ``order``, an expression over the edges; then the smallest."""
    first = F.lit(0) if order is None else order
    here = hops.where(F.col("hops") > 0).select(F.col("node").alias("src"),
                                                 F.col("hops").alias("h"))
    there = hops.where(F.col("reachable")).select(F.col("node").alias("dst"),
                                                  F.col("hops").alias("dh"))
    return (edges.select("src", "dst", first.alias("order")).distinct()
            .join(here, "src").join(there, "dst")
            .where(F.col("dh") == F.col("h") - 1)
            .groupBy("src").agg(F.min(F.struct("order", "dst")).alias("next"), F.first("h").alias("hops"))
            .select("src", "next.dst", "hops"))


def routes(next_hop: DataFrame, starts: DataFrame,
           max_doublings: int = MAX_DOUBLINGS) -> DataFrame:
    """Step-by-step routes ``(start, step, src, dst)`` following ``next_hop``
    from each start until a node without a next hop.

    Every node with a next hop begins with a piece of one step. Each round
    appends to a piece the one that its last node begins, which doubles its
    length, until no piece can go on. Pieces still growing at the limit, as on a
    cycle, raise an error.
    """
    step = F.array(F.struct("src", "dst")).alias("steps")
    onward = next_hop.select(F.col("src").alias("dst"), F.lit(True).alias("open"))
    pieces = settle(next_hop.join(onward, "dst", "left").select(
        F.col("src").alias("node"), F.col("dst").alias("end"), step,
        F.coalesce("open", F.lit(False)).alias("open")))
    doublings = 0
    while pieces.where("open").count() > 0:
        doublings += 1
        if doublings > max_doublings:
            raise RoundLimitExceeded(f"routes still growing after {max_doublings} rounds")
        rest = pieces.select(F.col("node").alias("end"), F.col("end").alias("last"),
                             F.col("steps").alias("more"), F.col("open").alias("goes_on"))
        longer = pieces.where("open").join(rest, "end").select(
            "node", F.col("last").alias("end"), F.concat("steps", "more").alias("steps"),
            F.col("goes_on").alias("open"))
        pieces = settle(pieces.where("not open").unionByName(longer))
    return (starts.select("node").join(pieces, "node")
            .select(F.col("node").alias("start"), F.posexplode("steps").alias("at", "step_taken"))
            .select("start", (F.col("at") + 1).alias("step"), "step_taken.src", "step_taken.dst"))


def connected_components(nodes: DataFrame, edges: DataFrame,
                         max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Label each node with the smallest node of its component (edges undirected).

    Every node keeps a parent no larger than itself in its own component,
    itself at first. Each round hooks parents: for every edge, the parent of
    one end may move to the other end's parent when that is smaller, the
    least offer winning. It then shortcuts: each node takes its parent's
    parent. Parents only fall, so when a round changes nothing every tree
    is a star around the component's least node. Hooking whole trees and
    shortcutting make long chains settle in about logarithmically many
    rounds instead of one round per hop.
    """
    both = settle(edges.select("src", "dst")
                   .unionByName(edges.select(F.col("dst").alias("src"),
                                             F.col("src").alias("dst")))
                   .where(F.col("src") != F.col("dst"))
                   .distinct())
    parents = settle(nodes.select("node", F.col("node").alias("parent")))
    rounds = 0
    while True:
        rounds += 1
        if rounds > max_rounds:
            raise RoundLimitExceeded(f"labels still changing after {max_rounds} rounds")
        at_src = parents.select(F.col("node").alias("src"), F.col("parent").alias("src_parent"))
        at_dst = parents.select(F.col("node").alias("dst"), F.col("parent").alias("dst_parent"))
        offers = (both.join(at_src, "src").join(at_dst, "dst")
                  .where(F.col("dst_parent") < F.col("src_parent"))
                  .groupBy(F.col("src_parent").alias("node"))
                  .agg(F.min("dst_parent").alias("offer")))
        hooked = (parents.join(offers, "node", "left")
                  .select("node", F.col("parent").alias("before"),
                          F.least("parent", F.coalesce("offer", "parent")).alias("parent")))
        grand = hooked.select(F.col("node").alias("at"), F.col("parent").alias("up"))
        # Named columns, not hooked.parent: both sides derive from one plan.
        jumped = (hooked.join(grand, F.col("parent") == F.col("at"), "left")
                  .select("node", "before",
                          F.least("parent", F.coalesce("up", "parent")).alias("parent")))
        updated = settle(jumped.select("node", "parent",
                                        (F.col("parent") < F.col("before")).alias("changed")))
        parents = updated.drop("changed")
        if updated.where(F.col("changed")).count() == 0:
            break
    sizes = parents.groupBy("parent").agg(F.count(F.lit(1)).alias("component_size"))
    return parents.join(sizes, "parent").select("node", F.col("parent").alias("component"),
                                                "component_size")


def flatten_hierarchy(units: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Top ancestor and depth of every unit by pointer doubling.

    ``units`` has ``unit`` (unique) and ``parent``. A chain stops at a unit
    whose parent is NULL, or whose parent is missing (``broken``). Each
    round a unit jumps to its current ancestor's ancestor, doubling the
    links covered, so chains of length L finish in about log2(L) rounds.
    Units that never reach a stop lie on or lead into a cycle: ``cycle`` is
    true and ``root_id`` and ``depth`` are NULL.
    """
    present = units.select(F.col("unit").alias("parent"), F.lit(True).alias("parent_exists"))
    info = units.join(present, "parent", "left")
    stops = F.col("parent").isNull() | F.col("parent_exists").isNull()
    state = settle(info.select(
        "unit",
        F.when(stops, F.col("unit")).otherwise(F.col("parent")).alias("anc"),
        F.when(stops, F.lit(0)).otherwise(F.lit(1)).alias("dist"),
        stops.alias("done"),
        (F.col("parent").isNotNull() & F.col("parent_exists").isNull()).alias("broken")))
    total = state.count()
    limit = min(max_rounds, max(1, total).bit_length() + 2)
    for _ in range(limit):
        if state.where(~F.col("done")).count() == 0:
            break
        a = state.select(F.col("unit").alias("a_unit"), F.col("anc").alias("a_anc"),
                         F.col("dist").alias("a_dist"), F.col("done").alias("a_done"),
                         F.col("broken").alias("a_broken"))
        joined = state.join(a, state.anc == a.a_unit, "left")
        moving = ~F.col("done")
        state = settle(joined.select(
            "unit",
            F.when(moving, F.col("a_anc")).otherwise(F.col("anc")).alias("anc"),
            F.when(moving, F.col("dist") + F.col("a_dist")).otherwise(F.col("dist"))
            .alias("dist"),
            F.when(moving, F.col("a_done")).otherwise(F.col("done")).alias("done"),
            F.when(moving, F.col("a_broken")).otherwise(F.col("broken")).alias("broken")))
    cycle = ~F.col("done")
    return state.select(
        F.col("unit").alias("org_unit_id"),
        F.when(cycle, F.lit(None)).otherwise(F.col("anc")).cast("long").alias("root_id"),
        F.when(cycle, F.lit(None)).otherwise(F.col("dist")).cast("int").alias("depth"),
        (F.col("broken") & ~cycle).alias("broken"), cycle.alias("cycle"))
