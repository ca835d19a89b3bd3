"""Iterative graph algorithms as DataFrame joins and aggregates.

Each iteration is a join of the current state with the edges and a grouped
aggregate; lineage is cut with ``checkpoint`` into the cluster's checkpoint
folder, so long loops neither grow the plan nor lose work when an executor
goes away.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.ranking import row_numbers
from starmart.session import checkpoint_root, default_parallelism, saved


def components_by_membership(members: DataFrame) -> DataFrame:
    """Connected components of nodes linked through shared groups.

    ``members`` holds (group, node) pairs; two nodes are linked when they
    share a group. Each node is linked to the smallest node of its group
    instead of to every other one, so the edges are as many as the members.
    Returns (node, component), the component being its smallest node.
    """
    members = members.select("group", "node").distinct()
    first = members.groupBy("group").agg(F.min("node").alias("first"))
    links = members.join(first, "group").select(F.col("node").alias("a"), F.col("first").alias("b"))
    return connected_components(links)


def connected_components(links: DataFrame) -> DataFrame:
    """Components of the undirected graph with the links (``a``, ``b``).

    Alternates two steps that keep the components and shorten the paths:
    every node passes its larger neighbours on to its smallest one, then its
    smaller neighbours. Both repeat until no link changes, which takes a
    number of steps logarithmic in the longest path. The links never outgrow
    the given ones. A node without other neighbours is linked to itself and
    is returned too. Returns (node, component), the component being its
    smallest node; links with a NULL end are ignored.
    """
    links = saved(links.select("a", "b").where(F.col("a").isNotNull() & F.col("b").isNotNull()), "links")
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    before = None
    while True:
        edges = saved(_pass_smaller(_pass_larger(edges)), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.join(roots, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def _pass_larger(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest of its neighbours and itself."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _pass_smaller(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of these."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
    return moved.union(least).distinct()


# Steps without a gain after which nodes stay: each community gave and took nodes twice.
IDLE_STEPS = 4


def modularity_communities(links: DataFrame, smallest_gain: float = 1e-4) -> DataFrame:
    """Communities of a weighted undirected graph with much weight inside and little between them.

    ``links`` holds each link once: ``a``, ``b`` and ``weight``. Every node
    starts alone. Nodes move to the neighbouring community that raises the
    modularity most. Each time, half of the communities only give nodes and the
    others only take them, so that neighbours do not swap places. Once that
    gains less than ``smallest_gain``, each community becomes a node, and it
    goes on with the smaller graph, until nothing moves. Then single nodes may
    move again, and all is repeated for as long as that gains something.
    Returns (node, community), the community being its smallest node.
    """
    names = links.select(F.col("a").alias("name")).union(links.select("b")).distinct()
    names = saved(row_numbers(names, ["name"], "node"), "node-names")
    # Numbers take less room than names. Dealt by their first node, the edges stay where they are in every step.
    for end in ("a", "b"):
        links = links.join(names.select(F.col("name").alias(end), F.col("node").alias(f"_{end}")), end)
    links = links.select(F.col("_a").alias("a"), F.col("_b").alias("b"), "weight")
    both = links.union(links.select("b", "a", "weight")).repartition(default_parallelism(links.sparkSession), "a")
    edges = both.groupBy("a", "b").agg(F.sum("weight").cast("double").alias("weight")).persist()
    members = names.select("node", F.col("name").alias("community"))
    total = edges.agg(F.sum("weight")).first()[0]
    reached = -1.0
    while total:
        members, now = _settled(edges, members, total, smallest_gain)
        if now <= reached + smallest_gain:
            break
        members, reached = _merged(edges, members, total, smallest_gain)
    members = saved(members.join(names, "node").select(F.col("name").alias("node"), "community"), "members")
    edges.unpersist()
    smallest = members.groupBy("community").agg(F.min("node").alias("_smallest"))
    return members.join(smallest, "community").select("node", F.col("_smallest").alias("community"))


def _merged(edges: DataFrame, members: DataFrame, total: float, smallest_gain: float) -> tuple[DataFrame, float]:
    """Join whole communities for as long as that raises the modularity."""
    while True:
        a, b = (members.select(F.col("node").alias(end), F.col("community").alias(f"_{end}")) for end in ("a", "b"))
        # An edge from a community to itself holds the weight inside it.
        between = edges.join(a, "a").join(b, "b").groupBy(F.col("_a").alias("a"), F.col("_b").alias("b")).agg(F.sum("weight").alias("weight"))
        between = saved(between, "edges")
        alone = between.select(F.col("a").alias("node"), F.col("a").alias("community")).distinct()
        moved, reached = _settled(between, alone, total, smallest_gain)
        if moved.where("node <> community").isEmpty():
            return members, reached
        to = moved.select(F.col("node").alias("community"), F.col("community").alias("_to"))
        members = saved(members.join(to, "community").select("node", F.col("_to").alias("community")), "members")


def _settled(edges: DataFrame, members: DataFrame, total: float, smallest_gain: float) -> tuple[DataFrame, float]:
    """Communities (node, community) after moving single nodes from where they are, and their modularity."""
    inner = F.sum(F.when(F.col("a") == F.col("b"), F.col("weight")).otherwise(0.0)).alias("inner")
    degrees = edges.groupBy(F.col("a").alias("node")).agg(F.sum("weight").alias("degree"), inner)
    nodes = saved(degrees.join(members, "node"), "nodes")
    best, reached, idle = nodes, None, 0
    for step in count():
        # The step that moves the nodes on also tells the modularity of where they were.
        moved = saved(_moved(edges, nodes, total, step), "nodes")
        now = _modularity(moved, total)
        if reached is None:
            reached = now
        else:
            idle = 0 if now > reached + smallest_gain else idle + 1
            if now > reached:
                best, reached = nodes, now
            if idle == IDLE_STEPS:
                return best.select("node", "community"), reached
        nodes = moved


def _moved(edges: DataFrame, nodes: DataFrame, total: float, step: int) -> DataFrame:
    """The nodes of half of the communities, each where it adds most to the modularity: there or in the other half.

    ``left`` is the community where a node was, ``inside`` the weight of its links within that.
    """
    nodes = nodes.select("node", "degree", "inner", "community")
    half = lambda community: F.pmod(F.xxhash64(community, F.lit(step // 2)), F.lit(2)) == step % 2
    sizes = nodes.groupBy("community").agg(F.sum("degree").alias("_size")).withColumn("_takes", half("community"))
    own = nodes.join(sizes, "community").withColumn("_gives", ~F.col("_takes")).withColumnsRenamed({"community": "left", "_size": "_left_size"})
    own = own.select("node", "degree", "inner", "left", "_left_size", "_gives")
    near = nodes.select(F.col("node").alias("b"), "community")
    to = edges.where("a <> b").join(near, "b").groupBy(F.col("a").alias("node"), "community").agg(F.sum("weight").alias("weight"))
    stays = F.col("community") == F.col("left")
    to = to.join(sizes, "community").join(own, "node").where(stays | (F.col("_takes") & F.col("_gives")))
    gain = lambda weight, others: F.round((weight - F.col("degree") * others / total) / total, 12)
    there = F.struct(gain(F.col("weight"), F.col("_size")).alias("gain"), "community")
    best = to.groupBy("node").agg(F.max(F.when(~stays, there)).alias("_there"), F.sum(F.when(stays, F.col("weight"))).alias("_inside"))
    inside = F.coalesce("_inside", F.lit(0.0))
    better = F.col("_there.gain") > gain(inside, F.col("_left_size") - F.col("degree"))
    community = F.when(better, F.col("_there.community")).otherwise(F.col("left")).alias("community")
    return own.join(best, "node", "left").select("node", "degree", "inner", community, "left", (inside + F.col("inner")).alias("inside"))


def _modularity(moved: DataFrame, total: float) -> float:
    """The modularity of the communities that the nodes were in before they moved."""
    before = moved.groupBy("left").agg(F.sum("inside").alias("inside"), F.sum("degree").alias("size"))
    return before.agg(F.sum(F.col("inside") / total - (F.col("size") / total) ** 2)).first()[0]


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    check_every: int = 5,
) -> DataFrame:
    """PageRank of a weighted directed graph, ranks summing to 1.

    ``nodes`` holds ``node``; ``edges`` (src, dst, weight). Rank leaving a
    node is split by edge weight; rank of nodes without out-edges is spread
    evenly. Each iteration is checkpointed; every ``check_every`` iterations
    the L1 change is measured, and iteration stops once the change per step
    falls below ``tolerance``. The change shrinks at least by the damping
    factor each time, so iteration ends.
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    v = nodes.select("node").distinct().checkpoint()
    n = v.count()
    if n == 0:
        return v.withColumn("pagerank", F.lit(None).cast("double"))
    out = edges.groupBy("src").agg(F.sum("weight").alias("W"))
    e = edges.join(out, "src").select("src", "dst", (F.col("weight") / F.col("W")).alias("p")).checkpoint()
    has_out = out.select(F.col("src").alias("node"), F.lit(True).alias("_out"))
    pr = v.join(has_out, "node", "left").select(
        "node", F.coalesce("_out", F.lit(False)).alias("_out"), F.lit(1.0 / n).alias("pr")
    ).checkpoint()

    def step(cur: DataFrame) -> DataFrame:
        dangling = cur.where(~F.col("_out")).agg(F.coalesce(F.sum("pr"), F.lit(0.0)).alias("D"))
        contrib = (
            e.join(cur.select(F.col("node").alias("src"), "pr"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("pr") * F.col("p")).alias("c"))
        )
        nxt = cur.select("node", "_out").join(contrib, "node", "left").join(F.broadcast(dangling), F.lit(True))
        return nxt.select(
            "node",
            "_out",
            (F.lit((1 - damping) / n) + F.lit(damping) * (F.coalesce("c", F.lit(0.0)) + F.col("D") / F.lit(n))).alias("pr"),
        )

    prev = pr
    for done in count(1):
        pr = step(pr).checkpoint()
        if done % check_every == 0:
            delta = (
                pr.join(prev.select("node", F.col("pr").alias("old")), "node")
                .agg(F.sum(F.abs(F.col("pr") - F.col("old"))).alias("d"))
                .first()["d"]
            )
            if delta is not None and delta < tolerance:
                break
        prev = pr if done % check_every == check_every - 1 else prev
    return pr.select("node", "pr")
