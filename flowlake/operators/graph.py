"""Address graphs: connected components and densely linked cores of attack links, and flow-weighted PageRank.

All are iterative DataFrame jobs. Each round's result is checkpointed to the
session's checkpoint directory (shared storage on a cluster), which cuts the
lineage: every round plans a small query over the previous round's files, and
a lost executor recomputes one round only. (Persisting instead lets the
logical plan grow with every round, and re-analysing it soon costs more than
the checkpoint write.)
Every step is a join or an aggregation; no node's neighbour list is ever
gathered into one row, so a hub address with millions of links is merged by
partial aggregation like any other key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlake.functions.columns import attack_filter
from flowlake.storage import checkpoint_root


def _materialize(df: DataFrame) -> DataFrame:
    """Compute one round and checkpoint it; the round is computed once and then read from the checkpoint."""
    cached = df.persist()
    out = cached.checkpoint()
    cached.unpersist()
    return out


def _checksum(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count(F.lit(1)).alias("n"),
                    F.sum(F.xxhash64("x", "y").cast("decimal(38,0)")).alias("h")).first()
    return int(row.n), int(row.h or 0)


def _large_star(e: DataFrame) -> DataFrame:
    both = e.select(F.col("x").alias("s"), F.col("y").alias("d")).unionByName(
        e.select(F.col("y").alias("s"), F.col("x").alias("d")))
    low = both.groupBy("s").agg(F.least(F.col("s"), F.min("d")).alias("m"))
    return both.where(F.col("d") > F.col("s")).join(low, "s").select(
        F.col("d").alias("x"), F.col("m").alias("y")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    up = e.select(F.greatest("x", "y").alias("s"), F.least("x", "y").alias("d"))
    low = up.groupBy("s").agg(F.min("d").alias("m"))
    spokes = up.join(low, "s").select(F.col("d").alias("x"), F.col("m").alias("y"))
    hubs = low.select(F.col("s").alias("x"), F.col("m").alias("y"))
    return spokes.unionByName(hubs).where(F.col("x") != F.col("y")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of an undirected graph with the smallest node of its component.

    `edges` has columns x and y of one orderable type. Alternates the
    large-star and small-star operations (Kiveris et al., "Connected
    Components in MapReduce and Beyond", SoCC 2014) until the edge set stops
    changing; it then forms one star per component around its minimum.
    Returns node, component.
    """
    checkpoint_root(edges.sparkSession)  # fail early when no checkpoint directory is set
    edges = edges.checkpoint()  # read by both the node list and the first round: compute it once
    nodes = edges.select(F.col("x").alias("node")).unionByName(edges.select(F.col("y").alias("node"))).distinct()
    e = edges.where(F.col("x") != F.col("y")).select(
        F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y")).distinct().checkpoint()
    last = _checksum(e)
    while True:
        e = _materialize(_small_star(_large_star(e)))
        now = _checksum(e)
        if now == last:
            break
        last = now
    parent = e.groupBy("x").agg(F.min("y").alias("_p"))
    labelled = nodes.join(parent, nodes["node"] == parent["x"], "left").select(
        "node", F.least(F.col("node"), F.coalesce(F.col("_p"), F.col("node"))).alias("component"))
    return labelled


def attack_graph_components(silver: DataFrame) -> DataFrame:
    """Addresses linked by attack flows: address, component (its smallest address) and component_size."""
    links = silver.where(attack_filter(F.col("label")) & F.col("src_ip").isNotNull() & F.col("dst_ip").isNotNull())
    edges = links.select(F.col("src_ip").alias("x"), F.col("dst_ip").alias("y")).distinct()
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(F.col("node").alias("address"), "component", "component_size")


def pagerank(weighted_edges: DataFrame, damping: float = 0.85, tol: float = 1e-5,
             max_iter: int = 200, edges_per_part: int = 1_000_000) -> DataFrame:
    """PageRank of a directed graph with edge weights (columns src, dst, w).

    r(v) = (1-d)/N + d * (sum_u r(u) w(u,v) / out(u) + dangling mass / N), ranks
    summing to 1. Power iteration until no rank changes by more than `tol`
    relative to its value; the remaining error is then below about
    tol * d / (1 - d) relative (6e-5 by default). Returns node, rank.
    The edges of a node with more than `edges_per_part` of them are dealt to
    several tasks.
    """
    checkpoint_root(weighted_edges.sparkSession)
    spark = weighted_edges.sparkSession
    e = weighted_edges.groupBy("src", "dst").agg(F.sum("w").alias("w")).checkpoint()  # read by three branches
    out_w = e.groupBy("src").agg(
        F.sum("w").alias("_out"), F.ceil(F.count(F.lit(1)) / edges_per_part).cast("int").alias("_parts"))
    # The transition table is hash-partitioned by source once and kept for every round:
    # each round's join to the ranks then reuses that partitioning instead of
    # shuffling all edges again. (A checkpoint would forget the partitioning.)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    trans = e.join(out_w, "src").select(
        "src", F.pmod(F.xxhash64("dst"), F.col("_parts")).cast("int").alias("part"), "dst",
        (F.col("w") / F.col("_out")).alias("p")).repartition(parts, "src", "part").persist()
    nodes = e.select(F.col("src").alias("node")).unionByName(e.select(F.col("dst").alias("node"))).distinct()
    nodes = nodes.join(out_w.select(F.col("src").alias("node"), "_parts"), "node", "left").checkpoint()  # null: no out-edges
    n = nodes.count()
    if n == 0:
        trans.unpersist()
        return nodes.select("node", F.lit(None).cast("double").alias("rank"))
    ranks = nodes.select("node", "_parts", F.lit(1.0 / n).alias("rank")).checkpoint()
    base = (1.0 - damping) / n
    # Rank mass held by nodes without out-edges, spread evenly in the next round.
    dangling_mass = ranks.where("_parts IS NULL").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
    for _ in range(max_iter):
        giving = ranks.where("_parts IS NOT NULL").select(
            F.col("node").alias("src"), "rank", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("part"))
        contrib = trans.join(giving, ["src", "part"]).groupBy("dst").agg(
            F.sum(F.col("rank") * F.col("p")).alias("_in"))
        new = ranks.select("node", "_parts", F.col("rank").alias("_old")).join(
            contrib.withColumnRenamed("dst", "node"), "node", "left")
        new = new.select("node", "_parts", "_old", (F.lit(base) + F.lit(damping) * (
            F.coalesce(F.col("_in"), F.lit(0.0)) + F.lit(dangling_mass / n))).alias("rank"))
        new = _materialize(new)
        # One small aggregate per round: the largest relative change and the next dangling mass.
        stats = new.agg(
            F.max(F.abs(F.col("rank") - F.col("_old")) / F.col("rank")).alias("change"),
            F.coalesce(F.sum(F.when(F.col("_parts").isNull(), F.col("rank"))), F.lit(0.0)).alias("dangling")).first()
        change, dangling_mass = stats.change, stats.dangling
        ranks = new.drop("_old")
        if change is None or change <= tol:
            break
    else:
        raise RuntimeError(f"PageRank did not converge in {max_iter} rounds")
    trans.unpersist()
    return ranks.select("node", "rank")


def host_pagerank(flows: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of addresses on the directed graph of all flows, weighted by flow count."""
    rows = flows.where(F.col("src_ip").isNotNull() & F.col("dst_ip").isNotNull())
    edges = rows.groupBy(F.col("src_ip").alias("src"), F.col("dst_ip").alias("dst")).agg(
        F.count(F.lit(1)).alias("w"))
    return pagerank(edges, damping).select(F.col("node").alias("address"), "rank")


def core_numbers(edges: DataFrame) -> DataFrame:
    """Each node's neighbours and core number in an undirected graph: node, neighbours, core.

    `edges` has columns x and y; direction, loops and repeats don't matter. A
    node's core number is the largest k for which it belongs to a set of nodes
    that each have k neighbours within it. Every node starts with its number of
    neighbours and takes, round by round, the largest k that k of its neighbours
    still reach (Lu et al., "The H-index of a network node and its relation to
    degree and coreness", 2016). Neighbours are counted by their value, cut off
    at the node's own, so a hub is never gathered in one place.
    """
    checkpoint_root(edges.sparkSession)
    links = edges.where(F.col("x") != F.col("y"))
    links = links.select("x", "y").union(links.select("y", "x")).distinct().checkpoint()
    values = links.groupBy(F.col("x").alias("node")).agg(F.count(F.lit(1)).alias("neighbours")).withColumn("core", F.col("neighbours")).checkpoint()
    falling = Window.partitionBy("x").orderBy(F.desc("value"))
    while True:
        own = values.select(F.col("node").alias("x"), F.col("core").alias("own"))
        seen = links.join(values.select(F.col("node").alias("y"), "core"), "y").join(own, "x")
        counts = seen.groupBy("x", F.least("core", "own").alias("value")).agg(F.count(F.lit(1)).alias("n"))
        reach = counts.withColumn("n", F.sum("n").over(falling)).groupBy(F.col("x").alias("node")).agg(F.max(F.least("n", "value")).alias("new"))
        values = _materialize(values.join(reach, "node").select("node", "neighbours", F.col("new").alias("core"), (F.col("new") < F.col("core")).alias("fell")))
        if values.where("fell").isEmpty():
            return values.select("node", "neighbours", "core")


def attack_graph_cores(flows: DataFrame) -> DataFrame:
    """How densely each address is linked by attack flows: address, neighbours and core number."""
    links = flows.where(attack_filter(F.col("label")) & F.col("src_ip").isNotNull() & F.col("dst_ip").isNotNull())
    return core_numbers(links.select(F.col("src_ip").alias("x"), F.col("dst_ip").alias("y"))).withColumnRenamed("node", "address")
