"""Reachability over directed edge tables, safe on cycles.

Breadth-first, level by level, from many sources at once: the frontier of
(source, node) pairs first found at depth d is joined to the edges, pairs
already found are removed with an anti join, and the rest become the next
frontier.  Each level's frontier is checkpointed to the cluster's checkpoint
folder, so the pairs found so far are a union of stored levels: the plan stays
short and a lost executor recomputes one level only.  The
number of driver-side steps is the graph's depth, not its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.session import stored


def distinct_edges(edges: DataFrame, src: str = "src_key", dst: str = "dst_key") -> DataFrame:
    """(src, dst) pairs, repeats ignored."""
    return edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).where(
        F.col("src").isNotNull() & F.col("dst").isNotNull()
    ).distinct()


def reachable_pairs(
    edges: DataFrame,
    seeds: DataFrame | None = None,
    max_depth: int | None = None,
    reverse: bool = False,
) -> DataFrame:
    """(source, node, depth): every node reachable from a source by a path of 1..max_depth edges.

    `edges` has columns src, dst (distinct).  `seeds` (column ``source``)
    restricts the sources; by default every edge endpoint is one.  depth is the
    shortest path length.  A source reaches itself only through a cycle (or a
    self-loop), at the length of its shortest cycle.  With ``reverse`` the
    edges are followed backwards (ancestors instead of descendants).
    """
    step = edges.select(
        F.col("dst" if reverse else "src").alias("_from"), F.col("src" if reverse else "dst").alias("_to")
    ).distinct()
    if seeds is None:
        frontier = step.select(F.col("_from").alias("source"), F.col("_to").alias("node"))
    else:
        frontier = (
            seeds.select("source")
            .distinct()
            .join(step, F.col("source") == F.col("_from"))
            .select("source", F.col("_to").alias("node"))
            .distinct()
        )
    depth = 1
    frontier = stored(frontier.withColumn("depth", F.lit(depth)))
    found = frontier
    while not frontier.isEmpty() and (max_depth is None or depth < max_depth):
        depth += 1
        nxt = (
            frontier.join(step, F.col("node") == F.col("_from"))
            .select("source", F.col("_to").alias("node"))
            .distinct()
            .join(found.select("source", "node"), ["source", "node"], "left_anti")
        )
        frontier = stored(nxt.withColumn("depth", F.lit(depth)))
        found = found.unionByName(frontier)
    return found


def strongly_connected_members(pairs: DataFrame) -> DataFrame:
    """(node, component_size, component_key) for nodes on a cycle, from all reachable pairs.

    u and v share a component when each reaches the other; u is on a cycle when
    it reaches itself.  The component key is the smallest member by code point.
    """
    fwd = pairs.select(F.col("source").alias("u"), F.col("node").alias("v"))
    back = pairs.select(F.col("node").alias("u"), F.col("source").alias("v"))
    mutual = fwd.join(back, ["u", "v"])
    on_cycle = mutual.where(F.col("u") == F.col("v")).select("u")
    members = mutual.join(on_cycle, "u", "left_semi")
    return members.groupBy(F.col("u").alias("asset_key")).agg(
        F.count_distinct("v").alias("component_size"), F.min("v").alias("component_key")
    )


def all_pairs_shortest(edges: DataFrame) -> DataFrame:
    """(source, node, depth) for every reachable pair, by repeated squaring of the pair table.

    Each round joins the pairs found so far with themselves (min-plus product),
    so round k knows every shortest path of up to 2^k edges: the number of
    rounds grows with the log of the graph's depth, not with its depth.  The
    table is checkpointed each round; it stops when a round adds no pair and
    shortens no path.  Same result as `reachable_pairs(edges)`.
    """
    pairs = edges.select(F.col("src").alias("source"), F.col("dst").alias("node")).distinct().withColumn("depth", F.lit(1))
    pairs = stored(pairs)
    size, total = pairs.agg(F.count(F.lit(1)), F.coalesce(F.sum("depth"), F.lit(0))).first()
    while True:
        left = pairs.alias("l")
        right = pairs.alias("r")
        longer = left.join(right, F.col("l.node") == F.col("r.source")).select(
            F.col("l.source").alias("source"), F.col("r.node").alias("node"), (F.col("l.depth") + F.col("r.depth")).alias("depth")
        )
        merged = stored(pairs.unionByName(longer).groupBy("source", "node").agg(F.min("depth").cast("int").alias("depth")))
        new_size, new_total = merged.agg(F.count(F.lit(1)), F.coalesce(F.sum("depth"), F.lit(0))).first()
        pairs = merged
        if new_size == size and new_total == total:
            return pairs
        size, total = new_size, new_total
