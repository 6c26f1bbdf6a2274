"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.session import stored


def _toward_minimum(links: DataFrame, down_only: bool) -> DataFrame:
    """Relink each node's neighbours to the smallest of them (and the node itself).

    With `down_only`, a node speaks only for its smaller neighbours and itself; otherwise for its larger ones.
    """
    near = links if down_only else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    moved = near.join(least, "a").select(F.col("b").alias("x"), "m", "a")
    if down_only:
        moved = moved.select("x", "m").unionByName(least.select(F.col("a").alias("x"), "m"))
    else:
        moved = moved.where(F.col("x") > F.col("a")).select("x", "m")
    return moved.where(F.col("x") > F.col("m")).select(F.col("x").alias("a"), F.col("m").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in `links` (columns a and b); component is the smallest node reachable.

    Alternates two relinking steps until every node hangs on its component's smallest node; the number of
    steps grows with the logarithm of the longest chain.  Each round is checkpointed, so the plan stays short
    and a lost executor costs no more than one round.  An empty table gives an empty result.
    """
    ends = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    state, seen = stored(ends), None
    while True:
        mark = state.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen:
            break
        seen = mark
        state = stored(_toward_minimum(_toward_minimum(state, down_only=False), down_only=True))
    roots = state.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return state.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
