"""Lineage jobs: downstream and upstream reach, impact counts and cycle groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators.graph import all_pairs_shortest, distinct_edges, reachable_pairs, strongly_connected_members
from hearth.session import checkpoint_root
from hearth.sources.tables import read_table

LANDING_ASSET = "warehouse://prod.raw/app_events_landing"


def lineage_graph(spark: SparkSession, folder: str) -> DataFrame:
    checkpoint_root(spark)
    return distinct_edges(read_table(spark, folder, "lineage_edges"))


def lineage_downstream_reach(spark: SparkSession, folder: str, seed: str = LANDING_ASSET, max_depth: int = 10) -> DataFrame:
    """Every asset downstream of `seed` within `max_depth` edges, at its shortest depth."""
    edges = lineage_graph(spark, folder)
    seeds = spark.createDataFrame([(seed,)], "source string")
    pairs = reachable_pairs(edges, seeds, max_depth=max_depth)
    return pairs.where(F.col("node") != F.lit(seed)).select(
        F.col("node").alias("asset_key"), F.col("depth").cast("int").alias("depth")
    )


def lineage_upstream_reach(spark: SparkSession, folder: str, max_depth: int = 3) -> DataFrame:
    """For every asset, each upstream source within `max_depth` hops at its shortest depth."""
    edges = lineage_graph(spark, folder)
    pairs = reachable_pairs(edges, max_depth=max_depth, reverse=True)
    return pairs.where(F.col("node") != F.col("source")).select(
        F.col("source").alias("asset_key"), F.col("node").alias("ancestor"), F.col("depth").cast("int").alias("depth")
    )


def lineage_impact_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per asset: direct dependants, all dependants, and the deepest shortest path to one."""
    edges = lineage_graph(spark, folder)
    pairs = all_pairs_shortest(edges).where(F.col("node") != F.col("source"))
    per_source = pairs.groupBy(F.col("source").alias("asset_key")).agg(
        F.count_if(F.col("depth") == 1).alias("n_direct"),
        F.count(F.lit(1)).alias("n_downstream"),
        F.max("depth").cast("int").alias("max_depth"),
    )
    assets = edges.select(F.col("src").alias("asset_key")).union(edges.select(F.col("dst").alias("asset_key"))).distinct()
    return assets.join(per_source, "asset_key", "left").select(
        "asset_key",
        F.coalesce("n_direct", F.lit(0)).alias("n_direct"),
        F.coalesce("n_downstream", F.lit(0)).alias("n_downstream"),
        F.coalesce("max_depth", F.lit(0)).alias("max_depth"),
    )


def lineage_cycle_members(spark: SparkSession, folder: str) -> DataFrame:
    """Assets on a lineage cycle with the size and smallest key of their strongly connected group."""
    edges = lineage_graph(spark, folder)
    return strongly_connected_members(all_pairs_shortest(edges))


# DuckDB SQL stating the same results over the stored tables, used as independent checks.
LINEAGE_DOWNSTREAM_REACH_DUCKDB = """
WITH RECURSIVE e AS (SELECT DISTINCT src_key AS s, dst_key AS d FROM lineage_edges),
r(node, depth) AS (SELECT d, 1 FROM e WHERE s = 'warehouse://prod.raw/app_events_landing'
                   UNION SELECT e.d, r.depth + 1 FROM r JOIN e ON e.s = r.node WHERE r.depth < 10)
SELECT node AS asset_key, CAST(min(depth) AS INTEGER) AS depth FROM r
WHERE node <> 'warehouse://prod.raw/app_events_landing' GROUP BY node
"""

LINEAGE_UPSTREAM_REACH_DUCKDB = """
WITH RECURSIVE e AS (SELECT DISTINCT src_key AS s, dst_key AS d FROM lineage_edges),
r(asset, anc, depth) AS (SELECT d, s, 1 FROM e
                         UNION SELECT r.asset, e.s, r.depth + 1 FROM r JOIN e ON e.d = r.anc WHERE r.depth < 3)
SELECT asset AS asset_key, anc AS ancestor, CAST(min(depth) AS INTEGER) AS depth FROM r WHERE asset <> anc GROUP BY 1, 2
"""

_CLOSURE_DUCKDB = """
WITH RECURSIVE e AS (SELECT DISTINCT src_key AS s, dst_key AS d FROM lineage_edges),
nodes AS (SELECT s AS k FROM e UNION SELECT d FROM e),
r(src, node, depth) AS (SELECT s, d, 1 FROM e
                        UNION SELECT r.src, e.d, r.depth + 1 FROM r JOIN e ON e.s = r.node
                        WHERE r.depth < (SELECT count(*) FROM nodes)),
c AS (SELECT src, node, min(depth) AS depth FROM r GROUP BY 1, 2)
"""

LINEAGE_IMPACT_COUNTS_DUCKDB = _CLOSURE_DUCKDB + """
SELECT k AS asset_key, count(c.node) FILTER (WHERE c.depth = 1) AS n_direct, count(c.node) AS n_downstream,
       CAST(coalesce(max(c.depth), 0) AS INTEGER) AS max_depth
FROM nodes LEFT JOIN c ON c.src = nodes.k AND c.node <> c.src GROUP BY k
"""

LINEAGE_CYCLE_MEMBERS_DUCKDB = _CLOSURE_DUCKDB + """
, m AS (SELECT a.src AS u, a.node AS v FROM c a JOIN c b ON a.src = b.node AND a.node = b.src)
SELECT u AS asset_key, count(DISTINCT v) AS component_size, min(v) AS component_key FROM m
WHERE u IN (SELECT src FROM c WHERE src = node) GROUP BY u
"""
