"""Who uses the SQL workbench under which grants, how busy it is, and what its users build."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions.text import normalised, table_references
from hearth.operators.concurrency import peak_per_hour
from hearth.operators.joins import asof_join
from hearth.operators.snapshots import write_run
from hearth.session import use_utc, work_dir
from hearth.sources.tables import read_table

UTC = dt.timezone.utc
#: A statement that builds a table: its name parts db and table.
TABLE_BUILD = r"(?i)^\s*create\s+table\s+(?:if\s+not\s+exists\s+)?([\p{L}\p{N}_]+)\.([\p{L}\p{N}_]+)\s+as(?![\p{L}\p{N}_])"


def grants_in_force(queries: DataFrame, grants: DataFrame) -> DataFrame:
    """`queries` with the latest grant (grant_value, granted_at) that covered each when it was submitted.

    A grant (role, value, granted_at) covers its role's queries of the database `value`, or of all for '*'; of two
    made at one instant the exact one counts.
    """
    named = grants.select("role", "value", "granted_at")
    exact = named.withColumn("database_name", F.col("value"))
    found = asof_join(queries, exact, ["role", "database_name"], "submitted_at", "granted_at", "exact")
    found = asof_join(found, named.where("value = '*'"), ["role"], "submitted_at", "granted_at", "every")
    wider = F.col("exact").isNull() | (F.col("every.granted_at") > F.col("exact.granted_at"))
    grant = F.when(wider & F.col("every").isNotNull(), F.struct("every.value", "every.granted_at")).otherwise(F.struct("exact.value", "exact.granted_at"))
    return found.select(*queries.columns, grant["value"].alias("grant_value"), grant["granted_at"].alias("granted_at"))


def query_log_asof_role(spark: SparkSession, folder: str) -> DataFrame:
    """Each query with the grant on its database that its role had when it was submitted."""
    use_utc(spark)
    grants = read_table(spark, folder, "access_grants").where("dataset = 'query_history' AND column_name = 'database_name'")
    queries = read_table(spark, folder, "query_history").select("query_id", "role", "database_name", "submitted_at")
    return grants_in_force(queries, grants)


def workbench_concurrency_hourly(
    spark: SparkSession,
    folder: str,
    first_hour: dt.datetime = dt.datetime(2026, 3, 1, tzinfo=UTC),
    last_hour: dt.datetime = dt.datetime(2026, 3, 31, 23, tzinfo=UTC),
) -> DataFrame:
    """The most queries that ran at one instant of each hour, and the time that queries ran in it."""
    use_utc(spark)
    return peak_per_hour(read_table(spark, folder, "query_history").select("started_at", "ended_at"), "started_at", "ended_at", first_hour, last_hour)


def built_tables(queries: DataFrame) -> DataFrame:
    """(src_table, dst_table, n_builds, last_built) of the tables that successful queries created from others."""
    name = lambda part: F.lower(F.regexp_extract("sql_text", TABLE_BUILD, part))
    built = queries.where((normalised(F.col("status")) == "success") & F.col("sql_text").rlike(TABLE_BUILD))
    sources = F.array_distinct(F.transform(table_references(F.col("sql_text")), lambda r: F.concat_ws(".", r["database_name"], r["table_name"])))
    edges = built.select(F.explode(sources).alias("src_table"), F.concat_ws(".", name(1), name(2)).alias("dst_table"), "submitted_at")
    return edges.where("src_table != dst_table").groupBy("src_table", "dst_table").agg(
        F.count(F.lit(1)).alias("n_builds"), F.max("submitted_at").alias("last_built")
    )


def workbench_table_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Put the tables that workbench users built, and what from, beside the observed lineage; return these edges.

    The stored lineage is a folder with a partition per kind of edge, so a rerun replaces the workbench's alone.
    """
    use_utc(spark)
    target = work_dir(spark, "lineage")
    write_run(read_table(spark, folder, "lineage_edges"), target, ["rel"])
    built = built_tables(read_table(spark, folder, "query_history").select("sql_text", "status", "submitted_at"))
    edges = built.select(
        F.col("src_table").alias("src_key"), F.col("dst_table").alias("dst_key"), F.lit("built_from").alias("rel"),
        F.lit("workbench").alias("job_name"), F.col("last_built").alias("observed_at"), "n_builds",
    )
    write_run(edges, target, ["rel"])
    stored = spark.read.schema(edges.schema).parquet(target).where("rel = 'built_from'")
    return stored.select(F.col("src_key").alias("src_table"), F.col("dst_key").alias("dst_table"), "n_builds", F.col("observed_at").alias("last_built"))


QUERY_LOG_ASOF_ROLE_DUCKDB = """
SELECT query_id, role, database_name, submitted_at, g.value AS grant_value, g.granted_at
FROM query_history q LEFT JOIN LATERAL (
  SELECT value, granted_at FROM access_grants a
  WHERE a.dataset = 'query_history' AND a.column_name = 'database_name' AND a.role = q.role
    AND a.value IN (q.database_name, '*') AND a.granted_at <= q.submitted_at
  ORDER BY a.granted_at DESC, a.value = '*' LIMIT 1) g ON true
"""

WORKBENCH_CONCURRENCY_DUCKDB = """
WITH q AS (SELECT started_at AS s, ended_at AS e FROM query_history WHERE ended_at > started_at),
hours AS (SELECT unnest(generate_series(TIMESTAMPTZ '2026-03-01 00:00:00+00', TIMESTAMPTZ '2026-03-31 23:00:00+00', INTERVAL 1 HOUR)) AS hour),
instants AS (SELECT hour, hour AS t FROM hours UNION SELECT date_trunc('hour', s), s FROM q),
running AS (SELECT i.hour, i.t, count(q.s) AS n FROM instants i LEFT JOIN q ON q.s <= i.t AND q.e > i.t GROUP BY 1, 2),
peaks AS (SELECT hour, max(n) AS peak_running FROM running GROUP BY 1),
busy AS (SELECT hour, sum(epoch_us(least(e, hour + INTERVAL 1 HOUR)) - epoch_us(greatest(s, hour))) / 1e6 AS run_s
         FROM hours JOIN q ON s < hour + INTERVAL 1 HOUR AND e > hour GROUP BY 1)
SELECT hour, peak_running, (SELECT min(t) FROM running r WHERE r.hour = h.hour AND r.n = p.peak_running) AS peak_at, coalesce(run_s, 0) AS run_s
FROM hours h JOIN peaks p USING (hour) LEFT JOIN busy USING (hour)
"""

WORKBENCH_TABLE_LINEAGE_DUCKDB = r"""
WITH built AS (
  SELECT query_id, submitted_at, sql_text,
         lower(regexp_extract(sql_text, '(?i)^\s*create\s+table\s+(?:if\s+not\s+exists\s+)?(\w+\.\w+)\s+as\b', 1)) AS dst
  FROM query_history WHERE lower(trim(status)) = 'success'),
refs AS (
  SELECT DISTINCT query_id, submitted_at, dst, lower(regexp_replace(unnest(regexp_extract_all(sql_text, '(?i)\b(?:from|join)\s+\w+\.\w+')), '(?i)^(from|join)\s+', '')) AS src
  FROM built WHERE dst != '')
SELECT src, dst, count(*), max(submitted_at) FROM refs WHERE src != dst GROUP BY 1, 2
"""
