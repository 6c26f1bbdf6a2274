"""How accounts use the platform over time: sessions of activity and weekly retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators.sessions import sessions
from hearth.plans.events import EVENTS_DUCKDB, topic_events

SESSION_GAP_S = 30 * 60


def account_sessionised_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's events in sessions, parted by half an hour or more without any."""
    return sessions(topic_events(spark, folder).select("account", "event_time"), "account", "event_time", SESSION_GAP_S)


def weekly_retention(events: DataFrame, key: str, time: str) -> DataFrame:
    """Of the keys first seen in each week, how many were seen again in each week up to the last.

    A key's events are counted into its weeks before any shuffle, so a busy key is no more work than others.
    """
    weeks = events.groupBy(key).agg(F.collect_set(F.date_trunc("week", time).cast("date")).alias("weeks"))
    seen = weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    active = seen.groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("n_active"))
    sizes = active.where("week = cohort_week").select("cohort_week", F.col("n_active").alias("n_accounts"))
    last = active.agg(F.max("week").alias("last"))
    every = F.explode(F.sequence("cohort_week", "last", F.expr("INTERVAL 7 DAYS")))
    grid = sizes.join(F.broadcast(last)).select("cohort_week", "n_accounts", every.alias("week"))  # one row per pair of weeks
    return grid.join(active, ["cohort_week", "week"], "left").select(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"), "n_accounts",
        F.coalesce("n_active", F.lit(0)).alias("n_active"), (F.coalesce("n_active", F.lit(0)) / F.col("n_accounts")).alias("retention"),
    )


def account_retention_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Of the accounts first active in each week, how many were active again in each later week."""
    return weekly_retention(topic_events(spark, folder).select("account", "event_time"), "account", "event_time")


ACCOUNT_SESSIONS_DUCKDB = EVENTS_DUCKDB + """
, marked AS (SELECT account, event_time, coalesce(event_time - lag(event_time) OVER w >= INTERVAL 30 MINUTE, true) AS fresh
             FROM events WINDOW w AS (PARTITION BY account ORDER BY event_time)),
numbered AS (SELECT *, count(*) FILTER (fresh) OVER (PARTITION BY account ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS n FROM marked)
SELECT account, min(event_time), max(event_time), count(*) FROM numbered GROUP BY account, n
"""

ACCOUNT_RETENTION_DUCKDB = EVENTS_DUCKDB + """
, weeks AS (SELECT DISTINCT account, CAST(date_trunc('week', event_time) AS DATE) AS week FROM events),
firsts AS (SELECT account, min(week) AS cohort FROM weeks GROUP BY 1),
grid AS (SELECT cohort, n, unnest(generate_series(0, CAST(((SELECT max(week) FROM weeks) - cohort) / 7 AS INT))) AS k
         FROM (SELECT cohort, count(*) AS n FROM firsts GROUP BY 1))
SELECT g.cohort, g.k, g.n, count(w.account), count(w.account) / g.n
FROM grid g JOIN firsts f ON f.cohort = g.cohort LEFT JOIN weeks w ON w.account = f.account AND w.week = g.cohort + CAST(g.k * 7 AS INT)
GROUP BY 1, 2, 3
"""
