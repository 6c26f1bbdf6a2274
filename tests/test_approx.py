"""Approximate jobs held to their stated error against exact computations on the tables."""

import numpy as np
from pyspark.sql import functions as F

from hearth.plans.events import event_distinct_accounts_approx, topic_events
from hearth.plans.quality import table_profile_approx, table_profile_exact
from hearth.plans.workbench import query_latency_approx_percentiles, query_log


def test_distinct_accounts_within_five_percent(spark, sf001):
    exact = {
        r["day"]: r["n"]
        for r in topic_events(spark, sf001).groupBy(F.to_date("event_time").alias("day")).agg(F.count_distinct("account").alias("n")).collect()
    }
    for r in event_distinct_accounts_approx(spark, sf001).collect():
        assert abs(r["approx_accounts"] - exact[r["day"]]) <= 0.05 * exact[r["day"]]


def test_profile_approx_matches_exact_but_distinct(spark, sf001):
    exact = {(r["table_name"], r["column_name"]): r for r in table_profile_exact(spark, sf001).collect()}
    for r in table_profile_approx(spark, sf001).collect():
        e = exact[(r["table_name"], r["column_name"])]
        assert [r[c] for c in r.__fields__ if c != "n_distinct"] == [e[c] for c in e.__fields__ if c != "n_distinct"]
        assert abs(r["n_distinct"] - e["n_distinct"]) <= 0.05 * e["n_distinct"]


def test_latency_percentiles_within_one_percent_of_rank(spark, sf001):
    q = query_log(spark, sf001).where(F.col("started_at").isNotNull() & F.col("ended_at").isNotNull())
    d = q.select("role", ((F.unix_micros("ended_at") - F.unix_micros("started_at")) / 1000.0).alias("d")).toPandas()
    for r in query_latency_approx_percentiles(spark, sf001).collect():
        vals = np.sort(d.loc[d["role"] == r["role"], "d"].to_numpy())
        n = len(vals)
        assert r["n"] == n
        for p, name in [(0.5, "p50_ms"), (0.9, "p90_ms"), (0.99, "p99_ms")]:
            ranks = np.nonzero(vals == r[name])[0]
            assert len(ranks) and min(abs(ranks - p * n)) <= 0.01 * n + 1
