"""Jobs joining the current accounts (from the change feed) with topic events and uploads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions.money import money_sum
from hearth.operators.joins import range_join
from hearth.operators.windows import neighbours_in_order
from hearth.functions.text import normalised
from hearth.plans.events import EVENTS_DUCKDB, topic_events
from hearth.plans.uploads import upload_csv_rows
from hearth.session import use_utc
from hearth.sources.tables import read_table
from hearth.streaming.cdc import current_rows, latest_changes

UTC = dt.timezone.utc
# Sequence ranges per key used to spread a hot key's changes over tasks.
SEQ_BUCKETS = 4096


def current_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """The current accounts table: latest change per key by seq, deletes removed."""
    use_utc(spark)
    feed = read_table(spark, folder, "change_feed").select("source_table", "row_key", "seq", "op", "commit_ts", "after")
    return current_rows(latest_changes(feed))


def cdc_accounts_seen_on_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Current accounts with at least one event on the topic, each once."""
    accounts = current_accounts(spark, folder).where(F.col("account_key").isNotNull())
    seen = topic_events(spark, folder).select(F.col("account").alias("account_key")).distinct()
    return accounts.join(seen, "account_key", "left_semi").select("source_table", "row_key", "account_key")


def account_version_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events per account version, a version being valid from its commit to the key's next change."""
    use_utc(spark)
    feed = read_table(spark, folder, "change_feed").dropDuplicates(["seq"])
    lo, hi = feed.agg(F.min("seq"), F.max("seq")).first()
    width = max(1, ((hi or 0) - (lo or 0)) // SEQ_BUCKETS + 1)
    linked = neighbours_in_order(
        feed.select("source_table", "row_key", "seq", "op", "after", "commit_ts"),
        ["source_table", "row_key"],
        ["seq"],
        F.floor((F.col("seq") - F.lit(lo or 0)) / F.lit(width)),
        ["commit_ts"],
    )
    versions = linked.select(
        "seq", "row_key", "op", F.col("after.account_key").alias("account_key"), F.col("commit_ts").alias("valid_from"),
        F.col("_next.commit_ts").alias("valid_to"),
    ).where((F.col("op") != "d") & F.col("account_key").isNotNull()).drop("op")
    ev = topic_events(spark, folder).select(F.col("account").alias("ev_account"), "event_time", "amount")
    matched = range_join(
        ev.withColumnRenamed("ev_account", "account_key"),
        versions.select("seq", "account_key", "valid_from", "valid_to"),
        "account_key",
        "event_time",
        "valid_from",
        "valid_to",
    )
    per_version = matched.groupBy("seq").agg(F.count(F.lit(1)).alias("n_events"), money_sum("amount").alias("amount_sum"))
    return versions.join(per_version, "seq", "left").select(
        "seq",
        "row_key",
        "account_key",
        "valid_from",
        "valid_to",
        F.coalesce("n_events", F.lit(0)).alias("n_events"),
        "amount_sum",
    )


def account_activity_360(
    spark: SparkSession,
    folder: str,
    start: dt.datetime = dt.datetime(2026, 3, 2, tzinfo=UTC),
    end: dt.datetime = dt.datetime(2026, 4, 1, tzinfo=UTC),
) -> DataFrame:
    """One row per current account: plan, balance and its topic activity in [start, end).

    Events are aggregated per account before the join, so a very active
    account is one row on the join's probe side.
    """
    ev = topic_events(spark, folder).where((F.col("event_time") >= F.lit(start)) & (F.col("event_time") < F.lit(end)))
    activity = ev.groupBy(F.col("account").alias("account_key")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("kind") == "order_placed").alias("n_orders"),
        money_sum(F.when(F.col("kind") == "order_placed", F.col("amount"))).alias("order_value"),
        F.max("event_time").alias("last_event_time"),
    )
    acc = current_accounts(spark, folder)
    return acc.join(activity, "account_key", "left").select(
        "source_table",
        "row_key",
        "account_key",
        normalised(F.col("plan")).alias("plan"),
        "balance",
        F.coalesce("n_events", F.lit(0)).alias("n_events"),
        F.coalesce("n_orders", F.lit(0)).alias("n_orders"),
        "order_value",
        "last_event_time",
    )


def order_value_by_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Order value of current accounts per normalised plan (null plan is its own group)."""
    orders = topic_events(spark, folder).where(F.col("kind") == "order_placed")
    per_account = orders.groupBy(F.col("account").alias("account_key")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("amount").cast("decimal(38,10)")).alias("v")
    )
    acc = current_accounts(spark, folder).select("account_key", normalised(F.col("plan")).alias("plan"))
    matched = per_account.join(acc, "account_key")
    return matched.groupBy("plan").agg(
        F.count_distinct("account_key").alias("n_accounts"),
        F.sum("n").alias("n_orders"),
        F.sum("v").cast("double").alias("order_value"),
    )


def upload_accounts_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Each uploaded account row checked against the current accounts: unknown, plan_differs or match."""
    rows = upload_csv_rows(spark, folder)
    acc = current_accounts(spark, folder).where(F.col("account_key").isNotNull())
    one = acc.groupBy("account_key").agg(F.min_by("plan", "row_key").alias("current_plan"), F.lit(True).alias("_known"))
    joined = rows.join(one, "account_key", "left")
    same = normalised(F.col("plan")).eqNullSafe(normalised(F.col("current_plan")))
    status = F.when(F.col("_known").isNull(), "unknown").when(~same, "plan_differs").otherwise("match")
    return joined.select("source_path", "record_no", "account_key", status.alias("status"), "current_plan")


# DuckDB SQL stating the same results over the stored tables, used as independent checks.
CURRENT_ACCOUNTS_DUCKDB = """
WITH cur AS (
  SELECT source_table, row_key, after.account_key AS account_key, after.display_name AS display_name, after.email AS email,
         after.plan AS plan, after.balance AS balance, after.updated_at AS updated_at, seq AS last_seq, commit_ts AS last_commit_ts
  FROM (SELECT DISTINCT ON (source_table, row_key) * FROM change_feed ORDER BY source_table, row_key, seq DESC)
  WHERE op <> 'd')
"""

ACCOUNT_CDC_APPLY_DUCKDB = CURRENT_ACCOUNTS_DUCKDB + "SELECT * FROM cur"

_EVENTS_AND_ACCOUNTS = EVENTS_DUCKDB + CURRENT_ACCOUNTS_DUCKDB.replace("WITH cur AS", ", cur AS", 1)

CDC_ACCOUNTS_SEEN_ON_TOPIC_DUCKDB = _EVENTS_AND_ACCOUNTS + """
SELECT source_table, row_key, account_key FROM cur WHERE account_key IN (SELECT account FROM events)
"""

ACCOUNT_ACTIVITY_360_DUCKDB = _EVENTS_AND_ACCOUNTS + """
, e AS (SELECT * FROM events WHERE event_time >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AND event_time < TIMESTAMPTZ '2026-04-01 00:00:00+00')
SELECT c.source_table, c.row_key, c.account_key, lower(trim(c.plan)) AS plan, c.balance,
       count(e.event_id) AS n_events, count(e.event_id) FILTER (WHERE e.kind = 'order_placed') AS n_orders,
       sum(e.amount) FILTER (WHERE e.kind = 'order_placed') AS order_value, max(e.event_time) AS last_event_time
FROM cur c LEFT JOIN e ON e.account = c.account_key
GROUP BY c.source_table, c.row_key, c.account_key, c.plan, c.balance
"""

ORDER_VALUE_BY_PLAN_DUCKDB = _EVENTS_AND_ACCOUNTS + """
SELECT lower(trim(c.plan)) AS plan, count(DISTINCT e.account) AS n_accounts, count(*) AS n_orders, sum(e.amount) AS order_value
FROM events e JOIN cur c ON e.account = c.account_key WHERE e.kind = 'order_placed' GROUP BY 1
"""

ACCOUNT_VERSION_EVENT_COUNTS_DUCKDB = EVENTS_DUCKDB + """
, f AS (SELECT DISTINCT ON (seq) * FROM change_feed ORDER BY seq),
v AS (SELECT seq, row_key, op, after.account_key AS account_key, commit_ts AS valid_from,
             lead(commit_ts) OVER (PARTITION BY source_table, row_key ORDER BY seq) AS valid_to FROM f)
SELECT v.seq, v.row_key, v.account_key, v.valid_from, v.valid_to, count(e.event_id) AS n_events, sum(e.amount) AS amount_sum
FROM v LEFT JOIN events e ON e.account = v.account_key AND e.event_time >= v.valid_from
                         AND (v.valid_to IS NULL OR e.event_time < v.valid_to)
WHERE v.op <> 'd' AND v.account_key IS NOT NULL
GROUP BY v.seq, v.row_key, v.account_key, v.valid_from, v.valid_to
"""
