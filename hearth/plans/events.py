"""Batch jobs over the clean events table decoded from the message topic.

Each job takes a SparkSession and the folder holding the platform tables and
returns a DataFrame.  The events are those the ingest stream keeps: valid
records decoded by schema id, one row per event_id, with the earliest broker
time of its copies as ``record_ts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.functions.money import money_sum
from hearth.functions.times import iso_day_of_week, seconds_between
from hearth.operators.windows import group_ranks, running_and_trailing_totals
from hearth.session import use_utc, work_dir
from hearth.sources.objects import read_object_prefix, write_partitioned
from hearth.sources.tables import read_table
from hearth.sources.topic import decode_records, events_from_records

LATENESS_S = 600


def topic_events(spark: SparkSession, folder: str) -> DataFrame:
    """The clean events table of the topic records stored in `folder`."""
    use_utc(spark)
    return events_from_records(read_table(spark, folder, "topic_records"))


def event_time_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar fields (UTC) of each event and how long after event time it reached the broker."""
    ev = topic_events(spark, folder)
    lateness = seconds_between(F.col("event_time"), F.col("record_ts"))
    return ev.select(
        "event_id",
        F.to_date("event_time").alias("event_date"),
        F.hour("event_time").cast("int").alias("hour_of_day"),
        iso_day_of_week(F.col("event_time")).alias("iso_dow"),
        lateness.alias("lateness_s"),
        (lateness > LATENESS_S).alias("is_late"),
    )


def amount_magnitude_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Sign, size and whole-unit rounding (halves away from zero) of each event amount."""
    ev = topic_events(spark, folder).where(F.col("amount").isNotNull())
    a = F.col("amount")
    return ev.select(
        "event_id",
        F.signum(a).cast("int").alias("sign"),
        F.abs(a).alias("abs_amount"),
        F.when(a != 0, F.floor(F.log10(F.abs(a)))).cast("int").alias("magnitude"),
        F.round(a, 0).alias("amount_rounded"),
        F.round(a * 100, 0).cast("bigint").alias("cents"),
    )


def event_tag_positions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per tag of each event with its 0-based position and a promo flag."""
    ev = topic_events(spark, folder).where(F.size("tags") > 0)
    return ev.select(
        "event_id",
        F.posexplode("tags").alias("pos", "tag"),
        F.size("tags").alias("n_tags"),
        F.coalesce(F.array_contains("tags", "promo"), F.lit(False)).alias("has_promo"),
    ).select("event_id", F.col("pos").cast("int"), "tag", F.col("n_tags").cast("int"), "has_promo")


def late_events(ev: DataFrame) -> DataFrame:
    """Events whose event time is more than the allowed lateness before their broker time."""
    return ev.where(F.col("event_time") < F.col("record_ts") - F.expr(f"INTERVAL {LATENESS_S} SECONDS"))


def late_events_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Events too late for the streaming alerts, per topic and UTC hour of arrival."""
    ev = late_events(topic_events(spark, folder))
    return ev.groupBy("topic", F.date_trunc("hour", "record_ts").alias("arrival_hour")).agg(
        F.count(F.lit(1)).alias("n_late"),
        F.max(seconds_between(F.col("event_time"), F.col("record_ts"))).alias("max_lateness_s"),
    )


def distinct_accounts_per_kind(spark: SparkSession, folder: str) -> DataFrame:
    """Exact event and distinct-account counts per topic and kind."""
    ev = topic_events(spark, folder)
    return ev.groupBy("topic", "kind").agg(
        F.count(F.lit(1)).alias("n_events"), F.count_distinct("account").alias("n_accounts")
    )


def event_amount_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Amount totals with rollup subtotals; grouping flags tell subtotals from null keys."""
    ev = topic_events(spark, folder).where(F.col("amount").isNotNull())
    return ev.rollup("region", "currency", "kind").agg(
        F.grouping("region").cast("boolean").alias("g_region"),
        F.grouping("currency").cast("boolean").alias("g_currency"),
        F.grouping("kind").cast("boolean").alias("g_kind"),
        F.count(F.lit(1)).alias("n_events"),
        money_sum("amount").alias("amount_sum"),
    )


def topic_schema_version_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Daily decode health: records per schema version, unknown versions, unreadable values."""
    use_utc(spark)
    records = read_table(spark, folder, "topic_records").dropDuplicates(["topic", "partition", "offset"])
    dec = decode_records(records)
    err = F.col("error")
    return dec.groupBy(F.to_date("timestamp").alias("day"), "topic").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(err.isNull() & (F.col("schema_id") == 1)).alias("n_v1"),
        F.count_if(err.isNull() & (F.col("schema_id") == 2)).alias("n_v2"),
        F.count_if(err.isin("unknown_schema", "bad_payload")).alias("n_unknown"),
        F.count_if(err.isin("null_value", "not_object")).alias("n_unreadable"),
    )


def hourly_event_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Events, distinct accounts, amount and refunds per UTC hour of event time and topic."""
    ev = topic_events(spark, folder)
    return ev.groupBy(F.date_trunc("hour", "event_time").alias("hour"), "topic").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_distinct("account").alias("n_accounts"),
        money_sum("amount").alias("amount_sum"),
        F.count_if(F.col("kind") == "refund_issued").alias("n_refunds"),
    )


def account_spend_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts ranked by order value within their region (rank, dense rank, row number, percent rank)."""
    ev = topic_events(spark, folder).where(
        (F.col("kind") == "order_placed") & F.col("amount").isNotNull() & F.col("region").isNotNull()
    )
    totals = ev.groupBy("region", "account").agg(money_sum("amount").alias("total"))
    ranked = group_ranks(totals, "region", "total", "account")
    return ranked.select("region", "account", "total", "rnk", "dense_rnk", "row_no", "pct_rank")


def account_running_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Running total and trailing seven-day total and count of amounts per account."""
    ev = topic_events(spark, folder).where(F.col("amount").isNotNull())
    return running_and_trailing_totals(
        ev.select("event_id", "account", "event_time", "amount"),
        key="account",
        time="event_time",
        tiebreak="event_id",
        value="amount",
        trailing_seconds=7 * 86400,
    ).select("event_id", "account", "event_time", "amount", "running_sum", "moving_7d", "n_7d")


def top_accounts_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """The three accounts with the highest order value on each UTC day."""
    ev = topic_events(spark, folder).where((F.col("kind") == "order_placed") & F.col("amount").isNotNull())
    spend = ev.groupBy(F.to_date("event_time").alias("day"), "account").agg(money_sum("amount").alias("spend"))
    w = Window.partitionBy("day").orderBy(F.desc("spend"), F.asc("account"))
    return (
        spend.withColumn("pos", F.row_number().over(w).cast("int"))
        .where(F.col("pos") <= 3)
        .select("day", "pos", "account", "spend")
    )


def event_distinct_accounts_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Daily events (exact) and distinct accounts (HyperLogLog++, about 1% error)."""
    ev = topic_events(spark, folder)
    return ev.groupBy(F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.approx_count_distinct("account", rsd=0.01).alias("approx_accounts"),
    )


def topic_partition_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: highest offset, distinct offsets read and broker time span.

    The ingest stream keeps its source offsets in its checkpoint and the same
    highest offsets and time spans in its progress table, so a restart resumes
    after `max_offset` of each partition.
    """
    use_utc(spark)
    rec = read_table(spark, folder, "topic_records")
    return rec.groupBy("topic", "partition").agg(
        F.max("offset").alias("max_offset"),
        F.count_distinct("offset").alias("records"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def topic_payload_versions_union(spark: SparkSession, folder: str) -> DataFrame:
    """Valid payloads of both schema versions in one table, amount as double; fields that version 1 lacks are null."""
    use_utc(spark)
    valid = decode_records(read_table(spark, folder, "topic_records")).where(F.col("error").isNull())
    return valid.select(
        "schema_id", "event_id", "account", "kind", "amount", F.col("currency_raw").alias("currency"), "region", "tags", "event_time"
    )


def object_prefix_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Store events under a date/topic partitioned prefix, then read three days of one topic.

    The read names only the prefix; partition discovery supplies event_date and
    topic, and the filter prunes the scan to the matching directories.
    """
    ev = topic_events(spark, folder).withColumn("event_date", F.to_date("event_time"))
    prefix = work_dir(spark, "events_by_date_topic")
    write_partitioned(
        ev.select("event_id", "account", "kind", "amount", "event_time", "event_date", "topic"),
        prefix,
        ["event_date", "topic"],
    )
    scanned = read_object_prefix(spark, prefix)
    return scanned.where(
        F.col("event_date").between(F.lit("2026-03-10").cast("date"), F.lit("2026-03-12").cast("date"))
        & (F.col("topic") == "app.commerce")
    ).select("event_id", "account", "kind", "amount", "event_time", "event_date", "topic")


# DuckDB SQL stating the same results over the stored tables (registered as views under
# their names), used as independent checks.  EVENTS_DUCKDB defines the clean events.
EVENTS_DUCKDB = """
WITH rec AS (
  SELECT topic, "partition" AS part, "offset" AS off, "timestamp" AS record_ts, decode(value) AS v
  FROM topic_records WHERE value IS NOT NULL
), obj AS (
  SELECT *, CAST(v AS JSON) AS j FROM rec WHERE json_valid(v) AND json_type(CAST(v AS JSON)) = 'OBJECT'
), env AS (
  SELECT topic, part, off, record_ts, TRY_CAST(json_extract_string(j, '$.schema_id') AS BIGINT) AS sid,
         json_extract(j, '$.payload') AS p
  FROM obj
), copies AS (
  SELECT topic, part, off, record_ts, CAST(sid AS INTEGER) AS schema_id,
         TRY_CAST(json_extract_string(p, '$.event_id') AS BIGINT) AS event_id,
         json_extract_string(p, '$.account') AS account,
         json_extract_string(p, '$.kind') AS kind,
         TRY_CAST(json_extract_string(p, '$.amount') AS DOUBLE) AS amount,
         CASE WHEN sid = 2 THEN upper(trim(json_extract_string(p, '$.currency'))) END AS currency,
         CASE WHEN sid = 2 THEN json_extract_string(p, '$.region') END AS region,
         CASE WHEN sid = 2 THEN CAST(json_extract(p, '$.tags') AS VARCHAR[]) END AS tags,
         TRY_CAST(json_extract_string(p, '$.event_time') AS TIMESTAMPTZ) AS event_time
  FROM env WHERE sid IN (1, 2) AND json_type(p) = 'OBJECT'
), events AS (
  SELECT DISTINCT ON (event_id) event_id, schema_id, topic, account, kind, amount, currency, region, tags, event_time, record_ts
  FROM copies
  WHERE event_id IS NOT NULL AND account IS NOT NULL AND kind IS NOT NULL AND event_time IS NOT NULL
  ORDER BY event_id, record_ts, topic, part, off
)
"""

TOPIC_EVENTS_DUCKDB = EVENTS_DUCKDB + "SELECT * FROM events"

EVENT_TIME_LATENESS_DUCKDB = EVENTS_DUCKDB + """
SELECT event_id, CAST(event_time AS DATE) AS event_date, CAST(hour(event_time) AS INTEGER) AS hour_of_day,
       CAST(isodow(event_time) AS INTEGER) AS iso_dow,
       (epoch_us(record_ts) - epoch_us(event_time)) / 1000000.0 AS lateness_s,
       (epoch_us(record_ts) - epoch_us(event_time)) / 1000000.0 > 600 AS is_late
FROM events
"""

AMOUNT_MAGNITUDE_BUCKETS_DUCKDB = EVENTS_DUCKDB + """
SELECT event_id, CAST(sign(amount) AS INTEGER) AS sign, abs(amount) AS abs_amount,
       CASE WHEN amount <> 0 THEN CAST(floor(log10(abs(amount))) AS INTEGER) END AS magnitude,
       round(amount) AS amount_rounded, CAST(round(amount * 100) AS BIGINT) AS cents
FROM events WHERE amount IS NOT NULL
"""

EVENT_TAG_POSITIONS_DUCKDB = EVENTS_DUCKDB + """
SELECT event_id, CAST(generate_subscripts(tags, 1) - 1 AS INTEGER) AS pos, unnest(tags) AS tag,
       CAST(len(tags) AS INTEGER) AS n_tags, list_contains(tags, 'promo') AS has_promo
FROM events WHERE len(tags) > 0
"""

LATE_EVENTS_PER_HOUR_DUCKDB = EVENTS_DUCKDB + """
SELECT topic, date_trunc('hour', record_ts) AS arrival_hour, count(*) AS n_late,
       max((epoch_us(record_ts) - epoch_us(event_time)) / 1000000.0) AS max_lateness_s
FROM events WHERE event_time < record_ts - INTERVAL 10 MINUTE
GROUP BY 1, 2
"""

DISTINCT_ACCOUNTS_PER_KIND_DUCKDB = EVENTS_DUCKDB + """
SELECT topic, kind, count(*) AS n_events, count(DISTINCT account) AS n_accounts FROM events GROUP BY 1, 2
"""

EVENT_AMOUNT_ROLLUP_DUCKDB = EVENTS_DUCKDB + """
SELECT region, currency, kind, grouping(region) = 1 AS g_region, grouping(currency) = 1 AS g_currency,
       grouping(kind) = 1 AS g_kind, count(*) AS n_events, sum(amount) AS amount_sum
FROM events WHERE amount IS NOT NULL
GROUP BY ROLLUP (region, currency, kind)
"""

HOURLY_EVENT_METRICS_DUCKDB = EVENTS_DUCKDB + """
SELECT date_trunc('hour', event_time) AS hour, topic, count(*) AS n_events, count(DISTINCT account) AS n_accounts,
       sum(amount) AS amount_sum, count(*) FILTER (WHERE kind = 'refund_issued') AS n_refunds
FROM events GROUP BY 1, 2
"""

ACCOUNT_SPEND_RANK_DUCKDB = EVENTS_DUCKDB + """
SELECT region, account, total,
       CAST(rank() OVER w AS INTEGER) AS rnk, CAST(dense_rank() OVER w AS INTEGER) AS dense_rnk,
       CAST(row_number() OVER (PARTITION BY region ORDER BY total DESC, account) AS INTEGER) AS row_no,
       percent_rank() OVER w AS pct_rank
FROM (SELECT region, account, sum(amount) AS total FROM events
      WHERE kind = 'order_placed' AND amount IS NOT NULL AND region IS NOT NULL GROUP BY 1, 2)
WINDOW w AS (PARTITION BY region ORDER BY total DESC)
"""

ACCOUNT_RUNNING_AMOUNT_DUCKDB = EVENTS_DUCKDB + """
SELECT event_id, account, event_time, amount,
       sum(amount) OVER (PARTITION BY account ORDER BY event_time, event_id ROWS UNBOUNDED PRECEDING) AS running_sum,
       sum(amount) OVER (PARTITION BY account ORDER BY event_time RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND CURRENT ROW) AS moving_7d,
       count(*) OVER (PARTITION BY account ORDER BY event_time RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND CURRENT ROW) AS n_7d
FROM events WHERE amount IS NOT NULL
"""

TOP_ACCOUNTS_PER_DAY_DUCKDB = EVENTS_DUCKDB + """
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY spend DESC, account) AS INTEGER) AS pos, account, spend
FROM (SELECT CAST(event_time AS DATE) AS day, account, sum(amount) AS spend FROM events
      WHERE kind = 'order_placed' AND amount IS NOT NULL GROUP BY 1, 2)
QUALIFY pos <= 3
"""

TOPIC_PARTITION_OFFSETS_DUCKDB = """
SELECT topic, "partition", max("offset") AS max_offset, count(DISTINCT "offset") AS records,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM topic_records GROUP BY 1, 2
"""

DISTINCT_ACCOUNTS_APPROX_REFERENCE_DUCKDB = EVENTS_DUCKDB + """
SELECT CAST(event_time AS DATE) AS day, count(*) AS n_events, count(DISTINCT account) AS approx_accounts FROM events GROUP BY 1
"""

TOPIC_PAYLOAD_VERSIONS_UNION_DUCKDB = EVENTS_DUCKDB.split("), events AS (")[0] + """)
, raw_copies AS (
  SELECT CAST(sid AS INTEGER) AS schema_id, TRY_CAST(json_extract_string(p, '$.event_id') AS BIGINT) AS event_id,
         json_extract_string(p, '$.account') AS account, json_extract_string(p, '$.kind') AS kind,
         TRY_CAST(json_extract_string(p, '$.amount') AS DOUBLE) AS amount,
         CASE WHEN sid = 2 THEN json_extract_string(p, '$.currency') END AS currency,
         CASE WHEN sid = 2 THEN json_extract_string(p, '$.region') END AS region,
         CASE WHEN sid = 2 THEN CAST(json_extract(p, '$.tags') AS VARCHAR[]) END AS tags,
         TRY_CAST(json_extract_string(p, '$.event_time') AS TIMESTAMPTZ) AS event_time
  FROM env WHERE sid IN (1, 2) AND json_type(p) = 'OBJECT')
SELECT * FROM raw_copies
WHERE event_id IS NOT NULL AND account IS NOT NULL AND kind IS NOT NULL AND event_time IS NOT NULL
"""

OBJECT_PREFIX_SCAN_DUCKDB = EVENTS_DUCKDB + """
SELECT event_id, account, kind, amount, event_time, CAST(event_time AS DATE) AS event_date, topic FROM events
WHERE CAST(event_time AS DATE) BETWEEN DATE '2026-03-10' AND DATE '2026-03-12' AND topic = 'app.commerce'
"""

TOPIC_SCHEMA_VERSION_MIX_DUCKDB = """
WITH rec AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records ORDER BY topic, "partition", "offset"),
t AS (SELECT topic, CAST("timestamp" AS DATE) AS day, decode(value) AS v FROM rec),
o AS (SELECT *, coalesce(CASE WHEN json_valid(v) THEN json_type(v) END = 'OBJECT', false) AS is_obj FROM t),
c AS (SELECT *,
        CASE WHEN is_obj THEN TRY_CAST(json_extract_string(v, '$.schema_id') AS BIGINT) END AS sid,
        CASE WHEN is_obj THEN json_extract(v, '$.payload') END AS p FROM o),
k AS (SELECT day, topic, is_obj, sid,
        sid IN (1, 2) AND json_type(p) = 'OBJECT'
        AND TRY_CAST(json_extract_string(p, '$.event_id') AS BIGINT) IS NOT NULL
        AND json_extract_string(p, '$.account') IS NOT NULL AND json_extract_string(p, '$.kind') IS NOT NULL
        AND TRY_CAST(json_extract_string(p, '$.event_time') AS TIMESTAMPTZ) IS NOT NULL AS ok
      FROM c)
SELECT day, topic, count(*) AS n_records,
       count(*) FILTER (WHERE ok AND sid = 1) AS n_v1, count(*) FILTER (WHERE ok AND sid = 2) AS n_v2,
       count(*) FILTER (WHERE is_obj AND NOT coalesce(ok, false)) AS n_unknown, count(*) FILTER (WHERE NOT is_obj) AS n_unreadable
FROM k GROUP BY 1, 2
"""
