"""Streaming jobs run over the stored raw tables as bounded replays.

Each job reads its table as a stream with an explicit schema, runs with the
available-now trigger into tables under a fresh folder of the cluster's
checkpoint root, and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.plans.events import EVENTS_DUCKDB
from hearth.session import use_utc, work_dir
from hearth.sources.tables import table_path
from hearth.streaming.alerts import commerce_windows, refund_windows, run_window_alert
from hearth.streaming.cdc import apply_changes, latest_changes, publish_changes, read_current, read_published
from hearth.streaming.ingest import ingest_topic, read_events
from hearth.streaming.latency import match_requests, read_outcomes
from hearth.streaming.sources import compact


def _schema(spark: SparkSession, folder: str, name: str):
    return spark.read.parquet(table_path(folder, name)).schema


def topic_ingest_events(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the topic records into the clean events table (bad records quarantined)."""
    use_utc(spark)
    out = work_dir(spark, "topic_ingest")
    ingest_topic(
        spark,
        table_path(folder, "topic_records"),
        f"{out}/events",
        f"{out}/quarantine",
        f"{out}/_checkpoint",
        progress_path=f"{out}/progress",
    )
    return read_events(spark, f"{out}/events")


def account_cdc_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the change feed into the current accounts table; highest seq wins, deletes stick."""
    use_utc(spark)
    out = work_dir(spark, "accounts")
    apply_changes(spark, table_path(folder, "change_feed"), _schema(spark, folder, "change_feed"), f"{out}/state", f"{out}/_checkpoint")
    return read_current(spark, f"{out}/state")


def account_changes_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the change feed as keyed JSON records; return the published records read back."""
    use_utc(spark)
    out = work_dir(spark, "account_changes")
    publish_changes(
        spark, table_path(folder, "change_feed"), _schema(spark, folder, "change_feed"), f"{out}/topic", f"{out}/seq_index", f"{out}/_checkpoint"
    )
    published = read_published(spark, f"{out}/topic")
    if published is None:
        return spark.createDataFrame([], "key string, seq bigint, value string")
    return published.select("key", F.get_json_object("value", "$.seq").cast("bigint").alias("seq"), "value")


def commerce_minute_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Order value per closed one-minute window of app.commerce, late events excluded."""
    use_utc(spark)
    out = work_dir(spark, "commerce_alerts")
    return run_window_alert(spark, table_path(folder, "topic_records"), commerce_windows, f"{out}/alerts", f"{out}/_checkpoint")


def refund_sliding_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Refund counts in trailing ten-minute windows, every minute, late events excluded."""
    use_utc(spark)
    out = work_dir(spark, "refund_alerts")
    return run_window_alert(spark, table_path(folder, "topic_records"), refund_windows, f"{out}/alerts", f"{out}/_checkpoint")


def catalog_request_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Pair catalog requests with their earliest response within 300 s, else a timeout."""
    use_utc(spark)
    out = work_dir(spark, "catalog_latency")
    return match_requests(
        spark, table_path(folder, "queue_messages"), _schema(spark, folder, "queue_messages"), f"{out}/pairs", f"{out}/_checkpoint"
    )


COMPACTION = "table_name string, n_rows bigint, n_files_before bigint, n_files_after bigint"


def compacted_tables(spark: SparkSession, events: str, accounts: str, changes: str, requests: str) -> DataFrame:
    """Compact the tables that the streams keep at these places; per table, its rows and the files that a read opens.

    Of the accounts' changes only each key's latest is kept, so reads no longer go through the whole history.
    """
    jobs = {
        "topic_ingest_events": (lambda: read_events(spark, events), {events: None}),
        "account_cdc_apply": (lambda: read_current(spark, accounts), {accounts: latest_changes}),
        "account_changes_publish": (lambda: read_published(spark, changes), {changes: None}),
        "catalog_request_latency": (lambda: read_outcomes(spark, requests), {f"{requests}/{part}": None for part in ("requests", "responses", "pairs")}),
    }
    report = []
    for name, (read, tables) in jobs.items():
        before = len(read().inputFiles())
        for target, reduce in tables.items():
            compact(spark, target, reduce)
        rows = read()
        report.append((name, rows.count(), before, len(rows.inputFiles())))
    return spark.createDataFrame(report, COMPACTION)


# DuckDB SQL stating the same results over the stored tables, used as independent checks.
CATALOG_REQUEST_LATENCY_DUCKDB = """
WITH req AS (SELECT correlation_id, sent_at FROM queue_messages WHERE queue = 'catalog_requests'),
resp AS (SELECT correlation_id, sent_at, message_id, json_extract_string(body, '$.status') AS status
         FROM queue_messages WHERE queue = 'catalog_responses'),
m AS (SELECT req.correlation_id, req.sent_at AS requested_at, resp.sent_at AS responded_at, resp.status,
             row_number() OVER (PARTITION BY req.correlation_id ORDER BY resp.sent_at, resp.message_id) AS k
      FROM req LEFT JOIN resp ON resp.correlation_id = req.correlation_id
           AND resp.sent_at >= req.sent_at AND resp.sent_at <= req.sent_at + INTERVAL 300 SECOND)
SELECT correlation_id, requested_at, responded_at,
       CAST(floor((epoch_us(responded_at) - epoch_us(requested_at)) / 1000) AS BIGINT) AS latency_ms,
       CASE WHEN responded_at IS NULL THEN 'timeout' ELSE status END AS outcome
FROM m WHERE k = 1
"""

COMMERCE_MINUTE_ALERTS_DUCKDB = EVENTS_DUCKDB + """
, counted AS (SELECT * FROM events WHERE topic = 'app.commerce' AND event_time >= record_ts - INTERVAL 10 MINUTE)
SELECT time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start, time_bucket(INTERVAL 1 MINUTE, event_time) + INTERVAL 1 MINUTE AS window_end,
       count(*) AS n_events, sum(amount) AS amount_sum, CASE WHEN sum(amount) > 10000 THEN 'firing' ELSE 'ok' END AS state
FROM counted GROUP BY 1, 2
"""

REFUND_SLIDING_ALERTS_DUCKDB = EVENTS_DUCKDB + """
, counted AS (SELECT * FROM events WHERE kind = 'refund_issued' AND event_time >= record_ts - INTERVAL 10 MINUTE),
w AS (SELECT time_bucket(INTERVAL 1 MINUTE, event_time) - to_minutes(k) AS window_start, amount
      FROM counted, range(10) AS t(k))
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, count(*) AS n_refunds, sum(amount) AS refund_sum,
       CASE WHEN count(*) >= 5 THEN 'firing' ELSE 'ok' END AS state
FROM w GROUP BY 1, 2
"""
