"""Scheduled alert and report jobs: outcome logs, snapshots, retention and run health."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions.times import seconds_between
from hearth.operators.alerts import alert_evaluate
from hearth.operators.backtest import backtest_alerts
from hearth.operators.snapshots import log_prune, read_snapshots, report_snapshot
from hearth.operators.windows import neighbours_in_order
from hearth.plans.events import EVENTS_DUCKDB, topic_events
from hearth.plans.streams import topic_ingest_events
from hearth.session import use_utc, work_dir
from hearth.sources.results import fetch_result, store_result
from hearth.sources.tables import read_table

UTC = dt.timezone.utc


def run_log(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "report_runs")


def distinct_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The run log with retried (identical) log rows counted once."""
    return run_log(spark, folder).dropDuplicates(["run_id"])


def daily_run_counts(runs: DataFrame, day: dt.date) -> DataFrame:
    """Distinct runs per (report_id, state) scheduled on UTC day `day`."""
    on_day = runs.where(F.to_date("scheduled_at") == F.lit(day))
    return on_day.groupBy("report_id", "state").agg(F.count_distinct("run_id").alias("n_runs"))


def report_run_daily_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Store the report-health run for 03-05, 03-06 and 03-05 again; each day's rows appear once."""
    runs = run_log(spark, folder)
    target = work_dir(spark, "report_health")
    for day in (dt.date(2026, 3, 5), dt.date(2026, 3, 6), dt.date(2026, 3, 5)):
        report_snapshot(daily_run_counts(runs, day), target, day)
    return read_snapshots(spark, target).select("run_date", "report_id", "state", "n_runs")


def report_log_prune(
    spark: SparkSession,
    folder: str,
    as_of: dt.datetime = dt.datetime(2026, 4, 1, 0, 10, tzinfo=UTC),
    keep_days: int = 14,
) -> DataFrame:
    """Daily retention: publish the runs scheduled within `keep_days` of `as_of` as a new snapshot."""
    log = run_log(spark, folder)
    path = log_prune(log, "scheduled_at", as_of, keep_days, work_dir(spark, "report_log"))
    return spark.read.parquet(path)


def alert_flapping_reports(spark: SparkSession, folder: str, min_transitions: int = 10) -> DataFrame:
    """Alerts whose successive outcomes switch between triggered and not at least `min_transitions` times."""
    runs = distinct_runs(spark, folder).where((F.col("kind") == "alert") & F.col("state").isin("success", "noop"))
    linked = neighbours_in_order(
        runs.select("report_id", "scheduled_at", "run_id", "state"),
        ["report_id"],
        ["scheduled_at", "run_id"],
        F.date_trunc("day", "scheduled_at"),
        ["state"],
    )
    changed = linked.select("report_id", (F.col("_prev.state") != F.col("state")).alias("changed"))
    per_report = changed.groupBy("report_id").agg(
        F.count(F.lit(1)).alias("n_runs"), F.count_if(F.col("changed")).alias("n_transitions")
    )
    return per_report.where(F.col("n_transitions") >= min_transitions).select(
        "report_id", "n_runs", "n_transitions", (F.col("n_transitions") / (F.col("n_runs") - 1)).alias("flap_ratio")
    )


def report_sla_misses(spark: SparkSession, folder: str, start_grace_s: int = 15) -> DataFrame:
    """Per report: runs, late starts, errors, unfinished runs and the largest start delay."""
    runs = distinct_runs(spark, folder)
    delay = seconds_between(F.col("scheduled_at"), F.col("started_at"))
    return runs.groupBy("report_id").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count_if(delay > start_grace_s).alias("n_late_start"),
        F.count_if(F.col("state") == "error").alias("n_error"),
        F.count_if(F.col("ended_at").isNull()).alias("n_unfinished"),
        F.max(delay).alias("max_start_delay_s"),
    )


def alert_check_run(
    spark: SparkSession, folder: str, as_of: dt.datetime = dt.datetime(2026, 4, 1, tzinfo=UTC)
) -> DataFrame:
    """Scheduled entry point: evaluate every active rule as of `as_of` (dry run) and log the outcome.

    The log holds a stored result for each as_of, so a rerun for the same as_of, even one that finds no active
    rule, replaces its own rows only.
    """
    outcome = alert_evaluate(topic_events(spark, folder), read_table(spark, folder, "alert_rules"), as_of)
    log, stamp = work_dir(spark, "alert_log"), as_of.astimezone(UTC).strftime("%Y%m%dT%H%M%S")
    store_result(outcome, log, stamp)
    return fetch_result(spark, log, stamp).select("rule_id", "as_of", "observed", "state")


def alert_rule_backtest(
    spark: SparkSession,
    folder: str,
    first: dt.datetime = dt.datetime(2026, 3, 1, 0, 1, tzinfo=UTC),
    last: dt.datetime = dt.datetime(2026, 4, 1, tzinfo=UTC),
) -> DataFrame:
    """When each active rule would have fired, had it been checked every minute over the stored events."""
    events = topic_ingest_events(spark, folder)
    return backtest_alerts(events, read_table(spark, folder, "alert_rules"), first, last)


# DuckDB SQL stating the same results over the stored tables, used as independent checks.
REPORT_SLA_MISSES_DUCKDB = """
WITH r AS (SELECT DISTINCT ON (run_id) * FROM report_runs ORDER BY run_id)
SELECT report_id, count(*) AS n_runs,
       count(*) FILTER (WHERE epoch_us(started_at) - epoch_us(scheduled_at) > 15000000) AS n_late_start,
       count(*) FILTER (WHERE state = 'error') AS n_error, count(*) FILTER (WHERE ended_at IS NULL) AS n_unfinished,
       max((epoch_us(started_at) - epoch_us(scheduled_at)) / 1000000.0) AS max_start_delay_s
FROM r GROUP BY report_id
"""

ALERT_FLAPPING_REPORTS_DUCKDB = """
WITH r AS (SELECT DISTINCT ON (run_id) * FROM report_runs WHERE kind = 'alert' AND state IN ('success', 'noop') ORDER BY run_id),
t AS (SELECT report_id, state <> lag(state) OVER (PARTITION BY report_id ORDER BY scheduled_at, run_id) AS changed FROM r)
SELECT report_id, count(*) AS n_runs, count(*) FILTER (WHERE changed) AS n_transitions,
       count(*) FILTER (WHERE changed) / (count(*) - 1) AS flap_ratio
FROM t GROUP BY report_id HAVING count(*) FILTER (WHERE changed) >= 10
"""

REPORT_RUN_DAILY_SNAPSHOT_DUCKDB = """
SELECT CAST(scheduled_at AS DATE) AS run_date, report_id, state, count(DISTINCT run_id) AS n_runs
FROM report_runs WHERE CAST(scheduled_at AS DATE) IN (DATE '2026-03-05', DATE '2026-03-06') GROUP BY 1, 2, 3
"""

REPORT_LOG_PRUNE_DUCKDB = """
SELECT * FROM report_runs WHERE scheduled_at >= TIMESTAMPTZ '2026-04-01 00:10:00+00' - INTERVAL 14 DAY
"""

ALERT_CHECK_RUN_DUCKDB = EVENTS_DUCKDB + """
, r AS (SELECT * FROM alert_rules WHERE active),
m AS (
  SELECT r.rule_id, r.metric, r.value_field, r.comparator, r.threshold, e.event_id, e.amount,
         CASE r.value_field WHEN 'account' THEN e.account WHEN 'kind' THEN e.kind WHEN 'region' THEN e.region
                            WHEN 'currency' THEN e.currency WHEN 'amount' THEN CAST(e.amount AS VARCHAR) END AS v
  FROM r LEFT JOIN events e
    ON e.topic = r.topic
   AND e.event_time >= TIMESTAMPTZ '2026-04-01 00:00:00+00' - to_seconds(r.lookback_s)
   AND e.event_time < TIMESTAMPTZ '2026-04-01 00:00:00+00'
   AND (r.filter_field IS NULL OR
        CASE r.filter_field WHEN 'kind' THEN e.kind WHEN 'region' THEN e.region WHEN 'currency' THEN e.currency END = r.filter_value)),
o AS (
  SELECT rule_id, any_value(comparator) AS cmp, any_value(threshold) AS thr,
         CASE any_value(metric)
           WHEN 'count' THEN CAST(count(event_id) AS DOUBLE)
           WHEN 'sum' THEN sum(amount) WHEN 'avg' THEN avg(amount) WHEN 'min' THEN min(amount) WHEN 'max' THEN max(amount)
           WHEN 'count_distinct' THEN CAST(count(DISTINCT v) AS DOUBLE) END AS observed
  FROM m GROUP BY rule_id)
SELECT rule_id, TIMESTAMPTZ '2026-04-01 00:00:00+00' AS as_of, observed,
       CASE WHEN observed IS NULL THEN 'no_data'
            WHEN (cmp = '>' AND observed > thr) OR (cmp = '>=' AND observed >= thr) OR (cmp = '<' AND observed < thr)
              OR (cmp = '<=' AND observed <= thr) OR (cmp = '==' AND observed = thr) OR (cmp = '!=' AND observed <> thr) THEN 'firing'
            ELSE 'ok' END AS state
FROM o
"""
