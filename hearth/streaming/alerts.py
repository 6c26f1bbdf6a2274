"""Continuous threshold alerts over event-time windows.

Events arrive as topic records; a copy is counted only if its event time is
within the allowed lateness of its broker time.  Each micro-batch stores its
counted copies and the latest broker time of each topic partition.  Within a
partition broker times only grow, so a window is complete once all partitions
have passed its end by the allowed lateness; it is then worked out from the stored
copies and added to the result, once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions.money import money_sum
from hearth.sources.topic import RECORD_SCHEMA, decode_records, valid_events
from hearth.streaming.sources import batch_name, other_batches, read_batches, run_until_caught_up, topic_stream, write_batch

LATENESS_S = 600
#: Later than any window.
END = dt.datetime(9000, 1, 1)
#: Counted copies as they are stored.
COPIES = (
    "event_id bigint, schema_id int, topic string, account string, kind string, amount double, currency string, region string, "
    "tags array<string>, event_time timestamp, record_ts timestamp, partition int, offset bigint"
)


def counted_copies(records: DataFrame, lateness_s: int = LATENESS_S) -> DataFrame:
    """Valid event copies that arrived within the allowed lateness of their event time."""
    ev = valid_events(decode_records(records))
    return ev.where(F.col("event_time") >= F.col("record_ts") - F.make_dt_interval(secs=F.lit(lateness_s)))


def window_metrics(events: DataFrame, size: str, slide: str | None, aggs: list[Column], state: Column) -> DataFrame:
    w = F.window("event_time", size, slide) if slide else F.window("event_time", size)
    return events.groupBy(w.alias("w")).agg(*aggs).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "*"
    ).drop("w").withColumn("state", state)


def commerce_windows(events: DataFrame, threshold: float = 10000.0) -> DataFrame:
    """Order value per one-minute window of app.commerce events; firing above `threshold`."""
    ev = events.where(F.col("topic") == "app.commerce")
    return window_metrics(
        ev,
        "1 minute",
        None,
        [F.count(F.lit(1)).alias("n_events"), money_sum("amount").alias("amount_sum")],
        F.when(F.col("amount_sum") > threshold, "firing").otherwise("ok"),
    ).select("window_start", "window_end", "n_events", "amount_sum", "state")


def refund_windows(events: DataFrame, min_refunds: int = 5) -> DataFrame:
    """Refunds per ten-minute window starting every minute; firing at `min_refunds` or more."""
    ev = events.where(F.col("kind") == "refund_issued")
    return window_metrics(
        ev,
        "10 minutes",
        "1 minute",
        [F.count(F.lit(1)).alias("n_refunds"), money_sum("amount").alias("refund_sum")],
        F.when(F.col("n_refunds") >= min_refunds, "firing").otherwise("ok"),
    ).select("window_start", "window_end", "n_refunds", "refund_sum", "state")


def topic_partitions(spark: SparkSession, source: str) -> list[tuple[str, int]]:
    """The (topic, partition) pairs of the records stored at `source`."""
    pairs = spark.read.schema(RECORD_SCHEMA).parquet(source).select("topic", "partition").dropna().distinct()
    return sorted(tuple(r) for r in pairs.collect())


def _close_windows(spark: SparkSession, store: str, sink: str, name: str, windows, until: dt.datetime, longest_s: int) -> None:
    """Add to `sink` the windows that end after those closed before and not after `until`."""
    closed = other_batches(spark, f"{store}/closed", name)
    since = closed.agg(F.max("until")).first()[0] if closed is not None else None
    if since is not None and since >= until:
        return
    events = read_batches(spark, f"{store}/events", COPIES)
    ends = F.col("window_end") <= F.lit(until)
    if since is not None:
        events = events.where(F.col("event_time") >= F.lit(since - dt.timedelta(seconds=longest_s)))
        ends = ends & (F.col("window_end") > F.lit(since))
    write_batch(windows(events.drop("batch").dropDuplicates(["event_id"])).where(ends), sink, name)
    write_batch(spark.createDataFrame([(until,)], "until timestamp"), f"{store}/closed", name)


def _alert_batch(records: DataFrame, name: str, store: str, sink: str, windows, partitions: Sequence[tuple[str, int]], longest_s: int) -> None:
    """Store one micro-batch's counted copies and how far each partition has come; close what all have passed."""
    spark = records.sparkSession
    reached = records.dropna(subset=["topic", "partition"]).groupBy("topic", "partition").agg(F.max("timestamp").alias("reached"))
    write_batch(reached, f"{store}/reached", name)
    write_batch(counted_copies(records), f"{store}/events", name)
    every = read_batches(spark, f"{store}/reached", "topic string, partition int, reached timestamp")
    awaited = spark.createDataFrame(list(partitions), "topic string, partition int")
    come = awaited.join(every.groupBy("topic", "partition").agg(F.max("reached").alias("reached")), ["topic", "partition"], "left")
    waiting, slowest = come.agg(F.count_if(F.col("reached").isNull()), F.min("reached")).first()
    if not waiting and slowest is not None:
        _close_windows(spark, store, sink, name, windows, slowest - dt.timedelta(seconds=LATENESS_S), longest_s)


def run_window_alert(
    spark: SparkSession,
    source: str,
    windows: Callable[[DataFrame], DataFrame],
    sink: str,
    checkpoint: str,
    partitions: Sequence[tuple[str, int]] | None = None,
    max_files_per_trigger: int | None = None,
    ended: bool = True,
    longest_s: int = 600,
) -> DataFrame:
    """Run a windowed alert stream into `sink` and return the windows closed so far, each once.

    A window closes when the broker times of every partition have passed its end by 10 minutes: what comes later is
    too late to count.  With `ended` the input is complete: all open windows close too, and later events open none.
    A stream that goes on later (`ended=False`) needs the same `partitions` on each run; by default those stored now
    are taken.  `longest_s` is the length of the windows, at least.
    """
    store = f"{checkpoint.rstrip('/')}-store"
    awaited = partitions or topic_partitions(spark, source)
    records = topic_stream(spark, source, RECORD_SCHEMA, max_files_per_trigger)
    run_until_caught_up(
        records.writeStream.foreachBatch(
            lambda df, bid: _alert_batch(df, batch_name(spark, bid), store, sink, windows, awaited, longest_s)
        ),
        checkpoint,
    )
    if ended:
        _close_windows(spark, store, sink, "end", windows, END, longest_s)
    closed = read_batches(spark, sink)
    return windows(counted_copies(spark.createDataFrame([], RECORD_SCHEMA))) if closed is None else closed.drop("batch")
