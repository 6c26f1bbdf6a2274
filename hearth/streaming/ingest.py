"""Topic ingest: decode records by schema id into a clean events table.

Each micro-batch is decoded; bad records go to a quarantine table with their
reason; valid copies are added to the events table, whose readers keep one copy
per event_id, so consumer re-reads and producer retries count once and the kept
copy is the one with the earliest broker time.  Offsets live in the checkpoint:
a restart resumes after the last committed batch, and replaying a batch is
harmless.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.session import stored
from hearth.sources.topic import RECORD_SCHEMA, decode_records, dedup_events, quarantined, valid_events
from hearth.streaming.sources import batch_name, read_batches, run_continuously, run_until_caught_up, topic_stream, write_batch

EVENT_OUTPUT = [
    "event_id",
    "schema_id",
    "topic",
    "account",
    "kind",
    "amount",
    "currency",
    "region",
    "tags",
    "event_time",
    "record_ts",
]
STORED_EVENTS = (
    "event_id bigint, schema_id int, topic string, account string, kind string, amount double, currency string, "
    "region string, tags array<string>, event_time timestamp, partition int, offset bigint, record_ts timestamp"
)
PROGRESS = "topic string, partition int, max_offset bigint, first_ts timestamp, last_ts timestamp"


def _reduce_progress(df: DataFrame) -> DataFrame:
    return df.groupBy("topic", "partition").agg(
        F.max("max_offset").alias("max_offset"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")
    )


def ingest_batch(
    batch: DataFrame, name: str, events_path: str, quarantine_path: str, progress_path: str | None = None
) -> None:
    """Add one micro-batch of raw records to the events, quarantine and progress tables.

    The progress table holds, per topic partition, the highest offset and the
    broker time span of each batch; a consumer that restarts elsewhere resumes
    after the highest.
    """
    decoded = stored(decode_records(batch))
    if progress_path:
        seen = decoded.groupBy("topic", "partition").agg(
            F.max("offset").alias("max_offset"), F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts")
        )
        write_batch(seen, progress_path, name)
    write_batch(quarantined(decoded), quarantine_path, name)
    write_batch(dedup_events(valid_events(decoded), keep_coordinates=True), events_path, name)


def ingest_topic(
    spark: SparkSession,
    source: str | Mapping[str, str],
    events_path: str,
    quarantine_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    every: str | None = None,
    progress_path: str | None = None,
):
    """Run the ingest stream until it has caught up with `source` (or, with `every`, keep it running)."""
    records = topic_stream(spark, source, RECORD_SCHEMA, max_files_per_trigger)
    writer = records.writeStream.foreachBatch(
        lambda df, bid: ingest_batch(df, batch_name(spark, bid), events_path, quarantine_path, progress_path)
    )
    if every:
        return run_continuously(writer, checkpoint, every)
    return run_until_caught_up(writer, checkpoint)


def read_events(spark: SparkSession, events_path: str) -> DataFrame:
    """The clean events table written by the ingest stream; empty if no valid record has come yet."""
    return dedup_events(read_batches(spark, events_path, STORED_EVENTS)).select(*EVENT_OUTPUT)


def read_progress(spark: SparkSession, progress_path: str) -> DataFrame:
    """Per topic partition: highest offset and broker time span ingested so far."""
    return _reduce_progress(read_batches(spark, progress_path, PROGRESS))
