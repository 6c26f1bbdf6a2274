"""Change data capture: keep a current table in step with a change feed, and
publish changes to a topic.

Each micro-batch adds its latest change per key to the stored table, deletes
included (tombstones), so a lower-sequence change that arrives after a delete
cannot revive the row.  Readers take the latest change of each key; the current
rows are those that are no deletes.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.session import stored
from hearth.streaming.sources import (
    batch_name,
    file_stream,
    other_batches,
    read_batches,
    run_continuously,
    run_until_caught_up,
    write_batch,
)

KEYS = ["source_table", "row_key"]
TOPIC = "accounts.changes"
AFTER_FIELDS = ["account_key", "display_name", "email", "plan", "balance", "updated_at"]


def latest_changes(changes: DataFrame) -> DataFrame:
    """The highest-seq change per (source_table, row_key), deletes kept; combines map-side."""
    fields = [c for c in changes.columns if c not in KEYS]
    return changes.groupBy(*KEYS).agg(F.max_by(F.struct(*fields), F.col("seq")).alias("c")).select(
        *KEYS, *[F.col(f"c.{f}").alias(f) for f in fields]
    )


def current_rows(latest: DataFrame) -> DataFrame:
    """Current table from latest changes: tombstones dropped, after image flattened."""
    return latest.where(F.col("op") != "d").select(
        *KEYS,
        *[F.col(f"after.{f}").alias(f) for f in AFTER_FIELDS],
        F.col("seq").alias("last_seq"),
        F.col("commit_ts").alias("last_commit_ts"),
    )


def apply_batch(batch: DataFrame, target: str, name: str) -> None:
    write_batch(latest_changes(batch.select(*KEYS, "seq", "op", "commit_ts", "after")), target, name)


def apply_changes(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    every: str | None = None,
):
    """Run the apply stream until caught up (or, with `every`, keep it running); each micro-batch is added to `target`."""
    changes = file_stream(spark, source, schema, max_files_per_trigger=max_files_per_trigger)
    writer = changes.writeStream.foreachBatch(lambda df, bid: apply_batch(df, target, batch_name(spark, bid)))
    if every:
        return run_continuously(writer, checkpoint, every)
    return run_until_caught_up(writer, checkpoint)


def read_current(spark: SparkSession, target: str) -> DataFrame:
    return current_rows(latest_changes(read_batches(spark, target).drop("batch")))


def change_records(changes: DataFrame) -> DataFrame:
    """Kafka-shaped (key, value) of changes: key is row_key as text, value JSON {op, seq, after}."""
    value = F.to_json(
        F.struct("op", "seq", "after"),
        {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "false"},
    )
    return changes.select(F.col("row_key").cast("string").alias("key"), value.alias("value"), "seq")


def publish_batch(batch: DataFrame, name: str, sink: str | Mapping[str, str], index: str) -> None:
    """Publish each not-yet-published seq of one micro-batch, at least once.

    `sink` is a folder of Kafka-shaped files, or Kafka producer options
    (``kafka.bootstrap.servers``, ...) when the connector is installed.
    The index lists the seqs that each batch publishes; it is written before
    the records are, so a failure between the two republishes on replay (at
    least once) and never loses a record.
    """
    spark = batch.sparkSession
    changes = stored(batch.dropDuplicates(["seq"]))
    published = other_batches(spark, index, name)
    if published is not None:
        span = changes.agg(F.min("seq"), F.max("seq")).first()
        changes = stored(changes.join(published.where(F.col("seq").between(*span)), "seq", "left_anti"))
    write_batch(changes.select("seq"), index, name)
    records = change_records(changes).withColumn("topic", F.lit(TOPIC))
    if isinstance(sink, Mapping):
        writer = records.select("key", "value", "topic").write.format("kafka")
        for k, v in sink.items():
            writer = writer.option(k, v)
        writer.save()
    else:
        write_batch(records, sink, name)


def publish_changes(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    sink,
    index: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    every: str | None = None,
):
    """Run the publishing stream until caught up (or, with `every`, keep it running)."""
    changes = file_stream(spark, source, schema, max_files_per_trigger=max_files_per_trigger)
    writer = changes.writeStream.foreachBatch(lambda df, bid: publish_batch(df, batch_name(spark, bid), sink, index))
    if every:
        return run_continuously(writer, checkpoint, every)
    return run_until_caught_up(writer, checkpoint)


def read_published(spark: SparkSession, sink: str) -> DataFrame | None:
    return read_batches(spark, sink)
