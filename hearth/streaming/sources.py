"""Stream sources and the shared helpers of the streaming jobs."""

from __future__ import annotations

import functools
import json
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from hearth.sources.results import latest_manifest, write_manifest


def is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.isFile(p)


def file_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A file stream with an explicit schema; new files under `path` arrive as micro-batches.

    A single file is read through its folder with a file-name filter.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = path.rstrip("/")
    if is_file(spark, path):
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)


def topic_stream(
    spark: SparkSession,
    source: str | Mapping[str, str],
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Records in Kafka row shape: from a broker (a mapping of Kafka source options) or from files."""
    if isinstance(source, Mapping):
        reader = spark.readStream.format("kafka")
        for k, v in source.items():
            reader = reader.option(k, v)
        return reader.load().select(*[f.name for f in schema.fields])
    return file_stream(spark, source, schema, max_files_per_trigger=max_files_per_trigger)


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> dict | None:
    """Run a stream with the available-now trigger until the input is consumed; return the last progress.

    The checkpoint records source offsets and state, so a later run resumes
    after the last committed batch.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query.lastProgress


def run_continuously(writer: DataStreamWriter, checkpoint: str, every: str = "1 minute"):
    """Start a stream that processes new input every `every`; returns the running query.

    Offsets and state live in `checkpoint`, so a restarted query continues
    after its last committed batch.
    """
    return writer.option("checkpointLocation", checkpoint).trigger(processingTime=every).start()


def batch_name(spark: SparkSession, batch_id: int) -> str:
    """A name for the micro-batch being processed: the same if it is replayed, another for every other stream."""
    return f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"


def write_batch(rows: DataFrame, target: str, name: str) -> None:
    """Add one micro-batch's rows to the table at `target`, as its partition `batch=name`.

    Earlier batches' files are left alone, so a failure can't lose them, and a replayed batch replaces its
    own rows only.  Readers reduce the rows of a key, which may come from several batches, to one.
    """
    named = rows.withColumn("batch", F.lit(name))
    named.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(target)


def _batch_folders(spark: SparkSession, target: str) -> list[str]:
    """The names of the batches that have a partition at `target`."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [entry.getPath().getName() for entry in fs.listStatus(path)] if fs.exists(path) else []
    return sorted(n.removeprefix("batch=") for n in names if n.startswith("batch="))


def read_batches(spark: SparkSession, target: str, schema: str | None = None, only: list[str] | None = None) -> DataFrame | None:
    """All rows that micro-batches (or, of those since the last compaction, `only` some) added to `target`, each with its `batch`.

    These are the rows of the last compaction and of the batches since.  While there is none, the result is empty if
    a `schema` is given, else None.
    """
    merged = latest_manifest(spark, f"{target}-compacted")
    covered = set(merged["batches"]) if merged else set()
    folders = [f"{target}/batch={name}" for name in (_batch_folders(spark, target) if only is None else only) if name not in covered]
    reader = spark.read if schema is None else spark.read.schema(f"{schema}, batch string")
    parts = [spark.read.schema(T.StructType.fromJson(json.loads(merged["schema"]))).parquet(merged["data"])] if merged else []
    if folders:
        parts.append(reader.option("basePath", target).parquet(*folders))
    if parts:
        return functools.reduce(DataFrame.unionByName, parts)
    return None if schema is None else spark.createDataFrame([], f"{schema}, batch string")


def compact(spark: SparkSession, target: str, reduce: Callable[[DataFrame], DataFrame] | None = None) -> list[str]:
    """Write the rows of the stream table at `target` anew, in files of the session's usual size.

    `reduce` may leave out rows that readers would drop anyway; it keeps the `batch` column.  Streams and readers go
    on meanwhile: a line that names the new files and the batches in them is written last, and only then do readers
    turn to it.  A stop before that changes nothing.  Returns the folders that no new reader opens; whoever runs the
    platform removes them once the readers of before have ended.
    """
    batches = _batch_folders(spark, target)
    before = latest_manifest(spark, f"{target}-compacted")
    covered = set(before["batches"]) if before else set()
    if set(batches) <= covered:
        return []
    rows = read_batches(spark, target, only=batches)
    data = f"{target}-compacted/data-{uuid.uuid4().hex[:12]}"
    rows = (reduce(rows) if reduce else rows).select(*rows.columns)
    rows.hint("rebalance").write.parquet(data)
    write_manifest(spark, f"{target}-compacted", {"data": data, "schema": rows.schema.json(), "batches": batches})
    return [f"{target}/batch={name}" for name in batches if name not in covered] + ([before["data"]] if before else [])


def other_batches(spark: SparkSession, target: str, name: str) -> DataFrame | None:
    """What batches other than `name` wrote to `target`, or None if there is nothing."""
    rows = read_batches(spark, target)
    return None if rows is None else rows.where(F.col("batch") != name).drop("batch")
