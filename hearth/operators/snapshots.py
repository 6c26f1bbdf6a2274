"""Run logs and snapshots in partitioned Parquet folders.

A rerun replaces only its own run, and a pruned log is published as a complete
new snapshot folder.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.sources.results import fetch_results, store_result


def write_run(df: DataFrame, target: str, partition_by: list[str]) -> None:
    """Write `df` into `target`, replacing exactly the partitions its rows fall in."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(target)
    )


def report_snapshot(df: DataFrame, target: str, run_date: dt.date) -> None:
    """Store one day's run of a report; a rerun, even one without rows, replaces only that day.

    The day's earlier run is read until the new one is complete, so a rerun that fails loses nothing.
    """
    store_result(df, target, run_date.isoformat())


def read_snapshots(spark: SparkSession, target: str) -> DataFrame:
    """The latest run of every day, with its run_date."""
    return fetch_results(spark, target, "run_date").withColumn("run_date", F.to_date("run_date"))


def log_prune(log: DataFrame, time_col: str, as_of: dt.datetime, keep_days: int, snapshots: str) -> str:
    """Publish the rows with ``time_col >= as_of - keep_days`` as a new snapshot; return its path.

    The filter is on the stored column, so a date-partitioned log prunes whole
    partitions; the old snapshot stays readable until the new one is complete.
    """
    cutoff = as_of - dt.timedelta(days=keep_days)
    path = f"{snapshots.rstrip('/')}/snapshot-{as_of.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"
    log.where(F.col(time_col) >= F.lit(cutoff)).write.mode("errorifexists").parquet(path)
    return path
