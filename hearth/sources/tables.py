"""Registering and reading the platform's stored tables."""

from __future__ import annotations

import functools
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PLATFORM_TABLES = (
    "topic_records",
    "change_feed",
    "upload_files",
    "query_history",
    "report_runs",
    "alert_rules",
    "expectation_rules",
    "access_grants",
    "catalog_columns",
    "lineage_edges",
    "bookmark_actions",
    "queue_messages",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored Parquet table; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def load_tables(spark: SparkSession, folder: str, names: Iterable[str]) -> DataFrame:
    """Register each table as a temp view under its name; return (table_name, row_count).

    The counts are one aggregate per table over metadata-light scans, unioned
    into a single small result.
    """
    counts = []
    for name in names:
        df = read_table(spark, folder, name)
        df.createOrReplaceTempView(name)
        counts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count"))
    return functools.reduce(DataFrame.unionByName, counts)
