"""Object-store layouts: partitioned writes and pruned prefix scans.

Paths may be any Hadoop file system URI (``s3a://``, ``abfss://``, ``file://``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_partitioned(
    df: DataFrame,
    uri: str,
    partition_by: list[str],
    fmt: str = "parquet",
    mode: str = "errorifexists",
    files_per_partition: int = 4,
    max_records_per_file: int = 5_000_000,
) -> None:
    """Write `df` under `uri` in Hive-style directories ``col=value``.

    Rows are clustered by the partition columns plus a deterministic hash salt,
    so each directory is written by a few tasks (a crowded day is not one
    task's work) and a retried task rewrites exactly the same rows.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(files_per_partition))
    (
        df.repartition(*[F.col(c) for c in partition_by], salt)
        .write.mode(mode)
        .option("maxRecordsPerFile", str(max_records_per_file))
        .partitionBy(*partition_by)
        .format(fmt)
        .save(uri)
    )


def read_object_prefix(spark: SparkSession, uri: str, fmt: str = "parquet", base_path: str | None = None) -> DataFrame:
    """Read everything under a prefix with partition discovery.

    Filters on the discovered columns prune whole directories before any file
    is opened (``PartitionFilters`` in the plan).
    """
    reader = spark.read.format(fmt)
    if base_path:
        reader = reader.option("basePath", base_path)
    return reader.load(uri)
