"""Incremental copies and keyed merges into stored tables.

Parquet tables are never changed in place: a merge writes a complete new
snapshot folder and only then becomes the current one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def try_read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def ingest_incremental(source: DataFrame, target: str, cursor: str) -> int:
    """Append to `target` the rows of `source` whose `cursor` exceeds the target's highest.

    The cursor must strictly increase with new rows.  Returns the number of rows
    appended; a rerun without new source rows appends none.
    """
    spark = source.sparkSession
    current = try_read(spark, target)
    high = current.agg(F.max(cursor)).first()[0] if current is not None else None
    new_rows = source if high is None else source.where(F.col(cursor) > F.lit(high))
    counted = Observation()
    new_rows.observe(counted, F.count(F.lit(1)).alias("n")).write.mode("append").parquet(target)
    return counted.get["n"]


def ingest_upsert(current: DataFrame, batch: DataFrame, keys: Sequence[str], version: str, tiebreak: Sequence[str] = ()) -> DataFrame:
    """Keep one row per key: the highest `version`; on equal versions the batch wins,
    then the higher values of `tiebreak`.  Re-applying the same batch changes nothing."""
    both = current.withColumn("_from_batch", F.lit(0)).unionByName(batch.withColumn("_from_batch", F.lit(1)))
    fields = [c for c in current.columns if c not in keys]
    order = F.struct(F.col(version), F.col("_from_batch"), *[F.col(c) for c in tiebreak])
    # A keyed max_by combines map-side, so a key with many rows is not one task's work.
    kept = both.groupBy(*keys).agg(F.max_by(F.struct(*fields), order).alias("_kept"))
    return kept.select(*keys, *[F.col(f"_kept.{c}").alias(c) for c in fields])


def union_evolved(frames: Sequence[DataFrame]) -> DataFrame:
    """Union schema versions by column name; missing columns become null and numbers widen."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
