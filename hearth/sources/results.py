"""Stored query results: saved tables, results fetched by id, and a TTL cache.

Results live on a shared file system (any Hadoop URI).  A result folder holds
the data as Parquet and a one-line JSON manifest written after the data, so a
reader never sees a half-written result as complete.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid
from collections.abc import Mapping
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST = "_manifest"


class ResultNotFound(LookupError):
    """No complete stored result exists under the requested id."""


def write_manifest(spark: SparkSession, folder: str, entry: Mapping[str, Any]) -> None:
    """Add a manifest version; earlier versions stay, the newest by write time wins."""
    stamped = dict(entry, written_at=dt.datetime.now(dt.timezone.utc).isoformat())
    name = f"{MANIFEST}-{uuid.uuid4().hex}"
    spark.createDataFrame([(json.dumps(stamped, sort_keys=True),)], "entry string").coalesce(1).write.text(f"{folder}/{name}")


def latest_manifest(spark: SparkSession, folder: str) -> dict[str, Any] | None:
    """The newest manifest of a result folder, or None."""
    newest = _newest_manifests(spark, folder)
    return newest[0] if newest else None


def _newest_manifests(spark: SparkSession, folder: str) -> list[dict[str, Any]]:
    """The newest manifest of each result folder that `folder` (a path or pattern) names."""
    try:
        entries = spark.read.text(f"{folder}/{MANIFEST}-*").select("value", F.col("_metadata.file_path").alias("file"))
    except AnalysisException:
        return []
    result = F.regexp_extract("file", f"^(.*)/{MANIFEST}-", 1)
    newest = entries.groupBy(result).agg(F.max_by("value", F.get_json_object("value", "$.written_at")).alias("entry"))
    return [json.loads(r["entry"]) for r in newest.select("entry").collect()]


def store_result(df: DataFrame, root: str, result_id: str) -> str:
    """Write `df` under ``root/result_id`` with a manifest of its schema; return the folder."""
    folder = f"{root.rstrip('/')}/{result_id}"
    data = f"{folder}/data-{uuid.uuid4().hex[:8]}"
    df.write.parquet(data)
    write_manifest(df.sparkSession, folder, {"data": data, "schema": df.schema.json()})
    return folder


def fetch_result(spark: SparkSession, root: str, result_id: str) -> DataFrame:
    """Read back a stored result by id, with its stored names and types."""
    folder = f"{root.rstrip('/')}/{result_id}"
    entry = latest_manifest(spark, folder)
    if entry is None:
        raise ResultNotFound(f"no stored result {result_id!r} under {root}")
    schema = T.StructType.fromJson(json.loads(entry["schema"]))
    return spark.read.schema(schema).parquet(entry["data"])


def fetch_results(spark: SparkSession, root: str, name: str) -> DataFrame:
    """All results stored under `root`, which share one schema, with their ids as first column `name`.

    One line per result reaches the driver.  Raises ResultNotFound if there is none.
    """
    entries = _newest_manifests(spark, f"{root.rstrip('/')}/*")
    if not entries:
        raise ResultNotFound(f"no stored result under {root}")
    schema = T.StructType.fromJson(json.loads(entries[0]["schema"]))
    rows = spark.read.schema(schema).parquet(*[e["data"] for e in entries])
    result_id = F.url_decode(F.regexp_extract(F.col("_metadata.file_path"), r"/([^/]+)/data-[^/]+/[^/]+$", 1))
    return rows.select(result_id.alias(name), *schema.names)


def create_table_as(spark: SparkSession, name: str, sql: str, location: str, args: Mapping[str, Any] | None = None) -> DataFrame:
    """Save the full result of `sql` as table `name`, replacing any earlier table of that name.

    A workbench preview limit never applies here: the statement runs unlimited.
    Each run writes a new folder under `location` and the table is re-pointed
    to it; earlier folders are left in place, never deleted.
    """
    path = f"{location.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    result = spark.sql(sql, args=dict(args or {}))
    result.write.parquet(path)
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType.upper() != "EXTERNAL":
            raise ValueError(f"{name} is a managed table; it is not replaced")
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=path, source="parquet")
    return spark.table(name)


def cache_key(sql: str, args: Mapping[str, Any] | None, role: str) -> str:
    """Digest of the statement, its bound arguments and the caller's role."""
    payload = json.dumps({"sql": sql, "args": {k: [type(v).__name__, str(v)] for k, v in (args or {}).items()}, "role": role}, sort_keys=True)
    return hashlib.sha256(payload.encode("utf-8")).hexdigest()


def cached_query(
    spark: SparkSession,
    sql: str,
    args: Mapping[str, Any] | None,
    role: str,
    root: str,
    now: dt.datetime,
    ttl_s: int = 300,
) -> DataFrame:
    """Serve `sql` from a stored result younger than `ttl_s` at `now`, else recompute and store it."""
    key = cache_key(sql, args, role)
    folder = f"{root.rstrip('/')}/{key}"
    entry = latest_manifest(spark, folder)
    if entry is not None:
        stored_at = dt.datetime.fromisoformat(entry["stored_at"])
        if dt.timedelta(0) <= now - stored_at < dt.timedelta(seconds=ttl_s):
            schema = T.StructType.fromJson(json.loads(entry["schema"]))
            return spark.read.schema(schema).parquet(entry["data"])
    result = spark.sql(sql, args=dict(args or {}))
    data = f"{folder}/data-{uuid.uuid4().hex[:8]}"
    result.write.parquet(data)
    write_manifest(spark, folder, {"data": data, "schema": result.schema.json(), "stored_at": now.isoformat()})
    return spark.read.schema(result.schema).parquet(data)
