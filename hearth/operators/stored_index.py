"""A keyword index kept in storage and brought up to date by the documents that changed.

Under the index's folder, `documents` and `postings` have one partition for each update.  An update adds what is new:
postings of new and changed documents, and a row for each of these and of the removed ones.  A document counts as its
latest row says, with the postings of that same update.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions.text import tokens
from hearth.operators.search import build_postings
from hearth.session import stored


@dataclass(frozen=True)
class SearchIndex:
    """An index as searches read it: `documents` (ids, doc_len and kept columns), `postings` (term, ids, tf, doc_len)."""

    ids: list[str]
    documents: DataFrame
    postings: DataFrame


def _latest(spark: SparkSession, store: str, ids: list[str], before: int | None = None) -> DataFrame | None:
    """The latest row of every document, removed ones included; None if the index is new."""
    try:
        rows = spark.read.parquet(f"{store}/documents")
    except AnalysisException:
        return None
    if before is not None:
        rows = rows.where(F.col("version") < before)
    fields = F.struct(*[F.col(c) for c in rows.columns if c not in ids])
    return rows.groupBy(*ids).agg(F.max_by(fields, "version").alias("_last")).select(*ids, "_last.*")


def update_index(
    docs: DataFrame, store: str, version: int, ids: list[str], enrich: Callable[[DataFrame], DataFrame] | None = None, keep_text: bool = False
) -> None:
    """Make the index at `store` that of `docs` (ids, text and columns to keep with each document).

    `docs` is complete: documents missing from it leave the index.  Only those that differ from what is stored are
    tokenized and written, and only they pass through `enrich`, which may add columns such as a vector.  `version`
    grows from one update to the next; an update that failed, or has to be repeated, is run again under its number,
    and gives the same index.  Null texts count as empty.  Ids are not null and tell documents apart.
    """
    spark = docs.sparkSession
    digest = F.sha2(F.to_json(F.struct(*[F.col(c) for c in docs.columns if c not in ids])), 256)
    offered = docs.withColumn("digest", digest)
    known = _latest(spark, store, ids, before=version)
    if known is not None:
        held = known.where("live").select(*ids, F.col("digest").alias("_held"))
        offered = offered.join(held, ids, "left").where("_held IS NULL OR _held != digest").drop("_held")
    changed = stored(offered)
    build_postings(changed, ids).repartitionByRange("term").sortWithinPartitions("term").write.mode("overwrite").parquet(
        f"{store}/postings/version={version}"
    )
    lengths = changed.withColumn("doc_len", F.size(tokens(F.col("text"))))
    rows = (enrich(lengths) if enrich else lengths).withColumn("live", F.lit(True))
    rows = rows if keep_text else rows.drop("text")
    if known is not None:
        gone = known.where("live").join(docs.select(*ids), ids, "left_anti").select(*ids, F.lit(False).alias("live"))
        rows = rows.unionByName(gone, allowMissingColumns=True)
    rows.write.mode("overwrite").parquet(f"{store}/documents/version={version}")  # last: from here on the update counts


def open_index(spark: SparkSession, store: str, ids: list[str]) -> SearchIndex:
    """The index at `store`; no document is read or tokenized again."""
    latest = _latest(spark, store, ids)
    if latest is None:
        raise FileNotFoundError(f"no index at {store}")
    documents = latest.where("live").drop("live", "digest")
    postings = spark.read.parquet(f"{store}/postings").join(documents.select(*ids, "version"), [*ids, "version"])
    return SearchIndex(ids, documents.drop("version"), postings.select("term", *ids, "tf", "doc_len"))
