"""Catalog search: keyword (BM25), facets, lexical hash vectors and hybrid fusion.

Documents are the catalog documents of the latest extraction; their text is the
table name, description, column names and tags.  Query sets are DataFrames
(query_id, text) supplied by the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators.search import (
    bm25_scores,
    facet_counts,
    hash_embeddings,
    reciprocal_rank_fusion,
    top_k,
)
from hearth.operators.stored_index import SearchIndex, open_index, update_index
from hearth.operators.vectors import collect_queries, query_top_k
from hearth.plans.catalog import catalog_documents, catalog_rows, document_text
from hearth.session import work_dir
from hearth.sources.tables import read_table


def catalog_search_documents(spark: SparkSession, folder: str) -> DataFrame:
    """(asset_key, owner, text) of every table document in the latest load."""
    docs = catalog_documents(catalog_rows(spark, folder), read_table(spark, folder, "lineage_edges"))
    return docs.select("asset_key", "owner", document_text(docs).alias("text"))


def _with_vectors(docs: DataFrame) -> DataFrame:
    return docs.join(hash_embeddings(docs, "asset_key"), "asset_key", "left")


def catalog_search_index(spark: SparkSession, folder: str) -> SearchIndex:
    """The stored index of the latest extraction's documents, with their owners and hash vectors."""
    store = work_dir(spark, "catalog_search")
    update_index(catalog_search_documents(spark, folder), store, 1, ["asset_key"], _with_vectors)
    return open_index(spark, store, ["asset_key"])


def keyword_scores(index: SearchIndex, queries: DataFrame) -> DataFrame:
    """(query_id, *ids, score) of documents with a positive BM25 score."""
    return bm25_scores(index.postings, index.documents, queries, index.ids).where(F.col("score") > 0)


def keyword_search(index: SearchIndex, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, *ids, score): the best k documents per query."""
    ranked = top_k(keyword_scores(index, queries), "query_id", "score", index.ids, k)
    return ranked.select(F.col("query_id").cast("bigint"), "rank", *index.ids, "score")


def search_facets(index: SearchIndex, queries: DataFrame, query_id: int, prefix: str) -> DataFrame:
    """Schema and owner counts over every match of one query (no top-k cut) under a key prefix."""
    scores = keyword_scores(index, queries.where(F.col("query_id") == query_id))
    matches = scores.join(index.documents.select("asset_key", "owner"), "asset_key").where(F.col("asset_key").startswith(prefix))
    schema = F.regexp_extract("asset_key", r"^warehouse://[^.]*\.([^/]*)/", 1)
    return facet_counts(matches, {"schema": schema, "owner": F.col("owner")})


def catalog_hash_embeddings(spark: SparkSession, folder: str, dim: int = 64) -> DataFrame:
    """Unit-length signed-hash vectors of every catalog document."""
    return hash_embeddings(catalog_search_documents(spark, folder), "asset_key", dim)


def vector_search(doc_vectors: DataFrame, query_vectors: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, asset_key, score): documents by positive cosine with the query's hash vector.

    The query set is small and its size is checked; each document is scored
    against every query in one pass over the documents.
    """
    queries = collect_queries(query_vectors, "query_id", "embedding")
    return query_top_k(doc_vectors, queries, "asset_key", "embedding", k, exclude_self=False, positive_only=True)


def hybrid_search(index: SearchIndex, queries: DataFrame, k: int = 10, depth: int = 50, c: int = 60) -> DataFrame:
    """Reciprocal-rank fusion of the keyword and hash-vector rankings, best k per query."""
    kw = top_k(keyword_scores(index, queries), "query_id", "score", ["asset_key"], depth)
    vec = vector_search(index.documents.select("asset_key", "embedding"), hash_embeddings(queries, "query_id"), depth)
    fused = reciprocal_rank_fusion([kw, vec], "query_id", "asset_key", c)
    return top_k(fused, "query_id", "fused", ["asset_key"], k).select(
        F.col("query_id").cast("bigint"), "rank", "asset_key", "fused"
    )


def _hash_embeddings_duckdb() -> str:
    from hearth.plans.catalog import CATALOG_REFRESH_DUCKDB

    return (
        "WITH docs AS (" + CATALOG_REFRESH_DUCKDB + "), "
        + r"""
d AS (SELECT asset_key, regexp_extract_all(lower(concat_ws(' ', table_name, coalesce(table_description, ''),
             array_to_string(columns, ' '), array_to_string(tags, ' '))), '[\p{L}\p{N}]+') AS t FROM docs),
tok AS (SELECT asset_key, md5(unnest(t)) AS h FROM d),
c AS (SELECT asset_key, CAST(CAST('0x' || substr(h, 1, 8) AS UBIGINT) % 64 AS INTEGER) AS i,
             CASE WHEN substr(h, 9, 1) IN ('0', '1', '2', '3', '4', '5', '6', '7') THEN 1.0 ELSE -1.0 END AS s FROM tok),
v AS (SELECT asset_key, i, sum(s) AS v FROM c GROUP BY 1, 2),
n AS (SELECT asset_key, sqrt(sum(v * v)) AS nrm FROM v GROUP BY 1),
grid AS (SELECT d.asset_key, r.i FROM d CROSS JOIN range(64) AS r(i))
SELECT g.asset_key,
       CAST(list(CASE WHEN n.nrm > 0 THEN coalesce(v.v, 0) / n.nrm ELSE 0 END ORDER BY g.i) AS FLOAT[]) AS embedding
FROM grid g LEFT JOIN v ON v.asset_key = g.asset_key AND v.i = g.i LEFT JOIN n ON n.asset_key = g.asset_key
GROUP BY g.asset_key
"""
    )


# DuckDB SQL stating the same result over the stored tables, used as an independent check.
CATALOG_HASH_EMBEDDINGS_DUCKDB = _hash_embeddings_duckdb()
