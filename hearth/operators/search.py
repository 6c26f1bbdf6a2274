"""Keyword search as joins and aggregates: postings, BM25, facets, rank fusion,
and signed feature hashing of text into unit vectors.

Tokens are lower-cased maximal runs of Unicode letters and digits.  Scores are
ranked by their value rounded to six places, then by document id, so ties are
stable across engines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.functions.text import tokens

K1 = 1.2
B = 0.75


def build_postings(docs: DataFrame, id_cols: list[str] | None = None) -> DataFrame:
    """(term, *ids, tf, doc_len) for every term occurring in a document.

    `docs` has the id columns (default ``doc_id``) and ``text``.  Terms come
    from one regular-expression pass per document; the (term, doc) counts are
    a map-side combined aggregate.
    """
    ids = id_cols or ["doc_id"]
    toks = docs.select(*ids, tokens(F.col("text")).alias("_toks"))
    exploded = toks.select(*ids, F.size("_toks").cast("int").alias("doc_len"), F.explode("_toks").alias("term"))
    return exploded.groupBy("term", *ids, "doc_len").agg(F.count(F.lit(1)).cast("int").alias("tf")).select(
        "term", *ids, "tf", "doc_len"
    )


def query_terms(queries: DataFrame) -> DataFrame:
    """(query_id, term): the distinct tokens of each query text."""
    return queries.select("query_id", F.explode(F.array_distinct(tokens(F.col("text")))).alias("term")).distinct()


def bm25_scores(
    postings: DataFrame,
    doc_lengths: DataFrame,
    queries: DataFrame,
    id_cols: list[str] | None = None,
    k1: float = K1,
    b: float = B,
) -> DataFrame:
    """(query_id, *ids, score) for documents sharing a term with the query.

    N and the mean length come from `doc_lengths` (ids, doc_len: every
    document, also those without terms).  Postings are cut to the query terms
    before the join, so common terms elsewhere never enter the shuffle.
    idf = ln(1 + (N - df + 0.5) / (df + 0.5)).
    """
    ids = id_cols or ["doc_id"]
    n_docs, avgdl = doc_lengths.agg(F.count(F.lit(1)), F.avg("doc_len")).first()
    if not n_docs:
        return postings.sparkSession.createDataFrame([], f"query_id bigint, {', '.join(i + ' string' for i in ids)}, score double")
    qt = query_terms(queries)
    wanted = postings.join(qt.select("term").distinct(), "term", "left_semi")
    df = wanted.groupBy("term").agg(F.count(F.lit(1)).alias("_df"))
    idf = F.log(F.lit(1.0) + (F.lit(float(n_docs)) - F.col("_df") + 0.5) / (F.col("_df") + 0.5))
    norm = F.col("tf") + F.lit(k1) * (F.lit(1 - b) + F.lit(b) * F.col("doc_len") / F.lit(float(avgdl)))
    part = idf * F.col("tf") * F.lit(k1 + 1) / norm
    scored = (
        wanted.join(df, "term")
        .join(qt, "term")
        .groupBy("query_id", *ids)
        .agg(F.sum(part).alias("score"))
    )
    return scored


def top_k(scored: DataFrame, group: str, score: str, ids: list[str], k: int, rank_name: str = "rank") -> DataFrame:
    """The k best rows per group by score rounded to six places (descending), then ids ascending."""
    w = Window.partitionBy(group).orderBy(F.desc(F.round(score, 6)), *[F.asc(c) for c in ids])
    return scored.withColumn(rank_name, F.row_number().over(w).cast("int")).where(F.col(rank_name) <= k)


def reciprocal_rank_fusion(rankings: list[DataFrame], group: str, id_col: str, c: int = 60) -> DataFrame:
    """(group, id, fused): the sum over rankings of 1 / (c + rank)."""
    parts = [r.select(group, id_col, (F.lit(1.0) / (F.lit(c) + F.col("rank"))).alias("_rr")) for r in rankings]
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    return allp.groupBy(group, id_col).agg(F.sum("_rr").alias("fused"))


def hash_embeddings(docs: DataFrame, id_col: str, dim: int = 64) -> DataFrame:
    """(id, embedding): unit-length signed feature hashing of each document's tokens.

    For each token occurrence, the lower-case hex MD5 of its UTF-8 bytes gives
    index = first 8 hex digits mod `dim` and sign = +1 when the 9th hex digit is
    0-7, else -1.  A document without tokens, or whose sum is zero, is all zeros.
    """
    toks = docs.select(id_col, F.explode(tokens(F.col("text"))).alias("t"))
    h = F.md5(F.encode("t", "UTF-8"))
    idx = (F.conv(F.substring(h, 1, 8), 16, 10).cast("bigint") % dim).cast("int")
    sign = F.when(F.substring(h, 9, 1).isin(*"01234567"), F.lit(1.0)).otherwise(F.lit(-1.0))
    summed = toks.select(id_col, idx.alias("i"), sign.alias("s")).groupBy(id_col, "i").agg(F.sum("s").alias("v"))
    per_doc = summed.groupBy(id_col).agg(F.map_from_entries(F.collect_list(F.struct("i", "v"))).alias("m"))
    dense = F.transform(F.sequence(F.lit(0), F.lit(dim - 1)), lambda i: F.coalesce(F.col("m")[i], F.lit(0.0)))
    with_vec = per_doc.select(id_col, dense.alias("raw"))
    norm = F.sqrt(F.aggregate("raw", F.lit(0.0), lambda acc, x: acc + x * x))
    unit = F.when(norm > 0, F.transform("raw", lambda x: x / norm))
    vecs = with_vec.select(id_col, unit.alias("u"))
    zeros = F.array_repeat(F.lit(0.0), dim)
    out = docs.select(id_col).join(vecs, id_col, "left").select(
        id_col, F.coalesce("u", zeros).cast("array<float>").alias("embedding")
    )
    return out


def facet_counts(matches: DataFrame, facets: dict[str, Column]) -> DataFrame:
    """(facet, value, n): how many matches carry each value of each facet; null is a value."""
    cols = [F.struct(F.lit(name).alias("facet"), expr.cast("string").alias("value")) for name, expr in facets.items()]
    long = matches.select(F.explode(F.array(*cols)).alias("f")).select("f.facet", "f.value")
    return long.groupBy("facet", "value").agg(F.count(F.lit(1)).alias("n"))
