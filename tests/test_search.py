import hashlib
import math
import re

from hearth.operators.search import bm25_scores, build_postings, hash_embeddings, reciprocal_rank_fusion, top_k

TOKEN = re.compile(r"[^\W_]+", re.UNICODE)

# Made-up documents with accents, repeats, an empty text and digits.
DOCS = [(1, "Café ledger amber café"), (2, "amber meadow prism_ledger"), (3, ""), (4, "Zoë résumé 2024 ledger"), (5, "amber amber amber")]


def toks(t):
    return [m.lower() for m in TOKEN.findall(t.lower())]


def test_bm25_matches_formula(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    postings = build_postings(docs)
    lengths = docs.selectExpr("doc_id", "size(regexp_extract_all(lower(text), '[\\\\p{L}\\\\p{N}]+', 0)) as doc_len")
    queries = spark.createDataFrame([(1, "amber LEDGER amber"), (2, ""), (3, "nothing")], "query_id long, text string")
    got = {(r["query_id"], r["doc_id"]): r["score"] for r in bm25_scores(postings, lengths, queries).collect()}
    tok = {d: toks(t) for d, t in DOCS}
    n = len(DOCS)
    avg = sum(len(v) for v in tok.values()) / n
    want = {}
    for term in ("amber", "ledger"):
        df = sum(1 for v in tok.values() if term in v)
        idf = math.log(1 + (n - df + 0.5) / (df + 0.5))
        for d, v in tok.items():
            tf = v.count(term)
            if tf:
                want[(1, d)] = want.get((1, d), 0) + idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(v) / avg))
    assert got.keys() == want.keys()
    for k in want:
        assert abs(got[k] - want[k]) < 1e-9


def test_hash_embeddings_match_python(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    got = {r["doc_id"]: r["embedding"] for r in hash_embeddings(docs, "doc_id", 64).collect()}
    for d, t in DOCS:
        v = [0.0] * 64
        for tok in toks(t):
            h = hashlib.md5(tok.encode("utf-8")).hexdigest()
            v[int(h[:8], 16) % 64] += 1.0 if h[8] in "01234567" else -1.0
        norm = math.sqrt(sum(x * x for x in v))
        want = [x / norm for x in v] if norm else [0.0] * 64
        assert all(abs(a - b) < 1e-6 for a, b in zip(got[d], want))


def test_rank_fusion_and_top_k(spark):
    a = spark.createDataFrame([(1, "x", 1), (1, "y", 2)], "query_id long, doc string, rank int")
    b = spark.createDataFrame([(1, "y", 1), (1, "z", 2)], "query_id long, doc string, rank int")
    fused = reciprocal_rank_fusion([a, b], "query_id", "doc", 60)
    best = [r["doc"] for r in top_k(fused, "query_id", "fused", ["doc"], 2).orderBy("rank").collect()]
    assert best == ["y", "x"]
