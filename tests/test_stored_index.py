"""The stored index against one built anew, and what updates and searches touch."""

from hearth.operators.search import build_postings
from hearth.operators.stored_index import open_index, update_index
from hearth.plans.retrieval import semantic_search
from hearth.plans.search import keyword_search

# Made-up documents: 2 changes, 3 leaves and comes back, 4 is new, 1 stays.
LOADS = [
    [(1, "amber ledger", "x"), (2, "old text", "x"), (3, "Zoë İ ledger", None)],
    [(1, "amber ledger", "x"), (2, "new text text", "x"), (4, None, "y")],
    [(1, "amber ledger", "x"), (3, "Zoë İ ledger", None)],
]


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_every_update_gives_the_index_of_its_documents(spark, tmp_path):
    store, written = str(tmp_path / "index"), []
    for version, load in enumerate(LOADS, 1):
        docs = spark.createDataFrame(load, "doc_id long, text string, owner string")
        for _ in range(2):  # applied again, it changes nothing
            update_index(docs, store, version, ["doc_id"])
            index = open_index(spark, store, ["doc_id"])
            assert rows(index.postings) == rows(build_postings(docs).select("term", "doc_id", "tf", "doc_len"))
            assert {r["doc_id"]: r["owner"] for r in index.documents.collect()} == {d: o for d, _, o in load}
        written.append({r["doc_id"] for r in spark.read.parquet(f"{store}/documents/version={version}").collect()})
    assert written == [{1, 2, 3}, {2, 3, 4}, {2, 3, 4}]


def test_searches_read_the_stored_index(spark, tmp_path):
    store = str(tmp_path / "index")
    update_index(spark.createDataFrame(LOADS[0], "doc_id long, text string, owner string"), store, 1, ["doc_id"])
    found = keyword_search(open_index(spark, store, ["doc_id"]), spark.createDataFrame([(1, "LEDGER amber")], "query_id long, text string"))
    assert [r["doc_id"] for r in found.orderBy("rank").collect()] == [1, 3]
    assert "text" not in open_index(spark, store, ["doc_id"]).documents.columns  # nothing left to tokenize


def test_semantic_search_embeds_only_what_changed(spark, tmp_path):
    store, seen = str(tmp_path / "index"), spark.sparkContext.accumulator(0)

    def encoder():
        def encode(texts):  # a made-up model: counts of three letters
            seen.add(len(texts))
            return [[float(t.count(c)) for c in "abc"] for t in texts]

        return encode

    from hearth.operators.models import model_embed

    def update(version, texts):
        chunks = spark.createDataFrame([(p, 0, t) for p, t in texts.items()], "path string, chunk_no int, text string")
        update_index(chunks, store, version, ["path", "chunk_no"], lambda d: model_embed(d, "text", encoder), keep_text=True)

    texts = {"a": "aaa", "b": "bbb", "c": "abc"}
    update(1, texts)
    assert seen.value == 3
    update(2, texts | {"c": "ccc"})
    assert seen.value == 4
    asked = spark.createDataFrame([(7, "cb"), (8, "")], "question_id long, text string")
    found = semantic_search(open_index(spark, store, ["path", "chunk_no"]), asked, encoder, k=2)
    assert {(r["question_id"], r["path"]) for r in found.collect()} == {(7, "b"), (7, "c")}
