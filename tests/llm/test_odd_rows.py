"""Every corpus operator on nulls, empty and long texts, repeated rows, clashing column names and empty tables."""

import os

import pytest
from pyspark.sql import functions as F

from hearth.llm.chat import chat_digests, format_chats
from hearth.llm.decontamination import contaminated, drop_contaminated
from hearth.llm.language_id import identify_languages
from hearth.llm.licenses import scan_licenses
from hearth.llm.line_dedup import dedup_lines, keep_new_lines
from hearth.llm.packing import pack, read_tokenizer
from hearth.llm.repetition import keep_quality, text_quality
from hearth.llm.sharding import shard_documents
from hearth.llm.simhash import keep_one_of_each, near_duplicates
from hearth.llm.token_counts import token_counts, zipf_scores

PLAIN = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau"
SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, id long, line string, pos int, kept boolean, fp long, "
    "component_id long, component_id_ long, N_Lines int, kept_doc int, size int, word string, found_doc long"
)


@pytest.fixture(scope="module")
def docs(spark):
    extra = (None,) * 12
    rows = [
        (1, PLAIN, "en", "a", 5), (2, None, "en", "a", None), (3, "", None, None, 0), (4, "?!", "en", "a", 2),
        (5, f"{PLAIN}\n{PLAIN}", "en", None, 9), (6, " ".join(f"w{i}" for i in range(30_000)), None, "b", 1),
        (7, PLAIN, "en", "a", 5), (7, PLAIN, "en", "a", 5), (None, "x" * 50_000, "en", "a", 5), (None, None, None, None, None),
    ]
    return spark.createDataFrame([r + extra for r in rows], SCHEMA).coalesce(2)


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame([(1, PLAIN), (2, None), (3, ""), (None, "one two")], "item_id long, text string")


def operators(items):
    tokenizer = read_tokenizer(os.environ["TOKENIZER_DIR"])
    return {
        "tokens": lambda d: token_counts(d, zipf_scores(["▁", "a", "l", "▁al"])),
        "quality": text_quality,
        "lines": dedup_lines,
        "languages": lambda d: identify_languages(d, F.lit(False)),
        "licences": scan_licenses,
        "simhash": near_duplicates,
        "shards": shard_documents,
        "packing": lambda d: pack(d, tokenizer).where("piece = 0"),
    }


@pytest.mark.parametrize("name", ["tokens", "quality", "lines", "languages", "licences", "simhash", "shards", "packing"])
def test_every_row_has_a_result(docs, items, name):
    operator = operators(items)[name]
    got = operator(docs).select("doc_id").collect()
    assert sorted(str(r[0]) for r in got) == sorted(str(r[0]) for r in docs.select("doc_id").collect())
    assert operator(docs.limit(0)).count() == 0


@pytest.mark.parametrize("stage", [keep_quality, keep_new_lines, keep_one_of_each, "leaks"])
def test_stages_keep_the_columns(docs, items, stage):
    run = (lambda d: drop_contaminated(d, items)) if stage == "leaks" else stage
    got = run(docs)
    assert got.schema.names == docs.schema.names
    assert got.count() >= 1
    assert run(docs.limit(0)).count() == 0


def test_leaks_in_odd_rows(docs, items):
    assert {r["doc_id"] for r in contaminated(docs, items).collect()} == {1, 5, 7}
    assert contaminated(docs, items.limit(0)).count() == 0


def test_null_text_and_role(spark):
    rows = [(1, None, None, None), (1, 0, "user", None), (None, 1, "assistant", "hi"), (1, 0, "user", None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert {r["conv_id"]: r["n_turns"] for r in chat_digests(turns).collect()} == {1: 3, None: 1}
    assert format_chats(turns.limit(0)).count() == 0
