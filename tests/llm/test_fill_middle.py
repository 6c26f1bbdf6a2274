"""Fill-in-the-middle texts against a plain rewriting of each text, and back."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from hearth.llm import fill_middle
from hearth.llm.fill_middle import Units, fill_in_middle, fill_in_middle_digests, restore

UNIT = re.compile(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")
ALPHABET = " \t\n\x0b\x0c\r\x08\x0e\x1f!ab é漢😀\x85 \x00\x7f"


@pytest.mark.parametrize("block", [1, 3, 1 << 17])
def test_units_match_a_pattern(monkeypatch, block):
    monkeypatch.setattr(fill_middle, "BLOCK", block)
    draw = random.Random(1)
    for _ in range(2000):
        text = "".join(draw.choice(ALPHABET) for _ in range(draw.randint(0, 40)))
        found, units = UNIT.findall(text), Units(text.encode())
        assert units.count == len(found)
        assert [units.offset(n) for n in range(len(found) + 1)] == [len("".join(found[:n]).encode()) for n in range(len(found) + 1)]


def rewritten(doc_id, text):
    """n, form, lengths and output of one document, step by step."""
    text = text or ""
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)]
    units = UNIT.findall(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(units[x:y]) for x, y in ((0, a), (a, b), (b, None)))
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_rewritten_and_restored(spark):
    draw = random.Random(2)
    texts = ["".join(draw.choice(ALPHABET + "<>PSM") for _ in range(draw.randint(0, 60))) for _ in range(400)]
    rows = list(enumerate([*texts, None, "", " ", "a <S> b", "<P", "x" * 100_000, "漢 \n" * 50_000])) + [(None, "a b c"), (3, texts[3])]
    docs = spark.createDataFrame([(i, t, 0, "") for i, t in rows], "doc_id long, text string, n int, form string")
    made = fill_in_middle(docs)
    got = made.select("*", restore(F.col("output"), F.col("form")).alias("back")).collect()
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted([tuple(r)[:-1] for r in got], key=key) == sorted([(i, *rewritten(i, t)) for i, t in rows], key=key)
    assert sorted((str(r["doc_id"]), r["back"]) for r in got) == sorted((str(i), t or "") for i, t in rows)
    assert {r["form"] for r in got} == {"plain", "spm", "psm"}


def test_digests_and_empty_table(spark):
    docs = spark.createDataFrame([(i, f"one two {i}") for i in range(20)], "doc_id long, text string")
    for r in fill_in_middle_digests(docs).collect():
        text = f"one two {r['doc_id']}"
        assert r["restored_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        assert r["output_sha256"] == hashlib.sha256(rewritten(r["doc_id"], text)[-1].encode()).hexdigest()
    assert fill_in_middle(docs.limit(0)).count() == 0
