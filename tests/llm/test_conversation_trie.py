"""The tree of conversation beginnings against one built in plain Python.  All turns are made up for the tests."""

import hashlib
import random

import pytest

from hearth.llm.conversation_trie import conversation_tree, conversation_tree_digests, medians_first

SCHEMA = "conv_id long, turn long, role string, text string, n_convs int"


def plain_tree(chats):
    """Rows of the tree of {conv_id: [(role, text), ...]}."""
    members = {}
    for conv_id, turns in chats.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = []
    for start, ids in members.items():
        under = [s for s in members if s[: len(start)] == start]
        children = [s for s in under if len(s) == len(start) + 1]
        leaves = [s for s in under if not any(len(x) == len(s) + 1 and x[: len(s)] == s for x in under)]
        saved = sum((len(members[s]) - 1) * len(s[-1][1].encode()) for s in under if s)
        ends = ",".join(map(str, sorted(i for i in ids if len(chats[i]) == len(start))))
        parent = min(members[start[:-1]]) if start else None
        rows.append((min(ids), len(start), parent, len(ids), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("partitions", ["1", "7", "40"])
def test_matches_plain_tree(spark, partitions):
    draw = random.Random(int(partitions))
    turns = [("user", "hi"), ("assistant", "hi"), ("user", ""), ("", "é漢"), ("user", "x" * 50)]
    chats = {i: [draw.choice(turns[: 1 + draw.randrange(5)]) for _ in range(draw.choice([0, 1, 1, 3, 6]))] for i in range(-5, 150)}
    chats |= {i + 70_000 * i: [turns[0], turns[1]] for i in range(200, 260)}  # one conversation many times
    rows = [(i, n, *turn, 0) for i, chat in chats.items() for n, turn in enumerate(chat)]
    draw.shuffle(rows)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = conversation_tree_digests(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(i,) for i in chats], "conv_id long"))
        assert sorted((tuple(r) for r in got.collect()), key=str) == plain_tree(chats)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_odd_rows(spark):
    rows = [(1, None, None, None, 0), (1, 0, "user", "a", 0), (1, 0, "user", "a", 0), (None, 0, "", "", 0), (2, 3, "", None, 0)]
    rows += [(9, n, "user", str(n), 0) for n in range(3000)]
    turns = spark.createDataFrame(rows, SCHEMA)
    got = {(r["conv_id"], r["depth"]): r for r in conversation_tree(turns).collect()}
    assert len(got) == 1 + 3 + 3000
    assert (got[1, 0]["n_convs"], got[1, 0]["n_leaves"], got[1, 0]["n_children"]) == (4, 2, 2)
    assert (got[1, 1]["n_convs"], got[1, 1]["end_id"], got[1, 3]["end_id"]) == (3, 2, 1)
    assert conversation_tree(turns.limit(0)).count() == 0
    assert conversation_tree_digests(turns.limit(0)).count() == 0


def test_medians_come_first():
    assert sorted(medians_first(100)) == list(range(100))
    assert list(medians_first(3)) == [1, 0, 2]
