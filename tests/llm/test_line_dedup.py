import hashlib
import random

from pyspark.sql import functions as F

from hearth.llm import line_dedup
from hearth.llm.edit_distance import within_edits
from hearth.llm.line_dedup import dedup_lines, keep_new_lines


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def edited(draw, text, edits):
    for _ in range(edits):
        at = draw.randrange(len(text) + 1)
        text = text[:at] + draw.choice(["", "x", "é"]) + text[at + draw.randint(0, 1) :]
    return text


def test_within_edits_matches_brute_force(spark):
    draw = random.Random(1)
    pairs = []
    for _ in range(400):
        a = "".join(draw.choice("abé") for _ in range(draw.randint(0, 40)))
        pairs.append((a, edited(draw, a, draw.randint(0, 5))))
    pairs += [(a * 30, b * 30) for a, b in pairs[:40]]
    for k in (1, 2, 3, 31, 40):
        got = spark.createDataFrame(pairs, "a string, b string").select("a", "b", within_edits(F.col("a"), F.col("b"), k).alias("near"))
        for r in got.collect():
            assert r["near"] == (distance(r["a"], r["b"]) <= k), (r, k)


def test_dedup_matches_brute_force(spark):
    draw = random.Random(2)
    base = ["".join(draw.choice("abcdefgh ") for _ in range(draw.randint(38, 70))) for _ in range(25)]
    docs = []
    for doc in range(60):
        lines = [edited(draw, draw.choice(base), draw.choice([0, 0, 1, 2, 4])) for _ in range(draw.randint(0, 6))]
        docs.append((doc, "\n".join(lines)))
    lines = [(d, p, line) for d, t in docs for p, line in enumerate(t.split("\n")) if len(line) >= 10]
    group = list(range(len(lines)))
    for i, a in enumerate(lines):
        for j, b in enumerate(lines[:i]):
            allowed = max(2, len(a[2]) // 20, len(b[2]) // 20) if min(len(a[2]), len(b[2])) >= 40 else 0
            if group[i] != group[j] and distance(a[2], b[2]) <= allowed:
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    gone = {lines[i][:2] for i in range(len(lines)) if group[i] != i}
    want = {d: "\n".join(x for p, x in enumerate(t.split("\n")) if (d, p) not in gone) for d, t in docs}
    got = {r["doc_id"]: r["text"] for r in dedup_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got == want


def test_long_lines_with_changed_words_are_repeats(spark):
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("abcdefghijklmnop") for _ in range(draw.randint(3, 9)))
    docs = []
    for n in range(0, 400, 2):
        words = [word() for _ in range(draw.choice([25, 60, 300]))]
        changed = list(words)
        for at in draw.sample(range(len(words)), len(words) // 25):
            changed[at] = changed[at][:1] + "xyz"[: draw.randint(1, 3)] + changed[at][4:]
        glue = "" if n % 20 == 0 else " "
        docs += [(n, glue.join(words)), (n + 1, glue.join(changed))]
    got = {r["doc_id"]: r["n_removed"] for r in dedup_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got == {n: n % 2 for n in range(400)}


def test_copies_of_short_lines_go(spark):
    docs = [(1, "Released under the MIT License.\n- a\nOne"), (2, "Two\n- a\nReleased under the MIT License."), (3, "Released under the MIT Licence.")]
    got = {r["doc_id"]: r["text"] for r in dedup_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got == {1: docs[0][1], 2: "Two\n- a", 3: docs[2][1]}


def test_long_document_and_emptied_copies(spark):
    lines = [hashlib.sha256(str(i).encode()).hexdigest() for i in range(20_000)]
    docs = spark.createDataFrame([(1, "\n".join(lines), 0), (2, lines[0], 5), (3, "short", 5)], "doc_id long, text string, n_chars long")
    got = {r["doc_id"]: r for r in keep_new_lines(docs, edits=1).collect()}
    assert set(got) == {1, 3}
    assert got[3]["text"] == "short"
    assert got[1]["text"].startswith(lines[0] + "\n")


def test_evenly_spread_edits_are_found(spark):
    draw = random.Random(6)
    word = lambda: "".join(draw.choice("abcdefghijklmnop") for _ in range(draw.randint(2, 9)))
    docs = []
    for n in range(0, 600, 2):
        line = " ".join(word() for _ in range(draw.randint(20, 120)))
        changed = "".join("#" if at % 20 == 7 and at < len(line) // 20 * 20 else c for at, c in enumerate(line))
        docs += [(n, line), (n + 1, changed)]
    got = dedup_lines(spark.createDataFrame(docs, "doc_id long, text string")).agg(F.sum("n_removed")).first()[0]
    assert got >= 0.9 * 300


def test_rows_sharing_an_id_lose_no_new_line(spark):
    docs = [(1, "first line of one row\nsecond line of it"), (1, "first line of another row"), (None, "a line without an id" * 5), (None, "a line without an id" * 4 + "a line without an ID")]
    got = dedup_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted(r["text"] for r in got if r["doc_id"]) == sorted(text for doc, text in docs if doc)
    assert sum(r["n_removed"] for r in got) <= 1


def test_passages_at_other_places_make_no_pairs_to_compare(spark, monkeypatch):
    draw = random.Random(8)
    text = lambda size: "".join(draw.choice("abcdefghijklmnop ") for _ in range(size))
    passage = text(120)
    docs = [(n, text(20 + 40 * n) + passage + text(20 + 40 * (9 - n))) for n in range(10)]
    compared, near = [], line_dedup._near

    def counted(docs, distinct, pairs, *rest):
        compared.append(pairs.count())
        return near(docs, distinct, pairs, *rest)

    monkeypatch.setattr(line_dedup, "_near", counted)
    got = dedup_lines(spark.createDataFrame(docs + [(10, "x" + docs[3][1])], "doc_id long, text string")).collect()
    assert {r["doc_id"] for r in got if r["n_removed"]} == {10}
    assert sum(compared) == 1


def counted_pairs(monkeypatch):
    compared, near = [], line_dedup._near

    def counted(docs, distinct, pairs, *rest):
        compared.append(pairs.count())
        return near(docs, distinct, pairs, *rest)

    monkeypatch.setattr(line_dedup, "_near", counted)
    return compared


def test_a_common_phrase_at_one_place_makes_no_pairs_to_compare(spark, monkeypatch):
    draw = random.Random(9)
    text = lambda size, letters: "".join(draw.choice(letters) for _ in range(size))
    passage = text(120, "abcdefghijklmnop ")
    docs = [(n, text(200, letters) + passage + text(200, letters)) for n, letters in enumerate(["abcd", "efgh", "aceg", "bdfh", "abef", "cdgh"])]
    compared = counted_pairs(monkeypatch)
    got = dedup_lines(spark.createDataFrame(docs + [(10, "x" + docs[3][1])], "doc_id long, text string")).collect()
    assert {r["doc_id"] for r in got if r["n_removed"]} == {10}
    assert sum(compared) == 1


def test_versions_are_compared_with_the_most_copied_line(spark, monkeypatch):
    draw = random.Random(10)
    line = "".join(draw.choice("abcdefghijklmnop ") for _ in range(400))
    versions = [line[: 20 * n] + "#" * 15 + line[20 * n + 15 :] for n in range(20)]  # 15 edits from the line, 30 from each other
    docs = list(enumerate(versions + [line] * 5))
    compared = counted_pairs(monkeypatch)
    got = dedup_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r["doc_id"] for r in got if not r["n_removed"]} == {0}
    assert compared[0] < 40 and compared[1] == 0


def test_letter_counts_tell_lines_apart_over_blocks(monkeypatch):
    monkeypatch.setattr(line_dedup, "BLOCK_CHARS", 7)
    lines = ["abc" * 9, "", "é\U0001f600h", "h" * 300]
    want = [[sum(ord(c) % 8 == k for c in line) % 256 for k in range(8)] for line in lines]
    assert line_dedup.letter_counts(lines).view("u1").reshape(-1, 8).tolist() == want
