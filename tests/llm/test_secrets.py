"""Secret spans against plain pattern searches, and random strings among ordinary names.

All passwords, tokens and keys here are made up for the tests.
"""

import hashlib
import random
import re
import string

from pyspark.sql import functions as F

from hearth.llm.secrets import KINDS, battery, find_secrets, secret_digests

PIECES = [
    "password", "PassWd", "secret", "ToKeN", "api_key", "apikey", '"', "'", " ", "  ", ":", "=", "AKIA", "AKIAABCDEFGHIJKLMN", "0123456789abcdef",
    "deadbeef", "abc", "Zx9+/_.=-", "ABCDEFGHIJKLM", "é", "ſ", "K", "\n", "tokentoken=aaaaaaaaaaaa",
]


def plain_search(text):
    text = text or ""
    value = re.compile(r"([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"
                       r"[\"']?[ ]*[:=][ ]*[\"']?([A-Za-z0-9+/_.=-]+)")
    found = [(m.start(), 0, m.end()) for m in value.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16])


def test_known_forms_match_plain_search(spark):
    draw = random.Random(1)
    texts = ["".join(draw.choice(PIECES) for _ in range(draw.randint(0, 14))) for _ in range(1500)]
    rows = list(enumerate([*texts, None, "", "f" * 100_000])) + [(0, texts[0]), (None, "token=abcdefabcdef")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, spans int")
    got = secret_digests(docs).collect()
    want = []
    for i, text in rows:
        found = plain_search(text)
        joined = ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in found)
        want.append((str(i), *[sum(k == n for _, k, _ in found) for n in range(3)], hashlib.sha256(joined.encode()).hexdigest()))
    assert sorted((str(r["doc_id"]), *tuple(r)[1:5]) for r in got) == sorted(want)
    assert find_secrets(docs.limit(0)).count() == 0


def test_random_strings_are_told_from_names(spark):
    draw = random.Random(2)
    words = "get user account customer invoice total from database international retry count maximum landing events report daily".split()
    docs, planted = [], {}
    for i in range(2000):
        name = "".join(draw.choice(words).title() for _ in range(6)) if i % 2 else "/".join(draw.choice(words) for _ in range(6))
        text = f"see {name} and "
        if i % 20 == 0:
            key = "".join(draw.choice(string.ascii_letters + string.digits + "+/") for _ in range(draw.choice([48, 64, 88])))
            planted[i], text = (len(text), len(text) + len(key)), text + key
        docs.append((i, text + " é."))
    got = find_secrets(spark.createDataFrame(docs, "doc_id long, text string")).select("doc_id", F.inline("spans")).collect()
    right = sum(planted.get(r["doc_id"]) == (r["start"], r["end"]) for r in got)
    assert right >= 0.9 * len(planted)
    assert len(got) - right <= 0.05 * len(got)


def test_battery_gives_random_strings_even_chances():
    import numpy as np

    draw = np.random.default_rng(3)
    for letters in (16, 64):
        chances = np.array([battery(draw.integers(0, letters, 64), letters) for _ in range(4000)])
        assert np.all(np.abs((chances < 0.1).mean(axis=0) - 0.1) < 0.05)
    assert min(battery(np.arange(64), 64)) < 1e-9  # the alphabet in order
