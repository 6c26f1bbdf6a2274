import random

import xxhash

from hearth.llm.components import components
from hearth.llm.simhash import links_within, near_duplicates, simhash


def brute_print(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(nodes, linked):
    group = {n: n for n in nodes}
    for a in nodes:
        for b in nodes:
            if group[a] != group[b] and linked(a, b):
                low, high = sorted((group[a], group[b]))
                group = {n: low if g == high else g for n, g in group.items()}
    return group


def test_fingerprints_match_brute_force():
    draw = random.Random(1)
    for n in (0, 1, 2, 3, 4, 50):
        text = " ".join(draw.choice(["Aa", "é", "ÉB", "c\t", "d"]) for _ in range(n))
        assert simhash(text) == brute_print(text)
    assert simhash(None) == 0


def test_links_connect_all_within_distance(spark):
    draw = random.Random(2)
    prints = {0}
    for _ in range(12):
        near = draw.getrandbits(64)
        for _ in range(8):
            prints.add(near)
            for _ in range(draw.randint(1, 3)):
                near ^= 1 << draw.randrange(64)
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    links = links_within(spark.createDataFrame([(p,) for p in signed], "fp long"))
    got = {r["node"]: r["component"] for r in components(links).collect()}
    want = brute_groups(signed, lambda a, b: ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 2)
    assert {p: got.get(p, p) for p in signed} == want


def test_components_of_chains_and_stars(spark):
    draw = random.Random(3)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(139, 200), (7, 7)]
    draw.shuffle(links)
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in [*range(100, 140), 200]}


def test_groups_of_documents(spark):
    draw = random.Random(4)
    texts = [" ".join(draw.choice("abcdefghijk") for _ in range(60)) for _ in range(10)]
    rows = [(50 - i, texts[i % 10] if i % 3 else texts[i % 10] + " z") for i in range(40)] + [(90, None), (91, "")]
    got = {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"]) for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    prints = {d: brute_print(t) for d, t in rows}
    want = brute_groups(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert got == {d: (prints[d], want[d]) for d in prints}
