from collections import deque

from pyspark.sql import functions as F

from hearth.operators.graph import reachable_pairs, strongly_connected_members

# A made-up graph with a cycle (a-b-c), a diamond (d-e/f-g), a self-loop (h) and a tail.
EDGES = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("d", "e"), ("d", "f"), ("e", "g"), ("f", "g"), ("h", "h"), ("g", "i"), ("a", "b")]


def bfs(src, adj):
    dist, q = {}, deque([(src, 0)])
    seen = set()
    while q:
        n, d = q.popleft()
        for m in adj.get(n, ()):
            if m not in dist:
                dist[m] = d + 1
            if (m, d + 1) not in seen and m not in seen:
                seen.add(m)
                q.append((m, d + 1))
    return dist


def test_reach_and_cycles_match_brute_force(spark):
    edges = spark.createDataFrame(EDGES, "src string, dst string").distinct()
    adj = {}
    for s, d in set(EDGES):
        adj.setdefault(s, set()).add(d)
    got = {(r["source"], r["node"]): r["depth"] for r in reachable_pairs(edges).collect()}
    nodes = {n for e in EDGES for n in e}
    want = {(s, n): d for s in nodes for n, d in bfs(s, adj).items()}
    assert got == want
    limited = {(r["source"], r["node"]) for r in reachable_pairs(edges, max_depth=2).collect()}
    assert limited == {k for k, d in want.items() if d <= 2}
    scc = {r["asset_key"]: (r["component_size"], r["component_key"]) for r in strongly_connected_members(reachable_pairs(edges)).collect()}
    assert scc == {"a": (3, "a"), "b": (3, "a"), "c": (3, "a"), "h": (1, "h")}


def test_seeded_reverse_reach(spark):
    edges = spark.createDataFrame(EDGES, "src string, dst string").distinct()
    seeds = spark.createDataFrame([("g",)], "source string")
    up = {r["node"]: r["depth"] for r in reachable_pairs(edges, seeds, reverse=True).where(F.col("node") != "g").collect()}
    assert up == {"e": 1, "f": 1, "d": 2, "c": 3, "b": 4, "a": 5}


def test_squaring_closure_equals_bfs(spark):
    from hearth.operators.graph import all_pairs_shortest

    chain = [(f"n{i}", f"n{i + 1}") for i in range(20)] + [("n20", "n5"), ("n3", "n3")] + EDGES
    edges = spark.createDataFrame(chain, "src string, dst string").distinct()
    bfs_pairs = {(r["source"], r["node"], r["depth"]) for r in reachable_pairs(edges).collect()}
    sq_pairs = {(r["source"], r["node"], r["depth"]) for r in all_pairs_shortest(edges).collect()}
    assert sq_pairs == bfs_pairs
