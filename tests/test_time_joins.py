"""As-of joins, sessions and concurrency against plain Python, with half of all rows on one key."""

import datetime as dt
import random

from hearth.operators.concurrency import peak_per_hour
from hearth.operators.joins import asof_join
from hearth.operators.sessions import sessions

UTC = dt.timezone.utc
START = dt.datetime(2026, 3, 1, tzinfo=UTC)


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


def keyed(draw, n, span):
    """Rows (key, seconds): half on key a, some without a key."""
    return [(draw.choice(["a", "a", "a", "b", "c", None]), draw.randrange(span)) for _ in range(n)]


def test_asof_join_finds_the_latest_earlier_version(spark):
    draw = random.Random(1)
    points = [(i, key, at(s) if i % 50 else None) for i, (key, s) in enumerate(keyed(draw, 800, 40_000))]
    versions = [(key, at(s), f"v{i}") for i, (key, s) in enumerate(keyed(draw, 60, 40_000))]
    versions += [versions[0], ("a", points[1][2], "same instant"), ("b", None, "no time")]
    left = spark.createDataFrame(points, "id int, key string, t timestamp")
    right = spark.createDataFrame(versions, "key string, since timestamp, name string")
    got = {r["id"]: r["version"] and r["version"]["name"] for r in asof_join(left, right, ["key"], "t", "since", "version").collect()}
    want = {}
    for i, key, t in points:
        fitting = [(s, name) for k, s, name in versions if None not in (t, s, key) and k == key and s <= t]
        want[i] = max(fitting)[1] if fitting else None
    assert got == want


def test_sessions_of_a_hot_key(spark):
    draw = random.Random(2)
    rows = [(key, at(s)) for key, s in keyed(draw, 1500, 400_000)] + [("b", at(0)), ("b", at(1800)), ("b", at(3599)), ("b", None)]
    got = sessions(spark.createDataFrame(rows, "key string, t timestamp"), "key", "t", 1800)
    want = []
    for key in {k for k, _ in rows}:
        times = sorted(t for k, t in rows if k == key and t)
        starts = [i for i, t in enumerate(times) if i == 0 or (t - times[i - 1]).total_seconds() >= 1800]
        want += [(key, times[a], times[b - 1], b - a) for a, b in zip(starts, [*starts[1:], len(times)])]
    plain = lambda r: (r[0], r[1].timestamp(), r[2].timestamp(), r[3])
    assert sorted(map(str, map(plain, got.collect()))) == sorted(map(str, map(plain, want)))


def test_concurrency_counts_every_instant(spark):
    draw = random.Random(3)
    rows = [(s, s + draw.choice([0, 1, 60, 9000])) for s in (draw.randrange(-5000, 20_000) for _ in range(300))]
    df = spark.createDataFrame([(at(a), at(b)) for a, b in rows] + [(None, at(1)), (at(1), None)], "s timestamp, e timestamp")
    got = {(r["hour"].timestamp() - START.timestamp()) // 3600: r for r in peak_per_hour(df, "s", "e", START, at(5 * 3600)).collect()}
    assert sorted(got) == list(range(6))
    for hour, r in got.items():
        counts = [sum(a <= t < b for a, b in rows) for t in range(int(hour) * 3600, int(hour) * 3600 + 3600)]
        assert (r["peak_running"], r["run_s"]) == (max(counts), sum(counts))
        assert r["peak_at"].timestamp() - START.timestamp() == hour * 3600 + counts.index(max(counts))
