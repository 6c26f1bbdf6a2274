import datetime as dt
import random

from hearth.operators.windows import running_and_trailing_totals


def test_running_and_trailing_match_brute_force(spark):
    rnd = random.Random(7)
    base = dt.datetime(2026, 3, 1)
    rows = []
    for i in range(300):
        acct = "hot" if i % 3 else f"a{i % 5}"
        t = base + dt.timedelta(seconds=rnd.randrange(0, 20 * 86400, 3600))
        rows.append((i, acct, t, round(rnd.uniform(-50, 100), 2)))
    rows.append((1000, "hot", rows[1][2], 1.5))
    rows.append((1001, "hot", rows[1][2] + dt.timedelta(days=7), 2.5))
    df = spark.createDataFrame(rows, "event_id long, account string, event_time timestamp_ntz, amount double")
    df = df.selectExpr("event_id", "account", "cast(event_time as timestamp) as event_time", "amount")
    got = {
        r["event_id"]: r
        for r in running_and_trailing_totals(df, "account", "event_time", "event_id", "amount", 7 * 86400).collect()
    }
    by_acct = {}
    for r in rows:
        by_acct.setdefault(r[1], []).append(r)
    for acct, rs in by_acct.items():
        rs.sort(key=lambda r: (r[2], r[0]))
        run = 0.0
        for r in rs:
            run += r[3]
            window = [x for x in rs if r[2] - dt.timedelta(days=7) <= x[2] <= r[2]]
            g = got[r[0]]
            assert abs(g["running_sum"] - run) < 1e-6
            assert abs(g["moving_7d"] - sum(x[3] for x in window)) < 1e-6
            assert g["n_7d"] == len(window)


def test_neighbours_in_order_match_lag_lead(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from hearth.operators.windows import neighbours_in_order

    rnd = random.Random(11)
    rows = [(i, "hot" if i % 4 else f"u{i % 3}", rnd.randrange(0, 500)) for i in range(400)]
    df = spark.createDataFrame(rows, "id long, k string, t long")
    got = neighbours_in_order(df, ["k"], ["t", "id"], F.floor(F.col("t") / 37), ["id"], heads=2).select(
        "id", F.col("_prev.id").alias("p"), F.col("_next.id").alias("n"), F.col("_heads")[0]["id"].alias("h1"), F.col("_heads")[1]["id"].alias("h2")
    )
    w = Window.partitionBy("k").orderBy("t", "id")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    want = df.select(
        "id", F.lag("id").over(w).alias("p"), F.lead("id").over(w).alias("n"), F.first_value("id").over(whole).alias("h1"), F.nth_value("id", 2).over(whole).alias("h2")
    )
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_exact_percentiles_match_numpy(spark):
    import numpy as np

    from hearth.operators.aggregates import exact_percentiles

    rnd = random.Random(5)
    rows = [("big" if i % 5 else "small", float(rnd.randrange(0, 3000))) for i in range(120000)] + [("one", 7.0), ("two", 1.0), ("two", 4.0)]
    df = spark.createDataFrame(rows, "k string, d double")
    got = {r["k"]: r for r in exact_percentiles(df, ["k"], "d", [0.5, 0.9, 0.99], ["p50", "p90", "p99"]).collect()}
    for k in {r[0] for r in rows}:
        vals = np.array([v for kk, v in rows if kk == k])
        for p, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            assert abs(got[k][name] - float(np.quantile(vals, p))) < 1e-9


def test_exact_percentiles_of_different_values(spark):
    import numpy as np
    from pyspark.sql import functions as F

    from hearth.operators.aggregates import exact_percentiles

    # 200,000 values in one group, nearly all different, beside groups of 1 to 40 values.
    df = spark.range(201_000).select(
        F.when(F.col("id") < 200_000, F.lit(0)).otherwise(F.floor(F.sqrt(F.col("id") - 200_000.0)) + 1).alias("k"),
        F.when(F.col("id") % 50 != 7, F.xxhash64("id") % 1_000_003 / 7.0).alias("d"),
    )
    ps = [0.0, 0.25, 0.5, 0.999, 1.0]
    got = {r["k"]: list(r)[1:] for r in exact_percentiles(df, ["k"], "d", ps, ["a", "b", "c", "d", "e"]).collect()}
    for k, values in df.dropna().toPandas().groupby("k")["d"]:
        assert np.allclose(got.pop(k), np.quantile(values, ps), rtol=1e-12, atol=1e-6)
    assert not got


def test_group_ranks_match_window_functions(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from hearth.operators.windows import group_ranks

    rnd = random.Random(3)
    rows = [("big" if i % 4 else f"r{i % 3}", f"a{i:04d}", float(rnd.randrange(0, 60))) for i in range(2000)] + [("solo", "x", 1.0)]
    df = spark.createDataFrame(rows, "region string, account string, total double")
    got = group_ranks(df, "region", "total", "account", partitions=7).select("region", "account", "rnk", "dense_rnk", "row_no", "pct_rank")
    w = Window.partitionBy("region").orderBy(F.desc("total"))
    want = df.select(
        "region", "account",
        F.rank().over(w).cast("int"), F.dense_rank().over(w).cast("int"),
        F.row_number().over(Window.partitionBy("region").orderBy(F.desc("total"), "account")).cast("int"),
        F.percent_rank().over(w),
    )
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_range_join_matches_brute_force(spark):
    from hearth.operators.joins import range_join

    base = dt.datetime(2026, 3, 1)
    rnd = random.Random(9)
    points = [(i, "hot" if i % 3 else "k", base + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 5))) for i in range(500)]
    points.append((999, "hot", base))
    spans = []
    t = base
    for j in range(40):
        nxt = t + dt.timedelta(minutes=rnd.randrange(30, 400))
        spans.append((j, "hot", t, nxt if j < 39 else None))
        t = nxt
    spans.append((100, "k", base + dt.timedelta(days=1), base + dt.timedelta(days=1)))
    spans.append((101, "k", base + dt.timedelta(days=2), base + dt.timedelta(days=3)))
    p = spark.createDataFrame(points, "pid int, key string, t timestamp")
    s = spark.createDataFrame(spans, "sid int, key string, lo timestamp, hi timestamp")
    got = sorted((r["pid"], r["sid"]) for r in range_join(p, s, "key", "t", "lo", "hi").select("pid", "sid").collect())
    want = sorted(
        (pid, sid) for pid, pk, pt in points for sid, sk, lo, hi in spans if pk == sk and lo <= pt and (hi is None or pt < hi)
    )
    assert got == want and want
