import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from hearth.sources.ingest import ingest_incremental, ingest_upsert
from hearth.sources.results import ResultNotFound, cached_query, fetch_result, store_result
from hearth.sources.topic import events_from_records
from hearth.streaming.cdc import apply_batch, read_current
from hearth.streaming.ingest import ingest_topic, read_events

UTC = dt.timezone.utc


def test_store_fetch_and_missing(spark, tmp_path):
    df = spark.createDataFrame([("u", 3)], "user_name string, n bigint")
    store_result(df, str(tmp_path), "r1")
    back = fetch_result(spark, str(tmp_path), "r1")
    assert back.schema == df.schema and back.collect() == df.collect()
    with pytest.raises(ResultNotFound):
        fetch_result(spark, str(tmp_path), "never")


def test_cache_ttl_and_keys(spark, tmp_path):
    spark.createDataFrame([("a", 1), ("b", 2)], "db string, v int").createOrReplaceTempView("cache_src")
    sql = "SELECT db, count(*) AS n FROM cache_src WHERE db = :db GROUP BY db"
    now = dt.datetime(2026, 4, 1, tzinfo=UTC)
    first = cached_query(spark, sql, {"db": "a"}, "r", str(tmp_path), now)
    spark.createDataFrame([("a", 1), ("a", 2)], "db string, v int").createOrReplaceTempView("cache_src")
    assert cached_query(spark, sql, {"db": "a"}, "r", str(tmp_path), now + dt.timedelta(seconds=299)).collect() == first.collect()
    assert cached_query(spark, sql, {"db": "a"}, "r", str(tmp_path), now + dt.timedelta(seconds=300)).first()["n"] == 2
    assert cached_query(spark, sql, {"db": "a"}, "other", str(tmp_path), now).first()["n"] == 2


def test_incremental_rerun_adds_nothing(spark, tmp_path):
    src = spark.range(10).withColumnRenamed("id", "query_id")
    target = str(tmp_path / "t")
    assert ingest_incremental(src, target, "query_id") == 10
    assert ingest_incremental(src, target, "query_id") == 0
    assert spark.read.parquet(target).count() == 10


def test_upsert_batch_wins_ties_and_is_idempotent(spark):
    cur = spark.createDataFrame([("k", "old", 1), ("j", "keep", 5)], "key string, v string, version int")
    batch = spark.createDataFrame([("k", "new", 1), ("j", "stale", 4)], "key string, v string, version int")
    once = ingest_upsert(cur, batch, ["key"], "version")
    twice = ingest_upsert(once, batch, ["key"], "version")
    assert sorted(map(tuple, once.collect())) == [("j", "keep", 5), ("k", "new", 1)]
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_topic_ingest_resumes_after_stop(spark, sf001, tmp_path):
    records = spark.read.parquet(f"{sf001}/topic_records.parquet")
    src = tmp_path / "in"
    src.mkdir()
    first, second = records.randomSplit([0.5, 0.5], seed=1)

    def land(df, name):
        staged = tmp_path / name
        df.coalesce(1).write.parquet(str(staged))
        for f in os.listdir(staged):
            if f.endswith(".parquet"):
                shutil.copy(staged / f, src / f"{name}-{f}")

    land(first, "part1")
    out = tmp_path / "out"
    ingest_topic(spark, str(src), str(out / "events"), str(out / "q"), str(out / "ck"), progress_path=str(out / "p"))
    land(second, "part2")
    ingest_topic(spark, str(src), str(out / "events"), str(out / "q"), str(out / "ck"), progress_path=str(out / "p"))
    got = read_events(spark, str(out / "events"))
    want = events_from_records(records)
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    from hearth.plans.events import topic_partition_offsets
    from hearth.streaming.ingest import read_progress

    progress = read_progress(spark, str(out / "p"))
    expected = topic_partition_offsets(spark, sf001).select("topic", "partition", "max_offset", "first_ts", "last_ts")
    assert progress.exceptAll(expected).count() == 0 and expected.exceptAll(progress).count() == 0


def test_change_apply_reapply_and_tombstones(spark, tmp_path):
    after = "struct<account_key:string,display_name:string,email:string,plan:string,balance:double,updated_at:timestamp>"
    t = dt.datetime(2026, 3, 1, tzinfo=UTC)
    rows = [
        ("s", 1, 10, "c", t, ("a1", "n", "e", "free", 1.0, t)),
        ("s", 1, 30, "d", t, None),
        ("s", 1, 20, "u", t, ("a1", "n2", "e", "team", 2.0, t)),
        ("s", 2, 5, "u", t, ("a2", "m", "e", " Pro ", 3.0, t)),
    ]
    batch = spark.createDataFrame(rows, f"source_table string, row_key long, seq long, op string, commit_ts timestamp, after {after}")
    target = str(tmp_path / "state")
    apply_batch(batch, target, "first")
    apply_batch(batch, target, "first")
    cur = read_current(spark, target).collect()
    assert [(r["row_key"], r["plan"], r["last_seq"]) for r in cur] == [(2, " Pro ", 5)]
    late = spark.createDataFrame([("s", 1, 25, "u", t, ("a1", "x", "e", "team", 9.0, t))], batch.schema)
    apply_batch(late, target, "second")
    assert read_current(spark, target).count() == 1


def test_create_table_as_is_unlimited_and_replaceable(spark, tmp_path):
    from hearth.sources.results import create_table_as

    spark.range(250).createOrReplaceTempView("ctas_src")
    first = create_table_as(spark, "ctas_t", "SELECT id FROM ctas_src WHERE id >= :lo", str(tmp_path), {"lo": 0})
    assert first.count() == 250
    again = create_table_as(spark, "ctas_t", "SELECT id FROM ctas_src WHERE id >= :lo", str(tmp_path), {"lo": 200})
    assert again.count() == 50 and spark.table("ctas_t").count() == 50


def _land(spark, df, src, tmp_path, name):
    staged = tmp_path / f"staged-{name}"
    df.coalesce(1).write.parquet(str(staged))
    for f in os.listdir(staged):
        if f.endswith(".parquet"):
            shutil.copy(staged / f, src / f"{name}-{f}")


def test_change_streams_resume_after_stop(spark, sf001, tmp_path):
    from hearth.streaming.cdc import apply_changes, latest_changes, current_rows, publish_changes

    feed = spark.read.parquet(f"{sf001}/change_feed.parquet")
    src = tmp_path / "feed"
    src.mkdir()
    first, second = feed.randomSplit([0.6, 0.4], seed=3)
    _land(spark, first, src, tmp_path, "a")
    out = tmp_path / "out"
    apply_changes(spark, str(src), feed.schema, str(out / "state"), str(out / "ck"))
    publish_changes(spark, str(src), feed.schema, str(out / "topic"), str(out / "index"), str(out / "ck2"))
    _land(spark, second, src, tmp_path, "b")
    apply_changes(spark, str(src), feed.schema, str(out / "state"), str(out / "ck"))
    publish_changes(spark, str(src), feed.schema, str(out / "topic"), str(out / "index"), str(out / "ck2"))
    want = current_rows(latest_changes(feed.select("source_table", "row_key", "seq", "op", "commit_ts", "after")))
    got = read_current(spark, str(out / "state"))
    assert got.count() == want.count() and got.exceptAll(want.select(*got.columns)).count() == 0
    published = spark.read.parquet(str(out / "topic"))
    seqs = published.select(F.get_json_object("value", "$.seq").cast("long").alias("seq"))
    assert seqs.distinct().count() == feed.select("seq").distinct().count()
    assert seqs.count() == seqs.distinct().count()


def _same_rows(got, want):
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_window_alerts_resume_after_stop(spark, sf001, tmp_path):
    from hearth.streaming.alerts import commerce_windows, counted_copies, run_window_alert, topic_partitions

    records = spark.read.parquet(f"{sf001}/topic_records.parquet")
    cut = records.selectExpr("percentile_approx(timestamp, 0.5)").first()[0]
    src = tmp_path / "in"
    src.mkdir()
    parts = topic_partitions(spark, f"{sf001}/topic_records.parquet")
    places = str(tmp_path / "sink"), str(tmp_path / "ck")
    _land(spark, records.where(F.col("timestamp") < F.lit(cut)), src, tmp_path, "a")
    half = run_window_alert(spark, str(src), commerce_windows, *places, parts, ended=False).count()
    _land(spark, records.where(F.col("timestamp") >= F.lit(cut)), src, tmp_path, "b")
    final = run_window_alert(spark, str(src), commerce_windows, *places, parts)
    assert 0 < half < final.count() == final.select("window_start").distinct().count()
    _same_rows(final, commerce_windows(counted_copies(records).dropDuplicates(["event_id"])))


def test_window_alerts_lose_nothing_when_partitions_are_out_of_step(spark, sf001, tmp_path):
    from hearth.streaming.alerts import commerce_windows, counted_copies, run_window_alert

    records = spark.read.parquet(f"{sf001}/topic_records.parquet")
    src = tmp_path / "in"
    src.mkdir()
    for p in range(8):
        _land(spark, records.where(F.col("partition") == p), src, tmp_path, f"p{p}")
    got = run_window_alert(spark, str(src), commerce_windows, str(tmp_path / "sink"), str(tmp_path / "ck"), max_files_per_trigger=1)
    _same_rows(got, commerce_windows(counted_copies(records).dropDuplicates(["event_id"])))


def test_request_outcomes_do_not_depend_on_deliveries(spark, sf001, tmp_path):
    from hearth.streaming.latency import match_requests

    messages = spark.read.parquet(f"{sf001}/queue_messages.parquet")
    src = tmp_path / "in"
    src.mkdir()
    for i, part in enumerate(messages.randomSplit([1.0] * 4, seed=5)):
        _land(spark, part, src, tmp_path, f"d{i}")
    split = match_requests(spark, str(src), messages.schema, str(tmp_path / "s1"), str(tmp_path / "c1"), max_files_per_trigger=1)
    whole = match_requests(spark, f"{sf001}/queue_messages.parquet", messages.schema, str(tmp_path / "s2"), str(tmp_path / "c2"))
    _same_rows(split, whole)


def test_a_failed_batch_leaves_stored_rows_and_is_made_good_by_its_replay(spark, tmp_path):
    from hearth.streaming.sources import write_batch

    target = str(tmp_path / "t")
    write_batch(spark.range(100), target, "first")
    files = {f: f.stat().st_mtime_ns for f in (tmp_path / "t").rglob("*.parquet")}
    broken = spark.range(100, 200).select(F.when(F.col("id") == 150, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stop"):
        write_batch(broken, target, "second")
    assert spark.read.parquet(target).count() == 100
    write_batch(spark.range(100, 200), target, "second")
    write_batch(spark.range(100, 200), target, "second")
    assert spark.read.parquet(target).select("id").distinct().count() == spark.read.parquet(target).count() == 200
    assert all(f.stat().st_mtime_ns == t for f, t in files.items())


def test_published_changes_round_trip(spark, sf001):
    import json

    from hearth.plans.streams import account_changes_publish

    feed = {r["seq"]: r for r in spark.read.parquet(f"{sf001}/change_feed.parquet").collect()}
    out = account_changes_publish(spark, sf001).collect()
    assert len(out) == len(feed) == len({r["seq"] for r in out})
    for r in out:
        src = feed[r["seq"]]
        value = json.loads(r["value"])
        assert r["key"] == str(src["row_key"]) and value["op"] == src["op"] and value["seq"] == src["seq"]
        if src["op"] == "d":
            assert value["after"] is None
        else:
            assert value["after"]["account_key"] == src["after"]["account_key"]
            assert value["after"]["balance"] == src["after"]["balance"]


def test_continuous_ingest_processes_new_files(spark, sf001, tmp_path):
    records = spark.read.parquet(f"{sf001}/topic_records.parquet")
    src = tmp_path / "live"
    src.mkdir()
    _land(spark, records, src, tmp_path, "all")
    out = tmp_path / "out"
    query = ingest_topic(spark, str(src), str(out / "events"), str(out / "q"), str(out / "ck"), every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert read_events(spark, str(out / "events")).count() == events_from_records(records).count()
