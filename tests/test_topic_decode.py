import datetime as dt
import json

from pyspark.sql import functions as F

from hearth.sources.topic import RECORD_SCHEMA, decode_records, events_from_records, parse_instant, quarantined

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 5, 12, 0, tzinfo=UTC)


def rec(value, offset, ts=T0, topic="app.commerce", partition=0, key=b"acc_1"):
    v = value if value is None or isinstance(value, bytes) else (value if isinstance(value, str) else json.dumps(value)).encode()
    return (key, v, topic, partition, offset, ts)


def test_decode_versions_and_bad_records(spark):
    # Records made up for the test: two versions, a retry, a re-read, and bad values.
    v1 = {"schema_id": 1, "payload": {"event_id": 1, "account": "a", "kind": "order_placed", "amount": 5, "event_time": "2026-03-05T11:59:00.5Z", "currency": "eur"}}
    v2 = {"schema_id": 2, "payload": {"event_id": 2, "account": "b", "kind": "order_placed", "amount": 12.25, "currency": " eur ", "region": None, "tags": ["promo", "x"], "event_time": "2026-03-05T11:59:30Z", "note": "ignored"}}
    rows = [
        rec(v1, 1),
        rec(v1, 1),
        rec(v1, 9, ts=T0 + dt.timedelta(seconds=30)),
        rec(v2, 2),
        rec(None, 3),
        rec('{"schema_id":2,"payload":{"event_id":', 4),
        rec({"schema_id": 7, "payload": {"event_id": 3}}, 5),
        rec({"schema_id": 1, "payload": {"event_id": 4, "account": "c", "kind": "login", "event_time": "not a time"}}, 6),
        rec("[1, 2]", 7),
    ]
    df = spark.createDataFrame(rows, RECORD_SCHEMA)
    dec = decode_records(df)
    reasons = {r["offset"]: r["error"] for r in dec.select("offset", "error").collect()}
    assert reasons[3] == "null_value" and reasons[4] == "not_object" and reasons[7] == "not_object"
    assert reasons[5] == "unknown_schema" and reasons[6] == "bad_payload"
    assert quarantined(dec).count() == 5
    ev = {r["event_id"]: r for r in events_from_records(df).collect()}
    assert set(ev) == {1, 2}
    assert ev[1]["record_ts"] == T0.replace(tzinfo=None) or ev[1]["record_ts"].replace(tzinfo=None) == T0.replace(tzinfo=None)
    assert ev[1]["currency"] is None and ev[1]["tags"] is None and ev[1]["amount"] == 5.0
    assert ev[2]["currency"] == "EUR" and ev[2]["amount"] == 12.25 and ev[2]["tags"] == ["promo", "x"]


def test_events_match_topic_table(spark, sf001):
    records = spark.read.parquet(f"{sf001}/topic_records.parquet")
    ev = events_from_records(records)
    assert ev.count() == ev.select("event_id").distinct().count()
    assert ev.where(F.col("event_time").isNull() | F.col("account").isNull()).count() == 0


def test_valid_plus_quarantined_is_every_record(spark, data_root):
    from hearth.sources.topic import valid_events

    for which in ("sf0.01", "odd"):
        records = spark.read.parquet(f"{data_root}/{which}/topic_records.parquet")
        dec = decode_records(records)
        assert valid_events(dec).count() + quarantined(dec).count() == records.count()


def test_instants_with_and_without_seconds(spark):
    texts = ["2026-03-01T10:20Z", "2026-03-01T10:20:00Z", "2026-03-01T10:20:00.000+00:00", "2026-03-01T10:20", "2026-03-01T10:20+02:00", "2026-03-01T25:20Z"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: r["s"] for r in df.select("t", F.unix_seconds(parse_instant(F.col("t"))).alias("s")).collect()}
    want = int(dt.datetime(2026, 3, 1, 10, 20, tzinfo=UTC).timestamp())
    assert [got[t] for t in texts] == [want, want, want, None, None, None]


def test_only_whole_objects_with_object_payloads_are_valid(spark):
    # Records made up for the test: a valid one, then the same with something wrong around or inside it.
    payload = {"event_id": 1, "account": "a", "kind": "order_placed", "amount": 1, "event_time": "2026-03-05T11:59:00Z"}
    good = json.dumps({"schema_id": 1, "payload": payload})
    bad = [f"{good} x", good + good, f"{good},{good}", f"{good}] x", f"[{good}]", json.dumps(good), "", "null", "{}"]
    texts = [good, f"  {good}\n", good.replace('"amount": 1', '"amount": 1.0'), json.dumps({"schema_id": 1, "payload": json.dumps(payload)}), *bad]
    df = spark.createDataFrame([rec(t, n) for n, t in enumerate(texts)], RECORD_SCHEMA)
    got = {r["offset"]: r for r in decode_records(df).collect()}
    assert [got[n]["error"] for n in range(4)] == [None, None, None, "bad_payload"]
    assert [got[n]["amount"] for n in range(3)] == [1.0, 1.0, 1.0]
    assert [got[n]["error"] for n in range(4, len(texts))] == ["not_object"] * (len(bad) - 1) + ["unknown_schema"]


def test_empty_topic_gives_empty_tables(spark, tmp_path):
    from hearth.streaming.ingest import EVENT_OUTPUT, ingest_topic, read_events, read_progress

    for name, rows in (("none", []), ("invalid", [rec("no JSON", 1)])):
        spark.createDataFrame(rows, RECORD_SCHEMA).write.parquet(f"{tmp_path}/{name}/in")
        out = f"{tmp_path}/{name}/out"
        ingest_topic(spark, f"{tmp_path}/{name}/in", f"{out}/events", f"{out}/bad", f"{out}/offsets", progress_path=f"{out}/progress")
        events = read_events(spark, f"{out}/events")
        assert events.columns == EVENT_OUTPUT and events.count() == 0
        assert read_progress(spark, f"{out}/progress").count() == len(rows)
