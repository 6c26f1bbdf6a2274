"""Single unusual values among good ones, and inputs larger than one block."""

import datetime as dt

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hearth.functions.text import tokens
from hearth.operators.alerts import alert_evaluate
from hearth.operators.expectations import RULES_PER_SCAN as SUITE_BLOCK
from hearth.operators.expectations import Rule, expect_suite
from hearth.operators.models import model_generate
from hearth.operators.profile import profile_table
from hearth.operators.snapshots import read_snapshots, report_snapshot
from hearth.operators.windows import group_ranks
from hearth.plans.access import role_view
from hearth.sources.results import cache_key
from hearth.sources.topic import decode_records

AS_OF = dt.datetime(2026, 3, 2, tzinfo=dt.UTC)


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_ranks_hold_without_exchange_reuse(spark, reuse):
    df = spark.range(120_000).select((F.col("id") % 3).alias("g"), (F.col("id") * 7919 % 5003).alias("s"), "id", F.lit("x").alias("more"))
    w = Window.partitionBy("g").orderBy(F.desc("s"))
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        got = group_ranks(df, "g", "s", "id")
        want = df.select("id", F.rank().over(w).alias("r"), F.row_number().over(Window.partitionBy("g").orderBy(F.desc("s"), "id")).alias("n"))
        assert got.join(want, "id").where("rnk != r or row_no != n").count() == 0
        assert got.count() == 120_000
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_schema_id_beyond_int_is_an_unknown_schema(spark):
    rows = [("t", 0, 1, AS_OF, bytearray(b'{"schema_id": 3000000000, "payload": {}}'))]
    got = decode_records(spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, value binary")).first()
    assert (got["error"], got["schema_id"]) == ("unknown_schema", None)


def test_tokens_are_cut_before_lower_casing(spark):
    assert spark.createDataFrame([("İstanbul Ab-c",)], "t string").select(tokens(F.col("t"))).first()[0] == ["i̇stanbul", "ab", "c"]


def test_profile_of_very_large_doubles(spark):
    got = profile_table(spark.createDataFrame([(1e21,), (0.5,), (-1e300,)], "v double"), "t").first()
    assert got["max_value"] == "1000000000000000000000.0"
    assert got["min_value"].startswith("-1000") and len(got["min_value"]) == 304


def test_null_prompts_keep_their_rows(spark):
    got = model_generate(spark.createDataFrame([(1, "a"), (2, None)], "id int, p string"), "p", lambda: str.upper).collect()
    assert {(r["id"], r["answer"], r["error"]) for r in got} == {(1, "A", None), (2, None, "null prompt")}


def test_cache_keys_tell_types_apart():
    assert cache_key("q", {"a": 1}, "r") != cache_key("q", {"a": "1"}, "r")


def test_snapshot_rerun_without_rows(spark, tmp_path):
    rows, target = spark.createDataFrame([(1,)], "n int"), str(tmp_path / "report")
    for day, df in ((5, rows), (6, rows), (5, rows.limit(0))):
        report_snapshot(df, target, dt.date(2026, 3, day))
    assert [r["run_date"] for r in read_snapshots(spark, target).collect()] == [dt.date(2026, 3, 6)]


def test_more_alert_rules_than_a_block(spark):
    events = spark.createDataFrame([("t", AS_OF - dt.timedelta(seconds=5), 2.0)], "topic string, event_time timestamp, amount double")
    n = 505
    rules = [(f"r{i}", "t", "count", None, None, None, 60, ">", float(i % 2), True) for i in range(n)]
    schema = "rule_id string, topic string, metric string, value_field string, filter_field string, filter_value string, lookback_s long, comparator string, threshold double, active boolean"
    got = alert_evaluate(events, spark.createDataFrame(rules, schema), AS_OF).collect()
    assert {r["rule_id"]: r["state"] for r in got} == {f"r{i}": "ok" if i % 2 else "firing" for i in range(n)}


def test_more_quality_rules_than_a_block(spark):
    rules = [Rule(f"r{i}", "t", "not_null", ("a",), {}, 0.0) for i in range(SUITE_BLOCK + 5)]
    assert expect_suite({"t": spark.createDataFrame([(1,)], "a int")}, rules, AS_OF).where("passed").count() == len(rules)


def test_many_roles_with_all_rows(spark):
    grants = spark.range(10_001).select(F.concat(F.lit("r"), "id").alias("role"), F.lit("*").alias("value"))
    rows = spark.createDataFrame([("x", 1)], "c string, n int")
    assert role_view(rows, grants, "c", ["n"]).count() == 10_001
    assert role_view(rows, grants.limit(0), "c", ["n"]).count() == 0
