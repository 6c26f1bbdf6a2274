"""Releases and report days: a version counts only once it is complete and, for releases, has passed its rules."""

import datetime as dt

import pytest

from hearth.operators.expectations import load_rules
from hearth.operators.release import read_release, release_checked
from hearth.operators.snapshots import read_snapshots, report_snapshot
from hearth.plans.quality import dataset_release_gate, quality_suite_run

NOW = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
RULES = "rule_id string, dataset string, kind string, columns array<string>, params_json string, tolerance double"


def test_readers_keep_the_last_good_version(spark, tmp_path):
    rules = [("r1", "good", "not_null", ["a"], "{}", 0.0), ("r2", "good", "row_count", [], '{"min": 1}', 0.0), ("r3", "other", "not_null", ["a"], "{}", 0.0)]
    rules, root = load_rules(spark.createDataFrame(rules, RULES)), str(tmp_path / "releases")
    frame = lambda values: spark.createDataFrame([(v,) for v in values], "a int")

    def offer(good, other):
        got = release_checked(spark, {"good": frame(good), "other": frame(other)}, rules, NOW, root)
        return [tuple(r) for r in got.orderBy("dataset").collect()]

    assert offer([1, 1, 2], [None]) == [("good", 2, 0, True, 3), ("other", 1, 1, False, 0)]
    assert offer([None, 5], [7]) == [("good", 2, 1, False, 3), ("other", 1, 0, True, 1)]
    assert sorted(r["a"] for r in read_release(spark, root, "good").collect()) == [1, 1, 2]


def test_gate_follows_the_quality_suite(spark, sf001):
    passed = {r["rule_id"]: r["passed"] for r in quality_suite_run(spark, sf001).collect()}
    of = {r["rule_id"]: r["dataset"] for r in spark.read.parquet(f"{sf001}/expectation_rules.parquet").collect()}
    got = dataset_release_gate(spark, sf001).collect()
    assert {r["dataset"] for r in got} == set(of.values())
    for r in got:
        outcomes = [ok for rule, ok in passed.items() if of[rule] == r["dataset"]]
        rows = spark.read.parquet(f"{sf001}/{r['dataset']}.parquet").count() if all(outcomes) else 0
        assert tuple(r)[1:] == (len(outcomes), outcomes.count(False), all(outcomes), rows)


def test_a_failed_rerun_keeps_the_day(spark, tmp_path):
    target, day = str(tmp_path / "report"), dt.date(2026, 3, 5)
    report_snapshot(spark.range(3), target, day)
    with pytest.raises(Exception, match="made to fail"):
        report_snapshot(spark.range(4).selectExpr("if(id = 3, raise_error('made to fail'), id) AS id"), target, day)
    assert read_snapshots(spark, target).where("run_date = '2026-03-05'").count() == 3
