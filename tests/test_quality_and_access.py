import datetime as dt
import json

from hearth.operators.expectations import expect_quarantine, expect_suite, load_rules
from hearth.plans.access import role_view


def rules_df(spark, rules):
    return spark.createDataFrame(
        [(r[0], r[1], r[2], r[3], json.dumps(r[4]), r[5]) for r in rules],
        "rule_id string, dataset string, kind string, columns array<string>, params_json string, tolerance double",
    )


def test_planted_faults_are_found(spark):
    # Made-up orders with planted faults: a null, an out-of-range price, an orphan customer and a repeated key.
    orders = spark.createDataFrame(
        [(1, 10, 5.0, "a"), (2, 11, -1.0, "b"), (2, 99, 3.0, None), (4, 10, None, "ccc")],
        "o_orderkey long, o_custkey long, o_totalprice double, tag string",
    )
    customers = spark.createDataFrame([(10,), (11,)], "c_custkey long")
    empty = spark.createDataFrame([], "x long")
    rules = load_rules(
        rules_df(
            spark,
            [
                ("nn", "orders", "not_null", ["tag"], {}, 0.0),
                ("rng", "orders", "range", ["o_totalprice"], {"min": 0}, 0.0),
                ("uniq", "orders", "unique", ["o_orderkey"], {}, 0.0),
                ("ref", "orders", "reference", ["o_custkey"], {"parent": "customer", "parent_columns": ["c_custkey"]}, 0.0),
                ("len", "orders", "length", ["tag"], {"max": 2}, 0.5),
                ("cnt", "empty", "row_count", [], {"min": 1}, 0.0),
                ("set", "empty", "in_set", ["x"], {"values": [1]}, 0.0),
            ],
        )
    )
    got = {r["rule_id"]: r for r in expect_suite({"orders": orders, "customer": customers, "empty": empty}, rules, dt.datetime(2026, 4, 1)).collect()}
    assert (got["nn"]["evaluated"], got["nn"]["failed"], got["nn"]["passed"]) == (4, 1, False)
    assert (got["rng"]["evaluated"], got["rng"]["failed"]) == (3, 1)
    assert (got["uniq"]["evaluated"], got["uniq"]["failed"]) == (4, 2)
    assert (got["ref"]["evaluated"], got["ref"]["failed"]) == (4, 1)
    assert (got["len"]["failed"], got["len"]["passed"]) == (1, True)
    assert (got["cnt"]["observed"], got["cnt"]["failed"], got["cnt"]["passed"]) == (0.0, 1, False)
    assert (got["set"]["evaluated"], got["set"]["passed"]) == (0, True)
    tagged = expect_quarantine(orders, [r for r in rules if r.dataset == "orders"])
    broken = {r["o_orderkey"]: r["broken"] for r in tagged.collect() if r["o_orderkey"] != 2}
    assert broken == {1: [], 4: ["len"]}
    assert tagged.where("ok").count() + tagged.where("not ok").count() == orders.count()


def test_role_view_grants(spark):
    customers = spark.createDataFrame([(1, "x", "BUILDING"), (2, "y", "MACHINERY"), (3, "z", "automobile")], "c_custkey long, c_name string, c_mktsegment string")
    grants = spark.createDataFrame(
        [("a", "BUILDING"), ("a", "BUILDING"), ("b", "AUTOMOBILE"), ("admin", "*"), ("none", None)], "role string, value string"
    )
    got = sorted((r["role"], r["c_custkey"]) for r in role_view(customers, grants, "c_mktsegment", ["c_custkey"]).collect())
    assert got == [("a", 1), ("admin", 1), ("admin", 2), ("admin", 3)]


def test_very_small_numbers_print_in_full(spark):
    values = [1e-20, -2.5e-7, 1e-3, 0.00012345, 0.0, 3.0]
    from pyspark.sql import functions as F

    from hearth.operators.profile import as_text

    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(as_text(F.col("v"), df.schema["v"].dataType)).collect()]
    assert got == ["0.00000000000000000001", "-0.00000025", "0.001", "0.00012345", "0.0", "3.0"]
