import datetime as dt

from pyspark.sql import functions as F
from hearth.functions.text import sql_fingerprint, table_references


def test_fingerprint_laws(spark):
    sqls = [
        (1, "SELECT a FROM db.t WHERE x = 'it''s' AND y = 42 -- note\n"),
        (2, "select  a\nfrom db.t where x = 'other'   and y = 7"),
        (3, "select a from db.t2 where x = 'a' and y = 7"),
        (4, "select col1 from t where v = 10.5"),
    ]
    df = spark.createDataFrame(sqls, "id int, sql string")
    fp = {r["id"]: r["fp"] for r in df.select("id", sql_fingerprint(F.col("sql")).alias("fp")).collect()}
    assert fp[1] == fp[2] == "select a from db.t where x = ? and y = ?"
    assert fp[3] != fp[1]
    assert fp[4] == "select col1 from t where v = ?.?"


def test_table_references(spark):
    df = spark.createDataFrame([("SELECT * FROM Sales.Orders o JOIN\n  sales.items i ON 1=1 -- from x.y",)], "sql string")
    refs = [tuple(r) for r in df.select(F.explode(table_references(F.col("sql")))).select("col.*").collect()]
    assert refs == [("sales", "orders"), ("sales", "items"), ("x", "y")]


def test_type_families(spark):
    from hearth.plans.catalog import type_family

    spellings = ["BIGINT", " int8", "numeric(18,2)", "double precision", "varchar(255)", "character varying", "TEXT",
                 "timestamp without time zone", "timestamptz", "date", "boolean", "jsonb", "uuid", None]
    df = spark.createDataFrame([(s,) for s in spellings], "t string")
    got = [r[0] for r in df.select(type_family(F.col("t"))).collect()]
    assert got == ["integer", "integer", "decimal", "float", "text", "text", "text", "timestamp", "timestamp", "date",
                   "boolean", "json", "other", None]
