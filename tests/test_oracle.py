"""Each job compared with an independent DuckDB statement of the same result over the stored tables."""

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import pytest

from hearth.plans import  catalog, search


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", v)
    if isinstance(v, int) and not isinstance(v, bool):
        return ("num", float(v))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def coarse(v):
    if isinstance(v, tuple) and v and v[0] == "num":
        return ("num", float(f"{v[1]:.4g}"))
    if isinstance(v, tuple):
        return tuple(coarse(x) for x in v)
    return v


def rows_of(values):
    return sorted((tuple(norm(x) for x in r) for r in values), key=lambda r: (repr(coarse(r)), repr(r)))


def same(a, b):
    if isinstance(a, tuple) and isinstance(b, tuple) and a[:1] == b[:1] == ("num",):
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same(x, y) for x, y in zip(a, b))
    return a == b


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(sf001, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


SUBQUERY_SQL = """
WITH per_user AS (
  SELECT role, user_name, count(*) AS n FROM query_history GROUP BY role, user_name)
SELECT p.role, p.user_name, p.n FROM per_user p
WHERE p.n > (SELECT avg(q.n) FROM per_user q WHERE q.role = p.role)
  AND p.user_name IN (SELECT user_name FROM query_history WHERE status = 'failed')
"""


def test_correlated_and_in_subqueries_match_duckdb(spark, sf001, duck):
    from hearth.plans.workbench import sql_query
    from hearth.sources.tables import load_tables

    load_tables(spark, sf001, ["query_history"])
    got = rows_of(tuple(r) for r in sql_query(spark, SUBQUERY_SQL).collect())
    want = rows_of(duck.execute(SUBQUERY_SQL).fetchall())
    assert got == want and got
