"""Workbench SQL over the shared order tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearth.plans.workbench import sql_query
from hearth.session import use_utc
from hearth.sources.tables import load_tables

REGION_MONTHLY_REVENUE_SQL = """
SELECT r.r_name AS region,
       date_trunc('MONTH', o.o_orderdate) AS month,
       count(*) AS n_orders,
       sum(CAST(o.o_totalprice AS DECIMAL(18,2))) AS revenue
FROM orders o
JOIN customer c ON o.o_custkey = c.c_custkey
JOIN nation n ON c.c_nationkey = n.n_nationkey
JOIN region r ON n.n_regionkey = r.r_regionkey
GROUP BY r.r_name, date_trunc('MONTH', o.o_orderdate)
"""

# The same result in DuckDB's dialect, as an independent check of the Spark plan.
REGION_MONTHLY_REVENUE_DUCKDB = """
SELECT r.r_name AS region,
       CAST(date_trunc('month', o.o_orderdate) AS TIMESTAMP) AS month,
       count(*)::BIGINT AS n_orders,
       sum(CAST(o.o_totalprice AS DECIMAL(18,2)))::DECIMAL(28,2) AS revenue
FROM orders o
JOIN customer c ON o.o_custkey = c.c_custkey
JOIN nation n ON c.c_nationkey = n.n_nationkey
JOIN region r ON n.n_regionkey = r.r_regionkey
GROUP BY 1, 2
"""


def region_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue per region and month: registered tables joined in workbench SQL."""
    use_utc(spark)
    load_tables(spark, folder, ["orders", "customer", "nation", "region"])
    return sql_query(spark, REGION_MONTHLY_REVENUE_SQL)
