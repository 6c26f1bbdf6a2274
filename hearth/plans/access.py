"""Row and column access per role, and other joins of the shared order tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions.money import money_sum
from hearth.sources.tables import PLATFORM_TABLES, load_tables, read_table


def role_view(df: DataFrame, grants: DataFrame, column: str, visible: list[str]) -> DataFrame:
    """(role, *visible) rows each role may see: a grant's value equals `column` exactly, or is '*'.

    Exact grants are an equi-join on the value; roles holding '*' are
    one array from a scalar subquery, added to every row, so there is no cross join.  A null value grants nothing; repeated grants add nothing.
    Not a security boundary for anyone who can read the files.
    """
    g = grants.where(F.col("value").isNotNull()).select("role", "value").distinct()
    wildcard = g.where(F.col("value") == "*").agg(F.sort_array(F.collect_set("role")).alias("roles"))
    by_value = g.where(F.col("value") != "*").groupBy("value").agg(F.collect_set("role").alias("_roles"))
    rows = df.join(by_value, df[column] == by_value["value"], "left")
    roles = F.array_distinct(F.concat(F.coalesce(F.col("_roles"), F.array().cast("array<string>")), wildcard.scalar()))
    return rows.select(F.explode(roles).alias("role"), *[df[c] for c in visible])


def role_scoped_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers visible to each role by market-segment grants; balance and nation stay hidden."""
    grants = read_table(spark, folder, "access_grants").where(
        (F.col("dataset") == "customer") & (F.col("column_name") == "c_mktsegment")
    )
    customers = read_table(spark, folder, "customer")
    return role_view(customers, grants, "c_mktsegment", ["c_custkey", "c_name", "c_mktsegment"])


def orders_line_totals_outer(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and line items matched on the order key from both sides, lines aggregated first."""
    lines = read_table(spark, folder, "lineitem").groupBy(F.col("l_orderkey").alias("orderkey")).agg(
        F.count(F.lit(1)).alias("n_lines"), money_sum(F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("revenue")
    )
    orders = read_table(spark, folder, "orders").select(F.col("o_orderkey").alias("orderkey"), "o_custkey")
    both = orders.withColumn("_has", F.lit(True)).join(lines, "orderkey", "full")
    return both.select(
        "orderkey", "o_custkey", F.coalesce("_has", F.lit(False)).alias("has_order"), F.coalesce("n_lines", F.lit(0)).alias("n_lines"), "revenue"
    )


def register_platform_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Register the twelve platform tables as views; return each one's row count."""
    return load_tables(spark, folder, PLATFORM_TABLES)


# DuckDB SQL stating the same results over the stored tables, used as independent checks.
ORDERS_LINE_TOTALS_OUTER_DUCKDB = """
WITH l AS (SELECT l_orderkey, count(*) AS n_lines, sum(l_extendedprice * (1 - l_discount)) AS revenue FROM lineitem GROUP BY 1)
SELECT coalesce(o.o_orderkey, l.l_orderkey) AS orderkey, o.o_custkey, o.o_orderkey IS NOT NULL AS has_order,
       coalesce(l.n_lines, 0) AS n_lines, l.revenue
FROM orders o FULL JOIN l ON o.o_orderkey = l.l_orderkey
"""

ROLE_SCOPED_CUSTOMERS_DUCKDB = """
WITH g AS (SELECT DISTINCT role, value FROM access_grants WHERE dataset = 'customer' AND column_name = 'c_mktsegment' AND value IS NOT NULL)
SELECT DISTINCT g.role, c.c_custkey, c.c_name, c.c_mktsegment FROM customer c JOIN g ON g.value = c.c_mktsegment OR g.value = '*'
"""

REGISTER_PLATFORM_TABLES_DUCKDB = " UNION ALL ".join(f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in PLATFORM_TABLES)
