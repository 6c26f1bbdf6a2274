"""Data-quality and profiling jobs over the platform tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators.expectations import Rule, expect_quarantine, expect_suite, load_rules
from hearth.operators.profile import profile_table
from hearth.operators.release import release_checked
from hearth.session import use_utc, work_dir
from hearth.sources.tables import read_table

UTC = dt.timezone.utc


def _profiles(spark: SparkSession, folder: str, exact: bool) -> DataFrame:
    use_utc(spark)
    q = profile_table(read_table(spark, folder, "query_history"), "query_history", exact)
    r = profile_table(read_table(spark, folder, "report_runs"), "report_runs", exact)
    return q.unionByName(r)


def table_profile_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Column profile of the query log and run log with exact distinct counts."""
    return _profiles(spark, folder, exact=True)


def table_profile_approx(spark: SparkSession, folder: str) -> DataFrame:
    """The same profile with HyperLogLog++ distinct counts (about 1% relative error)."""
    return _profiles(spark, folder, exact=False)


AS_OF = dt.datetime(2026, 4, 1, tzinfo=UTC)


def rules_and_tables(spark: SparkSession, folder: str) -> tuple[list[Rule], dict[str, DataFrame]]:
    """The rule template and the tables that it names."""
    use_utc(spark)
    rules = load_rules(read_table(spark, folder, "expectation_rules"))
    names = {r.dataset for r in rules} | {r.params["parent"] for r in rules if r.kind == "reference"}
    return rules, {n: read_table(spark, folder, n) for n in names}


def quality_suite_run(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Bind the rule template to its tables, run it as of `as_of` and write the results table."""
    rules, tables = rules_and_tables(spark, folder)
    results = expect_suite(tables, rules, as_of)
    path = work_dir(spark, "quality_results")
    results.withColumn("as_of", F.lit(as_of).cast("timestamp")).write.parquet(path)
    return spark.read.parquet(path).drop("as_of")


def dataset_release_gate(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Release each table that passes all its quality rules; readers of the others keep the last good version."""
    rules, tables = rules_and_tables(spark, folder)
    return release_checked(spark, tables, rules, as_of, work_dir(spark, "releases"))


def query_history_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Tag each query-log row with the value rules it breaks; clean and quarantined rows are written apart."""
    use_utc(spark)
    rules = [r for r in load_rules(read_table(spark, folder, "expectation_rules")) if r.dataset == "query_history"]
    tagged = expect_quarantine(read_table(spark, folder, "query_history"), rules)
    path = work_dir(spark, "query_history_checked")
    tagged.where(F.col("ok")).write.parquet(f"{path}/clean")
    tagged.where(~F.col("ok")).write.parquet(f"{path}/quarantine")
    clean = spark.read.parquet(f"{path}/clean")
    bad = spark.read.parquet(f"{path}/quarantine")
    return clean.unionByName(bad).select("query_id", "broken", "ok")


# DuckDB SQL stating the same profile over the stored tables, used as an independent check.
PROFILED_COLUMNS = {
    "query_history": [
        ("query_id", "bigint"), ("user_name", "string"), ("role", "string"), ("database_name", "string"),
        ("sql_text", "string"), ("submitted_at", "timestamp"), ("started_at", "timestamp"), ("ended_at", "timestamp"),
        ("status", "string"), ("rows_returned", "bigint"), ("row_limit", "int"), ("error_message", "string"),
    ],
    "report_runs": [
        ("run_id", "bigint"), ("report_id", "string"), ("kind", "string"), ("scheduled_at", "timestamp"),
        ("started_at", "timestamp"), ("ended_at", "timestamp"), ("state", "string"), ("observed", "double"),
        ("error_message", "string"),
    ],
}


def _duck_text(expr: str, dtype: str) -> str:
    if dtype == "timestamp":
        return rf"regexp_replace(strftime({expr}, '%Y-%m-%d %H:%M:%S.%f'), '\.?0+$', '')"
    return f"CAST({expr} AS VARCHAR)"


TABLE_PROFILE_EXACT_DUCKDB = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{col}' AS column_name, {pos} AS position, '{dtype}' AS data_type, "
    f"count(*) AS n_rows, count(*) - count({col}) AS n_nulls, count(DISTINCT {col}) AS n_distinct, "
    f"{_duck_text(f'min({col})', dtype)} AS min_value, {_duck_text(f'max({col})', dtype)} AS max_value FROM {table}"
    for table, cols in PROFILED_COLUMNS.items()
    for pos, (col, dtype) in enumerate(cols, start=1)
)
