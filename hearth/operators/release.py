"""Releasing tables to their readers only when they pass their quality rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from hearth.operators.expectations import Rule, expect_suite
from hearth.sources.results import ResultNotFound, fetch_result, store_result

REPORT = "dataset string, n_rules bigint, n_failed bigint, released boolean, n_rows bigint"


def read_release(spark: SparkSession, root: str, dataset: str) -> DataFrame | None:
    """What readers find: the last version of `dataset` that passed its rules, or None."""
    try:
        return fetch_result(spark, root, dataset)
    except ResultNotFound:
        return None


def release_checked(spark: SparkSession, tables: dict[str, DataFrame], rules: list[Rule], as_of: dt.datetime, root: str) -> DataFrame:
    """Offer each table that a rule names for release under `root`; one row per table says what came of it.

    A table is released whole if it passes all its rules.  Its rows are written first and a pointer to them last,
    so until then, and if a rule or the job fails, readers keep the version before.  Tables don't wait for each
    other.  `n_rows` counts the rows that readers find afterwards, 0 if no version ever passed.
    """
    passed = {r["rule_id"]: bool(r["passed"]) for r in expect_suite(tables, rules, as_of).select("rule_id", "passed").collect()}
    report = []
    for dataset in sorted({r.dataset for r in rules}):
        outcomes = [passed[r.rule_id] for r in rules if r.dataset == dataset]
        if all(outcomes):
            store_result(tables[dataset], root, dataset)
        found = read_release(spark, root, dataset)
        report.append((dataset, len(outcomes), outcomes.count(False), all(outcomes), found.count() if found else 0))
    return spark.createDataFrame(report, REPORT)
