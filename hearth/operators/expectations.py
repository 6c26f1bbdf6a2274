"""Data-quality expectations compiled from a JSON rule template into Columns.

Results are (rule_id, evaluated, failed, observed, passed).  Row rules skip
rows with a null in any named column, except not_null, which evaluates every
row; a row rule passes when failed <= tolerance * evaluated, so an empty input
passes.  Value and aggregate rules of one table share a single aggregate
scan; uniqueness and reference rules each add one grouped join.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_KINDS = ("not_null", "range", "in_set", "pattern", "length", "pair_le")
AGG_KINDS = ("row_count", "mean", "max", "newest")
#: Value and aggregate rules of one table evaluated in one scan.
RULES_PER_SCAN = 50


@dataclass(frozen=True)
class Rule:
    rule_id: str
    dataset: str
    kind: str
    columns: tuple[str, ...]
    params: dict[str, Any]
    tolerance: float


def load_rules(template: DataFrame) -> list[Rule]:
    """The rule template as Rule objects."""
    rows = template.collect()
    return [
        Rule(r["rule_id"], r["dataset"], r["kind"], tuple(r["columns"] or ()), json.loads(r["params_json"] or "{}"), float(r["tolerance"]))
        for r in rows
    ]


def _present(rule: Rule) -> Column:
    cond = F.lit(True)
    for c in rule.columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def row_failure(rule: Rule) -> Column:
    """True where a row breaks a value rule, null where the rule skips the row."""
    p = rule.params
    if rule.kind == "not_null":
        cond = F.lit(False)
        for c in rule.columns:
            cond = cond | F.col(c).isNull()
        return cond
    c = F.col(rule.columns[0])
    if rule.kind == "range":
        bad = F.lit(False)
        if p.get("min") is not None:
            bad = bad | (c < F.lit(p["min"]))
        if p.get("max") is not None:
            bad = bad | (c > F.lit(p["max"]))
    elif rule.kind == "in_set":
        bad = ~c.cast("string").isin([str(v) for v in p.get("values", [])])
    elif rule.kind == "pattern":
        bad = ~c.cast("string").rlike(p["regex"])
    elif rule.kind == "length":
        n = F.char_length(c.cast("string"))
        bad = F.lit(False)
        if p.get("min") is not None:
            bad = bad | (n < F.lit(p["min"]))
        if p.get("max") is not None:
            bad = bad | (n > F.lit(p["max"]))
    elif rule.kind == "pair_le":
        bad = c > F.col(rule.columns[1])
    else:
        raise ValueError(f"{rule.kind} is not a row rule")
    return F.when(_present(rule), bad)


def _result(rule_id: str, evaluated: Column, failed: Column, observed: Column, passed: Column) -> Column:
    return F.struct(
        F.lit(rule_id).alias("rule_id"),
        evaluated.cast("bigint").alias("evaluated"),
        failed.cast("bigint").alias("failed"),
        observed.cast("double").alias("observed"),
        passed.alias("passed"),
    )


def _bounded(value: Column, p: dict[str, Any], lo: str = "min", hi: str = "max") -> Column:
    ok = value.isNotNull()
    if p.get(lo) is not None:
        ok = ok & (value >= F.lit(p[lo]))
    if p.get(hi) is not None:
        ok = ok & (value <= F.lit(p[hi]))
    return ok


def scan_rules(df: DataFrame, rules: list[Rule], as_of: dt.datetime) -> DataFrame | None:
    """Value and aggregate rules of one table in a single aggregate pass."""
    aggs, results = [], []
    for i, r in enumerate(rules):
        if r.kind in ROW_KINDS:
            fail = row_failure(r)
            aggs += [F.count_if(fail.isNotNull()).alias(f"e{i}"), F.count_if(fail).alias(f"f{i}")]
            e, f = F.col(f"e{i}"), F.col(f"f{i}")
            results.append(_result(r.rule_id, e, f, F.try_divide(f.cast("double"), e), f <= F.lit(r.tolerance) * e))
        elif r.kind in AGG_KINDS:
            if r.kind == "row_count":
                aggs += [F.count(F.lit(1)).alias(f"e{i}"), F.count(F.lit(1)).alias(f"o{i}")]
                obs = F.col(f"o{i}").cast("double")
            else:
                c = F.col(r.columns[0])
                aggs.append(F.count(c).alias(f"e{i}"))
                if r.kind == "mean":
                    aggs.append(F.avg(c).alias(f"o{i}"))
                elif r.kind == "max":
                    aggs.append(F.max(c).cast("double").alias(f"o{i}"))
                else:
                    age = (F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros(F.max(c))) / F.lit(1_000_000.0)
                    aggs.append(age.alias(f"o{i}"))
                obs = F.col(f"o{i}")
            if r.kind == "newest":
                ok = obs.isNotNull() & (obs <= F.lit(r.params.get("max_age_s")))
                if r.params.get("max_age_s") is None:
                    ok = obs.isNotNull()
            else:
                ok = _bounded(obs, r.params)
            failed = F.when(ok, 0).otherwise(1)
            results.append(_result(r.rule_id, F.col(f"e{i}"), failed, obs, failed == 0))
    if not results:
        return None
    return df.agg(*aggs).select(F.inline(F.array(*results)))


def unique_rule(df: DataFrame, rule: Rule) -> DataFrame:
    """Rows whose key occurs more than once among rows with the whole key present each fail."""
    keys = list(rule.columns)
    counts = df.where(_present(rule)).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    one = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("e"), F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("f"))
    e, f = F.col("e"), F.col("f")
    return one.select(F.inline(F.array(_result(rule.rule_id, e, f, F.try_divide(f.cast("double"), e), f <= F.lit(rule.tolerance) * e))))


def reference_rule(child: DataFrame, parent: DataFrame, rule: Rule) -> DataFrame:
    """Child rows whose value is absent from the parent column (after the parent filter) fail.

    They are counted per value first, so a value that many rows share is joined once."""
    p = rule.params
    parent_rows = parent.where(F.expr(p["parent_filter"])) if p.get("parent_filter") else parent
    pcols = p.get("parent_columns") or list(rule.columns)
    keys = parent_rows.select(*[F.col(pc).alias(c) for pc, c in zip(pcols, rule.columns)]).distinct().withColumn("_found", F.lit(True))
    values = child.where(_present(rule)).groupBy(*rule.columns).agg(F.count(F.lit(1)).alias("_rows"))
    found = values.join(keys, list(rule.columns), "left")
    missing = F.when(F.col("_found").isNull(), F.col("_rows"))
    one = found.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("e"), F.coalesce(F.sum(missing), F.lit(0)).alias("f"))
    e, f = F.col("e"), F.col("f")
    return one.select(F.inline(F.array(_result(rule.rule_id, e, f, F.try_divide(f.cast("double"), e), f <= F.lit(rule.tolerance) * e))))


def expect_suite(tables: dict[str, DataFrame], rules: list[Rule], as_of: dt.datetime) -> DataFrame:
    """Run every rule against its bound table; one result row per rule."""
    parts: list[DataFrame] = []
    by_table: dict[str, list[Rule]] = {}
    for r in rules:
        by_table.setdefault(r.dataset, []).append(r)
    for name, rs in by_table.items():
        df = tables[name]
        simple = [r for r in rs if r.kind in ROW_KINDS + AGG_KINDS]
        parts += [scan_rules(df, simple[at : at + RULES_PER_SCAN], as_of) for at in range(0, len(simple), RULES_PER_SCAN)]
        for r in rs:
            if r.kind == "unique":
                parts.append(unique_rule(df, r))
            elif r.kind == "reference":
                parts.append(reference_rule(df, tables[r.params["parent"]], r))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def expect_quarantine(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """`df` with ``broken`` (sorted ids of the value rules a row breaks) and ``ok``."""
    flags = [F.when(F.coalesce(row_failure(r), F.lit(False)), F.lit(r.rule_id)) for r in rules if r.kind in ROW_KINDS]
    broken = F.array_sort(F.array_compact(F.array(*flags))) if flags else F.array().cast("array<string>")
    return df.withColumn("broken", broken).withColumn("ok", F.size("broken") == 0)
