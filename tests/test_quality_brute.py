"""The rule-template suite and row quarantine compared with a plain pandas evaluation."""

import datetime as dt
import json
import math
import re

import pandas as pd
import pytest

from hearth.plans.quality import query_history_quarantine, quality_suite_run

AS_OF = pd.Timestamp("2026-04-01T00:00:00Z")


def load(sf, name):
    return pd.read_parquet(f"{sf}/{name}.parquet")


def present(df, cols):
    mask = pd.Series(True, index=df.index)
    for c in cols:
        mask &= df[c].notna()
    return mask


def row_fail(df, kind, cols, p):
    """Boolean Series of failing rows and the mask of evaluated rows."""
    if kind == "not_null":
        bad = pd.Series(False, index=df.index)
        for c in cols:
            bad |= df[c].isna()
        return bad, pd.Series(True, index=df.index)
    ev = present(df, cols)
    x = df[cols[0]]
    if kind == "range":
        bad = pd.Series(False, index=df.index)
        if p.get("min") is not None:
            bad |= x < p["min"]
        if p.get("max") is not None:
            bad |= x > p["max"]
    elif kind == "in_set":
        bad = ~x.astype(str).isin([str(v) for v in p["values"]])
    elif kind == "pattern":
        rx = re.compile(p["regex"])
        bad = ~x.map(lambda v: v is not None and bool(rx.search(str(v))))
    elif kind == "length":
        n = x.map(lambda v: len(str(v)) if v is not None else 0)
        bad = pd.Series(False, index=df.index)
        if p.get("min") is not None:
            bad |= n < p["min"]
        if p.get("max") is not None:
            bad |= n > p["max"]
    elif kind == "pair_le":
        bad = df[cols[0]] > df[cols[1]]
    else:
        raise AssertionError(kind)
    return bad & ev, ev


def brute_suite(sf):
    rules = load(sf, "expectation_rules")
    out = {}
    for r in rules.itertuples():
        df = load(sf, r.dataset)
        cols = list(r.columns)
        p = json.loads(r.params_json)
        if r.kind in ("not_null", "range", "in_set", "pattern", "length", "pair_le"):
            bad, ev = row_fail(df, r.kind, cols, p)
            e, f = int(ev.sum()), int(bad.sum())
        elif r.kind == "unique":
            sub = df[present(df, cols)]
            counts = sub.groupby(cols, dropna=False).size()
            e, f = len(sub), int(counts[counts > 1].sum())
        elif r.kind == "reference":
            parent = load(sf, p["parent"])
            if p.get("parent_filter"):
                col, val = re.match(r"(\w+)\s*=\s*'(.*)'", p["parent_filter"]).groups()
                parent = parent[parent[col] == val]
            keys = set(parent[p["parent_columns"][0]].dropna())
            sub = df[present(df, cols)]
            e, f = len(sub), int((~sub[cols[0]].isin(keys)).sum())
        else:
            if r.kind == "row_count":
                e, obs = len(df), float(len(df))
            else:
                x = df[cols[0]].dropna()
                e = len(x)
                if r.kind == "mean":
                    obs = float(x.mean()) if e else None
                elif r.kind == "max":
                    obs = float(x.max()) if e else None
                else:
                    obs = (AS_OF - x.max()).total_seconds() if e else None
            if r.kind == "newest":
                ok = obs is not None and obs <= p["max_age_s"]
            else:
                ok = obs is not None and (p.get("min") is None or obs >= p["min"]) and (p.get("max") is None or obs <= p["max"])
            out[r.rule_id] = (e, 0 if ok else 1, obs, ok)
            continue
        out[r.rule_id] = (e, f, (f / e) if e else None, f <= r.tolerance * e)
    return out


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_suite_matches_pandas(spark, data_root, which):
    sf = f"{data_root}/{which}"
    got = {r["rule_id"]: (r["evaluated"], r["failed"], r["observed"], r["passed"]) for r in quality_suite_run(spark, sf).collect()}
    want = brute_suite(sf)
    assert got.keys() == want.keys()
    for k in want:
        assert all(same(a, b) for a, b in zip(got[k], want[k])), (k, got[k], want[k])


def test_quarantine_matches_pandas(spark, sf001):
    rules = load(sf001, "expectation_rules")
    df = load(sf001, "query_history")
    broken = {q: [] for q in df["query_id"]}
    for r in rules.itertuples():
        if r.dataset != "query_history" or r.kind not in ("not_null", "range", "in_set", "pattern", "length", "pair_le"):
            continue
        bad, _ = row_fail(df, r.kind, list(r.columns), json.loads(r.params_json))
        for q in df.loc[bad.fillna(False).astype(bool), "query_id"]:
            broken[q].append(r.rule_id)
    got = {r["query_id"]: (list(r["broken"]), r["ok"]) for r in query_history_quarantine(spark, sf001).collect()}
    assert got == {q: (sorted(b), not b) for q, b in broken.items()}
