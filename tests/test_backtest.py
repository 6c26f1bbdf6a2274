"""Replayed alert checks against each check evaluated on its own."""

import datetime as dt
import random
from fractions import Fraction

from pyspark.sql import functions as F

from hearth.operators.alerts import COMPARATORS, alert_evaluate
from hearth.operators.backtest import backtest_alerts
from hearth.plans.events import topic_events
from hearth.plans.reports import alert_rule_backtest

UTC = dt.timezone.utc
START = dt.datetime(2026, 3, 1, tzinfo=UTC)
EVENTS = "event_id long, topic string, account string, kind string, region string, currency string, amount double, event_time timestamp"
RULES = (
    "rule_id string, topic string, metric string, value_field string, filter_field string, filter_value string, "
    "lookback_s long, comparator string, threshold double, active boolean"
)


def state(rule, events, check):
    _, topic, metric, field, by, value, lookback, comparator, threshold, _ = rule
    names = ["event_id", "topic", "account", "kind", "region", "currency", "amount", "event_time"]
    found = [dict(zip(names, e)) for e in events]
    found = [e for e in found if e["topic"] == topic and check - dt.timedelta(seconds=lookback) <= e["event_time"] < check]
    found = [e for e in found if by is None or (value is not None and e[by] == value)]
    values = [e[field] for e in found if field and e[field] is not None]
    if metric == "count":
        observed = len(found)
    elif metric == "count_distinct":
        observed = len(set(values))
    elif not values:
        return "no_data"
    else:
        exact = [Fraction(str(v)) for v in values]
        observed = {"sum": sum(exact), "avg": sum(exact) / len(exact), "min": min(exact), "max": max(exact)}[metric]
    return "firing" if COMPARATORS[comparator](observed, Fraction(str(threshold))) else "ok"


def test_every_check_matches(spark):
    draw = random.Random(1)
    events = []
    for n in range(400):  # bursts with pauses between them, some exactly on the minute
        at = START + dt.timedelta(seconds=draw.choice([0, 60, 61, 3599, 7000]) + draw.choice([0, 1, 59, 60, 600, draw.randrange(900)]) - 1200)
        region, amount = draw.choice(["eu", "us", None]), draw.choice([0.1, 0.2, 0.3, -5.0, 10.0, None])
        events.append((n, draw.choice("xxy"), draw.choice("abcdef"), draw.choice(["buy", "look"]), region, "EUR", amount, at))
    rules = []
    for metric in ("count", "sum", "avg", "min", "max", "count_distinct"):
        for lookback in (30, 60, 90, 600, 5000):
            by, value = draw.choice([(None, None), ("kind", "buy"), ("region", "eu"), ("region", None)])
            field = {"count": None, "count_distinct": draw.choice(["account", "region"])}.get(metric, "amount")
            limit = draw.choice([0.3, 0.6, 3.0]) if field == "amount" else float(draw.randrange(6))
            rules.append((f"{metric}{lookback}", draw.choice("xxyz"), metric, field, by, value, lookback, draw.choice(list(COMPARATORS)), limit, True))
    rules.append(("off", "x", "count", None, None, None, 60, ">", 0.0, False))
    last = START + dt.timedelta(minutes=200)
    found = backtest_alerts(spark.createDataFrame(events, EVENTS), spark.createDataFrame(rules, RULES), START, last)
    got = {}
    for r in found.orderBy("rule_id", "first_check").collect():
        length = (r["last_check"] - r["first_check"]).total_seconds() // 60 + 1
        assert length == r["n_checks"]
        got.setdefault(r["rule_id"], []).extend([r["state"]] * r["n_checks"])
    assert set(got) == {r[0] for r in rules if r[-1]}
    for rule in rules[:-1]:
        assert got[rule[0]] == [state(rule, events, START + dt.timedelta(minutes=m)) for m in range(201)], rule


def test_matches_single_checks_of_stored_rules(spark, sf001):
    stretches = alert_rule_backtest(spark, sf001).persist()
    per_rule = stretches.groupBy("rule_id").agg(F.sum("n_checks").alias("n")).collect()
    assert per_rule and all(r["n"] == 44640 for r in per_rule)
    events, rules = topic_events(spark, sf001).persist(), spark.read.parquet(f"{sf001}/alert_rules.parquet")
    for minute in (1, 20_000, 33_333, 44_640):
        check = START + dt.timedelta(minutes=minute)
        want = {r["rule_id"]: r["state"] for r in alert_evaluate(events, rules, check).collect()}
        at = stretches.where(F.lit(check).between(F.col("first_check"), F.col("last_check")))
        assert {r["rule_id"]: r["state"] for r in at.collect()} == want
