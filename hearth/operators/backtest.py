"""Replaying a schedule of alert checks over stored events without evaluating every check.

A check looks back a fixed time, so an event counts from the first check after it to the last that reaches back to it:
it changes a rule's value at two instants.  Events are counted into these changes, at most a few rows per rule and
minute, and each rule's values follow from running sums.  Largest and smallest values, which can't be taken back,
come from running extremes of blocks as long as the look-back, and distinct values from the merged times in which
each is present.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.operators.alerts import under_rules
from hearth.session import stored

MINUTE_US = 60_000_000
#: Exact sums, and thresholds times counts that are compared with them.
SUM, THRESHOLD, COUNT = "decimal(38,10)", "decimal(27,10)", "decimal(10,0)"
STATES = {">": "> 0", ">=": ">= 0", "<": "< 0", "<=": "<= 0", "==": "= 0", "!=": "!= 0"}


def _minute(time: dt.datetime) -> int:
    return int(time.timestamp()) // 60


def _seen(events: DataFrame, rules: DataFrame, first: int, last: int) -> DataFrame:
    """(rule_id, value, start, stop): each event under each rule it counts for, with its first and last check's minute."""
    at = F.unix_micros("event_time")
    start, stop = F.floor(at / MINUTE_US) + 1, F.floor((at + F.col("lookback_s") * 1_000_000) / MINUTE_US)
    found = under_rules(events, rules).select("rule_id", "value", start.alias("start"), stop.alias("stop"))
    return found.where((F.col("start") <= F.col("stop")) & (F.col("stop") >= first) & (F.col("start") <= last))


def _changes(spans: DataFrame, first: int, columns: list[str]) -> DataFrame:
    """(rule_id, minute, *columns): what is added to each column at a minute, and taken away after its last."""
    come = F.struct(F.greatest("start", F.lit(first)).alias("minute"), *columns)
    go = F.struct((F.col("stop") + 1).alias("minute"), *[(-F.col(c)).alias(c) for c in columns])
    return spans.select("rule_id", F.inline(F.array(come, go))).groupBy("rule_id", "minute").agg(*[F.sum(c).alias(c) for c in columns])


def _distinct_spans(seen: DataFrame) -> DataFrame:
    """(rule_id, start, stop, n_distinct): the merged spans in which a value is present, each counted once."""
    ends = seen.where("value IS NOT NULL").groupBy("rule_id", "value", "start").agg(F.max("stop").alias("stop"))
    order = Window.partitionBy("rule_id", "value").orderBy("start")
    reach = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    fresh = ends.withColumn("fresh", F.coalesce((F.col("start") > reach).cast("int"), F.lit(1)))
    islands = fresh.withColumn("island", F.sum("fresh").over(order)).groupBy("rule_id", "value", "island")
    return islands.agg(F.min("start").alias("start"), F.max("stop").alias("stop")).select("rule_id", "start", "stop", F.lit(1).alias("n_distinct"))


def _extremes(groups: DataFrame, rules: DataFrame, first: int, last: int) -> DataFrame:
    """(rule_id, minute, low, high) of the values present at each check.

    Spans of a rule are one of two lengths.  For each length, minutes are cut into blocks of it: the values that a
    check reaches lie in the end of one block and the start of the next, so a running extreme from either side of
    each block answers every check.
    """
    whole, more = F.floor(F.col("lookback_s") / 60), F.col("lookback_s") % 60 > 0
    lengths = F.array_compact(F.array(F.when(whole > 0, whole), F.when(more, whole + 1)))
    grid = rules.where("metric IN ('min', 'max')").select("rule_id", F.explode(lengths).alias("length"))
    grid = grid.select("*", F.explode(F.sequence(F.lit(first) - F.col("length") + 1, F.lit(last).cast("long"))).alias("minute"))
    values = groups.select("rule_id", (F.col("stop") - F.col("start") + 1).alias("length"), F.col("start").alias("minute"), "low", "high")
    block = F.floor((F.col("minute") - first + F.col("length") - 1) / F.col("length")).alias("block")
    rows = grid.join(values, ["rule_id", "length", "minute"], "left").select("*", block)
    sides = Window.partitionBy("rule_id", "length", "block")
    up, down = sides.orderBy("minute"), sides.orderBy(F.desc("minute"))
    rows = rows.select(
        "rule_id", "length", "minute", F.min("low").over(up).alias("low_up"), F.max("high").over(up).alias("high_up"),
        F.min("low").over(down).alias("low_down"), F.max("high").over(down).alias("high_down"),
    )
    ended = rows.select("rule_id", "length", "minute", "low_up", "high_up")
    begun = rows.select("rule_id", "length", (F.col("minute") + F.col("length") - 1).alias("minute"), "low_down", "high_down")
    both = ended.join(begun, ["rule_id", "length", "minute"])
    return both.groupBy("rule_id", "minute").agg(F.min(F.least("low_up", "low_down")).alias("low"), F.max(F.greatest("high_up", "high_down")).alias("high"))


def _sign(left: Column, right: Column) -> Column:
    """1, 0 or -1 as `left` compares with `right`; null if one of them is."""
    return F.when(left > right, 1).when(left < right, -1).when(left == right, 0)


def backtest_alerts(events: DataFrame, rules: DataFrame, first: dt.datetime, last: dt.datetime) -> DataFrame:
    """(rule_id, first_check, last_check, state, n_checks): the stretches in which each active rule keeps one state.

    Rules are checked at every whole minute from `first` to `last`, over events from `lookback_s` before the minute
    up to, but not including, it.  States are those of `alert_evaluate`; sums and averages are exact.  Nothing is
    sent to anyone.
    """
    start, end = _minute(first), _minute(last)
    active = rules.where("active")
    seen = _seen(events, active, start, end)
    number = F.col("value").try_cast("double")
    groups = stored(seen.groupBy("rule_id", "start", "stop").agg(
        F.count(F.lit(1)).alias("n"), F.count(number).alias("n_values"), F.coalesce(F.sum(number.cast(SUM)), F.lit(0)).cast(SUM).alias("total"),
        F.min(number).alias("low"), F.max(number).alias("high"),
    ))
    counted = active.where("metric = 'count_distinct'").select("rule_id")
    distinct = _changes(_distinct_spans(seen.join(counted, "rule_id", "left_semi")), start, ["n_distinct"])
    changes = _changes(groups, start, ["n", "n_values", "total"]).join(distinct, ["rule_id", "minute"], "full")
    checks = active.select("rule_id", "metric", "comparator", "threshold", F.explode(F.expr(f"sequence({start}L, {end}L)")).alias("minute"))
    so_far = Window.partitionBy("rule_id").orderBy("minute")
    running = [F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ("n", "n_values", "total", "n_distinct")]
    valued = checks.join(changes, ["rule_id", "minute"], "left").select("rule_id", "metric", "comparator", "threshold", "minute", *running)
    valued = valued.join(_extremes(groups, active, start, end), ["rule_id", "minute"], "left")
    exact, limit = F.col("threshold").cast(THRESHOLD), F.col("threshold")
    side = (
        F.when(F.col("metric") == "count", _sign(F.col("n").cast("double"), limit))
        .when(F.col("metric") == "count_distinct", _sign(F.col("n_distinct").cast("double"), limit))
        .when(F.col("metric") == "min", _sign(F.col("low"), limit))
        .when(F.col("metric") == "max", _sign(F.col("high"), limit))
        .when(F.col("n_values") == 0, F.lit(None))
        .when(F.col("metric") == "sum", _sign(F.col("total").cast(SUM), exact))
        .when(F.col("metric") == "avg", _sign(F.col("total").cast(SUM), exact * F.col("n_values").cast(COUNT)))
    )
    holds = F.lit(False)
    for comparator, condition in STATES.items():
        holds = F.when(F.col("comparator") == comparator, F.expr(f"side {condition}")).otherwise(holds)
    states = valued.withColumn("side", side).withColumn("state", F.when(F.col("side").isNull(), "no_data").when(holds, "firing").otherwise("ok"))
    changed = F.coalesce((F.col("state") != F.lag("state").over(so_far)).cast("int"), F.lit(1))
    stretches = states.select("rule_id", "minute", "state", changed.alias("changed")).withColumn("stretch", F.sum("changed").over(so_far))
    check = lambda minute: F.timestamp_seconds(minute * 60)
    return stretches.groupBy("rule_id", "stretch").agg(
        check(F.min("minute")).alias("first_check"), check(F.max("minute")).alias("last_check"), F.first("state").alias("state"), F.count(F.lit(1)).alias("n_checks")
    ).drop("stretch")
