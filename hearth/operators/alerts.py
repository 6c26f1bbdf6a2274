"""Threshold alert rules evaluated together in one scan of the events.

No notification is ever sent: the result is the outcome log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPARATORS = {
    ">": lambda o, t: o > t,
    ">=": lambda o, t: o >= t,
    "<": lambda o, t: o < t,
    "<=": lambda o, t: o <= t,
    "==": lambda o, t: o == t,
    "!=": lambda o, t: o != t,
}


def under_rules(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Each event under each of the `rules` whose topic and filter it meets, with the rule's columns and its `value`.

    Events are joined to rules by topic, filtered field and its value, so the number of rules doesn't matter.  A null
    field never matches.  `value` is the event's value of the rule's value_field, as text.
    """
    filters = [r[0] for r in rules.select("filter_field").distinct().collect() if r[0] in events.columns]
    keys = [F.struct(F.lit(name).alias("_field"), value.alias("_value")) for name, value in [("", F.lit("")), *((f, F.col(f).cast("string")) for f in filters)]]
    wanted = rules.withColumn("_field", F.coalesce("filter_field", F.lit(""))).withColumn(
        "_value", F.when(F.col("filter_field").isNull(), "").otherwise(F.col("filter_value"))
    )
    fields = [c for c, kind in events.dtypes if not kind.startswith(("array", "timestamp"))]
    value = F.coalesce(*[F.when(F.col("value_field") == c, F.col(f"_event.{c}").cast("string")) for c in fields])
    keyed = events.select("topic", F.struct(*events.columns).alias("_event"), F.inline(F.array(*keys)))
    return keyed.join(wanted, ["topic", "_field", "_value"]).select(*[c for c in rules.columns], "_event.event_time", value.alias("value"))


def alert_evaluate(events: DataFrame, rules: DataFrame, as_of: dt.datetime) -> DataFrame:
    """(rule_id, as_of, observed, state) for every active rule, from one pass over the events.

    state is ``no_data`` when the metric is null, ``firing`` when
    ``observed <comparator> threshold`` holds, else ``ok``.
    """
    active, now = rules.where("active"), F.lit(as_of)
    recent = events.where((F.col("event_time") < now))
    number = F.col("value").try_cast("double")
    since = now - F.make_dt_interval(secs=F.col("lookback_s"))
    per_rule = under_rules(recent, active).where(F.col("event_time") >= since).groupBy("rule_id").agg(
        F.count(F.lit(1)).cast("double").alias("count"), F.sum(number).alias("sum"), F.avg(number).alias("avg"),
        F.min(number).alias("min"), F.max(number).alias("max"), F.count_distinct("value").cast("double").alias("count_distinct"),
    )
    observed = F.coalesce(*[F.when(F.col("metric") == m, F.col(m)) for m in ("count", "sum", "avg", "min", "max", "count_distinct")])
    observed = F.when(F.col("metric").isin("count", "count_distinct"), F.coalesce(observed, F.lit(0.0))).otherwise(observed)
    outcome = active.select("rule_id", "metric", "comparator", "threshold").join(per_rule, "rule_id", "left").withColumn("observed", observed)
    holds = F.lit(False)
    for name, compare in COMPARATORS.items():
        holds = F.when(F.col("comparator") == name, compare(F.col("observed"), F.col("threshold"))).otherwise(holds)
    state = F.when(F.col("observed").isNull(), "no_data").when(holds, "firing").otherwise("ok")
    return outcome.select("rule_id", now.cast("timestamp").alias("as_of"), "observed", state.alias("state"))
