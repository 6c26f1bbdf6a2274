"""How many intervals run at once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def peak_per_hour(intervals: DataFrame, start: str, end: str, first_hour: dt.datetime, last_hour: dt.datetime) -> DataFrame:
    """(hour, peak_running, peak_at, run_s) of every hour from `first_hour` to `last_hour`.

    An interval runs from `start` up to, but not including, `end`; those with a null time or without length are left
    out.  `peak_at` is the earliest instant of the hour with the peak, `run_s` the running time within the hour
    summed over intervals, in seconds.

    The number running changes only where intervals start or end.  Changes at one instant are added up first; each
    hour's sum, a row per hour, tells the next hours with how many they begin.
    """
    timed = intervals.where(F.col(end) > F.col(start))
    changes = timed.select(F.inline(F.array(
        F.struct(F.col(start).alias("at"), F.lit(1).alias("change")), F.struct(F.col(end).alias("at"), F.lit(-1).alias("change"))
    )))
    hours = intervals.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(first_hour), F.lit(last_hour), F.expr("INTERVAL 1 HOUR"))).alias("at"), F.lit(0).alias("change")
    )
    marks = changes.unionByName(hours).groupBy("at").agg(F.sum("change").alias("change")).withColumn("hour", F.date_trunc("hour", "at"))
    before = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = marks.groupBy("hour").agg(F.sum("change").alias("net")).select("hour", F.coalesce(F.sum("net").over(before), F.lit(0)).alias("carried"))
    within = Window.partitionBy("hour").orderBy("at")
    until = F.coalesce(F.lead("at").over(within), F.col("hour") + F.expr("INTERVAL 1 HOUR"))
    running = marks.select(
        "hour", "at", F.sum("change").over(within).alias("running"), (F.unix_micros(until) - F.unix_micros("at")).alias("lasting")
    ).join(carried, "hour").withColumn("running", F.col("running") + F.col("carried"))
    peak = F.max(F.struct("running", -F.unix_micros("at")))
    per_hour = running.groupBy("hour").agg(peak.alias("peak"), F.sum(F.col("running") * F.col("lasting")).alias("micros"))
    return per_hour.where(F.col("hour").between(F.lit(first_hour), F.lit(last_hour))).select(
        "hour", F.col("peak.running").alias("peak_running"), F.timestamp_micros(-F.col("peak.col2")).alias("peak_at"),
        (F.col("micros") / 1_000_000).alias("run_s"),
    )
