"""Activity sessions: events of a key that follow each other closely."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessions(events: DataFrame, key: str, time: str, gap_s: int) -> DataFrame:
    """(key, session_start, session_end, n_events): a pause of `gap_s` seconds or more ends a session.

    Time is cut into stretches as long as the pause.  Events of a key within one stretch always share a session, so
    each stretch is first counted into one row, before any shuffle; only these rows are put in order.  A key with a
    third of all events therefore costs as many rows as it has active stretches.  Events without a time are left
    out; those without a key form sessions of their own.
    """
    at, gap = F.unix_micros(time), gap_s * 1_000_000
    stretches = events.where(F.col(time).isNotNull()).groupBy(key, F.floor(at / gap).alias("_stretch")).agg(
        F.min(time).alias("_from"), F.max(time).alias("_to"), F.count(F.lit(1)).alias("_n")
    )
    ordered = Window.partitionBy(key).orderBy("_stretch")
    pause = F.unix_micros("_from") - F.unix_micros(F.lag("_to").over(ordered))
    begun = stretches.withColumn("_new", F.coalesce((pause >= gap).cast("int"), F.lit(1)))
    numbered = begun.withColumn("_session", F.sum("_new").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(key, "_session").agg(
        F.min("_from").alias("session_start"), F.max("_to").alias("session_end"), F.sum("_n").alias("n_events")
    ).drop("_session")
