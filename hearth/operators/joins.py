"""Joins Spark has no single operator for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.session import stored


def range_join(
    points: DataFrame,
    intervals: DataFrame,
    key: str,
    time: str,
    start: str,
    end: str,
    bucket: str = "day",
    how: str = "inner",
) -> DataFrame:
    """Points joined to the intervals of the same key that contain them: start <= time < end.

    A null `end` is open.  A plain equi-join on the key would pair every point
    of a key with every interval of that key before filtering, which is
    quadratic for a busy key.  Here each interval is listed once for each of its
    key's time buckets that it overlaps and that has points, and the join is on
    (key, bucket), so a point meets only the intervals of its own bucket.
    `how` is the join type with the points on the left.
    """
    # The points are read twice (their buckets, then the join): store them once.
    keyed = stored(points.withColumn("_bucket", F.date_trunc(bucket, F.col(time))))
    used = keyed.select(F.col(key).alias("_key"), F.col("_bucket").alias("_used")).distinct()
    after = F.col("_used") + F.expr(f"INTERVAL 1 {bucket.upper()}")
    overlaps = (F.col(start) < after) & (F.col(end).isNull() | (F.col(end) > F.col("_used")))
    spans = intervals.join(used, (F.col(key) == F.col("_key")) & overlaps).drop("_key")
    cond = (
        (keyed[key] == spans[key])
        & (keyed["_bucket"] == spans["_used"])
        & (keyed[time] >= spans[start])
        & (spans[end].isNull() | (keyed[time] < spans[end]))
    )
    return keyed.join(spans, cond, how).drop("_bucket", "_used")


def asof_join(
    points: DataFrame, versions: DataFrame, keys: list[str], time: str, since: str, found: str, bucket: str = "hour", prefer: str | None = None
) -> DataFrame:
    """Each row of `points` with the latest of its keys' `versions` made at or before its `time`.

    The version becomes the struct `found` of all its columns but the keys, null if there is none; `since` is when
    it was made.  Of versions made at one instant the greatest counts, by column `prefer` first if given.  Null
    keys, and null times on either side, match nothing.  Every point stays, once.

    No task gets all rows of a key.  Rows are ordered within a key's time buckets, and a small table of each
    bucket's last version carries it on to later buckets.
    """
    known = versions.where(F.col(since).isNotNull()).dropna(subset=keys)
    fields = [F.col(c) for c in known.columns if c not in keys]
    order = F.struct(F.col(since).alias("_at"), *([F.col(prefer).alias("_prefer")] if prefer else []), F.struct(*fields).alias("_version"))
    cut = lambda name: F.date_trunc(bucket, F.col(name)).alias("_bucket")
    rows = points.select(*keys, F.col(time).alias("_at"), cut(time), F.struct(*[F.col(c) for c in points.columns]).alias("_point"))
    made = known.select(*keys, F.col(since).alias("_at"), cut(since), order.alias("_last"))
    last = made.groupBy(*keys, "_bucket").agg(F.max("_last").alias("_last"))
    both = rows.unionByName(made, allowMissingColumns=True)
    within = Window.partitionBy(*keys, "_bucket").orderBy(F.unix_micros("_at")).rangeBetween(Window.unboundedPreceding, 0)
    seen = both.withColumn("_here", F.max("_last").over(within)).where("_point is not null")
    times = rows.select(*keys, "_bucket").distinct()
    across = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = times.join(last, [*keys, "_bucket"], "full").select(*keys, "_bucket", F.max("_last").over(across).alias("_before"))
    joined = seen.join(carried, [*keys, "_bucket"], "left")
    version = F.when(F.col("_at").isNotNull(), F.coalesce("_here", "_before"))
    return joined.select("_point.*", version["_version"].alias(found))
