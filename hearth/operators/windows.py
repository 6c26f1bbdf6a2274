"""Window aggregates that stay balanced when one key holds a large share of rows.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task.  Here
each key's rows are split into hourly buckets: per-bucket totals (a small
table) give each bucket's prefix, and the row-level work runs per
(key, bucket).  Trailing-period totals are the difference of two cumulative
sums, the second looked up with a probe row placed at the period's start.
Sums are taken in decimal so that the difference is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.session import stored

SUM_TYPE = "decimal(38,10)"


def running_and_trailing_totals(
    df: DataFrame,
    key: str,
    time: str,
    tiebreak: str,
    value: str,
    trailing_seconds: int,
    bucket: str = "hour",
) -> DataFrame:
    """Add running_sum, moving_7d and n_7d to each row of `df`.

    running_sum: sum of `value` over the key's rows up to this one, ordered by
    (time, tiebreak).  moving_7d / n_7d: sum and count over the key's rows with
    time in [time - trailing_seconds, time], rows at the same instant included.
    `tiebreak` must be unique per row.
    """
    # The input feeds the rows, their probes and the final join: store it once.
    df = stored(df)
    v = F.col(value).cast(SUM_TYPE)
    rows = df.select(
        F.col(key).alias("_k"),
        F.col(time).alias("_t"),
        F.col(tiebreak).alias("_id"),
        v.alias("_v"),
        F.date_trunc(bucket, F.col(time)).alias("_b"),
        F.lit(0).alias("_probe"),
    )
    start = F.col("_t") - F.make_dt_interval(secs=F.lit(trailing_seconds))
    probes = rows.select(
        "_k",
        start.alias("_t"),
        "_id",
        F.lit(None).cast(SUM_TYPE).alias("_v"),
        F.date_trunc(bucket, start).alias("_b"),
        F.lit(1).alias("_probe"),
    )
    both = rows.unionByName(probes)

    buckets = both.groupBy("_k", "_b").agg(
        F.coalesce(F.sum("_v"), F.lit(0).cast(SUM_TYPE)).alias("_bs"), F.count("_v").alias("_bn")
    )
    before = Window.partitionBy("_k").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    prefix = buckets.select(
        "_k",
        "_b",
        F.coalesce(F.sum("_bs").over(before), F.lit(0).cast(SUM_TYPE)).alias("_ps"),
        F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_pn"),
    )

    joined = both.join(prefix, ["_k", "_b"])
    in_bucket = Window.partitionBy("_k", "_b")
    ordered = in_bucket.orderBy("_t", F.desc("_probe"), "_id").rowsBetween(Window.unboundedPreceding, 0)
    peers = in_bucket.orderBy(F.unix_micros("_t")).rangeBetween(Window.unboundedPreceding, 0)
    zero = F.lit(0).cast(SUM_TYPE)
    scored = joined.select(
        "_k",
        "_t",
        "_id",
        "_probe",
        (F.col("_ps") + F.coalesce(F.sum("_v").over(ordered), zero)).alias("_run"),
        (F.col("_pn") + F.count("_v").over(ordered)).alias("_run_n"),
        (F.col("_ps") + F.coalesce(F.sum("_v").over(peers), zero)).alias("_upto"),
        (F.col("_pn") + F.count("_v").over(peers)).alias("_upto_n"),
    )
    events = scored.where(F.col("_probe") == 0).select("_id", "_run", "_upto", "_upto_n")
    starts = scored.where(F.col("_probe") == 1).select(
        "_id", F.col("_run").alias("_before"), F.col("_run_n").alias("_before_n")
    )
    totals = events.join(starts, "_id").select(
        F.col("_id").alias(tiebreak),
        F.col("_run").cast("double").alias("running_sum"),
        (F.col("_upto") - F.col("_before")).cast("double").alias("moving_7d"),
        (F.col("_upto_n") - F.col("_before_n")).cast("bigint").alias("n_7d"),
    )
    return df.join(totals, tiebreak)


def neighbours_in_order(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    bucket,
    carry: list[str],
    heads: int = 0,
) -> DataFrame:
    """Add the previous and next row of each key in `order`, without one window per key.

    Adds ``_prev`` and ``_next`` (structs of the `carry` columns of the
    neighbouring rows, null at the ends) and, with ``heads`` > 0, ``_heads``:
    the key's first `heads` rows in order.  `bucket` is a Column that never
    decreases along `order` (an hour of the ordering time, a range of a
    sequence).  Rows are ordered within (key, bucket); a small per-bucket table
    of first and last rows, windowed per key over buckets only, links each
    bucket to its neighbours.  `order` is ascending and must be unique per key.
    """
    carried = F.struct(*[F.col(c) for c in carry])
    rank_key = F.struct(*[F.col(c) for c in order])
    inner = Window.partitionBy(*keys, "_b").orderBy(*order)
    rows = df.withColumn("_b", bucket).select(
        "*",
        F.row_number().over(inner).alias("_rn"),
        F.lag(carried).over(inner).alias("_prev_in"),
        F.lead(carried).over(inner).alias("_next_in"),
    )
    per_bucket = rows.groupBy(*keys, "_b").agg(
        F.min_by(carried, rank_key).alias("_first"), F.max_by(carried, rank_key).alias("_last")
    )
    across = Window.partitionBy(*keys).orderBy("_b")
    links = per_bucket.select(
        *keys, "_b", F.lag("_last").over(across).alias("_prev_b"), F.lead("_first").over(across).alias("_next_b")
    )
    out = rows.join(links, [*keys, "_b"]).select(
        *df.columns,
        "_b",
        F.coalesce("_prev_in", "_prev_b").alias("_prev"),
        F.coalesce("_next_in", "_next_b").alias("_next"),
    )
    if heads:
        first_rows = rows.where(F.col("_rn") <= heads).select(*keys, "_b", "_rn", carried.alias("_c"))
        w = Window.partitionBy(*keys).orderBy("_b", "_rn")
        top = first_rows.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") <= heads)
        per_key = top.groupBy(*keys).agg(
            F.transform(F.array_sort(F.collect_list(F.struct("_pos", "_c"))), lambda s: s["_c"]).alias("_heads")
        )
        out = out.join(per_key, keys)
    return out.drop("_b")


def group_ranks(df: DataFrame, group: str, score: str, tiebreak: str, partitions: int | None = None) -> DataFrame:
    """Add rnk, dense_rnk, row_no and pct_rank of `score` (descending) within `group`.

    No group is ranked inside one task.  Rows are range-partitioned and sorted
    by (group, score desc, tiebreak); a row's position is its index within its
    sorted partition plus the rows of its group in earlier partitions, taken
    from a small per-partition count table.  rank and dense rank come the same
    way from the distinct (group, score) values, which are unique keys, so ties
    across partition boundaries need no special case.  `tiebreak` must be
    unique within a group.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The input is read several times (rows, distinct values, group sizes, range
    # sampling): store it once in the checkpoint folder instead of recomputing it.
    df = stored(df)

    def positions(frame: DataFrame, order: list, weight: str | None) -> DataFrame:
        ordered = frame.repartitionByRange(n, *order).sortWithinPartitions(*order)
        ids = ordered.withColumn("_id", F.monotonically_increasing_id())
        ids = ids.withColumn("_pid", F.shiftright("_id", 33)).withColumn("_local", F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)))
        ids = stored(ids)  # both uses below must see one and the same dealing of rows to partitions
        w = F.col(weight) if weight else F.lit(1)
        parts = ids.groupBy(group, "_pid").agg(F.min("_local").alias("_start"), F.sum(w).alias("_weight"), F.count(F.lit(1)).alias("_rows"))
        before = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
        offsets = parts.select(
            group,
            "_pid",
            "_start",
            F.coalesce(F.sum("_weight").over(before), F.lit(0)).alias("_w_before"),
            F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_r_before"),
        )
        return ids.join(offsets, [group, "_pid"]).withColumn(
            "_index", F.col("_r_before") + F.col("_local") - F.col("_start")
        )

    rows = positions(df, [F.col(group), F.desc(score), F.asc(tiebreak)], None).select(
        *df.columns, (F.col("_index") + 1).cast("int").alias("row_no")
    )
    values = df.groupBy(group, score).agg(F.count(F.lit(1)).alias("_c"))
    ranked_values = positions(values, [F.col(group), F.desc(score)], "_c")
    # Rows with a greater score: the weights of earlier distinct values of the group.
    local_before = Window.partitionBy(group, "_pid").orderBy("_local").rowsBetween(Window.unboundedPreceding, -1)
    ranked_values = ranked_values.select(
        group,
        score,
        (F.col("_w_before") + F.coalesce(F.sum("_c").over(local_before), F.lit(0)) + 1).cast("int").alias("rnk"),
        (F.col("_index") + 1).cast("int").alias("dense_rnk"),
    )
    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    out = rows.join(ranked_values, [group, score]).join(sizes, group)
    pct = F.when(F.col("_n") > 1, (F.col("rnk") - 1) / (F.col("_n") - 1)).otherwise(F.lit(0.0))
    return out.withColumn("pct_rank", pct.cast("double")).drop("_n")
