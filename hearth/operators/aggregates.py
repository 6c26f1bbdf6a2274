"""Aggregates that Spark has no single built-in for."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.session import stored

# Parts that each group's values are dealt over, in order; each is sorted by a task of its own.
PARTS = 128


def exact_percentiles(df: DataFrame, keys: Sequence[str], value: str, ps: Sequence[float], names: Sequence[str]) -> DataFrame:
    """Exact percentiles per group, interpolating linearly at position p * (n - 1).

    Equal values are counted first.  A quantile sketch cuts each group's
    different values into PARTS ranges of about equal size, so no task sorts a
    whole group; running counts within a range, moved on by the rows of the
    ranges before it, give every value its exact positions.  The sketch only
    balances the work: the result does not depend on its error.
    """
    keys = list(keys)
    data = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_v"))
    counted = data.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"))
    # Stored, because both uses below must see the same cuts and a sketch may differ when computed again.
    cuts = stored(
        counted.groupBy(*keys).agg(
            F.sum("_c").alias("_n"), F.percentile_approx("_v", [i / PARTS for i in range(1, PARTS)]).alias("_cuts")
        )
    )
    dealt = counted.join(cuts, keys).select(
        *keys, "_n", "_v", "_c", F.size(F.filter("_cuts", lambda cut: cut < F.col("_v"))).alias("_part")
    )
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        dealt.groupBy(*keys, "_part")
        .agg(F.sum("_c").alias("_rows"))
        .select(*keys, "_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    )
    upto = Window.partitionBy(*keys, "_part").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    placed = dealt.withColumn("_upto", F.sum("_c").over(upto)).join(before, [*keys, "_part"])
    end = F.col("_before") + F.col("_upto")

    def value_at(position):
        return F.max(F.when((position >= end - F.col("_c")) & (position < end), F.col("_v")))

    found = []
    for i, p in enumerate(ps):
        target = F.lit(float(p)) * (F.col("_n") - 1)
        low = F.floor(target)
        found += [
            value_at(low).alias(f"_low{i}"),
            value_at(F.least(low + 1, F.col("_n") - 1)).alias(f"_high{i}"),
            F.max(target - low).alias(f"_part{i}"),
        ]
    return placed.groupBy(*keys).agg(*found).select(
        *keys,
        *[
            (F.col(f"_low{i}") + F.col(f"_part{i}") * (F.col(f"_high{i}") - F.col(f"_low{i}"))).alias(name)
            for i, name in enumerate(names)
        ],
    )
