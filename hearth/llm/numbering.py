"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Each group is dealt over so many parts, so a group with a third of all rows is numbered by many tasks.
PARTS = 512


def numbered(df: DataFrame, group: str, order: list[str], name: str, parts: int = PARTS) -> DataFrame:
    """Add column `name`: 0, 1, 2 ... within each value of `group`, without gaps.

    Rows are dealt into `parts` by a hash of the `order` columns, numbered within each part, and moved
    on by the rows of the parts before.  `df` is read twice, so pass a stored frame of narrow rows whose
    `order` columns tell its rows apart; rows equal in all of them still get numbers of their own.
    """
    part, local, before = f"{name}_part", f"{name}_local", f"{name}_before"
    dealt = df.withColumn(part, F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int"))
    counts = dealt.groupBy(group, part).agg(F.count(F.lit(1)).alias(local))
    earlier = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col(group).alias(f"{group}_of"), F.col(part).alias(f"{part}_of"),
        F.coalesce(F.sum(local).over(earlier), F.lit(0)).alias(before),
    )
    within = Window.partitionBy(group, part).orderBy(*order)
    return (
        dealt.withColumn(local, F.row_number().over(within) - 1)
        .join(offsets, F.col(group).eqNullSafe(F.col(f"{group}_of")) & (F.col(part) == F.col(f"{part}_of")))
        .withColumn(name, (F.col(before) + F.col(local)).cast("long"))
        .drop(part, local, before, f"{group}_of", f"{part}_of")
    )
