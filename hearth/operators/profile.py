"""Column profiles for the catalog: one aggregate pass per table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

PLAIN_DECIMAL = "decimal(38,18)"


def as_text(c: Column, dtype: T.DataType) -> Column:
    """A value as text: numbers in plain decimal, timestamps as yyyy-MM-dd HH:mm:ss[.fraction] (UTC)."""
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        plain = F.regexp_replace(F.regexp_replace(c.try_cast(PLAIN_DECIMAL).cast("string"), r"0+$", ""), r"\.$", ".0")
        scientific = (F.abs(c) >= 1e7) | ((F.abs(c) < 1e-3) & (c != 0))
        large = F.format_string("%.0f.0", c.cast("double"))
        part = lambda n: F.regexp_extract(c.cast("string"), r"^(-?)(\d)\.(?:0|(\d+))E-(\d+)$", n)
        small = F.concat(part(1), F.lit("0."), F.repeat(F.lit("0"), part(4).try_cast("int") - 1), part(2), part(3))
        finite = F.abs(c) < float("inf")  # not so for infinities and NaN
        return F.when(finite & (F.abs(c) >= 1e19), large).when((F.abs(c) < 1e-3) & (c != 0), small).when(finite & scientific, plain).otherwise(c.cast("string"))
    if isinstance(dtype, (T.DecimalType,)):
        return c.cast("string")
    return c.cast("string")


def profile_table(df: DataFrame, table_name: str, exact: bool = True, rsd: float = 0.01) -> DataFrame:
    """(table_name, column_name, position, data_type, n_rows, n_nulls, n_distinct, min_value, max_value).

    All counts, minima and maxima of a table come from a single aggregate;
    exact distinct counts are planned by Spark as one expand-and-aggregate,
    approximate ones are HyperLogLog++ sketches merged map-side.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        distinct = F.count_distinct(c) if exact else F.approx_count_distinct(c, rsd=rsd)
        aggs += [
            F.count_if(c.isNull()).alias(f"n{i}"),
            distinct.alias(f"d{i}"),
            F.min(c).alias(f"lo{i}"),
            F.max(c).alias(f"hi{i}"),
        ]
    one = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"n{i}").alias("n_nulls"),
            F.col(f"d{i}").cast("bigint").alias("n_distinct"),
            as_text(F.col(f"lo{i}"), f.dataType).alias("min_value"),
            as_text(F.col(f"hi{i}"), f.dataType).alias("max_value"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return one.select(F.col("_rows").alias("n_rows"), F.inline(F.array(*entries))).select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("position").cast("int"),
        "data_type",
        "n_rows",
        "n_nulls",
        "n_distinct",
        "min_value",
        "max_value",
    )


def top_values(df: DataFrame, columns: list[str], k: int) -> DataFrame:
    """(column_name, pos, value, n): the k commonest non-null values per column, ties by value."""
    long = df.select(*[F.col(c).cast("string") for c in columns]).unpivot([], columns, "column_name", "value")
    counts = long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("column_name").orderBy(F.desc("n"), F.asc("value"))
    return counts.withColumn("pos", F.row_number().over(w).cast("int")).where(F.col("pos") <= k).select("column_name", "pos", "value", "n")
