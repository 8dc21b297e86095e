"""Order statistics over a whole column without sending it through one task.

A global window (``Window.orderBy`` with no partition) moves every row into a single
task. Instead, Spark's range partitioning deals the distinct values out in order, running
sums are taken inside each partition, and each partition is shifted by the total of those
before it, from a table with one row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwright.session import materialize


def weight_below(df: DataFrame, value: str, weight: str) -> DataFrame:
    """Add ``weight_below``: the total ``weight`` of rows with a strictly smaller ``value``.

    ``df`` must hold each non-null ``value`` once (a value-count table, for instance);
    rows with a null value are dropped. The partition of each value is written out, so every
    consumer sees the same one.
    """
    present = df.where(F.col(value).isNotNull())
    ranged = materialize(present.repartitionByRange(value).withColumn("_part", F.spark_partition_id()), "value-ranges")
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = ranged.groupBy("_part").agg(F.sum(weight).alias("_sum")).select(
        "_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_shift")
    )
    before = Window.partitionBy("_part").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.withColumn("_within", F.coalesce(F.sum(weight).over(before), F.lit(0)))
        .join(shifts, "_part")
        .withColumn("weight_below", F.col("_shift") + F.col("_within"))
        .drop("_part", "_shift", "_within")
    )


def _value_weights(df: DataFrame, value: str, weight: str | None = None) -> DataFrame:
    """Each non-null value once, with the number of rows that have it, or their summed ``weight``, as ``_w``."""
    rows = F.sum(weight) if weight else F.count(F.lit(1))
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(rows.alias("_w"))
    return weight_below(counts, value, "_w")


def exact_quantiles(values: DataFrame, value: str, fractions: list[tuple[int, int]], weight: str | None = None) -> list:
    """Discrete quantiles of one column as scalar Columns: for each ``(numerator,
    denominator)``, the smallest value with at least that fraction of the non-null values
    at or below it (null without values). A row counts as often as its ``weight`` says."""
    ranked = _value_weights(values, value, weight)
    through = F.col("weight_below") + F.col("_w")
    picked = (
        ranked.withColumn("_total", ranked.agg(F.sum("_w")).scalar())
        .agg(F.struct(*[
            F.min(F.when(through * F.lit(den) >= F.col("_total") * F.lit(num), F.col(value))).alias(f"q{i}")
            for i, (num, den) in enumerate(fractions)
        ]))
        .scalar()
    )
    return [picked[f"q{i}"] for i in range(len(fractions))]


def descending_rank(df: DataFrame, value: str, rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col`` = 1 + the number of rows with a strictly larger ``value``
    (ties share a rank), exactly as ``rank() OVER (ORDER BY value DESC)``, without a
    single-partition window. Rows with a null value get a null rank."""
    ranked = _value_weights(df, value)
    total = ranked.agg(F.sum("_w")).scalar()
    ranks = ranked.select(
        value, (F.lit(1) + total - F.col("weight_below") - F.col("_w")).cast("int").alias(rank_col)
    )
    return df.join(ranks, value, "left")
