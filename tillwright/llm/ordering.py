"""Global order over a distributed table: row numbers, running totals and neighbours,
without bringing the table into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.session import materialize


def in_order(df: DataFrame, order: list[Column], total_of: str | None = None) -> DataFrame:
    """Add ``row_no`` (from 1) and, for a column named in ``total_of``, ``running_total`` (up
    to and including the row) in the given order, which must be unique per row.

    Spark's range partitioning deals the rows out in order; numbers and sums are taken within
    each partition and shifted by what the partitions before it hold (one row for each).
    """
    value = F.col(total_of) if total_of else F.lit(0).cast("long")
    ranged = materialize(
        df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).withColumn("_value", value),
        "ordered",
    )
    within = Window.partitionBy("_part").orderBy(*order)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = ranged.groupBy("_part").agg(F.count("*").alias("_rows"), F.sum("_value").alias("_sum")).select(
        F.col("_part"),
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
        F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_sum_before"),
    )
    numbered = ranged.withColumn("_no", F.row_number().over(within)).withColumn(
        "_running", F.sum("_value").over(within.rowsBetween(Window.unboundedPreceding, 0))
    )
    out = numbered.join(shifts, "_part").withColumn("row_no", F.col("_no") + F.col("_rows_before"))
    if total_of:
        out = out.withColumn("running_total", F.col("_running") + F.col("_sum_before"))
    return out.select(*df.columns, "row_no", *(["running_total"] if total_of else []))
