"""Relational tables over JDBC.

A whole-table JDBC read is one task unless it is split on a numeric key. The split
predicates below are the ones a partitioned JDBC read issues: strides between the
bounds, with the first and last ranges open so rows outside the bounds (and null keys)
are still read exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.sources.files import trim_fields, write_csv


def split_predicates(column: str, lower: int, upper: int, splits: int) -> list[str]:
    """SQL predicates covering every value of ``column`` exactly once, in ``splits`` ranges."""
    if splits <= 1 or upper <= lower:
        return ["1 = 1"]
    splits = min(splits, upper - lower)
    if splits == 1:
        return ["1 = 1"]
    stride = (upper - lower) // splits
    bounds = [lower + i * stride for i in range(1, splits)]
    preds = [f"{column} < {bounds[0]} OR {column} IS NULL"]
    preds += [f"{column} >= {a} AND {column} < {b}" for a, b in zip(bounds, bounds[1:])]
    preds.append(f"{column} >= {bounds[-1]}")
    return preds


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              column: str | None = None, lower: int | None = None, upper: int | None = None,
              splits: int | None = None) -> DataFrame:
    """Read a whole table; with ``column``, in ``splits`` parallel ranges of that key between
    the bounds, which default to the table's least and greatest key."""
    props = dict(properties or {})
    if column is None:
        return spark.read.jdbc(url, table, properties=props)
    if lower is None or upper is None:
        ends = spark.read.jdbc(url, f"(SELECT min({column}), max({column}) FROM {table}) ends", properties=props).first()
        lower = (ends[0] or 0) if lower is None else lower
        upper = (ends[1] or 0) if upper is None else upper
    return spark.read.jdbc(url, table, predicates=split_predicates(column, lower, upper, splits or 1),
                           properties=props)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
               mode: str = "errorifexists") -> None:
    """Create and fill a table; by default fail if it already exists."""
    df.write.jdbc(url, table, mode=mode, properties=dict(properties or {}))


def snapshot_table(table: DataFrame, dst: str, mode: str = "errorifexists") -> str:
    """Copy a whole table to the raw zone as headered CSV (``mode="overwrite"`` replaces
    the last snapshot). Every value becomes text, trimmed of outer white space; blanks
    become null."""
    as_text = table.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in table.columns])
    return write_csv(trim_fields(as_text), dst, mode=mode)


def snapshot_jdbc_table(spark: SparkSession, url: str, table: str, dst: str, properties: dict | None = None,
                        column: str | None = None, lower: int | None = None, upper: int | None = None,
                        splits: int | None = None, mode: str = "errorifexists") -> str:
    """Copy a whole database table to the raw zone as headered CSV, read in key ranges."""
    return snapshot_table(read_jdbc(spark, url, table, properties, column, lower, upper, splits), dst, mode)
