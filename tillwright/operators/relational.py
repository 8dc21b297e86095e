"""Joins, maxima and orderings used by the reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions.parsing import midnight_utc


#: Rows in a partition whose groups fit a task's memory with room to spare.
ROWS_DEALT = 500_000


def global_max(df: DataFrame, col: str) -> Column:
    """The largest value of a column, as a scalar subquery."""
    return df.agg(F.max(col)).scalar()


def top_with_ties(df: DataFrame, by: str) -> DataFrame:
    """All rows whose ``by`` equals the maximum (no rows for an empty input).

    The maximum is a scalar subquery, so this is a filter, not a window over one task.
    """
    return df.where(F.col(by) == global_max(df, by))


def attach_dimension(totals: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Add the dimension's columns to (few) aggregated winners."""
    return totals.join(dim, key, "inner")


def attach_detail(totals: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """Expand winners to one row per underlying fact, repeating the total."""
    return totals.join(facts, key, "inner")


def sort_desc(df: DataFrame, col: str) -> DataFrame:
    return df.orderBy(F.col(col).desc())


def on_date(df: DataFrame, col: str, day: date, match: str = "instant") -> DataFrame:
    """Rows of one day. ``match="instant"`` keeps timestamps equal to midnight UTC of the
    day (so a sale with a time of day never matches); ``"day"`` keeps the whole UTC day.
    Both are plain comparisons that reach the Parquet scan as pushed filters."""
    start = midnight_utc(F.lit(day))
    if match == "instant":
        return df.where(F.col(col) == start)
    if match == "day":
        return df.where((F.col(col) >= start) & (F.col(col) < midnight_utc(F.date_add(F.lit(day), 1))))
    raise ValueError(f"match must be 'instant' or 'day', not {match!r}")


def deal_out(df: DataFrame, rows: int, *cols: str) -> DataFrame:
    """Rows with equal ``cols`` in one partition, about ``ROWS_DEALT`` of all ``rows`` in each.

    Grouping by these columns then needs no further shuffle, and a task holds no more groups
    however large the table is. Meant for columns that hardly any two rows share: there,
    grouping what each task has read before the shuffle shrinks nothing and fills its memory.
    """
    return df.repartition(max(1, -(-rows // ROWS_DEALT)), *cols)


def row_count(df: DataFrame) -> DataFrame:
    """One row, one column ``row_count``: the rows in a dataset or micro-batch."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))
