"""Column statistics used by the cleaning rules: value counts, modes, means, quartiles
and interquartile fences. Each returns a DataFrame or a scalar-subquery Column, so the
statistic is computed once, inside the plan, and never collected by the caller."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.operators.ranking import exact_quantiles

# Relative rank error of the approximate quartiles: 1 / accuracy.
APPROX_ACCURACY = 100_000


def value_counts(df: DataFrame, col: str, count_col: str = "count") -> DataFrame:
    """Frequency of every non-null value (typed columns hold invalid cells as null)."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_col))


def column_mode(df: DataFrame, col: str, tiebreak: Column | None = None) -> DataFrame:
    """One-row DataFrame with the most frequent non-null value; ties go to the smallest
    ``tiebreak`` (the value itself by default). Empty when there is no value.

    Planned as a distributed top-1 (each partition keeps its best row), never as one
    buffer holding every distinct value.
    """
    counts = value_counts(df, col, "_n")
    order = [F.col("_n").desc()]
    if tiebreak is not None:
        order.append(tiebreak.asc_nulls_last())
    order.append(F.col(col).asc())
    return counts.orderBy(*order).limit(1).select(col)


def mode_scalar(df: DataFrame, col: str, tiebreak: Column | None = None) -> Column:
    return column_mode(df, col, tiebreak).scalar()


def truncated_mean(col: str) -> Column:
    """Aggregate: mean of the non-null values truncated toward zero, as bigint; null
    without values."""
    return F.expr(
        f"CAST(sum(CAST(`{col}` AS DECIMAL(38,0))) DIV nullif(count(`{col}`), 0) AS BIGINT)"
    )


def mean_to_cents(col: str) -> Column:
    """Aggregate: exact mean of a money column rounded half-up (away from zero) to cents.

    Computed on integer cents, ``sign(s) * ((2|s| + n) div 2n)``, so there is no double
    rounding through an intermediate scale.
    """
    cents = f"CAST(`{col}` * 100 AS DECIMAL(38,0))"
    return F.expr(
        f"CAST(CAST(sign(sum({cents})) * ((2 * abs(sum({cents})) + count(`{col}`)) "
        f"DIV nullif(2 * count(`{col}`), 0)) AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2))"
    )


def approx_quartiles(df: DataFrame, col: str, accuracy: int = APPROX_ACCURACY) -> tuple[Column, Column]:
    """Approximate q1 and q3 as scalar Columns, one sketch pass; each is a value present
    in the column with a rank error of at most n / accuracy."""
    arr = df.select(F.percentile_approx(col, [0.25, 0.75], accuracy).alias("q")).scalar()
    return arr[0], arr[1]


def exact_quartiles(df: DataFrame, col: str) -> tuple[Column, Column]:
    """Discrete q1 and q3 as scalar Columns: the smallest value with at least 25% (75%)
    of the rows at or below it."""
    q1, q3 = exact_quantiles(df, col, [(1, 4), (3, 4)])
    return q1, q3


def quartiles(df: DataFrame, col: str, exact: bool = False) -> tuple[Column, Column]:
    return exact_quartiles(df, col) if exact else approx_quartiles(df, col)


def iqr_bounds(q1: Column, q3: Column, k: float | str | Decimal = "1.5") -> tuple[Column, Column]:
    """``q1 - k*(q3-q1)`` and ``q3 + k*(q3-q1)`` in exact decimal arithmetic."""
    kk = F.lit(Decimal(str(k)))
    a, b = q1.cast("decimal(18,2)"), q3.cast("decimal(18,2)")
    spread = b - a
    return (a - kk * spread).cast("decimal(20,3)"), (b + kk * spread).cast("decimal(20,3)")
