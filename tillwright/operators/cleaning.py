"""Declarative repair of typed tables.

A typed table holds every invalid cell as null (see ``tillwright.functions``). The rules:

1. fit fill values on all rows - repeats and rows dropped later included;
2. flag rows with an invalid imputable cell, before anything is filled;
3. fill the imputable cells and drop rows with an invalid key;
4. keep one of each set of equal rows;
5. drop rows outside the interquartile fences of each measure, the fences being fitted
   on the output of step 4.

Fill values and fences are scalar subqueries: Spark evaluates each once per query and
inlines it as a literal, so no statistic is joined back and none passes through Python.

Three tables of a run are written to the workspace: the typed input (parsed once, read
narrowly by every fill statistic), the step 4 rows (read by the quartiles and the final
filter) and the curated output. Each write cuts the lineage, so a lost executor costs a
re-read, not a re-run of the shuffles above it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from threading import RLock
from datetime import datetime
from decimal import Decimal
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.operators import stats
from tillwright.operators.relational import deal_out
from tillwright.session import materialize, run_concurrently

SALES_COLUMNS = ("sale_ts", "store_id", "product_id", "quantity", "revenue", "was_repaired", "loaded_at")


@dataclass
class CleaningRun:
    """The stages of one cleaning run, for the curated output and for audits. Step 5 is run when
    it is first asked for, so a run whose fences are not needed doesn't measure them."""

    typed: DataFrame
    #: Steps 1 to 3 on every row, those with an invalid key included.
    filled: DataFrame
    keyed: DataFrame
    distinct: DataFrame
    fills: dict[str, Column] = field(default_factory=dict)
    #: Columns that have fences.
    measures: tuple[str, ...] = ()
    exact: bool = False
    k: str = "1.5"
    name: str = "sales"
    show: bool = False
    _made: dict[str, Any] = field(default_factory=dict, repr=False)
    _lock: RLock = field(default_factory=RLock, repr=False)

    def _once(self, what: str, make: Callable[[], Any]) -> Any:
        """Queries may run from several driver threads; each part is made once."""
        with self._lock:
            if what not in self._made:
                self._made[what] = make()
            return self._made[what]

    @property
    def fences(self) -> dict[str, tuple[Column, Column, Column, Column]]:
        """``(q1, q3, lower, upper)`` of each measure."""
        return self._once("fences", lambda: measure_fences(self.distinct, list(self.measures), self.k, self.exact))

    @property
    def inside(self) -> DataFrame:
        """The curated rows, not written yet."""
        return keep_inside(self.distinct, self.fences)

    @property
    def kept(self) -> DataFrame:
        """The curated table, written to a folder of its own and read back."""
        return self._once("kept", lambda: write_shown(self.inside, f"{self.name}-curated", self.show))


def refence(run: CleaningRun, exact: bool, k: float | str | Decimal | None = None, name: str = "sales",
            show: bool = False) -> CleaningRun:
    """The same run with step 5 redone on its step 4 table, with other fences: steps 1-4
    are shared, so only the quartiles and the final filter are computed again."""
    k = run.k if k is None else k
    if exact == run.exact and str(k) == run.k:
        return run
    return CleaningRun(typed=run.typed, filled=run.filled, keyed=run.keyed, distinct=run.distinct, fills=run.fills,
                       measures=run.measures, exact=exact, k=str(k), name=name, show=show)


def write_shown(df: DataFrame, name: str, show: bool) -> DataFrame:
    """Write a curated table to a folder of its own and read it back, after showing its first rows and
    its schema if asked to."""
    if show:
        df.show(20, truncate=False)
        df.printSchema()
    return materialize(df, name)


def load_time(at: datetime | Column | None = None) -> Column:
    """One load timestamp shared by all rows: the given instant, or the query's start time."""
    if at is None:
        return F.current_timestamp()
    if isinstance(at, Column):
        return at
    return F.lit(at).cast("timestamp")


def flag_repaired(cols: Iterable[str]) -> Column:
    """True when any of ``cols`` is invalid (null in a typed table); never null."""
    flag = F.lit(False)
    for c in cols:
        flag = flag | F.col(c).isNull()
    return flag


def apply_fills(df: DataFrame, fills: dict[str, Column]) -> DataFrame:
    """Replace invalid cells by their column's fill value."""
    return df.withColumns({c: F.coalesce(F.col(c), v) for c, v in fills.items()})


def drop_invalid(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with an invalid key; keys are never imputed."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def outlier_fences(df: DataFrame, col: str, k: float | str | Decimal = "1.5",
                   exact: bool = False) -> tuple[Column, Column, Column, Column]:
    """``(q1, q3, lower, upper)`` of a column as scalar Columns."""
    q1, q3 = stats.quartiles(df, col, exact)
    lower, upper = stats.iqr_bounds(q1, q3, k)
    return q1, q3, lower, upper


def measure_fences(df: DataFrame, cols: list[str], k: float | str | Decimal = "1.5",
                   exact: bool = False) -> dict[str, tuple[Column, Column, Column, Column]]:
    """``(q1, q3, lower, upper)`` per column. Exact quartiles of the columns are fitted
    side by side from separate driver threads, each column in its own type."""
    if not exact:
        return {c: outlier_fences(df, c, k, exact) for c in cols}
    fitted = run_concurrently(*[lambda c=c: outlier_fences(df, c, k, exact) for c in cols])
    return dict(zip(cols, fitted))


def keep_inside(df: DataFrame, fences: dict[str, tuple[Column, Column, Column, Column]]) -> DataFrame:
    """Keep rows inside the inclusive fences of every column; a column without values
    has null fences and filters nothing."""
    cond = F.lit(True)
    for c, (_, _, lower, upper) in fences.items():
        cond = cond & (lower.isNull() | F.col(c).between(lower, upper))
    return df.where(cond)


def repair_sales(typed: DataFrame, fills: dict[str, Column], *, time_col: str, to_sale_ts: Callable[[Column], Column],
                 loaded_at: datetime | Column | None = None) -> DataFrame:
    """Flag and fill the sales of a typed feed and give them their curated columns."""
    return apply_fills(typed.withColumn("was_repaired", flag_repaired(fills)), fills).select(
        to_sale_ts(F.col(time_col)).alias("sale_ts"),
        F.col("store_id").cast("bigint").alias("store_id"),
        "product_id",
        F.col("quantity").cast("bigint").alias("quantity"),
        F.col("revenue").cast("decimal(18,2)").alias("revenue"),
        "was_repaired",
        load_time(loaded_at).alias("loaded_at"),
    )


def distinct_sales(sales: DataFrame, rows: int) -> DataFrame:
    """One of each set of equal sales. Few are equal, so they are dealt out before they are compared;
    ``rows`` says about how many there are."""
    return deal_out(sales, rows, *[c for c in SALES_COLUMNS if c != "loaded_at"]).dropDuplicates()


def clean_sales(typed: DataFrame, *, time_col: str, to_sale_ts: Callable[[Column], Column],
                loaded_at: datetime | Column | None = None, exact: bool = False,
                k: float | str | Decimal = "1.5", name: str = "sales", show: bool = False) -> CleaningRun:
    """Run the five sales rules on a typed feed.

    ``typed`` has ``time_col``, ``store_id``, ``product_id``, ``quantity`` and ``revenue``
    with invalid cells as null. The time fill is the most frequent valid value (ties to
    the smallest), the quantity fill the mean truncated toward zero, the revenue fill the
    mean rounded half-up to cents. ``store_id`` and ``product_id`` are keys.
    ``exact`` picks exact (several passes) or one-pass approximate quartiles.
    """
    # Typed once: the fill statistics and the repair pass then read narrow typed columns
    # instead of parsing the raw text (or JSON) again for each of them.
    typed = materialize(typed, f"{name}-typed")
    means = typed.agg(
        F.struct(
            stats.truncated_mean("quantity").alias("quantity"),
            stats.mean_to_cents("revenue").alias("revenue"),
        )
    ).scalar()
    fills = {
        time_col: stats.mode_scalar(typed, time_col),
        "quantity": means["quantity"],
        "revenue": means["revenue"],
    }
    filled = repair_sales(typed, fills, time_col=time_col, to_sale_ts=to_sale_ts, loaded_at=loaded_at)
    keyed = drop_invalid(filled, ["store_id", "product_id"])
    distinct = materialize(distinct_sales(keyed, typed.count()), f"{name}-distinct")
    return CleaningRun(typed=typed, filled=filled, keyed=keyed, distinct=distinct, fills=fills,
                       measures=("quantity", "revenue"), exact=exact, k=str(k), name=name, show=show)


def clean_store_table(typed: DataFrame, loaded_at: datetime | Column | None = None,
                      columns: Sequence[str] = ("store_name", "location", "demographics"), show: bool = False) -> CleaningRun:
    """Fill each text column with its most frequent valid value (ties to the smallest in
    code-point order) and flag repaired rows. ``store_id`` is the table's primary key, so
    rows are already distinct and no dedup shuffle is needed."""
    typed = materialize(typed, "stores-typed")
    fills = {c: stats.mode_scalar(typed, c) for c in columns}
    filled = apply_fills(typed.withColumn("was_repaired", flag_repaired(columns)), fills)
    keyed = drop_invalid(filled, ["store_id"])
    shaped = keyed.select(
        F.col("store_id").cast("bigint").alias("store_id"),
        "store_name",
        "location",
        F.col(columns[2]).alias("coordinates"),
        "was_repaired",
        load_time(loaded_at).alias("loaded_at"),
    )
    return CleaningRun(typed=typed, filled=filled, keyed=keyed, distinct=shaped, fills=fills, name="stores", show=show)
