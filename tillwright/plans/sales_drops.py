"""Clean batch sale drops one by one, with fills and fences fitted on all drops so far.

What a drop adds to the statistics is stored beside the curated sales as value counts: days, sums of
quantity and revenue, and how often each quantity and revenue occurs after repeats are removed. A new
drop reads these few rows in place of past sales. Every table has a part per drop, ``drop_id=N``,
which is written once; a drop that is added again, or again after a stop, finds its parts and
leaves them as they are.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.parsing import midnight_utc
from tillwright.operators import stats
from tillwright.operators.cleaning import distinct_sales, drop_invalid, keep_inside, repair_sales
from tillwright.operators.ranking import exact_quantiles
from tillwright.plans.batch_sales import type_batch_sales
from tillwright.schemas import CLEAN_SALES_SCHEMA
from tillwright.session import materialize

_COUNTS = "measure string, value decimal(38,2), rows bigint, drop_id int"
_MEASURES = ("quantity", "revenue")


def _counts(spark: SparkSession, path: str, drop_id: int) -> DataFrame:
    """The value counts of this drop and all before it."""
    return spark.read.schema(_COUNTS).parquet(path).where(F.col("drop_id") <= drop_id)


def _add_part(part: DataFrame, path: str, drop_id: int, schema: str) -> None:
    """Write the drop's part of a table unless it is there."""
    spark = part.sparkSession
    # An empty first part makes the folder readable and holds no rows of any drop.
    spark.createDataFrame([], schema).drop("drop_id").write.mode("ignore").parquet(f"{path}/drop_id=-1")
    if spark.read.schema(schema).parquet(path).where(F.col("drop_id") == drop_id).isEmpty():
        part.write.mode("append").parquet(f"{path}/drop_id={drop_id}")


def _summed(df: DataFrame, measure: str) -> DataFrame:
    return df.agg(F.sum(F.col(measure).cast("decimal(38,2)")).alias("value"), F.count(measure).alias("rows"))


def _counted(df: DataFrame, measure: str, value: Column) -> DataFrame:
    return df.where(value.isNotNull()).groupBy(value.cast("decimal(38,2)").alias("value")).agg(F.count(F.lit(1)).alias("rows"))


def _named(counts: dict[str, DataFrame]) -> DataFrame:
    parts = [df.select(F.lit(name).alias("measure"), F.col("value").cast("decimal(38,2)").alias("value"), "rows") for name, df in counts.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _fills(counts: DataFrame) -> dict[str, Column]:
    """The most frequent day (the earliest of several), the truncated mean quantity and the mean
    revenue in cents."""
    days = counts.where("measure = 'day'").groupBy("value").agg(F.sum("rows").alias("n"))
    day = days.orderBy(F.desc("n"), "value").limit(1).select(F.date_from_unix_date(F.col("value").cast("int"))).scalar()

    def mean(measure: str, expression: str) -> Column:
        totals = counts.where(F.col("measure") == measure).agg(F.sum("value").cast("decimal(38,2)").alias("s"), F.sum("rows").alias("n"))
        return totals.select(F.expr(expression)).scalar()

    cents = "cast(s * 100 as decimal(38,0))"
    return {
        "sale_date": day,
        "quantity": mean("quantity", "cast(cast(s as decimal(38,0)) div nullif(n, 0) as bigint)"),
        "revenue": mean("revenue", f"cast(cast(sign(s) * ((2 * abs({cents}) + n) div nullif(2 * n, 0)) as decimal(38,0)) / 100 as decimal(18,2))"),
    }


def add_sales_drop(lines: DataFrame, base: str, drop_id: int, loaded_at: datetime | None = None, k: str = "1.5") -> None:
    """Clean one drop of sale lines and add it to the curated sales under ``base``. Repeats are removed
    within the drop; rows of earlier drops stay as written. Drops are numbered from 0 up and
    added in order."""
    spark = lines.sparkSession
    typed = materialize(type_batch_sales(lines), "drop-typed")
    given = {"day": _counted(typed, "sale_date", F.unix_date("sale_date"))} | {m: _summed(typed, m) for m in _MEASURES}
    _add_part(_named(given), f"{base}/line_counts", drop_id, _COUNTS)
    fills = _fills(_counts(spark, f"{base}/line_counts", drop_id))
    filled = repair_sales(typed, fills, time_col="sale_date", to_sale_ts=midnight_utc, loaded_at=loaded_at)
    distinct = materialize(distinct_sales(drop_invalid(filled, ["store_id", "product_id"]), typed.count()), "drop-distinct")
    _add_part(_named({m: _counted(distinct, m, F.col(m)) for m in _MEASURES}), f"{base}/sale_counts", drop_id, _COUNTS)
    counts, fences = _counts(spark, f"{base}/sale_counts", drop_id), {}
    for m in _MEASURES:
        q1, q3 = exact_quantiles(counts.where(F.col("measure") == m), "value", [(1, 4), (3, 4)], "rows")
        fences[m] = (q1, q3, *stats.iqr_bounds(q1, q3, k))
    curated = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CLEAN_SALES_SCHEMA) + ", drop_id int"
    _add_part(keep_inside(distinct, fences), f"{base}/curated", drop_id, curated)


def read_sales_drops(spark: SparkSession, base: str) -> DataFrame:
    """The curated sales of all drops, with the drop each came in."""
    columns = CLEAN_SALES_SCHEMA.fieldNames()
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CLEAN_SALES_SCHEMA)
    return spark.read.schema(f"{schema}, drop_id int").parquet(f"{base}/curated").select("drop_id", *columns)
