"""Sales that cleaning drops, each with the first reason that applies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.operators.cleaning import CleaningRun
from tillwright.operators.relational import deal_out
from tillwright.plans.batch_sales import TYPED_BATCH_SALES_SQL, cleaning_sql
from tillwright.plans.model import curate
from tillwright.plans.stream_sales import TYPED_STREAM_SALES_SQL
from tillwright.session import materialize, run_concurrently

_SALE = ("sale_ts", "store_id", "product_id", "quantity", "revenue", "was_repaired")
#: Copies of a row that are written out at once.
_BLOCK = 10_000


def _repeated(rows: DataFrame, times: Column) -> DataFrame:
    """Each row as often as ``times`` says, in blocks, so that no array grows with the count."""
    blocks = rows.withColumn("_times", times).where("_times > 0").withColumn(
        "_block", F.explode(F.sequence(F.lit(0), F.expr(f"(_times - 1) div {_BLOCK}")))
    )
    size = F.least(F.lit(_BLOCK), F.col("_times") - F.col("_block") * _BLOCK).cast("int")
    return blocks.withColumn("_copy", F.explode(F.array_repeat(F.lit(True), size))).drop("_times", "_block", "_copy")


def rejected(run: CleaningRun) -> DataFrame:
    """``(reason, sale_ts, store_id, product_id, quantity, revenue, was_repaired)`` of every row that
    a cleaning run dropped: an invalid ``store`` or ``product``, a ``repeat`` of an equal row, a
    ``quantity`` or a ``revenue`` outside its fences. With the curated rows they are as many as the input.

    Equal rows are counted before anything else, so each is judged once.
    """
    dealt = deal_out(run.filled, run.typed.count(), *_SALE)
    counted = materialize(dealt.groupBy(*_SALE).agg(F.count(F.lit(1)).alias("_n")), "counted-sales")
    invalid = F.when(F.col("store_id").isNull(), "store").when(F.col("product_id").isNull(), "product")

    def outside(measure: str) -> Column:
        _, _, lower, upper = run.fences[measure]
        return lower.isNotNull() & ~F.coalesce(F.col(measure).between(lower, upper), F.lit(False))

    outlier = F.when(outside("quantity"), "quantity").when(outside("revenue"), "revenue")
    unkeyed = _repeated(counted.withColumn("reason", invalid).where("reason is not null"), F.col("_n"))
    keyed = counted.where("store_id is not null and product_id is not null")
    repeats = _repeated(keyed.withColumn("reason", F.lit("repeat")), F.col("_n") - 1)
    outliers = keyed.withColumn("reason", outlier).where("reason is not null")
    columns = ("reason", *_SALE)
    return unkeyed.select(*columns).unionByName(repeats.select(*columns)).unionByName(outliers.select(*columns))


def rejected_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rejected sales of both feeds, written as a table of their own."""
    curated = curate(spark, tables_dir)
    batch, stream = run_concurrently(lambda: curated.batch, lambda: curated.stream)
    named = [rejected(run).select(F.lit(name).alias("source"), "*") for name, run in (("batch", batch), ("stream", stream))]
    return materialize(named[0].unionByName(named[1]), "rejected-sales")


# DuckDB SQL stating the same rules.
def _rejected_sql(source: str, typed_sql: str, time_col: str, sale_ts_sql: str) -> str:
    final = f"""
SELECT '{source}' AS source, reason, sale_ts, store_id, product_id, quantity, revenue, was_repaired FROM (
  SELECT *, CASE WHEN store_id IS NULL THEN 'store' WHEN product_id IS NULL THEN 'product' WHEN copy > 1 THEN 'repeat'
    WHEN quantity NOT BETWEEN q1q - 1.5 * (q3q - q1q) AND q3q + 1.5 * (q3q - q1q) THEN 'quantity'
    WHEN revenue NOT BETWEEN q1r - 1.5 * (q3r - q1r) AND q3r + 1.5 * (q3r - q1r) THEN 'revenue' END AS reason
  FROM (SELECT *, row_number() OVER (PARTITION BY sale_ts, store_id, product_id, quantity, revenue, was_repaired) AS copy
        FROM (SELECT {sale_ts_sql} AS sale_ts, store_id, product_id,
                CAST(coalesce(quantity, fill_quantity) AS BIGINT) AS quantity,
                CAST(coalesce(revenue, fill_revenue) AS DECIMAL(18,2)) AS revenue,
                ({time_col} IS NULL OR quantity IS NULL OR revenue IS NULL) AS was_repaired
              FROM (SELECT *, coalesce({time_col}, fill_time) AS t FROM typed, fills) f) s) c, quartiles) r
WHERE reason IS NOT NULL"""
    return f"SELECT * FROM ({cleaning_sql(typed_sql, time_col, sale_ts_sql, final)}) {source}_rejected"


REJECTED_SALES_SQL = (
    _rejected_sql("batch", TYPED_BATCH_SALES_SQL, "sale_date", "make_timestamp(year(t), month(t), day(t), 0, 0, 0)")
    + " UNION ALL " + _rejected_sql("stream", TYPED_STREAM_SALES_SQL, "sale_millis", "epoch_ms(t)")
)
