"""Hourly totals of every store, kept up to date while the sales topic is read.

Two states are kept in the checkpoint: the sales seen so far, by which a producer's retry is known
however late it comes, and the totals of each store and hour. After each micro-batch the totals it
changed are written to a ``batch_id=N`` folder of the report; the latest of each store and hour
hold. A batch that is run again after a stop finds the same state and replaces its own folder.

Both states grow with the sales. On a cluster, keep them on the executors' disks with
``spark.sql.streaming.stateStore.providerClass`` set to the RocksDB provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwright.functions.parsing import from_epoch_millis
from tillwright.plans.stream_sales import type_stream_sales
from tillwright.sources.topic import decode_sale_values
from tillwright.streaming.ingest import DEFAULT_TRIGGER

HOUR_MILLIS = 3_600_000
REPORT_SCHEMA = ("store_id bigint, hour_start timestamp, sales bigint, total_quantity bigint, "
                 "total_revenue decimal(28,2), batch_id bigint")


def hourly_totals(records: DataFrame) -> DataFrame:
    """``(store_id, hour_start, sales, total_quantity, total_revenue)`` of topic records, streamed
    or not. A sale needs a valid time, store and product; a null quantity or revenue adds nothing.
    Sales that agree in all five fields are one sale and its retries."""
    sales = type_stream_sales(decode_sale_values(records)).where(
        "sale_millis is not null and store_id is not null and product_id is not null"
    )
    hour = from_epoch_millis(F.col("sale_millis") - F.col("sale_millis") % HOUR_MILLIS)
    return sales.dropDuplicates().groupBy("store_id", hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("sales"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("total_quantity"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(28,2)").alias("total_revenue"),
    )


def keep_totals(records: DataFrame, report: str, checkpoint: str, trigger: str | None = DEFAULT_TRIGGER,
                available_now: bool = False) -> StreamingQuery:
    """Start a query that writes the totals each micro-batch changes under ``report``. It goes on
    from ``checkpoint`` after a stop; a report belongs to one checkpoint."""

    def write_changes(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{report}/batch_id={batch_id}")

    writer = hourly_totals(records).writeStream.outputMode("update").foreachBatch(write_changes)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def read_totals(spark: SparkSession, report: str) -> DataFrame:
    """The report as of the last finished micro-batch: each store's and hour's latest totals."""
    values = ("sales", "total_quantity", "total_revenue")
    latest = spark.read.schema(REPORT_SCHEMA).parquet(report).groupBy("store_id", "hour_start").agg(
        F.max_by(F.struct(*values), "batch_id").alias("latest")
    )
    return latest.select("store_id", "hour_start", "latest.*")
