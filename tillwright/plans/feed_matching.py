"""Sales that arrived by both feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.functions.calendar import day_of

_SAME = ("store_id", "product_id", "quantity", "revenue")


def _paired(batch: DataFrame, stream: DataFrame, later: int) -> DataFrame:
    """Pair equal sales one to one, the batch sale dated ``later`` days after the stream sale, the
    earliest stream sales first; sales without a partner keep a null in its place."""
    def numbered(df: DataFrame, day: Column, order: str) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*_SAME, "_day").orderBy(order))
        return df.withColumn("_day", day).withColumn("_place", place)

    on = [*_SAME, "_day", "_place"]
    left = numbered(batch, F.date_sub("batch_date", later), "batch_date")
    return left.join(numbered(stream, day_of("stream_ts"), "stream_ts"), on, "full").select(*_SAME, "batch_date", "stream_ts")


def match_feeds(batch: DataFrame, stream: DataFrame) -> DataFrame:
    """``(store_id, product_id, quantity, revenue, batch_date, stream_ts)``: a row per pair of a batch
    and a stream sale that are the same sale, and one per sale that only one feed has.

    Both take curated sales. Equal sales pair if the batch dates them on the stream sale's UTC day, or
    else on the next. No sale is in two pairs. Repaired sales pair with none, as filled values prove
    nothing.
    """
    dated = batch.select(*_SAME, day_of("sale_ts").alias("batch_date"), "was_repaired")
    timed = stream.select(*_SAME, F.col("sale_ts").alias("stream_ts"), "was_repaired")
    same_day = _paired(dated.where("not was_repaired"), timed.where("not was_repaired"), 0)
    alone = same_day.where("batch_date is null or stream_ts is null")
    next_day = _paired(
        alone.where("batch_date is not null").drop("stream_ts"), alone.where("stream_ts is not null").drop("batch_date"), 1
    )
    repaired = dated.where("was_repaired").drop("was_repaired").unionByName(timed.where("was_repaired").drop("was_repaired"), allowMissingColumns=True)
    return same_day.where("batch_date is not null and stream_ts is not null").unionByName(next_day).unionByName(repaired)
