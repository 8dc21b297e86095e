"""Hourly sales of every store from the sales topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwright.plans.stream_sales import TYPED_STREAM_SALES_SQL
from tillwright.plans.tables import stream_glob
from tillwright.session import fresh_path
from tillwright.streaming.ingest import read_messages, run_checkpointed
from tillwright.streaming.live_totals import keep_totals, read_totals


def live_store_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the dumped topic as a stream until caught up, keeping the report up to date, and
    return the report. Run again from its checkpoint, the query finds nothing new to count."""
    report, checkpoint = fresh_path(spark, "store-hours"), fresh_path(spark, "checkpoint")
    for _ in range(2):
        records = read_messages(spark, "parquet", stream_glob(tables_dir, "sale_messages"))
        run_checkpointed(keep_totals(records, report, checkpoint, available_now=True))
    return read_totals(spark, report)


# DuckDB SQL stating the same rules over the whole topic at once.
LIVE_STORE_SALES_SQL = f"""
SELECT store_id, epoch_ms(sale_millis - sale_millis % 3600000) AS hour_start, count(*) AS sales,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity, CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,2)) AS total_revenue
FROM (SELECT DISTINCT * FROM ({TYPED_STREAM_SALES_SQL}) t WHERE sale_millis IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL) s
GROUP BY ALL
"""
