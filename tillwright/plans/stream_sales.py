"""The streamed sales feed: sale messages decoded, validated and cleaned."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.parsing import from_epoch_millis, money_from_double, parse_epoch_millis_text
from tillwright.functions.validity import STREAM_SALE_TOKENS, is_valid
from tillwright.operators.cleaning import CleaningRun, clean_sales
from tillwright.plans.batch_sales import cleaning_sql
from tillwright.plans.tables import read_raw
from tillwright.sources.topic import decode_sale_values


def type_stream_sales(decoded: DataFrame) -> DataFrame:
    """Decoded messages (timestamp text, store_id, product_id, quantity_sold, revenue) to
    typed cells: ``sale_millis`` when the time is epoch-millisecond digits, ``product_id``
    unless empty, ``None`` or an error token, ``revenue`` rounded half-up to cents.
    Numeric fields are already null when the message sent anything but a number."""
    return decoded.select(
        parse_epoch_millis_text("timestamp").alias("sale_millis"),
        F.col("store_id").cast("bigint").alias("store_id"),
        F.when(is_valid("product_id", STREAM_SALE_TOKENS), F.col("product_id")).alias("product_id"),
        F.col("quantity_sold").cast("bigint").alias("quantity"),
        money_from_double("revenue").alias("revenue"),
    )


def clean_stream_sales(decoded: DataFrame, loaded_at: datetime | Column | None = None,
                       exact: bool = False, k: float | str | Decimal = "1.5", show: bool = False) -> CleaningRun:
    """Repair, deduplicate and de-outlier landed sale messages into curated sales. The
    time fill is the most frequent valid time (ties to the earliest); producer retries
    become equal rows and collapse in the dedup step."""
    typed = type_stream_sales(decoded)
    return clean_sales(typed, time_col="sale_millis", to_sale_ts=from_epoch_millis,
                       loaded_at=loaded_at, exact=exact, k=k, name="stream-sales", show=show)


# Queries over a folder of raw tables.

def decode_sale_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = read_raw(spark, tables_dir, "sale_messages")
    return decode_sale_values(records, keep=("partition", "offset"))


def decoded_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of the sales topic dump, decoded."""
    return decode_sale_values(read_raw(spark, tables_dir, "sale_messages"))


# DuckDB SQL stating the same rules, for the decoded and the cleaned stream sales over
# ``sale_messages``.
def _json_int(field: str) -> str:
    return (f"CASE WHEN json_type(j, '$.{field}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(CAST(json_extract(j, '$.{field}') AS VARCHAR) AS BIGINT) END")


DECODED_SALE_MESSAGES_SQL = f"""
SELECT "partition", "offset",
  CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' THEN json_extract_string(j, '$.timestamp')
       WHEN json_type(j, '$.timestamp') <> 'NULL' THEN CAST(json_extract(j, '$.timestamp') AS VARCHAR) END AS timestamp,
  {_json_int('store_id')} AS store_id,
  CASE WHEN json_type(j, '$.product_id') = 'VARCHAR' THEN json_extract_string(j, '$.product_id') END AS product_id,
  {_json_int('quantity_sold')} AS quantity_sold,
  CASE WHEN json_type(j, '$.revenue') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
       THEN CAST(json_extract(j, '$.revenue') AS DOUBLE) END AS revenue
FROM (SELECT "partition", "offset",
             CASE WHEN json_valid(t) THEN CASE WHEN json_type(t) = 'OBJECT' THEN t END END AS j
      FROM (SELECT *, decode(value) AS t FROM sale_messages) r) m
"""

TYPED_STREAM_SALES_SQL = f"""
SELECT CASE WHEN regexp_full_match(timestamp, '[0-9]+') AND length(timestamp) <= 18
            AND TRY_CAST(timestamp AS BIGINT) <= 9223372036854775 THEN TRY_CAST(timestamp AS BIGINT) END AS sale_millis,
       store_id,
       CASE WHEN product_id <> '' AND product_id NOT IN ('None', 'TIMESTAMP_ERROR', 'STORE_ERROR',
            'PRODUCT_ERROR', 'QUANTITY_ERROR', 'REVENUE_ERROR') THEN product_id END AS product_id,
       quantity_sold AS quantity,
       CASE WHEN isfinite(revenue) THEN TRY_CAST(CAST(revenue AS VARCHAR) AS DECIMAL(18,2)) END AS revenue
FROM ({DECODED_SALE_MESSAGES_SQL}) d
"""

CLEAN_STREAM_SALES_SQL = cleaning_sql(TYPED_STREAM_SALES_SQL, "sale_millis", "epoch_ms(t)")
