"""Declared schemas at every boundary, so no reader has to infer one."""

from __future__ import annotations

from pyspark.sql import types as T

# The batch sale CSV drop: a headered file, every column read as text.
CSV_SALE_COLUMNS = ("date", "store_ID", "product_ID", "quantity_Sold", "revenue")
CSV_SALE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in CSV_SALE_COLUMNS])

# One record of the sales topic, as a message-topic source delivers it.
TOPIC_RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# The JSON object in a sale message value. The time stays text: it is validated later.
SALE_MESSAGE_SCHEMA = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("quantity_sold", T.LongType()),
    T.StructField("revenue", T.DoubleType()),
])
LANDED_SALE_COLUMNS = tuple(f.name for f in SALE_MESSAGE_SCHEMA.fields)

# The store table of the operational database.
STORE_ROW_COLUMNS = ("store_id", "store_name", "location", "demographics")
STORE_ROW_SCHEMA = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("demographics", T.StringType()),
])
# The store snapshot in the raw zone: headered CSV, every column as text.
STORE_SNAPSHOT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in STORE_ROW_COLUMNS])

# Curated tables.
CLEAN_SALES_SCHEMA = T.StructType([
    T.StructField("sale_ts", T.TimestampType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("revenue", T.DecimalType(18, 2)),
    T.StructField("was_repaired", T.BooleanType()),
    T.StructField("loaded_at", T.TimestampType()),
])
CLEAN_STORES_SCHEMA = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("coordinates", T.StringType()),
    T.StructField("was_repaired", T.BooleanType()),
    T.StructField("loaded_at", T.TimestampType()),
])
