"""Properties of the cleaning runs on the smallest tables."""

import os

from pyspark.sql import functions as F

from tillwright.functions.validity import BATCH_SALE_TOKENS, STREAM_SALE_TOKENS
from tillwright.plans.batch_sales import clean_batch_sales, type_batch_sales
from tillwright.plans.tables import REPORT_LOAD_TIME, read_table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_no_placeholder_survives_and_untouched_rows_keep_their_values(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    raw = read_table(spark, tables, "csv_sale_rows")
    run = clean_batch_sales(raw, REPORT_LOAD_TIME, exact=True)
    kept = run.kept
    tokens = set(BATCH_SALE_TOKENS) | set(STREAM_SALE_TOKENS) | {"None", ""}
    assert kept.where(F.col("product_id").isin(*tokens)).count() == 0
    assert kept.where(F.col("store_id").isNull() | F.col("sale_ts").isNull()).count() == 0
    typed = type_batch_sales(raw).select(
        F.timestamp_seconds(F.unix_date("sale_date").cast("bigint") * 86400).alias("sale_ts"),
        "store_id", "product_id", "quantity", "revenue")
    untouched = kept.where(~F.col("was_repaired")).select("sale_ts", "store_id", "product_id", "quantity", "revenue")
    assert untouched.exceptAll(typed).count() == 0


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    raw = read_table(spark, tables, "csv_sale_rows")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        outputs = []
        for width in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", width)
            outputs.append(_rows(clean_batch_sales(raw.repartition(int(width)), REPORT_LOAD_TIME, exact=True).kept))
        assert outputs[0] == outputs[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
