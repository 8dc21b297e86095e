"""Cleaning drop by drop gives what fitting on all lines gives."""

import os
from datetime import datetime, timezone

from pyspark.sql import functions as F

from tillwright.operators.cleaning import keep_inside, measure_fences
from tillwright.plans.batch_sales import clean_batch_sales
from tillwright.plans.sales_drops import add_sales_drop, read_sales_drops
from tillwright.plans.tables import read_table

LOADED = datetime(2026, 1, 1, tzinfo=timezone.utc)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_two_drops(spark, data_dir, scratch):
    lines = read_table(spark, os.path.join(data_dir, "sf0.001"), "csv_sale_rows")
    first = F.coalesce(F.col("date") < "2025-02-01", F.lit(False))
    one, two, base = lines.where(first), lines.where(~first), f"{scratch}/drops"
    add_sales_drop(one, base, 1, LOADED)
    add_sales_drop(two, base, 2, LOADED)
    add_sales_drop(two, base, 2, LOADED)  # changes nothing
    found = read_sales_drops(spark, base)
    alone = clean_batch_sales(one, LOADED, exact=True)
    assert _rows(found.where("drop_id = 1").drop("drop_id")) == _rows(alone.kept)
    # The second drop has the fills of all lines, and fences over what both drops had before theirs.
    everything = clean_batch_sales(lines, LOADED, exact=True)
    fills = spark.range(1).select(*[v.alias(c) for c, v in everything.fills.items()]).first()
    typed = clean_batch_sales(two, LOADED, exact=True).typed
    flagged = typed.withColumn("was_repaired", F.expr("sale_date is null or quantity is null or revenue is null"))
    filled = flagged.fillna({"quantity": fills.quantity}).select(
        F.coalesce("sale_date", F.lit(fills.sale_date)).cast("timestamp").alias("sale_ts"), "store_id", "product_id", "quantity",
        F.coalesce("revenue", F.lit(fills.revenue)).cast("decimal(18,2)").alias("revenue"), "was_repaired", F.lit(LOADED).alias("loaded_at"))
    second = filled.where("store_id is not null and product_id is not null").distinct()
    fences = measure_fences(alone.distinct.unionByName(second), ["quantity", "revenue"], exact=True)
    assert _rows(found.where("drop_id = 2").drop("drop_id")) == _rows(keep_inside(second, fences))


def test_empty_drops(spark, data_dir, scratch):
    lines = read_table(spark, os.path.join(data_dir, "sf0.001"), "csv_sale_rows")
    add_sales_drop(lines.limit(0), f"{scratch}/drops-empty", 0, LOADED)
    assert read_sales_drops(spark, f"{scratch}/drops-empty").count() == 0
    add_sales_drop(lines, f"{scratch}/drops-empty", 1, LOADED)
    assert _rows(read_sales_drops(spark, f"{scratch}/drops-empty").drop("drop_id")) == _rows(clean_batch_sales(lines, LOADED, exact=True).kept)
