"""Generators: reproducible, at the source ranges and dirt rates."""

from pyspark.sql import functions as F

from tillwright.operators.generate import generate_sale_messages, generate_sales, generate_stores
from tillwright.plans.batch_sales import type_batch_sales
from tillwright.plans.generators import DIRTIED, inject_errors_query
from tillwright.plans.stores import type_store_snapshot
from tillwright.plans.stream_sales import type_stream_sales
from tillwright.sources.topic import decode_sale_values


def test_generated_sales_have_source_dirt_rates(spark):
    seeds = spark.range(20_000).withColumnRenamed("id", "k")
    raw = generate_sales(seeds, ["k"], seed=1)
    assert sorted(map(tuple, raw.collect())) == sorted(map(tuple, generate_sales(seeds, ["k"], seed=1).collect()))
    typed = type_batch_sales(raw).collect()
    n = len(typed)
    for i in range(5):
        invalid = sum(1 for r in typed if r[i] is None) / n
        assert 0.11 < invalid < 0.14
    valid = [r for r in typed if r.quantity is not None and r.revenue is not None]
    assert all(1 <= r.quantity <= 50 and 10 <= r.revenue <= 1000 for r in valid)


def test_generated_messages_decode(spark):
    seeds = spark.range(5_000).withColumnRenamed("id", "k")
    values = generate_sale_messages(seeds, ["k"], seed=2).select(F.col("value").cast("binary").alias("value"))
    typed = type_stream_sales(decode_sale_values(values)).collect()
    assert all(r.sale_millis is not None for r in typed)
    bad = sum(1 for r in typed if r.store_id is None) / len(typed)
    assert 0.11 < bad < 0.14


def test_generated_stores(spark):
    stores = generate_stores(spark.range(3_000).withColumnRenamed("id", "k"), "k", seed=3)
    typed = type_store_snapshot(stores).collect()
    assert len({r.store_id for r in typed}) == 3_000
    assert 0.11 < sum(1 for r in typed if r.demographics is None) / 3_000 < 0.14


def test_errors_are_injected_into_every_table(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    dirty = inject_errors_query(spark, tables)
    for name, (_, tokens) in DIRTIED.items():
        rows = dirty.where(F.col("source_table") == name)
        assert rows.count() == spark.read.parquet(f"{tables}/{name}.parquet").count()
        assert all(rows.where(F.col(column) == token).count() > 0 for column, token in tokens.items())
