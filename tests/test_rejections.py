"""Rejected and curated rows together are the input; merged stores keep all sales."""

from collections import Counter
from datetime import datetime, timezone

from tillwright.plans.batch_sales import clean_batch_sales
from tillwright.plans.registrations import merged_stores, surviving_ids
from tillwright.plans.rejections import _repeated, rejected
from tillwright.schemas import CSV_SALE_COLUMNS

# Made-up lines: three equal outliers, a repeated sale and invalid keys.
LINES = [("2025-01-01", str(k % 4), "AAA-001", str(10 + k % 3), f"{20 + k}.00") for k in range(12)] + [
    *[("2025-01-02", "1", "AAA-001", "900", "20.00")] * 3, *[("2025-01-03", "2", "AAA-001", "11", "25.5")] * 2,
    ("2025-01-03", "2", "AAA-001", "11", "9999.99"),
    *[("2025-01-01", "STORE_ERROR", "None", "1", None)] * 2, (None, "3", "", "11", "21.00"),
]


def test_each_dropped_row_has_its_first_reason(spark):
    raw = spark.createDataFrame(LINES, ", ".join(f"{c} string" for c in CSV_SALE_COLUMNS))
    run = clean_batch_sales(raw, datetime(2026, 1, 1, tzinfo=timezone.utc), exact=True)
    rows = rejected(run).collect()
    assert Counter(r.reason for r in rows) == {"repeat": 3, "quantity": 1, "revenue": 1, "store": 2, "product": 1}
    assert len(rows) + run.kept.count() == len(LINES)
    (product,) = (r for r in rows if r.reason == "product")
    assert (str(product.sale_ts), product.store_id, product.product_id, product.was_repaired) == ("2025-01-01 00:00:00", 3, None, True)


def test_rows_repeated_in_blocks(spark):
    from pyspark.sql import functions as F

    rows = spark.createDataFrame([(0,), (1,), (10_000,), (10_001,), (25_000,)], "n long")
    assert {r.n: r["count"] for r in _repeated(rows, F.col("n")).groupBy("n").count().collect()} == {1: 1, 10_000: 10_000, 10_001: 10_001, 25_000: 25_000}


def test_registrations_add_up(spark):
    stores = spark.createDataFrame(
        [(5, "Núñez", "A", "(1,1)", False), (2, "Núñez", "A", "(1,1)", False), (1, "Núñez", "A", "(1,1)", True), (7, "NÚÑEZ", "A", "(1,1)", False)],
        "store_id long, store_name string, location string, coordinates string, was_repaired boolean")
    sales = spark.createDataFrame([(5, 2, 1.5), (5, 2, 1.5), (2, 1, 1.0), (1, 4, 9.0), (99, 1, 1.0)], "store_id long, quantity long, revenue double")
    ids = surviving_ids(stores)
    assert {tuple(r) for r in ids.collect()} == {(5, 2), (2, 2), (1, 1), (7, 7)}
    found = {r.store_id: (r.registrations, r.sales, r.total_quantity, float(r.total_revenue)) for r in merged_stores(sales.withColumn("revenue", sales.revenue.cast("decimal(18,2)")), stores, ids).collect()}
    assert found == {2: (2, 3, 5, 4.0), 1: (1, 1, 4, 9.0), 7: (1, 0, 0, 0.0)}
