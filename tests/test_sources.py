"""Raw-zone sources and sinks: round trips keep every row."""

import os

import pytest
from pyspark.sql import functions as F

from tillwright.sources.topic import decode_sale_values
from tillwright.schemas import CSV_SALE_SCHEMA, SALE_MESSAGE_SCHEMA
from tillwright.functions.parsing import parse_epoch_millis_text
from tillwright.sources.database import snapshot_table, split_predicates
from tillwright.sources.files import compact_files, describe_dataset, land_csv, read_csv, read_json, write_json


def test_land_csv_trims_and_keeps_rows(spark, scratch):
    # Made-up CSV lines, one repeated, with padding, blanks and a comma inside a value.
    lines = [("2025-01-01", " 7", " AAA-001", " 3", " 12,50 "), ("2025-01-01", " 7", " AAA-001", " 3", " 12,50 "),
             (None, "  ", " None", " QUANTITY_ERROR", "  ")]
    raw = spark.createDataFrame(lines, CSV_SALE_SCHEMA)
    dst = land_csv(raw, os.path.join(scratch, "csv"))
    back = read_csv(spark, dst, CSV_SALE_SCHEMA).collect()
    assert sorted(tuple(r) for r in back if r.date) == [("2025-01-01", "7", "AAA-001", "3", "12,50")] * 2
    assert [tuple(r) for r in back if not r.date] == [(None, None, "None", "QUANTITY_ERROR", None)]


def test_compaction_writes_the_requested_files(spark, scratch):
    src, dst = os.path.join(scratch, "json-in"), os.path.join(scratch, "json-out")
    rows = [("1", 1, "A", 2, 3.5), ("1", 1, "A", 2, 3.5), (None, None, None, None, None)] * 20
    write_json(spark.createDataFrame(rows, SALE_MESSAGE_SCHEMA).repartition(7), src)
    compact_files(spark, src, dst, files=3, schema=SALE_MESSAGE_SCHEMA)
    parts = [f for f in os.listdir(dst) if f.startswith("part-")]
    assert len(parts) == 3
    assert all(not f.endswith(".gz") for f in parts)
    back = read_json(spark, dst, SALE_MESSAGE_SCHEMA)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


@pytest.mark.parametrize("bounds", [(10, 50, 4), (1, 2, 4), (1, 3, 8), (5, 5, 3)])
def test_split_reads_cover_every_row_once(spark, bounds):
    table = spark.range(-5, 120).select(F.col("id").alias("store_id")).union(
        spark.createDataFrame([(None,)], "store_id bigint"))
    hits = sum((F.coalesce(F.expr(p), F.lit(False)).cast("int") for p in split_predicates("store_id", *bounds)), F.lit(0))
    assert table.where(hits != 1).isEmpty()


def test_snapshot_keeps_line_breaks(spark, scratch):
    # A made-up store whose name holds a line break.
    table = spark.createDataFrame([(1, "Two\nlines", "x"), (2, "One", None)], "store_id long, store_name string, location string")
    dst = snapshot_table(table, f"{scratch}/line-breaks")
    back = read_csv(spark, dst, multi_line=True)
    assert sorted(map(tuple, back.collect())) == [("1", "Two\nlines", "x"), ("2", "One", None)]


def test_only_one_json_object_is_a_message(spark):
    # Made-up values: one message, then text that is not one JSON object.
    values = ['{"timestamp": 1, "product_id": "A"}', "{'timestamp': 1}", '{"timestamp": 1} junk', '{"timestamp": 1} {"timestamp": 2}',
              '{"timestamp": 1}, {"timestamp": 2}', '{"revenue": NaN}', "ping", "", None]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value string")
    got = {r[0]: tuple(r)[1:] for r in decode_sale_values(rows, keep=("i",)).collect()}
    assert got[0] == ("1", None, "A", None, None)
    assert all(got[i] == (None,) * 5 for i in range(1, len(values)))


def test_sale_times_after_the_year_9999_are_kept(spark):
    rows = spark.createDataFrame([("253402300800000",), ("9" * 18,)], "t string")
    assert [r[0] for r in rows.select(parse_epoch_millis_text("t")).collect()] == [253402300800000, None]


def test_describe_dataset(spark):
    df = spark.createDataFrame([("a", 1)] * 4, "x string, y bigint")
    rows = describe_dataset(df).collect()
    assert [tuple(r) for r in rows] == [("x", 1, "string", 4), ("y", 2, "bigint", 4)]
