"""Cell-level rules: validation, typed parsing, time buckets and positions."""

from datetime import date, datetime
from decimal import Decimal

from tillwright.functions.calendar import day_of, season_of, week_of
from tillwright.functions.geo import parse_coordinates, region_of
from tillwright.plans.batch_sales import type_batch_sales
from tillwright.sources.topic import decode_sale_values


def test_batch_cells_junk_and_edges(spark):
    lines = [
        ("2025-02-30", " abc", " p ", " NaN", " $45.00 "),
        ("25/03/2025", " 1e2", " none", " 12.5", " 12,50 "),
        ("2025-3-7", " 7 ", " AAA-001", " -3", " -0.0 "),
        (" 2024-02-29 ", "  ", "STORE_ERROR", " inf", " 1e3 "),
        ("None", " None", " None", " ", "0012.10"),
        (None, None, None, None, None),
    ]
    raw = spark.createDataFrame(lines, "date string, store_ID string, product_ID string, "
                                       "quantity_Sold string, revenue string")
    rows = type_batch_sales(raw).collect()
    assert tuple(rows[0]) == (None, None, "p", None, None)
    assert tuple(rows[1]) == (None, None, "none", None, None)
    assert tuple(rows[2]) == (None, 7, "AAA-001", -3, Decimal("0.00"))
    assert tuple(rows[3]) == (date(2024, 2, 29), None, None, None, None)
    assert tuple(rows[4]) == (None, None, None, None, Decimal("12.10"))
    assert tuple(rows[5]) == (None,) * 5


def test_message_decoding(spark):
    # Made-up message values, including broken ones.
    values = [
        '{"timestamp": 1704544465103, "store_id": "17", "product_id": "A", "quantity_sold": 3, "revenue": "NaN"}',
        '{"timestamp": 1704544465103, "store_id": 7.5, "channel": "web", "quantity_sold": 2, "revenue": 2.675}',
        '{"timestamp": 1704544465103, "store_id": 3, "product_id": 12, "quantity_sold": true}',
        '{"timestamp": 17045, "store_id": 1, "prod', "", "ping", "null", "{}", "<heartbeat/>",
    ]
    df = spark.createDataFrame([(v.encode(),) for v in values], "value binary")
    rows = decode_sale_values(df).collect()
    assert tuple(rows[0]) == ("1704544465103", None, "A", 3, None)
    assert tuple(rows[1]) == ("1704544465103", None, None, 2, 2.675)
    assert tuple(rows[2]) == ("1704544465103", 3, None, None, None)
    for r in rows[3:]:
        assert tuple(r) == (None,) * 5


def test_calendar_buckets_are_utc(spark):
    df = spark.createDataFrame([(datetime(2024, 12, 30, 23, 59, 59),), (None,)], "ts timestamp")
    rows = df.select(day_of("ts").alias("d"), week_of("ts").alias("w"), season_of("ts").alias("s")).collect()
    assert tuple(rows[0]) == (date(2024, 12, 30), 1, "Invierno")
    assert tuple(rows[1]) == (None, None, "Invierno")


def test_positions_and_boxes(spark):
    df = spark.createDataFrame([("(83.9,-100.0)",), ("(-0.5,20.0)",), ("(24.9 -7.5)",),
                                ("( 32.2 , 147.3 )",), ("(10.0,-70.0)",), (None,)], "c string")
    pos = parse_coordinates("c")
    rows = df.select(pos["latitude"].alias("la"), pos["longitude"].alias("lo"),
                     region_of(pos["latitude"], pos["longitude"], "degree").alias("deg"),
                     region_of(pos["latitude"], pos["longitude"], "exact").alias("ex")).collect()
    assert tuple(rows[0]) == (83.9, -100.0, "North America", "Unknown")
    assert tuple(rows[1]) == (-0.5, 20.0, "Africa", "Africa")
    assert tuple(rows[2]) == (None, None, "Unknown", "Unknown")
    assert (rows[3].la, rows[3].lo) == (32.2, 147.3)
    assert rows[4].deg == "North America"
    assert tuple(rows[5]) == (None, None, "Unknown", "Unknown")
