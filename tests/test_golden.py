"""A small hand-checked case pinning down step order, ties, truncation and orphans.

All rows here are made up for the test."""

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest

from tillwright.plans import reports
from tillwright.plans.batch_sales import clean_batch_sales
from tillwright.plans.model import union_sales
from tillwright.plans.stores import clean_stores
from tillwright.plans.stream_sales import clean_stream_sales
from tillwright.sources.topic import decode_sale_values

LOADED = datetime(2026, 1, 1, tzinfo=timezone.utc)

# The CSV drop as a headered read returns it: comma + space separators, a trailing space.
CSV_LINES = [
    ("2025-03-25", " 1", " AAA-001", " 10", " 100.00 "),
    ("2025-03-25", " 1", " AAA-001", " 10", " 100.00 "),
    ("2025-03-25", " 2", " BBB-002", " 20", " 200.00 "),
    ("DATE_ERROR", " 2", " BBB-002", " 12", " 120.00 "),
    ("2025-06-01", " 3", " CCC-003", " None", " 150.00 "),
    ("2025-09-15", " 1", " AAA-001", " 14", " REVENUE_ERROR "),
    ("2025-12-30", " 3", " CCC-003", " 16", " 160.00 "),
    ("2025-01-02", " STORE_ERROR", " AAA-001", " 43", " 130.00 "),
    ("2025-01-02", " 2", " ", " 11", " 110.00 "),
    ("2025-01-02", " 2", " DDD-004", " 13", " 1000.00 "),
    ("2025-01-02", " 9", " DDD-004", " 18", " 180.00 "),
]
MESSAGES = [
    '{"timestamp":1742900000123,"store_id":2,"product_id":"BBB-002","quantity_sold":1,"revenue":5.0}',
    '{"timestamp":1742900001123,"store_id":3,"product_id":"CCC-003","quantity_sold":"QUANTITY_ERROR","revenue":7.0}',
    '{"timestamp":1742900002123,"store_id":"","product_id":"AAA-001","quantity_sold":4,"revenue":6.0}',
    '{"timestamp":1742900003123,"store_id":1,"product_id":"PRODUCT_ERROR","quantity_sold":3,"revenue":null}',
]
STORES = [
    (1, "Acme", "1 Main St", "(40.4,-3.7)"),
    (2, "Acme", "LOCATION_ERROR", "(10.0,-70.0)"),
    (3, "None", "9 Oak Ave", "(83.9,-100.0)"),
    (4, "Bolt", "1 Main St", "(40.4,-3.7)"),
    (5, "Core", "5 Elm Rd", None),
]


@pytest.fixture(scope="module")
def runs(spark):
    raw = spark.createDataFrame(CSV_LINES, "date string, store_ID string, product_ID string, "
                                           "quantity_Sold string, revenue string")
    records = spark.createDataFrame([(m.encode(),) for m in MESSAGES], "value binary")
    stores = spark.createDataFrame(STORES, "store_id bigint, store_name string, location string, "
                                           "demographics string")
    batch = clean_batch_sales(raw, LOADED, exact=True)
    stream = clean_stream_sales(decode_sale_values(records), LOADED, exact=True)
    store_run = clean_stores(stores, LOADED)
    return batch, stream, store_run


@pytest.fixture(scope="module")
def model(runs):
    batch, stream, store_run = runs
    return union_sales(batch.kept, stream.kept), store_run.kept


def _scalar(spark, col):
    return spark.range(1).select(col.alias("v")).first()["v"]


def test_batch_fills_and_fences(spark, runs):
    batch = runs[0]
    assert _scalar(spark, batch.fills["sale_date"]) == date(2025, 1, 2)
    assert _scalar(spark, batch.fills["quantity"]) == 16
    assert _scalar(spark, batch.fills["revenue"]) == Decimal("225.00")
    q = batch.fences["quantity"]
    r = batch.fences["revenue"]
    assert (_scalar(spark, q[2]), _scalar(spark, q[3])) == (Decimal("6.000"), Decimal("22.000"))
    assert (_scalar(spark, r[2]), _scalar(spark, r[3])) == (Decimal("0.000"), Decimal("320.000"))


def test_batch_step_counts(runs):
    batch = runs[0]
    assert batch.typed.count() == 11
    assert batch.keyed.count() == 9
    assert batch.distinct.count() == 8
    assert batch.kept.count() == 7
    assert batch.kept.where("was_repaired").count() == 3


def test_stream_keeps_neighbours_of_a_bad_field(runs):
    rows = sorted(runs[1].kept.collect(), key=lambda r: r.sale_ts)
    assert len(rows) == 2
    assert (rows[0].quantity, rows[0].was_repaired) == (1, False)
    assert (rows[1].quantity, rows[1].was_repaired, rows[1].revenue) == (2, True, Decimal("7.00"))
    assert rows[0].sale_ts == datetime(2025, 3, 25, 10, 53, 20, 123000)


def test_store_fills_are_per_column(runs):
    rows = {r.store_id: r for r in runs[2].kept.collect()}
    assert len(rows) == 5
    assert sorted(k for k, r in rows.items() if r.was_repaired) == [2, 3, 5]
    assert rows[2].location == "1 Main St"
    assert rows[3].store_name == "Acme"
    assert rows[5].coordinates == "(40.4,-3.7)"


def test_top_stores_keeps_ties(model):
    sales, stores = model
    rows = reports.top_stores(sales, stores).collect()
    assert sorted((r.store_id, r.total_revenue) for r in rows) == [(1, Decimal("325.00")), (2, Decimal("325.00"))]
    assert rows[0].store_loaded_at == datetime(2026, 1, 1)


def test_units_on_date_instant_and_day(model):
    sales, _ = model
    assert [r.total_sold for r in reports.units_on_date(sales, date(2025, 3, 25), "instant").collect()] == [30]
    assert [r.total_sold for r in reports.units_on_date(sales, date(2025, 3, 25), "day").collect()] == [33]
    assert reports.units_on_date(sales, date(2024, 1, 15), "instant").count() == 0


def test_top_products_expands_to_sales(model):
    sales, _ = model
    rows = reports.top_products(sales).collect()
    assert {(r.product_id, r.total_sold) for r in rows} == {("CCC-003", 34)}
    assert len(rows) == 3
    assert sum(r.quantity for r in rows) == 34


def _pairs(df, key):
    return {r[key]: (r.total_revenue, r.total_quantity_sold) for r in df.collect()}


def test_time_reports(model):
    sales, stores = model
    d = Decimal
    assert _pairs(reports.sales_by_day_df(sales, stores), "date_only") == {
        date(2025, 1, 2): (d("120.00"), 12), date(2025, 3, 25): (d("312.00"), 33),
        date(2025, 6, 1): (d("150.00"), 16), date(2025, 9, 15): (d("225.00"), 14),
        date(2025, 12, 30): (d("160.00"), 16),
    }
    assert _pairs(reports.sales_by_week_df(sales, stores), "week_of_year") == {
        1: (d("280.00"), 28), 13: (d("312.00"), 33), 22: (d("150.00"), 16), 38: (d("225.00"), 14),
    }
    assert _pairs(reports.sales_by_month_df(sales, stores), "month") == {
        1: (d("120.00"), 12), 3: (d("312.00"), 33), 6: (d("150.00"), 16), 9: (d("225.00"), 14),
        12: (d("160.00"), 16),
    }
    assert _pairs(reports.sales_by_season_df(sales, stores), "season") == {
        "Invierno": (d("280.00"), 28), "Primavera": (d("312.00"), 33), "Verano": (d("150.00"), 16),
        "Otoño": (d("225.00"), 14),
    }


def test_geography_reports(model):
    sales, stores = model
    loc = reports.revenue_by_location_df(sales, stores).collect()
    assert [(r.location, r.total_revenue) for r in loc] == [("1 Main St", Decimal("650.00")),
                                                           ("9 Oak Ave", Decimal("317.00"))]
    deg = reports.revenue_by_continent_df(sales, stores, "degree").collect()
    assert [(r.continent, r.total_revenue) for r in deg] == [("North America", Decimal("642.00")),
                                                            ("Europe", Decimal("325.00"))]
    exact = reports.revenue_by_continent_df(sales, stores, "exact").collect()
    assert [(r.continent, r.total_revenue) for r in exact] == [
        ("Unknown", Decimal("317.00")), ("North America", Decimal("325.00")), ("Europe", Decimal("325.00"))]


def test_orphans_and_ranks(model):
    sales, stores = model
    orphans = reports.orphan_store_sales_df(sales, stores).collect()
    assert [(r.store_id, r.sales, r.total_quantity, r.total_revenue) for r in orphans] == [
        (9, 1, 18, Decimal("180.00"))]
    ranks = {r.store_id: r.revenue_rank for r in reports.store_revenue_totals(sales, stores).collect()}
    assert ranks == {1: 1, 2: 1, 3: 3}


def test_top_locations_lists_every_store_there(model):
    sales, stores = model
    rows = reports.top_locations_df(sales, stores).collect()
    assert sorted(r.store_id for r in rows) == [1, 2, 4]
    assert {r.total_revenue for r in rows} == {Decimal("650.00")}
