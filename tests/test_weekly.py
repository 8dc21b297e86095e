"""Weekly comparisons and forecasts."""

import os
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillwright.operators import relational
from tillwright.plans.model import unified_sales
from tillwright.plans.weekly import demand_forecast, product_demand_forecast, week_over_week


def _sales(spark, rows):
    # Made-up sales: (product, store, day, quantity, revenue).
    shaped = [(p, s, datetime(*d, 13), q, Decimal(r)) for p, s, d, q, r in rows]
    return spark.createDataFrame(shaped, "product_id string, store_id long, sale_ts timestamp, quantity long, revenue decimal(18,2)")


def test_gaps_first_weeks_and_the_week_not_over(spark):
    sales = _sales(spark, [
        ("A", 1, (2024, 12, 30), 1, "10.00"), ("A", 1, (2025, 1, 5), 1, "10.00"), ("A", 1, (2025, 1, 21), 1, "5.00"),
        ("A", 2, (2025, 1, 13), 1, "8.00"), ("A", 2, (2025, 1, 21), 1, "2.00"),
    ])
    found = {(r.store_id, str(r.week_start)): (float(r.revenue), None if r.previous_revenue is None else float(r.previous_revenue), r.change)
             for r in week_over_week(sales).collect()}
    assert found == {
        (1, "2024-12-30"): (20.0, None, None), (1, "2025-01-06"): (0.0, 20.0, -1.0), (1, "2025-01-20"): (5.0, 0.0, None),
        (2, "2025-01-13"): (8.0, None, None), (2, "2025-01-20"): (2.0, 8.0, None),
    }
    assert week_over_week(sales.limit(0)).count() == 0


def test_forecast_is_no_worse_than_simple_ones(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    units = defaultdict(int)
    for r in unified_sales(spark, tables).where("not was_repaired").select("product_id", "sale_ts", "quantity").collect():
        day = r.sale_ts.date()
        units[r.product_id, day - timedelta(days=day.weekday())] += r.quantity
    rows = product_demand_forecast(spark, tables).collect()
    assert len(rows) == 8 * len({p for p, _ in units}) and all(r.forecast_units >= 0 for r in rows)
    tested = [r for r in rows if r.units is not None]
    first = min(r.week_start for r in tested)
    assert first == date(2025, 12, 1) and all(r.units == units.get((r.product_id, r.week_start), 0) for r in tested)

    def error(forecast):
        return (sum((r.units - forecast(r)) ** 2 for r in tested) / len(tested)) ** 0.5

    recent = error(lambda r: sum(units.get((r.product_id, first - timedelta(weeks=k)), 0) for k in range(1, 9)) / 8)
    year_before = error(lambda r: units.get((r.product_id, r.week_start - timedelta(weeks=52)), 0))
    assert error(lambda r: r.forecast_units) <= min(recent, year_before)


def test_forecast_without_a_year_of_sales(spark):
    weeks = [(2025, 3, 3), (2025, 3, 10), (2025, 3, 17), (2025, 3, 24), (2025, 3, 31), (2025, 4, 7)]
    sales = _sales(spark, [("A", 1, d, 8, "1.00") for d in weeks] + [("new", 1, (2025, 4, 13), 8, "1.00")])
    found = {(r.product_id, str(r.week_start)): (r.units, r.forecast_units) for r in demand_forecast(sales).collect()}
    assert len(found) == 16
    assert found["A", "2025-04-07"] == (8, pytest.approx(2.0)) and found["new", "2025-04-07"] == (8, 0.0)
    assert found["A", "2025-04-14"] == (None, pytest.approx(6.0)) and found["new", "2025-05-05"] == (None, pytest.approx(1.0))
    assert demand_forecast(sales.limit(0)).count() == 0


def test_forecast_deals_products_out_once(spark, monkeypatch):
    monkeypatch.setattr(relational, "ROWS_DEALT", 50)
    sales = _sales(spark, [(f"P{k}", 1, (2025, 3, 3 + k % 28), 2, "1.00") for k in range(400)])
    found = demand_forecast(sales)
    assert found.count() == 8 * 400 and found.agg(F.sum("units")).first()[0] == 800
    in_tasks = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert len(in_tasks) == 8 and max(in_tasks) < 8 * 100
