"""Plan shape and cross-report laws on the smallest tables."""

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from tillwright.plans import model, reports


@pytest.fixture(scope="module")
def curated(spark, data_dir):
    return model.curate(spark, os.path.join(data_dir, "sf0.001"))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_plans(curated):
    for df in (curated.sales, reports.top_stores(curated.sales, curated.stores),
               reports.revenue_by_continent_df(curated.sales, curated.stores)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_date_filter_reaches_the_scan(curated):
    df = reports.units_on_date(curated.sales, date(2025, 3, 25))
    df.collect()
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(sale_ts), EqualTo(sale_ts" in plan


def test_time_reports_add_up(curated):
    s, st = curated.sales, curated.stores
    totals = [
        f(s, st).agg(F.sum("total_revenue"), F.sum("total_quantity_sold")).first()
        for f in (reports.sales_by_day_df, reports.sales_by_week_df, reports.sales_by_month_df,
                  reports.sales_by_season_df, reports.store_daily_revenue_df)
    ]
    assert len({tuple(t) for t in totals}) == 1
    enriched = model.enrich_sales(s, st).agg(F.sum("revenue"), F.sum("quantity")).first()
    assert tuple(enriched) == tuple(totals[0])


def test_rank_one_is_top_stores(curated):
    s, st = curated.sales, curated.stores
    ranked = {r.store_id for r in reports.store_revenue_totals(s, st).where("revenue_rank = 1").collect()}
    top = {r.store_id for r in reports.top_stores(s, st).collect()}
    assert ranked == top and top


def test_orphans_complete_the_sales(curated):
    s, st = curated.sales, curated.stores
    known = model.enrich_sales(s, st).count()
    orphans = reports.orphan_store_sales_df(s, st).agg(F.sum("sales")).first()[0]
    assert known + orphans == s.count()


def test_continent_laws(curated):
    s, st = curated.sales, curated.stores
    deg = reports.revenue_by_continent_df(s, st, "degree").agg(F.sum("total_revenue")).first()[0]
    exact = reports.revenue_by_continent_df(s, st, "exact").agg(F.sum("total_revenue")).first()[0]
    by_season = reports.revenue_by_continent_and_season_df(s, st).agg(F.sum("total_revenue")).first()[0]
    assert deg == exact == by_season


def test_product_ranking_and_repair_rates(curated):
    s = curated.sales
    ranking = reports.product_revenue_ranking_df(s).collect()
    totals = sorted((r.total_revenue for r in ranking), reverse=True)
    for r in ranking:
        assert r.revenue_rank == 1 + sum(1 for t in totals if t > r.total_revenue)
    rates = reports.store_repair_rate_df(curated.batch.kept, curated.stream.kept)
    agg = rates.agg(F.sum("sales"), F.sum("repaired_sales")).first()
    assert agg[0] == s.count()
    assert agg[1] == s.where("was_repaired").count()


def test_curated_tables_have_the_declared_schemas(curated):
    from tillwright.schemas import CLEAN_SALES_SCHEMA, CLEAN_STORES_SCHEMA

    def shape(schema):
        return [(f.name, f.dataType.simpleString()) for f in schema.fields]

    assert shape(curated.batch.kept.schema) == shape(CLEAN_SALES_SCHEMA)
    assert shape(curated.stream.kept.schema) == shape(CLEAN_SALES_SCHEMA)
    assert shape(curated.stores.schema) == shape(CLEAN_STORES_SCHEMA)


def test_a_store_report_cleans_stores_only(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    curated = model.Curated(spark, tables, model.REPORT_LOAD_TIME, exact=True)
    assert curated.stores.count() > 0
    assert set(curated._runs) == {"stores"}
