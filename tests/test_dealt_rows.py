"""Rows that are hardly ever equal are dealt out before they are grouped, so no task holds them all."""

from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tillwright.operators import relational
from tillwright.operators.cleaning import refence
from tillwright.plans import jobs, reports
from tillwright.plans.audits import copies_of_lines
from tillwright.plans.batch_sales import clean_batch_sales
from tillwright.plans.rejections import rejected
from tillwright.schemas import CSV_SALE_COLUMNS, CSV_SALE_SCHEMA
from tillwright.session import workspace_dir
from tillwright.sources.files import land_csv

LOADED = datetime(2026, 1, 1, tzinfo=timezone.utc)
# Made-up lines: 400 sales, of which every tenth came twice.
LINES = [(f"2025-01-{1 + k % 28:02}", str(k % 50), f"AAA-{k:03}", str(10 + k % 7), f"{20 + k % 9}.00") for k in range(400)]
LINES += LINES[::10]


@pytest.fixture
def raw(spark, monkeypatch):
    monkeypatch.setattr(relational, "ROWS_DEALT", 55)
    return spark.createDataFrame(LINES, ", ".join(f"{c} string" for c in CSV_SALE_COLUMNS))


def _most_in_a_task(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_curated_sales(raw):
    run = clean_batch_sales(raw, LOADED, exact=True)
    assert run.distinct.count() == 400
    assert len(run.distinct.inputFiles()) == 8


def test_copies_of_lines(raw):
    found = copies_of_lines(raw)
    assert _most_in_a_task(found) < 110
    assert found.agg(F.count("*"), F.sum("copies")).first() == (400, 440)


def test_rejected_sales(raw):
    found = rejected(clean_batch_sales(raw, LOADED, exact=True))
    assert len(found.inputFiles()) == 8
    assert [tuple(r) for r in found.groupBy("reason").count().collect()] == [("repeat", 40)]


def _sales(raw):
    sales = clean_batch_sales(raw, LOADED, exact=True).kept
    return sales, raw.sparkSession.createDataFrame([(k,) for k in range(40)], "store_id long")


def test_store_days(raw):
    sales, stores = _sales(raw)
    found = reports.store_daily_revenue_df(sales, stores)
    assert _most_in_a_task(found) < 110
    units = sales.where("store_id < 40").agg(F.sum("quantity")).first()[0]
    assert found.agg(F.sum("total_quantity_sold")).first()[0] == units


def test_time_reports_share_one_join(raw):
    sales, stores = _sales(raw)
    found = jobs.time_analysis(sales, stores)
    assert len({tuple(df.inputFiles()) for df in found.values()}) == 1
    assert not set(found["sales_by_week"].inputFiles()) & set(sales.inputFiles())
    for name, df in found.items():
        alone = getattr(reports, f"{name}_df")(sales, stores)
        assert df.schema == alone.schema
        assert sorted(df.collect()) == sorted(alone.collect())


def _curated_folders(spark):
    root = workspace_dir(spark).removeprefix("file:")
    return {p.name for p in Path(root, "tillwright").glob("*-curated-*")}


def test_only_the_fences_asked_for_make_a_table(spark, raw):
    before = _curated_folders(spark)
    run = clean_batch_sales(raw, LOADED, exact=True)
    assert refence(run, exact=False).kept.count() == 400
    assert len(_curated_folders(spark) - before) == 1


def test_a_job_writes_its_table_once(spark, raw, scratch):
    landed = land_csv(raw.toDF(*CSV_SALE_SCHEMA.fieldNames()), f"{scratch}/once-raw")
    before = _curated_folders(spark)
    jobs.clean_batch_sales_job(spark, landed, f"{scratch}/once-curated", show=False)
    assert spark.read.parquet(f"{scratch}/once-curated").count() == 400
    assert _curated_folders(spark) == before
