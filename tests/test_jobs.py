"""End-to-end jobs: raw zone in, curated table out, reports printed."""

import os

import pytest

from tillwright.plans import jobs
from tillwright.schemas import CSV_SALE_SCHEMA
from tillwright.sources.files import land_csv


def test_curated_write_fails_if_present_unless_a_mode_is_given(spark, scratch, capsys):
    # Made-up CSV lines.
    lines = [("2025-03-25", " 1", " AAA-001", " 10", " 100.00 "), ("2025-03-26", " 2", " BBB-002", " 20", " 200.00 ")]
    raw = land_csv(spark.createDataFrame(lines, CSV_SALE_SCHEMA), os.path.join(scratch, "job-raw"))
    target = os.path.join(scratch, "job-curated")
    jobs.clean_batch_sales_job(spark, raw, target)
    assert "was_repaired" in capsys.readouterr().out
    with pytest.raises(Exception):
        jobs.clean_batch_sales_job(spark, raw, target, show=False)
    jobs.clean_batch_sales_job(spark, raw, target, mode="overwrite", show=False)
    assert spark.read.parquet(target).count() == 2
