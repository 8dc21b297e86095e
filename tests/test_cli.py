"""The command line runs the jobs end to end on small made-up files."""

import os

from tillwright import cli
from tillwright.schemas import CSV_SALE_SCHEMA, STORE_SNAPSHOT_SCHEMA
from tillwright.sources.files import write_csv


def test_land_clean_and_report(spark, scratch, capsys):
    base = os.path.join(scratch, "cli")
    # Made-up CSV drop and store snapshot.
    drop = write_csv(spark.createDataFrame(
        [("2025-03-25", " 1", " AAA-001", " 10", " 100.00 "), ("DATE_ERROR", " 2", " BBB-002", " 3", " 50.00 ")],
        CSV_SALE_SCHEMA), os.path.join(base, "drop"))
    stores = write_csv(spark.createDataFrame([("1", "Acme", "1 Main St", "(40.4,-3.7)"),
                                              ("2", "Bolt", "None", "(10.0,-70.0)")], STORE_SNAPSHOT_SCHEMA),
                       os.path.join(base, "stores-raw"))
    landed = os.path.join(base, "landed")
    cli.main(["land-csv", drop, landed])
    cli.main(["clean-batch", landed, os.path.join(base, "batch"), "--exact"])
    cli.main(["clean-stores", stores, os.path.join(base, "stores")])
    # The batch folder stands in for the curated stream table.
    cli.main(["report", "sales", os.path.join(base, "batch"), os.path.join(base, "batch"), os.path.join(base, "stores")])
    out = capsys.readouterr().out
    assert "top_stores" in out and "Acme" in out
    assert spark.read.parquet(os.path.join(base, "batch")).count() == 2
