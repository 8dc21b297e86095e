"""Access to the raw tables of one folder."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


# Load time stamped on curated rows by the reproducible report queries. Jobs that load
# real data pass the current time instead.
REPORT_LOAD_TIME = datetime(2026, 1, 1, tzinfo=timezone.utc)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A raw table as the ingestion jobs receive it."""
    return read_table(spark, tables_dir, name)


def stream_glob(tables_dir: str, name: str) -> str:
    """A glob naming one table for a file stream source (which needs a folder or glob)."""
    return table_path(tables_dir, name) + "*"
