"""End-to-end jobs: each cleaning job reads the raw zone with a declared schema, shows
what it will load and writes a curated table; each analysis job reads the curated
tables and prints its reports.

Curated tables are Parquet folders by default, or relational tables when a
``JdbcTarget`` is given. Writes fail if the target exists unless a save mode is given.
"""

from __future__ import annotations

import threading
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.plans import reports
from tillwright.plans.batch_sales import clean_batch_sales
from tillwright.plans.landing import land_sales_stream
from tillwright.plans.model import union_sales
from tillwright.plans.stores import clean_stores
from tillwright.plans.stream_sales import clean_stream_sales
from tillwright.plans.tables import read_raw, read_table
from tillwright.schemas import CSV_SALE_SCHEMA, SALE_MESSAGE_SCHEMA, STORE_SNAPSHOT_SCHEMA
from tillwright.session import fresh_path, materialize, run_concurrently, session_key
from tillwright.sources.database import read_jdbc, snapshot_table, write_jdbc
from tillwright.sources.files import compact_files, land_csv, read_csv, read_json


@dataclass(frozen=True)
class JdbcTarget:
    url: str
    table: str
    properties: dict = field(default_factory=dict)


def write_curated(df: DataFrame, target: str | JdbcTarget, mode: str = "errorifexists") -> None:
    if isinstance(target, JdbcTarget):
        write_jdbc(df, target.url, target.table, target.properties, mode)
    else:
        df.write.mode(mode).parquet(target)


def read_curated(spark: SparkSession, source: str | JdbcTarget) -> DataFrame:
    if isinstance(source, JdbcTarget):
        return read_jdbc(spark, source.url, source.table, source.properties)
    return spark.read.parquet(source)


def _show_and_write(df: DataFrame, target, mode: str, show: bool) -> None:
    if show:
        df.show(20, truncate=False)
        df.printSchema()
    write_curated(df, target, mode)


def clean_batch_sales_job(spark: SparkSession, raw_csv: str, target: str | JdbcTarget,
                          mode: str = "errorifexists", loaded_at: datetime | None = None,
                          exact: bool = False, show: bool = True) -> None:
    raw = read_csv(spark, raw_csv, CSV_SALE_SCHEMA)
    _show_and_write(clean_batch_sales(raw, loaded_at, exact).inside, target, mode, show)


def clean_stream_sales_job(spark: SparkSession, landed_json: str, target: str | JdbcTarget,
                           mode: str = "errorifexists", loaded_at: datetime | None = None,
                           exact: bool = False, show: bool = True) -> None:
    landed = read_json(spark, landed_json, SALE_MESSAGE_SCHEMA)
    _show_and_write(clean_stream_sales(landed, loaded_at, exact).inside, target, mode, show)


def clean_stores_job(spark: SparkSession, snapshot_csv: str, target: str | JdbcTarget,
                     mode: str = "errorifexists", loaded_at: datetime | None = None,
                     show: bool = True) -> None:
    snapshot = read_csv(spark, snapshot_csv, STORE_SNAPSHOT_SCHEMA)
    _show_and_write(clean_stores(snapshot, loaded_at).inside, target, mode, show)


def _print(title: str, df: DataFrame) -> None:
    print(title)
    df.show(20, truncate=False)


def _listed(named: dict[str, DataFrame]) -> DataFrame:
    """All reports in one table, each row as JSON under its report's name."""
    parts = [df.select(F.lit(name).alias("report"), F.to_json(F.struct("*")).alias("row")) for name, df in named.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sales_analysis(sales: DataFrame, stores: DataFrame, day=reports.DEFAULT_DAY) -> dict[str, DataFrame]:
    return {
        "top_stores": reports.top_stores(sales, stores),
        "units_on_date": reports.units_on_date(sales, day, "instant"),
        "top_products": reports.top_products(sales),
    }


def time_analysis(sales: DataFrame, stores: DataFrame) -> dict[str, DataFrame]:
    # The sales meet the stores once, for all four reports.
    days = materialize(reports.days_as_sales(sales, stores), "days")
    return {
        "sales_by_day": reports.sales_by_day_df(days),
        "sales_by_week": reports.sales_by_week_df(days),
        "sales_by_month": reports.sales_by_month_df(days),
        "sales_by_season": reports.sales_by_season_df(days),
    }


def geo_analysis(sales: DataFrame, stores: DataFrame) -> dict[str, DataFrame]:
    return {
        "revenue_by_location": reports.revenue_by_location_df(sales, stores),
        "revenue_by_continent": reports.revenue_by_continent_df(sales, stores, "degree"),
    }


def run_analysis(spark: SparkSession, analysis, batch: str | JdbcTarget, stream: str | JdbcTarget,
                 stores: str | JdbcTarget, show: bool = True) -> DataFrame:
    """Read the curated tables, print each report of ``analysis`` and return them: a row of JSON for
    each row of a report. A report is computed once, for both."""
    sales = union_sales(read_curated(spark, batch), read_curated(spark, stream))
    named = {title: materialize(df, title) for title, df in analysis(sales, read_curated(spark, stores)).items()}
    if show:
        for title, df in named.items():
            _print(title, df)
    return _listed(named)


_ZONES: dict[tuple, tuple[str, str, str]] = {}
_ZONE_LOCK = threading.Lock()


def build_curated_zone(spark: SparkSession, tables_dir: str, loaded_at: datetime | None = None,
                       show: bool = False) -> tuple[str, str, str]:
    """Land the three raw inputs and run the three cleaning jobs on what was landed;
    returns the curated batch, stream and store table folders (once per session)."""
    key = (session_key(spark), tables_dir)
    with _ZONE_LOCK:
        return _build_zone_locked(spark, tables_dir, loaded_at, show, key)


def _build_zone_locked(spark: SparkSession, tables_dir: str, loaded_at: datetime | None, show: bool,
                       key: tuple) -> tuple[str, str, str]:
    if key not in _ZONES:
        batch, stream, stores = (fresh_path(spark, n) for n in ("csv_data", "stream_data", "store_data"))

        def batch_feed() -> None:
            raw_csv = land_csv(read_raw(spark, tables_dir, "csv_sale_rows"), fresh_path(spark, "raw-csv"))
            clean_batch_sales_job(spark, raw_csv, batch, loaded_at=loaded_at, show=show)

        def stream_feed() -> None:
            landed, _ = land_sales_stream(spark, tables_dir, restarts=0)
            compacted = compact_files(spark, f"{landed}/batch_id=*", fresh_path(spark, "compacted-sales"),
                                      None, SALE_MESSAGE_SCHEMA)
            clean_stream_sales_job(spark, compacted, stream, loaded_at=loaded_at, show=show)

        def store_feed() -> None:
            snapshot = snapshot_table(read_table(spark, tables_dir, "store_rows"), fresh_path(spark, "raw-stores"))
            clean_stores_job(spark, snapshot, stores, loaded_at=loaded_at, show=show)

        # The three feeds are independent until the reports join them.
        run_concurrently(batch_feed, stream_feed, store_feed)
        _ZONES[key] = (batch, stream, stores)
    return _ZONES[key]


def sales_analysis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_analysis(spark, sales_analysis, *build_curated_zone(spark, tables_dir))


def time_analysis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_analysis(spark, time_analysis, *build_curated_zone(spark, tables_dir))


def geo_analysis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_analysis(spark, geo_analysis, *build_curated_zone(spark, tables_dir))
