"""The unified sales model: both curated feeds in one schema, and the store dimension.

The raw tables are landed in the raw zone, cleaned from there and written as curated tables, once
per session and folder; then every report reads them, as reports read the curated zone in production.
"""

from __future__ import annotations

import threading
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.operators.cleaning import SALES_COLUMNS, CleaningRun, refence
from tillwright.plans import landing
from tillwright.plans.batch_sales import clean_batch_sales
from tillwright.plans.stores import clean_stores
from tillwright.plans.stream_sales import clean_stream_sales
from tillwright.plans.tables import REPORT_LOAD_TIME, read_table
from tillwright.session import run_concurrently, session_key


def align_schema(df: DataFrame, renames: dict[str, str] | None = None, columns=SALES_COLUMNS) -> DataFrame:
    """Rename and order columns so feeds line up by meaning; others are left out."""
    return df.withColumnsRenamed(renames or {}).select(*columns)


def union_sales(*feeds: DataFrame) -> DataFrame:
    """UNION ALL by column name: no dedup across feeds."""
    out = feeds[0]
    for f in feeds[1:]:
        out = out.unionByName(f)
    return out


def store_attributes(stores: DataFrame) -> DataFrame:
    """Store columns as attached to sales; the store's own audit columns are prefixed."""
    return stores.select(
        "store_id", "store_name", "location", "coordinates",
        F.col("was_repaired").alias("store_was_repaired"),
        F.col("loaded_at").alias("store_loaded_at"),
    )


def enrich_sales(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Sales of known stores with the store's attributes; sales of unknown stores drop.

    An inner equi-join on ``store_id``: Spark broadcasts the store side when its
    measured size is under the broadcast threshold and otherwise sort-merges, with
    adaptive execution splitting the partitions of hot stores.
    """
    return sales.join(store_attributes(stores), "store_id", "inner").select(
        *SALES_COLUMNS, "store_name", "location", "coordinates", "store_was_repaired", "store_loaded_at"
    )


class Curated:
    """The curated tables of one folder; each feed is cleaned when a query first asks for it."""

    def __init__(self, spark: SparkSession, tables_dir: str, loaded_at: datetime, exact: bool):
        self._build = {
            "batch": lambda: clean_batch_sales(landing.land_sales_csv(spark, tables_dir), loaded_at, exact, show=True),
            "stream": lambda: clean_stream_sales(landing.ingest_sales_stream_query(spark, tables_dir, restarts=0), loaded_at, exact, show=True),
            "stores": lambda: clean_stores(landing.snapshot_stores(spark, tables_dir), loaded_at, show=True),
        }
        # Queries may run from several driver threads; each feed is cleaned once.
        self._locks = {feed: threading.Lock() for feed in self._build}
        self._runs: dict[str, CleaningRun] = {}

    def run(self, feed: str) -> CleaningRun:
        """The cleaning run of ``batch``, ``stream`` or ``stores``."""
        with self._locks[feed]:
            if feed not in self._runs:
                self._runs[feed] = self._build[feed]()
            return self._runs[feed]

    @property
    def batch(self) -> CleaningRun:
        return self.run("batch")

    @property
    def stream(self) -> CleaningRun:
        return self.run("stream")

    @property
    def stores_run(self) -> CleaningRun:
        return self.run("stores")

    @property
    def sales(self) -> DataFrame:
        batch, stream = run_concurrently(lambda: self.batch.kept, lambda: self.stream.kept)
        return union_sales(align_schema(batch), align_schema(stream))

    @property
    def stores(self) -> DataFrame:
        return self.stores_run.kept


_CURATED: dict[tuple, Curated] = {}
_BUILD_LOCK = threading.RLock()


def curate(spark: SparkSession, tables_dir: str, loaded_at: datetime = REPORT_LOAD_TIME,
           exact: bool = True) -> Curated:
    """The curated tables of ``tables_dir``, shared by the session's queries as long as the
    folder's tables consist of the same files."""
    tables = ("csv_sale_rows", "sale_messages", "store_rows")
    files = tuple(f for t in tables for f in sorted(read_table(spark, tables_dir, t).inputFiles()))
    key = (session_key(spark), tables_dir, loaded_at, exact, files)
    with _BUILD_LOCK:
        if key not in _CURATED:
            _CURATED[key] = Curated(spark, tables_dir, loaded_at, exact)
        return _CURATED[key]


_REFENCED: dict[tuple, CleaningRun] = {}


def curated_run(spark: SparkSession, tables_dir: str, source: str, exact: bool, loaded_at: datetime = REPORT_LOAD_TIME) -> CleaningRun:
    """The cleaning run of one feed with exact or approximate fences; steps 1-4 are
    shared with the curated tables of the session."""
    base = curate(spark, tables_dir, loaded_at).run(source)
    key = (id(base), exact)  # the session's curated tables keep the run, and so its id
    with _BUILD_LOCK:
        if key not in _REFENCED:
            _REFENCED[key] = refence(base, exact, name=f"{source}-sales", show=True)
        return _REFENCED[key]


def clean_batch_sales_default(spark: SparkSession, tables_dir: str, loaded_at: datetime = REPORT_LOAD_TIME) -> DataFrame:
    """Curated batch sales as the job runs by default: one-pass approximate fences."""
    return curated_run(spark, tables_dir, "batch", exact=False, loaded_at=loaded_at).kept


def clean_stream_sales_default(spark: SparkSession, tables_dir: str, loaded_at: datetime = REPORT_LOAD_TIME) -> DataFrame:
    """Curated stream sales as the job runs by default: one-pass approximate fences."""
    return curated_run(spark, tables_dir, "stream", exact=False, loaded_at=loaded_at).kept


def unified_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curate(spark, tables_dir).sales


def enriched_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = curate(spark, tables_dir)
    return enrich_sales(c.sales, c.stores)


def curated_batch_sales(spark: SparkSession, tables_dir: str, loaded_at: datetime = REPORT_LOAD_TIME) -> DataFrame:
    """Curated batch sales with exact quartile fences: the table reports read."""
    return curate(spark, tables_dir, loaded_at).batch.kept


def curated_stream_sales(spark: SparkSession, tables_dir: str, loaded_at: datetime = REPORT_LOAD_TIME) -> DataFrame:
    """Curated stream sales with exact quartile fences: the table reports read."""
    return curate(spark, tables_dir, loaded_at).stream.kept


def curated_stores(spark: SparkSession, tables_dir: str, loaded_at: datetime = REPORT_LOAD_TIME) -> DataFrame:
    """The curated store table."""
    return curate(spark, tables_dir, loaded_at).stores


# DuckDB SQL stating the same rules, for the unified and the enriched sales.
def _sales_sql() -> str:
    from tillwright.plans.batch_sales import CLEAN_BATCH_SALES_SQL
    from tillwright.plans.stream_sales import CLEAN_STREAM_SALES_SQL

    return f"SELECT * FROM ({CLEAN_BATCH_SALES_SQL}) b UNION ALL SELECT * FROM ({CLEAN_STREAM_SALES_SQL}) s"


UNIFIED_SALES_SQL = _sales_sql()


def _enriched_sql() -> str:
    from tillwright.plans.stores import CLEAN_STORES_SQL

    return f"""
SELECT s.*, st.store_name, st.location, st.coordinates, st.was_repaired AS store_was_repaired,
       st.loaded_at AS store_loaded_at
FROM ({UNIFIED_SALES_SQL}) s JOIN ({CLEAN_STORES_SQL}) st USING (store_id)
"""


ENRICHED_SALES_SQL = _enriched_sql()
