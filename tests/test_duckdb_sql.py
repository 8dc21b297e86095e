"""Queries compared with SQL stating the same rules, run by DuckDB over the same tables."""

import os

import duckdb
import pytest

from tillwright.plans import audits, batch_sales, model
from tillwright.plans.batch_sales import CLEAN_BATCH_SALES_SQL, DISTINCT_CSV_LINES_SQL, SALE_DATE_COUNTS_SQL, TYPED_BATCH_SALES_SQL
from tillwright.plans.stores import CLEAN_STORES_SQL

TABLES = ("csv_sale_rows", "sale_messages", "store_rows")


@pytest.fixture(scope="module")
def tables_dir(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _same(rows_spark, rows_duck):
    key = lambda r: tuple((x is None, str(x)) for x in r)
    a = sorted((tuple(r) for r in rows_spark), key=key)
    b = sorted((tuple(r) for r in rows_duck), key=key)
    assert len(a) == len(b)
    assert a == b


@pytest.mark.parametrize("query,sql", [
    (batch_sales.typed_batch_sales, TYPED_BATCH_SALES_SQL),
    (audits.distinct_csv_lines, DISTINCT_CSV_LINES_SQL),
    (audits.value_counts, SALE_DATE_COUNTS_SQL),
    (model.curated_stores, CLEAN_STORES_SQL),
    (model.curated_batch_sales, CLEAN_BATCH_SALES_SQL),
])
def test_matches_duckdb_sql(spark, duck, tables_dir, query, sql):
    _same(query(spark, tables_dir).collect(), duck.execute(sql).fetchall())
