"""Load-test inputs generated from the shared tables' keys, so their size follows the
tables: one sale per line item, one store per supplier, and dirtied line items, events
and suppliers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.operators import generate
from tillwright.plans.tables import read_table


def generate_sales_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    seeds = read_table(spark, tables_dir, "lineitem").select("l_orderkey", "l_linenumber")
    return generate.generate_sales(seeds, ["l_orderkey", "l_linenumber"], seed=42)


def generate_stores_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    seeds = read_table(spark, tables_dir, "supplier").select("s_suppkey")
    return generate.generate_stores(seeds, "s_suppkey", seed=42)


#: Key columns of each table to dirty, and the error token of each column that gets errors.
DIRTIED = {
    "lineitem": (["l_orderkey", "l_linenumber"], {
        "l_shipdate": "DATE_ERROR", "l_suppkey": "STORE_ERROR", "l_partkey": "PRODUCT_ERROR",
        "l_quantity": "QUANTITY_ERROR", "l_extendedprice": "REVENUE_ERROR"}),
    "events": (["event_id"], {
        "ts": "DATE_ERROR", "user_id": "USER_ERROR", "event_type": "TYPE_ERROR",
        "value": "VALUE_ERROR", "props": "PROPS_ERROR"}),
    "supplier": (["s_suppkey"], {
        "s_name": "STORE_ERROR", "s_nationkey": "LOCATION_ERROR", "s_acctbal": "BALANCE_ERROR"}),
}


def inject_errors_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows of the three tables, dirtied, with ``source_table``; columns that a row's table
    does not have are null."""
    dirty = [generate.inject_errors(read_table(spark, tables_dir, name), tokens, keys, seed=42)
             .select(F.lit(name).alias("source_table"), "*") for name, (keys, tokens) in DIRTIED.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dirty)
