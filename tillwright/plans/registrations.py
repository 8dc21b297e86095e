"""Stores that are registered under several ids, merged into one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.plans.model import curate
from tillwright.session import materialize

_PLACE = ("store_name", "location", "coordinates")


def surviving_ids(stores: DataFrame) -> DataFrame:
    """``(store_id, merged_id)`` of every curated store: the least id among stores of equal name,
    location and coordinates. A repaired store stays alone, as filled values are not its own."""
    own = stores.where(~F.col("was_repaired")).groupBy(*_PLACE).agg(F.min("store_id").alias("merged_id"))
    given = [F.when(~F.col("was_repaired"), F.col(c)).alias(c) for c in _PLACE]
    return stores.select("store_id", *given).join(own, list(_PLACE), "left").select(
        "store_id", F.coalesce("merged_id", "store_id").alias("merged_id")
    )


def merged_stores(sales: DataFrame, stores: DataFrame, ids: DataFrame) -> DataFrame:
    """Each merged store with the number of its ids and their joint sales."""
    # One row per store before any join, so a busy store is no hot key.
    totals = sales.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("quantity").alias("quantity"), F.sum("revenue").alias("revenue")
    )
    joint = ids.join(totals, "store_id", "left").groupBy("merged_id").agg(
        F.count(F.lit(1)).alias("registrations"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("sales", "quantity", "revenue")],
    )
    return stores.join(joint, stores.store_id == joint.merged_id).select(
        "store_id", "registrations", *_PLACE, F.col("sales").cast("bigint").alias("sales"),
        F.col("quantity").cast("bigint").alias("total_quantity"), F.col("revenue").cast("decimal(28,2)").alias("total_revenue"),
    )


def merge_store_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joint sales of stores registered more than once; the mapping of ids is written as a table."""
    curated = curate(spark, tables_dir)
    ids = materialize(surviving_ids(curated.stores), "store-registrations")
    return merged_stores(curated.sales, curated.stores, ids)


# DuckDB SQL stating the same rules.
def _merged_sql() -> str:
    from tillwright.plans.model import UNIFIED_SALES_SQL
    from tillwright.plans.stores import CLEAN_STORES_SQL

    return f"""
WITH stores AS MATERIALIZED (SELECT * FROM ({CLEAN_STORES_SQL}) c),
ids AS (SELECT *, CASE WHEN was_repaired THEN store_id
          ELSE min(store_id) OVER (PARTITION BY store_name, location, coordinates, was_repaired) END AS merged_id FROM stores),
totals AS (SELECT store_id, count(*) AS n, sum(quantity) AS q, sum(revenue) AS r FROM ({UNIFIED_SALES_SQL}) u GROUP BY store_id)
SELECT merged_id AS store_id, count(*) AS registrations, any_value(store_name), any_value(location), any_value(coordinates),
       CAST(coalesce(sum(n), 0) AS BIGINT) AS sales, CAST(coalesce(sum(q), 0) AS BIGINT) AS total_quantity,
       CAST(coalesce(sum(r), 0) AS DECIMAL(28,2)) AS total_revenue
FROM ids LEFT JOIN totals USING (store_id) GROUP BY merged_id
"""


MERGED_REGISTRATIONS_SQL = _merged_sql()
