"""The store dimension: the operational store table, snapshotted and repaired."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions.validity import STORE_TOKENS, blank_to_null, is_valid
from tillwright.operators.cleaning import CleaningRun, clean_store_table

STORE_TEXT_COLUMNS = ("store_name", "location", "demographics")


def type_store_snapshot(snapshot: DataFrame, columns: tuple[str, ...] = STORE_TEXT_COLUMNS) -> DataFrame:
    """``store_id`` as bigint and the text columns with invalid cells as null: empty,
    ``None`` or a store error token (exact, case-sensitive). Values are trimmed."""
    cells = []
    for c in columns:
        t = blank_to_null(c)
        cells.append(F.when(is_valid(t, STORE_TOKENS), t).alias(c))
    return snapshot.select(F.col("store_id").cast("bigint").alias("store_id"), *cells)


def clean_stores(snapshot: DataFrame, loaded_at: datetime | Column | None = None,
                 columns: tuple[str, ...] = STORE_TEXT_COLUMNS, show: bool = False) -> CleaningRun:
    """Fill each text column with its mode (ties to the smallest text), flag repaired
    rows; ``coordinates`` is the repaired position text, not parsed."""
    return clean_store_table(type_store_snapshot(snapshot, columns), loaded_at, columns, show)


# DuckDB SQL stating the same rules, for the cleaned store table over ``store_rows``.
_WS = "chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)"


def _sql_cell(col: str) -> str:
    t = f"trim({col}, {_WS})"
    return (f"CASE WHEN {t} <> '' AND {t} NOT IN ('None', 'STORE_ERROR', 'LOCATION_ERROR', "
            f"'DEMOGRAPHICS_ERROR') THEN {t} END")


def _sql_mode(col: str) -> str:
    return f"(SELECT {col} FROM cells WHERE {col} IS NOT NULL GROUP BY {col} ORDER BY count(*) DESC, {col} LIMIT 1)"


STORE_CELLS_SQL = f"""
  SELECT store_id, {_sql_cell('store_name')} AS store_name, {_sql_cell('location')} AS location,
         {_sql_cell('demographics')} AS demographics
  FROM store_rows
"""

CLEAN_STORES_SQL = f"""
WITH cells AS ({STORE_CELLS_SQL}),
fills AS (SELECT {_sql_mode('store_name')} AS n, {_sql_mode('location')} AS l, {_sql_mode('demographics')} AS d)
SELECT store_id, coalesce(store_name, n) AS store_name, coalesce(location, l) AS location,
       coalesce(demographics, d) AS coordinates,
       (store_name IS NULL OR location IS NULL OR demographics IS NULL) AS was_repaired,
       TIMESTAMP '2026-01-01 00:00:00' AS loaded_at
FROM cells, fills
"""
