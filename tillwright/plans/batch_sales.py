"""The batch sales feed: a CSV drop of till sales, validated, typed and cleaned."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.parsing import midnight_utc, parse_integer, parse_iso_date, parse_money
from tillwright.functions.validity import BATCH_SALE_TOKENS, is_valid, trim_ws
from tillwright.operators.cleaning import CleaningRun, clean_sales
from tillwright.plans.tables import read_raw
from tillwright.schemas import CSV_SALE_COLUMNS


def _cell(name: str) -> Column:
    t = trim_ws(F.col(f"`{name}`"))
    return F.when(is_valid(t, BATCH_SALE_TOKENS), t)


def type_batch_sales(raw: DataFrame, columns: tuple[str, ...] = CSV_SALE_COLUMNS) -> DataFrame:
    """One row per line: ``sale_date`` date, ``store_id`` and ``quantity`` bigint,
    ``product_id`` text and ``revenue`` decimal(18,2); invalid cells are null.

    Cells are trimmed first. A cell is invalid when null, empty, ``None``, an error token
    (case-sensitive) or not of its type: dates must be real ``YYYY-MM-DD`` days, integers
    an optional minus and up to 18 digits, money an optional minus, digits and at most two
    decimals. ``columns`` names the five input columns in that order.
    """
    d, s, p, q, r = columns
    return raw.select(
        parse_iso_date(_cell(d)).alias("sale_date"),
        parse_integer(_cell(s)).alias("store_id"),
        _cell(p).alias("product_id"),
        parse_integer(_cell(q)).alias("quantity"),
        parse_money(_cell(r)).alias("revenue"),
    )


def clean_batch_sales(raw: DataFrame, loaded_at: datetime | Column | None = None, exact: bool = False,
                      k: float | str | Decimal = "1.5",
                      columns: tuple[str, ...] = CSV_SALE_COLUMNS, show: bool = False) -> CleaningRun:
    """Repair, deduplicate and de-outlier batch sale lines into curated sales.

    Date fill: most frequent valid date (ties to the earliest); quantity: mean truncated
    toward zero; revenue: mean rounded half-up to cents. ``sale_ts`` is midnight UTC.
    """
    typed = type_batch_sales(raw, columns)
    return clean_sales(typed, time_col="sale_date", to_sale_ts=midnight_utc,
                       loaded_at=loaded_at, exact=exact, k=k, name="batch-sales", show=show)


# Queries over a folder of raw tables.

def typed_batch_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return type_batch_sales(read_raw(spark, tables_dir, "csv_sale_rows"))


# DuckDB SQL stating the same rules, for the typed and the cleaned batch sales over ``csv_sale_rows``,
# used by the tests as an independent statement of the rules.
_WS = "chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)"
_TOKENS = "'None', 'DATE_ERROR', 'STORE_ERROR', 'PRODUCT_ERROR', 'QUANTITY_ERROR', 'REVENUE_ERROR'"


def _sql_cell(col: str) -> str:
    t = f"trim(\"{col}\", {_WS})"
    return f"CASE WHEN {t} <> '' AND {t} NOT IN ({_TOKENS}) THEN {t} END"


def typed_batch_sales_sql(source: str = "csv_sale_rows", columns: tuple[str, ...] = CSV_SALE_COLUMNS) -> str:
    d, s, p, q, r = columns
    return f"""
SELECT
  CASE WHEN regexp_full_match(d, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
       THEN CAST(try_strptime(d, '%Y-%m-%d') AS DATE) END AS sale_date,
  CASE WHEN regexp_full_match(s, '-?[0-9]{{1,18}}') THEN CAST(s AS BIGINT) END AS store_id,
  p AS product_id,
  CASE WHEN regexp_full_match(q, '-?[0-9]{{1,18}}') THEN CAST(q AS BIGINT) END AS quantity,
  CASE WHEN regexp_full_match(r, '-?[0-9]+([.][0-9]{{1,2}})?') THEN TRY_CAST(r AS DECIMAL(18,2)) END AS revenue
FROM (SELECT {_sql_cell(d)} AS d, {_sql_cell(s)} AS s, {_sql_cell(p)} AS p,
             {_sql_cell(q)} AS q, {_sql_cell(r)} AS r
      FROM {source}) cells
"""


TYPED_BATCH_SALES_SQL = typed_batch_sales_sql()


def cleaning_sql(typed_sql: str, time_col: str, sale_ts_sql: str, final: str = "SELECT * FROM kept") -> str:
    """DuckDB SQL for the five cleaning rules over a typed query with ``time_col``,
    ``store_id``, ``product_id``, ``quantity`` and ``revenue`` (invalid cells null).
    ``sale_ts_sql`` turns the filled time ``t`` into the sale timestamp. ``final`` selects
    from the stages ``typed``, ``fills``, ``distinct_rows``, ``quartiles`` and ``kept``."""
    return f"""
WITH typed AS ({typed_sql}),
fills AS (
  SELECT
    (SELECT {time_col} FROM typed WHERE {time_col} IS NOT NULL
      GROUP BY {time_col} ORDER BY count(*) DESC, {time_col} LIMIT 1) AS fill_time,
    (SELECT CASE WHEN sum(quantity) >= 0 THEN sum(quantity) // count(quantity)
                 ELSE -((-sum(quantity)) // count(quantity)) END FROM typed) AS fill_quantity,
    (SELECT CAST(sign(c) * ((2 * abs(c) + n) // (2 * n)) / 100 AS DECIMAL(18,2))
       FROM (SELECT CAST(sum(revenue * 100) AS HUGEINT) AS c, CAST(count(revenue) AS HUGEINT) AS n
             FROM typed) cents) AS fill_revenue
),
distinct_rows AS (
  SELECT DISTINCT
    {sale_ts_sql} AS sale_ts, store_id, product_id,
    CAST(coalesce(quantity, fill_quantity) AS BIGINT) AS quantity,
    CAST(coalesce(revenue, fill_revenue) AS DECIMAL(18,2)) AS revenue,
    ({time_col} IS NULL OR quantity IS NULL OR revenue IS NULL) AS was_repaired,
    TIMESTAMP '2026-01-01 00:00:00' AS loaded_at
  FROM (SELECT *, coalesce({time_col}, fill_time) AS t FROM typed, fills) f
  WHERE store_id IS NOT NULL AND product_id IS NOT NULL
),
qty AS (SELECT quantity AS v, sum(count(*)) OVER (ORDER BY quantity) AS cum FROM distinct_rows GROUP BY quantity),
rev AS (SELECT revenue AS v, sum(count(*)) OVER (ORDER BY revenue) AS cum FROM distinct_rows GROUP BY revenue),
n AS (SELECT count(*) AS n FROM distinct_rows),
quartiles AS (
  SELECT (SELECT min(v) FROM qty, n WHERE cum * 4 >= n.n) AS q1q, (SELECT min(v) FROM qty, n WHERE cum * 4 >= 3 * n.n) AS q3q,
         (SELECT min(v) FROM rev, n WHERE cum * 4 >= n.n) AS q1r, (SELECT min(v) FROM rev, n WHERE cum * 4 >= 3 * n.n) AS q3r
)
,
kept AS (
  SELECT sale_ts, store_id, product_id, quantity, revenue, was_repaired, loaded_at
  FROM distinct_rows, quartiles
  WHERE (q1q IS NULL OR quantity BETWEEN q1q - 1.5 * (q3q - q1q) AND q3q + 1.5 * (q3q - q1q))
    AND (q1r IS NULL OR revenue BETWEEN q1r - 1.5 * (q3r - q1r) AND q3r + 1.5 * (q3r - q1r))
)
{final}
"""


CLEAN_BATCH_SALES_SQL = cleaning_sql(TYPED_BATCH_SALES_SQL, "sale_date", "make_timestamp(year(t), month(t), day(t), 0, 0, 0)")

SALE_DATE_COUNTS_SQL = f"""
SELECT strftime(sale_date, '%Y-%m-%d') AS value, count(*) AS count
FROM ({TYPED_BATCH_SALES_SQL}) t WHERE sale_date IS NOT NULL GROUP BY sale_date
"""

DISTINCT_CSV_LINES_SQL = """
SELECT "date", "store_ID", "product_ID", "quantity_Sold", "revenue", count(*) AS copies
FROM csv_sale_rows GROUP BY ALL
"""
