"""Audits of the raw inputs and of the cleaning runs: defect profiles, value counts,
duplicate lines, fitted fill values, quartiles, fences and the row-count funnel.

Each audit is one aggregation pass per table; per-column results are unpivoted with
``inline`` on the one aggregated row, so no join is needed to assemble them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.parsing import parse_epoch_millis_text, parse_integer, parse_iso_date, parse_money
from tillwright.functions.validity import BATCH_SALE_TOKENS, MISSING_TEXT, STORE_TOKENS, trim_ws
from tillwright.operators.cleaning import CleaningRun, outlier_fences
from tillwright.operators.relational import deal_out
from tillwright.plans.batch_sales import type_batch_sales
from tillwright.plans.model import curate
from tillwright.plans.stores import STORE_TEXT_COLUMNS
from tillwright.plans.tables import read_raw
from tillwright.schemas import CSV_SALE_COLUMNS
from tillwright.sources.topic import decode_sale_values

DEFECT_CLASSES = ("null_cells", "empty_cells", "none_cells", "token_cells", "junk_cells", "valid_cells")


def _rows(carrier: DataFrame, structs: list[Column]) -> DataFrame:
    return carrier.select(F.inline(F.array(*structs)))


def defect_profile(table: DataFrame, table_name: str, columns: dict[str, Column | None],
                   tokens: tuple[str, ...]) -> DataFrame:
    """Per column, how many cells fall in each defect class, tested in order: null, empty,
    ``None``, an error token of the table, junk (fails its type), valid.

    ``columns`` maps a column to its typed parser (``None`` for free text).
    """
    aggs = [F.count(F.lit(1)).alias("total")]
    for name, parser in columns.items():
        raw = F.col(f"`{name}`")
        t = trim_ws(raw)
        classes = {
            "null_cells": raw.isNull(),
            "empty_cells": raw.isNotNull() & (t == ""),
            "none_cells": t == MISSING_TEXT,
            "token_cells": t.isin(*tokens),
        }
        placeholder = raw.isNull() | (t == "") | (t == MISSING_TEXT) | t.isin(*tokens)
        junk = (~placeholder & parser(t).isNull()) if parser is not None else F.lit(False)
        classes["junk_cells"] = junk
        classes["valid_cells"] = ~placeholder & ~junk
        for cls, cond in classes.items():
            aggs.append(F.count_if(F.coalesce(cond, F.lit(False))).alias(f"{name}|{cls}"))
    counted = table.agg(*aggs)
    structs = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.col("total").alias("total_cells"),
            *[F.col(f"`{name}|{cls}`").alias(cls) for cls in DEFECT_CLASSES],
        )
        for name in columns
    ]
    return _rows(counted, structs)


def value_counts_as_text(typed: DataFrame, column: str) -> DataFrame:
    """Every valid value of a typed column as text, with the number of cells holding it."""
    return (typed.where(F.col(column).isNotNull())
            .groupBy(F.col(column).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("count")))


def copies_of_lines(raw: DataFrame) -> DataFrame:
    """One row per distinct line (nulls match nulls, text compared exactly) with its
    number of ``copies``. Most lines occur once, so they are dealt out before they are counted."""
    return deal_out(raw, raw.count(), *raw.columns).groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))


def fill_report(source: str, run: CleaningRun, text: dict[str, Column]) -> DataFrame:
    """One row per repaired column: the fitted fill as text and the valid cells it used."""
    counted = run.typed.agg(*[F.count(c).alias(f"n_{c}") for c in run.fills])
    structs = [
        F.struct(
            F.lit(source).alias("source"),
            F.lit(label).alias("column_name"),
            text[c].alias("fill_value"),
            F.col(f"n_{c}").alias("valid_cells"),
        )
        for c, label in _labels(run).items()
    ]
    return _rows(counted, structs)


def _labels(run: CleaningRun) -> dict[str, str]:
    names = {"sale_date": "date", "sale_millis": "timestamp"}
    return {c: names.get(c, c) for c in run.fills}


def funnel(source: str, run: CleaningRun, raw_rows: Column) -> DataFrame:
    """Row counts at each cleaning stage for one source."""
    kept = run.kept.agg(F.count(F.lit(1)).alias("kept_rows"),
                        F.count_if("was_repaired").alias("flagged_rows"))
    return kept.select(
        F.lit(source).alias("source"),
        raw_rows.alias("raw_rows"),
        run.keyed.agg(F.count(F.lit(1))).scalar().alias("keyed_rows"),
        run.distinct.agg(F.count(F.lit(1))).scalar().alias("distinct_rows"),
        "kept_rows",
        "flagged_rows",
    )


def quartile_rows(source: str, run: CleaningRun, exact: bool, with_fences: bool,
                  k: str = "1.5") -> DataFrame:
    """q1 and q3 (and fences) of quantity and revenue over the deduplicated rows."""
    structs = []
    for col in ("quantity", "revenue"):
        if run.exact == exact and col in run.fences and run.k == str(k):
            q1, q3, lower, upper = run.fences[col]
        else:
            q1, q3, lower, upper = outlier_fences(run.distinct, col, k, exact)
        fields = [
            F.lit(source).alias("source"),
            F.lit(col).alias("column_name"),
            q1.cast("decimal(18,2)").alias("q1"),
            q3.cast("decimal(18,2)").alias("q3"),
        ]
        if with_fences:
            fields += [lower.alias("lower"), upper.alias("upper")]
        structs.append(F.struct(*fields))
    return _rows(run.distinct.agg(F.count(F.lit(1)).alias("n")), structs)


# Lateness bands of a streamed sale: how long after the sale its record was sent.
LATENESS_BANDS = (
    ("under 1 minute", 60_000),
    ("1 minute to 1 hour", 3_600_000),
    ("1 hour to 1 day", 86_400_000),
    ("1 to 3 days", 3 * 86_400_000),
    ("3 to 30 days", 30 * 86_400_000),
)


def lateness_profile(records: DataFrame) -> DataFrame:
    """Records per lateness band: record timestamp minus the sale time in the value.

    Sales stamped after their record are ``early``; values without a valid sale time are
    ``unknown``. One aggregation with a handful of groups, so the shuffle is tiny.
    """
    decoded = decode_sale_values(records, keep=("timestamp",)).toDF("record_ts", *SALE_FIELDS)
    late = F.unix_millis("record_ts") - parse_epoch_millis_text("sale_time")
    band = F.when(late.isNull(), F.lit("unknown")).when(late < 0, F.lit("early"))
    order = F.when(late.isNull(), F.lit(len(LATENESS_BANDS) + 2)).when(late < 0, F.lit(0))
    for i, (label, limit) in enumerate(LATENESS_BANDS, start=1):
        band = band.when(late < limit, F.lit(label))
        order = order.when(late < limit, F.lit(i))
    band = band.otherwise(F.lit("over 30 days"))
    order = order.otherwise(F.lit(len(LATENESS_BANDS) + 1))
    return (decoded.groupBy(order.alias("band_order"), band.alias("lateness_band"))
            .agg(F.count(F.lit(1)).alias("records"), F.min(late).alias("min_lateness_ms"),
                 F.max(late).alias("max_lateness_ms"))
            .orderBy("band_order"))


SALE_FIELDS = ("sale_time", "store_id", "product_id", "quantity_sold", "revenue")


# Queries over a folder of raw tables.

def late_message_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lateness_profile(read_raw(spark, tables_dir, "sale_messages"))


def invalid_cell_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    sales = read_raw(spark, tables_dir, "csv_sale_rows")
    stores = read_raw(spark, tables_dir, "store_rows")
    d, s, p, q, r = CSV_SALE_COLUMNS
    sale_cols = {d: parse_iso_date, s: parse_integer, p: None, q: parse_integer, r: parse_money}
    store_cols = {c: None for c in STORE_TEXT_COLUMNS}
    return defect_profile(sales, "csv_sale_rows", sale_cols, BATCH_SALE_TOKENS).unionByName(
        defect_profile(stores, "store_rows", store_cols, STORE_TOKENS)
    )


def value_counts(spark: SparkSession, tables_dir: str, column: str = "sale_date") -> DataFrame:
    typed = type_batch_sales(read_raw(spark, tables_dir, "csv_sale_rows"))
    return value_counts_as_text(typed, column)


def distinct_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return copies_of_lines(read_raw(spark, tables_dir, "csv_sale_rows"))


def cleaning_fill_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = curate(spark, tables_dir)
    b, s, st = c.batch.fills, c.stream.fills, c.stores_run.fills
    batch = fill_report("batch", c.batch, {
        "sale_date": F.date_format(b["sale_date"], "yyyy-MM-dd"),
        "quantity": b["quantity"].cast("string"),
        "revenue": b["revenue"].cast("string"),
    })
    stream = fill_report("stream", c.stream, {
        "sale_millis": s["sale_millis"].cast("string"),
        "quantity": s["quantity"].cast("string"),
        "revenue": s["revenue"].cast("string"),
    })
    stores = fill_report("stores", c.stores_run, {k: v for k, v in st.items()})
    return batch.unionByName(stream).unionByName(stores)


def cleaning_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = curate(spark, tables_dir)
    batch = funnel("batch", c.batch, c.batch.typed.agg(F.count(F.lit(1))).scalar())
    stream = funnel("stream", c.stream, c.stream.typed.agg(F.count(F.lit(1))).scalar())
    n_stores = c.stores_run.typed.agg(F.count(F.lit(1))).scalar()
    stores = c.stores_run.kept.agg(F.count_if("was_repaired").alias("flagged_rows")).select(
        F.lit("stores").alias("source"),
        n_stores.alias("raw_rows"),
        c.stores_run.keyed.agg(F.count(F.lit(1))).scalar().alias("keyed_rows"),
        c.stores_run.kept.agg(F.count(F.lit(1))).scalar().alias("distinct_rows"),
        c.stores_run.kept.agg(F.count(F.lit(1))).scalar().alias("kept_rows"),
        "flagged_rows",
    )
    return batch.unionByName(stream).unionByName(stores)


def quartiles_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = curate(spark, tables_dir)
    return quartile_rows("batch", c.batch, True, False).unionByName(
        quartile_rows("stream", c.stream, True, False))


def quartiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = curate(spark, tables_dir)
    return quartile_rows("batch", c.batch, False, False).unionByName(
        quartile_rows("stream", c.stream, False, False))


def iqr_fences(spark: SparkSession, tables_dir: str, k: str = "1.5") -> DataFrame:
    c = curate(spark, tables_dir)
    return quartile_rows("batch", c.batch, True, True, k).unionByName(
        quartile_rows("stream", c.stream, True, True, k))


# DuckDB SQL stating the same rules, for the audits over the raw tables.
def _audit_sql() -> dict[str, str]:
    from tillwright.plans.batch_sales import TYPED_BATCH_SALES_SQL, cleaning_sql
    from tillwright.plans.stores import CLEAN_STORES_SQL, STORE_CELLS_SQL
    from tillwright.plans.stream_sales import TYPED_STREAM_SALES_SQL

    batch = (TYPED_BATCH_SALES_SQL, "sale_date", "make_timestamp(year(t), month(t), day(t), 0, 0, 0)")
    stream = (TYPED_STREAM_SALES_SQL, "sale_millis", "epoch_ms(t)")

    def per_source(final: str) -> str:
        return (f"SELECT * FROM ({cleaning_sql(*batch, final.format(source='batch'))}) b UNION ALL "
                f"SELECT * FROM ({cleaning_sql(*stream, final.format(source='stream'))}) s")

    quartiles = """SELECT '{source}' AS source, 'quantity' AS column_name, CAST(q1q AS DECIMAL(18,2)) AS q1,
       CAST(q3q AS DECIMAL(18,2)) AS q3, q1q - 1.5 * (q3q - q1q) AS lower, q3q + 1.5 * (q3q - q1q) AS upper
FROM quartiles UNION ALL
SELECT '{source}', 'revenue', q1r, q3r, q1r - 1.5 * (q3r - q1r), q3r + 1.5 * (q3r - q1r) FROM quartiles"""
    funnel = """SELECT '{source}' AS source, (SELECT count(*) FROM typed) AS raw_rows,
       (SELECT count(*) FROM typed WHERE store_id IS NOT NULL AND product_id IS NOT NULL) AS keyed_rows,
       (SELECT count(*) FROM distinct_rows) AS distinct_rows, (SELECT count(*) FROM kept) AS kept_rows,
       (SELECT count(*) FROM kept WHERE was_repaired) AS flagged_rows"""
    fill_batch = """SELECT 'batch' AS source, 'date' AS column_name, strftime(fill_time, '%Y-%m-%d') AS fill_value,
       (SELECT count(sale_date) FROM typed) AS valid_cells FROM fills
UNION ALL SELECT 'batch', 'quantity', CAST(fill_quantity AS VARCHAR), (SELECT count(quantity) FROM typed) FROM fills
UNION ALL SELECT 'batch', 'revenue', CAST(fill_revenue AS VARCHAR), (SELECT count(revenue) FROM typed) FROM fills"""
    fill_stream = """SELECT 'stream' AS source, 'timestamp' AS column_name, CAST(fill_time AS VARCHAR) AS fill_value,
       (SELECT count(sale_millis) FROM typed) AS valid_cells FROM fills
UNION ALL SELECT 'stream', 'quantity', CAST(fill_quantity AS VARCHAR), (SELECT count(quantity) FROM typed) FROM fills
UNION ALL SELECT 'stream', 'revenue', CAST(fill_revenue AS VARCHAR), (SELECT count(revenue) FROM typed) FROM fills"""
    store_fills = " UNION ALL ".join(
        f"""SELECT 'stores' AS source, '{c}' AS column_name,
       (SELECT {c} FROM cells WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS fill_value,
       (SELECT count({c}) FROM cells) AS valid_cells"""
        for c in ("store_name", "location", "demographics"))
    store_funnel = f"""SELECT 'stores' AS source, count(*) AS raw_rows, count(*) AS keyed_rows, count(*) AS distinct_rows,
       count(*) AS kept_rows, count(*) FILTER (WHERE was_repaired) AS flagged_rows FROM ({CLEAN_STORES_SQL}) s"""

    ws = "chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)"

    def profile(table: str, cols: dict[str, str | None], tokens: str) -> str:
        parts = []
        for c, valid_re in cols.items():
            t = f'trim("{c}", {ws})'
            placeholder = f"(\"{c}\" IS NULL OR {t} = '' OR {t} = 'None' OR {t} IN ({tokens}))"
            if valid_re is None:
                junk = "FALSE"
            else:
                junk = valid_re.format(t=t)
                junk = f"(NOT {placeholder} AND NOT coalesce({junk}, FALSE))"
            parts.append(f"""SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS total_cells,
  count(*) FILTER (WHERE "{c}" IS NULL) AS null_cells,
  count(*) FILTER (WHERE "{c}" IS NOT NULL AND {t} = '') AS empty_cells,
  count(*) FILTER (WHERE {t} = 'None') AS none_cells,
  count(*) FILTER (WHERE {t} IN ({tokens})) AS token_cells,
  count(*) FILTER (WHERE {junk}) AS junk_cells,
  count(*) FILTER (WHERE NOT {placeholder} AND NOT {junk}) AS valid_cells
FROM {table}""")
        return " UNION ALL ".join(parts)

    sale_tokens = "'DATE_ERROR', 'STORE_ERROR', 'PRODUCT_ERROR', 'QUANTITY_ERROR', 'REVENUE_ERROR'"
    store_tokens = "'STORE_ERROR', 'LOCATION_ERROR', 'DEMOGRAPHICS_ERROR'"
    integer = "regexp_full_match({t}, '-?[0-9]{{1,18}}')"
    sale_cols = {
        "date": "(regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime({t}, '%Y-%m-%d') IS NOT NULL)",
        "store_ID": integer, "product_ID": None, "quantity_Sold": integer,
        "revenue": "(regexp_full_match({t}, '-?[0-9]+([.][0-9]{{1,2}})?') AND TRY_CAST({t} AS DECIMAL(18,2)) IS NOT NULL)",
    }
    from tillwright.plans.stream_sales import DECODED_SALE_MESSAGES_SQL

    bands = "".join(f"WHEN late < {limit} THEN '{label}' " for label, limit in LATENESS_BANDS)
    orders = "".join(f"WHEN late < {limit} THEN {i} " for i, (label, limit) in enumerate(LATENESS_BANDS, start=1))
    late_sql = f"""
SELECT CASE WHEN late IS NULL THEN {len(LATENESS_BANDS) + 2} WHEN late < 0 THEN 0 {orders}
            ELSE {len(LATENESS_BANDS) + 1} END AS band_order,
       CASE WHEN late IS NULL THEN 'unknown' WHEN late < 0 THEN 'early' {bands}ELSE 'over 30 days' END AS lateness_band,
       count(*) AS records, min(late) AS min_lateness_ms, max(late) AS max_lateness_ms
FROM (SELECT epoch_ms(r."timestamp") - CASE WHEN regexp_full_match(d.timestamp, '[0-9]+') AND length(d.timestamp) <= 18
             AND TRY_CAST(d.timestamp AS BIGINT) <= 9223372036854775 THEN TRY_CAST(d.timestamp AS BIGINT) END AS late
      FROM sale_messages r JOIN ({DECODED_SALE_MESSAGES_SQL}) d USING ("partition", "offset")) l
GROUP BY 1, 2 ORDER BY 1"""
    return {
        "late_message_profile": late_sql,
        "quartiles_exact": f"SELECT source, column_name, q1, q3 FROM ({per_source(quartiles)}) q",
        "iqr_fences": f"""SELECT source, column_name, q1, q3, CAST(lower AS DECIMAL(20,3)) AS lower,
       CAST(upper AS DECIMAL(20,3)) AS upper FROM ({per_source(quartiles)}) q""",
        "cleaning_funnel": f"{per_source(funnel)} UNION ALL {store_funnel}",
        "cleaning_fill_values": f"""SELECT * FROM ({cleaning_sql(*batch, fill_batch)}) b
UNION ALL SELECT * FROM ({cleaning_sql(*stream, fill_stream)}) s
UNION ALL SELECT * FROM (WITH cells AS ({STORE_CELLS_SQL}) {store_fills}) st""",
        "invalid_cell_profile": profile("csv_sale_rows", sale_cols, sale_tokens) + " UNION ALL "
        + profile("store_rows", {"store_name": None, "location": None, "demographics": None}, store_tokens),
    }


AUDIT_SQL = _audit_sql()
