"""Raw-zone landing: the CSV drop, the store snapshot, the sales stream and its
compaction, each with the check a reader runs on what was landed.

Landed folders are created under the session's workspace (``spark.checkpoint.dir``),
one fresh folder per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwright.schemas import CSV_SALE_SCHEMA, SALE_MESSAGE_SCHEMA, STORE_ROW_COLUMNS, STORE_SNAPSHOT_SCHEMA
from tillwright.session import fresh_path
from tillwright.sources.database import snapshot_table
from tillwright.sources.files import compact_files, describe_dataset, land_csv, read_csv, read_json
from tillwright.streaming.ingest import BatchLog, batch_counts, ingest_sales_stream, read_landed, run_checkpointed
from tillwright.plans.tables import read_raw, read_table, stream_glob


def inspect_dataset(df: DataFrame, preview_rows: int = 20, show: bool = True) -> DataFrame:
    """Show the first rows for a reader and return the row count and schema as a table."""
    if show:
        df.show(preview_rows, truncate=False)
    return describe_dataset(df)


def land_sales_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the CSV drop (trimmed) and return it as read back: every column text."""
    dst = land_csv(read_raw(spark, tables_dir, "csv_sale_rows"), fresh_path(spark, "raw-csv"))
    return read_csv(spark, dst, CSV_SALE_SCHEMA)


def inspect_landed_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inspect_dataset(land_sales_csv(spark, tables_dir))


def snapshot_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot the store table into the raw zone and return it as read back."""
    table = read_store_table(spark, tables_dir)
    dst = snapshot_table(table, fresh_path(spark, "raw-stores"))
    return read_csv(spark, dst, STORE_SNAPSHOT_SCHEMA, multi_line=True)


def read_store_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole store table in one scan, which Spark splits by file ranges."""
    return read_table(spark, tables_dir, "store_rows")


def land_sales_stream(spark: SparkSession, tables_dir: str, restarts: int = 1) -> tuple[str, BatchLog]:
    """Run the ingestion over the dumped topic until caught up, then restart it
    ``restarts`` times from its checkpoint (which must land nothing twice)."""
    out, checkpoint = fresh_path(spark, "raw-sales-stream"), fresh_path(spark, "checkpoint")
    batches = BatchLog()
    for _ in range(1 + restarts):
        q = ingest_sales_stream(spark, out, checkpoint, source="parquet",
                                source_path=stream_glob(tables_dir, "sale_messages"),
                                available_now=True, batch_log=batches)
        run_checkpointed(q)
    return out, batches


def ingest_sales_stream_query(spark: SparkSession, tables_dir: str, restarts: int = 1) -> DataFrame:
    out, _ = land_sales_stream(spark, tables_dir, restarts)
    return read_landed(spark, out)


def stream_batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, _ = land_sales_stream(spark, tables_dir)
    return batch_counts(spark, out)


def compact_landed_sales(spark: SparkSession, tables_dir: str, files: int = 1) -> DataFrame:
    out, _ = land_sales_stream(spark, tables_dir, restarts=0)
    dst = compact_files(spark, f"{out}/batch_id=*", fresh_path(spark, "compacted-sales"), files,
                        SALE_MESSAGE_SCHEMA)
    return read_json(spark, dst, SALE_MESSAGE_SCHEMA)


def inspect_landed_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, _ = land_sales_stream(spark, tables_dir, restarts=0)
    dst = compact_files(spark, f"{out}/batch_id=*", fresh_path(spark, "compacted-sales"), None,
                        SALE_MESSAGE_SCHEMA)
    return inspect_dataset(read_json(spark, dst))


# DuckDB SQL stating what each landing returns when read back, over the raw tables.
def _landing_sql() -> dict[str, str]:
    from tillwright.plans.stream_sales import DECODED_SALE_MESSAGES_SQL

    ws = "chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)"

    def trimmed(c: str, alias: str | None = None) -> str:
        return f"nullif(trim(CAST(\"{c}\" AS VARCHAR), {ws}), '') AS \"{alias or c}\""

    sale_cols = ("date", "store_ID", "product_ID", "quantity_Sold", "revenue")
    decoded = f"SELECT timestamp, store_id, product_id, quantity_sold, revenue FROM ({DECODED_SALE_MESSAGES_SQL}) d"

    def described(names_types: list[tuple[str, str]], table: str) -> str:
        rows = ", ".join(f"('{n}', {i}, '{t}')" for i, (n, t) in enumerate(names_types, start=1))
        return (f"SELECT column_name, CAST(ordinal AS INTEGER) AS ordinal, data_type, "
                f"(SELECT count(*) FROM {table}) AS row_count FROM (VALUES {rows}) v(column_name, ordinal, data_type)")

    return {
        "land_sales_csv": f"SELECT {', '.join(trimmed(c) for c in sale_cols)} FROM csv_sale_rows",
        "snapshot_stores": "SELECT " + ", ".join(trimmed(c) for c in STORE_ROW_COLUMNS) + " FROM store_rows",
        "read_store_table": "SELECT store_id, store_name, location, demographics FROM store_rows",
        "inspect_landed_csv": described([(c, "string") for c in sale_cols], "csv_sale_rows"),
        "inspect_landed_json": described([("product_id", "string"), ("quantity_sold", "bigint"), ("revenue", "double"),
                                          ("store_id", "bigint"), ("timestamp", "string")], "sale_messages"),
        "ingest_sales_stream": decoded,
        "compact_landed_sales": decoded,
    }


LANDING_SQL = _landing_sql()
