"""File sources and sinks on any Hadoop-compatible URI (local, HDFS, S3A, ...)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwright.functions.validity import blank_to_null


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             sep: str = ",", multi_line: bool = False) -> DataFrame:
    """Headered CSV; without a schema every column is read as text (no inference pass)."""
    reader = spark.read.option("header", True).option("sep", sep).option("multiLine", multi_line)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", False)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Headered CSV folder; fails if it exists unless the caller passes another save mode
    (``overwrite`` to replace it). Values are written as given."""
    (df.write.mode(mode).option("header", True)
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .csv(path))
    return path


def read_json(spark: SparkSession, path: str, schema: T.StructType | None = None,
              sampling_ratio: float = 1.0) -> DataFrame:
    """JSON lines; with no schema one is inferred from a sample of the rows."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("samplingRatio", sampling_ratio)
    return reader.json(path)


def write_json(df: DataFrame, path: str, mode: str = "errorifexists", compression: str | None = None) -> str:
    """JSON lines; null fields are left out of each object."""
    writer = df.write.mode(mode)
    if compression is not None:
        writer = writer.option("compression", compression)
    writer.json(path)
    return path


def trim_fields(df: DataFrame) -> DataFrame:
    """Strip outer white space from column names and text values; blanks become null."""
    cols = []
    for f in df.schema.fields:
        name = f.name.strip()
        if isinstance(f.dataType, T.StringType):
            cols.append(blank_to_null(F.col(f"`{f.name}`")).alias(name))
        else:
            cols.append(F.col(f"`{f.name}`").alias(name))
    return df.select(*cols)


def land_csv(raw: DataFrame, dst: str, mode: str = "errorifexists") -> str:
    """Copy a CSV drop to the raw zone as headered CSV, trimming names and values.
    ``mode="overwrite"`` replaces an earlier landing at ``dst``."""
    return write_csv(trim_fields(raw), dst, mode=mode)


def compact_files(spark: SparkSession, src: str, dst: str, files: int | None = 1,
                  schema: T.StructType | None = None, mode: str = "errorifexists") -> str:
    """Rewrite the JSON files under ``src`` as ``files`` uncompressed JSON files in ``dst``.

    ``src`` is left as it is; ``dst`` must not exist unless ``mode="overwrite"`` is given
    to replace it. A round-robin repartition spreads the
    rows evenly over the files, one writing task each. With ``files=None`` Spark merges small
    partitions up to its advisory partition size, and each becomes a file.
    """
    if dst.rstrip("/") == src.rstrip("/"):
        raise ValueError("compaction must write to a folder other than its input")
    df = read_json(spark, src, schema)
    if schema is not None:
        df = df.select(*schema.fieldNames())
    spread_out = df.hint("rebalance") if files is None else df.repartition(files)
    write_json(spread_out, dst, mode=mode, compression="none")
    return dst


def describe_dataset(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name``, 1-based ``ordinal``, ``data_type`` and the
    dataset's ``row_count`` (the same on every row). One counting job, no join."""
    counted = df.agg(F.count(F.lit(1)).alias("row_count"))
    rows = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(i).cast("int").alias("ordinal"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("row_count"),
        )
        for i, f in enumerate(df.schema.fields, start=1)
    ]
    return counted.select(F.inline(F.array(*rows)))

