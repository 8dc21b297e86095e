"""Past versions of the rows of a table, from snapshots of it.

The history is a Parquet folder with one part per snapshot, ``as_of=<day>``. A part holds the rows
that were current on its day and those that ended with it, so merging a snapshot reads one part and
writes one, and no written file changes.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _read(spark: SparkSession, path: str, columns: T.StructType) -> DataFrame:
    extra = [T.StructField(c, T.DateType()) for c in ("valid_from", "valid_to", "as_of")]
    return spark.read.schema(T.StructType([*columns, *extra])).parquet(path)


def start_history(snapshot: DataFrame, path: str, day: date) -> None:
    """Begin a history with its first snapshot; the folder must be new."""
    first = snapshot.withColumns({"valid_from": F.lit(day), "valid_to": F.lit(None).cast("date")})
    first.write.mode("errorifexists").parquet(f"{path}/as_of={day}")


def merge_snapshot(snapshot: DataFrame, path: str, day: date, key: str) -> None:
    """Merge the snapshot of ``day`` into the history. A row whose values differ from the current
    version's (nulls match) ends that version and begins another; one that is missing only ends it.

    ``key`` is unique in the snapshot. A snapshot already merged changes nothing; one older than
    the latest is refused.
    """
    spark, columns = snapshot.sparkSession, snapshot.schema
    history = _read(spark, path, columns)
    latest = history.agg(F.max("as_of")).first()[0]
    if latest == day:
        return
    if latest is None or latest > day:
        raise ValueError(f"the history's latest snapshot is of {latest}, not before {day}")
    values = [F.col(f"`{c}`") for c in columns.names if c != key]
    old = history.where((F.col("as_of") == F.lit(latest)) & F.col("valid_to").isNull()).select(
        F.col(key).alias("_key"), F.struct(*values).alias("old"), F.col("valid_from").alias("since")
    )
    new = snapshot.select(F.col(key).alias("_key"), F.struct(*values).alias("new"))

    def version(row: str, valid_from, valid_to):
        return F.struct(F.col(row).alias("row"), valid_from.cast("date").alias("valid_from"), valid_to.cast("date").alias("valid_to"))

    today, never = F.lit(day), F.lit(None)
    kept = F.col("old").isNotNull() & F.col("new").isNotNull() & F.col("old").eqNullSafe(F.col("new"))
    ended = F.when(F.col("old").isNotNull(), version("old", F.col("since"), today))
    begun = F.when(F.col("new").isNotNull(), version("new", today, never))
    versions = F.when(kept, F.array(version("old", F.col("since"), never))).otherwise(F.array_compact(F.array(ended, begun)))
    merged = old.join(new, "_key", "full").select("_key", F.explode(versions).alias("v"))
    rows = merged.select(
        *[F.col("_key").alias(key) if c == key else F.col(f"v.row.`{c}`") for c in columns.names], "v.valid_from", "v.valid_to"
    )
    # Where an earlier attempt stopped, nothing of it was committed, so its folder may be filled.
    rows.write.mode("append").parquet(f"{path}/as_of={day}")


def read_history(spark: SparkSession, path: str, columns: T.StructType) -> DataFrame:
    """Every version with ``valid_from`` and ``valid_to`` (the first snapshot's day without it; null
    while it is current)."""
    history = _read(spark, path, columns)
    latest = history.agg(F.max("as_of")).scalar()
    return history.where(F.col("valid_to").isNotNull() | (F.col("as_of") == latest)).drop("as_of")
