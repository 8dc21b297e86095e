"""Land the sales topic as JSON lines, one folder per micro-batch.

Exactly-once landing rests on two things: offsets are checkpointed by Structured
Streaming, and each micro-batch overwrites its own ``batch_id=N`` folder, so a batch
replayed after a failure replaces what its first attempt wrote instead of adding to it.
A failed write raises, which stops the query before its offsets are committed. One
output folder belongs to one checkpoint.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwright.schemas import LANDED_SALE_COLUMNS, SALE_MESSAGE_SCHEMA, TOPIC_RECORD_SCHEMA
from tillwright.sources.topic import decode_sale_values

log = logging.getLogger(__name__)

DEFAULT_TRIGGER = "5 seconds"

#: What one micro-batch reads at most, by source, so that a long backlog lands in many batches.
MOST_RECORDS_PER_TRIGGER = 5_000_000
MOST_FILES_PER_TRIGGER = 100


def read_messages(spark: SparkSession, source: str = "kafka", path: str | None = None,
                  options: dict | None = None) -> DataFrame:
    """Subscribe to the topic as a stream of records (key, value, topic, partition,
    offset, timestamp, timestampType).

    ``source="kafka"`` needs ``kafka.bootstrap.servers`` and ``subscribe`` in
    ``options``; without ``startingOffsets`` a first run starts at the latest offset.
    Any file format (``"parquet"``, ``"json"``) reads a folder or glob of dumped records
    with the same columns. ``maxOffsetsPerTrigger`` or ``maxFilesPerTrigger`` in ``options``
    changes how much a micro-batch reads.
    """
    limit = {"maxOffsetsPerTrigger": MOST_RECORDS_PER_TRIGGER} if source == "kafka" else {"maxFilesPerTrigger": MOST_FILES_PER_TRIGGER}
    reader = spark.readStream.format(source).options(**(limit | (options or {})))
    if source == "kafka":
        return reader.load()
    return reader.schema(TOPIC_RECORD_SCHEMA).load(path)


@dataclass
class BatchLog:
    """Id and row count of every micro-batch landed by this process."""

    batches: list[tuple[int, int]] = field(default_factory=list)

    def record(self, batch_id: int, rows: int) -> None:
        self.batches.append((batch_id, rows))
        log.info("landed micro-batch %d with %d rows", batch_id, rows)


def land_batch(batch: DataFrame, batch_id: int, path: str, batch_log: BatchLog | None = None) -> int:
    """Write one micro-batch as JSON lines to ``path/batch_id=N``, replacing what an
    earlier attempt of the same batch wrote (that folder is this batch's own output and
    nothing else's); an empty batch writes nothing. Returns the row count. A failed write
    raises."""
    # Kept for the emptiness test and the write, so the source is read once per batch; what
    # one trigger reads is limited.
    batch = batch.persist()
    try:
        if batch.isEmpty():
            return 0
        seen = Observation(f"landed_{batch_id}")
        counted = batch.observe(seen, F.count(F.lit(1)).alias("rows"))
        counted.write.mode("overwrite").json(f"{path}/batch_id={batch_id}")
        rows = int(seen.get["rows"])
    finally:
        batch.unpersist()
    if batch_log is not None:
        batch_log.record(batch_id, rows)
    return rows


def land_batches(stream: DataFrame, path: str, checkpoint: str, trigger: str | None = DEFAULT_TRIGGER,
                 available_now: bool = False, batch_log: BatchLog | None = None,
                 prepare: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    """Start a query that appends each non-empty micro-batch of ``stream`` as JSON lines
    under ``path/batch_id=N``, checkpointing offsets in ``checkpoint``.

    ``prepare`` turns each micro-batch into the rows to land (decoding, for instance).
    Fires every ``trigger`` interval, or once over everything available when
    ``available_now``; resumes from the checkpoint after a stop.
    """
    batch_log = batch_log if batch_log is not None else BatchLog()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        land_batch(prepare(batch) if prepare is not None else batch, batch_id, path, batch_log)

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def run_checkpointed(query: StreamingQuery, timeout: float | None = None) -> StreamingQuery:
    """Block until the query ends (or ``timeout`` seconds pass); re-raise its failure."""
    query.awaitTermination(timeout)
    if query.exception() is not None:
        raise query.exception()
    return query


def progress_counts(query: StreamingQuery) -> list[tuple[int, int]]:
    """``(batch id, input rows)`` of the query's recent micro-batches, from its progress
    reports (kept by Spark for the last few batches)."""
    return [(p.batchId, p.numInputRows) for p in query.recentProgress]


def read_landed(spark: SparkSession, path: str, with_batch_id: bool = False) -> DataFrame:
    """The landed dataset read back with its declared schema."""
    df = spark.read.schema(SALE_MESSAGE_SCHEMA).option("basePath", path).json(f"{path}/batch_id=*")
    cols = list(LANDED_SALE_COLUMNS) + (["batch_id"] if with_batch_id else [])
    return df.select(*cols)


def batch_counts(spark: SparkSession, path: str) -> DataFrame:
    """Row count of every landed micro-batch, read from the landed folders."""
    return (read_landed(spark, path, with_batch_id=True)
            .groupBy(F.col("batch_id").cast("bigint").alias("batch_id"))
            .agg(F.count(F.lit(1)).alias("row_count")))


def ingest_sales_stream(spark: SparkSession, path: str, checkpoint: str, source: str = "kafka",
                        source_path: str | None = None, options: dict | None = None,
                        available_now: bool = False, trigger: str | None = DEFAULT_TRIGGER,
                        batch_log: BatchLog | None = None) -> StreamingQuery:
    """The whole job: subscribe, decode each value with the declared schema, land."""
    records = read_messages(spark, source, source_path, options).select("value")
    return land_batches(records, path, checkpoint, trigger, available_now, batch_log,
                        prepare=decode_sale_values)
