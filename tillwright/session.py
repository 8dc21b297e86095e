"""Session-level helpers: where intermediate tables go.

Intermediate tables are written under the folder the cluster names in
``spark.checkpoint.dir``; it must be shared storage (HDFS, S3, ...), so a lost
executor never takes a materialised stage with it.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession


#: Has Spark delete an execution's shuffle files as soon as it ends.
DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_writes: Counter[SparkSession] = Counter()
_settings_before: dict[SparkSession, str] = {}
_lock = Lock()
#: The tables written by the step at work, where it is one that :func:`settled` runs.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


@contextmanager
def dropped_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Executions begun inside leave no shuffle files behind. Otherwise these stay until the
    JVM happens to collect garbage, and a job of many steps fills the executors' disks. The
    session gets its own setting back when the last of several threads is done."""
    with _lock:
        if not _writes[spark]:
            _settings_before[spark] = spark.conf.get(DROP_SHUFFLE_FILES, "false")
            spark.conf.set(DROP_SHUFFLE_FILES, "true")
        _writes[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _writes[spark] -= 1
            if not _writes[spark]:
                spark.conf.set(DROP_SHUFFLE_FILES, _settings_before.pop(spark))
                del _writes[spark]


def workspace_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, from ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage so that "
            "intermediate tables survive the loss of an executor"
        )
    return path.rstrip("/")


def session_key(spark: SparkSession) -> str:
    """Identifies the running application, for caching tables built once per session."""
    return spark.conf.get("spark.app.id", None) or str(id(spark))


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the workspace, for one table of one run."""
    return f"{workspace_dir(spark)}/tillwright/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the workspace and return the table read back.

    This cuts the lineage (a retried task re-reads the table instead of redoing the
    shuffles above it), lets several consumers share one computation, and gives the
    planner real file sizes for its broadcast decisions. The shuffle files behind it go once it is written.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    with dropped_shuffle_files(spark):
        df.write.mode("errorifexists").parquet(path)
    if (written := _written.get()) is not None:
        written.append(path)
    return spark.read.parquet(path)


def settled(build: Callable[[], DataFrame], name: str) -> DataFrame:
    """``materialize`` what ``build`` returns, then delete the tables that it materialized on the way.

    Large intermediate tables thus take no disk while the next step runs. Nothing but the result may
    still read them; tables written from other threads stay.
    """
    on_the_way: list[str] = []
    token = _written.set(on_the_way)
    try:
        built = build()
    finally:
        _written.reset(token)
    result = materialize(built, name)
    spark = result.sparkSession
    for path in on_the_way:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    return result


def run_concurrently(*tasks: Callable[[], Any]) -> list[Any]:
    """Run independent plan-building steps from separate driver threads, so their Spark
    jobs are scheduled side by side instead of one after another; results in order."""
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]
