"""Running micro-batch jobs over a landing folder.

Files land in a monitored folder; the file source picks them up in order of
modification time.  With one file per trigger, micro-batch ``n`` is the
``n``-th file to land, and Spark's batch id is that position.  A query keeps
its progress in its checkpoint folder and resumes there after a stop or a
crash; starting afresh needs a new checkpoint folder.

Results are written per batch into ``<root>/batch_id=<n>`` folders with
``overwrite``: a batch that is retried after a failure rewrites the same
folder, so nothing is counted twice (exactly-once output without a
transactional sink).
"""

from __future__ import annotations

import json
import re
import time
import warnings
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from usagelens.session import checkpoint_root


def stream_session(spark: SparkSession, batch_partitions: int | None = None) -> SparkSession:
    """The session a stream and its batch handler run in.

    A micro-batch holds the files of one trigger, usually far less than a
    batch job, so its shuffles (and the state store of a stateful query)
    want fewer partitions than the session default.  With
    ``batch_partitions`` set, the stream gets its own session on the same
    Spark context with that shuffle width; the caller's settings stay as
    they are.  Size it to the bytes per trigger / ~128 MB.
    """
    if not batch_partitions:
        return spark
    own = spark.newSession()
    own.conf.set("spark.sql.shuffle.partitions", str(batch_partitions))
    if batch_partitions == 1:  # so few rows that generating code for each batch costs more than it saves
        own.conf.set("spark.sql.codegen.wholeStage", "false")
    if checkpoint_root(spark).startswith("file:"):
        # On a local disk the default manager starts system processes for every log file it writes.
        own.conf.set("spark.sql.streaming.checkpointFileManagerClass", _LOCAL_LOGS)
    for name, value in _SHORT_LOGS.items():
        own.conf.set(name, value)
    return own


_LOCAL_LOGS = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"

#: The file source lists its log folder in every batch and keeps ten minutes of log files
#: there.  Only the query itself reads them, and a restart needs those of the last batches.
_SHORT_LOGS = {
    "spark.sql.streaming.minBatchesToRetain": "10",
    "spark.sql.streaming.fileSource.log.cleanupDelay": "1s",
}


#: The file source skips, without a word, files this much older than the newest it has
#: seen; its own default is a week, which a late upload can exceed.  The price of never
#: skipping is that the names of all files seen stay in memory, about 100 bytes each.
MAX_FILE_AGE = "36500d"


def landing_stream(spark: SparkSession, landing: str, schema: StructType,
                   files_per_batch: int = 1) -> DataFrame:
    """Parquet files of ``landing`` as a stream, ``files_per_batch`` files per micro-batch."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch).option("maxFileAge", MAX_FILE_AGE)
            .parquet(landing))


def arrival_stream(spark: SparkSession, landing: str, files_per_batch: int) -> DataFrame:
    """``landed`` (milliseconds) and ``path`` of the files of ``landing`` as a stream, but for those of no bytes."""
    return (spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary")
            .option("maxFilesPerTrigger", files_per_batch).option("maxFileAge", MAX_FILE_AGE)
            .load(landing).select(F.unix_millis("modificationTime").alias("landed"), "path"))  # their contents are not read


def files_of_no_bytes(spark: SparkSession, landing: str) -> list[tuple[int, str]]:
    """When each file of ``landing`` that has no bytes landed, and its path, in order: Spark's readers pass over them."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(landing)
    found = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)
    return sorted((file.getModificationTime(), file.getPath().toString()) for file in found
                  if file.getLen() == 0 and file.isFile() and file.getPath().getName()[0] not in "._")


def exact_path(path: str) -> str:
    """A path for Spark's readers that names just this file, whatever characters are in its name."""
    return re.sub(r"([][{}*?\\])", r"\\\1", path)


def start(stream: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str,
          output_mode: str = "append", processing_time: str | None = None,
          name: str | None = None) -> StreamingQuery:
    """Start ``on_batch`` for every micro-batch.

    Without ``processing_time`` the query processes what has landed and
    stops (``availableNow``); with it, it keeps polling at that interval.
    """
    writer = (stream.writeStream.foreachBatch(on_batch).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    else:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_available(stream: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str = "append") -> None:
    """Process every file that has landed, then return; raises if a batch failed."""
    await_end(start(stream, on_batch, checkpoint, output_mode))


def await_end(query: StreamingQuery) -> None:
    """Wait until a query has ended by itself; raises if a batch failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def run_for(queries: Iterable[StreamingQuery], seconds: float, drain_seconds: float = 120.0) -> None:
    """Let running queries work for ``seconds`` of wall-clock time, then stop them between batches.

    After the budget each query is stopped once its current micro-batch has
    finished (waiting at most ``drain_seconds``), so no batch is cut off
    half-written.  The session stays usable, and a later start resumes from
    the checkpoint.
    """
    queries = list(queries)
    deadline = time.monotonic() + seconds
    for q in queries:
        remaining = deadline - time.monotonic()
        if remaining > 0:
            q.awaitTermination(remaining)
    for q in queries:
        limit = time.monotonic() + drain_seconds
        while q.isActive and q.status.get("isTriggerActive"):
            if time.monotonic() >= limit:
                warnings.warn(f"stopping query {q.id} inside a micro-batch after {drain_seconds} s; "
                              "a restart runs that batch again")
                break
            time.sleep(0.05)
        q.stop()


def show_each_batch(rows: int = 10, order_by: list | None = None) -> Callable[[DataFrame, int], None]:
    """A batch handler that prints a header and the first ``rows`` rows of each micro-batch.

    For watching a stream from a terminal; ``order_by`` sorts each batch
    first (a bounded top-``rows``, not a full sort).
    """
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        head = batch.orderBy(*order_by).limit(rows) if order_by else batch.limit(rows)
        print(f"-------- batch {batch_id} --------")
        head.show(rows, truncate=False)
    return on_batch


# --------------------------------------------------------------------------- per-batch tables

def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: str | None = None) -> None:
    """Write one batch's rows to its own folder, replacing a previous attempt.

    The stream's checkpoint says which batches are complete, so no marker file is written.
    """
    writer = df.write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(batch_path(root, batch_id))


def write_rows(spark: SparkSession, rows: list[Row], root: str, batch_id: int) -> None:
    """Write the few result rows of a batch, such as a top ten, to its own folder, replacing a previous attempt.

    The rows are in the driver already, so one small JSON file is written without a
    Spark job.  It goes through Spark's file systems and may lie in any store.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{batch_path(root, batch_id)}/rows.json")
    out = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path, True)
    try:
        out.write(bytearray("".join(json.dumps(row.asDict()) + "\n" for row in rows).encode()))
    finally:
        out.close()


def read_rows(spark: SparkSession, root: str, schema: StructType, batch_ids: Iterable[int] | None = None) -> DataFrame:
    """Rows written by ``write_rows``, of the listed batches or of all, with ``batch_id``."""
    paths = [root] if batch_ids is None else [batch_path(root, b) for b in batch_ids]
    return spark.read.schema(with_batch_id(schema)).option("basePath", root).json(paths)


def with_batch_id(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + [StructField("batch_id", LongType())])


def read_batches(spark: SparkSession, root: str, batch_ids: Iterable[int], schema: StructType) -> DataFrame:
    """Rows of the listed batches only (only their folders are listed), with ``batch_id``."""
    paths = [batch_path(root, b) for b in batch_ids]
    if not paths:
        return spark.createDataFrame([], with_batch_id(schema))
    return (spark.read.schema(with_batch_id(schema)).option("basePath", root)
            .parquet(*paths))


def read_all_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Rows of every batch written so far, with ``batch_id``."""
    return spark.read.schema(with_batch_id(schema)).parquet(root)


def write_state(df: DataFrame, root: str, batch_id: int, keep: int) -> None:
    """Write a batch's state where only the last ``keep`` batches have a folder.

    The folder of the batch ``keep`` before is written over, so the state stays the same
    size however long the stream runs.  A batch that is retried writes its own again.
    """
    write_batch(df, root, batch_id % keep)


def read_state(spark: SparkSession, root: str, batch_ids: Iterable[int], schema: StructType, keep: int) -> DataFrame:
    """State of the listed batches, all among the last ``keep``."""
    return read_batches(spark, root, [b % keep for b in batch_ids], schema).select(*schema.names)


def latest_per_key(changes: DataFrame, keys: list[str]) -> DataFrame:
    """From a change log with ``batch_id``, the row of each key's latest batch."""
    value_cols = [c for c in changes.columns if c not in keys and c != "batch_id"]
    latest = F.max_by(F.struct(*value_cols), "batch_id")
    return (changes.groupBy(*keys).agg(latest.alias("_v"))
            .select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols]))
