"""Ingest raw line files as they land: daily readings one file per micro-batch, small hourly files many.

Each batch parses its lines once and writes them in one job, in separate folders for
typed rows and quarantined lines.  A restart resumes at the first batch not committed
in the checkpoint.  Line tables go through Spark's file sink, whose log lists the files
of each batch once, also after a replay; raw text files, whose lines are numbered batch
by batch, go to a folder per batch, which a replay rewrites.  So every line ends up
exactly once in one of the two tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, StructField, StructType

from usagelens.plans.ingest import (PAGEVIEW_QUARANTINE_SCHEMA, READING_QUARANTINE_SCHEMA,
                                    TYPED_PAGE_VIEWS_SCHEMA, TYPED_READINGS_SCHEMA)
from usagelens.sources.lines import sort_pageview_lines, sort_reading_lines
from usagelens.sources.tables import LINES_SCHEMA
from usagelens.sources.textfiles import line_file_stream, number_lines
from usagelens.streaming.runner import (await_end, landing_stream, read_all_batches, run_available, stream_session,
                                        write_batch)


def _ingest(spark: SparkSession, landing: str, out: str, checkpoint: str, sort: Callable[[DataFrame], DataFrame],
            text: bool = False, files_per_batch: int = 1) -> None:
    if text:
        run_available(line_file_stream(spark, landing, files_per_batch), lambda lines, batch_id: write_batch(
            sort(number_lines(lines)), out, batch_id, partition_by="malformed"), checkpoint)
    else:
        await_end(sort(landing_stream(spark, landing, LINES_SCHEMA, files_per_batch)).writeStream.format("parquet")
                  .partitionBy("malformed").option("checkpointLocation", checkpoint)
                  .trigger(availableNow=True).start(out))


def stream_reading_lines(spark: SparkSession, landing: str, out: str, checkpoint: str,
                         text: bool = False, batch_partitions: int | None = None) -> DataFrame:
    """Ingest landed readings files; returns the typed readings written so far.

    Landed files are Parquet tables of ``(source_file, line_no, value)`` or,
    with ``text=True``, the raw text files themselves.
    """
    ss = stream_session(spark, batch_partitions)
    _ingest(ss, landing, out, checkpoint, sort_reading_lines, text)
    return typed_table(spark, out, TYPED_READINGS_SCHEMA)


def stream_pageview_lines(spark: SparkSession, landing: str, out: str, checkpoint: str,
                          text: bool = False, batch_partitions: int | None = None, files_per_batch: int = 64) -> DataFrame:
    """Ingest landed page-view files (line tables, or raw text with ``text=True``), up to ``files_per_batch`` at once."""
    ss = stream_session(spark, batch_partitions)
    _ingest(ss, landing, out, checkpoint, sort_pageview_lines, text, files_per_batch)
    return typed_table(spark, out, TYPED_PAGE_VIEWS_SCHEMA)


def _sorted_table(spark: SparkSession, out: str, schema: StructType, malformed: bool) -> DataFrame:
    rows = read_all_batches(spark, out, StructType([*schema.fields, StructField("malformed", BooleanType())]))
    return rows.where(rows.malformed == malformed).select(*schema.names)


def typed_table(spark: SparkSession, out: str, schema: StructType) -> DataFrame:
    return _sorted_table(spark, out, schema, malformed=False)


def quarantine_table(spark: SparkSession, out: str, kind: str = "readings") -> DataFrame:
    schema = READING_QUARANTINE_SCHEMA if kind == "readings" else PAGEVIEW_QUARANTINE_SCHEMA
    return _sorted_table(spark, out, schema, malformed=True)
