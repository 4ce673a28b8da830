"""Event-time run-out windows over arriving readings files.

Windows are ``[start, start + length)`` with a start at every ``slide``
boundary (two-day windows sliding by one day by default); each reading falls
in every window that contains its time, whichever file brought it.

``event_time_windows``              no watermark: late rows keep updating
                                    old windows.  Update mode writes only the
                                    changed window counts per batch; the
                                    current table is each key's latest change.
``event_time_windows_watermarked``  a watermark ``delay`` behind the latest
                                    reading time closes windows; append mode
                                    emits each window once, when it closes,
                                    and rows behind the watermark are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from usagelens.functions.columns import epoch_seconds_wallclock, is_runout
from usagelens.sources.tables import READINGS_SCHEMA
from usagelens.streaming.runner import (landing_stream, latest_per_key, read_all_batches, run_available,
                                        stream_session, write_batch)

WINDOW_SCHEMA = StructType([
    StructField("window_start", TimestampNTZType()),
    StructField("window_end", TimestampNTZType()),
    StructField("station", StringType()),
    StructField("runouts", LongType()),
])


def windowed_runouts(readings: DataFrame, length: str = "2 days", slide: str = "1 day") -> DataFrame:
    """Run-outs per station and event-time window (rows with null times ignored)."""
    w = F.window("ts", length, slide)
    return (readings.where(is_runout() & F.col("ts").isNotNull())
            .groupBy(w.alias("w"), "station").agg(F.count(F.lit(1)).alias("runouts"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "station", "runouts"))


def event_time_windows(spark: SparkSession, landing: str, changes: str, checkpoint: str,
                       length: str = "2 days", slide: str = "1 day", schema=READINGS_SCHEMA, batch_partitions: int | None = None) -> DataFrame:
    """Maintain window counts as files land; returns the current count of every window and station."""
    ss = stream_session(spark, batch_partitions)
    counts = windowed_runouts(landing_stream(ss, landing, schema), length, slide)

    def on_batch(updated: DataFrame, batch_id: int) -> None:
        write_batch(updated, changes, batch_id)

    run_available(counts, on_batch, checkpoint, output_mode="update")
    return latest_per_key(read_all_batches(spark, changes, WINDOW_SCHEMA), ["window_start", "station"]) \
        .select("window_start", "window_end", "station", "runouts")


def _as_utc_instant(ts_ntz) -> F.Column:
    """A wall-clock timestamp as the instant with the same UTC reading (zone-free)."""
    return F.timestamp_seconds(epoch_seconds_wallclock(ts_ntz))


def _as_wallclock(instant: F.Column) -> F.Column:
    """Inverse of ``_as_utc_instant`` for whole-second values."""
    secs = F.unix_seconds(instant)
    day = F.date_from_unix_date(F.floor(secs / 86400).cast("int"))
    rest = secs - F.floor(secs / 86400) * 86400
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day),
                                (rest / 3600).cast("int"), ((rest % 3600) / 60).cast("int"), rest % 60)


def event_time_windows_watermarked(spark: SparkSession, landing: str, out: str, checkpoint: str,
                                   length: str = "2 days", slide: str = "1 day", delay: str = "1 day",
                                   schema=READINGS_SCHEMA, batch_partitions: int | None = None) -> DataFrame:
    """Windows emitted once, when the watermark passes their end; returns all emitted windows.

    Watermarks need an instant type, so reading times are mapped to the
    instant with the same UTC reading and back; windows stay aligned to
    wall-clock midnight whatever the session time zone.
    """
    ss = stream_session(spark, batch_partitions)
    stream = landing_stream(ss, landing, schema)
    timed = (stream.where(is_runout() & F.col("ts").isNotNull())
             .withColumn("event_time", _as_utc_instant("ts"))
             .withWatermark("event_time", delay))
    w = F.window("event_time", length, slide)
    counts = (timed.groupBy(w.alias("w"), "station").agg(F.count(F.lit(1)).alias("runouts"))
              .select(_as_wallclock(F.col("w.start")).alias("window_start"),
                      _as_wallclock(F.col("w.end")).alias("window_end"), "station", "runouts"))

    def on_batch(closed: DataFrame, batch_id: int) -> None:
        write_batch(closed, out, batch_id)

    run_available(counts, on_batch, checkpoint, output_mode="append")
    return read_all_batches(spark, out, WINDOW_SCHEMA).select(
        "window_start", "window_end", "station", "runouts")
