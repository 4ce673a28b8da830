"""Feed health from the file-arrival log.

``file_arrivals`` has one row per file: its feed, when it landed in the
monitored folder (null if it never did) and whether it is on the replay
allow-list.  Times are handled as epoch seconds so no session time zone is
involved: a file's period end is computed from the date in its name, read
as UTC.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.functions.columns import is_runout, reading_day
from usagelens.session import ship_by_value
from usagelens.sources import tables

ship_by_value(__name__)

# File-name prefixes of daily and hourly files.
DAILY_PREFIXES = ["bikeMon_", "bikeLog_"]
HOURLY_PREFIXES = ["pageviews-", "pvraw-"]


def period_end_epoch(source_file: str = "source_file") -> F.Column:
    """Epoch seconds at which a file's period ends.

    Daily files end at the midnight after their ``YYYYMMDD`` date, hourly
    files one hour after their ``YYYYMMDD-HH``.
    """
    s = F.col(source_file)
    ymd = F.regexp_extract(s, r"(\d{8})", 1)
    day = F.when(ymd != "", F.concat_ws("-", F.substring(ymd, 1, 4), F.substring(ymd, 5, 2),
                                        F.substring(ymd, 7, 2))).try_cast("date")
    day_start = F.unix_date(day).cast("long") * 86400
    hour = F.regexp_extract(s, r"\d{8}-(\d{2})", 1)
    daily = F.lit(False)
    for p in DAILY_PREFIXES:
        daily = daily | s.startswith(p)
    hourly = F.lit(False)
    for p in HOURLY_PREFIXES:
        hourly = hourly | s.startswith(p)
    return (F.when(daily, day_start + 86400)
            .when(hourly & (hour != ""), day_start + (hour.cast("long") + 1) * 3600))


def file_arrival_delays(arrivals: DataFrame) -> DataFrame:
    """Per feed: files, files that never arrived, files over an hour late, worst delay in minutes."""
    landed = F.unix_micros("landed_at").cast("double") / 1e6
    delay = landed - period_end_epoch()
    return (arrivals.withColumn("_delay", delay).groupBy("feed")
            .agg(F.count(F.lit(1)).alias("files"),
                 F.count_if(F.col("landed_at").isNull()).alias("never_arrived"),
                 F.count_if(F.col("_delay") > 3600).alias("late"),
                 (F.max("_delay") / 60.0).alias("max_delay_minutes")))


FILE_ARRIVAL_DELAYS_SQL = """
with e as (
  select *, case
      when source_file like 'bikeMon\\_%' escape '\\' or source_file like 'bikeLog\\_%' escape '\\'
        then epoch(strptime(regexp_extract(source_file, '(\\d{8})', 1), '%Y%m%d')) + 86400
      when source_file like 'pageviews-%' or source_file like 'pvraw-%'
        then epoch(strptime(regexp_extract(source_file, '(\\d{8}-\\d{2})', 1), '%Y%m%d-%H')) + 3600
    end as period_end
  from file_arrivals)
select feed, count(*)::bigint as files, count(*) filter (where landed_at is null)::bigint as never_arrived,
       count(*) filter (where epoch(landed_at) - period_end > 3600)::bigint as late,
       max(epoch(landed_at) - period_end) / 60.0 as max_delay_minutes
from e group by feed
"""


def _earlier_and_greater(keys: np.ndarray, times: np.ndarray) -> np.ndarray:
    """For each position, how many others have a greater key and a strictly earlier time.

    Of two different key ranks, the greater has a 1 and the smaller a 0 at the highest
    bit where they differ.  So each bit is counted on its own, among the ranks that
    agree in all higher bits, with one sort and one running sum.
    """
    rank = np.unique(keys, return_inverse=True)[1].astype(np.int64)
    time = np.unique(times, return_inverse=True)[1].astype(np.int64)
    span = int(time.max()) + 1
    found = np.zeros(len(rank), dtype=np.int64)
    for bit in range(int(rank.max()).bit_length()):
        group = (rank >> (bit + 1)) * span
        slot = group + time
        order = np.argsort(slot, kind="stable")
        greater = (rank >> bit) & 1
        ones = np.concatenate([[0], np.cumsum(greater[order])])
        earlier = ones[np.searchsorted(slot[order], slot)] - ones[np.searchsorted(slot[order], group)]
        found += np.where(greater == 1, 0, earlier)
    return found


def _overtaken_within(key: str):
    """Count overtakers by ``key`` in one block of files; keeps the file's name."""
    def count(block: pd.DataFrame) -> pd.DataFrame:
        found = _earlier_and_greater(block[key].to_numpy(), block["landed"].to_numpy())
        return block[["feed", "source_file"]].assign(n=found)
    return count


def out_of_order_files(arrivals: DataFrame, blocks: int = 64) -> DataFrame:
    """Files that landed after a later-named file of the same feed, and how many overtook them.

    Names and landing times of a feed are each cut into blocks.  A later-named file that
    landed earlier lies in a later name block and an earlier time block (whole blocks,
    added up from a grid of counts), in the same name block, or in the same time block
    and a later name block.  The last two are counted inside one block each, so no task
    holds a feed and no pairs of files are built.
    """
    files = (arrivals.where(F.col("landed_at").isNotNull())
             .select("feed", "source_file", "landed_at", F.unix_micros("landed_at").alias("landed")))
    # Block bounds are random files: one for each of ``blocks`` hash buckets of a feed.
    drawn = F.xxhash64("source_file")
    bounds = (files.groupBy("feed", F.pmod(drawn, F.lit(blocks)))
              .agg(F.min_by("source_file", drawn).alias("source_file"), F.min_by("landed", drawn).alias("landed"))
              .groupBy("feed").agg(*[F.collect_set(c).alias(f"{c}_bounds") for c in ("source_file", "landed")]))

    def block(column: str) -> F.Column:
        return F.size(F.filter(f"{column}_bounds", lambda bound: bound <= F.col(column)))

    placed = files.join(bounds, "feed").select(
        "feed", "source_file", "landed_at", "landed", block("source_file").alias("name_block"),
        block("landed").alias("time_block"))

    # Grid: files of each name block that landed in an earlier time block, then those of all later name blocks.
    time_blocks = F.explode(F.sequence(F.lit(0), F.lit(blocks)))
    later_names = (Window.partitionBy("feed", "time_block").orderBy(F.desc("name_block"))
                   .rowsBetween(Window.unboundedPreceding, -1))
    grid = (placed.groupBy("feed", "name_block", "time_block").agg(F.count(F.lit(1)).alias("n"))
            .withColumn("until", time_blocks)
            .groupBy("feed", "name_block", F.col("until").alias("time_block"))
            .agg(F.sum(F.when(F.col("until") > F.col("time_block"), F.col("n"))).alias("n"))
            .select("feed", "name_block", "time_block", F.sum("n").over(later_names).alias("whole")))

    counted = "feed string, source_file string, n long"
    inside = (placed.groupBy("feed", "name_block").applyInPandas(_overtaken_within("source_file"), counted)
              .unionByName(placed.groupBy("feed", "time_block").applyInPandas(_overtaken_within("name_block"), counted))
              .groupBy("feed", "source_file").agg(F.sum("n").alias("inside")))
    overtaken = (F.coalesce("whole", F.lit(0)) + F.col("inside")).cast("long")
    return (placed.join(grid, ["feed", "name_block", "time_block"], "left").join(inside, ["feed", "source_file"])
            .select("feed", "source_file", "landed_at", overtaken.alias("overtaken_by"))
            .where(F.col("overtaken_by") > 0))


OUT_OF_ORDER_FILES_SQL = """
select a.feed, a.source_file, a.landed_at, count(*)::bigint as overtaken_by
from file_arrivals a join file_arrivals b
  on a.feed = b.feed and b.source_file > a.source_file and b.landed_at < a.landed_at
where a.landed_at is not null and b.landed_at is not null
group by a.feed, a.source_file, a.landed_at
"""


def runout_count_revisions(readings: DataFrame, arrivals: DataFrame, known_hours: int = 24) -> DataFrame:
    """Per day, the run-outs known ``known_hours`` after it ended, the final count, and the stations revised since.

    Run-outs are counted per file, station and day before the file log is joined, so a
    file with many rows costs no more than one with few.
    """
    per_file = (readings.where(is_runout() & F.col("ts").isNotNull())
                .groupBy("source_file", "station", reading_day("ts").alias("day")).agg(F.count(F.lit(1)).alias("n")))
    landed = (arrivals.where((F.col("feed") == "station_readings") & F.col("landed_at").isNotNull())
              .select("source_file", F.unix_micros("landed_at").alias("landed")))
    known_until = ((F.unix_date("day").cast("long") + 1) * 86400 + known_hours * 3600) * 1_000_000
    early = F.col("landed") < known_until
    return (per_file.join(landed, "source_file").groupBy("day")
            .agg(F.coalesce(F.sum(F.when(early, F.col("n"))), F.lit(0)).cast("long").alias("early_runouts"),
                 F.sum("n").cast("long").alias("final_runouts"),
                 F.count_distinct(F.when(~early, F.col("station"))).alias("revised_stations")))


RUNOUT_COUNT_REVISIONS_SQL = """
with r as (
  select r.ts::date as day, r.station, epoch(a.landed_at) < epoch(r.ts::date::timestamp) + 2 * 86400 as early
  from station_readings r join file_arrivals a on a.source_file = r.source_file
  where a.feed = 'station_readings' and a.landed_at is not null
    and r.status = 0 and r.bikes_available = 0 and r.ts is not null)
select day, count(*) filter (where early)::bigint as early_runouts, count(*)::bigint as final_runouts,
       count(distinct station) filter (where not early)::bigint as revised_stations
from r group by day
"""


def file_arrival_delays_job(spark, folder):
    return file_arrival_delays(tables.file_arrivals(spark, folder))


def out_of_order_files_job(spark, folder):
    return out_of_order_files(tables.file_arrivals(spark, folder))


def runout_count_revisions_job(spark, folder):
    return runout_count_revisions(tables.readings(spark, folder), tables.file_arrivals(spark, folder))
