"""Batch jobs over typed station readings.

A **run-out** is a reading with ``status = 0`` and ``bikes_available = 0``;
nulls never match.  Station names compare exactly: case, surrounding spaces
and the empty name make different stations.

Each job is a pure ``DataFrame -> DataFrame`` function plus a ``*_job``
entry point taking a session and a tables folder.  Aggregations run partial
(map side) before their shuffle; windows are only used on already aggregated
rows or on partitions with a proven bound (a station-day's distinct times,
a station's days, a day's stations).  The ``*_SQL`` constants state the same
results in plain SQL over the tables and serve as test oracles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from usagelens.functions.columns import (epoch_seconds_wallclock, file_date, five_minute_index,
                                         has_bikes, is_runout, is_usable, percent_of, reading_day, sketch_key,
                                         slot_timestamp, time_of_day, weekday_hour_slot,
                                         weekday_name, week_start)
from usagelens.operators.asof import next_event_after
from usagelens.operators.joins import join_dimension
from usagelens.operators.episodes import runout_episodes as _episodes
from usagelens.operators.episodes import with_start_time
from usagelens.operators.topk import top_k, top_k_per_group
from usagelens.session import checkpoint_root, work_dir
from usagelens.sources import sinks, tables

DEFAULT_STATION = "Central Terminus"


def _runouts(readings: DataFrame) -> DataFrame:
    return readings.where(is_runout())


def _timed_runouts(readings: DataFrame) -> DataFrame:
    return readings.where(is_runout() & F.col("ts").isNotNull())


# --------------------------------------------------------------------------- rankings

def runouts_per_station(readings: DataFrame) -> DataFrame:
    """Run-out readings per station, highest first, ties by station.

    Counts readings, not episodes; repeated rows and rows with a null time
    count.  Stations without a run-out are absent.
    """
    return (_runouts(readings).groupBy("station").agg(F.count(F.lit(1)).alias("runouts"))
            .orderBy(F.desc("runouts"), "station"))


RUNOUTS_PER_STATION_SQL = """
select station, count(*)::bigint as runouts
from station_readings
where status = 0 and bikes_available = 0
group by station
order by runouts desc, station
"""


def stations_with_runouts(readings: DataFrame) -> DataFrame:
    """One row: how many distinct stations ran out at least once (0 on no run-outs)."""
    return _runouts(readings).agg(F.count_distinct("station").alias("stations"))


STATIONS_WITH_RUNOUTS_SQL = """
select count(distinct station)::bigint as stations
from station_readings
where status = 0 and bikes_available = 0
"""


def approx_distinct_runout_stations(readings: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """One row: a HyperLogLog estimate of the stations that ran out.

    Each task builds a fixed-size sketch (2^lg_config_k registers) and the
    sketches merge, so memory does not grow with the readings.  Small counts
    are held exactly in the sketch's list mode.
    """
    sketch = F.hll_sketch_agg(sketch_key("station"), lg_config_k)
    return (_runouts(readings).agg(sketch.alias("_s"))
            .select(F.coalesce(F.hll_sketch_estimate("_s"), F.lit(0)).cast("long")
                    .alias("stations_estimate")))


def allowlisted_runouts_per_station(readings: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Run-outs per station over readings files on the replay allow-list only."""
    listed = arrivals.where(F.col("listed")).select("source_file").distinct()
    return (join_dimension(_runouts(readings), listed, "source_file", "left_semi")
            .groupBy("station").agg(F.count(F.lit(1)).alias("runouts")))


ALLOWLISTED_RUNOUTS_PER_STATION_SQL = """
select station, count(*)::bigint as runouts
from station_readings
where status = 0 and bikes_available = 0
  and source_file in (select source_file from file_arrivals where listed)
group by station
"""


def runouts_per_station_day(readings: DataFrame) -> DataFrame:
    """Run-outs per station and calendar day of the reading (not of its file)."""
    return (_timed_runouts(readings)
            .groupBy("station", reading_day("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("runouts")))


RUNOUTS_PER_STATION_DAY_SQL = """
select station, ts::date as day, count(*)::bigint as runouts
from station_readings
where status = 0 and bikes_available = 0 and ts is not null
group by station, ts::date
"""


def top_runout_stations_per_day(readings: DataFrame, k: int = 10) -> DataFrame:
    """Each day's ``k`` stations with most run-outs, ranked 1..k (ties by station)."""
    daily = runouts_per_station_day(readings)
    return (top_k_per_group(daily, ["day"], [F.desc("runouts"), F.col("station")], k)
            .select("day", F.col("rank").cast("int"), "station", "runouts"))


TOP_RUNOUT_STATIONS_PER_DAY_SQL = """
select day, rank::int as rank, station, runouts from (
  select station, ts::date as day, count(*)::bigint as runouts,
         row_number() over (partition by ts::date order by count(*) desc, station) as rank
  from station_readings
  where status = 0 and bikes_available = 0 and ts is not null
  group by station, ts::date)
where rank <= 10
"""


def weekly_runout_ranking(readings: DataFrame) -> DataFrame:
    """Stations ranked by run-outs within each Monday-to-Sunday week; ties share a rank.

    Ranks come from how many stations have each number of run-outs, a few rows per
    week, so no task sorts all stations of a week.
    """
    weekly = (_timed_runouts(readings)
              .groupBy(week_start("ts").alias("week_start"), "station")
              .agg(F.count(F.lit(1)).alias("runouts")))
    above = Window.partitionBy("week_start").orderBy(F.desc("runouts")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (weekly.groupBy("week_start", "runouts").agg(F.count(F.lit(1)).alias("stations"))
             .select("week_start", "runouts", (F.coalesce(F.sum("stations").over(above), F.lit(0)) + 1).cast("int").alias("rank")))
    return weekly.join(ranks, ["week_start", "runouts"]).select("week_start", "station", "runouts", "rank")


WEEKLY_RUNOUT_RANKING_SQL = """
select week_start, station, runouts,
       (rank() over (partition by week_start order by runouts desc))::int as rank
from (select date_trunc('week', ts)::date as week_start, station, count(*)::bigint as runouts
      from station_readings
      where status = 0 and bikes_available = 0 and ts is not null
      group by 1, 2)
"""


def first_last_runout_per_station(readings: DataFrame) -> DataFrame:
    """Each station's first and last run-out time and its number of run-out days."""
    return (_timed_runouts(readings).groupBy("station")
            .agg(F.min("ts").alias("first_runout"), F.max("ts").alias("last_runout"),
                 F.count_distinct(reading_day("ts")).alias("days")))


FIRST_LAST_RUNOUT_PER_STATION_SQL = """
select station, min(ts) as first_runout, max(ts) as last_runout,
       count(distinct ts::date)::bigint as days
from station_readings
where status = 0 and bikes_available = 0 and ts is not null
group by station
"""


def station_runout_rate(readings: DataFrame) -> DataFrame:
    """Share of each station's usable readings (status 0, known bikes) that found it empty."""
    return (readings.groupBy("station")
            .agg(F.count_if(is_usable()).alias("usable"), F.count_if(is_runout()).alias("runouts"))
            .where(F.col("usable") > 0)
            .withColumn("rate", F.col("runouts").cast("double") / F.col("usable").cast("double")))


STATION_RUNOUT_RATE_SQL = """
select station, usable, runouts, runouts::double / usable::double as rate from (
  select station,
         count(*) filter (where status = 0 and bikes_available is not null)::bigint as usable,
         count(*) filter (where status = 0 and bikes_available = 0)::bigint as runouts
  from station_readings group by station)
where usable > 0
"""


def runout_share_by_status(readings: DataFrame) -> DataFrame:
    """Share of each station's readings that have each status, null included, to spot failing stations."""
    counts = readings.groupBy("station", "status").agg(F.count(F.lit(1)).alias("readings"))
    every = F.sum("readings").over(Window.partitionBy("station"))  # one row per status
    return counts.withColumn("share", F.col("readings").cast("double") / every)


RUNOUT_SHARE_BY_STATUS_SQL = """
select station, status, count(*)::bigint as readings,
       count(*)::double / sum(count(*)) over (partition by station) as share
from station_readings group by station, status
"""


# --------------------------------------------------------------------------- profiles

def runout_weekday_hour_profile(readings: DataFrame, station: str = DEFAULT_STATION) -> DataFrame:
    """One station's run-outs per weekday-hour slot (``Monday_09``) and share, highest first."""
    one = _timed_runouts(readings.where(F.col("station") == F.lit(station)))
    counts = one.groupBy(weekday_hour_slot("ts").alias("slot")).agg(F.count(F.lit(1)).alias("runouts"))
    # At most 168 slots reach this window.
    total = F.sum("runouts").over(Window.partitionBy(F.lit(1)))
    return (counts.withColumn("pct", percent_of("runouts", total))
            .orderBy(F.desc("runouts"), "slot"))


RUNOUT_WEEKDAY_HOUR_PROFILE_SQL = """
select slot, runouts, runouts / sum(runouts) over () * 100.0 as pct from (
  select dayname(ts) || '_' || lpad(hour(ts)::varchar, 2, '0') as slot, count(*)::bigint as runouts
  from station_readings
  where status = 0 and bikes_available = 0 and ts is not null and station = 'Central Terminus'
  group by 1)
order by runouts desc, slot
"""


def runout_weekday_hour_profile_all(readings: DataFrame) -> DataFrame:
    """Weekday-hour run-out profile of every station in one pass."""
    counts = (_timed_runouts(readings)
              .groupBy("station", weekday_hour_slot("ts").alias("slot"))
              .agg(F.count(F.lit(1)).alias("runouts")))
    total = F.sum("runouts").over(Window.partitionBy("station"))
    return counts.withColumn("pct", percent_of("runouts", total))


RUNOUT_WEEKDAY_HOUR_PROFILE_ALL_SQL = """
select station, slot, runouts, runouts / sum(runouts) over (partition by station) * 100.0 as pct from (
  select station, dayname(ts) || '_' || lpad(hour(ts)::varchar, 2, '0') as slot, count(*)::bigint as runouts
  from station_readings
  where status = 0 and bikes_available = 0 and ts is not null
  group by 1, 2)
"""


def weekday_runout_profile(readings: DataFrame) -> DataFrame:
    """Run-outs per station and weekday name with each weekday's share of the station."""
    counts = (_timed_runouts(readings)
              .groupBy("station", weekday_name("ts").alias("weekday"))
              .agg(F.count(F.lit(1)).alias("runouts")))
    total = F.sum("runouts").over(Window.partitionBy("station"))
    return counts.withColumn("pct", percent_of("runouts", total))


WEEKDAY_RUNOUT_PROFILE_SQL = """
select station, weekday, runouts, runouts / sum(runouts) over (partition by station) * 100.0 as pct from (
  select station, dayname(ts) as weekday, count(*)::bigint as runouts
  from station_readings
  where status = 0 and bikes_available = 0 and ts is not null
  group by 1, 2)
"""


def network_runout_hour_profile(readings: DataFrame) -> DataFrame:
    """Network-wide run-outs per hour of day (0-23) and each hour's share."""
    counts = (_timed_runouts(readings)
              .groupBy(F.hour("ts").cast("int").alias("hour"))
              .agg(F.count(F.lit(1)).alias("runouts")))
    total = F.sum("runouts").over(Window.partitionBy(F.lit(1)))  # at most 24 rows
    return counts.withColumn("pct", percent_of("runouts", total))


NETWORK_RUNOUT_HOUR_PROFILE_SQL = """
select hour, runouts, runouts / sum(runouts) over () * 100.0 as pct from (
  select hour(ts)::int as hour, count(*)::bigint as runouts
  from station_readings
  where status = 0 and bikes_available = 0 and ts is not null
  group by 1)
"""


def runout_times_per_station_day(readings: DataFrame) -> DataFrame:
    """Sorted ``HH:mm:ss`` run-out times per station and day, repeats kept.

    Times are first counted per distinct value, so the list is assembled from
    at most one entry per distinct time and then expanded.
    """
    per_time = (_timed_runouts(readings)
                .groupBy("station", reading_day("ts").alias("day"), time_of_day("ts").alias("t"))
                .agg(F.count(F.lit(1)).alias("n")))
    return (per_time.groupBy("station", "day")
            .agg(F.sort_array(F.collect_list(F.struct("t", "n"))).alias("_tn"))
            .select("station", "day",
                    F.flatten(F.transform("_tn", lambda x: F.array_repeat(x["t"], x["n"].cast("int"))))
                    .alias("times")))


def station_slot_availability(readings: DataFrame) -> DataFrame:
    """Per station and weekday-hour slot: usable readings, mean bikes available, run-out share.

    A usable reading has status 0 and a known bike count; rows without a
    time are left out.  ``mean_bikes`` is the exact sum over the count, and
    ``runout_pct`` the share of usable readings that found the station empty.
    Planning input for rebalancing: when each station tends to be low.
    """
    usable = readings.where(is_usable() & F.col("ts").isNotNull())
    return (usable.groupBy("station", weekday_hour_slot("ts").alias("slot"))
            .agg(F.count(F.lit(1)).alias("usable"),
                 F.sum("bikes_available").cast("long").alias("_bikes"),
                 F.count_if(F.col("bikes_available") == 0).alias("runouts"))
            .select("station", "slot", "usable",
                    (F.col("_bikes").cast("double") / F.col("usable").cast("double")).alias("mean_bikes"),
                    percent_of("runouts", "usable").alias("runout_pct")))


STATION_SLOT_AVAILABILITY_SQL = """
select station, dayname(ts) || '_' || lpad(hour(ts)::varchar, 2, '0') as slot, count(*)::bigint as usable,
       sum(bikes_available)::double / count(*)::double as mean_bikes,
       (count(*) filter (where bikes_available = 0))::double / count(*)::double * 100.0 as runout_pct
from station_readings
where status = 0 and bikes_available is not null and ts is not null
group by 1, 2
"""


# --------------------------------------------------------------------------- slots and gaps

def network_shortage_per_slot(readings: DataFrame) -> DataFrame:
    """Per five-minute slot: distinct stations reporting and distinct stations out of bikes.

    Grouping runs on integer (day, slot index) keys; the slot timestamp is
    built once per slot at the end.
    """
    per_station = (readings.where(F.col("ts").isNotNull())
                   .groupBy(reading_day("ts").alias("day"), five_minute_index("ts").alias("idx"), "station")
                   .agg(F.max(is_runout().cast("int")).alias("out")))
    return (per_station.groupBy("day", "idx")
            .agg(F.count(F.lit(1)).alias("stations_reporting"),
                 F.count_if(F.col("out") == 1).alias("stations_out"))
            .select(slot_timestamp("day", "idx").alias("slot"), "stations_reporting", "stations_out"))


NETWORK_SHORTAGE_PER_SLOT_SQL = """
select time_bucket(interval 5 minute, ts) as slot,
       count(distinct station)::bigint as stations_reporting,
       count(distinct station) filter (where status = 0 and bikes_available = 0)::bigint as stations_out
from station_readings where ts is not null
group by 1
"""


def peak_shortage_slots(readings: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` slots with most stations out at once (slots with a run-out only)."""
    slots = network_shortage_per_slot(readings).where(F.col("stations_out") > 0)
    ranked = top_k(slots, [F.desc("stations_out"), F.col("slot")], k, rank_col="rank")
    return ranked.select(F.col("rank").cast("int"), "slot", "stations_out", "stations_reporting")


PEAK_SHORTAGE_SLOTS_SQL = """
select (row_number() over (order by stations_out desc, slot))::int as rank, slot, stations_out, stations_reporting
from (""" + NETWORK_SHORTAGE_PER_SLOT_SQL + """) s
where stations_out > 0
order by stations_out desc, slot
limit 20
"""


def _slot_runs(readings: DataFrame) -> DataFrame:
    """Distinct occupied five-minute slots per station-day with the gap before each.

    A window partition holds at most 288 rows (the slots of one day).
    """
    occupied = (readings.where(F.col("ts").isNotNull())
                .groupBy("station", reading_day("ts").alias("day"), five_minute_index("ts").alias("idx"))
                .agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("station", "day").orderBy("idx")
    return occupied.withColumn("gap", F.coalesce(F.col("idx") - F.lag("idx").over(w) - 1, F.lit(0)))


def station_day_completeness(readings: DataFrame) -> DataFrame:
    """Per station and day: readings, occupied slots, missing slots between first and last, gap runs."""
    return (_slot_runs(readings).groupBy("station", "day")
            .agg(F.sum("n").cast("long").alias("readings"),
                 F.count(F.lit(1)).alias("slots"),
                 F.sum("gap").cast("long").alias("missing_slots"),
                 F.count_if(F.col("gap") > 0).alias("gap_runs")))


STATION_DAY_COMPLETENESS_SQL = """
with o as (
  select station, ts::date as day, (hour(ts) * 60 + minute(ts)) // 5 as idx, count(*) as n
  from station_readings where ts is not null group by 1, 2, 3),
g as (
  select *, coalesce(idx - lag(idx) over (partition by station, day order by idx) - 1, 0) as gap from o)
select station, day, sum(n)::bigint as readings, count(*)::bigint as slots,
       sum(gap)::bigint as missing_slots, count(*) filter (where gap > 0)::bigint as gap_runs
from g group by station, day
"""


def reading_gaps(readings: DataFrame) -> DataFrame:
    """Every run of missed five-minute polls inside a station's reporting day."""
    runs = _slot_runs(readings).where(F.col("gap") > 0)
    return runs.select("station",
                       slot_timestamp("day", F.col("idx") - F.col("gap")).alias("gap_start"),
                       F.col("gap").cast("long").alias("missing_slots"))


READING_GAPS_SQL = """
with o as (
  select distinct station, ts::date as day, (hour(ts) * 60 + minute(ts)) // 5 as idx
  from station_readings where ts is not null),
g as (select *, idx - lag(idx) over (partition by station, day order by idx) - 1 as gap from o)
select station, day + (idx - gap) * interval 5 minute as gap_start, gap::bigint as missing_slots
from g where gap > 0
"""


def late_readings_per_file(readings: DataFrame) -> DataFrame:
    """Per daily file: readings dated before the file's day, their largest lateness in days, stations.

    Rows are first counted per (file, reading day, station); the file name is
    parsed once per such group rather than once per reading.
    """
    groups = (readings.where(F.col("ts").isNotNull())
              .groupBy("source_file", reading_day("ts").alias("day"), "station")
              .agg(F.count(F.lit(1)).alias("n"))
              .withColumn("_fday", file_date("source_file"))
              .where(F.col("day") < F.col("_fday")))
    return (groups.groupBy("source_file")
            .agg(F.sum("n").cast("long").alias("late_rows"),
                 F.max(F.datediff("_fday", "day")).cast("int").alias("max_days_late"),
                 F.count_distinct("station").alias("stations")))


LATE_READINGS_PER_FILE_SQL = """
select source_file, count(*)::bigint as late_rows,
       max(date_diff('day', ts::date, strptime(regexp_extract(source_file, '(\\d{8})', 1), '%Y%m%d')::date))::int
         as max_days_late,
       count(distinct station)::bigint as stations
from station_readings
where ts is not null and ts::date < strptime(regexp_extract(source_file, '(\\d{8})', 1), '%Y%m%d')::date
group by source_file
"""


def station_name_variants(readings: DataFrame) -> DataFrame:
    """Station names that differ only in case or surrounding white space."""
    per_name = readings.groupBy("station").agg(F.count(F.lit(1)).alias("n"))
    normal = F.lower(F.regexp_replace("station", r"(?U)^\s+|\s+$", ""))
    return (per_name.groupBy(normal.alias("normal_name"))
            .agg(F.sort_array(F.collect_list("station")).alias("variants"),
                 F.sum("n").cast("long").alias("rows"))
            .where(F.size("variants") >= 2))


# --------------------------------------------------------------------------- episodes

def runout_episodes(readings: DataFrame, station: str = DEFAULT_STATION,
                    interval_minutes: int = 5) -> DataFrame:
    """One station's run-out episodes: day, first time (``HH:mm:ss``) and length, by day."""
    one = readings.where(F.col("station") == F.lit(station))
    eps = with_start_time(_episodes(one, interval_minutes))
    return eps.select("day", "start_time", "readings").orderBy("day", "start_time", "readings")


def _episodes_sql(where: str = "", interval: int = 5) -> str:
    return f"""
with r as (
  select station, ts::date as day, ts, hour(ts) * 60 + minute(ts) as m
  from station_readings
  where status = 0 and bikes_available = 0 and ts is not null {where}),
l as (select *, lag(m) over (partition by station, day order by ts) as pm from r),
e as (select *, sum(case when m - pm = {interval} then 0 else 1 end)
        over (partition by station, day order by ts rows between unbounded preceding and current row) as eid
      from l)
select station, day, min(ts) as start_ts, max(ts) as end_ts, count(*)::bigint as readings
from e group by station, day, eid
"""


RUNOUT_EPISODES_SQL = f"""
select day, strftime(start_ts, '%H:%M:%S') as start_time, readings
from ({_episodes_sql("and station = 'Central Terminus'")})
order by day, start_time, readings
"""


def runout_episodes_all_stations(readings: DataFrame, interval_minutes: int = 5) -> DataFrame:
    """Run-out episodes of every station: station, day, start time, length in readings."""
    return with_start_time(_episodes(readings, interval_minutes)).select(
        "station", "day", "start_time", "readings")


RUNOUT_EPISODES_ALL_STATIONS_SQL = f"""
select station, day, strftime(start_ts, '%H:%M:%S') as start_time, readings
from ({_episodes_sql()})
"""


def longest_runout_episode_per_station(readings: DataFrame) -> DataFrame:
    """Each station's longest episode; ties to the earliest day, then earliest start.

    A ``min`` over a struct picks the winner in a partial aggregation, so no
    window has to hold all of a station's episodes.
    """
    eps = with_start_time(_episodes(readings))
    best = F.min(F.struct((-F.col("readings")).alias("neg"), "day", "start_time"))
    return (eps.groupBy("station").agg(best.alias("b"))
            .select("station", F.col("b.day").alias("day"), F.col("b.start_time").alias("start_time"),
                    (-F.col("b.neg")).alias("readings")))


LONGEST_RUNOUT_EPISODE_PER_STATION_SQL = f"""
select station, day, start_time, readings from (
  select station, day, strftime(start_ts, '%H:%M:%S') as start_time, readings,
         row_number() over (partition by station order by readings desc, day, strftime(start_ts, '%H:%M:%S')) as rn
  from ({_episodes_sql()}))
where rn = 1
"""


def runout_episode_stats_per_station(readings: DataFrame) -> DataFrame:
    """Per station: number of episodes, their total and longest length, mean length."""
    return (_episodes(readings).groupBy("station")
            .agg(F.count(F.lit(1)).alias("episodes"),
                 F.sum("readings").cast("long").alias("runout_readings"),
                 F.max("readings").alias("longest"))
            .withColumn("mean_readings", F.col("runout_readings") / F.col("episodes")))


RUNOUT_EPISODE_STATS_PER_STATION_SQL = f"""
select station, count(*)::bigint as episodes, sum(readings)::bigint as runout_readings,
       max(readings)::bigint as longest, sum(readings)::double / count(*) as mean_readings
from ({_episodes_sql()}) group by station
"""


def runout_episode_length_histogram(readings: DataFrame) -> DataFrame:
    """How many episodes (and stations) have each length in readings."""
    return (_episodes(readings).groupBy("readings")
            .agg(F.count(F.lit(1)).alias("episodes"), F.count_distinct("station").alias("stations")))


RUNOUT_EPISODE_LENGTH_HISTOGRAM_SQL = f"""
select readings, count(*)::bigint as episodes, count(distinct station)::bigint as stations
from ({_episodes_sql()}) group by readings
"""


def approx_episode_length_quantiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per station: episode count and approximate median and 90th percentile of length.

    ``percentile_approx`` keeps a bounded quantile summary per group; rank
    error is at most 1/accuracy.
    """
    q = F.percentile_approx("readings", [0.5, 0.9], accuracy)
    return (_episodes(readings).groupBy("station")
            .agg(F.count(F.lit(1)).alias("episodes"), q.alias("_q"))
            .select("station", "episodes", F.col("_q")[0].cast("long").alias("p50"),
                    F.col("_q")[1].cast("long").alias("p90")))


def runout_recovery_minutes(readings: DataFrame) -> DataFrame:
    """Per episode: minutes from its last run-out to the station's next reading with bikes (any day).

    The episodes feed the look-up three times (targets, their days, the
    answer join), so they are computed once and written to the session's
    shared checkpoint folder; the look-up reads them from there, which also
    cuts the lineage and holds no executor memory.
    """
    checkpoint_root(readings.sparkSession)
    eps = with_start_time(_episodes(readings)).checkpoint()
    avail = (readings.where(has_bikes() & F.col("ts").isNotNull())
             .select("station", reading_day("ts").alias("day"), "ts"))
    found = next_event_after(eps, avail, ["station"], target_ts="end_ts", out_col="next_ts")
    minutes = (epoch_seconds_wallclock("next_ts") - epoch_seconds_wallclock("end_ts")) / 60.0
    return found.select("station", "day", "start_time", "readings",
                        minutes.cast("double").alias("recovery_minutes"))


RUNOUT_RECOVERY_MINUTES_SQL = f"""
with e as ({_episodes_sql()}),
a as (select station, ts from station_readings where status = 0 and bikes_available > 0 and ts is not null)
select e.station, e.day, strftime(e.start_ts, '%H:%M:%S') as start_time, e.readings,
       (select epoch(min(a.ts)) - epoch(e.end_ts) from a where a.station = e.station and a.ts > e.end_ts) / 60.0
         as recovery_minutes
from e
"""


def station_daily_summary(readings: DataFrame) -> DataFrame:
    """One row per station and day: readings, run-outs, episodes, longest episode, first run-out time."""
    timed = readings.where(F.col("ts").isNotNull())
    base = (timed.groupBy("station", reading_day("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_if(is_runout()).alias("runouts"),
                 F.min(F.when(is_runout(), F.col("ts"))).alias("_first")))
    eps = (_episodes(readings).groupBy("station", "day")
           .agg(F.count(F.lit(1)).alias("episodes"), F.max("readings").alias("longest")))
    return (base.join(eps, ["station", "day"], "left")
            .select("station", "day", "readings", "runouts",
                    F.coalesce("episodes", F.lit(0)).cast("long").alias("episodes"),
                    F.coalesce("longest", F.lit(0)).cast("long").alias("longest"),
                    F.when(F.col("_first").isNotNull(), time_of_day("_first")).alias("first_runout")))


STATION_DAILY_SUMMARY_SQL = f"""
with b as (
  select station, ts::date as day, count(*)::bigint as readings,
         count(*) filter (where status = 0 and bikes_available = 0)::bigint as runouts,
         min(ts) filter (where status = 0 and bikes_available = 0) as f
  from station_readings where ts is not null group by 1, 2),
e as (select station, day, count(*)::bigint as episodes, max(readings)::bigint as longest
      from ({_episodes_sql()}) group by 1, 2)
select b.station, b.day, b.readings, b.runouts, coalesce(e.episodes, 0)::bigint as episodes,
       coalesce(e.longest, 0)::bigint as longest, strftime(b.f, '%H:%M:%S') as first_runout
from b left join e on b.station = e.station and b.day = e.day
"""


# --------------------------------------------------------------------------- day-partitioned copy

READINGS_BY_DAY_SCHEMA = StructType(list(tables.READINGS_SCHEMA.fields) + [StructField("day", DateType())])


def readings_by_day(readings: DataFrame) -> DataFrame:
    """Readings with ``day``, the date of ``ts`` (null when unknown)."""
    return readings.withColumn("day", reading_day("ts"))


READINGS_BY_DAY_WRITE_SQL = """
select distinct source_file, status, station, field_2, field_3, ts, bikes_available, field_6, ts::date as day
from station_readings
"""


def write_readings_by_day(spark: SparkSession, readings: DataFrame, path: str) -> DataFrame:
    """Write the de-duplicated readings partitioned by day, replacing any earlier copy.

    Rows with an unknown day go to the null partition.  Returns the table as written.
    """
    sinks.write_distinct_partitioned(readings_by_day(readings), path, "day")
    return sinks.read_table(spark, path, READINGS_BY_DAY_SCHEMA)


# --------------------------------------------------------------------------- entry points

def _r(spark: SparkSession, folder: str) -> DataFrame:
    return tables.readings(spark, folder)


def runouts_per_station_job(spark, folder):
    return runouts_per_station(_r(spark, folder))


def stations_with_runouts_job(spark, folder):
    return stations_with_runouts(_r(spark, folder))


def approx_distinct_runout_stations_job(spark, folder):
    return approx_distinct_runout_stations(_r(spark, folder))


def allowlisted_runouts_per_station_job(spark, folder):
    return allowlisted_runouts_per_station(_r(spark, folder), tables.file_arrivals(spark, folder))


def runouts_per_station_day_job(spark, folder):
    return runouts_per_station_day(_r(spark, folder))


def top_runout_stations_per_day_job(spark, folder):
    return top_runout_stations_per_day(_r(spark, folder))


def weekly_runout_ranking_job(spark, folder):
    return weekly_runout_ranking(_r(spark, folder))


def first_last_runout_per_station_job(spark, folder):
    return first_last_runout_per_station(_r(spark, folder))


def station_runout_rate_job(spark, folder):
    return station_runout_rate(_r(spark, folder))


def runout_share_by_status_job(spark, folder):
    return runout_share_by_status(_r(spark, folder))


def runout_weekday_hour_profile_job(spark, folder, station: str = DEFAULT_STATION):
    return runout_weekday_hour_profile(_r(spark, folder), station)


def runout_weekday_hour_profile_all_job(spark, folder):
    return runout_weekday_hour_profile_all(_r(spark, folder))


def weekday_runout_profile_job(spark, folder):
    return weekday_runout_profile(_r(spark, folder))


def network_runout_hour_profile_job(spark, folder):
    return network_runout_hour_profile(_r(spark, folder))


def runout_times_per_station_day_job(spark, folder):
    return runout_times_per_station_day(_r(spark, folder))


def network_shortage_per_slot_job(spark, folder):
    return network_shortage_per_slot(_r(spark, folder))


def peak_shortage_slots_job(spark, folder):
    return peak_shortage_slots(_r(spark, folder))


def station_day_completeness_job(spark, folder):
    return station_day_completeness(_r(spark, folder))


def reading_gaps_job(spark, folder):
    return reading_gaps(_r(spark, folder))


def late_readings_per_file_job(spark, folder):
    return late_readings_per_file(_r(spark, folder))


def station_name_variants_job(spark, folder):
    return station_name_variants(_r(spark, folder))


def runout_episodes_job(spark, folder, station: str = DEFAULT_STATION, interval_minutes: int = 5):
    return runout_episodes(_r(spark, folder), station, interval_minutes)


def runout_episodes_all_stations_job(spark, folder, interval_minutes: int = 5):
    return runout_episodes_all_stations(_r(spark, folder), interval_minutes)


def longest_runout_episode_per_station_job(spark, folder):
    return longest_runout_episode_per_station(_r(spark, folder))


def runout_episode_stats_per_station_job(spark, folder):
    return runout_episode_stats_per_station(_r(spark, folder))


def runout_episode_length_histogram_job(spark, folder):
    return runout_episode_length_histogram(_r(spark, folder))


def approx_episode_length_quantiles_job(spark, folder):
    return approx_episode_length_quantiles(_r(spark, folder))


def runout_recovery_minutes_job(spark, folder):
    return runout_recovery_minutes(_r(spark, folder))


def station_daily_summary_job(spark, folder):
    return station_daily_summary(_r(spark, folder))


def readings_by_day_write_job(spark, folder, out_path: str | None = None):
    out_path = out_path or work_dir(spark, "readings_by_day") + "/table"
    return write_readings_by_day(spark, _r(spark, folder), out_path)


def station_slot_availability_job(spark, folder):
    return station_slot_availability(_r(spark, folder))
