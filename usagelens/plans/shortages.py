"""What run-outs cost and which stations share them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagelens.functions.columns import epoch_seconds_wallclock, is_runout, is_usable
from usagelens.operators.topk import top_k_per_group
from usagelens.session import checkpoint_root, ship_by_value
from usagelens.sources import tables


def lost_rentals_per_station(readings: DataFrame, longest_minutes: int = 10) -> DataFrame:
    """Rentals each station would have had while it was empty, at its usual rate for the weekday and hour.

    An interval runs from a reading to the next one at most ``longest_minutes`` later; a drop in
    bikes counts as rentals.  A slot seen only empty takes the station's rate over all slots.

    Intervals are cut day by day, each day with the first minutes of the next one added, so
    a station with a large share of all readings is many tasks' work.
    """
    each = (readings.where(is_usable() & (F.col("bikes_available") >= 0) & F.col("ts").isNotNull())
            .groupBy("station", "ts").agg(F.min("bikes_available").alias("bikes"))
            .withColumn("second", epoch_seconds_wallclock("ts")))
    day = F.floor(F.col("second") / 86_400)
    reach = 60 * longest_minutes
    dealt = each.withColumn("day", F.explode(F.when(F.col("second") % 86_400 <= reach, F.array(day, day - 1)).otherwise(F.array(day))))
    in_day = Window.partitionBy("station", "day").orderBy("ts")
    gap = F.lead("second").over(in_day) - F.col("second")
    minutes = F.col("gap") / 60.0
    intervals = (dealt.withColumn("gap", gap).withColumn("drop", F.greatest(F.col("bikes") - F.lead("bikes").over(in_day), F.lit(0)))
                 .where((F.col("gap") <= reach) & (F.col("day") == day)))
    slots = (intervals.groupBy("station", F.dayofweek("ts").alias("weekday"), F.hour("ts").alias("hour"))
             .agg(F.sum("drop").cast("long").alias("rentals"), F.sum(F.when(F.col("bikes") == 0, minutes).otherwise(0.0)).alias("empty"),
                  F.sum(F.when(F.col("bikes") > 0, minutes).otherwise(0.0)).alias("stocked")))
    station = Window.partitionBy("station")  # at most 168 rows
    usual = F.try_divide(F.sum("rentals").over(station), F.sum("stocked").over(station))
    return (slots.withColumn("rate", F.coalesce(F.try_divide(F.col("rentals"), F.col("stocked")), usual))
            .groupBy("station").agg(F.sum("rentals").cast("long").alias("rentals"), F.sum("empty").alias("empty_minutes"),
                                    F.sum(F.col("rate") * F.col("empty")).alias("lost_rentals")))


LOST_RENTALS_PER_STATION_SQL = """
with r as (select station, ts, min(bikes_available) as b from station_readings
           where status = 0 and bikes_available >= 0 and ts is not null group by all),
i as (select *, date_diff('second', ts, lead(ts) over w) / 60.0::double as m, greatest(b - lead(b) over w, 0) as drop
      from r window w as (partition by station order by ts)),
s as (select station, sum(drop) as rentals, sum(if(b = 0, m, 0)) as empty, sum(if(b > 0, m, 0)) as stocked
      from i where m <= 10 group by station, dayofweek(ts), hour(ts))
select station, sum(rentals)::bigint as rentals, sum(empty) as empty_minutes,
       sum(case when stocked > 0 then rentals / stocked else total / nullif(all_stocked, 0) end * empty) as lost_rentals
from (select *, sum(rentals) over (partition by station) as total, sum(stocked) over (partition by station) as all_stocked from s)
group by station
"""


def _best_partners(k: int):
    """Top partners between two blocks of stations, by counting common slots as a product of 0/1 matrices."""
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("station", key=lambda names: names.str.encode("utf-8"))
        lengths = rows["slots"].str.len().to_numpy()
        slots = pd.factorize(np.concatenate(rows["slots"].to_numpy()))[0]
        owner = np.repeat(np.arange(len(rows)), lengths)
        shared = np.zeros((len(rows), len(rows)))
        for start in range(0, slots.max() + 1, 4096):  # so many slots at a time
            part = (slots >= start) & (slots < start + 4096)
            grid = np.zeros((len(rows), 4096), dtype=np.float32)
            grid[owner[part], slots[part] - start] = 1
            shared += grid @ grid.T
        np.fill_diagonal(shared, 0)
        if rows["block"].nunique() > 1:  # pairs within a block are compared elsewhere
            shared[rows["block"].to_numpy()[:, None] == rows["block"].to_numpy()] = 0
        share = shared / (lengths[:, None] + lengths - shared)
        best = np.argsort(-share, axis=1, kind="stable")[:, :k]  # equal shares stay in the order of names
        names = rows["station"].to_numpy()
        found = pd.DataFrame({"station": np.repeat(names, best.shape[1]), "other_station": names[best.ravel()],
                              "shared_slots": np.take_along_axis(shared, best, 1).ravel().astype(np.int64),
                              "share": np.take_along_axis(share, best, 1).ravel()})
        return found[found["shared_slots"] > 0]
    return compare


def stations_empty_together(readings: DataFrame, k: int = 10, block: int = 1000) -> DataFrame:
    """For each station, the ``k`` others whose run-outs overlap most with its own, by five-minute slots.

    ``share`` is the number of slots in which both were empty, over those in which either was.
    Stations are dealt into blocks of about ``block``; each pair of blocks is compared in one
    task, so nothing is written out per pair of stations and slot.
    """
    ship_by_value(__name__)
    checkpoint_root(readings.sparkSession)
    slot = F.floor(epoch_seconds_wallclock("ts") / 300)
    empty = (readings.where(is_runout() & F.col("ts").isNotNull()).groupBy("station")
             .agg(F.collect_set(slot).alias("slots")).checkpoint())  # grows with the days covered, not with readings
    blocks = max(1, -(-empty.count() // block))
    own = F.pmod(F.xxhash64("station"), F.lit(blocks)).cast("int")
    each = empty.withColumn("block", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    pairs = each.groupBy(F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"))
    found = pairs.applyInPandas(_best_partners(k), "station string, other_station string, shared_slots long, share double")
    return (top_k_per_group(found, ["station"], [F.desc("share"), F.col("other_station")], k)
            .select("station", F.col("rank").cast("int"), "other_station", "shared_slots", "share"))


STATIONS_EMPTY_TOGETHER_SQL = """
with e as (select distinct station, time_bucket(interval 5 minute, ts) as slot from station_readings
           where status = 0 and bikes_available = 0 and ts is not null),
n as (select station, count(*) as n from e group by station),
p as (select a.station, b.station as other_station, count(*) as shared_slots
      from e a join e b on a.slot = b.slot and a.station <> b.station group by all)
select station, rank::int as rank, other_station, shared_slots, share from (
  select *, row_number() over (partition by station order by share desc, other_station) as rank from (
    select p.*, shared_slots / (x.n + y.n - shared_slots)::double as share
    from p join n x on x.station = p.station join n y on y.station = p.other_station))
where rank <= 10
"""


# --------------------------------------------------------------------------- entry points

def lost_rentals_per_station_job(spark: SparkSession, folder: str) -> DataFrame:
    return lost_rentals_per_station(tables.readings(spark, folder))


def stations_empty_together_job(spark: SparkSession, folder: str) -> DataFrame:
    return stations_empty_together(tables.readings(spark, folder))
