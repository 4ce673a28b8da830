"""Station jobs on hand-built readings with answers worked out by hand."""

import random
from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from tests.fixtures import readings_df
from usagelens.functions.columns import weekday_name
from usagelens.plans import stations as S
from usagelens.sources.tables import READINGS_SCHEMA


def test_runouts_per_station_ranked(spark):
    rows = [tuple(r) for r in S.runouts_per_station(readings_df(spark)).collect()]
    assert rows == [("King's Park", 7), ("Quay", 5), ("Mill", 1)]


def test_stations_with_runouts(spark):
    assert S.stations_with_runouts(readings_df(spark)).collect()[0]["stations"] == 3
    empty = readings_df(spark).where("false")
    assert S.stations_with_runouts(empty).collect()[0]["stations"] == 0


def test_weekday_hour_profile_one_station(spark):
    rows = [tuple(r) for r in S.runout_weekday_hour_profile(readings_df(spark), "King's Park").collect()]
    assert rows == [
        ("Monday_09", 2, 2 / 7 * 100.0),
        ("Monday_10", 2, 2 / 7 * 100.0),
        ("Tuesday_00", 2, 2 / 7 * 100.0),
        ("Monday_23", 1, 1 / 7 * 100.0),
    ]
    assert S.runout_weekday_hour_profile(readings_df(spark), "Bridge").count() == 0


def test_episodes_all_stations(spark):
    got = Counter(tuple(r) for r in S.runout_episodes_all_stations(readings_df(spark)).collect())
    expected = Counter([
        ("King's Park", date(2017, 5, 1), "09:50:00", 3),
        ("King's Park", date(2017, 5, 1), "10:10:00", 1),
        ("King's Park", date(2017, 5, 1), "23:55:00", 1),
        ("King's Park", date(2017, 5, 2), "00:00:59", 2),
        ("Mill", date(2017, 5, 4), "12:00:00", 1),
        ("Quay", date(2017, 5, 1), "09:50:00", 1),
        ("Quay", date(2017, 5, 2), "08:00:00", 2),
        ("Quay", date(2017, 5, 2), "08:05:00", 2),
    ])
    assert got == expected


def test_episodes_one_station_in_day_order(spark):
    rows = [tuple(r) for r in S.runout_episodes(readings_df(spark), "Quay").collect()]
    assert rows == [(date(2017, 5, 1), "09:50:00", 1), (date(2017, 5, 2), "08:00:00", 2),
                    (date(2017, 5, 2), "08:05:00", 2)]


def test_weekday_names_of_known_dates(spark):
    df = spark.createDataFrame([(date(2017, 2, 6),), (date(2017, 2, 7),)], "d date")
    assert [r[0] for r in df.select(weekday_name("d")).collect()] == ["Monday", "Tuesday"]


def _brute_force_episodes(points, interval):
    """Expected answer by a plain sequential walk over each station-day's rows in time order."""
    out = Counter()
    by_key = {}
    for station, ts in points:
        by_key.setdefault((station, ts.date()), []).append(ts)
    for (station, day), times in by_key.items():
        times.sort()
        start, length, prev = None, 0, None
        for t in times:
            m = t.hour * 60 + t.minute
            if prev is not None and m - prev == interval:
                length += 1
            else:
                if start is not None:
                    out[(station, day, start.strftime("%H:%M:%S"), length)] += 1
                start, length = t, 1
            prev = m
        out[(station, day, start.strftime("%H:%M:%S"), length)] += 1
    return out


def test_station_name_variants(spark):
    rows = [("f", 0, name, "x", "y", None, 1, "z") for name in
            ["Quay", "Quay ", " QUAY", "Quay", "Mill", "Ärger", "ärger"]]
    got = {r["normal_name"]: (r["variants"], r["rows"])
           for r in S.station_name_variants(spark.createDataFrame(rows, READINGS_SCHEMA)).collect()}
    assert got == {"quay": ([" QUAY", "Quay", "Quay "], 4), "ärger": (["Ärger", "ärger"], 2)}


def test_gaps_and_completeness(spark):
    times = ["08:00:00", "08:05:10", "08:07:00", "08:25:00", "08:30:00", "08:45:59"]
    rows = [("f", 1, "S", "x", "y", datetime.strptime("2017-03-20 " + t, "%Y-%m-%d %H:%M:%S"), 3, "z")
            for t in times]
    df = spark.createDataFrame(rows, READINGS_SCHEMA)
    gaps = sorted(tuple(r) for r in S.reading_gaps(df).collect())
    assert gaps == [("S", datetime(2017, 3, 20, 8, 10), 3), ("S", datetime(2017, 3, 20, 8, 35), 2)]
    comp = S.station_day_completeness(df).collect()[0]
    assert (comp["readings"], comp["slots"], comp["missing_slots"], comp["gap_runs"]) == (6, 5, 5, 2)


def test_station_slot_availability(spark):
    got = {(r["station"], r["slot"]): (r["usable"], r["mean_bikes"], r["runout_pct"])
           for r in S.station_slot_availability(readings_df(spark)).collect()}
    assert got[("King's Park", "Monday_09")] == (2, 0.0, 100.0)
    assert got[("King's Park", "Monday_10")] == (3, 1.0, 2 / 3 * 100.0)
    assert got[("Bridge", "Thursday_12")] == (1, 7.0, 0.0)


def test_many_copies_expand_across_chunks(spark):
    t = datetime(2017, 3, 20, 8, 0, 0)
    # one reading repeated 9,000 times, then one reading five minutes later
    rows = [("f", 0, "Hot", "x", "y", t, 0, "z")] * 9000 + [("f", 0, "Hot", "x", "y", t + timedelta(minutes=5), 0, "z")]
    df = spark.createDataFrame(rows, READINGS_SCHEMA)
    got = Counter(tuple(r) for r in S.runout_episodes_all_stations(df).collect())
    assert got == Counter({("Hot", date(2017, 3, 20), "08:00:00", 1): 8999,
                           ("Hot", date(2017, 3, 20), "08:00:00", 2): 1})
