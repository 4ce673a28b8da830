"""Properties that tie jobs together, approximate answers checked against exact ones."""

import os
import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from usagelens.plans import arrivals, pageviews, stations
from usagelens.sources import tables
from usagelens.sources.tables import FILE_ARRIVALS_SCHEMA


@pytest.fixture(scope="module")
def readings(spark, sf001):
    return tables.readings(spark, sf001)


@pytest.fixture(scope="module")
def views(spark, sf001):
    return tables.page_views(spark, sf001)


def test_station_count_equals_ranking_rows(readings):
    n = stations.stations_with_runouts(readings).collect()[0][0]
    assert n == stations.runouts_per_station(readings).count()


def test_episode_lengths_sum_to_timed_runouts(readings):
    eps = stations.runout_episodes_all_stations(readings).groupBy("station").agg(F.sum("readings").alias("s"))
    runs = (readings.where("status = 0 and bikes_available = 0 and ts is not null")
            .groupBy("station").agg(F.count("*").alias("n")))
    assert eps.join(runs, "station", "full_outer").where("s is null or n is null or s != n").count() == 0


def test_profile_shares_sum_to_100(readings):
    sums = stations.runout_weekday_hour_profile_all(readings).groupBy("station").agg(F.sum("pct").alias("p"))
    assert all(abs(r["p"] - 100.0) < 1e-6 for r in sums.collect())


def test_shuffled_input_changes_nothing(readings):
    a = sorted(tuple(r) for r in stations.runout_episodes_all_stations(readings).collect())
    b = sorted(tuple(r) for r in stations.runout_episodes_all_stations(
        readings.repartition(13).orderBy(F.rand(3))).collect())
    assert a == b


def test_session_time_zone_changes_nothing(spark, readings):
    jobs = [stations.runout_weekday_hour_profile_all, stations.network_shortage_per_slot,
            stations.reading_gaps, stations.runout_episodes_all_stations]
    before = [sorted(tuple(r) for r in j(readings).collect()) for j in jobs]
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Dublin")
        after = [sorted(tuple(r) for r in j(readings).collect()) for j in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after


def test_approx_distinct_stations_within_bounds(readings):
    exact = stations.stations_with_runouts(readings).collect()[0][0]
    est = stations.approx_distinct_runout_stations(readings).collect()[0][0]
    assert est == exact if exact < 100 else abs(est - exact) <= 0.05 * exact
    doubled = readings.unionByName(readings)
    assert stations.approx_distinct_runout_stations(doubled).collect()[0][0] == est


def test_approx_distinct_pages_within_bounds(views):
    est = {(r[0], r[1]): r[2] for r in pageviews.approx_distinct_pages_per_project_lang(views).collect()}
    exact = {(r[0], r[1]): r[2] for r in pageviews.total_views_per_project_lang(views)
             .select("project", "lang", "pages").collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert est[k] == n if n < 100 else abs(est[k] - n) <= 0.05 * n


def _rank_ok(values, v, q, tol=0.01):
    n = len(values)
    le = sum(1 for x in values if x <= v) / n
    lt = sum(1 for x in values if x < v) / n
    return le >= q - tol and lt <= q + tol


def test_views_quantiles_rank_error(views):
    got = {(r["project"], r["lang"]): r for r in pageviews.approx_views_quantiles_per_project_lang(views).collect()}
    values = defaultdict(list)
    for r in views.where("views > 0").select("project", "lang", "views").collect():
        values[(r[0], r[1])].append(r[2])
    assert got.keys() == values.keys()
    for k, vals in values.items():
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            assert _rank_ok(vals, got[k][col], q)


def test_episode_quantiles_rank_error(readings):
    got = {r["station"]: r for r in stations.approx_episode_length_quantiles(readings).collect()}
    lengths = defaultdict(list)
    for r in stations.runout_episodes_all_stations(readings).collect():
        lengths[r["station"]].append(r["readings"])
    assert got.keys() == lengths.keys()
    for s, vals in lengths.items():
        assert got[s]["episodes"] == len(vals)
        assert _rank_ok(vals, got[s]["p50"], 0.5) and _rank_ok(vals, got[s]["p90"], 0.9)


def test_heavy_hitters_bounds(views):
    hh = {(r[0], r[1], r[2]): r[3] for r in pageviews.approx_heavy_hitter_pages(views).collect()}
    totals = defaultdict(int)
    for r in views.where("views > 0").select("project", "lang", "page", "views").collect():
        totals[(r[0], r[1], r[2])] += r[3]
    n = sum(totals.values())
    for page, t in totals.items():
        if t >= 0.001 * n:
            assert page in hh
        if t < 0.0009 * n:
            assert page not in hh
    for page, est in hh.items():
        assert abs(est - totals[page]) <= 0.0001 * n


def test_out_of_order_brute_force(spark, sf001):
    fa = tables.file_arrivals(spark, sf001).where("landed_at is not null").collect()
    expected = {}
    for a in fa:
        n = sum(1 for b in fa if b["feed"] == a["feed"] and b["source_file"] > a["source_file"]
                and b["landed_at"] < a["landed_at"])
        if n:
            expected[a["source_file"]] = n
    got = {r["source_file"]: r["overtaken_by"] for r in arrivals.out_of_order_files_job(spark, sf001).collect()}
    assert got == expected


def test_written_tables_replace_on_rerun(spark, sf0001, scratch):
    path = os.path.join(scratch, "by_day")
    first = stations.readings_by_day_write_job(spark, sf0001, path).count()
    second = stations.readings_by_day_write_job(spark, sf0001, path).count()
    assert first == second == tables.readings(spark, sf0001).distinct().count()
    nulls = spark.read.parquet(path).where("day is null").count()
    assert nulls == tables.readings(spark, sf0001).distinct().where("ts is null").count()


@pytest.mark.parametrize("blocks", [1, 5, 64])
def test_overtaken_files_in_any_number_of_blocks(spark, blocks):
    # Made up for the test: files of two feeds, many landing at the same time and some never.
    rng = random.Random(blocks)
    start = datetime(2017, 5, 1, tzinfo=timezone.utc)
    rows = [(f"f{rng.randrange(10**6)}-{i}", feed, rng.choice([None, *[start + timedelta(hours=h) for h in range(40)]]), True)
            for feed, n in (("a", 150), ("b", 3)) for i in range(n)]
    expected = {}
    for name, feed, landed, _ in rows:
        n = sum(f == feed and other > name and at is not None and at < landed for other, f, at, _ in rows) if landed else 0
        if n:
            expected[name] = n
    got = arrivals.out_of_order_files(spark.createDataFrame(rows, FILE_ARRIVALS_SCHEMA), blocks).collect()
    assert len(got) == len(expected) and {r["source_file"]: r["overtaken_by"] for r in got} == expected
