"""Every batch job equals its SQL statement, run by DuckDB over the same tables."""

import datetime
import os

import duckdb
import pytest

from usagelens.plans import  pageviews, stations

TABLES = ["station_readings", "reading_lines", "page_views", "pageview_lines", "file_arrivals"]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{os.path.join(sf001, t)}.parquet')")
    return con


@pytest.mark.parametrize("job,sql", [
    (stations.runouts_per_station_job, stations.RUNOUTS_PER_STATION_SQL),
    (stations.runout_episodes_job, stations.RUNOUT_EPISODES_SQL),
    (stations.runout_weekday_hour_profile_job, stations.RUNOUT_WEEKDAY_HOUR_PROFILE_SQL),
    (pageviews.peak_views_per_page_job, pageviews.PEAK_VIEWS_PER_PAGE_SQL),
], ids=["runouts_per_station", "runout_episodes", "runout_weekday_hour_profile", "peak_views_per_page"])
def test_delivery_order(spark, sf001, duck, job, sql):
    got = [tuple(_norm(x) for x in r) for r in job(spark, sf001).collect()]
    expected = [tuple(_norm(x) for x in r) for r in duck.sql(sql).fetchall()]
    assert got == expected
