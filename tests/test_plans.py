"""Physical plans: filters and column pruning reach the scan, no Python in batch jobs."""

import pytest

from usagelens.plans import pageviews, stations
from usagelens.sources import tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_runout_filter_and_pruning_reach_the_scan(spark, sf001):
    plan = _plan(stations.runouts_per_station(tables.readings(spark, sf001)))
    assert "PushedFilters: [IsNotNull(status), IsNotNull(bikes_available), EqualTo(status,0), EqualTo(bikes_available,0)]" in plan
    assert "ReadSchema: struct<status:int,station:string,bikes_available:int>" in plan


def test_station_filter_is_pushed(spark, sf001):
    plan = _plan(stations.runout_episodes(tables.readings(spark, sf001), "Central Terminus"))
    assert "EqualTo(station,Central Termi" in plan


def test_views_filter_is_pushed(spark, sf001):
    plan = _plan(pageviews.peak_views_per_page(tables.page_views(spark, sf001)))
    assert "GreaterThan(views,0)" in plan
    assert "source_file" not in plan.split("ReadSchema:")[1].split("\n")[0]


BATCH_JOBS = [getattr(stations, n) for n in dir(stations) if n.endswith("_job") and "write" not in n] + \
             [getattr(pageviews, n) for n in dir(pageviews) if n.endswith("_job") and "write" not in n
              and "export" not in n and "report_lines" not in n]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_page_uses_partial_aggregation(spark, sf001):
    plan = _plan(pageviews.top_page_per_project_lang(tables.page_views(spark, sf001)))
    assert plan.count("HashAggregate") + plan.count("SortAggregate") + plan.count("ObjectHashAggregate") >= 2


def test_top10_limits_before_the_shuffle(spark, sf001):
    df = pageviews.top10_pages_per_project_lang(tables.page_views(spark, sf001))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan


def test_allow_list_is_broadcast_after_size_check(spark, sf001):
    from usagelens.operators.joins import join_dimension
    r = tables.readings(spark, sf001)
    listed = tables.file_arrivals(spark, sf001).where("listed").select("source_file")
    assert "BroadcastHashJoin" in _plan(join_dimension(r, listed, "source_file", "left_semi"))
    small_cap = join_dimension(r, listed, "source_file", "left_semi", max_rows=1)
    assert small_cap.count() == join_dimension(r, listed, "source_file", "left_semi").count()
