"""The daily totals table after updates in any order."""

import glob
from collections import Counter
from datetime import date

from usagelens.plans import pagetotals
from usagelens.sources.tables import LINES_SCHEMA

# Made up for the test: two files of one hour, a next hour, another day, and lines to skip.
FILES = {
    "pvraw-20170501-000000_00": ["wiki;A;en;5", "wiki;A;en;5", "wiki;B;en;0", "broken"],
    "pvraw-20170501-000000_01": ["wiki;A;en;1"],
    "pvraw-20170501-010000_00": ["wiki;A;en;2", "wiki;B;en; 7 "],
    "pvraw-20170502-000000_00": ["wiki;A;en;3"],
    "pvraw-20170503-000000_00": [],
}
TOTALS = Counter([
    (date(2017, 5, 1), "wiki", "en", "A", 13, 2), (date(2017, 5, 1), "wiki", "en", "B", 7, 1),
    (date(2017, 5, 2), "wiki", "en", "A", 3, 1)])


def _update(spark, names, table):
    rows = [(name, i, text) for name in names for i, text in enumerate(FILES[name], 1)]
    landed = spark.createDataFrame([(name,) for name in names], "source_file string")
    return pagetotals.update_daily_page_totals(spark, spark.createDataFrame(rows, LINES_SCHEMA), landed, table)


def test_updates_in_steps_equal_one_update(spark, scratch):
    names = list(FILES)
    assert Counter(map(tuple, _update(spark, names, f"{scratch}/once").collect())) == TOTALS
    _update(spark, [names[3], names[1]], f"{scratch}/steps")
    _update(spark, names, f"{scratch}/steps")
    again = _update(spark, names, f"{scratch}/steps")
    assert Counter(map(tuple, again.collect())) == TOTALS


def test_only_days_of_new_files_are_written(spark, scratch):
    names, days = list(FILES), f"{scratch}/table/totals/day="
    _update(spark, names[:2] + names[3:], f"{scratch}/table")
    before = {day: set(glob.glob(f"{days}{day}/*.parquet")) for day in ("2017-05-01", "2017-05-02")}
    _update(spark, names, f"{scratch}/table")
    assert set(glob.glob(f"{days}2017-05-02/*.parquet")) == before["2017-05-02"]
    assert set(glob.glob(f"{days}2017-05-01/*.parquet")).isdisjoint(before["2017-05-01"])


def test_nothing_landed(spark, scratch):
    landed = spark.createDataFrame([], "source_file string")
    lines = spark.createDataFrame([], LINES_SCHEMA)
    assert pagetotals.update_daily_page_totals(spark, lines, landed, f"{scratch}/table").count() == 0
