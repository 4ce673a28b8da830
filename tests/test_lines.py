"""Raw-line parsing: well-formed lines, quarantine, fail mode and keyed lines."""

from collections import Counter
from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.fixtures import reading_line_rows, readings_df
from usagelens.plans import ingest as I
from usagelens.plans import stations as S
from usagelens.sources.lines import (parse_keyed_lines, parse_pageview_lines, parse_reading_lines,
                                     pageview_line_quarantine, reading_line_quarantine)
from usagelens.sources.tables import LINES_SCHEMA

# Irregular readings lines, made up for the test.
IRREGULAR = [
    ("bikeLog_20170501_00.csv", 1, "status;name;id;capacity;date;bikes;note"),
    ("bikeLog_20170501_00.csv", 2, "0;Short;x;y;01-05-2017 09:00:00;0"),
    ("bikeLog_20170501_00.csv", 3, "0;Long;x;y;01-05-2017 09:00:00;0;z;extra"),
    ("bikeLog_20170501_00.csv", 4, '0;"A;B";x;y;01-05-2017 09:00:00;0;z'),
    ("bikeLog_20170501_00.csv", 5, ""),
    ("bikeLog_20170501_00.csv", 6, "0;Trail;x;y;01-05-2017 09:00:00;0;"),
    ("bikeLog_20170501_00.csv", 7, "0;Pad;x;y;01-05-2017 09:00:00;00;z"),
    ("bikeLog_20170501_00.csv", 8, "0;Odd;x;y;31-02-2017 09:00:00;0;z"),
    ("bikeLog_20170501_00.csv", 9, "0;Iso;x;y;2017-03-20 08:00:00;0;z"),
    ("bikeLog_20170501_00.csv", 10, "0;Short day;x;y;7-04-2017 08:00:00;0;z"),
    ("bikeLog_20170501_00.csv", 11, "0;Hour;x;y;01-05-2017 24:00:00;0;z"),
    ("bikeLog_20170501_00.csv", 12, "0;Space; 3;y;01-05-2017 10:00:00; 3;z"),
    ("bikeLog_20170501_00.csv", 13, " 0;NA;x;y;01-05-2017 10:00:00;NA;z"),
    ("bikeLog_20170501_00.csv", 14, ";Empty status;x;y;01-05-2017 10:00:00;0;z"),
    ("bikeLog_20170501_00.csv", 15, "0;CR;x;y;01-05-2017 10:00:00;0;z\r"),
    ("bikeLog_20170501_00.csv", 16, "0;CR2;x;y;01-05-2017 10:00:00;0;z\r\r"),
    ("bikeLog_20170501_00.csv", 17, "0;Big;x;y;01-05-2017 10:00:00;99999999999;z"),
]


def test_reading_lines_split_and_types(spark):
    lines = spark.createDataFrame(IRREGULAR, LINES_SCHEMA)
    typed = {r["line_no"]: r for r in parse_reading_lines(lines, "drop").collect()}
    assert sorted(typed) == [1, 6, 7, 8, 9, 10, 11, 12, 13, 14, 15, 16, 17]
    assert typed[1]["status"] is None and typed[1]["ts"] is None
    assert typed[6]["field_6"] == "" and typed[6]["bikes_available"] == 0
    assert typed[7]["bikes_available"] == 0
    for n in (8, 9, 10, 11):
        assert typed[n]["ts"] is None
    assert typed[12]["bikes_available"] == 3 and typed[12]["field_2"] == " 3"
    assert typed[13]["status"] == 0 and typed[13]["bikes_available"] is None
    assert typed[14]["status"] is None
    assert typed[15]["field_6"] == "z" and typed[15]["ts"] == datetime(2017, 5, 1, 10, 0, 0)
    assert typed[16]["field_6"] == "z\r"
    assert typed[17]["bikes_available"] is None
    quarantined = {r["line_no"]: r["fields"] for r in reading_line_quarantine(lines).collect()}
    assert quarantined == {2: 6, 3: 8, 4: 8, 5: 1}


def test_fail_mode_names_the_line(spark):
    lines = spark.createDataFrame(IRREGULAR, LINES_SCHEMA)
    with pytest.raises(Exception, match="MalformedLine"):
        parse_reading_lines(lines, "fail").select("station").collect()
    with pytest.raises(Exception, match="MalformedLine"):
        I.runouts_per_station_from_lines(lines).collect()


def test_strict_ingest_reports_first_bad_line(spark, scratch):
    lines = spark.createDataFrame(IRREGULAR, LINES_SCHEMA)
    report = I.strict_ingest_report(spark, lines, scratch).collect()
    assert report[0]["outcome"] == "stopped" and report[0]["line_no"] == 2
    good = spark.createDataFrame(reading_line_rows(), LINES_SCHEMA)
    ok = I.strict_ingest_report(spark, good, scratch + "/ok").collect()[0]
    assert ok["outcome"] == "loaded" and ok["typed_rows"] == len(reading_line_rows())


def test_failed_load_leaves_the_earlier_table(spark, scratch):
    good = spark.createDataFrame([("f", 1, "0;A;x;1;01-05-2017 10:00:00;0;")], "source_file string, line_no bigint, value string")
    bad = good.union(spark.createDataFrame([("f", 2, "too;short")], good.schema))
    I.load_reading_lines(spark, good, scratch, on_malformed="fail")
    with pytest.raises((PySparkException, Py4JJavaError), match="MalformedLine"):
        I.load_reading_lines(spark, bad, scratch, on_malformed="fail")
    assert spark.read.parquet(f"{scratch}/readings").count() == 1


def test_strict_report_raises_other_errors(spark, scratch):
    lines = spark.createDataFrame([("f", 1, "0;A;x;1;01-05-2017 10:00:00;0;")], "source_file string, line_no bigint, value string")
    with open(f"{scratch}/file", "w"):
        pass
    with pytest.raises((PySparkException, Py4JJavaError), match="not a directory"):
        I.strict_ingest_report(spark, lines, f"{scratch}/file").collect()


def test_runouts_from_lines_equal_typed(spark):
    lines = spark.createDataFrame(reading_line_rows(), LINES_SCHEMA)
    from_lines = [tuple(r) for r in I.runouts_per_station_from_lines(lines).collect()]
    typed = [tuple(r) for r in S.runouts_per_station(readings_df(spark)).collect()]
    assert from_lines == typed


def test_quarantine_and_typed_cover_every_line(spark):
    lines = spark.createDataFrame(IRREGULAR, LINES_SCHEMA)
    a = {r["line_no"] for r in parse_reading_lines(lines, "drop").collect()}
    b = {r["line_no"] for r in reading_line_quarantine(lines).collect()}
    assert not (a & b) and a | b == {r[1] for r in IRREGULAR}


# Page-view lines, made up for the test.
PV_LINES = [
    ("pvraw-20170501-000000_00", 1, "pedia;Front_Page;en;12"),
    ("pvraw-20170501-000000_00", 2, "pedia;Front_Page;en"),
    ("pvraw-20170501-000000_00", 3, "pedia;A;B;en;1"),
    ("pvraw-20170501-000000_00", 4, ""),
    ("pvraw-20170501-000000_00", 5, "pedia;X;en;n/a"),
    ("pvraw-20170501-000000_00", 6, "pedia;X;en;1.5e3"),
    ("pvraw-20170501-000000_00", 7, "pedia;X;en;+7"),
    ("pvraw-20170501-000000_00", 8, "pedia;X;en;0x1F"),
    ("pvraw-20170501-000000_00", 9, "pedia;X;en;1,024"),
    ("pvraw-20170501-000000_00", 10, "pedia;X;en; 5 "),
    ("pvraw-20170501-000000_00", 11, "pedia;X;en;٣"),
    ("pvraw-20170501-000000_00", 12, "pedia;X;en;-3"),
    ("pvraw-20170501-000000_00", 13, "pedia;X;en;"),
    ("pvraw-20170501-000000_00", 14, "pedia;X;en;99999999999999999999"),
]


def test_pageview_lines(spark):
    lines = spark.createDataFrame(PV_LINES, LINES_SCHEMA)
    typed = {r["line_no"]: r["views"] for r in parse_pageview_lines(lines, "drop").collect()}
    assert typed == {1: 12, 7: 7, 10: 5, 12: -3}
    reasons = {r["line_no"]: r["reason"] for r in pageview_line_quarantine(lines).collect()}
    assert reasons == {2: "fields", 3: "fields", 4: "fields", 5: "views", 6: "views", 8: "views",
                       9: "views", 11: "views", 13: "views", 14: "views"}
    with pytest.raises(Exception, match="MalformedLine"):
        parse_pageview_lines(lines, "fail").collect()


def test_keyed_lines_parse_and_reject(spark):
    # made-up keyed lines
    rows = [("wikibooks_es\t(Jean-Paul,7)",), ("pedia_zh-yue\t(Paris,_Texas,12)",), ("bad line",),
            ("nounderscore\t(A,1)",)]
    df = spark.createDataFrame(rows, "value string")
    got = Counter(tuple(r) for r in parse_keyed_lines(df, on_malformed="drop").collect())
    assert got == Counter([("wikibooks", "es", "Jean-Paul", 7), ("pedia", "zh-yue", "Paris,_Texas", 12)])
    with pytest.raises(Exception, match="MalformedLine"):
        parse_keyed_lines(df).collect()


def test_keyed_lines_keep_any_character_of_a_page(spark):
    # made-up page names that hold line separators, tabs and what looks like the end of a line
    pages = ["a\u0085b", "a\u2028b", "a\u2029", "a\rb", "a\nb,7)", "a\tb", "(x,1)", ""]
    df = spark.createDataFrame([(f"pedia_en\t({page},5)",) for page in pages], "value string")
    assert sorted(r.page for r in parse_keyed_lines(df).collect()) == sorted(pages)
    broken = spark.createDataFrame([("pedia_en\t(a,5)\n",)], "value string")
    assert parse_keyed_lines(broken, on_malformed="drop").count() == 0
