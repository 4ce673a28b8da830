"""Small hand-built inputs with known answers.

Station names, pages and counts are made up for the tests.  The readings
cover an episode across an hour, a refill, a non-zero status, a run-out at
the end of the day, the midnight split, uneven seconds, a repeated reading,
a missing day and a station that never runs out.
"""

from datetime import datetime

from usagelens.sources.tables import PAGE_VIEWS_SCHEMA, READINGS_SCHEMA

# (file, status, station, ts text as dd-MM-yyyy HH:mm:ss, bikes)
_READING_ROWS = [
    ("bikeMon_20170501.csv", 0, "King's Park", "01-05-2017 09:50:00", 0),
    ("bikeMon_20170501.csv", 0, "King's Park", "01-05-2017 09:55:00", 0),
    ("bikeMon_20170501.csv", 0, "King's Park", "01-05-2017 10:00:00", 0),
    ("bikeMon_20170501.csv", 0, "King's Park", "01-05-2017 10:05:00", 3),
    ("bikeMon_20170501.csv", 0, "King's Park", "01-05-2017 10:10:00", 0),
    ("bikeMon_20170501.csv", 1, "King's Park", "01-05-2017 10:15:00", 0),
    ("bikeMon_20170501.csv", 0, "King's Park", "01-05-2017 23:55:00", 0),
    ("bikeMon_20170501.csv", 0, "Quay", "01-05-2017 09:50:00", 0),
    ("bikeMon_20170502.csv", 0, "King's Park", "02-05-2017 00:00:59", 0),
    ("bikeMon_20170502.csv", 0, "King's Park", "02-05-2017 00:05:01", 0),
    ("bikeMon_20170502.csv", 0, "Quay", "02-05-2017 08:00:00", 0),
    ("bikeMon_20170502.csv", 0, "Quay", "02-05-2017 08:05:00", 0),
    ("bikeMon_20170502.csv", 0, "Quay", "02-05-2017 08:05:00", 0),
    ("bikeMon_20170502.csv", 0, "Quay", "02-05-2017 08:10:00", 0),
    ("bikeMon_20170502.csv", 0, "Mill", "02-05-2017 08:00:00", 4),
    ("bikeMon_20170504.csv", 0, "Mill", "04-05-2017 12:00:00", 0),
    ("bikeMon_20170504.csv", 0, "Bridge", "04-05-2017 12:00:00", 7),
]


def reading_rows():
    out = []
    for f, status, station, ts, bikes in _READING_ROWS:
        out.append((f, status, station, "x", "y", datetime.strptime(ts, "%d-%m-%Y %H:%M:%S"), bikes, "z"))
    return out


def readings_df(spark, rows=None):
    return spark.createDataFrame(rows if rows is not None else reading_rows(), READINGS_SCHEMA)


def reading_line_rows():
    """The readings above as raw ``;`` lines, one file per day."""
    lines = []
    per_file = {}
    for f, status, station, ts, bikes in _READING_ROWS:
        per_file.setdefault(f, []).append(f"{status};{station};x;y;{ts};{bikes};z")
    for f, texts in per_file.items():
        for i, t in enumerate(texts, start=1):
            lines.append((f, i, t))
    return lines


PAGE_ROWS = [
    ("pageviews-20170501-000000_00", "wikibooks", "Jean-Paul", "es", 7),
    ("pageviews-20170501-000000_00", "wikibooks", "Delta", "es", 3),
    ("pageviews-20170501-000000_00", "wikipedia", "Alpha", "en", 9),
    ("pageviews-20170501-010000_00", "wikipedia", "Alpha", "en", 100),
    ("pageviews-20170501-010000_00", "wikipedia", "Alpha", "en", 100),
    ("pageviews-20170501-010000_00", "wikipedia", "Beta", "en", 50),
    ("pageviews-20170501-010000_00", "wikipedia", "Zero", "fr", 0),
    ("pageviews-20170501-010000_00", "wikipedia", "Minus", "fr", -4),
    ("pageviews-20170501-010000_00", "wikipedia", "Unknown", "fr", None),
    ("pageviews-20170501-020000_00", "wikipedia", "Paris,_Texas", "zh-yue", 12),
    ("pageviews-20170501-020000_00", "wikipedia", "Tie_B", "zh-yue", 12),
]


def page_views_df(spark, rows=None):
    return spark.createDataFrame(rows if rows is not None else PAGE_ROWS, PAGE_VIEWS_SCHEMA)
