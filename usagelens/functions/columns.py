"""Column expressions shared by the jobs.

All time handling is zone-free: readings are wall-clock values stored as
``TIMESTAMP_NTZ``, so every expression here reads calendar parts with
``hour``/``minute``/``to_date`` and builds values with ``make_timestamp_ntz``.
None of them goes through the session time zone, which may differ from UTC
on a shared cluster.  Everything is a built-in expression and stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names in the order of Spark's dayofweek(): 1 = Sunday ... 7 = Saturday.
WEEKDAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_runout(status: str | Column = "status", bikes: str | Column = "bikes_available") -> Column:
    """A usable reading (status 0) that found no bikes.

    Null when a field is null, which filters, ``count_if`` and ``when`` treat
    as no match.  The plain comparison (no ``coalesce``) is what lets Spark
    push the filter into the Parquet scan and skip row groups.
    """
    return (col(status) == 0) & (col(bikes) == 0)


def is_usable(status: str | Column = "status", bikes: str | Column = "bikes_available") -> Column:
    """A usable reading: status 0 and a known bike count."""
    return (col(status) == 0) & col(bikes).isNotNull()


def has_bikes(status: str | Column = "status", bikes: str | Column = "bikes_available") -> Column:
    """A usable reading that found at least one bike."""
    return (col(status) == 0) & (col(bikes) > 0)


def reading_day(ts: str | Column = "ts") -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(col(ts))


def minute_of_day(ts: str | Column = "ts") -> Column:
    """Minutes since midnight, seconds ignored."""
    return F.hour(col(ts)) * 60 + F.minute(col(ts))


def time_of_day(ts: str | Column = "ts") -> Column:
    """``HH:mm:ss`` text of a timestamp, seconds kept."""
    t = col(ts)
    return F.format_string("%02d:%02d:%02d", F.hour(t), F.minute(t), F.second(t))


def weekday_name(ts_or_date: str | Column = "ts") -> Column:
    """English weekday name, e.g. ``Monday``."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.element_at(names, F.dayofweek(col(ts_or_date)))


def weekday_hour_slot(ts: str | Column = "ts") -> Column:
    """Weekday name and two-digit hour, e.g. ``Monday_09``."""
    return F.format_string("%s_%02d", weekday_name(ts), F.hour(col(ts)))


def week_start(ts_or_date: str | Column = "ts") -> Column:
    """The Monday on or before the date."""
    d = F.to_date(col(ts_or_date))
    # dayofweek: Sunday = 1 ... Saturday = 7, so Monday-based offset is (dow + 5) % 7
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def five_minute_index(ts: str | Column = "ts", step_minutes: int = 5) -> Column:
    """Index of the slot of ``step_minutes`` within its day (0 .. 1440/step - 1)."""
    return F.floor(minute_of_day(ts) / step_minutes).cast("int")


def slot_start(ts: str | Column = "ts", step_minutes: int = 5) -> Column:
    """Timestamp truncated down to a multiple of ``step_minutes``."""
    t = col(ts)
    return slot_timestamp(reading_day(t), five_minute_index(t, step_minutes), step_minutes)


def slot_timestamp(day: str | Column, index: str | Column, step_minutes: int = 5) -> Column:
    """Start of slot ``index`` on ``day`` as a wall-clock timestamp."""
    minutes = col(index) * step_minutes
    d = col(day)
    return F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d),
                                (minutes / 60).cast("int"), minutes % 60, F.lit(0))


def percent_of(part: str | Column, total: str | Column) -> Column:
    """``part / total * 100.0`` in that operation order (divide first)."""
    return col(part).cast("double") / col(total).cast("double") * F.lit(100.0)


def epoch_seconds_wallclock(ts: str | Column) -> Column:
    """Seconds since 1970-01-01 00:00 of a wall-clock timestamp, read as UTC."""
    t = col(ts)
    return (F.unix_date(F.to_date(t)).cast("long") * 86400
            + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t))


def file_date(source_file: str | Column = "source_file") -> Column:
    """The ``YYYYMMDD`` date embedded in a daily or hourly file name."""
    m = F.regexp_extract(col(source_file), r"(\d{4})(\d{2})(\d{2})", 0)
    iso = F.when(m != "", F.concat_ws("-", F.substring(m, 1, 4), F.substring(m, 5, 2), F.substring(m, 7, 2)))
    return iso.try_cast("date")


def pageview_file_hour(source_file: str | Column = "source_file") -> Column:
    """Hour of an hourly page-view file ``pageviews-YYYYMMDD-HH0000_NN`` as a wall-clock timestamp."""
    m = F.regexp_extract(col(source_file), r"(\d{8}-\d{2})0000", 1)
    iso = F.concat(F.substring(m, 1, 4), F.lit("-"), F.substring(m, 5, 2), F.lit("-"), F.substring(m, 7, 2),
                   F.lit(" "), F.substring(m, 10, 2), F.lit(":00:00"))
    return F.when(m != "", iso).try_cast("timestamp_ntz")


def project_lang_label(project: str | Column = "project", lang: str | Column = "lang") -> Column:
    """``project_lang`` key of a page-view row."""
    return F.concat(col(project), F.lit("_"), col(lang))


def page_key(project="project", lang="lang", page="page") -> Column:
    """``project_lang-page`` display key.  For display only: group on the three columns,
    since a hyphen inside the language or page makes the joined text ambiguous."""
    return F.concat(project_lang_label(project, lang), F.lit("-"), col(page))


def keyed_line(project="project", lang="lang", page="page", views="views") -> Column:
    """``project_lang<TAB>(page,views)`` with no space after the comma."""
    return F.concat(project_lang_label(project, lang), F.lit("\t("), col(page), F.lit(","),
                    col(views).cast("string"), F.lit(")"))


def report_line(project="project", lang="lang", page="page", views="views") -> Column:
    """``project_lang<TAB>(page, views)`` with one space after the comma."""
    return F.concat(project_lang_label(project, lang), F.lit("\t("), col(page), F.lit(", "),
                    col(views).cast("string"), F.lit(")"))


def sketch_key(c: str | Column) -> Column:
    """Text for a distinct-count sketch: a one-character prefix keeps the empty string countable.

    HyperLogLog sketches skip empty input; the prefix is the same for every
    value, so distinct values stay distinct.
    """
    return F.concat(F.lit("#"), col(c))
