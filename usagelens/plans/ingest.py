"""Loading raw daily readings files and hourly page-view files.

Raw lines arrive as ``(source_file, line_no, value)``.  Loads split every
line into typed rows and a quarantine of lines that are not well-formed;
together the two hold every line exactly once.  Writes replace their target,
so rerunning a load on the same input gives the same tables.

Fail mode (the default of the parsers) stops the job at a malformed line and
names it; drop mode keeps going and leaves the line to the quarantine.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from usagelens.session import work_dir
from usagelens.sources import sinks, tables
from usagelens.sources.textfiles import read_line_files
from usagelens.sources.lines import (parse_pageview_lines, parse_reading_lines, pageview_line_quarantine,
                                     reading_line_checks, reading_line_quarantine)

TYPED_READINGS_SCHEMA = StructType([
    StructField("source_file", StringType()),
    StructField("line_no", LongType()),
    StructField("status", IntegerType()),
    StructField("station", StringType()),
    StructField("field_2", StringType()),
    StructField("field_3", StringType()),
    StructField("ts", TimestampNTZType()),
    StructField("bikes_available", IntegerType()),
    StructField("field_6", StringType()),
])

TYPED_PAGE_VIEWS_SCHEMA = StructType([
    StructField("source_file", StringType()),
    StructField("line_no", LongType()),
    StructField("project", StringType()),
    StructField("page", StringType()),
    StructField("lang", StringType()),
    StructField("views", LongType()),
])

READING_QUARANTINE_SCHEMA = StructType([
    StructField("source_file", StringType()),
    StructField("line_no", LongType()),
    StructField("value", StringType()),
    StructField("fields", IntegerType()),
])

PAGEVIEW_QUARANTINE_SCHEMA = StructType([
    StructField("source_file", StringType()),
    StructField("line_no", LongType()),
    StructField("value", StringType()),
    StructField("reason", StringType()),
])


# --------------------------------------------------------------------------- readings

def load_reading_lines(spark: SparkSession, lines: DataFrame, out_dir: str,
                       on_malformed: str = "drop") -> DataFrame:
    """Write typed readings to ``out_dir/readings`` and malformed lines to ``out_dir/quarantine``.

    Returns the typed table as written.  In fail mode all lines are parsed before
    anything is written: a malformed one stops the load, which names it, and an
    earlier load in ``out_dir`` stays as it was.
    """
    if on_malformed == "fail":
        _parse_all(parse_reading_lines(lines, "fail"))
    sinks.write_table(parse_reading_lines(lines, on_malformed), f"{out_dir}/readings")
    sinks.write_table(reading_line_quarantine(lines), f"{out_dir}/quarantine")
    return sinks.read_table(spark, f"{out_dir}/readings", TYPED_READINGS_SCHEMA)


def _parse_all(typed: DataFrame) -> None:
    """Compute every row and keep none; raises what parsing raises."""
    typed.write.format("noop").mode("overwrite").save()


def reading_file_quality(lines: DataFrame) -> DataFrame:
    """Per raw readings file: lines, malformed lines, unusable values and run-outs."""
    c = reading_line_checks(lines)
    ok = F.col("well_formed")
    return (c.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(~ok).alias("malformed"),
                 F.count_if(ok & F.col("status").isNull()).alias("null_status"),
                 F.count_if(ok & F.col("ts").isNull()).alias("null_ts"),
                 F.count_if(ok & F.col("bikes_available").isNull()).alias("null_bikes"),
                 F.count_if(ok & (F.col("status") == 0) & (F.col("bikes_available") == 0)).alias("runouts")))


def runouts_per_station_from_lines(lines: DataFrame, on_malformed: str = "fail") -> DataFrame:
    """The run-out ranking straight from raw lines: status and bikes both parse to 0."""
    typed = parse_reading_lines(lines, on_malformed)
    return (typed.where((F.col("status") == 0) & (F.col("bikes_available") == 0))
            .groupBy("station").agg(F.count(F.lit(1)).alias("runouts"))
            .orderBy(F.desc("runouts"), "station"))


def first_malformed_reading_line(lines: DataFrame) -> DataFrame:
    """The first malformed line by file and line number, as a one-row report (empty if none)."""
    q = reading_line_quarantine(lines)
    return q.orderBy("source_file", "line_no").limit(1)


def strict_ingest_report(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Run the load in fail mode and report how it ended.

    One row: ``outcome`` (``loaded`` or ``stopped``), ``typed_rows`` written,
    and for a stop the file, line number and text of the first malformed
    line, plus the error Spark raised.  The typed table is only written when
    every line is well-formed.  Any other error is raised.
    """
    try:
        typed = load_reading_lines(spark, lines, out_dir, on_malformed="fail")
        n = typed.count()
        return spark.createDataFrame(
            [("loaded", n, None, None, None, None)],
            "outcome string, typed_rows bigint, source_file string, line_no bigint, value string, error string")
    except (PySparkException, Py4JJavaError) as exc:
        _, marker, detail = str(exc).partition("MalformedLine")
        if not marker:
            raise
        detail = marker + detail.partition("\n")[0]
        first = first_malformed_reading_line(lines)
        return first.select(F.lit("stopped").alias("outcome"), F.lit(0).cast("long").alias("typed_rows"),
                            "source_file", "line_no", "value", F.lit(detail).alias("error"))


# --------------------------------------------------------------------------- page views

def load_pageview_lines(spark: SparkSession, lines: DataFrame, out_dir: str,
                        on_malformed: str = "drop") -> DataFrame:
    """Write typed page views to ``out_dir/page_views`` and the rest to ``out_dir/quarantine``.

    Fail mode parses all lines before it writes, as in ``load_reading_lines``.
    """
    if on_malformed == "fail":
        _parse_all(parse_pageview_lines(lines, "fail"))
    sinks.write_table(parse_pageview_lines(lines, on_malformed), f"{out_dir}/page_views")
    sinks.write_table(pageview_line_quarantine(lines), f"{out_dir}/quarantine")
    return sinks.read_table(spark, f"{out_dir}/page_views", TYPED_PAGE_VIEWS_SCHEMA)


# --------------------------------------------------------------------------- SQL oracles

_R_PARTS = "string_split(regexp_replace(value, '\\r$', ''), ';')"
_TRIM_SP = "regexp_replace({x}, '^ +| +$', '', 'g')"


def _int_sql(x: str, typ: str) -> str:
    t = _TRIM_SP.format(x=x)
    return f"case when regexp_full_match({t}, '[+-]?[0-9]+') then try_cast({t} as {typ}) end"


_TS_SQL = ("case when regexp_full_match(p[5], '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
           "then try_strptime(p[5], '%d-%m-%Y %H:%M:%S') end")

INGEST_READING_LINES_SQL = f"""
with s as (select source_file, line_no, {_R_PARTS} as p from reading_lines)
select source_file, line_no, {_int_sql('p[1]', 'integer')} as status, p[2] as station, p[3] as field_2,
       p[4] as field_3, {_TS_SQL} as ts, {_int_sql('p[6]', 'integer')} as bikes_available, p[7] as field_6
from s where len(p) = 7
"""

READING_LINE_QUARANTINE_SQL = f"""
select source_file, line_no, value, len({_R_PARTS})::int as fields
from reading_lines where len({_R_PARTS}) <> 7
"""

READING_FILE_QUALITY_SQL = f"""
with t as ({INGEST_READING_LINES_SQL})
select l.source_file, count(*)::bigint as lines,
       count(*) filter (where t.line_no is null)::bigint as malformed,
       count(*) filter (where t.line_no is not null and t.status is null)::bigint as null_status,
       count(*) filter (where t.line_no is not null and t.ts is null)::bigint as null_ts,
       count(*) filter (where t.line_no is not null and t.bikes_available is null)::bigint as null_bikes,
       count(*) filter (where t.status = 0 and t.bikes_available = 0)::bigint as runouts
from reading_lines l left join t on l.source_file = t.source_file and l.line_no = t.line_no
group by l.source_file
"""

RUNOUTS_PER_STATION_FROM_FILES_SQL = f"""
select station, count(*)::bigint as runouts from ({INGEST_READING_LINES_SQL})
where status = 0 and bikes_available = 0 group by station order by runouts desc, station
"""

_V_TRIM = "regexp_replace(p[4], '^\\s+|\\s+$', '', 'g')"

INGEST_PAGEVIEW_LINES_SQL = f"""
with s as (select source_file, line_no, string_split(value, ';') as p from pageview_lines)
select source_file, line_no, p[1] as project, p[2] as page, p[3] as lang, try_cast({_V_TRIM} as bigint) as views
from s where len(p) = 4 and regexp_full_match({_V_TRIM}, '[+-]?[0-9]+') and try_cast({_V_TRIM} as bigint) is not null
"""

PAGEVIEW_LINE_QUARANTINE_SQL = f"""
with s as (select source_file, line_no, value, string_split(value, ';') as p from pageview_lines)
select source_file, line_no, value,
       case when len(p) <> 4 then 'fields' else 'views' end as reason
from s
where len(p) <> 4 or not regexp_full_match({_V_TRIM}, '[+-]?[0-9]+') or try_cast({_V_TRIM} as bigint) is null
"""


# --------------------------------------------------------------------------- entry points

def ingest_reading_lines_job(spark, folder, out_dir: str | None = None):
    out_dir = out_dir or work_dir(spark, "ingest_reading_lines")
    return load_reading_lines(spark, tables.reading_lines(spark, folder), out_dir, on_malformed="drop")


def reading_line_quarantine_job(spark, folder, out_dir: str | None = None):
    """Write the quarantined readings lines to their own table and read it back."""
    out_dir = out_dir or work_dir(spark, "reading_line_quarantine")
    sinks.write_table(reading_line_quarantine(tables.reading_lines(spark, folder)), f"{out_dir}/quarantine")
    return sinks.read_table(spark, f"{out_dir}/quarantine", READING_QUARANTINE_SCHEMA)


def ingest_reading_lines_strict_job(spark, folder, out_dir: str | None = None):
    out_dir = out_dir or work_dir(spark, "ingest_reading_lines_strict")
    return strict_ingest_report(spark, tables.reading_lines(spark, folder), out_dir)


def reading_file_quality_job(spark, folder):
    return reading_file_quality(tables.reading_lines(spark, folder))


def runouts_per_station_from_files_job(spark, folder, on_malformed: str = "drop"):
    return runouts_per_station_from_lines(tables.reading_lines(spark, folder), on_malformed)


def ingest_pageview_lines_job(spark, folder, out_dir: str | None = None):
    out_dir = out_dir or work_dir(spark, "ingest_pageview_lines")
    return load_pageview_lines(spark, tables.pageview_lines(spark, folder), out_dir, on_malformed="drop")


def pageview_line_quarantine_job(spark, folder, out_dir: str | None = None):
    out_dir = out_dir or work_dir(spark, "pageview_line_quarantine")
    sinks.write_table(pageview_line_quarantine(tables.pageview_lines(spark, folder)), f"{out_dir}/quarantine")
    return sinks.read_table(spark, f"{out_dir}/quarantine", PAGEVIEW_QUARANTINE_SCHEMA)


# --------------------------------------------------------------------------- raw text folders

def ingest_reading_files(spark, text_folder: str, out_dir: str, on_malformed: str = "drop",
                         glob_filter: str | None = None):
    """Load a folder of raw daily readings files (plain text) into the typed and quarantine tables."""
    return load_reading_lines(spark, read_line_files(spark, text_folder, glob_filter), out_dir, on_malformed)


def runouts_per_station_from_text(spark, text_folder: str, on_malformed: str = "fail",
                                  glob_filter: str | None = None):
    """The run-out ranking straight from a folder of raw daily readings files."""
    return runouts_per_station_from_lines(read_line_files(spark, text_folder, glob_filter), on_malformed)


def ingest_pageview_files(spark, text_folder: str, out_dir: str, on_malformed: str = "drop",
                          glob_filter: str | None = None):
    """Load a folder of raw hourly page-view files (plain text) into the typed and quarantine tables."""
    return load_pageview_lines(spark, read_line_files(spark, text_folder, glob_filter), out_dir, on_malformed)
