"""A table of each page's daily views, kept up to date from raw hourly files.

The table is a folder: ``totals``, partitioned by day, and ``applied``, the names of the
files counted so far.  An update finds the files that have landed since, and recomputes
only the days they belong to, from all landed files of those days.  A day is replaced as
a whole, and files are noted as applied only after that, so an update that is repeated or
was cut off changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from usagelens.functions.columns import pageview_file_hour
from usagelens.plans.ingest import INGEST_PAGEVIEW_LINES_SQL
from usagelens.session import checkpoint_root, work_dir
from usagelens.sources import sinks, tables
from usagelens.sources.lines import parse_pageview_lines

PAGE = ["project", "lang", "page"]
DAILY_TOTALS_SCHEMA = StructType([
    *[StructField(name, StringType()) for name in PAGE], StructField("views", LongType()),
    StructField("hours", LongType()), StructField("day", DateType())])


def daily_page_totals(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Views per day and page over the lines of ``files`` (``source_file, day, hour``), and in how many hours it was seen.

    Malformed lines and those without positive views are skipped.
    """
    hourly = (parse_pageview_lines(lines, "drop").where(F.col("views") > 0).join(files, "source_file")
              .groupBy("day", "hour", *PAGE).agg(F.sum("views").alias("views")))
    return hourly.groupBy("day", *PAGE).agg(F.sum("views").alias("views"), F.count(F.lit(1)).alias("hours"))


def update_daily_page_totals(spark: SparkSession, lines: DataFrame, landed: DataFrame, table: str) -> DataFrame:
    """Bring ``table`` up to date with the files named in ``landed`` and return its totals.

    ``lines`` has the lines of all landed files: ``source_file, line_no, value``.
    """
    checkpoint_root(spark)
    applied, totals = f"{table}/applied", f"{table}/totals"
    hour = pageview_file_hour("source_file")
    files = landed.select("source_file", F.to_date(hour).alias("day"), hour.alias("hour")).distinct()
    landed.select("source_file").limit(0).write.mode("ignore").parquet(applied)
    # Written out, so that a file landing meanwhile is not noted without being counted.
    fresh = files.join(spark.read.schema("source_file string").parquet(applied), "source_file", "left_anti").checkpoint()
    touched = files.join(fresh.select("day").distinct(), "day", "left_semi")
    (daily_page_totals(lines, touched).hint("rebalance", "day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(totals))
    fresh.select("source_file").write.mode("append").parquet(applied)
    return sinks.read_table(spark, totals, DAILY_TOTALS_SCHEMA).select("day", *PAGE, "views", "hours")


DAILY_PAGE_TOTALS_FROM_LINES_SQL = f"""
select strptime(regexp_extract(source_file, '(\\d{{8}})', 1), '%Y%m%d')::date as day, project, lang, page,
       sum(views)::bigint as views, count(distinct regexp_extract(source_file, '(\\d{{8}}-\\d{{2}})', 1))::bigint as hours
from ({INGEST_PAGEVIEW_LINES_SQL}) join file_arrivals using (source_file)
where feed = 'pageview_lines' and landed_at is not null and views > 0
group by 1, 2, 3, 4
"""


def daily_page_totals_from_lines_job(spark, folder, table: str | None = None):
    """Update the totals table with every page-view file that has landed; a new table unless one is named."""
    landed = tables.file_arrivals(spark, folder).where(
        (F.col("feed") == "pageview_lines") & F.col("landed_at").isNotNull())
    return update_daily_page_totals(spark, tables.pageview_lines(spark, folder), landed,
                                    table or work_dir(spark, "daily_page_totals"))
