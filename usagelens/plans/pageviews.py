"""Batch jobs over typed hourly page-view counts.

A page is the triple ``(project, lang, page)``, compared exactly.  Unless a
job says otherwise only rows with ``views > 0`` are used; zero, negative and
null views are dropped.  Ties between pages go to the smallest name by code
point (Spark's default binary string order).

"Most viewed" jobs pick a winner with ``min`` over a struct
``(-views, page)`` in a partial aggregation: every map task keeps one
candidate per group, so the hottest project and language costs one row per
task in the shuffle.  ``*_SQL`` constants restate the results in SQL for
tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from usagelens.functions.columns import keyed_line, pageview_file_hour, percent_of, report_line, sketch_key
from usagelens.operators.heavyhitters import heavy_hitters
from usagelens.operators.topk import top_k_per_group
from usagelens.session import work_dir
from usagelens.sources import sinks, tables
from usagelens.sources.lines import parse_keyed_lines

PAGE = ["project", "lang", "page"]


def positive(views: DataFrame) -> DataFrame:
    """Rows with positive views."""
    return views.where(F.col("views") > 0)


def _pick_top_page(df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Per group, the page with the largest ``views``; ties to the smallest page."""
    best = F.min(F.struct((-F.col("views")).alias("neg"), F.col("page").alias("page")))
    return (df.groupBy(*group_cols).agg(best.alias("_b"))
            .select(*group_cols, F.col("_b.page").alias("page"), (-F.col("_b.neg")).alias("views")))


def peak_views(views: DataFrame) -> DataFrame:
    """Each page's largest single-row views (unordered)."""
    return positive(views).groupBy(*PAGE).agg(F.max("views").alias("views"))


def peak_views_per_page(views: DataFrame) -> DataFrame:
    """Each page's peak views, highest first, then project, lang, page."""
    return (peak_views(views).select("project", "lang", "page", "views")
            .orderBy(F.desc("views"), "project", "lang", "page"))


PEAK_VIEWS_PER_PAGE_SQL = """
select project, lang, page, max(views) as views from page_views where views > 0
group by 1, 2, 3 order by views desc, project, lang, page
"""


def top_page_per_project_lang(views: DataFrame) -> DataFrame:
    """Per project and language, the page of the largest single row and its views."""
    return _pick_top_page(positive(views), ["project", "lang"])


TOP_PAGE_PER_PROJECT_LANG_SQL = """
select project, lang, arg_min(page, (-views, page)) as page, max(views) as views
from page_views where views > 0 group by 1, 2
"""


def keyed_pageview_export(views: DataFrame) -> DataFrame:
    """One ``project_lang<TAB>(page,views)`` line per positive row, repeats kept."""
    return positive(views).select(keyed_line().alias("value"))


KEYED_PAGEVIEW_EXPORT_SQL = """
select project || '_' || lang || chr(9) || '(' || page || ',' || views::varchar || ')' as value
from page_views where views > 0
"""


def keyed_line_top_page(lines: DataFrame) -> DataFrame:
    """Reduce keyed export lines to the most-viewed page per project and language."""
    return _pick_top_page(parse_keyed_lines(lines), ["project", "lang"])


def peak_views_report_lines(views: DataFrame) -> DataFrame:
    """Report line ``project_lang<TAB>(page, views)`` per page, by views descending."""
    return (peak_views(views)
            .orderBy(F.desc("views"), "project", "lang", "page")
            .select(report_line().alias("value")))


PEAK_VIEWS_REPORT_LINES_SQL = """
select project || '_' || lang || chr(9) || '(' || page || ', ' || max(views)::varchar || ')' as value
from page_views where views > 0 group by project, lang, page
"""


def distinct_page_view_pairs(views: DataFrame) -> DataFrame:
    """Distinct ``(project, lang, page, views)`` observations with positive views."""
    return positive(views).select("project", "lang", "page", "views").distinct()


DISTINCT_PAGE_VIEW_PAIRS_SQL = """
select distinct project, lang, page, views from page_views where views > 0
"""


def total_views_per_project_lang(views: DataFrame) -> DataFrame:
    """Total views, distinct pages and rows per project and language."""
    return (positive(views).groupBy("project", "lang")
            .agg(F.sum("views").cast("long").alias("views"),
                 F.count_distinct("page").alias("pages"),
                 F.count(F.lit(1)).alias("rows")))


TOTAL_VIEWS_PER_PROJECT_LANG_SQL = """
select project, lang, sum(views)::bigint as views, count(distinct page)::bigint as pages,
       count(*)::bigint as rows
from page_views where views > 0 group by 1, 2
"""


def top10_pages_per_project_lang(views: DataFrame, k: int = 10) -> DataFrame:
    """Per project and language, the ``k`` pages with highest peak views, ranked 1..k."""
    ranked = top_k_per_group(peak_views(views), ["project", "lang"],
                             [F.desc("views"), F.col("page")], k)
    return ranked.select("project", "lang", F.col("rank").cast("int"), "page", "views")


TOP10_PAGES_PER_PROJECT_LANG_SQL = """
select project, lang, rank::int as rank, page, views from (
  select project, lang, page, max(views) as views,
         row_number() over (partition by project, lang order by max(views) desc, page) as rank
  from page_views where views > 0 group by 1, 2, 3)
where rank <= 10
"""


def with_hour(views: DataFrame) -> DataFrame:
    """Add ``hour``, the wall-clock hour named in the file ``pageviews-YYYYMMDD-HH0000_NN``."""
    return views.withColumn("hour", pageview_file_hour("source_file"))


def hourly_views_per_project_lang(views: DataFrame) -> DataFrame:
    """Hourly total views and distinct pages per project and language."""
    return (with_hour(positive(views)).groupBy("hour", "project", "lang")
            .agg(F.sum("views").cast("long").alias("views"), F.count_distinct("page").alias("pages")))


_HOUR_SQL = ("strptime(regexp_extract(source_file, '(\\d{8}-\\d{2})0000', 1), '%Y%m%d-%H')")

HOURLY_VIEWS_PER_PROJECT_LANG_SQL = f"""
select {_HOUR_SQL} as hour, project, lang, sum(views)::bigint as views, count(distinct page)::bigint as pages
from page_views where views > 0 group by 1, 2, 3
"""


def hourly_views_anomalies(views: DataFrame, multiple: float = 10) -> DataFrame:
    """Page-hours with more than ``multiple`` times the page's median hourly views."""
    page = ["project", "lang", "page"]
    hourly = with_hour(positive(views)).groupBy("hour", *page).agg(F.sum("views").cast("long").alias("views"))
    median = F.median("views").over(Window.partitionBy(*page))  # one row per hour
    return hourly.withColumn("median_views", median).where(F.col("views") > multiple * F.col("median_views"))


HOURLY_VIEWS_ANOMALIES_SQL = f"""
select * from (
  select *, median(views) over (partition by project, lang, page) as median_views from (
    select {_HOUR_SQL} as hour, project, lang, page, sum(views)::bigint as views
    from page_views where views > 0 group by 1, 2, 3, 4))
where views > 10 * median_views
"""


def daily_top_page_per_project_lang(views: DataFrame) -> DataFrame:
    """Each day's page with the largest daily total per project and language."""
    daily = (with_hour(positive(views))
             .groupBy(F.to_date("hour").alias("day"), "project", "lang", "page")
             .agg(F.sum("views").cast("long").alias("views")))
    return _pick_top_page(daily, ["day", "project", "lang"])


DAILY_TOP_PAGE_PER_PROJECT_LANG_SQL = f"""
select day, project, lang, arg_min(page, (-views, page)) as page, max(views) as views from (
  select {_HOUR_SQL}::date as day, project, lang, page, sum(views)::bigint as views
  from page_views where views > 0 group by 1, 2, 3, 4)
group by 1, 2, 3
"""


def trending_pages_per_day(views: DataFrame, k: int = 10) -> DataFrame:
    """Each day's ``k`` pages per project and language that gained most views over the day before.

    A page absent the day before gained all its views.  Days without any page view on
    the day before are left out, as nothing is known to compare with.
    """
    pos = positive(views)
    day = F.to_date(pageview_file_hour("source_file"))
    daily = pos.groupBy(day.alias("day"), *PAGE).agg(F.sum("views").cast("long").alias("views"))
    # One row per day of a page: a page's partition grows with days, not with rows.
    by_day = Window.partitionBy(*PAGE).orderBy("day")
    day_before = F.lag("day").over(by_day) == F.date_sub("day", 1)
    gained = (daily.withColumn("gain", F.col("views") - F.when(day_before, F.lag("views").over(by_day)).otherwise(0))
              .where(F.col("gain") > 0))
    comparable = pos.select("source_file").distinct().select(F.date_add(day, 1).alias("day")).distinct()
    ranked = top_k_per_group(gained.join(comparable, "day", "left_semi"), ["day", "project", "lang"],
                             [F.desc("gain"), F.col("page")], k)
    return ranked.select("day", "project", "lang", F.col("rank").cast("int"), "page", "views", "gain")


TRENDING_PAGES_PER_DAY_SQL = f"""
with d as (select {_HOUR_SQL}::date as day, project, lang, page, sum(views)::bigint as views
           from page_views where views > 0 group by 1, 2, 3, 4),
g as (select d.*, d.views - coalesce(b.views, 0) as gain
      from d left join d b on b.day = d.day - 1 and b.project = d.project and b.lang = d.lang and b.page = d.page
      where d.day - 1 in (select day from d))
select day, project, lang, rank::int as rank, page, views, gain from (
  select *, row_number() over (partition by day, project, lang order by gain desc, page) as rank from g where gain > 0)
where rank <= 10
"""


def lang_view_share_per_project(views: DataFrame) -> DataFrame:
    """Each language's views and share of its project's total views."""
    per_lang = positive(views).groupBy("project", "lang").agg(F.sum("views").cast("long").alias("views"))
    total = F.sum("views").over(Window.partitionBy("project"))  # one row per language
    return per_lang.withColumn("pct", percent_of("views", total))


LANG_VIEW_SHARE_PER_PROJECT_SQL = """
select project, lang, views, views / sum(views) over (partition by project) * 100.0 as pct from (
  select project, lang, sum(views)::bigint as views from page_views where views > 0 group by 1, 2)
"""


def approx_distinct_pages_per_project_lang(views: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct pages per project and language."""
    return (positive(views).groupBy("project", "lang")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(sketch_key("page"), lg_config_k)).cast("long")
                 .alias("pages_estimate")))


def approx_views_quantiles_per_project_lang(views: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of single-row views per project and language."""
    q = F.percentile_approx("views", [0.5, 0.9, 0.99], accuracy)
    return (positive(views).groupBy("project", "lang").agg(q.alias("_q"))
            .select("project", "lang", *[F.col("_q")[i].cast("long").alias(n)
                                         for i, n in enumerate(["p50", "p90", "p99"])]))


def approx_heavy_hitter_pages(views: DataFrame, share: float = 0.001, tolerance: float = 0.0001) -> DataFrame:
    """Pages holding at least ``share`` of all positive views, with their estimated totals, in one scan.

    Totals are short by ``tolerance`` of all views at most; a page that holds less than
    ``share - tolerance`` is never listed.
    """
    return heavy_hitters(views, PAGE, "views", share, tolerance).withColumnRenamed("views", "views_estimate")


# Exact totals: what the estimates are where every task's summary holds all its pages.
APPROX_HEAVY_HITTER_PAGES_SQL = """
with p as (select project, lang, page, sum(views)::bigint as views_estimate from page_views where views > 0 group by 1, 2, 3)
select * from p where views_estimate >= (select sum(views) from page_views where views > 0) * 0.001
"""

PAGE_VIEWS_BY_DAY_SCHEMA = StructType(list(tables.PAGE_VIEWS_SCHEMA.fields) + [StructField("day", DateType())])


def page_views_by_day(views: DataFrame) -> DataFrame:
    """Page-view rows with ``day`` from the file's hour."""
    return views.withColumn("day", F.to_date(pageview_file_hour("source_file")))


PAGE_VIEWS_BY_DAY_WRITE_SQL = f"""
select distinct source_file, project, page, lang, views, {_HOUR_SQL}::date as day from page_views
"""


def write_page_views_by_day(spark: SparkSession, views: DataFrame, path: str) -> DataFrame:
    """Write ``page_views_by_day`` without exact repeats, partitioned by day (replacing), and read it back."""
    sinks.write_distinct_partitioned(page_views_by_day(views), path, "day")
    return sinks.read_table(spark, path, PAGE_VIEWS_BY_DAY_SCHEMA)


# --------------------------------------------------------------------------- entry points

def _v(spark: SparkSession, folder: str) -> DataFrame:
    return tables.page_views(spark, folder)


def peak_views_per_page_job(spark, folder):
    return peak_views_per_page(_v(spark, folder))


def top_page_per_project_lang_job(spark, folder, report_path: str | None = None):
    """Top page per project and language; also writes them as report lines, one per record."""
    report_path = report_path or work_dir(spark, "top_page_per_project_lang") + "/report"
    top = top_page_per_project_lang(_v(spark, folder)).checkpoint()
    sinks.write_text_lines(top.select(report_line().alias("value")), report_path)
    return top


def keyed_pageview_export_job(spark, folder, out_path: str | None = None):
    """Write the keyed export as text files and read the lines back."""
    out_path = out_path or work_dir(spark, "keyed_pageview_export") + "/lines"
    sinks.write_text_lines(keyed_pageview_export(_v(spark, folder)), out_path)
    return sinks.read_text_lines(spark, out_path)


def keyed_line_top_page_job(spark, folder):
    return keyed_line_top_page(keyed_pageview_export(_v(spark, folder)))


def peak_views_report_lines_job(spark, folder, out_path: str | None = None):
    """Write per-page report lines ordered by views descending and read them back."""
    out_path = out_path or work_dir(spark, "peak_views_report_lines") + "/lines"
    sinks.write_text_lines(peak_views_report_lines(_v(spark, folder)), out_path)
    return sinks.read_text_lines(spark, out_path)


def distinct_page_view_pairs_job(spark, folder):
    return distinct_page_view_pairs(_v(spark, folder))


def total_views_per_project_lang_job(spark, folder):
    return total_views_per_project_lang(_v(spark, folder))


def top10_pages_per_project_lang_job(spark, folder):
    return top10_pages_per_project_lang(_v(spark, folder))


def hourly_views_per_project_lang_job(spark, folder):
    return hourly_views_per_project_lang(_v(spark, folder))


def hourly_views_anomalies_job(spark, folder):
    return hourly_views_anomalies(tables.page_views(spark, folder))


def daily_top_page_per_project_lang_job(spark, folder):
    return daily_top_page_per_project_lang(_v(spark, folder))


def lang_view_share_per_project_job(spark, folder):
    return lang_view_share_per_project(_v(spark, folder))


def approx_distinct_pages_per_project_lang_job(spark, folder):
    return approx_distinct_pages_per_project_lang(_v(spark, folder))


def approx_views_quantiles_per_project_lang_job(spark, folder):
    return approx_views_quantiles_per_project_lang(_v(spark, folder))


def approx_heavy_hitter_pages_job(spark, folder):
    return approx_heavy_hitter_pages(_v(spark, folder))


def page_views_by_day_write_job(spark, folder, out_path: str | None = None):
    out_path = out_path or work_dir(spark, "page_views_by_day") + "/table"
    return write_page_views_by_day(spark, _v(spark, folder), out_path)


def trending_pages_per_day_job(spark, folder):
    return trending_pages_per_day(_v(spark, folder))
