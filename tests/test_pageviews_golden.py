"""Page-view jobs on hand-built rows."""

from collections import Counter
from datetime import date, datetime

from tests.fixtures import page_views_df
from usagelens.plans import pageviews as P


def test_top_page_uses_numeric_max_and_smallest_name(spark):
    got = {(r["project"], r["lang"]): (r["page"], r["views"])
           for r in P.top_page_per_project_lang(page_views_df(spark)).collect()}
    assert got == {("wikibooks", "es"): ("Jean-Paul", 7), ("wikipedia", "en"): ("Alpha", 100),
                   ("wikipedia", "zh-yue"): ("Paris,_Texas", 12)}


def test_peak_views_ranked(spark):
    rows = [tuple(r) for r in P.peak_views_per_page(page_views_df(spark)).collect()]
    assert rows == [("wikipedia", "en", "Alpha", 100), ("wikipedia", "en", "Beta", 50),
                    ("wikipedia", "zh-yue", "Paris,_Texas", 12), ("wikipedia", "zh-yue", "Tie_B", 12),
                    ("wikibooks", "es", "Jean-Paul", 7), ("wikibooks", "es", "Delta", 3)]


def test_keyed_export_round_trip(spark):
    views = page_views_df(spark)
    lines = P.keyed_pageview_export(views)
    values = Counter(r["value"] for r in lines.collect())
    assert values["wikibooks_es\t(Jean-Paul,7)"] == 1
    assert values["wikipedia_en\t(Alpha,100)"] == 2
    assert sum(values.values()) == 8
    back = {tuple(r) for r in P.keyed_line_top_page(lines).collect()}
    direct = {tuple(r) for r in P.top_page_per_project_lang(views).collect()}
    assert back == direct


def test_report_lines(spark):
    lines = [r["value"] for r in P.peak_views_report_lines(page_views_df(spark)).collect()]
    assert lines[0] == "wikipedia_en\t(Alpha, 100)"
    assert "wikipedia_zh-yue\t(Paris,_Texas, 12)" in lines


def test_hourly_and_daily(spark):
    hourly = {(r["hour"], r["project"], r["lang"]): (r["views"], r["pages"])
              for r in P.hourly_views_per_project_lang(page_views_df(spark)).collect()}
    assert hourly[(datetime(2017, 5, 1, 1), "wikipedia", "en")] == (250, 2)
    daily = {(r["day"], r["project"], r["lang"]): (r["page"], r["views"])
             for r in P.daily_top_page_per_project_lang(page_views_df(spark)).collect()}
    assert daily[(date(2017, 5, 1), "wikipedia", "en")] == ("Alpha", 209)
    assert daily[(date(2017, 5, 1), "wikipedia", "zh-yue")] == ("Paris,_Texas", 12)


def test_totals_and_shares(spark):
    totals = {(r["project"], r["lang"]): (r["views"], r["pages"], r["rows"])
              for r in P.total_views_per_project_lang(page_views_df(spark)).collect()}
    assert totals[("wikipedia", "en")] == (259, 2, 4)
    shares = {(r["project"], r["lang"]): r["pct"] for r in P.lang_view_share_per_project(page_views_df(spark)).collect()}
    assert abs(shares[("wikipedia", "en")] - 259 / 283 * 100.0) < 1e-9


def test_top10_ranks(spark):
    rows = [(r["lang"], r["rank"], r["page"]) for r in
            P.top10_pages_per_project_lang(page_views_df(spark)).where("project = 'wikipedia'").collect()]
    assert sorted(rows) == [("en", 1, "Alpha"), ("en", 2, "Beta"), ("zh-yue", 1, "Paris,_Texas"),
                            ("zh-yue", 2, "Tie_B")]


def test_distinct_pairs_drop_repeats(spark):
    assert P.distinct_page_view_pairs(page_views_df(spark)).count() == 7


def test_page_key_for_display(spark):
    from usagelens.functions.columns import page_key
    rows = page_views_df(spark).where("page = 'Jean-Paul'").select(page_key().alias("k")).collect()
    assert rows[0]["k"] == "wikibooks_es-Jean-Paul"
