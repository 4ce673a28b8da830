"""Streaming jobs over a small landing folder built in the test.

Files land one per micro-batch in modification-time order; each file is
written with Spark and then moved into the landing folder.
"""

import glob
import os
from datetime import date, datetime

import pytest

from tests.fixtures import  reading_line_rows, readings_df
from usagelens.sources.tables import LINES_SCHEMA, PAGE_VIEWS_SCHEMA, READINGS_SCHEMA
from usagelens.streaming import ingest, windows

DAYS = ["bikeMon_20170501.csv", "bikeMon_20170502.csv", "bikeMon_20170504.csv"]


def land_files(spark, frames, landing, scratch, start=0):
    """Write each DataFrame as one Parquet file into ``landing`` with increasing modification times."""
    os.makedirs(landing, exist_ok=True)
    for i, df in enumerate(frames, start=start):
        tmp = os.path.join(scratch, f"write-{i}")
        df.coalesce(1).write.mode("overwrite").parquet(tmp)
        part = sorted(glob.glob(os.path.join(tmp, "*.parquet")))[0]
        dest = os.path.join(landing, f"{i:06d}.parquet")
        os.replace(part, dest)
        os.utime(dest, (1_500_000_000 + i, 1_500_000_000 + i))


def day_frames(spark):
    df = readings_df(spark)
    return [df.where(df.source_file == f) for f in DAYS]


def as_batches(df, cols=("station", "runouts")):
    out = {}
    for r in df.collect():
        out.setdefault(r["batch_id"], {})[tuple(r[c] for c in cols)[0]] = r[cols[1]]
    return out


def test_event_time_windows_count_late_rows(spark, scratch):
    frames = day_frames(spark)
    land_files(spark, [frames[1], frames[2], frames[0]], f"{scratch}/landing", scratch)
    got = {(r["window_start"], r["station"]): r["runouts"] for r in
           windows.event_time_windows(spark, f"{scratch}/landing", f"{scratch}/changes", f"{scratch}/cp").collect()}
    assert got[(datetime(2017, 5, 1), "Quay")] == 5
    assert got[(datetime(2017, 4, 30), "King's Park")] == 5
    assert got[(datetime(2017, 5, 1), "King's Park")] == 7
    assert (datetime(2017, 5, 3), "Mill") in got and (datetime(2017, 5, 2), "Quay") in got


def test_stream_ingest_exactly_once_across_restart(spark, scratch):
    lines = spark.createDataFrame(reading_line_rows() + [("bikeMon_20170504.csv", 99, "broken;line")],
                                  LINES_SCHEMA)
    files = sorted({r[0] for r in reading_line_rows()})
    frames = [lines.where(lines.source_file == f) for f in files]
    land_files(spark, frames[:1], f"{scratch}/landing", scratch)
    ingest.stream_reading_lines(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/cp")
    land_files(spark, frames[1:], f"{scratch}/landing", scratch, start=1)
    typed = ingest.stream_reading_lines(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/cp")
    keys = [(r["source_file"], r["line_no"]) for r in typed.collect()]
    assert len(keys) == len(set(keys)) == len(reading_line_rows())
    q = ingest.quarantine_table(spark, f"{scratch}/out").collect()
    assert [(r["line_no"], r["fields"]) for r in q] == [(99, 2)]


def peaks_by_hand(files, first, last, k=10):
    """The top pages over files ``first`` to ``last``, counted in plain Python."""
    best = {}
    for rows in files[max(first, 0):last + 1]:
        for _, project, page, lang, views in rows:
            if views and views > 0:
                best[project, lang, page] = max(views, best.get((project, lang, page), 0))
    return [(last, *key, views) for key, views in sorted(best.items(), key=lambda kv: (-kv[1], kv[0]))[:k]]


def test_stream_pageview_lines_across_restart(spark, scratch):
    lines = [("pv-0", 1, "pedia;A;en;5"), ("pv-0", 2, "bad"), ("pv-1", 1, "pedia;B;en;x"), ("pv-1", 2, "pedia;B;en; 7 "), ("pv-2", 1, "news;C;de;0")]
    df = spark.createDataFrame(lines, LINES_SCHEMA)
    frames = [df.where(df.source_file == f"pv-{i}") for i in range(3)]
    run = lambda: ingest.stream_pageview_lines(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/cp", batch_partitions=1)
    land_files(spark, frames[:1], f"{scratch}/landing", scratch)
    assert run().count() == 1
    land_files(spark, frames[1:], f"{scratch}/landing", scratch, start=1)
    assert sorted((r.page, r.views) for r in run().collect()) == [("A", 5), ("B", 7), ("C", 0)]
    bad = ingest.quarantine_table(spark, f"{scratch}/out", "pageviews").collect()
    assert sorted((r.value, r.reason) for r in bad) == [("bad", "fields"), ("pedia;B;en;x", "views")]


def test_show_each_batch_prints_rows(spark, scratch, capsys):
    from pyspark.sql import functions as F

    from usagelens.streaming.runner import landing_stream, run_available, show_each_batch
    land_files(spark, day_frames(spark), f"{scratch}/landing", scratch)
    stream = landing_stream(spark, f"{scratch}/landing", READINGS_SCHEMA).groupBy("station").count()
    run_available(stream, show_each_batch(10, [F.desc("count"), F.col("station")]), f"{scratch}/cp",
                  output_mode="complete")
    out = capsys.readouterr().out
    assert "batch 0" in out and "batch 2" in out and "King's Park" in out


def land_text(files, landing):
    """Write each ``(name, lines)`` as a text file with increasing modification times."""
    os.makedirs(landing, exist_ok=True)
    for i, (name, lines) in enumerate(files):
        with open(f"{landing}/{name}", "w", newline="") as out:
            out.writelines(f"{line}\n" for line in lines)
        os.utime(f"{landing}/{name}", (1_500_000_000 + i, 1_500_000_000 + i))


def reading_files():
    return [(name, [text for f, _, text in reading_line_rows() if f == name]) for name in DAYS]
