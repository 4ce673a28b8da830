"""Raw text folders: exact line numbers across file splits, batch and stream."""

import os

from usagelens.plans import ingest as I
from usagelens.streaming import ingest as stream_ingest


def _write_files(folder, n_files=3, n_lines=400):
    """Made-up readings files: numbered lines, a header, empty lines and carriage returns."""
    os.makedirs(folder, exist_ok=True)
    expected = {}
    for f in range(n_files):
        name = f"bikeLog_2017050{f + 1}_00.csv"
        lines = ["status;name;id;capacity;date;bikes;note"]
        for i in range(2, n_lines + f):
            if i % 97 == 0:
                lines.append("")
            else:
                cr = "\r" if i % 50 == 0 else ""
                lines.append(f"0;Station {i % 7};{i:06d};20;0{f + 1}-05-2017 10:{i % 60:02d}:00;{i % 3};n{cr}")
        with open(os.path.join(folder, name), "w", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
        expected[name] = lines
    return expected


def test_ingest_from_text_folder(spark, scratch):
    expected = _write_files(os.path.join(scratch, "raw"), n_lines=120)
    typed = I.ingest_reading_files(spark, os.path.join(scratch, "raw"), os.path.join(scratch, "out"))
    quarantined = spark.read.parquet(os.path.join(scratch, "out", "quarantine")).count()
    total = sum(len(v) for v in expected.values())
    assert typed.count() + quarantined == total
    assert quarantined == sum(1 for v in expected.values() for t in v if t == "")
    listed = I.ingest_reading_files(spark, os.path.join(scratch, "raw"), os.path.join(scratch, "out2"),
                                    glob_filter="{bikeLog_20170501_00.csv}")
    assert {r["source_file"] for r in listed.collect()} == {"bikeLog_20170501_00.csv"}


def test_stream_text_files(spark, scratch):
    raw = os.path.join(scratch, "raw")
    expected = _write_files(raw, n_lines=80)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    names = sorted(expected)
    for i, name in enumerate(names):
        os.replace(os.path.join(raw, name), os.path.join(landing, name))
        os.utime(os.path.join(landing, name), (1_500_000_000 + i, 1_500_000_000 + i))
    typed = stream_ingest.stream_reading_lines(spark, landing, os.path.join(scratch, "out"),
                                               os.path.join(scratch, "cp"), text=True)
    got = {(r["source_file"], r["line_no"]) for r in typed.collect()}
    want = {(n, i + 1) for n in names for i, t in enumerate(expected[n]) if t != ""}
    assert got == want
