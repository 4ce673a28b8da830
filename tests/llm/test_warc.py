"""WARC round trip over small made-up pages."""

import gzip
import hashlib
import os
import tempfile
from base64 import b32encode

from usagelens.llm.warc import build_index, lookup, url_key, write_archives

SCHEMA = "page_id long, url string, html string, file string, offset string"
ROWS = [(7, "http://www.example.com/a?q=1#top", "<p>é</p>", "clash", None), (3, "https://b.example.org", "<p>é</p>", None, None),
        (9, "http://www.example.com/a?q=1", "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n", None, None),
        (10, None, None, None, None), (11, "", "", None, None), (12, "not a url\r\nX: y\t", "x" * 300_000, None, None),
        (None, "http://www.example.com:8080/", "<p>é</p>", None, None), (13, "http://[bad", "<p>é</p>", None, None),
        (3, "https://b.example.org", "<p>é</p>", None, None), (14, "http://example.com/z", "short", None, None)]


def archived(spark, rows, **options):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    captures = write_archives(df, folder, **options)
    build_index(captures, f"{folder}/index", block_lines=3)
    return df, folder, captures


def test_round_trip(spark):
    df, folder, _ = archived(spark, ROWS)
    got = lookup(df, folder, f"{folder}/index").collect()
    first = {}
    for page_id, _, html, *_ in ROWS:
        if page_id is not None:
            first[html or ""] = min(first.get(html or "", page_id), page_id)
    expected = []
    for page_id, _, html, *_ in ROWS:
        payload = (html or "").encode()
        again = page_id is None or page_id > first[html or ""]
        expected.append((page_id, len(payload), b32encode(hashlib.sha1(payload).digest()).decode(),
                         "revisit" if again else "response", first[html or ""] if again else None,
                         None if again else payload))
    assert sorted(((r.page_id, *r[2:6], r.payload and bytes(r.payload) if r.payload else r.payload) for r in got),
                  key=str) == sorted(((*e[:5], e[5]) for e in expected), key=str)


def test_small_payloads_are_all_responses(spark):
    df, folder, _ = archived(spark, ROWS, min_revisit_bytes=10_000)
    assert {r.record_type for r in lookup(df, folder, f"{folder}/index").collect()} == {"response"}


def test_lookup_by_address(spark):
    _, folder, _ = archived(spark, ROWS + [(100 + i, f"http://hot.example.com/{i % 2}", str(i), None, None) for i in range(40)])
    wanted = spark.createDataFrame([("https://www.example.com/a?q=1",), ("http://hot.example.com/1",), ("http://none/",)], "url string")
    found = lookup(wanted, folder, f"{folder}/index").collect()
    assert sorted(r.page_id for r in found) == [7, 9, *range(101, 140, 2)]


def test_files_are_plain_gzip_members(spark):
    _, folder, captures = archived(spark, ROWS)
    text = b"".join(gzip.open(f"{folder}/{n}").read() for n in os.listdir(folder) if n.endswith(".warc.gz"))
    assert text.count(b"WARC/1.1\r\nWARC-Type: ") == len(ROWS) == captures.count()


def test_empty_table(spark):
    df, folder, _ = archived(spark, [])
    assert lookup(df, folder, f"{folder}/index").count() == 0


def test_url_keys_sort_by_host():
    assert url_key("http://www.Example.com/a b") == "com,example,www)/a%20b"
    assert url_key(None) == "-"
