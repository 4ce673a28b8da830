"""WARC archives of web pages with a two-level capture index.

Tasks write gzip-compressed WARC files, one gzip member per record, and report
where each record lies.  The capture index sorts those places by URL key with the
host reversed (``com,example,www)/path``), cuts them into compressed blocks and
keeps the first and last key of each block in a small directory.  A lookup
searches the directory, then the block, and reads only the record's bytes.

Files go to any folder that pyarrow can open on the executors (a shared path,
``hdfs://``, ``s3://``, ``gs://``).  A task that is run again writes a new file;
only files named in the index count.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from base64 import b32encode
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from urllib.parse import quote, urlsplit
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.text import checkpointed, ship_functions
from usagelens.session import work_dir
from usagelens.sources.tables import table_path

_CAPTURE = "url_key string, page_id long, file string, offset long, length long"
_RECORD = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, "
           "payload binary")
_READ_BYTES = 16 << 20


def url_key(url: str | None) -> str:
    """The URL with its host reversed and without scheme and fragment; ``-`` for none."""
    if not url:
        return "-"
    try:
        parts = urlsplit(url)
        host = ",".join(reversed((parts.hostname or "").split(".")))
        port = f":{parts.port}" if parts.port not in (None, 80, 443) else ""
    except ValueError:
        return _plain(url)
    return _plain(f"{host}{port}){parts.path or '/'}{'?' * bool(parts.query)}{parts.query}")


def _plain(url: str) -> str:
    """Nothing that would end a header or an index line."""
    return quote(url, safe="%/:=&?~#+!$,;'@()*[]|")


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", folder))


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    """One compressed WARC record; a revisit has the HTTP header of the full payload, but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if first is None else http
    header = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}",
              f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        header.append(f"WARC-Target-URI: {_plain(url)}")
    if first is not None:
        header += [f"WARC-Refers-To: <urn:page:{first}>",
                   "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    header += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
               f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(3, wbits=31)
    return packer.compress("\r\n".join(header).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def parse_record(packed: bytes) -> dict:
    """The fields of a record and its payload, which is null for a revisit."""
    header, _, rest = zlib.decompress(packed, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    kind = fields["WARC-Type"]
    page = lambda name: int(m[1]) if (m := re.search(r":(-?\d+)>", fields.get(name, ""))) else None
    return {"page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"),
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"), "record_type": kind,
            "refers_to": page("WARC-Refers-To"), "payload": payload if kind == "response" else None}


def _write_files(folder: str, date: str, file_bytes: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        out, name = None, ""
        for batch in batches:
            rows = []
            for page_id, url, html, first in zip(*(batch.column(i) for i in range(4))):
                payload = (html.as_py() or "").encode()
                record = _record(page_id.as_py(), url.as_py(), payload,
                                 b32encode(hashlib.sha1(payload).digest()).decode(), first.as_py(), date)
                if out is None or out.tell() >= file_bytes:
                    if out:
                        out.close()
                    name = f"{uuid4().hex}.warc.gz"
                    out = system.open_output_stream(f"{root}/{name}", compression=None)
                rows.append((url_key(url.as_py()), page_id.as_py(), name, out.tell(), len(record)))
                out.write(record)
            yield _rows(rows, _CAPTURE)
        if out:
            out.close()
    return write


def _rows(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kinds[kind]) for i, (_, kind) in enumerate(fields)],
                                      names=[name for name, _ in fields])


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z",
                   file_bytes: int = 1 << 30) -> DataFrame:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``); returns where each one lies.

    Of equal payloads of at least ``min_revisit_bytes`` bytes, rows with the
    smallest page id become responses and the others revisits that refer to it.
    A null html is an empty payload.  A row with a null id counts as having the
    largest.  A null url is left out of the record.
    """
    ship_functions()
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), "url", "html", F.sha1(html.cast("binary")).alias("_sha"))
    large = F.octet_length(html) >= min_revisit_bytes
    firsts = (pages.where(large).groupBy(F.sha1(html.cast("binary")).alias("_sha"))
              .agg(F.min("page_id").cast("long").alias("_first"), F.count("*").alias("_n")).where("_n > 1"))
    first = F.when(large & (F.coalesce("page_id", F.col("_first") + 1) > F.col("_first")), F.col("_first"))
    marked = rows.join(firsts, "_sha", "left").select("page_id", "url", "html", first.alias("first"))
    return checkpointed(marked.mapInArrow(_write_files(folder, date, file_bytes), _CAPTURE))


def _pack_blocks(lines: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def block(rows):
            text = "\n".join("\t".join("" if v is None else str(v) for v in r) for r in rows)
            return _rows([(uuid4().hex, rows[0][0], rows[-1][0], zlib.compress(text.encode()))],
                         "block string, first_key string, last_key string, lines binary")

        for batch in batches:
            held += zip(*(c.to_pylist() for c in batch.columns))
            while len(held) >= lines:
                yield block(held[:lines])
                held = held[lines:]
        if held:
            yield block(held)
    return pack


def build_index(captures: DataFrame, path: str, block_lines: int = 1_000, directory_rows: int = 20_000) -> None:
    """Write the capture index to ``path``.

    Blocks hold ``block_lines`` captures, or more where the directory would
    otherwise pass ``directory_rows`` rows (besides one for each shuffle partition).
    """
    ship_functions()
    lines = max(block_lines, -(-captures.count() // directory_rows))
    (captures.repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id")
     .mapInArrow(_pack_blocks(lines), "block string, first_key string, last_key string, lines binary")
     .write.parquet(path))


def _find_blocks(directory):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts, lasts, blocks = directory.value
        for batch in batches:
            found = []
            for url in batch.column(0).to_pylist():
                key = url_key(url)
                found += [(b, key) for b in blocks[bisect_left(lasts, key):bisect_right(firsts, key)]]
            yield _rows(found, "block string, url_key string")
    return find


def _find_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for packed, keys in zip(batch.column(0), batch.column(1).to_pylist()):
            lines = [line.split("\t") for line in zlib.decompress(packed.as_py()).decode().split("\n")]
            order = [line[0] for line in lines]
            yield _rows([(key, int(page) if page else None, file, int(offset), int(length)) for key in keys
                         for _, page, file, offset, length in lines[bisect_left(order, key):bisect_right(order, key)]],
                        _CAPTURE)


def _read_ranges(folder: str, with_payload: bool):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        source, current = None, None
        for batch in batches:
            rows, size = [], 0
            for name, offset, length in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4))):
                if name != current:
                    source, current = system.open_input_file(f"{root}/{name}"), name
                found = parse_record(source.read_at(length, offset))
                if not with_payload:
                    found["payload"] = None
                rows.append(tuple(found.values()))
                size += len(found["payload"] or b"")
                if size > _READ_BYTES:
                    yield _rows(rows, _RECORD)
                    rows, size = [], 0
            yield _rows(rows, _RECORD)
    return read


def lookup(urls: DataFrame, folder: str, index: str, with_payload: bool = True) -> DataFrame:
    """All records captured for the addresses in column ``url``, read from the archives in ``folder``.

    Repeated addresses count once; one that was never captured gives no row, and a
    null finds the records without an address.  Scheme and fragment do not matter.
    """
    ship_functions()
    spark = urls.sparkSession
    blocks = spark.read.parquet(index)
    rows = blocks.select("first_key", "last_key", "block").orderBy("first_key", "last_key").collect()
    directory = spark.sparkContext.broadcast(tuple(map(list, zip(*rows))) if rows else ([], [], []))
    wanted = (urls.select("url").distinct().mapInArrow(_find_blocks(directory), "block string, url_key string")
              .groupBy("block").agg(F.collect_set("url_key").alias("keys")))
    captures = blocks.join(wanted, "block").select("lines", "keys").mapInArrow(_find_lines, _CAPTURE)
    return (captures.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
            .mapInArrow(_read_ranges(folder, with_payload), _RECORD))


def archive_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files and read every record back through the capture index."""
    pages = spark.read.parquet(table_path(folder, "pages"))
    target = work_dir(spark, "warc")
    build_index(write_archives(pages, target), f"{target}/index")
    return lookup(pages, target, f"{target}/index", with_payload=False).drop("url", "payload")
