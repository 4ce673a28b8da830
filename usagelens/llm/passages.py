"""Removal of long passages that repeat across documents.

Every window of ``window`` consecutive words gets a rolling (Rabin-Karp) hash.
Windows are counted in Spark: a window belongs to the document with the smallest
id that holds it, and every other document loses the words it covers.
Overlapping windows merge into maximal intervals.

Neighbouring windows travel together: a window is dealt to a task by the smallest
hash among the five-word groups inside it, which stays the same for many windows
in a row and is equal for equal windows.  Before the shuffle each chunk of
documents keeps one document per window, so a passage that a third of all
documents share sends one copy per chunk.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.text import (BYTE_VALUES, IS_SPACE, documents, mix, ranges, rolling_hash, ship_functions,
                                text_chunks, word_bounds)

_GROUP = 5
_LAST_ID = np.iinfo(np.int64).max
_RUNS = "doc_id binary, text_key binary, start binary, length binary"


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, by doubling."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:len(values) - span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def _runs(first_of_run: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(first_of_run)
    return starts, np.diff(np.append(starts, len(first_of_run)))


def _repeated(hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Marks the windows that a smaller id also holds."""
    if not len(hashes):
        return np.zeros(0, dtype=bool)
    order = np.argsort(hashes)
    ordered = hashes[order]
    starts, lengths = _runs(np.append(True, ordered[1:] != ordered[:-1]))
    owner = np.repeat(np.minimum.reduceat(ids[order], starts), lengths)
    found = np.empty(len(hashes), dtype=bool)
    found[order] = ids[order] > owner
    return found


def _binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value for each slice of ``values`` between neighbouring bounds."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1,
                                 [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _hash_windows(window: int, buckets: int):
    """Windows of each chunk as runs, packed per bucket.  A run that is known to repeat has a negative length."""
    group = min(_GROUP, window)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_chunks(batch):
                starts, ends, first_word = word_bounds(data, offsets, IS_SPACE)
                per_doc = np.maximum(np.diff(first_word) - window + 1, 0)
                if not per_doc.any():
                    continue
                words = rolling_hash(BYTE_VALUES[data])(starts, ends)
                at = ranges(first_word[:-1], per_doc)
                between = rolling_hash(words)
                hashes = between(at, at + window)
                every = np.arange(len(words) - group + 1)
                anchors = _sliding_min(between(every, every + group), window - group + 1)[at]
                doc = np.repeat(np.arange(len(per_doc)), per_doc)
                ids = rows.column(0).fill_null(_LAST_ID).to_numpy(zero_copy_only=False)
                gone = _repeated(hashes, ids[doc])

                new = np.ones(len(at), dtype=bool)
                new[1:] = (doc[1:] != doc[:-1]) | (anchors[1:] != anchors[:-1]) | (gone[1:] != gone[:-1])
                run, length = _runs(new)
                bucket = (mix(anchors[run]) % np.uint64(buckets)).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                run, length, bucket = run[order], length[order], bucket[order]
                sent = np.where(gone[run], 0, length)
                cut, _ = _runs(np.append(True, bucket[1:] != bucket[:-1]))
                bounds = np.append(cut, len(run))
                keys = rows.column(1).to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays([
                    pa.array(bucket[cut]),
                    _binary(hashes[ranges(run, sent)], np.append(0, np.cumsum(sent))[bounds]),
                    _binary(ids[doc[run]], bounds),
                    _binary(keys[doc[run]], bounds),
                    _binary((at[run] - first_word[doc[run]]).astype(np.int64), bounds),
                    _binary(np.where(gone[run], -length, length).astype(np.int64), bounds),
                ], names=["bucket", "hashes", "doc_id", "text_key", "start", "length"])

    return pack


def _find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Intervals of words covered by repeated windows, for all runs of a partition."""
    parts = [[] for _ in range(5)]
    for batch in batches:
        for i, part in enumerate(parts):
            part.extend(v.as_buffer() for v in batch.column(i + 1))
    if not parts[0]:
        return
    hashes = np.concatenate([np.frombuffer(b, dtype=np.uint64) for b in parts[0]])
    ids, keys, start, length = (np.concatenate([np.frombuffer(b, dtype=np.int64) for b in p]) for p in parts[1:])
    parts.clear()
    known = length < 0
    yield _intervals(ids[known], keys[known], start[known], -length[known])
    ids, keys, start, length = ids[~known], keys[~known], start[~known], length[~known]
    run = np.repeat(np.arange(len(length)), length)
    at = ranges(start, length)
    found = _repeated(hashes, ids[run])
    run, at = run[found], at[found]
    if len(run):
        first, length = _runs(np.append(True, (run[1:] != run[:-1]) | (at[1:] != at[:-1] + 1)))
        yield _intervals(ids[run[first]], keys[run[first]], at[first], length)


def _intervals(ids, keys, start, length) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (ids, keys, start, length)],
                                      names=["_id", "_key", "start", "windows"])


def repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Where documents repeat passages of ``window`` words held by a document with a smaller id.

    ``docs`` needs ``doc_id`` (integer) and ``text``.  Returns one row per run of
    repeated windows: ``_id``, ``_key`` (64-bit hash of the text, which tells
    apart rows that share an id), ``start`` (word index) and ``windows`` (how
    many windows in a row).  Rows with a null id count as having the largest id.
    Null texts have no words.
    """
    ship_functions()
    buckets = 16 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").where("text is not null").mapInArrow(
        _hash_windows(window, buckets), f"bucket int, hashes binary, {_RUNS}")
    return packed.repartition("bucket").mapInArrow(_find_repeats, "_id long, _key long, start long, windows long")


def _drop_words(window: int, with_text: bool):
    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, runs in zip(batch.column("text"), batch.column("_runs")):
                words = (text.as_py() or "").encode().split()
                counts.append(len(words))
                if runs.is_valid:
                    edges = np.zeros(len(words) + 1, dtype=np.int64)
                    for run in runs.as_py():
                        edges[run["start"]] += 1
                        edges[run["start"] + run["windows"] + window - 1] -= 1
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words))
            if not with_text:
                kept = [hashlib.sha256(k).hexdigest() for k in kept]
            rest = [batch.column(i) for i, n in enumerate(batch.schema.names) if n not in ("text", "_runs")]
            yield pa.RecordBatch.from_arrays(
                [*rest, pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array([k.decode() if with_text else k for k in kept], pa.string())],
                names=[n for n in batch.schema.names if n not in ("text", "_runs")]
                + ["n_words", "n_removed", "kept_text" if with_text else "kept_sha256"])
    return drop


def remove_repeated_passages(docs: DataFrame, window: int = 50, with_text: bool = True) -> DataFrame:
    """Each document without the passages that a document with a smaller id also holds.

    Words are runs of characters other than ASCII whitespace.  Returns one row
    per input row: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` (the
    words left, joined by one space), or its SHA-256 when ``with_text`` is false.
    Windows are judged on the input, not on what is left of it.  An empty or
    null text gives zero words and an empty text.
    """
    runs = repeated_passages(docs, window).groupBy("_id", "_key").agg(
        F.collect_list(F.struct("start", "windows")).alias("_runs"))
    rows = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(int(_LAST_ID))).alias("_id"),
                       F.xxhash64("text").alias("_key"))
    joined = rows.join(runs, ["_id", "_key"], "left").select("doc_id", "text", "_runs")
    last = "kept_text" if with_text else "kept_sha256"
    return joined.mapInArrow(_drop_words(window, with_text),
                             f"doc_id long, n_words long, n_removed long, {last} string")


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words lie in passages of 50 words already held by an earlier document."""
    return remove_repeated_passages(documents(spark, folder), window=50, with_text=False)
