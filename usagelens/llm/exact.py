"""Exact duplicates, found by full byte comparison in radix (Patricia) tries.

Each task inserts its normalised texts into a trie whose terminal nodes keep the
smallest document id, so a text sent onwards leaves a task once however many
copies it has.  A trie that grows past a byte limit hands on its largest subtree
and goes on without it.  The survivors are dealt out by length and content hash,
and a second trie per (length, hash) settles the owner of each text.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagelens.llm.text import documents, ship_functions

_LAST_ID = int(np.iinfo(np.int64).max)
_OWNERS = "n_bytes long, sha256 string, text binary, owner long, copies long"
_BATCH_BYTES = 8 << 20
#: What a node takes besides its label: a list, a table of children and the headers of its values.
_NODE_BYTES = 400


class RadixTrie:
    """Byte strings in a compressed trie; each holds its smallest id and the number of copies.

    A node is ``[label, children by first byte, owner, copies]``.  ``size`` is about the
    memory held, in bytes.
    """

    def __init__(self) -> None:
        self.root = [b"", {}, None, 0]
        self.held: dict[int, int] = defaultdict(int)

    @property
    def size(self) -> int:
        return sum(self.held.values())

    def add(self, key: bytes, owner: int, copies: int = 1) -> None:
        node, at = self.root, 0
        while at < len(key):
            child = node[1].get(key[at])
            if child is None:
                child = node[1][key[at]] = [key[at:], {}, None, 0]
                self.held[key[0]] += len(key) - at + _NODE_BYTES
                at = len(key)
            elif key.startswith(child[0], at):
                at += len(child[0])
            else:
                shared = self._shared(child[0], key, at)
                upper = [child[0][:shared], {child[0][shared]: child}, None, 0]
                child[0] = child[0][shared:]
                node[1][key[at]] = upper
                self.held[key[0]] += _NODE_BYTES
                child, at = upper, at + shared
            node = child
        node[2] = owner if node[2] is None else min(node[2], owner)
        node[3] += copies

    @staticmethod
    def _shared(label: bytes, key: bytes, at: int) -> int:
        """Length of the common start, by halving; the two are known to differ."""
        low, high = 0, min(len(label), len(key) - at)
        while low < high:
            middle = (low + high + 1) // 2
            if label[low:middle] == key[at + low:at + middle]:
                low = middle
            else:
                high = middle - 1
        return low

    def take(self, first: int | None = None) -> Iterator[tuple[bytes, int, int]]:
        """Remove and yield all strings, or those that start with the byte ``first``."""
        if first is None:
            stack = [(b"", self.root)]
            self.root = [b"", {}, None, 0]
            self.held.clear()
        else:
            stack = [(b"", self.root[1].pop(first))]
            del self.held[first]
        while stack:
            prefix, node = stack.pop()
            text = prefix + node[0]
            if node[3]:
                yield text, node[2], node[3]
            stack.extend((text, child) for child in node[1].values())

    def take_largest(self) -> Iterator[tuple[bytes, int, int]]:
        return self.take(max(self.held, key=self.held.get))


def normalise(text: bytes) -> bytes:
    """One space for each run of ASCII whitespace, also at either end."""
    words = text.split()
    if not words:
        return b" " if text else b""
    return b" " * text[:1].isspace() + b" ".join(words) + b" " * text[-1:].isspace()


def _packed(found: Iterator[tuple[bytes, int, int]]) -> Iterator[pa.RecordBatch]:
    """Owner rows in batches of bounded size."""
    rows, size = [], 0

    def batch():
        text, owner, copies = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [pa.array([len(t) for t in text], pa.int64()), pa.array([hashlib.sha256(t).hexdigest() for t in text]),
             pa.array(text, pa.binary()), pa.array(owner, pa.int64()), pa.array(copies, pa.int64())],
            names=["n_bytes", "sha256", "text", "owner", "copies"])

    for row in found:
        rows.append(row)
        size += len(row[0])
        if size >= _BATCH_BYTES:
            yield batch()
            rows, size = [], 0
    if rows:
        yield batch()


def _own_texts(limit: int):
    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = RadixTrie()
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                trie.add(normalise((text.as_py() or "").encode()), _LAST_ID if doc_id is None else doc_id)
                if trie.size > limit:
                    yield from _packed(trie.take_largest())
        yield from _packed(trie.take())
    return combine


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Owners of texts that arrive ordered by length and hash: one small trie after another."""
    def settled():
        trie, current = RadixTrie(), None
        for batch in batches:
            keys = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
            for key, text, owner, copies in zip(keys, batch.column(2), batch.column(3).to_pylist(),
                                                batch.column(4).to_pylist()):
                if key != current:
                    yield from ((current[1], o, n) for _, o, n in trie.take())
                    current = key
                trie.add(text.as_py(), owner, copies)
        yield from ((current[1], o, n) for _, o, n in trie.take())

    rows = []
    for row in settled():
        rows.append(row)
        if len(rows) == 10_000:
            yield _owner_batch(rows)
            rows = []
    if rows:
        yield _owner_batch(rows)


def _owner_batch(rows: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["_sha", "_owner", "group_size"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shas = [hashlib.sha256(normalise((t.as_py() or "").encode())).hexdigest() for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shas, pa.string())], names=["doc_id", "_sha"])


def exact_groups(docs: DataFrame, trie_bytes: int = 64 << 20) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``), the row that stays of its group of equal texts.

    Texts are equal when identical after each run of ASCII whitespace becomes one
    space; null counts as empty.  Returns ``doc_id``, ``keep_id`` (smallest id of
    the group), ``group_size``, ``kept`` and ``text_sha256`` (of the normalised
    text).  Exactly one row of each group is kept: of rows that share the smallest
    id, any one.  Null ids count as largest, so ``keep_id`` is null only where a
    group has no other.  ``trie_bytes`` bounds the memory of a task's trie.
    """
    ship_functions()
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    owners = (texts.mapInArrow(_own_texts(trie_bytes), _OWNERS)
              .repartition("n_bytes", "sha256").sortWithinPartitions("n_bytes", "sha256")
              .mapInArrow(_settle, "_sha string, _owner long, group_size long"))
    same_row = Window.partitionBy("_sha", "doc_id").orderBy(F.lit(0))
    rows = texts.mapInArrow(_digests, "doc_id long, _sha string").withColumn("_nth", F.row_number().over(same_row))
    return rows.join(owners, "_sha").select(
        "doc_id", F.nullif("_owner", F.lit(_LAST_ID)).alias("keep_id"), "group_size",
        ((F.coalesce("doc_id", F.lit(_LAST_ID)) == F.col("_owner")) & (F.col("_nth") == 1)).alias("kept"),
        F.col("_sha").alias("text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged.

    The row with the smallest ``doc_id`` stays; of rows that share it, any one.
    """
    kept = exact_groups(docs).where("kept").select(F.col("doc_id").alias("_keep_id"), F.col("text_sha256").alias("_sha"))
    sha = F.sha2(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "), 256)
    rows = docs.select(F.struct(*docs.columns).alias("_row"), F.col("doc_id").alias("_id"), sha.alias("_text"))
    one = Window.partitionBy("_id", "_text").orderBy(F.lit(0))
    return (rows.join(kept, F.col("_id").eqNullSafe(F.col("_keep_id")) & (F.col("_text") == F.col("_sha")), "left_semi")
            .withColumn("_nth", F.row_number().over(one)).where("_nth = 1").select("_row.*"))


def exact_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the document kept of its group of identical texts."""
    return exact_groups(documents(spark, folder))
