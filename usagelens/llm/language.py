"""Language identification with language-bitmask n-gram filters.

All languages share one Bloom filter that is cut into bit slices: each slot holds
a bit per language, so one lookup of an n-gram gives every language that contains
it.  A text is decided by how many of its n-grams each language contains, less
the hits that the filter gives by chance.

N-grams are runs of UTF-8 bytes after A-Z is lower-cased and other ASCII
characters than letters have become spaces.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagelens.llm.text import documents, mix, ship_functions, text_chunks

UNKNOWN = "und"
_SIZES = (3, 5)
_GAP = b" " * max(_SIZES)
_LETTERS = bytes(b | 32 if chr(b).isalpha() and b < 128 else b if b > 127 else 32 for b in range(256))
_PROBES = 2


@dataclass
class LanguageFilter:
    """``slots[word, slot]`` has bit ``i`` set where language ``64 * word + i`` holds an n-gram."""

    languages: list[str]
    slots: np.ndarray

    @cached_property
    def by_chance(self) -> np.ndarray:
        """For each language, how often an n-gram it lacks passes the filter."""
        filled = [((self.slots[i // 64] >> np.uint64(i % 64)) & np.uint64(1)).mean() for i in range(len(self.languages))]
        return np.array(filled) ** _PROBES


def _grams(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each n-gram size: the n-grams at every byte, which of them hold a letter, and where each text begins.

    The gap between texts keeps any n-gram from touching two of them.
    """
    data = np.frombuffer((_GAP + _GAP.join(texts) + _GAP).translate(_LETTERS), dtype=np.uint8).astype(np.uint64)
    lengths = np.array([len(t) + len(_GAP) for t in texts])
    begins = np.append(0, np.cumsum(lengths)[:-1])
    for size in _SIZES:
        grams = np.full(len(data) - size + 1, size, dtype=np.uint64)
        blank = size
        for i in range(size):
            grams = (grams << np.uint64(8)) | data[i:i + len(grams)]
            blank = blank << 8 | 32
        yield grams, grams != np.uint64(blank), begins


def _slots_of(grams: np.ndarray, n_slots: int) -> Iterator[np.ndarray]:
    mixed = mix(grams)
    for i in range(_PROBES):
        yield (mixed >> np.uint64(32 * i)) % np.uint64(n_slots)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, offsets in text_chunks(batch):
            texts = np.array(_texts(data, offsets), dtype=object)
            owner = rows.column(0).to_numpy(zero_copy_only=False)
            for language in np.unique(owner):
                for grams, valid, _ in _grams(list(texts[owner == language])):
                    values, counts = np.unique(grams[valid], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(values), language, dtype=np.int32)), pa.array(values.view(np.int64)),
                         pa.array(counts)], names=["language", "gram", "n"])


def _fill_slots(n_slots: int):
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slots in _slots_of(batch.column(0).to_numpy().view(np.uint64), n_slots):
                yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int64)), batch.column(1), batch.column(2)],
                                                 names=["slot", "word", "mask"])
    return fill


def train(labelled: DataFrame, sample_rows: int = 5_000, n_slots: int = 1 << 20, share: float = 0.1) -> LanguageFilter:
    """Learn the n-grams of each language from ``text`` and ``lang``.

    Rows with a null text or language teach nothing.  About ``sample_rows`` rows
    of each language are used, picked by a hash.  A language contains an n-gram
    seen at least twice in it, at a rate of at least ``share`` of the n-gram's
    highest rate in any language.  Only the filter, ``n_slots`` slots at most per
    64 languages, comes back to the driver.
    """
    ship_functions()
    labelled = labelled.where("text is not null and lang is not null")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    words = max(1, -(-len(languages) // 64))
    model = LanguageFilter(languages, np.zeros((words, n_slots), dtype=np.uint64))
    if not languages:
        return model
    known = labelled.sparkSession.createDataFrame(
        [(name, i, min(1.0, sample_rows / sizes[name])) for i, name in enumerate(languages)],
        "lang string, language int, part double")
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / float(1 << 30)
    picked = labelled.join(F.broadcast(known), "lang").where(draw < F.col("part")).select(
        "language", "text", F.xxhash64("doc_id", "text").alias("spread"))
    counts = (picked.repartition("spread").mapInArrow(_count_grams, "language int, gram long, n long")
              .groupBy("language", "gram").agg(F.sum("n").alias("n")))
    totals = counts.groupBy("language").agg(F.sum("n").alias("total"))
    rated = counts.join(F.broadcast(totals), "language").withColumn("rate", F.col("n") / F.col("total")).where("n > 1")
    held = rated.withColumn("top", F.max("rate").over(Window.partitionBy("gram"))).where(F.col("rate") >= share * F.col("top"))
    masks = held.groupBy("gram", F.floor(F.col("language") / 64).cast("int").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, language % 64)")).alias("mask"))
    slots = masks.mapInArrow(_fill_slots(n_slots), "slot long, word int, mask long").groupBy("slot", "word").agg(
        F.bit_or("mask").alias("mask")).toArrow()
    model.slots[slots["word"].to_numpy(), slots["slot"].to_numpy()] = slots["mask"].to_numpy().view(np.uint64)
    return model


def score(model: LanguageFilter, texts: list[bytes]) -> np.ndarray:
    """Share of each text's n-grams that each language holds, corrected for chance hits (texts x languages)."""
    hits, total = np.zeros((len(texts), len(model.languages))), np.zeros(len(texts))
    for grams, valid, begins in _grams(texts):
        total += np.add.reduceat(valid, begins, dtype=np.int64)
        for word, table in enumerate(model.slots):
            held = np.full(len(grams), np.iinfo(np.uint64).max, dtype=np.uint64)
            for slots in _slots_of(grams, len(table)):
                held &= table[slots]
            held[~valid] = 0
            for i in range(64 * word, min(64 * word + 64, len(model.languages))):
                hits[:, i] += np.add.reduceat((held >> np.uint64(i % 64)) & np.uint64(1), begins)
    chance = model.by_chance
    found = (hits / np.maximum(total, 1)[:, None] - chance) / np.maximum(1 - chance, 1e-9)
    return np.clip(found, 0, 1)


def decide(model: LanguageFilter, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Language and score of each text."""
    lettered = np.array([any(map(str.isalpha, t.decode())) for t in texts])
    if not model.languages:
        return np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
    shares = score(model, texts)
    names = np.where(lettered, np.array(model.languages, dtype=object)[shares.argmax(axis=1)], UNKNOWN)
    return names, np.where(lettered, shares.max(axis=1), 0.0)


def _share(docs: DataFrame, model: LanguageFilter) -> Broadcast:
    """The filter's fields for every task, as plain values that load without this package; slots fix their size."""
    return docs.sparkSession.sparkContext.broadcast((model.languages, model.slots))


def _texts(data: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    return [data[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]


def _predict(shared: Broadcast):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageFilter(*shared.value)
        for batch in batches:
            for rows, data, offsets in text_chunks(batch):
                names, sure = decide(model, _texts(data, offsets))
                keep = [i for i, n in enumerate(rows.schema.names) if n != "text"]
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(i) for i in keep), pa.array(names, pa.string()), pa.array(sure)],
                    names=[*(rows.schema.names[i] for i in keep), "lang_pred", "score"])
    return predict


def identify(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """Each row's id and text hash with its language: ``doc_id``, ``text_key``, ``lang_pred``, ``score``.

    Only the text is looked at, as a whole.  ``lang_pred`` is ``und`` for a text
    that is null or has no letter, or when no language was learned; between equal
    languages the first by name wins.  ``score`` is the share of the text's
    n-grams that the language holds.
    """
    ship_functions()
    shared = _share(docs, model)
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        _predict(shared), "doc_id long, text_key long, lang_pred string, score double")


def drop_unidentified(docs: DataFrame, model: LanguageFilter, least_score: float = 0.1) -> DataFrame:
    """``docs`` without texts in no known language, all columns unchanged.

    Texts go that are null, have no letter, or share less than ``least_score`` of
    their n-grams with every language.  If no language was learned, all go.
    """
    ship_functions()
    shared = _share(docs, model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageFilter(*shared.value)
        for batch in batches:
            for rows, data, offsets in text_chunks(batch):
                names, sure = decide(model, _texts(data, offsets))
                yield rows.filter(pa.array((names != UNKNOWN) & (sure >= least_score)))

    return docs.mapInArrow(keep, docs.schema)


def is_held_out() -> Column:
    """Marks the quarter of the documents, by a checksum of the id, that training leaves out; false for a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_language_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the language of its text, learned from the labelled documents that are not held out."""
    docs = documents(spark, folder)
    found = identify(docs, train(docs.where(~is_held_out())))
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")
