"""Phrase collocations: words that stand together far more often than by chance.

Phrases are counted in tasks by a HAT-trie: a shallow trie over word numbers whose
leaves are hash tables, burst into a further level when they grow.  A task that holds
its limit of phrases gives up whole subtrees, the largest first, as sorted runs; Spark
adds up the runs of all tasks phrase by phrase, so no first word, however common, is
one task's work.

A phrase occurs at most as often as any part of it.  So only phrases made of frequent
words, pairs and triples are counted.  Pairs and triples are first added up by the upper
half of their hash, five to eight bytes each.  What is frequent reaches the tasks as a bit filter
of fixed size: it lets some rare phrases through, which only cost time, and never holds
back a frequent one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from usagelens.llm.text import checkpointed, documents, mix, ship_functions, text_chunks

LONGEST = 5
#: Phrases sorted together when subtrees leave a task.
_RUN_ROWS = 100_000
#: Short phrases are added up in 2**32 counters, this many (a power of two) at a time.
_COUNTER_BITS = 21
#: Lower-cases A-Z and turns every character that ends a piece into a full stop.
_PIECES = bytes(46 if b in b".,;:!?\n\x0b\x0c\r" else b | 32 if 65 <= b <= 90 else b for b in range(256))
_STOP = b"."
_COUNTS = "lang string, phrase string, n long"


class _Branch(dict):
    """A level of the trie: tables or further branches by word; the empty word has the phrase that ends here."""


def _entries(tree: dict, start: bytes) -> Iterator[tuple[bytes, int]]:
    for key, below in tree.items():
        if isinstance(below, dict):
            yield from _entries(below, start + key)
        else:
            yield start + key, below


class HatTrie:
    """Counts of phrases, which are given as word numbers of four bytes each."""

    def __init__(self, burst: int = 8192):
        self.burst, self.size, self.root = burst, 0, _Branch()

    def add(self, phrases: list[bytes], counts: list[int]) -> None:
        for phrase, n in zip(phrases, counts):
            branch, word, at = self.root, phrase[:4], 4
            table = branch.get(word)
            while type(table) is _Branch:
                branch, word, at = table, phrase[at:at + 4], at + 4
                table = branch.get(word)
            if table is None:
                table = branch[word] = {}
            rest = phrase[at:]
            if rest in table:
                table[rest] += n
                continue
            table[rest] = n
            self.size += 1
            if len(table) > self.burst:
                branch[word] = split = _Branch()
                for rest, n in table.items():
                    split.setdefault(rest[:4], {})[rest[4:]] = n

    def spill(self, keep: int) -> Iterator[tuple[bytes, int]]:
        """Give up whole subtrees of first words, the largest first, until at most ``keep`` phrases are left."""
        subtrees = []
        if 0 < keep < self.size:
            sizes = {word: sum(1 for _ in _entries(tree, b"")) for word, tree in self.root.items()}
            left = self.size
            for word in sorted(sizes, key=sizes.get, reverse=True):
                subtrees.append(word)
                left -= sizes[word]
                if left <= keep:
                    break
            self.size = left
        elif keep == 0:
            subtrees, self.size = list(self.root), 0
        for word in subtrees:
            yield from _entries(self.root.pop(word), word)


def _hashes(words: list[bytes], lang: str) -> np.ndarray:
    seed = xxh64_intdigest(lang)
    return np.fromiter((xxh64_intdigest(w, seed) for w in words), dtype=np.uint64, count=len(words))


def _phrase_hashes(words: np.ndarray, phrases: np.ndarray) -> np.ndarray:
    hashes = words[phrases[:, 0]]
    for column in phrases.T[1:]:
        hashes = mix(mix(hashes) + words[column])
    return hashes


def _in_filter(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slots = (hashes >> np.uint64(32)) % np.uint64(len(table) * 64)
    return (table[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)


def _chunk_phrases(texts: list[bytes], lang: str, sizes: range, filters: list[np.ndarray]):
    """The words of some texts, their hashes, and for each size the distinct phrases, as rows of word numbers, with counts."""
    tokens = b" . ".join(texts).translate(_PIECES).replace(_STOP, b" . ").split()
    column = np.empty(len(tokens) + 1, dtype=object)
    column[:] = [_STOP, *tokens]  # the stop is word 0
    ids, words = pd.factorize(column)
    usable = np.append(False, np.ones(len(words) - 1, dtype=bool))
    hashes = _hashes(list(words), lang) if filters else None
    if filters:
        usable &= _in_filter(filters[0], hashes)
    codes, places, found = ids, np.flatnonzero(usable[ids]), []
    passed, width = usable[ids], 1  # where the longest phrases begin that a filter knows, and their length
    for size in range(1, sizes.stop):
        if size == 1:
            at_place, distinct = ids[places], words
        else:  # phrases that go on to where another known one ends
            places = places[places <= len(ids) - size]
            places = places[passed[places + size - width]]
            keys = codes[places].astype(np.int64) << 32 | ids[places + size - 1]
            at_place, distinct = pd.factorize(keys)
            codes = np.zeros(len(ids), dtype=np.int64)
            codes[places] = at_place
        first = np.zeros(len(distinct), dtype=np.int64)
        first[at_place[::-1]] = places[::-1]
        counts = np.bincount(at_place, minlength=len(distinct))
        rows = np.flatnonzero(counts)
        phrases = ids[first[rows][:, None] + np.arange(size)]
        if 1 < size <= len(filters):
            known = _in_filter(filters[size - 1], _phrase_hashes(hashes, phrases))
            places = places[known[at_place]]
            passed, width = np.zeros(len(ids), dtype=bool), size
            passed[places] = True
            phrases, counts = phrases[known], counts[known]
        if size in sizes:
            found.append((phrases, counts[counts > 0]))
    return words, hashes, found


def _counts(lang: str, phrases: pa.Array, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.repeat(lang, len(phrases)), phrases.cast(pa.string()), pa.array(n, pa.int64())],
                                      names=["lang", "phrase", "n"])


def _sorted_run(lang: str, words: pa.Array, entries: list[tuple[bytes, int]]) -> Iterator[pa.RecordBatch]:
    """Phrases with their counts as text, in order, for each length."""
    widths = np.fromiter((len(phrase) for phrase, _ in entries), dtype=np.int64, count=len(entries))
    for width in np.unique(widths):
        rows = [entries[i] for i in np.flatnonzero(widths == width)]
        ids = np.frombuffer(b"".join([phrase for phrase, _ in rows]), dtype=np.int32).reshape(len(rows), -1)
        texts = pc.binary_join_element_wise(*(words.take(pa.array(column)) for column in ids.T), b" ")
        order = pc.sort_indices(texts)
        yield _counts(lang, texts.take(order), np.array([n for _, n in rows])[order.to_numpy()])


def _texts_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    for batch in batches:
        for rows, data, offsets in text_chunks(batch):
            langs = rows.column(0).to_numpy(zero_copy_only=False)
            for lang in pd.unique(langs):
                yield lang, [data[offsets[i]:offsets[i + 1]].tobytes() for i in np.flatnonzero(langs == lang)]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, texts in _texts_by_language(batches):
        words, _, [(ids, counts)] = _chunk_phrases(texts, lang, range(1, 2), [])
        yield _counts(lang, pa.array(words[ids[:, 0]], pa.binary()), counts)


def _count_phrases(sizes: range, shared, limit: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries: dict[str, tuple[HatTrie, dict[bytes, int]]] = {}

        def runs(keep: int) -> Iterator[pa.RecordBatch]:
            for lang, (trie, numbers) in tries.items():
                entries, words = trie.spill(keep), pa.array(list(numbers), pa.binary())
                while run := list(islice(entries, _RUN_ROWS)):
                    yield from _sorted_run(lang, words, run)

        for lang, texts in _texts_by_language(batches):
            words, _, found = _chunk_phrases(texts, lang, sizes, shared.value)
            trie, numbers = tries.setdefault(lang, (HatTrie(), {}))
            for ids, counts in found:
                used = np.unique(ids)
                number = np.zeros(len(words), dtype=np.int32)
                number[used] = [numbers.setdefault(word, len(numbers)) for word in words[used]]
                keys = number[ids].tobytes()
                width = 4 * ids.shape[1]
                trie.add([keys[i:i + width] for i in range(0, len(keys), width)], counts.tolist())
            if sum(len(numbers) for _, numbers in tries.values()) > limit:  # too many words: begin anew
                yield from runs(0)
                tries.clear()
            elif sum(trie.size for trie, _ in tries.values()) > limit:
                yield from runs(limit // 2 // len(tries))
        yield from runs(0)
    return count


def count_phrases(docs: DataFrame, sizes: range, filters: list[np.ndarray], limit: int = 1_000_000) -> DataFrame:
    """How often each phrase of ``sizes`` words occurs per language, but for some that the filters show to be rare.

    A task holds about ``limit`` phrases at a time.  Single words need no trie.
    """
    ship_functions()
    shared = docs.sparkSession.sparkContext.broadcast(filters)
    runs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(
        _count_words if sizes == range(1, 2) else _count_phrases(sizes, shared, limit), _COUNTS)
    return runs.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _bits(slots: np.ndarray, filter_words: int) -> pa.RecordBatch:
    slots = slots % np.uint64(filter_words * 64)
    return pa.RecordBatch.from_arrays([pa.array((slots >> np.uint64(6)).view(np.int64)),
                                       pa.array((np.uint64(1) << (slots & np.uint64(63))).view(np.int64))], names=["at", "mask"])


def _as_filter(bits: DataFrame, filter_words: int) -> np.ndarray:
    found = bits.groupBy("at").agg(F.bit_or("mask").alias("mask")).toArrow()  # a row per word of the filter at most
    table = np.zeros(filter_words, dtype=np.uint64)
    table[found["at"].to_numpy()] = found["mask"].to_numpy().view(np.uint64)
    return table


def word_filter(words: DataFrame, filter_words: int = 1 << 20) -> np.ndarray:
    """A bit filter of ``filter_words`` 64-bit words that lets all of ``words`` (``lang``, ``phrase``) through."""
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0).to_numpy(zero_copy_only=False)
            for lang in pd.unique(langs):
                found = batch.column(1).filter(pa.array(langs == lang)).cast(pa.binary()).to_pylist()
                yield _bits(_hashes(found, lang) >> np.uint64(32), filter_words)

    ship_functions()
    return _as_filter(words.select("lang", "phrase").mapInArrow(fill, "at long, mask long"), filter_words)


def _phrase_counters(shared):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = np.arange(1 << 32 - _COUNTER_BITS, dtype=np.uint64)
        for lang, texts in _texts_by_language(batches):
            size = len(shared.value) + 1
            _, hashes, [(ids, counts)] = _chunk_phrases(texts, lang, range(size, size + 1), shared.value)
            counters = _phrase_hashes(hashes, ids) >> np.uint64(32)
            order = np.argsort(counters)
            counters, counts = counters[order], counts[order].astype(np.uint32)
            bounds = np.append(np.searchsorted(counters, parts << np.uint64(_COUNTER_BITS)), len(counters))
            low = (counters & np.uint64((1 << _COUNTER_BITS) - 1)).astype(np.uint32)
            used = np.flatnonzero(np.diff(bounds))
            cut = lambda values: pa.array([values[bounds[i]:bounds[i + 1]].tobytes() for i in used], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), cut(low), cut(counts)], names=["part", "counters", "counts"])
    return count


def _frequent_counters(least: int, filter_words: int):
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, at = np.zeros(1 << _COUNTER_BITS, dtype=np.int64), None
        seen, held = [], 0  # the counters in use

        def frequent() -> Iterator[pa.RecordBatch]:
            if seen:
                used = np.unique(np.concatenate(seen))
                yield _bits(used[totals[used] >= least].astype(np.uint64) | np.uint64(at << _COUNTER_BITS), filter_words)
                totals[used] = 0
                seen.clear()

        for batch in batches:
            for part, counters, counts in zip(*(column.to_pylist() for column in batch.columns)):
                if part != at:
                    yield from frequent()
                    at, held = part, 0
                counters = np.frombuffer(counters, dtype=np.uint32)
                np.add.at(totals, counters, np.frombuffer(counts, dtype=np.uint32))
                seen.append(counters)
                held += len(counters)
                if held > len(totals):  # no more than there are counters
                    seen[:] = [np.flatnonzero(totals)]
                    held = len(seen[0])
        yield from frequent()
    return add_up


def next_filter(docs: DataFrame, filters: list[np.ndarray], least: int, filter_words: int = 1 << 20) -> np.ndarray:
    """A bit filter that lets every phrase through that occurs ``least`` times in a language.

    ``filters`` are those of all shorter lengths: with one, for words, this one is for pairs.
    """
    ship_functions()
    shared = docs.sparkSession.sparkContext.broadcast(filters)
    counted = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(
        _phrase_counters(shared), "part int, counters binary, counts binary")
    return _as_filter(counted.repartition("part").sortWithinPartitions("part").mapInArrow(
        _frequent_counters(least, filter_words), "at long, mask long"), filter_words)


def collocations(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """The phrases of two to five words whose parts most need each other, per language.

    Returns ``lang`` (``und`` where null), ``rank``, ``phrase``, ``a``, ``l``, ``r``,
    ``n`` and ``score``.  A phrase counts if it occurs ``a >= least`` times.  Cut in two
    parts that occur ``l`` and ``r`` times among the ``n`` words of the language, its score
    is ``1000 * a * n / (l * r)``, rounded down, at the cut where that is least.  A phrase is
    left out if it occurs only inside one longer phrase.  A-Z count as lower case; words
    end at spaces and tabs, and no phrase crosses a punctuation mark or line end.  Null and
    empty texts have no words; equal scores rank by ``a``, then by phrase.
    """
    words = checkpointed(count_phrases(docs, range(1, 2), []))
    frequent = words.where(F.col("n") >= least)
    filters = [word_filter(frequent)]
    for _ in range(2):
        filters.append(next_filter(docs, filters, least))
    counted = checkpointed(count_phrases(docs, range(2, LONGEST + 1), filters).where(F.col("n") >= least))

    phrases = counted.withColumn("words", F.split("phrase", " ")).withColumn("size", F.size("words"))
    inner = phrases.where("size > 2").select("lang", F.explode(F.array(
        F.array_join(F.expr("slice(words, 1, size - 1)"), " "), F.array_join(F.expr("slice(words, 2, size - 1)"), " "))).alias("phrase"), "n")
    covered = inner.groupBy("lang", "phrase").agg(F.max("n").alias("n"))
    free = phrases.join(covered, ["lang", "phrase", "n"], "left_anti")  # no longer phrase occurs more often than its parts

    cuts = free.select("lang", "phrase", F.col("n").alias("a"), "words", "size", F.explode(F.expr("sequence(1, size - 1)")).alias("k")).select(
        "lang", "phrase", "a", "k", F.array_join(F.expr("slice(words, 1, k)"), " ").alias("left"),
        F.array_join(F.expr("slice(words, k + 1, size - k)"), " ").alias("right"))
    parts = frequent.union(counted)
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    scored = (cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
              .join(parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
              .join(totals, "lang")
              .withColumn("score", F.expr(
                  "(1000 * cast(a as decimal(19)) * cast(total as decimal(19))) div (cast(l as decimal(19)) * cast(r as decimal(19)))")))
    best = (scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r", "total")).alias("cut"))
            .select("lang", "phrase", "a", "cut.*"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (best.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score"))


def collocations_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of each language among phrases that occur 100 times."""
    return collocations(documents(spark, folder), least=100, top=2000)
