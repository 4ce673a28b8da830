"""Periodic runs: stretches of words that repeat with a fixed period, as in broken crawls and boilerplate.

The words of many texts form one sequence of numbers.  Recompression turns it into a
run-length grammar: rounds replace maximal blocks of an equal symbol, then pairs of
adjacent symbols, by new symbols, until no symbol occurs twice.  Equal stretches get
equal symbols but for a few at their edges, so how far two places agree is found by
climbing the rounds while the symbols agree and descending again where they differ.

A run of period p that is long enough holds a place of a grid whose step grows with p.
Over all periods these grids hold about n log(n) places (a harmonic sum); where a
place agrees with the one p words on, the grammar gives the exact extent of the run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.llm.text import mix, ranges, ship_functions, text_chunks

#: A run has at least this many words, and this many periods.
_LEAST_WORDS, _LEAST_PERIODS = 6, 4
#: Grid places looked at together.
_BLOCK = 1 << 21


class Grammar:
    """Run-length grammar of a sequence of numbers, answering how far two of its places agree.

    ``rounds[h]`` has the symbols after ``h`` rounds, closed by -1; ``parent[h]`` the
    symbol of the next round that each belongs to; ``first[h]`` where each symbol of the
    next round begins in this one, closed by the length; ``blocks[h]`` whether the next
    round joins blocks or pairs.
    """

    def __init__(self, sequence: np.ndarray):
        self.rounds, self.parent, self.first, self.blocks = [], [], [], []
        symbols, kinds = pd.factorize(sequence)
        while True:
            self.rounds.append(np.append(symbols, -1).astype(np.int32))
            if len(kinds) == len(symbols):
                return
            repeats = symbols[1:] == symbols[:-1]
            blocks = bool(repeats.any())
            if blocks:
                inner = np.append(False, repeats)
            else:  # a pair begins with a symbol of one half of the alphabet and ends with one of the other
                left = (mix(symbols.astype(np.uint64) + np.uint64(len(self.rounds) << 32)) & np.uint64(1)).astype(bool)
                inner = np.append(False, left[:-1] & ~left[1:])
            first = np.flatnonzero(~inner)
            sizes = np.diff(np.append(first, len(symbols)))
            second = sizes if blocks else np.where(sizes == 2, symbols[np.minimum(first + 1, len(symbols) - 1)] + 1, 0)
            self.parent.append((np.cumsum(~inner) - 1).astype(np.int32))
            self.first.append(np.append(first, len(symbols)).astype(np.int32))
            self.blocks.append(blocks)
            symbols, kinds = pd.factorize(symbols[first].astype(np.int64) << 32 | second)

    def agree(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For each pair of different places, how many symbols from there on are equal."""
        begin, a, b = a, a.copy(), b.copy()
        open_ = np.arange(len(a))  # pairs still climbing
        top = np.zeros(len(a), dtype=np.int64)
        for h, symbols in enumerate(self.rounds):
            top[open_] = h
            open_ = open_[symbols[a[open_]] == symbols[b[open_]]]
            if not len(open_):
                break
            first, parent = self.first[h], self.parent[h]
            at, bt = a[open_], b[open_]
            inside = (first[parent[at]] != at) | (first[parent[bt]] != bt)
            if inside.any():  # step over the rest of a symbol that began earlier
                step = np.minimum(first[parent[at] + 1] - at, first[parent[bt] + 1] - bt) * inside
                at, bt = at + step, bt + step
                a[open_], b[open_] = at, bt
                same = symbols[at] == symbols[bt]
                open_, at, bt = open_[same], at[same], bt[same]
            a[open_], b[open_] = parent[at], parent[bt]
        for h in range(int(top.max(initial=0)), 0, -1):
            down = np.flatnonzero(top >= h)
            first, symbols = self.first[h - 1], self.rounds[h - 1]
            at, bt = first[a[down]], first[b[down]]
            same = np.flatnonzero(symbols[at] == symbols[bt])
            step = 1
            if self.blocks[h - 1]:
                step = np.minimum(first[a[down[same]] + 1] - at[same], first[b[down[same]] + 1] - bt[same])
            at[same] += step
            bt[same] += step
            a[down], b[down] = at, bt
        return a - begin


def _grid(lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text, place in it and period of all grid places, a bounded number at a time."""
    periods = lengths // _LEAST_PERIODS * (lengths >= _LEAST_WORDS)
    text = np.repeat(np.arange(len(lengths)), periods)
    period = ranges(np.ones(len(lengths), dtype=np.int64), periods)
    step = np.maximum(_LEAST_WORDS, _LEAST_PERIODS * period) - period
    places = (lengths[text] - period) // step
    upto = np.cumsum(places)
    done = 0
    while done < len(text):
        before = upto[done - 1] if done else 0
        last = max(done + 1, int(np.searchsorted(upto, before + _BLOCK, side="right")))
        part = slice(done, last)
        of = np.repeat(np.arange(done, last), places[part])
        nth = ranges(np.ones(last - done, dtype=np.int64), places[part])
        yield text[of], nth * step[of] - 1, period[of]
        done = last


def periodic_runs(sequence: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """All runs of texts whose words are ``sequence[offsets[i]:offsets[i + 1]]``.

    Rows of text, start in it, length and period, in this order.  A run keeps its
    smallest period as far as any neighbouring word, and has at least six words and
    four periods.
    """
    ahead = back = None
    found = [np.zeros((0, 4), dtype=np.int64)]
    for text, place, period in _grid(np.diff(offsets)):
        at = offsets[text] + place
        hit = np.flatnonzero(sequence[at] == sequence[at + period])
        if not len(hit):
            continue
        text, at, period = text[hit], at[hit], period[hit]
        if ahead is None:
            ahead, back = Grammar(sequence), Grammar(sequence[::-1])
        end = np.minimum(at + period + ahead.agree(at, at + period), offsets[text + 1])
        mirrored = len(sequence) - 1 - at
        start = np.maximum(at + 1 - back.agree(mirrored, mirrored - period), offsets[text])
        long = end - start >= np.maximum(_LEAST_WORDS, _LEAST_PERIODS * period)
        found.append(np.column_stack([text, start - offsets[text], end - start, period])[long])
    runs = np.unique(np.concatenate(found), axis=0)
    # Multiples of a period give the same stretch; the smallest comes first.
    return runs[np.append(True, (runs[1:, :3] != runs[:-1, :3]).any(axis=1))[:len(runs)]]


def _collapse(words: np.ndarray, runs: np.ndarray) -> bytes:
    """The words without those that a run repeats after its first period."""
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, runs[:, 1] + runs[:, 3], 1)
    np.add.at(change, runs[:, 1] + runs[:, 2], -1)
    return b" ".join(words[np.cumsum(change)[:-1] == 0])


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, text_offsets in text_chunks(batch):
            split = [data[a:b].tobytes().split() for a, b in zip(text_offsets[:-1], text_offsets[1:])]
            words = np.empty(sum(map(len, split)), dtype=object)
            words[:] = [word for text in split for word in text]
            offsets = np.cumsum([0, *map(len, split)])
            runs = periodic_runs(pd.factorize(words)[0], offsets)
            bounds = np.searchsorted(runs[:, 0], np.arange(len(split) + 1))
            texts = [_collapse(words[offsets[i]:offsets[i + 1]], runs[bounds[i]:bounds[i + 1]]) for i in range(len(split))]
            parts = pa.StructArray.from_arrays([pa.array(runs[:, c]) for c in (1, 2, 3)], fields=list(_RUN))
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(np.diff(offsets)), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), parts),
                 pa.array(texts, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "runs", "collapsed"])


def find_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of each text: ``doc_id``, ``n_words``, ``runs`` and ``collapsed``.

    Words are separated by ASCII white space and compared as written.  ``runs`` lists
    ``start`` (a word number from 0), ``length`` and ``period`` in words, by start and
    period.  ``collapsed`` has the text's words, joined by one space, without those that
    a run repeats after its first period.  There is one row for each input row, also
    where ids repeat or are null; a null or empty text has no words and no runs.
    """
    ship_functions()
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _find, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: how many periodic runs it has, the longest, and checksums of all runs and of the collapsed text.

    Of equally long runs the first counts, then that with the smaller period.
    """
    longest = F.array_min(F.transform("runs", lambda r: F.struct(-r.length, r.start, r.period)))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    found = find_runs(docs).withColumn("_top", longest)
    length, period = -F.col("_top.col1"), F.col("_top.period")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("_top.start").alias("start"), length.alias("length"),
        period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
