"""Licence notices inside documents, found with a positional rare-word index.

A notice is a text of a few dozen words that files quote with small changes.  Of
each notice the words that are rarest over all documents (highest inverse
document frequency) are indexed with their positions.  A document's occurrences
of those words each say where the notice would start; where most of its rare
words agree on a start, its mandatory phrase must stand there too.  Short fixed
phrases are looked up as they are.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.text import documents, ship_functions

#: Phrases that name a licence by themselves, with their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


@dataclass(frozen=True)
class Notice:
    """A licence notice: its label, its wording and the phrase it must contain."""

    label: str
    text: str
    phrase: str


NOTICES = [
    Notice("mit", "Released under the MIT License", "mit license"),
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                  "associated documentation files, to deal in the Software without restriction",
           "permission is hereby granted free of charge"),
    Notice("apache-2.0", "Licensed under the Apache License, Version 2.0", "apache license version 2"),
    Notice("apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the "
                         "License at http://www.apache.org/licenses/LICENSE-2.0", "apache org licenses license 2"),
    Notice("gpl", "This work is licensed under the GNU General Public License, version 3", "gnu general public license"),
    Notice("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                  "published by the Free Software Foundation", "gnu general public license"),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                  "provided that the following conditions are met", "redistribution and use in source and binary forms"),
    Notice("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
           "mozilla public license"),
    Notice("cc-by-nc", "Licensed under CC BY-NC 4.0", "cc by nc"),
    Notice("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License",
           "creative commons attribution"),
]

#: ASCII letters in lower case and digits stay, other ASCII characters become spaces, the rest stays.
_WORD_BYTES = bytes(b | 32 if 65 <= b <= 90 else b if chr(b).isalnum() or b > 127 else 32 for b in range(256))

#: How far a word may have moved from its place in the notice.
_SLACK = 3


def words_of(text: str | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, with A-Z lower-cased."""
    return (text or "").encode().translate(_WORD_BYTES).split()


def _count_documents(vocabulary: frozenset[bytes]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(vocabulary.intersection(words_of(text.as_py())))
                found[b""] += 1
        yield pa.RecordBatch.from_arrays([pa.array([w.decode() for w in found], pa.string()),
                                          pa.array(list(found.values()), pa.int64())], names=["word", "n"])
    return count


def inverse_document_frequency(docs: DataFrame, notices: list[Notice]) -> dict[bytes, float]:
    """How rare each word of the notices is over all documents."""
    ship_functions()
    vocabulary = frozenset(w for n in notices for w in words_of(n.text))
    counts = {r.word.encode(): r.n for r in docs.select("text").mapInArrow(
        _count_documents(vocabulary), "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()}
    total = counts.get(b"", 0)
    return {w: log((total + 1) / (counts.get(w, 0) + 1)) for w in vocabulary}


class NoticeIndex:
    """Postings of each notice's rarest words: word -> (notice, position in the notice)."""

    def __init__(self, notices: list[Notice], idf: dict[bytes, float], rare_words: int) -> None:
        self.notices = [(n.label, words_of(n.text), words_of(n.phrase)) for n in notices]
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        self.needed = []
        for i, (_, words, _) in enumerate(self.notices):
            rare = set(sorted(set(words), key=lambda w: (-idf.get(w, 0.0), w))[:rare_words])
            self.needed.append(ceil(0.6 * len(rare)))
            for at, word in enumerate(words):
                if word in rare:
                    self.postings[word].append((i, at))
        self.phrases = [(words_of(p), label) for p, label in PHRASES.items()]
        self.watched = frozenset(self.postings) | {p[0] for p, _ in self.phrases}

    def search(self, words: list[bytes]) -> tuple[list[tuple[int, int, str]], list[tuple[float, str]]]:
        """Places of fixed phrases (start, end, label), and notices (share of their words present, label)."""
        places, starts = [], defaultdict(list)
        for at in [i for i, w in enumerate(words) if w in self.watched]:
            for phrase, label in self.phrases:
                if words[at] == phrase[0] and words[at:at + len(phrase)] == phrase:
                    places.append((at, at + len(phrase), label))
            for notice, offset in self.postings.get(words[at], ()):
                starts[notice].append((at - offset, words[at]))
        found = []
        for notice, votes in starts.items():
            votes.sort()
            checked = None
            for i, (start, _) in enumerate(votes):
                if start == checked:
                    continue
                checked = start
                agreeing = votes[i:bisect_left(votes, (start + _SLACK + 1,))]
                if len({w for _, w in agreeing}) >= self.needed[notice]:
                    share = self._verify(words, start, notice)
                    if share:
                        found.append((share, self.notices[notice][0]))
        return places, found

    def _verify(self, words: list[bytes], start: int, notice: int) -> float:
        """Share of the notice's words that stand at ``start``, or 0 without its mandatory phrase."""
        _, text, phrase = self.notices[notice]
        here = words[max(0, start - _SLACK):max(0, start + len(text) + 2 * _SLACK)]
        if not any(here[i:i + len(phrase)] == phrase for i in range(len(here) - len(phrase) + 1)):
            return 0.0
        return (Counter(text) & Counter(here)).total() / len(text)


def _scan(index: NoticeIndex):
    names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = words_of(text.as_py())
                places, notices = index.search(words)
                base = {label for *_, label in places}
                starts = [start for start, *_ in places]
                rows.append((doc_id, len(words), len(places), min(starts, default=None), max(starts, default=None),
                             ",".join(sorted(base)), ",".join(sorted(base | {label for _, label in notices})),
                             1.0 if places else max((share for share, _ in notices), default=0.0)))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)] if rows else
                                             [pa.array([], t) for t in types], names=names)
    return scan


def find_licenses(docs: DataFrame, notices: list[Notice] = NOTICES, rare_words: int = 6) -> DataFrame:
    """The licences named in each document.

    Returns per row ``doc_id``, ``n_words``, ``n_base`` (places of fixed phrases),
    ``first_word`` and ``last_word`` (their smallest and largest start, null
    without any), ``base_labels`` and ``labels`` (from phrases alone, and with
    notices; sorted, comma-joined) and ``score``: 1 where a phrase stands, else the
    share of the best notice's words present.  Null and empty texts have no words.
    """
    index = NoticeIndex(notices, inverse_document_frequency(docs, notices), rare_words)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _scan(index), "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
                      "labels string, score double")


def find_licenses_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the licence phrases and notices in its text."""
    return find_licenses(documents(spark, folder))
