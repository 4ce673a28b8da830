"""Collocations against plain counting over small made-up texts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from usagelens.llm import collocations as C


def brute(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, 6):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, found in counts.items():
        kept = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        inside = {p[i:j]: 0 for p in kept for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p)}
        for p, a in kept.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        inside[p[i:j]] = max(inside[p[i:j]], a)
        ranked = []
        for p, a in kept.items():
            if inside.get(p, -1) >= a:
                continue
            score, k = min((1000 * a * totals[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    words = ["a", "B", "the", "of", "Über", "京", "x-1", " ", "z\x00", "'s"]
    fixed = ["New York City", "new york", "of the day after", "a b a b a b", "one two three four five six"]
    made = [(None, None), ("en", ""), ("en", "..!"), ("", "new york\tcity"), ("und", "New York")]
    for i in range(400):
        parts = [rng.choice(fixed) if rng.random() < 0.3 else rng.choice(words) for _ in range(rng.randint(0, 40))]
        made.append((rng.choice(["en", "en", "de", None]), "".join(p + rng.choice([" ", " ", "  ", "\t", ". ", ",", "\r\n", "\x0b"]) for p in parts)))
    return made


@pytest.mark.parametrize("least,top", [(5, 10_000), (30, 20)])
def test_equals_plain_counting(spark, rows, least, top):
    docs = spark.createDataFrame([(lang, text, 1) for lang, text in rows], "lang string, text string, n int").repartition(3)
    assert sorted(map(tuple, C.collocations(docs, least, top).collect())) == brute(rows, least, top)


def test_small_limits_change_nothing(spark, rows, monkeypatch):
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(2)
    whole = C.count_phrases(docs, range(1, 6), []).collect()
    monkeypatch.setattr("usagelens.llm.text.CHUNK_BYTES", 500)
    assert sorted(C.count_phrases(docs, range(1, 6), [], limit=60).collect()) == sorted(whole)


def test_filters_hold_back_rare_phrases_only(spark, rows):
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    counted = {(r.lang, r.phrase): r.n for r in C.count_phrases(docs, range(1, 6), []).collect()}
    frequent = [(*k, n) for k, n in counted.items() if n >= 20]
    filters = [C.word_filter(spark.createDataFrame([r for r in frequent if " " not in r[1]], C._COUNTS))]
    for size in range(2, 5):
        filters.append(C.next_filter(docs, filters, 20))
        passed = {tuple(r) for r in C.count_phrases(docs, range(size, size + 1), filters).collect()}
        expected = {r for r in frequent if r[1].count(" ") == size - 1}
        assert expected and expected <= passed and len(passed) < 1.1 * len(expected) + 2
    assert {r for r in frequent if " " in r[1]} <= {tuple(r) for r in C.count_phrases(docs, range(2, 6), filters).collect()}


def test_tables_burst_and_subtrees_go_whole():
    rng = random.Random(1)
    phrases = [bytes(b for _ in range(rng.randint(1, 4)) for b in (rng.randint(0, 5), 0, 0, 0)) for _ in range(5000)]
    trie, expected = C.HatTrie(burst=20), Counter()
    trie.add(phrases, [2] * len(phrases))
    expected.update({p: 2 * n for p, n in Counter(phrases).items()})
    assert trie.size == len(expected)
    gone = list(trie.spill(keep=trie.size // 2))
    assert 0 < trie.size <= len(expected) // 2 and trie.size + len(gone) == len(expected)
    rest = list(trie.spill(keep=0))
    assert Counter(dict(gone + rest)) == expected and trie.size == 0
    assert not {p[:4] for p, _ in gone} & {p[:4] for p, _ in rest}


def test_scores_beyond_64_bits(spark, monkeypatch):
    big = 3_000_000_000_000
    table = {1: [("en", "new", big), ("en", "york", big), ("en", "rest", 2 * big)], 2: [("en", "new york", big)]}
    monkeypatch.setattr(C, "count_phrases", lambda docs, sizes, filters: docs.sparkSession.createDataFrame(table[sizes.start], C._COUNTS))
    got = C.collocations(spark.createDataFrame([], "lang string, text string")).collect()
    assert [tuple(r) for r in got] == [("en", 1, "new york", big, big, big, 4 * big, 4000)]


def test_no_documents(spark):
    assert C.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
