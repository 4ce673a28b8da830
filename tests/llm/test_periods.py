"""Periodic runs against a brute-force search over small made-up texts."""

import hashlib
import random

import numpy as np
import pytest

from usagelens.llm.periods import Grammar, find_runs, periodic_runs, run_digests


def brute(words):
    """Every maximal stretch with a smallest period that has six words and four periods."""
    best = {}
    for p in range(1, len(words) // 4 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j > i and j + p - i >= max(6, 4 * p):
                best.setdefault((i, j + p - i), p)
            i = max(j, i + 1)
    return sorted((start, length, p) for (start, length), p in best.items())


def collapse(words, runs):
    gone = {i for start, length, p in runs for i in range(start + p, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts(n=150):
    rng = random.Random(3)
    texts = [[], ["a"], ["a"] * 5, ["a"] * 6, ["a"] * 300, ["a", "b"] * 3, ["a", "b"] * 4, ["a", "b", "a"] * 40]
    for _ in range(n):
        words = []
        for _ in range(rng.randint(0, 6)):
            unit = [rng.choice("abcdefgh"[:rng.randint(1, 8)]) for _ in range(rng.randint(1, 9))]
            words += (unit * rng.randint(1, 9))[:rng.randint(1, 60)]
        texts.append(words)
    return texts


def test_runs_equal_brute_force():
    texts = made_up_texts(600)
    flat = np.array([ord(w) for words in texts for w in words])
    offsets = np.cumsum([0, *map(len, texts)])
    got = {}
    for text, *run in periodic_runs(flat, offsets).tolist():
        got.setdefault(text, []).append(tuple(run))
    assert [got.get(i, []) for i in range(len(texts))] == [brute(words) for words in texts]


@pytest.mark.parametrize("letters", [1, 2, 5])
def test_grammar_tells_how_far_places_agree(letters):
    rng = np.random.default_rng(letters)
    unit = rng.integers(0, letters, 40)
    text = np.concatenate([np.tile(unit, 6), rng.integers(0, letters, 50), np.tile(unit, 3)])
    a, b = rng.integers(0, len(text), (2, 3000))
    a, b = a[a != b], b[a != b]
    expected = [next((k for k in range(len(text)) if max(i, j) + k == len(text) or text[i + k] != text[j + k]))
                for i, j in zip(a, b)]
    assert Grammar(text).agree(a, b).tolist() == expected


def test_one_very_long_text():
    words = np.tile(np.arange(3), 200_000)
    assert periodic_runs(words, np.array([0, len(words)])).tolist() == [[0, 0, 600_000, 3]]


def test_documents(spark):
    texts = made_up_texts()
    rows = [(i if i % 10 else None, "\t".join(words) + " \n", "x") for i, words in enumerate(texts)]
    rows += [(7, None, None), (7, None, None), (8, "Ä ä Ä " * 7, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    expected = [(r[0], brute((r[1] or "").encode().split()), (r[1] or "").encode().split()) for r in rows]
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.n_words, r.collapsed) for r in find_runs(docs).collect()]
    key = lambda row: str(row)
    assert sorted(got, key=key) == sorted(
        ((i, runs, len(words), collapse([w.decode() for w in words], runs)) for i, runs, words in expected), key=key)

    def digest(doc_id, runs, words):
        top = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        text = "".join("%d,%d,%d\n" % r for r in runs)
        return (doc_id, len(runs), *top, top[1] and 1000 * top[1] // top[2], hashlib.sha256(text.encode()).hexdigest(),
                hashlib.sha256(collapse([w.decode() for w in words], runs).encode()).hexdigest())

    assert sorted(map(tuple, run_digests(docs).collect()), key=key) == sorted((digest(*e) for e in expected), key=key)


def test_no_documents(spark):
    assert find_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
