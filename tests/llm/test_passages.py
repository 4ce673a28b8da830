"""Repeated passages against a brute-force search over small made-up documents."""

import hashlib
import random
import re

import pytest

from usagelens.llm.passages import remove_repeated_passages, repeated_passages

SCHEMA = "doc_id long, text string, _id string, words int"


def brute(rows, window):
    words = [re.findall(r"[^\x20\x09-\x0D]+", r[1] or "") for r in rows]
    owner = {}
    for (doc_id, *_), w in zip(rows, words):
        for i in range(len(w) - window + 1):
            key = tuple(w[i:i + window])
            owner[key] = min(owner.get(key, float("inf")), float("inf") if doc_id is None else doc_id)
    out = []
    for (doc_id, *_), w in zip(rows, words):
        gone = set()
        for i in range(len(w) - window + 1):
            if owner[tuple(w[i:i + window])] < (float("inf") if doc_id is None else doc_id):
                gone.update(range(i, i + window))
        out.append((doc_id, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    word = lambda: rng.choice(["a", "b", "Über", "c d", "e.", "東京", "x" * 30])
    passages = [[word() for _ in range(rng.randint(6, 40))] for _ in range(6)]
    made = []
    for i in range(120):
        words = []
        for _ in range(rng.randint(0, 5)):
            words += rng.choice(passages) if rng.random() < 0.5 else [word() for _ in range(rng.randint(1, 12))]
        made.append((i, rng.choice([" ", "\n", " \t"]).join(words), "clash", i))
    made += [(200, None, None, None), (201, "", None, None), (None, made[7][1], None, None), (None, None, None, None),
             (3, made[3][1], "again", 1), (4, made[9][1] + " tail", None, None), (202, "  lead " + "long " * 5000, None, 0)]
    return made


@pytest.mark.parametrize("window", [4, 5, 9, 16])
def test_equals_brute_force(spark, rows, window):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = sorted(map(tuple, remove_repeated_passages(docs, window).collect()), key=str)
    assert got == brute(rows, window)


def test_digest_is_of_the_kept_text(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    got = sorted(map(tuple, remove_repeated_passages(docs, 6, with_text=False).collect()), key=str)
    assert got == sorted(((*r[:3], hashlib.sha256(r[3].encode()).hexdigest()) for r in brute(rows, 6)), key=str)


def test_no_documents_and_no_repeats(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_passages(empty).count() == 0
    one = spark.createDataFrame([(1, "w " * 500, "", 1)], SCHEMA)
    assert repeated_passages(one).count() == 0
