"""Exact duplicate groups against a dictionary, over small made-up documents."""

import hashlib
import random
import re
import tracemalloc
from collections import defaultdict

from hypothesis import given
from hypothesis import strategies as st

from usagelens.llm.exact import RadixTrie, drop_copies, exact_groups, normalise

SCHEMA = "doc_id long, text string, keep_id string, _row long"
ROWS = [(5, "a  b", "x", 1), (3, "a\t\nb", None, 2), (9, "a b", None, None), (4, " a b", None, 3), (6, "a b ", None, 4),
        (1, None, None, 5), (0, "", None, 6), (2, " ", None, 7), (7, "\n\n", None, 8), (3, "a b", None, 9),
        (3, "a b", None, 9), (None, "a b", None, 0), (None, "only", None, 0), (None, "only", None, 0),
        (10, "é" * 50_000, None, 0), (11, "é" * 50_000, None, 0), (12, "é" * 49_999 + "e", None, 0), (13, "a b", None, 0)]


def clean(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_groups(spark):
    groups = defaultdict(list)
    for doc_id, text, *_ in ROWS:
        groups[clean(text)].append(float("inf") if doc_id is None else doc_id)
    got = exact_groups(spark.createDataFrame(ROWS, SCHEMA).repartition(4), trie_bytes=1000).collect()
    expected = []
    for doc_id, text, *_ in ROWS:
        ids = groups[clean(text)]
        keep = None if min(ids) == float("inf") else min(ids)
        expected.append((doc_id, keep, len(ids), hashlib.sha256(clean(text).encode()).hexdigest()))
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=str) == sorted(expected, key=str)
    assert all(r.doc_id == r.keep_id for r in got if r.kept)
    assert sorted(r.text_sha256 for r in got if r.kept) == sorted({e[3] for e in expected})


def test_drop_copies_keeps_columns(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = drop_copies(df)
    assert got.columns == df.columns
    kept = got.collect()
    assert len(kept) == len({clean(r[1]) for r in ROWS}) == len({clean(r.text) for r in kept})
    assert all(tuple(r) in ROWS for r in kept)


def test_empty_table(spark):
    assert exact_groups(spark.createDataFrame([], SCHEMA)).count() == 0


@given(st.text(alphabet=" \t\n\x0b\x1cab é", max_size=12))
def test_normalise_equals_pattern(text):
    assert normalise(text.encode()).decode() == clean(text)


def test_trie_equals_dictionary():
    rng = random.Random(2)
    trie, expected = RadixTrie(), {}
    handed_on = []
    for i in range(3000):
        key = bytes(rng.choice(b"ab\x00\xff") for _ in range(rng.randint(0, 7)))
        owner = rng.randint(0, 10_000)
        trie.add(key, owner)
        least, copies = expected.get(key, (owner, 0))
        expected[key] = (min(least, owner), copies + 1)
        if i == 1500:
            handed_on = list(trie.take_largest())
    merged = {}
    for key, owner, copies in [*handed_on, *trie.take()]:
        least, n = merged.get(key, (owner, 0))
        merged[key] = (min(least, owner), n + copies)
    assert merged == expected and trie.size == 0


def test_size_of_a_trie_is_about_its_memory():
    for texts in ([b"%d" % (i * 7919) for i in range(100_000)], [b"%d" % i + b" long" * 500 for i in range(3_000)]):
        tracemalloc.start()
        trie = RadixTrie()
        for i, text in enumerate(texts):
            trie.add(text, i)
        held = tracemalloc.get_traced_memory()[0]
        tracemalloc.stop()
        assert 0.6 * held < trie.size < 1.8 * held
