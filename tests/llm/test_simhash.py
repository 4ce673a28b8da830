"""SimHash groups against a direct comparison of all fingerprints, over small made-up documents."""

import math
import random
import re

import numpy as np
import pytest
import xxhash

from usagelens.llm.components import connected_components
from usagelens.llm.simhash import (allot_thresholds, drop_near_duplicates, fingerprint, fingerprint_links, group_bits,
                                   near_duplicate_groups, near_links)

SCHEMA = "doc_id long, text string, fp string, component_id long"


def slow_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), seed=42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, near):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    nodes = list(nodes)
    for i, a in enumerate(nodes):
        for b in nodes[:i]:
            if near(a, b):
                parent[root(a)] = root(b)
    return {n: root(n) for n in nodes}


@pytest.mark.parametrize("text", [None, "", " \n", "One", "One two", "a b c", "É É e E", "x y z " * 300, "a\x1cb c\x85d e"])
def test_fingerprint(text):
    assert fingerprint(text) == slow_fingerprint(text)


def test_groups_equal_all_pairs(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeÉ") for _ in range(4))
    base = [[word() for _ in range(150)] for _ in range(8)]
    rows = []
    for i in range(160):
        words = list(rng.choice(base))
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(150)] = word()
        rows.append((i + 5, " ".join(words), "", None))
    rows += [(900, None, None, None), (901, "", None, None), (1, " ", None, None), (None, rows[0][1], None, None),
             (None, "alone here now", None, None), (7, rows[2][1], None, None), (7, rows[90][1], None, None)]
    group = components({slow_fingerprint(r[1]) for r in rows}, lambda a, b: (a ^ b).bit_count() <= 3)
    first = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            key = group[slow_fingerprint(text)]
            first[key] = min(first.get(key, doc_id), doc_id)
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted(((r.doc_id, r.fingerprint, r.component_id) for r in near_duplicate_groups(df).collect()), key=str)
    expected = [(r[0], f"{slow_fingerprint(r[1]):016x}", first.get(group[slow_fingerprint(r[1])])) for r in rows]
    assert got == sorted(expected, key=str)
    assert len(set(group.values())) < len(group)

    kept = drop_near_duplicates(df)
    assert kept.columns == df.columns
    kept = kept.collect()
    assert len(kept) == len(set(group.values()))
    assert len({group[slow_fingerprint(r.text)] for r in kept}) == len(kept)


def test_groups_that_share_an_id_or_have_none_each_keep_a_document(spark):
    rng = random.Random(5)
    texts = [" ".join(str(rng.random()) for _ in range(60)) for _ in range(5)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (1, texts[2]), (8, texts[2]), (1, texts[3]), (9, texts[3]), (9, texts[4])]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(None, texts[0]), (None, texts[1]), (1, texts[2]), (1, texts[3]), (9, texts[4])], key=str)


@pytest.mark.parametrize("limit", [2, 4096])
def test_crowded_buckets_lose_no_link(spark, limit):
    rng = random.Random(4)
    flip = lambda v, n: v ^ sum(1 << b for b in rng.sample(range(64), n))
    centre = rng.getrandbits(64)
    values = {flip(centre, rng.randint(1, 5)) for _ in range(150)} | {rng.getrandbits(64) for _ in range(50)}
    signed = {v - (1 << 64) if v >> 63 else v for v in values}
    links = fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fp long"), 3, limit).collect()
    mask = (1 << 64) - 1
    near = lambda a, b: ((a ^ b) & mask).bit_count() <= 3
    assert all(near(a, b) for a, b in links)
    pairs = {frozenset(p) for p in links}
    expected, got = components(signed, near), components(signed, lambda a, b: frozenset((a, b)) in pairs)
    same = lambda c: {frozenset(n for n in c if c[n] == r) for r in c.values()}
    assert same(expected) == same(got)


def test_dense_buckets_are_split_until_small(spark):
    rng = random.Random(12)
    centre, places = rng.getrandbits(63), rng.sample(range(63), 13)
    values = {centre ^ sum(1 << b for b in places if rng.random() < 0.5) for _ in range(3000)} | {rng.getrandbits(63) for _ in range(500)}
    links = fingerprint_links(spark.createDataFrame([(v,) for v in values], "fp long"), 3, 200).collect()
    assert all((a ^ b).bit_count() <= 3 for a, b in links)
    groups = lambda pairs: {k: v for k, v in connected_components(spark.createDataFrame(
        [(int(a), int(b)) for a, b in pairs], "a long, b long")).collect()}
    assert groups(links) == groups(near_links(np.array(sorted(values)), 3))


def test_rows_per_fingerprint_stay_few_for_a_billion():
    n = 1e9
    together = np.full((64, 64), n / 4) + np.eye(64) * n / 4
    plans = [(*allot_thresholds(together, n, group_bits(together, n, parts), 3), parts) for parts in (1, 2, 3, 4)]
    _, thresholds, parts = min(plans)
    probes = sum(math.comb(64 // parts, k) for t in thresholds for k in range(t + 1))
    assert probes * (1 + 4) <= 20  # each split sends a row to four buckets


def test_components(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, 90), (90, 95), (95, 95), (-5, 100), (7, 7)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {**{i: 0 for i in range(0, 41)}, 100: -5, 90: -5, 95: -5, -5: -5} or \
        {k: v for k, v in got.items() if k != v} == {**{i: 0 for i in range(1, 41)}, 100: -5, 90: -5, 95: -5}


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_thresholds_add_up():
    rng = np.random.default_rng(0)
    bits = rng.random((500, 64)) < np.linspace(0.02, 0.5, 64)
    together = bits.T.astype(float) @ bits
    for parts in (1, 2, 3, 4):
        groups = group_bits(together, 500, parts)
        assert sorted(sum(groups, [])) == list(range(64))
        _, thresholds = allot_thresholds(together, 500, groups, 3)
        assert sum(thresholds) == 3 - parts + 1
