"""Mixing small made-up sources: targets, limits, whole blocks and equal reruns."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from usagelens.llm.mixture import mix, mixed_word_counts, permuted

SCHEMA = "doc_id long, text string, source string, size string, target string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    made = []
    for source, n in (("a", 300), ("b", 40), ("é", 90), (None, 60), ("zz", 3)):
        made += [(len(made) + i, " ".join(f"{source}{len(made) + i}.{j}" for j in range(rng.randint(0, 200))), source, "", None)
                 for i in range(n)]
    made += [(9000, None, "empty", None, None), (9001, " \t\n", "a", None, None), (None, "no id", "a", None, None),
             (9002, "twin text", "b", None, None), (9002, "twin text", "b", None, None), (9003, "long " * 9_000, "a", None, None)]
    return made


def expected_targets(sizes, weights, share, most):
    """Hand out by weight; fix what passes its limit and share out the rest again."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    fixed, total = {}, share * sum(sizes.values())
    while True:
        rest = total - sum(fixed.values())
        free = {s: w for s, w in weight.items() if s not in fixed}
        given = {s: rest * w / sum(free.values()) for s, w in free.items()}
        over = {s: most * sizes[s] for s in free if given[s] > most * sizes[s]}
        if not over:
            return {**fixed, **given}
        fixed |= over


@pytest.mark.parametrize("share", [0.5, 1.5, 2.0])
def test_word_counts(spark, rows, share):
    got = mixed_word_counts(spark.createDataFrame(rows, SCHEMA), [3, 1, 2], share, block_words=16).collect()
    sizes = Counter()
    for _, text, source, *_ in rows:
        sizes[source] += len((text or "").split())
    targets = expected_targets(sizes, [3, 1, 2], share, 2)
    source_of = {r[0]: r[2] for r in rows}
    taken = Counter()
    for r in got:
        source = source_of[r.doc_id]
        assert r.source_size == sizes[source] and r.target == pytest.approx(targets[source])
        assert 0 <= r.taken <= 2 * r.size
        taken[source] += r.taken
    assert Counter((r.doc_id, r.size) for r in got) == Counter((r[0], len((r[1] or "").split())) for r in rows)
    assert all(abs(taken[s] - targets[s]) <= 32 for s in targets)


def test_mix_holds_whole_blocks_and_repeats(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    first = mix(df, [3, 1, 2], 1.5, block_words=16, shard_blocks=50).collect()
    words = {r[0]: (r[1] or "").split() for r in rows}
    slots = defaultdict(int)
    shards = defaultdict(Counter)
    for r in first:
        assert r.text.split(" ") == words[r.doc_id][r.first_word:r.first_word + r.n_words]
        assert r.shard == r.position // 50
        slots[r.position] += r.n_words
        shards[r.shard][r.source] += 1
    assert sorted(slots) == list(range(len(slots)))
    assert max(slots.values()) == 16 and sum(n < 16 for n in slots.values()) <= 12
    assert len({tuple(sorted(c.items(), key=str)) for c in shards.values()}) > 1
    again = mix(df.repartition(7), [3, 1, 2], 1.5, block_words=16, shard_blocks=50).collect()
    assert Counter(first) == Counter(again)
    assert {r.doc_id: r.taken for r in mixed_word_counts(df, [3, 1, 2], 1.5, block_words=16).where("doc_id < 400").collect()} == {
        i: sum(r.n_words for r in first if r.doc_id == i) for i in range(400)}


def test_small_sources_come_near_their_target(spark):
    rows = [(i, "word " * size, f"source {i}", None, None) for i, size in enumerate([100, 1, 300, 17, 5000, 260])]
    got = mixed_word_counts(spark.createDataFrame(rows, SCHEMA), [1, 1, 1, 1, 20, 1], share=1.2).collect()
    assert all(abs(r.taken - r.target) <= max(1, 0.08 * r.size) for r in got) and {r.doc_id for r in got} == set(range(6))
    even = mixed_word_counts(spark.createDataFrame(rows[:1], SCHEMA), [1], share=1.5).first()
    assert abs(even.taken - 150) <= 5


def test_empty_tables(spark):
    assert mixed_word_counts(spark.createDataFrame([], SCHEMA), [1], 1.5).count() == 0
    nothing = spark.createDataFrame([(1, None, "a", None, None)], SCHEMA)
    assert [r.taken for r in mixed_word_counts(nothing, [1], 1.5).collect()] == [0]
    assert mix(nothing, [1]).count() == 0


@pytest.mark.parametrize("size", [1, 2, 7, 1000])
def test_permutation(spark, size):
    index = spark.range(size).select(permuted(F.col("id"), F.lit(size), F.lit("x")).alias("p"), permuted(F.col("id"), F.lit(size), F.lit("y")).alias("q"))
    p, q = zip(*index.collect())
    assert sorted(p) == sorted(q) == list(range(size)) and (size < 5 or p != q and list(p) != list(range(size)))
