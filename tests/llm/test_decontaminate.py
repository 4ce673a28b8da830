"""Benchmark overlap against a brute-force search over small made-up texts."""

import random
import re

from usagelens.llm.decontaminate import benchmark_groups, benchmark_overlap, drop_contaminated

DOCS = "doc_id long, text string, item_id string, window string"
ITEMS = "item_id long, text string, doc_id string"


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute(docs, items, span):
    windows = {}
    for item_id, text, _ in items:
        w = words(text)
        size = min(span, len(w))
        for i in range(len(w) - size + 1 if w else 0):
            windows.setdefault(tuple(w[i:i + size]), set()).add("" if item_id is None else str(item_id))
    out = []
    for doc_id, text, *_ in docs:
        w, hit, found = words(text), set(), set()
        for size in {len(k) for k in windows}:
            for i in range(len(w) - size + 1):
                if tuple(w[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    found |= windows[tuple(w[i:i + size])]
        out.append((doc_id, len(w), len(hit), len(found), sorted(found)))
    return sorted(out, key=str)


def made():
    rng = random.Random(6)
    word = lambda: rng.choice(["alpha", "Beta", "é", "É", "x1", "gamma-ray", "delta", "東京"])
    items = [(i, " ".join(word() for _ in range(rng.choice([1, 3, 7, 9, 10, 11, 25, 40]) if i > 20 else 30)), "x") for i in range(40)]
    items = [i for i in items if len(words(i[1])) != 1]
    items += [(100, None, None), (101, " .,", None), (None, items[3][1], None), (3, items[3][1], None), (102, items[3][1], None)]
    docs = []
    for i in range(150):
        text = [word() for _ in range(rng.randint(0, 40))]
        if i % 3 == 0:
            passage = words(rng.choice(items)[1])
            cut = rng.randint(0, max(0, len(passage) - 12))
            text[5:5] = passage[cut:cut + rng.randint(9, 30)]
        docs.append((i, rng.choice([" ", "\n", ", "]).join(text), "x", None))
    docs += [(500, None, None, None), (501, "", None, None), (None, docs[0][1], None, None), (3, docs[9][1], None, None),
             (4, docs[4][1], None, None), (502, "filler " * 20_000 + items[2][1], None, None)]
    return docs, items


def test_equals_brute_force(spark):
    docs, items = made()
    got = benchmark_overlap(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS), 10).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r.n_items, r.items) for r in got), key=str) == brute(docs, items, 10)
    assert all(sum(s.end - s.start for s in r.spans) == r.n_hit for r in got)


def test_contaminated_documents_go(spark):
    docs, items = made()
    df = spark.createDataFrame(docs, DOCS)
    kept = drop_contaminated(df, spark.createDataFrame(items, ITEMS), 10)
    assert kept.columns == df.columns
    clean = sorted(r[0] for r in brute(docs, items, 10) if r[2] == 0 and r[0] is not None)
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == clean


def test_empty_tables(spark):
    docs, items = made()
    no_docs, no_items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    assert benchmark_overlap(no_docs, spark.createDataFrame(items, ITEMS)).count() == 0
    assert {r.n_hit for r in benchmark_overlap(spark.createDataFrame(docs, DOCS), no_items).collect()} == {0}


def test_fewer_groups_are_kept_than_there_are_windows(spark):
    rng = random.Random(9)
    text = " ".join(str(rng.random())[2:] for _ in range(3000))
    groups = benchmark_groups(spark.createDataFrame([(1, text, "x")], ITEMS), 10)
    assert 3000 / 4 < groups.count() < 3000 / 2
    assert groups.where("length <> 10 or size(after) > 10 or size(before) > 3").count() == 0


def test_many_hits_in_one_document(spark):
    rng = random.Random(8)
    items = [(i, " ".join(str(rng.random())[2:] for _ in range(12)), "x") for i in range(200)]
    text = " apart ".join(rng.choice(items)[1] for _ in range(20_000))
    got = benchmark_overlap(spark.createDataFrame([(1, text, "x", None)], DOCS), spark.createDataFrame(items, ITEMS), 10).first()
    assert (got.n_hit, got.n_items, len(got.spans)) == (240_000, 200, 20_000)
