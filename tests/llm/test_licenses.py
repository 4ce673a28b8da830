"""Licence phrases against a plain search, and notices with small changes, over made-up documents."""

import random
import re

from usagelens.llm.licenses import NOTICES, PHRASES, find_licenses

SCHEMA = "doc_id long, text string, labels string, n_words string"


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def test_phrases_equal_plain_search(spark):
    rng = random.Random(1)
    pieces = ["CC", "by", "BY-", "general", "Public", "LICENSE", "All", "rights", "reserved.", "é", "cc_by", "1"]
    rows = [(i, " ".join(rng.choice(pieces) for _ in range(rng.randint(0, 60))), None, None) for i in range(200)]
    rows += [(500, None, None, None), (500, "", None, None), (None, "All rights reserved", None, None),
             (501, "x " * 20_000 + "cc-by", None, None)]
    expected = []
    for doc_id, text, *_ in rows:
        found = words(text)
        at = [(i, label) for phrase, label in PHRASES.items() for i in range(len(found))
              if found[i:i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in at]
        expected.append((doc_id, len(found), len(at), min(starts, default=None), max(starts, default=None),
                         ",".join(sorted({label for _, label in at}))))
    got = find_licenses(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((tuple(r)[:6] for r in got), key=str) == sorted(expected, key=str)
    assert all(set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""} and 0 <= r.score <= 1 for r in got)


def test_notices_are_found_with_small_changes(spark):
    filler = "the a of and to in is permission software free files version work under copy use ".split()
    rng = random.Random(2)
    plain = lambda n: " ".join(rng.choice(filler) for _ in range(n))
    rows = [(i, plain(300), None, None) for i in range(50)]
    for i, notice in enumerate(NOTICES):
        rows.append((100 + i, f"{plain(80)} {notice.text}. {plain(50)}", None, None))
        rows.append((200 + i, f"{plain(80)}\n# {notice.text.upper()}\n{plain(5)}", None, None))
    got = {r.doc_id: r for r in find_licenses(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, notice in enumerate(NOTICES):
        assert notice.label in got[100 + i].labels.split(",") and notice.label in got[200 + i].labels.split(",")
    assert all(got[i].labels == "" and got[i].score == 0 for i in range(50))


def test_empty_table(spark):
    assert find_licenses(spark.createDataFrame([], SCHEMA)).count() == 0
