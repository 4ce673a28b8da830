"""Language identification on made-up texts from four small vocabularies."""

import random

import pytest

from usagelens.llm.language import UNKNOWN, drop_unidentified, identify, train

WORDS = {"en": "the and with that from which were their house river", "de": "und der nicht auch über schön straße haus fluß",
         "fr": "les des avec être où français maison rivière étaient", "ru": "и не что дом река были который"}
SCHEMA = "doc_id long, text string, lang string, lang_pred string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    return [(i, " ".join(rng.choice(WORDS[lang].split()) for _ in range(rng.randint(3, 60))), lang, "clash")
            for i in range(600) for lang in [rng.choice(sorted(WORDS))]]


def test_held_out_accuracy(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    found = {r.doc_id: r for r in identify(df, train(df.where("doc_id >= 200"), n_slots=1 << 14)).collect()}
    right = sum(found[r[0]].lang_pred == r[2] for r in rows[:200])
    assert right >= 195 and all(0 <= r.score <= 1 for r in found.values())


def test_odd_rows(spark, rows):
    odd = [(1, None, "en", ""), (2, "", None, None), (3, "12 ½ + 7_", "en", None), (None, "the river and the house", None, None),
           (5, "日本語", None, None), (6, "the river " * 20_000, None, None)]
    model = train(spark.createDataFrame(rows + odd, SCHEMA), n_slots=1 << 14)
    found = {r.doc_id: r for r in identify(spark.createDataFrame(odd, SCHEMA), model).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3)] == [UNKNOWN] * 3 and found[1].score == 0
    kept = drop_unidentified(spark.createDataFrame(odd, SCHEMA), model)
    assert kept.columns == SCHEMA.replace(" long", "").replace(" string", "").split(", ")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([odd[3], odd[5]], key=str)
    assert found[None].lang_pred == found[6].lang_pred == "en" and found[5].lang_pred in WORDS


def test_neighbours_do_not_matter(spark, rows):
    df = spark.createDataFrame(rows[:100], SCHEMA)
    model = train(df, n_slots=1 << 12)
    one_by_one = {tuple(identify(df.where(f"doc_id = {i}"), model).first()) for i in range(0, 100, 25)}
    assert one_by_one <= {tuple(r) for r in identify(df.coalesce(1), model).collect()}


def test_nothing_to_learn(spark, rows):
    model = train(spark.createDataFrame([], SCHEMA))
    got = identify(spark.createDataFrame(rows[:3], SCHEMA), model).collect()
    assert {r.lang_pred for r in got} == {UNKNOWN}


def test_more_languages_than_one_mask_holds(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    rows = [(i * 3 + j, f"{letters[i % 26] * 2}{letters[i // 26]}q{letters[i % 26]} " * 5, f"l{i:02}", None)
            for i in range(70) for j in range(3)]
    df = spark.createDataFrame(rows, SCHEMA)
    found = {r.doc_id: r.lang_pred for r in identify(df, train(df, n_slots=1 << 14)).collect()}
    assert all(found[r[0]] == r[2] for r in rows)
