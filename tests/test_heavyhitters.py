"""Heavy hitters: error bounds against exact totals."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from usagelens.operators.heavyhitters import heavy_hitters


def check_bounds(spark, pairs, share, tolerance, tasks=4):
    rows = spark.createDataFrame(pairs, "kind string, name string, n long").repartition(tasks)
    got = {(r.kind, r.name): r.n for r in heavy_hitters(rows, ["kind", "name"], "n", share, tolerance).collect()}
    true = Counter()
    for kind, name, n in pairs:
        true[kind, name] += max(n or 0, 0)
    total = sum(true.values())
    assert {key for key, n in true.items() if n >= share * total} <= set(got)
    assert all(true[key] >= (share - tolerance) * total for key in got)
    assert all(true[key] - tolerance * total <= n <= true[key] for key, n in got.items())
    return got


@pytest.mark.parametrize("weight", [lambda i: 1, lambda i: 3_000_000 // (i + 1), lambda i: 900 if i % 500 == 0 else 1],
                         ids=["flat", "skewed", "few heavy"])
def test_bounds_hold_where_summaries_overflow(spark, weight):
    pairs = [(None if i % 7 == 0 else "k", f"page {i % 4000}", weight(i % 4000)) for i in range(12_000)]
    check_bounds(spark, pairs, share=0.02, tolerance=0.004)


def test_weights_that_do_not_count(spark):
    got = check_bounds(spark, [("a", "x", 5), ("a", "x", 5), ("a", "y", 0), ("b", "x", -9), ("b", "z", None), ("", None, 2)],
                       share=0.1, tolerance=0.01)
    assert got == {("a", "x"): 10, ("", None): 2}


def test_no_rows(spark):
    rows = spark.createDataFrame([], "name string, n long")
    assert heavy_hitters(rows, ["name"], "n", 0.1, 0.01).count() == 0


def test_one_scan_and_no_shuffle_of_all_keys(spark, scratch):
    (spark.range(200_000).select(F.concat(F.lit("p"), "id").alias("name"), F.lit(1).alias("n")).write.parquet(f"{scratch}/t"))
    found = heavy_hitters(spark.read.parquet(f"{scratch}/t"), ["name"], "n", 0.1, 0.01)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "parquet" not in plan and found.count() == 0
