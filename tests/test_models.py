"""Learned jobs checked by held-out accuracy and structure; watermarked windows against exact counts."""

from collections import Counter

from pyspark.sql import functions as F

from tests.test_streaming import day_frames, land_files
from usagelens.plans import models
from usagelens.sources import tables
from usagelens.streaming import windows


def test_risk_model_beats_chance_on_held_out_days(spark, sf001):
    readings = tables.readings(spark, sf001)
    _, auc = models.fit_runout_risk(readings, holdout_days=7)
    assert auc > 0.7


def test_risk_labels_match_brute_force(spark):
    from datetime import datetime, timedelta
    base = datetime(2017, 3, 20, 22, 30)
    # made-up readings of one station across midnight
    bikes = [3, 2, 0, 0, 4, 5, 1, 0, 6, 7, 8, 9, 2, 1, 0]
    rows = [("f", 0, "S", "x", "y", base + timedelta(minutes=10 * i), b, "z") for i, b in enumerate(bikes)]
    df = spark.createDataFrame(rows, tables.READINGS_SCHEMA)
    got = {r["ts"]: r["label"] for r in models.risk_examples(df).collect()}
    runout_times = [r[5] for r in rows if r[6] == 0]
    for r in rows:
        later = [t for t in runout_times if r[5] < t <= r[5] + timedelta(minutes=60)]
        assert got[r[5]] == (1.0 if later else 0.0)


def test_a_busy_hour_is_read_once(spark):
    plan = models.risk_examples(spark.createDataFrame([], tables.READINGS_SCHEMA))._jdf.queryExecution().optimizedPlan().toString()
    assert "unboundedpreceding" in plan.lower()


def test_risk_scores_one_row_per_station(spark, sf001):
    scores = models.runout_risk_scores(tables.readings(spark, sf001)).collect()
    stations = {r["station"] for r in scores}
    assert len(stations) == len(scores)
    assert all(0.0 <= r["runout_probability"] <= 1.0 for r in scores)


def test_clusters_cover_every_station_once(spark, sf001):
    readings = tables.readings(spark, sf001)
    clusters = models.station_profile_clusters(readings, k=4).collect()
    with_runouts = {r["station"] for r in readings.where("status = 0 and bikes_available = 0 and ts is not null")
                    .select("station").distinct().collect()}
    assert Counter(r["station"] for r in clusters) == Counter(with_runouts)
    sizes = Counter(r["cluster"] for r in clusters)
    assert all(r["cluster_size"] == sizes[r["cluster"]] for r in clusters)
    profiles = models.station_profiles(readings)
    sums = profiles.select(F.aggregate(models.vector_to_array("profile"), F.lit(0.0), lambda a, b: a + b).alias("s"))
    assert all(abs(r["s"] - 1.0) < 1e-9 for r in sums.collect())


def test_watermarked_windows_never_exceed_exact_counts(spark, scratch):
    frames = day_frames(spark)
    land_files(spark, [frames[1], frames[2], frames[0]], f"{scratch}/landing", scratch)
    exact = {(r["window_start"], r["station"]): r["runouts"] for r in
             windows.event_time_windows(spark, f"{scratch}/landing", f"{scratch}/changes", f"{scratch}/cp").collect()}
    closed = windows.event_time_windows_watermarked(spark, f"{scratch}/landing", f"{scratch}/out",
                                                    f"{scratch}/cp2", delay="1 hour").collect()
    keys = [(r["window_start"], r["station"]) for r in closed]
    assert len(keys) == len(set(keys))
    for r in closed:
        assert 0 < r["runouts"] <= exact[(r["window_start"], r["station"])]
