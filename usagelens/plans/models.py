"""Learned views of the readings: station clusters and a run-out risk score.

Both fit with Spark MLlib on one row per station (clusters) or one row per
usable reading (risk model), so training is distributed like any other job.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.functions.columns import (WEEKDAY_NAMES, epoch_seconds_wallclock, is_runout,
                                         is_usable, reading_day)
from usagelens.session import checkpoint_root
from usagelens.sources import tables

SLOTS = 7 * 24


# --------------------------------------------------------------------------- clusters

def station_profiles(readings: DataFrame) -> DataFrame:
    """Per station: run-out total and its share in each of the 168 weekday-hour slots.

    ``profile`` is a dense vector indexed ``(dayofweek - 1) * 24 + hour``.
    A station's slot counts are at most 168 entries, so gathering them per
    station is bounded.
    """
    runs = readings.where(is_runout() & F.col("ts").isNotNull())
    idx = ((F.dayofweek("ts") - 1) * 24 + F.hour("ts")).alias("idx")
    counts = runs.groupBy("station", idx).agg(F.count(F.lit(1)).alias("n"))
    per_station = counts.groupBy("station").agg(
        F.map_from_entries(F.collect_list(F.struct("idx", "n"))).alias("_m"),
        F.sum("n").cast("long").alias("runouts"))
    shares = F.transform(F.sequence(F.lit(0), F.lit(SLOTS - 1)),
                         lambda i: F.coalesce(F.element_at("_m", i), F.lit(0)).cast("double")
                         / F.col("runouts").cast("double"))
    return per_station.select("station", "runouts", array_to_vector(shares).alias("profile"))


def station_profile_clusters(readings: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster stations by the shape of their weekday-hour run-out profile.

    Returns ``station, cluster, runouts, peak_slot`` (the station's busiest
    ``Weekday_HH`` slot) and ``cluster_size``.  Stations without run-outs have
    no profile and are absent.
    """
    checkpoint_root(readings.sparkSession)
    profiles = station_profiles(readings).checkpoint()  # fitted, then transformed
    model = KMeans(k=k, seed=seed, featuresCol="profile", predictionCol="cluster", maxIter=50).fit(profiles)
    arr = vector_to_array("profile")
    peak = F.array_position(arr, F.array_max(arr)) - 1
    names = F.array(*[F.lit(d) for d in WEEKDAY_NAMES])
    peak_slot = F.format_string("%s_%02d", F.element_at(names, (peak / 24).cast("int") + 1), peak % 24)
    out = (model.transform(profiles)
           .select("station", F.col("cluster").cast("int"), "runouts", peak_slot.alias("peak_slot")))
    sizes = out.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))  # at most k rows
    return out.join(F.broadcast(sizes), "cluster").select("station", "cluster", "runouts", "peak_slot", "cluster_size")


# --------------------------------------------------------------------------- risk model

def risk_examples(readings: DataFrame, horizon_minutes: int = 60) -> DataFrame:
    """One example per distinct usable reading (status 0, known bikes, known time).

    Label 1 when the same station has a run-out reading later than the reading and at
    most ``horizon_minutes`` after it.  Readings are ordered within a station and day,
    so a hot station is not one task; a run-out soon after midnight is also placed in
    the day before, where the readings that precede it are.
    """
    usable = (readings.where(is_usable() & F.col("ts").isNotNull())
              .select("station", "ts", "bikes_available", reading_day("ts").alias("day")).distinct())
    horizon = F.make_interval(mins=F.lit(horizon_minutes))
    empty = F.col("bikes_available") == 0
    first_day = F.when(empty, F.to_date(F.col("ts") - horizon)).otherwise(F.col("day"))
    placed = usable.withColumn("_day", F.explode(F.sequence(first_day, "day")))
    # Latest first, the next run-out of a reading is a running minimum: a busy hour is not read again for each reading.
    second = epoch_seconds_wallclock("ts")
    later = Window.partitionBy("station", "_day").orderBy(second.desc()).rangeBetween(Window.unboundedPreceding, -1)
    wait = F.min(F.when(empty, second)).over(later) - second
    label = F.when(wait <= horizon_minutes * 60, 1.0).otherwise(0.0)
    return (placed.withColumn("label", label).where(F.col("_day") == F.col("day"))
            .select("station", "ts", "day", "bikes_available", (F.dayofweek("ts") - 1).alias("weekday"),
                    F.hour("ts").alias("hour"), "label"))


def _pipeline() -> Pipeline:
    enc = OneHotEncoder(inputCols=["weekday", "hour"], outputCols=["weekday_v", "hour_v"],
                        dropLast=False, handleInvalid="keep")
    feats = VectorAssembler(inputCols=["weekday_v", "hour_v", "bikes_f", "empty_f", "low_f"],
                            outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001)
    return Pipeline(stages=[enc, feats, lr])


def _with_features(df: DataFrame) -> DataFrame:
    b = F.col("bikes_available").cast("double")
    return (df.withColumn("bikes_f", F.log1p(F.greatest(b, F.lit(0.0))))
            .withColumn("empty_f", (b <= 0).cast("double"))
            .withColumn("low_f", (b <= 2).cast("double")))


def split_by_time(examples: DataFrame, holdout_days: int = 7) -> tuple[DataFrame, DataFrame]:
    """Train on all days but the last ``holdout_days``, test on those."""
    last = examples.agg(F.max("day").alias("_last"))
    marked = examples.crossJoin(F.broadcast(last)).withColumn(
        "_test", F.col("day") > F.date_sub("_last", holdout_days))
    return (marked.where(~F.col("_test")).drop("_last", "_test"),
            marked.where(F.col("_test")).drop("_last", "_test"))


def fit_runout_risk(readings: DataFrame, holdout_days: int = 7):
    """Fit the risk model on earlier days; return ``(model, held-out area under ROC)``."""
    examples = _with_features(risk_examples(readings)).persist(StorageLevel.MEMORY_AND_DISK)
    train, test = split_by_time(examples, holdout_days)
    model = _pipeline().fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(
        model.transform(test))
    examples.unpersist()
    return model, auc


def runout_risk_scores(readings: DataFrame, holdout_days: int = 7) -> DataFrame:
    """Score every station at its latest usable reading.

    Returns ``station, ts, weekday, hour, bikes_available,
    runout_probability`` (chance of a run-out within the next hour) and the
    model's held-out ``auc``.
    """
    model, auc = fit_runout_risk(readings, holdout_days)
    latest = F.max(F.struct("ts", "bikes_available"))
    current = (readings.where((F.col("status") == 0) & F.col("bikes_available").isNotNull()
                              & F.col("ts").isNotNull())
               .groupBy("station").agg(latest.alias("_l"))
               .select("station", F.col("_l.ts").alias("ts"), F.col("_l.bikes_available").alias("bikes_available"))
               .withColumn("weekday", F.dayofweek("ts") - 1).withColumn("hour", F.hour("ts")))
    scored = model.transform(_with_features(current))
    names = F.array(*[F.lit(d) for d in WEEKDAY_NAMES])
    return scored.select(
        "station", "ts", F.element_at(names, F.col("weekday") + 1).alias("weekday"),
        F.col("hour").cast("int"), "bikes_available",
        vector_to_array("probability")[1].alias("runout_probability"),
        F.lit(float(auc)).alias("auc"))


def station_profile_clusters_job(spark, folder):
    return station_profile_clusters(tables.readings(spark, folder))


def runout_risk_model_job(spark, folder):
    return runout_risk_scores(tables.readings(spark, folder))

