"""Text and day-partitioned sinks."""

import glob

from pyspark.sql import functions as F

from usagelens.sources.sinks import read_text_lines, write_distinct_partitioned, write_partitioned, write_text_lines


def test_a_value_gives_few_files(spark, scratch):
    df = spark.range(0, 20_000, 1, 40).withColumn("day", F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 10).cast("int"))
    write_partitioned(df, f"{scratch}/days", "day")
    assert len(glob.glob(f"{scratch}/days/day=*/*.parquet")) <= 12
    assert spark.read.parquet(f"{scratch}/days").groupBy("day").count().count() == 6


def test_repeats_are_dropped_in_one_shuffle(spark, scratch):
    rows = spark.range(0, 3_000, 1, 20).select((F.col("id") % 500).alias("n"), F.when(F.col("id") % 5 > 0, F.col("id") % 5).alias("day"))
    before = spark.sparkContext.statusTracker().getJobIdsForGroup("distinct")
    spark.sparkContext.setJobGroup("distinct", "")
    write_distinct_partitioned(rows, f"{scratch}/days", "day")
    tracker = spark.sparkContext.statusTracker()
    jobs = [tracker.getJobInfo(j) for j in tracker.getJobIdsForGroup("distinct") if j not in before]
    spark.sparkContext._jsc.sc().clearJobGroup()
    assert len({stage for job in jobs for stage in job.stageIds}) <= 3  # one may be listed again as skipped
    got = spark.read.parquet(f"{scratch}/days")
    assert got.count() == 500 and got.where("day is null").count() == 100
    assert len(glob.glob(f"{scratch}/days/day=*/*.parquet")) <= 40


def test_carriage_returns_stay_in_their_line(spark, scratch):
    write_text_lines(spark.createDataFrame([("a\rb",), ("c",)], "value string"), f"{scratch}/lines")
    assert sorted(r.value for r in read_text_lines(spark, f"{scratch}/lines").collect()) == ["a\rb", "c"]
