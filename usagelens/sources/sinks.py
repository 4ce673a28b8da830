"""Sinks: text lines and day-partitioned tables.

Writes replace their target (``overwrite``), so rerunning a job gives the
same files instead of appending a second copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Parts that the rows of one partition value are dealt into, so that a hot value is several tasks' work.
SHARES = 32


def write_text_lines(df: DataFrame, path: str, column: str = "value") -> None:
    """Write one text line per row; the text writer never adds blank lines."""
    df.select(column).write.mode("overwrite").text(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text lines back as ``value``; a carriage return stays part of its line."""
    return spark.read.option("lineSep", "\n").text(path)


def write_partitioned(df: DataFrame, path: str, partition_by: str) -> None:
    """Write a Parquet table partitioned by one column, replacing earlier contents.

    Rows are rebalanced by the partition value, so a value gives few files;
    adaptive execution splits a hot value over several tasks.
    """
    (df.hint("rebalance", partition_by).write.mode("overwrite").option("maxRecordsPerFile", 5_000_000)
     .partitionBy(partition_by).parquet(path))


def write_distinct_partitioned(df: DataFrame, path: str, partition_by: str) -> None:
    """Write the rows of ``df`` without exact repeats, partitioned by one column, replacing earlier contents.

    Repeats have the same partition value and the same hash.  Dealing rows by both brings
    repeats together and gives a value few files, so each row is shuffled once.  The number
    of tasks is fixed: rows that compress well would otherwise be merged into tasks too large
    for their memory.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = F.pmod(F.xxhash64(*df.columns), F.lit(SHARES)).cast("int")
    dealt = df.withColumn("_share", share).repartition(tasks, partition_by, "_share")
    (dealt.distinct().drop("_share").write.mode("overwrite").option("maxRecordsPerFile", 5_000_000)
     .partitionBy(partition_by).parquet(path))


def write_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
