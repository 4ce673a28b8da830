"""Readers for the typed tables.

A tables folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``.
Readers return lazy DataFrames, so Catalyst prunes columns and pushes filters
into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (BooleanType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampNTZType, TimestampType)

READINGS_SCHEMA = StructType([
    StructField("source_file", StringType()),
    StructField("status", IntegerType()),
    StructField("station", StringType()),
    StructField("field_2", StringType()),
    StructField("field_3", StringType()),
    StructField("ts", TimestampNTZType()),
    StructField("bikes_available", IntegerType()),
    StructField("field_6", StringType()),
])

PAGE_VIEWS_SCHEMA = StructType([
    StructField("source_file", StringType()),
    StructField("project", StringType()),
    StructField("page", StringType()),
    StructField("lang", StringType()),
    StructField("views", LongType()),
])

LINES_SCHEMA = StructType([
    StructField("source_file", StringType()),
    StructField("line_no", LongType()),
    StructField("value", StringType()),
])

FILE_ARRIVALS_SCHEMA = StructType([
    StructField("source_file", StringType()),
    StructField("feed", StringType()),
    StructField("landed_at", TimestampType()),
    StructField("listed", BooleanType()),
])

SCHEMAS = {
    "station_readings": READINGS_SCHEMA,
    "page_views": PAGE_VIEWS_SCHEMA,
    "reading_lines": LINES_SCHEMA,
    "pageview_lines": LINES_SCHEMA,
    "file_arrivals": FILE_ARRIVALS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``name`` from a tables folder with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "station_readings")


def page_views(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "page_views")


def reading_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "reading_lines")


def pageview_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "pageview_lines")


def file_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "file_arrivals")
