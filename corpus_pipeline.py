"""From raw documents to a mixed training corpus.

Each stage takes the documents that the one before kept and returns documents with
the same columns; the last returns the mix, a row for each part of a document in
each slot of the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from usagelens.llm import decontaminate, exact, language, mixture, simhash
from usagelens.llm.text import documents
from usagelens.session import work_dir
from usagelens.sources.tables import table_path


def identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text is in one of the languages that the documents are labelled with."""
    return language.drop_unidentified(docs, language.train(docs))


def distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact.drop_copies(docs)


def dissimilar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=3, bits=3)


def uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of ten words from the benchmark."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(table_path(folder, "benchmark")), span=10)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The sources' words in shards, by weight; half as many words again as there are."""
    return mixture.mix(docs, weights=[3, 1, 2], share=1.5)


STAGES = [
    ("language identification", identified),
    ("exact duplicates", distinct),
    ("near duplicates", dissimilar),
    ("benchmark decontamination", uncontaminated),
    ("source mixture", mixed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a tables folder; each stage's result is written before the next begins."""
    docs, target = documents(spark, folder), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return STAGES[-1][1](spark, docs, folder)
