"""Benchmark passages inside training documents, found by winnowing.

Of the hashes of neighbouring word groups, winnowing keeps the smallest in each
sliding window.  A window as long as the shortest span to find keeps the same group
wherever it stands, so every shared span is certain to meet.  Kept groups of documents
and of the benchmark are joined on their hash, and each meeting is extended word by word
to both sides.  Runs of equal words that are long enough are hits, merged to spans.

Before the join, a filter of the benchmark's hashes drops nearly all groups that it
does not have.  All of it is DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagelens.llm.arrays import let
from usagelens.llm.text import ascii_lower, checkpointed, documents
from usagelens.sources.tables import table_path

#: What separates words: ASCII other than digits and lower-case letters.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words in a hashed group.  Longer groups meet by chance less often, shorter ones leave fewer groups to keep.
_GROUP = 7
#: Bits of the filter for each hash in it, which lets through one foreign group in as many.
_BITS_EACH = 256
#: Least and greatest size of the filter as a power of two, in bits.  The greatest (16 MB) is reached at half a
#: million hashes; beyond that more groups get through to the join, which decides in any case.
_FILTER_BITS = 16, 27


def plain_words(text: Column) -> Column:
    """Words of letters, digits and non-ASCII characters with A-Z lower-cased; none for null."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), _BETWEEN), "")


def _positions(count: Column) -> Column:
    """0 .. count-1, empty for a count below 1."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))


def winnowed(words: Column, length: int, wanted: Callable[[Column], Column] | None = None) -> Column:
    """The groups that have the smallest hash in some window of ``length`` words, each once.

    An array of structs: ``at`` (first word), ``hash``, and the words around that a window
    with this group can hold: ``before`` (nearest first) and ``after``, which begins with the
    group itself.  ``wanted`` tells which hashes to keep.
    """
    group = min(_GROUP, length)
    width = length - group + 1
    hashes = F.transform(_positions(F.size(words) - (group - 1)),
                         lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(group)], F.lit(length)))

    def kept(h: Column) -> Column:
        least = F.transform(_positions(F.size(h) - (width - 1)), lambda i: F.least(*[F.get(h, i + j) for j in range(width)])
                            if width > 1 else F.get(h, i))
        windows = let(least, lambda m: F.filter(_positions(F.size(m)), lambda i: wanted(F.get(m, i)) if wanted else F.lit(True)))
        places = F.array_distinct(F.transform(windows, lambda i: let(F.slice(h, i + 1, F.lit(width)), lambda near: (
            i + F.array_position(near, F.array_min(near)) - 1).cast("int"))))
        return F.transform(places, lambda at: F.struct(
            at.alias("at"), F.get(h, at).alias("hash"),
            F.reverse(F.slice(words, F.greatest(at - (width - 1), F.lit(0)) + 1, F.least(at, F.lit(width - 1)))).alias("before"),
            F.slice(words, at + 1, F.lit(length)).alias("after")))

    return let(hashes, kept)


def benchmark_groups(benchmark: DataFrame, span: int) -> DataFrame:
    """Distinct winnowed groups of all items: ``length``, ``hash``, ``before``, ``after`` and ``items``, the ids (as text).

    Items with fewer words than ``span`` are one window each; ``length`` is that of the windows.
    """
    words = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
                             plain_words(F.col("text")).alias("words")).where("size(words) > 0")
    found = []
    for length in range(1, span + 1):
        fitting = words.where(F.size("words") >= span if length == span else F.size("words") == length)
        found.append(fitting.select("item_id", F.lit(length).alias("length"), F.inline(winnowed(F.col("words"), length))))
    return reduce(DataFrame.union, found).groupBy("length", "hash", "before", "after").agg(F.collect_set("item_id").alias("items"))


def _filter_of(groups: DataFrame, size: int) -> DataFrame:
    """One row with an array of longs, ``2**size`` bits in all, that mark the hashes present."""
    bits = groups.groupBy(F.floor(F.pmod("hash", F.lit(1 << size)) / 64).alias("id")).agg(F.bit_or(F.expr(
        f"shiftleft(1L, cast(pmod(hash, {1 << size}) % 64 as int))")).alias("bits"))
    every = groups.sparkSession.range(1 << (size - 6)).join(bits, "id", "left")
    return every.agg(F.sort_array(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits"))))["bits"].alias("f"))


def _equal_words(a: Column, b: Column) -> Column:
    """How many words two arrays have in common from their beginning."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), F.lit(False))
    return F.when(differs == 0, F.size(a)).otherwise(differs - 1).cast("int")


def _merged(hits: DataFrame) -> DataFrame:
    """Per document, its hits merged to ``spans``, and the ids of all ``items`` hit."""
    row = Window.partitionBy("doc_id", "text_key").orderBy("start", "end")
    before = F.max("end").over(row.rowsBetween(Window.unboundedPreceding, -1))
    apart = hits.withColumn("new", F.coalesce(F.col("start") > before, F.lit(True)).cast("int"))
    joined = (apart.withColumn("span", F.sum("new").over(row.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy("doc_id", "text_key", "span")
              .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.collect_set("items").alias("items")))
    return joined.groupBy("doc_id", "text_key").agg(
        F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.flatten(F.collect_list("items"))))).alias("items"))


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, span: int = 10) -> DataFrame:
    """How much of each document stands in benchmark items.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``.
    A document word is hit where ``span`` consecutive words equal words of an item,
    or all words of a shorter item.  Returns per row ``doc_id``, ``n_words``,
    ``n_hit``, ``n_items``, ``items`` (ids as text, sorted), ``spans`` (merged hits as
    ``start`` and ``end`` word) and ``text_key``, a hash that tells apart rows sharing
    an id.  Null and empty texts have no words, on either side.
    """
    groups = checkpointed(benchmark_groups(benchmark, span))
    counts = groups.groupBy("length").count().collect()  # span rows at most
    size = min(max((_BITS_EACH * sum(r["count"] for r in counts)).bit_length(), _FILTER_BITS[0]), _FILTER_BITS[1])

    def present(h: Column) -> Column:
        slot = F.pmod(h, F.lit(1 << size))
        return F.getbit(F.get(F.col("hashes"), F.shiftright(slot, 6).cast("int")), (slot % 64).cast("int")) == 1

    def kept(words: Column) -> Column:
        found = [F.transform(winnowed(words, n, present), lambda g: F.struct(F.lit(n).alias("length"), g.alias("group")))
                 for n in sorted(r.length for r in counts)]
        return F.concat(*found) if found else F.array().cast(
            "array<struct<length:int,group:struct<at:int,hash:bigint,before:array<string>,after:array<string>>>>")

    text = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text", _filter_of(groups, size).scalar().alias("hashes"))
    looked = let(plain_words(F.col("text")), lambda w: F.struct(F.size(w).cast("long").alias("n_words"), kept(w).alias("kept")))
    rows = checkpointed(text.select("doc_id", "text_key", looked.alias("r")).select("doc_id", "text_key", "r.*"))

    met = (rows.select("doc_id", "text_key", F.inline("kept")).select("doc_id", "text_key", "length", "group.*").alias("d")
           .join(groups.alias("b"), ["length", "hash"])
           .select("doc_id", "text_key", "length", "at", "items", _equal_words(F.col("d.before"), F.col("b.before")).alias("left"),
                   _equal_words(F.col("d.after"), F.col("b.after")).alias("right")))
    hits = met.where("left + right >= length").selectExpr("doc_id", "text_key", "at - left as start", "at + right as end", "items")
    found = _merged(hits).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "items", "spans")
    joined = rows.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left")
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return joined.select("doc_id", "n_words", F.coalesce(n_hit, F.lit(0)).alias("n_hit"),
                         F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
                         F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                         F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"), "text_key")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, span: int = 10) -> DataFrame:
    """``docs`` without those that hold a benchmark passage of ``span`` words, all columns unchanged."""
    hit = benchmark_overlap(docs, benchmark, span).where("n_hit > 0").select(
        F.col("doc_id").alias("_hit_id"), F.col("text_key").alias("_hit_key"))
    rows = docs.select(F.struct(*docs.columns).alias("_row"), F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_key"))
    return rows.join(hit, F.col("_id").eqNullSafe(F.col("_hit_id")) & (F.col("_key") == F.col("_hit_key")), "left_anti").select("_row.*")


def benchmark_overlap_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the words that stand in passages of 10 words shared with benchmark items."""
    found = benchmark_overlap(documents(spark, folder), spark.read.parquet(table_path(folder, "benchmark")), span=10)
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
