"""Near-duplicate groups: documents whose SimHash fingerprints differ in a few bits.

Search uses the general pigeonhole principle.  The 64 bits are split into parts,
each with its own threshold; if two fingerprints differ in at most ``bits`` bits
and the thresholds add up to ``bits - parts + 1``, then in some part they differ
by no more than its threshold.  Bits that tend to agree share a part, and dynamic
programming picks the thresholds with the fewest expected candidates.

Fingerprints that meet in a part form a bucket.  A bucket gives links that keep
its near fingerprints connected, not all their pairs.  A bucket too large for one
task is split on the bits in which its own fingerprints vary: dealt into one group of
bits more than two near fingerprints may differ in, so that these agree in one group
at least and meet again there.  What is still too large is split once more.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from usagelens.llm.components import connected_components
from usagelens.llm.text import checkpointed, documents, ship_functions

_BITS = 64
#: Cost of sending one more row to the index, in compared pairs.
_ROW_COST = 500
#: Fingerprints in a bucket beyond which it is split.
_BUCKET_LIMIT = 4096
#: For each byte value, its eight bits, highest first.
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of word shingles (A-Z lower-cased, repeats included); 0 for a text without words.

    A bit is set where more than half of the shingles' XXH64 values (seed 42) have it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        grams = [b" ".join(words)]
    else:
        grams = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.frombuffer(b"".join([xxh64_digest(g, 42) for g in grams]), dtype=np.uint8).reshape(-1, 8)
    by_byte = np.bincount((hashes + np.arange(0, 2048, 256)).ravel(), minlength=2048).reshape(8, 256)
    return int.from_bytes(np.packbits((by_byte @ _BYTE_BITS).ravel() * 2 > len(hashes)).tobytes())


def _fingerprints(shingle: int):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(values.view(np.int64))],
                                             names=["doc_id", "text_key", "fp"])
    return add


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id``, ``text_key`` (hash of the text as it is) and ``fp`` (the fingerprint as a signed long) of each row."""
    ship_functions()
    return docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text")).mapInArrow(
        _fingerprints(shingle), "doc_id long, text_key long, fp long")


def _count_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each pair of bits is set together, as 64 x 64 counts."""
    total = np.zeros((_BITS, _BITS))
    for batch in batches:
        bits = np.unpackbits(batch.column(0).to_numpy().astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        bits = bits[:, ::-1].astype(np.float32)
        total += bits.T @ bits
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(_BITS * _BITS)), pa.array(total.ravel())], names=["cell", "n"])


def group_bits(together: np.ndarray, n: float, parts: int) -> list[list[int]]:
    """Split the bits into equal parts, each grown from a bit by what correlates with it most."""
    p = np.diag(together) / max(n, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    linked = np.abs(together / max(n, 1) - np.outer(p, p)) / np.outer(spread, spread)
    np.fill_diagonal(linked, 0)
    free, groups = set(range(_BITS)), []
    for part in range(parts):
        width = _BITS // parts + (part < _BITS % parts)
        group = [max(free, key=lambda b: (linked[b, list(free)].sum(), -b))]
        free.remove(group[0])
        while len(group) < width:
            group.append(max(free, key=lambda b: (linked[b, group].sum(), -b)))
            free.remove(group[-1])
        groups.append(sorted(group))
    return groups


def allot_thresholds(together: np.ndarray, n: float, groups: list[list[int]], bits: int) -> tuple[float, list[int]]:
    """Thresholds per part that add up to ``bits - parts + 1`` at the least expected cost; -1 leaves a part out.

    Buckets expected to exceed the limit are reckoned as split: each row is sent out
    ``bits + 1`` times more, and no fingerprint is compared with more than the limit.
    """
    p = np.diag(together) / max(n, 1)
    differ = 2 * p * (1 - p)
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for group in groups:
        chance = np.array([1.0])  # of differing in exactly k bits of the part
        for b in group:
            chance = np.convolve(chance, [1 - differ[b], differ[b]])
        cost = {-1: 0.0}
        for t in range(bits + 1):
            probes = sum(comb(len(group), k) for k in range(t + 1))
            rows, partners = n * probes * _ROW_COST, n * chance[:t + 1].sum()
            cost[t] = rows + n * partners / 2 if partners <= _BUCKET_LIMIT else rows * (bits + 2) + n * _BUCKET_LIMIT / 2
        step: dict[int, tuple[float, list[int]]] = {}
        for total, (spent, chosen) in best.items():
            for t, c in cost.items():
                if total + t not in step or spent + c < step[total + t][0]:
                    step[total + t] = (spent + c, [*chosen, t])
        best = step
    return best[bits - len(groups) + 1]


def plan_index(fps: DataFrame, bits: int) -> list[tuple[int, list[int]]]:
    """The parts to index: a bit mask, and the flips to probe besides the value itself."""
    cells = fps.select("fp").mapInArrow(_count_bits, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n"))
    together = np.zeros(_BITS * _BITS)
    for cell, count in cells.collect():  # 4,096 rows at most
        together[cell] = count
    together, n = together.reshape(_BITS, _BITS), fps.count()
    plans = []
    for parts in range(bits + 1, 0, -1):
        groups = group_bits(together, n, parts)
        plans.append((*allot_thresholds(together, n, groups, bits), groups))
    _, thresholds, groups = min(plans, key=lambda p: p[0])
    index = []
    for group, threshold in zip(groups, thresholds):
        if threshold >= 0:
            flips = [sum(1 << b for b in c) for k in range(threshold + 1) for c in combinations(group, k)]
            index.append((_signed(sum(1 << b for b in group)), [_signed(f) for f in flips]))
    return index


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _longs(values: list[int]) -> Column:
    return F.array(*[F.lit(v).cast("long") for v in values])


def near_links(values: np.ndarray, bits: int) -> np.ndarray:
    """Pairs that join all values connected by steps of at most ``bits`` bits, one pair fewer than each group has."""
    links, left = [], values.view(np.uint64)  # bitwise_count takes the absolute value of signed numbers
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(left ^ at) <= bits
            if near.any():
                found = left[near]
                links.append(np.column_stack([np.full(len(found), at), found]))
                queue.extend(found)
                left = left[~near]
    return np.concatenate(links).view(np.int64) if links else np.zeros((0, 2), dtype=np.int64)


def _link_buckets(bits: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0)
            offsets, values = column.offsets.to_numpy(), column.values.to_numpy()
            found = [near_links(values[a:b], bits) for a, b in zip(offsets[:-1], offsets[1:])]
            pairs = np.concatenate(found) if found else np.zeros((0, 2), dtype=np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])
    return link


def _bucket_links(keyed: DataFrame, bits: int) -> DataFrame:
    """Links inside each ``bucket`` of fingerprints."""
    buckets = keyed.groupBy("bucket").agg(F.collect_set("fp").alias("fps")).where("size(fps) > 1")
    return buckets.select("fps").mapInArrow(_link_buckets(bits), "a long, b long")


def _split(keyed: DataFrame, crowded: DataFrame, bits: int) -> DataFrame:
    """The fingerprints of crowded buckets in smaller ones, each once for every group of bits.

    The bits that vary in a bucket are dealt to the groups in turn, the most even
    first, so each group splits the bucket about as well as the others.
    """
    rows = keyed.join(crowded.select("bucket"), "bucket", "left_semi")
    # How often each bit is set, bucket by bucket: 64 numbers each.
    ones = rows.groupBy("bucket").agg(F.count("*").alias("n"), F.array(
        *[F.sum(F.getbit("fp", F.lit(b)).cast("long")) for b in range(_BITS)]).alias("ones"))
    uneven = F.transform("ones", lambda k, b: F.struct(F.abs(2 * k - F.col("n")).alias("by"), b.alias("bit")))
    varying = F.array_sort(F.filter(uneven, lambda u: u["by"] < F.col("n")))["bit"]
    masks = F.array(*[F.aggregate(F.filter("varying", lambda _, i: i % (bits + 1) == group), F.lit(0).cast("long"),
                                  lambda mask, b: mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), b)))
                      for group in range(bits + 1)])
    plans = ones.select("bucket", varying.alias("varying")).select("bucket", masks.alias("masks"))
    return (rows.join(plans, "bucket").select("fp", "bucket", F.posexplode("masks").alias("group", "mask"))
            .select("fp", F.xxhash64("bucket", "group", F.col("fp").bitwiseAND(F.col("mask"))).alias("bucket")))


def fingerprint_links(fps: DataFrame, bits: int = 3, bucket_limit: int = _BUCKET_LIMIT) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``bits`` bits of each other; ``fps`` has each one once.

    Every link differs in at most ``bits`` bits, and no pair within reach ends up
    in different groups, but pairs that other links already connect may be missing.
    Buckets are told apart by a hash of their key; two that share it are searched as one.
    """
    limit = max(bucket_limit, 1 << bits)  # more values than that vary in more than ``bits`` bits
    ship_functions()
    parts = [F.struct(F.lit(i).alias("part"), F.lit(mask).cast("long").alias("mask"), _longs(flips).alias("flips"))
             for i, (mask, flips) in enumerate(plan_index(fps, bits))]
    keyed = (fps.select("fp", F.explode(F.array(*parts)).alias("p"))
             .select("fp", "p.part", "p.mask", F.explode("p.flips").alias("flip"))
             .select("fp", F.expr("xxhash64(part, (fp & mask) ^ flip)").alias("bucket")))
    links = []
    while True:  # each split leaves a bucket fewer varying bits, so this ends
        crowded = checkpointed(keyed.groupBy("bucket").count().where(F.col("count") > limit))
        if crowded.isEmpty():
            return reduce(DataFrame.union, links, _bucket_links(keyed, bits))
        links.append(_bucket_links(keyed.join(crowded, "bucket", "left_anti"), bits))
        keyed = checkpointed(_split(keyed, crowded, bits))


def _grouped(docs: DataFrame, shingle: int, bits: int) -> DataFrame:
    """``doc_id``, ``text_key`` and ``fp`` of each row with its group: ``component``, which no other group has, and ``component_id``."""
    rows = checkpointed(fingerprints(docs, shingle))
    nodes = checkpointed(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(fingerprint_links(nodes.select("fp"), bits))
    labelled = nodes.join(groups, nodes.fp == groups.node, "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component"))
    first = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return rows.join(labelled.join(first, "component").select("fp", "component", "component_id"), "fp")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, bits: int = 3) -> DataFrame:
    """The group of near duplicates each document belongs to.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``, the
    smallest id reachable over fingerprints that differ in at most ``bits`` bits,
    and ``text_key``, a hash that tells apart rows sharing an id.  Texts without
    words (null, empty) have fingerprint zero and link like any other.  Null ids
    never name a group: ``component_id`` is null only where a group has no other.
    """
    return _grouped(docs, shingle, bits).select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                                                "component_id", "text_key")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, bits: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, all columns unchanged.

    The smallest id stays; of rows that share it, any one.
    """
    kept = (_grouped(docs, shingle, bits).where("doc_id <=> component_id")
            .groupBy("component", F.col("component_id").alias("_keep_id")).agg(F.min("text_key").alias("_keep_key")))
    one = Window.partitionBy("_id", "_key").orderBy(F.lit(0))
    return (docs.select(F.struct(*docs.columns).alias("_row"), F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_key"))
            .join(kept, F.col("_id").eqNullSafe(F.col("_keep_id")) & (F.col("_key") == F.col("_keep_key")), "left_semi")
            .withColumn("_nth", F.row_number().over(one)).where("_nth = 1").select("_row.*"))


def near_duplicate_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its fingerprint and near-duplicate group (3-word shingles, 3 bits)."""
    return near_duplicate_groups(documents(spark, folder), shingle=3, bits=3)
