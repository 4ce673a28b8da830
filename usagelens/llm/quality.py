"""Text quality scores from a factorisation machine.

A text is described by its hashed words, by statistics of its structure (shares of
letters, digits and symbols, repetition, lengths) and by numeric metadata columns.  The
model has a weight and a short vector per feature; each pair of features adds the product
of their vectors.  All pairs together are half the difference between the square of the
vectors' sum and the sum of their squares, so scoring takes time linear in the features.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.text import BYTE_VALUES, documents, ranges, rolling_hash, ship_functions, text_chunks, word_bounds
from usagelens.sources.tables import table_path

_WORD_SLOTS = 1 << 16
#: A statistic between 0 and 1 is spread over the two nearest of these steps, so the model can bend along it.
_STEPS = 16
_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LOWER_CASE = np.where(_UPPER, _BYTES | 32, _BYTES).astype(np.uint8)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_LETTER = _UPPER | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES > 127)
_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
_STOP = np.isin(_BYTES, list(b".,;:!?"))
_CLASSES = [_LETTER, _UPPER, _DIGIT, _SPACE, _BYTES == 10, _STOP, ~(_LETTER | _DIGIT | _SPACE | _STOP)]
_N_STATISTICS = len(_CLASSES) + 5

Features = tuple[np.ndarray, np.ndarray, np.ndarray]


def _on_log_scale(values: np.ndarray) -> np.ndarray:
    """From 0 for nothing to 1 for 2**32 and more."""
    return np.clip(np.log2(1 + np.maximum(values, 0)) / 32, 0, 1)


def features(data: np.ndarray, offsets: np.ndarray, metadata: np.ndarray) -> Features:
    """Of each text: where its features begin, and all feature numbers and values.

    ``metadata`` has a row of numbers per text.  Words weigh by their count, scaled to
    length one over the text; every text, also an empty one, has statistics.
    """
    n = len(offsets) - 1
    starts, ends, first = word_bounds(data, offsets, ~(_LETTER | _DIGIT))
    owner = np.repeat(np.arange(n), np.diff(first))
    hashes = rolling_hash(BYTE_VALUES[_LOWER_CASE[data]])(starts, ends)
    keys, counts = np.unique(owner * _WORD_SLOTS + (hashes % np.uint64(_WORD_SLOTS)).astype(np.int64), return_counts=True)
    text = keys // _WORD_SLOTS
    norm = np.sqrt(np.bincount(text, counts.astype(float) ** 2, minlength=n))

    size, n_words = np.maximum(np.diff(offsets), 1), np.maximum(np.diff(first), 1)
    repeated = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    shares = [np.diff(np.append(0, np.cumsum(of[data]))[offsets]) / size for of in _CLASSES]
    shares += [np.bincount(owner[1:][repeated], minlength=n) / n_words, np.bincount(text, minlength=n) / n_words,
               np.clip(np.bincount(owner, ends - starts, minlength=n) / n_words / 32, 0, 1),
               _on_log_scale(np.diff(first)), _on_log_scale(size / (1 + shares[4] * size))]
    statistics = np.column_stack([*shares, _on_log_scale(metadata)]) * (_STEPS - 1)
    step = np.minimum(statistics.astype(np.int64), _STEPS - 2)
    beyond = statistics - step
    slot = _WORD_SLOTS + np.arange(statistics.shape[1]) * _STEPS + step

    fixed = 2 * statistics.shape[1]
    begins = np.append(0, np.cumsum(np.bincount(text, minlength=n) + fixed))
    ids, values = np.empty(begins[-1], dtype=np.int64), np.empty(begins[-1])
    at = ranges(begins[:-1], np.full(n, fixed))
    ids[at], values[at] = np.column_stack([slot, slot + 1]).ravel(), np.column_stack([1 - beyond, beyond]).ravel()
    at = ranges(begins[:-1] + fixed, np.diff(begins) - fixed)
    ids[at], values[at] = keys % _WORD_SLOTS, counts / norm[text]
    return begins, ids, values


@dataclass
class FactorizationMachine:
    """``weights`` has a row per feature: its own weight, then its vector."""

    bias: float
    weights: np.ndarray

    def terms(self, of: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log-odds of each text, the sum of its weighted rows, and the weighted rows."""
        begins, ids, values = of
        rows = self.weights[ids] * values[:, None]
        total = np.add.reduceat(rows, begins[:-1])
        squares = np.add.reduceat(rows[:, 1:] ** 2, begins[:-1])
        return self.bias + total[:, 0] + (total[:, 1:] ** 2 - squares).sum(axis=1) / 2, total, rows

    def score(self, of: Features) -> np.ndarray:
        """Chance of label 1 for each text."""
        return 1 / (1 + np.exp(-np.clip(self.terms(of)[0], -30, 30))) if len(of[0]) > 1 else np.zeros(0)


def _take(of: Features, rows: np.ndarray) -> Features:
    begins, ids, values = of
    sizes = np.diff(begins)[rows]
    at = ranges(begins[rows], sizes)
    return np.append(0, np.cumsum(sizes)), ids[at], values[at]


def fit(of: Features, labels: np.ndarray, n_metadata: int = 0, factors: int = 8, steps: int = 1000, batch: int = 256,
        rate: float = 0.02, penalty: float = 1e-5) -> FactorizationMachine:
    """Fit by stochastic gradients (Adam) on the logistic loss; the same rows give the same model.

    Without any labels every text scores about 0.5.
    """
    rng = np.random.default_rng(0)
    weights = rng.normal(0, 0.01, (_WORD_SLOTS + (_N_STATISTICS + n_metadata) * _STEPS, 1 + factors))
    weights[:, 0] = 0
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = FactorizationMachine(float(np.log(share / (1 - share))), weights)
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    left = np.zeros(0, dtype=np.int64)
    for step in range(1, steps + 1 if len(labels) else 1):
        if not len(left):
            left = rng.permutation(len(labels))
        rows, left = left[:batch], left[batch:]
        part = _take(of, rows)
        odds, total, weighted = model.terms(part)
        error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels[rows]) / len(rows)
        sizes = np.diff(part[0])
        slope = np.repeat(total, sizes, axis=0) - weighted
        slope[:, 0] = 1
        slope *= (part[2] * np.repeat(error, sizes))[:, None]
        gradient = np.column_stack([np.bincount(part[1], column, minlength=len(weights)) for column in slope.T])
        gradient += penalty * weights
        mean += 0.1 * (gradient - mean)
        spread += 0.001 * (gradient ** 2 - spread)
        weights -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
        model.bias -= rate * error.sum()
    return model


def _chunks(batch: pa.RecordBatch, n_metadata: int) -> Iterator[tuple[pa.RecordBatch, Features]]:
    """Rows of ``text``, metadata and more with their features."""
    for rows, data, offsets in text_chunks(batch):
        columns = [rows.column(1 + i).fill_null(0).to_numpy(zero_copy_only=False) for i in range(n_metadata)]
        yield rows, features(data, offsets, np.column_stack([np.zeros((len(rows), 0)), *columns]))


def _described(n_metadata: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, (begins, ids, values) in _chunks(batch, n_metadata):
                at = pa.array(begins, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [rows.column(1 + n_metadata), rows.column(2 + n_metadata), pa.ListArray.from_arrays(at, pa.array(ids, pa.int32())),
                     pa.ListArray.from_arrays(at, pa.array(values, pa.float32()))], names=["label", "text_key", "ids", "weights"])
    return describe


def _columns(metadata: Sequence[str]) -> list[Column]:
    return ["text", *(F.col(name).cast("double") for name in metadata)]


def train(labelled: DataFrame, label: str = "quality", metadata: Sequence[str] = (), sample_rows: int = 20_000) -> FactorizationMachine:
    """Learn from ``text``, the numeric ``metadata`` columns and the 0/1 column ``label``; null labels teach nothing.

    About ``sample_rows`` rows are used, picked by a hash of their text.  Only their features
    come to the driver, where the model is fitted.
    """
    ship_functions()
    labelled = labelled.where(F.col(label).isNotNull())
    part = min(1.0, sample_rows / max(labelled.count(), 1))
    key = F.xxhash64("text")
    sample = labelled.where(F.pmod(key, F.lit(1 << 30)) < part * (1 << 30)).select(
        *_columns(metadata), F.col(label).cast("double"), key).mapInArrow(
        _described(len(metadata)), "label double, text_key long, ids array<int>, weights array<float>").toArrow()
    sample = sample.sort_by([("text_key", "ascending"), ("label", "ascending")]).combine_chunks()
    if not len(sample):
        return fit((np.zeros(1, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0)), np.zeros(0), len(metadata))
    ids, values = sample["ids"].combine_chunks(), sample["weights"].combine_chunks()
    begins = np.append(0, np.cumsum(ids.value_lengths().to_numpy()))
    return fit((begins, ids.flatten().to_numpy(), values.flatten().to_numpy()), sample["label"].to_numpy(), len(metadata))


def score_quality(docs: DataFrame, model: FactorizationMachine, metadata: Sequence[str] = ()) -> DataFrame:
    """The chance that each text is good: ``doc_id``, ``text_key`` (a hash of the text) and ``score`` from 0 to 1.

    Whole texts are looked at; a null text counts as empty, null metadata as 0.  There is
    one row for each input row.
    """
    ship_functions()
    shared = docs.sparkSession.sparkContext.broadcast((model.bias, model.weights.astype(np.float32)))
    n_metadata = len(metadata)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, of in _chunks(batch, n_metadata):
                yield pa.RecordBatch.from_arrays(
                    [rows.column(1 + n_metadata), rows.column(2 + n_metadata), pa.array(FactorizationMachine(*shared.value).score(of))],
                    names=["doc_id", "text_key", "score"])

    return docs.select(*_columns(metadata), F.col("doc_id").cast("long"), F.xxhash64("text")).mapInArrow(
        score, "doc_id long, text_key long, score double")


def is_held_out() -> Column:
    """Marks the fifth of the documents, by a checksum of the id, that training leaves out; false for a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_job(spark: SparkSession, folder: str, least_score: float = 0.3) -> DataFrame:
    """Per document, its quality score, learned from the labelled documents that are not held out."""
    docs = documents(spark, folder)
    labels = spark.read.parquet(table_path(folder, "labels")).select("doc_id", "quality")
    model = train(docs.where(~is_held_out()).join(labels, "doc_id"), "quality", ["n_chars"])
    return score_quality(docs, model, ["n_chars"]).select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= least_score).cast("int").alias("predicted"))
