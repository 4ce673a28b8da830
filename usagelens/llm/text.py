"""Shared pieces of the text operators: table access and byte-level word arrays.

Word and window hashes are computed for a whole Arrow batch at once with numpy,
straight on the UTF-8 bytes, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.session import checkpoint_root
from usagelens.sources.tables import table_path

#: ASCII whitespace, as a byte table: space and the controls from tab to carriage return.
IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])

#: Text bytes handled at a time inside a task; a longer document is handled alone.
CHUNK_BYTES = 4 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def ship_functions() -> None:
    """Send this package's functions to Python workers by value, so executors need no copy of it."""
    import usagelens.llm

    cloudpickle.register_pickle_by_value(usagelens.llm)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only.  ``lower`` does just that where every character is ASCII."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, upper, upper.lower()))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


#: An unrelated 64-bit value for each byte.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))

_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; the longest table so far is kept."""
    table = _POWERS.get(base)
    if table is None or len(table) < n:
        table = np.ones(max(n, CHUNK_BYTES + 2), dtype=np.uint64)
        filled = 1
        while filled < len(table):
            more = min(filled, len(table) - filled)
            table[filled:filled + more] = table[:more] * np.uint64(pow(base, filled, 1 << 64))
            filled += more
        _POWERS[base] = table
    return table[:n]


def rolling_hash(values: np.ndarray):
    """A function giving the polynomial hash of ``values[start:end]`` for arrays of bounds.

    The hash of a slice depends on its values only, not on where it stands.
    """
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers(_MULTIPLIER, len(values)), out=sums[1:])

    def between(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((sums[end] - sums[start]) * _powers(_INVERSE, len(values) + 1)[start])

    return between


def word_bounds(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray) -> tuple[np.ndarray, ...]:
    """Byte bounds of all words and, per document, the index of its first word.

    ``offsets`` has one entry more than there are documents; words end where a
    document ends.
    """
    padded = np.zeros(len(data) + 2, dtype=bool)
    padded[1:-1] = ~separator[data]
    word = padded[1:-1]
    begins, stops = word & ~padded[:-2], word & ~padded[2:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    begins[inner] |= word[inner]
    stops[inner - 1] |= word[inner - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets)


def text_chunks(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Split a batch into runs of rows with at most CHUNK_BYTES of text each.

    Gives the rows, their text bytes and the offsets of each text in them.
    """
    texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, side="right")) - 1)
        last = min(last, len(texts))
        yield (batch.slice(first, last - first), data[offsets[first]:offsets[last]],
               offsets[first:last + 1] - offsets[first])
        first = last


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``start .. start+length-1`` for each pair."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)
