"""Column functions for long arrays inside a row, in close to linear time."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_RUN = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` uses it for each element of an array."""
    return F.transform(F.array(value), lambda v: body(v))[0]


def runs_of(items: Column) -> Column:
    """An array cut into arrays of 128 elements."""
    firsts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(_RUN))
    return F.transform(firsts, lambda first: F.slice(items, first, F.lit(_RUN)))


def starts_of(lengths: Column) -> Column:
    """Where each of some pieces begins that follow one another, given their lengths as int.

    Appending to an array copies it, so running totals are built for short runs, after
    those of whole runs.
    """
    def totals(values: Column, begin: Column) -> Column:
        return F.aggregate(values, F.array(begin), lambda done, n: F.concat(done, F.array(F.element_at(done, -1) + n)))

    whole = lambda run: F.aggregate(run, F.lit(0), lambda total, n: total + n)
    return let(runs_of(lengths), lambda runs: F.flatten(F.zip_with(
        runs, F.slice(totals(F.transform(runs, whole), F.lit(0)), F.lit(1), F.size(runs)),
        lambda run, begin: F.slice(totals(run, begin), F.lit(1), F.size(run)))))


def overlaps(spans: Column, start: Column, end: Column) -> Column:
    """Whether ``start`` to ``end`` touches any of ``spans``, which are sorted and apart from each other.

    Halves the array to find the last span that starts before ``end``.
    """
    def halve(range_: Column, _: Column) -> Column:
        middle = F.shiftright(range_["low"] + range_["high"], 1)
        left = F.get(spans, middle)["start"] < end
        return F.struct(F.when(left, middle).otherwise(range_["low"]).alias("low"),
                        F.when(left, range_["high"]).otherwise(middle).alias("high"))

    steps = F.sequence(F.lit(1), F.ceil(F.log2(F.size(spans) + F.lit(2))).cast("int"))
    bounds = F.struct(F.lit(-1).alias("low"), F.size(spans).alias("high"))
    last = F.aggregate(steps, bounds, halve, lambda range_: range_["low"])
    return (F.size(spans) > 0) & let(last, lambda i: (i >= 0) & (F.get(spans, i)["end"] > start))


def cut_out(text: Column, spans: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of each piece of a text at ``spans`` of ``start`` and ``length``, which are sorted.

    Finding a place in a text means going through it, so first the stretch of each run of
    spans is cut out, then the pieces from that.
    """
    def pieces(run: Column) -> Column:
        begin, last = run[0]["start"], F.element_at(run, -1)
        stretch = F.substr(text, begin + 1, last["start"] + last["length"] - begin)
        return let(stretch, lambda part: F.transform(run, lambda s: use(F.substr(part, s["start"] - begin + 1, s["length"]))))

    return F.flatten(F.transform(F.filter(runs_of(spans), lambda run: F.size(run) > 0), pieces))
