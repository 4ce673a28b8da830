"""Heavy hitters: keys that hold at least a given share of a total weight.

Each task keeps a weighted Misra-Gries summary of its rows: at most ``2 / tolerance``
counters while it reads and ``1 / tolerance`` at its end.  When there are more, the
weight of the first counter beyond the limit is taken off all of them and those that
reach zero go, so a key loses less than ``tolerance`` of the task's weight.  Adding up
the summaries of all tasks adds up their losses too, which keeps the bound for the
whole input.  Only summaries are shuffled, however many keys there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.session import checkpoint_root, ship_by_value


def _trim(counters: pa.Table, limit: int) -> tuple[pa.Table, int]:
    """At most ``limit`` counters, and the weight taken off each."""
    if len(counters) <= limit:
        return counters, 0
    heaviest = pc.select_k_unstable(counters["_weight"], limit + 1, sort_keys=[("", "descending")])
    cut = counters["_weight"].take(heaviest)[-1].as_py()
    left = counters.set_column(counters.schema.get_field_index("_weight"), "_weight", pc.subtract(counters["_weight"], cut))
    return left.filter(pc.greater(left["_weight"], 0)), cut


def _summarize(keys: list[str], limit: int):
    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters, total, lost = None, 0, 0
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            total += pc.sum(rows["_weight"]).as_py() or 0
            rows = pa.concat_tables([counters, rows]) if counters is not None else rows
            counters = rows.group_by(keys).aggregate([("_weight", "sum")]).rename_columns([*keys, "_weight"])
            if len(counters) > 2 * limit:
                counters, cut = _trim(counters, limit)
                lost += cut
        if counters is not None:
            counters, cut = _trim(counters, limit)
            none = pa.nulls(len(counters), pa.int64())
            yield from counters.append_column("_total", none).append_column("_lost", none).to_batches()
            yield pa.RecordBatch.from_arrays([*(pa.nulls(1, counters.schema.field(k).type) for k in keys),
                                              *(pa.array([v], pa.int64()) for v in (0, total, lost + cut))],
                                             names=[*keys, "_weight", "_total", "_lost"])
    return summarize


def heavy_hitters(rows: DataFrame, keys: list[str], weight: str, share: float, tolerance: float) -> DataFrame:
    """Keys with at least ``share`` of all ``weight``, and ``weight`` estimated for each, in one scan.

    Weights are positive integers; other rows are left out.  No key that has the share
    is missed, none below ``share - tolerance`` is returned, and an estimate is at most
    ``tolerance`` of the total below the true weight.  Where no task meets more keys than
    its summary holds, the result is exact.
    """
    ship_by_value(__name__)
    weighed = rows.select(*keys, F.col(weight).cast("long").alias("_weight")).where("_weight > 0")
    schema = ", ".join(f"`{name}` {kind}" for name, kind in [*weighed.dtypes, ("_total", "long"), ("_lost", "long")])
    checkpoint_root(rows.sparkSession)
    summaries = weighed.mapInArrow(_summarize(keys, -int(-1 // tolerance)), schema).checkpoint()
    whole = summaries.where("_total is not null").agg(F.sum("_total").alias("_total"), F.sum("_lost").alias("_lost"))
    return (summaries.where("_total is null").groupBy(*keys).agg(F.sum("_weight").alias("_weight"))
            .crossJoin(F.broadcast(whole))  # one row
            .where(F.col("_weight") + F.col("_lost") >= F.col("_total") * share)
            .select(*keys, F.col("_weight").alias(weight)))
