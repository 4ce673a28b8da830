"""As-of lookup: the first event strictly after each target time, per key.

Spark has no as-of join, and a window over all of a key's events would put a
hot key in one task.  The lookup is split by day instead:

1. same day: targets and the key's distinct event times of that day are
   unioned and ordered by time, latest first; a running ``min`` over the rows
   before each target gives the earliest later event.  A window partition is
   one key-day; targets keep all their columns on the way.
2. later days: each key-day's first event time, then a running ``min`` over
   the key's later days (one row per key-day, so a partition grows with the
   number of days, not with rows).

The two results are joined on ``(key, day)`` and the same-day answer wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def next_event_after(targets: DataFrame, events: DataFrame, keys: Sequence[str],
                     target_ts: str, out_col: str = "next_ts",
                     day_col: str = "day", event_ts: str = "ts") -> DataFrame:
    """Add ``out_col``: the earliest ``events.event_ts`` later than ``target_ts``, same keys, any day.

    ``targets`` must carry ``keys``, ``day_col`` and ``target_ts``; ``events``
    must carry ``keys``, ``day_col`` and ``event_ts``.  Null when no later
    event exists.
    """
    keys = list(keys)
    ev = events.select(*keys, day_col, F.col(event_ts).alias("_ev")).distinct()
    merged = (targets.withColumns({"_t": F.col(target_ts), "_target": F.lit(True)})
              .unionByName(ev.withColumn("_t", F.col("_ev")), allowMissingColumns=True))
    # Of equal times the target comes first, latest time first: its own instant is not "later".
    before = (Window.partitionBy(*keys, day_col).orderBy(F.desc("_t"), F.desc("_target"))
              .rowsBetween(Window.unboundedPreceding, -1))
    same_day = merged.withColumn("_same", F.min("_ev").over(before)).where("_target")

    days = (ev.groupBy(*keys, day_col).agg(F.min("_ev").alias("_first"))
            .unionByName(targets.select(*keys, day_col).distinct(), allowMissingColumns=True)
            .groupBy(*keys, day_col).agg(F.min("_first").alias("_first")))
    later = (Window.partitionBy(*keys).orderBy(F.desc(day_col))
             .rowsBetween(Window.unboundedPreceding, -1))
    later_days = days.select(*keys, day_col, F.min("_first").over(later).alias("_later"))
    return (same_day.join(later_days, [*keys, day_col], "left")
            .select(*targets.columns, F.coalesce("_same", "_later").alias(out_col)))
