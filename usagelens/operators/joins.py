"""Joins against small dimension tables, broadcast only behind a size check.

A dimension such as the file catalog (one row per landed file) grows with
time, not with the data, but nothing bounds it by construction.  The side is
counted first; at or below ``max_rows`` it is broadcast, so a hot key on the
large side (one file holding a third of the rows) never gathers in one
shuffle partition.  Above the bound the join falls back to a shuffle join,
where adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def join_dimension(large: DataFrame, small: DataFrame, on, how: str = "inner",
                   max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Join ``large`` with ``small``, broadcasting ``small`` only when it has at most ``max_rows`` rows."""
    if small.count() <= max_rows:
        return large.join(F.broadcast(small), on, how)
    return large.join(small, on, how)
