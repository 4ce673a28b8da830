"""Top-k, per group and overall.

Per-group top-k is a ``row_number`` window filtered to ``<= k``; Spark plans a
``WindowGroupLimit`` before the shuffle, so each map task forwards at most k
rows per group and a hot group costs no more than a cold one.  Overall top-k
is ``orderBy(...).limit(k)``, planned as ``TakeOrderedAndProject`` (a bounded
heap per task, no global sort).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column],
                    k: int, rank_col: str | None = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order_cols`` (a total order)."""
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    ranked = df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k)
    if rank_col:
        return ranked.withColumnRenamed("_rn", rank_col)
    return ranked.drop("_rn")


def top_k(df: DataFrame, order_cols: Sequence[Column], k: int, rank_col: str | None = None) -> DataFrame:
    """The first ``k`` rows overall under ``order_cols``; optionally numbered 1..k."""
    head = df.orderBy(*order_cols).limit(k)
    if rank_col:
        # At most k rows reach this window, so its single partition stays small.
        head = head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_cols)))
    return head
