"""Exact top-k per group without sending a whole group to one task.

Candidates are first ranked inside ``(group, spread bucket)`` partitions, where the bucket
is a hash of the ranked item; only the best ``k`` of each bucket survive. The global top-k
of a group is always among those survivors, so the final ranking runs over at most
``k * buckets`` rows per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def top_k(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
          item_col: str, rank_col: str = "rank", spread: int = 64) -> DataFrame:
    """Keep the ``k`` best rows of each group by ``order`` (which must be a total order,
    ties broken inside it) and number them ``1..k`` in ``rank_col``."""
    bucket = F.pmod(F.xxhash64(F.col(item_col)), F.lit(spread))
    local = Window.partitionBy(*group_cols, bucket).orderBy(*order)
    survivors = (df.withColumn("_r", F.row_number().over(local))
                 .where(F.col("_r") <= k).drop("_r"))
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return (survivors.withColumn(rank_col, F.row_number().over(final))
            .where(F.col(rank_col) <= k))
