"""Top-k selection without a global sort.

``orderBy().limit(k)`` plans as ``TakeOrderedAndProject``: each partition keeps its k best rows
and one task merges them.  For k best rows *per group*, a plain window over the group would put a
hot group into one task, so candidates are first cut to k per (group, salt bucket) and only those
few rows are ranked per group.  The result is exact because a group's k best rows are among the
k best of each of its buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The k first rows in ``order`` (which must be a total order), numbered 1..k."""
    best = df.orderBy(*order).limit(k)
    # At most k rows reach this window, so its single partition is bounded by k.
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    salt_col: Column, buckets: int = 64, rank_col: str = "rank") -> DataFrame:
    """The k first rows of each group in ``order`` (a total order within a group), ranked 1..k.

    ``salt_col`` spreads one group over ``buckets`` sub-groups (for example a hash of the row's
    own key); the first pass ranks within each sub-group.
    """
    salted = df.withColumn("_bucket", F.pmod(salt_col, F.lit(buckets)))
    first = Window.partitionBy(*group, "_bucket").orderBy(*order)
    candidates = (salted.withColumn("_r", F.row_number().over(first))
                  .where(F.col("_r") <= k).drop("_r", "_bucket"))
    final = Window.partitionBy(*group).orderBy(*order)
    return (candidates.withColumn(rank_col, F.row_number().over(final).cast("int"))
            .where(F.col(rank_col) <= k))
