"""Approximate distinct counts that are exact for small groups.

HyperLogLog++ (``approx_count_distinct``) keeps a fixed-size sketch per group, so memory does
not grow with the number of distinct values.  Its relative error is small but a count under a
few hundred can still be off by one, so groups whose estimate is below a threshold are counted
exactly in a second pass restricted to those groups.  Small groups are cheap to count exactly:
partial aggregation collapses them to their few distinct values before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_by(df: DataFrame, group: Sequence[str], value: str, out: str,
                       rsd: float = 0.01, exact_below: int = 100) -> DataFrame:
    """Per group, an estimate of the distinct non-null ``value`` count as a double.

    Groups whose estimate is under ``2 * exact_below`` (a wide margin over the sketch error) are
    replaced by their exact count, so every group with fewer than ``exact_below`` distinct values
    is exact.
    """
    group = list(group)
    estimate = df.groupBy(*group).agg(F.approx_count_distinct(value, rsd).alias("_est"))
    small = estimate.where(F.col("_est") < 2 * exact_below).select(*group)
    pairs = (df.where(F.col(value).isNotNull()).select(*group, value)
             .join(small, on=[df[g].eqNullSafe(small[g]) for g in group], how="left_semi"))
    exact = pairs.distinct().groupBy(*group).agg(F.count(F.lit(1)).alias("_exact"))
    joined = estimate.join(exact, on=[estimate[g].eqNullSafe(exact[g]) for g in group], how="left")
    return joined.select(*[estimate[g] for g in group],
                         F.coalesce(F.col("_exact"), F.col("_est")).cast("double").alias(out))
