"""Consecutive numbering in a total order without funnelling rows through one task.

A global ``row_number()`` window runs in a single task.  Instead rows are range-partitioned on
the order (Spark samples balanced bounds, so a hot timestamp still spreads across partitions
because the order ends in a unique key), sorted within each partition, and given
``monotonically_increasing_id`` -- whose low 33 bits are the row's index within its partition.
A tiny table of per-partition counts, prefix-summed, gives each partition its starting number.
The count table has one row per partition, so broadcasting it is bounded by the partition count.

The partitioned rows are checkpointed (to the session's ``spark.checkpoint.dir``) before they
are counted: re-planning the range shuffle for the counting branch could sample other bounds,
and a checkpoint also makes the numbering survive a lost executor without being recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import shared_dir

_LOW_BITS = 33


def consecutive_ids(df: DataFrame, order: Sequence[Column], out: str = "n",
                    start: Column | int = 0, partitions: int | None = None) -> DataFrame:
    """Add ``out`` = ``start`` + 1, 2, 3, ... following ``order``, which must be a total order."""
    if partitions is None:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shared_dir(df.sparkSession)
    ranged = (df.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("bigint"), _LOW_BITS))
              .checkpoint(eager=True))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    base = start if isinstance(start, Column) else F.lit(start)
    return (ranged.join(F.broadcast(offsets), "_pid")
            .withColumn(out, (base + F.col("_offset") + F.col("_local") + 1).cast("bigint"))
            .drop("_pid", "_local", "_offset"))
