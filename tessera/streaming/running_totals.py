"""Totals that a stream keeps up to date: each micro-batch adds its own counts to those of the one before.

A micro-batch reads the last totals only, not its predecessors' input, so it costs the same however long the stream has run.  Run
again after a failure, it starts from the same totals and replaces its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.files import SharedFile


def totals_path(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id}"


def add_to_totals(changes: DataFrame, keys: Sequence[str], counts: Sequence[str], root: str, batch_id: int) -> None:
    """Write the totals after ``batch_id``: those before it plus ``changes``."""
    spark = changes.sparkSession
    before = totals_path(root, batch_id - 1)
    if batch_id and SharedFile(spark, before).exists():
        changes = changes.unionByName(spark.read.schema(changes.schema).parquet(before))
    summed = changes.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in counts])
    summed.write.mode("overwrite").parquet(totals_path(root, batch_id))
    # Readers find the last finished totals by this file.
    SharedFile(spark, f"{root}/_latest").replace(str(batch_id))


def read_totals(spark, root: str) -> DataFrame:
    """The totals after the last finished micro-batch."""
    return spark.read.parquet(totals_path(root, int(SharedFile(spark, f"{root}/_latest").read())))
