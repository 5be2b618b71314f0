"""Helpers shared by the corpus operators: whole texts, document order and durable intermediates."""

from __future__ import annotations

import gc
import os
import time
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import new_work_dir


def whole_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only ``doc_id`` and ``text``, with a null text read as the empty text."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared checkpoint folder and read it back.

    The written copy cuts the lineage, keeps results fixed when tasks are retried, and survives
    lost executors.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the files of shuffles whose results are stored.

    It deletes them once the driver has collected its garbage, which may otherwise be long after the next
    shuffle has filled the disks.  Frames that Python has dropped are let go by the driver's JVM a moment later, hence the
    wait and the second round.
    """
    for _ in range(2):
        gc.collect()
        time.sleep(0.5)
        spark.sparkContext._jvm.System.gc()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def range_bounds(docs: DataFrame, column: str, partitions: int) -> list[int]:
    """Ascending values that cut ``column`` into at most ``partitions`` ranges of similar row counts.

    Only that column is read; the list is as long as the number of partitions.
    """
    if partitions < 2:
        return []
    cuts = [i / partitions for i in range(1, partitions)]
    row = docs.agg(F.percentile_approx(column, cuts, 10_000).alias("cuts")).first()
    return sorted(set(row["cuts"] or []))


def range_number(column: str, bounds: list[int]) -> Column:
    """The number of the range that a value lies in: how many bounds are at or below it (null: 0)."""
    if not bounds:
        return F.lit(0)
    at_or_below = F.filter(F.array(*[F.lit(b).cast("long") for b in bounds]), lambda b: b <= F.col(column))
    return F.when(F.col(column).isNull(), F.lit(0)).otherwise(F.size(at_or_below))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_slices(text: str, limit: int = 1 << 20) -> Iterator[str]:
    """Cut a very long text at spaces so that working memory stays bounded; the spaces are dropped."""
    start = 0
    while len(text) - start > limit:
        cut = text.find(" ", start + limit)
        if cut < 0:
            break
        yield text[start:cut]
        start = cut + 1
    yield text[start:] if start else text
