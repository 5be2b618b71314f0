"""Entities compared by all of their metrics at once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.rollups import has_key
from tessera.session import shared_dir

METRICS = ("vigor", "power", "guard", "focus", "resolve", "agility")
#: Points that one task compares with each other.
BLOCK = 20_000
#: Points that a task keeps at hand to cut its own rows with.
WINDOW = 2_000


def metric_values(parsed: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """One row per non-null ``entity_id``: ``name`` (the smallest) and the largest value under each metric's name, null if there is none."""

    def largest(metric: str):
        return F.array_max(F.transform(F.filter("metrics", lambda m: m["name"] == metric), lambda m: m["value"])).alias(metric)

    return (parsed.select("entity_id", "name", *[largest(m) for m in metrics]).groupBy("entity_id")
            .agg(F.min("name").alias("name"), *[F.max(m).alias(m) for m in metrics], has_key("entity_id")).where("_keyed").drop("_keyed"))


def is_beaten(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """For each row of ``points`` whether a row of ``others`` is nowhere lower and somewhere higher."""
    beaten = np.zeros(len(points), dtype=bool)
    sums = others.sum(axis=1)
    for at in range(0, len(points), 1_000):
        some = points[at:at + 1_000]
        # Nowhere lower and a higher sum means higher somewhere.
        better = sums[None, :] > some.sum(axis=1)[:, None]
        for i in range(points.shape[1]):
            better &= others[None, :, i] >= some[:, None, i]
        beaten[at:at + 1_000] = better.any(axis=1)
    return beaten


def _matrix(rows: pa.RecordBatch | pa.Table, columns: Sequence[str]) -> np.ndarray:
    return np.column_stack([rows.column(c).to_numpy() for c in columns]).astype(np.int64)


def undominated_points(points: DataFrame, block: int = BLOCK) -> DataFrame:
    """The distinct rows of ``points`` (integer columns without nulls) that no other row beats.

    Each task first drops what its own best rows beat.  What is left is dealt into blocks of about ``block`` rows, and every pair of
    blocks is compared by a task of its own, so that no task holds all candidates however many there are.
    """
    columns = points.columns
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in points.schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros((0, len(columns)), dtype=np.int64)
        for batch in batches:
            own = _matrix(batch, columns)
            pool = np.concatenate([best, own])
            best = pool[np.argsort(-pool.sum(axis=1), kind="stable")[:WINDOW]]
            best = best[~is_beaten(best, best)]
            yield batch.filter(pa.array(~is_beaten(own, best)))

    shared_dir(points.sparkSession)
    left = points.distinct().mapInArrow(cut, schema).checkpoint()
    blocks = -(-left.count() // block) or 1
    number = F.pmod(F.xxhash64(*columns), F.lit(blocks)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    judged = left.withColumn("own", number).withColumn("other", every)
    judges = left.withColumn("other", number).withColumn("own", every)

    def beaten(keys, mine: pa.Table, others: pa.Table) -> pa.Table:
        mine = mine.select(columns)
        return mine.filter(pa.array(is_beaten(_matrix(mine, columns), _matrix(others, columns))))

    losers = judged.groupBy("own", "other").cogroup(judges.groupBy("own", "other")).applyInArrow(beaten, schema)
    return left.join(losers, columns, "left_anti")


def undominated_entities(parsed: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Entities that no other beats: none is at least as high in all ``metrics`` and higher in one.

    A missing value counts as 0; entities with equal values stay or go together.
    """
    shared_dir(parsed.sparkSession)
    entities = metric_values(parsed, metrics).fillna(0, list(metrics)).checkpoint()
    return entities.join(undominated_points(entities.select(*metrics)), list(metrics), "left_semi").select("entity_id", "name", *metrics)
