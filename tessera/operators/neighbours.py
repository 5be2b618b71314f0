"""The exact nearest neighbours of every entity by its metrics.

Space is cut into boxes that hold about ``CELL`` different points each.  Every point first looks for neighbours in its own box; the
distance of the last one found then tells which other boxes can hold closer ones, and only those are searched.  Equal points are
searched once: of each point only the few smallest ids can be among anyone's neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.metric_space import METRICS, metric_values
from tessera.operators.topk import top_k_per_group
from tessera.session import shared_dir

CELL = 2_000
#: Points that the boxes are laid out by, at most; the layout changes the speed, not the result.
LAYOUT_POINTS = 100_000
#: Searches of one box that one task makes.
SEARCHES = 20_000
#: Distances that are worked out together.
TOGETHER = 200_000


def boxes(points: np.ndarray, size: int) -> np.ndarray:
    """Boxes that fill space without overlap, each with at most ``size`` of the different integer ``points``: lowest and highest corners."""
    free = np.full(points.shape[1], np.inf)
    waiting, done = [(points, -free, free)], []
    while waiting:
        own, low, high = waiting.pop()
        if len(own) <= size:
            done.append((low, high))
            continue
        axis = int(np.argmax(np.ptp(own, axis=0)))
        values = own[:, axis]
        cut = max(np.partition(values, len(own) // 2)[len(own) // 2], values[values > values.min()].min())
        below, above = high.copy(), low.copy()
        below[axis], above[axis] = cut - 1, cut
        waiting += [(own[values < cut], low, below), (own[values >= cut], above, high)]
    return np.array(done)


def squared_distances(points: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """From each point to each box; 0 for the one box that holds it."""
    total = np.zeros((len(points), len(cells)))
    for axis in range(points.shape[1]):
        at = points[:, axis, None]
        total += np.maximum(0, np.maximum(cells[None, :, 0, axis] - at, at - cells[None, :, 1, axis])) ** 2
    return total


def nearest(queries: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int, within: np.ndarray | None = None) -> pa.ListArray:
    """For each query the ``k`` nearest points, equal distances by smaller id; ``within`` holds squared distances beyond which nothing counts."""
    order = np.argsort(ids)
    axes, ids = np.ascontiguousarray(points[order].T), ids[order]
    found = [(np.zeros(0, dtype=np.int64), np.zeros(0), np.zeros(0, dtype=np.int64))]
    step = max(1, TOGETHER // max(1, len(ids)))
    for at in range(0, len(queries), step):
        own = queries[at:at + step]
        squared = np.zeros((len(own), len(ids)))
        for axis, values in enumerate(axes):
            apart = own[:, axis, None] - values
            apart *= apart
            squared += apart
        if within is not None:
            limit = within[at:at + step, None]
        else:
            limit = np.partition(squared, k - 1, axis=1)[:, k - 1:k] if len(ids) > k else np.inf
        row, point = np.nonzero(squared <= limit)
        near = squared[row, point]
        # Points are in the order of their ids, and this keeps it where distances are equal.
        order = np.lexsort((near, row))
        row, point, near = row[order], point[order], near[order]
        best = np.arange(len(row)) - np.searchsorted(row, row) < k
        found.append((row[best] + at, near[best], ids[point[best]]))
    row, near, neighbour = (np.concatenate(x) for x in zip(*found))
    bounds = np.searchsorted(row, np.arange(len(queries) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.StructArray.from_arrays([pa.array(near), pa.array(neighbour, pa.int64())], ["squared", "id"]))


def nearest_neighbours(points: DataFrame, k: int, cell: int = CELL) -> DataFrame:
    """``id``, ``rank`` (from 1), ``neighbour`` and ``distance`` for the ``k`` nearest others of each row of ``points``.

    ``points`` has a unique ``id`` and integer columns without nulls.  Rows with equal points are neighbours at distance 0.  Distances
    are exact for differences up to 30 million.
    """
    spark, axes = points.sparkSession, [c for c in points.columns if c != "id"]
    shared_dir(spark)
    point_type = ", ".join(f"`{a}` {points.schema[a].dataType.simpleString()}" for a in axes)

    def matrix(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
        return np.column_stack([rows.column(a).to_numpy() for a in axes]).astype(np.float64)

    # A row is not its own neighbour, so one more is kept.
    few = top_k_per_group(points, axes, [F.col("id")], k + 1, F.xxhash64("id")).select("id", *axes).checkpoint()
    different = few.select(*axes).distinct()
    layout = different.orderBy(F.xxhash64(*axes), *axes).limit(LAYOUT_POINTS).toArrow()
    if not layout.num_rows:
        return spark.createDataFrame([], "id long, rank int, neighbour long, distance double")
    cells = boxes(matrix(layout), max(1, cell * layout.num_rows // different.count()))
    shared = spark.sparkContext.broadcast(cells)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                yield part.append_column("cell", pa.array(squared_distances(matrix(part), shared.value).argmin(axis=1), pa.int32()))

    def search_own(rows: pa.Table) -> pa.Table:
        all_points = matrix(rows)
        _, first = np.unique(all_points, axis=0, return_index=True)
        found = nearest(all_points[first], all_points, rows.column("id").to_numpy(), k + 1)
        return rows.take(pa.array(first)).select(axes).append_column("near", found)

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                count, near = part.column("near").value_lengths().to_numpy(), part.column("near").flatten().field("squared").to_numpy()
                limit = np.where(count > k, near[np.cumsum(count) - 1], np.inf)
                away = squared_distances(matrix(part), shared.value)
                row, other = np.nonzero((away > 0) & (away <= limit[:, None]))
                yield (part.select(axes).take(pa.array(row)).append_column("within", pa.array(limit[row]))
                       .append_column("cell", pa.array(other, pa.int32())))

    def search_other(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = nearest(matrix(queries), matrix(rows), rows.column("id").to_numpy(), k + 1, queries.column("within").to_numpy())
        return queries.select(axes).append_column("near", found).filter(pc.greater(found.value_lengths(), 0))

    near_type = f"{point_type}, near array<struct<squared:double,id:bigint>>"
    placed = few.mapInArrow(place, f"id long, {point_type}, cell int")
    own = placed.groupBy("cell").applyInArrow(search_own, near_type).checkpoint()
    queries = own.mapInArrow(reach, f"{point_type}, within double, cell int")
    # A box that very many points search is copied to several tasks.
    tasks = queries.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / SEARCHES).cast("int").alias("tasks"))
    dealt = queries.join(tasks, "cell").select("cell", F.pmod(F.xxhash64(*axes), "tasks").cast("int").alias("task"), "within", *axes)
    copies = placed.join(tasks, "cell").select(
        F.col("cell").alias("other"), F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)).alias("copy"), "id", *[F.col(a).alias(a) for a in axes])
    other = dealt.groupBy("cell", "task").cogroup(copies.groupBy("other", "copy")).applyInArrow(search_other, near_type)
    best = own.unionByName(other).groupBy(*axes).agg(F.slice(F.array_sort(F.flatten(F.collect_list("near"))), 1, k + 1).alias("near"))
    others = F.slice(F.filter("near", lambda n: n["id"] != F.col("id")), 1, k)
    return points.join(best, axes).select("id", F.posexplode(others).alias("at", "n")).select(
        "id", (F.col("at") + 1).alias("rank"), F.col("n.id").alias("neighbour"), F.sqrt("n.squared").alias("distance"))


def similar_entities(parsed: DataFrame, metrics: Sequence[str] = METRICS, k: int = 5) -> DataFrame:
    """The ``k`` entities with the most similar metrics for each entity that has a value in all of them."""
    shared_dir(parsed.sparkSession)
    points = metric_values(parsed, metrics).dropna(subset=list(metrics)).select(F.col("entity_id").alias("id"), *metrics).checkpoint()
    return nearest_neighbours(points, k).select(F.col("id").alias("entity_id"), "rank", F.col("neighbour").alias("similar_id"), "distance")
