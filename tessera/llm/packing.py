"""Pack documents into fixed-length training sequences, as few as possible.

A document's ids, closed by a separator id, form one piece; only documents longer than a sequence
are cut.  Which sequence a piece goes to depends on nothing but its length, so the whole problem is
a histogram with one entry per length, however large the corpus is:

1. Workers encode the texts and number the pieces of equal length within each partition.
2. The driver packs the histogram.  *Dominance reduction* (Martello and Toth) first fixes sets that
   are at least as good as any other set holding their largest piece: a piece and its exact
   complement, or the largest companion where nothing else could fill the room better.  Best fit,
   from long to short, places the rest.  The plan says "pieces of length L ranked a to b go to
   sequences s, s+1, ... at offset o"; its size depends on the sequence length alone.
3. Each piece looks its rank up in the plan.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import stored, whole_texts
from tessera.llm.word_encoder import word_encoder

_PIECES = ("doc_id long, piece int, start long, length long, ids_crc32 long, part int, place long")
_PACKED = ("doc_id long, piece int, start long, length long, ids_crc32 long, "
           "sequence_id long, offset long")
_RANK_BITS = 48


class PackingPlan:
    """Where the pieces of each length go.  Build it with :func:`plan_packing`."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.sequences = 0
        self._runs: list[tuple[int, int, int, int, int]] = []
        self._placed = [0] * (capacity + 1)

    def new_sequences(self, count: int) -> int:
        first = self.sequences
        self.sequences += count
        return first

    def place(self, length: int, sequence: int, offset: int, bins: int, each: int) -> None:
        """Put ``each`` pieces of ``length`` into each of ``bins`` sequences from ``sequence`` on."""
        self._runs.append((length, self._placed[length], each, sequence, offset))
        self._placed[length] += bins * each

    def table(self) -> np.ndarray:
        """Rows of (key, first rank, pieces per sequence, first sequence, offset), sorted by key."""
        rows = sorted(((n << _RANK_BITS) | rank, rank, each, seq, at) for n, rank, each, seq, at in self._runs)
        return np.array(rows, dtype=np.int64).reshape(-1, 5)


def _smallest(left: list[int], without: int, how_many: int) -> list[int]:
    """The ``how_many`` shortest pieces left, not counting one piece of length ``without``."""
    found: list[int] = []
    for length, count in enumerate(left):
        found += [length] * min(count - (length == without), how_many - len(found))
        if len(found) == how_many:
            break
    return found


def _dominating_companion(left: list[int], length: int, capacity: int) -> int | None:
    """A companion that makes ``length`` as well packed as any other set could (0: none fits).

    None where no such companion is known and the choice is left to best fit.
    """
    room = capacity - length
    count = lambda n: left[n] - (n == length)
    if room == 0:
        return 0
    if count(room) > 0:
        return room
    shortest = _smallest(left, length, 3)
    if not shortest or shortest[0] > room:
        return 0
    largest = next(n for n in range(room, 0, -1) if count(n) > 0)
    if len(shortest) < 2 or shortest[0] + shortest[1] > room:
        return largest
    if len(shortest) == 3 and sum(shortest) <= room:
        return None
    pairs = (a + b for a in range(1, room) if count(a) > 0
             for b in range(min(a, room - a), 0, -1) if count(b) > (a == b))
    return largest if largest >= max(pairs, default=0) else None


def plan_packing(histogram: dict[int, int], capacity: int) -> PackingPlan:
    """Pack ``histogram`` (length to count) into sequences of ``capacity``."""
    plan = PackingPlan(capacity)
    left = [0] * (capacity + 1)
    for length, count in histogram.items():
        left[length] += count
    for length in range(capacity, 0, -1):
        while left[length]:
            other = _dominating_companion(left, length, capacity)
            if other is None:
                break
            bins = left[length] if other == 0 else (
                left[length] // 2 if other == length else min(left[length], left[other]))
            first = plan.new_sequences(bins)
            plan.place(length, first, 0, bins, 1)
            left[length] -= bins
            if other:
                plan.place(other, first, length, bins, 1)
                left[other] -= bins
    _best_fit(plan, left)
    return plan


def _best_fit(plan: PackingPlan, left: list[int]) -> None:
    """Best fit from long to short; sequences with equal room are handled as one group."""
    capacity = plan.capacity
    rooms: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
    for length in range(capacity, 0, -1):
        while left[length]:
            room = next((r for r in range(length, capacity) if rooms[r]), capacity)
            each = room // length
            if room == capacity:
                bins = max(1, left[length] // each)
                first = plan.new_sequences(bins)
            else:
                first, bins = rooms[room].pop()
            each = min(each, left[length])
            used = min(bins, left[length] // each)
            plan.place(length, first, capacity - room, used, each)
            left[length] -= used * each
            rooms[room - length * each].append((first, used))
            if bins > used:
                rooms[room].append((first + used, bins - used))


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, separator: int) -> DataFrame:
    """Encode each document, close it with ``separator`` and cut only what exceeds ``capacity``.

    ``place`` numbers the pieces of one length within their partition ``part``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        end = np.array([separator], dtype="<u4").tobytes()
        part, seen = TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encoder.encode(text.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at:at + 4 * capacity]
                    length = len(own) // 4
                    rows.append((doc_id, piece, at // 4, length, zlib.crc32(own), part, seen[length]))
                    seen[length] += 1
            if rows:
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
                names = [c.split()[0] for c in _PIECES.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return whole_texts(docs).mapInArrow(cut, _PIECES)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, separator: int = 0) -> DataFrame:
    """One row per piece with its ``sequence_id`` and ``offset``; offsets in a sequence leave no gap.

    A null or empty text is a piece holding the separator alone.  Repeated rows are packed as often
    as they occur.  An empty table gives no rows.  Other columns of ``docs`` are ignored.
    """
    pieces = stored(token_pieces(docs, tokenizer, capacity, separator), "pieces")
    counts = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_packing(histogram, capacity).table()
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rank = batch.column("rank").to_numpy()
            length = batch.column("length").to_numpy()
            _, first, each, sequence, offset = plan[
                np.searchsorted(plan[:, 0], (length << _RANK_BITS) | rank, side="right") - 1].T
            own = rank - first
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence + own // each), pa.array(offset + own % each * length)],
                [c.split()[0] for c in _PACKED.split(", ")])

    ranked = pieces.join(before, ["length", "part"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("place") + F.col("before")).alias("rank"))
    return ranked.mapInArrow(look_up, _PACKED)
