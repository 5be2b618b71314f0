"""Remove passages that an earlier document already holds, exact to the byte.

A byte goes if any window of ``WINDOW`` bytes that covers it also starts in a document with a smaller
id.  Finding the equal windows is a suffix sort, cut down to the suffixes that matter and spread out:

* In each window the eight-byte string that comes first in a scrambled order is its *anchor*.  Equal
  windows have equal anchors, and neighbouring windows mostly share theirs, so one suffix for about
  twenty windows stands for all of them.  It travels with the bytes of its windows.
* *Sampled splitters* cut the suffixes into ranges by their leading eight bytes.  A range border never
  separates equal leading bytes, so equal strings meet in one range.  Where a leading string is so frequent that it
  would overload its range, its windows are compared one by one and in two rounds: first those that come from the same
  input partition, then what is left of all of them.  So no task meets more copies of a passage than one partition holds, or
  than there are partitions.
* Each range is sorted by a *multikey* sort, eight bytes at a time, which drops a string as soon as no
  other is equal so far.  First whole stretches are compared; only where stretches around the
  same anchor differ are their windows compared one by one.

All strings are compared in full; hashes only choose anchors and places.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tessera.llm.common import release_shuffles, stored

WINDOW = 50
GRAM = 8
ANCHORS = WINDOW - GRAM + 1
#: Whatever 50 bytes around an anchor two texts share, they share one of these sides of it.
RIGHT, LEFT = 29, 21
SLICE = 1 << 18
FLUSH = 150_000
RANGE_BYTES = 4 << 20
SAMPLED_TEXTS = 2_000
_REMOVED = "doc_id long, version long, starts array<long>, stops array<long>, range int, packed binary"
_RESULT = [StructField(n, LongType()) for n in ("n_bytes", "n_removed", "n_spans")] + [
    StructField(n, StringType()) for n in ("kept_sha256", "kept")]


class Stretches:
    """Runs of consecutive windows with one anchor: their bytes, and where they come from."""

    FIELDS = (("doc", np.int64), ("version", np.int64), ("start", np.int64),
              ("length", np.uint8), ("anchor", np.uint8))

    def __init__(self, data: np.ndarray, **fields: np.ndarray):
        self.data = data
        self.doc, self.version, self.start, self.length, self.anchor = (fields[n] for n, _ in self.FIELDS)
        self.at = np.cumsum(self.length, dtype=np.int64) - self.length

    def take(self, rows: np.ndarray) -> Stretches:
        length = self.length[rows]
        total = np.cumsum(length, dtype=np.int64)
        places = np.repeat(self.at[rows] - (total - length), length) + np.arange(total[-1] if len(total) else 0)
        return Stretches(self.data[places], **{n: getattr(self, n)[rows] for n, _ in self.FIELDS})

    def pack(self) -> bytes:
        head = [np.array([len(self.doc)], dtype=np.int64).tobytes()]
        head += [np.diff(getattr(self, n), prepend=t(0)).astype(t).tobytes() for n, t in self.FIELDS]
        return zstandard.ZstdCompressor(level=3).compress(b"".join([*head, self.data.tobytes()]))

    @classmethod
    def unpack(cls, packed: bytes) -> Stretches:
        raw = zstandard.ZstdDecompressor().decompress(packed)
        count, at, fields = int(np.frombuffer(raw, np.int64, 1)[0]), 8, {}
        for name, kind in cls.FIELDS:
            fields[name] = np.cumsum(np.frombuffer(raw, kind, count, at), dtype=kind)
            at += fields[name].nbytes
        return cls(np.frombuffer(raw, np.uint8, offset=at), **fields)

    @classmethod
    def join(cls, parts: list[Stretches]) -> Stretches:
        return cls(np.concatenate([p.data for p in parts]),
                   **{n: np.concatenate([getattr(p, n) for p in parts]) for n, _ in cls.FIELDS})


def leading_words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number that sorts like them; zeros after the end.

    The numbers overlap in memory and take no more of it than ``data``.
    """
    return np.ndarray(len(data), dtype=">u8", buffer=np.append(data, np.zeros(GRAM, dtype=np.uint8)), strides=(1,))


def equal_groups(count: int, words: int, word: Callable[[int, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Multikey sort: the items that equal another one in all ``words``, and the number of their group.

    ``word(k, items)`` gives the k-th word of ``items``.
    """
    items, group = np.arange(count), np.zeros(count, dtype=np.int64)
    for k in range(words):
        if not len(items):
            break
        own = word(k, items).astype(np.uint64, copy=False)
        order = np.lexsort((own, group)) if k else np.argsort(own)
        items, group, own = items[order], group[order], own[order]
        new = np.ones(len(items) + 1, dtype=bool)
        new[1:-1] = (group[1:] != group[:-1]) | (own[1:] != own[:-1])
        shared = ~(new[:-1] & new[1:])
        group = np.cumsum(new[:-1])[shared]
        items = items[shared]
    return items, group


def first_doc(items: np.ndarray, group: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For items sorted by group: the smallest document of each item's group."""
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    return np.repeat(np.minimum.reduceat(doc[items], starts), np.diff(starts, append=len(items)))


def stretches_of(data: np.ndarray, offsets: np.ndarray, docs: np.ndarray, versions: np.ndarray) -> Iterator[Stretches]:
    """Cut the windows of consecutive texts into stretches with one anchor each."""
    bounds = offsets - offsets[0]
    data = data[offsets[0]:offsets[-1]]
    for begin in range(0, max(0, len(data) - WINDOW + 1), SLICE):
        own = data[begin:begin + SLICE + WINDOW - 1]
        scrambled = leading_words(own)[:len(own) - GRAM + 1] * np.uint64(0x9E3779B97F4A7C15)
        scrambled ^= scrambled >> np.uint64(29)
        scrambled *= np.uint64(0xBF58476D1CE4E5B9)
        lowest = (scrambled & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(scrambled), dtype=np.uint64)
        reach = 1
        while reach < ANCHORS:
            step = min(reach, ANCHORS - reach)
            lowest = np.minimum(lowest[:-step], lowest[step:])
            reach += step
        anchor = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)
        # Windows that would reach into the next text belong to none.
        first, last = np.searchsorted(bounds, (begin, begin + len(anchor)), side="right")
        for end in bounds[max(first - 1, 0):last + 1 if last < len(bounds) else last]:
            anchor[max(0, end - WINDOW + 1 - begin):max(0, end - begin)] = -1
        if last < len(bounds):
            for end in bounds[last:np.searchsorted(bounds, begin + len(anchor) + WINDOW, side="right")]:
                anchor[max(0, end - WINDOW + 1 - begin):] = -1
        starts = np.flatnonzero(np.diff(anchor, prepend=-2))
        ends = np.append(starts[1:], len(anchor))
        real = anchor[starts] >= 0
        starts, ends = starts[real], ends[real]
        if not len(starts):
            continue
        text = np.searchsorted(bounds, starts + begin, side="right") - 1
        length = (ends - starts + WINDOW - 1).astype(np.uint8)
        total = np.cumsum(length, dtype=np.int64)
        places = np.repeat(starts - (total - length), length) + np.arange(total[-1])
        yield Stretches(own[places], doc=docs[text], version=versions[text], start=starts + begin - bounds[text],
                        length=length, anchor=(anchor[starts] - starts).astype(np.uint8))


def single_windows(stretches: Stretches) -> Stretches:
    """The same windows, each as a stretch of its own."""
    count = stretches.length.astype(np.int64) - WINDOW + 1
    row = np.repeat(np.arange(len(count)), count)
    step = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    places = (stretches.at[row] + step)[:, None] + np.arange(WINDOW)
    return Stretches(stretches.data[places].reshape(-1), doc=stretches.doc[row], version=stretches.version[row],
                     start=stretches.start[row] + step, length=np.full(len(row), WINDOW, dtype=np.uint8),
                     anchor=(stretches.anchor[row] - step).astype(np.int64).clip(0).astype(np.uint8))


def repeated_spans(own: Stretches) -> Iterator[tuple[np.ndarray, ...]]:
    """(doc, version, start, stop) of all windows that a smaller document also holds."""
    words = leading_words(own.data)
    inside = lambda k, rows: own.at[rows] + np.minimum(8 * k, own.length[rows].astype(np.int64) - GRAM)
    # Whole stretches.  The first word also tells lengths and anchors apart.
    rows, group = equal_groups(len(own.doc), 2 + -(-(WINDOW + ANCHORS) // GRAM), lambda k, rows: words[inside(k - 1, rows)]
                               if k else own.length[rows].astype(np.uint64) << np.uint64(56) ^ words[own.at[rows] + own.anchor[rows]])
    alive = np.ones(len(own.doc), dtype=bool)
    if len(rows):
        gone = rows[own.doc[rows] > first_doc(rows, group, own.doc)]
        yield own.doc[gone], own.version[gone], own.start[gone], own.start[gone] + own.length[gone]
        alive[gone] = False
    # Stretches that agree with another document's on one side of the anchor may share some windows.
    left = np.flatnonzero(alive)
    at, right_room = own.at[left] + own.anchor[left], own.length[left].astype(np.int64) - own.anchor[left]
    unclear = np.zeros(len(left), dtype=bool)
    for fits, shift, reach in ((right_room >= RIGHT, 0, RIGHT), (own.anchor[left] >= LEFT, -LEFT, LEFT + GRAM)):
        chosen = np.flatnonzero(fits)
        steps = [0, 8, 16, reach - GRAM]
        rows, group = equal_groups(len(chosen), len(steps), lambda k, r: words[at[chosen[r]] + shift + steps[k]])
        if len(rows):
            doc = own.doc[left[chosen]]
            starts = np.flatnonzero(np.diff(group, prepend=-1))
            mixed = np.minimum.reduceat(doc[rows], starts) < np.maximum.reduceat(doc[rows], starts)
            unclear[chosen[rows[np.repeat(mixed, np.diff(starts, append=len(rows)))]]] = True
    left = left[unclear]
    if not len(left):
        return
    count = own.length[left].astype(np.int64) - WINDOW + 1
    row = np.repeat(left, count)
    step = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    at = own.at[row] + step
    steps = [0, 16, 32, 42, 8, 24, 40]
    rows, group = equal_groups(len(row), len(steps), lambda k, r: words[at[r] + steps[k]])
    if not len(rows):
        return
    gone = np.sort(rows[own.doc[row[rows]] > first_doc(rows, group, own.doc[row])])
    if len(gone):
        joined = (np.diff(gone) == 1) & (row[gone[1:]] == row[gone[:-1]])
        first, last = gone[np.append(True, ~joined)], gone[np.append(~joined, True)]
        source = row[first]
        yield own.doc[source], own.version[source], own.start[source] + step[first], own.start[source] + step[last] + WINDOW


def split_repeated(windows: Stretches) -> tuple[tuple[np.ndarray, ...], Stretches]:
    """(doc, version, start, stop) of single windows that a smaller document also holds, side by side ones joined, and the others."""
    words, steps = leading_words(windows.data), [0, 16, 32, 42, 8, 24, 40]
    rows, group = equal_groups(len(windows.doc), len(steps), lambda k, r: words[windows.at[r] + steps[k]])
    gone = np.zeros(len(windows.doc), dtype=bool)
    if len(rows):
        gone[rows[windows.doc[rows] > first_doc(rows, group, windows.doc)]] = True
    order = np.flatnonzero(gone)
    order = order[np.lexsort((windows.start[order], windows.version[order], windows.doc[order]))]
    doc, version, start = windows.doc[order], windows.version[order], windows.start[order]
    apart = (np.diff(start) > 1) | (np.diff(start) < 0) | (np.diff(doc) != 0) | (np.diff(version) != 0)
    first, last = (order[np.append(True, apart)], order[np.append(apart, True)]) if len(order) else (order, order)
    return (windows.doc[first], windows.version[first], windows.start[first], windows.start[last] + WINDOW), windows.take(np.flatnonzero(~gone))


def _content(windows: Stretches) -> np.ndarray:
    """A number for each single window that equal ones share."""
    words = leading_words(windows.data)
    content = words[windows.at] ^ words[windows.at + 21] * np.uint64(3) ^ words[windows.at + 42] * np.uint64(5)
    return content * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)


def _dealt(own: Stretches, target: np.ndarray, chosen: np.ndarray | None = None) -> tuple[list[int], list[bytes]]:
    """The ranges that stretches, or the chosen ones of them, go to, and what goes there."""
    order = np.argsort(target, kind="stable")
    if chosen is not None:
        order = order[chosen[order]]
    used, starts = np.unique(target[order], return_index=True)
    return used.tolist(), [own.take(rows).pack() for rows in np.split(order, starts[1:])] if len(used) else []


def _removed_rows(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """One row for each document with removed stretches."""
    doc, version, start, stop = (np.concatenate(x) for x in zip(*found))
    doc, version, start, stop = (x[np.lexsort((version, doc))] for x in (doc, version, start, stop))
    first = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (version[1:] != version[:-1]))) if len(doc) else np.zeros(0, dtype=int)
    bounds = pa.array(np.append(first, len(doc)), pa.int32())
    return pa.RecordBatch.from_arrays(
        [pa.array(doc[first]), pa.array(version[first]), pa.ListArray.from_arrays(bounds, pa.array(start)), pa.ListArray.from_arrays(bounds, pa.array(stop)),
         pa.nulls(len(first), pa.int32()), pa.nulls(len(first), pa.binary())], ["doc_id", "version", "starts", "stops", "range", "packed"])


def _texts(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    column = batch.column("text").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return (np.frombuffer(data or b"", np.uint8), offsets,
            batch.column("doc_id").to_numpy(), batch.column("version").to_numpy())


def _splitters(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Range borders for leading strings, and those strings that are too frequent for one range."""
    size = texts.agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("text")).alias("bytes")).first()
    ranges = max(1, (size["bytes"] or 0) // RANGE_BYTES, *([int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))]))

    def leads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                for part in stretches_of(*_texts(batch)):
                    some = np.arange(0, len(part.doc), 16)
                    yield pa.RecordBatch.from_arrays([pa.array(
                        leading_words(part.data)[part.at[some] + part.anchor[some]].astype(np.uint64).view(np.int64))], ["lead"])

    sampled = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(max(1, size["n"] // SAMPLED_TEXTS))) == 0)
    found = sampled.mapInArrow(leads, "lead long").groupBy("lead").count().toPandas()
    lead, count = found["lead"].to_numpy(np.int64).view(np.uint64), found["count"].to_numpy(np.int64)
    frequent = np.sort(lead[count > max(8, 4 * count.sum() / ranges)])
    rest = ~np.isin(lead, frequent)
    order = np.argsort(lead[rest])
    lead, reach = lead[rest][order], np.cumsum(count[rest][order])
    if not len(lead):
        return np.zeros(0, dtype=np.uint64), frequent
    cuts = np.searchsorted(reach, np.arange(1, ranges) * reach[-1] / ranges)
    return np.unique(lead[np.minimum(cuts, len(lead) - 1)]), frequent


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Byte ranges that a smaller document also holds: ``doc_id``, ``version``, ``starts`` and ``stops``.

    A document may have several rows, and ranges may overlap.  ``docs`` has ``doc_id``, ``text`` and ``version``, which tells rows with one id apart.
    """
    texts = docs.where("doc_id is not null")
    splitters, frequent = _splitters(texts)
    ranges = len(splitters) + 1

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[Stretches] = []

        def flush() -> pa.RecordBatch:
            own = Stretches.join(held)
            # An anchor has all of its bytes; numbers for all other places would take many times the memory of the stretches.
            lead = own.data[(own.at + own.anchor)[:, None] + np.arange(GRAM)].view(">u8")[:, 0].astype(np.uint64)
            hot = np.isin(lead, frequent)
            used, packed = _dealt(own, np.searchsorted(splitters, lead, side="right"), ~hot)
            spread = single_windows(own.take(np.flatnonzero(hot)))
            # Windows of one partition meet; those of different ones are dealt apart.
            places = (_content(spread) + np.uint64(TaskContext.get().partitionId() * 7919)) % np.uint64(ranges)
            used_hot, packed_hot = _dealt(spread, places.astype(np.int64))
            return pa.RecordBatch.from_arrays(
                [pa.array(used + used_hot, pa.int32()), pa.array([False] * len(used) + [True] * len(used_hot)), pa.array(packed + packed_hot, pa.binary())],
                ["range", "single", "packed"])

        for batch in batches:
            if not batch.num_rows:
                continue
            for part in stretches_of(*_texts(batch)):
                held.append(part)
                if sum(len(p.doc) for p in held) >= FLUSH:
                    yield flush()
                    held = []
        if held:
            yield flush()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[bool, list[Stretches]] = {False: [], True: []}
        for batch in batches:
            for single, packed in zip(batch.column("single"), batch.column("packed")):
                parts[single.as_py()].append(Stretches.unpack(packed.as_py()))
        if parts[False]:
            if found := list(repeated_spans(Stretches.join(parts.pop(False)))):
                yield _removed_rows(found)
        if parts[True]:
            found, left = split_repeated(Stretches.join(parts.pop(True)))
            yield _removed_rows([found])
            used, packed = _dealt(left, (_content(left) % np.uint64(ranges)).astype(np.int64))
            nothing = [pa.nulls(len(used), t) for t in (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([*nothing, pa.array(used, pa.int32()), pa.array(packed, pa.binary())],
                                             ["doc_id", "version", "starts", "stops", "range", "packed"])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in batches:
            windows = batch.column("packed").is_valid()
            yield batch.filter(pc.invert(windows))
            parts += [Stretches.unpack(p.as_py()) for p in batch.column("packed").filter(windows)]
        if parts:
            yield _removed_rows([split_repeated(Stretches.join(parts))[0]])

    sent = texts.mapInArrow(send, "range int, single boolean, packed binary")
    spans = sent.repartitionById(ranges, "range").mapInArrow(compare, _REMOVED)
    if len(frequent):
        # What is found already travels along, so that nothing has to be written or compared twice.
        place = F.coalesce("range", F.pmod(F.xxhash64("doc_id"), F.lit(ranges)).cast("int"))
        spans = spans.withColumn("range", place).repartitionById(ranges, "range").mapInArrow(finish, _REMOVED)
    return stored(spans.select("doc_id", "version", "starts", "stops"), "passages")


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """What is left of every document once passages of smaller documents are taken out.

    One row for each row of ``docs``, which is in ``row``, with ``n_bytes``, ``n_removed``, ``n_spans`` (separate
    removed runs), ``kept_sha256`` of the remaining bytes, and ``kept``, those bytes as text; where a cut runs
    through a character, its loose bytes are left out of ``kept``.  Null texts count as empty.  Rows
    without ``doc_id`` are neither cut nor compared; rows with one id are not compared with each other.
    """
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns if c != "text"]).alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    texts = rows.select("row", "text", F.col("row.doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("version"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            found = []
            for text, starts, stops in zip(batch.column("text"), batch.column("starts"), batch.column("stops")):
                data = text.as_buffer().to_pybytes()
                removed, spans, kept, at = 0, 0, [], 0
                if starts.is_valid:
                    order = np.argsort(starts.values.to_numpy(), kind="stable")
                    begin, end = starts.values.to_numpy()[order], np.maximum.accumulate(stops.values.to_numpy()[order])
                    apart = np.append(True, begin[1:] > end[:-1])
                    for a, b in zip(begin[apart].tolist(), end[np.append(apart[1:], True)].tolist()):
                        kept.append(data[at:a])
                        removed, spans, at = removed + b - a, spans + 1, b
                left = b"".join([*kept, data[at:]])
                found.append((len(data), removed, spans, hashlib.sha256(left).hexdigest(), left.decode("utf-8", "ignore")))
            types = [pa.int64()] * 3 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays([batch.column("row"), *[pa.array(c, t) for c, t in zip(zip(*found), types)]],
                                             ["row", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    spans = repeated_passages(texts.select("doc_id", "version", "text"))
    release_shuffles(docs.sparkSession)
    # One entry per document, as long as the document at most.
    spans = spans.groupBy("doc_id", "version").agg(F.collect_list(F.struct("starts", "stops")).alias("spans"))
    joined = texts.join(spans, ["doc_id", "version"], "left").select(
        "row", "text", F.flatten("spans.starts").alias("starts"), F.flatten("spans.stops").alias("stops"))
    return joined.mapInArrow(cut, StructType([joined.schema["row"], *_RESULT]))


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with such passages cut out of ``text`` and ``n_chars`` brought up to date; every row stays."""
    changed = {"text": F.col("kept"), "n_chars": F.length("kept").cast("long")}
    left = remove_repeated_passages(docs)
    return left.select(*[changed[c].alias(c) if c in changed else F.col("row")[c].alias(c) for c in docs.columns])
