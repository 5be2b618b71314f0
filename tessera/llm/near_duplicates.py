"""Near-duplicate documents: similarity sketches, banding, exact verification, components.

A document is the set of its word shingles.  Its *fast similarity sketch* (Dahlgaard, Knudsen and
Thorup) throws all shingles into bins, round after round, until no bin is empty; a bin keeps the
smallest value of its earliest round, and from a certain round on each round serves one bin, so every
coordinate gets filled however small the set is.  Two sketches agree at a coordinate with a
probability equal to the similarity of the sets.

Sketches are cut into bands; documents that agree on a band are candidates.  Groups of thousands of
copies do not turn into all their pairs: equal sets are merged first, then each document is verified
against the centre of its band, the one most like all of them.  That joins most copies.  Bands that
still hold several components are then compared in full, in blocks of bounded size: the shared shingles of a
block are counted by matrix products, and only links between different components leave the task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import shuffle_partitions, stored, whole_texts
from tessera.llm.components import connected_components

ROWS = 5
MISSED = 1e-6
PAIRS_PER_TASK = 5_000
#: Bounds of a block and of a task that compare bands in full, in shingles; each document counts ``EACH`` more.
BLOCK = 1 << 18
TASK = 1 << 20
EACH = 128
COLUMNS = 4_096
_KEY = 10 + 2 * ROWS
CACHED_WORDS = 300_000
SPREAD = 32
_SKETCHES = "doc_id long, n_shingles long, content binary, bands array<binary>"


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


@lru_cache(maxsize=1)
def word_hashes() -> WordHashes:
    """One table of word hashes for each worker process."""
    return WordHashes()


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all bits."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_set(text: str, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of ``words`` words.

    Words are runs without ASCII white space, A-Z in lower case.  A shorter text is one shingle, a
    text without words has none.
    """
    own = text.encode("utf-8", "surrogatepass").lower().split()
    if not own:
        return np.empty(0, dtype=np.uint64)
    hashes = np.fromiter(map(word_hashes().__getitem__, own), dtype=np.uint64, count=len(own))
    size = min(words, len(own))
    total = np.full(len(own) - size + 1, size, dtype=np.uint64)
    for place in range(size):
        total = mix(total + hashes[place:len(own) - size + 1 + place])
    return np.unique(total)


def sketches(sets: list[np.ndarray], bins: int) -> np.ndarray:
    """One row of ``bins`` coordinates for each non-empty set."""
    counts = np.array([len(s) for s in sets], dtype=np.int64)
    owner = np.repeat(np.arange(len(sets)), counts)
    shingles = np.concatenate(sets) if sets else np.empty(0, dtype=np.uint64)
    table = np.full((len(sets), bins), np.iinfo(np.uint64).max, dtype=np.uint64)
    flat = table.reshape(-1)
    low = np.uint64(0xFFFFFFFF)
    for number in range(2 * bins):
        if not len(shingles):
            break
        drawn = mix(shingles + np.uint64((number + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        place = ((drawn >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64) \
            if number < bins else number - bins
        np.minimum.at(flat, owner * bins + place, (np.uint64(number) << np.uint64(32)) | (drawn & low))
        open_rows = (table == np.iinfo(np.uint64).max).any(axis=1)
        still = open_rows[owner]
        if not still.all():
            shingles, owner = shingles[still], owner[still]
    return table


def band_count(percent: int) -> int:
    """Bands needed to miss a pair of exactly that similarity with a probability of ``MISSED``."""
    return math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** ROWS))


def _band_keys(table: np.ndarray, bands: int) -> list[list[bytes]]:
    """For each set and band: its number, a digest of its rows, and a little of the rows after them."""
    low = table.astype(np.uint32)
    keys = []
    for row, short in zip(table, np.hstack([low, low]).astype(">u2")):
        own = row.tobytes()
        keys.append([b"%c" % band + xxhash.xxh3_64_digest(own[8 * ROWS * band:8 * ROWS * (band + 1)])
                     + short[ROWS * (band + 1):ROWS * (band + 2)].tobytes() for band in range(bands)])
    return keys


def sketch_documents(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id``, size and digest of the shingle set, and the sorted keys of its bands."""
    bands = band_count(percent)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, at = batch.column("text"), 0
            while at < batch.num_rows:
                first, sets, size = at, [], 0
                while at < batch.num_rows and size < 1 << 20:
                    sets.append(shingle_set(texts[at].as_py(), words))
                    size += len(sets[-1])
                    at += 1
                keys = iter(_band_keys(sketches([s for s in sets if len(s)], ROWS * bands), bands))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(sets)),
                     pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                     pa.array([next(keys) if len(s) else [] for s in sets], pa.list_(pa.binary()))],
                    ["doc_id", "n_shingles", "content", "bands"])

    return whole_texts(docs).mapInArrow(describe, _SKETCHES)


def _with_centre(bands: np.ndarray, keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Pairs of each document with the centre of its band: one whose following rows are the most common.

    Edited copies of one text agree with it more than with each other, row by row.
    """
    block = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    size = np.diff(block, append=len(keys))
    run = np.cumsum(np.append(True, bands[1:] != bands[:-1])) - 1
    order = np.lexsort((-size, run[block]))
    _, first = np.unique(run[block][order], return_index=True)
    centre = ids[block[order[first]]][run]
    apart = centre != ids
    return np.stack([ids[apart], centre[apart]])


def central_pairs(sketched: DataFrame) -> DataFrame:
    """Distinct pairs ``a < b`` of a document and the centre of a band that it is in."""

    def with_centres(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            # numpy drops zero bytes at the end, hence the closing 1.
            keys = [k + b"\1" for k in batch.column("key").to_pylist()]
            pairs = _with_centre(np.array([k[:9] + b"\1" for k in keys], dtype="S10"),
                                 np.array(keys, dtype=f"S{_KEY}"), batch.column("doc_id").to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(pairs.min(axis=0)), pa.array(pairs.max(axis=0))], ["a", "b"])

    rows = sketched.select("doc_id", F.explode("bands").alias("key"))
    ordered = rows.repartitionByRange(shuffle_partitions(sketched.sparkSession), "key", "doc_id")
    return ordered.sortWithinPartitions("key", "doc_id").mapInArrow(with_centres, "a long, b long").distinct()


class Forest(dict):
    """Which ids are joined so far."""

    def root(self, x: int) -> int:
        while self.setdefault(x, x) != x:
            self[x] = x = self[self[x]]
        return x

    def join(self, x: int, y: int) -> bool:
        """Join two ids; whether they were apart."""
        x, y = self.root(x), self.root(y)
        self[y] = x
        return x != y


def verified_links(docs: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those ``pairs`` whose full shingle sets are similar enough, as far as components need them.

    Pairs that lie close together are checked in the same task, so that a text travels there once; a
    pair that earlier links of the task already join is not checked again.
    """

    def check(pairs: pd.DataFrame, texts: pd.DataFrame) -> pd.DataFrame:
        sets = {i: shingle_set(t, words) for i, t in zip(texts["doc_id"], texts["text"])}
        forest, links = Forest(), []
        for a, b in zip(pairs["a"], pairs["b"]):
            x, y = sets[a], sets[b]
            if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)) or forest.root(a) == forest.root(b):
                continue
            places = np.searchsorted(x, y)
            both = int((x[np.minimum(places, len(x) - 1)] == y).sum())
            if 100 * both >= percent * (len(x) + len(y) - both):
                links.append((a, b))
                forest.join(a, b)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    # A pair is filed under the smallest id two steps away; a name with very many pairs is split.
    near = pairs.groupBy(F.col("b").alias("id")).agg(F.min("a").alias("low"))
    named = pairs.join(near.toDF("a", "low"), "a", "left").select("a", "b", F.coalesce("low", "a").alias("low"))
    sizes = named.groupBy("low").agg(F.count(F.lit(1)).alias("n"))
    tasks = max(shuffle_partitions(docs.sparkSession), pairs.count() // PAIRS_PER_TASK)
    split = F.pmod(F.xxhash64("a"), F.ceil(F.col("n") / PAIRS_PER_TASK))
    filed = named.join(sizes, "low").select("a", "b", F.pmod(F.xxhash64("low", split), F.lit(tasks)).alias("task"))
    needed = filed.select(F.col("task").alias("file"), F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = needed.join(whole_texts(docs).dropDuplicates(["doc_id"]), "doc_id")
    return filed.groupBy("task").cogroup(texts.groupBy("file")).applyInPandas(check, "a long, b long")


def similar_pairs(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    """Whether each set numbered in ``left`` is similar enough to each numbered in ``right``."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    often = times > 1  # a shingle of one set alone is in no intersection
    owner, column = owner[often[column]], (np.cumsum(often) - 1)[column[often[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both = np.zeros((len(left), len(right)), dtype=np.int64)
    for first in range(0, int(often.sum()), COLUMNS):
        part = slice(*np.searchsorted(column, [first, first + COLUMNS]))
        holds = np.zeros((len(sets), min(COLUMNS, int(often.sum()) - first)), dtype=np.float32)
        holds[owner[part], column[part] - first] = 1
        both += (holds[left] @ holds[right].T).astype(np.int64)
    return 100 * both >= percent * (sizes[left][:, None] + sizes[right] - both)


def mixed_blocks(sketched: DataFrame, groups: DataFrame) -> DataFrame:
    """The bands that hold several components, in blocks: ``near, block, doc_id, component, weight, is_left, is_right``.

    In a block, the left documents are to be compared with the right ones.  Any two documents of a band that are
    in different components meet in one of its blocks.  Blocks with the same ``near`` have documents in common.
    """
    rows = (sketched.join(groups, "doc_id", "left")
            .select("doc_id", F.coalesce("component_id", "doc_id").alias("component"),
                    (F.col("n_shingles") + EACH).alias("weight"), F.explode("bands").alias("key"))
            .withColumn("key", F.substring("key", 1, 9)))
    mixed = (rows.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low <> high").select("key", "low"))
    rows = stored(rows.join(mixed, "key"), "mixed-bands")
    # A band too large for one block is cut into parts.  Its largest component has parts of its own, which need no
    # comparison with each other.
    shares = rows.groupBy("key", "component").agg(F.sum("weight").alias("weight"))
    bands = (shares.groupBy("key").agg(F.max(F.struct("weight", "component")).alias("top"), F.sum("weight").alias("all"))
             .withColumn("cut", F.col("all") > BLOCK)
             .select("key", F.when(F.col("cut"), F.col("top.component")).alias("top"),
                     F.when(F.col("cut"), F.ceil(F.col("top.weight") / BLOCK)).otherwise(0).alias("own"),
                     F.when(F.col("cut"), F.ceil((F.col("all") - F.col("top.weight")) / BLOCK)).otherwise(1).alias("rest")))
    drawn, in_top = F.xxhash64("doc_id"), F.col("component").eqNullSafe(F.col("top"))
    return (rows.join(bands, "key")
            .withColumn("part", F.when(in_top, F.pmod(drawn, "own")).otherwise(F.col("own") + F.pmod(drawn, "rest")))
            .withColumn("other", F.explode(F.sequence(F.when(in_top, F.col("own")).otherwise(0), F.col("own") + F.col("rest") - 1)))
            .select(F.col("low").alias("near"), F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("block"),
                    "doc_id", "component", "weight", (F.col("part") <= F.col("other")).alias("is_left"),
                    (F.col("part") >= F.col("other")).alias("is_right")))


def links_between_components(docs: DataFrame, sketched: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs ``a, b`` of components that hold similar documents which share a band, as far as components need them."""

    def compare(members: pd.DataFrame, texts: pd.DataFrame) -> pd.DataFrame:
        sets = {i: shingle_set(t, words) for i, t in zip(texts["doc_id"], texts["text"])}
        forest, links = Forest(), []
        for own in members.groupby("block").indices.values():
            ids, component = members["id"].to_numpy()[own], members["component"].to_numpy()[own]
            left, right = (np.flatnonzero(members[side].to_numpy()[own]) for side in ("is_left", "is_right"))
            if len({forest.root(c) for c in np.unique(component).tolist()}) < 2 or not (len(left) and len(right)):
                continue
            similar = similar_pairs([sets[i] for i in ids.tolist()], left, right, percent)
            a, b = np.nonzero(similar & (component[left][:, None] != component[right]))
            found = np.unique(np.stack([component[left[a]], component[right[b]]]), axis=1)
            links += [(x, y) for x, y in found.T.tolist() if forest.join(x, y)]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    blocks = stored(mixed_blocks(sketched, groups), "blocks")
    loads = blocks.groupBy("near").agg(F.sum("weight").alias("load"))
    total = loads.agg(F.sum("load")).first()[0] or 0
    tasks = max(shuffle_partitions(docs.sparkSession), total // TASK)
    split = F.pmod("block", F.ceil(F.col("load") / TASK))
    # One component may have a large share of all blocks: its rows are spread over ``SPREAD`` keys, each with the load.
    loads = loads.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    blocks = blocks.withColumn("salt", F.pmod(F.xxhash64("doc_id", "block"), F.lit(SPREAD)).cast("int"))
    filed = blocks.join(loads, ["near", "salt"]).withColumn("task", F.pmod(F.xxhash64("near", split), F.lit(tasks)))
    filed = filed.select("task", "block", F.col("doc_id").alias("id"), "component", "is_left", "is_right")
    needed = filed.select(F.col("task").alias("file"), F.col("id").alias("doc_id")).distinct()
    texts = needed.join(whole_texts(docs).dropDuplicates(["doc_id"]), "doc_id")
    return filed.groupBy("task").cogroup(texts.groupBy("file")).applyInPandas(compare, "a long, b long")


def near_duplicate_components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Documents are linked when 100 * intersection >= ``percent`` * union of their shingle sets;
    ``component_id`` is the smallest ``doc_id`` that links reach, and that document is kept.  Null
    and empty texts have no shingles and are linked with nothing.  Repeated rows count as copies and each gives
    a row.  A row without ``doc_id`` joins the component of an equal text, else it stays on its own.
    """
    sketched = stored(sketch_documents(docs, words, percent), "sketches")
    contents = stored(sketched.where("n_shingles > 0 and doc_id is not null").groupBy("content")
                      .agg(F.min("doc_id").alias("first_id")), "contents")
    distinct = sketched.select("doc_id", "n_shingles", "bands").join(
        contents.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    pairs = stored(central_pairs(distinct), "pairs")
    links = stored(verified_links(docs, pairs, words, percent), "verified")
    groups = connected_components(links)
    more = stored(links_between_components(docs, distinct, groups, words, percent), "verified-between")
    if not more.isEmpty():
        groups = connected_components(links.union(more))
    joined = contents.join(groups.toDF("first_id", "joined"), "first_id", "left").select(
        "content", F.coalesce("joined", "first_id").alias("component_id"))
    return (sketched.select("doc_id", "n_shingles", "content").join(joined, "content", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row for each component of near duplicates: that with the smallest ``doc_id``; nothing else changes.

    Where ids are missing or repeated, rows are told apart by their place in ``doc_id`` and text order, rows
    without an id last, so that a text is never judged by another one that has the same id.
    """
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        copies = near_duplicate_components(docs, words, percent).where("not kept").select("doc_id")
        return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    ordered = docs.select(F.struct("*").alias("row")).orderBy(F.col("row.doc_id").asc_nulls_last(), "row.text")
    numbered = stored(ordered.select("row", F.monotonically_increasing_id().alias("doc_id")), "numbered")
    copies = near_duplicate_components(numbered.select("doc_id", "row.text"), words, percent).where("not kept").select("doc_id")
    return numbered.join(copies, "doc_id", "left_anti").select("row.*")
