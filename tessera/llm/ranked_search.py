"""Rank every document for each of a set of query texts, exactly, by a dual-tree search.

Items (the query texts) and documents are sparse vectors over the items' terms; a score is their product.  Both sides are
arranged in *hierarchies* whose nodes hold the largest value of every coordinate.  The product of two nodes' maxima is never
below the score of any item under the one and any document under the other, so a pair of nodes whose bound is below the weakest
k-th score of its items is left out with everything under it.  What is left is compared in full.

Each task searches its own documents and passes on its k best per item.  Items are taken ``ITEMS_AT_ONCE`` at a time, each time
against all documents; only their terms are sent to the workers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import stored, whole_texts
from tessera.operators.topk import top_k_per_group

ITEMS_AT_ONCE = 1_000
ITEMS_IN_LEAF, DOCS_IN_LEAF = 8, 32
#: Bounds what a tree over documents holds in memory.
DOCS_IN_BUNDLE = 256
#: Letters A to Z become small; every other ASCII character that is no letter or digit separates terms.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
_BUNDLE = "doc_id array<long>, n array<long>, sizes array<long>, places array<long>, times array<long>"


def terms_of(text: str) -> list[bytes]:
    """The terms of a text, in order and with repeats, as UTF-8."""
    return text.encode().translate(_TERM_BYTES).split()


class Vectors:
    """Sparse vectors: row ``r`` holds ``values[starts[r]:starts[r + 1]]`` at ``places`` of the same range; no row is empty."""

    def __init__(self, sizes: np.ndarray, places: np.ndarray, values: np.ndarray):
        self.starts, self.places, self.values = np.append(0, np.cumsum(sizes)), places, values

    def __len__(self) -> int:
        return len(self.starts) - 1

    def take(self, rows: np.ndarray) -> Vectors:
        sizes = np.diff(self.starts)[rows]
        at = np.repeat(self.starts[rows] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return Vectors(sizes, self.places[at], self.values[at])

    def alike_first(self, weights: np.ndarray) -> np.ndarray:
        """An order that puts rows with the same most common term, and then the same rarest one, side by side."""
        own, row = weights[self.places], np.repeat(np.arange(len(self)), np.diff(self.starts))
        order = np.lexsort((own, row))
        return np.lexsort((self.places[order[self.starts[1:] - 1]], self.places[order[self.starts[:-1]]]))


class Node:
    """Rows ``first:last`` of some vectors, with the largest value of every coordinate, and two halves unless it is a leaf."""

    def __init__(self, vectors: Vectors, first: int, last: int, leaf: int, width: int):
        self.first, self.last, self.halves = first, last, ()
        if last - first > leaf:
            middle = first + -(-(last - first) // (2 * leaf)) * leaf
            self.halves = tuple(Node(vectors, a, b, leaf, width) for a, b in ((first, middle), (middle, last)))
            self.maxima = np.maximum(self.halves[0].maxima, self.halves[1].maxima)
        else:
            begin, end = vectors.starts[first], vectors.starts[last]
            row = np.repeat(np.arange(last - first), np.diff(vectors.starts[first:last + 1]))
            self.rows = np.zeros((last - first, width), dtype=np.int64)
            self.rows[row, vectors.places[begin:end]] = vectors.values[begin:end]
            self.maxima = self.rows.max(axis=0)

    def keep_used(self) -> Node:
        """Hold only the coordinates that occur, for the side whose vectors are short."""
        self.used = np.flatnonzero(self.maxima)
        self.top = self.maxima[self.used]
        if self.halves:
            for half in self.halves:
                half.keep_used()
        else:
            self.rows = self.rows[:, self.used]
        del self.maxima
        return self


class DualTreeSearch:
    """The k best documents of each item so far; :meth:`add` searches more documents."""

    def __init__(self, items: Vectors, weights: np.ndarray, k: int):
        self.order, self.weights, self.k = items.alike_first(weights), weights, k
        self.root = Node(items.take(self.order), 0, len(items), ITEMS_IN_LEAF, len(weights)).keep_used()
        self.scores = np.zeros((len(items), k), dtype=np.int64)
        self.docs = np.full((len(items), k), np.iinfo(np.int64).max)
        self.compared = 0

    def add(self, ids: np.ndarray, vectors: Vectors) -> None:
        order = vectors.alike_first(self.weights)
        self._ids = ids[order]
        docs = Node(vectors.take(order), 0, len(vectors), DOCS_IN_LEAF, len(self.weights))
        self._search(self.root, docs, self._bound(self.root, docs))

    def _bound(self, items: Node, docs: Node) -> int:
        return int(items.top @ docs.maxima[items.used])

    def _search(self, items: Node, docs: Node, bound: int) -> None:
        # Equal scores go to the smaller id, so only bounds below the weakest k-th score end the search.
        if bound < max(1, self.scores[items.first:items.last, -1].min()):
            return
        if not items.halves and not docs.halves:
            self._compare(items, docs)
            return
        split_docs = docs.halves and (not items.halves or docs.last - docs.first > 8 * (items.last - items.first))
        pairs = [(items, d) for d in docs.halves] if split_docs else [(i, docs) for i in items.halves]
        for bound, _, pair in sorted(((self._bound(*p), n, p) for n, p in enumerate(pairs)), reverse=True):
            self._search(*pair, bound)

    def _compare(self, items: Node, docs: Node) -> None:
        scores = items.rows @ docs.rows[:, items.used].T
        self.compared += scores.size
        best = self.scores[items.first:items.last]
        rows = np.flatnonzero((scores >= np.maximum(best[:, -1:], 1)).any(axis=1))
        if not len(rows):
            return
        scores = np.concatenate([best[rows], scores[rows]], axis=1)
        ids = np.concatenate([self.docs[items.first + rows], np.broadcast_to(self._ids[docs.first:docs.last], (len(rows), docs.last - docs.first))], axis=1)
        order = np.lexsort((ids, -scores), axis=1)[:, :self.k]
        self.scores[items.first + rows] = np.take_along_axis(scores, order, axis=1)
        self.docs[items.first + rows] = np.take_along_axis(ids, order, axis=1)

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Item, document and score of all that is kept."""
        row, column = np.nonzero(self.scores)
        return self.order[row], self.docs[row, column], self.scores[row, column]


def _bundles(texts: DataFrame, index: dict[bytes, int]) -> DataFrame:
    """How often each document holds which of the indexed terms, many documents to a row."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (batch.slice(i, DOCS_IN_BUNDLE) for i in range(0, batch.num_rows, DOCS_IN_BUNDLE)):
                lengths, held = [], []
                for text in rows.column("text"):
                    terms = terms_of(text.as_py())
                    lengths.append(len(terms))
                    places = Counter(map(index.get, terms))
                    places.pop(None, None)
                    held.append(places)
                lists = [rows.column("doc_id"), lengths, [len(h) for h in held], [p for h in held for p in h], [t for h in held for t in h.values()]]
                yield pa.RecordBatch.from_arrays([pa.array([v if isinstance(v, list) else v.to_pylist()], pa.list_(pa.int64())) for v in lists],
                                                 ["doc_id", "n", "sizes", "places", "times"])

    return texts.mapInArrow(count, _BUNDLE)


def _statistics(bundles: DataFrame, width: int) -> tuple[np.ndarray, int, int]:
    """Documents that hold each term, documents with any term, and the length of all of them."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width + 2, dtype=np.int64)
        for batch in batches:
            total[:width] += np.bincount(batch.column("places").flatten().to_numpy(), minlength=width)
            lengths = batch.column("n").flatten().to_numpy()
            total[width:] += np.count_nonzero(lengths), lengths.sum()
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["place", "amount"])

    total = np.zeros(width + 2, dtype=np.int64)
    for place, amount in bundles.mapInArrow(add, "place long, amount long").groupBy("place").agg(F.sum("amount")).collect():
        total[place] = amount
    return total[:width], int(total[width]), int(total[width + 1])


def _rank(texts: DataFrame, items: list, k: int) -> DataFrame:
    """The k best documents that each task finds for each of ``items``: ``item``, ``item_id``, ``doc_id`` and ``score``."""
    held = [Counter(terms_of(r["text"])) for r in items]
    index = {term: place for place, term in enumerate(sorted(set().union(*held)))}
    known = [i for i, h in enumerate(held) if h]
    queries = Vectors(np.array([len(held[i]) for i in known], dtype=np.int64), np.array([index[t] for i in known for t in held[i]], dtype=np.int64),
                      np.array([n for i in known for n in held[i].values()], dtype=np.int64))
    item_ids = [items[i]["item_id"] for i in known]
    bundles = stored(_bundles(texts, index), "term-counts")
    holders, documents, length = _statistics(bundles, len(index))
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holders.tolist()], dtype=np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = DualTreeSearch(queries, weights, k) if len(queries) else None
        for batch in batches:
            for row in range(batch.num_rows if best else 0):
                doc_id, n, sizes, places, times = (batch.column(c)[row].values for c in ("doc_id", "n", "sizes", "places", "times"))
                ids = doc_id.fill_null(np.iinfo(np.int64).max - 1).to_numpy()
                n, sizes, places, times = (c.to_numpy() for c in (n, sizes, places, times))
                if len(places):
                    room = 12 * (100 - 25 + 25 * n * documents // length)
                    values = weights[places] * (1_000_000_000 * times // (1000 * times + np.repeat(room, sizes)))
                    best.add(ids[sizes > 0], Vectors(sizes[sizes > 0], places, values))
        if best:
            item, ids, score = best.found()
            yield pa.RecordBatch.from_arrays(
                [pa.array(item), pa.array([item_ids[i] for i in item], pa.int64()),
                 pa.array(ids, mask=ids == np.iinfo(np.int64).max - 1), pa.array(score)], ["item", "item_id", "doc_id", "score"])

    return bundles.mapInArrow(search, "item long, item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each row of ``items``: ``item_id``, ``rank``, ``doc_id``, ``score``.

    A term weighs ``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))`` and counts the less, the longer a document is and the more often it
    has the term already.  Equal scores rank by ``doc_id``, nulls last.  Null and empty texts have no terms and are found by no item;
    items without terms find nothing.  Repeated documents are ranked each; items that are equal in id and text count once, and
    items that share an id but not the text are ranked apart.
    """
    texts = whole_texts(docs)
    wanted = whole_texts(items, "item_id").select(F.col("doc_id").alias("item_id"), "text").distinct()
    blocks = -(-wanted.count() // ITEMS_AT_ONCE)
    if not blocks:
        return texts.select(F.col("doc_id").alias("item_id"), F.lit(0).alias("rank"), "doc_id", F.lit(0).cast("long").alias("score")).where("false")
    of_block = wanted.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)))
    found = [_rank(texts, of_block.where(F.col("block") == b).orderBy("item_id", "text").collect(), k).withColumn("block", F.lit(b))
             for b in range(blocks)]
    best = top_k_per_group(reduce(DataFrame.unionByName, found), ["block", "item"],
                           [F.col("score").desc(), F.col("doc_id").asc_nulls_last()], k, salt_col=F.xxhash64("doc_id"))
    return best.select("item_id", "rank", "doc_id", "score")
