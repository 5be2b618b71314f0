"""Fingerprints of texts that can be subtracted: which paragraphs differ, without comparing the texts.

A text's paragraphs (pieces that end at a line or sentence end, 80 characters at most) are hashed into an
*invertible Bloom lookup table*: each digest is added to one cell in each third of the table, and a cell keeps a count,
the XOR of its digests and the XOR of their check sums.  Subtracting two tables cancels all common
paragraphs.  What is left is peeled: a cell with a single digest gives it away, and taking that digest out of its other
cells opens more of them.  If the tables are too small for the difference, larger ones are made from
the digests, as large as the failed difference suggests, and subtracted again, until all differing digests are recovered.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import range_bounds, range_number, shuffle_partitions, whole_texts
from tessera.llm.near_duplicates import mix

CELLS = 24
_SHIFTS, _PARTS = (np.array(v, dtype=np.uint64)[:, None] for v in ((0, 21, 42), (0, 1, 2)))
_PIECE = regex.compile(r"[^\n.!?|*&]{1,80}[\n.!?|*&]*|[\n.!?|*&]+")
_OUT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double")


def paragraph_digests(text: str) -> np.ndarray:
    """Sorted 64-bit digests of the distinct paragraphs."""
    pieces = set(_PIECE.findall(text))
    digests = np.fromiter((xxhash.xxh3_64_intdigest(p.encode("utf-8", "surrogatepass")) for p in pieces), np.uint64, len(pieces))
    return np.unique(digests)


class Sketch:
    """An invertible Bloom lookup table with ``cells`` cells, a multiple of three."""

    def __init__(self, digests: np.ndarray, cells: int = CELLS):
        self.cells = cells
        self.counts = np.zeros(cells, dtype=np.int64)
        self.keys = np.zeros(cells, dtype=np.uint64)
        self.checks = np.zeros(cells, dtype=np.uint64)
        self._add(digests, np.ones(len(digests), dtype=np.int64))

    def _add(self, digests: np.ndarray, times: np.ndarray) -> None:
        third, checks = np.uint64(self.cells // 3), mix(digests)
        place = ((checks >> _SHIFTS) & np.uint64(0x1FFFFF)) % third + _PARTS * third
        place = place.astype(np.int64).ravel()
        np.add.at(self.counts, place, np.concatenate([times] * 3))
        np.bitwise_xor.at(self.keys, place, np.concatenate([digests] * 3))
        np.bitwise_xor.at(self.checks, place, np.concatenate([checks] * 3))

    def __sub__(self, other: Sketch) -> Sketch:
        left = Sketch(np.empty(0, dtype=np.uint64), self.cells)
        left.counts = self.counts - other.counts
        left.keys, left.checks = self.keys ^ other.keys, self.checks ^ other.checks
        return left

    def estimate(self) -> float:
        """About how many digests differ: in a difference each adds or takes one at three random cells."""
        return float((self.counts ** 2).sum()) / 3

    def peel(self) -> tuple[np.ndarray, np.ndarray] | None:
        """Digests only in the first text and only in the second; None if the table is too small."""
        if self.estimate() > self.cells:
            return None
        mine, theirs = [], []
        for _ in range(self.cells):
            single = np.flatnonzero((np.abs(self.counts) == 1) & (self.checks == mix(self.keys)))
            if not len(single):
                break
            digests, first = np.unique(self.keys[single], return_index=True)
            times = self.counts[single][first]
            mine.append(digests[times > 0])
            theirs.append(digests[times < 0])
            self._add(digests, -times)
        if self.counts.any() or self.keys.any():
            return None
        empty = [np.empty(0, dtype=np.uint64)]
        return np.concatenate(mine or empty), np.concatenate(theirs or empty)

    def text(self) -> str:
        """The table as a string; equal sets of paragraphs give equal strings."""
        return base64.b64encode(self.counts.astype("<i4").tobytes() + self.keys.astype("<u8").tobytes()
                                + self.checks.astype("<u4").tobytes()).decode()


def differing_paragraphs(a: np.ndarray, b: np.ndarray, first: Sketch | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Digests that only ``a`` and only ``b`` has; ``first`` is a difference of small tables to try first."""
    left = first or Sketch(a) - Sketch(b)
    while True:
        needed, found = left.estimate(), left.peel()
        if found is not None:
            return found
        cells = 3 * int(max(2 * left.cells, 2 * needed) / 3 + 1)
        left = Sketch(a, cells) - Sketch(b, cells)


def likeness(a: np.ndarray, b: np.ndarray, first: Sketch | None = None) -> float:
    """Common paragraphs by all paragraphs, from the recovered difference; 1 for two empty texts."""
    apart = sum(map(len, differing_paragraphs(a, b, first)))
    return (len(a) + len(b) - apart) / (len(a) + len(b) + apart) if len(a) + len(b) else 1.0


def edited_text(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by the beginning of ``following``."""
    quarter = len(text) // 4
    return text[:len(text) - quarter] + following[:quarter]


def _with_successors(docs: DataFrame) -> DataFrame:
    """Rows in ascending ``doc_id`` order within ranges; the first row of the next range follows as ``extra``.

    The last range gets the first row of all.  A null ``doc_id`` comes first.
    """
    texts = whole_texts(docs).withColumn("place", F.coalesce("doc_id", F.lit(-(1 << 63))))
    bounds = range_bounds(texts, "doc_id", shuffle_partitions(docs.sparkSession))
    numbered = texts.withColumn("part", range_number("doc_id", bounds))
    # One row per range: its first document.
    firsts = sorted((r["part"], r["place"]) for r in numbered.groupBy("part").agg(F.min("place").alias("place")).collect())
    before = {place: firsts[i - 1][0] for i, (_, place) in enumerate(firsts)}
    also = F.create_map(*[F.lit(x) for item in before.items() for x in item]) if before else F.lit(None).cast("map<long,int>")
    sent = F.array_compact(F.array(F.struct("part", F.lit(False).alias("extra")), F.when(
        also[F.col("place")].isNotNull(), F.struct(also[F.col("place")].alias("part"), F.lit(True).alias("extra")))))
    return (numbered.select("doc_id", "text", "place", F.explode(sent).alias("to")).select("doc_id", "text", "place", "to.*")
            .repartitionById(max(1, len(bounds) + 1), "part").sortWithinPartitions("part", "extra", "place", "text"))


def fingerprint_versions(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, its edited version, and their likeness to each other and to the next text.

    The edited version is :func:`edited_text` with the next document in ascending ``doc_id`` order.  Null texts count as
    empty; equal texts have equal fingerprints; a single document follows itself.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def described(text: str) -> tuple[str, np.ndarray, Sketch]:
            digests = paragraph_digests(text)
            return text, digests, Sketch(digests)

        def row(doc_id: int | None, own: tuple, following: tuple) -> tuple:
            text, digests, sketch = own
            edited, edited_digests, edited_sketch = described(edited_text(text, following[0]))
            return (doc_id, len(text), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(), sketch.text(),
                    edited_sketch.text(), likeness(digests, edited_digests, sketch - edited_sketch),
                    likeness(digests, following[1], sketch - following[2]))

        last = None
        for batch in batches:
            rows = []
            for doc_id, extra, part, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "extra", "part")), batch.column("text")):
                if extra and last is None:
                    continue
                own = described(text.as_py())
                if last is not None:
                    rows.append(row(last[0], last[1], own))
                last = None if extra else (doc_id, own)
            if rows:
                types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 [c.split()[0] for c in _OUT.split(", ")])

    return _with_successors(docs).select("doc_id", "text", "part", "extra").mapInArrow(compare, _OUT)
