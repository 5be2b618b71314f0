"""Score texts with a language model that is a probabilistic suffix tree over words.

A state of the tree is a *context*: the last word or the last two words.  The tree keeps a context only if it passes a *divergence
test*: its next words must be told better by its own counts than by those of the shorter context, each word being predicted from all
occurrences but its own.  Next-word probabilities are smoothed with those of the next shorter context, down to counts of single
words.  A word is scored by the state with the longest suffix of what came before it.

The tree is as large as the corpus, so no process ever holds it.  Texts are turned into *blocks* of word numbers.  A block sends
each of its distinct word sequences once, with what it adds to it, to the *range* of hashes that the sequence belongs to; the range adds
up and answers with the totals.  Sequences travel packed, many to a row.  Three such exchanges build the tree and give each block its part of it:
counts of words and pairs; counts of triples and the tests of one-word contexts; the tests of two-word contexts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import release_shuffles, shuffle_partitions, stored, whole_texts

#: Words in a block and sequences in a range: what one task works on at a time.
BLOCK_WORDS = 2_000_000
RANGE_KEYS = 1_500_000
#: How many occurrences the shorter context's probabilities count for.
SMOOTHING = 25.0
#: Log likelihood that a context must gain to be kept.
GAIN = 8.0
CACHED_WORDS = 500_000
#: Gains are added up as whole numbers, which gives the same sum in any order.
UNIT = 1 << 20
WORDS, PAIRS, TRIPLES, SINGLE_GAINS, PAIR_GAINS = range(5)
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_BLOCK = "block long, doc_id array<long>, held_out array<boolean>, sizes array<long>, words binary, numbers binary"
_SENT = "block long, kind int, range int, keys binary, amounts binary"
_TOTALS = "block long, kind int, range int, totals binary, distinct long, amount long"
_SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def packed(values: np.ndarray) -> bytes:
    """Numbers with equal bytes side by side, compressed."""
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T
    return zstandard.ZstdCompressor(level=3).compress(planes.tobytes())


def unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in order, and for each place where its key is among them."""
    order = np.argsort(keys)
    own = keys[order]
    new = np.ones(len(own), dtype=bool)
    new[1:] = own[1:] != own[:-1]
    place = np.empty(len(own), dtype=np.int64)
    place[order] = np.cumsum(new) - 1
    return own[new], place


def followed_by(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hashes of sequences with one more word."""
    mixed = before * np.uint64(0x9E3779B97F4A7C15) + word
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(32))


def word_blocks(texts: DataFrame) -> DataFrame:
    """Texts as numbers of words, whole documents to a block; every text ends with the empty word."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, number, held, size = _Hashes(), TaskContext.get().partitionId() << 32, [], 0

        def block() -> pa.RecordBatch:
            own, place = distinct(np.concatenate([h[2] for h in held]))
            # Frequent words get small numbers, which take less room.
            order = np.argsort(-np.bincount(place), kind="stable")
            rank = np.empty(len(own), dtype=np.uint32)
            rank[order] = np.arange(len(own))
            columns = [[number], [[h[0] for h in held]], [[h[1] for h in held]], [[len(h[2]) for h in held]], [packed(own[order])], [packed(rank[place])]]
            types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["block", "doc_id", "held_out", "sizes", "words", "numbers"])

        for batch in batches:
            for doc_id, out, text in zip(*(batch.column(c) for c in ("doc_id", "held_out", "text"))):
                words = text.as_py().encode().translate(_LOWER).split()
                words.append(b"")
                held.append((doc_id.as_py(), out.as_py(), np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))))
                size += len(words)
                if size >= BLOCK_WORDS:
                    yield block()
                    number, held, size = number + 1, [], 0
        if held:
            yield block()

    return texts.select("doc_id", "held_out", "text").mapInArrow(cut, _BLOCK)


class Block:
    """One block with the totals that ranges have answered so far.  All arrays have one entry per word unless they say otherwise."""

    def __init__(self, row: dict, all_words: int, vocabulary: int):
        self.sizes = np.array(row["sizes"], dtype=np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.train = ~np.repeat(np.array(row["held_out"], dtype=bool), self.sizes)
        self.all_words, self.vocabulary = all_words, vocabulary
        self.hashes = unpacked(row["words"], np.uint64)[unpacked(row["numbers"], np.uint32)]
        place = np.arange(len(self.hashes)) - np.repeat(self.starts, self.sizes)
        # Words with one word, and with two words, of their own text before them.
        self.second, self.third = np.flatnonzero(place >= 1), np.flatnonzero(place >= 2)
        self.pair_hashes = np.zeros(len(self.hashes), dtype=np.uint64)
        self.pair_hashes[self.second] = followed_by(self.hashes[self.second - 1], self.hashes[self.second])
        self.totals: dict[int, np.ndarray] = {}
        for answer in row.get("answers") or ():
            self.totals.setdefault(answer["kind"], []).append(unpacked(answer["totals"], np.int64))
        self.totals = {kind: np.concatenate(parts) for kind, parts in self.totals.items()}

    def total(self, kind: int, keys: np.ndarray) -> np.ndarray:
        """The answers for ``keys``, which must be those that were sent."""
        return self.totals[kind][distinct(keys)[1]] if len(keys) else np.zeros(0, dtype=np.int64)

    def count(self) -> None:
        """Occurrences of each word and of the pair that ends with it, in all training texts."""
        self.word_count = self.total(WORDS, self.hashes)
        self.pair_count = np.zeros(len(self.hashes), dtype=np.int64)
        self.pair_count[self.second] = self.total(PAIRS, self.pair_hashes[self.second])

    def open_triples(self) -> np.ndarray:
        """Words whose triple may occur more often than their pairs tell.

        A context that occurs once cannot pass the test.  A training text whose last pair occurs once has the only such triple.
        """
        here, before = self.pair_count[self.third], self.pair_count[self.third - 1]
        return self.third[(before > 1) & ((here > 1) | (~self.train[self.third] & (here > 0)))]

    def triple_hashes(self, at: np.ndarray) -> np.ndarray:
        return followed_by(self.pair_hashes[at - 1], self.hashes[at])

    def probabilities(self, longest: int, without_own: bool = False) -> list[np.ndarray]:
        """Each word's probability after no context, after one word, and after two if ``longest`` is 2.

        ``without_own`` leaves the word's own occurrence out of all counts.
        """
        own = self.train.astype(np.int64) if without_own else np.zeros(len(self.train), dtype=np.int64)
        alone = (self.word_count + 1 - own) / (self.all_words + self.vocabulary + 1 - own)
        after_one, s = alone.copy(), self.second
        after_one[s] = (self.pair_count[s] - own[s] + SMOOTHING * alone[s]) / (self.word_count[s - 1] - own[s] + SMOOTHING)
        if longest == 1:
            return [alone, after_one]
        triple, at, t = (self.train & (self.pair_count == 1)).astype(np.int64), self.open_triples(), self.third
        triple[at] = self.total(TRIPLES, self.triple_hashes(at))
        # A pair that occurs once has its triple once; so has one whose context occurs once.
        triple[t] = np.maximum(triple[t], own[t])
        after_two = after_one.copy()
        after_two[t] = (triple[t] - own[t] + SMOOTHING * after_one[t]) / (self.pair_count[t - 1] - own[t] + SMOOTHING)
        return [alone, after_one, after_two]

    def contexts(self, length: int) -> np.ndarray:
        """Words that come after a context that occurs more than once."""
        at, count = (self.second, self.word_count) if length == 1 else (self.third, self.pair_count)
        return at[count[at - 1] > 1]

    def sent(self, step: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Kind, key and added amount for every sequence of the block that ranges must add up next."""
        if step == 0:
            yield WORDS, self.hashes, self.train
            yield PAIRS, self.pair_hashes[self.second], self.train[self.second]
            return
        self.count()
        shorter, longer = self.probabilities(step, without_own=True)[-2:]
        at = self.contexts(step)
        gains = np.where(self.train[at], np.rint(np.log(longer[at] / shorter[at]) * UNIT), 0)
        yield (SINGLE_GAINS, self.hashes[at - 1], gains) if step == 1 else (PAIR_GAINS, self.pair_hashes[at - 1], gains)
        if step == 1:
            at = self.open_triples()
            yield TRIPLES, self.triple_hashes(at), self.train[at]

    def scores(self) -> tuple[np.ndarray, ...]:
        """Per text: known words, and the logarithms of its probability by single words and by the tree."""
        self.count()
        alone, after_one, after_two = self.probabilities(2)
        best = alone.copy()
        for kind, length, hashes, longer in ((SINGLE_GAINS, 1, self.hashes, after_one), (PAIR_GAINS, 2, self.pair_hashes, after_two)):
            at = self.contexts(length)
            kept = at[self.total(kind, hashes[at - 1]) >= GAIN * UNIT]
            best[kept] = longer[kept]
        return tuple(np.add.reduceat(x, self.starts) for x in ((self.word_count > 0).astype(np.int64), np.log10(alone), np.log10(best)))


def _blocks_in(batches: Iterator[pa.RecordBatch], all_words: int, vocabulary: int) -> Iterator[tuple[dict, Block]]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            yield row, Block(row, all_words, vocabulary)


def _exchange(blocks: DataFrame, step: int, ranges: int, all_words: int, vocabulary: int) -> DataFrame:
    """Send what a step needs to the ranges of hashes and return their totals, in the order of each block's keys."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, block in _blocks_in(batches, all_words, vocabulary):
            for kind, keys, amounts in block.sent(step):
                own, place = distinct(keys)
                total = np.bincount(place, weights=amounts, minlength=len(own)).astype(np.int64)
                target = (own >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
                first = np.flatnonzero(np.diff(target.astype(np.int64), prepend=-1))
                stops = np.append(first[1:], len(own))
                columns = [pa.array([row["block"]] * len(first), pa.int64()), pa.array([kind] * len(first), pa.int32()), pa.array(target[first], pa.int32()),
                           pa.array([packed(np.diff(own[a:b], prepend=np.uint64(0))) for a, b in zip(first, stops)], pa.binary()),
                           pa.array([packed(total[a:b]) for a, b in zip(first, stops)], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["block", "kind", "range", "keys", "amounts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked: dict[int, list] = {}
        for batch in batches:
            for block, kind, number, keys, amounts in zip(*(c.to_pylist() for c in batch.columns)):
                asked.setdefault(kind, []).append((block, number, np.cumsum(unpacked(keys, np.uint64), dtype=np.uint64), unpacked(amounts, np.int64)))
        for kind, parts in asked.items():
            own, place = distinct(np.concatenate([p[2] for p in parts]))
            total = np.zeros(len(own), dtype=np.int64)
            np.add.at(total, place, np.concatenate([p[3] for p in parts]))
            # Every key counts towards the sums over the range in one row only.
            sums = [(int(np.count_nonzero(total)), int(total.sum()))] + [(0, 0)] * (len(parts) - 1)
            answers = [packed(a) for a in np.split(total[place], np.cumsum([len(p[2]) for p in parts])[:-1])]
            columns = [[p[0] for p in parts], [kind] * len(parts), [p[1] for p in parts], answers, [s[0] for s in sums], [s[1] for s in sums]]
            types = [pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["block", "kind", "range", "totals", "distinct", "amount"])

    return stored(blocks.mapInArrow(send, _SENT).repartitionById(ranges, "range").mapInArrow(add, _TOTALS), "sequence-totals")


def _answered(blocks: DataFrame, totals: DataFrame) -> DataFrame:
    """Blocks with all their answers, which are no more than the block has sequences."""
    answers = totals.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("kind", "range", "totals"))).alias("answers"))
    return blocks.join(answers, "block")


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probabilities of every row of ``docs`` under a model of those for which ``held_out`` (over ``doc_id``) is not true.

    Columns: ``doc_id``, ``held_out``, ``n_tokens`` (words, and one end), ``n_known`` (those that training texts hold), ``train_tokens``,
    ``base_score`` by counts of single words and ``score`` by the suffix tree.  Letters A to Z count as small ones.  Null and empty texts
    are one end; equal texts that are both held out have equal scores; repeated rows count each.  Rows without ``doc_id`` are trained on.  If every row is held
    out, all words are unknown and a text has probability 1.
    """
    texts = whole_texts(docs).withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    blocks = stored(word_blocks(texts), "word-blocks")
    words = blocks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n))).first()[0] or 0
    ranges = max(shuffle_partitions(docs.sparkSession), -(-words // RANGE_KEYS))
    totals = _exchange(blocks, 0, ranges, 0, 0)
    vocabulary, all_words = totals.where(F.col("kind") == WORDS).agg(F.sum("distinct"), F.sum("amount")).first()
    vocabulary, all_words = vocabulary or 0, all_words or 0
    for step in (1, 2):
        release_shuffles(docs.sparkSession)
        totals = totals.unionByName(_exchange(_answered(blocks, totals), step, ranges, all_words, vocabulary))
    release_shuffles(docs.sparkSession)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, block in _blocks_in(batches, all_words, vocabulary):
            columns = [pa.array(row["doc_id"], pa.int64()), pa.array(row["held_out"], pa.bool_()), pa.array(block.sizes), *map(pa.array, block.scores())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])

    scored = _answered(blocks, totals).mapInArrow(score, _SCORES)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(all_words).cast("long").alias("train_tokens"), "base_score", "score")
