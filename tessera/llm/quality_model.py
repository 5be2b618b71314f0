"""Score the quality of texts with random-indexing word vectors and a small neural network.

*Random indexing*: every term has a fixed sparse random vector; a term's word vector is that vector plus
the average of its neighbours' vectors, summed over the whole corpus.  Each word counts as two terms: the word
itself, without case and outer punctuation, and its shape, with the letters of short words and a mark for a word that
repeats the one before it.  A text is the mean of its words' vectors beside the mean of its shapes' vectors; a word that the
corpus does not hold is known by its shape alone.  Terms are hashed into a table of fixed size, where rare words may share a row.

The network has one hidden layer and is trained in one task from a bounded sample of labelled texts
(``TRAINING_TEXTS`` vectors); only its weights reach the driver.  A temperature, fitted on texts kept out of training, makes its scores
honest probabilities.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import lru_cache
from itertools import product
from string import punctuation

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import text_slices, whole_texts

SHAPES = 1 << 13
WORDS = 1 << 16
TERMS = SHAPES + WORDS
SIZE = 64
MARKS = 4
#: Terms are added up in so many parts.
PARTS = 16
REACH = 2
TRAINING_TEXTS = 20_000
HIDDEN = 32
CACHED_WORDS = 300_000
#: Neighbouring terms are counted for so many words at a time, which bounds the memory for a very long text.
BLOCK = 1 << 16
_LOWER, _UPPER, _DIGIT = (regex.compile(p) for p in (r"\p{Ll}+|\p{Lo}+", r"\p{Lu}+", r"\d+"))


class _Terms(dict):
    """Numbers of the two terms of each word, as word * SHAPES + shape."""

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        shape = _DIGIT.sub("9", _UPPER.sub("A", _LOWER.sub("a", word)))
        term = shape + ":" + word.lower() if len(word) <= 3 else shape
        # Number 0 marks a repeated word.
        number = 1 + xxhash.xxh3_64_intdigest(term) % (SHAPES - 1)
        plain = word.lower()
        own = SHAPES + xxhash.xxh3_64_intdigest(plain.strip(punctuation) or plain) % WORDS
        found = self[word] = own * SHAPES + number
        return found


@lru_cache(maxsize=1)
def _terms() -> _Terms:
    """One table for each worker process."""
    return _Terms()


def text_terms(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The term numbers of a text's words and of their shapes, in order."""
    parts = []
    for piece in text_slices(text):
        words = piece.split()
        own = np.fromiter(map(_terms().__getitem__, words), dtype=np.int64, count=len(words))
        # Equal neighbours are looked up as words, not as terms, which many words share.
        same = np.fromiter(map(str.__eq__, words[1:], words), dtype=bool, count=max(0, len(words) - 1))
        own[1:][same] -= own[1:][same] % SHAPES
        parts.append(own)
    return np.divmod(np.concatenate(parts), SHAPES)


@lru_cache(maxsize=1)
def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """For each term the places and signs of the marks in its random vector."""
    draw = np.random.default_rng(20_240_501)
    # A copy of its own, as a slice would keep the whole array in memory.
    places = np.concatenate([np.argsort(draw.random((rows, SIZE), dtype=np.float32), axis=1)[:, :MARKS].astype(np.int16)
                             for rows in [SHAPES] * (TERMS // SHAPES)])
    return places, draw.choice(np.array([-1, 1], dtype=np.int8), size=(TERMS, MARKS))


def word_vectors(texts: DataFrame) -> Broadcast[np.ndarray]:
    """One row per term, learnt from every text and sent to all workers; ``TERMS`` rows reach the driver at most."""

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, signs = index_vectors()
        signs = signs.astype(np.float64)
        total, seen = np.zeros(TERMS * SIZE), np.zeros(TERMS, dtype=np.int64)
        for batch in batches:
            for text in batch.column("text"):
                for own in text_terms(text.as_py()):
                    np.add.at(seen, own, 1)
                    # Count each pair of neighbouring terms once, then add up vectors for distinct pairs.
                    for at, step in product(range(0, len(own), BLOCK), range(1, REACH + 1)):
                        some = own[at:at + BLOCK + step]
                        pairs, times = np.unique(some[step:] * TERMS + some[:-step], return_counts=True)
                        for term, other in (np.divmod(pairs, TERMS), np.divmod(pairs, TERMS)[::-1]):
                            np.add.at(total, (term[:, None] * SIZE + places[other]).ravel(),
                                      (signs[other] * times[:, None]).ravel())
        for part in range(PARTS):
            own = part + PARTS * np.flatnonzero(seen[part::PARTS])
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), *[pa.array([x.tobytes()], pa.binary()) for x in (own, seen[own], total.reshape(TERMS, SIZE)[own])]],
                ["part", "terms", "seen", "sums"])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for part, *packed in zip(*batch.columns):
                terms, seen, sums = (np.frombuffer(p.as_buffer(), kind) for p, kind in zip(packed, (np.int64, np.int64, np.float64)))
                all_seen, all_sums = parts.setdefault(part.as_py(), (np.zeros(TERMS // PARTS, dtype=np.int64), np.zeros((TERMS // PARTS, SIZE))))
                all_seen[terms // PARTS] += seen
                all_sums[terms // PARTS] += sums.reshape(-1, SIZE)
        places, signs = index_vectors()
        for part, (seen, sums) in parts.items():
            used = np.flatnonzero(seen)
            terms, own = part + PARTS * used, sums[used] / (2 * REACH * seen[used, None])
            own[np.arange(len(terms))[:, None], places[terms]] += signs[terms]
            yield pa.RecordBatch.from_arrays([pa.array([terms.astype("<i4").tobytes()]), pa.array([own.astype("<f2").tobytes()])], ["terms", "vectors"])

    sums = texts.select("text").mapInArrow(contexts, "part int, terms binary, seen binary, sums binary").repartitionById(PARTS, "part")
    vectors = np.zeros((TERMS, SIZE), dtype=np.float16)
    places, signs = index_vectors()
    np.put_along_axis(vectors[:SHAPES], places[:SHAPES].astype(np.int64), signs[:SHAPES].astype(np.float16), axis=1)
    # The finished vectors come packed: 10 MB in all, whatever the corpus.
    for row in sums.mapInArrow(finish, "terms binary, vectors binary").collect():
        vectors[np.frombuffer(row["terms"], "<i4")] = np.frombuffer(row["vectors"], "<f2").reshape(-1, SIZE)
    return texts.sparkSession.sparkContext.broadcast(vectors)


def text_vector(text: str, vectors: np.ndarray) -> np.ndarray:
    """Mean vector of the known words, then that of the shapes; zeros for a text without words."""
    means = []
    for own in text_terms(text):
        used, counts = np.unique(own, return_counts=True)
        known = vectors[used]
        counts = counts * known.any(axis=1)
        means.append(counts.astype(np.float32) @ known / max(1, counts.sum()))
    return np.concatenate(means)


class QualityNetwork:
    """Two layers and a temperature; :meth:`score` gives the probability of label 1."""

    def __init__(self, inputs: np.ndarray, labels: np.ndarray, steps: int = 1_500):
        draw = np.random.default_rng(7)
        self.centre, self.scale = inputs.mean(axis=0), inputs.std(axis=0) + 1e-3
        self.temperature = 1.0
        self.weights = [draw.normal(0, inputs.shape[1] ** -0.5, (inputs.shape[1], HIDDEN)), np.zeros(HIDDEN),
                        np.zeros(HIDDEN), np.array(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))]
        if len(set(labels.tolist())) < 2:
            return
        order = draw.permutation(len(labels))
        check, train = order[:len(order) // 5], order[len(order) // 5:]
        self._train(inputs[train], labels[train], steps, draw)
        self._calibrate(self.logits(inputs[check]), labels[check])

    def _train(self, inputs: np.ndarray, labels: np.ndarray, steps: int, draw: np.random.Generator) -> None:
        means, squares = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        for step in range(1, steps + 1):
            some = draw.integers(0, len(labels), min(256, len(labels)))
            x, (first, first_bias, second, second_bias) = (inputs[some] - self.centre) / self.scale, self.weights
            hidden = np.tanh(x @ first + first_bias)
            error = (1 / (1 + np.exp(-(hidden @ second + second_bias))) - labels[some]) / len(some)
            back = np.outer(error, second) * (1 - hidden ** 2)
            slopes = [x.T @ back + 1e-4 * first, back.sum(axis=0), hidden.T @ error + 1e-4 * second, error.sum()]
            for i, slope in enumerate(slopes):
                means[i] = 0.9 * means[i] + 0.1 * slope
                squares[i] = 0.99 * squares[i] + 0.01 * slope ** 2
                self.weights[i] = self.weights[i] - 0.01 * (means[i] / (1 - 0.9 ** step)) / (
                    np.sqrt(squares[i] / (1 - 0.99 ** step)) + 1e-8)

    def _calibrate(self, logits: np.ndarray, labels: np.ndarray) -> None:
        choices = np.geomspace(0.25, 8, 61)
        losses = [np.logaddexp(0, np.where(labels > 0, -logits, logits) / t).sum() for t in choices]
        self.temperature = float(choices[int(np.argmin(losses))])

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        first, first_bias, second, second_bias = self.weights
        return np.tanh((inputs - self.centre) / self.scale @ first + first_bias) @ second + second_bias

    def score(self, inputs: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.logits(inputs) / self.temperature))


def is_held_out(doc_id: Column) -> Column:
    """The fifth of all documents that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def _vectors_of(texts: DataFrame, shared: Broadcast[np.ndarray]) -> DataFrame:
    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = shared.value.astype(np.float32)
        for batch in batches:
            pooled = [text_vector(t.as_py(), vectors) for t in batch.column("text")]
            if pooled:
                packed = [batch.column("label").to_numpy().astype("<i4").tobytes(), np.stack(pooled).astype("<f4").tobytes()]
                yield pa.RecordBatch.from_arrays([pa.array([p]) for p in packed], ["labels", "vectors"])

    return texts.select("label", "text").mapInArrow(pool, "labels binary, vectors binary")


def train_quality_model(docs: DataFrame, labels: DataFrame) -> tuple[Broadcast[np.ndarray], QualityNetwork]:
    """Word vectors from all of ``docs``, and a network from rows of ``labels`` that are not held out."""
    texts = whole_texts(docs)
    vectors = word_vectors(texts)
    usable = labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("int").alias("label")).where(
        "doc_id is not null and label in (0, 1)").where(~is_held_out(F.col("doc_id")))
    sample = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(TRAINING_TEXTS)
    known = _vectors_of(texts.join(F.broadcast(sample), "doc_id"), vectors)
    trained = known.repartition(1).mapInArrow(_train_network, "network binary").collect()
    return vectors, pickle.loads(trained[0]["network"]) if trained else _network([], [])


def _network(inputs: list[bytes], labels: list[bytes]) -> QualityNetwork:
    """A network from packed text vectors and their labels."""
    x = np.frombuffer(b"".join(inputs), "<f4").reshape(-1, 2 * SIZE)
    truth = np.frombuffer(b"".join(labels), "<i4").astype(np.float64)
    if not len(truth):
        return QualityNetwork(np.zeros((1, 2 * SIZE), dtype=np.float32), truth)
    # Spark returns the rows in any order; sorting them makes training repeatable.
    order = np.lexsort([*x.T[:8], truth])
    return QualityNetwork(x[order], truth[order])


def _train_network(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    packed = [row for batch in batches for row in batch.to_pylist()]
    network = _network([r["vectors"] for r in packed], [r["labels"] for r in packed])
    yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(network)], pa.binary())], ["network"])


def score_quality(docs: DataFrame, labels: DataFrame, keep_from: float = 0.3) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from ``keep_from`` on) for every row of ``docs``.

    Only the text enters a score.  Null and empty texts get the network's score for no words; without
    usable labels every text gets one half.  Equal texts have equal scores.
    """
    shared, network = train_quality_model(docs, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = shared.value.astype(np.float32)
        for batch in batches:
            if batch.num_rows:
                scores = network.score(np.stack([text_vector(t.as_py(), vectors) for t in batch.column("text")]))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return whole_texts(docs).mapInArrow(score, "doc_id long, score double").select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= keep_from).cast("int").alias("predicted"))


def drop_low_quality(docs: DataFrame, labels: DataFrame, keep_from: float = 0.3) -> DataFrame:
    """The rows of ``docs``, unchanged, whose text scores ``keep_from`` or more."""
    shared, network = train_quality_model(docs, labels)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = shared.value.astype(np.float32)
        for batch in batches:
            if batch.num_rows:
                pooled = np.stack([text_vector(t.as_py() or "", vectors) for t in batch.column("text")])
                yield batch.filter(pa.array(network.score(pooled) >= keep_from))

    return docs.mapInArrow(choose, docs.schema)
