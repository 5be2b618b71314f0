"""Readable quality rules, learnt from labelled texts and applied as Spark conditions.

:func:`text_statistics` counts what rules may speak of.  :func:`learn_rules` is a sequential covering
learner: it grows a conjunction of thresholds that picks out bad texts, prunes it on texts it has
not seen, keeps it if it is right often enough, and goes on with the bad texts still uncovered.  The result
is an ordered decision list that :func:`first_rule` turns into one ``CASE`` expression.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import whole_texts
from tessera.llm.near_duplicates import mix, word_hashes

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\x0b\x0c\r"
REPEAT_WORDS = 5
LEARNING_TEXTS = 20_000
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct_words", "n_capitals", "n_stops"]

#: What a threshold may be set on: name and the expression over the counts.
MEASURES = {
    "symbols_per_word": "n_symbols / n_words",
    "repeated_share": "n_repeat_words / n_words",
    "distinct_share": "n_distinct_words / n_words",
    "capitals_per_char": "n_capitals / word_chars",
    "stops_per_word": "n_stops / n_words",
    "chars_per_word": "word_chars / n_words",
    "duplicate_lines": "double(n_dup_lines)",
}


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a five-word window that the text holds twice or more."""
    if len(words) <= REPEAT_WORDS:
        return 0
    hashes = np.fromiter(map(word_hashes().__getitem__, words), dtype=np.uint64, count=len(words))
    windows = np.zeros(len(words) - REPEAT_WORDS + 1, dtype=np.uint64)
    for place in range(REPEAT_WORDS):
        windows = mix(windows + hashes[place:len(windows) + place])
    _, where, times = np.unique(windows, return_inverse=True, return_counts=True)
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    starts = np.flatnonzero(times[where] > 1)
    edges[starts] += 1
    edges[starts + REPEAT_WORDS] -= 1
    return int((np.cumsum(edges) > 0).sum())


def count_text(text: str) -> tuple[int, ...]:
    """The values of ``COUNTS``."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    letters = np.frombuffer(data, np.uint8)
    return (len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(words), len(set(words)), int(((letters >= 65) & (letters <= 90)).sum()), text.count("."))


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``COUNTS`` of every whole text; a null text counts as empty."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = np.array([count_text(t.as_py()) for t in batch.column("text")], dtype=np.int64)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, rows.T)], ["doc_id", *COUNTS])

    return whole_texts(docs).mapInArrow(count, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS))


@dataclass(frozen=True)
class Test:
    """One threshold: ``measure <= limit`` or ``measure > limit``."""

    measure: str
    above: bool
    limit: float

    def holds(self, table: pd.DataFrame) -> np.ndarray:
        values = table[self.measure].to_numpy()
        return values > self.limit if self.above else values <= self.limit

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.limit:.4g}"

    def condition(self) -> Column:
        value = F.expr(MEASURES[self.measure])
        return value > F.lit(self.limit) if self.above else value <= F.lit(self.limit)


def _covers(rule: tuple[Test, ...], table: pd.DataFrame) -> np.ndarray:
    return np.logical_and.reduce([np.ones(len(table), dtype=bool), *[t.holds(table) for t in rule]])


def _grow(table: pd.DataFrame, bad: np.ndarray) -> tuple[Test, ...]:
    """Add the threshold with the best information gain until only bad texts are covered."""
    rule: tuple[Test, ...] = ()
    covered = np.ones(len(table), dtype=bool)
    while (covered & ~bad).any() and len(rule) < 4:
        share = np.log2((covered & bad).sum() / covered.sum())
        best = (1e-9, None)
        for measure in MEASURES:
            values = table[measure].to_numpy()
            for limit in np.unique(np.quantile(values[covered], np.linspace(0.01, 0.99, 50))):
                for above in (True, False):
                    chosen = covered & ((values > limit) if above else (values <= limit))
                    hits = (chosen & bad).sum()
                    if hits:
                        best = max(best, (hits * (np.log2(hits / chosen.sum()) - share), Test(measure, above, float(limit))),
                                   key=lambda x: x[0])
        if best[1] is None:
            break
        test = _with_margin(best[1], table[covered])
        rule += (test,)
        covered &= test.holds(table)
    return rule


def _with_margin(test: Test, table: pd.DataFrame) -> Test:
    """Move the limit halfway to the texts it picks out, so that a text just beyond it is spared."""
    chosen = table[test.measure].to_numpy()[test.holds(table)]
    edge = np.quantile(chosen, 0.1 if test.above else 0.9)
    return Test(test.measure, test.above, float((test.limit + edge) / 2))


def _worth(rule: tuple[Test, ...], table: pd.DataFrame, bad: np.ndarray) -> float:
    covered = _covers(rule, table)
    return ((covered & bad).sum() - (covered & ~bad).sum()) / max(1, covered.sum())


def learn_rules(table: pd.DataFrame, bad: np.ndarray, precision: float = 0.9) -> list[tuple[Test, ...]]:
    """Ordered conjunctions that pick out bad texts; each is right on ``precision`` of unseen texts."""
    rules: list[tuple[Test, ...]] = []
    unseen = np.arange(len(table)) % 3 == 0
    while (bad & ~unseen).sum() >= 5 and len(rules) < 12:
        rule = _grow(table[~unseen], bad[~unseen])
        # Drop final thresholds that do not help on unseen texts.
        rule = max((rule[:n] for n in range(len(rule), 0, -1)), default=(), key=lambda r: _worth(r, table[unseen], bad[unseen]))
        covered = _covers(rule, table)
        hits, checked = (covered & bad & unseen).sum(), (covered & unseen).sum()
        if not rule or not checked or hits < precision * checked:
            break
        rules.append(rule)
        table, bad, unseen = table[~covered], bad[~covered], unseen[~covered]
    return rules


def first_rule(rules: list[tuple[Test, ...]]) -> Column:
    """The text of the first rule that holds, else null."""
    chosen = F.lit(None).cast("string")
    for rule in reversed(rules):
        holds = F.lit(True)
        for test in rule:
            holds = holds & test.condition()
        chosen = F.when(holds, F.lit(" and ".join(map(str, rule)))).otherwise(chosen)
    return chosen


def apply_quality_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts, ``base_failed``, ``kept`` and the ``rule`` that rejected the text, for every row of ``docs``.

    Texts under 10 words or with over a fifth of repeated words fail the base rules; the learnt list
    judges the others.  It learns from at most ``LEARNING_TEXTS`` labelled texts that pass the base rules;
    with too few of them the list is empty and every other text is kept.
    """
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    sample = (labels.where("doc_id is not null and quality in (0, 1)").select(F.col("doc_id").cast("long"), "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(LEARNING_TEXTS))
    known = (text_statistics(whole_texts(docs).join(F.broadcast(sample.select("doc_id").distinct()), "doc_id"))
             .join(F.broadcast(sample), "doc_id").where(~base)
             .select("doc_id", "quality", *[F.expr(e).alias(m) for m, e in MEASURES.items()]).toPandas())
    known = known.sort_values([*known.columns]).sample(frac=1, random_state=1).reset_index(drop=True)
    rules = learn_rules(known[list(MEASURES)], known["quality"].to_numpy() == 0)
    return (text_statistics(docs).withColumn("base_failed", base)
            .withColumn("rule", F.when(~F.col("base_failed"), first_rule(rules)))
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))
