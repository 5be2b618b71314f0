"""Span extraction over tables of texts, with pluggable extractors.

An *extractor* turns a frame with a key and a text column into the same keys with a ``spans``
column (``array<struct<label, text, start, end>>``, 0-based end-exclusive code points of the
given text, sorted by start, without overlaps).  Three kinds are provided:

* :class:`PatternExtractor` -- MONEY and DATE rules as native regular expressions.
* :class:`DictionaryExtractor` -- the rules plus a dictionary of known names (PERSON, ORG,
  GPE, ...).  Candidate word sequences of each text are equi-joined with the dictionary (the
  dictionary is broadcast only when its size is checked to be small), then overlapping matches
  are resolved leftmost-longest per text by a fold over its few matches.  The dictionary can be
  learned from stored predictions with :func:`dictionary_from_history`.
* :class:`BatchModelExtractor` -- any Python model that maps a batch of texts to span lists,
  run with ``mapInPandas``; the model is loaded once per Python worker and version.
"""

from __future__ import annotations

import importlib.util
import sys
import uuid

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.spans import SPANS_TYPE, pattern_spans
from tessera.operators.sizing import broadcast_if_small

# Code of this module runs inside Python tasks; ship it with the task so that executors
# need not have the package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Punctuation that may trail a name in running text and is not part of it.
_TRAILING = r"[.,;:!?]+$"
# Runs of non-space and of space characters, which together cover a text.
_PIECES = r"(\S+|\s+)"


def _sorted_without_overlaps(candidates: Column) -> Column:
    """Leftmost-longest selection: sort by start then longer first, keep spans clear of the last kept."""
    ordered = F.array_sort(candidates, lambda a, b: F.when(a["start"] < b["start"], -1)
                           .when(a["start"] > b["start"], 1)
                           .when(a["end"] > b["end"], -1).when(a["end"] < b["end"], 1).otherwise(0))
    init = F.struct(F.lit(0).alias("stop"), F.array().cast(SPANS_TYPE).alias("kept"))

    def step(state, s):
        take = s["start"] >= state["stop"]
        return F.struct(F.when(take, s["end"]).otherwise(state["stop"]).alias("stop"),
                        F.when(take, F.array_append(state["kept"], s)).otherwise(state["kept"]).alias("kept"))

    return F.aggregate(ordered, init, step, lambda st: st["kept"])


@dataclass(frozen=True)
class PatternExtractor:
    """MONEY and DATE spans from native regular expressions; no Python worker is involved."""

    name: str = "patterns"
    version: str = "1"

    def extract(self, df: DataFrame, key: str, text: str) -> DataFrame:
        return df.select(key, pattern_spans(F.col(text)).alias("spans"))


def dictionary_from_history(history: DataFrame, rule_labels=("MONEY", "DATE")) -> DataFrame:
    """Known names from stored predictions: each span text with its most frequent label.

    Every label is learned but ``rule_labels``, which the rules find.
    Only spans whose text matches the input at their offsets are used.  A text seen with
    several labels takes the most frequent one, ties to the smallest label.
    """
    spans = (history.select("input_text", F.explode("output").alias("s"))
             .where(~F.col("s.label").isin(list(rule_labels)) & F.col("s.text").isNotNull()
                    & (F.length(F.trim(F.col("s.text"))) > 0)
                    & (F.substring("input_text", F.col("s.start") + 1, F.col("s.end") - F.col("s.start"))
                       == F.col("s.text"))))
    counts = spans.groupBy(F.col("s.text").alias("text"), F.col("s.label").alias("label")).agg(
        F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("text").agg(F.max_by("label", F.struct("n", F.lit(0) - F.ascii("label"))).alias("label"),
                                      F.max("n").alias("n"))
    return best.select("text", "label", F.size(F.split("text", r"\s+")).alias("words"))


# Characters that separate words, as Java's \s sees them.
_SPACE = " \t\n\x0b\f\r"
_TRAIL = ".,;:!?"


def _automaton_available() -> bool:
    return importlib.util.find_spec("ahocorasick") is not None


def _word_matches(automaton, t: str):
    """Dictionary hits that start at a word start and end at a word end (trailing punctuation
    allowed), as (label, text, start, end) in code points."""
    out = []
    n = len(t)
    for last, (name, label) in automaton.iter(t):
        start, end = last - len(name) + 1, last + 1
        if start > 0 and t[start - 1] not in _SPACE:
            continue
        j = end
        while j < n and t[j] in _TRAIL:
            j += 1
        if j < n and t[j] not in _SPACE:
            continue
        out.append({"label": label, "text": name, "start": start, "end": end})
    return out


def _leftmost_longest(candidates: list) -> list:
    """Spans in order of their start, longer first, without those that overlap the last one kept."""
    kept, stop = [], 0
    for s in sorted(candidates, key=lambda s: (s["start"], -s["end"])):
        if s["start"] >= stop:
            kept.append({name: s[name] for name in ("label", "text", "start", "end")})
            stop = s["end"]
    return kept


def _dictionary_matcher(entries_bc):
    """A vectorised UDF from texts and their rule spans to all spans without overlaps.

    It matches the broadcast dictionary, with one automaton per worker and broadcast.
    """
    token = uuid.uuid4().hex

    @F.pandas_udf(SPANS_TYPE)
    def match(texts, rules):
        import pandas as pd
        from tessera.operators.worker_cache import kept

        def build():
            import ahocorasick
            automaton = ahocorasick.Automaton()
            for name, label in entries_bc.value:
                automaton.add_word(name, (name, label))
            automaton.make_automaton()
            return automaton

        automaton = kept(token, build)
        empty = len(entries_bc.value) == 0
        return pd.Series([None if t is None else _leftmost_longest(
            [*([] if empty else _word_matches(automaton, t)), *(() if found is None else found)])
            for t, found in zip(texts, rules)])

    return match


@dataclass(frozen=True)
class DictionaryExtractor:
    """Dictionary names plus MONEY/DATE rules, resolved leftmost-longest.

    A dictionary of at most ``broadcast_entries`` names (checked by counting) is broadcast and
    matched inside Arrow batches with an Aho-Corasick automaton; a larger one is matched by
    joining candidate word sequences with it.  Both match whole words only: a name must start at
    the text start or after a space and end at the text end, before a space, or before trailing
    punctuation (``.,;:!?``) that itself ends at a space or the text end.
    """

    dictionary: DataFrame = field(hash=False, compare=False)
    broadcast_entries: int = 200_000
    name: str = "dictionary"
    version: str = "1"

    def extract(self, df: DataFrame, key: str, text: str) -> DataFrame:
        entries = None
        if _automaton_available():
            entries = [(r["text"], r["label"]) for r in
                       self.dictionary.select("text", "label").limit(self.broadcast_entries + 1).collect()]
            if len(entries) > self.broadcast_entries:
                entries = None
        if entries is None:
            return self._extract_by_join(df, key, text)
        # Names with space around them are no whole words.
        usable = [(t, lab) for t, lab in entries if t and t[0] not in _SPACE and t[-1] not in _SPACE]
        spans = _dictionary_matcher(df.sparkSession.sparkContext.broadcast(usable))
        return df.select(key, spans(F.col(text), pattern_spans(F.col(text))).alias("spans"))

    def _extract_by_join(self, df: DataFrame, key: str, text: str) -> DataFrame:
        """Dictionary matching as a join, for dictionaries too large to broadcast."""
        k = self.dictionary.agg(F.max(F.size(F.split("text", r"\s+")))).first()[0] or 1
        # Contiguous word and space pieces; a running sum of their lengths gives code-point offsets.
        pieces = F.regexp_extract_all(F.col(text), F.lit(_PIECES), 1)
        exploded = df.select(key, F.posexplode(pieces).alias("pos", "piece"))
        w = Window.partitionBy(key).orderBy("pos")
        before = w.rowsBetween(Window.unboundedPreceding, -1)
        leads = [F.lead("piece", j).over(w) for j in range(1, 2 * k - 1)]
        words = exploded.select(
            key, "piece", F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0)).alias("start"),
            *[c.alias(f"_l{j}") for j, c in enumerate(leads, start=1)])
        words = words.where(~F.col("piece").rlike(r"^\s"))
        cand = [F.col("piece")]
        for n in range(2, k + 1):
            cand.append(F.concat(F.col("piece"), *[F.col(f"_l{j}") for j in range(1, 2 * n - 1)]))
        cands = (words.select(key, "start", F.explode(F.array(*cand)).alias("c"))
                 .where(F.col("c").isNotNull())
                 # A name may end in punctuation itself: try the candidate with all, some and none of it.
                 .select(key, "start", "c", F.explode(F.sequence(F.length(F.regexp_replace("c", _TRAILING, "")), F.length("c"))).alias("n"))
                 .select(key, "start", F.substring("c", F.lit(1), F.col("n")).alias("ctext")))
        names = broadcast_if_small(self.dictionary.select(F.col("text").alias("ctext"), "label"))
        hits = cands.join(names, "ctext").select(
            key, F.struct("label", F.col("ctext").alias("text"), F.col("start").cast("int").alias("start"),
                          (F.col("start") + F.length("ctext")).cast("int").alias("end")).alias("s"))
        found = hits.groupBy(key).agg(F.collect_list("s").alias("_d"))
        rules = pattern_spans(F.col(text))
        joined = df.select(key, text).join(found, key, "left")
        allspans = F.concat(F.coalesce("_d", F.array().cast(SPANS_TYPE)), F.coalesce(rules, F.array().cast(SPANS_TYPE)))
        return joined.select(key, F.when(F.col(text).isNull(), F.lit(None).cast(SPANS_TYPE))
                             .otherwise(_sorted_without_overlaps(allspans)).alias("spans"))


# Python models ---------------------------------------------------------------------------

@dataclass(frozen=True)
class BatchModelExtractor:
    """Runs a Python model over Arrow batches of texts.

    ``load`` is a picklable zero-argument factory returning ``predict(texts) -> spans`` where
    each span is ``(label, start, end)`` in code points.  Span texts are cut from the input, so
    they always match the offsets.  The model is loaded once per worker process and version.
    """

    load: Callable[[], Callable[[list], list]] = field(hash=False, compare=False)
    name: str = "model"
    version: str = "1"

    def extract(self, df: DataFrame, key: str, text: str) -> DataFrame:
        load, cache_key = self.load, (self.name, self.version)
        key_type = df.schema[key].dataType.simpleString()

        def run(batches):
            import pandas as pd
            from tessera.operators.worker_cache import kept
            model = kept(cache_key, load)
            for pdf in batches:
                texts = pdf[text].tolist()
                present = [t for t in texts if t is not None]
                found = iter(model(present) if present else [])
                out = []
                for t in texts:
                    if t is None:
                        out.append(None)
                        continue
                    spans = []
                    for span in sorted(next(found), key=lambda s: (s[1], -s[2])):
                        if not spans or span[1] >= spans[-1][2]:
                            spans.append(span)
                    out.append([{"label": lab, "text": t[s:e], "start": int(s), "end": int(e)} for lab, s, e in spans])
                yield pd.DataFrame({key: pdf[key], "spans": out})

        return df.select(key, text).mapInPandas(run, f"{key} {key_type}, spans {SPANS_TYPE.simpleString()}")


def extract_with(df: DataFrame, extractors: Mapping[str, object], key: str = "request_id",
                 text: str = "stripped", model: str = "model") -> DataFrame:
    """Spans for each row using the extractor registered for the row's model name.

    Rows sharing an extractor object are processed together; rows of unregistered models get
    NULL spans.
    """
    groups: dict[int, tuple[object, list[str]]] = {}
    for name, ex in extractors.items():
        groups.setdefault(id(ex), (ex, []))[1].append(name)
    parts = []
    for ex, names in groups.values():
        part = df.where(F.col(model).isin(names)).select(key, text)
        parts.append(ex.extract(part, key, text))
    if not parts:
        return df.select(key, F.lit(None).cast(SPANS_TYPE).alias("spans"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
