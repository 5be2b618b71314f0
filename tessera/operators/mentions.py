"""Who is mentioned in the stored predictions: a network of names that occur together, and texts without personal names."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NETWORK_LABELS = ("PERSON", "ORG", "GPE")
#: A very frequent name has links with very many others; both sides of the joins that look up its count are spread over so many keys.
SPREAD = 8


def mention_network(history: DataFrame, labels: Sequence[str] = NETWORK_LABELS) -> DataFrame:
    """Pairs of different mentions, which are (label, text), that at least one record has together.

    ``records`` counts the records with both, ``strength`` is their share of the records with at least one of the two.  Each pair
    comes once, the smaller mention first.  Repeated and unordered mentions in a record make no difference.
    """
    wanted = F.filter("output", lambda s: s["label"].isin(list(labels)) & s["text"].isNotNull())
    mentions = F.array_sort(F.array_distinct(F.transform(wanted, lambda s: F.struct(s["label"].alias("label"), s["text"].alias("text")))))
    found = history.select(mentions.alias("m"))
    counts = found.select(F.explode("m").alias("mention")).groupBy("mention").agg(F.count(F.lit(1)).alias("n"))
    # Pairs are made within one record at a time and counted before they are shuffled.
    later = lambda i: F.slice("m", i + 2, F.size("m"))
    pairs = (found.where(F.size("m") > 1)
             .select(F.explode(F.flatten(F.transform("m", lambda a, i: F.transform(later(i), lambda b: F.struct(a.alias("a"), b.alias("b")))))).alias("p"))
             .groupBy("p.a", "p.b").agg(F.count(F.lit(1)).alias("records")))
    spread = counts.withColumn("part", F.explode(F.array(*[F.lit(i) for i in range(SPREAD)])))
    for side, other in (("a", "b"), ("b", "a")):
        count = spread.select(F.col("mention").alias(side), F.col("part").alias(f"part_{side}"), F.col("n").alias(f"n_{side}"))
        pairs = pairs.withColumn(f"part_{side}", F.pmod(F.xxhash64(other), F.lit(SPREAD)).cast("int")).join(count, [side, f"part_{side}"])
    return pairs.select(F.col("a.label").alias("label_a"), F.col("a.text").alias("text_a"), F.col("b.label").alias("label_b"),
                        F.col("b.text").alias("text_b"), "records", (F.col("records") / (F.col("n_a") + F.col("n_b") - F.col("records"))).alias("strength"))


def mask_names(text: str, names: Sequence[str], mask: str) -> tuple[str, int]:
    """``text`` with every stretch that occurrences of ``names`` cover replaced by ``mask``, and the number of stretches."""
    found = []
    for name in names:
        at = text.find(name)
        while at >= 0:
            found.append((at, at + len(name)))
            at = text.find(name, at + 1)
    parts, end, stretches = [], 0, 0
    for start, stop in sorted(found):
        # Occurrences side by side are one stretch.
        if not stretches or start > end:
            parts += [text[end:start], mask]
            stretches += 1
        end = max(end, stop)
    return "".join([*parts, text[end:]]), stretches


def redact_history(history: DataFrame, label: str = "PERSON", mask: str = "[PERSON]") -> DataFrame:
    """Each record's ``input_text`` without the names that its spans of ``label`` hold: ``seq``, ``redacted_text``, ``names``, ``masks``.

    Every occurrence of a name goes, also where no span marks it, inside longer words and where occurrences overlap.  Records without
    names keep their text; a null text stays null.
    """
    names = F.array_distinct(F.transform(F.filter("output", lambda s: (s["label"] == label) & (s["text"] != "")), lambda s: s["text"]))

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [n or [] for n in batch.column("names").to_pylist()]
            done = [(None, 0) if t is None else mask_names(t, n, mask) for t, n in zip(batch.column("input_text").to_pylist(), own)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("seq"), pa.array([d[0] for d in done], pa.string()), pa.array([len(n) for n in own], pa.int32()),
                 pa.array([d[1] for d in done], pa.int32())], ["seq", "redacted_text", "names", "masks"])

    return history.select("seq", "input_text", names.alias("names")).mapInArrow(redact, "seq long, redacted_text string, names int, masks int")
