"""Jobs that learn span extractors from the prediction history and measure them."""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.sequence import consecutive_ids
from tessera.operators.span_model import add_spans, load_span_models, save_span_models, train_span_models
from tessera.session import new_work_dir
from tessera.sources.tables import prediction_history

NAME_LABELS = ("PERSON", "ORG", "GPE")
STRINGS_AT_ONCE = 100_000


def _pairs(spans: str):
    """The different (label, text) of an array of spans."""
    return F.array_distinct(F.transform(F.coalesce(F.col(spans), F.array()), lambda s: F.struct(s["label"].alias("label"), s["text"].alias("text"))))


def evaluate_extractors(history: DataFrame, out_root: str, every: int = 5) -> DataFrame:
    """Learn one extractor per model, save it, and score it on the records whose ``seq`` is divisible by ``every``.

    The extractors go to ``out_root/extractors``, one row for each scored text to ``out_root/metrics``.  Spans are compared as different
    (label, text) pairs of a record; extractors see the texts alone.
    """
    spark = history.sparkSession
    held_out = F.col("seq") % every == 0
    save_span_models(spark, train_span_models(history.where(~held_out)), f"{out_root}/extractors")
    found = add_spans(history.where(held_out).select("seq", "model", "input_text", _pairs("output").alias("stored")), load_span_models(spark, f"{out_root}/extractors"))
    reference, predicted, correct = F.size("stored"), F.size(_pairs("spans")), F.size(F.array_intersect("stored", _pairs("spans")))
    scored = found.select("seq", "model", F.length("input_text").alias("input_length"), reference.alias("reference_spans"), predicted.alias("predicted_spans"),
                          correct.alias("correct_spans"), "latency_ms")
    f1 = F.when(F.col("reference_spans") + F.col("predicted_spans") == 0, 1.0).otherwise(
        2 * F.col("correct_spans") / (F.col("reference_spans") + F.col("predicted_spans")))
    scored.withColumn("f1", f1).write.mode("overwrite").parquet(f"{out_root}/metrics")
    metrics = spark.read.parquet(f"{out_root}/metrics").groupBy("model").agg(
        *[F.sum(c).alias(c) for c in ("reference_spans", "predicted_spans", "correct_spans")], F.avg("f1").alias("mean_f1"), F.avg("latency_ms").alias("mean_latency_ms"))
    counts = history.groupBy("model").agg(F.count_if(~held_out).alias("train_records"), F.count_if(held_out).alias("test_records"))
    sums = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("reference_spans", "predicted_spans", "correct_spans")]
    return counts.join(metrics, "model", "left").select("model", "train_records", "test_records", *sums, "mean_f1", "mean_latency_ms")


def extractor_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality and speed of one extractor per model, learnt from the stored predictions."""
    return evaluate_extractors(prediction_history(spark, tables_dir), new_work_dir(spark, "evaluation"))


def numbered_names(history: DataFrame, labels: tuple[str, ...] = NAME_LABELS) -> DataFrame:
    """The different names of each label, numbered 1, 2, ... in code-point order: ``label``, ``text``, ``number``."""
    names = history.select(F.explode("output").alias("s")).where(F.col("s.label").isin(list(labels)) & (F.col("s.text") != "")).select("s.label", "s.text").distinct()
    ordered = consecutive_ids(names, [F.col("label"), F.col("text")])
    first = ordered.groupBy("label").agg(F.min("n").alias("first"))
    return ordered.join(F.broadcast(first), "label").select("label", "text", (F.col("n") - F.col("first") + 1).alias("number"))


def texts_that_hold(records: DataFrame, key: str, text: str, wanted: DataFrame) -> DataFrame:
    """Keys of the records whose text holds any of the strings in the only column of ``wanted``, also inside words.

    Strings are sent to the workers ``STRINGS_AT_ONCE`` at a time, each time against all records.
    """
    blocks = -(-wanted.count() // STRINGS_AT_ONCE)
    found = records.select(key).where("false")
    for block in range(blocks):
        strings = [r[0] for r in wanted.where(F.pmod(F.xxhash64(wanted.columns[0]), F.lit(blocks)) == block).collect()]

        def search(batches: Iterator[pa.RecordBatch], strings=strings) -> Iterator[pa.RecordBatch]:
            automaton = ahocorasick.Automaton()
            for string in strings:
                automaton.add_word(string, True)
            automaton.make_automaton()
            for batch in batches:
                held = [bool(strings) and t is not None and next(automaton.iter(t), None) is not None for t in batch.column(text).to_pylist()]
                yield batch.select([key]).filter(pa.array(held, pa.bool_()))

        found = found.unionByName(records.select(key, text).mapInArrow(search, found.schema))
    return found.distinct()


def find_new_names(history: DataFrame, out_root: str, every: int = 5) -> DataFrame:
    """Learn to tell names by their surroundings, and measure that on names which no training record holds.

    Every fifth name of each label is held out, with all records that hold it.  The trained extractor goes to ``out_root/extractor`` and the names that it
    finds in the records held out, with their offsets, to ``out_root/found``.
    """
    spark = history.sparkSession
    numbered_names(history).write.parquet(f"{out_root}/names")
    names = spark.read.parquet(f"{out_root}/names").withColumn("held_out", F.col("number") % every == 0)
    new = names.where("held_out").select("label", "text")
    all_texts = F.concat_ws("\0", "input_text", F.filter(F.col("output.text"), lambda t: t.isNotNull()))
    texts_that_hold(history.select("seq", all_texts.alias("texts")), "seq", "texts", new.select("text").distinct()).write.parquet(f"{out_root}/test_records")
    test = spark.read.parquet(f"{out_root}/test_records")

    pooled = history.withColumn("model", F.lit("names"))
    save_span_models(spark, train_span_models(pooled.join(test, "seq", "left_anti"), hide_words=0.8), f"{out_root}/extractor")
    spans = add_spans(pooled.join(test, "seq", "left_semi").select("seq", "model", "input_text"), load_span_models(spark, f"{out_root}/extractor"))
    (spans.select("seq", F.explode("spans").alias("s")).select("seq", "s.*").where(F.col("label").isin(list(NAME_LABELS)))
     .write.mode("overwrite").parquet(f"{out_root}/found"))

    found = spark.read.parquet(f"{out_root}/found").select("seq", "label", "text").distinct()
    found = found.join(names.where("not held_out").select("label", "text"), ["label", "text"], "left_anti").withColumn("predicted", F.lit(1))
    stored = history.select("seq", F.explode("output").alias("s")).select("seq", "s.label", "s.text").distinct().join(new, ["label", "text"], "left_semi")
    both = stored.withColumn("reference", F.lit(1)).join(found, ["seq", "label", "text"], "full")
    counts = both.groupBy("label").agg(F.count("reference").alias("reference"), F.count("predicted").alias("predicted"),
                                       F.count_if(F.col("reference").isNotNull() & F.col("predicted").isNotNull()).alias("correct"))
    return new.groupBy("label").agg(F.count(F.lit(1)).alias("held_out")).join(counts, "label").select(
        "label", "held_out", "reference", "predicted", "correct", (F.col("correct") / F.col("reference")).alias("recall"),
        F.when(F.col("predicted") > 0, F.col("correct") / F.col("predicted")).alias("precision"))


def new_name_finder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well an extractor trained on the history finds people, organisations and places that it has never seen."""
    return find_new_names(prediction_history(spark, tables_dir), new_work_dir(spark, "new-names"))
