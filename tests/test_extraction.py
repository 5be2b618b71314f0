"""Extractors: dictionary and rules, Python batch models, held-out accuracy on stored predictions."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tessera.operators.extraction import (BatchModelExtractor, DictionaryExtractor, PatternExtractor,
                                          dictionary_from_history, extract_with)
from tessera.sources.tables import prediction_history


def _texts(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "k long, t string")


def test_dictionary_and_rules_leftmost_longest(spark):
    names = spark.createDataFrame([("Norda", "ORG"), ("Far Quay", "GPE"), ("Quay", "GPE"), ("Ottilie", "PERSON")],
                                  "text string, label string")
    ex = DictionaryExtractor(names)
    texts = ["Norda is by Far Quay", "Norda is renting a dock off Far Quay.", "We still owe $45 to Ottilie on June 3?",
             "", None, "\U0001F600 Norda, Quay"]
    got = {r.k: r.spans for r in ex.extract(_texts(spark, texts), "k", "t").collect()}
    as_tuples = {k: [(s.label, s.start, s.end) for s in v] if v is not None else None for k, v in got.items()}
    assert as_tuples[0] == [("ORG", 0, 5), ("GPE", 12, 20)]
    assert as_tuples[1] == [("ORG", 0, 5), ("GPE", 28, 36)]
    assert as_tuples[2] == [("MONEY", 13, 16), ("PERSON", 20, 27), ("DATE", 31, 37)]
    assert as_tuples[3] == [] and as_tuples[4] is None
    assert as_tuples[5] == [("ORG", 2, 7), ("GPE", 9, 13)]
    for k, text in enumerate(texts):
        for s in got[k] or []:
            assert text[s.start:s.end] == s.text


def _fake_model():
    # A made-up model for the test: tags the first "Apple" as ORG.
    def predict(texts):
        return [[("ORG", t.index("Apple"), t.index("Apple") + 5)] if "Apple" in t else [] for t in texts]
    return predict


def test_batch_model_extractor_and_routing(spark):
    df = spark.createDataFrame([(1, "a", "Apple pie $5"), (2, "b", "Apple pie $5"), (3, "c", "x")],
                               "request_id long, model string, stripped string")
    routed = extract_with(df, {"a": BatchModelExtractor(_fake_model, name="fake"), "b": PatternExtractor()})
    got = {r.request_id: [(s.label, s.text) for s in r.spans] for r in routed.collect()}
    assert got == {1: [("ORG", "Apple")], 2: [("MONEY", "$5")]}


def test_held_out_recall_on_stored_predictions(spark, sf001):
    history = prediction_history(spark, sf001)
    train, test = history.where(F.col("seq") % 2 == 0), history.where(F.col("seq") % 2 == 1)
    ex = DictionaryExtractor(dictionary_from_history(train))
    pred = ex.extract(test.select(F.col("seq").alias("k"), F.col("input_text").alias("t")), "k", "t")
    p = pred.select("k", F.explode("spans").alias("s")).select("k", "s.label", "s.start", "s.end")
    g = test.select(F.col("seq").alias("k"), F.explode("output").alias("s")).select("k", "s.label", "s.start", "s.end")
    hits = p.intersect(g).count()
    assert hits / g.count() >= 0.9
    # Records of long texts label few of the names in them, so precision can only be judged on short ones.
    short = test.where(F.length("input_text") < 400).select(F.col("seq").alias("k"))
    p, g = p.join(short, "k", "left_semi"), g.join(short, "k", "left_semi")
    hits = p.intersect(g).count()
    assert hits / g.count() >= 0.9
    assert hits / p.count() >= 0.8


def test_broadcast_and_join_paths_agree(spark, sf001):
    history = prediction_history(spark, sf001)
    names = dictionary_from_history(history)
    texts = history.select(F.col("seq").alias("k"), F.col("input_text").alias("t"))
    edge = _texts(spark, ["Keldar Bay., and Keldar Bayou", "(Keldar Bay) Keldar  Bay", "Sabeth!? Sabeth's",
                          "\U0001F600Sabeth Sabeth"]).withColumn("k", F.col("k") - 100)
    texts = texts.unionByName(edge)
    fast = {r.k: r.spans for r in DictionaryExtractor(names).extract(texts, "k", "t").collect()}
    slow = {r.k: r.spans for r in DictionaryExtractor(names, broadcast_entries=0).extract(texts, "k", "t").collect()}
    assert fast == slow
    assert [(s.text, s.start) for s in fast[-100]] == [("Keldar Bay", 0)]


def test_long_and_punctuated_names_are_found_either_way(spark):
    names = spark.createDataFrame([("Bank of the Outer North Coast", "ORG"), ("Acme Inc.", "ORG"), ("Acme", "ORG"), ("Mount Oru", "LOC")],
                                  "text string, label string")
    texts = _texts(spark, ["The Bank of the Outer North Coast lends.", "Acme Inc. pays Acme, not Acme Inc.!", "Up Mount Oru"])
    for broadcast in (200_000, 0):
        rows = DictionaryExtractor(names, broadcast_entries=broadcast).extract(texts, "k", "t").collect()
        got = {r.k: [s.text for s in r.spans] for r in rows}
        assert got == {0: ["Bank of the Outer North Coast"], 1: ["Acme Inc.", "Acme", "Acme Inc."], 2: ["Mount Oru"]}


def test_models_load_once_per_worker_and_give_no_overlaps(spark, scratch):
    folder = tempfile.mkdtemp(dir=scratch)

    def load():
        handle, _ = tempfile.mkstemp(prefix=f"{os.getpid()}-", dir=folder)
        os.close(handle)
        return lambda texts: [[("A", 0, 2), ("B", 1, 3), ("C", 2, 3)] for _ in texts]

    df = spark.range(64).selectExpr("id as k", "'abc' as t").repartition(16)
    rows = BatchModelExtractor(load, name=folder).extract(df, "k", "t").collect()
    assert all([s.label for s in r.spans] == ["A", "C"] for r in rows)
    workers = [name.split("-")[0] for name in os.listdir(folder)]
    assert len(workers) == len(set(workers))
