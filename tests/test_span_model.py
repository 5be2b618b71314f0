"""Learned extractors on held-out texts, on names they have not seen, and per model."""

from __future__ import annotations

import os
import random
import uuid

import numpy as np
import pytest
from tessera.plans import extractors
from tessera.sources.tables import prediction_history

HISTORY = "seq long, model string, input_text string, output array<struct<label:string,text:string,start:int,end:int>>"


def made_up_history(spark):
    """Made-up predictions: one model knows places only, the other people only, a third nothing at all."""
    draw = random.Random(6)
    name = lambda: "".join(draw.choices("bdfgklmnrs", k=3)).capitalize() + draw.choice(["ia", "or", "en"])
    rows = []
    for i in range(600):
        person, place = name(), name()
        text = draw.choice([f"Ask {person} to come to {place} soon.", f"We met {person} in {place} today, and it rained."])
        model, label, found = [("places", "GPE", place), ("people", "PERSON", person), ("none", None, None)][i % 3]
        rows.append((i, model, text, [(label, found, text.index(found), text.index(found) + len(found))] if found else []))
    return spark.createDataFrame(rows + [(900, "places", "", None), (901, None, "x", []), (902, "places", None, [None])], HISTORY)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_evaluation_on_held_out_records(spark, folder, request):
    tables = request.getfixturevalue(folder)
    records = prediction_history(spark, tables).collect()
    rows = {r["model"]: r for r in extractors.extractor_evaluation(spark, tables).collect()}
    assert set(rows) == {r["model"] for r in records}
    for model, row in rows.items():
        test = [r for r in records if r["model"] == model and r["seq"] % 5 == 0]
        assert row["test_records"] == len(test) and row["train_records"] == sum(1 for r in records if r["model"] == model) - len(test)
        assert row["reference_spans"] == sum(len({(s["label"], s["text"]) for s in r["output"] or ()}) for r in test)
        assert row["correct_spans"] <= min(row["reference_spans"], row["predicted_spans"])
        assert len(test) < 50 or row["mean_f1"] >= 0.85


def test_names_never_seen_are_found(spark, sf001):
    rows = extractors.new_name_finder(spark, sf001).collect()
    names = {(s["label"], s["text"]) for r in prediction_history(spark, sf001).collect() for s in r["output"] if s["label"] in extractors.NAME_LABELS and s["text"]}
    for row in rows:
        own = sorted(text for label, text in names if label == row["label"])
        held_out = set(own[4::5])
        assert row["held_out"] == len(held_out)
        assert row["reference"] == sum(len({s["text"] for s in r["output"] if s["label"] == row["label"]} & held_out) for r in prediction_history(spark, sf001).collect())
        assert row["recall"] >= 0.85 and row["precision"] >= 0.75


def test_texts_are_searched_for_parts_of_words(spark):
    texts = spark.createDataFrame([(1, "banana"), (2, "ban"), (3, None), (4, "xanay")], "k long, t string")
    wanted = spark.createDataFrame([("ana",), ("zz",)], "s string")
    assert sorted(r[0] for r in extractors.texts_that_hold(texts, "k", "t", wanted).collect()) == [1, 4]
    assert extractors.texts_that_hold(texts, "k", "t", wanted.where("false")).count() == 0
