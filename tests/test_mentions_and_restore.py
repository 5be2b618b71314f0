"""Mention network, redacted texts and the import of an export, against plain Python."""

from __future__ import annotations

import itertools
import os
import re
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.operators.mentions import mask_names
from tessera.plans import restore, service
from tessera.sources.history_store import HistoryStore
from tessera.sources.tables import prediction_dump, prediction_history, table_path

from .oracle import spark_rows


@pytest.fixture(params=["sf001", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_network_equals_brute_force(spark, tables):
    single, pairs = Counter(), Counter()
    for r in prediction_history(spark, tables).collect():
        own = sorted({(s["label"], s["text"]) for s in r["output"] or () if s and s["label"] in ("PERSON", "ORG", "GPE") and s["text"] is not None})
        single.update(own)
        pairs.update(itertools.combinations(own, 2))
    want = {(*a, *b): (n, n / (single[a] + single[b] - n)) for (a, b), n in pairs.items()}
    rows = service.mention_network(spark, tables).collect()
    assert len(rows) == len(want)
    assert all(want[tuple(r)[:4]] == (r["records"], pytest.approx(r["strength"])) for r in rows)


def covered(text, names):
    """Code points in any occurrence of a name, one place at a time."""
    gone = [False] * len(text)
    for name in names:
        for at in range(len(text) - len(name) + 1):
            if text.startswith(name, at):
                gone[at:at + len(name)] = [True] * len(name)
    return gone


def test_masks_cover_overlapping_names():
    for text, names in [("anana banana", ["ana"]), ("Ann Anna Annan", ["Ann", "nan"]), ("abcabc", ["abc"]), ("xx", []), ("é\U0001f600é", ["\U0001f600", "é"])]:
        gone = covered(text, names)
        want = re.sub("\0+", "#", "".join("\0" if g else c for c, g in zip(text, gone)))
        assert mask_names(text, names, "#") == (want, want.count("#"))


def test_redacted_history_equals_brute_force(spark, tables):
    records = {r["seq"]: r for r in prediction_history(spark, tables).collect()}
    rows = service.redact_history(spark, tables).collect()
    assert len(rows) == len(records)
    for r in rows:
        text = records[r["seq"]]["input_text"]
        names = {s["text"] for s in records[r["seq"]]["output"] or () if s and s["label"] == "PERSON" and s["text"]}
        assert r["names"] == len(names)
        if len(text) < 3_000:
            want = re.sub("\0+", "\1", "".join("\0" if g else c for c, g in zip(text, covered(text, names))))
            assert (r["redacted_text"], r["masks"]) == (want.replace("\1", "[PERSON]"), want.count("\1"))
        assert not any(n in part for n in names for part in r["redacted_text"].split("[PERSON]"))


def test_import_adds_an_export_once(spark, tables, scratch):
    root = os.path.join(scratch, f"import-{uuid.uuid4().hex[:8]}")
    store = HistoryStore(root=f"{root}/history", base=table_path(tables, "prediction_history"))
    dump = prediction_dump(spark, tables)
    before = store.read(spark).agg(F.max("seq"), F.count("seq")).first()
    found = restore.import_history(dump, store, f"{root}/quarantine")
    rows = spark_rows(found)
    assert len(rows) == dump.select("record_key").distinct().count()
    good = sorted((r for r in found.collect() if r["fault"] is None), key=lambda r: (r["ts"], r["record_key"]))
    assert [r["seq"] for r in good] == list(range(before[0] + 1, before[0] + 1 + len(good)))
    assert all(r["seq"] is None and r["ts"] is None for r in found.collect() if r["fault"] is not None)
    assert spark_rows(restore.import_history(dump.orderBy(F.desc("record_key")), store, f"{root}/quarantine")) == rows
    assert store.read(spark).count() == before[1] + len(good)
    # A later append goes on after the imported records.
    assert store.reserve(spark, "next", 1) == before[0] + len(good)
    decoded = {(r["input_text"], r["ts"]): r["output"] for r in service.history_decode(spark, tables).collect()}
    stored = spark.read.parquet(store.batch_path(f"import-{restore.export_digest(dump)}")).collect()
    assert all(decoded[r["input_text"], r["ts"]] == r["output"] and r["id"] == str(r["seq"]) for r in stored)
