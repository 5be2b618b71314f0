"""What the pipeline's stages keep, and the pipeline as a whole.  All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tessera.llm.near_duplicates import drop_near_duplicates
from tessera.llm.quality_model import drop_low_quality

DRAW = random.Random(11)
WORDS = ["".join(DRAW.choices("abcdefghij", k=DRAW.randint(3, 8))) for _ in range(500)]


def prose(n: int) -> str:
    return " ".join(DRAW.choices(WORDS, k=n))


def test_one_document_of_each_group_stays(spark):
    text = prose(200)
    rows = [(9, text, "first copy"), (4, f"{text} more", "smallest id"), (12, prose(50), "own text"), (13, None, "null"), (14, "", "empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, content string")
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert {r.content for r in left.collect()} == {"smallest id", "own text", "null", "empty"}
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_a_text_is_not_dropped_for_another_one_with_its_id(spark):
    copied, own, without = prose(80), prose(80), prose(80)
    rows = [(1, copied), (2, copied), (2, own), (2, own), (None, without), (None, copied), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = [tuple(r) for r in drop_near_duplicates(docs).collect()]
    assert sorted(left, key=str) == sorted([(1, copied), (2, own), (None, without), (None, None)], key=str)


def test_rejected_documents_go_and_others_stay_as_they_are(spark):
    good, bad = WORDS[:250], WORDS[250:]
    rows = [(i, " ".join(DRAW.choices(good if i % 2 else bad, k=60)), f"row {i}", i % 2) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string, quality int")
    left = drop_low_quality(docs, docs.select("doc_id", "quality"), keep_from=0.5)
    assert left.columns == docs.columns
    kept = {tuple(r) for r in left.collect()}
    assert kept <= set(rows)
    assert sum((row in kept) == (row[3] == 1) for row in rows) > 0.95 * len(rows)


@pytest.fixture(scope="module")
def tables(spark, scratch):
    """Good and bad texts, a copy, and one credential, which is made up."""
    good, bad = WORDS[:250], WORDS[250:]
    texts = [(i, " ".join(DRAW.choices(good if i % 2 else bad, k=60)), i % 2) for i in range(300)]
    texts += [(1001, texts[1][1], 1), (1003, " ".join(DRAW.choices(good, k=60)) + ' token = "0f3a9c77d2e14b58a6c0ffee12ab34cd56ef7890"', 1)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, quality int").repartition(4)
    docs.select("doc_id", "text").write.parquet(f"{scratch}/pipeline/documents.parquet")
    docs.select("doc_id", "quality").write.parquet(f"{scratch}/pipeline/labels.parquet")
    return f"{scratch}/pipeline"


def test_pipeline_packs_what_its_stages_keep(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables)
        assert docs.columns == ["doc_id", "text"]
    left = {r.doc_id: r.text for r in docs.collect()}
    assert 1001 not in left and "0f3a9c77" not in left[1003]
    assert sum(i % 2 for i in left) > 0.95 * len(left) > 120
    pieces = corpus_pipeline.run(spark, tables).collect()
    assert {r.doc_id for r in pieces} == set(left)
