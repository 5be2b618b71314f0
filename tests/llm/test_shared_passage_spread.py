"""A passage that most documents share, in many partitions."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm.shared_substrings import Stretches, _dealt, _splitters, remove_repeated_passages, stretches_of


@pytest.fixture
def many_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_passage_in_most_documents_equals_brute_force(spark, many_partitions):
    draw = random.Random(8)
    prose = lambda n: " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(n))  # made up
    passage = prose(20)
    texts = [prose(draw.randint(0, 12)) + passage[draw.randint(0, 10):] + prose(3) if i % 4 else "z" * draw.randint(40, 400) for i in range(1_500)]
    seen, expected = {}, {}
    for i, text in enumerate(texts):
        gone = bytearray(len(text))
        for k in range(len(text) - 49):
            if seen.setdefault(text[k:k + 50], i) < i:
                gone[k:k + 50] = b"\1" * 50
        expected[i] = (sum(gone), hashlib.sha256("".join(c for c, g in zip(text, gone) if not g).encode()).hexdigest())
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(12)
    assert len(_splitters(docs.withColumn("version", F.lit(0).cast("long")))[1]) >= 1  # a leading string too frequent for one range
    found = remove_repeated_passages(docs).select("row.doc_id", "n_removed", "kept_sha256").collect()
    assert {r[0]: (r[1], r[2]) for r in found} == expected


def test_only_chosen_stretches_are_dealt():
    text = np.frombuffer(bytes(range(256)), np.uint8)
    own = Stretches.join(list(stretches_of(text, np.array([0, 256]), np.array([1]), np.array([0]))))
    target, chosen = np.arange(len(own.doc)) % 2, np.arange(len(own.doc)) > 1
    used, packed = _dealt(own, target, chosen)
    found = np.concatenate([Stretches.unpack(p).start for p in packed])
    assert used == sorted(set(target[chosen].tolist())) and sorted(found) == sorted(own.start[chosen])
    assert _dealt(own, target, np.zeros(len(own.doc), dtype=bool)) == ([], [])
