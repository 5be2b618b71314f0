"""Disk and memory that comparing passages and other exchanges take."""

from __future__ import annotations

import glob
import random
import time
import tracemalloc

import numpy as np

from tessera.llm.shared_substrings import Stretches, remove_repeated_passages, repeated_spans, stretches_of


def test_shuffles_behind_stored_passages_are_gone(spark):
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    files = lambda: {f for d in folders for f in glob.glob(f"{d}/*/shuffle_*.data")}
    before = files()
    docs = spark.range(400).selectExpr("id as doc_id", "repeat(concat(id % 50, ' made up for this test '), 9) as text")
    found = remove_repeated_passages(docs)
    for _ in range(20):
        if not files() - before:
            break
        time.sleep(0.1)
    assert not files() - before
    assert found.where("n_removed > 0").count() == 350


def test_comparing_passages_takes_little_more_memory_than_the_passages():
    draw = random.Random(5)
    texts = ["".join(draw.choices("abcdefgh ", k=2_000)).encode() for _ in range(200)]  # made up
    texts = [texts[i - 1][:300] + text if i % 5 == 0 else text for i, text in enumerate(texts)]
    offsets = np.cumsum([0, *map(len, texts)])
    own = Stretches.join(list(stretches_of(np.frombuffer(b"".join(texts), np.uint8), offsets, np.arange(200), np.zeros(200, dtype=np.int64))))
    tracemalloc.start()
    found = list(repeated_spans(own))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found and peak < 8 * len(own.data)
