"""The command-line runner writes a named query's result."""

from __future__ import annotations

import os

from tessera.__main__ import main


def test_runner_writes_parquet(spark, sf001, scratch):
    out = os.path.join(scratch, "cli-top5")
    main(["plans.catalog.weighted_top_k", sf001, "--out", out])
    rows = spark.read.parquet(out).orderBy("rank").collect()
    assert [r.rank for r in rows] == [1, 2, 3, 4, 5]
