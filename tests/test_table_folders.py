"""Tables that are folders of Parquet files, named like a single file, read as streams."""

from __future__ import annotations

import os
import uuid

import pytest

from tessera.plans.service import validate_requests
from tessera.sources.tables import read_table
from tessera.streaming.lifecycle_impact import lifecycle_impact_stream
from tessera.streaming.predict_stream import predict_stream
from tessera.streaming.request_rate import request_rate_stream


@pytest.fixture(scope="module")
def folders(spark, sf001, scratch):
    """The smallest tables, each as a folder of two files."""
    root = os.path.join(scratch, f"folders-{uuid.uuid4().hex[:8]}")
    for name in ("ner_requests", "model_lifecycle", "prediction_history"):
        read_table(spark, sf001, name).repartition(2).write.parquet(f"{root}/{name}.parquet")
    return root


def test_lifecycle_impact_of_folders(spark, sf001, folders):
    want = {tuple(r) for r in lifecycle_impact_stream(spark, sf001).collect()}
    assert {tuple(r) for r in lifecycle_impact_stream(spark, folders).collect()} == want


def test_predictions_of_folders(spark, folders):
    results = predict_stream(spark, folders)
    want = {(r["request_id"], r["outcome"]) for r in validate_requests(spark, folders).collect()}
    assert {(r["request_id"], r["outcome"]) for r in results.collect()} == want and results.count() == len(want)


def test_request_rate_of_folders(spark, sf001, folders):
    want = {tuple(r) for r in request_rate_stream(spark, sf001).collect()}
    assert want and {tuple(r) for r in request_rate_stream(spark, folders).collect()} == want
