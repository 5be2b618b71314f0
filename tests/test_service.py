"""Lifecycle versions, request validation and attribution on hand-made events."""

from __future__ import annotations

from datetime import timedelta

from tessera.operators import lifecycle as L

from .service_fixture import T0, lifecycle


def test_versions_and_stages(spark):
    rows = {(r.model, r.version): (r.stage, r.run_id) for r in L.model_versions(lifecycle(spark)).collect()}
    assert rows == {("ner_web_sm", "1"): ("Archived", "1"), ("ner_web_sm", "2"): ("Production", "3"),
                    ("ner_web_md", "1"): ("Archived", "5"), ("ner_web_md", "2"): ("Production", "7")}


def test_active_models_listing(spark):
    rows = {r.model: (r.version, r.stage, r.loaded, r.created_at_iso) for r in L.active_models(lifecycle(spark)).collect()}
    assert rows["ner_web_sm"] == ("2", "Production", True, "2024-04-04T00:00:00+00:00")
    assert rows["ner_web_md"][:3] == ("2", "Production", True)


def test_event_applies_at_equal_timestamp(spark):
    req = spark.createDataFrame([(1, T0 + timedelta(days=5), "ner_web_md"), (2, T0 + timedelta(days=3), "ner_web_sm")],
                                "request_id long, ts timestamp, model string")
    got = {r.request_id: (r.model_version, r.available) for r in L.state_at(req, lifecycle(spark)).collect()}
    assert got == {1: ("2", True), 2: ("2", True)}


def test_unavailable_windows_account_for_every_deleted_request(spark, sf001):
    from tessera.plans import service
    windows = service.model_unavailable_windows(spark, sf001)
    deleted = service.validate_requests(spark, sf001).where("outcome = 'deleted'").count()
    assert windows.agg({"rejected_requests": "sum"}).first()[0] == deleted
    assert windows.where("unavailable_until < unavailable_from").count() == 0
