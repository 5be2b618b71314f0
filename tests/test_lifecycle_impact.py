"""Counts per lifecycle event after reading both tables as streams, in any order of files and with restarts."""

from __future__ import annotations

import datetime as dt
import os
import random
import uuid

import pytest

from tessera.sources.tables import model_lifecycle, ner_requests
from tessera.streaming.lifecycle_impact import EVENT_SCHEMA, lifecycle_impact, lifecycle_impact_stream, run_lifecycle_impact
from tessera.streaming.requests_stream import REQUEST_SCHEMA

from tessera.plans import service


def plain_counts(events, requests):
    """event_id -> [served, blocked], one request at a time; requests are (model, ts, countable)."""
    found = {e["event_id"]: [0, 0] for e in events}
    unique = {e["event_id"]: e for e in events}.values()
    for model, ts in requests:
        before = [e for e in unique if e["model"] == model and e["ts"] <= ts]
        if before:
            last = max(before, key=lambda e: (e["ts"], e["event_id"]))
            found[last["event_id"]][last["action"] == "delete"] += 1
    return {k: tuple(v) for k, v in found.items()}


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_tables_read_as_streams(spark, folder, request):
    tables = request.getfixturevalue(folder)
    outcome = {r["request_id"]: r["outcome"] for r in service.validate_requests(spark, tables).collect()}
    requests = {r["request_id"]: (r["model"], r["ts"]) for r in ner_requests(spark, tables).collect() if outcome[r["request_id"]] in ("ok", "deleted")}
    want = plain_counts(model_lifecycle(spark, tables).collect(), requests.values())
    got = lifecycle_impact_stream(spark, tables).collect()
    assert len(got) == len(want)
    assert {r["event_id"]: (r["served"], r["blocked"]) for r in got} == want


def test_any_file_order_and_restarts_give_the_same_counts(spark, scratch):
    draw = random.Random(4)
    at = lambda: dt.datetime(2024, 5, 1) + dt.timedelta(hours=draw.randint(0, 300))
    # Made-up requests and events; some come twice, in different files.
    requests = [(i, at(), at(), draw.choice(["ner_web_sm", "ner_web_md", "other", None]), draw.choice(["a text", "a text", " ", None])) for i in range(200)]
    events = [(i, at(), draw.choice(["ner_web_sm", "ner_web_md"]), draw.choice(["load", "delete"]), None) for i in range(12)]
    events.append((50, events[0][1], events[0][2], "delete", None))  # the same instant as another event
    fields = ("event_id", "ts", "model", "action")
    want = plain_counts([dict(zip(fields, e)) for e in events],
                        [(r[3], r[1]) for r in requests if r[3] in ("ner_web_sm", "ner_web_md") and r[4] == "a text"])
    work = os.path.join(scratch, f"impact-{uuid.uuid4().hex[:8]}")
    request_files = [requests[i::3] + requests[:5] for i in range(3)]
    event_files = [events[i::3] + events[:2] for i in range(3)]
    draw.shuffle(event_files)
    for n in range(3):  # each round starts the stream anew from its checkpoint
        if n != 1:
            spark.createDataFrame(request_files[n], REQUEST_SCHEMA).coalesce(1).write.mode("append").parquet(f"{work}/requests")
        spark.createDataFrame(event_files[n], EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{work}/events")
        if n == 2:
            spark.createDataFrame(request_files[1], REQUEST_SCHEMA).coalesce(1).write.mode("append").parquet(f"{work}/requests")
        run_lifecycle_impact(spark, f"{work}/requests", f"{work}/events", f"{work}/out", f"{work}/checkpoint", max_files_per_trigger=1)
    got = {r["event_id"]: (r["served"], r["blocked"]) for r in lifecycle_impact(spark, f"{work}/out").collect()}
    assert got == want
