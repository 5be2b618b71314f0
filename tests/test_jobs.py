"""Whole jobs: the ingest gate, resumable upserts, re-runnable predictions and streams."""

from __future__ import annotations

import datetime as dt
import time
import os
import uuid

import pytest
from tessera.plans.ingest import ingest_catalog
from tessera.plans.upsert import upsert_runs
from tessera.sources.history_store import HistoryStore, StoreBusyError, UnfinishedBatchError
from tessera.streaming.predict_stream import run_predict_stream, stream_results

from .catalog_fixture import ENTITIES, FETCH_DDL, fetch_rows, fetches


def _fresh(scratch, name):
    return os.path.join(scratch, f"{name}-{uuid.uuid4().hex[:8]}")


def test_clean_catalog_is_saved_with_counts(spark):
    clean = {k: (c or ["a"], [1] * 6, t or ["t"]) for k, (c, _, t) in ENTITIES.items()}
    db = f"clean_{uuid.uuid4().hex[:8]}"
    result = ingest_catalog(spark, fetches(spark, clean), database=db)
    assert result.passed and result.row_counts == {"entity": 5, "category": 8, "metric": 30, "trait": 8}
    assert spark.sql("SELECT COUNT(*) FROM trait").first()[0] == 8


def test_upsert_resumes_and_reruns_change_nothing(spark, scratch):
    rows = (fetch_rows({1: (["a"], [1] * 6, ["t"]), 2: (["b"], [2] * 6, ["t"])}, run=1, start_id=1)
            + fetch_rows({2: (["c"], [3] * 6, ["t"])}, run=2, start_id=10)
            + fetch_rows({1: (["d"], [4] * 6, ["t"]), 3: (["e"], [5] * 6, ["t"])}, run=3, start_id=20))
    log = spark.createDataFrame(rows, FETCH_DDL)
    root = _fresh(scratch, "snap")
    upsert_runs(spark, log, root, runs=(1, 2))
    for table in spark.catalog.listTables():
        if table.name.startswith("snapshot_"):
            spark.sql(f"DROP TABLE {table.name}")   # as a new session would find it: data only
    final = upsert_runs(spark, log, root)
    assert sorted((r.url_id, r.fetch_id) for r in final.collect()) == [(1, 20), (2, 10), (3, 21)]
    again = upsert_runs(spark, log, root)
    assert sorted((r.url_id, r.fetch_id) for r in again.collect()) == [(1, 20), (2, 10), (3, 21)]
    assert spark.read.parquet(f"{root}/_commits").count() == 3


def test_store_allows_one_writer(spark, scratch):
    store = HistoryStore(root=_fresh(scratch, "lock"), lock_seconds=1.0)
    with store.lock():
        with pytest.raises(StoreBusyError):
            with store.lock():
                pass
    with store.lock():
        pass


def _append(spark, store, batch, rows):
    """Append made-up records; returns their numbers."""
    from pyspark.sql import functions as F
    from tessera.sources.history_store import HISTORY_COLUMNS
    before = store.reserve(spark, batch, rows)
    seq = (F.col("id") + before + 1).alias("seq")
    empty = store.read(spark).schema
    made = spark.range(rows).select(seq, *[F.lit(None).cast(empty[c].dataType).alias(c) for c in HISTORY_COLUMNS[1:]])
    store.write_batch(made, batch)
    return list(range(before + 1, before + rows + 1))


def test_ids_stay_unique_without_gaps_through_reruns_and_crashes(spark, scratch):
    store = HistoryStore(root=_fresh(scratch, "ids"))
    assert _append(spark, store, "a", 3) == [1, 2, 3]
    assert _append(spark, store, "b", 2) == [4, 5]
    assert _append(spark, store, "a", 3) == [1, 2, 3]
    with pytest.raises(ValueError, match="later batches"):
        store.reserve(spark, "a", 2)
    assert _append(spark, store, "b", 1) == [4]
    assert store.reserve(spark, "c", 2) == 4  # the writer dies here
    with pytest.raises(UnfinishedBatchError):
        store.reserve(spark, "d", 1)
    assert _append(spark, store, "c", 2) == [5, 6]
    assert _append(spark, store, "d", 1) == [7]
    assert sorted(r.seq for r in store.read(spark).collect()) == list(range(1, 8))


def test_lock_of_a_dead_writer_lapses(spark, scratch):
    store = HistoryStore(root=_fresh(scratch, "dead"), lock_seconds=1.0)
    store._file("_writer.lock").create("left behind")
    begun = time.monotonic()
    with store.lock():  # waits until the lock lapses
        assert time.monotonic() - begun > 0.5
        time.sleep(1.5)
        with pytest.raises(StoreBusyError):
            with store.lock():
                pass


def test_one_of_many_writers_takes_over_a_lapsed_lock(spark, scratch):
    from concurrent.futures import ThreadPoolExecutor
    for attempt in range(5):
        store = HistoryStore(root=_fresh(scratch, "race"), lock_seconds=1.0)
        store._file("_writer.lock").create("left behind")
        time.sleep(1.2)
        with ThreadPoolExecutor(8) as pool:
            taken = list(pool.map(store._take, [f"writer-{n}" for n in range(8)]))
        assert taken.count(True) == 1
        assert store._file("_writer.lock").read() == f"writer-{taken.index(True)}"


def test_stream_counts_requests_from_any_file_order_and_sees_new_deletes(spark, scratch):
    from tessera.streaming.requests_stream import REQUEST_SCHEMA
    work = _fresh(scratch, "order")
    day = lambda n: dt.datetime(2024, 5, n, 12)
    # Made-up requests; the second file arrived weeks before the first and repeats one of its rows later on.
    files = [[(1, day(20), day(20), "ner_web_sm", "a"), (2, day(20), day(20), "ner_web_sm", "b")],
             [(3, day(1), day(1), "ner_web_sm", "c")], [(3, day(1), day(1), "ner_web_sm", "c"), (4, day(25), day(25), "ner_web_sm", "d")]]
    events = [(1, dt.datetime(2024, 4, 1), "ner_web_sm", "load", None)]
    read = lambda: spark.createDataFrame(events, "event_id long, ts timestamp, model string, action string, description string")
    store = HistoryStore(root=f"{work}/history")
    for n, rows in enumerate(files):
        if n == 2:
            events.append((2, dt.datetime(2024, 5, 22), "ner_web_sm", "delete", None))
        spark.createDataFrame(rows, REQUEST_SCHEMA).coalesce(1).write.parquet(f"{work}/in/part{n}")
        run_predict_stream(spark, f"{work}/in/*", read, store, work, f"{work}/ckpt")
    found = {r.request_id: r.outcome for r in stream_results(spark, work).collect()}
    assert found == {1: "ok", 2: "ok", 3: "ok", 4: "deleted"}
    assert stream_results(spark, work).count() == 4


def test_strict_tables_and_quarantine(spark, scratch):
    from tessera.plans.ingest import write_strict_catalog
    rows = fetch_rows({1: (["a"], [1] * 6, ["t"]), 2: (["b", "c"], [2] * 6, None)})
    rows.append((9, 1, "https://catalog.example.test/api/v2/entity/3/", 1, 200, None, rows[0][6], '{"name": "x"}'))
    out = _fresh(scratch, "strict")
    counts = write_strict_catalog(spark, spark.createDataFrame(rows, FETCH_DDL), out)
    assert counts == {"entity": 2, "category": 3, "metric": 12, "trait": 1, "quarantine": 1}
    q = spark.read.parquet(f"{out}/quarantine").first()
    assert (q.url_id, q.reason) == (3, "missing_field")
