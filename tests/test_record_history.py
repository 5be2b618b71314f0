"""Versions of catalog records against a plain walk over the fetch log."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tessera.operators import payloads, record_history
from tessera.plans import catalog
from tessera.sources.tables import catalog_fetches

from .oracle import spark_rows


def walk(rows):
    """(url_id, version, valid_from, valid_to, observations, state) from rows of url_id, fetched_at, fetch_id, state."""
    out, last = [], None
    for key, state in sorted({(tuple(r[:3]), r[3]) for r in rows}, key=lambda x: x[0]):
        if last is None or last[0] != key[0] or last[5] != state:
            same = last is not None and last[0] == key[0]
            if same:
                last[3] = key[1]
            last = [key[0], last[1] + 1 if same else 1, key[1], None, 0, state]
            out.append(last)
        last[4] += 1
    return sorted(map(tuple, out))


@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_versions_equal_a_walk_for_any_partitioning(spark, partitions):
    draw = random.Random(partitions)
    day = dt.datetime(2024, 1, 1)
    rows = [(draw.choice([1, 1, 1, 2, 3]), day + dt.timedelta(minutes=draw.randint(0, 200)), i, draw.choice("aaaaaab")) for i in range(800)]
    rows += rows[::9] + [(5, day, 900 + i, "a") for i in range(300)]
    df = spark.createDataFrame(rows, "url_id long, fetched_at timestamp, fetch_id long, state string").repartition(5)
    found = record_history.state_versions(df, partitions)
    assert sorted(map(tuple, found.collect())) == walk(rows)
    assert record_history.state_versions(df.where("false")).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_catalog_history_equals_a_walk_over_parsed_payloads(spark, folder, request):
    tables = request.getfixturevalue(folder)
    fetched = payloads.successful_fetches(catalog_fetches(spark, tables)).distinct()
    parsed = payloads.parse_payloads(fetched.select("url_id", "payload").distinct())
    assert parsed.count()
    states = record_history.observed_states(catalog_fetches(spark, tables)).select(
        "url_id", F.col("fetched_at"), "fetch_id", F.to_json("state", {"ignoreNullFields": "false"}).alias("state"))
    want = walk([tuple(r) for r in states.collect()])
    history = catalog.catalog_history(spark, tables)
    got = history.select("url_id", "version", "valid_from", "valid_to", "observations",
                         F.to_json(F.struct(*record_history.STATE_COLUMNS), {"ignoreNullFields": "false"}).alias("state"))
    assert sorted(map(tuple, got.collect())) == want
    assert max(r[1] for r in want) > 1
    last = record_history.as_of(history, "2030-01-01").select("url_id").collect()
    assert len(last) == len({r[0] for r in last}) == len({r[0] for r in want})


def test_only_whole_json_counts(spark):
    """Made-up payloads: whatever follows the object, or closes a bracket too many, makes it invalid."""
    texts = ['{"id":5}', ' {"id":5}\n', '{"id":5}]', '{"id":2}] junk', '{"id":5} junk', '{"id":5},{"id":6}', '{"id":5}{"id":6}', "{'id':5}", "[]", '{"id":5}}',
             '{"id":5},{}]', "", "null", '"x"']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "url_id long, payload string")
    assert spark_rows(payloads.parse_payloads(df).where("entity_id is not null").select("url_id")) == [(0,), (1,)]
    arrays = ['[]', ' [{"a":1}] ', '[] []', '[] junk', "[]]", "[{'a':1}]", '[],[]', '{}', 'null', '[],["x"]]']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(arrays)], "n long, t string")
    assert spark_rows(df.where(payloads.json_array(F.col("t")).isNotNull()).select("n")) == [(0,), (1,)]
