"""Properties checked against plain-Python simulations and alternative formulations."""

from __future__ import annotations

from datetime import datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.operators import catalog as C
from tessera.operators import lifecycle as L
from tessera.operators.payloads import category_table, latest_payloads, parse_payloads, trait_table
from tessera.sources.tables import catalog_fetches

from .service_fixture import LIFECYCLE_DDL

T0 = datetime(2024, 4, 1)

_EVENTS = st.lists(st.tuples(st.sampled_from(["a", "b"]), st.sampled_from(["load", "delete"]),
                             st.integers(0, 6)), min_size=1, max_size=12)


def _simulate(events):
    """Versions per model by replaying events in (ts, event_id) order."""
    versions, stages, last = {}, {}, {}
    for event_id, ts, model, action in sorted(events, key=lambda e: (e[1], e[0])):
        last[model] = action
        if action == "load":
            n = len(versions.setdefault(model, [])) + 1
            for v in versions[model]:
                stages[(model, v)] = "Archived"
            versions[model].append(str(n))
            stages[(model, str(n))] = "Production"
        else:
            for v in versions.get(model, []):
                stages[(model, v)] = "Archived"
    return stages, last


def _at(events, model, when):
    prior = [e for e in events if e[2] == model and e[1] <= when]
    loads = sum(1 for e in prior if e[3] == "load")
    lastev = max(prior, key=lambda e: (e[1], e[0]))[3] if prior else None
    return (str(loads) if loads else "unknown"), lastev == "load"


@settings(max_examples=15, deadline=None)
@given(_EVENTS, st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 7)), min_size=1, max_size=6))
def test_versions_and_as_of_match_a_replay(spark, raw, probes):
    events = [(i + 1, T0 + timedelta(days=d), m, a) for i, (m, a, d) in enumerate(raw)]
    df = spark.createDataFrame([e + (None,) for e in events], LIFECYCLE_DDL)
    stages, last = _simulate(events)
    got = {(r.model, r.version): r.stage for r in L.model_versions(df).collect()}
    assert got == stages
    for model in {m for m, _ in stages}:
        assert sum(1 for (m, _), s in got.items() if m == model and s == "Production") <= 1
    facts = spark.createDataFrame([(i, m, T0 + timedelta(days=d, hours=h))
                                   for i, (m, d) in enumerate(probes) for h in (0, 12)],
                                  "request_id long, model string, ts timestamp")
    attributed = {(r.model, r.ts): (r.model_version, r.available)
                  for r in L.state_at(facts, df, allowed=None).collect()}
    for (model, when), value in attributed.items():
        assert value == _at(events, model, when)


def test_question_two_equals_the_anti_join_form(spark, sf001):
    parsed = parse_payloads(latest_payloads(catalog_fetches(spark, sf001)))
    cats = (category_table(parsed).where(F.col("entity_id").isNotNull())
            .groupBy("entity_id").agg(F.count("category").alias("c")).where("c >= 1"))
    held = (trait_table(parsed).where(F.col("entity_id").isNotNull() & F.col("trait").isNotNull())
            .join(cats, "entity_id"))
    single = held.where("c = 1").select("trait").distinct()
    anti = held.select("trait").distinct().join(single, "trait", "left_anti")
    assert sorted(r.trait for r in C.exclusive_traits(parsed).collect()) == sorted(r.trait for r in anti.collect())
