"""Best entities, association rules and label drift, against plain Python."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import item_rules, label_drift, metric_space
from tessera.plans import catalog, service
from tessera.sources.tables import prediction_history


@pytest.fixture(params=["sf001", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_rules_equal_brute_force(spark, tables):
    baskets = defaultdict(set)
    for kind, table in (("category", catalog.category_table), ("trait", catalog.trait_table)):
        for r in table(spark, tables).collect():
            if r["entity_id"] is not None and r[kind] is not None:
                baskets[r["entity_id"]].add(f"{kind}:{r[kind]}")
    sets = Counter(s for b in baskets.values() for n in range(1, len(b) + 1) for s in itertools.combinations(sorted(b), n))
    want = {}
    for items, n in sets.items():
        if len(items) > 1 and n >= 2 and 1000 * n >= len(baskets):
            for item in items:
                others = tuple(i for i in items if i != item)
                confidence = n / sets[others]
                want[others, item] = n, n / len(baskets), confidence, confidence * len(baskets) / sets[item,]
    rows = catalog.trait_category_rules(spark, tables).collect()
    assert len(rows) == len(want)
    for r in rows:
        assert want[tuple(r["antecedent"]), r["consequent"]] == pytest.approx(tuple(r)[2:])


def test_rules_of_few_baskets(spark):
    baskets = spark.createDataFrame([(["a", "b"],), (["a", "b", "c"],), (["c"],)], "items array<string>")
    assert {(tuple(r.antecedent), r.consequent, r.entities) for r in item_rules.association_rules(baskets).collect()} == {(("a",), "b", 2), (("b",), "a", 2)}
    assert item_rules.association_rules(baskets.limit(1)).count() == 0
    assert item_rules.association_rules(baskets.limit(0)).count() == 0


def test_undominated_points_in_many_blocks(spark):
    draw = np.random.default_rng(3)
    points = draw.integers(0, 12, (1_500, 4))
    points[:400] = points[0]
    df = spark.createDataFrame(points.tolist(), "a int, b int, c int, d int").repartition(5)
    want = {tuple(p) for p in points.tolist() if not any((o >= p).all() and (o > p).any() for o in points)}
    for block in (7, 20_000):
        rows = [tuple(r) for r in metric_space.undominated_points(df, block).collect()]
        assert len(rows) == len(want) and set(rows) == want
    assert metric_space.undominated_points(df.limit(0)).count() == 0


def test_drift_counts_equal_brute_force(spark, tables):
    days, hits = Counter(), Counter()
    for r in prediction_history(spark, tables).withColumn("day", F.to_date("ts")).collect():
        days[r.model, r.day] += 1
        hits.update((r.model, label, r.day) for label in {s["label"] for s in r.output or () if s and s["label"] is not None})
    want = {(m, label, day): (n, hits[m, label, day]) for m, label in {k[:2] for k in hits} for (model, day), n in days.items() if model == m}
    rows = label_drift.daily_label_hits(prediction_history(spark, tables)).collect()
    assert len(rows) == len(want)
    assert all(want[r.model, r.label, r.day] == (r.records, r.hits) for r in rows)
    periods = service.label_drift_periods(spark, tables).collect()
    assert {(r.model, r.label) for r in periods} == {k[:2] for k in hits}
    assert sum(r.hits for r in periods) == sum(hits.values())


def test_drift_finds_a_planted_shift_only(spark):
    draw = random.Random(5)
    # Made-up history: from 11 April on, the first model finds dates far less often; the second is steady.
    rows = [(model, dt.datetime(2024, 4, 1 + day, 12), ["DATE"] if draw.random() < (0.2 if model == "m1" and day >= 10 else 0.6) else [])
            for model in ("m1", "m2") for day in range(20) for _ in range(100)]
    history = spark.createDataFrame(rows, "model string, ts timestamp, labels array<string>").select(
        "model", "ts", F.transform("labels", lambda x: F.struct(x.alias("label"))).alias("output"))
    found = [(r.model, r.period, r.first_day.day, r.last_day.day) for r in label_drift.label_drift_periods(history).orderBy("model", "period").collect()]
    assert found == [("m1", 1, 1, 10), ("m1", 2, 11, 20), ("m2", 1, 1, 20)]
    assert label_drift.label_drift_periods(history.limit(0)).count() == 0


def test_periods_follow_the_formula():
    draw = random.Random(9)
    for _ in range(30):
        records = [draw.randint(1, 40) for _ in range(25)]
        rate = [draw.choice([0.1, 0.5, 0.9])] * 12 + [draw.choice([0.1, 0.5])] * 13
        hits = [sum(draw.random() < p for _ in range(n)) for n, p in zip(records, rate)]

        def split(first, end):
            n, p, scores = sum(records[first:end]), sum(hits[first:end]) / sum(records[first:end]), []
            for day in range(first + 1, end):
                n1, h1 = sum(records[first:day]), sum(hits[first:day])
                z = 0 if p in (0, 1) else abs(h1 / n1 - (p * n - h1) / (n - n1)) / (p * (1 - p) * (1 / n1 + 1 / (n - n1))) ** 0.5
                scores.append((round(z, 9), -day))
            z, day = max(scores, default=(0, 0))
            return split(first, -day) + split(-day, end) if z >= 5 else [(first, end - 1)]

        assert label_drift.steady_periods(records, hits) == split(0, 25)
