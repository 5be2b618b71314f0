"""A hand-made five-entity crawl log with known answers; names and values are made up for the tests.

| id | categories | metrics  | total | traits     | score |
|----|------------|----------|-------|------------|-------|
| 1  | a, b       | 6 x 100  | 600   | t1, t2     | 12.0  |
| 2  | a          | 6 x 50   | 300   | t1         | 6.0   |
| 3  | b, c       | 6 x 75   | 450   | t2, t3, t3 | 11.5  |
| 4  | none       | none     | NULL  | t4         | 1.0   |
| 5  | a, c       | 5 x 90   | 450   | none       | 8.5   |
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta

METRICS = ["vigor", "power", "guard", "focus", "resolve", "agility"]

ENTITIES = {
    1: (["a", "b"], [100] * 6, ["t1", "t2"]),
    2: (["a"], [50] * 6, ["t1"]),
    3: (["b", "c"], [75] * 6, ["t2", "t3", "t3"]),
    4: (None, None, ["t4"]),
    5: (["a", "c"], [90] * 5, None),
}

FETCH_DDL = ("fetch_id bigint, crawl_run int, url string, attempt int, status int, error string, "
             "fetched_at timestamp, payload string")


def payload(entity_id, categories, values, traits, name=None):
    body = {"id": entity_id, "name": name or f"entity-{entity_id}", "height": 10, "weight": 20,
            "base_experience": 30, "moves": [{"move": {"name": "m"}}] * 3}
    if categories is not None:
        body["types"] = [{"slot": i + 1, "type": {"name": c}} for i, c in enumerate(categories)]
    if values is not None:
        body["stats"] = [{"base_stat": v, "stat": {"name": METRICS[i]}} for i, v in enumerate(values)]
    if traits is not None:
        body["abilities"] = [{"is_hidden": i % 2 == 1, "ability": {"name": t}} for i, t in enumerate(traits)]
    return json.dumps(body)


def fetch_rows(entities=ENTITIES, run=1, start_id=1):
    t0 = datetime(2024, 3, 1)
    rows = []
    for n, (eid, (cats, vals, traits)) in enumerate(sorted(entities.items())):
        rows.append((start_id + n, run, f"https://catalog.example.test/api/v2/entity/{eid}/", 1, 200, None,
                     t0 + timedelta(minutes=n + 60 * run), payload(eid, cats, vals, traits)))
    return rows


def fetches(spark, entities=ENTITIES):
    return spark.createDataFrame(fetch_rows(entities), FETCH_DDL)
