"""The catalog analyses on a hand-made crawl log whose answers are known."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.operators import catalog as C
from tessera.operators import payloads as P
from tessera.operators.rollups import entity_rollup

from .catalog_fixture import FETCH_DDL, fetch_rows, fetches, payload


def _parsed(spark, rows=None):
    df = spark.createDataFrame(rows, FETCH_DDL) if rows is not None else fetches(spark)
    return P.parse_payloads(P.latest_payloads(df))


def test_question_one_uses_the_mean_of_all_totals(spark):
    rows = C.above_average_multi_category(entity_rollup(_parsed(spark))).collect()
    assert [(r.entity_id, r.metric_total, r.mean_total) for r in rows] == [(1, 600, 450.0)]


def test_question_two_and_popularity(spark):
    parsed = _parsed(spark)
    assert sorted(r.trait for r in C.exclusive_traits(parsed).collect()) == ["t2", "t3"]
    pop = C.exclusive_trait_popularity(parsed).collect()
    assert [(r.rank, r.trait, r.holders, r.label) for r in pop] == [(1, "t2", 2, "T2"), (2, "t3", 1, "T3")]


def test_question_three_order_and_repeated_traits(spark):
    top = C.weighted_top_k(entity_rollup(_parsed(spark))).collect()
    assert [(r.entity_id, r.score) for r in top] == [(1, 12.0), (3, 11.5), (5, 8.5), (2, 6.0), (4, 1.0)]
    parts = C.score_breakdown(C.weighted_top_k(entity_rollup(_parsed(spark))))
    sums = {r.entity_id: r.s for r in parts.groupBy("entity_id").agg(F.sum("points").alias("s")).collect()}
    assert sums == {1: 12.0, 3: 11.5, 5: 8.5, 2: 6.0, 4: 1.0}


def test_profile_zero_fills_and_counts_repeats(spark):
    prof = {r.entity_id: (r.category_count, r.trait_count, r.metric_total)
            for r in C.entity_profile(entity_rollup(_parsed(spark))).collect()}
    assert prof[3] == (2, 3, 450) and prof[4] == (0, 1, 0) and prof[5] == (2, 0, 450)


def test_latest_payload_wins_and_copies_count_once(spark):
    first = fetch_rows({7: (["x"], [1] * 6, ["t"])}, run=1, start_id=1)
    later = fetch_rows({7: (["y"], [2] * 6, ["t"])}, run=2, start_id=2)
    failed = [(3, 3, "https://catalog.example.test/api/v2/entity/7", 1, 503, "busy", later[0][6], None)]
    rows = first + later + later + failed
    parsed = _parsed(spark, rows).collect()
    assert len(parsed) == 1 and parsed[0].categories == ["y"]


def test_dirty_payloads_parse_like_the_schema_says(spark):
    t = fetch_rows({1: (["a"], [1] * 6, ["t"])})[0]
    bodies = [
        '{"id": "12", "name": 5, "height": 99999999999, "types": [{"type": {"name": "a"}}, 3, {"type": null}]}',
        '<html>not json</html>',
        '{"id": 13, "name": "x", "stats": [{"base_stat": 7.5, "stat": {"name": "v"}}, {"base_stat": 8}]}',
    ]
    rows = [(i, 1, f"https://catalog.example.test/api/v2/entity/{i}/", 1, 200, None, t[6], b)
            for i, b in enumerate(bodies, start=1)]
    got = {r.url_id: r for r in _parsed(spark, rows).collect()}
    assert got[1].entity_id is None and got[1].name is None and got[1].height is None
    assert got[1].categories == ["a", None, None]
    assert all(v is None for k, v in got[2].asDict().items() if k != "url_id")
    assert [(m.name, m.value) for m in got[3].metrics] == [("v", None), (None, 8)]


def test_strict_normalisation_reasons(spark):
    t = fetch_rows({1: (["a"], [1] * 6, ["t"])})[0]
    bodies = [
        payload(1, ["a"], [1] * 6, ["t"]),
        '{"name": "x", "height": 1}',
        '{"name": null, "height": 1, "weight": 2, "types": {"type": 1}}',
        '{"name": "n", "height": 1, "weight": 2, "stats": [{"stat": {"name": "v"}}]}',
        '{"name": "n", "height": 1, "weight": 2}',
        'garbage',
    ]
    rows = [(i, 1, f"https://catalog.example.test/api/v2/entity/{i}/", 1, 200, None, t[6], b)
            for i, b in enumerate(bodies, start=1)]
    out = {r.url_id: (r.reason, r.categories, r.metrics, r.traits)
           for r in P.normalize_strict(P.latest_payloads(spark.createDataFrame(rows, FETCH_DDL))).collect()}
    assert out == {1: (None, 1, 6, 1), 2: ("missing_field", None, None, None), 3: ("bad_array", None, None, None),
                   4: ("bad_array", None, None, None), 5: (None, 0, 0, 0), 6: ("invalid_json", None, None, None)}


def test_only_whole_json_objects_are_parsed(spark):
    from tessera.operators.payloads import normalize_strict, parse_payloads
    texts = ['{"id": 5, "name": "x", "height": 1, "weight": 2}', '{"id": 5} x', "{'id': 5}", '{"id": 5}, {"id": 6}', "[5]", None]
    df = spark.createDataFrame([(i, 1, i, t) for i, t in enumerate(texts)], "url_id long, crawl_run int, fetch_id long, payload string")
    assert [r.entity_id for r in parse_payloads(df).orderBy("url_id").collect()] == [5] + [None] * 5
    assert [r.reason for r in normalize_strict(df).orderBy("url_id").collect()] == [None] + ["invalid_json"] * 5
