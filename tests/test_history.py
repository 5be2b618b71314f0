"""History operators: export round trip, approximate answers within their bounds, numbering."""

from __future__ import annotations

import json
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.operators import history as H
from tessera.operators.catalog import approx_trait_holders, trait_holders
from tessera.operators.payloads import latest_payloads, parse_payloads
from tessera.operators.sequence import consecutive_ids
from tessera.sources.tables import catalog_fetches, prediction_dump, prediction_history

from .oracle import normalise


def test_export_matches_python_json_and_decodes_back(spark, sf001):
    history = prediction_history(spark, sf001)
    exported = H.history_export(history)
    for row, src in zip(exported.orderBy("id").limit(50).collect(), history.orderBy("id").limit(50).collect()):
        spans = [{"label": s.label, "text": s.text, "start": s.start, "end": s.end} for s in src.output]
        assert row.output == json.dumps(spans)
        assert row.record_key == f"prediction:{src.id}"
    cols = ["seq", "id", "input_text", "model", "ts", "output"]
    back = H.history_decode(exported).select(*cols)
    assert normalise(back.collect()) == normalise(history.select(*cols).collect())


def test_decode_skips_and_reports_faults(spark):
    # Serialised records made up for the test, one fault each.
    rows = [("prediction:1", "1", "Apple", '[{"label": "ORG", "text": "Apple", "start": 0, "end": 5}]', "m", "2024-04-01T10:00:00Z"),
            ("prediction:2", "x2", "t", "[]", "m", "2024-04-01T10:00:00Z"),
            ("prediction:3", "3", None, "[]", "m", "2024-04-01T10:00:00Z"),
            ("prediction:4", "4", "t", '[{"label": "ORG", "text": "t", "start": 0}]', "m", "2024-04-01T10:00:00+0000"),
            ("prediction:5", "5", "t", '[{"label": "ORG"', "m", "2024-04-01T10:00:00+00:00"),
            ("prediction:6", "6", "t", "[]", "m", "yesterday"),
            ("prediction:7", "7", "t", "[]", "m", "2024-04-01T12:00:00.5+02:00"),
            ("prediction:8", "8", "t", '[{"label": 5, "text": "t", "start": 0, "end": 1}]', "m", "2024-04-01T10:00:00Z"),
            ("prediction:9", "9", "t", '[{"label": "A", "text": "t", "start": 0.0, "end": 1}]', "m", "2024-04-01T10:00:00Z")]
    dump = spark.createDataFrame(rows + rows[:1], "record_key string, id string, input_text string, output string, model string, timestamp string")
    decoded = {r.seq: r for r in H.history_decode(dump).collect()}
    assert sorted(decoded) == [1, 7]
    assert str(decoded[7].ts) == "2024-04-01 10:00:00.500000"
    faults = {r.column: r.records for r in H.history_decode_faults(dump).collect()}
    assert faults == {"id": 1, "input_text": 1, "output": 4, "timestamp": 1}


def test_approx_holders_within_bounds(spark, sf001):
    parsed = parse_payloads(latest_payloads(catalog_fetches(spark, sf001)))
    exact = {r.trait: r.holders for r in trait_holders(parsed).collect()}
    approx = {r.trait: r.holders for r in approx_trait_holders(parsed).collect()}
    assert set(exact) == set(approx)
    for t, n in exact.items():
        assert approx[t] == n if n < 100 else abs(approx[t] - n) <= 0.05 * n


def test_approx_distinct_texts_within_bounds(spark, sf001):
    history = prediction_history(spark, sf001)
    spans = history.select(F.explode("output").alias("s")).where("s.label IS NOT NULL AND s.text IS NOT NULL")
    exact = {r.label: r.n for r in spans.groupBy("s.label").agg(F.count_distinct("s.text").alias("n"))
             .withColumnRenamed("label", "label").collect()}
    approx = {r.label: r.distinct_texts for r in H.approx_distinct_span_texts(history).collect()}
    assert set(exact) == set(approx)
    for k, n in exact.items():
        assert approx[k] == n if n < 100 else abs(approx[k] - n) <= 0.05 * n


def test_length_quantiles_rank_within_one_percent(spark, sf001):
    history = prediction_history(spark, sf001)
    lengths = {}
    for r in history.select("model", F.length("input_text").alias("n")).collect():
        lengths.setdefault(r.model, []).append(r.n)
    for r in H.approx_text_length_quantiles(history).collect():
        values = sorted(lengths[r.model])
        n = len(values)
        assert r.rows == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(x - target) for x in ranks) <= max(1, 0.01 * n)


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_numbering_has_no_gaps_under_any_partitioning(spark, parts):
    df = spark.range(0, 500).select((F.col("id") % 7).alias("a"), F.col("id").alias("b")).repartition(5)
    out = consecutive_ids(df, [F.col("a").desc(), F.col("b")], out="n", start=10, partitions=parts).collect()
    ordered = sorted(out, key=lambda r: (-r.a, r.b))
    assert [r.n for r in ordered] == list(range(11, 511))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(0, 50), min_size=0, max_size=40))
def test_history_list_positions_follow_time_then_seq(spark, stamps):
    rows = [(i + 1, str(i + 1), "t", [], "m", f"2024-04-01 00:00:{s:02d}") for i, s in enumerate(stamps)]
    df = spark.createDataFrame(rows, "seq long, id string, input_text string, output array<struct<label:string,text:string,start:int,end:int>>, model string, ts string") \
        .withColumn("ts", F.to_timestamp("ts"))
    got = [(r.position, r.seq, r.total) for r in H.history_list(df).orderBy("position").collect()]
    want = sorted(rows, key=lambda r: (r[5], r[0]), reverse=True)
    assert got == [(i + 1, r[0], len(rows)) for i, r in enumerate(want)]


def test_dump_reads(spark, sf001):
    assert prediction_dump(spark, sf001).count() > 0


def test_span_audit_counts_bad_spans(spark):
    # Records made up for the test: one good span, several bad ones, offsets in code points.
    rows = [(1, "Apple pie", [("ORG", "Apple", 0, 5)]),
            (2, "Apple pie", [("ORG", "pie", 0, 3), ("ORG", "x", 5, 99), (None, "a", 0, 1)]),
            (3, "\U0001F600 Zoë", [("PERSON", "Zoë", 2, 5)]), (4, "x", [])]
    df = spark.createDataFrame(rows, "seq long, input_text string, output array<struct<label:string,text:string,start:int,end:int>>")
    assert [(r.seq, r.spans, r.bad) for r in H.history_span_audit(df).collect()] == [(2, 3, 3)]


def test_history_list_insertion_order(spark, sf001):
    listed = H.history_list(prediction_history(spark, sf001), order="insertion").orderBy("position").collect()
    assert [r.seq for r in listed] == sorted(r.seq for r in listed)
    assert [r.position for r in listed] == list(range(1, len(listed) + 1))
