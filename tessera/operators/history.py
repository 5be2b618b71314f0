"""The prediction history as an append-only table: listing, retention, audits and reports.

A history row is ``(seq, id, input_text, output, model, ts)``: ``seq`` is the insertion
sequence (consecutive from 1), ``id`` the same number as a decimal string and ``output`` the
span array.  Rows are never ordered by the ``id`` string.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.spans import span_labels, spans_to_json
from tessera.functions.text import code_points
from tessera.functions.timefmt import iso_utc, parse_iso_offset, utc_date
from tessera.operators.approx import approx_distinct_by
from tessera.operators.lifecycle import last_events, state_at
from tessera.operators.payloads import json_array, json_int32, json_string, variant_path
from tessera.operators.sequence import consecutive_ids
from tessera.operators.topk import top_k_per_group

DEFAULT_TTL_SECONDS = 7 * 24 * 3600
DEFAULT_AS_OF = "2024-07-01T00:00:00Z"


def history_list(history: DataFrame, order: str = "newest") -> DataFrame:
    """Every record with its position and the total.

    ``order`` is ``newest`` (``ts`` then ``seq`` descending, the default), ``oldest`` (the
    reverse) or ``insertion`` (``seq`` ascending).  The id string is never sorted.
    """
    keys = {"newest": [F.col("ts").desc(), F.col("seq").desc()],
            "oldest": [F.col("ts").asc(), F.col("seq").asc()],
            "insertion": [F.col("seq").asc()]}[order]
    total = history.agg(F.count(F.lit(1))).scalar()
    ordered = consecutive_ids(history.select("seq", "id", "model", "ts"), keys, out="position")
    return ordered.select("position", "seq", "id", "model", "ts", total.alias("total"))


def instant_micros(instant: str) -> int:
    """Microseconds since the epoch of an ISO-8601 instant; a value without offset is UTC."""
    dt = datetime.fromisoformat(instant.replace("Z", "+00:00"))
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    delta = dt - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def _live(ts_col: str, ttl_seconds: int, as_of: str):
    if ttl_seconds <= 0:
        return F.lit(True)
    # The time column stands alone, so that the scan can skip expired row groups.
    return F.col(ts_col) > F.timestamp_micros(F.lit(instant_micros(as_of) - ttl_seconds * 1_000_000))


def history_retention(history: DataFrame, ttl_seconds: int = DEFAULT_TTL_SECONDS,
                      as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Records still live as of ``as_of`` (UTC): ``ts + ttl > as_of``; ``ttl <= 0`` keeps all."""
    return history.where(_live("ts", ttl_seconds, as_of)).select("seq", "id", "model", "ts")


def history_summary(history: DataFrame, lifecycle: DataFrame, ttl_seconds: int = DEFAULT_TTL_SECONDS,
                    as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row: lifetime and live record counts, and the sorted list of loaded models."""
    loaded = (last_events(lifecycle).where("loaded")
              .agg(F.array_sort(F.collect_list("model"))).scalar())
    return history.agg(F.count(F.lit(1)).alias("lifetime"),
                       F.count_if(_live("ts", ttl_seconds, as_of)).alias("live")) \
        .select("lifetime", "live", F.coalesce(loaded, F.array().cast("array<string>")).alias("loaded_models"))


def history_export(history: DataFrame) -> DataFrame:
    """The key-value store form: ``prediction:<id>`` keys, spans as JSON, ISO-8601 time."""
    return history.select(F.concat(F.lit("prediction:"), F.col("id")).alias("record_key"), "id", "input_text",
                          spans_to_json(F.col("output")).alias("output"), "model",
                          iso_utc(F.col("ts")).alias("timestamp"))


def _typed_span(e):
    """A span from one JSON element: string label and text, 32-bit integer start and end."""
    return F.struct(json_string(variant_path(e, "$.label")).alias("label"),
                    json_string(variant_path(e, "$.text")).alias("text"),
                    json_int32(variant_path(e, "$.start")).alias("start"),
                    json_int32(variant_path(e, "$.end")).alias("end"))


def decoded_records(dump: DataFrame, order: Sequence[str] = ("id", "input_text", "model", "output", "timestamp")) -> DataFrame:
    """Distinct rows of an export with ``seq``, ``ts`` and ``spans``, and in ``fault`` the first column in ``order`` that does not decode."""
    spans = F.transform(json_array(F.col("output")), _typed_span)
    complete = F.forall(spans, lambda s: s["label"].isNotNull() & s["text"].isNotNull()
                        & s["start"].isNotNull() & s["end"].isNotNull())
    ts = parse_iso_offset(F.col("timestamp"))
    seq = F.when(F.col("id").rlike(r"^[0-9]+\z"), F.col("id").try_cast("bigint"))
    faults = {"id": seq.isNull(), "input_text": F.col("input_text").isNull(), "model": F.col("model").isNull(),
              "output": spans.isNull() | ~complete, "timestamp": ts.isNull()}
    fault = F.coalesce(*[F.when(faults[c], F.lit(c)) for c in order])
    # Rows sharing a record key are exact copies: distinct is a hash aggregate, no sort.
    return dump.distinct().select("*", seq.alias("seq"), ts.alias("ts"), spans.alias("spans"), fault.alias("fault"))


def history_decode(dump: DataFrame) -> DataFrame:
    """Typed records from the serialised export; records that fail to decode are skipped."""
    return (decoded_records(dump).where(F.col("fault").isNull())
            .select("seq", "id", "input_text", "model", "ts", F.col("spans").alias("output")))


def history_decode_faults(dump: DataFrame) -> DataFrame:
    """Skipped records per first column at fault."""
    return (decoded_records(dump).where(F.col("fault").isNotNull())
            .groupBy(F.col("fault").alias("column")).agg(F.count(F.lit(1)).alias("records")))


def history_span_audit(history: DataFrame) -> DataFrame:
    """Records with at least one span that does not match its text.

    The text's code-point length is computed once per record and carried in the fold's
    accumulator, instead of once per span.
    """
    def bad(s, length):
        return (s["label"].isNull() | s["text"].isNull() | s["start"].isNull() | s["end"].isNull()
                | (s["start"] < 0) | (s["end"] < s["start"]) | (s["end"] > length)
                | (F.substring(F.col("input_text"), s["start"] + 1, s["end"] - s["start"]) != s["text"]))

    init = F.struct(code_points(F.col("input_text")).alias("length"), F.lit(0).alias("bad"))
    counted = F.aggregate("output", init, lambda acc, s: F.struct(
        acc["length"].alias("length"),
        (acc["bad"] + F.when(F.coalesce(bad(s, acc["length"]), F.lit(True)), 1).otherwise(0)).alias("bad")),
        lambda acc: acc["bad"])
    return (history.select("seq", F.size("output").alias("spans"), counted.alias("bad"))
            .where(F.col("bad") > 0)
            .select("seq", F.col("spans").cast("int").alias("spans"), F.col("bad").cast("int").alias("bad")))


def _named_spans(history: DataFrame) -> DataFrame:
    return (history.select("seq", "model", F.explode("output").alias("s"))
            .select("seq", "model", F.col("s.label").alias("label"), F.col("s.text").alias("text")))


def top_span_texts(history: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent span texts per label, ties by text."""
    counts = (_named_spans(history).where(F.col("label").isNotNull() & F.col("text").isNotNull())
              .groupBy("label", "text").agg(F.count(F.lit(1)).alias("occurrences")))
    best = top_k_per_group(counts, ["label"], [F.col("occurrences").desc(), F.col("text").asc()], k,
                           salt_col=F.xxhash64("text"))
    return best.select("label", "rank", "text", "occurrences")


def approx_distinct_span_texts(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct span texts per label (exact under 100)."""
    spans = _named_spans(history).where(F.col("label").isNotNull() & F.col("text").isNotNull())
    return approx_distinct_by(spans, ["label"], "text", "distinct_texts", rsd=rsd)


def approx_text_length_quantiles(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of input length per model."""
    q = F.percentile_approx(code_points(F.col("input_text")), [0.5, 0.9, 0.99], accuracy)
    return (history.groupBy("model").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
            .select("model", "rows", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99")))


def label_distribution(history: DataFrame) -> DataFrame:
    """Span count and number of predictions per (model, label); a NULL label is its own group."""
    labels = F.col("output.label")
    per_label = F.transform(F.array_distinct(labels), lambda l: F.struct(
        l.alias("label"), F.size(F.filter("output", lambda s: s["label"].eqNullSafe(l))).alias("n")))
    return (history.select("model", F.explode(per_label).alias("x"))
            .groupBy("model", F.col("x.label").alias("label"))
            .agg(F.sum("x.n").cast("bigint").alias("spans"), F.count(F.lit(1)).alias("predictions")))


def with_version(history: DataFrame, lifecycle: DataFrame) -> DataFrame:
    """History rows with the model version in force at their time (no allow-list)."""
    return state_at(history, lifecycle, allowed=None)


def label_distribution_by_version(history: DataFrame, lifecycle: DataFrame) -> DataFrame:
    """Span counts per (model, version in force, label)."""
    versioned = with_version(history.select("seq", "model", "ts", "output"), lifecycle)
    return (versioned.select("model", "model_version", F.explode("output.label").alias("label"))
            .groupBy("model", "model_version", "label").agg(F.count(F.lit(1)).alias("spans")))


def label_volume_daily(history: DataFrame, lifecycle: DataFrame) -> DataFrame:
    """Span counts per UTC day, model, version in force and label, with the predictions made by that version that day."""
    versioned = with_version(history.select("seq", "model", "ts", "output"), lifecycle)
    # One row for each span and one for the prediction itself, counted in a single shuffle.
    entries = F.concat(F.transform("output.label", lambda label: F.struct(label.alias("label"), F.lit(True).alias("is_span"))),
                       F.array(F.struct(F.lit(None).cast("string").alias("label"), F.lit(False).alias("is_span"))))
    counts = (versioned.select(utc_date(F.col("ts")).alias("day"), "model", "model_version", F.inline(entries))
              .groupBy("day", "model", "model_version", "label", "is_span").agg(F.count(F.lit(1)).alias("spans")))
    made = F.sum(F.when(~F.col("is_span"), F.col("spans"))).over(Window.partitionBy("day", "model", "model_version"))
    return (counts.withColumn("predictions", made).where("is_span")
            .select("day", "model", "model_version", "label", "spans", "predictions"))


def prediction_metrics(history: DataFrame, lifecycle: DataFrame) -> DataFrame:
    """What is logged per prediction for tracking: version, labels, span count, input length."""
    versioned = with_version(history.select("seq", "model", "ts", "output", "input_text"), lifecycle)
    return versioned.select(
        "seq", F.col("model").alias("model_name"), "model_version",
        span_labels(F.col("output")).alias("entity_labels"),
        F.size("output").cast("int").alias("num_entities"),
        code_points(F.col("input_text")).cast("int").alias("input_length"),
        F.lit("prediction").alias("event"))
