"""Span-extraction service queries: model lifecycle, request validation and the history.

Each query reads its tables from ``tables_dir`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.spans import pattern_spans
from tessera.operators import history as H
from tessera.operators import lifecycle as L
from tessera.operators import label_drift, mentions, reuse
from tessera.operators import requests as R
from tessera.session import new_work_dir
from tessera.sources.tables import model_lifecycle, ner_requests, prediction_dump, prediction_history


def _assessed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.assess_requests(ner_requests(spark, tables_dir), model_lifecycle(spark, tables_dir))


# Lifecycle -----------------------------------------------------------------------------------

def model_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every model version created by lifecycle events, with its final stage."""
    return L.model_versions(model_lifecycle(spark, tables_dir)).select(
        "model", "version", "stage", "run_id", "created_at")


def active_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model listing: the active version of each model and whether it is loaded."""
    return L.active_models(model_lifecycle(spark, tables_dir))


def version_at_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The version and availability in force at each request's time."""
    req = ner_requests(spark, tables_dir).select("request_id", "model", "ts").distinct()
    return L.state_at(req, model_lifecycle(spark, tables_dir)).select(
        "request_id", "model", "model_version", "available")


# Requests ------------------------------------------------------------------------------------

def strip_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stripped request text and its length in code points."""
    return R.stripped_texts(ner_requests(spark, tables_dir))


def validate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome and stripped length of each distinct request."""
    return R.validate_requests(_assessed(spark, tables_dir))


def request_outcomes_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.request_outcomes_daily(_assessed(spark, tables_dir))


def version_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.version_usage(_assessed(spark, tables_dir))


def late_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.late_requests(ner_requests(spark, tables_dir))


def extract_pattern_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MONEY and DATE spans of every non-empty stripped request text, one row per span."""
    texts = R.stripped_texts(ner_requests(spark, tables_dir)).where(F.col("length") > 0)
    return (texts.select("request_id", F.explode(pattern_spans(F.col("stripped"))).alias("s"))
            .select("request_id", "s.label", "s.text", "s.start", "s.end"))


# History -------------------------------------------------------------------------------------

def history_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.history_list(prediction_history(spark, tables_dir))


def history_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.history_retention(prediction_history(spark, tables_dir))


def history_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.history_summary(prediction_history(spark, tables_dir), model_lifecycle(spark, tables_dir))


def history_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.history_export(prediction_history(spark, tables_dir))


def history_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.history_decode(prediction_dump(spark, tables_dir))


def history_span_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.history_span_audit(prediction_history(spark, tables_dir))


def top_span_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.top_span_texts(prediction_history(spark, tables_dir))


def approx_distinct_span_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.approx_distinct_span_texts(prediction_history(spark, tables_dir))


def approx_text_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.approx_text_length_quantiles(prediction_history(spark, tables_dir))


def label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.label_distribution(prediction_history(spark, tables_dir))


def label_distribution_by_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.label_distribution_by_version(prediction_history(spark, tables_dir), model_lifecycle(spark, tables_dir))


def label_volume_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily span counts per model version and label, to watch for drift after a new version."""
    return H.label_volume_daily(prediction_history(spark, tables_dir), model_lifecycle(spark, tables_dir))


def prediction_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.prediction_metrics(prediction_history(spark, tables_dir), model_lifecycle(spark, tables_dir))


def history_decode_faults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serialised records skipped by the decoder, per first column at fault."""
    return H.history_decode_faults(prediction_dump(spark, tables_dir))


def model_unavailable_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model, each interval from a delete to the next load, with the requests it rejected."""
    return L.unavailable_windows(model_lifecycle(spark, tables_dir), _assessed(spark, tables_dir))


def mention_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People, organisations and places that the same texts mention, with the strength of their link."""
    return mentions.mention_network(prediction_history(spark, tables_dir))


def redact_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored texts with all names of recorded people masked."""
    return mentions.redact_history(prediction_history(spark, tables_dir))


def label_drift_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which a model found a label at a steady rate."""
    return label_drift.label_drift_periods(prediction_history(spark, tables_dir))


def extraction_reuse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted requests whose text the same model version has already analysed, and those that are new."""
    return reuse.extraction_reuse(_assessed(spark, tables_dir), prediction_history(spark, tables_dir), model_lifecycle(spark, tables_dir))


def reference_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans that most predictions of a text agree on, written as a table."""
    return reuse.write_reference_spans(prediction_history(spark, tables_dir), new_work_dir(spark, "reference-spans"))
