"""Model versions from a table of lifecycle events, and the version in force at any instant.

Events are ``(event_id, ts, model, action)`` with action ``load`` or ``delete``.  Every load
creates the model's next version and makes it Production (the previous one is Archived); a
delete archives every version and removes none.  Exact copies of an event share its
``event_id`` and count once; events of one model are ordered by ``(ts, event_id)``.

The lifecycle table is a small dimension: it grows with deployments, not with traffic.  Windows
per model over it are therefore cheap.  Attributing a large request or prediction table to
versions is an as-of join, done here as an equi-join on ``(model, UTC day)`` against the
intervals between consecutive events, exploded into the days they cover, plus a range
condition.  Each fact row meets only the one or two intervals of its day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.timefmt import iso_utc, utc_date
from tessera.operators.sizing import broadcast_if_small

DEFAULT_MODELS = ("ner_web_sm", "ner_web_md", "ner_web_lg", "ner_web_trf")


def lifecycle_events(lifecycle: DataFrame) -> DataFrame:
    """Events without repeated copies (copies are identical rows)."""
    return lifecycle.select("event_id", "ts", "model", "action", "description").distinct()


def _ordered(events: DataFrame) -> DataFrame:
    w = Window.partitionBy("model").orderBy("ts", "event_id")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (events.withColumn("position", F.row_number().over(w))
            .withColumn("loads", F.sum((F.col("action") == "load").cast("int")).over(running))
            .withColumn("next_ts", F.lead("ts").over(w)))


def model_versions(lifecycle: DataFrame) -> DataFrame:
    """Every version created by a load: final stage, run id (the load's event id), creation time."""
    ordered = _ordered(lifecycle_events(lifecycle))
    final = ordered.groupBy("model").agg(
        F.max("loads").alias("latest"),
        F.max(F.when(F.col("action") == "load", F.col("position"))).alias("last_load"),
        F.max(F.when(F.col("action") == "delete", F.col("position"))).alias("last_delete"))
    loads = ordered.where(F.col("action") == "load").join(final, "model")
    production = (F.col("loads") == F.col("latest")) & \
        (F.col("last_delete").isNull() | (F.col("last_delete") < F.col("last_load")))
    return loads.select(
        "model", F.col("loads").cast("string").alias("version"),
        F.when(production, F.lit("Production")).otherwise(F.lit("Archived")).alias("stage"),
        F.col("event_id").cast("string").alias("run_id"), F.col("ts").alias("created_at"),
        F.col("loads").alias("version_number"), "description")


def last_events(lifecycle: DataFrame) -> DataFrame:
    """Per model, the action of its last event and whether that leaves it loaded."""
    events = lifecycle_events(lifecycle)
    return events.groupBy("model").agg(
        F.max_by("action", F.struct("ts", "event_id")).alias("last_action")) \
        .withColumn("loaded", F.col("last_action") == "load")


def active_models(lifecycle: DataFrame) -> DataFrame:
    """Per model with a version: the Production version, else the highest, and ``loaded``."""
    versions = model_versions(lifecycle)
    production_first = F.struct((F.col("stage") == "Production").alias("p"), F.col("version_number").alias("v"))
    best = versions.groupBy("model").agg(
        F.max_by(F.struct("version", "stage", "run_id", "created_at"), production_first).alias("a"))
    return (best.join(last_events(lifecycle).select("model", "loaded"), "model")
            .select("model", "a.version", "a.stage", "a.run_id", "a.created_at",
                    iso_utc(F.col("a.created_at")).alias("created_at_iso"), "loaded"))


def lifecycle_intervals(lifecycle: DataFrame) -> DataFrame:
    """State of each model between consecutive events, exploded into UTC day buckets.

    Columns: ``model``, ``day``, ``start`` (inclusive), ``end`` (exclusive, NULL for the last
    interval), ``loads`` (versions created so far) and ``last_action``.  Events sharing a
    timestamp leave a zero-length interval, which is dropped, so the later one applies.  The
    open last interval is exploded up to the last event day of any model; fact rows after it
    are looked up in that day.
    """
    events = lifecycle_events(lifecycle)
    last_day = events.agg(F.max(utc_date(F.col("ts")))).scalar()
    ordered = _ordered(events).where(F.col("next_ts").isNull() | (F.col("next_ts") > F.col("ts")))
    days = F.sequence(utc_date(F.col("ts")), F.coalesce(utc_date(F.col("next_ts")), last_day))
    return ordered.select("model", F.explode(days).alias("day"), F.col("ts").alias("start"),
                          F.col("next_ts").alias("end"), "loads", F.col("action").alias("last_action"))


def state_at(facts: DataFrame, lifecycle: DataFrame, ts_col: str = "ts", model_col: str = "model",
             allowed: Sequence[str] | None = DEFAULT_MODELS) -> DataFrame:
    """Attach the lifecycle state in force at each fact row's time.

    Adds ``model_version`` (the number of loads at or before the time as a string, ``unknown``
    when none), ``available`` (the last event at or before the time is a load) and
    ``last_action`` (NULL when no event precedes).  With ``allowed``, other model names get
    ``unknown`` and ``False``.  An event applies to rows with an equal timestamp.
    """
    intervals = lifecycle_intervals(lifecycle)
    last_day = lifecycle_events(lifecycle).agg(F.max(utc_date(F.col("ts")))).scalar()
    right = broadcast_if_small(intervals).alias("_i")
    left = facts.withColumn("_day", F.least(utc_date(F.col(ts_col)), last_day)).alias("_f")
    cond = ((F.col(f"_f.{model_col}") == F.col("_i.model")) & (F.col("_f._day") == F.col("_i.day"))
            & (F.col(f"_f.{ts_col}") >= F.col("_i.start"))
            & (F.col("_i.end").isNull() | (F.col(f"_f.{ts_col}") < F.col("_i.end"))))
    joined = left.join(right, cond, "left")
    ok_model = F.col(f"_f.{model_col}").isNotNull()
    if allowed is not None:
        ok_model = ok_model & F.col(f"_f.{model_col}").isin(list(allowed))
    loads = F.coalesce(F.col("_i.loads"), F.lit(0))
    return joined.select(
        "_f.*",
        F.when(ok_model & (loads > 0), loads.cast("string")).otherwise(F.lit("unknown")).alias("model_version"),
        (ok_model & F.coalesce(F.col("_i.last_action") == "load", F.lit(False))).alias("available"),
        F.when(ok_model, F.col("_i.last_action")).alias("last_action")).drop("_day")


def unavailable_windows(lifecycle: DataFrame, assessed: DataFrame) -> DataFrame:
    """Per model, each interval from a delete to the next load, with the requests it rejected.

    A window opens at a delete that follows a load (or is the model's first event) and closes at
    the next load (NULL while the model stays deleted).  The number of loads is constant inside
    a window and differs between windows, so requests rejected as ``deleted`` are attributed by
    ``(model, model_version)`` -- an equi-join, no range condition.
    """
    ordered = _ordered(lifecycle_events(lifecycle))
    w = Window.partitionBy("model").orderBy("ts", "event_id")
    opens = (ordered.withColumn("_prev", F.lag("action").over(w))
             .where((F.col("action") == "delete") & (F.col("_prev").isNull() | (F.col("_prev") == "load")))
             .select("model", F.col("loads").alias("version_number"), F.col("ts").alias("unavailable_from")))
    closes = (ordered.where(F.col("action") == "load")
              .select("model", (F.col("loads") - 1).alias("version_number"), F.col("ts").alias("unavailable_until")))
    windows = opens.join(closes, ["model", "version_number"], "left")
    rejected = (assessed.where(F.col("outcome") == "deleted")
                .select("model", F.when(F.col("model_version") == "unknown", F.lit(0))
                        .otherwise(F.col("model_version").cast("int")).alias("version_number"))
                .groupBy("model", "version_number").agg(F.count(F.lit(1)).alias("rejected_requests")))
    return (windows.join(rejected, ["model", "version_number"], "left")
            .select("model", "unavailable_from", "unavailable_until",
                    F.coalesce("rejected_requests", F.lit(0)).alias("rejected_requests")))
