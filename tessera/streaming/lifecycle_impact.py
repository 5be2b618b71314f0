"""Which requests each model load let through and each delete blocked, from two live streams.

Requests and lifecycle events arrive in any order.  A request belongs to the last event of its model at or before its own time; an event that
arrives late takes over requests that were counted for the event before it.

* Whether a request counts at all depends on the request alone.  Those that do are kept as counts per model and instant, by
  day, so that a late event can find them again.
* Each micro-batch attributes its own requests to all events known by then.  For its new events it reads the kept
  counts of the stretches of time that they take over, and moves them.

Repeated deliveries are dropped by Spark's streaming state, which is part of the stream's checkpoint; no watermark drops late rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import strip_text
from tessera.functions.timefmt import utc_date
from tessera.operators.lifecycle import DEFAULT_MODELS
from tessera.session import new_work_dir
from tessera.sources.files import SharedFile
from tessera.sources.tables import table_path
from tessera.streaming.requests_stream import file_stream, request_stream
from tessera.streaming.running_totals import add_to_totals, read_totals

EVENT_SCHEMA = "event_id bigint, ts timestamp, model string, action string, description string"
_MOMENT = "model string, ts timestamp, requests bigint, day date, batch bigint"
_EVENT = "event_id bigint, model string, action string, ts timestamp"


def event_periods(events: DataFrame) -> DataFrame:
    """Events with ``until``, the time of their model's next event, and each UTC ``day`` from one to the other.

    Of several events at one instant the one with the largest id has the period.  The last period of a model runs to the last day of all
    events; requests after it are looked up on that day.  Events are few: they grow with deployments.
    """
    order = Window.partitionBy("model").orderBy("ts", "event_id")
    last_day = events.agg(F.max(utc_date(F.col("ts")))).scalar()
    periods = events.withColumn("until", F.lead("ts").over(order)).where("until is null or until > ts")
    days = F.sequence(utc_date(F.col("ts")), F.coalesce(utc_date(F.col("until")), last_day))
    return periods.select("event_id", "model", F.col("ts").alias("since"), "until", F.explode(days).alias("day"))


def requests_per_event(moments: DataFrame, events: DataFrame) -> DataFrame:
    """``requests`` of (model, ts) counts per event; those before the first event of their model belong to none."""
    last_day = events.agg(F.max(utc_date(F.col("ts")))).scalar()
    looked_up = moments.withColumn("day", F.least(utc_date(F.col("ts")), last_day))
    # The equal keys come first: a request meets the one or two periods of its model and day.
    joined = looked_up.join(event_periods(events), ["model", "day"]).where("ts >= since and (until is null or ts < until)")
    return joined.groupBy("event_id").agg(F.sum("requests").alias("requests"))


def _kept_moments(spark: SparkSession, root: str, batch_id: int, first_day: str) -> DataFrame | None:
    """Request counts that earlier micro-batches kept for ``first_day`` and later."""
    days = [name for name in SharedFile(spark, root).children("day=") if name >= f"day={first_day}"]
    if not days:
        return None
    kept = spark.read.schema(_MOMENT).option("basePath", root).parquet(*[f"{root}/{name}" for name in days])
    return kept.where(F.col("batch") < batch_id).select("model", "ts", "requests")


def count_batch(arrived: DataFrame, batch_id: int, out_root: str) -> None:
    """Count one micro-batch: ``arrived`` has ``model``, ``ts`` and ``requests``, or ``event_id`` and ``action`` for an event."""
    spark = arrived.sparkSession
    fresh = arrived.where("event_id is not null").select("event_id", "model", "action", "ts")
    known = f"{out_root}/events/batch={batch_id}"
    earlier = spark.read.schema(_EVENT).parquet(f"{out_root}/events/batch={batch_id - 1}") if batch_id else fresh.where("false")
    earlier.unionByName(fresh).write.mode("overwrite").parquet(known)
    events = spark.read.schema(_EVENT).parquet(known)

    moments = arrived.where("event_id is null").select("model", "ts", "requests")
    (moments.withColumn("day", utc_date(F.col("ts"))).withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch").parquet(f"{out_root}/moments"))
    changes = requests_per_event(moments, events)
    since = fresh.agg(F.min(utc_date(F.col("ts"))).cast("string")).first()[0]
    kept = _kept_moments(spark, f"{out_root}/moments", batch_id, since) if since and batch_id else None
    if kept is not None:
        # Requests that stay with their event cancel out.
        kept = kept.join(F.broadcast(fresh.select("model").distinct()), "model", "left_semi")
        changes = changes.unionByName(requests_per_event(kept, events)).unionByName(
            requests_per_event(kept, earlier).withColumn("requests", -F.col("requests")))
    add_to_totals(changes, ["event_id"], ["requests"], f"{out_root}/totals", batch_id)


def run_lifecycle_impact(spark: SparkSession, requests_path: str, events_path: str, out_root: str, checkpoint: str,
                         allowed: Sequence[str] = DEFAULT_MODELS, max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start (and with ``available_now`` finish) the stream; :func:`lifecycle_impact` reads its state from ``out_root``."""
    countable = F.col("text").isNotNull() & (strip_text(F.col("text")) != "") & F.col("model").isin(list(allowed))
    requests = request_stream(spark, requests_path, max_files_per_trigger).where(countable)
    events = file_stream(spark, events_path, EVENT_SCHEMA, max_files_per_trigger).dropDuplicates(["event_id"])
    both = requests.select("model", "ts", F.lit(None).cast("bigint").alias("event_id"), F.lit(None).cast("string").alias("action")).unionByName(
        events.select("model", "ts", "event_id", "action"))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        # Written first: every further use of the micro-batch itself would go through the streaming state again.
        arrived = f"{out_root}/arrived/batch={batch_id}"
        counted = batch.groupBy("model", "ts", "event_id", "action").agg(F.count(F.lit(1)).alias("requests"))
        counted.write.mode("overwrite").parquet(arrived)
        count_batch(batch.sparkSession.read.schema(counted.schema).parquet(arrived), batch_id, out_root)

    writer = both.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def lifecycle_impact(spark: SparkSession, out_root: str) -> DataFrame:
    """Per event, the requests that a load served and a delete blocked, after the last finished micro-batch."""
    last = SharedFile(spark, f"{out_root}/totals/_latest").read()
    events = spark.read.schema(_EVENT).parquet(f"{out_root}/events/batch={last}")
    counted = F.coalesce("requests", F.lit(0))
    return events.join(read_totals(spark, f"{out_root}/totals"), "event_id", "left").select(
        "event_id", "model", "action", "ts", F.when(F.col("action") == "load", counted).otherwise(0).cast("bigint").alias("served"),
        F.when(F.col("action") == "delete", counted).otherwise(0).cast("bigint").alias("blocked"))


def lifecycle_impact_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The impact of every event after both tables have been read as streams to their end."""
    work = new_work_dir(spark, "impact")
    run_lifecycle_impact(spark, table_path(tables_dir, "ner_requests"), table_path(tables_dir, "model_lifecycle"), work, f"{work}/checkpoint")
    return lifecycle_impact(spark, work)
