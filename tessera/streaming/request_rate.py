"""Streaming count of accepted requests per model and UTC hour of request time.

Late rows still count in their own hour, however late.  Each micro-batch adds its hourly counts to the totals before it
(:mod:`tessera.streaming.running_totals`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.timefmt import utc_hour
from tessera.operators.lifecycle import DEFAULT_MODELS
from tessera.operators.requests import assess_requests
from tessera.session import new_work_dir
from tessera.sources.tables import model_lifecycle, table_path
from tessera.streaming.requests_stream import request_stream
from tessera.streaming.running_totals import add_to_totals, read_totals


def hourly_accepted(requests: DataFrame, lifecycle: DataFrame, allowed: Sequence[str] = DEFAULT_MODELS) -> DataFrame:
    assessed = assess_requests(requests, lifecycle, allowed, dedupe=False)
    return (assessed.where(F.col("outcome") == "ok")
            .groupBy("model", utc_hour(F.col("ts")).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("requests")))


def run_request_rate(spark: SparkSession, requests_path: str, lifecycle: DataFrame, out_path: str,
                     checkpoint: str, max_files_per_trigger: int | None = None, available_now: bool = True):
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        add_to_totals(hourly_accepted(batch, lifecycle), ["model", "window_start"], ["requests"], out_path, batch_id)

    writer = (request_stream(spark, requests_path, max_files_per_trigger).writeStream.foreachBatch(each_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def request_rate_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly accepted-request counts after reading the request table as a stream."""
    work = new_work_dir(spark, "rate")
    run_request_rate(spark, table_path(tables_dir, "ner_requests"), model_lifecycle(spark, tables_dir),
                     f"{work}/counts", f"{work}/checkpoint")
    return read_totals(spark, f"{work}/counts")
