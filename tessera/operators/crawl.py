"""Crawl monitoring over the fetch log: per-URL outcomes, per-run coverage, metric changes.

Exact copies of a log row share a ``fetch_id``; counts of attempts are therefore counts of
distinct ``fetch_id``.  The payload column is dropped before any shuffle that does not need it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.urls import url_id
from tessera.operators.payloads import json_int32, json_object, json_string, latest_payloads, variant_path


def _success():
    return F.coalesce((F.col("status") == 200) & F.col("payload").isNotNull(), F.lit(False))


def url_ids(fetches: DataFrame) -> DataFrame:
    """Each distinct URL string with its id (NULL when the last segment is not a number)."""
    return fetches.select("url").distinct().select("url", url_id(F.col("url")).alias("url_id"))


def _attempts(fetches: DataFrame) -> DataFrame:
    """One row per distinct attempt, without the payload.

    Copies of an attempt are identical rows, so ``distinct`` over the narrow columns removes
    them as a hash aggregate (with map-side de-duplication) instead of a sort.
    """
    return (fetches.select("crawl_run", "url", "fetch_id", "attempt", "status", "error", "fetched_at",
                           _success().alias("ok"))
            .distinct())


def fetch_outcomes(fetches: DataFrame) -> DataFrame:
    """Per (crawl run, URL): attempts, how the last attempt ended, success and time range."""
    attempts = _attempts(fetches)
    final = F.max_by(F.struct("status", "error"), F.struct("attempt", "fetched_at", "fetch_id"))
    return (attempts.groupBy("crawl_run", "url")
            .agg(F.count(F.lit(1)).alias("attempts"), final.alias("final"),
                 F.bool_or("ok").alias("succeeded"),
                 F.min("fetched_at").alias("first_at"), F.max("fetched_at").alias("last_at"))
            .select("crawl_run", "url", "attempts", F.col("final.status").alias("final_status"),
                    F.col("final.error").alias("final_error"), "succeeded", "first_at", "last_at"))


def crawl_coverage(fetches: DataFrame) -> DataFrame:
    """Per crawl run: URLs tried, fetched, failed for good, retried, and attempts by status."""
    attempts = fetches.select("crawl_run", "url", "fetch_id", "status", _success().alias("ok")).distinct()
    per_url = (attempts.groupBy("crawl_run", "url")
               .agg(F.count(F.lit(1)).alias("attempts"),
                    F.bool_or("ok").alias("fetched"),
                    F.count_if(F.col("status") == 200).alias("s200"),
                    F.count_if(F.col("status") == 404).alias("s404"),
                    F.count_if(F.col("status").isNotNull() & ~F.col("status").isin(200, 404)).alias("sother"),
                    F.count_if(F.col("status").isNull()).alias("snone")))
    return (per_url.groupBy("crawl_run")
            .agg(F.count(F.lit(1)).alias("urls"),
                 F.count_if("fetched").alias("fetched"),
                 F.count_if(~F.col("fetched")).alias("failed"),
                 F.count_if(F.col("attempts") > 1).alias("retried"),
                 F.sum("attempts").alias("attempts"),
                 F.sum("s200").alias("status_200"), F.sum("s404").alias("status_404"),
                 F.sum("sother").alias("status_other"), F.sum("snone").alias("no_status")))


def crawl_retry_delays(fetches: DataFrame) -> DataFrame:
    """Per crawl run and failing status: retries, how many succeeded, and the seconds they waited.

    A retry belongs to the latest failure before it with the attempt number before its own.  Only
    failures and retries are shuffled, so a URL that is polled without trouble gives no rows.
    """
    attempts = _attempts(fetches).select("crawl_run", "url", "fetch_id", "attempt", "status", "fetched_at")
    failed = F.col("status").isNull() | ~F.col("status").isin(200, 404)
    nothing = F.lit(None).cast("struct<status:int,fetched_at:timestamp>")
    failures = attempts.where(failed).withColumn("attempt", F.col("attempt") + 1).withColumn(
        "failure", F.struct(F.col("status").cast("int").alias("status"), "fetched_at"))
    rows = failures.unionByName(attempts.where("attempt > 1").withColumn("failure", nothing))
    earlier = (Window.partitionBy("crawl_run", "url", "attempt").orderBy("fetched_at", "fetch_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    retries = (rows.withColumn("before", F.last("failure", ignorenulls=True).over(earlier))
               .where("failure is null and before is not null"))
    delay = (F.unix_micros("fetched_at") - F.unix_micros("before.fetched_at")) / F.lit(1e6)
    return (retries.select("crawl_run", F.col("before.status").alias("status"), (F.col("status") == 200).alias("ok"),
                           delay.alias("seconds"))
            .groupBy("crawl_run", "status")
            .agg(F.count(F.lit(1)).alias("retries"), F.count_if("ok").alias("recovered"),
                 F.min("seconds").alias("min_seconds"), F.median("seconds").alias("median_seconds"),
                 F.avg("seconds").alias("mean_seconds"), F.max("seconds").alias("max_seconds")))


# Metric changes between runs -------------------------------------------------------------------

_STATS_SCHEMA = "stats array<variant>"


def run_metrics(fetches: DataFrame) -> DataFrame:
    """Per (URL id, crawl run) with a payload that is a JSON object: metric name -> value.

    Metric names listed more than once in a payload are left out, as are NULL names.
    """
    selected = latest_payloads(fetches, by_run=True)
    parsed = (selected.select("url_id", "crawl_run", json_object(F.col("payload"), _STATS_SCHEMA).alias("j"))
              .where("j is not null")
              .select("url_id", "crawl_run",
                      F.coalesce(F.transform("j.stats", lambda e: F.struct(
                          json_string(variant_path(e, "$.stat.name")).alias("name"),
                          json_int32(variant_path(e, "$.base_stat")).alias("value"))),
                          F.array().cast("array<struct<name:string,value:int>>")).alias("m")))
    names = F.transform("m", lambda x: x["name"])
    unique = F.filter("m", lambda x: x["name"].isNotNull()
                      & (F.size(F.filter(names, lambda n: n == x["name"])) == 1))
    return parsed.select("url_id", "crawl_run", F.map_from_entries(unique).alias("metrics"))


def metric_change_audit(fetches: DataFrame) -> DataFrame:
    """Metric values that differ from the previous parsed run of the same entity.

    Each URL id has one row per run here, so the window per URL id holds at most a few rows.
    """
    runs = run_metrics(fetches)
    w = Window.partitionBy("url_id").orderBy("crawl_run")
    paired = (runs.withColumn("previous_run", F.lag("crawl_run").over(w))
              .withColumn("previous", F.lag("metrics").over(w))
              .where(F.col("previous_run").isNotNull()))
    changes = paired.select("url_id", "crawl_run", "previous_run", "previous",
                            F.explode("metrics").alias("metric", "new_value"))
    return (changes.where(F.map_contains_key("previous", F.col("metric")))
            .withColumn("old_value", F.element_at("previous", F.col("metric")))
            .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
            .select("url_id", "crawl_run", "previous_run", "metric", "old_value", "new_value"))
