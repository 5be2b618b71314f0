"""Every state that a catalog record went through, and when.

A crawler looks at a record many times; most looks find nothing new.  Looks at one URL are in order of time, and one URL may
have a large share of all looks.  So they are not gathered by URL: they are range-partitioned on (URL id, time), which cuts
a busy URL into many *stretches*.  Each stretch finds its own changes; then one small row per stretch tells whether its first state goes on
from the stretch before and how many versions came earlier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.payloads import PAYLOAD_SCHEMA, json_object, successful_fetches, typed_fields
from tessera.session import new_work_dir

STATE_COLUMNS = ["entity_id", "name", "height", "weight", "base_experience", "categories", "metrics", "traits"]


def observed_states(fetches: DataFrame) -> DataFrame:
    """One row per successful fetch of a JSON object: ``url_id``, ``fetched_at``, ``fetch_id`` and the typed ``state``."""
    read = successful_fetches(fetches).select("url_id", "fetched_at", "fetch_id", json_object(F.col("payload"), PAYLOAD_SCHEMA).alias("j"))
    fields = typed_fields(F.col("j"))
    return read.where("j is not null").select("url_id", "fetched_at", "fetch_id", F.struct(*[fields[c].alias(c) for c in STATE_COLUMNS]).alias("state"))


def state_versions(observations: DataFrame, partitions: int | None = None) -> DataFrame:
    """Versions of each ``url_id``: ``version``, ``valid_from``, ``valid_to``, ``observations`` and ``state``.

    ``observations`` has ``url_id``, ``fetched_at``, ``fetch_id`` and a comparable ``state``; rows of one URL are ordered by the middle two, and
    rows equal in both are copies that count once.  A state that returns after another one starts a new version.
    """
    spark = observations.sparkSession
    order = ["url_id", "fetched_at", "fetch_id"]
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Written once: another run of the range shuffle could sample other borders.
    path = new_work_dir(spark, "observed-states")
    dealt = observations.repartitionByRange(partitions, *order).withColumn("stretch", F.spark_partition_id())
    dealt.write.parquet(path)
    seen = spark.read.schema(dealt.schema).parquet(path)

    within = Window.partitionBy("url_id", "stretch").orderBy("fetched_at", "fetch_id")
    before = F.lag(F.struct("state", "fetched_at", "fetch_id")).over(within)
    marked = seen.withColumn("before", before).select(
        "url_id", "stretch", "fetched_at", "fetch_id", "state",
        (F.col("before").isNull() | ~F.col("state").eqNullSafe(F.col("before.state"))).cast("int").alias("changed"),
        (F.col("before").isNull() | (F.col("before.fetched_at") != F.col("fetched_at")) | (F.col("before.fetch_id") != F.col("fetch_id"))).alias("first_copy"))
    runs = (marked.withColumn("run", F.sum("changed").over(within.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("url_id", "stretch", "run")
            .agg(F.min("fetched_at").alias("seen_from"), F.count_if("first_copy").alias("observations"), F.first("state").alias("state")))

    # One row per URL and stretch: as many for a URL as there are partitions at most.
    along = Window.partitionBy("url_id").orderBy("stretch")
    stretches = runs.groupBy("url_id", "stretch").agg(F.max("run").alias("runs"), F.min_by("state", "run").alias("first"), F.max_by("state", "run").alias("last"))
    goes_on = (F.lag("stretch").over(along).isNotNull() & F.lag("last").over(along).eqNullSafe(F.col("first"))).cast("int")
    offsets = stretches.withColumn("goes_on", goes_on).select(
        "url_id", "stretch", (F.coalesce(F.sum(F.col("runs") - F.col("goes_on")).over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
                              - F.col("goes_on")).alias("earlier"))
    versions = (runs.join(offsets, ["url_id", "stretch"])
                .groupBy("url_id", (F.col("run") + F.col("earlier")).cast("int").alias("version"))
                .agg(F.min("seen_from").alias("valid_from"), F.sum("observations").alias("observations"), F.first("state").alias("state")))
    following = versions.select("url_id", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return versions.join(following, ["url_id", "version"], "left").select(
        "url_id", "version", "valid_from", "valid_to", "observations", "state")


def catalog_history(fetches: DataFrame) -> DataFrame:
    """Every state of each catalog record with the time it was valid, to look up the catalog as of any instant."""
    return state_versions(observed_states(fetches)).select(
        "url_id", "version", "valid_from", "valid_to", "observations", *[f"state.{c}" for c in STATE_COLUMNS])


def as_of(history: DataFrame, instant: str) -> DataFrame:
    """The catalog as it was at ``instant``: the version of each record that was valid then."""
    at = F.lit(instant).cast("timestamp")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
