"""Run-by-run upserts of crawl results into an entity snapshot keyed by URL id.

Each crawl run's selected payloads are merged into the snapshot: a new URL id is inserted, and a
present one is replaced only by a later fetch (``fetched_at``, then ``fetch_id``), so re-applying
a run changes nothing.

The snapshot after run ``r`` is stored at ``<root>/run=<r>`` as a table bucketed (and sorted) by
``url_id``.  The next run's merge is a full outer join on ``url_id`` against it: the snapshot's
buckets already match the join's hash partitioning, so only the new run's rows are shuffled,
however large the snapshot grows.  After each run a commit row is appended to
``<root>/_commits``; a restarted job re-registers the last committed snapshot from its folder and
resumes with the next run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.errors import AnalysisException, IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.payloads import latest_payloads
from tessera.session import new_work_dir
from tessera.sources.tables import catalog_fetches

SNAPSHOT_COLUMNS = ["url_id", "fetch_id", "crawl_run", "fetched_at", "payload"]
SNAPSHOT_DDL = "url_id bigint, fetch_id bigint, crawl_run int, fetched_at timestamp, payload string"
DEFAULT_BUCKETS = 64


def last_committed_run(spark: SparkSession, root: str):
    try:
        row = spark.read.parquet(f"{root}/_commits").agg(F.max("crawl_run")).first()
    except (AnalysisException, IllegalArgumentException):
        return None
    return row[0]


def _table(root: str, run: int) -> str:
    return f"snapshot_{hashlib.sha1(root.encode()).hexdigest()[:12]}_run{run}"


def _snapshot(spark: SparkSession, root: str, run: int, buckets: int) -> DataFrame:
    """The committed snapshot of ``run``, registered as a bucketed table if this session lacks it."""
    name = _table(root, run)
    if not spark.catalog.tableExists(name):
        spark.sql(f"CREATE TABLE {name} ({SNAPSHOT_DDL}) USING parquet CLUSTERED BY (url_id) "
                  f"SORTED BY (url_id) INTO {buckets} BUCKETS LOCATION '{root}/run={run}'")
    return spark.table(name)


def merge_run(snapshot: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a run's selected payloads into the snapshot (a later fetch wins)."""
    new = batch.select(*SNAPSHOT_COLUMNS)
    if snapshot is None:
        return new
    joined = snapshot.select(*SNAPSHOT_COLUMNS).alias("o").join(new.alias("n"), "url_id", "full_outer")
    newer = F.col("n.fetch_id").isNotNull() & (
        F.col("o.fetch_id").isNull()
        | (F.struct(F.col("n.fetched_at"), F.col("n.fetch_id")) > F.struct(F.col("o.fetched_at"), F.col("o.fetch_id"))))
    return joined.select("url_id", *[F.when(newer, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c)
                                     for c in SNAPSHOT_COLUMNS[1:]])


def upsert_runs(spark: SparkSession, fetches: DataFrame, root: str, runs: Sequence[int] = (1, 2, 3),
                buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Apply the runs in order, skipping those already committed under ``root``."""
    done = last_committed_run(spark, root)
    snapshot = _snapshot(spark, root, done, buckets) if done is not None else None
    for run in runs:
        if done is not None and run <= done:
            continue
        merged = merge_run(snapshot, latest_payloads(fetches.where(F.col("crawl_run") == run)))
        (merged.write.mode("overwrite").bucketBy(buckets, "url_id").sortBy("url_id")
         .option("path", f"{root}/run={run}").saveAsTable(_table(root, run)))
        spark.createDataFrame([(run,)], "crawl_run int").write.mode("append").parquet(f"{root}/_commits")
        snapshot = spark.table(_table(root, run))
    if snapshot is None:
        return spark.createDataFrame([], SNAPSHOT_DDL)
    return snapshot.select(*SNAPSHOT_COLUMNS)


def catalog_run_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The snapshot after applying crawl runs 1, 2 and 3 to an empty one."""
    return upsert_runs(spark, catalog_fetches(spark, tables_dir), new_work_dir(spark, "snapshot"))
