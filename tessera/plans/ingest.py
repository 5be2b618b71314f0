"""The crawl ingest job: select, normalise, check, and save only when every check passes.

The parsed records are checkpointed once (to the session's ``spark.checkpoint.dir``) so that the
four tables, their checks and their writes all read one parse of the payloads.  The quality
report -- four rows -- is the only thing collected; if any check fails the job raises
:class:`~tessera.operators.quality.QualityGateError` before anything is written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.payloads import catalog_tables, latest_payloads, normalize_strict, parse_payloads
from tessera.operators.quality import QualityGateError, catalog_quality_report, enforce
from tessera.session import shared_dir
from tessera.sources.sinks import save_tables, sql_views
from tessera.sources.tables import catalog_fetches

TABLE_NAMES = {"entity": "entity", "category": "category", "metric": "metric", "trait": "trait"}


@dataclass
class IngestResult:
    report: DataFrame
    passed: bool
    row_counts: dict[str, int] | None


def ingest_catalog(spark: SparkSession, fetches: DataFrame, database: str = "catalog",
                   fmt: str = "parquet", raise_on_failure: bool = True) -> IngestResult:
    """Normalise the crawl log into four tables, gate them on the checks and save them."""
    shared_dir(spark)
    parsed = parse_payloads(latest_payloads(fetches)).checkpoint(eager=True)
    tables = catalog_tables(parsed)
    rows = catalog_quality_report(tables).collect()
    report = spark.createDataFrame(rows, "check string, violations bigint, passed boolean")
    passed = all(r["passed"] for r in rows)
    if not passed:
        if raise_on_failure:
            enforce(rows)
        return IngestResult(report, False, None)
    named = {TABLE_NAMES[k]: v for k, v in tables.items()}
    counts = save_tables(spark, named, database, fmt)
    sql_views({k: spark.table(f"`{database}`.`{k}`") for k in named})
    return IngestResult(report, True, counts)


def catalog_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality report of an ingest of the crawl log; tables are saved only if it passes."""
    return ingest_catalog(spark, catalog_fetches(spark, tables_dir), raise_on_failure=False).report


__all__ = ["IngestResult", "QualityGateError", "catalog_ingest", "ingest_catalog", "write_strict_catalog"]


def write_strict_catalog(spark: SparkSession, fetches: DataFrame, out_root: str) -> dict[str, int]:
    """Strict normalisation written out: the four tables keyed by the URL id for accepted records,
    and a quarantine table with the reason of every rejected one.  Returns row counts."""
    shared_dir(spark)
    selected = latest_payloads(fetches)
    outcomes = normalize_strict(selected).checkpoint(eager=True)
    accepted = outcomes.where("valid").select("url_id", "payload")
    parsed = parse_payloads(accepted).withColumn("entity_id", F.col("url_id")).drop("url_id")
    tables = dict(catalog_tables(parsed))
    tables["quarantine"] = outcomes.where(~F.col("valid")).select("url_id", "reason", "payload")
    counts = {}
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{out_root}/{name}")
        counts[name] = spark.read.parquet(f"{out_root}/{name}").count()
    return counts
