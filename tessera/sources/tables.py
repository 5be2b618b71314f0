"""Readers for the catalog and service tables stored as Parquet files in one folder.

Each table is ``<folder>/<name>.parquet``.  Reads are lazy; Catalyst prunes columns and pushes
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CATALOG_FETCHES = "catalog_fetches"
MODEL_LIFECYCLE = "model_lifecycle"
NER_REQUESTS = "ner_requests"
PREDICTION_HISTORY = "prediction_history"
PREDICTION_DUMP = "prediction_dump"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of the folder."""
    return spark.read.parquet(table_path(base_dir, name))


def catalog_fetches(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, CATALOG_FETCHES)


def model_lifecycle(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, MODEL_LIFECYCLE)


def ner_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, NER_REQUESTS)


def prediction_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, PREDICTION_HISTORY)


def prediction_dump(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, PREDICTION_DUMP)
