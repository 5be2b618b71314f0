"""Table sinks: catalog tables saved by name, and SQL views over them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def save_tables(spark: SparkSession, tables: Mapping[str, DataFrame], database: str,
                fmt: str = "parquet") -> dict[str, int]:
    """Create the database if absent, replace each table's data and schema, return row counts."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    counts = {}
    for name, df in tables.items():
        full = f"`{database}`.`{name}`"
        df.write.mode("overwrite").format(fmt).option("overwriteSchema", "true").saveAsTable(full)
        counts[name] = spark.table(full).count()
    return counts


def sql_views(tables: Mapping[str, DataFrame], prefix: str = "") -> list[str]:
    """Expose frames to SQL as temporary views named ``prefix + name``."""
    names = []
    for name, df in tables.items():
        df.createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names
