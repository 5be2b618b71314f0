"""Per-entity rollups of the parsed catalog, computed in one pass without exploding children.

Every analysis of the catalog needs a few numbers per entity: how many categories and traits it
lists, and the sum of its metric values.  They are derived from the parsed records' arrays with
higher-order functions, then summed per ``entity_id`` in a single partially aggregated shuffle.
Records with a NULL ``entity_id`` are ignored, and two payloads carrying one id pool their rows.
The NULL group is dropped after the aggregate (see :func:`has_key`) rather than filtered before
it: a filter on the parsed id would be pushed below the parse as a second, id-only JSON parse
of every payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def has_key(*keys: str) -> Column:
    """Aggregate flag ``_keyed``: the group's keys are all non-null.

    Filtering on this aggregated flag, rather than on the grouping keys themselves, keeps the
    optimizer from pushing the filter below the aggregate into the JSON parse, where it would
    become a second parse of every payload.
    """
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return F.bool_and(cond).alias("_keyed")


def _rows(arr: Column) -> Column:
    return F.when(arr.isNotNull(), F.size(arr)).otherwise(F.lit(0)).cast("bigint")


def _named(arr: Column, name_of) -> Column:
    return F.when(arr.isNotNull(), F.size(F.filter(arr, lambda x: name_of(x).isNotNull()))) \
        .otherwise(F.lit(0)).cast("bigint")


def _metric_sum(arr: Column) -> Column:
    """Sum of non-null metric values, NULL when there is none."""
    values = F.filter(F.transform(arr, lambda m: m["value"]), lambda v: v.isNotNull())
    return F.when(F.size(values) > 0,
                  F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, v: acc + v.cast("bigint")))


def entity_rollup(parsed: DataFrame) -> DataFrame:
    """One row per non-null ``entity_id`` of the parsed records.

    Columns: ``category_rows``/``category_count`` (child rows, and those with a non-null name),
    the same for traits and metrics, ``metric_total`` (sum of non-null values, NULL when none)
    and ``name`` (smallest non-null name).
    """
    per_record = parsed.select(
        "entity_id", "name",
        _rows(F.col("categories")).alias("category_rows"),
        _named(F.col("categories"), lambda c: c).alias("category_count"),
        _rows(F.col("traits")).alias("trait_rows"),
        _named(F.col("traits"), lambda t: t["name"]).alias("trait_count"),
        _rows(F.col("metrics")).alias("metric_rows"),
        F.when(F.col("metrics").isNotNull(), _metric_sum(F.col("metrics"))).alias("metric_sum"),
    )
    return per_record.groupBy("entity_id").agg(
        F.sum("category_rows").alias("category_rows"),
        F.sum("category_count").alias("category_count"),
        F.sum("trait_rows").alias("trait_rows"),
        F.sum("trait_count").alias("trait_count"),
        F.sum("metric_rows").alias("metric_rows"),
        F.sum("metric_sum").alias("metric_total"),
        F.min("name").alias("name"),
        has_key("entity_id"),
    ).where("_keyed").drop("_keyed")
