"""Categories and traits that entities have together, as association rules."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.rollups import has_key
from tessera.session import shared_dir


def entity_items(parsed: DataFrame) -> DataFrame:
    """``entity_id`` and its distinct ``items``, ``category:<name>`` or ``trait:<name>``, for entities with at least one."""
    named = F.concat(F.transform(F.coalesce("categories", F.array().cast("array<string>")), lambda c: F.concat(F.lit("category:"), c)),
                     F.coalesce(F.transform("traits", lambda t: F.concat(F.lit("trait:"), t["name"])), F.array().cast("array<string>")))
    items = parsed.select("entity_id", F.explode(named).alias("item"))
    return (items.groupBy("entity_id").agg(F.collect_set("item").alias("items"), has_key("entity_id"))
            .where(F.col("_keyed") & (F.size("items") > 0)).drop("_keyed"))


def association_rules(baskets: DataFrame, least_share: float = 0.001, least_count: int = 2) -> DataFrame:
    """A rule for every item of every frequent set of two or more ``items``: that item follows from the others.

    A set is frequent if at least ``least_count`` rows, and at least ``least_share`` of all, have all of it.  Columns: ``antecedent``
    (sorted), ``consequent``, ``entities`` with the whole set, ``support``, ``confidence`` and ``lift``.
    """
    shared_dir(baskets.sparkSession)
    baskets = baskets.select("items").checkpoint()
    total = baskets.count()
    least = max(least_count, ceil(Fraction(str(least_share)) * total))
    # Half a row below the least count, so that rounding cannot shift it.
    share = min(1.0, (least - 0.5) / max(total, 1))
    model = FPGrowth(itemsCol="items", minSupport=share, minConfidence=0.0).fit(baskets)
    return model.associationRules.where(F.lit(total >= least)).select(
        F.array_sort("antecedent").alias("antecedent"), F.col("consequent")[0].alias("consequent"),
        F.round(F.col("support") * total).cast("long").alias("entities"), "support", "confidence", "lift")
