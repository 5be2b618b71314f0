"""Analyses of the normalised catalog: totals, counts, the three questions and profiles.

All of them start from :func:`tessera.operators.rollups.entity_rollup` (one row per entity) or
from the parsed records, so each reads and parses the payloads once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import display_label
from tessera.operators.approx import approx_distinct_by
from tessera.operators.payloads import trait_table
from tessera.operators.rollups import has_key
from tessera.operators.sizing import broadcast_if_small
from tessera.session import shared_dir
from tessera.operators.topk import top_k


def metric_totals(rollup: DataFrame) -> DataFrame:
    """``metric_total`` (64-bit, NULL when every value is NULL) of entities with metric rows."""
    return rollup.where(F.col("metric_rows") > 0).select("entity_id", "metric_total")


def category_counts(rollup: DataFrame) -> DataFrame:
    """Per (kind, entity) with child rows of that kind: named child rows, repeats counted."""
    kinds = F.array(
        F.struct(F.lit("category").alias("kind"), F.col("category_rows").alias("rows"),
                 F.col("category_count").alias("count")),
        F.struct(F.lit("trait").alias("kind"), F.col("trait_rows").alias("rows"),
                 F.col("trait_count").alias("count")))
    return (rollup.select("entity_id", F.explode(kinds).alias("k"))
            .where(F.col("k.rows") > 0)
            .select(F.col("k.kind").alias("kind"), "entity_id", F.col("k.count").alias("count")))


def mean_metric_total(rollup: DataFrame) -> DataFrame:
    """Mean of the non-null per-entity totals, and how many entities were averaged."""
    return rollup.agg(F.avg(F.col("metric_total").cast("double")).alias("mean_total"),
                      F.count("metric_total").alias("entities"))


def above_average_multi_category(rollup: DataFrame) -> DataFrame:
    """Question 1: more than one category and a total strictly above the mean of all totals.

    The mean is a scalar subquery over every entity with metric rows, single-category ones
    included, taken before any filter or zero-fill.
    """
    mean = rollup.agg(F.avg(F.col("metric_total").cast("double"))).scalar()
    return (rollup.where((F.col("category_count") > 1) & (F.col("metric_total") > mean))
            .select("entity_id", "metric_total", "category_count", mean.alias("mean_total")))


def above_average_leaders(rollup: DataFrame, k: int = 15) -> DataFrame:
    """The k question-1 entities with the highest totals, ties by id, with name and label."""
    mean = rollup.agg(F.avg(F.col("metric_total").cast("double"))).scalar()
    q1 = rollup.where((F.col("category_count") > 1) & (F.col("metric_total") > mean))
    best = top_k(q1, [F.col("metric_total").desc(), F.col("entity_id").asc()], k)
    return best.select("rank", "entity_id", "name", display_label(F.col("name")).alias("label"),
                       "metric_total", "category_count")


def trait_holders(parsed: DataFrame) -> DataFrame:
    """Distinct holders and rows per non-null trait name (exact)."""
    per_holder = (trait_table(parsed).groupBy("trait", "entity_id")
                  .agg(F.count(F.lit(1)).alias("n"), has_key("trait", "entity_id"))
                  .where("_keyed"))
    return per_holder.groupBy("trait").agg(F.count(F.lit(1)).alias("holders"),
                                           F.sum("n").alias("rows"))


def approx_trait_holders(parsed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct holders per trait from a HyperLogLog++ sketch, exact under 100."""
    traits = trait_table(parsed)
    estimates = approx_distinct_by(traits, ["trait"], "entity_id", "holders", rsd=rsd)
    # Rows without an entity id are ignored: a trait held only by such rows has no holder.
    return estimates.where(F.col("trait").isNotNull() & (F.col("holders") > 0))


def trait_sets(parsed: DataFrame) -> DataFrame:
    """Per entity: category count and its distinct non-null trait names.

    Each record contributes one row with its category count and one per trait name; a first
    aggregate per (entity, name) removes repeats on the map side, so an entity carried by very
    many payloads still collects at most one row per distinct name.
    """
    cats = F.when(F.col("categories").isNotNull(),
                  F.size(F.filter("categories", lambda c: c.isNotNull()))).otherwise(0)
    names = F.coalesce(F.filter(F.transform("traits", lambda t: t["name"]), lambda n: n.isNotNull()),
                       F.array().cast("array<string>"))
    rows = F.concat(F.array(F.struct(F.lit(None).cast("string").alias("name"), cats.alias("cats"))),
                    F.transform(names, lambda n: F.struct(n.alias("name"), F.lit(0).alias("cats"))))
    per_name = (parsed.select("entity_id", F.explode(rows).alias("r"))
                .groupBy("entity_id", F.col("r.name").alias("name")).agg(F.sum("r.cats").alias("cats")))
    return (per_name.groupBy("entity_id")
            .agg(F.sum("cats").alias("category_count"), F.collect_list("name").alias("traits"),
                 has_key("entity_id"))
            .where("_keyed").drop("_keyed"))


def trait_category_profile(parsed: DataFrame) -> DataFrame:
    """Per trait: all distinct holders, holders with categories, and their fewest categories."""
    sets = trait_sets(parsed)
    taking_part = F.col("category_count") >= 1
    return (sets.select("category_count", F.explode("traits").alias("trait"))
            .groupBy("trait")
            .agg(F.count(F.lit(1)).alias("holders"),
                 F.count(F.when(taking_part, 1)).alias("takers"),
                 F.min(F.when(taking_part, F.col("category_count"))).alias("min_categories")))


def exclusive_traits(parsed: DataFrame) -> DataFrame:
    """Question 2: traits held by some entity with categories and by no single-category one."""
    return (trait_category_profile(parsed)
            .where((F.col("takers") > 0) & (F.col("min_categories") > 1)).select("trait"))


def exclusive_trait_popularity(parsed: DataFrame, k: int = 15) -> DataFrame:
    """The k exclusive traits with the most distinct holders (holders without categories too)."""
    exclusive = trait_category_profile(parsed).where((F.col("takers") > 0) & (F.col("min_categories") > 1))
    best = top_k(exclusive, [F.col("holders").desc(), F.col("trait").asc()], k)
    return best.select("rank", "trait", display_label(F.col("trait"), dashes_to_spaces=True).alias("label"),
                       "holders")


def entity_profile(rollup: DataFrame, with_name: bool = False) -> DataFrame:
    """Per entity: category count, trait count and metric total, zero when missing."""
    return rollup.select("entity_id",
                         F.coalesce("category_count", F.lit(0)).cast("bigint").alias("category_count"),
                         F.coalesce("trait_count", F.lit(0)).cast("bigint").alias("trait_count"),
                         F.coalesce("metric_total", F.lit(0)).cast("bigint").alias("metric_total"),
                         *(["name"] if with_name else []))


def _score_key():
    return F.col("category_count") * 200 + F.col("trait_count") * 100 + F.col("metric_total")


def weighted_top_k(rollup: DataFrame, k: int = 5) -> DataFrame:
    """Question 3: top k by ``2*categories + traits + total/100``, missing parts being 0.

    Ranking uses the exact integer ``200c + 100t + total``; the score divides it by 100 once.
    """
    profile = entity_profile(rollup, with_name=True)
    scored = profile.withColumn("_key", _score_key())
    best = top_k(scored, [F.col("_key").desc(), F.col("entity_id").asc()], k)
    return best.select("rank", "entity_id", "name", (F.col("_key") / F.lit(100)).cast("double").alias("score"),
                       "category_count", "trait_count", "metric_total")


def score_breakdown(top: DataFrame) -> DataFrame:
    """The weighted score's three additive parts per top entity, in long form."""
    parts = F.array(
        F.struct(F.lit("category_points").alias("part"), (F.col("category_count") * 2).cast("double").alias("points")),
        F.struct(F.lit("trait_points").alias("part"), F.col("trait_count").cast("double").alias("points")),
        F.struct(F.lit("metric_points").alias("part"), (F.col("metric_total") / F.lit(100)).cast("double").alias("points")))
    return (top.select("rank", "entity_id", display_label(F.col("name")).alias("label"), F.explode(parts).alias("p"))
            .select("rank", "entity_id", "label", "p.part", "p.points"))


def category_combinations(parsed: DataFrame) -> DataFrame:
    """Entities per sorted set of distinct category names.

    (entity, category) pairs are de-duplicated before they are collected per entity, so a group
    holds at most one row per distinct category.
    """
    pairs = (parsed.select("entity_id", F.explode(F.filter("categories", lambda c: c.isNotNull())).alias("category"))
             .distinct())
    per_entity = (pairs.groupBy("entity_id")
                  .agg(F.array_sort(F.collect_list("category")).alias("categories"), has_key("entity_id"))
                  .where("_keyed"))
    return per_entity.groupBy("categories").agg(F.count(F.lit(1)).alias("entities"))


def metric_means_by_category(parsed: DataFrame) -> DataFrame:
    """Mean of each metric over the entities of each category.

    Categories and non-null metric values of every record are exploded together and summed per
    (entity, kind, name) first, so each entity then holds one row per distinct category and per
    metric name; pairing them emits one row per (entity, category, metric).
    """
    cats = F.transform(F.filter("categories", lambda c: c.isNotNull()), lambda c: F.struct(
        F.lit("c").alias("kind"), c.alias("name"), F.lit(None).cast("int").alias("value")))
    mets = F.transform(F.filter("metrics", lambda m: m["value"].isNotNull()), lambda m: F.struct(
        F.lit("m").alias("kind"), m["name"].alias("name"), m["value"].alias("value")))
    items = F.concat(F.coalesce(cats, F.array().cast("array<struct<kind:string,name:string,value:int>>")),
                     F.coalesce(mets, F.array().cast("array<struct<kind:string,name:string,value:int>>")))
    per_name = (parsed.select("entity_id", F.explode(items).alias("x"))
                .groupBy("entity_id", F.col("x.kind").alias("kind"), F.col("x.name").alias("name"))
                .agg(F.sum(F.col("x.value").cast("bigint")).alias("s"), F.count("x.value").alias("n")))
    per_entity = (per_name.groupBy("entity_id")
                  .agg(F.collect_list(F.when(F.col("kind") == "c", F.col("name"))).alias("cats"),
                       F.collect_list(F.when(F.col("kind") == "m", F.struct(F.col("name").alias("metric"), "s", "n")))
                       .alias("metrics"),
                       has_key("entity_id"))
                  .where("_keyed"))
    pairs = (per_entity.select(F.explode("cats").alias("category"), "metrics")
             .select("category", F.explode("metrics").alias("m")))
    return (pairs.groupBy("category", F.col("m.metric").alias("metric"))
            .agg((F.sum("m.s") / F.sum("m.n")).cast("double").alias("mean_value"),
                 F.count(F.lit(1)).alias("entities")))


def display_labels(parsed: DataFrame) -> DataFrame:
    """Distinct entity and trait names with their display labels (traits: dashes as spaces)."""
    names = F.concat(
        F.array(F.struct(F.lit("entity").alias("kind"), F.col("name").alias("name"))),
        F.coalesce(F.transform("traits", lambda t: F.struct(F.lit("trait").alias("kind"), t["name"].alias("name"))),
                   F.array().cast("array<struct<kind:string,name:string>>")))
    distinct = (parsed.select(F.explode(names).alias("n")).select("n.kind", "n.name")
                .where(F.col("name").isNotNull()).distinct())
    return distinct.select("kind", "name",
                           F.when(F.col("kind") == "trait", display_label(F.col("name"), dashes_to_spaces=True))
                           .otherwise(display_label(F.col("name"))).alias("label"))


def metric_outliers(parsed: DataFrame, z: float = 3.0) -> DataFrame:
    """Entities whose value of a metric lies more than ``z`` population standard deviations from
    that metric's mean over all entities.

    An entity's value is the mean of its non-null values of the metric (an id carried by several
    payloads pools them).  Those values are checkpointed once; the per-metric statistics hold one
    row per metric name and are broadcast after a size check.
    """
    values = F.filter("metrics", lambda m: m["value"].isNotNull())
    per_entity = (parsed.select("entity_id", F.explode(values).alias("m"))
                  .groupBy("entity_id", F.col("m.name").alias("metric"))
                  .agg(F.avg(F.col("m.value").cast("double")).alias("value"), has_key("entity_id"))
                  .where("_keyed").drop("_keyed"))
    # Read twice (statistics, then every value): materialise the small per-entity values once
    # rather than parse the payloads twice.
    shared_dir(parsed.sparkSession)
    per_entity = per_entity.checkpoint(eager=True)
    stats = per_entity.groupBy(F.col("metric").alias("_metric")).agg(
        F.avg("value").alias("mean_value"), F.stddev_pop("value").alias("stddev"))
    joined = per_entity.join(broadcast_if_small(stats), on=F.col("metric").eqNullSafe(F.col("_metric")))
    score = (F.col("value") - F.col("mean_value")) / F.col("stddev")
    return (joined.where((F.col("stddev") > 0) & (F.abs(score) > z))
            .select("entity_id", "metric", "value", "mean_value", "stddev", score.alias("z_score")))
