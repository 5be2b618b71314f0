"""Catalog queries: from the crawl log to normalised tables, checks and the three questions.

Each query reads ``catalog_fetches`` from ``tables_dir``, selects one payload per URL id,
parses it once and computes its answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import catalog as C
from tessera.operators import crawl, item_rules, metric_space, neighbours, record_history
from tessera.operators import payloads as P
from tessera.operators.rollups import entity_rollup
from tessera.session import shared_dir
from tessera.sources.tables import catalog_fetches


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.parse_payloads(P.latest_payloads(catalog_fetches(spark, tables_dir)))


def _rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return entity_rollup(_parsed(spark, tables_dir))


def _rollup_read_twice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rollup materialised once, for queries that read it for the mean and again per row.

    It holds one small row per entity, so the checkpoint is cheap next to parsing the payloads
    a second time.
    """
    shared_dir(spark)
    return _rollup(spark, tables_dir).checkpoint(eager=True)


# Crawl log ---------------------------------------------------------------------------------

def id_from_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct URL with the entity id of its last path segment."""
    return crawl.url_ids(catalog_fetches(spark, tables_dir))


def fetch_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawl run and URL: attempts and how the fetch ended."""
    return crawl.fetch_outcomes(catalog_fetches(spark, tables_dir))


def crawl_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawl run: URLs tried, fetched, failed, retried and attempts by status."""
    return crawl.crawl_coverage(catalog_fetches(spark, tables_dir))


def crawl_retry_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds between a failed attempt and its retry, per crawl run and failing status."""
    return crawl.crawl_retry_delays(catalog_fetches(spark, tables_dir))


def latest_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current payload of every entity URL id across all runs."""
    return P.latest_payloads(catalog_fetches(spark, tables_dir))


def metric_change_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric values that changed between consecutive parsed runs of an entity."""
    return crawl.metric_change_audit(catalog_fetches(spark, tables_dir))


# Normalisation -------------------------------------------------------------------------------

def parse_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed nested record per selected payload."""
    return _parsed(spark, tables_dir)


def entity_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.entity_table(_parsed(spark, tables_dir))


def category_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.category_table(_parsed(spark, tables_dir))


def metric_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.metric_table(_parsed(spark, tables_dir))


def trait_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.trait_table(_parsed(spark, tables_dir))


def normalize_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accept or reject every selected payload with a reason, keyed by the URL id."""
    return P.normalize_strict(P.latest_payloads(catalog_fetches(spark, tables_dir))).drop("payload")


# Checks --------------------------------------------------------------------------------------

_KEYS = {"entity": ["entity_id"], "category": ["entity_id", "category"],
         "metric": ["entity_id", "metric"], "trait": ["entity_id", "trait"]}


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and NULL-key rows of each normalised table, from one pass over the records."""
    parsed = _parsed(spark, tables_dir)
    null_id = F.col("entity_id").isNull()

    def rows(arr):
        return F.when(F.col(arr).isNotNull(), F.size(arr)).otherwise(0)

    def bad(arr, name_of):
        return F.when(null_id, rows(arr)).otherwise(
            F.when(F.col(arr).isNotNull(), F.size(F.filter(arr, lambda x: name_of(x).isNull()))).otherwise(0))

    agg = parsed.agg(
        F.count(F.lit(1)).alias("entity_rows"), F.count_if(null_id).alias("entity_bad"),
        F.sum(rows("categories")).alias("category_rows"), F.sum(bad("categories", lambda c: c)).alias("category_bad"),
        F.sum(rows("metrics")).alias("metric_rows"), F.sum(bad("metrics", lambda m: m["name"])).alias("metric_bad"),
        F.sum(rows("traits")).alias("trait_rows"), F.sum(bad("traits", lambda t: t["name"])).alias("trait_bad"))
    tables = F.array(*[F.struct(F.lit(t).alias("table_name"), F.coalesce(F.col(f"{t}_rows"), F.lit(0)).cast("bigint").alias("rows"),
                                F.coalesce(F.col(f"{t}_bad"), F.lit(0)).cast("bigint").alias("violations"))
                       for t in ("entity", "category", "metric", "trait")])
    return (agg.select(F.explode(tables).alias("t")).select("t.*")
            .withColumn("passed", F.col("violations") == 0))


def check_foreign_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Child keys of the category, metric and trait tables missing from the entity table."""
    parsed = _parsed(spark, tables_dir)
    present = F.filter(F.array(
        F.when(F.size(F.coalesce("categories", F.array())) > 0, F.lit("category")),
        F.when(F.size(F.coalesce("metrics", F.array())) > 0, F.lit("metric")),
        F.when(F.size(F.coalesce("traits", F.array())) > 0, F.lit("trait"))), lambda x: x.isNotNull())
    child_keys = parsed.select(F.explode(present).alias("table_name"), "entity_id").distinct()
    parents = parsed.select("entity_id").where(F.col("entity_id").isNotNull()).distinct()
    return child_keys.join(parents, on="entity_id", how="left_anti").select("table_name", "entity_id")


def check_cardinality(spark: SparkSession, tables_dir: str, expected: int = 6) -> DataFrame:
    """Entities whose metric row count is not ``expected``, entities without metrics included."""
    parsed = _parsed(spark, tables_dir)
    per_record = parsed.select("entity_id", F.when(F.col("metrics").isNotNull(), F.size("metrics")).otherwise(0).alias("n"))
    return (per_record.groupBy("entity_id").agg(F.sum("n").cast("bigint").alias("metric_rows"))
            .where(F.col("metric_rows") != expected))


# Analyses ------------------------------------------------------------------------------------

def metric_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.metric_totals(_rollup(spark, tables_dir))


def category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.category_counts(_rollup(spark, tables_dir))


def mean_metric_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.mean_metric_total(_rollup(spark, tables_dir))


def trait_holders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.trait_holders(_parsed(spark, tables_dir))


def approx_trait_holders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.approx_trait_holders(_parsed(spark, tables_dir))


def above_average_multi_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.above_average_multi_category(_rollup_read_twice(spark, tables_dir))


def above_average_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.above_average_leaders(_rollup_read_twice(spark, tables_dir))


def exclusive_traits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.exclusive_traits(_parsed(spark, tables_dir))


def exclusive_trait_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.exclusive_trait_popularity(_parsed(spark, tables_dir))


def weighted_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.weighted_top_k(_rollup(spark, tables_dir))


def score_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.score_breakdown(C.weighted_top_k(_rollup(spark, tables_dir)))


def entity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.entity_profile(_rollup(spark, tables_dir))


def category_combinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.category_combinations(_parsed(spark, tables_dir))


def metric_means_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.metric_means_by_category(_parsed(spark, tables_dir))


def display_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.display_labels(_parsed(spark, tables_dir))


def metric_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entities more than three standard deviations from a metric's mean."""
    return C.metric_outliers(_parsed(spark, tables_dir))


def catalog_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state of each catalog record with the period it was valid."""
    return record_history.catalog_history(catalog_fetches(spark, tables_dir))


def undominated_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The candidates for the best entity, whatever weight each metric gets."""
    return metric_space.undominated_entities(_parsed(spark, tables_dir))


def similar_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each entity the five others with the most similar metrics."""
    return neighbours.similar_entities(_parsed(spark, tables_dir))


def trait_category_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which categories and traits occur together in entities, as rules."""
    return item_rules.association_rules(item_rules.entity_items(_parsed(spark, tables_dir)))
