"""Judge URLs by rules, and sites that no rule covers by how they are linked.

Rules name a host and the beginning of a path; they cover the host's subdomains, and the longest wins.  A *site*
is the part of a host that one rule covers, or the part that none does, so a rule for one path says nothing
about the rest of its host.  URLs without a rule get the verdict of their site: trust spreads from allowed sites
along the links that pages hold to other hosts (personalised PageRank), distrust spreads from blocked sites
against the links, since a site that links to a bad one is suspect.  A site with more distrust than trust is blocked.
All steps are joins and aggregates over one row per site or per link between sites.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import stored

DAMPING = 0.85
#: Ranks are final once a round adds no more than this to their sum, which the seeds' ranks bring to 1 at most.
TOLERANCE = 1e-6
_LINK = r"""(?i)href\s*=\s*["']?(?:https?:)?//([^/?#"'\s>][^?#"'\s>]*)"""


@dataclass(frozen=True)
class UrlRule:
    """Block or allow a host with its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path

    def covers(self, host: Column, path: Column) -> Column:
        on_host = (host == self.host) | host.endswith("." + self.host)
        return on_host & path.startswith(self.path)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?`` or ``#``; empty without ``://``."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(rules: Sequence[UrlRule], host: Column, path: Column) -> Column:
    """The longest rule that covers the URL, as a struct of ``rule`` and ``verdict``, else null."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(str(r))):
        chosen = F.when(rule.covers(host, path), F.struct(F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict"))
                        ).otherwise(chosen)
    return chosen


def site_of(rules: Sequence[UrlRule], host: Column, path: Column) -> Column:
    """The site that a URL belongs to, as a struct of ``site`` and the ``verdict`` of its rule, if any; no path means ``/``."""
    found = matching_rule(rules, host, F.when(path == "", "/").otherwise(path))
    return F.struct(F.concat_ws("/", host, found["rule"]).alias("site"), found["verdict"].alias("verdict"))


def site_links(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Links in the pages' HTML to other hosts, as ``source`` and ``target`` site and ``weight``."""
    links = pages.select("url", F.explode(F.regexp_extract_all("html", F.lit(_LINK), 1)).alias("link")).select(
        "url", F.concat(F.lit("://"), "link").alias("link"))
    ends = links.select(*[part(F.col(url)).alias(f"{url}_{name}") for url in ("url", "link")
                          for name, part in (("host", url_host), ("path", url_path))])
    return (ends.where("url_host <> '' and link_host <> '' and url_host <> link_host")
            .groupBy(site_of(rules, F.col("url_host"), F.col("url_path"))["site"].alias("source"),
                     site_of(rules, F.col("link_host"), F.col("link_path"))["site"].alias("target"))
            .agg(F.count(F.lit(1)).cast("double").alias("weight")))


def spread(links: DataFrame, seeds: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Personalised PageRank: ``site`` and ``rank`` of all that links reach from ``seeds`` (``site``, ``seed``).

    Ranks start at what the seeds give in every round and only grow, so the growth of their sum tells how far they are from final.
    """
    total = F.sum("weight").alias("total")
    shares = links.join(links.groupBy("source").agg(total), "source").select(
        F.col("source").alias("site"), "target", (F.col("weight") / F.col("total")).alias("share"))
    back = seeds.select("site", ((1 - DAMPING) * F.col("seed")).alias("rank"))
    ranks, known, grown = back, back.agg(F.sum("rank")).first()[0] or 0.0, 1.0
    while grown > tolerance:
        moved = ranks.join(shares, "site").select(F.col("target").alias("site"), (DAMPING * F.col("rank") * F.col("share")).alias("rank"))
        ranks = stored(moved.union(back).groupBy("site").agg(F.sum("rank").alias("rank")), "ranks")
        total_rank = ranks.agg(F.sum("rank")).first()[0] or 0.0
        known, grown = total_rank, total_rank - known
    return ranks


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``.

    A null URL or one without ``://`` has an empty host and path.  Sites that neither trust nor distrust
    reaches are allowed.  Repeated rows are judged alike; null HTML has no links.
    """
    host, path = F.col("host"), F.col("path")
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = parts.withColumn("found", matching_rule(rules, host, path)).withColumn("own", site_of(rules, host, path))
    links = stored(site_links(pages, rules), "site-links")
    ruled = stored(judged.where("own.verdict is not null").select("own.site", "own.verdict").distinct(), "seeds")
    sites = {r["verdict"]: r["count"] for r in ruled.groupBy("verdict").count().collect()}
    seeds = lambda verdict: ruled.where(F.col("verdict") == verdict).select("site", F.lit(1 / sites.get(verdict, 1)).alias("seed"))
    trust = spread(links, seeds("allow"))
    distrust = spread(links.select(F.col("target").alias("source"), F.col("source").alias("target"), "weight"), seeds("block"))
    verdicts = trust.withColumnRenamed("rank", "trust").join(distrust.withColumnRenamed("rank", "distrust"), "site", "full").select(
        "site", (F.coalesce("distrust", F.lit(0.0)) > F.coalesce("trust", F.lit(0.0))).alias("suspect"))
    return judged.withColumn("site", F.col("own.site")).join(verdicts, "site", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(F.col("suspect"), "block").otherwise("allow")).alias("verdict"))
