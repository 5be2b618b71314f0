"""Connected components of a link table, without gathering links or components anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(doc_id, component_id)`` for every id in ``links`` (columns ``a``, ``b``).

    ``component_id`` is the smallest id that can be reached.  Each round merges every id into the
    neighbour that comes first in an order drawn anew for the round, then joins what still has links;
    the number of links shrinks by a constant factor, so rounds grow with the logarithm of the
    longest chain.  Every step is an aggregate or a join on ids.
    """
    links = links.select("a", "b").where("a <> b")
    found, number = None, 0
    while True:
        number += 1
        order = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(number)).alias("order"), F.col(c).alias("id"))
        both = links.select("a", "b").union(links.select(F.col("b"), F.col("a")))
        into = stored(both.groupBy("a").agg(F.min(order("b")).alias("first"))
                      .select(F.col("a").alias("id"), F.least("first", order("a"))["id"].alias("into")), "merge")
        if found is None:
            found = into.select(F.col("id").alias("doc_id"), F.col("into").alias("group"))
        else:
            found = (found.join(into, found["group"] == into["id"], "left")
                     .select("doc_id", F.coalesce("into", "group").alias("group")))
        links = stored(links.join(into.toDF("a", "to_a"), "a").join(into.toDF("b", "to_b"), "b")
                       .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
                       .where("a <> b").distinct(), "links")
        if links.isEmpty():
            break
    found = stored(found, "groups")
    smallest = found.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return found.join(smallest, "group").select("doc_id", "component_id")
