"""What earlier predictions are good for: answers to equal requests, and reference spans that several of them agree on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.lifecycle import state_at
from tessera.session import shared_dir

_WORK = ["model", "model_version", "digest"]


def extraction_reuse(assessed: DataFrame, history: DataFrame, lifecycle: DataFrame) -> DataFrame:
    """For each accepted request, where its spans can come from: ``request_id``, ``source`` and ``source_id``.

    Work is the same if text, model and the model's version are.  ``history`` names the first stored prediction of the same work,
    ``request`` the first request of the same work, and ``new`` marks that first request itself.  Texts are compared by their
    SHA-256 digests, so that no text is shuffled; a text that very many requests share is counted within each task first.
    """
    shared_dir(assessed.sparkSession)
    requests = assessed.where("outcome = 'ok'").select("request_id", "ts", "model", "model_version", F.sha2("stripped", 256).alias("digest")).checkpoint()
    stored = state_at(history.select("seq", "ts", "model", F.sha2("input_text", 256).alias("digest")), lifecycle)
    first = F.struct("ts", "request_id")
    works = (requests.select(*_WORK, first.alias("first"), F.lit(None).cast("long").alias("seq"))
             .unionByName(stored.select(*_WORK, F.lit(None).cast("struct<ts:timestamp,request_id:bigint>").alias("first"), "seq"))
             .groupBy(*_WORK).agg(F.min("first").alias("first"), F.min("seq").alias("seq")).where("first is not null"))
    own = F.col("first.request_id") == F.col("request_id")
    return requests.join(works, _WORK).select(
        "request_id", F.when(F.col("seq").isNotNull(), "history").when(own, "new").otherwise("request").alias("source"),
        F.when(F.col("seq").isNotNull(), F.col("seq")).when(~own, F.col("first.request_id")).alias("source_id"))


def reference_spans(history: DataFrame, least_predictions: int = 2) -> DataFrame:
    """Spans that more than half of a text's predictions have, for texts with ``least_predictions`` or more.

    A prediction has one vote for each distinct span; spans that are null or have a null field are ignored.
    """
    whole = lambda s: s["label"].isNotNull() & s["text"].isNotNull() & s["start"].isNotNull() & s["end"].isNotNull()
    spans = F.coalesce(F.array_distinct(F.filter("output", whole)), F.array().cast(history.schema["output"].dataType))
    # The null span counts the predictions of a text.
    votes = (history.select("input_text", F.explode(F.concat(F.array(F.lit(None).cast(history.schema["output"].dataType.elementType)), spans)).alias("span"))
             .groupBy("input_text", "span").agg(F.count(F.lit(1)).alias("votes")))
    # Few rows per text are left here, however often it was predicted.
    predictions = F.max(F.when(F.col("span").isNull(), F.col("votes"))).over(Window.partitionBy("input_text"))
    return (votes.withColumn("predictions", predictions)
            .where(F.col("span").isNotNull() & (F.col("predictions") >= least_predictions) & (F.col("votes") * 2 > F.col("predictions")))
            .select("input_text", "span.label", "span.text", "span.start", "span.end", "votes", "predictions"))


def write_reference_spans(history: DataFrame, path: str) -> DataFrame:
    """Write the reference spans to a new Parquet table, for jobs that train or score extractors, and read it back."""
    reference_spans(history).write.parquet(path)
    return history.sparkSession.read.parquet(path)
