"""The always-on predict-and-record loop over a stream of requests.

Each micro-batch runs the batch prediction job (:func:`tessera.plans.predict.predict_requests`)
with the micro-batch id as its batch id.  The job overwrites that batch's folders, and the store gives a
batch replayed after a failure the same ids, so it adds no rows.  Model loads and deletes are read anew for
each micro-batch and take effect while the stream runs.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.lifecycle import DEFAULT_MODELS
from tessera.operators.span_model import train_span_models
from tessera.plans.predict import RESULT_COLUMNS, predict_requests
from tessera.session import new_work_dir
from tessera.sources.history_store import HistoryStore
from tessera.sources.tables import model_lifecycle, table_path
from tessera.streaming.requests_stream import request_stream


def run_predict_stream(spark: SparkSession, requests_path: str, lifecycle: DataFrame | Callable[[], DataFrame], store: HistoryStore,
                       out_root: str, checkpoint: str, extractors: Mapping[str, object] | None = None,
                       allowed: Sequence[str] = DEFAULT_MODELS, max_files_per_trigger: int | None = None,
                       available_now: bool = True):
    """Start (and with ``available_now`` finish) the stream; results go under ``out_root``.

    Pass ``lifecycle`` as a function that reads the table to see events added while the stream runs.
    """
    if extractors is None:
        extractors = train_span_models(store.read(spark))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        predict_requests(batch.sparkSession, batch, lifecycle() if callable(lifecycle) else lifecycle, store, f"stream-{batch_id:09d}", out_root,
                         extractors=extractors, allowed=allowed, dedupe=False)

    writer = (request_stream(spark, requests_path, max_files_per_trigger).writeStream
              .foreachBatch(each_batch).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def stream_results(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.option("basePath", f"{out_root}/results").parquet(f"{out_root}/results/batch=*") \
        .select(*RESULT_COLUMNS[:-1])


def predict_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request after the request table has been read as a stream to its end."""
    work = new_work_dir(spark, "stream")
    store = HistoryStore(root=f"{work}/history", base=table_path(tables_dir, "prediction_history"))
    run_predict_stream(spark, table_path(tables_dir, "ner_requests"), lambda: model_lifecycle(spark, tables_dir),
                       store, work, f"{work}/checkpoint")
    return stream_results(spark, work)
