"""The restore job: bring a serialised export of predictions back into the history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.history import decoded_records
from tessera.operators.sequence import consecutive_ids
from tessera.session import new_work_dir
from tessera.sources.files import SharedFile
from tessera.sources.history_store import HistoryStore
from tessera.sources.tables import prediction_dump, table_path

#: The first column of these that is at fault names the fault of a record.
FAULT_ORDER = ("id", "input_text", "output", "model", "timestamp")


def export_digest(dump: DataFrame) -> str:
    """A name for the content of an export: the same for the same records in any order and number of copies."""
    rows = dump.distinct().select(F.sha2(F.to_json(F.struct(*sorted(dump.columns)), {"ignoreNullFields": "false"}), 256).alias("h"))
    part = lambda start: F.conv(F.substring("h", start, 12), 16, 10).cast("decimal(38,0)")
    sums = rows.agg(F.count(F.lit(1)), F.sum(part(1)), F.sum(part(13)), F.sum(part(25))).first()
    return "-".join(f"{int(s or 0):x}" for s in sums)


def import_history(dump: DataFrame, store: HistoryStore, quarantine: str) -> DataFrame:
    """Append the valid records of an export to ``store`` under new ids and write the others, with their fault, to ``quarantine``.

    Returns ``record_key``, ``fault``, ``seq`` and ``ts``.  New ids follow (ts, record_key).  An export is known by its content: importing it again adds
    nothing and returns the ids of the first time.  An import that was interrupted is finished under the ids it had.
    """
    spark = dump.sparkSession
    digest = export_digest(dump)
    batch, rejected = f"import-{digest}", f"{quarantine.rstrip('/')}/export={digest}"
    with store.lock():
        if not (store.is_finished(spark, batch) and SharedFile(spark, f"{rejected}/_SUCCESS").exists()):
            path = new_work_dir(spark, "decoded")
            decoded_records(dump, FAULT_ORDER).write.parquet(path)
            decoded = spark.read.parquet(path)
            decoded.where("fault is not null").select("record_key", "fault", *[c for c in dump.columns if c != "record_key"]).write.mode("overwrite").parquet(rejected)
            valid = decoded.where("fault is null").select("record_key", "input_text", F.col("spans").alias("output"), "model", "ts")
            start = store.reserve(spark, batch, valid.count())
            numbered = consecutive_ids(valid, [F.col("ts"), F.col("record_key")], out="seq", start=start)
            store.write_batch(numbered.withColumn("id", F.col("seq").cast("string")), batch)
    imported = spark.read.parquet(store.batch_path(batch)).select("record_key", F.lit(None).cast("string").alias("fault"), "seq", "ts")
    return imported.unionByName(spark.read.parquet(rejected).select(
        "record_key", "fault", F.lit(None).cast("long").alias("seq"), F.lit(None).cast("timestamp").alias("ts")))


def history_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import the export table into a store that goes on from the stored history."""
    work = new_work_dir(spark, "import")
    store = HistoryStore(root=f"{work}/history", base=table_path(tables_dir, "prediction_history"))
    return import_history(prediction_dump(spark, tables_dir), store, f"{work}/quarantine")
