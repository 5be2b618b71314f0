"""An append-only prediction history stored as Parquet batches with gap-free ids.

The store is an optional read-only *base* table (for example an imported history) plus a root
folder with one sub-folder per appended batch, ``batch=<id>``.  A small state file holds the last
sequence number and the batch that is being written:

* :meth:`HistoryStore.reserve` records a batch's range of numbers *before* its data is written.  After a
  crash the same batch gets the same range again, and no other batch may start until it is finished.
* Running a finished batch again gives it its old numbers.  Only the latest batch may change its size;
  a different size of an earlier one would tear a hole or collide, so it is refused.

One writer at a time may append; :meth:`HistoryStore.lock` sees to that, and lets the lock of a dead writer
lapse.  All files are reached through Spark's file systems.
"""

from __future__ import annotations

import json
import threading
import time
import uuid
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.spans import SPANS_TYPE
from tessera.sources.files import SharedFile

HISTORY_COLUMNS = ["seq", "id", "input_text", "output", "model", "ts"]
_EMPTY_SCHEMA = f"seq bigint, id string, input_text string, output {SPANS_TYPE.simpleString()}, model string, ts timestamp"


class StoreBusyError(RuntimeError):
    """Another writer holds the store's lock."""


class UnfinishedBatchError(RuntimeError):
    """An earlier batch was interrupted and must be run again first."""


@dataclass(frozen=True)
class HistoryStore:
    root: str
    base: str | None = None
    lock_seconds: float = 60.0

    def _file(self, name: str) -> SharedFile:
        return SharedFile(SparkSession.active(), f"{self.root.rstrip('/')}/{name}")

    def batch_path(self, batch_id: str) -> str:
        return f"{self.root.rstrip('/')}/batch={batch_id}"

    def _batches(self, spark: SparkSession) -> DataFrame | None:
        if not SharedFile(spark, self.root).any_child("batch="):
            return None
        df = spark.read.option("basePath", self.root).parquet(f"{self.root.rstrip('/')}/batch=*")
        return df.withColumn("batch", F.col("batch").cast("string"))

    def read(self, spark: SparkSession, exclude_batch: str | None = None) -> DataFrame:
        """Every stored record (base and batches), optionally without one batch."""
        parts = []
        if self.base:
            parts.append(spark.read.parquet(self.base).select(*HISTORY_COLUMNS))
        batches = self._batches(spark)
        if batches is not None:
            if exclude_batch is not None:
                batches = batches.where(F.col("batch") != exclude_batch)
            parts.append(batches.select(*HISTORY_COLUMNS))
        if not parts:
            return spark.createDataFrame([], _EMPTY_SCHEMA)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def _state(self, spark: SparkSession) -> dict:
        text = self._file("_state.json").read()
        if text is not None:
            return json.loads(text)
        last = spark.read.parquet(self.base).agg(F.max("seq")).first()[0] if self.base else 0
        return {"last": last or 0, "latest": None, "before_latest": last or 0, "open": None}

    def reserve(self, spark: SparkSession, batch_id: str, rows: int) -> int:
        """Record that ``batch_id`` takes the next ``rows`` numbers; returns the number before its first."""
        state = self._state(spark)
        open_batch = state["open"]
        if open_batch and open_batch["batch"] != batch_id:
            raise UnfinishedBatchError(f"batch {open_batch['batch']} of {self.root} was interrupted; run it again first")
        latest = batch_id == state["latest"]
        if latest:
            before = state["before_latest"]
        elif open_batch or SharedFile(spark, self.batch_path(batch_id)).exists():
            if open_batch:
                before, stored = open_batch["before"], open_batch["rows"]
            else:
                first, stored = spark.read.parquet(self.batch_path(batch_id)).agg(F.min("seq"), F.count("seq")).first()
                before = (first or 1) - 1
            if stored != rows:
                raise ValueError(f"batch {batch_id} had {stored} records and now has {rows}, but later batches follow it")
        else:
            before, latest = state["last"], True
        if latest:
            state |= {"latest": batch_id, "before_latest": before, "last": before + rows}
        state["open"] = {"batch": batch_id, "before": before, "rows": rows}
        self._file("_state.json").replace(json.dumps(state))
        return before

    def is_finished(self, spark: SparkSession, batch_id: str) -> bool:
        """Whether a batch is stored and not being written."""
        open_batch = self._state(spark)["open"]
        return SharedFile(spark, self.batch_path(batch_id)).exists() and not (open_batch and open_batch["batch"] == batch_id)

    def write_batch(self, records: DataFrame, batch_id: str) -> str:
        """Write (or replace) a batch whose numbers were reserved, then mark it as finished."""
        path = self.batch_path(batch_id)
        records.select(*HISTORY_COLUMNS, *[c for c in records.columns if c not in HISTORY_COLUMNS]) \
            .write.mode("overwrite").parquet(path)
        state = self._state(records.sparkSession)
        self._file("_state.json").replace(json.dumps(state | {"open": None}))
        return path

    def _take(self, token: str) -> bool:
        """Lock the store for ``token`` unless another writer holds the lock."""
        file = self._file("_writer.lock")
        if file.create(token):
            return True
        # The holder is read before the age: if the lock changes hands in between, the claim below is on the old holder.
        holder, age = file.read(), file.age_seconds()
        if holder is None or age is None or age < self.lock_seconds:
            return False
        # Several writers may find the same lapsed lock; only one can create the claim on it.
        if not self._file(f"_lapsed.{holder}").create(token):
            return False
        file.replace(token)
        return True

    @contextmanager
    def lock(self):
        """Exclusive writer lock.

        Its holder renews it; unrenewed for ``lock_seconds``, it lapses.  A writer waits that long for a lock, so that a job can be started
        again right after it was killed, and gives up if the holder is still alive then.
        """
        file, token = self._file("_writer.lock"), uuid.uuid4().hex
        give_up = time.monotonic() + 1.5 * self.lock_seconds
        while not self._take(token):
            if time.monotonic() > give_up:
                raise StoreBusyError(f"history store {self.root} is locked by another writer")
            time.sleep(min(1.0, self.lock_seconds / 10))
        done = threading.Event()

        def renew() -> None:
            while not done.wait(self.lock_seconds / 4):
                file.touch()

        keeper = threading.Thread(target=renew, daemon=True)
        keeper.start()
        try:
            yield
        finally:
            done.set()
            keeper.join()
            if file.read() == token:
                file.delete()
