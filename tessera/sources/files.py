"""Small files on any file system that Spark reaches (local, HDFS, object stores)."""

from __future__ import annotations

import os
import time
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class SharedFile:
    """One path.  Only a missing path counts as missing; every other storage error is raised."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._hadoop = jvm.org.apache.hadoop
        self._utf8 = jvm.java.nio.charset.StandardCharsets.UTF_8
        self._io = jvm.org.apache.commons.io.IOUtils
        self._path = self._hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self.exists() and self._fs.getFileStatus(self._path).isDirectory()

    def any_child(self, prefix: str) -> bool:
        """Whether the folder holds anything whose name starts with ``prefix``."""
        return bool(self._fs.globStatus(self._hadoop.fs.Path(self._path, prefix + "*")))

    def children(self, prefix: str) -> list[str]:
        """Names in the folder that start with ``prefix``."""
        return [status.getPath().getName() for status in self._fs.globStatus(self._hadoop.fs.Path(self._path, prefix + "*")) or ()]

    def read(self) -> str | None:
        if not self.exists():
            return None
        stream = self._fs.open(self._path)
        try:
            return self._io.toString(stream, self._utf8)
        finally:
            stream.close()

    def _write(self, path, text: str, overwrite: bool) -> None:
        stream = self._fs.create(path, overwrite)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()

    def create(self, text: str) -> bool:
        """Write a new file; False if there is one already.  Of several writers at once, one succeeds."""
        if self._fs.getUri().getScheme() == "file":
            # Spark's local file system looks first and creates afterwards, which leaves room for two writers.
            try:
                os.makedirs(os.path.dirname(self._path.toUri().getPath()), exist_ok=True)
                with open(self._path.toUri().getPath(), "x", encoding="utf-8") as stream:
                    stream.write(text)
            except FileExistsError:
                return False
            return True
        try:
            self._write(self._path, text, overwrite=False)
        except Py4JJavaError:
            if self.exists():
                return False
            raise
        return True

    def replace(self, text: str) -> None:
        """Write the whole text under another name first, so that readers see the old text or the new one."""
        fresh = self._path.suffix(f".{uuid.uuid4().hex}")
        self._write(fresh, text, overwrite=False)
        context = self._hadoop.fs.FileContext.getFileContext(self._path.toUri() if self._path.toUri().getScheme() else self._fs.getUri())
        options = SparkSession.active().sparkContext._gateway.new_array(self._hadoop.fs.Options.Rename, 1)
        options[0] = self._hadoop.fs.Options.Rename.OVERWRITE
        context.rename(self._fs.makeQualified(fresh), self._fs.makeQualified(self._path), options)

    def touch(self) -> None:
        self._fs.setTimes(self._path, int(time.time() * 1000), -1)

    def age_seconds(self) -> float | None:
        """Seconds since the last change; None if the file is gone."""
        return time.time() - self._fs.getFileStatus(self._path).getModificationTime() / 1000 if self.exists() else None

    def delete(self) -> None:
        self._fs.delete(self._path, False)
