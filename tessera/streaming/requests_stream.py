"""Reading the request table as a stream that counts every request once, however late it comes.

A queue may deliver a request again, as an exact copy.  Spark's streaming state remembers the ids of all requests, so that the cost of a
micro-batch does not depend on how many came before it; it is part of the stream's checkpoint.  No watermark drops late rows.
Sessions of :func:`tessera.session.build_session` keep that state on disk, not in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.sources.files import SharedFile

REQUEST_SCHEMA = "request_id bigint, ts timestamp, received_at timestamp, model string, text string"


def file_stream(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a folder of Parquet files, whatever its name, or one ``.parquet`` file (its folder, filtered by name)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path.rstrip("/").endswith(".parquet") and not SharedFile(spark, path).is_folder():
        folder, name = path.rstrip("/").rsplit("/", 1)
        reader, path = reader.option("pathGlobFilter", name), folder
    return reader.parquet(path)


def request_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream requests, each id once."""
    return file_stream(spark, path, REQUEST_SCHEMA, max_files_per_trigger).dropDuplicates(["request_id"])
