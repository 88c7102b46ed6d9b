"""Helpers shared by the streaming jobs: file sources, draining triggers and upsert logs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def stream_source_path(path: str) -> str:
    """A path a file stream can watch: a folder as is, a single file as a one-file pattern."""
    if os.path.isfile(path):
        folder, name = os.path.split(path)
        return os.path.join(folder, f"[{name[0]}]{name[1:]}")
    return path


def read_parquet_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Stream the parquet files under ``path`` (subfolders included) in arrival order.

    The schema is taken from the files already there.
    """
    schema = spark.read.option("recursiveFileLookup", "true").parquet(path).schema
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_source_path(path))


def drain(writer: DataStreamWriter) -> StreamingQuery:
    """Run a query until all available input is processed (``availableNow``), then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    return query


def upsert_log_writer(root: str):
    """``foreachBatch`` function appending each micro-batch's updated rows under ``batch_id=N``.

    Writing a batch replaces only its own folder, so a batch replayed after a failure overwrites
    its earlier attempt: the log holds each batch exactly once.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id:012d}")

    return write


def latest_per_key(spark: SparkSession, root: str, keys: list[str]) -> DataFrame:
    """The newest version of each key in an upsert log written by ``upsert_log_writer``."""
    log = spark.read.parquet(root)
    newest = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return log.withColumn("_r", F.row_number().over(newest)).where(F.col("_r") == 1).drop("_r", "batch_id")
