"""Incremental ingestion of landed files with Structured Streaming.

Both helpers run a file-source stream with ``trigger(availableNow=True)``: everything that
has landed is processed, then the query stops. The checkpoint records which files were
taken, so a rerun only reads files that landed since, and a restart after a crash resumes
from the last committed micro-batch.

* ``stage_stream`` writes through the Parquet file sink, whose commit log makes each
  micro-batch land exactly once, also when a batch is replayed.
* ``merge_stream`` hands each micro-batch to a function (``foreachBatch``); that function
  must be idempotent per batch, because a batch is replayed after a failure.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_landed(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    options: dict | None = None,
) -> DataFrame:
    """A stream over the files landing under ``path`` (oldest files first).

    A path naming a single file streams that file's folder, filtered to the file's name.
    """
    from carelake.plans.workspace import is_file

    reader = spark.readStream.format(fmt).schema(schema).option("latestFirst", "false").option("recursiveFileLookup", "true")
    if is_file(spark, path):
        path, name = os.path.split(path.rstrip("/"))
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(path)


def stage_stream(
    stream: DataFrame,
    target: str,
    checkpoint: str,
    partition_by: str | None = None,
    query_name: str | None = None,
) -> None:
    """Write a stream to a Parquet table exactly once, processing all available input."""
    w = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        w = w.partitionBy(partition_by)
    if query_name:
        w = w.queryName(query_name)
    q = w.trigger(availableNow=True).start(target)
    q.awaitTermination()
    if q.exception():
        raise q.exception()


def merge_stream(
    stream: DataFrame,
    merge_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    query_name: str | None = None,
) -> None:
    """Apply ``merge_batch(batch, batch_id)`` to every available micro-batch."""
    w = stream.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    if query_name:
        w = w.queryName(query_name)
    q = w.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()
