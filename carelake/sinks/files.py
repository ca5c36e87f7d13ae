"""File sinks: zone appends and overwrites, landing writes, result export and audit items."""

from __future__ import annotations

import os
import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


# CSV writes trim leading and trailing blanks unless told not to; text must land unchanged.
KEEP_BLANKS = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _rebalanced(df: DataFrame, by: str | None) -> DataFrame:
    # Without a repartition, a partitioned write opens one file per (task, partition value);
    # a rebalance on the partition column gives few files per value, split when a value is big.
    return df.hint("rebalance", by) if by else df


_lock, _using, _before = threading.Lock(), Counter(), {}


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Run a write with a setting of its own. The session's value comes back when the last such write ends."""
    key = id(spark), name
    with _lock:
        if not _using[key]:
            _before[key] = spark.conf.get(name, None)
            spark.conf.set(name, value)
        _using[key] += 1
    try:
        yield
    finally:
        with _lock:
            _using[key] -= 1
            if not _using[key]:
                before = _before.pop(key)
                spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def parquet_zone(df: DataFrame, path: str, by: str | None, mode: str, **options: str) -> None:
    """Write claims as they lie, without moving or sorting them: a file per task and value of ``by``.

    Zstandard shrinks the record ids, hex text that lighter codecs leave as it is. Each task keeps up to 32
    files open, so its rows need no sort by partition value; Spark sorts the rows of further values.
    """
    w = df.write.mode(mode).option("compression", "zstd").options(**options)
    with session_setting(df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", "32"):
        (w.partitionBy(by) if by else w).parquet(path)


def parquet_append(df: DataFrame, path: str) -> None:
    """Unpartitioned append."""
    df.write.mode("append").parquet(path)


def parquet_append_partitioned(df: DataFrame, path: str, by: str) -> None:
    """Append, partitioned by ``by``."""
    parquet_zone(df, path, by, "append")


def parquet_overwrite_partitioned(df: DataFrame, path: str, by: str) -> None:
    """Replace the whole zone (every partition), also when ``df`` is empty."""
    parquet_zone(df, path, by, "overwrite")


def parquet_overwrite_partitions(df: DataFrame, path: str, by: str) -> None:
    """Replace only the partitions that ``df`` holds rows for; other partitions stay as they are."""
    parquet_zone(df, path, by, "overwrite", partitionOverwriteMode="dynamic")


def partition_dir(path: str, by: str, value) -> str:
    """Folder of one Hive-style partition (NULL is the default partition)."""
    text = "__HIVE_DEFAULT_PARTITION__" if value is None else str(value)
    return os.path.join(path, f"{by}={text}")


def parquet_replace_partition(df: DataFrame, path: str, by: str, value) -> None:
    """Replace one partition with ``df`` (without the partition column), even when ``df`` is empty."""
    parquet_zone(df.drop(by), partition_dir(path, by, value), None, "overwrite")


def landing_write(df: DataFrame, path: str, fmt: str = "parquet", compression: str = "none", header: bool = True) -> None:
    """Land rows as CSV (NULL as an empty field) or Parquet, gzip or uncompressed."""
    if fmt not in ("csv", "parquet"):
        raise ValueError("format must be 'csv' or 'parquet'")
    if compression not in ("gzip", "none"):
        raise ValueError("compression must be 'gzip' or 'none'")
    codec = "gzip" if compression == "gzip" else ("none" if fmt == "csv" else "uncompressed")
    w = df.write.mode("overwrite").option("compression", codec)
    if fmt == "csv":
        w = (
            w.option("header", str(header).lower())
            .option("escape", '"')
            .options(**KEEP_BLANKS)
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
            .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
            .option("nullValue", "")
            .option("emptyValue", '""')
        )
    w.format(fmt).save(path)


def records_to_csv(df: DataFrame, path: str, by: str = "year") -> None:
    """Raw CSV with a header under ``by=value``, replacing only the values that have rows."""
    (
        _rebalanced(df, by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", "true")
        .option("escape", '"')
        .options(**KEEP_BLANKS)
        .partitionBy(by)
        .csv(path)
    )


def result_export(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Save a query result under a results location, replacing an earlier result there."""
    w = df.write.mode("overwrite")
    if fmt == "csv":
        w = w.option("header", "true").options(**KEEP_BLANKS).option("nullValue", "").option("emptyValue", '""')
    w.format(fmt).save(path)


def audit_append(record: DataFrame, path: str, by: str = "execution_date") -> None:
    """Append audit items, partitioned by execution date so lookups by date prune."""
    record.write.mode("append").partitionBy(by).parquet(path)
