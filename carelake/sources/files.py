"""File sources: Parquet tables, raw CSV zones and the staged/curated zones.

Readers never infer types from data: raw CSV is read with every column as text, zones are
read with the schema they were written with, so an empty partitioned zone still reads.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One named Parquet table under ``root`` (``root/name.parquet``)."""
    return spark.read.parquet(table_path(root, name))


def parquet_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Parquet read; partition columns such as ``year`` are discovered from directory names."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def parquet_scan_recursive(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Every Parquet file under a prefix (partition discovery is off in this mode)."""
    reader = spark.read.option("recursiveFileLookup", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def csv_scan_header(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Raw CSV with a header: comma separated, double quotes, embedded newlines; all text.

    Files are found recursively; the caller derives partition values from the file path
    (``_metadata.file_path``), because recursive lookup turns partition discovery off.
    """
    reader = (
        spark.read.option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true")
        .option("recursiveFileLookup", "true")
        .option("inferSchema", "false")
    )
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def csv_scan_headerless(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV without a header as ``landing_write(..., header=False)`` leaves it; the schema names the columns."""
    return (
        spark.read.schema(schema)
        .option("header", "false")
        .option("escape", '"')
        .option("multiLine", "true")
        .option("lineSep", "\n")
        .option("mode", "FAILFAST")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .option("recursiveFileLookup", "true")
        .csv(path)
    )


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """A table or view registered in the session catalog (the curated table, a KPI view)."""
    return spark.table(name)
