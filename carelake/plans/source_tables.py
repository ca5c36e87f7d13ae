"""Loading a whole source database from landed CSV files without headers, one folder per table."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions.columns import blank_to_null
from carelake.operators.audit import db_audit_record
from carelake.operators.quality import null_count
from carelake.operators.staging import ensure_record_id, with_ingestion_stamp
from carelake.plans.tables import create_table_like, insert_initial
from carelake.plans.workspace import path_exists, subfolders
from carelake.sinks.files import audit_append
from carelake.sources.files import csv_scan_headerless

COUNTS_SCHEMA = "table_name string, landed_rows bigint, null_cells bigint, duplicates_removed bigint, curated_rows bigint"


def load_table(landed: DataFrame, path: str, run_at: dt.datetime) -> DataFrame:
    """Add the rows that the table at ``path`` does not hold yet; returns the table.

    Rows that are equal in every column, NULLs included, are one row. They get a record id if they have none, and
    the time of the batch that brought them.
    """
    spark = landed.sparkSession
    stamped = with_ingestion_stamp(ensure_record_id(landed), run_at)
    if not path_exists(spark, path):
        create_table_like(stamped, path)
    table = spark.read.schema(stamped.schema).parquet(path)
    # One aggregate drops both repeats and rows that the table holds.
    both = landed.withColumn("_held", F.lit(False)).unionByName(table.select(landed.columns).withColumn("_held", F.lit(True)))
    new = both.groupBy(landed.columns).agg(F.bool_or("_held").alias("_held")).where("NOT _held").drop("_held")
    insert_initial(with_ingestion_stamp(ensure_record_id(new), run_at), path)
    return spark.read.schema(stamped.schema).parquet(path)


def load_tables(
    spark: SparkSession, prefix: str, schemas: Mapping[str, T.StructType], curated: str, audit: str, run_id: str, run_at: dt.datetime
) -> DataFrame:
    """Load every table found under ``prefix`` into a curated table of its own; returns the counts per table.

    ``schemas`` has the source's columns, which the files do not name; a folder without an entry is an error. Values
    arrive unchanged, but an empty text becomes NULL. Each table gets an audit item.
    """
    counts = []
    for name in subfolders(spark, prefix):
        landed = csv_scan_headerless(spark, os.path.join(prefix, name), schemas[name])
        landed = landed.select(*[(blank_to_null(f"`{f.name}`") if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`")).alias(f.name) for f in schemas[name]])
        rows, nulls = landed.agg(F.count(F.lit(1)), null_count(landed)).first()
        kept = load_table(landed, os.path.join(curated, name), run_at).count()
        audit_append(db_audit_record(spark, rows, nulls, run_id, run_at, name), audit)
        counts.append((name, rows, nulls, rows - kept, kept))
    return spark.createDataFrame(counts, COUNTS_SCHEMA)
