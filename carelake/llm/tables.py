"""Helpers shared by the corpus operators: reading tables and cutting lineage."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.plans.workspace import new_run_dir, shared_root
from carelake.sinks.files import session_setting


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a folder that holds one Parquet table per name."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Jobs run meanwhile hand rows to Python functions in batches of about 4 MB, not of 10,000 rows.

    Texts and arrays may be long, and a batch is held several times: by the executor, by Arrow and by pandas.
    """
    return session_setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once, in small batches, and kept in the session's shared checkpoint folder.

    Later reads survive the loss of any executor, and plans that build on it start here.
    """
    shared_root(df.sparkSession)
    with small_batches(df.sparkSession):
        return df.checkpoint()


def in_training_part(doc_id: str | Column) -> Column:
    """Whether labels of this id may be learned from; the other third is kept for evaluation."""
    c = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(F.coalesce(c.cast("string"), F.lit("")).cast("binary")) % 3 != 1


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet into the session's shared folder, and read from there.

    Takes less room than ``settled`` where rows hold long arrays or texts.
    """
    path = new_run_dir(df.sparkSession, name)
    with small_batches(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
