"""Claims and amounts per provider, kept up to date from landed change files.

The ledger remembers each claim's newest image. When a newer change arrives, the stream takes back
what the old image had added and adds the new one. Every batch writes its entries into a folder of its
own, so a restart neither loses nor repeats any, and the ledger's sums are current after every batch.
All claims of a batch are compared with the ledger in one join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.plans.workspace import path_exists
from carelake.schema import DB_CHANGES_SCHEMA
from carelake.sinks.files import parquet_replace_partition
from carelake.streaming.ingest import merge_stream, read_landed

AMOUNTS = ("billed_amt", "allowed_amt", "paid_amt")

_IMAGE = ("change_seq", "entry", "rndrng_npi", *AMOUNTS)
# An entry adds a claim (1), takes it back (-1), or only remembers that it is deleted (0).
LEDGER_SCHEMA = f"claim_id long, change_seq long, entry int, rndrng_npi string, {', '.join(f'{a} decimal(12,2)' for a in AMOUNTS)}, batch long"


def _read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger) if path_exists(spark, ledger) else spark.createDataFrame([], LEDGER_SCHEMA)


def _newest(images: DataFrame, name: str) -> DataFrame:
    return images.groupBy(F.col("claim_id").alias(f"{name}_id")).agg(F.max(F.struct(*_IMAGE)).alias(name))


def new_entries(held: DataFrame, changes: DataFrame) -> DataFrame:
    """What a batch of changes takes back and adds, given the ledger before it; at most one entry each per claim."""
    added = F.when(F.col("op") == "D", 0).otherwise(1).alias("entry")
    new = _newest(changes.select("claim_id", "change_seq", added, "rndrng_npi", *AMOUNTS), "new")
    both = new.join(_newest(held.where("entry >= 0"), "old"), F.col("new_id").eqNullSafe(F.col("old_id")), "left")
    newer = both.where("old IS NULL OR new.change_seq > old.change_seq")  # copies and older changes alter nothing
    back = F.when(F.col("old.entry") == 1, F.col("old").withField("entry", F.lit(-1)))
    entries = newer.select(F.col("new_id").alias("claim_id"), F.explode(F.array("new", back)).alias("e"))
    return entries.where("e IS NOT NULL").select("claim_id", "e.*")


def stream_provider_totals(spark: SparkSession, landed: str, ledger: str, checkpoint: str, max_files: int | None = None) -> None:
    """Bring the ledger up to date with all change files that have landed."""

    def enter(changes: DataFrame, batch: int) -> None:
        own = changes.sparkSession
        held = _read_ledger(own, ledger).where(F.col("batch") < batch)  # a batch that is run again replaces its entries
        parquet_replace_partition(new_entries(held, changes), ledger, "batch", batch)

    merge_stream(read_landed(spark, landed, DB_CHANGES_SCHEMA, max_files_per_trigger=max_files), enter, checkpoint)


def provider_totals(spark: SparkSession, ledger: str) -> DataFrame:
    """Totals per provider that has claims now; a sum is NULL when none of them has the amount."""

    def total(amount: str):
        present = F.sum(F.when(F.col(amount).isNotNull(), F.col("entry")))
        value = F.sum(F.col("entry") * F.col(amount)).cast("decimal(22,2)")
        return F.when(present > 0, value).alias(amount.replace("_amt", "_total"))

    sums = _read_ledger(spark, ledger).groupBy("rndrng_npi").agg(F.sum("entry").alias("claims"), *map(total, AMOUNTS))
    return sums.where("claims > 0")
