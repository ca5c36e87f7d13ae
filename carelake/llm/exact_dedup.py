"""Exact duplicates: texts grouped by a 128-bit content hash, their bytes compared within a group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.tables import read, settled

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", content_hash: Callable[[Column], Column] = F.md5
) -> DataFrame:
    """One row per row of ``docs``: id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are identical without white space; null counts as empty, and empty
    texts are equal to each other. The text with the most characters stays, among equals that of
    the smallest id. Rows that repeat an id with an equal text stand or fall together. Only hashes,
    lengths and ids are joined; a group whose texts differ although their hashes agree is split by
    the texts themselves.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    bare = F.regexp_replace(text, WHITE_SPACE, "")
    rows = docs.select(F.col(id_col).alias("id"), F.length(text).alias("chars"), bare.alias("bare"))
    rows = rows.withColumn("hash", content_hash(F.col("bare")))
    best = F.min(F.struct(-F.col("chars"), "id"))["id"].alias("keep_id")
    size = F.count("*").alias("group_size")

    # The lowest and the highest text of a group are the same only if all its texts are.
    groups = settled(rows.groupBy("hash").agg(best, size, (F.min("bare") == F.max("bare")).alias("same")))
    signed = rows.select("id", "hash", F.sha2("bare", 256).alias("text_sha256"))
    found = signed.join(groups.where("same"), "hash").select("id", "keep_id", "group_size", "text_sha256")
    mixed = groups.where("NOT same").select("hash")
    if not mixed.isEmpty():
        clashing = rows.join(mixed, "hash")
        split = clashing.groupBy("hash", "bare").agg(best, size)
        found = found.union(
            clashing.join(split, ["hash", "bare"]).select("id", "keep_id", "group_size", F.sha2("bare", 256))
        )
    return found.select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def document_exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact duplicates over all documents."""
    return exact_duplicates(read(spark, sf_dir, "documents"))
