"""What became of claim rows over several file versions: changes between two times, and each row's fate."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carelake.functions.columns import as_double
from carelake.operators.key_marks import split_repeated
from carelake.schema import CLAIM_BUSINESS_COLUMNS, CLAIM_MEASURES

_KEYS = ["year", "rndrng_npi", "hcpcs_cd", "place_of_srvc"]


def version_diff(history: DataFrame, from_at: dt.datetime, to_at: dt.datetime) -> DataFrame:
    """Claims that were added or revised between two times, with their old and new measures.

    One aggregate picks both versions of a claim. Structs compare field by field with NULL first, so
    the smallest is the newest file version with the smallest business columns: the row a load keeps.
    A claim with one row needs no aggregate: it was added, or nothing happened to it.
    """
    if from_at > to_at:
        raise ValueError("from_at must not be after to_at")
    at, columns = F.col("file_modified_at"), list(dict.fromkeys([*CLAIM_BUSINESS_COLUMNS, "source_file", "year"]))
    row = F.struct((-F.unix_micros(at)).alias("age"), *columns)

    def newest(limit: dt.datetime) -> Column:
        return F.min(F.when(at <= F.lit(limit).cast("timestamp"), row))

    single, repeated = split_repeated(history.where(at <= F.lit(to_at).cast("timestamp")), ["record_id"])
    both = repeated.groupBy("record_id").agg(newest(from_at).alias("old"), newest(to_at).alias("new"))
    added = single.where(at > F.lit(from_at).cast("timestamp"))
    both = both.unionByName(added.select("record_id", F.when(F.lit(False), row).alias("old"), row.alias("new")))
    values = [as_double(f"{side}.{m}").alias(f"{side}_{m}") for m in CLAIM_MEASURES for side in ("old", "new")]
    change = F.when(F.col("old").isNull(), "added").otherwise("revised").alias("change")
    compared = both.select("record_id", *[f"new.{k}" for k in _KEYS], change, *values)
    differs = reduce(Column.__or__, [~F.col(f"old_{m}").eqNullSafe(F.col(f"new_{m}")) for m in CLAIM_MEASURES])
    return compared.where((F.col("change") == "added") | differs)


def load_lineage(flagged: DataFrame) -> DataFrame:
    """Per file version, how many rows were quarantined, superseded, repeated or are live.

    Claims with one row are only counted. Rows of any other claim in one file version are counted together
    before claims are compared, so a window holds file versions, not rows. Needs the SQL function ``extract_year``.
    """
    passes = F.col("quality_pass") == 1
    claims = flagged.withColumn("claim", F.when(passes, F.col("record_id")))  # rejected rows are only counted
    single, repeated = split_repeated(claims, ["claim"])
    first = F.min(F.when(passes, F.struct(*CLAIM_BUSINESS_COLUMNS)))
    versions = repeated.groupBy("claim", "source_file", "file_modified_at").agg(F.count(F.lit(1)).alias("n"), first.alias("first"))
    order = Window.partitionBy("claim").orderBy(F.desc("file_modified_at"), "first", F.asc_nulls_first("source_file"))
    known = F.col("claim").isNotNull()
    placed = versions.where(known).withColumns(
        {"is_first": (F.row_number().over(order) == 1).cast("int"), "newest": F.first("file_modified_at").over(order)}
    )
    placed = placed.unionByName(versions.where(~known), allowMissingColumns=True)
    alone = single.groupBy(F.when(known, "").alias("claim"), "source_file", "file_modified_at").agg(F.count(F.lit(1)).alias("n"))
    alone = alone.withColumns({"is_first": F.when(known, F.col("n")), "newest": F.col("file_modified_at")})
    placed = placed.unionByName(alone, allowMissingColumns=True)
    old = F.col("file_modified_at") < F.col("newest")
    fates = placed.groupBy("source_file", "file_modified_at").agg(
        F.sum("n").alias("rows_read"),
        F.sum(F.when(known, 0).otherwise(F.col("n"))).alias("quarantined"),
        F.sum(F.when(known & old, F.col("n")).otherwise(0)).alias("superseded"),
        F.sum(F.when(known & ~old, F.col("n") - F.col("is_first")).otherwise(0)).alias("repeated"),
        F.sum(F.coalesce("is_first", F.lit(0))).alias("live"),
    )
    return fates.select("source_file", "file_modified_at", F.expr("extract_year(source_file)").alias("year"), "rows_read", "quarantined", "superseded", "repeated", "live")
