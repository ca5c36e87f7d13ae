"""API page responses to claim records, and the inferred schema of those records.

The page log may hold failed requests, cut-off bodies, retries and whole re-fetches. For each
(dataset, offset) the valid response with the greatest request id is used; each dataset is
walked from offset 0 in steps of its page size up to the first short page. Finding that stop
is a small aggregate per dataset over offsets and record counts, and bodies are parsed on
the executors (as VARIANT, which keeps each JSON value's type) and never gathered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carelake.schema import API_RECORD_COLUMNS


class MissingPageError(RuntimeError):
    """A page before a dataset's last page has no valid response."""


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Adds ``records`` (the body's elements as VARIANT) and ``valid``: status 200 and a body
    that parses as a JSON array whose elements are all objects (an empty array is valid)."""
    v = F.try_parse_json("body")
    df = pages.withColumn("_v", v).withColumn("_s", F.schema_of_variant("_v"))
    is_array = F.col("_s").startswith("ARRAY<OBJECT") | (F.col("_s") == "ARRAY<VOID>")
    records = F.when(is_array, F.col("_v").cast("array<variant>"))
    df = df.withColumn("records", records)
    all_objects = ~F.exists("records", lambda e: F.is_variant_null(e))
    valid = (F.col("http_status") == 200) & F.col("records").isNotNull() & all_objects
    return df.withColumn("valid", F.coalesce(valid, F.lit(False))).drop("_v", "_s")


def chosen_pages(pages: DataFrame) -> DataFrame:
    """One valid response per (dataset, offset): the one with the greatest request id."""
    p = parsed_pages(pages).where("valid")
    w = Window.partitionBy("dataset_id", "page_offset").orderBy(F.desc("request_id"))
    return p.withColumn("_pick", F.row_number().over(w)).where("_pick = 1").drop("_pick")


def _walk(chosen: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per dataset: the aligned pages with their index, and the index of the first short page."""
    idx = F.floor(F.col("page_offset") / F.col("page_size")).cast("bigint")
    aligned = chosen.where((F.col("page_offset") % F.col("page_size")) == 0).withColumn("page_index", idx)
    meta = aligned.select("dataset_id", "page_index", F.size("records").alias("n_records"), "page_size")
    stops = meta.where(F.col("n_records") < F.col("page_size")).groupBy("dataset_id").agg(
        F.min("page_index").alias("stop_index")
    )
    return aligned, stops


def missing_pages(pages: DataFrame) -> DataFrame:
    """Datasets whose walk has a gap: a page before the stop (or before the last page seen,
    when no short page was fetched) without a valid response."""
    chosen = chosen_pages(pages)
    aligned, stops = _walk(chosen)
    seen = aligned.join(stops, "dataset_id", "left").where(
        F.col("stop_index").isNull() | (F.col("page_index") <= F.col("stop_index"))
    )
    per = seen.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("pages"), F.max("page_index").alias("last"))
    every = pages.select("dataset_id").distinct()
    return (
        every.join(per, "dataset_id", "left")
        .join(stops, "dataset_id", "left")
        .where(
            F.col("pages").isNull()
            | F.col("stop_index").isNull()
            | (F.col("pages") != F.col("stop_index") + 1)
        )
        .select("dataset_id")
    )


def taken_pages(pages: DataFrame, strict: bool = True) -> DataFrame:
    """The chosen pages each dataset's walk takes: offsets 0, size, 2*size, ... up to and
    including the first page with fewer records than the page size (an empty array counts).

    With ``strict`` a dataset with a gap, or without a short page, fails the read.
    """
    if strict:
        bad = [r["dataset_id"] for r in missing_pages(pages).limit(20).collect()]
        if bad:
            raise MissingPageError(f"pages missing or never succeeded for datasets {bad}")
    aligned, stops = _walk(chosen_pages(pages))
    return aligned.join(F.broadcast(stops), "dataset_id").where(F.col("page_index") <= F.col("stop_index"))


def _members(record: Column) -> Column:
    return record.try_cast("map<string,variant>")


def page_records(pages: DataFrame, columns: Sequence[str] = API_RECORD_COLUMNS, strict: bool = True) -> DataFrame:
    """One row per record taken: the declared columns (keys matched case-insensitively) as
    text, JSON null or empty text as NULL, and year = the dataset's year."""
    taken = taken_pages(pages, strict)
    rec = taken.select("dataset_year", "page_index", F.posexplode("records").alias("_pos", "r"))
    lowered = F.map_from_entries(
        F.transform(F.map_entries(_members(F.col("r"))), lambda e: F.struct(F.lower(e["key"]), e["value"]))
    )
    rec = rec.withColumn("m", lowered)
    return rec.select(
        *[F.nullif(F.variant_get(F.col("m")[c], "$", "string"), F.lit("")).alias(c) for c in columns],
        F.col("dataset_year").cast("int").alias("year"),
    )


def json_type(v: Column) -> Column:
    """The JSON type of a VARIANT value: string, number, boolean, object, array or null."""
    s = F.schema_of_variant(v)
    return (
        F.when(F.is_variant_null(v), F.lit("null"))
        .when(s == "STRING", F.lit("string"))
        .when(s == "BOOLEAN", F.lit("boolean"))
        .when(s.startswith("OBJECT"), F.lit("object"))
        .when(s.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("number"))
    )


def record_field_types(pages: DataFrame, strict: bool = True) -> DataFrame:
    """One row per distinct JSON key of the records taken (case kept): its type ('mixed' when
    non-null values have several types, 'null' when only nulls occur) and how many records
    have the key, have it null, or have it as the empty string."""
    taken = taken_pages(pages, strict)
    recs = taken.select(F.explode("records").alias("r"))
    total = recs.agg(F.count(F.lit(1))).scalar()
    kv = recs.select(F.explode(_members(F.col("r"))).alias("field_name", "v")).withColumn("t", json_type(F.col("v")))
    g = kv.groupBy("field_name").agg(
        F.count(F.lit(1)).alias("records_with_field"),
        F.count_if(F.col("t") == "null").alias("null_count"),
        F.count_if((F.col("t") == "string") & (F.variant_get("v", "$", "string") == "")).alias("empty_count"),
        F.count_distinct(F.when(F.col("t") != "null", F.col("t"))).alias("_types"),
        F.max(F.when(F.col("t") != "null", F.col("t"))).alias("_type"),
    )
    typ = F.when(F.col("_types") == 0, F.lit("null")).when(F.col("_types") == 1, F.col("_type")).otherwise(F.lit("mixed"))
    return g.select(
        "field_name",
        typ.alias("json_type"),
        "records_with_field",
        "null_count",
        "empty_count",
        total.cast("bigint").alias("total_records"),
    ).orderBy("field_name")
