"""Staging operators: normalise raw rows, derive the data year, key and stamp them.

Every operator here is a narrow, row-local projection: no shuffle, no UDF.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions.columns import blank_to_null, key_hash, path_year, utc_text
from carelake.schema import CLAIM_BUSINESS_COLUMNS, CLAIM_KEY_PARTS, DB_CHANGE_COLUMNS


def normalize_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name and turn empty strings into NULL (other text is untouched)."""
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            c = blank_to_null(c)
        out.append(c.alias(f.name.lower()))
    return df.select(*out)


def with_path_year(df: DataFrame, path_col: str = "source_file", out: str = "year") -> DataFrame:
    """Adds the data year taken from ``year=YYYY`` in the file path (NULL when absent)."""
    return df.withColumn(out, path_year(path_col))


def with_file_path(df: DataFrame, out: str = "source_file") -> DataFrame:
    """Adds the path of each row's input file, for sources that carry no path column."""
    return df.withColumn(out, F.col("_metadata.file_path"))


def with_business_key(df: DataFrame, cols: Sequence[str] = CLAIM_KEY_PARTS, out: str = "record_id") -> DataFrame:
    """record_id = md5 of the key parts joined by '|', NULL parts skipped."""
    return df.withColumn(out, key_hash(cols))


def hash_text(c: Column, data_type: T.DataType, spark) -> Column:
    """A value written as the text that the whole-row hash reads."""
    if isinstance(data_type, T.TimestampType):
        return utc_text(c, spark)
    if isinstance(data_type, T.TimestampNTZType):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    if isinstance(data_type, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def with_row_hash(df: DataFrame, exclude: Sequence[str] = ("ingestion_timestamp",), out: str = "record_id") -> DataFrame:
    """record_id = md5 of every column (schema order, except ``exclude``) joined by '|', NULLs skipped."""
    spark = df.sparkSession
    parts = [
        hash_text(F.col(f"`{f.name}`"), f.dataType, spark)
        for f in df.schema.fields
        if f.name not in exclude and f.name != out
    ]
    return df.withColumn(out, F.md5(F.concat_ws("|", *parts)))


def with_ingestion_stamp(df: DataFrame, at: dt.datetime | None = None, out: str = "ingestion_timestamp") -> DataFrame:
    """One timestamp for the whole batch: ``at`` when given (repeatable runs), else the query start time."""
    stamp = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumn(out, stamp)


def ensure_record_id(df: DataFrame, key_cols: Sequence[str] | None = None, exclude: Sequence[str] = ()) -> DataFrame:
    """Adds record_id only when the column is absent: the business key when given, else a row hash."""
    if "record_id" in df.columns:
        return df
    if key_cols:
        return with_business_key(df, key_cols)
    return with_row_hash(df, exclude=("ingestion_timestamp", *exclude))


def stage_api_claims(raw: DataFrame, run_at: dt.datetime | None) -> DataFrame:
    """Raw claim records to staged rows: lower-case names, NULL for empty text, year, record_id, batch time.

    Column order: the raw columns as they come, then year, record_id, ingestion_timestamp.
    """
    df = normalize_columns(raw)
    if "source_file" not in df.columns:
        df = with_file_path(df)
    df = with_path_year(df)
    df = with_business_key(df)
    return with_ingestion_stamp(df, run_at)


def claims_view(raw: DataFrame) -> DataFrame:
    """Raw claims as the views read them: normalised names and NULLs, plus the data year."""
    return with_path_year(normalize_columns(raw))


def stage_db_changes(raw: DataFrame, run_at: dt.datetime | None) -> DataFrame:
    """Database change rows to staged rows: batch time, then a whole-row hash as record_id."""
    df = with_ingestion_stamp(raw, run_at)
    return with_row_hash(df, exclude=("ingestion_timestamp",))


__all__ = [
    "CLAIM_BUSINESS_COLUMNS",
    "DB_CHANGE_COLUMNS",
    "claims_view",
    "ensure_record_id",
    "hash_text",
    "normalize_columns",
    "stage_api_claims",
    "stage_db_changes",
    "with_business_key",
    "with_file_path",
    "with_ingestion_stamp",
    "with_path_year",
    "with_row_hash",
]


def project_columns(
    df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = (), renames: dict[str, str] | None = None
) -> DataFrame:
    """Select ``keep`` (all when None), drop helper columns, then rename (old -> new)."""
    out = df.select(*keep) if keep is not None else df
    out = out.drop(*drop)
    return out.withColumnsRenamed(renames) if renames else out


def typed_measures(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast text columns to declared types in one projection; text that does not fit is NULL."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def filter_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where every listed column is present."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def register_sql_functions(spark) -> None:
    """SQL function ``extract_year(path)``: the data year in a raw file path, for SQL users.

    It is a SQL-bodied function, so queries that call it stay inside the JVM.
    """
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION extract_year(path STRING) RETURNS INT "
        "RETURN TRY_CAST(NULLIF(regexp_extract(path, 'year=([0-9]{4})', 1), '') AS INT)"
    )
