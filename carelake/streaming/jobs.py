"""Streaming jobs over landed files: claims staging, change-feed staging and current image,
and the audit change feed with continuous alerts.

Each function processes everything that has landed under its input folder and stops
(``availableNow``); calling it again later picks up only new files, and a restart after a
failure resumes from the checkpoint without repeating output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from carelake.operators.audit import api_history, audit_change_events, db_history, quality_alerts
from carelake.operators.staging import stage_api_claims
from carelake.plans import db_changes
from carelake.plans.db_changes import LATEST_SCHEMA, current_image
from carelake.schema import STAGED_CLAIMS_SCHEMA
from carelake.streaming.ingest import read_landed, stage_stream

RAW_CLAIMS_SCHEMA = T.StructType(
    [
        T.StructField(n, T.StringType())
        for n in [
            "Rndrng_NPI",
            "Rndrng_Prvdr_Last_Org_Name",
            "Rndrng_Prvdr_First_Name",
            "Rndrng_Prvdr_Crdntls",
            "Rndrng_Prvdr_Ent_Cd",
            "Rndrng_Prvdr_City",
            "Rndrng_Prvdr_State_Abrvtn",
            "Rndrng_Prvdr_Zip5",
            "Rndrng_Prvdr_Type",
            "HCPCS_Cd",
            "HCPCS_Desc",
            "HCPCS_Drug_Ind",
            "Place_Of_Srvc",
            "Tot_Benes",
            "Tot_Srvcs",
            "Tot_Bene_Day_Srvcs",
            "Avg_Sbmtd_Chrg",
            "Avg_Mdcr_Alowd_Amt",
            "Avg_Mdcr_Pymt_Amt",
            "Avg_Mdcr_Stdzd_Amt",
            "source_file",
        ]
    ]
    + [T.StructField("file_modified_at", T.TimestampType())]
)

API_AUDIT_RAW_SCHEMA = T.StructType(
    [
        T.StructField("job_run_id", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("records_processed", T.LongType()),
        T.StructField("records_passed", T.LongType()),
        T.StructField("records_failed", T.LongType()),
        T.StructField("quality_score", T.StringType()),
        T.StructField("null_violations", T.LongType()),
        T.StructField("financial_violations", T.LongType()),
        T.StructField("beneficiary_violations", T.LongType()),
        T.StructField("negative_violations", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)

DB_AUDIT_RAW_SCHEMA = T.StructType(
    [
        T.StructField("job_run_id", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("execution_date", T.StringType()),
        T.StructField("job_name", T.StringType()),
        T.StructField("total_records", T.LongType()),
        T.StructField("passed_records", T.LongType()),
        T.StructField("failed_records", T.LongType()),
        T.StructField("pass_rate", T.DecimalType(5, 2)),
        T.StructField("null_count", T.LongType()),
        T.StructField("ttl_timestamp", T.LongType()),
    ]
)


def stream_stage_claims(spark: SparkSession, landed: str, staged: str, checkpoint: str, max_files: int | None = None) -> None:
    """Stage raw claim files as they land; each micro-batch gets its own ingestion time."""
    stream = read_landed(spark, landed, RAW_CLAIMS_SCHEMA, max_files_per_trigger=max_files)
    stage_stream(stage_api_claims(stream, None), staged, checkpoint, partition_by="year")


def read_staged_claims(spark: SparkSession, staged: str) -> DataFrame:
    return spark.read.schema(STAGED_CLAIMS_SCHEMA).parquet(staged).select(*STAGED_CLAIMS_SCHEMA.names)


def stream_stage_changes(
    spark: SparkSession, landed: str, staged: str, checkpoint: str, mode: str = "both", max_files: int | None = None
) -> None:
    """Stage landed database change files ('full-load', 'cdc' or 'both' rows)."""
    db_changes.change_stream_ingest(spark, landed, staged, checkpoint, mode, max_files=max_files)


def stream_current_claims(spark: SparkSession, landed: str, state: str, checkpoint: str) -> None:
    """Fold landed change files into the latest-change state, batch by batch."""
    db_changes.change_stream_current(spark, landed, state, checkpoint)


def read_current_claims(spark: SparkSession, state: str) -> DataFrame:
    return current_image(spark.read.schema(LATEST_SCHEMA).parquet(state))


def stream_audit_feed(spark: SparkSession, api_landed: str, db_landed: str, feed: str, checkpoint: str) -> None:
    """Publish both audit logs as one insert-only change feed (each item once)."""
    api = read_landed(spark, api_landed, API_AUDIT_RAW_SCHEMA)
    db = read_landed(spark, db_landed, DB_AUDIT_RAW_SCHEMA)
    events = audit_change_events(api, db)
    stage_stream(events, feed, checkpoint)


def stream_audit_alerts(spark: SparkSession, api_landed: str, db_landed: str, alerts: str, checkpoint: str) -> None:
    """Judge each arriving audit item and write the ones that need attention."""
    api = read_landed(spark, api_landed, API_AUDIT_RAW_SCHEMA)
    db = read_landed(spark, db_landed, DB_AUDIT_RAW_SCHEMA)
    stage_stream(quality_alerts(api_history(api).unionByName(db_history(db))), alerts, checkpoint)


def read_parquet_output(spark: SparkSession, path: str) -> DataFrame:
    """A table written by a stream's file sink (only committed files are read)."""
    return spark.read.parquet(path)

