"""Jobs over the two quality-audit logs: history, retention and alerts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from carelake.operators import audit
from carelake.sources.files import read_table

# Reference instant for retention when none is given.
DEFAULT_NOW = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def audit_logs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "api_quality_audit"), read_table(spark, root, "db_quality_audit")


def audit_history(spark: SparkSession, root: str, run_id: str | None = None, date: dt.date | str | None = None) -> DataFrame:
    """Typed history of both audit logs, optionally by run id or execution date, in time order."""
    api, db = audit_logs(spark, root)
    return audit.audit_history(api, db, run_id, date)


def audit_retention(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Audit items that have not expired at ``now``."""
    api, db = audit_logs(spark, root)
    return audit.audit_retention(audit.audit_history(api, db), now).orderBy("run_at", "source", "job_run_id")


def purge_expired(spark: SparkSession, audit_zone: str, now: dt.datetime, scratch: str) -> int:
    """Remove items whose ``ttl_timestamp`` (epoch seconds) is at or before ``now`` from an
    audit zone partitioned by execution date; items without an expiry stay. The kept items
    are written to ``scratch`` first and then replace the zone, so the rewrite never reads
    the path it overwrites. Returns the number of items kept."""
    from pyspark.sql import functions as F

    items = spark.read.parquet(audit_zone)
    kept = items.where(F.col("ttl_timestamp").isNull() | (F.col("ttl_timestamp") > F.lit(int(now.timestamp()))))
    kept.write.mode("errorifexists").partitionBy("execution_date").parquet(scratch)
    staged = spark.read.schema(items.schema).parquet(scratch).select(*items.columns)
    staged.write.mode("overwrite").partitionBy("execution_date").parquet(audit_zone)
    return spark.read.parquet(audit_zone).count()


def quality_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Warnings and failures from both audit logs."""
    api, db = audit_logs(spark, root)
    return audit.quality_alerts(audit.audit_history(api, db)).orderBy("run_at", "source", "job_run_id")


def quality_runs_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly health of both quality jobs, months without runs included."""
    api, db = audit_logs(spark, root)
    return audit.runs_monthly(audit.api_history(api).unionByName(audit.db_history(db)))
