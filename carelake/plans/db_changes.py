"""The database claims load: landed change records → staged → quality/audit → curated.

Staging reads the landed files as a stream with a checkpoint, so a rerun stages only files
not seen before. The check counts NULL cells in one aggregate (observed while the passed
zone is appended) and passes every row. Curating keeps the newest row per record_id and
upserts by it. The record id hashes the whole row, so every version of a claim stays in
the curated table; ``current_image`` and the change-feed jobs build the real current table
by primary key instead.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.operators.audit import db_audit_record
from carelake.operators.dedup import dedup_latest
from carelake.operators.merge import apply_changes, latest_changes
from carelake.operators.quality import null_count, passthrough_check
from carelake.operators.staging import stage_db_changes
from carelake.plans.claims_jobs import DEFAULT_RUN_AT
from carelake.plans.tables import create_or_upsert, read_curated, report_load
from carelake.plans.workspace import new_run_dir, path_exists
from carelake.schema import CLAIM_IMAGE_COLUMNS, DB_CHANGES_SCHEMA, STAGED_DB_SCHEMA
from carelake.sinks.files import audit_append, parquet_append, parquet_overwrite_partitions
from carelake.sources.files import table_path
from carelake.streaming.ingest import merge_stream, read_landed, stage_stream

DEFAULT_JOB_NAME = "rds-data-quality"
DEFAULT_DB_RUN_ID = str(uuid.uuid5(uuid.NAMESPACE_URL, "rds-data-quality/2027-01-01T00:00:00+00:00"))

CURATED_DB_COLUMNS = ["record_id"] + [c for c in STAGED_DB_SCHEMA.names if c != "record_id"]
CURATED_DB_SCHEMA = T.StructType([STAGED_DB_SCHEMA[c] for c in CURATED_DB_COLUMNS])

IMAGE_COLUMNS = CLAIM_IMAGE_COLUMNS + ["last_change_seq", "last_commit_ts"]
LATEST_SCHEMA = T.StructType(DB_CHANGES_SCHEMA.fields + [T.StructField("bucket", T.IntegerType())])


@dataclass(frozen=True)
class DbZones:
    root: str

    @property
    def staged(self) -> str:
        return os.path.join(self.root, "staged", "rds")

    @property
    def staging_checkpoint(self) -> str:
        return os.path.join(self.root, "_checkpoints", "rds-staging")

    @property
    def passed(self) -> str:
        return os.path.join(self.root, "quality", "rds", "passed")

    @property
    def failed(self) -> str:
        return os.path.join(self.root, "quality", "rds", "failed")

    @property
    def audit(self) -> str:
        return os.path.join(self.root, "audit", "rds")

    @property
    def curated(self) -> str:
        return os.path.join(self.root, "curated", "rds_postgres_curated")

    @property
    def loads(self) -> str:
        """Which staged batches have reached the curated table."""
        return os.path.join(self.root, "loads")

    def scratch(self) -> str:
        return os.path.join(self.root, "_scratch", uuid.uuid4().hex)


def stage_new_files(spark: SparkSession, landed: str, zones: DbZones, run_at: dt.datetime | None, fmt: str = "parquet") -> DataFrame:
    """Stage the change files that landed since the last run; returns this run's batch."""
    stream = read_landed(spark, landed, DB_CHANGES_SCHEMA, fmt, options={"header": "true"} if fmt == "csv" else None)
    stage_stream(stage_db_changes(stream, run_at), zones.staged, zones.staging_checkpoint)
    staged = spark.read.schema(STAGED_DB_SCHEMA).parquet(zones.staged)
    if run_at is None:
        return staged
    return staged.where(F.col("ingestion_timestamp") == F.lit(run_at).cast("timestamp"))


def check(batch: DataFrame, zones: DbZones, run_id: str, run_at: dt.datetime, job_name: str = DEFAULT_JOB_NAME) -> DataFrame:
    """Count NULL cells, pass every row, append the zones and the audit item; returns the item."""
    spark = batch.sparkSession
    obs = Observation("db_quality")
    checked = passthrough_check(batch).observe(obs, F.count(F.lit(1)).alias("total"), null_count(batch).alias("nulls"))
    parquet_append(checked.where(F.col("quality_check")).drop("quality_check"), zones.passed)
    m = obs.get
    parquet_append(checked.where(~F.col("quality_check")).drop("quality_check"), zones.failed)
    audit = db_audit_record(spark, int(m.get("total") or 0), int(m.get("nulls") or 0), run_id, run_at, job_name)
    audit_append(audit, zones.audit)
    return audit


def curate(passed: DataFrame, zones: DbZones, ties: str = "one") -> None:
    """Newest row per record_id (by ingestion time), then create or upsert the curated table."""
    spark = passed.sparkSession
    deduped = dedup_latest(
        passed, ["record_id"], [F.desc("ingestion_timestamp")], ties=ties, tiebreak=[F.asc("change_seq")]
    )
    kept, after = create_or_upsert(spark, deduped, zones.curated, ["record_id"], CURATED_DB_SCHEMA, zones.scratch())
    report_load(passed.count(), kept, after, "rds_postgres_curated")


def pending(rows: DataFrame, zones: DbZones) -> DataFrame:
    """Rows of staged batches that no finished load has curated yet."""
    spark = rows.sparkSession
    if not path_exists(spark, zones.loads):
        return rows
    return rows.join(spark.read.parquet(zones.loads), "ingestion_timestamp", "left_anti").select(rows.columns)


def load(spark: SparkSession, landed: str, zones: DbZones, run_id: str, run_at: dt.datetime) -> DataFrame:
    """Stage the new files, then check, audit and curate all that is staged and not yet curated.

    So a load that stops half-way is made good by the next one; rows it had passed are merged once.
    """
    stage_new_files(spark, landed, zones, run_at)
    batch = pending(spark.read.schema(STAGED_DB_SCHEMA).parquet(zones.staged), zones)
    check(batch, zones, run_id, run_at)
    times = batch.select("ingestion_timestamp").distinct().collect()  # one per load that stopped, and this one
    curate(pending(spark.read.schema(STAGED_DB_SCHEMA).parquet(zones.passed), zones), zones)
    parquet_append(spark.createDataFrame(times, "ingestion_timestamp timestamp"), zones.loads)
    return read_curated(spark, zones.curated, CURATED_DB_SCHEMA)


def current_image(latest: DataFrame) -> DataFrame:
    """Current claims from latest changes: deletes dropped, change metadata renamed."""
    return latest.where(F.col("op").isNull() | (F.col("op") != "D")).select(
        *CLAIM_IMAGE_COLUMNS,
        F.col("change_seq").alias("last_change_seq"),
        F.col("commit_ts").alias("last_commit_ts"),
    )


def claim_bucket(buckets: int) -> F.Column:
    return F.pmod(F.xxhash64("claim_id"), F.lit(buckets)).cast("int")


def merge_latest(spark: SparkSession, changes: DataFrame, state_path: str, scratch: str, buckets: int = 16) -> None:
    """Fold changes into a state of latest changes per claim (delete markers kept).

    The state is partitioned by a hash bucket of claim_id; only buckets that receive
    changes are read and rewritten. Folding the same changes twice gives the same state.
    """
    batch = latest_changes(changes.select(*DB_CHANGES_SCHEMA.names), ["claim_id"], "change_seq").withColumn(
        "bucket", claim_bucket(buckets)
    )
    if not path_exists(spark, state_path):
        batch.select(*LATEST_SCHEMA.names).write.mode("errorifexists").partitionBy("bucket").parquet(state_path)
        return
    src = os.path.join(scratch, "batch")
    batch.write.mode("errorifexists").partitionBy("bucket").parquet(src)
    b = spark.read.schema(LATEST_SCHEMA).parquet(src)
    touched = [r[0] for r in b.select("bucket").distinct().collect()]
    state = spark.read.schema(LATEST_SCHEMA).parquet(state_path).where(F.col("bucket").isin(touched))
    merged = latest_changes(state.unionByName(b.select(*LATEST_SCHEMA.names)), ["claim_id"], "change_seq")
    out = os.path.join(scratch, "merged")
    merged.select(*LATEST_SCHEMA.names).write.mode("errorifexists").partitionBy("bucket").parquet(out)
    parquet_overwrite_partitions(spark.read.schema(LATEST_SCHEMA).parquet(out), state_path, "bucket")


def read_state(spark: SparkSession, state_path: str) -> DataFrame:
    return spark.read.schema(LATEST_SCHEMA).parquet(state_path)


# ----------------------------------------------------------------------------------------
# Jobs over the given tables.


def changes(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "db_claim_changes"))


def db_changes_stage(spark: SparkSession, root: str, run_at: dt.datetime = DEFAULT_RUN_AT) -> DataFrame:
    """Stage every landed change record into a fresh staged zone; returns the batch."""
    zones = DbZones(new_run_dir(spark, "db_changes_stage"))
    return stage_new_files(spark, table_path(root, "db_claim_changes"), zones, run_at)


def db_changes_quality(
    spark: SparkSession,
    root: str,
    run_id: str = DEFAULT_DB_RUN_ID,
    run_at: dt.datetime = DEFAULT_RUN_AT,
    job_name: str = DEFAULT_JOB_NAME,
) -> DataFrame:
    """Stage and check every landed change record; returns the audit item."""
    zones = DbZones(new_run_dir(spark, "db_changes_quality"))
    batch = stage_new_files(spark, table_path(root, "db_claim_changes"), zones, run_at)
    return check(batch, zones, run_id, run_at, job_name)


def db_changes_curate(spark: SparkSession, root: str, run_at: dt.datetime = DEFAULT_RUN_AT, ties: str = "one") -> DataFrame:
    """Curate staged change rows into an empty table; returns the table."""
    zones = DbZones(new_run_dir(spark, "db_changes_curate"))
    staged = stage_db_changes(changes(spark, root), run_at)
    curate(staged, zones, ties)
    return read_curated(spark, zones.curated, CURATED_DB_SCHEMA)


def db_changes_load(
    spark: SparkSession, root: str, run_id: str = DEFAULT_DB_RUN_ID, run_at: dt.datetime = DEFAULT_RUN_AT
) -> DataFrame:
    """The whole database job over the landed change records, from an empty start."""
    zones = DbZones(new_run_dir(spark, "db_changes_load"))
    return load(spark, table_path(root, "db_claim_changes"), zones, run_id, run_at)


def db_apply_changes(spark: SparkSession, root: str) -> DataFrame:
    """Current image of the claims by primary key from the snapshot and all changes."""
    latest = apply_changes(changes(spark, root))
    return latest.select(
        *CLAIM_IMAGE_COLUMNS,
        F.col("change_seq").alias("last_change_seq"),
        F.col("commit_ts").alias("last_commit_ts"),
    )


DEFAULT_SINCE = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
DEFAULT_UNTIL = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)

HIGH_WATER_SCHEMA = T.StructType([T.StructField("high_water_mark", T.TimestampType())])


def incremental_apply(spark: SparkSession, source: DataFrame, state_path: str, hwm_path: str, until: dt.datetime, scratch: str) -> None:
    """Apply changes that landed after the recorded high-water mark and up to ``until``."""
    mark = None
    if path_exists(spark, hwm_path):
        mark = spark.read.schema(HIGH_WATER_SCHEMA).parquet(hwm_path).first()
        mark = mark["high_water_mark"] if mark else None
    inc = source.where(F.col("landed_at") <= F.lit(until).cast("timestamp"))
    if mark is not None:
        inc = inc.where(F.col("landed_at") > F.lit(mark))
    merge_latest(spark, inc, state_path, scratch)
    spark.createDataFrame([(until,)], HIGH_WATER_SCHEMA).write.mode("overwrite").parquet(hwm_path)


def db_incremental_load(
    spark: SparkSession, root: str, since: dt.datetime = DEFAULT_SINCE, until: dt.datetime = DEFAULT_UNTIL
) -> DataFrame:
    """Load changes landed up to ``since``, then the increment up to ``until``; returns the
    current image afterwards."""
    run = new_run_dir(spark, "db_incremental_load")
    state, hwm = os.path.join(run, "latest"), os.path.join(run, "_high_water")
    src = changes(spark, root)
    incremental_apply(spark, src, state, hwm, since, os.path.join(run, "_scratch", "1"))
    incremental_apply(spark, src, state, hwm, until, os.path.join(run, "_scratch", "2"))
    return current_image(read_state(spark, state))


def db_landing_write(spark: SparkSession, root: str, fmt: str = "csv", compression: str = "gzip") -> DataFrame:
    """Land all change records under a per-source prefix and read them back."""
    from carelake.sinks.files import landing_write

    prefix = os.path.join(new_run_dir(spark, "db_landing_write"), "raw", "rds", "public", "claims")
    landing_write(changes(spark, root), prefix, fmt, compression)
    if fmt == "csv":
        return (
            spark.read.schema(DB_CHANGES_SCHEMA)
            .option("header", "true")
            .option("escape", '"')
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
            .option("nullValue", "")
            .csv(prefix)
        )
    return spark.read.schema(DB_CHANGES_SCHEMA).parquet(prefix)


def change_stream_ingest(
    spark: SparkSession,
    landed: str,
    staged: str,
    checkpoint: str,
    mode: str = "both",
    fmt: str = "parquet",
    max_files: int | None = None,
) -> None:
    """Stage landed change files incrementally: 'full-load' rows (no op), 'cdc' rows, or both."""
    if mode not in ("full-load", "cdc", "both"):
        raise ValueError("mode must be 'full-load', 'cdc' or 'both'")
    stream = read_landed(spark, landed, DB_CHANGES_SCHEMA, fmt, max_files_per_trigger=max_files)
    if mode == "full-load":
        stream = stream.where(F.col("op").isNull())
    elif mode == "cdc":
        stream = stream.where(F.col("op").isNotNull())
    stage_stream(stage_db_changes(stream, None), staged, checkpoint)


def change_stream_current(spark: SparkSession, landed: str, state_path: str, checkpoint: str, fmt: str = "parquet") -> None:
    """Keep the latest-change state up to date from landed change files, batch by batch."""
    scratch_root = os.path.join(os.path.dirname(state_path.rstrip("/")), "_scratch")

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        merge_latest(batch.sparkSession, batch, state_path, os.path.join(scratch_root, f"{batch_id}-{uuid.uuid4().hex}"))

    merge_stream(read_landed(spark, landed, DB_CHANGES_SCHEMA, fmt), merge_batch, checkpoint)


HISTORY_COLUMNS = [
    "claim_id",
    "change_seq",
    "op",
    "claim_status",
    "billed_amt",
    "allowed_amt",
    "paid_amt",
    "valid_from",
    "valid_to",
    "is_current",
    "is_deleted",
]


def claims_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every claim with the interval it was valid, from the change records."""
    from carelake.operators.merge import change_history

    return change_history(changes(spark, root)).select(*HISTORY_COLUMNS)


def db_claim_status_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Monthly moves of claims between statuses, with the time spent before each move."""
    from carelake.operators.merge import status_funnel

    return status_funnel(changes(spark, root))


def late_change_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival month, how many change records landed after a newer change of their claim."""
    from carelake.operators.merge import late_arrival_report

    return late_arrival_report(changes(spark, root))
