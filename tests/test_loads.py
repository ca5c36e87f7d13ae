"""Laws of the load jobs: reruns, zones, gates, partition reloads, round trips and plans."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F
from carelake.operators.merge import apply_changes
from carelake.plans import  claims_jobs, db_changes
from carelake.plans.workspace import new_run_dir
from carelake.sources.files import read_table

T1 = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2027, 1, 2, tzinfo=dt.timezone.utc)


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_db_load_rerun_adds_no_rows(spark, small):
    zones = db_changes.DbZones(new_run_dir(spark, "test_db_rerun"))
    src = os.path.join(small, "db_claim_changes.parquet")
    first = db_changes.load(spark, src, zones, "run-1", T1).count()
    second = db_changes.load(spark, src, zones, "run-2", T2).count()
    assert first == second
    staged = spark.read.parquet(zones.staged).count()
    assert staged == spark.read.parquet(src).count()


def test_incremental_load_in_any_split_equals_applying_all(spark, odd):
    changes = read_table(spark, odd, "db_claim_changes")
    run = new_run_dir(spark, "test_incremental")
    state, hwm = os.path.join(run, "latest"), os.path.join(run, "hwm")
    for i, until in enumerate([dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc), dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc),
                               dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)]):
        db_changes.incremental_apply(spark, changes, state, hwm, until, os.path.join(run, "s", str(i)))
    got = db_changes.current_image(db_changes.read_state(spark, state))
    ref = db_changes.db_apply_changes(spark, odd)
    cols = ["claim_id", "last_change_seq"]
    assert _rows(got, cols) == _rows(ref, cols)
    assert _rows(apply_changes(changes).select("claim_id", F.col("change_seq").alias("last_change_seq")), cols) == _rows(ref, cols)


@pytest.mark.parametrize("fmt,compression", [("csv", "gzip"), ("csv", "none"), ("parquet", "gzip"), ("parquet", "none")])
def test_landing_round_trip(spark, odd, fmt, compression):
    out = db_changes.db_landing_write(spark, odd, fmt, compression)
    src = read_table(spark, odd, "db_claim_changes")
    assert out.exceptAll(src).count() == 0 and src.exceptAll(out).count() == 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_prune_columns(spark, small):
    for job in (claims_jobs.flagship_provider_revenue, claims_jobs.provider_revenue_percentiles, claims_jobs.claims_quality_metrics):
        plan = _plan(job(spark, small))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    plan = _plan(claims_jobs.provider_service_volume(spark, small))
    assert "ReadSchema: struct<Rndrng_NPI:string,HCPCS_Cd:string,Tot_Benes:string,Tot_Srvcs:string,source_file:string>" in plan


def test_purge_removes_only_expired_audit_items(spark, small):
    from carelake.plans import audit_jobs

    run = new_run_dir(spark, "test_purge")
    zones = db_changes.DbZones(run)
    src = os.path.join(small, "db_claim_changes.parquet")
    db_changes.load(spark, src, zones, "run-1", T1)
    db_changes.load(spark, src, zones, "run-2", T1 + dt.timedelta(days=30))
    assert spark.read.parquet(zones.audit).count() == 2
    kept = audit_jobs.purge_expired(spark, zones.audit, T1 + dt.timedelta(days=100), os.path.join(run, "purge"))
    assert kept == 1
    assert [r["job_run_id"] for r in spark.read.parquet(zones.audit).collect()] == ["run-2"]


def test_dedup_limits_rows_before_the_shuffle(spark, small):
    plan = _plan(claims_jobs.latest_claims(spark, small))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_db_load_makes_good_one_that_stopped_after_staging(spark, small):
    run = new_run_dir(spark, "test_db_stop")
    zones, landed = db_changes.DbZones(f"{run}/zones"), f"{run}/landed"
    read_table(spark, small, "db_claim_changes").write.parquet(landed)
    first, second = (dt.datetime(2026, 1, day, tzinfo=dt.timezone.utc) for day in (1, 2))
    db_changes.stage_new_files(spark, landed, zones, first)  # and stops here
    table = db_changes.load(spark, landed, zones, "run", second)
    assert table.count() == read_table(spark, small, "db_claim_changes").distinct().count()
