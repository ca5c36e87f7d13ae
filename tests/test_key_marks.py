"""Rows are moved only when their key can occur again, and results stay exact."""

from __future__ import annotations

from pyspark.sql import functions as F


def test_zone_write_moves_and_sorts_nothing(spark, tmp_path):
    from carelake.sinks.files import parquet_append_partitioned

    rows = spark.range(0, 3000, 1, 3).select("id", (F.col("id") % 4).alias("year"))
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting, None)
    parquet_append_partitioned(rows, str(tmp_path / "zone"), "year")
    assert spark.conf.get(setting, None) == before
    assert len(list((tmp_path / "zone").glob("year=*/*.parquet"))) == 12  # three tasks wrote four years each
    assert spark.read.parquet(str(tmp_path / "zone")).count() == 3000


def test_latest_versions_move_only_repeated_claims(spark):
    from carelake.operators.dedup import latest_claim_versions
    from carelake.schema import STAGED_CLAIMS_SCHEMA

    rows = spark.createDataFrame([], STAGED_CLAIMS_SCHEMA)
    plan = latest_claim_versions(rows)._jdf.queryExecution().optimizedPlan().toString()
    assert "bitmap_construct_agg" in plan and plan.index("Union") < plan.index("Window")


def test_lineage_groups_only_repeated_claims(spark):
    from carelake.operators.quality import quality_flags
    from carelake.operators.staging import register_sql_functions
    from carelake.operators.versions import load_lineage
    from carelake.schema import STAGED_CLAIMS_SCHEMA

    register_sql_functions(spark)
    plan = load_lineage(quality_flags(spark.createDataFrame([], STAGED_CLAIMS_SCHEMA)))._jdf.queryExecution().analyzed().toString()
    assert "bitmap_construct_agg" in plan


def test_version_diff_groups_only_repeated_claims(spark):
    import datetime as dt

    from carelake.operators.versions import version_diff
    from carelake.schema import STAGED_CLAIMS_SCHEMA

    times = [dt.datetime(2024, m, 1, tzinfo=dt.timezone.utc) for m in (1, 5, 9)]
    rows = [("once-old", times[0], "1"), ("once-new", times[1], "1"), ("too-new", times[2], "1"), ("revised", times[0], "1"), ("revised", times[1], "2")]
    claims = spark.createDataFrame(
        [tuple({"record_id": k, "file_modified_at": at, "tot_benes": n}.get(c) for c in STAGED_CLAIMS_SCHEMA.names) for k, at, n in rows], STAGED_CLAIMS_SCHEMA
    )
    diff = version_diff(claims, dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc), dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc))
    assert {(r.record_id, r.change, r.old_tot_benes, r.new_tot_benes) for r in diff.collect()} == {("once-new", "added", None, 1.0), ("revised", "revised", 1.0, 2.0)}
    assert "bitmap_construct_agg" in diff._jdf.queryExecution().analyzed().toString()
