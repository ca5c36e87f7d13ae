"""Jobs that compare: file versions of the claims, providers with their peers, and both sources with each other."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from carelake.operators import benchmarks, versions
from carelake.operators.dedup import latest_claim_versions
from carelake.operators.quality import passed_rows
from carelake.operators.staging import register_sql_functions
from carelake.plans.claims_jobs import claims, flagged_claims
from carelake.plans.db_changes import db_apply_changes
from carelake.plans.workspace import shared_root

DEFAULT_FROM = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
DEFAULT_TO = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def claims_version_diff(spark: SparkSession, root: str, from_at: dt.datetime = DEFAULT_FROM, to_at: dt.datetime = DEFAULT_TO) -> DataFrame:
    """Curated claims added or revised between two times."""
    return versions.version_diff(passed_rows(flagged_claims(spark, root)), from_at, to_at)


def claims_load_lineage(spark: SparkSession, root: str) -> DataFrame:
    """What became of the raw rows of each file version."""
    register_sql_functions(spark)
    return versions.load_lineage(flagged_claims(spark, root))


def provider_peer_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Each provider's payment per service against providers of its type and state."""
    shared_root(spark)
    return benchmarks.provider_peer_benchmark(claims(spark, root))


def _curated_claims(spark: SparkSession, root: str) -> DataFrame:
    return latest_claim_versions(passed_rows(flagged_claims(spark, root)))


def provider_unified_profile(spark: SparkSession, root: str) -> DataFrame:
    """One record per provider over the public claims and the operational database."""
    return benchmarks.provider_unified_profile(_curated_claims(spark, root), db_apply_changes(spark, root))


def claims_price_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Database payments per unit beside the public average, per procedure and place of service."""
    return benchmarks.price_benchmark(_curated_claims(spark, root), db_apply_changes(spark, root))
