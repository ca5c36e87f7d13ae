"""Read-only jobs over the raw claims table: KPI views, quality reports and profiles.

Each job takes a Spark session and the folder that holds the tables (``root``) and returns a
lazy DataFrame. They read ``provider_claims`` directly, as the views do; Parquet column
pruning keeps each scan to the columns the job uses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from carelake.operators import dashboard, kpis
from carelake.operators.dedup import latest_claim_versions
from carelake.operators.quality import (
    passed_rows,
    quality_flags,
    quality_metrics,
    quality_metrics_by,
    quarantine_rows,
    quarantine_summary_by_year,
    type_range_flags,
)
from carelake.operators.staging import claims_view, stage_api_claims
from carelake.schema import CLAIM_MEASURES, QUALITY_FLAG_COLUMNS
from carelake.sources.files import read_table

# Batch time used when a job is run without one, so repeated runs give identical rows.
DEFAULT_RUN_AT = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


def raw_claims(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "provider_claims")


def claims(spark: SparkSession, root: str) -> DataFrame:
    """All raw claim rows as the views read them (normalised names, NULLs and year)."""
    return claims_view(raw_claims(spark, root))


def staged_claims(spark: SparkSession, root: str, run_at: dt.datetime | None = DEFAULT_RUN_AT) -> DataFrame:
    return stage_api_claims(raw_claims(spark, root), run_at)


def flagged_claims(spark: SparkSession, root: str, run_at: dt.datetime | None = DEFAULT_RUN_AT) -> DataFrame:
    return quality_flags(staged_claims(spark, root, run_at))


def curatable_claims(flagged: DataFrame) -> DataFrame:
    """The rows a load would curate: passing rows, newest version per record_id, and none at
    all when the batch fails its gate (the gate is a scalar subquery over the same batch)."""
    gate = quality_metrics(flagged).select("gate_open").scalar()
    return latest_claim_versions(passed_rows(flagged)).where(gate)


def _view(name: str):
    fn = kpis.KPI_VIEWS[name]

    def job(spark: SparkSession, root: str) -> DataFrame:
        return fn(claims(spark, root))

    job.__name__ = name
    job.__doc__ = f"The {name} KPI view over all raw claim rows."
    return job


provider_service_volume = _view("provider_service_volume")
provider_revenue_performance = _view("provider_revenue_performance")
provider_service_analysis = _view("provider_service_analysis")
top_procedures_by_volume = _view("top_procedures_by_volume")
procedure_cost_efficiency = _view("procedure_cost_efficiency")
provider_charge_accuracy = _view("provider_charge_accuracy")
beneficiary_concentration_analysis = _view("beneficiary_concentration_analysis")
yoy_provider_trends = _view("yoy_provider_trends")
yoy_procedure_trends = _view("yoy_procedure_trends")
executive_kpi_summary_public_api = _view("executive_kpi_summary_public_api")
provider_revenue_percentiles = _view("provider_revenue_percentiles")
procedure_volume_percentiles = _view("procedure_volume_percentiles")
data_quality_overview = _view("data_quality_overview")


def flagship_provider_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Provider revenue performance on checked, deduplicated claims, raw rows to KPI in one plan."""
    return kpis.provider_revenue_performance(curatable_claims(flagged_claims(spark, root)))


def claims_quality_flags(spark: SparkSession, root: str) -> DataFrame:
    """Every claim row with its four rule flags and the pass flag."""
    return flagged_claims(spark, root).select(
        "record_id",
        "year",
        "rndrng_npi",
        "hcpcs_cd",
        "place_of_srvc",
        *CLAIM_MEASURES,
        *QUALITY_FLAG_COLUMNS,
        "quality_pass",
    )


def claims_quality_metrics(spark: SparkSession, root: str) -> DataFrame:
    """One-row quality summary of all claim rows."""
    return quality_metrics(flagged_claims(spark, root))


def claims_passed(spark: SparkSession, root: str) -> DataFrame:
    """Passed-zone rows of all claim rows."""
    return passed_rows(flagged_claims(spark, root)).select(
        "record_id",
        "year",
        "rndrng_npi",
        "hcpcs_cd",
        "place_of_srvc",
        *CLAIM_MEASURES,
        "file_modified_at",
        "ingestion_timestamp",
    )


def claims_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Failed-zone rows of all claim rows."""
    return quarantine_rows(flagged_claims(spark, root))


def claims_quality_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Quality metrics per raw file version."""
    flagged = flagged_claims(spark, root)
    by_file = quality_metrics_by(flagged, ["source_file", "file_modified_at", "year"])
    return by_file.orderBy("file_modified_at", "source_file")


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined rows per data year and combination of broken rules."""
    return quarantine_summary_by_year(flagged_claims(spark, root))


def claims_type_range_rules(spark: SparkSession, root: str) -> DataFrame:
    """Extra rules: non-numeric measure text and data years outside 2013-2023."""
    return type_range_flags(staged_claims(spark, root))


def latest_claims(spark: SparkSession, root: str) -> DataFrame:
    """Passing rows, newest version per record_id (no gate)."""
    return latest_claim_versions(passed_rows(flagged_claims(spark, root)))



def dash_cards(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard card values over all claim rows."""
    return dashboard.dash_cards(claims(spark, root))


def dash_top_providers_by_services(spark: SparkSession, root: str, k: int | None = 20) -> DataFrame:
    return dashboard.dash_top_providers_by_services(claims(spark, root), k)


def dash_top_procedures(spark: SparkSession, root: str, k: int | None = 20) -> DataFrame:
    return dashboard.dash_top_procedures(claims(spark, root), k)


def dash_top_providers_by_avg_payment(spark: SparkSession, root: str, k: int | None = 20) -> DataFrame:
    return dashboard.dash_top_providers_by_avg_payment(claims(spark, root), k)


def dash_top_providers_by_payment_sum(spark: SparkSession, root: str, k: int | None = 20) -> DataFrame:
    return dashboard.dash_top_providers_by_payment_sum(claims(spark, root), k)


def dash_provider_procedure_table(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.dash_provider_procedure_table(claims(spark, root))


def dash_cost_scatter(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.dash_cost_scatter(claims(spark, root))


def dash_concentration_scatter(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.dash_concentration_scatter(claims(spark, root))


def dash_beneficiary_histogram(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    return dashboard.dash_beneficiary_histogram(claims(spark, root), bins)


def dash_payment_histogram(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    return dashboard.dash_payment_histogram(claims(spark, root), bins)


def provider_yoy_change(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year change of each provider's services and paid amount."""
    return kpis.provider_yoy_change(claims(spark, root))


def provider_procedure_mix_shift(spark: SparkSession, root: str) -> DataFrame:
    """The procedure whose share of each provider's services moved most year over year."""
    return kpis.provider_procedure_mix_shift(claims(spark, root))


def record_id_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Record ids that several different key combinations hash to (NULL parts are skipped)."""
    from carelake.operators.quality import record_id_collisions as collisions

    return collisions(staged_claims(spark, root))
