"""Every job that has reference SQL returns the same rows as that SQL run by DuckDB."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duckdb_rows
from carelake.plans import (
    claims_jobs,
    claims_sql,
    comparison_jobs,
    comparison_sql,
)

VIEWS = [
    (claims_jobs.provider_service_volume, claims_sql.PROVIDER_SERVICE_VOLUME),
    (claims_jobs.provider_revenue_performance, claims_sql.PROVIDER_REVENUE_PERFORMANCE),
    (claims_jobs.provider_service_analysis, claims_sql.PROVIDER_SERVICE_ANALYSIS),
    (claims_jobs.top_procedures_by_volume, claims_sql.TOP_PROCEDURES_BY_VOLUME),
    (claims_jobs.procedure_cost_efficiency, claims_sql.PROCEDURE_COST_EFFICIENCY),
    (claims_jobs.provider_charge_accuracy, claims_sql.PROVIDER_CHARGE_ACCURACY),
    (claims_jobs.beneficiary_concentration_analysis, claims_sql.BENEFICIARY_CONCENTRATION_ANALYSIS),
    (claims_jobs.yoy_provider_trends, claims_sql.YOY_PROVIDER_TRENDS),
    (claims_jobs.yoy_procedure_trends, claims_sql.YOY_PROCEDURE_TRENDS),
    (claims_jobs.executive_kpi_summary_public_api, claims_sql.EXECUTIVE_KPI_SUMMARY_PUBLIC_API),
    (claims_jobs.provider_revenue_percentiles, claims_sql.PROVIDER_REVENUE_PERCENTILES),
    (claims_jobs.procedure_volume_percentiles, claims_sql.PROCEDURE_VOLUME_PERCENTILES),
    (claims_jobs.data_quality_overview, claims_sql.DATA_QUALITY_OVERVIEW),
    (claims_jobs.flagship_provider_revenue, claims_sql.FLAGSHIP_PROVIDER_REVENUE),
    (claims_jobs.provider_yoy_change, claims_sql.PROVIDER_YOY_CHANGE),
    (claims_jobs.provider_procedure_mix_shift, claims_sql.PROVIDER_PROCEDURE_MIX_SHIFT),
    (comparison_jobs.provider_peer_benchmark, comparison_sql.PROVIDER_PEER_BENCHMARK),
    (comparison_jobs.provider_unified_profile, comparison_sql.PROVIDER_UNIFIED_PROFILE),
    (comparison_jobs.claims_price_benchmark, comparison_sql.CLAIMS_PRICE_BENCHMARK),
]

DASHBOARDS = [
    (claims_jobs.dash_cards, claims_sql.DASH_CARDS),
    (claims_jobs.dash_top_providers_by_services, claims_sql.DASH_TOP_PROVIDERS_BY_SERVICES),
    (claims_jobs.dash_beneficiary_histogram, claims_sql.DASH_BENEFICIARY_HISTOGRAM),
    (claims_jobs.dash_provider_procedure_table, claims_sql.DASH_PROVIDER_PROCEDURE_TABLE),
    (claims_jobs.dash_top_procedures, claims_sql.DASH_TOP_PROCEDURES),
    (claims_jobs.dash_cost_scatter, claims_sql.DASH_COST_SCATTER),
    (claims_jobs.dash_top_providers_by_avg_payment, claims_sql.DASH_TOP_PROVIDERS_BY_AVG_PAYMENT),
    (claims_jobs.dash_concentration_scatter, claims_sql.DASH_CONCENTRATION_SCATTER),
    (claims_jobs.dash_payment_histogram, claims_sql.DASH_PAYMENT_HISTOGRAM),
    (claims_jobs.dash_top_providers_by_payment_sum, claims_sql.DASH_TOP_PROVIDERS_BY_PAYMENT_SUM),
]


def _ids(cases):
    return [job.__name__ for job, _ in cases]


@pytest.mark.parametrize("job,sql", VIEWS + DASHBOARDS, ids=_ids(VIEWS + DASHBOARDS))
def test_views_match_reference_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), duckdb_rows(odd, sql))


@pytest.mark.parametrize("job,sql", VIEWS + DASHBOARDS, ids=_ids(VIEWS + DASHBOARDS))
def test_views_match_reference(spark, medium, job, sql):
    assert_same_rows(job(spark, medium), duckdb_rows(medium, sql))


def test_sorted_views_keep_their_order(spark, medium):
    got = claims_jobs.provider_revenue_performance(spark, medium).collect()
    paid = [r["total_paid"] for r in got]
    present = [p for p in paid if p is not None]
    assert present == sorted(present, reverse=True)
    assert all(p is None for p in paid[len(present):])
