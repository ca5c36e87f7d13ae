"""Plans that keep the memory of a task small."""

from __future__ import annotations

from pyspark.sql import functions as F


def test_service_analysis_adds_up_after_the_shuffle(spark, small):
    from carelake.plans.claims_jobs import provider_service_analysis

    plan = provider_service_analysis(spark, small)._jdf.queryExecution().sparkPlan().toString()
    assert "Exchange" in plan or "REPARTITION" in plan.upper()
    assert provider_service_analysis(spark, small).agg(F.sum("data_points")).first()[0] > 0
