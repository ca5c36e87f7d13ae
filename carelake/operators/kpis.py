"""The thirteen claims KPI views, each a ``DataFrame -> DataFrame`` function.

Input: claims with lower-case column names, NULL for empty text and an int ``year``
(see ``staging.claims_view`` or the curated table). Measures are read from their text as
exact decimals (text that is not a number gives NULL), so totals, averages and their
rounding to cents are the same whatever the partitioning; ratios are taken in double.
Every view is one filter, one grouped aggregate (partial aggregation before the shuffle)
and a final sort; the percentile views add the bucketed rank from ``ranking``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.columns import aggregated, as_double, as_exact_count, as_exact_money, number, r2, safe_div, tier
from carelake.functions.columns import r2_exact as r2d
from carelake.functions.columns import round_exact_to_long as round_to_long
from carelake.operators.ranking import percent_rank_column, share_of_total

MEASURE_READERS = {
    "S": (as_exact_count, "tot_srvcs"),
    "B": (as_exact_count, "tot_benes"),
    "C": (as_exact_money, "avg_sbmtd_chrg"),
    "A": (as_exact_money, "avg_mdcr_alowd_amt"),
    "P": (as_exact_money, "avg_mdcr_pymt_amt"),
}

# Accuracy tiers on the unrounded paid-to-charge ratio (percent); the last label is the default.
ACCURACY_TIERS = [(95, "Excellent"), (85, "Good"), (75, "Fair")]
ACCURACY_DEFAULT = "Poor"
# Concentration tiers on unrounded services per beneficiary.
CONCENTRATION_TIERS = [(20, "Very High Concentration"), (10, "High Concentration"), (5, "Medium Concentration")]
CONCENTRATION_DEFAULT = "Low Concentration"
# Revenue percentile tiers.
REVENUE_TIERS = [(0.9, "Top 10%"), (0.75, "Top 25%"), (0.5, "Top 50%")]
REVENUE_DEFAULT = "Bottom 50%"
# Procedure volume percentile tiers.
VOLUME_TIERS = [(0.9, "Top 10% (High Volume)"), (0.75, "Top 25% (Medium-High Volume)"), (0.5, "Top 50% (Medium Volume)")]
VOLUME_DEFAULT = "Bottom 50% (Low Volume)"


def _measures(claims: DataFrame, *keep: str) -> DataFrame:
    """Project the key columns and the measures once: exact under their letter, as double with a d."""
    exact = [read(c).alias(k) for k, (read, c) in MEASURE_READERS.items()]
    return claims.select(*keep, *exact, *[as_double(c).alias(f"d{k}") for k, (_, c) in MEASURE_READERS.items()])


def _sum(measure: str, times: str | None = None) -> Column:
    """Sum of a measure, or of its product with another."""
    exact, value = F.col(measure), F.col(f"d{measure}")
    return aggregated(F.sum, exact, value) if times is None else aggregated(F.sum, exact * F.col(times), value * F.col(f"d{times}"))


def _avg(measure: str) -> Column:
    return aggregated(F.avg, F.col(measure), F.col(f"d{measure}"))


def provider_service_volume(claims: DataFrame) -> DataFrame:
    df = _measures(claims.where(F.col("rndrng_npi").isNotNull() & F.col("tot_srvcs").isNotNull()), "rndrng_npi", "hcpcs_cd", "year")
    g = df.groupBy("rndrng_npi").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.count_distinct("hcpcs_cd").alias("unique_procedures"),
        _sum("S").alias("sS"),
        _sum("B").alias("sB"),
        _avg("B").alias("aB"),
        F.max("year").alias("most_recent_year"),
    )
    return g.select(
        F.col("rndrng_npi").alias("provider_id"),
        "record_count",
        "unique_procedures",
        round_to_long("sS").alias("total_services_rendered"),
        round_to_long("sB").alias("total_unique_beneficiaries"),
        r2d("aB").alias("avg_beneficiaries_per_procedure"),
        r2(safe_div(number("sS"), number("sB"))).alias("services_per_beneficiary"),
        "most_recent_year",
    ).orderBy(F.desc_nulls_last("total_services_rendered"), "provider_id")


def provider_revenue_performance(claims: DataFrame) -> DataFrame:
    df = _measures(
        claims.where(F.col("rndrng_npi").isNotNull() & F.col("avg_mdcr_pymt_amt").isNotNull()), "rndrng_npi", "hcpcs_cd", "year"
    )
    g = df.groupBy("rndrng_npi").agg(
        F.count_distinct("hcpcs_cd").alias("unique_procedures"),
        _sum("S").alias("sS"),
        _sum("B").alias("sB"),
        _sum("C", "S").alias("sCS"),
        _sum("A", "S").alias("sAS"),
        _sum("P", "S").alias("sPS"),
        _avg("P").alias("aP"),
        F.max("year").alias("most_recent_year"),
    )
    return g.select(
        F.col("rndrng_npi").alias("provider_id"),
        "unique_procedures",
        round_to_long("sS").alias("total_services"),
        round_to_long("sB").alias("total_beneficiaries"),
        r2d("sCS").alias("total_submitted_charges"),
        r2d("sAS").alias("total_allowed_amount"),
        r2d("sPS").alias("total_paid"),
        r2d("aP").alias("avg_payment_per_service"),
        "most_recent_year",
    ).orderBy(F.desc_nulls_last("total_paid"), "provider_id")


def provider_service_analysis(claims: DataFrame) -> DataFrame:
    # Few rows share a provider and procedure, so adding up before the shuffle would only fill memory with
    # sums that are wider than the rows.
    keys = ["rndrng_npi", "hcpcs_cd"]
    known = claims.where(F.col("rndrng_npi").isNotNull() & F.col("hcpcs_cd").isNotNull())
    df = _measures(known.select(*keys, "year", *[c for _, c in MEASURE_READERS.values()]).repartition(*keys), *keys, "year")
    g = df.groupBy("rndrng_npi", "hcpcs_cd").agg(
        F.count(F.lit(1)).alias("data_points"),
        _sum("S").alias("sS"),
        _sum("B").alias("sB"),
        _avg("S").alias("aS"),
        _avg("C").alias("aC"),
        _avg("A").alias("aA"),
        _avg("P").alias("aP"),
        F.max("year").alias("most_recent_year"),
    )
    return g.select(
        F.col("rndrng_npi").alias("provider_id"),
        F.col("hcpcs_cd").alias("procedure_code"),
        "data_points",
        round_to_long("sS").alias("total_services"),
        round_to_long("sB").alias("total_patients"),
        r2d("aS").alias("avg_services_per_year"),
        r2d("aC").alias("avg_submitted_charge"),
        r2d("aA").alias("avg_allowed_amount"),
        r2d("aP").alias("avg_paid_amount"),
        "most_recent_year",
    ).orderBy(F.desc_nulls_last("total_services"), "provider_id", "procedure_code")


def top_procedures_by_volume(claims: DataFrame) -> DataFrame:
    df = _measures(claims.where(F.col("hcpcs_cd").isNotNull()), "rndrng_npi", "hcpcs_cd", "year")
    g = df.groupBy("hcpcs_cd").agg(
        F.count_distinct("rndrng_npi").alias("provider_count"),
        _sum("S").alias("sS"),
        _sum("B").alias("sB"),
        _avg("P").alias("aP"),
        _sum("P", "S").alias("sPS"),
        F.max("year").alias("most_recent_year"),
    )
    return g.select(
        F.col("hcpcs_cd").alias("procedure_code"),
        "provider_count",
        round_to_long("sS").alias("total_services_nationwide"),
        round_to_long("sB").alias("total_patients_nationwide"),
        r2(safe_div(number("sS"), "provider_count")).alias("avg_services_per_provider"),
        r2d("aP").alias("avg_payment_per_service"),
        r2d("sPS").alias("total_paid_nationwide"),
        "most_recent_year",
    ).orderBy(F.desc_nulls_last("total_services_nationwide"), "procedure_code")


def procedure_cost_efficiency(claims: DataFrame) -> DataFrame:
    df = _measures(claims, "rndrng_npi", "hcpcs_cd").where(F.col("hcpcs_cd").isNotNull() & (F.col("dC") > 0))
    g = df.groupBy("hcpcs_cd").agg(
        F.count_distinct("rndrng_npi").alias("providers_offering_service"),
        _avg("C").alias("aC"),
        _avg("A").alias("aA"),
        _avg("P").alias("aP"),
        aggregated(F.min, F.col("P"), F.col("dP")).alias("minP"),
        aggregated(F.max, F.col("P"), F.col("dP")).alias("maxP"),
    )
    return g.select(
        F.col("hcpcs_cd").alias("procedure_code"),
        "providers_offering_service",
        r2d("aC").alias("avg_submitted_charge_nationwide"),
        r2d("aA").alias("avg_allowed_amount_nationwide"),
        r2d("aP").alias("avg_paid_amount_nationwide"),
        r2(safe_div(F.lit(100.0) * number("aP"), number("aC"))).alias("payment_to_submitted_ratio_pct"),
        r2(safe_div(F.lit(100.0) * number("aA"), number("aC"))).alias("allowed_to_submitted_ratio_pct"),
        r2d("minP").alias("min_payment"),
        r2d("maxP").alias("max_payment"),
    ).orderBy("procedure_code")


def provider_charge_accuracy(claims: DataFrame) -> DataFrame:
    df = _measures(claims.where(F.col("rndrng_npi").isNotNull()), "rndrng_npi", "year")
    g = df.groupBy("rndrng_npi").agg(
        F.count(F.lit(1)).alias("record_count"),
        _avg("C").alias("aC"),
        _avg("A").alias("aA"),
        _avg("P").alias("aP"),
        F.max("year").alias("most_recent_year"),
    )
    x = safe_div(F.lit(100.0) * number("aP"), number("aC"))
    return (
        g.withColumn("x", x)
        .select(
            F.col("rndrng_npi").alias("provider_id"),
            "record_count",
            r2d("aC").alias("avg_submitted_per_service"),
            r2d("aA").alias("avg_allowed_per_service"),
            r2d("aP").alias("avg_paid_per_service"),
            r2("x").alias("payment_accuracy_ratio_pct"),
            tier("x", ACCURACY_TIERS, ACCURACY_DEFAULT).alias("accuracy_rating"),
            "most_recent_year",
        )
        .orderBy(F.desc_nulls_last("payment_accuracy_ratio_pct"), "provider_id")
    )


def beneficiary_concentration_analysis(claims: DataFrame) -> DataFrame:
    df = _measures(claims.where(F.col("rndrng_npi").isNotNull()), "rndrng_npi", "year")
    g = df.groupBy("rndrng_npi").agg(
        _sum("S").alias("sS"), _sum("B").alias("sB"), F.max("year").alias("most_recent_year")
    )
    return (
        g.withColumn("x", safe_div(number("sS"), number("sB")))
        .select(
            F.col("rndrng_npi").alias("provider_id"),
            round_to_long("sS").alias("total_services"),
            round_to_long("sB").alias("total_beneficiaries"),
            r2("x").alias("services_per_beneficiary"),
            tier("x", CONCENTRATION_TIERS, CONCENTRATION_DEFAULT).alias("concentration_level"),
            "most_recent_year",
        )
        .orderBy(F.desc_nulls_last("services_per_beneficiary"), "provider_id")
    )


def yoy_provider_trends(claims: DataFrame) -> DataFrame:
    df = _measures(claims.where(F.col("rndrng_npi").isNotNull()), "rndrng_npi", "hcpcs_cd", "year")
    g = df.groupBy("rndrng_npi", "year").agg(
        F.count_distinct("hcpcs_cd").alias("unique_procedures"),
        _sum("S").alias("sS"),
        _sum("B").alias("sB"),
        _sum("P", "S").alias("sPS"),
        _avg("P").alias("aP"),
    )
    return g.select(
        F.col("rndrng_npi").alias("provider_id"),
        "year",
        "unique_procedures",
        round_to_long("sS").alias("annual_services"),
        round_to_long("sB").alias("annual_beneficiaries"),
        r2d("sPS").alias("annual_revenue"),
        r2d("aP").alias("avg_payment_per_service"),
    ).orderBy("provider_id", F.desc_nulls_last("year"))


def yoy_procedure_trends(claims: DataFrame) -> DataFrame:
    df = _measures(claims.where(F.col("hcpcs_cd").isNotNull()), "rndrng_npi", "hcpcs_cd", "year")
    g = df.groupBy("hcpcs_cd", "year").agg(
        F.count_distinct("rndrng_npi").alias("providers_offering"),
        _sum("S").alias("sS"),
        _sum("B").alias("sB"),
        _avg("P").alias("aP"),
        _sum("P", "S").alias("sPS"),
    )
    return g.select(
        F.col("hcpcs_cd").alias("procedure_code"),
        "year",
        "providers_offering",
        round_to_long("sS").alias("annual_services_nationwide"),
        round_to_long("sB").alias("annual_patients_nationwide"),
        r2d("aP").alias("avg_payment_per_service"),
        r2d("sPS").alias("total_paid_nationwide"),
    ).orderBy("procedure_code", F.desc_nulls_last("year"))


def executive_kpi_summary_public_api(claims: DataFrame) -> DataFrame:
    df = _measures(claims, "rndrng_npi", "hcpcs_cd", "year")
    g = df.agg(
        F.max("year").alias("data_year"),
        F.count_distinct("rndrng_npi").alias("total_providers"),
        F.count_distinct("hcpcs_cd").alias("unique_procedures"),
        _sum("S").alias("sS"),
        _sum("B").alias("sB"),
        _sum("C", "S").alias("sCS"),
        _sum("A", "S").alias("sAS"),
        _sum("P", "S").alias("sPS"),
    )
    return g.select(
        "data_year",
        "total_providers",
        "unique_procedures",
        round_to_long("sS").alias("total_services_rendered"),
        round_to_long("sB").alias("total_beneficiaries_served"),
        r2d("sCS").alias("total_submitted_charges"),
        r2d("sAS").alias("total_allowed_charges"),
        r2d("sPS").alias("total_paid"),
        r2(safe_div(F.lit(100.0) * number("sPS"), number("sCS"))).alias("overall_payment_ratio_pct"),
        r2(safe_div(number("sS"), number("sB"))).alias("avg_services_per_beneficiary"),
    )


def provider_revenue_percentiles(claims: DataFrame) -> DataFrame:
    df = _measures(claims.where(F.col("rndrng_npi").isNotNull()), "rndrng_npi")
    agg = df.groupBy("rndrng_npi").agg(_sum("P", "S").alias("m"), _sum("S").alias("sS"))
    agg = agg.withColumns({"total": F.col("m"), "m": number("m")})
    share = share_of_total(agg, "m")
    g = percent_rank_column(agg, "m", "revenue_percentile")
    return g.select(
        F.col("rndrng_npi").alias("provider_id"),
        r2d("total").alias("provider_total_paid"),
        r2(share).alias("pct_of_total_paid"),
        round_to_long("sS").alias("provider_service_count"),
        "revenue_percentile",
        tier("revenue_percentile", REVENUE_TIERS, REVENUE_DEFAULT).alias("performance_tier"),
    ).orderBy(F.desc_nulls_last("provider_total_paid"), "provider_id")


def procedure_volume_percentiles(claims: DataFrame) -> DataFrame:
    df = _measures(claims.where(F.col("hcpcs_cd").isNotNull()), "rndrng_npi", "hcpcs_cd")
    agg = df.groupBy("hcpcs_cd").agg(_sum("S").alias("m"), F.count_distinct("rndrng_npi").alias("provider_count"))
    agg = agg.withColumns({"total": F.col("m"), "m": number("m")})
    share = share_of_total(agg, "m")
    g = percent_rank_column(agg, "m", "volume_percentile")
    return g.select(
        F.col("hcpcs_cd").alias("procedure_code"),
        round_to_long("total").alias("procedure_volume"),
        r2(share).alias("pct_of_total_volume"),
        "provider_count",
        "volume_percentile",
        tier("volume_percentile", VOLUME_TIERS, VOLUME_DEFAULT).alias("volume_tier"),
    ).orderBy(F.desc_nulls_last("procedure_volume"), "procedure_code")


def data_quality_overview(claims: DataFrame) -> DataFrame:
    g = claims.groupBy("year").agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct("rndrng_npi").alias("unique_providers"),
        F.count_distinct("hcpcs_cd").alias("unique_procedures"),
        F.count("rndrng_npi").alias("records_with_provider"),
        F.count("hcpcs_cd").alias("records_with_procedure"),
        F.count("tot_srvcs").alias("records_with_services"),
        F.count("tot_benes").alias("records_with_beneficiaries"),
        F.count("avg_mdcr_pymt_amt").alias("records_with_payment"),
    )
    return g.select(
        "*",
        r2(F.lit(100.0) * F.col("records_with_provider") / F.col("total_records")).alias("provider_completeness_pct"),
        r2(F.lit(100.0) * F.col("records_with_payment") / F.col("total_records")).alias("payment_completeness_pct"),
    ).orderBy(F.desc_nulls_last("year"))


def provider_yoy_change(claims: DataFrame) -> DataFrame:
    """Per provider and data year: services and paid amount (exact sums), and their change
    in percent against the provider's previous active year (NULL without one, or when that
    year's value is 0). One window per provider over its yearly rows."""
    from pyspark.sql.window import Window

    df = _measures(claims.where(F.col("rndrng_npi").isNotNull() & F.col("year").isNotNull()), "rndrng_npi", "year")
    g = df.groupBy("rndrng_npi", "year").agg(
        number(_sum("S")).alias("services"),
        _sum("P", "S").alias("paid_exact"),
    ).withColumn("paid", number("paid_exact"))
    w = Window.partitionBy("rndrng_npi").orderBy("year")

    def change(c: str):
        prev = F.lag(c).over(w)
        return r2(F.try_divide(F.lit(100.0) * (F.col(c) - prev), F.nullif(prev, F.lit(0.0))))

    return g.select(
        F.col("rndrng_npi").alias("provider_id"),
        "year",
        "services",
        r2d("paid_exact").alias("paid"),
        F.lag("year").over(w).alias("previous_year"),
        change("services").alias("services_change_pct"),
        change("paid").alias("paid_change_pct"),
    ).orderBy("provider_id", "year")


def provider_procedure_mix_shift(claims: DataFrame) -> DataFrame:
    """Per provider and active year with an earlier active year: the procedure whose share of
    the provider's services moved most against that previous year (a procedure missing in
    one of the two years has share 0 there). Ties go to the smaller procedure code.

    Shares come from exact service sums per (provider, year, procedure); the two years are
    lined up by a full outer join on (provider, year, procedure), and the top procedure per
    provider and year is a rank filter that Spark limits before the shuffle.
    """
    from pyspark.sql.window import Window

    df = _measures(
        claims.where(F.col("rndrng_npi").isNotNull() & F.col("hcpcs_cd").isNotNull() & F.col("year").isNotNull()),
        "rndrng_npi",
        "hcpcs_cd",
        "year",
    )
    g = df.groupBy("rndrng_npi", "year", "hcpcs_cd").agg(_sum("S").alias("s"))
    per_year = Window.partitionBy("rndrng_npi", "year")
    wide = F.when(F.bool_or(F.col("s.wide").isNotNull()).over(per_year), F.sum(number("s")).over(per_year))
    total = F.coalesce(wide, F.sum("s.exact").over(per_year).cast("double"))
    shares = g.select(
        "rndrng_npi",
        "year",
        "hcpcs_cd",
        F.try_divide(number("s"), total).alias("share"),
    )
    years = g.select("rndrng_npi", "year").distinct()
    years = years.withColumn("prev_year", F.lag("year").over(Window.partitionBy("rndrng_npi").orderBy("year")))
    years = years.where(F.col("prev_year").isNotNull())
    cur = shares.join(years, ["rndrng_npi", "year"])
    prev = shares.select(
        "rndrng_npi", F.col("year").alias("prev_year"), "hcpcs_cd", F.col("share").alias("prev_share")
    ).join(years, ["rndrng_npi", "prev_year"])
    both = cur.join(prev, ["rndrng_npi", "year", "prev_year", "hcpcs_cd"], "full_outer").select(
        "rndrng_npi",
        "year",
        "prev_year",
        "hcpcs_cd",
        F.coalesce("share", F.lit(0.0)).alias("share"),
        F.coalesce("prev_share", F.lit(0.0)).alias("prev_share"),
    )
    shift = F.col("share") - F.col("prev_share")
    top = Window.partitionBy("rndrng_npi", "year").orderBy(F.desc(F.abs(shift)), "hcpcs_cd")
    best = both.withColumn("_rank", F.row_number().over(top)).where(F.col("_rank") == 1)
    return best.select(
        F.col("rndrng_npi").alias("provider_id"),
        "year",
        F.col("prev_year").alias("previous_year"),
        F.col("hcpcs_cd").alias("procedure_code"),
        r2(F.lit(100.0) * F.col("prev_share")).alias("previous_share_pct"),
        r2(F.lit(100.0) * F.col("share")).alias("share_pct"),
        r2(F.lit(100.0) * shift).alias("shift_pct"),
    ).orderBy("provider_id", "year")


# The thirteen views by name, in catalog order.
KPI_VIEWS = {
    "provider_service_volume": provider_service_volume,
    "provider_revenue_performance": provider_revenue_performance,
    "provider_service_analysis": provider_service_analysis,
    "top_procedures_by_volume": top_procedures_by_volume,
    "procedure_cost_efficiency": procedure_cost_efficiency,
    "provider_charge_accuracy": provider_charge_accuracy,
    "beneficiary_concentration_analysis": beneficiary_concentration_analysis,
    "yoy_provider_trends": yoy_provider_trends,
    "yoy_procedure_trends": yoy_procedure_trends,
    "executive_kpi_summary_public_api": executive_kpi_summary_public_api,
    "provider_revenue_percentiles": provider_revenue_percentiles,
    "procedure_volume_percentiles": procedure_volume_percentiles,
    "data_quality_overview": data_quality_overview,
}
