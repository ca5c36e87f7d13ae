"""The queries behind the claims dashboard: cards, top-k charts, scatters, a table and histograms.

Top-k charts sort and limit in one step (``TakeOrderedAndProject``: each task keeps its own
k best rows, so only k rows per task move). Histograms read the value range as scalar
subqueries and count rows per bin in one grouped aggregate; empty bins come from a
ten-row range joined on the bin number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.columns import aggregated, as_double, as_exact_count, as_exact_money, number

# Sums and means are taken over exact decimals and converted to double once, so the
# unrounded values do not depend on summation order (or on the engine that computes them).


Measure = tuple[Column, Column]  # exact, and as double


def S() -> Measure:
    return as_exact_count("tot_srvcs"), as_double("tot_srvcs")


def B() -> Measure:
    return as_exact_count("tot_benes"), as_double("tot_benes")


def C() -> Measure:
    return as_exact_money("avg_sbmtd_chrg"), as_double("avg_sbmtd_chrg")


def P() -> Measure:
    return as_exact_money("avg_mdcr_pymt_amt"), as_double("avg_mdcr_pymt_amt")


def total(measure: Measure) -> Column:
    """Exact sum as double; NULL when there is no value."""
    return number(aggregated(F.sum, *measure))


def mean(measure: Measure) -> Column:
    """Exact sum as double divided by the count of values; NULL when there is no value."""
    return F.try_divide(total(measure), F.nullif(F.count(measure[1]), F.lit(0)))


def top_k(df: DataFrame, by: str, measure: Column, name: str, k: int | None = 20, out_key: str | None = None) -> DataFrame:
    """Groups ranked by ``measure`` descending (NULLs last), then key ascending (NULL last)."""
    g = df.groupBy(by).agg(measure.alias(name))
    out_key = out_key or by
    g = g.select(F.col(by).alias(out_key), name).orderBy(F.desc_nulls_last(name), F.asc_nulls_last(out_key))
    return g if k is None else g.limit(k)


def dash_cards(claims: DataFrame) -> DataFrame:
    """One row of card values: totals, distinct counts and plain (unweighted) payment and charge sums."""
    return claims.agg(
        total(S()).alias("total_services"),
        F.count_distinct("rndrng_npi").alias("unique_providers"),
        F.count_distinct("hcpcs_cd").alias("unique_procedures"),
        mean(P()).alias("avg_payment"),
        total(P()).alias("sum_avg_payment"),
        total(B()).alias("total_beneficiaries"),
        total(C()).alias("sum_avg_charge"),
    )


def dash_top_providers_by_services(claims: DataFrame, k: int | None = 20) -> DataFrame:
    return top_k(claims, "rndrng_npi", total(S()), "total_services", k, "provider_id")


def dash_top_procedures(claims: DataFrame, k: int | None = 20) -> DataFrame:
    return top_k(claims, "hcpcs_cd", total(S()), "total_services", k, "procedure_code")


def dash_top_providers_by_avg_payment(claims: DataFrame, k: int | None = 20) -> DataFrame:
    return top_k(claims, "rndrng_npi", mean(P()), "avg_payment", k, "provider_id")


def dash_top_providers_by_payment_sum(claims: DataFrame, k: int | None = 20) -> DataFrame:
    return top_k(claims, "rndrng_npi", total(P()), "sum_avg_payment", k, "provider_id")


def dash_provider_procedure_table(claims: DataFrame) -> DataFrame:
    g = claims.groupBy("rndrng_npi", "hcpcs_cd").agg(
        total(S()).alias("total_services"),
        total(B()).alias("total_beneficiaries"),
        mean(C()).alias("avg_charge"),
        mean(P()).alias("avg_payment"),
    )
    return g.select(
        F.col("rndrng_npi").alias("provider_id"),
        F.col("hcpcs_cd").alias("procedure_code"),
        "total_services",
        "total_beneficiaries",
        "avg_charge",
        "avg_payment",
    ).orderBy(F.desc_nulls_last("total_services"), "provider_id", "procedure_code")


def dash_cost_scatter(claims: DataFrame) -> DataFrame:
    g = claims.groupBy("hcpcs_cd").agg(
        mean(C()).alias("avg_charge"), mean(P()).alias("avg_payment"), F.count_distinct("rndrng_npi").alias("provider_count")
    )
    return g.withColumnRenamed("hcpcs_cd", "procedure_code")


def dash_concentration_scatter(claims: DataFrame) -> DataFrame:
    g = claims.groupBy("rndrng_npi").agg(total(B()).alias("total_beneficiaries"), total(S()).alias("total_services"))
    return g.withColumnRenamed("rndrng_npi", "provider_id")


def histogram(df: DataFrame, value: Column, bins: int = 10) -> DataFrame:
    """Equal-width bins over [min, max]; the maximum falls in the last bin; a single value
    fills bin 0. One row per bin, also for empty bins; no rows when there are no values."""
    spark = df.sparkSession
    v = df.select(value.alias("x")).where(F.col("x").isNotNull())
    stats = v.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    lo = stats.select("lo").scalar()
    hi = stats.select("hi").scalar()
    width = (hi - lo) / F.lit(bins)
    bin_of = F.when(hi == lo, F.lit(0)).otherwise(
        F.least(F.lit(bins - 1), F.floor(F.lit(bins) * (F.col("x") - lo) / (hi - lo)).cast("int"))
    )
    counts = v.groupBy(bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("row_count"))
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin")).where(lo.isNotNull())
    return (
        all_bins.join(F.broadcast(counts), "bin", "left")
        .select(
            "bin",
            (lo + F.col("bin") * width).alias("bin_start"),
            (lo + (F.col("bin") + 1) * width).alias("bin_end"),
            F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        )
        .orderBy("bin")
    )


def dash_beneficiary_histogram(claims: DataFrame, bins: int = 10) -> DataFrame:
    return histogram(claims, as_double("tot_benes"), bins)


def dash_payment_histogram(claims: DataFrame, bins: int = 10) -> DataFrame:
    return histogram(claims, as_double("avg_mdcr_pymt_amt"), bins)
