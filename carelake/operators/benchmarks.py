"""Providers and procedures compared with their peers, and the public claims with the operational database."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carelake.functions.columns import aggregated, as_double, as_exact_count, as_exact_money, number, safe_div

_PAID, _SERVICES = "avg_mdcr_pymt_amt", "tot_srvcs"


def _paid_and_services() -> dict:
    """Exact sums of paid amounts and of services over rows that have both."""
    p, s, dp, ds = as_exact_money(_PAID), as_exact_count(_SERVICES), as_double(_PAID), as_double(_SERVICES)
    return {"paid": aggregated(F.sum, p * s, dp * ds), "services": aggregated(F.sum, F.when(dp.isNotNull(), s), F.when(dp.isNotNull(), ds))}


def _ranked(values: DataFrame, group: list[str], value: str, buckets: int = 256) -> DataFrame:
    """Per group and distinct value: ``n`` rows with it, ``lower`` rows below it.

    A group is cut at quantiles of all values, so a very large one is ranked by many tasks and no
    cut points are kept per group.
    """
    counts = values.groupBy(*group, value).agg(F.count(F.lit(1)).alias("n"))
    probs = [i / buckets for i in range(1, buckets)]
    cuts = values.agg(F.percentile_approx(value, probs, 4 * buckets)).scalar()
    placed = counts.withColumn("cuts", cuts).withColumn("part", F.size(F.filter("cuts", lambda c: c < F.col(value)))).drop("cuts")
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy(*group, "part").agg(F.sum("n").alias("size"))
    offsets = parts.select(*group, "part", F.coalesce(F.sum("size").over(before.partitionBy(*group).orderBy("part")), F.lit(0)).alias("offset"))
    within = F.coalesce(F.sum("n").over(before.partitionBy(*group, "part").orderBy(value)), F.lit(0))
    return placed.withColumn("within", within).join(offsets, [*group, "part"]).select(*group, value, "n", (F.col("offset") + F.col("within")).alias("lower"))


def provider_peer_benchmark(claims: DataFrame) -> DataFrame:
    """Each provider's paid amount per service beside the median of its type and state, and its rank there.

    Type and state come together from the provider's newest row that has both.
    """
    kind, state = F.col("rndrng_prvdr_type"), F.col("rndrng_prvdr_state_abrvtn")
    newest = F.struct(
        F.coalesce(-F.col("year"), F.lit(1)).alias("age"), (-F.unix_micros("file_modified_at")).alias("file_age"), kind.alias("type"), state.alias("state")
    )
    sums = claims.where("rndrng_npi IS NOT NULL").groupBy(F.col("rndrng_npi").alias("provider_id")).agg(
        *[c.alias(k) for k, c in _paid_and_services().items()], F.min(F.when(kind.isNotNull() & state.isNotNull(), newest)).alias("about")
    )
    providers = sums.select(
        "provider_id",
        F.col("about.type").alias("provider_type"),
        F.col("about.state").alias("state"),
        F.round(safe_div(number("paid"), number("services")), 6).alias("paid_per_service"),
    ).checkpoint()  # read several times below
    group = ["provider_type", "state"]
    ranked = _ranked(providers.where("provider_type IS NOT NULL AND paid_per_service IS NOT NULL"), group, "paid_per_service")
    sizes = ranked.groupBy(*group).agg(F.sum("n").alias("peer_count"))
    placed = ranked.join(sizes, group)

    def at(place) -> F.Column:
        return F.max(F.when((F.col("lower") <= place) & (place < F.col("lower") + F.col("n")), F.col("paid_per_service")))

    low, high = F.floor((F.col("peer_count") - 1) / 2), F.floor(F.col("peer_count") / 2)
    medians = placed.groupBy(*group, "peer_count").agg(((at(low) + at(high)) / 2).alias("peer_median"))
    ranks = ranked.select(*group, "paid_per_service", "lower")
    own = F.when(F.col("peer_count") == 1, 0.0).otherwise(F.col("lower") / (F.col("peer_count") - 1))
    return (
        providers.join(medians, group, "left")
        .join(ranks, [*group, "paid_per_service"], "left")
        .select(
            "provider_id",
            *group,
            "paid_per_service",
            F.when(F.col("provider_type").isNotNull(), F.coalesce("peer_count", F.lit(0))).alias("peer_count"),
            "peer_median",
            safe_div(F.col("paid_per_service") * 100, "peer_median").alias("pct_of_median"),
            F.when(F.col("lower").isNotNull(), own).alias("peer_percentile"),
        )
    )


def provider_unified_profile(public: DataFrame, database: DataFrame) -> DataFrame:
    """One row per provider of either source: attributes and payments of the curated claims, claims of the database.

    Both sources are added up per provider before they meet.
    """
    newest = F.struct("year", "file_modified_at", "record_id", "rndrng_prvdr_last_org_name", "rndrng_prvdr_type", "rndrng_prvdr_state_abrvtn")
    left = public.where("rndrng_npi != ''").groupBy(F.col("rndrng_npi").alias("provider_id")).agg(
        F.max(newest).alias("about"), _paid_and_services()["paid"].alias("paid")
    )
    right = database.where("rndrng_npi != ''").groupBy(F.col("rndrng_npi").alias("provider_id")).agg(
        F.count(F.lit(1)).alias("claims"),
        F.sum("billed_amt").cast("decimal(22,2)").alias("db_billed"),
        F.sum("paid_amt").cast("decimal(22,2)").alias("db_paid"),
    )
    return left.join(right, "provider_id", "full").select(
        "provider_id",
        F.col("about").isNotNull().alias("in_public"),
        F.col("claims").isNotNull().alias("in_database"),
        F.col("about.rndrng_prvdr_last_org_name").alias("last_org_name"),
        F.col("about.rndrng_prvdr_type").alias("provider_type"),
        F.col("about.rndrng_prvdr_state_abrvtn").alias("state"),
        F.col("about.year").alias("latest_year"),
        number("paid").alias("public_paid"),
        F.coalesce("claims", F.lit(0)).alias("db_claims"),
        "db_billed",
        "db_paid",
    )


def price_benchmark(public: DataFrame, database: DataFrame) -> DataFrame:
    """What the database pays per unit of a procedure at a place, beside the public average per service."""
    keys = ["procedure_code", "place_of_srvc"]
    paid = database.where("claim_status = 'paid' AND paid_amt IS NOT NULL AND units IS NOT NULL")
    ours = paid.groupBy(F.col("hcpcs_cd").alias("procedure_code"), "place_of_srvc").agg(
        F.count(F.lit(1)).alias("paid_claims"), F.sum(F.col("units").cast("long")).alias("paid_units"), F.sum("paid_amt").cast("double").alias("amount")
    )
    both = as_double(_PAID).isNotNull() & as_double(_SERVICES).isNotNull()
    theirs = public.where(both).groupBy(F.col("hcpcs_cd").alias("procedure_code"), "place_of_srvc").agg(*[c.alias(k) for k, c in _paid_and_services().items()])
    return (
        ours.join(theirs, keys, "left")
        .withColumn("db_paid_per_unit", safe_div("amount", "paid_units"))
        .withColumn("public_services", number("services"))
        .withColumn("public_paid_per_service", safe_div(number("paid"), "public_services"))
        .select(
            *keys, "paid_claims", "paid_units", "db_paid_per_unit", "public_services", "public_paid_per_service",
            safe_div("db_paid_per_unit", "public_paid_per_service").alias("db_to_public_ratio"),
        )
    )
