"""Properties: the quality rules against a plain-Python statement of them on generated rows,
upsert laws on generated keys, and results that do not depend on partitioning."""

from __future__ import annotations

import decimal
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.operators.merge import upsert
from carelake.operators.quality import quality_flags
from carelake.plans import claims_jobs

NUMBER = st.from_regex(r"\A[+-]?[0-9]{1,12}(\.[0-9]{1,8})?\Z")
TEXT = st.one_of(NUMBER, st.sampled_from(["*", "N/A", "abc", "", " "]), st.none())
ROW = st.tuples(st.sampled_from(["1", "", None]), st.sampled_from(["X", "", None]), TEXT, TEXT, TEXT, TEXT, TEXT)
COLUMNS = ["rndrng_npi", "hcpcs_cd", "tot_benes", "tot_srvcs", "avg_sbmtd_chrg", "avg_mdcr_alowd_amt", "avg_mdcr_pymt_amt"]


def _null(v):
    return None if v is None or v == "" else v


def _money(v):
    v = _null(v)
    if v is None:
        return None
    try:
        d = decimal.Decimal(v.strip()).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
    except (decimal.InvalidOperation, ValueError):
        return None
    return d if abs(d) < decimal.Decimal("1e10") else None


def _count(v):
    v = _null(v)
    if v is None:
        return None
    try:
        x = float(v)
    except ValueError:
        return None
    return math.trunc(x) if math.isfinite(x) else None


def _lt(a, b):
    return a is not None and b is not None and a < b


def expected_flags(row) -> str:
    npi, code, benes, srvcs, c, a, p = (_null(v) if i < 2 else v for i, v in enumerate(row))
    null = npi is None or code is None or _null(benes) is None or _null(c) is None
    mc, ma, mp = _money(c), _money(a), _money(p)
    order = _lt(mc, ma) or _lt(ma, mp)
    b, s = _count(benes), _count(srvcs)
    benef = b is not None and s is not None and b > s
    neg = any(m is not None and m < 0 for m in (mc, ma, mp))
    return "".join("1" if f else "0" for f in (null, order, benef, neg))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=40))
def test_rules_match_their_statement(spark, rows):
    schema = T.StructType([T.StructField("i", T.IntegerType())] + [T.StructField(c, T.StringType()) for c in COLUMNS])
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], schema)
    blanked = df.select("i", *[F.nullif(F.col(c), F.lit("")).alias(c) for c in COLUMNS])
    got = {
        r["i"]: "".join(str(r[f]) for f in ("critical_null_violation", "financial_order_violation",
                                             "beneficiary_logic_violation", "negative_value_violation"))
        for r in quality_flags(blanked).collect()
    }
    assert got == {i: expected_flags(r) for i, r in enumerate(rows)}


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.dictionaries(st.integers(0, 30), st.text("abc", max_size=3), max_size=15),
    st.dictionaries(st.integers(0, 30), st.text("xyz", max_size=3), max_size=15),
)
def test_upsert_laws(spark, target, source):
    schema = "k int, v string"
    t = spark.createDataFrame(list(target.items()), schema)
    s = spark.createDataFrame(list(source.items()), schema)
    once = upsert(t, s, ["k"])
    twice = upsert(once, s, ["k"])
    want = {**target, **source}
    assert dict((r["k"], r["v"]) for r in once.collect()) == want
    assert sorted(tuple(r) for r in twice.collect()) == sorted(want.items())


def test_views_do_not_depend_on_partitioning(spark, small):
    from carelake.operators import kpis
    from carelake.operators.staging import claims_view

    raw = spark.read.parquet(f"{small}/provider_claims.parquet")
    one = kpis.provider_revenue_performance(claims_view(raw.coalesce(1))).collect()
    many = kpis.provider_revenue_performance(claims_view(raw.repartition(7, F.rand(3)))).collect()
    assert one == many
    base = claims_jobs.provider_revenue_percentiles(spark, small).collect()
    assert sorted(base) == sorted(kpis.provider_revenue_percentiles(claims_view(raw.repartition(5))).collect())
