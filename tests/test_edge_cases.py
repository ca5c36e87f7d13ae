"""Small literal tables for each rule, threshold and decision of the claims operators."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions.columns import as_double, as_truncated_count, is_plain_number, key_hash, path_year, r2, round_to_long
from carelake.operators.dashboard import dash_beneficiary_histogram, dash_cards
from carelake.operators.dedup import dedup_latest
from carelake.operators.kpis import procedure_cost_efficiency, provider_charge_accuracy, provider_revenue_performance
from carelake.operators.merge import apply_changes, upsert
from carelake.operators.quality import (
    QualityGateError,
    quality_flags,
    quality_gate,
    quality_metrics,
    score_status,
)
from carelake.operators.schema_evolution import wider_type

EDGE_COLUMNS = ["rndrng_npi", "hcpcs_cd", "tot_benes", "tot_srvcs", "avg_sbmtd_chrg", "avg_mdcr_alowd_amt", "avg_mdcr_pymt_amt"]

# (case, npi, code, benes, services, charge, allowed, paid, expected flags in rule order)
EDGE_ROWS = [
    ("clean", "1", "X", "10", "20", "100", "80", "60", "0000"),
    ("no provider", None, "X", "10", "20", "100", "80", "60", "1000"),
    ("no procedure", "1", None, "10", "20", "100", "80", "60", "1000"),
    ("no beneficiaries", "1", "X", None, "20", "100", "80", "60", "1000"),
    ("no charge", "1", "X", "10", "20", None, "80", "60", "1000"),
    ("charge below allowed", "1", "X", "10", "20", "70", "80", "60", "0100"),
    ("allowed below paid", "1", "X", "10", "20", "100", "50", "60", "0100"),
    ("too many beneficiaries", "1", "X", "21", "20", "100", "80", "60", "0010"),
    ("negative payment", "1", "X", "10", "20", "100", "80", "-1", "0001"),
    ("all equal", "1", "X", "20", "20", "50", "50", "50", "0000"),
    ("counts truncate to equal", "1", "X", "12.9", "12.1", "100", "80", "60", "0000"),
    ("fractional services still compare", "1", "X", "13", "12.7", "100", "80", "60", "0010"),
    ("money rounds to equal", "1", "X", "10", "20", "10.001", "10.004", "5", "0000"),
    ("negative rounds to zero", "1", "X", "10", "20", "100", "80", "-0.004", "0000"),
    ("unparseable charge", "1", "X", "10", "20", "abc", "80", "60", "0000"),
    ("no services", "1", "X", "10", None, "100", "80", "60", "0000"),
    ("decimal overflow", "1", "X", "10", "20", "100", "99999999999", "60", "0000"),
    ("breaks every rule", None, "X", "21", "20", "-5", "80", "60", "1111"),
]

FLAGS = ["critical_null_violation", "financial_order_violation", "beneficiary_logic_violation", "negative_value_violation"]


@pytest.fixture(scope="module")
def edge_flags(spark):
    schema = T.StructType([T.StructField("case", T.StringType())] + [T.StructField(c, T.StringType()) for c in EDGE_COLUMNS])
    df = spark.createDataFrame([r[:-1] for r in EDGE_ROWS], schema)
    return quality_flags(df)


def test_each_edge_row_gets_its_flags(edge_flags):
    got = {r["case"]: "".join(str(r[f]) for f in FLAGS) for r in edge_flags.collect()}
    assert got == {r[0]: r[-1] for r in EDGE_ROWS}


def test_edge_metrics(edge_flags):
    m = quality_metrics(edge_flags).first()
    assert (m["total_records"], m["records_passed"], m["records_failed"]) == (18, 8, 10)
    assert (m["null_violations"], m["financial_violations"], m["beneficiary_violations"], m["negative_violations"]) == (5, 3, 3, 2)
    assert m["quality_score"] == 44.44 and m["status"] == "FAILED" and m["gate_open"] is False


def test_empty_batch_fails_with_zero_counts(spark, edge_flags):
    m = quality_metrics(edge_flags.where(F.lit(False))).first()
    assert m["total_records"] == 0 and m["records_passed"] == 0 and m["quality_score"] == 0.0
    assert m["status"] == "FAILED" and m["gate_open"] is False


@pytest.mark.parametrize("score,status", [(95.0, "PASSED"), (94.999, "WARNING"), (80.0, "WARNING"), (79.999, "FAILED")])
def test_status_uses_the_unrounded_score(spark, score, status):
    # total 100000 rows with passed = score * 1000 gives exactly that score
    row = spark.range(1).select(
        score_status(F.lit(100000), F.lit(int(round(score * 1000))))["status"].alias("s")
    ).first()
    assert row["s"] == status


def test_gate_raises_only_below_eighty():
    quality_gate("WARNING", 80.0)
    with pytest.raises(QualityGateError):
        quality_gate("FAILED", 79.999)


def test_path_year(spark):
    rows = spark.createDataFrame(
        [("raw/public-api/year=2020/data.csv",), ("raw/public-api/manual-upload/x.csv",), ("raw/Year=2019/data.csv",)],
        "p string",
    ).select(path_year("p").alias("y")).collect()
    assert [r["y"] for r in rows] == [2020, None, None]


def test_key_hash_skips_nulls_with_their_separator(spark):
    rows = spark.createDataFrame([("a", None, "b"), ("a", "b", None)], "x string, y string, z string")
    got = {r["h"] for r in rows.select(key_hash(["x", "y", "z"]).alias("h")).collect()}
    assert got == {"d0726241020676b14aa6298ce6a18b21"}


def test_dedup_ties(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (1, 2, "c")], "k int, t int, v string")
    keep = dedup_latest(df, ["k"], [F.desc("t")], ties="keep")
    one = dedup_latest(df, ["k"], [F.desc("t")], ties="one", tiebreak=[F.asc("v")])
    assert keep.count() == 2
    assert [r["v"] for r in one.collect()] == ["b"]


def test_upsert_replaces_matches_and_keeps_the_rest(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    source = spark.createDataFrame([(2, "c"), (3, "d")], "k int, v string")
    got = sorted((r["k"], r["v"]) for r in upsert(target, source, ["k"]).collect())
    assert got == [(1, "a"), (2, "c"), (3, "d")]
    again = sorted((r["k"], r["v"]) for r in upsert(upsert(target, source, ["k"]), source, ["k"]).collect())
    assert again == got


def test_tier_uses_the_unrounded_ratio(spark):
    # charge 100 and paid 94.996 give a ratio that rounds to 95.0 but is below 95
    claims = spark.createDataFrame(
        [("1", "100", "90", "94.996", None, None), ("2", "0", "0", "5", None, None)],
        "rndrng_npi string, avg_sbmtd_chrg string, avg_mdcr_alowd_amt string, avg_mdcr_pymt_amt string, "
        "tot_srvcs string, tot_benes string",
    ).withColumn("year", F.lit(2020))
    got = {r["provider_id"]: r for r in provider_charge_accuracy(claims).collect()}
    assert got["1"]["payment_accuracy_ratio_pct"] == 95.0 and got["1"]["accuracy_rating"] == "Good"
    assert got["2"]["payment_accuracy_ratio_pct"] is None and got["2"]["accuracy_rating"] == "Poor"


def test_rounding_is_half_away_from_zero(spark):
    row = spark.range(1).select(
        r2(F.lit(2.675)).alias("a"), r2(F.lit(-1.005)).alias("b"), round_to_long(F.lit(2.5)).alias("c"),
        round_to_long(F.lit(-2.5)).alias("d"),
    ).first()
    assert row["c"] == 3 and row["d"] == -3


def test_late_change_cannot_revive_a_deleted_claim(spark):
    ts = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    changes = spark.createDataFrame(
        [(1, 10, "I", ts), (1, 30, "D", ts), (1, 20, "U", ts), (2, 5, None, ts)],
        "claim_id long, change_seq long, op string, commit_ts timestamp",
    )
    got = sorted(r["claim_id"] for r in apply_changes(changes).collect())
    assert got == [2]


def test_measures_beyond_the_exact_decimals_still_count(spark):
    rows = [("1", "X", "10", "2", "20000000000", "20000000000", "20000000000"), ("1", "Y", "10", "2", "3", "3", "3"), ("2", "Y", "1", "5e12", "1", "1", "1")]
    claims = spark.createDataFrame(rows, EDGE_COLUMNS).withColumn("year", F.lit(2020))
    revenue = {r.provider_id: r for r in provider_revenue_performance(claims).collect()}
    assert revenue["1"].total_paid == 40_000_000_006
    assert revenue["1"].avg_payment_per_service == 10_000_000_001.5
    assert revenue["2"].total_services == 5_000_000_000_000
    prices = {r.procedure_code: r for r in procedure_cost_efficiency(claims).collect()}
    assert (prices["X"].min_payment, prices["X"].max_payment) == (2e10, 2e10)
    cards = dash_cards(claims).first()
    assert (cards.total_services, cards.sum_avg_payment) == (5_000_000_000_004, 20_000_000_004)


@pytest.mark.parametrize("text", ["NaN", "Infinity", "12d", "12\n", "1,000", ""])
def test_text_that_is_no_number_is_never_read_as_one(spark, text):
    row = spark.createDataFrame([(text,)], "v string").select(as_double("v").alias("d"), is_plain_number("v").alias("plain"), as_truncated_count("v").alias("n")).first()
    assert (row.d, row.plain, row.n) == (None, False, None)


def test_a_histogram_skips_text_that_is_no_number(spark):
    claims = spark.createDataFrame([("1",), ("NaN",), ("11",), ("12d",)], "tot_benes string")
    assert [r.row_count for r in dash_beneficiary_histogram(claims).collect()] == [1, *[0] * 8, 1]


def test_whole_numbers_and_decimals_widen_without_loss():
    assert wider_type(T.LongType(), T.DecimalType(12, 2)) == T.DecimalType(21, 2)
