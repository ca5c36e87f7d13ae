"""Rule-based quality checks: per-row flags, batch metrics, status, gate and the two zones.

A rule is a name and a 0/1 ``Column``; a comparison that evaluates to NULL never flags.
Metrics are one global aggregate (partial aggregation on every task, one row at the end),
so checking a batch costs a single scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.columns import as_money, as_truncated_count, col, is_plain_number, r2
from carelake.schema import CLAIM_MEASURES, QUALITY_FLAG_COLUMNS

PASS_SCORE = 95.0
WARN_SCORE = 80.0


@dataclass(frozen=True)
class Rule:
    name: str
    flag: Column


def _flag(condition: Column) -> Column:
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def rule_not_null(name: str, cols: Sequence[str]) -> Rule:
    """1 when any of ``cols`` is NULL (tested on the raw text, before any cast)."""
    cond = None
    for c in cols:
        cond = col(c).isNull() if cond is None else cond | col(c).isNull()
    return Rule(name, _flag(cond))


def rule_ordered(name: str, cols: Sequence[str], cast=as_money) -> Rule:
    """1 when an adjacent pair is out of descending order (cols[i] < cols[i+1]) after ``cast``."""
    vals = [cast(c) for c in cols]
    cond = None
    for a, b in zip(vals, vals[1:]):
        cond = (a < b) if cond is None else cond | (a < b)
    return Rule(name, _flag(cond))


def rule_at_most(name: str, left: str, right: str, cast=as_truncated_count) -> Rule:
    """1 when ``left`` exceeds ``right`` after ``cast``."""
    return Rule(name, _flag(cast(left) > cast(right)))


def rule_non_negative(name: str, cols: Sequence[str], cast=as_money) -> Rule:
    """1 when any of ``cols`` is below zero after ``cast``."""
    cond = None
    for c in cols:
        cond = (cast(c) < 0) if cond is None else cond | (cast(c) < 0)
    return Rule(name, _flag(cond))


def rule_castable(name: str, cols: Sequence[str]) -> Rule:
    """1 when any of ``cols`` holds non-empty text that is not a plain decimal number."""
    return Rule(name, _flag(uncastable_count(cols) > 0))


def rule_between(name: str, c: str, lo, hi) -> Rule:
    """1 when ``c`` is NULL or outside [lo, hi]."""
    v = col(c)
    return Rule(name, _flag(v.isNull() | ~v.between(lo, hi)))


def uncastable_count(cols: Sequence[str]) -> Column:
    """How many of ``cols`` are non-NULL, non-empty text that is not a plain decimal number."""
    total = None
    for c in cols:
        bad = F.when(col(c).isNotNull() & (col(c) != "") & ~is_plain_number(c), 1).otherwise(0)
        total = bad if total is None else total + bad
    return total


def claim_rules() -> list[Rule]:
    """The four rules of the API claims check, in reporting order."""
    return [
        rule_not_null("critical_null_violation", ["rndrng_npi", "hcpcs_cd", "tot_benes", "avg_sbmtd_chrg"]),
        rule_ordered("financial_order_violation", ["avg_sbmtd_chrg", "avg_mdcr_alowd_amt", "avg_mdcr_pymt_amt"]),
        rule_at_most("beneficiary_logic_violation", "tot_benes", "tot_srvcs"),
        rule_non_negative("negative_value_violation", ["avg_sbmtd_chrg", "avg_mdcr_alowd_amt", "avg_mdcr_pymt_amt"]),
    ]


def quality_flags(df: DataFrame, rules: Sequence[Rule] | None = None, pass_col: str = "quality_pass") -> DataFrame:
    """Adds one 0/1 column per rule and ``pass_col`` = 1 when every flag is 0 (1 with no rules)."""
    rules = claim_rules() if rules is None else list(rules)
    flagged = df.withColumns({r.name: r.flag for r in rules})
    if not rules:
        return flagged.withColumn(pass_col, F.lit(1))
    all_clear = None
    for r in rules:
        all_clear = (F.col(r.name) == 0) if all_clear is None else all_clear & (F.col(r.name) == 0)
    return flagged.withColumn(pass_col, _flag(all_clear))


def metric_columns(flag_cols: Sequence[str] = QUALITY_FLAG_COLUMNS, pass_col: str = "quality_pass") -> list[Column]:
    """Aggregate expressions of the batch metrics (usable in ``agg`` or ``observe``)."""
    short = {
        "critical_null_violation": "null_violations",
        "financial_order_violation": "financial_violations",
        "beneficiary_logic_violation": "beneficiary_violations",
        "negative_value_violation": "negative_violations",
    }
    exprs = [
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(F.col(pass_col) == 1).alias("records_passed"),
    ]
    exprs += [F.count_if(F.col(f) == 1).alias(short.get(f, f)) for f in flag_cols]
    return exprs


def score_status(total: Column, passed: Column) -> dict[str, Column]:
    """Score (unrounded and rounded to 2 places) and status from the unrounded score."""
    score = F.when(total > 0, F.lit(100.0) * passed / total).otherwise(F.lit(0.0))
    status = F.when(score >= PASS_SCORE, "PASSED").when(score >= WARN_SCORE, "WARNING").otherwise("FAILED")
    return {"score": score, "quality_score": r2(score), "status": status}


def with_status(metrics: DataFrame) -> DataFrame:
    """Adds records_failed, quality_score, status and gate_open to a metrics frame."""
    ss = score_status(F.col("total_records"), F.col("records_passed"))
    return metrics.withColumns(
        {
            "records_failed": F.col("total_records") - F.col("records_passed"),
            "quality_score": ss["quality_score"],
            "status": ss["status"],
        }
    ).withColumn("gate_open", F.col("status") != "FAILED")


def quality_metrics(flagged: DataFrame, flag_cols: Sequence[str] = QUALITY_FLAG_COLUMNS) -> DataFrame:
    """One row for the whole batch, also for empty input: counts, per-rule counts, score, status, gate."""
    m = with_status(flagged.agg(*metric_columns(flag_cols)))
    return m.select(
        "total_records",
        "records_passed",
        "records_failed",
        *[c for c in m.columns if c.endswith("_violations")],
        "quality_score",
        "status",
        "gate_open",
    )


def quality_metrics_by(flagged: DataFrame, keys: Sequence[str], flag_cols: Sequence[str] = QUALITY_FLAG_COLUMNS) -> DataFrame:
    """The batch metrics per group of ``keys`` (for example per raw file version)."""
    m = with_status(flagged.groupBy(*keys).agg(*metric_columns(flag_cols)))
    return m.select(
        *keys,
        "total_records",
        "records_passed",
        "records_failed",
        *[c for c in m.columns if c.endswith("_violations")],
        "quality_score",
        "status",
    )


class QualityGateError(RuntimeError):
    """Raised when a batch scores below the gate, so it never reaches the curated table."""


def quality_gate(status: str, score: float, minimum: float = WARN_SCORE) -> None:
    """Raises when the batch failed (unrounded score below ``minimum``)."""
    if status == "FAILED" or score < minimum:
        raise QualityGateError(f"quality gate closed: score {score:.2f} below {minimum}")


def passed_rows(flagged: DataFrame, pass_col: str = "quality_pass", flag_cols: Sequence[str] = QUALITY_FLAG_COLUMNS) -> DataFrame:
    """Rows that break no rule, without the flag columns."""
    return flagged.where(F.col(pass_col) == 1).drop(*flag_cols, pass_col)


def quarantine_rows(flagged: DataFrame, pass_col: str = "quality_pass") -> DataFrame:
    """Failing rows with keys, the five raw measures, year and the four flags (no record_id)."""
    return flagged.where(F.col(pass_col) == 0).select(
        "rndrng_npi", "hcpcs_cd", *CLAIM_MEASURES, "year", *QUALITY_FLAG_COLUMNS
    )


def violation_pattern(flag_cols: Sequence[str] = QUALITY_FLAG_COLUMNS) -> Column:
    """The flags written as a string of 0/1 characters in rule order, e.g. '1000'."""
    return F.concat(*[F.col(f).cast("string") for f in flag_cols])


def quarantine_summary_by_year(flagged: DataFrame) -> DataFrame:
    """Failed rows per (year, violation pattern) and their share of all rows of that year.

    One aggregation pass: rows are grouped by (year, pattern) with passing rows under a NULL
    pattern, then the per-year total comes from a window over that small grouped result.
    """
    from pyspark.sql.window import Window

    grouped = flagged.groupBy(
        "year", F.when(F.col("quality_pass") == 0, violation_pattern()).alias("violation_pattern")
    ).agg(F.count(F.lit(1)).alias("rows"))
    per_year = Window.partitionBy("year")
    return (
        grouped.withColumn("year_rows", F.sum("rows").over(per_year))
        .where(F.col("violation_pattern").isNotNull())
        .select(
            "year",
            "violation_pattern",
            F.col("rows").alias("failed_rows"),
            r2(F.lit(100.0) * F.col("rows") / F.col("year_rows")).alias("share_of_year_pct"),
        )
        .orderBy(F.desc_nulls_last("year"), F.desc("failed_rows"), "violation_pattern")
    )


def type_range_flags(staged: DataFrame, lo: int = 2013, hi: int = 2023) -> DataFrame:
    """Extra rules: measure text that is not a number, and data years outside [lo, hi]."""
    n_bad = uncastable_count(CLAIM_MEASURES)
    return staged.select(
        "record_id",
        "year",
        n_bad.cast("int").alias("uncastable_count"),
        _flag(n_bad > 0).alias("type_violation"),
        rule_between("range_violation", "year", lo, hi).flag.alias("range_violation"),
    )


def null_count(df: DataFrame) -> Column:
    """Aggregate expression: NULL cells over all columns of ``df`` (one scan, one aggregate)."""
    total = None
    for c in df.columns:
        n = F.count_if(F.col(f"`{c}`").isNull())
        total = n if total is None else total + n
    return F.lit(0).cast("bigint") if total is None else total


def passthrough_check(df: DataFrame, flag: str = "quality_check") -> DataFrame:
    """The database check: a constant true flag, so every row passes."""
    return df.withColumn(flag, F.lit(True))


def record_id_collisions(staged: DataFrame, key_parts: Sequence[str] = ("rndrng_npi", "hcpcs_cd", "place_of_srvc", "year")) -> DataFrame:
    """Record ids shared by rows whose key parts differ: the business-key hash skips NULL parts
    with their separator, so (a, NULL, b) and (a, b, NULL) get one id and would overwrite each
    other in an upsert. One row per such id with its rows and distinct key combinations."""
    parts = F.concat_ws("\u0001", *[F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in key_parts])
    per_key = staged.groupBy("record_id", parts.alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_key.groupBy("record_id")
        .agg(F.count(F.lit(1)).alias("key_variants"), F.sum("_n").alias("rows"))
        .where(F.col("key_variants") > 1)
        .select("record_id", F.col("key_variants").cast("bigint"), F.col("rows").cast("bigint"))
        .orderBy(F.desc("rows"), "record_id")
    )
