"""Loads of mixed files, of whole databases, and of running totals: exact round trips and repeatable reruns."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from carelake.operators.merge import apply_changes
from carelake.plans.source_tables import load_tables
from carelake.schema import DB_CHANGES_SCHEMA
from carelake.sinks.files import KEEP_BLANKS, landing_write
from carelake.sources.files import read_table
from carelake.streaming.provider_totals import provider_totals, stream_provider_totals

UTC = dt.timezone.utc
TEXTS = ["007", "1.50", "2024-01-01", "true", ' a "b", c ', "two\nlines", "\\", "é", "", None, "NULL", "tab\t", "a\r\nb"]
RECORDS = "id long, at timestamp, n long, share double, note string"
TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def write(df, path, fmt):
    w = df.write.format(fmt)
    if fmt == "csv":
        w = w.option("header", "true").option("escape", '"').option("emptyValue", '""').options(**KEEP_BLANKS)
    (w if fmt == "parquet" else w.options(**TIMES)).save(str(path))


@pytest.fixture(scope="module")
def records(spark):
    rows = [(i % 40, dt.datetime(2026, 1, 1 + i % 5, 0, 0, 0, i, UTC), i if i % 3 else None, i / 7 if i % 4 else 3.0, TEXTS[i % len(TEXTS)]) for i in range(130)]
    return spark.createDataFrame(rows, RECORDS)


def test_all_tables_of_a_database(spark, tmp_path):
    notes = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)] + [(0, "007"), (None, None), (None, None)], "id int, note string")
    # Rows that a hash without NULLs could not tell apart.
    pairs = spark.createDataFrame([("a", None), (None, "a"), ("a", ""), ("a|b", None), ("a", "b")], "x string, y string")
    sizes = spark.createDataFrame([(dt.date(2026, 1, 1), dt.datetime(2026, 1, 1, 1, 2, 3, 456789, UTC), 0.1)], "d date, t timestamp, v double")
    empty = spark.createDataFrame([], "record_id long, z string")
    tables = {"empty": empty, "notes": notes, "pairs": pairs, "sizes": sizes}
    for name, df in tables.items():
        landing_write(df, str(tmp_path / "landed" / name), "csv", header=False)
    schemas = {name: df.schema for name, df in tables.items()}
    held = []
    for day in (1, 2):
        at = dt.datetime(2027, 1, day, tzinfo=UTC)
        counts = load_tables(spark, str(tmp_path / "landed"), schemas, str(tmp_path / "curated"), str(tmp_path / "audit"), f"run-{day}", at)
        assert [tuple(r) for r in counts.collect()] == [("empty", 0, 0, 0, 0), ("notes", 16, 6, 2, 14), ("pairs", 5, 4, 1, 4), ("sizes", 1, 0, 0, 1)]
        held.append({name: sorted(map(str, spark.read.parquet(str(tmp_path / "curated" / name)).collect())) for name in tables})
    assert held[0] == held[1]
    got = spark.read.parquet(str(tmp_path / "curated" / "notes"))
    assert {(r.id, r.note) for r in got.collect()} == {(i, t or None) for i, t in enumerate(TEXTS)} | {(None, None)}
    assert spark.read.parquet(str(tmp_path / "curated" / "sizes")).select("d", "t", "v").collect() == sizes.collect()
    assert spark.read.parquet(str(tmp_path / "audit")).count() == 8


def test_running_totals_equal_totals_in_one_go(spark, odd, tmp_path):
    changes = read_table(spark, odd, "db_claim_changes")
    rows = changes.collect()
    random.Random(1).shuffle(rows)
    moved = [r for r in rows if r.op == "U"][:50]  # made up: claims that move to another provider
    rows += [type(r)(**(r.asDict() | {"change_seq": r.change_seq + 10**9, "rndrng_npi": "9999999999"})) for r in moved]
    landed, ledger, checkpoint = (str(tmp_path / p) for p in ("landed", "ledger", "checkpoint"))
    for k, (start, end) in enumerate([(0, 900), (900, 910), (500, len(rows))]):  # some arrive again
        part = spark.createDataFrame([tuple(r[c] for c in DB_CHANGES_SCHEMA.names) for r in rows[start:end]], DB_CHANGES_SCHEMA)
        part.repartition(3).write.parquet(f"{landed}/{k}")
        stream_provider_totals(spark, landed, ledger, checkpoint, max_files=2)
        seen = spark.read.schema(DB_CHANGES_SCHEMA).option("recursiveFileLookup", "true").parquet(landed)
        totals = [F.sum(a).cast("decimal(22,2)") for a in ("billed_amt", "allowed_amt", "paid_amt")]
        want = apply_changes(seen).groupBy("rndrng_npi").agg(F.count("*"), *totals)
        assert sorted(map(tuple, provider_totals(spark, ledger).collect())) == sorted(map(tuple, want.collect()))


def test_a_batch_of_changes_is_compared_with_the_ledger_in_one_join(spark):
    from carelake.streaming.provider_totals import LEDGER_SCHEMA, new_entries

    held = [(1, 5, 1, "a"), (2, 5, 1, "a"), (3, 5, 0, "a"), (4, 3, 1, "a"), (4, 3, -1, "a"), (4, 5, 1, "b")]
    held = spark.createDataFrame([(*r, None, None, None, 0) for r in held], LEDGER_SCHEMA)
    rows = [(1, 5, "U", "z"), (2, 6, "D", "a"), (3, 4, "U", "z"), (4, 6, "U", "c"), (4, 7, None, "d"), (5, 1, "D", "a"), (6, 1, "I", "a")]
    changes = spark.createDataFrame(rows, "claim_id long, change_seq long, op string, rndrng_npi string")
    changes = changes.withColumns({a: F.lit(None).cast("decimal(12,2)") for a in ("billed_amt", "allowed_amt", "paid_amt")})
    entries = new_entries(held, changes)
    got = sorted((r.claim_id, r.change_seq, r.entry, r.rndrng_npi) for r in entries.collect())
    assert got == [(2, 5, -1, "a"), (2, 6, 0, "a"), (4, 5, -1, "b"), (4, 7, 1, "d"), (5, 1, 0, "a"), (6, 1, 1, "a")]
    plan = entries._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1 and "Pandas" not in plan


def test_a_load_compares_rows_without_a_join(spark, tmp_path, monkeypatch):
    from carelake.plans import source_tables
    from carelake.plans.claims_jobs import DEFAULT_RUN_AT

    plans, insert = [], source_tables.insert_initial

    def seen(df, path):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        insert(df, path)

    monkeypatch.setattr(source_tables, "insert_initial", seen)
    rows = spark.createDataFrame([(1, None), (1, None), (2, "a")], "n int, t string")
    for _ in range(2):
        assert source_tables.load_table(rows, str(tmp_path / "t"), DEFAULT_RUN_AT).count() == 2
    assert len(plans) == 2 and not any("Join" in p for p in plans)
