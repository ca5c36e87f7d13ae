"""Sources and sinks: the paged API data source, raw CSV round trips and schema evolution."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.operators.schema_evolution import evolve, wider_type
from carelake.plans.workspace import new_run_dir
from carelake.sinks.files import records_to_csv
from carelake.sources.api import paged_api_scan
from carelake.sources.files import csv_scan_header


def _pages(counts: dict[str, int]):
    """Made-up API pages for the test: dataset d holds counts[d] records."""

    def page_fn(dataset_id: str, offset: int, size: int) -> list:
        n = counts[dataset_id]
        return [{"Rndrng_NPI": f"{dataset_id}-{i}", "HCPCS_Cd": "0001"} for i in range(offset, min(offset + size, n))]

    return page_fn


@pytest.mark.parametrize("stripes", [1, 3])
def test_paged_api_reads_every_record_once(spark, stripes):
    counts = {"d0": 0, "d3": 3, "d4": 4}
    df = paged_api_scan(spark, {"d0": 2013, "d3": 2014, "d4": 2015}, page_size=2, stripes=stripes, page_fn=_pages(counts))
    got = sorted((r["rndrng_npi"], r["year"]) for r in df.collect())
    want = sorted((f"d3-{i}", 2014) for i in range(3)) + sorted((f"d4-{i}", 2015) for i in range(4))
    assert got == sorted(want)


def test_paged_api_fails_when_a_page_never_succeeds(spark):
    def broken(dataset_id: str, offset: int, size: int) -> list:
        if offset == 2:
            raise OSError("made-up outage for the test")
        return [{"Rndrng_NPI": str(i)} for i in range(offset, offset + size)]

    df = paged_api_scan(spark, {"d": 2013}, page_size=2, stripes=1, page_fn=broken, retries=1, backoff_seconds=0)
    with pytest.raises(Exception):
        df.collect()


def test_raw_csv_round_trip_keeps_text(spark):
    rows = [
        ("a,b", 'say "hi"', "line\nbreak", "00415", None, "  blank  ", 2020),
        ("x", "y", "z", "0", "1", "é", 2021),
    ]
    schema = "c1 string, c2 string, c3 string, code string, empty string, padded string, year int"
    df = spark.createDataFrame(rows, schema)
    out = os.path.join(new_run_dir(spark, "test_csv"), "raw")
    records_to_csv(df, out, "year")
    back = csv_scan_header(spark, out).withColumn("year", F.regexp_extract(F.col("_metadata.file_path"), r"year=(\d{4})", 1).cast("int"))
    got = sorted(tuple(r) for r in back.select(*df.columns).collect())
    assert got == sorted(rows, key=lambda r: r[-1])


def test_partition_rewrite_replaces_only_written_years(spark):
    out = os.path.join(new_run_dir(spark, "test_years"), "raw")
    records_to_csv(spark.createDataFrame([("a", 2020), ("b", 2021)], "v string, year int"), out)
    records_to_csv(spark.createDataFrame([("c", 2021)], "v string, year int"), out)
    back = spark.read.option("header", "true").csv(out)
    assert sorted((r["v"], int(r["year"])) for r in back.collect()) == [("a", 2020), ("c", 2021)]


def test_evolve_renames_adds_and_widens(spark):
    target = spark.createDataFrame([(1, "a", 10)], "k int, name string, n int")
    batch = spark.createDataFrame([(2, "b", 20, "new")], "k long, label string, n long, extra string")
    t, b, schema = evolve(target, batch, {"label": "name"})
    assert schema.names == ["k", "name", "n", "extra"]
    assert isinstance(schema["k"].dataType, T.LongType) and isinstance(schema["n"].dataType, T.LongType)
    rows = sorted(tuple(r) for r in t.unionByName(b).collect())
    assert rows == [(1, "a", 10, None), (2, "b", 20, "new")]


def test_wider_type_rules():
    assert wider_type(T.IntegerType(), T.LongType()) == T.LongType()
    assert wider_type(T.DecimalType(5, 2), T.DecimalType(10, 4)) == T.DecimalType(10, 4)
    assert wider_type(T.IntegerType(), T.DoubleType()) == T.DoubleType()
    assert wider_type(T.DateType(), T.TimestampType()) == T.TimestampType()
    assert wider_type(T.StringType(), T.IntegerType()) == T.StringType()


def test_utc_text_ignores_the_session_zone_across_dst(spark):
    from carelake.functions.columns import utc_date, utc_text

    instants = [
        dt.datetime(2025, 3, 9, 2, 19, 6, 599059, tzinfo=dt.timezone.utc),
        dt.datetime(2025, 3, 9, 7, 30, tzinfo=dt.timezone.utc),
        dt.datetime(2025, 11, 2, 5, 30, tzinfo=dt.timezone.utc),
        dt.datetime(2025, 11, 2, 6, 30, tzinfo=dt.timezone.utc),
    ]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(t,) for t in instants], "t timestamp")
        got = [(r["s"], r["d"]) for r in df.select(utc_text("t").alias("s"), utc_date("t").alias("d")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [(t.strftime("%Y-%m-%d %H:%M:%S.%f"), t.date()) for t in instants]


def test_timestamps_are_utc(spark):
    from carelake.functions.columns import iso_utc_instant, utc_text

    row = spark.range(1).select(
        iso_utc_instant(F.lit("2025-01-03T02:31:50.3392")).alias("t"),
    ).select(utc_text("t", spark).alias("s"), "t").first()
    assert row["s"] == "2025-01-03 02:31:50.339200"
    assert row["t"].replace(tzinfo=None) == dt.datetime(2025, 1, 3, 2, 31, 50, 339200)
