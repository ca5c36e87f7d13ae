"""Laws of the comparison jobs, and peer ranks against a sorted list."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from carelake.operators.benchmarks import provider_peer_benchmark
from carelake.operators.quality import passed_rows
from carelake.plans import comparison_jobs
from carelake.plans.claims_jobs import flagged_claims

UTC = dt.timezone.utc


def test_equal_times_have_no_difference(spark, odd):
    at = comparison_jobs.DEFAULT_TO
    assert comparison_jobs.claims_version_diff(spark, odd, at, at).count() == 0


def test_every_row_has_one_fate(spark, odd):
    total = comparison_jobs.claims_load_lineage(spark, odd).groupBy().sum().first()
    flagged = flagged_claims(spark, odd)
    fates = sum(total[f"sum({c})"] for c in ("quarantined", "superseded", "repeated", "live"))
    assert fates == total["sum(rows_read)"] == flagged.count()
    assert total["sum(live)"] == passed_rows(flagged).select("record_id").distinct().count()


def test_peer_ranks_equal_a_sorted_list(spark):
    draw = random.Random(2)
    rows = []
    for i in range(3000):  # a third in one group, the others in many small ones
        state = "CA" if i % 3 == 0 else f"S{i % 400}"
        paid = None if i % 50 == 0 else draw.choice([1.5, 2.0, round(draw.random() * 100, 2)])
        rows.append((str(i), "Clinic", state if i % 70 else None, 2020, dt.datetime(2024, 1, 1, tzinfo=UTC), None if paid is None else str(paid), "2"))
    columns = "rndrng_npi string, rndrng_prvdr_type string, rndrng_prvdr_state_abrvtn string, year int, file_modified_at timestamp, avg_mdcr_pymt_amt string, tot_srvcs string"
    peers = {}
    for r in rows:
        if r[2] and r[5]:
            peers.setdefault(r[2], []).append(round(float(r[5]), 6))
    got = provider_peer_benchmark(spark.createDataFrame(rows, columns)).collect()
    assert len(got) == len(rows)
    for r in got:
        own = peers.get(r.state, [])
        if r.state is None:
            assert (r.peer_count, r.peer_median, r.peer_percentile) == (None, None, None)
            continue
        assert r.peer_count == len(own)
        if r.paid_per_service is not None:
            below = sum(v < r.paid_per_service - 1e-9 for v in own)
            assert abs(r.peer_percentile - (below / (len(own) - 1) if len(own) > 1 else 0)) < 1e-9
            assert abs(r.peer_median - statistics.median(own)) < 1e-6
