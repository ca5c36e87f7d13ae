"""Reference SQL (DuckDB dialect) stating what the database-change jobs return."""

from __future__ import annotations

_TS = "'%Y-%m-%d %H:%M:%S.%f'"

ROW_HASH = f"""md5(concat_ws('|', CAST(change_seq AS VARCHAR), op,
    strftime(timezone('UTC', commit_ts), {_TS}), strftime(timezone('UTC', landed_at), {_TS}),
    CAST(claim_id AS VARCHAR), rndrng_npi, hcpcs_cd, place_of_srvc, strftime(service_date, '%Y-%m-%d'),
    CAST(units AS VARCHAR), CAST(billed_amt AS VARCHAR), CAST(allowed_amt AS VARCHAR), CAST(paid_amt AS VARCHAR),
    claim_status, strftime(timezone('UTC', updated_at), {_TS})))"""

_CHANGE_COLS = """change_seq, op, commit_ts, landed_at, claim_id, rndrng_npi, hcpcs_cd, place_of_srvc, service_date,
  units, billed_amt, allowed_amt, paid_amt, claim_status, updated_at"""

_RUN_AT = "TIMESTAMPTZ '2027-01-01 00:00:00+00'"

STAGED_DB_CTE = f"""
WITH staged AS (
  SELECT {_CHANGE_COLS}, {_RUN_AT} AS ingestion_timestamp, {ROW_HASH} AS record_id FROM db_claim_changes
)
"""

DB_CHANGES_STAGE = STAGED_DB_CTE + "SELECT * FROM staged"

DB_CHANGES_QUALITY = STAGED_DB_CTE + f"""
SELECT 'a29193ff-e96f-51e5-b879-f358da338b9b' AS job_run_id, {_RUN_AT} AS "timestamp", DATE '2027-01-01' AS execution_date,
  'rds-data-quality' AS job_name, count(*) AS total_records, count(*) AS passed_records, CAST(0 AS BIGINT) AS failed_records,
  CAST(CASE WHEN count(*) > 0 THEN 100 ELSE 0 END AS DECIMAL(5,2)) AS pass_rate,
  CAST(count(*) * 17 - (count(change_seq) + count(op) + count(commit_ts) + count(landed_at) + count(claim_id)
    + count(rndrng_npi) + count(hcpcs_cd) + count(place_of_srvc) + count(service_date) + count(units)
    + count(billed_amt) + count(allowed_amt) + count(paid_amt) + count(claim_status) + count(updated_at)
    + count(ingestion_timestamp) + count(record_id)) AS BIGINT) AS null_count,
  CAST(epoch({_RUN_AT}) AS BIGINT) + 7776000 AS ttl_timestamp
FROM staged
"""

_CURATED = f"""
SELECT record_id, {_CHANGE_COLS}, ingestion_timestamp FROM staged
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY ingestion_timestamp DESC, change_seq) = 1
"""

DB_CHANGES_CURATE = STAGED_DB_CTE + _CURATED
DB_CHANGES_LOAD = STAGED_DB_CTE + _CURATED

_IMAGE = """claim_id, rndrng_npi, hcpcs_cd, place_of_srvc, service_date, units, billed_amt, allowed_amt, paid_amt,
  claim_status, updated_at, change_seq AS last_change_seq, commit_ts AS last_commit_ts"""


def _apply(where: str = "TRUE") -> str:
    return f"""
SELECT {_IMAGE} FROM (
  SELECT * FROM db_claim_changes WHERE {where}
  QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY change_seq DESC) = 1
) WHERE op IS NULL OR op <> 'D'
"""


DB_APPLY_CHANGES = _apply()
DB_INCREMENTAL_LOAD = _apply("landed_at <= TIMESTAMPTZ '2026-06-01 00:00:00+00'")

DB_LANDING_WRITE = f"SELECT {_CHANGE_COLS} FROM db_claim_changes"

CLAIMS_CHANGE_HISTORY = """
WITH d AS (SELECT DISTINCT ON (claim_id, change_seq) * FROM db_claim_changes)
SELECT claim_id, change_seq, op, claim_status, billed_amt, allowed_amt, paid_amt,
  commit_ts AS valid_from,
  lead(commit_ts) OVER (PARTITION BY claim_id ORDER BY change_seq) AS valid_to,
  lead(change_seq) OVER (PARTITION BY claim_id ORDER BY change_seq) IS NULL AS is_current,
  coalesce(op = 'D', FALSE) AS is_deleted
FROM d
"""

DB_CLAIM_STATUS_FUNNEL = """
WITH d AS (SELECT DISTINCT ON (claim_id, change_seq) * FROM db_claim_changes),
s AS (
  SELECT lag(claim_status) OVER (PARTITION BY claim_id ORDER BY change_seq) AS from_status,
    claim_status AS to_status,
    epoch_us(commit_ts) - lag(epoch_us(commit_ts)) OVER (PARTITION BY claim_id ORDER BY change_seq) AS us,
    strftime(timezone('UTC', commit_ts), '%Y-%m') AS month
  FROM d
)
SELECT month, from_status, to_status, count(*) AS transitions,
  CAST(sum(us) AS DOUBLE) / count(*) / 3600e6 AS avg_hours, CAST(max(us) AS DOUBLE) / 3600e6 AS max_hours
FROM s WHERE from_status IS NOT NULL AND from_status <> to_status
GROUP BY ALL ORDER BY month, from_status, to_status
"""

LATE_CHANGE_ARRIVALS = """
WITH d AS (
  SELECT DISTINCT ON (claim_id, change_seq) claim_id, change_seq, landed_at FROM db_claim_changes
), s AS (
  SELECT *, max(change_seq) OVER (PARTITION BY claim_id ORDER BY landed_at, change_seq
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM d
)
SELECT strftime(timezone('UTC', landed_at), '%Y-%m') AS arrival_month, count(*) AS changes,
  count(*) FILTER (WHERE change_seq < seen) AS late_changes,
  sign(100.0 * count(*) FILTER (WHERE change_seq < seen) / count(*))
    * floor(abs(100.0 * count(*) FILTER (WHERE change_seq < seen) / count(*)) * 100 + 0.5) / 100 AS late_pct
FROM s GROUP BY ALL ORDER BY arrival_month
"""
