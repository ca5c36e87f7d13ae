"""Reference SQL (DuckDB dialect) stating what the audit jobs return."""

from __future__ import annotations

HISTORY_CTE = """
WITH history AS (
  SELECT 'api' AS source, job_run_id, job_run_id AS job_name,
    CAST(CAST("timestamp" AS TIMESTAMP) AT TIME ZONE 'UTC' AS TIMESTAMPTZ) AS run_at,
    CAST(CAST("timestamp" AS TIMESTAMP) AS DATE) AS execution_date,
    records_processed, records_passed, records_failed, TRY_CAST(quality_score AS DOUBLE) AS quality_score,
    status, CAST(NULL AS TIMESTAMPTZ) AS expires_at
  FROM api_quality_audit
  UNION ALL
  SELECT 'db', job_run_id, job_name,
    CAST(CAST("timestamp" AS TIMESTAMP) AT TIME ZONE 'UTC' AS TIMESTAMPTZ),
    TRY_CAST(execution_date AS DATE), total_records, passed_records, failed_records,
    CAST(pass_rate AS DOUBLE), CAST(NULL AS VARCHAR), to_timestamp(ttl_timestamp)
  FROM db_quality_audit
)
"""

AUDIT_HISTORY = HISTORY_CTE + "SELECT * FROM history ORDER BY run_at, source, job_run_id"

AUDIT_RETENTION = HISTORY_CTE + """
SELECT * FROM history WHERE expires_at IS NULL OR expires_at > TIMESTAMPTZ '2026-01-01 00:00:00+00'
ORDER BY run_at, source, job_run_id
"""

QUALITY_ALERTS = HISTORY_CTE + """
, a AS (
  SELECT *, CASE WHEN source = 'api' THEN CASE WHEN status IN ('WARNING', 'FAILED') THEN status END
                 WHEN quality_score < 80 THEN 'FAILED' WHEN quality_score < 95 THEN 'WARNING' END AS alert_level
  FROM history
)
SELECT source, job_run_id, job_name, run_at, alert_level, quality_score, records_processed, records_failed
FROM a WHERE alert_level IS NOT NULL ORDER BY run_at, source, job_run_id
"""

AUDIT_CHANGE_FEED = """
SELECT 'api' AS source, 'INSERT' AS event_type, job_run_id, "timestamp", records_processed, records_failed,
  TRY_CAST(quality_score AS DOUBLE) AS quality_score, status
FROM api_quality_audit
UNION ALL
SELECT 'db', 'INSERT', job_run_id, "timestamp", total_records, failed_records, CAST(pass_rate AS DOUBLE),
  CAST(NULL AS VARCHAR)
FROM db_quality_audit
"""

AUDIT_STREAM_ALERTS = QUALITY_ALERTS

QUALITY_RUNS_MONTHLY = HISTORY_CTE + """
, r AS (
  SELECT *, CAST(timezone('UTC', run_at) AS DATE) AS day,
    CASE WHEN source = 'api' THEN status WHEN quality_score < 80 THEN 'FAILED' WHEN quality_score < 95 THEN 'WARNING' END AS level
  FROM history
), days AS (
  SELECT source, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM r GROUP BY source
), gaps AS (
  SELECT source, CAST(date_trunc('month', day) AS DATE) AS month,
    count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.source = days.source AND r.day = days.day)) AS days_without_run
  FROM days GROUP BY ALL
), m AS (
  SELECT source, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS runs,
    count(*) FILTER (WHERE level = 'WARNING') AS w, count(*) FILTER (WHERE level = 'FAILED') AS f,
    sum(records_processed) AS p, sum(records_passed) AS ok, sum(records_failed) AS bad, min(quality_score) AS low
  FROM r GROUP BY ALL
)
SELECT source, month, coalesce(runs, 0) AS runs, coalesce(w, 0) AS warning_runs, coalesce(f, 0) AS failed_runs,
  CAST(coalesce(p, 0) AS BIGINT) AS records_processed, CAST(coalesce(bad, 0) AS BIGINT) AS records_failed,
  100.0 * CAST(ok AS DOUBLE) / nullif(p, 0) AS pass_pct, low AS lowest_score, days_without_run
FROM gaps LEFT JOIN m USING (source, month)
"""
