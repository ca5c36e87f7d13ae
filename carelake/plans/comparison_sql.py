"""Reference SQL (DuckDB dialect) stating what the comparison jobs return."""

from __future__ import annotations

from carelake.plans.claims_sql import CLAIMS_CTE, STAGED_CTE, _latest_where
from carelake.plans.db_sql import DB_APPLY_CHANGES
from carelake.schema import CLAIM_BUSINESS_COLUMNS, CLAIM_MEASURES

_BY_CONTENT = ", ".join(f"{c} NULLS FIRST" for c in CLAIM_BUSINESS_COLUMNS)


def _as_double(column: str) -> str:
    return f"TRY_CAST({column} AS DOUBLE)"


_VALUES = ", ".join(f"{_as_double(f'o.{m}')} AS old_{m}, {_as_double(f'n.{m}')} AS new_{m}" for m in CLAIM_MEASURES)
_DIFFERS = " OR ".join(f"{_as_double(f'o.{m}')} IS DISTINCT FROM {_as_double(f'n.{m}')}" for m in CLAIM_MEASURES)

CLAIMS_VERSION_DIFF = (
    STAGED_CTE
    + _latest_where("file_modified_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00'").replace("latest AS", "before AS")
    + _latest_where("file_modified_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00'").replace("latest AS", "later AS")
    + f"""
SELECT n.record_id, n.year, n.rndrng_npi, n.hcpcs_cd, n.place_of_srvc,
  CASE WHEN o.record_id IS NULL THEN 'added' ELSE 'revised' END AS change, {_VALUES}
FROM later n LEFT JOIN before o USING (record_id)
WHERE o.record_id IS NULL OR {_DIFFERS}
"""
)

CLAIMS_LOAD_LINEAGE = STAGED_CTE + f"""
, placed AS (
  SELECT record_id, source_file, file_modified_at, quality_pass,
    max(file_modified_at) OVER (PARTITION BY record_id, quality_pass) AS newest,
    row_number() OVER (PARTITION BY record_id, quality_pass
      ORDER BY file_modified_at DESC, {_BY_CONTENT}, source_file NULLS FIRST) AS place
  FROM checked
)
SELECT source_file, file_modified_at,
  TRY_CAST(nullif(regexp_extract(source_file, 'year=([0-9]{{4}})', 1), '') AS INTEGER) AS year, count(*) AS rows_read,
  count(*) FILTER (WHERE quality_pass = 0) AS quarantined,
  count(*) FILTER (WHERE quality_pass = 1 AND file_modified_at < newest) AS superseded,
  count(*) FILTER (WHERE quality_pass = 1 AND file_modified_at = newest AND place > 1) AS repeated,
  count(*) FILTER (WHERE quality_pass = 1 AND place = 1) AS live
FROM placed GROUP BY source_file, file_modified_at
"""

PROVIDER_PEER_BENCHMARK = CLAIMS_CTE + """
, rates AS (
  SELECT npi, round(CAST(sum(xPS) AS DOUBLE) / nullif(CAST(sum(S) FILTER (WHERE P IS NOT NULL) AS DOUBLE), 0), 6) AS rate
  FROM claims WHERE npi IS NOT NULL GROUP BY npi
), about AS (
  SELECT Rndrng_NPI AS npi, Rndrng_Prvdr_Type AS provider_type, Rndrng_Prvdr_State_Abrvtn AS state FROM provider_claims
  WHERE Rndrng_Prvdr_Type <> '' AND Rndrng_Prvdr_State_Abrvtn <> ''
  QUALIFY row_number() OVER (PARTITION BY Rndrng_NPI
    ORDER BY TRY_CAST(nullif(regexp_extract(source_file, 'year=([0-9]{4})', 1), '') AS INTEGER) DESC NULLS LAST,
      file_modified_at DESC, Rndrng_Prvdr_Type, Rndrng_Prvdr_State_Abrvtn) = 1
), p AS (SELECT * FROM rates LEFT JOIN about USING (npi)
), peers AS (
  SELECT npi, count(*) OVER g AS peer_count, median(rate) OVER g AS peer_median,
    rank() OVER (PARTITION BY provider_type, state ORDER BY rate) AS place
  FROM p WHERE provider_type IS NOT NULL AND rate IS NOT NULL WINDOW g AS (PARTITION BY provider_type, state)
), sizes AS (
  SELECT provider_type, state, any_value(peer_count) AS peer_count, any_value(peer_median) AS peer_median
  FROM p JOIN peers USING (npi) GROUP BY ALL
)
SELECT npi AS provider_id, provider_type, state, rate AS paid_per_service,
  CASE WHEN provider_type IS NOT NULL THEN coalesce(s.peer_count, 0) END AS peer_count, s.peer_median,
  100 * rate / nullif(s.peer_median, 0) AS pct_of_median,
  CASE WHEN s.peer_count = 1 AND rate IS NOT NULL THEN 0 ELSE (place - 1) / nullif(s.peer_count - 1, 0) END AS peer_percentile
FROM p LEFT JOIN peers USING (npi) LEFT JOIN sizes s USING (provider_type, state)
"""

_BOTH_SOURCES = STAGED_CTE + _latest_where("true") + f"""
, public AS (
  SELECT *, TRY_CAST(avg_mdcr_pymt_amt AS DOUBLE) AS P, TRY_CAST(tot_srvcs AS DOUBLE) AS S FROM latest
), database AS ({DB_APPLY_CHANGES})
"""

PROVIDER_UNIFIED_PROFILE = _BOTH_SOURCES + """
, l AS (
  SELECT rndrng_npi, max(year) AS latest_year, sum(P * S) AS public_paid FROM public WHERE rndrng_npi <> '' GROUP BY rndrng_npi
), about AS (
  SELECT rndrng_npi, rndrng_prvdr_last_org_name, rndrng_prvdr_type, rndrng_prvdr_state_abrvtn FROM public
  QUALIFY row_number() OVER (PARTITION BY rndrng_npi ORDER BY year DESC NULLS LAST, file_modified_at DESC NULLS LAST, record_id DESC) = 1
), r AS (
  SELECT rndrng_npi, count(*) AS n, sum(billed_amt) AS billed, sum(paid_amt) AS paid FROM database WHERE rndrng_npi <> '' GROUP BY rndrng_npi
)
SELECT rndrng_npi AS provider_id, l.rndrng_npi IS NOT NULL AS in_public, r.rndrng_npi IS NOT NULL AS in_database,
  rndrng_prvdr_last_org_name AS last_org_name, rndrng_prvdr_type AS provider_type, rndrng_prvdr_state_abrvtn AS state,
  latest_year, public_paid, coalesce(n, 0) AS db_claims, CAST(billed AS DECIMAL(22,2)) AS db_billed, CAST(paid AS DECIMAL(22,2)) AS db_paid
FROM l FULL JOIN r USING (rndrng_npi) LEFT JOIN about USING (rndrng_npi)
"""

CLAIMS_PRICE_BENCHMARK = _BOTH_SOURCES + """
, ours AS (
  SELECT hcpcs_cd, place_of_srvc, count(*) AS n, CAST(sum(units) AS BIGINT) AS units, CAST(sum(paid_amt) AS DOUBLE) AS paid FROM database
  WHERE claim_status = 'paid' AND paid_amt IS NOT NULL AND units IS NOT NULL GROUP BY ALL
), theirs AS (
  SELECT hcpcs_cd, place_of_srvc, sum(S) AS services, sum(P * S) / nullif(sum(S), 0) AS rate FROM public
  WHERE P IS NOT NULL AND S IS NOT NULL GROUP BY ALL
)
SELECT hcpcs_cd AS procedure_code, place_of_srvc, n AS paid_claims, units AS paid_units, paid / nullif(units, 0) AS db_paid_per_unit,
  services AS public_services, rate AS public_paid_per_service, paid / nullif(units, 0) / nullif(rate, 0) AS db_to_public_ratio
FROM ours LEFT JOIN theirs USING (hcpcs_cd, place_of_srvc)
"""
