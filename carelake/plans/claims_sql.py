"""Reference SQL (DuckDB dialect) stating what the claims views and reports return.

Each constant is one self-contained query over the raw tables registered as views under
their own names (``provider_claims`` ...). The test-suite runs them next to the Spark jobs
and compares the rows.
"""

from __future__ import annotations


def _r2(x: str) -> str:
    return f"(sign({x}) * floor(abs({x}) * 100 + 0.5) / 100)"


def _int(x: str) -> str:
    """An exact decimal rounded half away from zero to bigint."""
    return f"CAST(round({x}, 0) AS BIGINT)"


def _r2d(x: str) -> str:
    """An exact decimal rounded half away from zero to cents, as double."""
    return f"CAST(round({x}, 2) AS DOUBLE)"


def _r2avg(x: str, scale: int) -> str:
    """The exact mean of a decimal column rounded half away from zero to cents (integer arithmetic)."""
    units = f"CAST(sum({x}) * {10 ** scale} AS HUGEINT)"
    d = f"(count({x}) * CAST({10 ** (scale - 2)} AS HUGEINT))"
    return f"(CAST(sign({units}) * ((abs({units}) * 2 + {d}) // (2 * {d})) AS DOUBLE) / 100)"


def _dbl(x: str) -> str:
    return f"CAST({x} AS DOUBLE)"


def _div(a: str, b: str) -> str:
    return f"({a} / nullif({b}, 0))"


CLAIMS_CTE = """
WITH claims AS (
  SELECT
    nullif(Rndrng_NPI, '') AS npi,
    nullif(HCPCS_Cd, '') AS code,
    nullif(Place_Of_Srvc, '') AS place,
    nullif(Tot_Srvcs, '') AS srvcs_txt,
    nullif(Tot_Benes, '') AS benes_txt,
    nullif(Avg_Mdcr_Pymt_Amt, '') AS pymt_txt,
    TRY_CAST(nullif(Tot_Srvcs, '') AS DECIMAL(28,6)) AS S,
    TRY_CAST(nullif(Tot_Benes, '') AS DECIMAL(28,6)) AS B,
    TRY_CAST(nullif(Avg_Sbmtd_Chrg, '') AS DECIMAL(28,8)) AS C,
    TRY_CAST(nullif(Avg_Mdcr_Alowd_Amt, '') AS DECIMAL(28,8)) AS A,
    TRY_CAST(nullif(Avg_Mdcr_Pymt_Amt, '') AS DECIMAL(28,8)) AS P,
    CAST(TRY_CAST(nullif(Avg_Sbmtd_Chrg, '') AS DECIMAL(28,8)) AS DECIMAL(38,8)) * TRY_CAST(nullif(Tot_Srvcs, '') AS DECIMAL(28,6)) AS xCS,
    CAST(TRY_CAST(nullif(Avg_Mdcr_Alowd_Amt, '') AS DECIMAL(28,8)) AS DECIMAL(38,8)) * TRY_CAST(nullif(Tot_Srvcs, '') AS DECIMAL(28,6)) AS xAS,
    CAST(TRY_CAST(nullif(Avg_Mdcr_Pymt_Amt, '') AS DECIMAL(28,8)) AS DECIMAL(38,8)) * TRY_CAST(nullif(Tot_Srvcs, '') AS DECIMAL(28,6)) AS xPS,
    TRY_CAST(nullif(Tot_Srvcs, '') AS DOUBLE) AS dS,
    TRY_CAST(nullif(Tot_Benes, '') AS DOUBLE) AS dB,
    TRY_CAST(nullif(Avg_Sbmtd_Chrg, '') AS DOUBLE) AS dC,
    TRY_CAST(nullif(Avg_Mdcr_Pymt_Amt, '') AS DOUBLE) AS dP,
    TRY_CAST(nullif(regexp_extract(source_file, 'year=([0-9]{4})', 1), '') AS INTEGER) AS year
  FROM provider_claims
)
"""

PROVIDER_SERVICE_VOLUME = CLAIMS_CTE + f"""
SELECT npi AS provider_id, count(*) AS record_count, count(DISTINCT code) AS unique_procedures,
  {_int('sum(S)')} AS total_services_rendered, {_int('sum(B)')} AS total_unique_beneficiaries,
  {_r2avg('B', 6)} AS avg_beneficiaries_per_procedure, {_r2(_div(_dbl('sum(S)'), _dbl('sum(B)')))} AS services_per_beneficiary,
  max(year) AS most_recent_year
FROM claims WHERE npi IS NOT NULL AND srvcs_txt IS NOT NULL
GROUP BY npi ORDER BY total_services_rendered DESC NULLS LAST, provider_id
"""

PROVIDER_REVENUE_PERFORMANCE_BODY = f"""
SELECT npi AS provider_id, count(DISTINCT code) AS unique_procedures,
  {_int('sum(S)')} AS total_services, {_int('sum(B)')} AS total_beneficiaries,
  {_r2d('sum(xCS)')} AS total_submitted_charges, {_r2d('sum(xAS)')} AS total_allowed_amount,
  {_r2d('sum(xPS)')} AS total_paid, {_r2avg('P', 8)} AS avg_payment_per_service,
  max(year) AS most_recent_year
FROM claims WHERE npi IS NOT NULL AND pymt_txt IS NOT NULL
GROUP BY npi ORDER BY total_paid DESC NULLS LAST, provider_id
"""

PROVIDER_REVENUE_PERFORMANCE = CLAIMS_CTE + PROVIDER_REVENUE_PERFORMANCE_BODY

PROVIDER_SERVICE_ANALYSIS = CLAIMS_CTE + f"""
SELECT npi AS provider_id, code AS procedure_code, count(*) AS data_points,
  {_int('sum(S)')} AS total_services, {_int('sum(B)')} AS total_patients,
  {_r2avg('S', 6)} AS avg_services_per_year, {_r2avg('C', 8)} AS avg_submitted_charge,
  {_r2avg('A', 8)} AS avg_allowed_amount, {_r2avg('P', 8)} AS avg_paid_amount,
  max(year) AS most_recent_year
FROM claims WHERE npi IS NOT NULL AND code IS NOT NULL
GROUP BY npi, code ORDER BY total_services DESC NULLS LAST, provider_id, procedure_code
"""

TOP_PROCEDURES_BY_VOLUME = CLAIMS_CTE + f"""
SELECT code AS procedure_code, count(DISTINCT npi) AS provider_count,
  {_int('sum(S)')} AS total_services_nationwide, {_int('sum(B)')} AS total_patients_nationwide,
  {_r2(_div(_dbl('sum(S)'), 'count(DISTINCT npi)'))} AS avg_services_per_provider,
  {_r2avg('P', 8)} AS avg_payment_per_service, {_r2d('sum(xPS)')} AS total_paid_nationwide,
  max(year) AS most_recent_year
FROM claims WHERE code IS NOT NULL
GROUP BY code ORDER BY total_services_nationwide DESC NULLS LAST, procedure_code
"""

PROCEDURE_COST_EFFICIENCY = CLAIMS_CTE + f"""
SELECT code AS procedure_code, count(DISTINCT npi) AS providers_offering_service,
  {_r2avg('C', 8)} AS avg_submitted_charge_nationwide, {_r2avg('A', 8)} AS avg_allowed_amount_nationwide,
  {_r2avg('P', 8)} AS avg_paid_amount_nationwide,
  {_r2(_div('100.0 * ' + _dbl('avg(P)'), _dbl('avg(C)')))} AS payment_to_submitted_ratio_pct,
  {_r2(_div('100.0 * ' + _dbl('avg(A)'), _dbl('avg(C)')))} AS allowed_to_submitted_ratio_pct,
  {_r2d('min(P)')} AS min_payment, {_r2d('max(P)')} AS max_payment
FROM claims WHERE code IS NOT NULL AND C > 0
GROUP BY code ORDER BY procedure_code
"""

PROVIDER_CHARGE_ACCURACY = CLAIMS_CTE + f"""
, g AS (
  SELECT npi, count(*) AS record_count, avg(C) AS aC, avg(A) AS aA, avg(P) AS aP, max(year) AS most_recent_year,
    {_r2avg('C', 8)} AS rC, {_r2avg('A', 8)} AS rA, {_r2avg('P', 8)} AS rP
  FROM claims WHERE npi IS NOT NULL GROUP BY npi
), x AS (SELECT *, {_div('100.0 * ' + _dbl('aP'), _dbl('aC'))} AS x FROM g)
SELECT npi AS provider_id, record_count, rC AS avg_submitted_per_service,
  rA AS avg_allowed_per_service, rP AS avg_paid_per_service,
  {_r2('x')} AS payment_accuracy_ratio_pct,
  CASE WHEN x >= 95 THEN 'Excellent' WHEN x >= 85 THEN 'Good' WHEN x >= 75 THEN 'Fair' ELSE 'Poor' END AS accuracy_rating,
  most_recent_year
FROM x ORDER BY payment_accuracy_ratio_pct DESC NULLS LAST, provider_id
"""

BENEFICIARY_CONCENTRATION_ANALYSIS = CLAIMS_CTE + f"""
, g AS (
  SELECT npi, sum(S) AS sS, sum(B) AS sB, max(year) AS most_recent_year
  FROM claims WHERE npi IS NOT NULL GROUP BY npi
), x AS (SELECT *, {_div(_dbl('sS'), _dbl('sB'))} AS x FROM g)
SELECT npi AS provider_id, {_int('sS')} AS total_services, {_int('sB')} AS total_beneficiaries,
  {_r2('x')} AS services_per_beneficiary,
  CASE WHEN x >= 20 THEN 'Very High Concentration' WHEN x >= 10 THEN 'High Concentration'
       WHEN x >= 5 THEN 'Medium Concentration' ELSE 'Low Concentration' END AS concentration_level,
  most_recent_year
FROM x ORDER BY services_per_beneficiary DESC NULLS LAST, provider_id
"""

YOY_PROVIDER_TRENDS = CLAIMS_CTE + f"""
SELECT npi AS provider_id, year, count(DISTINCT code) AS unique_procedures,
  {_int('sum(S)')} AS annual_services, {_int('sum(B)')} AS annual_beneficiaries,
  {_r2d('sum(xPS)')} AS annual_revenue, {_r2avg('P', 8)} AS avg_payment_per_service
FROM claims WHERE npi IS NOT NULL
GROUP BY npi, year ORDER BY provider_id, year DESC NULLS LAST
"""

YOY_PROCEDURE_TRENDS = CLAIMS_CTE + f"""
SELECT code AS procedure_code, year, count(DISTINCT npi) AS providers_offering,
  {_int('sum(S)')} AS annual_services_nationwide, {_int('sum(B)')} AS annual_patients_nationwide,
  {_r2avg('P', 8)} AS avg_payment_per_service, {_r2d('sum(xPS)')} AS total_paid_nationwide
FROM claims WHERE code IS NOT NULL
GROUP BY code, year ORDER BY procedure_code, year DESC NULLS LAST
"""

EXECUTIVE_KPI_SUMMARY_PUBLIC_API = CLAIMS_CTE + f"""
SELECT max(year) AS data_year, count(DISTINCT npi) AS total_providers, count(DISTINCT code) AS unique_procedures,
  {_int('sum(S)')} AS total_services_rendered, {_int('sum(B)')} AS total_beneficiaries_served,
  {_r2d('sum(xCS)')} AS total_submitted_charges, {_r2d('sum(xAS)')} AS total_allowed_charges,
  {_r2d('sum(xPS)')} AS total_paid,
  {_r2(_div('100.0 * ' + _dbl('sum(xPS)'), _dbl('sum(xCS)')))} AS overall_payment_ratio_pct,
  {_r2(_div(_dbl('sum(S)'), _dbl('sum(B)')))} AS avg_services_per_beneficiary
FROM claims
"""

PROVIDER_REVENUE_PERCENTILES = CLAIMS_CTE + f"""
, g AS (SELECT npi, sum(xPS) AS m, sum(S) AS sS FROM claims WHERE npi IS NOT NULL GROUP BY npi),
r AS (
  SELECT *, percent_rank() OVER (ORDER BY m ASC NULLS LAST) AS pr,
    100.0 * CAST(m AS DOUBLE) / nullif(CAST(sum(m) OVER () AS DOUBLE), 0) AS share
  FROM g
)
SELECT npi AS provider_id, {_r2d('m')} AS provider_total_paid, {_r2('share')} AS pct_of_total_paid,
  {_int('sS')} AS provider_service_count, pr AS revenue_percentile,
  CASE WHEN pr >= 0.9 THEN 'Top 10%' WHEN pr >= 0.75 THEN 'Top 25%' WHEN pr >= 0.5 THEN 'Top 50%'
       ELSE 'Bottom 50%' END AS performance_tier
FROM r ORDER BY provider_total_paid DESC NULLS LAST, provider_id
"""

PROCEDURE_VOLUME_PERCENTILES = CLAIMS_CTE + f"""
, g AS (SELECT code, sum(S) AS m, count(DISTINCT npi) AS provider_count FROM claims WHERE code IS NOT NULL GROUP BY code),
r AS (
  SELECT *, percent_rank() OVER (ORDER BY m ASC NULLS LAST) AS pr,
    100.0 * CAST(m AS DOUBLE) / nullif(CAST(sum(m) OVER () AS DOUBLE), 0) AS share
  FROM g
)
SELECT code AS procedure_code, {_int('m')} AS procedure_volume, {_r2('share')} AS pct_of_total_volume,
  provider_count, pr AS volume_percentile,
  CASE WHEN pr >= 0.9 THEN 'Top 10% (High Volume)' WHEN pr >= 0.75 THEN 'Top 25% (Medium-High Volume)'
       WHEN pr >= 0.5 THEN 'Top 50% (Medium Volume)' ELSE 'Bottom 50% (Low Volume)' END AS volume_tier
FROM r ORDER BY procedure_volume DESC NULLS LAST, procedure_code
"""

DATA_QUALITY_OVERVIEW = CLAIMS_CTE + f"""
SELECT year, count(*) AS total_records, count(DISTINCT npi) AS unique_providers,
  count(DISTINCT code) AS unique_procedures, count(npi) AS records_with_provider,
  count(code) AS records_with_procedure, count(srvcs_txt) AS records_with_services,
  count(benes_txt) AS records_with_beneficiaries, count(pymt_txt) AS records_with_payment,
  {_r2('100.0 * count(npi) / count(*)')} AS provider_completeness_pct,
  {_r2('100.0 * count(pymt_txt) / count(*)')} AS payment_completeness_pct
FROM claims GROUP BY year ORDER BY year DESC NULLS LAST
"""

# --- dashboards --------------------------------------------------------------------------

DASH_CARDS = CLAIMS_CTE + """
SELECT CAST(sum(S) AS DOUBLE) AS total_services, count(DISTINCT npi) AS unique_providers, count(DISTINCT code) AS unique_procedures,
  (CAST(sum(P) AS DOUBLE) / nullif(count(P), 0)) AS avg_payment, CAST(sum(P) AS DOUBLE) AS sum_avg_payment, CAST(sum(B) AS DOUBLE) AS total_beneficiaries, CAST(sum(C) AS DOUBLE) AS sum_avg_charge
FROM claims
"""

DASH_TOP_PROVIDERS_BY_SERVICES = CLAIMS_CTE + """
SELECT npi AS provider_id, CAST(sum(S) AS DOUBLE) AS total_services FROM claims GROUP BY npi
ORDER BY total_services DESC NULLS LAST, provider_id ASC NULLS LAST LIMIT 20
"""

DASH_TOP_PROCEDURES = CLAIMS_CTE + """
SELECT code AS procedure_code, CAST(sum(S) AS DOUBLE) AS total_services FROM claims GROUP BY code
ORDER BY total_services DESC NULLS LAST, procedure_code ASC NULLS LAST LIMIT 20
"""

DASH_TOP_PROVIDERS_BY_AVG_PAYMENT = CLAIMS_CTE + """
SELECT npi AS provider_id, (CAST(sum(P) AS DOUBLE) / nullif(count(P), 0)) AS avg_payment FROM claims GROUP BY npi
ORDER BY avg_payment DESC NULLS LAST, provider_id ASC NULLS LAST LIMIT 20
"""

DASH_TOP_PROVIDERS_BY_PAYMENT_SUM = CLAIMS_CTE + """
SELECT npi AS provider_id, CAST(sum(P) AS DOUBLE) AS sum_avg_payment FROM claims GROUP BY npi
ORDER BY sum_avg_payment DESC NULLS LAST, provider_id ASC NULLS LAST LIMIT 20
"""

DASH_PROVIDER_PROCEDURE_TABLE = CLAIMS_CTE + """
SELECT npi AS provider_id, code AS procedure_code, CAST(sum(S) AS DOUBLE) AS total_services, CAST(sum(B) AS DOUBLE) AS total_beneficiaries,
  (CAST(sum(C) AS DOUBLE) / nullif(count(C), 0)) AS avg_charge, (CAST(sum(P) AS DOUBLE) / nullif(count(P), 0)) AS avg_payment
FROM claims GROUP BY npi, code ORDER BY total_services DESC NULLS LAST, provider_id, procedure_code
"""

DASH_COST_SCATTER = CLAIMS_CTE + """
SELECT code AS procedure_code, (CAST(sum(C) AS DOUBLE) / nullif(count(C), 0)) AS avg_charge, (CAST(sum(P) AS DOUBLE) / nullif(count(P), 0)) AS avg_payment, count(DISTINCT npi) AS provider_count
FROM claims GROUP BY code
"""

DASH_CONCENTRATION_SCATTER = CLAIMS_CTE + """
SELECT npi AS provider_id, CAST(sum(B) AS DOUBLE) AS total_beneficiaries, CAST(sum(S) AS DOUBLE) AS total_services FROM claims GROUP BY npi
"""


def _histogram(measure: str) -> str:
    return CLAIMS_CTE + f"""
, v AS (SELECT {measure} AS x FROM claims WHERE {measure} IS NOT NULL),
s AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS n FROM v),
b AS (
  SELECT CASE WHEN s.hi = s.lo THEN 0
              ELSE least(9, CAST(floor(10 * (v.x - s.lo) / (s.hi - s.lo)) AS INTEGER)) END AS bin
  FROM v, s
),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(10))
SELECT bins.bin AS bin,
  s.lo + bins.bin * ((s.hi - s.lo) / 10) AS bin_start,
  s.lo + (bins.bin + 1) * ((s.hi - s.lo) / 10) AS bin_end,
  (SELECT count(*) FROM b WHERE b.bin = bins.bin) AS row_count
FROM bins, s WHERE s.n > 0 ORDER BY bin
"""


DASH_BENEFICIARY_HISTOGRAM = _histogram("dB")
DASH_PAYMENT_HISTOGRAM = _histogram("dP")

# --- staging and quality -----------------------------------------------------------------

STAGED_CTE = """
WITH staged AS (
  SELECT
    nullif(Rndrng_NPI, '') AS rndrng_npi,
    nullif(Rndrng_Prvdr_Last_Org_Name, '') AS rndrng_prvdr_last_org_name,
    nullif(Rndrng_Prvdr_First_Name, '') AS rndrng_prvdr_first_name,
    nullif(Rndrng_Prvdr_Crdntls, '') AS rndrng_prvdr_crdntls,
    nullif(Rndrng_Prvdr_Ent_Cd, '') AS rndrng_prvdr_ent_cd,
    nullif(Rndrng_Prvdr_City, '') AS rndrng_prvdr_city,
    nullif(Rndrng_Prvdr_State_Abrvtn, '') AS rndrng_prvdr_state_abrvtn,
    nullif(Rndrng_Prvdr_Zip5, '') AS rndrng_prvdr_zip5,
    nullif(Rndrng_Prvdr_Type, '') AS rndrng_prvdr_type,
    nullif(HCPCS_Cd, '') AS hcpcs_cd,
    nullif(HCPCS_Desc, '') AS hcpcs_desc,
    nullif(HCPCS_Drug_Ind, '') AS hcpcs_drug_ind,
    nullif(Place_Of_Srvc, '') AS place_of_srvc,
    nullif(Tot_Benes, '') AS tot_benes,
    nullif(Tot_Srvcs, '') AS tot_srvcs,
    nullif(Tot_Bene_Day_Srvcs, '') AS tot_bene_day_srvcs,
    nullif(Avg_Sbmtd_Chrg, '') AS avg_sbmtd_chrg,
    nullif(Avg_Mdcr_Alowd_Amt, '') AS avg_mdcr_alowd_amt,
    nullif(Avg_Mdcr_Pymt_Amt, '') AS avg_mdcr_pymt_amt,
    nullif(Avg_Mdcr_Stdzd_Amt, '') AS avg_mdcr_stdzd_amt,
    nullif(source_file, '') AS source_file,
    file_modified_at,
    TRY_CAST(nullif(regexp_extract(source_file, 'year=([0-9]{4})', 1), '') AS INTEGER) AS year
  FROM provider_claims
), keyed AS (
  SELECT *,
    md5(concat_ws('|', rndrng_npi, hcpcs_cd, place_of_srvc, CAST(year AS VARCHAR))) AS record_id,
    TIMESTAMPTZ '2027-01-01 00:00:00+00' AS ingestion_timestamp
  FROM staged
), flagged AS (
  SELECT *,
    CASE WHEN rndrng_npi IS NULL OR hcpcs_cd IS NULL OR tot_benes IS NULL OR avg_sbmtd_chrg IS NULL
         THEN 1 ELSE 0 END AS critical_null_violation,
    CASE WHEN TRY_CAST(avg_sbmtd_chrg AS DECIMAL(12,2)) < TRY_CAST(avg_mdcr_alowd_amt AS DECIMAL(12,2))
           OR TRY_CAST(avg_mdcr_alowd_amt AS DECIMAL(12,2)) < TRY_CAST(avg_mdcr_pymt_amt AS DECIMAL(12,2))
         THEN 1 ELSE 0 END AS financial_order_violation,
    CASE WHEN trunc(TRY_CAST(tot_benes AS DOUBLE)) > trunc(TRY_CAST(tot_srvcs AS DOUBLE))
         THEN 1 ELSE 0 END AS beneficiary_logic_violation,
    CASE WHEN TRY_CAST(avg_sbmtd_chrg AS DECIMAL(12,2)) < 0 OR TRY_CAST(avg_mdcr_alowd_amt AS DECIMAL(12,2)) < 0
           OR TRY_CAST(avg_mdcr_pymt_amt AS DECIMAL(12,2)) < 0
         THEN 1 ELSE 0 END AS negative_value_violation
  FROM keyed
), checked AS (
  SELECT *,
    CASE WHEN critical_null_violation = 0 AND financial_order_violation = 0
          AND beneficiary_logic_violation = 0 AND negative_value_violation = 0 THEN 1 ELSE 0 END AS quality_pass
  FROM flagged
)
"""

_MEASURE_TEXT = "tot_benes, tot_srvcs, avg_sbmtd_chrg, avg_mdcr_alowd_amt, avg_mdcr_pymt_amt"
_FLAGS = "critical_null_violation, financial_order_violation, beneficiary_logic_violation, negative_value_violation"

CLAIMS_QUALITY_FLAGS = STAGED_CTE + f"""
SELECT record_id, year, rndrng_npi, hcpcs_cd, place_of_srvc, {_MEASURE_TEXT}, {_FLAGS}, quality_pass FROM checked
"""

CLAIMS_PASSED = STAGED_CTE + f"""
SELECT record_id, year, rndrng_npi, hcpcs_cd, place_of_srvc, {_MEASURE_TEXT}, file_modified_at, ingestion_timestamp
FROM checked WHERE quality_pass = 1
"""

CLAIMS_QUARANTINE = STAGED_CTE + f"""
SELECT rndrng_npi, hcpcs_cd, {_MEASURE_TEXT}, year, {_FLAGS} FROM checked WHERE quality_pass = 0
"""


def _metrics(group: str = "", keys: str = "") -> str:
    return f"""
, m AS (
  SELECT {keys} count(*) AS total_records, CAST(sum(quality_pass) AS BIGINT) AS records_passed,
    CAST(sum(critical_null_violation) AS BIGINT) AS null_violations,
    CAST(sum(financial_order_violation) AS BIGINT) AS financial_violations,
    CAST(sum(beneficiary_logic_violation) AS BIGINT) AS beneficiary_violations,
    CAST(sum(negative_value_violation) AS BIGINT) AS negative_violations
  FROM checked {group}
), s AS (
  SELECT *, coalesce(records_passed, 0) AS passed,
    CASE WHEN total_records > 0 THEN 100.0 * coalesce(records_passed, 0) / total_records ELSE 0.0 END AS score
  FROM m
)
"""


CLAIMS_QUALITY_METRICS = STAGED_CTE + _metrics() + f"""
SELECT total_records, passed AS records_passed, total_records - passed AS records_failed,
  coalesce(null_violations, 0) AS null_violations, coalesce(financial_violations, 0) AS financial_violations,
  coalesce(beneficiary_violations, 0) AS beneficiary_violations, coalesce(negative_violations, 0) AS negative_violations,
  {_r2('score')} AS quality_score,
  CASE WHEN score >= 95 THEN 'PASSED' WHEN score >= 80 THEN 'WARNING' ELSE 'FAILED' END AS status,
  score >= 80 AS gate_open
FROM s
"""

CLAIMS_QUALITY_BY_FILE = STAGED_CTE + _metrics("GROUP BY source_file, file_modified_at, year", "source_file, file_modified_at, year,") + f"""
SELECT source_file, file_modified_at, year, total_records, passed AS records_passed, total_records - passed AS records_failed,
  null_violations, financial_violations, beneficiary_violations, negative_violations,
  {_r2('score')} AS quality_score,
  CASE WHEN score >= 95 THEN 'PASSED' WHEN score >= 80 THEN 'WARNING' ELSE 'FAILED' END AS status
FROM s ORDER BY file_modified_at, source_file
"""

QUARANTINE_SUMMARY_BY_YEAR = STAGED_CTE + f"""
, y AS (SELECT year, count(*) AS year_rows FROM checked GROUP BY year),
f AS (
  SELECT year, CAST(critical_null_violation AS VARCHAR) || CAST(financial_order_violation AS VARCHAR)
      || CAST(beneficiary_logic_violation AS VARCHAR) || CAST(negative_value_violation AS VARCHAR) AS violation_pattern,
    count(*) AS failed_rows
  FROM checked WHERE quality_pass = 0 GROUP BY ALL
)
SELECT f.year, violation_pattern, failed_rows, {_r2('100.0 * failed_rows / y.year_rows')} AS share_of_year_pct
FROM f JOIN y ON f.year IS NOT DISTINCT FROM y.year
ORDER BY f.year DESC NULLS LAST, failed_rows DESC, violation_pattern
"""

CLAIMS_TYPE_RANGE_RULES = STAGED_CTE + """
, u AS (
  SELECT record_id, year,
    (CASE WHEN tot_benes IS NOT NULL AND NOT regexp_full_match(tot_benes, '[+-]?[0-9]+(\\.[0-9]+)?') THEN 1 ELSE 0 END
   + CASE WHEN tot_srvcs IS NOT NULL AND NOT regexp_full_match(tot_srvcs, '[+-]?[0-9]+(\\.[0-9]+)?') THEN 1 ELSE 0 END
   + CASE WHEN avg_sbmtd_chrg IS NOT NULL AND NOT regexp_full_match(avg_sbmtd_chrg, '[+-]?[0-9]+(\\.[0-9]+)?') THEN 1 ELSE 0 END
   + CASE WHEN avg_mdcr_alowd_amt IS NOT NULL AND NOT regexp_full_match(avg_mdcr_alowd_amt, '[+-]?[0-9]+(\\.[0-9]+)?') THEN 1 ELSE 0 END
   + CASE WHEN avg_mdcr_pymt_amt IS NOT NULL AND NOT regexp_full_match(avg_mdcr_pymt_amt, '[+-]?[0-9]+(\\.[0-9]+)?') THEN 1 ELSE 0 END
    ) AS n
  FROM keyed
)
SELECT record_id, year, CAST(n AS INTEGER) AS uncastable_count, CASE WHEN n > 0 THEN 1 ELSE 0 END AS type_violation,
  CASE WHEN year IS NULL OR year NOT BETWEEN 2013 AND 2023 THEN 1 ELSE 0 END AS range_violation
FROM u
"""

_LATEST = """
, latest AS (
  SELECT * FROM checked WHERE quality_pass = 1
  QUALIFY row_number() OVER (
    PARTITION BY record_id ORDER BY file_modified_at DESC,
      rndrng_npi ASC NULLS FIRST, rndrng_prvdr_last_org_name ASC NULLS FIRST, rndrng_prvdr_first_name ASC NULLS FIRST,
      rndrng_prvdr_crdntls ASC NULLS FIRST, rndrng_prvdr_ent_cd ASC NULLS FIRST, rndrng_prvdr_city ASC NULLS FIRST,
      rndrng_prvdr_state_abrvtn ASC NULLS FIRST, rndrng_prvdr_zip5 ASC NULLS FIRST, rndrng_prvdr_type ASC NULLS FIRST,
      hcpcs_cd ASC NULLS FIRST, hcpcs_desc ASC NULLS FIRST, hcpcs_drug_ind ASC NULLS FIRST, place_of_srvc ASC NULLS FIRST,
      tot_benes ASC NULLS FIRST, tot_srvcs ASC NULLS FIRST, tot_bene_day_srvcs ASC NULLS FIRST,
      avg_sbmtd_chrg ASC NULLS FIRST, avg_mdcr_alowd_amt ASC NULLS FIRST, avg_mdcr_pymt_amt ASC NULLS FIRST,
      avg_mdcr_stdzd_amt ASC NULLS FIRST, source_file ASC NULLS FIRST) = 1
)
"""

_FLAGSHIP_CLAIMS = """
, claims AS (
  SELECT rndrng_npi AS npi, hcpcs_cd AS code, avg_mdcr_pymt_amt AS pymt_txt, year,
    TRY_CAST(tot_srvcs AS DECIMAL(28,6)) AS S,
    TRY_CAST(tot_benes AS DECIMAL(28,6)) AS B,
    TRY_CAST(avg_sbmtd_chrg AS DECIMAL(28,8)) AS C,
    TRY_CAST(avg_mdcr_alowd_amt AS DECIMAL(28,8)) AS A,
    TRY_CAST(avg_mdcr_pymt_amt AS DECIMAL(28,8)) AS P,
    CAST(TRY_CAST(avg_sbmtd_chrg AS DECIMAL(28,8)) AS DECIMAL(38,8)) * TRY_CAST(tot_srvcs AS DECIMAL(28,6)) AS xCS,
    CAST(TRY_CAST(avg_mdcr_alowd_amt AS DECIMAL(28,8)) AS DECIMAL(38,8)) * TRY_CAST(tot_srvcs AS DECIMAL(28,6)) AS xAS,
    CAST(TRY_CAST(avg_mdcr_pymt_amt AS DECIMAL(28,8)) AS DECIMAL(38,8)) * TRY_CAST(tot_srvcs AS DECIMAL(28,6)) AS xPS
  FROM latest
  WHERE (SELECT CASE WHEN count(*) > 0 THEN 100.0 * sum(quality_pass) / count(*) ELSE 0 END FROM checked) >= 80
)
"""

FLAGSHIP_PROVIDER_REVENUE = STAGED_CTE + _LATEST + _FLAGSHIP_CLAIMS + PROVIDER_REVENUE_PERFORMANCE_BODY

# --- API load jobs -------------------------------------------------------------------------

_STAGED_COLS = """rndrng_npi, rndrng_prvdr_last_org_name, rndrng_prvdr_first_name, rndrng_prvdr_crdntls,
  rndrng_prvdr_ent_cd, rndrng_prvdr_city, rndrng_prvdr_state_abrvtn, rndrng_prvdr_zip5, rndrng_prvdr_type,
  hcpcs_cd, hcpcs_desc, hcpcs_drug_ind, place_of_srvc, tot_benes, tot_srvcs, tot_bene_day_srvcs,
  avg_sbmtd_chrg, avg_mdcr_alowd_amt, avg_mdcr_pymt_amt, avg_mdcr_stdzd_amt, source_file, file_modified_at,
  year, record_id, ingestion_timestamp"""

API_CLAIMS_STAGE = STAGED_CTE + f"SELECT {_STAGED_COLS} FROM keyed"

API_CLAIMS_QUALITY = STAGED_CTE + _metrics() + f"""
SELECT 'public-api-data-quality' AS job_run_id, TIMESTAMPTZ '2027-01-01 00:00:00+00' AS "timestamp",
  DATE '2027-01-01' AS execution_date, total_records AS records_processed, passed AS records_passed,
  total_records - passed AS records_failed, {_r2('score')} AS quality_score,
  coalesce(null_violations, 0) AS null_violations, coalesce(financial_violations, 0) AS financial_violations,
  coalesce(beneficiary_violations, 0) AS beneficiary_violations, coalesce(negative_violations, 0) AS negative_violations,
  CASE WHEN score >= 95 THEN 'PASSED' WHEN score >= 80 THEN 'WARNING' ELSE 'FAILED' END AS status,
  CAST(epoch(TIMESTAMPTZ '2027-01-01 00:00:00+00') AS BIGINT) + 7776000 AS ttl_timestamp
FROM s
"""

API_CLAIMS_CURATE = STAGED_CTE + _LATEST + f"SELECT {_STAGED_COLS} FROM latest"

API_CLAIMS_LOAD = STAGED_CTE + _LATEST + f"""
SELECT {_STAGED_COLS} FROM latest
WHERE (SELECT CASE WHEN count(*) > 0 THEN 100.0 * sum(quality_pass) / count(*) ELSE 0 END FROM checked) >= 80
"""

_RELOAD_COLS = """record_id, year, rndrng_npi, hcpcs_cd, place_of_srvc, tot_benes, tot_srvcs, avg_sbmtd_chrg,
  avg_mdcr_alowd_amt, avg_mdcr_pymt_amt, file_modified_at"""


def _latest_where(cond: str) -> str:
    return _LATEST.replace("SELECT * FROM checked WHERE quality_pass = 1", f"SELECT * FROM checked WHERE quality_pass = 1 AND {cond}")


def _gate(cond: str) -> str:
    return f"(SELECT CASE WHEN count(*) > 0 THEN 100.0 * sum(quality_pass) / count(*) ELSE 0 END FROM checked WHERE {cond}) >= 80"


API_CLAIMS_YEAR_RELOAD = (
    STAGED_CTE
    + _latest_where("file_modified_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00'").replace("latest AS", "first_build AS")
    + _latest_where("year = 2021").replace("latest AS", "reloaded AS")
    + f"""
SELECT {_RELOAD_COLS} FROM first_build
WHERE (year IS NULL OR year <> 2021) AND {_gate("file_modified_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00'")}
UNION ALL
SELECT {_RELOAD_COLS} FROM reloaded
WHERE {_gate("file_modified_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00'")} AND {_gate("year = 2021")}
"""
)

# --- catalog, stored results and time travel -----------------------------------------------

KPI_VIEW_CATALOG = """
SELECT * FROM (VALUES
  ('beneficiary_concentration_analysis', TRUE), ('data_quality_overview', TRUE),
  ('executive_kpi_summary_public_api', TRUE), ('procedure_cost_efficiency', TRUE),
  ('procedure_volume_percentiles', TRUE), ('provider_charge_accuracy', TRUE),
  ('provider_revenue_percentiles', TRUE), ('provider_revenue_performance', TRUE),
  ('provider_service_analysis', TRUE), ('provider_service_volume', TRUE), ('staged_data', FALSE),
  ('top_procedures_by_volume', TRUE), ('yoy_procedure_trends', TRUE), ('yoy_provider_trends', TRUE)
) AS t(view_name, kpi)
"""

KPI_RESULT_EXPORT = PROVIDER_REVENUE_PERFORMANCE

CLAIMS_AS_OF = STAGED_CTE + _latest_where("file_modified_at <= TIMESTAMPTZ '2025-06-30 00:00:00+00'") + f"""
SELECT {_RELOAD_COLS} FROM latest
"""

PROVIDER_YOY_CHANGE = CLAIMS_CTE + f"""
, g AS (
  SELECT npi, year, CAST(sum(S) AS DOUBLE) AS services, sum(xPS) AS paid_exact, CAST(sum(xPS) AS DOUBLE) AS paid
  FROM claims WHERE npi IS NOT NULL AND year IS NOT NULL GROUP BY npi, year
), l AS (
  SELECT *, lag(year) OVER (PARTITION BY npi ORDER BY year) AS previous_year,
    lag(services) OVER (PARTITION BY npi ORDER BY year) AS ps,
    lag(paid) OVER (PARTITION BY npi ORDER BY year) AS pp
  FROM g
)
SELECT npi AS provider_id, year, services, {_r2d('paid_exact')} AS paid, previous_year,
  {_r2('(100.0 * (services - ps) / nullif(ps, 0))')} AS services_change_pct,
  {_r2('(100.0 * (paid - pp) / nullif(pp, 0))')} AS paid_change_pct
FROM l ORDER BY provider_id, year
"""

PROVIDER_PROCEDURE_MIX_SHIFT = CLAIMS_CTE + f"""
, g AS (
  SELECT npi, year, code, sum(S) AS s FROM claims
  WHERE npi IS NOT NULL AND code IS NOT NULL AND year IS NOT NULL GROUP BY ALL
), t AS (
  SELECT npi, year, code, CAST(s AS DOUBLE) / CAST(sum(s) OVER (PARTITION BY npi, year) AS DOUBLE) AS share FROM g
), y AS (
  SELECT * FROM (
    SELECT npi, year, lag(year) OVER (PARTITION BY npi ORDER BY year) AS prev_year FROM (SELECT DISTINCT npi, year FROM g)
  ) WHERE prev_year IS NOT NULL
), cur AS (
  SELECT t.npi, t.year, y.prev_year, t.code, t.share FROM t JOIN y USING (npi, year)
), prv AS (
  SELECT t.npi, y.year, y.prev_year, t.code, t.share AS prev_share FROM t JOIN y ON t.npi = y.npi AND t.year = y.prev_year
), b AS (
  SELECT coalesce(cur.npi, prv.npi) AS npi, coalesce(cur.year, prv.year) AS year,
    coalesce(cur.prev_year, prv.prev_year) AS prev_year, coalesce(cur.code, prv.code) AS code,
    coalesce(share, 0.0) AS share, coalesce(prev_share, 0.0) AS prev_share
  FROM cur FULL OUTER JOIN prv ON cur.npi = prv.npi AND cur.year = prv.year AND cur.code = prv.code
), r AS (
  SELECT *, row_number() OVER (PARTITION BY npi, year ORDER BY abs(share - prev_share) DESC, code) AS rn FROM b
)
SELECT npi AS provider_id, year, prev_year AS previous_year, code AS procedure_code,
  {_r2('(100.0 * prev_share)')} AS previous_share_pct, {_r2('(100.0 * share)')} AS share_pct,
  {_r2('(100.0 * (share - prev_share))')} AS shift_pct
FROM r WHERE rn = 1 ORDER BY provider_id, year
"""

RECORD_ID_COLLISIONS = STAGED_CTE + """
, k AS (
  SELECT record_id, coalesce(rndrng_npi, chr(0)) || chr(1) || coalesce(hcpcs_cd, chr(0)) || chr(1)
      || coalesce(place_of_srvc, chr(0)) || chr(1) || coalesce(CAST(year AS VARCHAR), chr(0)) AS parts,
    count(*) AS n
  FROM keyed GROUP BY ALL
)
SELECT record_id, count(*) AS key_variants, CAST(sum(n) AS BIGINT) AS rows FROM k
GROUP BY record_id HAVING count(*) > 1 ORDER BY rows DESC, record_id
"""
