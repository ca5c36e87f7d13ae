"""Reference SQL (DuckDB dialect) stating what the profile, masking, retention and page jobs return."""

from __future__ import annotations

from carelake.functions.columns import PLAIN_NUMBER

# Raw claims columns in table order, and whether each holds text.
_RAW_COLUMNS = [
    ("Rndrng_NPI", True), ("Rndrng_Prvdr_Last_Org_Name", True), ("Rndrng_Prvdr_First_Name", True),
    ("Rndrng_Prvdr_Crdntls", True), ("Rndrng_Prvdr_Ent_Cd", True), ("Rndrng_Prvdr_City", True),
    ("Rndrng_Prvdr_State_Abrvtn", True), ("Rndrng_Prvdr_Zip5", True), ("Rndrng_Prvdr_Type", True),
    ("HCPCS_Cd", True), ("HCPCS_Desc", True), ("HCPCS_Drug_Ind", True), ("Place_Of_Srvc", True),
    ("Tot_Benes", True), ("Tot_Srvcs", True), ("Tot_Bene_Day_Srvcs", True), ("Avg_Sbmtd_Chrg", True),
    ("Avg_Mdcr_Alowd_Amt", True), ("Avg_Mdcr_Pymt_Amt", True), ("Avg_Mdcr_Stdzd_Amt", True),
    ("source_file", True), ("file_modified_at", False),
]

_NUM = PLAIN_NUMBER.removeprefix("^").removesuffix(r"\z")


def _profile_part(i: int, name: str, text: bool) -> str:
    if text:
        v = f"nullif(\"{name}\", '')"
        return f"""SELECT {i} AS ordinal, '{name}' AS column_name, count(*) AS row_count,
  count(*) - count({v}) AS null_count, count(DISTINCT {v}) AS distinct_count,
  count(*) FILTER (WHERE {v} IS NOT NULL AND NOT regexp_full_match({v}, '{_NUM}')) AS non_numeric_count,
  CAST(min(length({v})) AS INTEGER) AS min_length, CAST(max(length({v})) AS INTEGER) AS max_length
FROM provider_claims"""
    return f"""SELECT {i}, '{name}', count(*), count(*) - count("{name}"), count(DISTINCT "{name}"),
  CAST(NULL AS BIGINT), CAST(NULL AS INTEGER), CAST(NULL AS INTEGER) FROM provider_claims"""


CLAIMS_PROFILE = "\nUNION ALL\n".join(_profile_part(i, n, t) for i, (n, t) in enumerate(_RAW_COLUMNS, start=1)) + "\nORDER BY ordinal"

_MEASURES = [
    ("services", "Tot_Srvcs"), ("beneficiaries", "Tot_Benes"), ("charge", "Avg_Sbmtd_Chrg"),
    ("allowed", "Avg_Mdcr_Alowd_Amt"), ("paid", "Avg_Mdcr_Pymt_Amt"),
]

_LONG = "\nUNION ALL\n".join(
    f"SELECT '{m}' AS measure, TRY_CAST(nullif({c}, '') AS DOUBLE) AS x FROM provider_claims" for m, c in _MEASURES
)

CLAIMS_MEASURE_OUTLIERS = f"""
WITH long AS ({_LONG}),
q AS (SELECT measure, count(x) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM long GROUP BY measure),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT f.measure, f.n, q1, q3, lower_fence, upper_fence,
  count(*) FILTER (WHERE x < lower_fence) AS low_outliers, count(*) FILTER (WHERE x > upper_fence) AS high_outliers
FROM f JOIN long USING (measure) GROUP BY ALL ORDER BY f.measure
"""

_EXPECTED = {
    "rndrng_npi": (True, False), "hcpcs_cd": (True, False), "tot_benes": (True, True), "avg_sbmtd_chrg": (True, True),
    "place_of_srvc": (False, False), "tot_srvcs": (False, True), "avg_mdcr_alowd_amt": (False, True),
    "avg_mdcr_pymt_amt": (False, True),
}


def _drift_part(name: str, text: bool) -> str:
    low = name.lower()
    req, num = _EXPECTED.get(low, (False, False))
    status = "present" if low in _EXPECTED else "extra"
    nulls = f"count(*) FILTER (WHERE \"{name}\" IS NULL OR CAST(\"{name}\" AS VARCHAR) = '')"
    bad = (
        f"count(*) FILTER (WHERE nullif(\"{name}\", '') IS NOT NULL AND NOT regexp_full_match(\"{name}\", '{_NUM}'))"
        if num else "CAST(0 AS BIGINT)"
    )
    return f"""SELECT '{low}' AS column_name, '{status}' AS status, {str(req).upper()} AS required,
  {nulls} AS null_count, {bad} AS failed_casts, TRUE AS ok FROM provider_claims"""


CLAIMS_SCHEMA_DRIFT = "\nUNION ALL\n".join(_drift_part(n, t) for n, t in _RAW_COLUMNS) + "\nORDER BY column_name"

CLAIMS_MASKED_VIEW = """
WITH c AS (
  SELECT nullif(Rndrng_NPI, '') AS rndrng_npi, nullif(Rndrng_Prvdr_Last_Org_Name, '') AS last_name,
    nullif(Rndrng_Prvdr_First_Name, '') AS first_name, nullif(Rndrng_Prvdr_Ent_Cd, '') AS ent,
    nullif(Rndrng_Prvdr_State_Abrvtn, '') AS state, nullif(HCPCS_Cd, '') AS hcpcs_cd,
    nullif(Place_Of_Srvc, '') AS place_of_srvc, nullif(Tot_Srvcs, '') AS tot_srvcs,
    nullif(Avg_Mdcr_Pymt_Amt, '') AS avg_mdcr_pymt_amt,
    TRY_CAST(nullif(regexp_extract(source_file, 'year=([0-9]{4})', 1), '') AS INTEGER) AS year
  FROM provider_claims
)
SELECT rndrng_npi,
  CASE WHEN ent = 'I' THEN sha256(last_name) ELSE last_name END AS rndrng_prvdr_last_org_name,
  CASE WHEN ent = 'I' THEN sha256(first_name) ELSE first_name END AS rndrng_prvdr_first_name,
  ent AS rndrng_prvdr_ent_cd, state AS rndrng_prvdr_state_abrvtn, hcpcs_cd, place_of_srvc, tot_srvcs,
  avg_mdcr_pymt_amt, year
FROM c WHERE state IN ('CA', 'NY', 'TX')
"""


def _retention(activity: str, prefix: str) -> str:
    return f"""
WITH a AS ({activity}),
per AS (
  SELECT a.p, count(*) AS active,
    count(*) FILTER (WHERE EXISTS (SELECT 1 FROM a b WHERE b.e = a.e AND b.p = a.p + 1)) AS retained
  FROM a GROUP BY a.p
),
news AS (
  SELECT a.p - 1 AS p, count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM a b WHERE b.e = a.e AND b.p = a.p - 1)) AS new_next
  FROM a GROUP BY a.p
)
SELECT CAST(per.p AS INTEGER) AS year, active AS active_{prefix}, retained, active - retained AS churned,
  coalesce(new_next, 0) AS new_next_year,
  sign(100.0 * retained / active) * floor(abs(100.0 * retained / active) * 100 + 0.5) / 100 AS retention_pct
FROM per LEFT JOIN news USING (p)
WHERE per.p < (SELECT max(p) FROM a)
ORDER BY year
"""


PROVIDER_RETENTION_CHURN = _retention(
    """SELECT DISTINCT nullif(Rndrng_NPI, '') AS e,
         TRY_CAST(nullif(regexp_extract(source_file, 'year=([0-9]{4})', 1), '') AS INTEGER) AS p
       FROM provider_claims WHERE nullif(Rndrng_NPI, '') IS NOT NULL
         AND regexp_extract(source_file, 'year=([0-9]{4})', 1) <> ''""",
    "providers",
)

ORDER_CUSTOMER_RETENTION = _retention(
    "SELECT DISTINCT o_custkey AS e, year(o_orderdate) AS p FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL",
    "customers",
)

_PAGES_CTE = """
WITH v AS (
  SELECT *, http_status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY'
      AND coalesce(list_bool_and(list_transform(json_extract(body, '$[*]'), lambda x: json_type(x) = 'OBJECT')), TRUE) AS ok
  FROM api_pages
), chosen AS (
  SELECT * FROM v WHERE ok QUALIFY row_number() OVER (PARTITION BY dataset_id, page_offset ORDER BY request_id DESC) = 1
), aligned AS (
  SELECT *, page_offset // page_size AS page_index, json_array_length(body) AS n FROM chosen WHERE page_offset % page_size = 0
), stops AS (
  SELECT dataset_id, min(page_index) AS stop_index FROM aligned WHERE n < page_size GROUP BY dataset_id
), taken AS (
  SELECT a.* FROM aligned a JOIN stops s USING (dataset_id) WHERE a.page_index <= s.stop_index
), recs AS (
  SELECT dataset_year, unnest(json_extract(body, '$[*]')) AS r FROM taken
)
"""

_API_COLS = [
    "rndrng_npi", "rndrng_prvdr_last_org_name", "rndrng_prvdr_first_name", "rndrng_prvdr_crdntls",
    "rndrng_prvdr_ent_cd", "rndrng_prvdr_state_abrvtn", "rndrng_prvdr_zip5", "rndrng_prvdr_type", "hcpcs_cd",
    "hcpcs_desc", "hcpcs_drug_ind", "place_of_srvc", "tot_benes", "tot_srvcs", "avg_sbmtd_chrg",
    "avg_mdcr_alowd_amt", "avg_mdcr_pymt_amt",
]

API_PAGES_TO_RAW = _PAGES_CTE + """
, kv AS (
  SELECT dataset_year, map_from_entries(list_transform(json_keys(r),
           lambda k: {'k': lower(k), 'v': json_extract_string(r, '$."' || k || '"')})) AS m
  FROM recs
)
SELECT """ + ", ".join(f"nullif(m['{c}'], '') AS {c}" for c in _API_COLS) + """, CAST(dataset_year AS INTEGER) AS year
FROM kv
"""

JSON_RECORDS_SCHEMA_INFERENCE = _PAGES_CTE + """
, kv AS (
  SELECT unnest(json_keys(r)) AS k, r FROM recs
), t AS (
  SELECT k, CASE json_type(r, '$."' || k || '"')
      WHEN 'NULL' THEN 'null' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
      WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS t,
    json_extract_string(r, '$."' || k || '"') AS s
  FROM kv
)
SELECT k AS field_name,
  CASE WHEN count(DISTINCT t) FILTER (WHERE t <> 'null') = 0 THEN 'null'
       WHEN count(DISTINCT t) FILTER (WHERE t <> 'null') = 1 THEN max(t) FILTER (WHERE t <> 'null')
       ELSE 'mixed' END AS json_type,
  count(*) AS records_with_field, count(*) FILTER (WHERE t = 'null') AS null_count,
  count(*) FILTER (WHERE t = 'string' AND s = '') AS empty_count,
  (SELECT count(*) FROM recs) AS total_records
FROM t GROUP BY k ORDER BY field_name
"""

CLAIMS_KEY_SKEW = """
WITH pairs AS (
  SELECT 'rndrng_npi' AS key_column, nullif(Rndrng_NPI, '') AS key_value FROM provider_claims
  UNION ALL
  SELECT 'hcpcs_cd', nullif(HCPCS_Cd, '') FROM provider_claims
), c AS (
  SELECT key_column, key_value, count(*) AS rows FROM pairs GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY key_column ORDER BY rows DESC, key_value ASC NULLS LAST) AS rank FROM c
)
SELECT key_column, key_value, rows,
  sign(100.0 * rows / (SELECT count(*) FROM provider_claims))
    * floor(abs(100.0 * rows / (SELECT count(*) FROM provider_claims)) * 100 + 0.5) / 100 AS share_pct,
  CAST(rank AS INTEGER) AS rank
FROM r WHERE rank <= 20 ORDER BY key_column, rank
"""
