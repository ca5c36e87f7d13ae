"""Column names and table schemas of the claims data model."""

from __future__ import annotations

from pyspark.sql import types as T

# Business columns of a raw API claims record, in raw file order (names lower-cased at staging).
CLAIM_BUSINESS_COLUMNS = [
    "rndrng_npi",
    "rndrng_prvdr_last_org_name",
    "rndrng_prvdr_first_name",
    "rndrng_prvdr_crdntls",
    "rndrng_prvdr_ent_cd",
    "rndrng_prvdr_city",
    "rndrng_prvdr_state_abrvtn",
    "rndrng_prvdr_zip5",
    "rndrng_prvdr_type",
    "hcpcs_cd",
    "hcpcs_desc",
    "hcpcs_drug_ind",
    "place_of_srvc",
    "tot_benes",
    "tot_srvcs",
    "tot_bene_day_srvcs",
    "avg_sbmtd_chrg",
    "avg_mdcr_alowd_amt",
    "avg_mdcr_pymt_amt",
    "avg_mdcr_stdzd_amt",
]

# Parts of the business key, hashed into record_id with the data year.
CLAIM_KEY_PARTS = ["rndrng_npi", "hcpcs_cd", "place_of_srvc", "year"]

# The five measures the quality rules and views read.
CLAIM_MEASURES = ["tot_benes", "tot_srvcs", "avg_sbmtd_chrg", "avg_mdcr_alowd_amt", "avg_mdcr_pymt_amt"]

FILE_COLUMNS = ["source_file", "file_modified_at"]

STAGED_CLAIM_COLUMNS = CLAIM_BUSINESS_COLUMNS + FILE_COLUMNS + ["year", "record_id", "ingestion_timestamp"]

QUALITY_FLAG_COLUMNS = [
    "critical_null_violation",
    "financial_order_violation",
    "beneficiary_logic_violation",
    "negative_value_violation",
]

STAGED_CLAIMS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in CLAIM_BUSINESS_COLUMNS]
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("file_modified_at", T.TimestampType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("record_id", T.StringType()),
        T.StructField("ingestion_timestamp", T.TimestampType()),
    ]
)

# Row image of a replicated claims-database change record.
DB_CHANGE_COLUMNS = [
    "change_seq",
    "op",
    "commit_ts",
    "landed_at",
    "claim_id",
    "rndrng_npi",
    "hcpcs_cd",
    "place_of_srvc",
    "service_date",
    "units",
    "billed_amt",
    "allowed_amt",
    "paid_amt",
    "claim_status",
    "updated_at",
]

DB_CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("change_seq", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("commit_ts", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("claim_id", T.LongType()),
        T.StructField("rndrng_npi", T.StringType()),
        T.StructField("hcpcs_cd", T.StringType()),
        T.StructField("place_of_srvc", T.StringType()),
        T.StructField("service_date", T.DateType()),
        T.StructField("units", T.IntegerType()),
        T.StructField("billed_amt", T.DecimalType(12, 2)),
        T.StructField("allowed_amt", T.DecimalType(12, 2)),
        T.StructField("paid_amt", T.DecimalType(12, 2)),
        T.StructField("claim_status", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

# Columns of a claim's current image (the change record without its change metadata).
CLAIM_IMAGE_COLUMNS = [
    "claim_id",
    "rndrng_npi",
    "hcpcs_cd",
    "place_of_srvc",
    "service_date",
    "units",
    "billed_amt",
    "allowed_amt",
    "paid_amt",
    "claim_status",
    "updated_at",
]

STAGED_DB_SCHEMA = T.StructType(
    DB_CHANGES_SCHEMA.fields
    + [T.StructField("ingestion_timestamp", T.TimestampType()), T.StructField("record_id", T.StringType())]
)

# Business columns of an API page record, in record order; the data year comes from the dataset.
API_RECORD_COLUMNS = [
    "rndrng_npi",
    "rndrng_prvdr_last_org_name",
    "rndrng_prvdr_first_name",
    "rndrng_prvdr_crdntls",
    "rndrng_prvdr_ent_cd",
    "rndrng_prvdr_state_abrvtn",
    "rndrng_prvdr_zip5",
    "rndrng_prvdr_type",
    "hcpcs_cd",
    "hcpcs_desc",
    "hcpcs_drug_ind",
    "place_of_srvc",
    "tot_benes",
    "tot_srvcs",
    "avg_sbmtd_chrg",
    "avg_mdcr_alowd_amt",
    "avg_mdcr_pymt_amt",
]
