"""A masked view of the claims for restricted users (a transformation, not access control):
rows filtered by state, personal names of individual providers hashed, ZIP code dropped."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_STATES = ["CA", "NY", "TX"]


def hash_text(c: str) -> F.Column:
    """Lower-case hex SHA-256 of the UTF-8 text; NULL stays NULL."""
    return F.sha2(F.col(c), 256)


def masked_view(
    claims: DataFrame,
    allowed_states: Sequence[str] = DEFAULT_STATES,
    person_col: str = "rndrng_prvdr_ent_cd",
    person_value: str = "I",
    name_cols: Sequence[str] = ("rndrng_prvdr_last_org_name", "rndrng_prvdr_first_name"),
    drop: Sequence[str] = ("rndrng_prvdr_zip5",),
) -> DataFrame:
    person = F.col(person_col) == person_value
    out = claims.where(F.col("rndrng_prvdr_state_abrvtn").isin(list(allowed_states)))
    out = out.withColumns({c: F.when(person, hash_text(c)).otherwise(F.col(c)) for c in name_cols})
    return out.drop(*drop)
