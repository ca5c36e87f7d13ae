"""Column expressions: casts, rounding, hashing, tiers and time-zone handling."""

from carelake.functions.columns import (
    PLAIN_NUMBER,
    as_double,
    as_money,
    as_truncated_count,
    blank_to_null,
    is_plain_number,
    iso_utc_instant,
    key_hash,
    path_year,
    r2,
    round_to_long,
    safe_div,
    tier,
    utc_date,
    utc_text,
    utc_wall_clock,
)

__all__ = [
    "PLAIN_NUMBER",
    "as_double",
    "as_money",
    "as_truncated_count",
    "blank_to_null",
    "is_plain_number",
    "iso_utc_instant",
    "key_hash",
    "path_year",
    "r2",
    "round_to_long",
    "safe_div",
    "tier",
    "utc_date",
    "utc_text",
    "utc_wall_clock",
]
